"""Operators that turn a text corpus into training data: quality rules and classifier,
near-duplicate and repeated-text removal, benchmark decontamination, URL lists, token
counts, packing, token matrices and chat formatting."""
