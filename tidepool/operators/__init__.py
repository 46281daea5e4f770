"""DataFrame-to-DataFrame operators. Each takes and returns a DataFrame, so they
chain with ``DataFrame.transform``; all are built from Spark's built-in
expressions and plan nodes."""
