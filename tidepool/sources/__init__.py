"""Reading raw inputs and writing tables: raw table folders, delimited text, raw
zones fed by landed files, atomically replaced tables and catalog tables."""
