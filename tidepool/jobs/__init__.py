"""Ready-to-run reports: each job takes a Spark session and the folder holding the
raw tables (one ``<name>.parquet`` per table) and returns the report as a
DataFrame, leaving the action to the caller."""
