"""Catalog tables: databases, typed tables, positional inserts, SQL over named
frames, and tables whose location is swapped to a freshly published snapshot."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def create_database(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(name)}")


def create_table(spark: SparkSession, name: str, schema: str, fmt: str = "parquet",
                 location: str | None = None, options: dict | None = None,
                 replace: bool = False) -> None:
    """Create a typed table (``schema`` as a DDL column list) in the catalog.

    ``fmt="csv"`` stores the table as comma-delimited text; pass reader/writer
    options (for example from :data:`tidepool.sources.delimited.TABLE_CSV_OPTIONS`)
    so that commas, blanks and NULLs survive a round trip."""
    _check_name(name)
    if "." in name:
        create_database(spark, name.split(".")[0])
    if replace and spark.catalog.tableExists(name):
        # Only external tables (with their own LOCATION) are replaced: dropping
        # their entry keeps the files. A managed table would lose its data.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"refusing to replace managed table {name}")
        spark.sql(f"DROP TABLE {name}")
    verb = "CREATE TABLE" if replace else "CREATE TABLE IF NOT EXISTS"
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{_escape(v)}'" for k, v in options.items()) + ")"
    loc = f" LOCATION '{_escape(location)}'" if location else ""
    spark.sql(f"{verb} {name} ({schema}) USING {fmt}{opts}{loc}")


def _escape(value) -> str:
    return str(value).replace("\\", "\\\\").replace("'", "\\'")


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert by column position, appending unless ``overwrite``. Positional
    inserts ignore names, so project to the table's column order first."""
    df.write.insertInto(_check_name(table), overwrite=overwrite)


def read_catalog_table(spark: SparkSession, name: str, alias: str | None = None) -> DataFrame:
    df = spark.table(_check_name(name))
    return df.alias(alias) if alias else df


def sql(spark: SparkSession, text: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over frames given by keyword, each visible under its keyword name."""
    for view, frame in frames.items():
        frame.createOrReplaceTempView(_check_name(view))
    return spark.sql(text)


def point_table_at(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Register ``name`` over the files at ``location``, or move an existing
    registration there. Used after publishing a snapshot: the switch is a single
    catalog update, so catalog readers see the old or the new snapshot."""
    _check_name(name)
    if "." in name:
        create_database(spark, name.split(".")[0])
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_escape(location)}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        opts = ""
        if options:
            opts = " OPTIONS (" + ", ".join(f"'{k}' '{_escape(v)}'" for k, v in options.items()) + ")"
        spark.sql(f"CREATE TABLE {name} USING {fmt}{opts} LOCATION '{_escape(location)}'")
    return spark.table(name)
