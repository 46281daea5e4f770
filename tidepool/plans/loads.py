"""Loads: raw inputs to typed tables that are replaced as a whole on every run,
raw zones fed by landed extract files, and a comma-delimited table.

A loaded table is a sequence of snapshots under one folder; every run writes a
complete new snapshot and then points the catalog table at it. A run that stops
part-way leaves the previous snapshot current, and a rerun ends as one complete
run: never doubled, never partial.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.columns import plain_name, rename_with
from tidepool.operators.sets import replace_by_key
from tidepool.plans import aviation as av
from tidepool.plans import rental as rt
from tidepool.sources.catalog import create_table, point_table_at
from tidepool.sources.delimited import TABLE_CSV_OPTIONS, escape_lines, read_delimited, unescape_lines
from tidepool.sources.tables import require_columns
from tidepool.sources.zones import (
    append_files, current_snapshot, loaded_files, publish_snapshot, read_appended_zone, read_zone_snapshot,
    replace_zone, work_path,
)

MOVEMENT_TABLE = "aviacion_civil.aeropuerto_tabla"
AIRPORT_TABLE = "aviacion_civil.aeropuerto_detalles_tabla"
RENTAL_TABLE = "car_rental_db.car_rental_analytics"
STATE_OUTLINES_TABLE = "car_rental_db.state_outlines"
CURRENT_MOVEMENTS_TABLE = "aviacion_civil.movimientos_vigentes"
DEPARTURE_BOARD_TABLE = "aviacion_civil.tablero_de_salidas"
MOVEMENT_FILES = ("movements_2021", "movements_2022")


def landing_key(folder: str) -> str:
    """A short stable name for a landing folder, so each landing area has its own zone."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def load_table(df: DataFrame, name: str, root: str) -> DataFrame:
    """Publish ``df`` as the new content of catalog table ``name`` and return it as
    published. The returned frame keeps showing this load when a later one
    replaces the table, so reports on it all see the same rows."""
    spark = df.sparkSession
    snapshot = publish_snapshot(df, f"{root}/{name.replace('.', '/')}")
    point_table_at(spark, name, snapshot)
    return spark.read.schema(df.schema).parquet(snapshot)


def read_loaded_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame | None:
    """The newest complete snapshot of a loaded table, from any session: the
    catalog entry is (re)pointed at it and the table returned; None before the
    first load."""
    root = root or work_path(spark, "warehouse")
    snapshot = current_snapshot(spark, f"{root}/{name.replace('.', '/')}")
    return point_table_at(spark, name, snapshot) if snapshot else None


def aviation_tables(spark: SparkSession, movements: list[DataFrame], airports_raw: DataFrame,
                    root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean the movement extracts and the airport list and replace both tables.
    Inputs must already carry every expected header (see
    :func:`tidepool.sources.tables.read_text_table`). Returns the movement and the
    airport table."""
    root = root or work_path(spark, "warehouse")
    flights = av.clean_flights(*movements)
    airports = av.clean_airports(airports_raw)
    return load_table(flights, MOVEMENT_TABLE, root), load_table(airports, AIRPORT_TABLE, root)


def aviation_load(spark: SparkSession, movements: list[DataFrame], airports_raw: DataFrame,
                  root: str | None = None) -> DataFrame:
    """Replace the movement and the airport table; returns the movement table."""
    return aviation_tables(spark, movements, airports_raw, root)[0]


def merge_movements(spark: SparkSession, extract: DataFrame, root: str | None = None) -> DataFrame:
    """Apply a later extract to the table of current movements. All versions of a
    movement that the extract publishes again give way to those in the extract;
    other movements stay and new ones are added. Merging an extract again changes
    nothing. The first extract ever merged fills the table. Returns the table."""
    root = root or work_path(spark, "warehouse")
    later = av.movement_versions(extract)
    snapshot = current_snapshot(spark, f"{root}/{CURRENT_MOVEMENTS_TABLE.replace('.', '/')}")
    if snapshot:
        later = replace_by_key(spark.read.schema(later.schema).parquet(snapshot), later, av.FLIGHT_IDENTITY)
    return load_table(later, CURRENT_MOVEMENTS_TABLE, root)


def rental_load(spark: SparkSession, listings: DataFrame, states: DataFrame,
                root: str | None = None) -> DataFrame:
    """Clean and join the rental inputs and replace the rental analytics table."""
    root = root or work_path(spark, "warehouse")
    return load_table(rt.clean_rentals(listings, states), RENTAL_TABLE, root)


def read_extract(spark: SparkSession, path: str, columns: list[str], sep: str = ";",
                 words: int | None = None) -> DataFrame:
    """A delimited extract as published, with its headers turned into ``columns``:
    ``Hora UTC`` is ``hora_utc`` and ``location.city`` is ``location_city``, whatever
    their case. With ``words``, only that many last words of a header count, for
    publishers that change its beginning. Fails when a header is missing. Values
    arrive unchanged, line breaks included, so a file is read by one task: large
    extracts should come as folders of several files."""
    def key(name: str) -> str:
        return "".join(name.split("_")[-(words or 0):])
    wanted = {key(c): c for c in columns}
    raw = rename_with(read_delimited(spark, path, sep=sep, multi_line=True), lambda h: wanted.get(key(plain_name(h)), h))
    return require_columns(raw, columns, path).select(*columns)


def read_landed(spark: SparkSession, files: list[str], columns: list[str],
                fmt: str = "parquet", sep: str = ";") -> DataFrame:
    """Landed files as text columns in the expected order: Parquet files, or
    delimited files with a header (every value read as text). A file lacking
    an expected header fails the read before anything is written."""
    raw = spark.read.parquet(*files) if fmt == "parquet" else read_delimited(spark, files, sep=sep)
    require_columns(raw, columns, "landed files")
    return raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in columns])


def ingest_replace(spark: SparkSession, files: list[str], zone: str, columns: list[str],
                   fmt: str = "parquet", sep: str = ";") -> DataFrame:
    """Replace the raw zone with every row of the landed ``files``, all columns
    as text plus ``source_file``. The zone switches to the new content in one
    step; rows of files no longer landed disappear."""
    replace_zone([(_stem(f), read_landed(spark, [f], columns, fmt, sep)) for f in files], zone)
    return read_zone_snapshot(spark, zone, columns)


def ingest_append(spark: SparkSession, files: list[str], zone: str, columns: list[str],
                  fmt: str = "parquet", sep: str = ";") -> DataFrame:
    """Add landed Parquet files to the raw zone, skipping files whose name
    (without extension) is already there; rows keep every column as text plus
    ``source_file``. New files are written first and then published one rename
    per file, so a stopped run never leaves a file partly or doubly loaded."""
    done = loaded_files(spark, zone)
    fresh = {_stem(f): f for f in reversed(files) if _stem(f) not in done}
    append_files([(name, read_landed(spark, [f], columns, fmt, sep)) for name, f in fresh.items()], zone)
    return read_appended_zone(spark, zone, columns)


def _stem(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.rsplit(".", 1)[0] if "." in name else name


def delimited_round_trip(df: DataFrame, name: str, schema: str, root: str | None = None) -> DataFrame:
    """Store ``df`` as a comma-delimited text table (a fresh location per run)
    and read the table back with the same schema. Backslashes and line breaks in
    text are written as a backslash and ``b``, ``r`` or ``n``, so that each row is
    one line and no text reads as the NULL marker."""
    spark = df.sparkSession
    location = f"{root or work_path(spark, 'delimited')}/{name.replace('.', '/')}/{uuid.uuid4().hex}"
    create_table(spark, name, schema, fmt="csv", location=location, options=TABLE_CSV_OPTIONS, replace=True)
    text = [c for c, kind in df.dtypes if kind == "string"]
    df.withColumns({c: escape_lines(F.col(f"`{c}`")) for c in text}).write.insertInto(name, overwrite=True)
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name).withColumns({c: unescape_lines(F.col(f"`{c}`")) for c in text})


# ------------------------------------------------------------------ DuckDB SQL
# DuckDB statements over the raw tables registered under their own names.

INGEST_MOVEMENT_FILES_SQL = (
    "SELECT *, 'movements_2021' AS source_file FROM movements_2021 "
    "UNION ALL SELECT *, 'movements_2022' AS source_file FROM movements_2022")
AVIATION_LOAD_SQL = av.CLEAN_FLIGHTS_SQL
RENTAL_LOAD_SQL = rt.CLEAN_RENTALS_SQL
MERGED_MOVEMENTS_SQL = f"""
WITH first AS (SELECT DISTINCT * FROM ({av.typed_movements_sql("movements_2021")}) WHERE {av.STUDY_ROWS_SQL}),
second AS (SELECT DISTINCT * FROM ({av.typed_movements_sql("movements_2022")}) WHERE {av.STUDY_ROWS_SQL})
SELECT * FROM second UNION ALL
SELECT * FROM first f WHERE NOT EXISTS (SELECT 1 FROM second s WHERE
  {" AND ".join(f"s.{c} IS NOT DISTINCT FROM f.{c}" for c in av.FLIGHT_IDENTITY)})
"""
AIRPORT_TABLE_DELIMITED_SQL = av.CLEAN_AIRPORTS_SQL
