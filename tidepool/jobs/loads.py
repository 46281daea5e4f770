"""Load jobs over a folder of landed raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.aggregate import shape
from tidepool.plans import aviation as av
from tidepool.plans import loads, raw_checks, state_outlines
from tidepool.plans import rental as rt
from tidepool.plans.standing_reports import standing_reports
from tidepool.sources.tables import read_table, read_text_table, table_path
from tidepool.sources.zones import work_path


def aviation_load(spark: SparkSession, folder: str) -> DataFrame:
    """Read the movement extracts and the airport list as text (failing before any
    write when a header is missing), clean them and replace both tables."""
    movements = [read_text_table(spark, folder, f, av.MOVEMENT_COLUMNS) for f in loads.MOVEMENT_FILES]
    airports = read_text_table(spark, folder, "airport_details", av.AIRPORT_COLUMNS)
    return loads.aviation_load(spark, movements, airports)


def rental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listings and the state reference as text, clean and join them, and
    replace the rental analytics table."""
    listings = read_text_table(spark, folder, "rental_listings", rt.LISTING_COLUMNS)
    states = read_text_table(spark, folder, "state_georef", rt.STATE_COLUMNS)
    return loads.rental_load(spark, listings, states)


def rental_states_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Load the state outlines with their coordinates as numbers, then compare the state that each
    listing names with those that its position lies in."""
    outlines = loads.load_table(state_outlines.state_outlines(read_text_table(spark, folder, "state_georef", rt.STATE_COLUMNS)),
                                loads.STATE_OUTLINES_TABLE, work_path(spark, "warehouse"))
    return state_outlines.rental_states_by_position(read_text_table(spark, folder, "rental_listings", rt.LISTING_COLUMNS), outlines)


def aviation_load_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """The aviation load from the extracts as published: ``;``-separated files named
    ``<table>.csv`` with their original headers."""
    movements = [loads.read_extract(spark, f"{folder}/{f}.csv", av.MOVEMENT_COLUMNS) for f in loads.MOVEMENT_FILES]
    airports = loads.read_extract(spark, f"{folder}/airport_details.csv", av.AIRPORT_COLUMNS)
    return loads.aviation_load(spark, movements, airports)


def rental_load_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """The rental load from delimited files with their original headers: listings
    separated by ``,`` and the state reference by ``;``. Of a state header only the
    last two words count, as its first names the publisher."""
    listings = loads.read_extract(spark, f"{folder}/rental_listings.csv", rt.LISTING_COLUMNS, sep=",")
    states = loads.read_extract(spark, f"{folder}/state_georef.csv", rt.STATE_COLUMNS, words=2)
    return loads.rental_load(spark, listings, states)


def merge_republished_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Load the table of current movements from the first extract, then merge the
    second into it, so that movements it publishes again replace their old version."""
    first, second = [read_text_table(spark, folder, f, av.MOVEMENT_COLUMNS) for f in loads.MOVEMENT_FILES]
    root = work_path(spark, "warehouse")
    loads.load_table(av.movement_versions(first), loads.CURRENT_MOVEMENTS_TABLE, root)
    return loads.merge_movements(spark, second, root)


def loaded_table_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the movement, airport and rental tables, then answer the seven standing
    reports from these tables as lines of one (report, position, label, value)."""
    movements = [read_text_table(spark, folder, f, av.MOVEMENT_COLUMNS) for f in loads.MOVEMENT_FILES]
    flights, airports = loads.aviation_tables(spark, movements, read_text_table(spark, folder, "airport_details", av.AIRPORT_COLUMNS))
    board = loads.load_table(av.departure_board(flights, airports), loads.DEPARTURE_BOARD_TABLE, work_path(spark, "warehouse"))
    return standing_reports(flights, board, rental_load(spark, folder))


def ingest_movement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the movement raw zone of this landing folder with both extracts."""
    zone = work_path(spark, "raw", "movements_replaced", loads.landing_key(folder))
    files = [table_path(folder, f) for f in loads.MOVEMENT_FILES]
    return loads.ingest_replace(spark, files, zone, av.MOVEMENT_COLUMNS)


def append_movement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Add the extracts landed in this folder to its appendable movement raw
    zone; extracts already there are skipped, so a re-delivery adds nothing."""
    zone = work_path(spark, "raw", "movements_appended", loads.landing_key(folder))
    files = [table_path(folder, f) for f in loads.MOVEMENT_FILES]
    return loads.ingest_append(spark, files, zone, av.MOVEMENT_COLUMNS)


def airport_table_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean airport list as a comma-delimited table and read it back."""
    airports = av.clean_airports(read_text_table(spark, folder, "airport_details", av.AIRPORT_COLUMNS))
    return loads.delimited_round_trip(airports, "aviacion_civil.aeropuerto_detalles_csv", av.AIRPORT_SCHEMA)


def unusable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values that the loads can't read as dates or numbers, for their publishers to correct."""
    return raw_checks.unusable_values({t: read_text_table(spark, folder, t) for t in raw_checks.CASTS})


RAW_TABLES = ["movements_2021", "movements_2022", "airport_details", "rental_listings",
              "state_georef", "characters", "heart_patients"]


def raw_table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of every raw input table, a first check before the loads."""
    return reduce(DataFrame.unionByName, [shape(read_table(spark, folder, t), t) for t in RAW_TABLES])


RAW_TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows, "
    f"CAST((SELECT COUNT(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_columns FROM {t}" for t in RAW_TABLES)
