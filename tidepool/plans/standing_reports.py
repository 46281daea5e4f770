"""The seven standing reports on loaded tables, as lines of one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.order import sort_key
from tidepool.plans import aviation as av
from tidepool.plans import rental as rt


def _total(name: str, report: DataFrame) -> DataFrame:
    """A report of one number."""
    return report.select(F.lit(name).alias("report"), F.lit(1).alias("position"), F.lit(None).cast("string").alias("label"),
                         F.col(report.columns[0]).cast("long").alias("value"))


def _ranking(name: str, report: DataFrame, order: Column, label: str) -> DataFrame:
    """A report of a few lines, each with its place; equal values are in the order of their labels."""
    place = F.row_number().over(Window.orderBy(order, sort_key(label)))
    return report.select(F.lit(name).alias("report"), place.alias("position"), F.col(label).alias("label"),
                         F.col(report.columns[0]).cast("long").alias("value"))


def standing_reports(flights: DataFrame, board: DataFrame, rentals: DataFrame) -> DataFrame:
    """One row per line of each report: report, position (from 1), label and value. The
    departure board, a table of its own, is here with its number of rows."""
    return reduce(DataFrame.unionByName, [
        _total("departures_in_period", av.departures_in_period(flights)),
        _total("airline_passengers", av.airline_passengers(flights)),
        _total("departure_board", board.agg(F.count("*"))),
        _ranking("top_airlines", av.top_airlines(flights), sort_key("total_pasajeros", False), "aerolinea_nombre"),
        _ranking("top_aircraft", av.top_aircraft(flights), sort_key("total_vuelos", False), "aeronave"),
        _total("well_rated_non_gasoline", rt.well_rated_non_gasoline(rentals)),
        _ranking("states_fewest_rentals", rt.states_fewest_rentals(rentals), sort_key("total_alquileres"), "name_state"),
    ])


# ------------------------------------------------------------------ DuckDB SQL

def _lines_sql(name: str, sql: str, value: str, label: str = "NULL", order: str = "1") -> str:
    return (f"SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, "
            f"CAST({label} AS VARCHAR) AS label, CAST({value} AS BIGINT) AS value FROM ({sql})")


STANDING_REPORTS_SQL = " UNION ALL ".join([
    _lines_sql("departures_in_period", av.DEPARTURES_IN_PERIOD_SQL, "total_vuelos"),
    _lines_sql("airline_passengers", av.AIRLINE_PASSENGERS_SQL, "total_pasajeros"),
    _lines_sql("departure_board", f"SELECT COUNT(*) AS n FROM ({av.DEPARTURE_BOARD_SQL})", "n"),
    _lines_sql("top_airlines", av.TOP_AIRLINES_SQL, "total_pasajeros", "aerolinea_nombre", "total_pasajeros DESC, aerolinea_nombre"),
    _lines_sql("top_aircraft", av.TOP_AIRCRAFT_SQL, "total_vuelos", "aeronave", "total_vuelos DESC, aeronave"),
    _lines_sql("well_rated_non_gasoline", rt.WELL_RATED_NON_GASOLINE_SQL, "total_alquileres"),
    _lines_sql("states_fewest_rentals", rt.STATES_FEWEST_RENTALS_SQL, "total_alquileres", "name_state", "total_alquileres, name_state NULLS LAST"),
])
