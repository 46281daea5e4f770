"""Aviation reports over the tables that the last load published, so that a load's
cleaning is done once however many reports follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import aviation as av
from tidepool.plans import loads

#: Reports on the movement table alone, and on movements and airports.
MOVEMENT_REPORTS = {
    "departures_in_period": av.departures_in_period,
    "airline_passengers": av.airline_passengers,
    "top_airlines": av.top_airlines,
    "top_aircraft": av.top_aircraft,
    "airport_daily_traffic": av.airport_daily_traffic,
    "airport_hourly_departures": av.airport_hourly_departures,
    "monthly_airline_passengers": av.monthly_airline_passengers,
    "route_passengers": av.route_passengers,
}
AIRPORT_REPORTS = {
    "departure_board": av.departure_board,
    "flights_enriched": av.flights_enriched,
    "province_departures": av.province_departures,
}


def loaded_report(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The report ``name`` over the newest complete load."""
    if name not in MOVEMENT_REPORTS and name not in AIRPORT_REPORTS:
        raise ValueError(f"{name} has no form over loaded tables; these have: {sorted(MOVEMENT_REPORTS | AIRPORT_REPORTS)}")
    movements = loads.read_loaded_table(spark, loads.MOVEMENT_TABLE, root)
    airports = loads.read_loaded_table(spark, loads.AIRPORT_TABLE, root)
    if movements is None or airports is None:
        raise ValueError("no aviation load has been published yet; run aviation_load first")
    return MOVEMENT_REPORTS[name](movements) if name in MOVEMENT_REPORTS else AIRPORT_REPORTS[name](movements, airports)
