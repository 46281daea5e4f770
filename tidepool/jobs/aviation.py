"""Aviation jobs over a folder with ``movements_2021``, ``movements_2022`` and
``airport_details``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import aviation as av
from tidepool.plans import forecasts, network, traffic
from tidepool.sources.tables import read_text_table


def movement_extracts(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_text_table(spark, folder, name, av.MOVEMENT_COLUMNS)
            for name in ("movements_2021", "movements_2022")]


def airport_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, folder, "airport_details", av.AIRPORT_COLUMNS)


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return av.clean_flights(*movement_extracts(spark, folder))


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return av.clean_airports(airport_list(spark, folder))


def clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    return flights(spark, folder)


def clean_airports(spark: SparkSession, folder: str) -> DataFrame:
    return airports(spark, folder)


def stacked_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return av.stack_extracts(*movement_extracts(spark, folder))


def departures_in_period(spark: SparkSession, folder: str) -> DataFrame:
    return av.departures_in_period(flights(spark, folder))


def airline_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return av.airline_passengers(flights(spark, folder))


def departure_board(spark: SparkSession, folder: str) -> DataFrame:
    return av.departure_board(flights(spark, folder), airports(spark, folder))


def top_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return av.top_airlines(flights(spark, folder))


def top_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return av.top_aircraft(flights(spark, folder))


def repeated_movements(spark: SparkSession, folder: str) -> DataFrame:
    return av.repeated_movements(*movement_extracts(spark, folder))


def movement_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return av.movement_rejections(*movement_extracts(spark, folder))


def flights_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return av.flights_enriched(flights(spark, folder), airports(spark, folder))


def unmatched_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    return av.unmatched_airport_codes(flights(spark, folder), airport_list(spark, folder))


def duplicate_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    return av.duplicate_airport_codes(airport_list(spark, folder))


def airport_daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return av.airport_daily_traffic(flights(spark, folder))


def monthly_airline_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return av.monthly_airline_passengers(flights(spark, folder))


def route_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return av.route_passengers(flights(spark, folder))


def numbered_movements(spark: SparkSession, folder: str) -> DataFrame:
    return av.numbered_movements(flights(spark, folder))


def movement_slice(spark: SparkSession, folder: str) -> DataFrame:
    return av.movement_slice(flights(spark, folder))


def movement_at_position(spark: SparkSession, folder: str) -> DataFrame:
    return av.movement_at_position(flights(spark, folder))


def movement_distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return av.movement_distinct_counts_approx(stacked_extracts(spark, folder))


def passenger_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    return av.passenger_profile_approx(flights(spark, folder))


def airline_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return av.airline_name_variants(flights(spark, folder))


def republished_movement_changes(spark: SparkSession, folder: str) -> DataFrame:
    return av.republished_movement_changes(*movement_extracts(spark, folder))


def airport_hourly_departures(spark: SparkSession, folder: str) -> DataFrame:
    return av.airport_hourly_departures(flights(spark, folder))


def province_departures(spark: SparkSession, folder: str) -> DataFrame:
    return av.province_departures(flights(spark, folder), airports(spark, folder))


def province_departures_once(spark: SparkSession, folder: str) -> DataFrame:
    return av.province_departures_once(flights(spark, folder), airport_list(spark, folder))


def airport_peak_hour(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.airport_peak_hour(flights(spark, folder))


def airport_silent_periods(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.airport_silent_periods(*movement_extracts(spark, folder))


def one_sided_flights(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.one_sided_flights(flights(spark, folder))


def airport_hub_rank(spark: SparkSession, folder: str) -> DataFrame:
    return network.airport_hub_rank(flights(spark, folder))


def airport_connections(spark: SparkSession, folder: str) -> DataFrame:
    return network.airport_connections(flights(spark, folder))


def airline_passenger_km(spark: SparkSession, folder: str) -> DataFrame:
    return network.airline_passenger_km(flights(spark, folder), airport_list(spark, folder))


def airport_departure_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.airport_departure_forecast(flights(spark, folder))


def departure_passenger_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.departure_passenger_estimates(av.clean_flights(*movement_extracts(spark, folder), unreported=None))
