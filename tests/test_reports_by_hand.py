"""Reports over a few rows made up for these tests, with results worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest

from tidepool.jobs.loaded import loaded_report
from tidepool.plans import aviation as av
from tidepool.plans import heart, loads
from tidepool.plans import rental as rt

JAN, FEB = date(2022, 1, 1), date(2022, 2, 1)


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(df, expected: list[tuple]) -> None:
    assert list(map(repr, _rows(df))) == sorted(map(repr, expected))


@pytest.fixture(scope="module")
def flights(spark):
    def move(day, airport, other, airline, aircraft, passengers, kind="Despegue"):
        return (day, "10:00", "Regular", "Domestico", kind, airport, other, airline, aircraft, passengers)
    return spark.createDataFrame([
        move(date(2022, 1, 5), "AER", "EZE", "ONE", "M1", 10),
        move(date(2022, 1, 5), "AER", "EZE", "ONE", "M1", 10),
        move(date(2022, 1, 9), "EZE", "AER", "TWO", "M2", 5),
        move(date(2022, 2, 1), "EZE", None, "TWO", "M2", 0),
        move(date(2022, 2, 1), None, "ZZZ", None, "M3", 7),
        move(date(2022, 2, 2), "AER", "ZZZ", "0", "0", 1),
        move(date(2022, 2, 2), "AER", "EZE", "ONE", "M1", 40, "Aterrizaje"),
    ], av.FLIGHT_SCHEMA)


@pytest.fixture(scope="module")
def airports(spark):
    def airport(code, city, province):
        row = dict.fromkeys([c.split()[0] for c in av.AIRPORT_SCHEMA.split(", ")])
        return tuple((row | {"aeropuerto": code, "ref": city, "provincia": province}).values())
    # EZE is listed twice and one airport has no code.
    return spark.createDataFrame(
        [airport("AER", "City A", "North"), airport("EZE", "City E", "South"), airport("EZE", "City F", "West"), airport(None, "Nowhere", "None")],
        av.AIRPORT_SCHEMA)


def test_top_aircraft_breaks_ties_by_model(flights):
    _same(av.top_aircraft(flights), [(2, "M1"), (2, "M2")])
    assert [tuple(r) for r in av.top_aircraft(flights, k=1).collect()] == [(2, "M1")]


def test_enriched_flights_repeat_for_codes_listed_twice(flights, airports):
    out = av.flights_enriched(flights, airports)
    cities = out.select("fecha", "aeropuerto", "origen_destino", "ref_aeropuerto", "provincia_otro")
    _same(cities.where("fecha = '2022-01-09'"), [
        (date(2022, 1, 9), "EZE", "AER", "City E", "North"), (date(2022, 1, 9), "EZE", "AER", "City F", "North")])
    _same(cities.where("aeropuerto IS NULL"), [(FEB, None, "ZZZ", None, None)])
    assert out.count() == 2 * 2 + 2 + 2 + 1 + 1 + 2


def test_unmatched_and_duplicate_codes(spark, flights):
    listed = spark.createDataFrame([("AER",), ("EZE",), ("EZE",), (None,), (None,)], "local string")
    _same(av.unmatched_airport_codes(flights, listed), [("ZZZ", 0, 2)])
    _same(av.duplicate_airport_codes(listed), [("EZE", 2)])


def test_traffic_and_passengers(flights):
    _same(av.airport_daily_traffic(flights), [
        ("AER", date(2022, 1, 5), "Despegue", 2, 20), ("EZE", date(2022, 1, 9), "Despegue", 1, 5),
        ("EZE", FEB, "Despegue", 1, 0), (None, FEB, "Despegue", 1, 7),
        ("AER", date(2022, 2, 2), "Despegue", 1, 1), ("AER", date(2022, 2, 2), "Aterrizaje", 1, 40)])
    _same(av.monthly_airline_passengers(flights), [(JAN, "ONE", 2, 20), (JAN, "TWO", 1, 5), (FEB, "TWO", 1, 0)])
    _same(av.route_passengers(flights), [
        ("AER", "EZE", 2, 20), ("EZE", "AER", 1, 5), ("EZE", None, 1, 0), (None, "ZZZ", 1, 7), ("AER", "ZZZ", 1, 1)])


def test_province_departures_count_each_listing(flights, airports):
    _same(av.province_departures(flights, airports), [
        ("North", JAN, 2, 20), ("South", JAN, 1, 5), ("West", JAN, 1, 5),
        ("North", FEB, 1, 1), ("South", FEB, 1, 0), ("West", FEB, 1, 0), (None, FEB, 1, 7)])


def test_republished_movements(spark):
    def move(day, passengers, grade, airline="ONE"):
        return (day, "10:00", "Regular", "Domestico", "Despegue", "AER", None, airline, "M1", passengers, grade)
    schema = ", ".join(f"{c} string" for c in av.MOVEMENT_COLUMNS)
    first = spark.createDataFrame([
        move("05/01/2022", "10", "final"), move("06/01/2022", "10", "draft"), move("07/01/2022", None, "draft"),
        move("08/01/2022", "3", "final"), move("08/01/2022", "4", "final")], schema)
    second = spark.createDataFrame([
        move("05/01/2022", "10", "final"), move("05/01/2022", "10", "final"),  # unchanged, published twice
        move("06/01/2022", "10", "final"),  # another grade
        move("07/01/2022", "1", "draft"),  # a count where none was
        move("08/01/2022", "4", "draft"), move("08/01/2022", "5", "final"),  # one of two counts again, and a new one
        move("09/01/2022", "1", "final"), move("05/01/2022", "10", "final", "TWO")], schema)  # new movements
    _same(av.republished_movement_changes(first, second), [(JAN, "unchanged", 1), (JAN, "re_graded", 2), (JAN, "corrected", 2)])


def test_rental_reports(spark):
    names = [c.split()[0] for c in rt.RENTAL_SCHEMA.split(", ")]

    def rental(state, fuel, rating, rate):
        return tuple((dict.fromkeys(names) | {"Name_State": state, "fuelType": fuel, "rating": rating, "rate_daily": rate}).values())
    rentals = spark.createDataFrame([
        rental("Beta", "diesel", 4, 10), rental("Beta", "diesel", None, 20), rental("Alpha", None, 5, 30),
        rental("Alpha", "diesel", 3, None), rental(None, "diesel", 1, 7), rental(None, None, 2, 9), rental("Gamma", "diesel", 5, 1)], rt.RENTAL_SCHEMA)
    fewest = rt.states_fewest_rentals(rentals, 3).collect()
    assert [tuple(r) for r in fewest] == [(1, "Gamma"), (2, "Alpha"), (2, "Beta")]
    _same(rt.rentals_by_state_fuel(rentals), [
        ("Beta", "diesel", 2, 4.0, 15.0), ("Alpha", None, 1, 5.0, 30.0), ("Alpha", "diesel", 1, 3.0, None),
        (None, "diesel", 1, 1.0, 7.0), (None, None, 1, 2.0, 9.0), ("Gamma", "diesel", 1, 5.0, 1.0)])
    listings = spark.createDataFrame([("5", "AA"), ("", "BB"), ("4", "BB"), (None, "CC"), ("4", None), ("4", "TX")], "rating string, location_state string")
    states = spark.createDataFrame([("AA",), ("AA",), (None,)], "src_postal_state_abbreviation string")
    _same(rt.unmatched_rental_states(listings, states), [("BB", 2)])


def test_reports_on_loaded_tables(spark, scratch, flights, airports):
    root = tempfile.mkdtemp(prefix="loaded-", dir=scratch)
    with pytest.raises(ValueError, match="aviation_load"):
        loaded_report(spark, "top_airlines", root)
    loads.load_table(flights, loads.MOVEMENT_TABLE, root)
    loads.load_table(airports, loads.AIRPORT_TABLE, root)
    assert [tuple(r) for r in loaded_report(spark, "top_airlines", root).collect()] == [(20, "ONE"), (5, "TWO")]
    assert _rows(loaded_report(spark, "province_departures", root)) == _rows(av.province_departures(flights, airports))
    with pytest.raises(ValueError, match="no form"):
        loaded_report(spark, "clean_flights", root)


def test_heart_gaps(spark):
    nan = float("nan")
    patients = spark.createDataFrame(
        [(1.0, 3.0, 2.0), (2.0, nan, 0.0), (nan, None, nan), (4.0, 6.0, None)], "age double, thal double, num_vessels_flour double")
    _same(heart.gap_fill(patients), [(1.0, 3.0, 2.0), (2.0, 999.0, 0.0), (nan, 999.0, 1.0), (4.0, 6.0, 1.0)])
