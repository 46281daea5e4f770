"""Traffic, network and forecast reports: rows made up for these tests with results worked out by hand, brute-force
versions, and DuckDB on the small tables."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from tests.conftest import assert_same
from tidepool.jobs import aviation as jobs
from tidepool.jobs import loads, rental
from tidepool.plans import aviation as av
from tidepool.plans import forecasts, network, raw_checks, traffic
from tidepool.plans import rental as rt


def _flights(spark, rows):
    """Flights from (day, time, kind, airport, other, passengers)."""
    return spark.createDataFrame([(d, t, "Regular", "Domestico", k, a, o, "ONE", "M1", n) for d, t, k, a, o, n in rows], av.FLIGHT_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


D = date(2022, 1, 5)


def test_busiest_hour_across_midnight(spark):
    night = [(D, t, "Despegue", "A", None, 0) for t in ("23:30", "23:30", "23:59", "9:00", "x", "24:00", "7:05\n")]
    night += [(date(2022, 1, 6), t, "Aterrizaje", "A", None, 0) for t in ("0:29", "00:30", "10:00", "10:59", "11:00")]
    other = [(D, t, "Despegue", "B", None, 0) for t in ("10:00", "11:00")] + [(D, "10:00", "Despegue", None, "A", 0), (D, None, "Despegue", "C", "A", 0)]
    got = _rows(traffic.airport_peak_hour(_flights(spark, night + other)))
    assert got == [("A", 9, 4, D, "23:30"), ("B", 2, 1, D, "10:00")]


def test_days_without_movements(spark):
    schema = ", ".join(f"{c} string" for c in av.MOVEMENT_COLUMNS)
    move = lambda day, airport: (day, None, None, "Internacional", None, airport, None, None, None, None, None)
    rows = [("02/01/2022", "A"), ("02/01/2022", "A"), ("05/01/2022", "A"), ("01/01/2022", "B"), ("07/01/2022", "B"), ("bad", "C"), ("03/01/2022", None)]
    extract = spark.createDataFrame([move(*r) for r in rows], schema)
    got = _rows(traffic.airport_silent_periods(extract, start="2022-01-01", end="2022-01-07"))
    day = lambda n: date(2022, 1, n)
    assert got == [("A", day(1), day(1), 1), ("A", day(3), day(4), 2), ("A", day(6), day(7), 2), ("B", day(2), day(6), 5)]


def test_flights_that_one_side_reported(spark):
    rows = [(D, None, "Despegue", "A", "B", 0)] * 2 + [(D, None, "Aterrizaje", "B", "A", 0), (D, None, "Despegue", "B", "A", 0), (D, None, "Aterrizaje", "A", "B", 0)]
    rows += [(D, None, "Aterrizaje", "C", "A", 0), (D, None, "Despegue", "A", None, 0), (D, None, "despegue", "C", "A", 0)]
    assert _rows(traffic.one_sided_flights(_flights(spark, rows))) == [(D, "A", "B", 2, 1), (D, "A", "C", 0, 1)]


def test_page_rank_matches_an_exact_solution(spark):
    links = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("c", "c", 2), ("d", "a", 1), ("a", "e", 1), ("f", "g", 1)]  # e and g lead nowhere
    names = sorted({n for link in links for n in link[:2]})
    share = np.zeros((len(names),) * 2)
    for a, b, w in links:
        share[names.index(a), names.index(b)] = w
    held = share.sum(axis=1, keepdims=True)
    share = np.where(held > 0, share / np.maximum(held, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * share.T, np.full(len(names), 0.15 / len(names)))
    got = dict(map(tuple, network.page_rank(spark.createDataFrame(links, "source string, target string, weight int")).collect()))
    assert got == pytest.approx(dict(zip(names, exact)), rel=1e-3) and sum(got.values()) == pytest.approx(1)
    assert network.page_rank(spark.createDataFrame([], "source string, target string, weight int")).count() == 0


def test_connections(spark):
    rows = [(D, None, "Despegue", a, b, 0) for a, b in ("AB", "AB", "BC", "CD", "DA", "EE", "AF")] + [(D, None, "Despegue", "A", None, 0)]
    got = {(a, b): n for a, b, n in _rows(network.airport_connections(_flights(spark, rows)))}
    assert len(got) == 30
    assert (got["A", "D"], got["D", "C"], got["D", "F"], got["B", "A"], got["F", "A"], got["A", "E"]) == (3, 3, 2, 3, None, None)


def test_distances_leave_out_ambiguous_positions(spark):
    airports = spark.createDataFrame([("A", " 0 ", "0"), ("B", "0", "90"), ("B", "0.0", "+90"), ("B", "x", "1"), ("C", "1", "1"), ("C", "2", "1"), ("D", "91", "0")],
                                     "local string, latitud string, longitud string")
    rows = [(D, None, "Despegue", a, b, n) for a, b, n in (("A", "B", 2), ("A", "A", 5), ("A", "C", 9), ("D", "A", 1), ("A", None, 1))]
    (name, n, measured, total, mean), = _rows(network.airline_passenger_km(_flights(spark, rows), airports))
    quarter = 6371 * np.pi / 2
    assert (name, n, measured) == ("ONE", 5, 2) and total == pytest.approx(2 * quarter) and mean == pytest.approx(quarter / 2)


def test_a_departure_counts_in_one_province(spark):
    airports = spark.createDataFrame([("A", "b"), ("A", "B"), ("A", None), ("N", None)], "local string, provincia string")
    rows = [(D, None, "Despegue", a, None, 2) for a in ("A", "A", "N", "X", None)]
    assert _rows(av.province_departures_once(_flights(spark, rows), airports)) == [("B", date(2022, 1, 1), 2, 4), (None, date(2022, 1, 1), 3, 6)]


def test_fleets(spark):
    car = lambda owner, state, trips="1", rate="10", rating="": tuple(
        (dict.fromkeys(rt.LISTING_COLUMNS) | {"owner_id": owner, "location_state": state, "renter_trips_taken": trips, "rate_daily": rate, "rating": rating}).values())
    cars = [car("7", "AA"), car("7", "AA"), car("7.0", "BB", "x", "20"), car("7", "TX"), car("8", "AA", None, "?"), car("?", "AA"), car("9", "AA", rating=None)]
    listings = spark.createDataFrame(cars, ", ".join(f"{c} string" for c in rt.LISTING_COLUMNS))
    assert _rows(rt.owner_fleets(listings)) == [(7, 2, 2, 1, 15.0), (8, 1, 1, None, None)]


def test_values_that_loads_cannot_read(spark):
    states = spark.createDataFrame([("2020", "01", "")] * 2 + [(" 12", "x", None), ("45.0", "99999999999", "n/a")], "year string, src_code_state string, src_gnis_code string")
    assert _rows(raw_checks.unusable_values({"state_georef": states})) == [
        ("state_georef", "src_code_state", "99999999999", 1), ("state_georef", "src_code_state", "x", 1), ("state_georef", "src_gnis_code", "", 2), ("state_georef", "src_gnis_code", "n/a", 1)]


def test_forecast_beats_repeating_the_last_week(spark, odd):
    extracts = jobs.movement_extracts(spark, odd)
    got = {(r.aeropuerto, r.fecha): r.forecast for r in jobs.airport_departure_forecast(spark, odd).collect()}
    daily = {}
    for r in av.departures(av.clean_flights(*extracts, end="2022-07-28")).select("aeropuerto", "fecha").collect():
        daily[r.aeropuerto, r.fecha] = daily.get((r.aeropuerto, r.fecha), 0) + 1
    airports = {a for a, day in daily if a is not None and day <= date(2022, 6, 30)}
    days = [date(2022, 7, 1) + timedelta(i) for i in range(28)]
    assert set(got) == {(a, day) for a in airports for day in days} and min(got.values()) >= 0
    error = lambda guess: sum((guess(a, day, i) - daily.get((a, day), 0)) ** 2 for a in airports for i, day in enumerate(days))
    assert error(lambda a, day, i: got[a, day]) < 0.8 * error(lambda a, day, i: daily.get((a, day - timedelta(7 * (i // 7 + 1))), 0))


def test_passenger_estimates_from_other_days(spark, odd):
    rows = jobs.departure_passenger_estimates(spark, odd).collect()
    assert len(rows) == av.departures(jobs.flights(spark, odd)).count()
    known = [(r.pasajeros, r.expected_pasajeros) for r in rows if r.pasajeros is not None]
    mean = sum(n for n, _ in known) / len(known)
    assert sum((e - n) ** 2 for n, e in known) < 0.6 * sum((mean - n) ** 2 for n, _ in known)
    assert len(known) < len(rows) and all(r.expected_pasajeros >= 0 for r in rows)


def test_an_estimate_ignores_its_own_day(spark):
    one_day = _flights(spark, [(D, None, "Despegue", "A", "B", n) for n in (100, None)])
    assert {r.expected_pasajeros for r in forecasts.departure_passenger_estimates(one_day).collect()} == {0.0}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reports_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    for job, sql in [
        (jobs.airport_peak_hour, traffic.AIRPORT_PEAK_HOUR_SQL), (jobs.airport_silent_periods, traffic.AIRPORT_SILENT_PERIODS_SQL),
        (jobs.one_sided_flights, traffic.ONE_SIDED_FLIGHTS_SQL), (jobs.airline_passenger_km, network.AIRLINE_PASSENGER_KM_SQL),
        (jobs.province_departures_once, av.PROVINCE_DEPARTURES_ONCE_SQL), (rental.owner_fleets, rt.OWNER_FLEETS_SQL),
        (loads.unusable_values, raw_checks.UNUSABLE_VALUES_SQL),
    ]:
        assert_same(job(spark, folder), sql, folder)


def test_connections_match_sql(spark, small):
    assert_same(jobs.airport_connections(spark, small), network.AIRPORT_CONNECTIONS_SQL, small)
