"""Aviation cleaning and reports against DuckDB SQL, on the smallest
scale and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from tidepool.jobs import aviation as jobs
from tidepool.plans import aviation as av

CASES = [
    ("clean_flights", av.CLEAN_FLIGHTS_SQL, False),
    ("clean_airports", av.CLEAN_AIRPORTS_SQL, False),
    ("departures_in_period", av.DEPARTURES_IN_PERIOD_SQL, False),
    ("airline_passengers", av.AIRLINE_PASSENGERS_SQL, False),
    ("top_airlines", av.TOP_AIRLINES_SQL, True),
    ("top_aircraft", av.TOP_AIRCRAFT_SQL, True),
    ("stacked_extracts", av.STACKED_EXTRACTS_SQL, False),
    ("repeated_movements", av.REPEATED_MOVEMENTS_SQL, False),
    ("movement_rejections", av.MOVEMENT_REJECTIONS_SQL, False),
    ("flights_enriched", av.FLIGHTS_ENRICHED_SQL, False),
    ("unmatched_airport_codes", av.UNMATCHED_AIRPORT_CODES_SQL, False),
    ("duplicate_airport_codes", av.DUPLICATE_AIRPORT_CODES_SQL, False),
    ("airport_daily_traffic", av.AIRPORT_DAILY_TRAFFIC_SQL, False),
    ("monthly_airline_passengers", av.MONTHLY_AIRLINE_PASSENGERS_SQL, False),
    ("route_passengers", av.ROUTE_PASSENGERS_SQL, False),
    ("numbered_movements", av.NUMBERED_MOVEMENTS_SQL, False),
    ("movement_slice", av.MOVEMENT_SLICE_SQL, False),
    ("movement_at_position", av.MOVEMENT_AT_POSITION_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder, ordered=ordered)


def test_departure_board_order(spark, small):
    rows = jobs.departure_board(spark, small).collect()
    keys = [(r.fecha, r.horaUTC) for r in rows]
    assert keys == sorted(keys, reverse=True)


def test_board_matches_sql(spark, small):
    assert_same(jobs.departure_board(spark, small), av.DEPARTURE_BOARD_SQL, small)


def test_rejections_account_for_every_distinct_row(spark, odd):
    counts = {r.reason: r.n_rows for r in jobs.movement_rejections(spark, odd).collect()}
    distinct = jobs.stacked_extracts(spark, odd).distinct().count()
    assert sum(counts.values()) == distinct
    assert counts["kept"] == jobs.clean_flights(spark, odd).count()


def test_repeats_plus_distinct_equal_stacked(spark, odd):
    stacked = jobs.stacked_extracts(spark, odd)
    assert jobs.repeated_movements(spark, odd).count() + stacked.distinct().count() == stacked.count()


def test_numbering_has_no_gaps(spark, odd):
    idx = sorted(r.row_index for r in jobs.numbered_movements(spark, odd).select("row_index").collect())
    assert idx == list(range(len(idx)))


def test_distinct_counts_approx_within_bound(spark, small):
    from pyspark.sql import functions as F
    stacked = jobs.stacked_extracts(spark, small)
    approx = {r.variable: r.approx_n_distinct for r in jobs.movement_distinct_counts_approx(spark, small).collect()}
    exact = stacked.agg(*[F.countDistinct(c).alias(c) for c in stacked.columns]).first().asDict()
    for column, n in exact.items():
        assert abs(approx[column] - n) <= 0.05 * n + 1e-9, column


def test_passenger_profile_rank_error(spark, small):
    flights = jobs.clean_flights(spark, small)
    values = sorted(r.pasajeros for r in flights.select("pasajeros").collect())
    n = len(values)
    prof = jobs.passenger_profile_approx(spark, small).first()
    assert prof.n_rows == n
    assert abs(prof.mean_pasajeros - sum(values) / n) < 1e-9
    import bisect
    for q, name in [(0.01, "p01"), (0.05, "p05"), (0.25, "p25"), (0.5, "p50"),
                    (0.75, "p75"), (0.95, "p95"), (0.99, "p99")]:
        v = getattr(prof, name)
        assert v in set(values)
        assert bisect.bisect_left(values, v) <= (q + 0.01) * n
        assert bisect.bisect_right(values, v) >= (q - 0.01) * n


def test_edge_rows(spark):
    # Rows made up for the test: strict dates, lenient passenger counts, NULL
    # classification and repeats differing only in the quality grade.
    cols = av.MOVEMENT_COLUMNS
    base = ["AER", "EZE", "X", "M", "q"]

    def row(fecha, pas, cls="Domestico", grade="DEFINITIVO"):
        return (fecha, "10:00", "Regular", cls, "Despegue", *base[:2], "AIR", "M1", pas, grade)
    rows = [row("01/01/2021", "12.7"), row("01/01/2021", "12.7"), row("30/06/2022", "abc"),
            row("31/12/2020", "1"), row("01/07/2022", "1"), row("31/02/2021", "1"),
            row("1/2/2021", "1"), row("", "1"), row("02/01/2021", " 12"),
            row("02/01/2021", "", cls=None), row("03/01/2021", "-", cls="internacional"),
            row("04/01/2021", "7", grade="PROVISORIO"), row("04/01/2021", "7")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    out = sorted((str(r.fecha), r.pasajeros, r.clasificacion_de_vuelo)
                 for r in av.clean_flights(df).collect())
    assert out == [("2021-01-01", 12, "Domestico"), ("2021-01-02", 12, "Domestico"),
                   ("2021-01-03", 0, "internacional"),
                   ("2021-01-04", 7, "Domestico"), ("2021-01-04", 7, "Domestico"),
                   ("2022-06-30", 0, "Domestico")]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name,sql", [("airline_name_variants", av.AIRLINE_NAME_VARIANTS_SQL),
                                      ("airport_hourly_departures", av.AIRPORT_HOURLY_DEPARTURES_SQL),
                                      ("province_departures", av.PROVINCE_DEPARTURES_SQL),
                                      ("republished_movement_changes", av.REPUBLISHED_MOVEMENT_CHANGES_SQL)])
def test_added_queries(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder)


def test_name_key_joins_spellings(spark):
    # Airline names made up for the test.
    df = spark.createDataFrame([("LÍNEAS AÉREAS S.A.",), ("Líneas Aéreas SA",), ("OTHER",)], "aerolinea_nombre string")
    keys = [r.k for r in df.select(av.airline_name_key().alias("k")).collect()]
    assert keys[0] == keys[1] != keys[2]


def test_hour_of_day(spark):
    df = spark.createDataFrame([(t,) for t in ["7:05", "07:05", "23:59", "24:00", "7:5", "", None, "12:60"]],
                               "horaUTC string")
    assert [r.h for r in df.select(av.hour_of_day().alias("h")).collect()] == [7, 7, 23, None, None, None, None, None]


def _movements(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in av.MOVEMENT_COLUMNS))


def _move(fecha="10/01/2022", hora="10:00", tipo="Despegue", airport="AER", other="EZE",
          airline="AIR", aircraft="M1", pax="1", grade="DEFINITIVO"):
    return (fecha, hora, "Regular", "Domestico", tipo, airport, other, airline, aircraft, pax, grade)


def test_padded_and_unpadded_counts_become_equal_rows(spark):
    # Movements made up for the test.
    out = av.clean_flights(_movements(spark, [_move(pax="7"), _move(pax="07")])).collect()
    assert len(out) == 2 and out[0] == out[1] and out[0].pasajeros == 7


def test_empty_elevation_and_distance(spark):
    row = {c: "x" for c in av.AIRPORT_COLUMNS}
    row.update({"elev": "", "distancia_ref": "", "local": "AAA"})
    df = spark.createDataFrame([tuple(row[c] for c in av.AIRPORT_COLUMNS)],
                               ", ".join(f"{c} string" for c in av.AIRPORT_COLUMNS))
    r = av.clean_airports(df).first()
    assert r.elev is None and r.distancia_ref == 0.0
    assert dict(av.clean_airports(df).dtypes)["distancia_ref"] == "float"


def test_tie_at_the_cut_goes_to_the_smaller_name(spark):
    rows = [_move(airline=f"A{i:02d}", pax="5") for i in range(12)]
    names = [r.aerolinea_nombre for r in av.top_airlines(av.clean_flights(_movements(spark, rows))).collect()]
    assert names == [f"A{i:02d}" for i in range(10)]


def test_board_sorts_time_as_text(spark):
    rows = [_move(hora="9:00"), _move(hora="10:00")]
    airports = spark.createDataFrame([], av.AIRPORT_SCHEMA)
    board = av.departure_board(av.clean_flights(_movements(spark, rows)), airports).collect()
    assert [r.horaUTC for r in board] == ["9:00", "10:00"]
    assert all(r.ciudad_origen is None for r in board)


def test_reports_over_no_matching_rows(spark):
    flights = av.clean_flights(_movements(spark, [_move(tipo="Aterrizaje")]))
    assert av.departures_in_period(flights).first().total_vuelos == 0
    assert av.airline_passengers(flights).first().total_pasajeros is None


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_movements_are_not_held_in_memory_before_their_shuffle(spark, small, capsys):
    for job in (jobs.clean_flights, jobs.repeated_movements):
        scan = _plan(job(spark, small), capsys).split("Exchange")[-1]
        assert "Scan" in scan and "Aggregate" not in scan


def test_republished_movements_are_shuffled_and_sorted_once(spark, small, capsys):
    plan = _plan(jobs.republished_movement_changes(spark, small), capsys)
    assert plan.count("Exchange hashpartitioning(fecha") == plan.count("Exchange") - 1 == 1
    assert plan.count("- Sort [") == 1
