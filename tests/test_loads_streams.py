"""Loads, raw zones, delimited storage and streaming jobs: results, reruns and
restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from tests.conftest import assert_same
from tidepool.jobs import characters as char_jobs
from tidepool.jobs import loads as jobs
from tidepool.jobs import streams
from tidepool.plans import aviation as av
from tidepool.plans import characters as ch
from tidepool.plans import loads
from tidepool.sources.tables import MissingColumnsError
from tidepool.streaming import movements


def _landing(scratch: str, source: str, names: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    for n in names:
        shutil.copy(os.path.join(source, f"{n}.parquet"), os.path.join(folder, f"{n}.parquet"))
    return folder


def test_aviation_load_replaces_on_rerun(spark, odd):
    first = jobs.aviation_load(spark, odd)
    assert_same(first, loads.AVIATION_LOAD_SQL, odd)
    again = jobs.aviation_load(spark, odd)
    assert_same(again, loads.AVIATION_LOAD_SQL, odd)
    assert_same(spark.table(loads.AIRPORT_TABLE), av.CLEAN_AIRPORTS_SQL, odd)


def test_missing_header_fails_before_writing(spark, scratch, small):
    import pyarrow.parquet as pq
    folder = _landing(scratch, small, ["movements_2022", "airport_details"])
    table = pq.read_table(os.path.join(small, "movements_2021.parquet")).drop(["pasajeros"])
    pq.write_table(table, os.path.join(folder, "movements_2021.parquet"))
    before = spark.catalog.tableExists(loads.MOVEMENT_TABLE) and spark.table(loads.MOVEMENT_TABLE).inputFiles()
    with pytest.raises(MissingColumnsError):
        jobs.aviation_load(spark, folder)
    after = spark.catalog.tableExists(loads.MOVEMENT_TABLE) and spark.table(loads.MOVEMENT_TABLE).inputFiles()
    assert before == after


def test_rental_load(spark, odd):
    assert_same(jobs.rental_load(spark, odd), loads.RENTAL_LOAD_SQL, odd)
    assert_same(jobs.rental_load(spark, odd), loads.RENTAL_LOAD_SQL, odd)


def test_ingest_replaces_zone(spark, odd):
    assert_same(jobs.ingest_movement_files(spark, odd), loads.INGEST_MOVEMENT_FILES_SQL, odd)
    assert_same(jobs.ingest_movement_files(spark, odd), loads.INGEST_MOVEMENT_FILES_SQL, odd)


def test_append_skips_loaded_files_and_partial_writes(spark, scratch, odd):
    landing = _landing(scratch, odd, ["movements_2021"])
    zone = os.path.join(scratch, "zones", os.path.basename(landing))
    first_file = os.path.join(landing, "movements_2021.parquet")
    first = loads.ingest_append(spark, [first_file], zone, av.MOVEMENT_COLUMNS)
    assert first.count() == spark.read.parquet(first_file).count()
    # A run that stopped while writing leaves only a hidden staging folder.
    spark.read.parquet(first_file).write.parquet(os.path.join(zone, "_staging-stopped", "source_file=movements_2022"))
    shutil.copy(os.path.join(odd, "movements_2022.parquet"), os.path.join(landing, "movements_2022.parquet"))
    files = [first_file, os.path.join(landing, "movements_2022.parquet")]
    loads.ingest_append(spark, files, zone, av.MOVEMENT_COLUMNS)
    # The same file name delivered again adds nothing.
    final = loads.ingest_append(spark, files + [os.path.join(landing, "movements_2022.parquet")], zone,
                                av.MOVEMENT_COLUMNS)
    assert_same(final, loads.INGEST_MOVEMENT_FILES_SQL, odd)


def test_landed_files_are_written_without_sorting_them(spark, scratch, small, monkeypatch):
    # A partitioned write sorts all rows of a task in memory. The file's name is made up for the test.
    monkeypatch.delattr("pyspark.sql.DataFrameWriter.partitionBy")
    landing = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    landed = os.path.join(landing, "été 2021=a.parquet")
    shutil.copy(os.path.join(small, "movements_2021.parquet"), landed)
    n = spark.read.parquet(landed).count()
    for ingest in (loads.ingest_replace, loads.ingest_append):
        out = ingest(spark, [landed], os.path.join(landing, ingest.__name__), av.MOVEMENT_COLUMNS)
        assert [tuple(r) for r in out.groupBy("source_file").count().collect()] == [("été 2021=a", n)]


def test_append_job_matches_ingest(spark, odd):
    assert_same(jobs.append_movement_files(spark, odd), loads.INGEST_MOVEMENT_FILES_SQL, odd)
    assert_same(jobs.append_movement_files(spark, odd), loads.INGEST_MOVEMENT_FILES_SQL, odd)


def test_airport_table_delimited(spark, odd):
    assert_same(jobs.airport_table_delimited(spark, odd), loads.AIRPORT_TABLE_DELIMITED_SQL, odd)


def test_delimited_round_trip_keeps_awkward_text(spark):
    # Values made up for the test: commas, quotes, blanks, spaces and NULLs.
    rows = [("a, b", '"q"', 1.5), ("", None, None), ("  pad  ", "x\ny", -0.25), (None, "", 3.0)]
    df = spark.createDataFrame(rows, "s string, t string, f float")
    back = loads.delimited_round_trip(df, "tmp_db.awkward", "s string, t string, f float")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_export_reads_back(spark, odd):
    assert_same(char_jobs.colour_pairs_csv_export(spark, odd), ch.COLOUR_PAIRS_DISTINCT_SQL, odd)


def test_flight_stream_resumes_after_restart(spark, scratch, odd):
    landing = _landing(scratch, odd, ["movements_2021"])
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    movements.run_flight_stream(spark, landing, f"{base}/table", f"{base}/ck")
    shutil.copy(os.path.join(odd, "movements_2022.parquet"), os.path.join(landing, "movements_2022.parquet"))
    out = movements.run_flight_stream(spark, landing, f"{base}/table", f"{base}/ck")
    assert_same(out, av.CLEAN_FLIGHTS_SQL, odd)
    again = movements.run_flight_stream(spark, landing, f"{base}/table", f"{base}/ck")
    assert_same(again, av.CLEAN_FLIGHTS_SQL, odd)


def test_daily_traffic_stream_resumes_after_restart(spark, scratch, odd):
    landing = _landing(scratch, odd, ["movements_2022"])
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    movements.run_daily_traffic_stream(spark, landing, f"{base}/table", f"{base}/ck")
    shutil.copy(os.path.join(odd, "movements_2021.parquet"), os.path.join(landing, "movements_2021.parquet"))
    out = movements.run_daily_traffic_stream(spark, landing, f"{base}/table", f"{base}/ck")
    sql = f"SELECT * FROM ({av.AIRPORT_DAILY_TRAFFIC_SQL}) WHERE tipo_de_movimiento = 'Despegue'"
    assert_same(out, sql, odd)


def test_stream_jobs_match_batch(spark, small):
    assert_same(streams.flight_stream_load(spark, small), av.CLEAN_FLIGHTS_SQL, small)
    sql = f"SELECT * FROM ({av.AIRPORT_DAILY_TRAFFIC_SQL}) WHERE tipo_de_movimiento = 'Despegue'"
    assert_same(streams.airport_daily_traffic_stream(spark, small), sql, small)


def test_ingest_delimited_landed_files(spark, scratch, small):
    import duckdb
    landing = tempfile.mkdtemp(prefix="csv-landing-", dir=scratch)
    for name in loads.MOVEMENT_FILES:
        duckdb.execute(f"COPY (SELECT * FROM read_parquet('{os.path.join(small, name + '.parquet')}')) "
                       f"TO '{os.path.join(landing, name + '.csv')}' (HEADER, DELIMITER ';')")
    files = [os.path.join(landing, f"{n}.csv") for n in loads.MOVEMENT_FILES]
    zone = os.path.join(scratch, "csv-zone", os.path.basename(landing))
    out = loads.ingest_replace(spark, files, zone, av.MOVEMENT_COLUMNS, fmt="csv")
    assert out.count() == sum(spark.read.parquet(os.path.join(small, f"{n}.parquet")).count()
                              for n in loads.MOVEMENT_FILES)
    assert {r.source_file for r in out.select("source_file").distinct().collect()} == set(loads.MOVEMENT_FILES)


def test_reports_run_on_the_loaded_table(spark, small):
    jobs.aviation_load(spark, small)
    spark.sql(f"DROP TABLE {loads.MOVEMENT_TABLE}")  # as in a new session: only the files remain
    table = loads.read_loaded_table(spark, loads.MOVEMENT_TABLE)
    assert_same(av.top_airlines(table), av.TOP_AIRLINES_SQL, small, ordered=True)


def test_streams_before_any_file_lands(spark, scratch):
    landing = tempfile.mkdtemp(prefix="empty-landing-", dir=scratch)
    base = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    assert movements.run_flight_stream(spark, landing, f"{base}/t1", f"{base}/c1").count() == 0
    assert movements.run_daily_traffic_stream(spark, landing, f"{base}/t2", f"{base}/c2").count() == 0
