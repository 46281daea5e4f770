"""Folder-shaped extracts, text edge cases, and republished movements counted by hand."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from tidepool.functions.casts import decimal_to_float, integer_part, round_half_up_int
from tidepool.plans import aviation, loads
from tidepool.sources.delimited import read_delimited, write_delimited
from tidepool.streaming.movements import run_daily_traffic_stream, run_flight_stream


def _landing(spark, small, scratch, as_folder: bool) -> str:
    landing = os.path.join(scratch, uuid.uuid4().hex)
    for year in (2021, 2022):
        raw = spark.read.parquet(f"{small}/movements_{year}.parquet")
        target = f"{landing}/movements_{year}.parquet"
        if as_folder:
            raw.repartition(3).write.parquet(target)
        else:
            os.makedirs(landing, exist_ok=True)
            os.symlink(f"{small}/movements_{year}.parquet", target)
    return landing


def test_extracts_may_be_folders_of_part_files(spark, small, scratch):
    results = []
    for as_folder in (False, True):
        landing = _landing(spark, small, scratch, as_folder)
        files = [f"{landing}/movements_{y}.parquet" for y in (2021, 2022)]
        work = os.path.join(scratch, uuid.uuid4().hex)
        found = [run_flight_stream(spark, landing, f"{work}/flights", f"{work}/a").count(),
                 run_daily_traffic_stream(spark, landing, f"{work}/daily", f"{work}/b").count()]
        for ingest in (loads.ingest_replace, loads.ingest_append):
            zone = ingest(spark, files, f"{work}/{ingest.__name__}", aviation.MOVEMENT_COLUMNS)
            found.append(sorted(map(tuple, zone.groupBy("source_file").count().collect())))
        results.append(found)
    assert results[0] == results[1]
    assert results[0][0] > 0 and [name for name, _ in results[0][2]] == ["movements_2021", "movements_2022"]


def test_numbers_followed_by_a_line_break_are_not_numbers(spark):
    df = spark.createDataFrame([("12\n",), ("12\r",), (" 12 ",)], "t string")
    got = df.select(integer_part("t"), decimal_to_float("t"), round_half_up_int("t")).collect()
    assert [tuple(r) for r in got] == [(None,) * 3, (None,) * 3, (12, 12.0, 12)]


ODD_TEXTS = ["\\N", "a\r\nb", "\n", "\\n", "\\", "\\bn", "", None, ' "x", y ', ","]


def test_delimited_table_returns_every_text(spark, scratch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "i int, t string").coalesce(1)
    back = loads.delimited_round_trip(df, "odd_texts", "i int, t string", os.path.join(scratch, uuid.uuid4().hex))
    assert [r.t for r in back.orderBy("i").collect()] == ODD_TEXTS


def test_csv_export_keeps_line_breaks(spark, scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    write_delimited(spark.createDataFrame([("a\nb", "c")], "x string, y string"), path)
    assert [tuple(r) for r in read_delimited(spark, path, multi_line=True).collect()] == [("a\nb", "c")]


def test_republished_movements_by_hand(spark):
    def row(time, passengers, grade, airport="EZE"):
        values = dict.fromkeys(aviation.MOVEMENT_COLUMNS, "x") | {
            "fecha": "05/11/2021", "hora_utc": time, "pasajeros": passengers, "calidad_dato": grade, "aeropuerto": airport}
        return tuple(values[c] for c in aviation.MOVEMENT_COLUMNS)

    schema = ", ".join(f"{c} string" for c in aviation.MOVEMENT_COLUMNS)
    first = [row("10:00", "5", "P"), row("10:00", "5", "P"), row("11:00", "5", "P", None), row("12:00", "1", "P"), row("12:00", "2", "P"), row("13:00", "9", "P")]
    second = [row("10:00", "5", "P"),                             # the same row again
              row("11:00", "5", "D", None),                       # another grade, airport missing
              row("12:00", "2", "D"), row("12:00", "3", "P"),     # one passenger count known, one new
              row("14:00", "1", "P")]                             # a movement of its own
    got = aviation.republished_movement_changes(spark.createDataFrame(first, schema), spark.createDataFrame(second, schema))
    assert {(r.status, r.n_rows) for r in got.collect()} == {("unchanged", 1), ("re_graded", 2), ("corrected", 1)}
    assert got.where(F.col("month") == "2021-11-01").count() == 3
