"""Merging re-published movements and the standing reports, on rows made up for these tests
with results worked out by hand, and against DuckDB on the small tables."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest

from tests.conftest import assert_same
from tidepool.jobs import loads as jobs
from tidepool.operators.sets import replace_by_key
from tidepool.plans import aviation as av
from tidepool.plans import loads
from tidepool.plans.standing_reports import STANDING_REPORTS_SQL


def _move(day, passengers, grade="final", airline="ONE", kind="Domestico"):
    return (day, "10:00", "Regular", kind, "Despegue", "AER", None, airline, "M1", passengers, grade)


def test_a_later_extract_replaces_all_versions_of_a_movement(spark, scratch):
    root = tempfile.mkdtemp(prefix="merge-", dir=scratch)
    schema = ", ".join(f"{c} string" for c in av.MOVEMENT_COLUMNS)
    first = spark.createDataFrame([
        _move("05/01/2022", "10"), _move("05/01/2022", "11"),  # two versions
        _move("06/01/2022", "7", "draft"), _move("06/01/2022", "7"), _move("07/01/2022", "1", airline=None), _move("01/01/2020", "1")], schema)
    second = spark.createDataFrame([
        _move("05/01/2022", "12"), _move("05/01/2022", "12"), _move("05/01/2022", "13"),
        _move("07/01/2022", "2", airline=None), _move("08/01/2022", "x"), _move("08/01/2022", "3", kind="Internacional")], schema)
    expected = [(5, "ONE", 12), (5, "ONE", 13), (6, "ONE", 7), (7, None, 2), (8, "ONE", 0)]
    loads.merge_movements(spark, first, root)
    for _ in range(2):  # merging again changes nothing
        merged = loads.merge_movements(spark, second, root)
        assert merged.columns == av.FLIGHT_COLUMNS
        assert sorted((r.fecha.day, r.aerolinea_nombre, r.pasajeros) for r in merged.collect()) == expected
    assert date(2022, 1, 8) in {r.fecha for r in spark.table(loads.CURRENT_MOVEMENTS_TABLE).collect()}


def test_replacing_from_and_into_nothing(spark):
    rows, none = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string"), spark.createDataFrame([], "k int, v string")
    assert replace_by_key(rows, none, ["k"]).count() == 2
    assert replace_by_key(none, rows, ["k"]).count() == 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_merge_and_reports_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.merge_republished_movements(spark, folder), loads.MERGED_MOVEMENTS_SQL, folder)
    assert_same(jobs.loaded_table_reports(spark, folder), STANDING_REPORTS_SQL, folder)


def test_a_load_keeps_showing_its_own_rows(spark, scratch):
    root = tempfile.mkdtemp(prefix="pinned-", dir=scratch)
    first = loads.load_table(spark.range(3).toDF("n"), "aviacion_civil.pinned", root)
    loads.load_table(spark.range(5).toDF("n"), "aviacion_civil.pinned", root)
    assert (first.count(), spark.table("aviacion_civil.pinned").count()) == (3, 5)
