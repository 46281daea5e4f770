"""Plan checks: reports stay inside the JVM (no Python evaluation nodes), filters
reach the scan, and positional numbering is range-partitioned."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tidepool.jobs import arrays, aviation, characters, heart, rental


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    (aviation, "top_airlines"), (aviation, "departure_board"), (aviation, "flights_enriched"),
    (aviation, "unmatched_airport_codes"), (aviation, "repeated_movements"),
    (rental, "clean_rentals"), (rental, "states_fewest_rentals"),
    (characters, "character_status"), (characters, "character_frequencies"),
    (arrays, "embedding_label_sums"), (heart, "heart_gap_fill"),
]


@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_no_python_evaluation(spark, small, module, name):
    plan = _plan(getattr(module, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(spark, small):
    plan = _plan(aviation.top_airlines(spark, small))
    assert "PushedFilters: [IsNotNull(clasificacion_vuelo)" in plan or "IsNotNull(clasificacion_vuelo)" in plan
    assert "calidad_dato" in plan  # the distinct still needs every raw column


def test_dimension_is_broadcast(spark, small):
    assert "BroadcastHashJoin" in _plan(aviation.departure_board(spark, small))
    assert "BroadcastHashJoin" in _plan(rental.clean_rentals(spark, small))


def test_rental_scan_prunes_polygons(spark, small):
    plan = _plan(rental.clean_rentals(spark, small))
    assert "geo_shape" not in plan


def test_numbering_is_range_partitioned(spark, small):
    # The rows are partitioned before their checkpoint, so look at where they ended up.
    numbered = aviation.numbered_movements(spark, small)
    parts = (numbered.groupBy(F.spark_partition_id().alias("part"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("row_index").alias("low"), F.max("row_index").alias("high")).collect())
    assert len(parts) > 1
    assert all(p.high - p.low + 1 == p.n for p in parts)  # each task has one unbroken range
