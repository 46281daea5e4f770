"""Hot keys: a third of all rows share one value (or are copies of one row).
Results stay exact and the work is still spread over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidepool.operators import aggregate, order


def _skewed(spark, n=3000):
    # Rows made up for the test: every third row is a copy of one hot row.
    rows = [("hot", 1) if i % 3 == 0 else (f"k{i % 97}", i) for i in range(n)]
    return spark.createDataFrame(rows, "k string, v int").repartition(6)


def test_numbering_spreads_identical_rows(spark):
    df = _skewed(spark)
    numbered, offsets = order.numbered_partitions(df, [order.sort_key("k"), order.sort_key("v")],
                                                  partitions=6)
    sizes = [r["__n"] for r in offsets.collect()]
    assert sum(sizes) == 3000
    assert max(sizes) < 0.5 * 3000  # the hot third does not land in one task
    idx = sorted(r.row_index for r in numbered.select("row_index").collect())
    assert idx == list(range(3000))


def test_surplus_copies_of_a_hot_row_come_from_many_tasks(spark):
    df = _skewed(spark)
    extra = aggregate.duplicate_rows(df)
    assert extra.where("k = 'hot'").count() == 999
    assert extra.count() == df.count() - df.distinct().count()
    counted = df.groupBy("k", "v").agg((F.count(F.lit(1)) - 1).alias("n")).where("n > 0")
    spread = aggregate.replicate(counted, "n", chunk=100, partitions=8)
    tasks = spread.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_running_sum_over_a_hot_group(spark):
    df = _skewed(spark).withColumn("one", F.lit(1))
    out = order.running_sum(df, "one", [F.col("v").asc()], "rs", ["k"], partitions=6)
    hot = sorted(r.rs for r in out.where("k = 'hot'").collect())
    assert hot == list(range(1, 1001))


def test_numbers_and_sums_stay_exact_on_many_rows(spark):
    # Enough rows for sampled range boundaries, a column outside the sort keys, no reused exchange.
    n = 1_000_000
    df = spark.range(n).select(F.xxhash64("id").alias("key"), F.col("id").alias("other"), F.lit(1).alias("one"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = order.with_row_index(df, [F.col("key").asc()])
        assert numbered.agg(F.countDistinct("row_index"), F.min("row_index"), F.max("row_index")).first()[:] == (n, 0, n - 1)
        sums = order.running_sum(df, "one", [F.col("key").asc()], "upto")
        assert sums.agg(F.countDistinct("upto"), F.max("upto")).first()[:] == (n, n)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
