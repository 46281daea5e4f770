"""Operators on small frames built here (with odd rows), checked against
hand-computed or brute-force results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidepool.functions import add, at, concat_label, dims, flatten, pack, reshape, span
from tidepool.functions.casts import decimal_to_float, integer_part, parse_day_first_date, round_half_up_int
from tidepool.operators import aggregate, columns, filters, missing, order, profile, sets


@pytest.fixture(scope="module")
def people(spark):
    rows = [("Ann", 150.0, "brown", 3), ("Bob", None, None, 1), ("Cy", 230.0, "black", None),
            ("Ann", 150.0, "brown", 3), ("Dee", float("nan"), "", 0)]
    return spark.createDataFrame(rows, "name string, height double, hair string, kids int")


def test_lenient_casts(spark):
    texts = ["12", "12.7", " 12", "-3.9", "+5", ".5", "5.", "abc", "N/D", "-", "", None, "1e3", "NaN", "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(integer_part("t"), decimal_to_float("t"), round_half_up_int("t")).collect()]
    assert [g[0] for g in got] == [12, 12, 12, -3, 5, 0, 5, None, None, None, None, None, None, None, None]
    assert got[1][1] == 12.7 and got[12][1] is None and got[13][1] is None
    assert [g[2] for g in got[:7]] == [12, 13, 12, -4, 5, 1, 5]


def test_strict_dates(spark):
    texts = ["01/01/2021", "30/06/2022", "31/02/2021", "1/2/2021", "", None, "2021-01-01", "29/02/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first_date("t").cast("string")).collect()]
    assert got == ["2021-01-01", "2022-06-30", None, None, None, None, None, "2024-02-29"]


def test_column_operators(spark, people):
    assert columns.select_at(people, 1).columns == ["height"]
    assert columns.select_at(people, 0, 2).columns == ["name", "height"]
    dotted = people.toDF("a.b", "c d", "e", "f")
    assert columns.normalize_names(dotted).columns == ["a_b", "c_d", "e", "f"]
    assert columns.shorten_names(columns.normalize_names(dotted), 1, ["a_b"]).columns == ["b", "c_d", "e", "f"]
    assert columns.drop_columns(dotted, "a.b").columns == ["c d", "e", "f"]
    assert columns.select_columns(dotted, "a.b").count() == 5
    with pytest.raises(ValueError):
        columns.rename(people, {"name": "hair"})
    with pytest.raises(ValueError):
        columns.rename(people, {"missing": "x"})
    # Spark orders NaN above every number, so missing values become NULL first.
    flagged = columns.with_flag(missing.nan_to_null(people), "tall", F.col("height") > 200)
    assert [r.tall for r in flagged.collect()] == [False, False, True, False, False]
    upd = columns.update_where(people, F.col("name") == "Ann", "kids", 9)
    assert [r.kids for r in upd.collect()] == [9, 1, None, 9, 0]
    assert dict(upd.dtypes)["kids"] == "int"


def test_filters(spark, people):
    assert filters.keep(people, "name", "Ann").count() == 2
    assert filters.exclude(people, "hair", "brown").count() == 2  # NULL is dropped too
    assert filters.keep_any(people, "name", ["Bob", "Cy"]).count() == 2
    assert filters.where(missing.nan_to_null(people), "height < 160 OR height > 220").count() == 3
    assert filters.missing_rows(people, "height").count() == 2  # NULL and NaN
    assert filters.present_rows(people, "height").count() == 3
    assert filters.missing_rows(people, "hair").count() == 1


def test_missing_values(spark, people):
    assert missing.drop_missing(people).count() == 2
    assert missing.drop_missing(people, ["hair"]).count() == 4
    filled = missing.fill_missing(people, {"height": 1.0, "hair": "none"})
    assert [r.height for r in filled.collect()] == [150.0, 1.0, 230.0, 150.0, 1.0]
    nulls = missing.nan_to_null(people)
    assert nulls.where(F.isnan("height")).count() == 0 and nulls.where("height IS NULL").count() == 2
    zero = missing.fill_zero(people, "kids")
    assert [r.kids for r in zero.collect()] == [3, 1, 0, 3, 0]
    imputed = missing.impute_mean(people, "height", "kids")
    means = [r for r in imputed.collect()]
    assert means[1].height == pytest.approx((150 + 230 + 150) / 3)
    assert means[2].kids == pytest.approx(7 / 4)


def test_aggregates(spark, people):
    assert aggregate.count_by(people).first()[0] == 5
    assert {r.name: r["count"] for r in aggregate.count_by(people, "name").collect()}["Ann"] == 2
    assert aggregate.sum_by(people, "kids").first()[0] == 7
    assert aggregate.column_means(people).columns == ["mean_height", "mean_kids"]
    assert aggregate.column_maxima(people).first().hair == "brown"
    assert aggregate.shape(people).first().asDict() == {"n_rows": 5, "n_columns": 4}
    assert aggregate.distinct_rows(people).count() == 4
    dup = aggregate.duplicate_rows(people).collect()
    assert len(dup) == 1 and dup[0].name == "Ann"


def test_profiles(spark, people):
    status = {r.variable: r for r in profile.profile_columns(people).collect()}
    assert status["height"].n_missing == 2 and status["height"].n_distinct == 2
    assert status["kids"].n_zero == 1 and status["hair"].n_zero == 0
    assert status["hair"].n_distinct == 3  # '' counts as a value
    counts = {r.variable: r.n_distinct for r in profile.distinct_counts(people, approx=True).collect()}
    assert counts == {"name": 4, "height": 2, "hair": 3, "kids": 3}
    numeric = {r.variable: r for r in profile.profile_numeric(people).collect()}
    assert numeric["kids"].p50 == pytest.approx(2.0)
    assert numeric["kids"].p25 == pytest.approx(0.75)
    approx = {r.variable: r for r in profile.profile_numeric(people, approx=True).collect()}
    assert approx["kids"].p50 in (1.0, 3.0)
    freq = {(r.variable, r.value): r for r in profile.frequencies(people, ["hair"]).collect()}
    assert freq[("hair", "brown")].frequency == 2 and freq[("hair", "brown")].cumulative_share == pytest.approx(0.5)
    assert max(r.cumulative_share for r in freq.values()) == pytest.approx(1.0)


def test_ordering(spark):
    rows = [(i, f"k{i % 7}", None if i % 5 == 0 else float(i % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, k string, v double")
    by = [order.sort_key("v"), order.sort_key("id")]
    expected = sorted(rows, key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[0]))
    numbered = order.with_row_index(df, by, partitions=5).orderBy("row_index").collect()
    assert [r.id for r in numbered] == [r[0] for r in expected]
    assert [r.row_index for r in numbered] == list(range(200))
    shallow = order.slice_rows(df, by, 10, 15).orderBy("position").collect()
    assert [r.id for r in shallow] == [r[0] for r in expected[10:15]]
    deep = order.slice_rows(df.repartition(3), by, 150, 10_005).orderBy("position").collect()
    assert [r.id for r in deep] == [r[0] for r in expected[150:]]
    assert order.row_at(df, by, 300).count() == 0
    assert order.row_at(df, by, 7, ["id"]).first().id == expected[7][0]
    for start, stop in ((0, 3), (30, 75), (150, 10_005), (199, 200), (300, 310)):
        part = order.slice_within(df, "v", by, lambda n: (F.lit(start), F.lit(stop))).orderBy("position").collect()
        assert [(r.position, r.id) for r in part] == [(i, r[0]) for i, r in enumerate(expected)][start:stop]
    middle = order.slice_within(df, "v", by, lambda n: (F.floor(n / 2), F.floor(n / 2) + 1))
    assert [r.position for r in middle.collect()] == [100]
    assert order.slice_within(df.limit(0), "v", by, lambda n: (F.lit(0), n)).count() == 0
    assert [r.id for r in order.head(df, by, 3).collect()] == [r[0] for r in expected[:3]]
    assert [r.id for r in order.tail(df, ["v", "id"], 3).collect()] == [r[0] for r in expected[-3:]]
    top = order.top_k(df.where("v IS NOT NULL"), "v", 3, ["id"]).collect()
    brute = sorted((r for r in rows if r[2] is not None), key=lambda r: (-r[2], r[0]))[:3]
    assert [r.id for r in top] == [r[0] for r in brute]
    bottom = order.bottom_k(df, "v", 2, ["id"]).collect()
    assert [r.v for r in bottom] == [0.0, 0.0]
    running = order.running_sum(df.withColumn("one", F.lit(1)), "one", [F.col("id").asc()], "rs", ["k"], partitions=4)
    got = {r.id: r.rs for r in running.collect()}
    assert all(got[i] == i // 7 + 1 for i in range(200))


def test_sets(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    b = spark.createDataFrame([(1, "x"), (2, None)], "c int, d string")
    assert sets.combine(a, b).columns == ["a", "b"] and sets.combine(a, b).count() == 4
    assert sets.combine(a, b, distinct=True).count() == 2
    with pytest.raises(ValueError):
        sets.combine(a, b.select("c"))


def test_arrays(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 5.0, 6.0], [1.0, 1.0]), (None, [1.0]), ([1.0, None], [1.0, 2.0])],
                               "v array<double>, w array<double>")
    out = df.select(reshape("v", 2, 3).alias("m"), add("w", "w").alias("s"), at("v", 5).alias("e"),
                    span("v", 1, 3).alias("p"), *dims(reshape("v", 2, 3), 2)).collect()
    assert out[0].m == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]] and out[1].m is None and out[2].m is None
    assert out[0].s == [2.0, 2.0] and out[2].s[1] == 4.0
    assert out[0].e == 6.0 and out[2].e is None
    assert out[0].p == [2.0, 3.0] and out[1].p is None and out[2].p == [None]
    flat = df.select(flatten(reshape("v", 2, 3)).alias("f")).first().f
    assert flat == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    mismatch = df.select(add("v", "w").alias("x")).first().x
    assert mismatch is None
    cube = df.select(pack([[F.lit(1), F.lit(2)]]).alias("c")).first().c
    assert cube == [[[1, 2]]]


def test_label_nulls(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    got = [r[0] for r in df.select(concat_label("L: ", F.col("x"), " / ", F.col("y"))).collect()]
    assert got == ["L: a / b", None]
    assert not math.isnan(0.0)


@pytest.mark.parametrize("policy", ["LEGACY", "EXCEPTION"])
def test_strict_dates_under_other_parser_policies(spark, policy):
    df = spark.createDataFrame([("31/02/2021",), ("28/02/2021",), ("07/3/2021",)], "t string")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
    try:
        got = [r[0] for r in df.select(parse_day_first_date("t").cast("string")).collect()]
    finally:
        spark.conf.unset("spark.sql.legacy.timeParserPolicy")
    assert got == [None, "2021-02-28", None]
