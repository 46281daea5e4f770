"""Column profiling: missing values, zeros, distinct counts, numeric summaries and
frequency tables, one output row per column (or per column and value).

Wide tables are unpivoted into (variable, value) rows so that every column is
profiled by the same aggregation, with values merged inside each task before any
shuffle. Text, integral and floating values travel in separate typed slots so
that numbers are compared by value and text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.columns import quoted
from tidepool.operators.order import running_sum

_INTEGRAL = ("tinyint", "smallint", "int", "bigint")
_FLOATING = ("float", "double")
QUANTILES = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)


def _slots(name: str, dtype: str) -> tuple[Column, Column, Column]:
    c = quoted(name)
    none_s, none_l, none_d = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("double")
    if dtype in _INTEGRAL:
        return none_s, c.cast("long"), none_d
    if dtype in _FLOATING:
        return none_s, none_l, F.nanvl(c.cast("double"), none_d)
    return c.cast("string"), none_l, none_d


def unpivot_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows of (variable, s, l, d): one per input row and column, the value in
    the slot of its type (text, integral, floating). NaN becomes NULL."""
    types = dict(df.dtypes)
    chosen = cols or df.columns
    entries = [F.struct(F.lit(c).alias("variable"), *[v.alias(k) for v, k in zip(_slots(c, types[c]), "sld")])
               for c in chosen]
    return df.select(F.inline(F.array(*entries)))


def _present(prefix: str = "") -> Column:
    return F.col(prefix + "s").isNotNull() | F.col(prefix + "l").isNotNull() | F.col(prefix + "d").isNotNull()


def _ordered(df: DataFrame, values: DataFrame, name_col: str = "variable") -> DataFrame:
    """Attach each column's position and sort the small result by it."""
    spark = df.sparkSession
    positions = spark.createDataFrame([(c, i) for i, c in enumerate(df.columns)],
                                      f"{name_col} string, __pos int")
    return (values.join(F.broadcast(positions), name_col, "right")
                  .orderBy("__pos").drop("__pos"))


def distinct_counts(df: DataFrame, cols: list[str] | None = None, approx: bool = False,
                    lg_k: int = 14, name: str = "n_distinct") -> DataFrame:
    """Number of distinct present values per column, one row per column.

    Exact counts go through a distinct on (variable, value). ``approx=True``
    builds one HyperLogLog sketch per column in a single pass instead (``lg_k``
    14 gives a relative standard error of about 0.8%); sketches are merged
    inside each task, so only one small sketch per task and column is shuffled."""
    chosen = cols or df.columns
    if approx:
        types = dict(df.dtypes)
        aggs = []
        for c in chosen:
            value = quoted(c)
            if types[c] in _FLOATING:
                # Sketches take text or integers: NaN is missing and -0.0 equals 0.0.
                value = F.nanvl(value, F.lit(None).cast(types[c]))
                value = F.when(value == 0, F.lit(0.0)).otherwise(value.cast("double")).cast("string")
            elif types[c] not in _INTEGRAL:
                value = value.cast("string")
            if types[c] not in _INTEGRAL:
                # The sketch skips empty text, which is a value here: prefix every text.
                value = F.concat(F.lit("v"), value)
            aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(c))
        wide = df.agg(*aggs)
        stacked = wide.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("variable"), F.col(f"`{c}`").cast("long").alias(name)) for c in chosen])))
        return stacked
    values = unpivot_values(df, chosen).where(_present()).distinct()
    counts = values.groupBy("variable").agg(F.count(F.lit(1)).alias(name))
    sub = df.select(*[quoted(c) for c in chosen])
    out = _ordered(sub, counts)
    return out.select("variable", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))


def profile_columns(df: DataFrame) -> DataFrame:
    """Health report per column: variable, dtype, n_missing, p_missing, n_zero,
    p_zero, n_distinct. Missing means NULL, or NaN in floating columns; zeros
    are counted in numeric columns only; shares are of all rows."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(df.columns):
        col = quoted(c)
        missing = col.isNull() | F.isnan(col) if types[c] in _FLOATING else col.isNull()
        aggs.append(F.count_if(missing).alias(f"__m{i}"))
        zero = (col == 0) if (types[c] in _INTEGRAL or types[c] in _FLOATING) else F.lit(False)
        aggs.append(F.count_if(F.coalesce(zero, F.lit(False))).alias(f"__z{i}"))
    wide = df.agg(*aggs)
    rows = wide.select(F.col("__n"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.lit(types[c]).alias("dtype"),
                 F.col(f"__m{i}").alias("n_missing"), F.col(f"__z{i}").alias("n_zero"))
        for i, c in enumerate(df.columns)])))
    rows = rows.select("variable", "dtype", "n_missing",
                       F.try_divide(F.col("n_missing"), F.col("__n")).cast("double").alias("p_missing"),
                       "n_zero",
                       F.try_divide(F.col("n_zero"), F.col("__n")).cast("double").alias("p_zero"))
    distinct = distinct_counts(df)
    return _ordered(df, rows.join(distinct, "variable"))


def profile_numeric(df: DataFrame, cols: list[str] | None = None, approx: bool = False,
                    quantiles: tuple[float, ...] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Summary statistics per numeric column: variable, mean, std_dev (sample),
    variation_coef, and percentiles p01 ... p99 with linear interpolation.

    Exact percentiles never gather a column's values in one task: values are
    counted per distinct value, cumulative counts come from a distributed
    running sum, and each requested rank is looked up in those ranges.
    ``approx=True`` uses ``percentile_approx`` instead."""
    types = dict(df.dtypes)
    chosen = [c for c in (cols or df.columns) if types[c] in _INTEGRAL + _FLOATING]
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    values = (unpivot_values(df, chosen)
              .select("variable", F.coalesce(F.col("d"), F.col("l").cast("double")).alias("value")))
    stats = values.groupBy("variable").agg(
        F.count("value").alias("__k"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std_dev"))
    stats = stats.withColumn("variation_coef", F.try_divide(F.col("std_dev"), F.col("mean")))
    present = values.where(F.col("value").isNotNull())
    if approx:
        pct = present.groupBy("variable").agg(
            F.percentile_approx("value", list(quantiles), accuracy).alias("__p"))
        pct = pct.select("variable", *[F.col("__p")[i].alias(n) for i, n in enumerate(names)])
    else:
        pct = _exact_percentiles(present, stats, quantiles, names)
    out = stats.join(pct, "variable", "left")
    out = out.select("variable", "mean", "std_dev", "variation_coef", *names)
    return _ordered(df.select(*[quoted(c) for c in chosen]), out)


def _exact_percentiles(present: DataFrame, stats: DataFrame, quantiles, names) -> DataFrame:
    counted = present.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("__c"))
    cumulative = running_sum(counted, "__c", [F.col("value").asc()], "__upto", ["variable"])
    ranges = cumulative.withColumn("__from", F.col("__upto") - F.col("__c"))
    # Ranks needed: floor(h) and floor(h) + 1 for h = (k - 1) q, per column.
    wanted = stats.where(F.col("__k") > 0).select(
        "variable", F.inline(F.array(*[
            F.struct(F.lit(i).alias("__q"), ((F.col("__k") - 1) * F.lit(q)).alias("__h"))
            for i, q in enumerate(quantiles)])))
    wanted = wanted.select("variable", "__q", "__h", F.floor("__h").alias("__lo"),
                           (F.floor("__h") + 1).alias("__hi"))
    ranks = wanted.select("variable", "__q", "__h", F.explode(F.array(
        F.struct(F.lit(0).alias("__side"), F.col("__lo").alias("__rank")),
        F.struct(F.lit(1).alias("__side"), F.col("__hi").alias("__rank")))).alias("__r"))
    ranks = ranks.select(F.col("variable").alias("__var"), "__q", "__h", "__r.__side", "__r.__rank")
    hit = ranges.join(F.broadcast(ranks),
                      (F.col("variable") == F.col("__var")) & (F.col("__rank") >= F.col("__from"))
                      & (F.col("__rank") < F.col("__upto")), "inner")
    hit = hit.select("variable", "__q", "__h", "__side", "value")
    sides = hit.groupBy("variable", "__q", "__h").agg(
        F.max(F.when(F.col("__side") == 0, F.col("value"))).alias("__x0"),
        F.max(F.when(F.col("__side") == 1, F.col("value"))).alias("__x1"))
    frac = F.col("__h") - F.floor("__h")
    interp = F.when(frac == 0, F.col("__x0")).otherwise(
        F.col("__x0") + frac * (F.coalesce(F.col("__x1"), F.col("__x0")) - F.col("__x0")))
    per_q = sides.select("variable", "__q", interp.alias("__v"))
    return per_q.groupBy("variable").agg(*[
        F.max(F.when(F.col("__q") == i, F.col("__v"))).alias(n) for i, n in enumerate(names)])


def frequencies(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Frequency table of text columns: variable, value, frequency, share of the
    column's present values, and cumulative_share running by frequency
    descending, then value ascending. The running share is a distributed
    running sum, so a column with many distinct values is not held by one task."""
    types = dict(df.dtypes)
    chosen = [c for c in (cols or df.columns) if types[c] == "string"]
    values = unpivot_values(df, chosen).where(F.col("s").isNotNull()).select("variable", F.col("s").alias("value"))
    counted = values.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("frequency"))
    totals = counted.groupBy("variable").agg(F.sum("frequency").alias("__total"))
    running = running_sum(counted, "frequency", [F.col("frequency").desc(), F.col("value").asc()],
                          "__running", ["variable"])
    out = running.join(F.broadcast(totals), "variable")
    return out.select("variable", "value", "frequency",
                      (F.col("frequency") / F.col("__total")).alias("share"),
                      (F.col("__running") / F.col("__total")).alias("cumulative_share"))
