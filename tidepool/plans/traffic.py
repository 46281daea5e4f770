"""Airport traffic over time: busiest hours, days without reports, and flights that only one side reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.casts import parse_day_first_date
from tidepool.plans import aviation as av

DAY_MINUTES = 24 * 60
LANDING = "Aterrizaje"


def minute_of_day(column: str = "horaUTC") -> Column:
    """Minutes since midnight of a clock time (``7:05`` is 425); NULL for other text."""
    return av.hour_of_day(column) * 60 + F.regexp_extract(F.col(column), r":([0-9]{2})$", 1).try_cast("int")


def airport_peak_hour(flights: DataFrame, span: int = 60) -> DataFrame:
    """Each airport's busiest ``span`` minutes in a row, midnight or not: its movements
    with a clock time, the most in any span, and when the first movement of that span
    took place (of the earliest one, if several are as busy).

    Movements are counted per minute first. Spans are then summed day by day, each day
    with the first minutes of the next, so that the time line of a busy airport is
    dealt among many tasks."""
    minute = F.unix_date("fecha").cast("long") * DAY_MINUTES + minute_of_day()
    per_minute = (flights.where(F.col("aeropuerto").isNotNull()).groupBy("aeropuerto", minute.alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n")).where(F.col("minute").isNotNull()))
    day = F.floor(F.col("minute") / DAY_MINUTES)
    first_of_next = F.col("minute") - day * DAY_MINUTES < span - 1
    parts = per_minute.select("aeropuerto", "minute", "n", day.alias("day"),
                              F.explode(F.when(first_of_next, F.array(day, day - 1)).otherwise(F.array(day))).alias("part"))
    ahead = Window.partitionBy("aeropuerto", "part").orderBy("minute").rangeBetween(0, span - 1)
    spans = parts.withColumn("in_span", F.sum("n").over(ahead)).where(F.col("part") == F.col("day"))
    peaks = spans.groupBy("aeropuerto").agg(
        F.sum("n").alias("n_movements"), F.max(F.struct("in_span", (-F.col("minute")).alias("earlier"))).alias("peak"))
    at = -F.col("peak.earlier")
    clock = F.format_string("%02d:%02d", F.floor(at % DAY_MINUTES / 60), at % 60)
    return peaks.select("aeropuerto", "n_movements", F.col("peak.in_span").alias("peak_movements"),
                        F.date_from_unix_date(F.floor(at / DAY_MINUTES).cast("int")).alias("peak_date"), clock.alias("peak_time"))


def airport_silent_periods(*extracts: DataFrame, start: str = av.STUDY_START, end: str = av.STUDY_END) -> DataFrame:
    """For each airport, the unbroken stretches of days of the period on which neither extract has
    a movement of it, international ones included. An airport has one row per day at most when its
    days are put in order."""
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    seen = (av.stack_extracts(*extracts).select("aeropuerto", parse_day_first_date("fecha").alias("day"))
            .where(F.col("aeropuerto").isNotNull() & F.col("day").between(first, last)).distinct())
    closed = seen.unionAll(seen.select("aeropuerto", F.date_add(last, 1)).distinct())
    before = F.lag("day").over(Window.partitionBy("aeropuerto").orderBy("day"))
    gaps = closed.select("aeropuerto", F.coalesce(F.date_add(before, 1), first).alias("first_day"), F.date_sub("day", 1).alias("last_day"))
    n_days = F.date_diff("last_day", "first_day") + 1
    return gaps.withColumn("n_days", n_days).where(F.col("n_days") > 0)


def one_sided_flights(flights: DataFrame) -> DataFrame:
    """Days and routes whose two airports reported different numbers of flights. Take-offs and landings
    are counted side by side under the route flown, so no join is needed."""
    kind = F.col("tipo_de_movimiento")
    out = kind == av.DEPARTURE
    rows = flights.where(kind.isin(av.DEPARTURE, LANDING) & F.col("aeropuerto").isNotNull() & F.col("origen_destino").isNotNull())
    counts = rows.groupBy("fecha", F.when(out, F.col("aeropuerto")).otherwise(F.col("origen_destino")).alias("origen"),
                          F.when(out, F.col("origen_destino")).otherwise(F.col("aeropuerto")).alias("destino")).agg(
        F.count_if(out).alias("n_departures"), F.count_if(~out).alias("n_landings"))
    return counts.where(F.col("n_departures") != F.col("n_landings"))


# ------------------------------------------------------------------ DuckDB SQL
# DuckDB statements over the raw tables registered under their own names.

AIRPORT_PEAK_HOUR_SQL = rf"""
WITH timed AS (
  SELECT aeropuerto, date_diff('minute', TIMESTAMP '1970-01-01', CAST(fecha AS TIMESTAMP))
    + CAST(regexp_extract(horaUTC, '^([0-9]+):', 1) AS INTEGER) * 60 + CAST(regexp_extract(horaUTC, ':([0-9]+)$', 1) AS INTEGER) AS minute
  FROM ({av.CLEAN_FLIGHTS_SQL}) WHERE aeropuerto IS NOT NULL AND regexp_matches(horaUTC, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$')),
spans AS (SELECT aeropuerto, minute, COUNT(*) OVER (PARTITION BY aeropuerto ORDER BY minute RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n FROM timed),
ranked AS (SELECT *, row_number() OVER (PARTITION BY aeropuerto ORDER BY n DESC, minute) AS place, COUNT(*) OVER (PARTITION BY aeropuerto) AS total FROM spans)
SELECT aeropuerto, total AS n_movements, n AS peak_movements,
  CAST(TIMESTAMP '1970-01-01' + to_minutes(minute) AS DATE) AS peak_date, strftime(TIMESTAMP '1970-01-01' + to_minutes(minute), '%H:%M') AS peak_time
FROM ranked WHERE place = 1
"""

AIRPORT_SILENT_PERIODS_SQL = f"""
WITH seen AS (SELECT DISTINCT aeropuerto, fecha FROM ({av.typed_movements_sql(f"({av.STACKED_EXTRACTS_SQL})")})
  WHERE aeropuerto IS NOT NULL AND fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30'),
silent AS (SELECT a.aeropuerto, CAST(d.day AS DATE) AS day FROM (SELECT DISTINCT aeropuerto FROM seen) a,
  (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2022-06-30', INTERVAL 1 DAY)) AS day) d
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.aeropuerto = a.aeropuerto AND s.fecha = d.day)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY aeropuerto ORDER BY day) AS INTEGER) AS run FROM silent)
SELECT aeropuerto, MIN(day) AS first_day, MAX(day) AS last_day, CAST(COUNT(*) AS INTEGER) AS n_days FROM runs GROUP BY aeropuerto, run
"""

ONE_SIDED_FLIGHTS_SQL = f"""
WITH out AS (SELECT fecha, aeropuerto AS origen, origen_destino AS destino, COUNT(*) AS n FROM ({av.CLEAN_FLIGHTS_SQL})
  WHERE tipo_de_movimiento = 'Despegue' AND aeropuerto IS NOT NULL AND origen_destino IS NOT NULL GROUP BY ALL),
back AS (SELECT fecha, origen_destino AS origen, aeropuerto AS destino, COUNT(*) AS n FROM ({av.CLEAN_FLIGHTS_SQL})
  WHERE tipo_de_movimiento = 'Aterrizaje' AND aeropuerto IS NOT NULL AND origen_destino IS NOT NULL GROUP BY ALL)
SELECT fecha, origen, destino, COALESCE(out.n, 0) AS n_departures, COALESCE(back.n, 0) AS n_landings
FROM out FULL JOIN back USING (fecha, origen, destino) WHERE COALESCE(out.n, 0) <> COALESCE(back.n, 0)
"""
