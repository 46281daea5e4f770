"""Estimates from past movements: departures to come, and passengers that nobody reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.plans import aviation as av

WEEKS, AHEAD = 8, 4
# A weekday's own mean counts as so many weeks of it, against these of all weekdays.
WEEKDAY_PRIOR = 16
FOLDS, CELL_PRIOR = 5, 5


def airport_departure_forecast(flights: DataFrame, end: str = av.STUDY_END) -> DataFrame:
    """Expected departures of every airport on each of the 28 days after ``end``.

    An airport's mean on that weekday in the last eight weeks, drawn towards its mean on all days, since single
    weekdays vary by chance. All airports share one trend, the slope of the weekly totals, for an
    airport's own is mostly noise. Airports without recent departures are expected to have none."""
    last = F.lit(end).cast("date")
    rows = av.departures(flights).where(F.col("aeropuerto").isNotNull() & (F.col("fecha") <= last))
    age = F.date_diff(last, "fecha")
    recent = age < 7 * WEEKS
    middle = (WEEKS - 1) / 2
    week = F.lit(middle) - F.floor(age / 7)  # from -3.5, the oldest, to 3.5
    per_airport = rows.groupBy("aeropuerto").agg(
        *[F.count_if(recent & (F.pmod(age, F.lit(7)) == 6 - i)).alias(f"day_{i}") for i in range(7)],
        F.count_if(recent).alias("n"), F.sum(F.when(recent, week).otherwise(0.0)).alias("lean"))
    spread = sum((w - middle) ** 2 for w in range(WEEKS))
    trend = per_airport.agg(F.coalesce(F.try_divide(F.sum("lean") * WEEKS, F.sum("n") * spread), F.lit(0.0)).alias("trend"))
    days = per_airport.select("aeropuerto", "n", F.array(*[f"day_{i}" for i in range(7)]).alias("days"), trend.scalar().alias("trend"),
                              F.explode(F.sequence(F.lit(0), F.lit(7 * AHEAD - 1))).alias("ahead"))
    usual = (F.get("days", F.col("ahead") % 7) + F.col("n") / 7 / WEEKS * WEEKDAY_PRIOR) / (WEEKS + WEEKDAY_PRIOR)
    growth = F.greatest(F.lit(0.0), 1 + F.col("trend") * (F.floor(F.col("ahead") / 7) + WEEKS - middle))
    return days.select("aeropuerto", F.date_add(last, F.col("ahead") + 1).alias("fecha"), (usual * growth).alias("forecast"))


def departure_passenger_estimates(flights: DataFrame) -> DataFrame:
    """Every departure with its reported passengers (NULL when there is no count) and the number expected.

    ``flights`` must have NULL where no count was reported. The expected number is the mean of the airline's
    flights of the same class, drawn towards that of all flights of the class, and this towards the mean of
    all. Dates are dealt to five folds, and a departure's own fold never counts, so no estimate has seen a
    departure of its day. Cells are summed per fold, so each departure meets a single row."""
    rows = av.departures(flights).withColumn("fold", F.pmod(F.xxhash64("fecha"), F.lit(FOLDS)).cast("int"))
    parts = [(f"s{i}", f"n{i}") for i in range(FOLDS)]
    cells = rows.groupBy("clase_de_vuelo", "aerolinea_nombre").agg(*[
        f for i, (s, n) in enumerate(parts) for f in (
            F.coalesce(F.sum(F.when(F.col("fold") == i, F.col("pasajeros").cast("double"))), F.lit(0.0)).alias(s),
            F.count(F.when(F.col("fold") == i, F.col("pasajeros"))).alias(n))])
    wide = [F.sum(c).alias(c) for pair in parts for c in pair]

    def mean(table: str, fold: int, prior: Column, weight: int) -> Column:
        others = [pair for i, pair in enumerate(parts) if i != fold]
        total = sum((F.col(f"{table}.{s}") for s, _ in others), prior * weight)
        return total / sum((F.col(f"{table}.{n}") for _, n in others), F.lit(weight))
    classes = cells.groupBy("clase_de_vuelo").agg(*wide)
    joined = (cells.alias("cell").join(classes.alias("class"), F.col("cell.clase_de_vuelo").eqNullSafe(F.col("class.clase_de_vuelo")))
              .join(F.broadcast(cells.agg(*wide)).alias("all")))  # one row
    expected = [mean("cell", i, mean("class", i, mean("all", i, F.lit(0.0), 1), CELL_PRIOR), CELL_PRIOR) for i in range(FOLDS)]
    fitted = joined.select(F.col("cell.clase_de_vuelo").alias("class"), F.col("cell.aerolinea_nombre").alias("airline"), F.array(*expected).alias("expected"))
    placed = rows.join(fitted, F.col("clase_de_vuelo").eqNullSafe(F.col("class")) & F.col("aerolinea_nombre").eqNullSafe(F.col("airline")))
    return placed.select("fecha", "horaUTC", "aeropuerto", "origen_destino", "aerolinea_nombre", "aeronave", "pasajeros",
                         F.greatest(F.get("expected", "fold"), F.lit(0.0)).alias("expected_pasajeros"))
