"""The network of routes: central airports, connections, and distances flown."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.casts import decimal_to_float
from tidepool.operators.joins import lookup_roles
from tidepool.plans import aviation as av
from tidepool.sources.zones import shared_root

EARTH_RADIUS_KM = 6371.0


def flown_routes(flights: DataFrame) -> DataFrame:
    """Departures per pair of known airports: origen, destino, n."""
    known = av.departures(flights).where(F.col("aeropuerto").isNotNull() & F.col("origen_destino").isNotNull())
    return known.groupBy(F.col("aeropuerto").alias("origen"), F.col("origen_destino").alias("destino")).agg(F.count(F.lit(1)).alias("n"))


def page_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, turns: int = 8) -> DataFrame:
    """PageRank of weighted ``links`` (source, target, weight): one row per node with its score, all
    of which add up to 1. Nodes pass their score on by the weights of their links, and in equal
    parts to all nodes when they have none. No score is off by more than ``tolerance`` of itself.

    Every node starts with 1 and hands a damped share of what it last got to its targets; scores are in
    proportion to what arrives at each node in all turns. (What nodes without links would hand to all alike changes
    all scores by one factor, so it may stay with them.) A turn is a join and a sum per target, and
    ``turns`` of them run between checkpoints. Once all amounts shrink alike, the rest is a geometric series."""
    shared_root(links.sparkSession)
    totals = links.groupBy(F.col("source").alias("from")).agg(F.sum("weight").alias("total"))
    shares = links.join(totals, F.col("source") == F.col("from")).select("source", "target", (F.col("weight") / F.col("total") * damping).alias("share"), F.lit(0).alias("own"))
    nodes = links.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    handed = shares.unionAll(nodes.select("node", "node", F.lit(0.0), F.lit(1))).checkpoint()  # nodes keep what they have got so far
    state = handed.where("own = 1").select(F.col("source").alias("node"), *[F.lit(v).alias(c) for c, v in (("score", 1.0), ("got", 1.0), ("before", 0.0))])
    if state.isEmpty():
        return state.select("node", "score")
    while True:
        for _ in range(turns):
            state = (handed.join(state, F.col("source") == F.col("node")).groupBy(F.col("target").alias("node"))
                     .agg(F.sum(F.col("own") * F.col("score")).alias("score"), F.sum(F.col("share") * F.col("got")).alias("got"), F.sum(F.col("own") * F.col("got")).alias("before"))
                     .withColumn("score", F.col("score") + F.col("got")))
        state = state.checkpoint()
        score, got, before = state.agg(*[F.sum(c) for c in ("score", "got", "before")]).first()
        rest = got / (before - got) if before > got else 0.0  # of the series, as a multiple of the last amount
        off = state.agg(F.sum(F.abs(F.col("got") * (1 + rest) - F.col("before") * rest))).first()[0]
        if off * damping / (1 - damping) <= tolerance:  # no score is below 1 yet
            return state.select("node", ((F.col("score") + F.col("got") * rest) / (score + got * rest)).alias("score"))


def airport_hub_rank(flights: DataFrame) -> DataFrame:
    """How central each airport is in the network of departures (PageRank)."""
    links = flown_routes(flights).select(F.col("origen").alias("source"), F.col("destino").alias("target"), F.col("n").alias("weight"))
    return page_rank(links).withColumnRenamed("node", "aeropuerto")


def airport_connections(flights: DataFrame) -> DataFrame:
    """The fewest flights from each airport to each other one, NULL where no chain of flights leads there.

    Trips grow by one flight in each turn, and pairs of airports leave the list of open ones when they are first
    reached. While few pairs are reached, these are extended; once fewer are open, those are traced back
    instead, so that no turn follows most routes from most airports. The result has a row for each pair."""
    shared_root(flights.sparkSession)
    flown = flown_routes(flights).select("origen", "destino").checkpoint()
    codes = flown.select(F.explode(F.array("origen", "destino")).alias("code")).distinct()
    legs = flown.where("origen <> destino").toDF("via", "next")
    open_pairs = codes.toDF("origen").join(codes.toDF("destino"), F.col("origen") != F.col("destino")).checkpoint()
    found, newest = [], legs.toDF("origen", "destino")
    for length in count(1):
        open_pairs = open_pairs.join(newest, ["origen", "destino"], "left_anti").checkpoint()
        found.append(newest.withColumn("n_flights", F.lit(length)))
        if open_pairs.count() < newest.count():
            last = open_pairs.join(legs, F.col("destino") == F.col("next"))
            reached = last.join(newest.toDF("from", "at"), (F.col("origen") == F.col("from")) & (F.col("via") == F.col("at")), "left_semi")
            newest = reached.select("origen", "destino").distinct().checkpoint()
        else:
            further = newest.join(legs, F.col("destino") == F.col("via")).select("origen", F.col("next").alias("destino")).distinct()
            newest = further.join(open_pairs, ["origen", "destino"], "left_semi").checkpoint()
        if newest.isEmpty():
            return reduce(DataFrame.unionAll, found).unionAll(open_pairs.withColumn("n_flights", F.lit(None).cast("int")))


def airport_positions(airports_raw: DataFrame) -> DataFrame:
    """Codes with exactly one valid position (``latitud``, ``longitud`` in degrees) among their rows."""
    lat, lon = decimal_to_float("latitud"), decimal_to_float("longitud")
    valid = airports_raw.select("local", lat.alias("lat"), lon.alias("lon")).where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    spans = valid.groupBy("local").agg(F.min("lat").alias("lat"), F.min("lon").alias("lon"), F.max("lat").alias("lat_2"), F.max("lon").alias("lon_2"))
    return spans.where("lat = lat_2 AND lon = lon_2").select("local", "lat", "lon")


def great_circle_km(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Distance on a sphere between two positions in degrees, exact for near ones too."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_1, lat_2) + F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * half(lon_1, lon_2)
    return F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord))) * (2 * EARTH_RADIUS_KM)


def airline_passenger_km(flights: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """Departures, measured departures (both positions known), passenger-kilometres and mean distance per
    airline. Departures are summed per route first, so only one row per airline and route is measured."""
    named = av.departures(flights).where(F.col("aerolinea_nombre") != av.NO_AIRLINE)
    per_route = named.groupBy("aerolinea_nombre", "aeropuerto", "origen_destino").agg(F.count(F.lit(1)).alias("n"), F.sum("pasajeros").alias("passengers"))
    placed = lookup_roles(per_route, airport_positions(airports_raw), "local", {
        "origin": ("aeropuerto", {"lat": "lat_1", "lon": "lon_1"}), "destination": ("origen_destino", {"lat": "lat_2", "lon": "lon_2"})})
    measured = placed.withColumn("km", great_circle_km(*map(F.col, ("lat_1", "lon_1", "lat_2", "lon_2"))))
    known = F.col("km").isNotNull()
    return measured.groupBy("aerolinea_nombre").agg(
        F.sum("n").alias("n_departures"), F.sum(F.when(known, F.col("n")).otherwise(0)).alias("n_measured"),
        F.sum(F.col("km") * F.col("passengers")).alias("passenger_km"),
        F.try_divide(F.sum(F.col("km") * F.col("n")), F.sum(F.when(known, F.col("n")))).alias("mean_km"))


# ------------------------------------------------------------------ DuckDB SQL
# DuckDB statements over the raw tables registered under their own names.

_DEPARTURES = f"SELECT * FROM ({av.CLEAN_FLIGHTS_SQL}) WHERE tipo_de_movimiento = 'Despegue'"

AIRPORT_CONNECTIONS_SQL = f"""
WITH RECURSIVE routes AS (SELECT DISTINCT aeropuerto AS a, origen_destino AS b FROM ({_DEPARTURES}) WHERE aeropuerto IS NOT NULL AND origen_destino IS NOT NULL),
codes AS (SELECT a AS code FROM routes UNION SELECT b FROM routes),
trips AS (SELECT a, b, 1 AS n FROM routes UNION SELECT t.a, r.b, t.n + 1 FROM trips t JOIN routes r ON t.b = r.a WHERE t.n < 12)
SELECT o.code AS origen, d.code AS destino, MIN(t.n) AS n_flights FROM codes o JOIN codes d ON o.code <> d.code
LEFT JOIN trips t ON t.a = o.code AND t.b = d.code GROUP BY 1, 2
"""

AIRLINE_PASSENGER_KM_SQL = f"""
WITH numbers AS (SELECT local, CASE WHEN regexp_matches(trim(latitud), {av._DECIMAL}) THEN CAST(trim(latitud) AS DOUBLE) END AS lat,
  CASE WHEN regexp_matches(trim(longitud), {av._DECIMAL}) THEN CAST(trim(longitud) AS DOUBLE) END AS lon FROM airport_details),
valid AS (SELECT DISTINCT * FROM numbers WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
places AS (SELECT local, MIN(lat) AS lat, MIN(lon) AS lon FROM valid GROUP BY local HAVING COUNT(*) = 1),
km AS (SELECT f.aerolinea_nombre, f.pasajeros, CASE WHEN a.lat = b.lat AND a.lon = b.lon THEN 0 WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN 6371 * acos(greatest(-1, least(1,
  sin(radians(a.lat)) * sin(radians(b.lat)) + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(b.lon - a.lon))))) END AS km
  FROM ({_DEPARTURES}) f LEFT JOIN places a ON a.local = f.aeropuerto LEFT JOIN places b ON b.local = f.origen_destino WHERE f.aerolinea_nombre <> '0')
SELECT aerolinea_nombre, COUNT(*) AS n_departures, COUNT(km) AS n_measured, SUM(km * pasajeros) AS passenger_km, AVG(km) AS mean_km FROM km GROUP BY 1
"""
