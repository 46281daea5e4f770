"""Civil-aviation movements: cleaning the two yearly extracts and the airport
list, and the traffic reports over the clean movements.

Raw extracts hold one row per take-off or landing with every value as text.
:func:`clean_flights` merges the extracts, removes repeated raw rows, types dates
and passenger counts and keeps the domestic movements of the study period;
:func:`clean_airports` types the airport list. Reports take those clean frames.

Each report's result is also stated in DuckDB SQL over the raw tables (the
``*_SQL`` constants), which the tests run to check the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.casts import decimal_to_float, integer_part, parse_day_first_date
from tidepool.operators.aggregate import count_by, distinct_rows, duplicate_rows
from tidepool.operators.columns import drop_columns, rename
from tidepool.operators.filters import between_dates, exclude, keep, keep_any
from tidepool.operators.joins import anti_lookup, lookup_roles
from tidepool.operators.missing import fill_zero
from tidepool.operators.order import slice_within, sort_key, top_k, with_row_index
from tidepool.operators.profile import distinct_counts
from tidepool.operators.sets import combine

# Raw movement headers, in file order.
MOVEMENT_COLUMNS = [
    "fecha", "hora_utc", "clase_de_vuelo", "clasificacion_vuelo", "tipo_de_movimiento",
    "aeropuerto", "origen_destino", "aerolinea_nombre", "aeronave", "pasajeros", "calidad_dato",
]
# Raw airport-list headers, in file order.
AIRPORT_COLUMNS = [
    "local", "oaci", "iata", "tipo", "denominacion", "coordenadas", "latitud", "longitud",
    "elev", "uom_elev", "ref", "distancia_ref", "direccion_ref", "condicion", "control",
    "region", "fir", "uso", "trafico", "sna", "concesionado", "provincia", "inhab",
]
# Clean movement columns, in table order.
FLIGHT_COLUMNS = [
    "fecha", "horaUTC", "clase_de_vuelo", "clasificacion_de_vuelo", "tipo_de_movimiento",
    "aeropuerto", "origen_destino", "aerolinea_nombre", "aeronave", "pasajeros",
]
FLIGHT_SCHEMA = ("fecha date, horaUTC string, clase_de_vuelo string, clasificacion_de_vuelo string, "
                 "tipo_de_movimiento string, aeropuerto string, origen_destino string, "
                 "aerolinea_nombre string, aeronave string, pasajeros int")
AIRPORT_SCHEMA = ("aeropuerto string, oac string, iata string, tipo string, denominacion string, "
                  "coordenadas string, latitud string, longitud string, elev float, uom_elev string, "
                  "ref string, distancia_ref float, direccion_ref string, condicion string, "
                  "control string, region string, uso string, trafico string, sna string, "
                  "concesionado string, provincia string")

# Study period, international marker, departure marker and report parameters.
STUDY_START, STUDY_END = "2021-01-01", "2022-06-30"
INTERNATIONAL = "Internacional"
DEPARTURE = "Despegue"
FLAG_CARRIER = "AEROLINEAS ARGENTINAS SA"
NO_AIRLINE = "0"
UNKNOWN_AIRCRAFT = "0"
BUSY_AIRPORTS = ("EZE", "AER")
PERIOD_START, PERIOD_END = "2021-12-01", "2022-01-31"
BOARD_START, BOARD_END = "2022-01-01", "2022-06-30"

# Positional order of clean movements: every column, text by code point, NULL last.
POSITION_ORDER = [
    "fecha", "horaUTC", "aeropuerto", "origen_destino", "tipo_de_movimiento",
    "aerolinea_nombre", "aeronave", "clase_de_vuelo", "clasificacion_de_vuelo", "pasajeros",
]


# ------------------------------------------------------------------ cleaning

def stack_extracts(*extracts: DataFrame) -> DataFrame:
    """Every row of every extract, stacked by position under the raw headers."""
    return combine(*[e.select(*MOVEMENT_COLUMNS) for e in extracts])


def _meet(movements: DataFrame, *columns: str) -> DataFrame:
    """Bring movements that are equal in ``columns`` (all by default) into one partition, for
    comparing them there. Few movements have copies, so merging copies before the shuffle
    would hold nearly all rows of a task in memory and spill them, and save little."""
    return movements.repartition(*(columns or movements.columns))


# How the loads read dates and numbers; what these give NULL for is unusable.
MOVEMENT_CASTS = {"fecha": parse_day_first_date, "pasajeros": integer_part}
AIRPORT_CASTS = dict.fromkeys(["elev", "distancia_ref"], lambda c: decimal_to_float(c, "float"))


def type_movements(raw: DataFrame, unreported: int | None = 0) -> DataFrame:
    """Raw movement rows (11 text columns) to the typed clean columns, without
    filtering: strict day-first dates, and passengers as the integer part of
    decimal text, ``unreported`` when absent or not a number."""
    return raw.select(
        MOVEMENT_CASTS["fecha"]("fecha").alias("fecha"),
        F.col("hora_utc").alias("horaUTC"),
        "clase_de_vuelo",
        F.col("clasificacion_vuelo").alias("clasificacion_de_vuelo"),
        "tipo_de_movimiento", "aeropuerto", "origen_destino", "aerolinea_nombre", "aeronave",
        F.coalesce(MOVEMENT_CASTS["pasajeros"]("pasajeros"), F.lit(unreported)).alias("pasajeros"),
    )


def keep_study_rows(typed: DataFrame, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Movements dated inside the period (a NULL date fails) that are not
    international (a NULL classification fails too)."""
    in_period = between_dates(typed, "fecha", start, end)
    return exclude(in_period, "clasificacion_de_vuelo", INTERNATIONAL)


def clean_flights(*extracts: DataFrame, start: str = STUDY_START, end: str = STUDY_END,
                  unreported: int | None = 0) -> DataFrame:
    """Merge the extracts, keep one copy of each distinct raw row (quality grade
    included, so rows differing only in grade stay as equal rows), type, and
    keep domestic movements of the period.

    The period and classification filters are functions of the raw columns, so
    Spark applies them before the shuffle and only candidate rows are shuffled."""
    distinct_raw = distinct_rows(_meet(stack_extracts(*extracts)))
    # Typing keeps every column but the quality grade.
    return keep_study_rows(type_movements(distinct_raw, unreported), start, end)


# What tells movements apart: every clean column but the passenger count.
FLIGHT_IDENTITY = [c for c in FLIGHT_COLUMNS if c != "pasajeros"]


def movement_versions(extract: DataFrame) -> DataFrame:
    """The distinct clean movements of one extract. Rows that differ only in their
    quality grade are one."""
    return distinct_rows(_meet(keep_study_rows(type_movements(extract)), *FLIGHT_IDENTITY))


def clean_airports(raw: DataFrame) -> DataFrame:
    """Drop ``inhab`` and ``fir``, rename the code columns, type elevation and
    distance as 32-bit floats (NULL unless decimal text) and fill a missing
    distance with 0. Every row is kept, repeated rows and codes included."""
    df = drop_columns(raw.select(*AIRPORT_COLUMNS), "inhab", "fir")
    df = rename(df, {"local": "aeropuerto", "oaci": "oac"})
    df = df.withColumns({name: cast(name) for name, cast in AIRPORT_CASTS.items()})
    return fill_zero(df, "distancia_ref")


# ------------------------------------------------------------------ reports

def departures(flights: DataFrame) -> DataFrame:
    return keep(flights, "tipo_de_movimiento", DEPARTURE)


def departures_in_period(flights: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Number of departures dated in ``[start, end]``: one row, ``total_vuelos``."""
    return count_by(between_dates(departures(flights), "fecha", start, end), name="total_vuelos")


def airline_passengers(flights: DataFrame, airline: str = FLAG_CARRIER,
                       start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Passengers on one airline's departures (exact name): ``total_pasajeros``,
    NULL when nothing matches."""
    rows = keep(between_dates(departures(flights), "fecha", start, end), "aerolinea_nombre", airline)
    return rows.agg(F.sum("pasajeros").cast("long").alias("total_pasajeros"))


def departure_board(flights: DataFrame, airports: DataFrame,
                    start: str = BOARD_START, end: str = BOARD_END) -> DataFrame:
    """Departures of the period with the city of both airports, newest first
    (time of day compared as text)."""
    rows = between_dates(departures(flights), "fecha", start, end)
    rows = rows.select("fecha", "horaUTC", "aeropuerto", "origen_destino", "pasajeros")
    board = lookup_roles(rows, airports, "aeropuerto", {
        "origin": ("aeropuerto", {"ref": "ciudad_origen"}),
        "destination": ("origen_destino", {"ref": "ciudad_destino"}),
    })
    board = board.select("fecha", "horaUTC", F.col("aeropuerto").alias("origen"), "ciudad_origen",
                         F.col("origen_destino").alias("destino"), "ciudad_destino", "pasajeros")
    return board.orderBy(sort_key("fecha", False), sort_key("horaUTC", False))


def top_airlines(flights: DataFrame, start: str = STUDY_START, end: str = STUDY_END, k: int = 10) -> DataFrame:
    """The ``k`` airlines with most departing passengers (``'0'``, no airline,
    excluded); ties across the cut go to the smaller name."""
    rows = exclude(between_dates(departures(flights), "fecha", start, end), "aerolinea_nombre", NO_AIRLINE)
    sums = rows.groupBy("aerolinea_nombre").agg(F.sum("pasajeros").cast("long").alias("total_pasajeros"))
    return top_k(sums, "total_pasajeros", k, ["aerolinea_nombre"]).select("total_pasajeros", "aerolinea_nombre")


def top_aircraft(flights: DataFrame, origins: tuple[str, ...] = BUSY_AIRPORTS,
                 start: str = STUDY_START, end: str = STUDY_END, k: int = 10) -> DataFrame:
    """The ``k`` aircraft models with most departures from the given airports
    (``'0'``, unknown model, excluded); ties go to the smaller model."""
    rows = keep_any(between_dates(departures(flights), "fecha", start, end), "aeropuerto", list(origins))
    rows = exclude(rows, "aeronave", UNKNOWN_AIRCRAFT)
    counts = count_by(rows, "aeronave", name="total_vuelos")
    return top_k(counts, "total_vuelos", k, ["aeronave"]).select("total_vuelos", "aeronave")


def repeated_movements(*extracts: DataFrame) -> DataFrame:
    """Surplus copies of raw rows across the extracts: n - 1 for a row present n times."""
    return duplicate_rows(_meet(stack_extracts(*extracts)))


def movement_rejections(*extracts: DataFrame, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """For every distinct raw row, the first cleaning rule that drops it
    (``bad_date``, ``out_of_period``, ``international``) or ``kept``; one row per
    reason with its count of distinct raw rows."""
    distinct_raw = distinct_rows(_meet(stack_extracts(*extracts)))
    fecha = parse_day_first_date("fecha")
    cls = F.col("clasificacion_vuelo")
    reason = (F.when(fecha.isNull(), "bad_date")
               .when(~fecha.between(F.lit(start).cast("date"), F.lit(end).cast("date")), "out_of_period")
               .when(cls.isNull() | (cls == INTERNATIONAL), "international")
               .otherwise("kept"))
    return count_by(distinct_raw.select(reason.alias("reason")), "reason", name="n_rows")


def flights_enriched(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every clean movement with the city and province of both of its airports."""
    return lookup_roles(flights, airports, "aeropuerto", {
        "airport": ("aeropuerto", {"ref": "ref_aeropuerto", "provincia": "provincia_aeropuerto"}),
        "other": ("origen_destino", {"ref": "ref_otro", "provincia": "provincia_otro"}),
    })


def unmatched_airport_codes(flights: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """Codes used by movements (as airport or other end) that the airport list
    lacks, with how often each is used in either role. Uses are counted per
    code first, so only one row per code meets the airport list."""
    roles = flights.select(F.inline(F.array(
        F.struct(F.col("aeropuerto").alias("code"), F.lit(1).alias("a"), F.lit(0).alias("o")),
        F.struct(F.col("origen_destino").alias("code"), F.lit(0).alias("a"), F.lit(1).alias("o")))))
    uses = (roles.where(F.col("code").isNotNull()).groupBy("code")
                 .agg(F.sum("a").cast("long").alias("n_as_airport"), F.sum("o").cast("long").alias("n_as_other")))
    return anti_lookup(uses, "code", airports_raw, "local")


def duplicate_airport_codes(airports_raw: DataFrame) -> DataFrame:
    """Airport codes listed on two or more rows, with their row counts."""
    counts = count_by(airports_raw.where(F.col("local").isNotNull()), "local", name="n_rows")
    return counts.where(F.col("n_rows") >= 2)


def airport_daily_traffic(flights: DataFrame) -> DataFrame:
    """Movements and passengers per airport, day and movement type."""
    return (flights.groupBy("aeropuerto", "fecha", "tipo_de_movimiento")
                   .agg(F.count(F.lit(1)).alias("n_movements"),
                        F.sum("pasajeros").cast("long").alias("total_pasajeros")))


def monthly_airline_passengers(flights: DataFrame) -> DataFrame:
    """Departures and departing passengers per calendar month and airline
    (no-airline rows excluded)."""
    rows = exclude(departures(flights), "aerolinea_nombre", NO_AIRLINE)
    return (rows.groupBy(F.trunc("fecha", "month").alias("month"), "aerolinea_nombre")
                .agg(F.count(F.lit(1)).alias("n_departures"),
                     F.sum("pasajeros").cast("long").alias("total_pasajeros")))


def route_passengers(flights: DataFrame) -> DataFrame:
    """Departures and passengers per route (airport to other end)."""
    return (departures(flights)
            .groupBy(F.col("aeropuerto").alias("origen"), F.col("origen_destino").alias("destino"))
            .agg(F.count(F.lit(1)).alias("n_departures"),
                 F.sum("pasajeros").cast("long").alias("total_pasajeros")))


def position_order() -> list[Column]:
    return [sort_key(c) for c in POSITION_ORDER]


def numbered_movements(flights: DataFrame) -> DataFrame:
    """Every clean movement with its 0-based position in the total order."""
    return with_row_index(flights, position_order(), "row_index")


def movement_slice(flights: DataFrame, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Movements at positions ``[start, stop)``; by default ten rows from the middle."""
    def bounds(n: Column) -> tuple[Column, Column]:
        first = F.floor(n / 2) if start is None else F.lit(start)
        return first, first + 10 if stop is None else F.lit(stop)
    return slice_within(flights, POSITION_ORDER[0], position_order(), bounds)


def movement_at_position(flights: DataFrame, i: int | None = None, cell: str | None = None) -> DataFrame:
    """The movement at position ``i`` (default a third of the way in), or one of its cells."""
    def bounds(n: Column) -> tuple[Column, Column]:
        at = F.floor(n / 3) if i is None else F.lit(i)
        return at, at + 1
    row = slice_within(flights, POSITION_ORDER[0], position_order(), bounds)
    return row.select(cell) if cell else row


def movement_distinct_counts_approx(stacked: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct present values of every raw column, from one
    HyperLogLog sketch per column in a single pass."""
    return distinct_counts(stacked, approx=True, lg_k=lg_k, name="approx_n_distinct")


def passenger_profile_approx(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and mean of passengers and approximate percentiles (each an
    observed value, within 1/accuracy of the requested rank)."""
    qs = [0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99]
    names = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    agg = flights.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.avg("pasajeros").alias("mean_pasajeros"),
                      F.percentile_approx("pasajeros", qs, accuracy).alias("__p"))
    return agg.select("n_rows", "mean_pasajeros",
                      *[F.col("__p")[i].cast("int").alias(n) for i, n in enumerate(names)])


def airline_name_key(column: str = "aerolinea_nombre") -> Column:
    """Airline name reduced to its letters and digits, upper-cased: spellings such
    as ``X S.A.`` and ``X SA`` share a key."""
    return F.upper(F.regexp_replace(F.col(column), r"[^\p{L}\p{N}]", ""))


def airline_name_variants(flights: DataFrame) -> DataFrame:
    """Airline names that share a key with another spelling, with each
    spelling's departures and passengers. Departures are summed per spelling
    first, so the variant check works on one row per spelling."""
    per_name = (exclude(departures(flights), "aerolinea_nombre", NO_AIRLINE)
                .groupBy("aerolinea_nombre")
                .agg(F.count(F.lit(1)).alias("n_departures"),
                     F.sum("pasajeros").cast("long").alias("total_pasajeros"))
                .withColumn("name_key", airline_name_key()))
    spellings = (per_name.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_spellings"))
                 .where(F.col("n_spellings") >= 2))
    return (per_name.join(spellings, "name_key")
                    .select("name_key", "aerolinea_nombre", "n_spellings", "n_departures", "total_pasajeros"))


# Raw columns that identify a movement across extracts (all but grade and passengers).
MOVEMENT_IDENTITY = [c for c in MOVEMENT_COLUMNS if c not in ("pasajeros", "calidad_dato")]


def republished_movement_changes(first: DataFrame, second: DataFrame) -> DataFrame:
    """How the second extract re-publishes movements of the first. Each distinct
    raw row of the second extract whose movement (all columns but grade and
    passengers) appears in the first is ``unchanged`` (the same raw row is in
    the first), ``re_graded`` (same passengers, other grade) or ``corrected``
    (other passengers); counted per month of the movement date. Both extracts are
    shuffled and sorted once, which brings the rows of a movement together, then
    those with the same passengers, then copies; NULL equals NULL throughout."""
    stacked = first.select(*MOVEMENT_COLUMNS, F.lit(1).alias("in_first")).unionAll(second.select(*MOVEMENT_COLUMNS, F.lit(0)))
    copies = Window.partitionBy(*MOVEMENT_IDENTITY, "pasajeros", "calidad_dato").orderBy("in_first")
    every = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Each step builds on the one before, so that all of them use the first one's order.
    known = (_meet(stacked, *MOVEMENT_IDENTITY)
             .withColumns({"copy": F.row_number().over(copies), "row_known": F.max("in_first").over(every)})
             .withColumn("passengers_known", F.max("row_known").over(Window.partitionBy(*MOVEMENT_IDENTITY, "pasajeros")))
             .withColumn("movement_known", F.max("passengers_known").over(Window.partitionBy(*MOVEMENT_IDENTITY))))
    status = F.when(F.col("row_known") == 1, "unchanged").when(F.col("passengers_known") == 1, "re_graded").otherwise("corrected")
    republished = known.where("in_first = 0 and copy = 1 and movement_known = 1")
    return (republished.groupBy(F.trunc(parse_day_first_date("fecha"), "month").alias("month"), status.alias("status"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


# A clock time: one- or two-digit hour, colon, two-digit minute.
CLOCK_TIME = r"^([0-9]{1,2}):[0-5][0-9]\z"


def hour_of_day(column: str = "horaUTC") -> Column:
    """Hour of a clock time as ``int`` (``7:05`` and ``07:05`` give 7); NULL for
    text that is not a time of day (hour above 23, other shapes, NULL)."""
    hour = F.regexp_extract(F.col(column), CLOCK_TIME, 1)
    value = F.when(hour != "", hour.cast("int"))
    return F.when(value <= 23, value)


def airport_hourly_departures(flights: DataFrame) -> DataFrame:
    """Departures and passengers per airport and UTC hour of day; times that
    are not clock times form a NULL hour."""
    return (departures(flights)
            .groupBy("aeropuerto", hour_of_day().alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_departures"),
                 F.sum("pasajeros").cast("long").alias("total_pasajeros")))


def province_departures(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures and passengers per province of the departure airport and
    calendar month. The province comes from the airport list as in every
    lookup: a code missing from the list gives a NULL province, and a code
    listed k times counts its departures k times. Departures are first summed
    per airport and month, so only one row per airport and month meets the list."""
    per_airport = (departures(flights)
                   .groupBy("aeropuerto", F.trunc("fecha", "month").alias("month"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("pasajeros").cast("long").alias("p")))
    located = lookup_roles(per_airport, airports, "aeropuerto",
                           {"airport": ("aeropuerto", {"provincia": "provincia"})})
    return (located.groupBy("provincia", "month")
                   .agg(F.sum("n").cast("long").alias("n_departures"),
                        F.sum("p").cast("long").alias("total_pasajeros")))


def province_departures_once(flights: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """Departures and passengers per province and month, each departure once: a code
    listed in several provinces belongs to the first by code point. Unlisted and
    missing codes form the NULL province."""
    provinces = airports_raw.groupBy(F.col("local").alias("code")).agg(F.min("provincia").alias("provincia"))
    per_code = (departures(flights).groupBy("aeropuerto", F.trunc("fecha", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("pasajeros").alias("passengers")))
    placed = per_code.join(provinces, F.col("aeropuerto") == F.col("code"), "left")
    return placed.groupBy("provincia", "month").agg(F.sum("n").alias("n_departures"), F.sum("passengers").alias("total_pasajeros"))


# ------------------------------------------------------------------ DuckDB SQL
# DuckDB statements over the raw tables registered under their own names.

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"

def typed_movements_sql(source: str) -> str:
    return f"""
SELECT
  CASE WHEN regexp_matches(fecha, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
       THEN CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) END AS fecha,
  hora_utc AS horaUTC, clase_de_vuelo, clasificacion_vuelo AS clasificacion_de_vuelo,
  tipo_de_movimiento, aeropuerto, origen_destino, aerolinea_nombre, aeronave,
  COALESCE(CASE WHEN regexp_matches(trim(pasajeros), {_DECIMAL}) THEN
    CASE WHEN regexp_matches(regexp_extract(trim(pasajeros), '^[+-]?[0-9]*', 0), '^[+-]?$') THEN 0
         ELSE TRY_CAST(regexp_extract(trim(pasajeros), '^[+-]?[0-9]*', 0) AS INTEGER) END
  END, 0) AS pasajeros
FROM {source}
"""


TYPED_MOVEMENTS_SQL = typed_movements_sql("(SELECT DISTINCT * FROM (SELECT * FROM movements_2021 UNION ALL SELECT * FROM movements_2022))")

STUDY_ROWS_SQL = "fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' AND clasificacion_de_vuelo <> 'Internacional'"

CLEAN_FLIGHTS_SQL = f"SELECT * FROM ({TYPED_MOVEMENTS_SQL}) WHERE {STUDY_ROWS_SQL}"

CLEAN_AIRPORTS_SQL = f"""
SELECT local AS aeropuerto, oaci AS oac, iata, tipo, denominacion, coordenadas, latitud, longitud,
  CASE WHEN regexp_matches(trim(elev), {_DECIMAL}) THEN TRY_CAST(trim(elev) AS FLOAT) END AS elev,
  uom_elev, ref,
  COALESCE(CASE WHEN regexp_matches(trim(distancia_ref), {_DECIMAL})
                THEN TRY_CAST(trim(distancia_ref) AS FLOAT) END, CAST(0 AS FLOAT)) AS distancia_ref,
  direccion_ref, condicion, control, region, uso, trafico, sna, concesionado, provincia
FROM airport_details
"""

_WITH_FLIGHTS = f"WITH clean_flights AS ({CLEAN_FLIGHTS_SQL})"
_WITH_BOTH = f"WITH clean_flights AS ({CLEAN_FLIGHTS_SQL}), clean_airports AS ({CLEAN_AIRPORTS_SQL})"

DEPARTURES_IN_PERIOD_SQL = f"""{_WITH_FLIGHTS}
SELECT COUNT(*) AS total_vuelos FROM clean_flights
WHERE fecha BETWEEN DATE '2021-12-01' AND DATE '2022-01-31' AND tipo_de_movimiento = 'Despegue'
"""

AIRLINE_PASSENGERS_SQL = f"""{_WITH_FLIGHTS}
SELECT CAST(SUM(pasajeros) AS BIGINT) AS total_pasajeros FROM clean_flights
WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' AND tipo_de_movimiento = 'Despegue'
  AND aerolinea_nombre = 'AEROLINEAS ARGENTINAS SA'
"""

DEPARTURE_BOARD_SQL = f"""{_WITH_BOTH}
SELECT f.fecha, f.horaUTC, f.aeropuerto AS origen, a.ref AS ciudad_origen,
       f.origen_destino AS destino, b.ref AS ciudad_destino, f.pasajeros
FROM clean_flights f
LEFT JOIN clean_airports a ON f.aeropuerto = a.aeropuerto
LEFT JOIN clean_airports b ON f.origen_destino = b.aeropuerto
WHERE f.fecha BETWEEN DATE '2022-01-01' AND DATE '2022-06-30' AND f.tipo_de_movimiento = 'Despegue'
ORDER BY f.fecha DESC NULLS LAST, f.horaUTC DESC NULLS LAST
"""

TOP_AIRLINES_SQL = f"""{_WITH_FLIGHTS}
SELECT CAST(SUM(pasajeros) AS BIGINT) AS total_pasajeros, aerolinea_nombre FROM clean_flights
WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' AND tipo_de_movimiento = 'Despegue'
  AND aerolinea_nombre <> '0'
GROUP BY aerolinea_nombre
ORDER BY total_pasajeros DESC NULLS LAST, aerolinea_nombre ASC NULLS LAST
LIMIT 10
"""

TOP_AIRCRAFT_SQL = f"""{_WITH_FLIGHTS}
SELECT COUNT(*) AS total_vuelos, aeronave FROM clean_flights
WHERE fecha BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' AND tipo_de_movimiento = 'Despegue'
  AND aeropuerto IN ('EZE', 'AER') AND aeronave <> '0'
GROUP BY aeronave
ORDER BY total_vuelos DESC, aeronave ASC
LIMIT 10
"""

STACKED_EXTRACTS_SQL = "SELECT * FROM movements_2021 UNION ALL SELECT * FROM movements_2022"

REPEATED_MOVEMENTS_SQL = f"""
SELECT * EXCLUDE (n, k) FROM (
  SELECT *, unnest(range(n - 1)) AS k FROM (
    SELECT *, COUNT(*) AS n FROM ({STACKED_EXTRACTS_SQL}) GROUP BY ALL))
"""

MOVEMENT_REJECTIONS_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM ({STACKED_EXTRACTS_SQL})),
typed AS (
  SELECT CASE WHEN regexp_matches(fecha, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
              THEN CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) END AS d, clasificacion_vuelo AS c
  FROM raw)
SELECT CASE WHEN d IS NULL THEN 'bad_date'
            WHEN d NOT BETWEEN DATE '2021-01-01' AND DATE '2022-06-30' THEN 'out_of_period'
            WHEN c IS NULL OR c = 'Internacional' THEN 'international'
            ELSE 'kept' END AS reason,
       COUNT(*) AS n_rows
FROM typed GROUP BY 1
"""

FLIGHTS_ENRICHED_SQL = f"""{_WITH_BOTH}
SELECT f.*, a.ref AS ref_aeropuerto, a.provincia AS provincia_aeropuerto,
       b.ref AS ref_otro, b.provincia AS provincia_otro
FROM clean_flights f
LEFT JOIN clean_airports a ON f.aeropuerto = a.aeropuerto
LEFT JOIN clean_airports b ON f.origen_destino = b.aeropuerto
"""

UNMATCHED_AIRPORT_CODES_SQL = f"""{_WITH_FLIGHTS},
uses AS (
  SELECT aeropuerto AS code, 1 AS a, 0 AS o FROM clean_flights WHERE aeropuerto IS NOT NULL
  UNION ALL
  SELECT origen_destino AS code, 0 AS a, 1 AS o FROM clean_flights WHERE origen_destino IS NOT NULL)
SELECT code, CAST(SUM(a) AS BIGINT) AS n_as_airport, CAST(SUM(o) AS BIGINT) AS n_as_other
FROM uses WHERE code NOT IN (SELECT local FROM airport_details WHERE local IS NOT NULL)
GROUP BY code
"""

DUPLICATE_AIRPORT_CODES_SQL = """
SELECT local, COUNT(*) AS n_rows FROM airport_details WHERE local IS NOT NULL
GROUP BY local HAVING COUNT(*) >= 2
"""

AIRPORT_DAILY_TRAFFIC_SQL = f"""{_WITH_FLIGHTS}
SELECT aeropuerto, fecha, tipo_de_movimiento, COUNT(*) AS n_movements,
       CAST(SUM(pasajeros) AS BIGINT) AS total_pasajeros
FROM clean_flights GROUP BY aeropuerto, fecha, tipo_de_movimiento
"""

MONTHLY_AIRLINE_PASSENGERS_SQL = f"""{_WITH_FLIGHTS}
SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, aerolinea_nombre,
       COUNT(*) AS n_departures, CAST(SUM(pasajeros) AS BIGINT) AS total_pasajeros
FROM clean_flights
WHERE tipo_de_movimiento = 'Despegue' AND aerolinea_nombre <> '0'
GROUP BY 1, 2
"""

ROUTE_PASSENGERS_SQL = f"""{_WITH_FLIGHTS}
SELECT aeropuerto AS origen, origen_destino AS destino, COUNT(*) AS n_departures,
       CAST(SUM(pasajeros) AS BIGINT) AS total_pasajeros
FROM clean_flights WHERE tipo_de_movimiento = 'Despegue'
GROUP BY 1, 2
"""

_POSITION_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in POSITION_ORDER)

NUMBERED_MOVEMENTS_SQL = f"""{_WITH_FLIGHTS}
SELECT *, CAST(row_number() OVER (ORDER BY {_POSITION_SQL}) - 1 AS BIGINT) AS row_index
FROM clean_flights
"""

MOVEMENT_SLICE_SQL = f"""{_WITH_FLIGHTS},
numbered AS (SELECT *, CAST(row_number() OVER (ORDER BY {_POSITION_SQL}) - 1 AS BIGINT) AS position
             FROM clean_flights)
SELECT * FROM numbered
WHERE position >= (SELECT COUNT(*) // 2 FROM clean_flights)
  AND position < (SELECT COUNT(*) // 2 FROM clean_flights) + 10
"""

MOVEMENT_AT_POSITION_SQL = f"""{_WITH_FLIGHTS},
numbered AS (SELECT *, CAST(row_number() OVER (ORDER BY {_POSITION_SQL}) - 1 AS BIGINT) AS position
             FROM clean_flights)
SELECT * FROM numbered WHERE position = (SELECT COUNT(*) // 3 FROM clean_flights)
"""

AIRLINE_NAME_VARIANTS_SQL = f"""{_WITH_FLIGHTS},
per_name AS (
  SELECT aerolinea_nombre, COUNT(*) AS n_departures, CAST(SUM(pasajeros) AS BIGINT) AS total_pasajeros,
         upper(regexp_replace(aerolinea_nombre, '[^\\p{{L}}\\p{{N}}]', '', 'g')) AS name_key
  FROM clean_flights WHERE tipo_de_movimiento = 'Despegue' AND aerolinea_nombre <> '0'
  GROUP BY aerolinea_nombre),
keys AS (SELECT name_key, COUNT(*) AS n_spellings FROM per_name GROUP BY name_key HAVING COUNT(*) >= 2)
SELECT p.name_key, p.aerolinea_nombre, k.n_spellings, p.n_departures, p.total_pasajeros
FROM per_name p JOIN keys k ON p.name_key = k.name_key
"""

_IDENTITY_SQL = " AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in MOVEMENT_IDENTITY)

REPUBLISHED_MOVEMENT_CHANGES_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM movements_2022),
tagged AS (
  SELECT b.*,
    EXISTS (SELECT 1 FROM movements_2021 a WHERE {_IDENTITY_SQL}) AS movement,
    EXISTS (SELECT 1 FROM movements_2021 a WHERE {_IDENTITY_SQL}
            AND b.pasajeros IS NOT DISTINCT FROM a.pasajeros) AS same_pax,
    EXISTS (SELECT 1 FROM movements_2021 a WHERE {_IDENTITY_SQL}
            AND b.pasajeros IS NOT DISTINCT FROM a.pasajeros
            AND b.calidad_dato IS NOT DISTINCT FROM a.calidad_dato) AS same_row
  FROM b)
SELECT CAST(date_trunc('month', CASE WHEN regexp_matches(fecha, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
            THEN CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) END) AS DATE) AS month,
  CASE WHEN same_row THEN 'unchanged' WHEN same_pax THEN 're_graded' ELSE 'corrected' END AS status,
  COUNT(*) AS n_rows
FROM tagged WHERE movement GROUP BY 1, 2
"""

AIRPORT_HOURLY_DEPARTURES_SQL = f"""{_WITH_FLIGHTS}
SELECT aeropuerto,
  CASE WHEN regexp_matches(horaUTC, '^([0-9]{{1,2}}):[0-5][0-9]$')
        AND CAST(regexp_extract(horaUTC, '^([0-9]{{1,2}}):', 1) AS INTEGER) <= 23
       THEN CAST(regexp_extract(horaUTC, '^([0-9]{{1,2}}):', 1) AS INTEGER) END AS hour,
  COUNT(*) AS n_departures, CAST(SUM(pasajeros) AS BIGINT) AS total_pasajeros
FROM clean_flights WHERE tipo_de_movimiento = 'Despegue'
GROUP BY 1, 2
"""

PROVINCE_DEPARTURES_SQL = f"""{_WITH_BOTH}
SELECT a.provincia, CAST(date_trunc('month', f.fecha) AS DATE) AS month,
       COUNT(*) AS n_departures, CAST(SUM(f.pasajeros) AS BIGINT) AS total_pasajeros
FROM clean_flights f LEFT JOIN clean_airports a ON f.aeropuerto = a.aeropuerto
WHERE f.tipo_de_movimiento = 'Despegue'
GROUP BY 1, 2
"""

PROVINCE_DEPARTURES_ONCE_SQL = f"""{_WITH_FLIGHTS}
SELECT p.provincia, CAST(date_trunc('month', f.fecha) AS DATE) AS month, COUNT(*) AS n_departures, CAST(SUM(f.pasajeros) AS BIGINT) AS total_pasajeros
FROM clean_flights f LEFT JOIN (SELECT local, MIN(provincia) AS provincia FROM airport_details GROUP BY local) p ON p.local = f.aeropuerto
WHERE f.tipo_de_movimiento = 'Despegue' GROUP BY 1, 2
"""
