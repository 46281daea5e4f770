"""Car-rental listings: cleaning, the state lookup, and the listing reports.

:func:`clean_rentals` keeps rated listings outside Texas, attaches each listing's
state details from the state reference (a left join on the postal code), and
types the numeric columns leniently. Reports take the clean frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.casts import integer_part, round_half_up_int
from tidepool.operators.aggregate import count_by
from tidepool.operators.filters import exclude, present_rows
from tidepool.operators.joins import anti_lookup, enrich
from tidepool.operators.order import bottom_k

# Raw listing headers, in file order.
LISTING_COLUMNS = [
    "fuel_type", "rating", "renter_trips_taken", "review_count", "location_city",
    "location_country", "location_latitude", "location_longitude", "location_state",
    "owner_id", "rate_daily", "vehicle_make", "vehicle_model", "vehicle_type", "vehicle_year",
]
# Raw state-reference headers, in file order.
STATE_COLUMNS = [
    "geo_point", "geo_shape", "year", "src_code_state", "src_name_state", "src_area_code",
    "type", "src_postal_state_abbreviation", "state_fips_code", "src_gnis_code",
]
RENTAL_SCHEMA = ("fuelType string, rating int, renterTripsTaken int, reviewCount int, city string, "
                 "state_name string, owner_id int, rate_daily int, make string, model string, "
                 "year int, year_georef string, Code_State int, Name_State string, Area_Code string, "
                 "Type string, state_abbreviation string, GNIS_Code int")
EXCLUDED_STATE = "TX"
GASOLINE = "gasoline"


# How the load reads numbers; what these give NULL for is unusable.
LISTING_CASTS = {"rating": round_half_up_int} | dict.fromkeys(
    ["renter_trips_taken", "review_count", "owner_id", "rate_daily", "vehicle_year"], integer_part)
STATE_CASTS = dict.fromkeys(["year", "src_code_state", "src_gnis_code"], integer_part)


def kept_listings(listings: DataFrame, exclude_state: str = EXCLUDED_STATE) -> DataFrame:
    """Listings with a raw rating (empty text counts as present) whose state is
    known and is not exactly ``exclude_state``."""
    return exclude(present_rows(listings, "rating"), "location_state", exclude_state)


def state_details(states: DataFrame) -> DataFrame:
    """The state columns a listing receives, keyed by postal code; the polygon
    and point text are never read."""
    return states.select(
        F.col("src_postal_state_abbreviation").alias("__state_key"),
        STATE_CASTS["year"]("year").cast("string").alias("year_georef"),
        STATE_CASTS["src_code_state"]("src_code_state").alias("Code_State"),
        F.col("src_name_state").alias("Name_State"),
        F.col("src_area_code").alias("Area_Code"),
        F.col("type").alias("Type"),
        F.col("src_postal_state_abbreviation").alias("state_abbreviation"),
        STATE_CASTS["src_gnis_code"]("src_gnis_code").alias("GNIS_Code"),
    )


def clean_rentals(listings: DataFrame, states: DataFrame, exclude_state: str = EXCLUDED_STATE) -> DataFrame:
    """Clean listings joined to their states (unmatched listings keep NULL state
    columns; a code listed twice yields two rows), with numeric text typed."""
    kept = kept_listings(listings, exclude_state).select(
        F.lower("fuel_type").alias("fuelType"),
        LISTING_CASTS["rating"]("rating").alias("rating"),
        LISTING_CASTS["renter_trips_taken"]("renter_trips_taken").alias("renterTripsTaken"),
        LISTING_CASTS["review_count"]("review_count").alias("reviewCount"),
        F.col("location_city").alias("city"),
        F.col("location_state").alias("state_name"),
        LISTING_CASTS["owner_id"]("owner_id").alias("owner_id"),
        LISTING_CASTS["rate_daily"]("rate_daily").alias("rate_daily"),
        F.col("vehicle_make").alias("make"),
        F.col("vehicle_model").alias("model"),
        LISTING_CASTS["vehicle_year"]("vehicle_year").alias("year"),
    )
    joined = enrich(kept, state_details(states), "state_name", "__state_key")
    return joined.drop("__state_key")


def well_rated_non_gasoline(rentals: DataFrame, min_rating: int = 4) -> DataFrame:
    """Listings rated at least ``min_rating`` whose fuel is known and not gasoline."""
    rows = rentals.where(F.col("fuelType").isNotNull() & (F.col("fuelType") != GASOLINE)
                         & (F.col("rating") >= min_rating))
    return count_by(rows, name="total_alquileres")


def states_fewest_rentals(rentals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the fewest listing rows (unmatched listings form a
    NULL state); ties go to the smaller name, NULL after every name."""
    counts = count_by(rentals, "Name_State", name="total_alquileres")
    top = bottom_k(counts, "total_alquileres", k, ["Name_State"])
    return top.select("total_alquileres", F.col("Name_State").alias("name_state"))


def unmatched_rental_states(listings: DataFrame, states: DataFrame,
                            exclude_state: str = EXCLUDED_STATE) -> DataFrame:
    """State codes of kept listings missing from the state reference, with their
    listing counts (counted per code before meeting the state table)."""
    counts = count_by(kept_listings(listings, exclude_state), "location_state", name="n_listings")
    counts = counts.withColumnRenamed("location_state", "state_name")
    return anti_lookup(counts, "state_name", states, "src_postal_state_abbreviation")


def rentals_by_state_fuel(rentals: DataFrame) -> DataFrame:
    """Listing rows, mean rating and mean daily rate per state and fuel type."""
    return rentals.groupBy("Name_State", "fuelType").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("rating").alias("avg_rating"),
        F.avg("rate_daily").alias("avg_rate_daily"))


def rentals_by_make_year(rentals: DataFrame) -> DataFrame:
    """Listing rows, mean rating and mean daily rate per vehicle make and model year."""
    return rentals.groupBy("make", "year").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("rating").alias("avg_rating"),
        F.avg("rate_daily").alias("avg_rate_daily"))


def state_listing_share(rentals: DataFrame, min_rating: int = 4) -> DataFrame:
    """Per state (NULL for listings without a state match): listing rows and
    their share of all clean listing rows, and listings rated at least
    ``min_rating`` with their share of all such listings. Per-state counts are
    one grouped aggregation; the two totals are a scalar subquery over it."""
    well_rated = F.coalesce(F.col("rating") >= min_rating, F.lit(False))
    per_state = rentals.groupBy("Name_State").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count_if(well_rated).alias("n_well_rated"))
    totals = per_state.agg(F.sum("n_listings").alias("t"), F.sum("n_well_rated").alias("w"))
    return per_state.select(
        "Name_State", "n_listings",
        F.try_divide(F.col("n_listings"), totals.select("t").scalar()).cast("double").alias("listing_share"),
        "n_well_rated",
        F.try_divide(F.col("n_well_rated"), totals.select("w").scalar()).cast("double").alias("well_rated_share"))


def owner_fleets(listings: DataFrame, exclude_state: str = EXCLUDED_STATE) -> DataFrame:
    """Vehicles, states, trips and mean daily rate per owner, over the listings that the load keeps.
    Fully repeated listings are one vehicle; owners without a number are left out."""
    vehicles = kept_listings(listings.select(*LISTING_COLUMNS), exclude_state).distinct()
    typed = vehicles.withColumns({c: LISTING_CASTS[c](c) for c in ("owner_id", "renter_trips_taken", "rate_daily")})
    return typed.where(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("n_vehicles"), F.count_distinct("location_state").alias("n_states"),
        F.sum("renter_trips_taken").alias("total_trips"), F.avg("rate_daily").alias("avg_rate_daily"))


# ------------------------------------------------------------------ DuckDB SQL
# DuckDB statements over the raw tables registered under their own names.

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _int_sql(col: str) -> str:
    t = f"trim({col})"
    digits = f"regexp_extract({t}, '^[+-]?[0-9]*', 0)"
    return (f"(CASE WHEN regexp_matches({t}, {_DECIMAL}) THEN CASE WHEN regexp_matches({digits}, '^[+-]?$') "
            f"THEN 0 ELSE TRY_CAST({digits} AS INTEGER) END END)")


CLEAN_RENTALS_SQL = f"""
SELECT lower(l.fuel_type) AS fuelType,
  CAST(CASE WHEN regexp_matches(trim(l.rating), {_DECIMAL})
       THEN round(TRY_CAST(trim(l.rating) AS DOUBLE)) END AS INTEGER) AS rating,
  {_int_sql('l.renter_trips_taken')} AS renterTripsTaken,
  {_int_sql('l.review_count')} AS reviewCount,
  l.location_city AS city, l.location_state AS state_name,
  {_int_sql('l.owner_id')} AS owner_id, {_int_sql('l.rate_daily')} AS rate_daily,
  l.vehicle_make AS make, l.vehicle_model AS model, {_int_sql('l.vehicle_year')} AS year,
  CAST({_int_sql('s.year')} AS VARCHAR) AS year_georef,
  {_int_sql('s.src_code_state')} AS Code_State, s.src_name_state AS Name_State,
  s.src_area_code AS Area_Code, s.type AS Type, s.src_postal_state_abbreviation AS state_abbreviation,
  {_int_sql('s.src_gnis_code')} AS GNIS_Code
FROM rental_listings l
LEFT JOIN state_georef s ON l.location_state = s.src_postal_state_abbreviation
WHERE l.rating IS NOT NULL AND l.location_state <> 'TX'
"""

_WITH_RENTALS = f"WITH clean_rentals AS ({CLEAN_RENTALS_SQL})"

WELL_RATED_NON_GASOLINE_SQL = f"""{_WITH_RENTALS}
SELECT COUNT(*) AS total_alquileres FROM clean_rentals
WHERE fuelType IS NOT NULL AND fuelType <> 'gasoline' AND rating >= 4
"""

STATES_FEWEST_RENTALS_SQL = f"""{_WITH_RENTALS}
SELECT COUNT(*) AS total_alquileres, Name_State AS name_state FROM clean_rentals
GROUP BY Name_State ORDER BY total_alquileres ASC, name_state ASC NULLS LAST LIMIT 5
"""

UNMATCHED_RENTAL_STATES_SQL = """
SELECT location_state AS state_name, COUNT(*) AS n_listings FROM rental_listings
WHERE rating IS NOT NULL AND location_state <> 'TX'
  AND location_state NOT IN (SELECT src_postal_state_abbreviation FROM state_georef
                             WHERE src_postal_state_abbreviation IS NOT NULL)
GROUP BY location_state
"""

RENTALS_BY_STATE_FUEL_SQL = f"""{_WITH_RENTALS}
SELECT Name_State, fuelType, COUNT(*) AS n_listings, avg(rating) AS avg_rating,
       avg(rate_daily) AS avg_rate_daily
FROM clean_rentals GROUP BY Name_State, fuelType
"""

RENTALS_BY_MAKE_YEAR_SQL = f"""{_WITH_RENTALS}
SELECT make, year, COUNT(*) AS n_listings, avg(rating) AS avg_rating, avg(rate_daily) AS avg_rate_daily
FROM clean_rentals GROUP BY make, year
"""

STATE_LISTING_SHARE_SQL = f"""{_WITH_RENTALS},
per_state AS (
  SELECT Name_State, COUNT(*) AS n_listings, COUNT(*) FILTER (WHERE rating >= 4) AS n_well_rated
  FROM clean_rentals GROUP BY Name_State)
SELECT Name_State, n_listings, n_listings / (SELECT SUM(n_listings) FROM per_state) AS listing_share,
       n_well_rated,
       CASE WHEN (SELECT SUM(n_well_rated) FROM per_state) > 0
            THEN n_well_rated / (SELECT SUM(n_well_rated) FROM per_state) END AS well_rated_share
FROM per_state
"""

OWNER_FLEETS_SQL = f"""
WITH vehicles AS (SELECT DISTINCT * FROM rental_listings WHERE rating IS NOT NULL AND location_state <> 'TX'),
typed AS (SELECT {_int_sql('owner_id')} AS owner, location_state, {_int_sql('renter_trips_taken')} AS trips, {_int_sql('rate_daily')} AS rate FROM vehicles)
SELECT owner AS owner_id, COUNT(*) AS n_vehicles, COUNT(DISTINCT location_state) AS n_states, CAST(SUM(trips) AS BIGINT) AS total_trips, AVG(rate) AS avg_rate_daily
FROM typed WHERE owner IS NOT NULL GROUP BY 1
"""
