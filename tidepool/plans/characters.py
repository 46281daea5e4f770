"""Exploration of the character table: typing, selection, flags, updates,
filters, gap filling, summaries, profiling, sorting and positional access.

:func:`characters_typed` reads the raw text the way a CSV reader with type
inference would: the missing marker ``NA`` and empty text become NULL, and the
numeric columns become doubles. Every other function takes that typed frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.casts import decimal_to_float, markers_to_null
from tidepool.functions.text import concat_label
from tidepool.operators.aggregate import column_maxima, column_means, distinct_rows, duplicate_rows
from tidepool.operators.columns import derive, rename_with, select_at, update_where, with_constant, with_flag
from tidepool.operators.filters import missing_rows, where
from tidepool.operators.missing import fill_missing, impute_mean
from tidepool.operators.order import head, sort_key, sort_rows, tail
from tidepool.operators.profile import distinct_counts, frequencies, profile_columns, profile_numeric

# Raw character headers, in file order, and the ones holding numbers.
CHARACTER_COLUMNS = [
    "name", "height", "mass", "hair_color", "skin_color", "eye_color", "birth_year",
    "sex", "gender", "homeworld", "species",
]
NUMERIC_COLUMNS = ["height", "mass", "birth_year"]
MISSING_MARKERS = ("NA", "")

# Update and fill constants.
HEIGHT_FIX_VALUE = 185
GAP_FILLS = {"homeworld": "nulo_home", "species": "nulo_species"}
CONSTANT_NAME, CONSTANT_VALUE = "nueva_variable", 999
SHORT_BELOW, TALL_ABOVE = 150, 220


def characters_typed(raw: DataFrame) -> DataFrame:
    """Markers to NULL in every column; numeric columns as doubles (NULL unless
    the space-trimmed text is a decimal number)."""
    cols = []
    for c in CHARACTER_COLUMNS:
        value = markers_to_null(c, MISSING_MARKERS)
        cols.append((decimal_to_float(value, "double") if c in NUMERIC_COLUMNS else value).alias(c))
    return raw.select(*cols)


def columns_by_position(df: DataFrame, start: int = 0, stop: int = 2) -> DataFrame:
    return select_at(df, start, stop)


def upper_names(df: DataFrame) -> DataFrame:
    return rename_with(df, str.upper)


def with_new_constant(df: DataFrame, name: str = CONSTANT_NAME, value: int = CONSTANT_VALUE) -> DataFrame:
    return derive(with_constant(df, name, value), name, F.col(name).cast("long"))


def hair_missing_flags(df: DataFrame) -> DataFrame:
    return with_flag(df.select("name", "hair_color"), "hair_missing", F.col("hair_color").isNull())


def height_fix(df: DataFrame, target: str | None = None, value: float = HEIGHT_FIX_VALUE) -> DataFrame:
    """Set the height of the characters named exactly ``target``; by default the name that
    most characters have (of several, the first by code point)."""
    names = df.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    name = F.lit(target) if target is not None else names.orderBy(F.desc("n"), "name").limit(1).select("name").scalar()
    return update_where(df, F.col("name") == name, "height", value)


def extreme_heights(df: DataFrame, low: float = SHORT_BELOW, high: float = TALL_ABOVE) -> DataFrame:
    return where(df, f"height < {float(low)} OR height > {float(high)}")


def missing_hair(df: DataFrame) -> DataFrame:
    return missing_rows(df, "hair_color")


def fill_gaps(df: DataFrame, values: dict | None = None) -> DataFrame:
    return fill_missing(df, values or GAP_FILLS)


def impute_height(df: DataFrame) -> DataFrame:
    return impute_mean(df, "height")


def means(df: DataFrame) -> DataFrame:
    return column_means(df)


def maxima(df: DataFrame) -> DataFrame:
    return column_maxima(df)


def distinct_per_column(df: DataFrame) -> DataFrame:
    return distinct_counts(df)


def colour_pairs(df: DataFrame) -> DataFrame:
    return distinct_rows(df, ["hair_color", "skin_color"])


def colour_pairs_repeated(df: DataFrame) -> DataFrame:
    return duplicate_rows(df, ["hair_color", "skin_color"])


def status(df: DataFrame) -> DataFrame:
    return profile_columns(df)


def numeric_profile(df: DataFrame, approx: bool = False) -> DataFrame:
    return profile_numeric(df, NUMERIC_COLUMNS, approx=approx)


def category_frequencies(df: DataFrame) -> DataFrame:
    return frequencies(df, [c for c in CHARACTER_COLUMNS if c not in NUMERIC_COLUMNS and c != "name"])


def by_birth_year(df: DataFrame, ascending: bool = True) -> DataFrame:
    return sort_rows(df, "birth_year", ascending)


def first_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows ordered by every column in table order, NULL last."""
    return head(df, [sort_key(c) for c in CHARACTER_COLUMNS], n)


def last_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Last ``n`` rows of the same order, still ascending."""
    return tail(df, CHARACTER_COLUMNS, n)


def heights_in_metres(df: DataFrame) -> DataFrame:
    return derive(df, "height_mts", F.col("height") / 100)


def labels(df: DataFrame) -> DataFrame:
    return df.select("name", concat_label("Personaje: ", F.col("name"), " lugar ", F.col("homeworld")).alias("label"))


# ------------------------------------------------------------------ DuckDB SQL
# DuckDB statements over the raw tables registered under their own names.

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def _typed_column(c: str) -> str:
    text = f"CASE WHEN {c} IN ('NA', '') THEN NULL ELSE {c} END"
    if c in NUMERIC_COLUMNS:
        return f"CASE WHEN regexp_matches(trim({text}), {_DECIMAL}) THEN TRY_CAST(trim({text}) AS DOUBLE) END AS {c}"
    return f"{text} AS {c}"


CHARACTERS_TYPED_SQL = "SELECT " + ", ".join(_typed_column(c) for c in CHARACTER_COLUMNS) + " FROM characters"
_WITH_TYPED = f"WITH t AS ({CHARACTERS_TYPED_SQL})"

CHARACTER_COLUMNS_BY_POSITION_SQL = f"{_WITH_TYPED} SELECT name, height FROM t"
CHARACTERS_UPPER_NAMES_SQL = f"{_WITH_TYPED} SELECT " + ", ".join(
    f"{c} AS {c.upper()}" for c in CHARACTER_COLUMNS) + " FROM t"
CHARACTERS_WITH_CONSTANT_SQL = f"{_WITH_TYPED} SELECT *, CAST(999 AS BIGINT) AS nueva_variable FROM t"
HAIR_MISSING_FLAGS_SQL = f"{_WITH_TYPED} SELECT name, hair_color, hair_color IS NULL AS hair_missing FROM t"
CHARACTER_HEIGHT_FIX_SQL = f"""{_WITH_TYPED}
SELECT * REPLACE (CASE WHEN name = (SELECT name FROM t WHERE name IS NOT NULL GROUP BY name ORDER BY COUNT(*) DESC, name LIMIT 1) THEN 185.0 ELSE height END AS height) FROM t"""
EXTREME_HEIGHT_CHARACTERS_SQL = f"{_WITH_TYPED} SELECT * FROM t WHERE height < 150 OR height > 220"
CHARACTERS_MISSING_HAIR_SQL = f"{_WITH_TYPED} SELECT * FROM t WHERE hair_color IS NULL"
FILL_CHARACTER_GAPS_SQL = f"""{_WITH_TYPED}
SELECT * REPLACE (coalesce(homeworld, 'nulo_home') AS homeworld, coalesce(species, 'nulo_species') AS species)
FROM t"""
IMPUTE_HEIGHT_MEAN_SQL = f"""{_WITH_TYPED}
SELECT * REPLACE (coalesce(height, (SELECT avg(height) FROM t)) AS height) FROM t"""
CHARACTER_MEANS_SQL = f"""{_WITH_TYPED}
SELECT avg(height) AS mean_height, avg(mass) AS mean_mass, avg(birth_year) AS mean_birth_year FROM t"""
CHARACTER_MAXIMA_SQL = f"{_WITH_TYPED} SELECT " + ", ".join(
    f"max({c}) AS {c}" for c in CHARACTER_COLUMNS) + " FROM t"
CHARACTER_DISTINCT_COUNTS_SQL = f"{_WITH_TYPED} " + " UNION ALL ".join(
    f"SELECT '{c}' AS variable, COUNT(DISTINCT {c}) AS n_distinct FROM t" for c in CHARACTER_COLUMNS)
COLOUR_PAIRS_DISTINCT_SQL = f"{_WITH_TYPED} SELECT DISTINCT hair_color, skin_color FROM t"
COLOUR_PAIRS_REPEATED_SQL = f"""{_WITH_TYPED}
SELECT hair_color, skin_color FROM (
  SELECT hair_color, skin_color, unnest(range(n - 1)) AS k FROM (
    SELECT hair_color, skin_color, COUNT(*) AS n FROM t GROUP BY ALL))"""
CHARACTER_STATUS_SQL = f"{_WITH_TYPED} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS variable, '{'double' if c in NUMERIC_COLUMNS else 'string'}' AS dtype,
       COUNT(*) FILTER (WHERE {c} IS NULL) AS n_missing,
       COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) AS p_missing,
       {f'COUNT(*) FILTER (WHERE {c} = 0)' if c in NUMERIC_COLUMNS else 'CAST(0 AS BIGINT)'} AS n_zero,
       {f'COUNT(*) FILTER (WHERE {c} = 0)' if c in NUMERIC_COLUMNS else '0'} / COUNT(*) AS p_zero,
       COUNT(DISTINCT {c}) AS n_distinct FROM t""" for c in CHARACTER_COLUMNS)
CHARACTER_NUMERIC_PROFILE_SQL = f"{_WITH_TYPED} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS variable, avg({c}) AS mean, stddev_samp({c}) AS std_dev,
       CASE WHEN avg({c}) <> 0 THEN stddev_samp({c}) / avg({c}) END AS variation_coef,
       """ + ", ".join(f"quantile_cont({c}, {q}) AS p{int(round(q * 100)):02d}"
                      for q in (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)) + " FROM t"
    for c in NUMERIC_COLUMNS)
CHARACTER_FREQUENCIES_SQL = f"""{_WITH_TYPED},
v AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS variable, {c} AS value FROM t WHERE {c} IS NOT NULL"
    for c in CHARACTER_COLUMNS if c not in NUMERIC_COLUMNS and c != "name") + """),
f AS (SELECT variable, value, COUNT(*) AS frequency FROM v GROUP BY ALL)
SELECT variable, value, frequency, frequency / sum(frequency) OVER (PARTITION BY variable) AS share,
  sum(frequency) OVER (PARTITION BY variable ORDER BY frequency DESC, value ASC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  / sum(frequency) OVER (PARTITION BY variable) AS cumulative_share
FROM f"""
_ALL_ASC = ", ".join(f"{c} ASC NULLS LAST" for c in CHARACTER_COLUMNS)
FIRST_CHARACTERS_SQL = f"{_WITH_TYPED} SELECT * FROM t ORDER BY {_ALL_ASC} LIMIT 5"
LAST_CHARACTERS_SQL = f"""{_WITH_TYPED} SELECT * FROM (
  SELECT * FROM t ORDER BY {", ".join(f"{c} DESC NULLS FIRST" for c in CHARACTER_COLUMNS)} LIMIT 5)
ORDER BY {_ALL_ASC}"""
CHARACTERS_BY_BIRTH_YEAR_SQL = f"{_WITH_TYPED} SELECT * FROM t ORDER BY birth_year ASC NULLS LAST"
HEIGHTS_IN_METRES_SQL = f"{_WITH_TYPED} SELECT *, height / 100 AS height_mts FROM t"
CHARACTER_LABELS_SQL = f"{_WITH_TYPED} SELECT name, 'Personaje: ' || name || ' lugar ' || homeworld AS label FROM t"
