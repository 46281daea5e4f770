"""Character exploration queries against DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from tidepool.jobs import characters as jobs
from tidepool.plans import characters as ch

CASES = [
    ("characters_typed", ch.CHARACTERS_TYPED_SQL, False),
    ("character_columns_by_position", ch.CHARACTER_COLUMNS_BY_POSITION_SQL, False),
    ("characters_upper_names", ch.CHARACTERS_UPPER_NAMES_SQL, False),
    ("characters_with_constant", ch.CHARACTERS_WITH_CONSTANT_SQL, False),
    ("hair_missing_flags", ch.HAIR_MISSING_FLAGS_SQL, False),
    ("character_height_fix", ch.CHARACTER_HEIGHT_FIX_SQL, False),
    ("extreme_height_characters", ch.EXTREME_HEIGHT_CHARACTERS_SQL, False),
    ("characters_missing_hair", ch.CHARACTERS_MISSING_HAIR_SQL, False),
    ("fill_character_gaps", ch.FILL_CHARACTER_GAPS_SQL, False),
    ("impute_height_mean", ch.IMPUTE_HEIGHT_MEAN_SQL, False),
    ("character_means", ch.CHARACTER_MEANS_SQL, False),
    ("character_maxima", ch.CHARACTER_MAXIMA_SQL, False),
    ("character_distinct_counts", ch.CHARACTER_DISTINCT_COUNTS_SQL, True),
    ("colour_pairs_distinct", ch.COLOUR_PAIRS_DISTINCT_SQL, False),
    ("colour_pairs_repeated", ch.COLOUR_PAIRS_REPEATED_SQL, False),
    ("colour_pairs_csv_export", ch.COLOUR_PAIRS_DISTINCT_SQL, False),
    ("character_status", ch.CHARACTER_STATUS_SQL, True),
    ("character_numeric_profile", ch.CHARACTER_NUMERIC_PROFILE_SQL, True),
    ("character_frequencies", ch.CHARACTER_FREQUENCIES_SQL, False),
    ("first_characters", ch.FIRST_CHARACTERS_SQL, True),
    ("last_characters", ch.LAST_CHARACTERS_SQL, True),
    ("characters_by_birth_year", ch.CHARACTERS_BY_BIRTH_YEAR_SQL, False),
    ("heights_in_metres", ch.HEIGHTS_IN_METRES_SQL, False),
    ("character_labels", ch.CHARACTER_LABELS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder, ordered=ordered)


def test_birth_year_order_nulls_last_both_ways(spark, odd):
    df = jobs.typed(spark, odd)
    for asc in (True, False):
        years = [r.birth_year for r in ch.by_birth_year(df, asc).collect()]
        present = [y for y in years if y is not None]
        assert years == present + [None] * (len(years) - len(present))
        assert present == sorted(present, reverse=not asc)


def test_repeated_plus_distinct_pairs_equal_rows(spark, odd):
    df = jobs.typed(spark, odd)
    assert ch.colour_pairs_repeated(df).count() + ch.colour_pairs(df).count() == df.count()


def test_mean_imputation_in_double(spark):
    from tidepool.operators.missing import impute_mean
    df = spark.createDataFrame([(1,), (2,), (None,)], "x int")
    assert [r.x for r in impute_mean(df, "x").collect()] == [1.0, 2.0, 1.5]


def test_distinct_and_repeats_with_nulls(spark):
    from tidepool.operators.aggregate import distinct_rows, duplicate_rows
    df = spark.createDataFrame([("a", None)] * 3, "x string, y string")
    assert distinct_rows(df).count() == 1
    assert duplicate_rows(df).count() == 2


def test_hot_row_repeats_are_split(spark):
    from tidepool.operators.aggregate import replicate
    df = spark.createDataFrame([("hot", 25), ("cold", 1)], "k string, n long")
    out = replicate(df, "n", chunk=4)
    assert out.count() == 26
    assert out.where("k = 'hot'").count() == 25


def test_height_of_the_most_frequent_name(spark):
    people = spark.createDataFrame([("b", 1.0), ("a", None), ("a", 2.0), ("b", 3.0), (None, 4.0), (None, 4.0), (None, 4.0)], "name string, height double")
    heights = lambda df: sorted((r.name or "", r.height or 0.0) for r in df.collect())
    assert heights(ch.height_fix(people)) == [("", 4.0)] * 3 + [("a", 185.0)] * 2 + [("b", 1.0), ("b", 3.0)]
    assert heights(ch.height_fix(people, "b", 7)) == [("", 4.0)] * 3 + [("a", 0.0), ("a", 2.0)] + [("b", 7.0)] * 2
