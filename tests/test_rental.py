"""Rental cleaning and reports against DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from tidepool.jobs import rental as jobs
from tidepool.plans import rental as rt

CASES = [
    ("clean_rentals", rt.CLEAN_RENTALS_SQL, False),
    ("well_rated_non_gasoline", rt.WELL_RATED_NON_GASOLINE_SQL, False),
    ("states_fewest_rentals", rt.STATES_FEWEST_RENTALS_SQL, True),
    ("unmatched_rental_states", rt.UNMATCHED_RENTAL_STATES_SQL, False),
    ("rentals_by_state_fuel", rt.RENTALS_BY_STATE_FUEL_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), sql, folder, ordered=ordered)


def test_rating_rounding_and_filters(spark):
    # Listings made up for the test.
    cols = rt.LISTING_COLUMNS
    def listing(rating, state, fuel="DIESEL"):
        return (fuel, rating, "3", "4", "Town", "US", "1", "2", state, "7", "45.0", "Mk", "Md", "car", "2015")
    rows = [listing(None, "AA"), listing("", "AA"), listing("abc", "AA"), listing("3.49", "AA"),
            listing("3.5", "AA"), listing("4.5", "AA"), listing("5", "TX"), listing("5", None),
            listing("5", "tx"), listing("5", "AA", fuel=None)]
    lst = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    st = spark.createDataFrame([("p", "s", "2022", "01", "Alpha", "USA", "state", "AA", "01", "00001234")] * 2,
                               ", ".join(f"{c} string" for c in rt.STATE_COLUMNS))
    out = rt.clean_rentals(lst, st).collect()
    ratings = sorted((r.rating if r.rating is not None else -1, r.state_name) for r in out)
    # Two state rows per matched code double the matched listings.
    assert ratings == sorted([(-1, "AA")] * 4 + [(3, "AA")] * 2 + [(4, "AA")] * 2 + [(5, "AA")] * 2
                             + [(5, "AA")] * 2 + [(5, "tx")])
    assert {r.rate_daily for r in out} == {45}
    assert {r.GNIS_Code for r in out if r.state_name == "AA"} == {1234}
    assert rt.well_rated_non_gasoline(rt.clean_rentals(lst, st)).first()[0] == 4 + 1


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rentals_by_make_year(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(jobs.rentals_by_make_year(spark, folder), rt.RENTALS_BY_MAKE_YEAR_SQL, folder)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_state_listing_share(spark, request, which):
    folder = request.getfixturevalue(which)
    out = jobs.state_listing_share(spark, folder)
    assert_same(out, rt.STATE_LISTING_SHARE_SQL, folder)
    assert abs(sum(r.listing_share for r in out.collect()) - 1.0) < 1e-9
