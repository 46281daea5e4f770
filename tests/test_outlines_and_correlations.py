"""State outlines and correlations, on rows made up for these tests."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from tidepool.jobs import heart as heart_jobs
from tidepool.jobs import loads as jobs
from tidepool.plans import heart, loads
from tidepool.plans.state_outlines import rental_states_by_position, state_outlines


def _square(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size]]


def test_listings_are_placed_in_states(spark):
    hole = {"type": "Polygon", "coordinates": [_square(0, 0, 10), [*_square(4, 4, 2), [4, 4]]]}
    parts = {"type": "MultiPolygon", "coordinates": [[_square(20, 0, 1)], [_square(9, 9, 5)]]}
    states = spark.createDataFrame([("AA", json.dumps(hole)), ("BB", json.dumps(parts)), ("BB", "no shape"), ("CC", None), ("CC", json.dumps({"type": "Point", "coordinates": [1, 1]}))],
                                   "src_postal_state_abbreviation string, geo_shape string")
    places = [("AA", " 1 ", "1"), ("AA", "1.0", "1"), ("AA", "5", "5"), ("AA", "4", "5"), (None, "0.5", "20.5"), ("BB", "9.5", "9.5"), ("BB", "x", "1"), ("BB", None, "1"), ("BB", "0", "5"), ("BB", "-1", "5")]
    listings = spark.createDataFrame(places, "location_state string, location_latitude string, location_longitude string")
    got = sorted((tuple(r) for r in rental_states_by_position(listings, state_outlines(states)).collect()), key=repr)
    # Inside twice and on the hole's edge; in the hole; in both states; on an outline; and without a place or outside all.
    assert got == sorted([("AA", "AA", 3), ("AA", None, 1), (None, "BB", 1), ("BB", "AA", 2), ("BB", "BB", 1), ("BB", None, 3)], key=repr)


def _covers(shape, x, y):
    """Whether a polygon without holes covers a point, by the angles under which it sees its sides."""
    turn = 0.0
    ring = shape["coordinates"][0]
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        turn += math.remainder(math.atan2(y2 - y, x2 - x) - math.atan2(y1 - y, x1 - x), 2 * math.pi)
    return round(turn / (2 * math.pi)) % 2 == 1


def test_every_listing_is_placed(spark, small):
    shapes = [(r.src_postal_state_abbreviation, json.loads(r.geo_shape)) for r in spark.read.parquet(f"{small}/state_georef.parquet").collect()]
    assert all(s["type"] == "Polygon" and len(s["coordinates"]) == 1 for _, s in shapes)
    expected = {}
    for r in spark.read.parquet(f"{small}/rental_listings.parquet").collect():
        at = float(r.location_longitude), float(r.location_latitude)
        for state in {name for name, s in shapes if _covers(s, *at)} or {None}:
            expected[r.location_state, state] = expected.get((r.location_state, state), 0) + 1
    assert {(a, b): n for a, b, n in jobs.rental_states_by_position(spark, small).collect()} == expected
    assert spark.table(loads.STATE_OUTLINES_TABLE).schema["lon"].dataType.simpleString() == "array<double>"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_correlations_match_numpy(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = heart_jobs.patients(spark, folder).collect()
    value = lambda r, c: {"yes": 1.0, "no": 0.0}.get(r[c]) if c == "has_heart_disease" else r[c]
    got = heart_jobs.heart_correlations(spark, folder).collect()
    assert len(got) == 78
    for a, b, n, r in got:
        both = [(x, y) for x, y in ((value(p, a), value(p, b)) for p in rows) if x is not None and y is not None and math.isfinite(x) and math.isfinite(y)]
        assert n == len(both) and r == pytest.approx(np.corrcoef(np.array(both, float).T)[0, 1], abs=1e-9)


def test_correlations_of_equal_values(spark):
    patients = spark.createDataFrame([(1, 0.1, "yes"), (2, 0.1, "no"), (3, float("nan"), "no")], "age int, oldpeak double, has_heart_disease string")
    for c in heart.HEART_COLUMNS:
        if c not in patients.columns:
            patients = patients.selectExpr("*", f"CAST(NULL AS double) AS {c}")
    got = {(r[0], r[1]): (r[2], r[3]) for r in heart.correlations(patients).collect()}
    assert got["age", "oldpeak"] == (2, None) and got["age", "thal"] == (0, None)
    assert got["age", "has_heart_disease"] == (3, pytest.approx(-math.sqrt(3) / 2))
