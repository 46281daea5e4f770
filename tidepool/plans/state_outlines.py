"""State outlines from GeoJSON text, and the states in which rented vehicles stand."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.casts import decimal_to_float

_RING = "array<array<double>>"


def state_outlines(states: DataFrame) -> DataFrame:
    """One row per ring of every state's polygons: state, polygon (its number in the row's shape), ring (0 is
    the outline, others are holes), lon and lat in degrees. Text that is no polygon gives no rows."""
    shape = F.from_json("geo_shape", "type string, coordinates string", {"mode": "PERMISSIVE"})
    text = F.col("shape.coordinates")
    polygons = (F.when(F.col("shape.type") == "Polygon", F.array(F.from_json(text, f"array<{_RING}>")))
                 .when(F.col("shape.type") == "MultiPolygon", F.from_json(text, f"array<array<{_RING}>>")))
    rows = states.select(F.col("src_postal_state_abbreviation").alias("state"), shape.alias("shape"))
    each = rows.select("state", F.monotonically_increasing_id().alias("shape_id"), F.posexplode(polygons).alias("polygon", "rings"))
    rings = each.select("state", "shape_id", "polygon", F.posexplode("rings").alias("ring", "points"))
    return rings.select("state", "shape_id", "polygon", "ring", F.transform("points", lambda p: F.get(p, F.lit(0))).alias("lon"), F.transform("points", lambda p: F.get(p, F.lit(1))).alias("lat"))


def in_ring(x: np.ndarray, y: np.ndarray, lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For points, whether they are inside a ring, and whether they are on its edge."""
    inside, edge = np.zeros(len(x), bool), np.zeros(len(x), bool)
    near = np.flatnonzero((x >= lon.min()) & (x <= lon.max()) & (y >= lat.min()) & (y <= lat.max()))
    px, py = x[near], y[near]
    within, touches = inside[near], edge[near]
    for x1, y1, x2, y2 in zip(lon, lat, np.roll(lon, -1), np.roll(lat, -1)) if len(near) else ():
        side = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
        touches |= (side == 0) & (np.minimum(x1, x2) <= px) & (px <= np.maximum(x1, x2)) & (np.minimum(y1, y2) <= py) & (py <= np.maximum(y1, y2))
        # A ray to the east crosses the line if its ends lie above and below and it is to the right.
        within ^= ((y1 > py) != (y2 > py)) & ((side > 0) == (y2 > y1)) & (side != 0)
    inside[near], edge[near] = within, touches
    return inside, edge


def rental_states_by_position(listings: DataFrame, outlines: DataFrame) -> DataFrame:
    """Listings per state that they name and state that covers their position (NULL if there is none): state_name,
    located_state, n_listings. Where states overlap, a listing counts for each.

    Listings are first counted per place. The outlines go to every task; there are as many as
    there are states, however many listings."""
    polygons: dict[str, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
    for row in outlines.where("size(lon) > 0 AND NOT exists(lon, c -> c IS NULL) AND NOT exists(lat, c -> c IS NULL)").orderBy("ring").toLocalIterator():
        polygons[row.state][row.shape_id, row.polygon].append((row.ring, np.array(row.lon), np.array(row.lat)))
    shared = listings.sparkSession.sparkContext.broadcast({state: list(shapes.values()) for state, shapes in polygons.items()})

    def locate(batches):
        for batch in batches:
            x, y = (batch.column(c).fill_null(float("nan")).to_numpy(zero_copy_only=False) for c in ("lon", "lat"))
            found, names = [], []
            for state, shapes in shared.value.items():
                covered = np.zeros(len(x), bool)
                for rings in shapes:
                    tests = [(ring, *in_ring(x, y, lon, lat)) for ring, lon, lat in rings]
                    hole = np.any([inside & ~edge for ring, inside, edge in tests if ring], axis=0) if len(tests) > 1 else False
                    covered |= np.any([edge for _, _, edge in tests], axis=0) | (tests[0][1] & (tests[0][0] == 0) & ~np.asarray(hole))
                found.append(np.flatnonzero(covered))
                names += [state] * len(found[-1])
            nowhere = np.setdiff1d(np.arange(len(x)), np.concatenate(found) if found else [])
            rows = pa.array(np.concatenate([*found, nowhere]).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("state_name").take(rows), pa.array(names + [None] * len(nowhere), pa.string()), batch.column("n").take(rows)], ["state_name", "located_state", "n"])

    lat, lon = decimal_to_float("location_latitude"), decimal_to_float("location_longitude")
    placed = F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))
    places = listings.groupBy(F.col("location_state").alias("state_name"), placed.alias("place")).agg(F.count(F.lit(1)).alias("n"))
    located = places.select("state_name", "place.lat", "place.lon", "n").mapInArrow(locate, "state_name string, located_state string, n long")
    return located.groupBy("state_name", "located_state").agg(F.sum("n").alias("n_listings"))
