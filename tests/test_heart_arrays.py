"""Heart-patient, array and raw-shape queries."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same
from tidepool.jobs import arrays as array_jobs
from tidepool.jobs import heart as heart_jobs
from tidepool.jobs import loads as load_jobs
from tidepool.plans import arrays, heart

CASES = [
    ("heart_status", heart.HEART_STATUS_SQL, True),
    ("heart_complete_rows", heart.HEART_COMPLETE_ROWS_SQL, False),
    ("heart_gaps_as_null", heart.HEART_GAPS_AS_NULL_SQL, False),
    ("heart_gap_fill", heart.HEART_GAP_FILL_SQL, False),
    ("lineitem_vectors", arrays.LINEITEM_VECTORS_SQL, False),
    ("embedding_element", arrays.EMBEDDING_ELEMENT_SQL, False),
    ("embedding_slice", arrays.EMBEDDING_SLICE_SQL, False),
    ("embedding_shapes", arrays.EMBEDDING_SHAPES_SQL, False),
    ("embedding_matrices", arrays.EMBEDDING_MATRICES_SQL, False),
    ("embedding_matrix_flatten", arrays.EMBEDDING_MATRIX_FLATTEN_SQL, False),
    ("embedding_matrix_cells", arrays.EMBEDDING_MATRIX_CELLS_SQL, False),
    ("raw_table_shapes", load_jobs.RAW_TABLE_SHAPES_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_duckdb_sql(spark, request, which, name, sql, ordered):
    folder = request.getfixturevalue(which)
    module = heart_jobs if name.startswith("heart") else load_jobs if name.startswith("raw") else array_jobs
    assert_same(getattr(module, name)(spark, folder), sql, folder, ordered=ordered)


def test_label_sums_against_brute_force(spark, odd):
    import numpy as np
    rows = array_jobs.embeddings(spark, odd).collect()
    expected = {}
    for r in rows:
        e = r.embedding
        if e is None or len(e) != 64 or any(x is None for x in e):
            continue
        n, s = expected.get(r.label, (0, np.zeros(64)))
        expected[r.label] = (n + 1, s + np.array(e, dtype=np.float64))
    got = {r.label: (r.n_vectors, np.array(r.sum_vec)) for r in array_jobs.embedding_label_sums(spark, odd).collect()}
    assert set(got) == set(expected)
    for label, (n, s) in expected.items():
        assert got[label][0] == n
        assert np.allclose(got[label][1], s, rtol=1e-9, atol=1e-9)


def test_flatten_undoes_reshape(spark, odd):
    from pyspark.sql import functions as F
    emb = array_jobs.embeddings(spark, odd)
    flat = array_jobs.embedding_matrix_flatten(spark, odd)
    bad = (emb.join(flat, "vec_id").where(F.size("embedding") == 64)
              .where(~F.coalesce(F.col("flat") == F.col("embedding"), F.lit(False))))
    # NULL elements compare as NULL, so compare element-wise with a NULL-safe test.
    bad = bad.where(~F.forall(F.arrays_zip("flat", "embedding"),
                              lambda p: p["flat"].eqNullSafe(p["embedding"])))
    assert bad.count() == 0


def test_disease_risk_held_out_quality(spark, small):
    folder = small.replace("sf0.001", "sf0.01")
    pts = heart_jobs.patients(spark, folder)
    scores = heart.disease_risk(pts)
    assert scores.count() == pts.count()
    assert scores.where("p_disease IS NULL OR p_disease < 0 OR p_disease > 1").count() == 0
    assert heart.pairwise_auc(scores, pts) >= 0.75


def test_auc_on_known_scores(spark):
    # Scores and labels made up for the test: one tie across classes.
    scores = spark.createDataFrame([(1, 0.9), (2, 0.5), (3, 0.5), (4, 0.1)], "patient_id long, p_disease double")
    labels = spark.createDataFrame([(1, "yes"), (2, "yes"), (3, "no"), (4, "no")],
                                   "patient_id long, has_heart_disease string")
    # Pairs: (1,3) win, (1,4) win, (2,3) tie, (2,4) win -> 3.5 / 4.
    assert heart.pairwise_auc(scores, labels) == pytest.approx(0.875)
