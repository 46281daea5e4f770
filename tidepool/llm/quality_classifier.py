"""A quality classifier for texts: a linear support vector machine on naive Bayes features.

A text is described by which short runs of characters occur in it, hashed into `BUCKETS`
buckets, and by how much of it repeats. Each of these indicators is scaled by the log-ratio of its
frequencies in good and bad texts, and a linear hinge-loss model is fitted on top by dual
coordinate descent. A logistic curve, fitted on margins from models that had not seen the
rows, turns margins into probabilities.

The model is fitted on at most `sample_rows` labelled documents, chosen by a hash of their id,
and scores every document from its text alone. A null text counts as empty, which gets a
score like any other. Each row gets its own score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidepool.llm.quality_rules import rule_statistics
from tidepool.llm.text_blocks import TextBlock, mix, text_blocks
from tidepool.llm.tokens import column_type

BUCKETS = 1 << 17
NGRAM_BYTES = (2, 3)
SAMPLE_ROWS = 6000


def indicators(block: TextBlock) -> Iterator[np.ndarray]:
    """The buckets of each document's distinct n-grams, and of its repetition in steps of a tenth."""
    data = block.data.astype(np.uint64)
    hashed = []
    for n in NGRAM_BYTES:
        gram = np.full(max(0, len(data) - n + 1), n, np.uint64)
        for k in range(n):
            gram = (gram << np.uint64(8)) | data[k : k + len(gram)]
        hashed.append((mix(gram) % np.uint64(BUCKETS)).astype(np.int32))
    s = rule_statistics(block)
    shares = np.stack([s["n_dup_lines"] / np.maximum(s["n_lines"], 1), s["n_repeat_words"] / np.maximum(s["n_words"], 1), np.log2(s["n_words"] + 1) / 10])
    steps = np.ceil(shares * 10).astype(np.int64)
    seen = np.zeros(BUCKETS + 3 * 32, bool)
    for i, (begin, end) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
        for n, gram in zip(NGRAM_BYTES, hashed):
            seen[gram[begin : max(begin, end - n + 1)]] = True
        for k in range(3):
            seen[BUCKETS + 32 * k + min(steps[k, i], 31)] = True
        found = np.flatnonzero(seen)
        seen[found] = False
        yield found.astype(np.int32)


def _log_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = [np.full(BUCKETS + 96, smoothing) for _ in range(2)]
    for row, y in zip(rows, good):
        counts[int(y)][row] += 1
    bad, well = (c / c.sum() for c in counts)
    return np.log(well / bad)


def _fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 3) -> np.ndarray:
    """Weights of a linear support vector machine by dual coordinate descent, with both classes weighing the same."""
    values = [np.append(ratios[r], 1.0) for r in rows]
    scale = [1 / max(np.sqrt(v @ v), 1e-9) for v in values]
    weights, dual = np.zeros(len(ratios) + 1), np.zeros(len(rows))
    share = max(good.mean(), 1e-9), max(1 - good.mean(), 1e-9)
    limit = np.where(good, cost / (2 * share[0]), cost / (2 * share[1]))
    random = np.random.default_rng(seed)
    index = [np.append(r, len(ratios)) for r in rows]
    for _ in range(epochs):
        for i in random.permutation(len(rows)).tolist():
            y = 1.0 if good[i] else -1.0
            gradient = y * scale[i] * (weights[index[i]] @ values[i]) - 1
            new = min(max(dual[i] - gradient, 0.0), limit[i])
            if new != dual[i]:
                weights[index[i]] += (new - dual[i]) * y * scale[i] * values[i]
                dual[i] = new
    return weights


def _margins(rows: list[np.ndarray], weights: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    out = np.zeros(len(rows))
    for i, row in enumerate(rows):
        values = ratios[row]
        out[i] = (weights[row] @ values + weights[-1]) / np.sqrt(values @ values + 1)
    return out


def _fit_logistic(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to probabilities, by Newton's method."""
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        theta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * theta)
    return float(theta[0]), float(theta[1])


@dataclass
class QualityClassifier:
    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float

    @staticmethod
    def fit(rows: list[np.ndarray], good: np.ndarray, folds: int = 3) -> QualityClassifier:
        """Fits on the indicators of labelled texts. With one class only, all scores are that class's."""
        ratios = _log_ratios(rows, good)
        if not len(good) or good.all() or not good.any():
            return QualityClassifier(ratios, np.zeros(len(ratios) + 1), 0.0, 5.0 if len(good) and good.all() else -5.0 if len(good) else 0.0)
        margins, fold = np.zeros(len(rows)), np.arange(len(rows)) % folds
        for k in range(folds):
            own, rest = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            seen = [rows[i] for i in rest]
            partial = _log_ratios(seen, good[rest])
            margins[own] = _margins([rows[i] for i in own], _fit_hinge(seen, good[rest], partial), partial)
        return QualityClassifier(ratios, _fit_hinge(rows, good, ratios), *_fit_logistic(margins, good))

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _margins(rows, self.weights, self.ratios) + self.shift, -30, 30)))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The quarter of all documents whose labels are never learned from: CRC-32 of the id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityClassifier:
    """Fits on labelled documents (`quality` 0 or 1) that aren't held out."""
    known = labels.filter("quality is not null and doc_id is not null").filter(~held_out())
    chosen = known.select("doc_id", F.col("quality").cast("int").alias("_good")).orderBy(F.xxhash64("doc_id"), "doc_id", "_good").limit(sample_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([block.rows.column("order"), block.rows.column("_good"), pa.array([r.tobytes() for r in indicators(block)], pa.binary())], ["order", "good", "buckets"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.xxhash64("doc_id").alias("order"), "_good", "text")
    rows = sorted(texts.mapInArrow(describe, "order long, good int, buckets binary").collect())
    return QualityClassifier.fit([np.frombuffer(r.buckets, np.int32) for r in rows], np.array([r.good == 1 for r in rows], bool))


def score_quality(docs: DataFrame, classifier: QualityClassifier, threshold: float = 0.7) -> DataFrame:
    """Per document: doc_id, held_out, score (from 0 to 1, the higher the better) and predicted
    (1 from `threshold` on, else 0)."""
    sent = docs.sparkSession.sparkContext.broadcast(classifier)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            scores = sent.value.score(list(indicators(block)))
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), block.rows.column("held_out"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(score, f"{column_type('doc_id', docs.schema)}, held_out boolean, score double, predicted int")
