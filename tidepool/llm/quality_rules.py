"""Rule statistics of documents and an isolation forest that finds the odd ones.

Every document gets a few statistics that quality rules are usually written on: its length,
word lengths, symbols, repeated lines and repeated passages. Instead of a hand-set limit per
statistic, isolation forests score how quickly random splits set a document apart from ordinary
ones, and labelled documents fix the score beyond which it is rejected. A forest for each
statistic finds the values that are odd by themselves. Of the documents that these leave, one
forest on all statistics finds those that are odd in their combination.

The forests and their limits are fitted on all labelled documents: these are dealt to the trees of
a forest, each tree grows on all that it was dealt, and limits come from counts of all their scores.

A null text has no words. Rows without an id, repeated rows and empty tables are handled like
any other: each row gets its own verdict.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidepool.llm.text_blocks import NOT_SPACE, TextBlock, mix, span_hashes, text_blocks, window_hashes, windows_inside
from tidepool.sources.zones import shared_root

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
TREES = 60
#: A tree gets at least so many documents, if there are as many; few documents go to several trees each.
TREE_ROWS = 256
#: Scores are multiples of its inverse, so that those of any number of documents can be counted.
SCORE_STEPS = 10_000

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = [f"f{i}" for i in range(9)]


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL = _table(SYMBOLS)
_UPPER = _table(bytes(range(0x41, 0x5B)))
_DIGIT = _table(b"0123456789")
_MARK = _table(b"!?.,;:")
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def _repeats(document: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur more than once in their document, and which of those come later than the first."""
    key = mix(hashes + mix(document.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    later[order[1:][same]] = True
    return again, later


def rule_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """The rule statistics of each document of a block."""
    data, offsets = block.data, block.offsets
    starts, ends, first_word = block.words(NOT_SPACE)
    sums = block.prefix_hashes()
    out = {"n_words": np.diff(first_word), "word_chars": _per_document(_FIRST_BYTE[data] & NOT_SPACE[data], offsets)}
    for name, table in (("n_symbols", _SYMBOL), ("n_upper", _UPPER), ("n_marks", _MARK), ("n_digits", _DIGIT), ("n_chars", _FIRST_BYTE)):
        out[name] = _per_document(table[data], offsets)

    # Lines end at a line feed or at the end of their document; those without a word don't count.
    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = np.where(data[line_end - 1] == 0x0A, line_end - 1, line_end) if len(line_start) else line_end[:0]
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    document = np.searchsorted(offsets, line_start, "right") - 1
    _, later = _repeats(document, span_hashes(sums, line_start, line_end))
    out["n_lines"] = np.bincount(document, minlength=len(block))
    out["n_dup_lines"] = np.bincount(document[later], minlength=len(block))

    hashes = window_hashes(span_hashes(sums, starts, ends), REPEAT_WINDOW)
    at = np.flatnonzero(windows_inside(first_word, REPEAT_WINDOW, len(starts)))
    again, _ = _repeats(np.searchsorted(first_word, at, "right") - 1, hashes[at])
    change = np.zeros(len(starts) + 1, np.int64)
    change[at[again]] += 1
    change[at[again] + REPEAT_WINDOW] -= 1
    out["n_repeat_words"] = _per_document(np.cumsum(change[:-1]) > 0, first_word)
    return out


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics as shares and means, so that they don't just follow the text's length."""
    words, chars, lines = (np.maximum(s[k], 1) for k in ("n_words", "n_chars", "n_lines"))
    return np.column_stack([
        np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / words, s["n_dup_lines"] / lines,
        s["n_repeat_words"] / words, s["n_upper"] / chars, s["n_marks"] / words, s["n_digits"] / chars, np.log1p(words / lines),
    ])


def _mean_path(n: np.ndarray | int) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random binary tree of n rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Trees of random splits as arrays: children of node k are 2k + 1 and 2k + 2."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    tree_rows: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter a row's mean path, the higher."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth):
            node = np.zeros(len(rows), np.int64)
            while (inner := feature[node] >= 0).any():
                right = rows[each, feature[node]] > split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return np.rint(SCORE_STEPS * 2.0 ** (-total / len(self.feature) / max(float(_mean_path(self.tree_rows)), 1.0))) / SCORE_STEPS


def grow_tree(rows: np.ndarray, levels: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splits rows at random until they are alone, equal or `levels` deep: each node's feature (-1 for a leaf),
    split and mean depth of its rows."""
    nodes = 2 ** (levels + 1) - 1
    feature, split, depth = np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes)
    todo = [(0, rows, 0)]
    while todo:
        node, own, level = todo.pop()
        varying = np.flatnonzero(own.max(axis=0) > own.min(axis=0)) if len(own) else []
        if level == levels or not len(varying):
            depth[node] = level + _mean_path(len(own))
            continue
        f = random.choice(varying)
        at = random.uniform(own[:, f].min(), own[:, f].max())
        feature[node], split[node] = f, at
        left = own[:, f] <= at
        todo += [(2 * node + 1, own[left], level + 1), (2 * node + 2, own[~left], level + 1)]
    return feature, split, depth


def _scores(forest: IsolationForest, rows: np.ndarray) -> np.ndarray:
    if rows.shape[1] > 1:
        return forest.score(rows)
    distinct, back = np.unique(rows, return_inverse=True)
    return forest.score(distinct[:, None])[back.ravel()]


@dataclass
class QualityRules:
    """Forests that tell bad documents from good ones: the statistics that each sees, and the score
    above which a document is rejected."""

    forests: list[tuple[list[int], IsolationForest, float]]

    def excess(self, values: np.ndarray) -> np.ndarray:
        """How far each document's highest score is above its forest's limit, from its features; up to 0 is fine."""
        worst = np.full(len(values), -1.0)
        for columns, forest, limit in self.forests:
            worst = np.maximum(worst, _scores(forest, values[:, columns]) - limit)
        return worst


def calibrate(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, keep_share: float) -> float:
    """The score limit that best separates bad rows from good ones while at least `keep_share`
    of the good rows stay; infinite if rows above it aren't mostly bad. `scores` are distinct and
    ascending, with the number of good and bad rows that have each."""
    if not good.sum() or not bad.sum():
        return math.inf
    good_above, bad_above = good.sum() - np.cumsum(good), bad.sum() - np.cumsum(bad)
    allowed = (good_above <= (1 - keep_share) * good.sum()) & (bad_above > good_above)
    if not allowed.any():
        return math.inf
    best = int(np.argmax(np.where(allowed, bad_above - good_above, -1)))
    return float(scores[best] + scores[best + 1]) / 2


def _base_failed(s: dict[str, np.ndarray]) -> np.ndarray:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([rows.column(f).to_numpy() for f in FEATURES])


def _grow_forests(rows: DataFrame, views: list[list[int]]) -> list[IsolationForest]:
    """A forest for each view, which is a list of features. All rows are dealt to the trees by their `dealt`."""
    n = rows.count()
    if not n:
        return []
    copies = min(TREES, math.ceil(TREES * TREE_ROWS / n))
    levels = max(1, math.ceil(math.log2(max(min(n, TREE_ROWS), 2))))

    def grow(key: tuple[pa.Scalar, ...], own: pa.Table) -> pa.Table:
        tree, values = key[0].as_py(), _matrix(own)
        values = values[np.lexsort(values.T)]  # the same tree whatever order the rows arrive in
        grown = [grow_tree(values[:, view], levels, np.random.default_rng([7, k, tree])) for k, view in enumerate(views)]
        return pa.table({"view": pa.array(range(len(views)), pa.int32()), "tree": pa.array([tree] * len(views), pa.int64()),
                         **{name: pa.array([list(g[i]) for g in grown], pa.list_(kind)) for i, (name, kind) in
                            enumerate((("feature", pa.int32()), ("split", pa.float64()), ("depth", pa.float64())))}})

    dealt = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda k: F.pmod(F.col("dealt") + k, F.lit(TREES)).cast("long"))
    trees = (rows.select(*FEATURES, F.explode(dealt).alias("tree")).groupBy("tree")
             .applyInArrow(grow, "view int, tree long, feature array<int>, split array<double>, depth array<double>").collect())
    trees.sort(key=lambda r: r.tree)
    return [IsolationForest(*(np.array([r[name] for r in trees if r.view == k]) for name in ("feature", "split", "depth")), n * copies / TREES)
            for k in range(len(views))]


def _fit_forests(rows: DataFrame, views: list[list[int]], keep_share: float) -> list[tuple[list[int], IsolationForest, float]]:
    """The forests whose anomalies are mostly bad documents, with their limits."""
    forests = _grow_forests(rows, views)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(forests), SCORE_STEPS + 1, 2), np.int64)
        for batch in batches:
            values, good = _matrix(batch), batch.column("good").to_numpy(zero_copy_only=False)
            for k, forest in enumerate(forests):
                np.add.at(counts[k], (np.rint(SCORE_STEPS * _scores(forest, values[:, views[k]])).astype(int), np.where(good, 0, 1)), 1)
        view, step = np.nonzero(counts.sum(axis=2))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (view, step, *counts[view, step].T)], ["view", "step", "good", "bad"])

    found = (rows.mapInArrow(count, "view long, step long, good long, bad long").groupBy("view", "step")
             .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toPandas().sort_values(["view", "step"]))
    limits = [calibrate(own["step"].to_numpy() / SCORE_STEPS, own["good"].to_numpy(), own["bad"].to_numpy(), keep_share)
              for own in (found[found["view"] == k] for k in range(len(forests)))]
    return [fitted for fitted in zip(views, forests, limits) if fitted[2] < math.inf]


def fit_quality_rules(docs: DataFrame, labels: DataFrame, keep_share: float = 0.995) -> QualityRules:
    """Fits a forest on each statistic, and one on all of them, to all labelled documents that pass the base
    rules, and their limits to the labels. A forest whose anomalies are not mostly bad documents is left out."""
    shared_root(docs.sparkSession)
    known = labels.filter("quality is not null and doc_id is not null").select("doc_id", (F.col("quality").cast("int") == 1).alias("good"))
    columns = ", ".join(f"{f} double" for f in FEATURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            s = rule_statistics(block)
            usual = ~_base_failed(s)
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id").filter(pa.array(usual)), *(pa.array(v) for v in features(s)[usual].T)], ["doc_id", *FEATURES])

    # Texts are measured first, so that only a few numbers of each meet the labels.
    measured = docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")
    usual = measured.join(known, "doc_id").select("good", F.pmod(F.xxhash64("doc_id"), F.lit(TREES)).alias("dealt"), *FEATURES).checkpoint()
    every = list(range(len(FEATURES)))
    rules = QualityRules(_fit_forests(usual, [[k] for k in every], keep_share))

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(rules.excess(_matrix(batch)) <= 0))

    left = usual.mapInArrow(passing, usual.schema).checkpoint()
    return QualityRules(rules.forests + _fit_forests(left, [every], keep_share))


def apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Per document: doc_id, its rule counts, `base_failed`, `anomaly` (how far its highest
    score is above the limit) and `kept`. A document is kept if it passes the base rules (at least 20 words,
    at most 30 % of them in repeated 8-word passages) and no forest scores it above its limit."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            s = rule_statistics(block)
            failed, excess = _base_failed(s), rules.excess(features(s))
            columns = [block.rows.column("doc_id"), *(pa.array(s[k], pa.int64()) for k in _COUNTS), pa.array(failed), pa.array(excess), pa.array(~failed & (excess <= 0))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_COUNTS, "base_failed", "anomaly", "kept"])

    counts = ", ".join(f"{k} long" for k in _COUNTS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {counts}, base_failed boolean, anomaly double, kept boolean")


def good_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The documents that pass, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            s = rule_statistics(block)
            yield block.rows.filter(pa.array(~_base_failed(s) & (rules.excess(features(s)) <= 0)))

    return docs.mapInArrow(keep, docs.schema)
