"""A Merkle manifest of a table: one digest that stands for all rows, and proofs that a row is in it.

Every row is a leaf. The leaves of each group (of each language, say) form a tree in the order of their
ids, and the roots of these trees form another, whose root stands for the whole table. A node is the
SHA-256 of its two children's hexadecimal digests in turn, or of one where the last has no partner.

Proofs are made for blocks of neighbouring leaves together: each block works out which nodes outside
it its proofs need, as few as there are for all of them, fetches these with one join, hashes the nodes
that its leaves share once, and then writes each leaf's own proof. Trees are built block by block too,
so that no task holds more than a block, whatever a group's share of the rows.

Null values, ids and groups are values of their own and come first. Rows that are equal in group and id
are ordered by their digests. Further columns stay with their rows, under any name. A table without
rows has no root and gives none.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tidepool.operators.order import with_row_index

# Leaves of a block: two to this power.
BLOCK_LEVELS = 10
# A node by its tree, its level above the leaves and its place there, with the number of nodes on that level.
_NODE = "tree long, level int, place long, node string, size long"
# The tree above all others, whose leaves are their roots.
_TOP = -1


def leaf_digest(*fields: Column) -> Column:
    """SHA-256, as hexadecimal text, of a row's values: `-` for null, otherwise the number of UTF-8 bytes, a
    colon and the value, so that no two rows are written alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _parent(left: str, right: str | None) -> str:
    return sha256((left + (right or "")).encode()).hexdigest()


def _height(size: int) -> int:
    """Levels above the leaves of a tree."""
    return (size - 1).bit_length()


def missing_nodes(places: set[int], size: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, place) that the proofs of the leaves at `places` need besides these leaves:
    the siblings that none of them leads to."""
    missing = []
    for level in range(_height(size)):
        missing += [(level, p ^ 1) for p in places if p ^ 1 not in places and p ^ 1 < size]
        places, size = {p >> 1 for p in places}, (size + 1) >> 1
    return missing


def _build_block(table: pa.Table, levels: int) -> pa.Table:
    """All nodes above a block's lowest ones, as far as the block reaches."""
    tree, level, size = (table[c][0].as_py() for c in ("tree", "level", "size"))
    nodes = dict(zip(table["place"].to_pylist(), table["node"].to_pylist()))
    made = []
    for step in range(1, min(levels, _height(size)) + 1):
        nodes = {p >> 1: _parent(node, nodes.get(p + 1)) for p, node in nodes.items() if not p & 1}
        size = (size + 1) >> 1
        made += [{"tree": tree, "level": level + step, "place": p, "node": node, "size": size} for p, node in nodes.items()]
    return pa.Table.from_pylist(made, pa.schema({"tree": pa.int64(), "level": pa.int32(), "place": pa.int64(), "node": pa.string(), "size": pa.int64()}))


def _build_trees(leaves: DataFrame, block_levels: int) -> DataFrame:
    """All nodes of the trees with these leaves, the leaves included."""
    nodes = lowest = leaves
    for reached in count(block_levels, block_levels):
        blocks = lowest.filter("size > 1").withColumn("block", F.shiftright("place", block_levels))
        built = blocks.groupBy("tree", "block").applyInArrow(lambda table: _build_block(table, block_levels), _NODE).checkpoint()
        if built.isEmpty():
            return nodes
        nodes = nodes.unionByName(built)
        lowest = built.filter(F.col("level") == reached)


@dataclass(frozen=True)
class Manifest:
    """`leaves` has each row as `row`, with its leaf, tree, place, subroot and root; `nodes` has every node."""

    leaves: DataFrame
    nodes: DataFrame


def build_manifest(rows: DataFrame, group: str = "lang", row_id: str = "doc_id", leaf: str = "leaf", block_levels: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of `rows`, whose column `leaf` has each row's digest."""
    column = lambda name: F.col(f"`{name}`")
    packed = rows.select(column(group).alias("group"), column(row_id).alias("id"), column(leaf).alias("leaf"), F.struct(*map(column, rows.columns)).alias("row"))
    numbered = with_row_index(packed, [F.col(c).asc_nulls_first() for c in ("group", "id", "leaf")], "place")
    groups = numbered.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = with_row_index(groups.withColumnRenamed("group", "name"), [F.col("first").asc()], "tree")
    n_trees = trees.count()
    leaves = (numbered.join(trees, F.col("group").eqNullSafe(F.col("name")))
              .select("row", "leaf", "tree", (F.col("place") - F.col("first")).alias("place"), "size", F.lit(n_trees).cast("long").alias("trees")))

    nodes = _build_trees(leaves.select("tree", F.lit(0).alias("level"), "place", F.col("leaf").alias("node"), "size"), block_levels)
    subroots = nodes.filter("size = 1").select("tree", F.col("node").alias("subroot"))
    upper = _build_trees(subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
                                         F.col("subroot").alias("node"), F.lit(n_trees).cast("long").alias("size")), block_levels)
    root = upper.filter("size = 1").select(F.col("node").alias("root"))
    named = subroots.join(F.broadcast(root))  # one row
    return Manifest(leaves.join(named, "tree"), nodes.unionByName(upper))


def _needed_nodes(table: pa.Table) -> pa.Table:
    """The nodes to fetch for a block of leaves."""
    tree, block, size, trees = (table[c][0].as_py() for c in ("tree", "block", "size", "trees"))
    wanted = [(tree, *node) for node in missing_nodes(set(table["place"].to_pylist()), size)] + [(_TOP, *node) for node in missing_nodes({tree}, trees)]
    return pa.Table.from_pylist([{"tree": tree, "block": block, "of": of, "level": level, "place": place} for of, level, place in wanted],
                                pa.schema({"tree": pa.int64(), "block": pa.int64(), "of": pa.int64(), "level": pa.int32(), "place": pa.int64()}))


def _prove_block(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proof of each leaf of a block, from the leaves and the nodes fetched for them."""
    tree, size, trees = (leaves[c][0].as_py() for c in ("tree", "size", "trees"))
    known = {(n["of"], n["level"], n["place"]): n["node"] for n in fetched.to_pylist()}
    places = leaves["place"].to_pylist()
    known |= {(tree, 0, p): leaf for p, leaf in zip(places, leaves["leaf"].to_pylist())}
    height, above = _height(size), set(places)
    for level in range(height):
        above = {p >> 1 for p in above}
        known |= {(tree, level + 1, p): _parent(known[tree, level, 2 * p], known.get((tree, level, 2 * p + 1))) for p in above}
    upper = [known.get((_TOP, level, (tree >> level) ^ 1)) for level in range(_height(trees))]
    siblings = [[known.get((tree, level, (p >> level) ^ 1)) for level in range(height)] + upper for p in places]
    routes = [p | tree << height for p in places]
    kept = leaves.select(["row", "leaf", "subroot", "root"])
    return kept.append_column("siblings", pa.array(siblings, pa.list_(pa.string()))).append_column("route", pa.array(routes, pa.int64()))


def prove(leaves: DataFrame, nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The proofs of some or all of a manifest's leaves: row, leaf, subroot, root, siblings (from the leaf's own
    up to that of its tree; null where a node has none) and route, whose lowest bit says that the first
    sibling is on the left, and so on."""
    blocks = leaves.withColumn("block", F.shiftright("place", block_levels))
    needed = blocks.groupBy("tree", "block").applyInArrow(_needed_nodes, "tree long, block long, of long, level int, place long")
    stored = nodes.select(F.col("tree").alias("of"), "level", "place", "node")
    fetched = needed.join(stored, ["of", "level", "place"])
    schema = StructType([leaves.schema[c] for c in ("row", "leaf", "subroot", "root")]).add("siblings", ArrayType(StringType())).add("route", LongType())
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_prove_block, schema)


def fold_proof(leaf: Column) -> Column:
    """The root that a leaf and the proof beside it (siblings, route) lead to. The row is unchanged if this is
    the manifest's root."""
    def step(state: Column, sibling: Column) -> Column:
        node, way = state["node"], state["way"]
        pair = F.when(sibling.isNull(), node).when(way % 2 == 1, F.concat(sibling, node)).otherwise(F.concat(node, sibling))
        return F.struct(F.sha2(pair, 256).alias("node"), F.shiftright(way, 1).alias("way"))
    return F.aggregate("siblings", F.struct(leaf.alias("node"), F.col("route").alias("way")), step, lambda state: state["node"])
