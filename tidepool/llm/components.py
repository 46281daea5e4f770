"""Connected components of links between documents, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidepool.sources.zones import shared_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every id in `links` but each component's smallest: (id, root), the root being that
    smallest id.

    In turns, every id hands its larger neighbours, and then its smaller ones, to the smallest
    id it knows of, until each component is a star around its smallest id. Nothing is gathered
    in one place: the most linked id costs no more than a join on its rows."""
    shared_root(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).filter("id != root").distinct().checkpoint()
    state = None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if digest == state:
            return edges
        state = digest
        both = edges.unionAll(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least(F.min("root"), F.first("id")).alias("least"))
        up = both.join(least, "id").filter("root > id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        least = up.groupBy("id").agg(F.min("root").alias("least"))
        down = up.join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).filter("id != root")
        edges = down.unionAll(least.select("id", F.col("least").alias("root"))).distinct().checkpoint()
