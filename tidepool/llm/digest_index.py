"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, with one row per distinct text ever seen.
A delivery of documents is hashed in one pass; its distinct digests are anti-joined with the index
by a sort-merge join that reads the index where it lies, without shuffling it, and those it lacks
are appended. Texts are equal when they are identical but for spaces, tabs and line breaks.

Of equal texts in a delivery the row with the longest original text stays, then the one with the
smallest id (rows without an id last); of rows that are alike in all of this, one stays. A text that
an earlier delivery brought doesn't stay again. Null counts as an empty text, and empty texts are
equal. Columns other than the id and the text play no part. One writer at a time may add to an index; a stopped delivery can be added once more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.sources.catalog import create_database
from tidepool.sources.zones import shared_root

# A text that more than this share of a delivery's rows have is looked up by broadcast; there are
# fewer than 1 / HOT_SHARE of them, however large the delivery.
HOT_SHARE = 1 / 1000


@dataclass(frozen=True)
class DigestIndex:
    """A catalog table of digests: digest, keep_id, delivery."""

    spark: SparkSession
    table: str

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)


def open_index(spark: SparkSession, table: str, location: str, id_type: str = "bigint", buckets: int | None = None) -> DigestIndex:
    """The index stored at `location`, made there if there is none, as catalog table `table`
    (`database.name`). `buckets` stays the same for an index's whole life; choose as many as a join of
    the expected number of distinct texts needs tasks. By default, the session's shuffle partitions."""
    create_database(spark, table.split(".")[0])
    number = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest binary, keep_id {id_type}, delivery string) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {number} BUCKETS LOCATION '{location}'")
    return DigestIndex(spark, table)


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its spaces, tabs and line breaks, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256))


def add_documents(docs: DataFrame, index: DigestIndex, delivery: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Adds the texts of `docs` to the index and judges every row: doc_id, keep_id (the id of the row that
    stays, perhaps of an earlier delivery), group_size (rows of this delivery with that text), kept and
    digest. `delivery` names this delivery; adding it again under its name gives the same result."""
    shared_root(docs.sparkSession)
    text = F.col(f"`{text_column}`")
    prints = docs.select(F.col(f"`{id_column}`").alias("doc_id"), text_digest(text).alias("digest"),
                         F.coalesce(F.char_length(text), F.lit(0)).alias("length"), F.monotonically_increasing_id().alias("row")).checkpoint()
    best = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = prints.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))

    new = groups.join(index.entries().hint("merge"), "digest", "left_anti")
    new.select("digest", "best.doc_id", F.lit(delivery)).write.insertInto(index.table)

    stays = F.when(F.col("delivery") == delivery, F.col("best.row"))
    judged = groups.join(index.entries().hint("merge"), "digest").select("digest", "keep_id", "group_size", stays.alias("kept_row")).checkpoint()
    hot = F.broadcast(judged.filter(F.col("group_size") > prints.count() * HOT_SHARE))
    usual = prints.join(hot, "digest", "left_anti").join(judged, "digest")
    found = prints.join(hot, "digest").unionByName(usual)
    return found.select("doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"), "digest")
