"""Readers, writers and catalog helpers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tidepool.sources import catalog
from tidepool.sources.delimited import read_delimited, write_delimited
from tidepool.sources.tables import from_columns, read_text_table


def test_csv_text_and_inferred(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    path = os.path.join(folder, "people.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Rows made up for the test, with a quoted comma and an NA marker.
        fh.write('name;height;hair\n"Lee, Jr";172;NA\nMo;78.5;"brown, grey"\n')
    text = read_delimited(spark, path, sep=";")
    assert dict(text.dtypes) == {"name": "string", "height": "string", "hair": "string"}
    assert text.where(F.col("hair") == "NA").count() == 1
    inferred = read_delimited(spark, path, sep=";", infer=True, null_value="NA")
    assert dict(inferred.dtypes)["height"] == "double"
    assert inferred.where("hair IS NULL").count() == 1
    assert {r.name for r in inferred.collect()} == {"Lee, Jr", "Mo"}


def test_csv_export_has_header_and_no_index(spark, scratch):
    df = spark.createDataFrame([("a,b", None), ('q"t', "x")], "c1 string, c2 string")
    path = os.path.join(tempfile.mkdtemp(prefix="out-", dir=scratch), "export")
    write_delimited(df.coalesce(1), path)
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    with open(os.path.join(path, part), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "c1,c2"
    assert '"a,b",' in lines[1:]
    back = read_delimited(spark, path, schema="c1 string, c2 string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted([("a,b", None), ('q"t', "x")], key=str)


def test_from_columns(spark):
    df = from_columns(spark, {"personaje": ["A", "B", "C"], "altura": [172, 167, 202]})
    assert df.columns == ["personaje", "altura"] and df.agg(F.sum("altura")).first()[0] == 541


def test_catalog_round_trip(spark, scratch, small):
    location = tempfile.mkdtemp(prefix="tbl-", dir=scratch)
    catalog.create_table(spark, "test_db.nations", "n_name string, n_key bigint", location=location + "/t")
    nation = spark.read.parquet(os.path.join(small, "nation.parquet"))
    catalog.insert_into(nation.select("n_name", "n_nationkey"), "test_db.nations")
    catalog.insert_into(nation.select("n_name", "n_nationkey"), "test_db.nations")
    assert catalog.read_catalog_table(spark, "test_db.nations").count() == 2 * nation.count()
    catalog.insert_into(nation.select("n_name", "n_nationkey"), "test_db.nations", overwrite=True)
    table = catalog.read_catalog_table(spark, "test_db.nations", alias="n")
    assert table.select("n.n_name").count() == nation.count()
    out = catalog.sql(spark, "SELECT COUNT(*) AS c FROM (SELECT * FROM t WHERE n_key < 5) d", t=table)
    assert out.first().c == 5


def test_text_table_casts_everything(spark, small):
    df = read_text_table(spark, small, "nation")
    assert set(dict(df.dtypes).values()) == {"string"}


def test_snapshots_publish_in_order_and_hide_staging(spark, scratch):
    from tidepool.sources.zones import current_snapshot, publish_batch, publish_snapshot, read_current
    root = os.path.join(tempfile.mkdtemp(prefix="snap-", dir=scratch), "table")
    assert read_current(spark, root) is None
    publish_snapshot(spark.range(3), root)
    second = publish_snapshot(spark.range(5), root)
    assert current_snapshot(spark, root) == second
    # A stopped write leaves a hidden staging folder that readers never pick.
    spark.range(7).write.parquet(os.path.join(root, "_staging-stopped"))
    assert read_current(spark, root).count() == 5
    # A replayed micro-batch keeps the snapshot it already published.
    batches = os.path.join(tempfile.mkdtemp(prefix="batch-", dir=scratch), "t")
    first = publish_batch(spark.range(2), batches, 0)
    assert publish_batch(spark.range(9), batches, 0) == first
    assert read_current(spark, batches).count() == 2
    publish_batch(spark.range(4), batches, 1)
    assert read_current(spark, batches).count() == 4
