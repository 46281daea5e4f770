"""Continuous cleaning of movement extracts and a continuously maintained daily
departure table.

Extracts are read as a file stream. Each is a file or a folder of part files. A raw row is
counted once however many files repeat it: rows are de-duplicated on all raw
columns with state kept in the checkpoint, and since rows for any date can
arrive at any time there is no watermark bounding that state; it holds a
32-byte digest per distinct row (configure the RocksDB state store provider for
large volumes, so state lives on local disk rather than in executor memory). Only rows that pass the cleaning filters enter
the state. Progress, state and sink commits live in the checkpoint folder, so a
stopped job resumes where it left off and neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.plans import aviation as av
from tidepool.sources.zones import list_names, publish_batch, read_current, text_schema


def movement_file_stream(spark: SparkSession, landing: str, pattern: str = "movements_*.parquet",
                         files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw movement rows from the Parquet extracts, files or folders of
    part files, whose names in ``landing`` fit ``pattern``; each micro-batch takes the files landed since the last one
    (at most ``files_per_batch`` when given)."""
    reader = spark.readStream.schema(text_schema(av.MOVEMENT_COLUMNS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing.rstrip('/')}/{pattern}")


def row_digest(columns: list[str]):
    """SHA-256 of a row's values (field names kept, so NULL and empty text
    differ): 32 bytes that stand for the whole row in de-duplication state."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def clean_movement_stream(raw: DataFrame, start: str = av.STUDY_START, end: str = av.STUDY_END) -> DataFrame:
    """The clean-flights rules on a stream: keep candidate raw rows, drop rows
    already seen in any earlier file, then type them. The state keeps a 32-byte
    digest per distinct candidate row instead of the row itself."""
    in_period = av.parse_day_first_date("fecha").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    candidates = raw.where(in_period & (F.col("clasificacion_vuelo") != av.INTERNATIONAL))
    keyed = candidates.withColumn("__row", row_digest(av.MOVEMENT_COLUMNS))
    return av.type_movements(keyed.dropDuplicates(["__row"]))


def run_flight_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      timeout_s: float | None = None) -> DataFrame:
    """Process every extract landed so far, appending clean rows to the Parquet
    table at ``table`` with exactly-once commits, and return the table."""
    query = (clean_movement_stream(movement_file_stream(spark, landing))
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start(table))
    query.awaitTermination(timeout_s)
    if not list_names(spark, table):
        return spark.createDataFrame([], av.FLIGHT_SCHEMA)
    return spark.read.schema(av.FLIGHT_SCHEMA).parquet(table)


def daily_departures(clean: DataFrame) -> DataFrame:
    """Departures and passengers per airport and day over a clean movement stream."""
    return (clean.where(F.col("tipo_de_movimiento") == av.DEPARTURE)
                 .groupBy("aeropuerto", "fecha", "tipo_de_movimiento")
                 .agg(F.count(F.lit(1)).alias("n_movements"),
                      F.sum("pasajeros").cast("long").alias("total_pasajeros")))


DAILY_SCHEMA = ("aeropuerto string, fecha date, tipo_de_movimiento string, "
                "n_movements bigint, total_pasajeros bigint")


def run_daily_traffic_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                             timeout_s: float | None = None) -> DataFrame:
    """Maintain the daily departure table at ``table``. The aggregate keeps every
    group in state (late rows may update any day); after each micro-batch the
    full table is published as a snapshot named by the batch id, so a replayed
    batch rewrites the same snapshot and readers always see a complete table."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, table, batch_id)

    query = (daily_departures(clean_movement_stream(movement_file_stream(spark, landing)))
             .writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(publish)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination(timeout_s)
    current = read_current(spark, table, schema=DAILY_SCHEMA)
    return current if current is not None else spark.createDataFrame([], DAILY_SCHEMA)
