"""Shared storage for written tables: atomically replaced snapshots and raw zones
that grow one landed file at a time.

Everything is written where the cluster keeps shared state: the folder named by
``spark.checkpoint.dir`` (or, when a session has none, the context's checkpoint
folder or the catalog's warehouse folder). Writes always go to a fresh hidden staging folder first (names starting
with ``_`` are invisible to Spark readers) and become visible through a single
directory rename, which is atomic on HDFS-compatible and local file systems. A
reader therefore sees a table's old content or its new content, never a partial
write, and a run that stops part-way leaves only an invisible staging folder.
"""

from __future__ import annotations

import time
import re
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

SNAPSHOT_PREFIX = "snapshot-"
FILE_PARTITION = "source_file"


def shared_root(spark: SparkSession) -> str:
    """Folder for shared job state: ``spark.checkpoint.dir`` when the session sets
    it, else the folder given to ``setCheckpointDir``, else one inside the
    warehouse. A warehouse on a machine's own disk will do only while Spark runs
    in one process; on a cluster it raises an error. Also makes sure the context
    has a checkpoint folder for ``DataFrame.checkpoint``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.getCheckpointDir():
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        one_process = spark.sparkContext.master.split("[")[0] == "local"
        if not one_process and urlsplit(warehouse).scheme in ("", "file"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = warehouse.rstrip("/") + "/_tidepool"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared root."""
    return "/".join([shared_root(spark), "tidepool", *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it is absent)."""
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def _rename(spark: SparkSession, source: str, target: str) -> bool:
    """Publish ``source`` as ``target`` with one rename. An existing target is
    left alone (a rename onto an existing folder would nest the source inside
    it); returns False in that case."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {source} as {target}")
    return True


def _run_id() -> str:
    return uuid.uuid4().hex[:12]


def _write(df: DataFrame, path: str, fmt: str, options: dict | None,
           partition_by: list[str] | None) -> None:
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


# ---------------------------------------------------------------- snapshots

def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published snapshot under ``root``, or None."""
    names = [n for n in list_names(spark, root) if n.startswith(SNAPSHOT_PREFIX)]
    return f"{root.rstrip('/')}/{max(names)}" if names else None


def publish_snapshot(df: DataFrame, root: str, fmt: str = "parquet",
                     options: dict | None = None,
                     partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of the table at ``root`` and publish it with
    one rename. Returns the snapshot path. Earlier snapshots are left in place
    for readers that still use them."""
    spark = df.sparkSession
    run = _run_id()
    staging = f"{root.rstrip('/')}/_staging-{run}"
    _write(df, staging, fmt, options, partition_by)
    return _publish_staged(spark, staging, root, run)


def _publish_staged(spark: SparkSession, staging: str, root: str, run: str) -> str:
    names = [n for n in list_names(spark, root) if n.startswith(SNAPSHOT_PREFIX)]
    sequence = 1 + max((int(n.split("-")[1]) for n in names), default=0)
    target = f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{sequence:012d}-{time.time_ns()}-{run}"
    _rename(spark, staging, target)
    return target


def read_current(spark: SparkSession, root: str, schema: StructType | str | None = None,
                 fmt: str = "parquet", options: dict | None = None) -> DataFrame | None:
    """Read the newest published snapshot of the table at ``root``."""
    path = current_snapshot(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# ---------------------------------------------------------------- raw zones

# Characters that a partition folder's name can't hold as they are.
_ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _write_files(landed: list[tuple[str, DataFrame]], staging: str) -> None:
    """Write the rows of each landed file into a ``source_file`` folder of its own. A write
    per file streams its rows; one partitioned write would first sort all rows of a task
    by file, in memory."""
    for name, rows in landed:
        folder = _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", name)
        rows.write.mode("append").parquet(f"{staging}/{FILE_PARTITION}={folder}")


def replace_zone(landed: list[tuple[str, DataFrame]], zone: str) -> str:
    """Replace the whole raw zone with the given files (name and rows of each) as one
    atomically published snapshot."""
    run = _run_id()
    staging = f"{zone.rstrip('/')}/_staging-{run}"
    _write_files(landed, staging)
    return _publish_staged(landed[0][1].sparkSession, staging, zone, run)


def read_zone_snapshot(spark: SparkSession, zone: str, text_columns: list[str]) -> DataFrame | None:
    """Read the current snapshot of a replaced raw zone."""
    schema = text_schema(text_columns + [FILE_PARTITION])
    return read_current(spark, zone, schema=schema)


def loaded_files(spark: SparkSession, zone: str) -> set[str]:
    """Names of the files already published in an appendable raw zone."""
    prefix = FILE_PARTITION + "="
    return {n[len(prefix):] for n in list_names(spark, zone) if n.startswith(prefix)}


def append_files(landed: list[tuple[str, DataFrame]], zone: str) -> list[str]:
    """Add landed files (name and rows of each) to an appendable raw zone; files whose
    name is already in the zone and files without rows are skipped. All new files are
    written to a hidden staging folder, and each file's folder is then published with
    its own rename, so every file is loaded exactly once even if the run stops and is
    restarted. Returns the names added."""
    if not landed:
        return []
    spark = landed[0][1].sparkSession
    done = loaded_files(spark, zone)
    staging = f"{zone.rstrip('/')}/_staging-{_run_id()}"
    _write_files([(name, rows) for name, rows in landed if name not in done and not rows.isEmpty()], staging)
    added = []
    prefix = FILE_PARTITION + "="
    for entry in list_names(spark, staging):
        # A file published meanwhile by another run keeps that run's copy.
        if entry.startswith(prefix) and _rename(spark, f"{staging}/{entry}", f"{zone.rstrip('/')}/{entry}"):
            added.append(entry[len(prefix):])
    return added


def read_appended_zone(spark: SparkSession, zone: str, text_columns: list[str]) -> DataFrame:
    """Read an appendable raw zone: the text columns plus ``source_file``."""
    schema = text_schema(text_columns + [FILE_PARTITION])
    if not loaded_files(spark, zone):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", zone).parquet(zone)


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def publish_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Publish a micro-batch's complete result as the snapshot for ``batch_id``.
    A batch replayed after a restart finds its snapshot already published and
    leaves it as it is, so each batch id is published exactly once."""
    spark = df.sparkSession
    prefix = f"{SNAPSHOT_PREFIX}{batch_id:012d}-"
    done = [n for n in list_names(spark, root) if n.startswith(prefix)]
    if done:
        return f"{root.rstrip('/')}/{done[0]}"
    staging = f"{root.rstrip('/')}/_staging-{_run_id()}"
    _write(df, staging, "parquet", None, None)
    target = f"{root.rstrip('/')}/{prefix}0-batch"
    _rename(spark, staging, target)  # a concurrent replay may have published it first
    return target
