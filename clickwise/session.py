"""Session helpers: a sensible session for local runs, and shared work folders.

Jobs that must write intermediate tables, streaming checkpoints or sink output
put them under the cluster's shared checkpoint folder, read from the session
setting ``spark.checkpoint.dir``.  Only when that is unset (a laptop or a test)
is a folder of our own created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folders that materialize() has written in this process.
_intermediates: list[str] = []


def build_session(
    master: str | None = None,
    app_name: str = "clickwise",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with UTC time, adaptive execution and Arrow transfer enabled."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session that names none gets a temporary folder.  On a cluster that
    would be a different folder on every machine, so it is an error there.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="clickwise-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The path is only named here; Spark creates it on first write.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/clickwise/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write an intermediate result as Parquet under the shared checkpoint
    folder and read it back, which cuts its lineage.

    Multi-pass jobs read some inputs several times; without this every read
    would re-run the whole upstream plan (for messages, the JSON parse), and a
    lost executor would recompute it from the source.  A plain write runs the
    plan once, where an eager RDD checkpoint of an unpersisted plan runs it
    twice.
    """
    path = work_dir(df.sparkSession, name)
    _intermediates.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_intermediates(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process has written, and return
    their number.  Call it once the results that read them are stored; no other
    file is touched."""
    count = len(_intermediates)
    while _intermediates:
        path = spark._jvm.org.apache.hadoop.fs.Path(_intermediates.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return count
