"""Stored interaction rows, consumer state and model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

INTERACTION_COLUMNS = ("user_id", "item_id", "event_type", "event_time")


class NoDataError(RuntimeError):
    """The input folder holds no data files."""


def scan_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Every committed interaction row of a Parquet folder (or file).

    A folder written by a streaming sink is read through its commit log, so
    files of unfinished batches are never seen.  Fails with ``NoDataError`` when
    there is no data file at all, rather than training on nothing.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise NoDataError(f"no interaction data files under {path}") from exc
    # Ids stay as stored, so that a later check sees those beyond 32 bits.
    return df.select("user_id", "item_id", F.col("event_type").cast("string"), F.col("event_time").cast("timestamp"))


def write_interactions(interactions: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append interaction rows to a Parquet folder."""
    w = interactions.select(*INTERACTION_COLUMNS).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
