"""The trailing-feature consumer and the batch feature backfill.

Consumer: read the topic as a stream, quarantine bad messages, resume per-user
state from a saved consumer state, emit trailing counts for every accepted
event, keep late events in their own table and, once stopped, save the new
per-user state in the saved-state layout for the next run.

Resumable consumer: the same per-user state without the counts for each event.  It
is saved every so many messages as a new version, so that a run that was stopped
anywhere goes on from the last save.

Backfill: rebuild interactions, rejects and complete sliding-window features
from stored messages in one batch job.  The decoded messages are written once
and every output is derived from that written table, so the payloads are parsed
a single time however many outputs there are.
"""

from __future__ import annotations

import threading
import time
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise import settings
from clickwise.operators import events as evops
from clickwise.operators import trailing
from clickwise.operators import windows as wn
from clickwise.session import materialize
from clickwise.streaming import capture
from clickwise.streaming import trailing as strail


@dataclass
class ConsumerPaths:
    counts: str
    late: str
    rejects: str
    state: str
    counts_checkpoint: str
    rejects_checkpoint: str


def _write_batch(path: str):
    """foreachBatch writer that is idempotent per batch id: a replayed batch
    overwrites its own folder instead of appending twice."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_trailing_consumer(
    messages: DataFrame,
    saved: DataFrame | None,
    paths: ConsumerPaths,
    available_now: bool = True,
    trigger_interval: str = settings.TRIGGER_INTERVAL,
    lateness_us: int = settings.TRAILING_LATENESS_US,
) -> None:
    """Run the consumer until the input is drained (or forever when
    ``available_now`` is False), then save the per-user state.  It is saved too
    when the job is interrupted or one of its streams fails."""
    spark = messages.sparkSession
    accepted, rejects = evops.split_messages(messages)
    counts = strail.trailing_counts_stream(accepted, saved, lateness_us=lateness_us)

    def sink(df: DataFrame, batch_id: int) -> None:
        df.persist()
        _write_batch(paths.counts)(df, batch_id)
        late = df.where(F.col("is_late")).select(
            "partition", "offset", "user_id", "event_type", "event_time",
            F.timestamp_micros(F.unix_micros("max_event_time") - F.lit(lateness_us)).alias("watermark"),
            (F.unix_micros("max_event_time") - F.lit(lateness_us) - F.unix_micros("event_time")).alias("lateness_us"),
        )
        _write_batch(paths.late)(late, batch_id)
        df.unpersist()

    w = counts.writeStream.foreachBatch(sink).option("checkpointLocation", paths.counts_checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    q_counts = w.start()
    q_rejects = capture.start_sink(
        rejects, paths.rejects, paths.rejects_checkpoint, available_now=available_now, trigger_interval=trigger_interval
    )
    try:
        capture.run_together([q_counts, q_rejects], drain=available_now)
    finally:
        # Also when interrupted or failed: the checkpoint holds the state after
        # the last finished micro-batch.
        if q_counts.lastProgress is not None:
            state = strail.read_saved_state(spark, paths.counts_checkpoint, lateness_us)
            state.write.mode("overwrite").parquet(paths.state)


class ConsumerInterrupted(RuntimeError):
    """The consumer was asked to stop, and its state is saved."""


def _whole_saves(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """(batch, part) of the saves under ``path`` with the state of all users, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/part=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    names = [str(f.getPath().getParent()).split("/")[-2:] for f in found]
    return sorted((int(batch.removeprefix("batch=")), int(part.removeprefix("part="))) for batch, part in names)


def saved_versions(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """(batch, part) of every complete save under ``path``, oldest first."""
    # The changes of the parts before a whole save are stored before it.
    last = dict(_whole_saves(spark, path))
    return [(batch, part) for batch in sorted(last) for part in range(last[batch] + 1)]


def read_version(spark: SparkSession, path: str, version: tuple[int, int]) -> DataFrame:
    """The per-user state of one save."""
    whole = _whole_saves(spark, path)
    if version in whole:
        return spark.read.parquet("{}/batch={}/part={}".format(path, *version))
    before, (batch, after) = max(v for v in whole if v < version), min(v for v in whole if v > version)
    changes = spark.read.parquet(f"{path}/batch={batch}/changes={after}").where(F.col("part") <= version[1])
    state = read_version(spark, path, before)
    newest = changes.groupBy("user_id").agg(F.max_by(F.struct(*[c for c in state.columns if c != "user_id"]), "part").alias("new"))
    return state.join(newest, "user_id", "left_anti").unionByName(newest.select("user_id", "new.*"))


def _numbered(accepted: DataFrame, save_every: int) -> tuple[DataFrame, list[int]]:
    """Events with the number ``part`` of their part, and the size of each part.  Parts
    follow each other in arrival order and have at least ``save_every`` events, the last
    one excepted."""
    block = F.floor(F.col("offset") / F.lit(save_every)).cast("bigint")
    counts = accepted.groupBy("partition", block.alias("block")).count().orderBy("partition", "block").collect()
    numbers, sizes = [], [0]
    for r in counts:
        if sizes[-1] >= save_every:
            sizes.append(0)
        sizes[-1] += r["count"]
        numbers.append((r["partition"], r["block"], len(sizes) - 1))
    parts = accepted.sparkSession.createDataFrame(numbers, "partition int, block bigint, part int")
    return accepted.withColumn("block", block).join(F.broadcast(parts), ["partition", "block"]).drop("block"), sizes


def _newest(accepted: DataFrame, *keys: str) -> DataFrame:
    """The position of the last event of each user (and of each value of ``keys``)."""
    return accepted.groupBy(F.col("user_id").cast("bigint").alias("user_id"), *keys).agg(F.max(F.struct("partition", "offset")).alias("newest"))


def _next_state(accepted: DataFrame, state: DataFrame, lateness_us: int) -> DataFrame:
    """The state after more accepted events, with each user's last position."""
    before = state.select("user_id", "last_partition", "last_offset")
    return (
        trailing.user_state_snapshot(accepted, state, lateness_us=lateness_us)
        .join(before, "user_id", "left").join(_newest(accepted), "user_id", "left")
        .withColumn("last_partition", F.coalesce("newest.partition", "last_partition"))
        .withColumn("last_offset", F.coalesce("newest.offset", "last_offset")).drop("newest")
    )


def _changes(accepted: DataFrame, state: DataFrame, lateness_us: int) -> DataFrame:
    """The states after each ``part`` of the events, of the users with an event in it."""
    return (
        trailing.user_state_changes(accepted, state, lateness_us=lateness_us)
        .join(_newest(accepted, "part"), ["user_id", "part"])
        .select("*", F.col("newest.partition").alias("last_partition"), F.col("newest.offset").alias("last_offset")).drop("newest")
    )


def run_resumable_consumer(
    messages: DataFrame,
    first_state: DataFrame,
    path: str,
    checkpoint: str,
    save_every: int = 1_000_000,
    stop: threading.Event | None = None,
    available_now: bool = True,
    trigger_interval: str = settings.TRIGGER_INTERVAL,
    lateness_us: int = settings.TRAILING_LATENESS_US,
) -> DataFrame:
    """Keep per-user state up to date from a message stream; returns the last save.

    The state is saved under ``path`` after every micro-batch and within it after
    every ``save_every`` accepted events.  A save is named by its micro-batch and part,
    and counts only once it is complete: state and position can't get apart.  A restart
    with the same folders repeats the unfinished micro-batch from its last save on.
    ``first_state`` is used while there is none.

    Where the state has more users than a part has events, parts are worked through
    together until they have as many.  Only the last of these saves holds all users, the
    others those that changed, so that the work grows with the events, however often
    the state is saved.  A restart then repeats no more events than there are users,
    and a part.

    When ``stop`` is set or the wait is interrupted, the parts in progress are finished
    and saved, and ConsumerInterrupted or the interrupt is raised.
    """
    spark = messages.sparkSession
    stop = stop or threading.Event()

    def save(df: DataFrame, batch_id: int) -> None:
        accepted, sizes = _numbered(materialize(evops.accepted_events(df), "accepted"), save_every)
        done = saved_versions(spark, path)
        begin = sum(batch == batch_id for batch, _ in done)
        while begin < len(sizes):
            if stop.is_set():
                raise ConsumerInterrupted(f"stopped before part {begin} of micro-batch {batch_id}")
            end, users = begin, 0
            if done:
                state = read_version(spark, path, done[-1])
                users = state.count()
            else:
                state = first_state.select(
                    "*", F.lit(None).cast("int").alias("last_partition"), F.lit(None).cast("bigint").alias("last_offset")
                )
            while end + 1 < len(sizes) and sum(sizes[begin : end + 1]) < users:
                end += 1
            events = accepted.where(F.col("part").between(begin, end))
            if begin < end:
                earlier = events.where(F.col("part") < end)
                _changes(earlier, state, lateness_us).write.mode("overwrite").parquet(f"{path}/batch={batch_id}/changes={end}")
            _next_state(events, state, lateness_us).write.mode("overwrite").parquet(f"{path}/batch={batch_id}/part={end}")
            done, begin = [(batch_id, end)], end + 1

    w = messages.writeStream.foreachBatch(save).option("checkpointLocation", checkpoint)
    query = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)).start()
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        stop.set()
        while query.isActive and query.status["isTriggerActive"]:
            time.sleep(0.5)
        query.stop()
        raise
    except StreamingQueryException as error:
        if stop.is_set():
            raise ConsumerInterrupted("stopped; the next run goes on from the last save") from error
        raise
    versions = saved_versions(spark, path)
    return read_version(spark, path, versions[-1]) if versions else first_state


@dataclass
class BackfillPaths:
    decoded: str
    interactions: str
    rejects: str
    features: str


def feature_backfill(messages: DataFrame, paths: BackfillPaths) -> DataFrame:
    """Write interactions, rejects and complete sliding-window features from
    stored messages; return the features as written."""
    spark = messages.sparkSession
    # Only rejects need the raw message again.
    raw = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("key", "value")}
    evops.decoded_messages(messages).withColumns(raw).write.mode("overwrite").parquet(paths.decoded)
    decoded = spark.read.parquet(paths.decoded)
    decoded.select("user_id", "item_id", "event_type", "event_time").write.mode("overwrite").parquet(paths.interactions)
    rejects = decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "value", "reason")
    rejects.write.mode("overwrite").parquet(paths.rejects)
    accepted = decoded.where(F.col("reason").isNull())
    wn.sliding_event_counts(accepted).write.mode("overwrite").parquet(paths.features)
    return spark.read.parquet(paths.features)
