"""Stored tables that each micro-batch of new events is merged into.

Preference ratings and finished windows are sums and maxima over events, so those
of old and new events can be computed apart and put together later.  The history
is read once.  After that a micro-batch costs about as much as its own events, and
an event that comes late is added like any other.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwise import settings
from clickwise.operators import events as evops
from clickwise.operators import ratings as rt
from clickwise.operators import windows as wn

#: Number of the part that holds what was there before the first micro-batch.
HISTORY = -1


@dataclass(frozen=True)
class StoredTotals:
    """Totals per key in a folder, one part for each micro-batch or run of them.

    A part counts once it is complete, and is never changed.  Parts are put together
    when they have grown to half the size of the one before, so that their number
    stays small and no row is written more than a few times.  Parts that a larger
    one has replaced are no longer read, but stay for readers that have begun.
    """

    path: str
    keys: tuple[str, ...]
    #: Aggregate of each other column: ``F.sum`` or ``F.max``.
    totals: dict[str, Callable]
    schema: StructType

    def parts(self, spark: SparkSession) -> list[tuple[int, int]]:
        """(first, last) micro-batch of the parts to read, oldest first."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/first=*/last=*/_SUCCESS")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        newest = {}
        for f in found:
            first, last = (int(name.partition("=")[2]) for name in str(f.getPath().getParent()).split("/")[-2:])
            newest[first] = max(last, newest.get(first, last))
        chosen, at = [], min(newest, default=0)
        while at in newest:
            chosen.append((at, newest[at]))
            at = newest[at] + 1
        return chosen

    def _folder(self, part: tuple[int, int]) -> str:
        return "{}/first={}/last={}".format(self.path, *part)

    def read(self, spark: SparkSession, parts: list[tuple[int, int]] | None = None) -> DataFrame:
        """One row per key with its totals over ``parts``, by default over all."""
        parts = self.parts(spark) if parts is None else parts
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*map(self._folder, parts))
        if len(parts) == 1:
            return rows
        return rows.groupBy(*self.keys).agg(*[total(name).alias(name) for name, total in self.totals.items()])

    def add(self, totals: DataFrame, batch: int) -> None:
        """Store the totals of a micro-batch, unless they are stored already."""
        spark = totals.sparkSession
        parts = self.parts(spark)
        if parts and parts[-1][1] >= batch:
            return
        totals.select(*self.schema.names).write.mode("overwrite").parquet(self._folder((batch, batch)))
        parts.append((batch, batch))
        begin, grown = len(parts) - 1, self.read(spark, parts[-1:]).count()
        while begin and (before := self.read(spark, parts[begin - 1 : begin]).count()) <= 2 * grown:
            begin, grown = begin - 1, grown + before
        if begin < len(parts) - 1:
            self.read(spark, parts[begin:]).write.mode("overwrite").parquet(self._folder((parts[begin][0], batch)))


def _consume(
    messages: DataFrame, stored: StoredTotals, totals: Callable[[DataFrame], DataFrame], available_now: bool, trigger_interval: str
) -> None:
    """Merge the accepted events of a message stream into ``stored``.

    The position in the stream is kept beside the parts.  A micro-batch that a
    restart repeats has the same number and the same messages as before.
    """

    def merge(df: DataFrame, batch: int) -> None:
        stored.add(totals(evops.accepted_events(df)), batch)

    w = messages.writeStream.foreachBatch(merge).option("checkpointLocation", f"{stored.path}/_position")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    w.start().awaitTermination()


def update_ratings(
    history: DataFrame,
    messages: DataFrame,
    path: str,
    cap: float = settings.RATING_CAP,
    available_now: bool = True,
    trigger_interval: str = settings.TRIGGER_INTERVAL,
) -> DataFrame:
    """Preference ratings of all interactions in ``history`` and all accepted events
    of a message stream, as ``pair_ratings`` gives them for both together.

    ``history`` is rated on the first run with ``path`` only.  Each run merges the
    messages that no earlier run has, and can be stopped anywhere.  Sums are stored
    without the cap, which holds for a pair's whole history.  Messages delivered
    again at a new offset count again.
    """
    spark = messages.sparkSession

    def sums(interactions: DataFrame) -> DataFrame:
        return rt.pair_ratings(interactions, cap=float("inf"))

    first = sums(history)
    stored = StoredTotals(path, ("user_id", "item_id"), {"rating": F.sum, "last_event_time": F.max, "is_positive": F.max}, first.schema)
    stored.add(first, HISTORY)
    _consume(messages, stored, sums, available_now, trigger_interval)
    return stored.read(spark).withColumn("rating", F.least(F.lit(float(cap)), "rating"))


def corrected_window_features(
    messages: DataFrame,
    path: str,
    lateness: str = settings.LATENESS,
    available_now: bool = True,
    trigger_interval: str = settings.TRIGGER_INTERVAL,
) -> DataFrame:
    """Sliding-window counts of all windows that ended ``lateness`` or more before the
    newest accepted event, late events included.

    The counts of open windows are stored as well, with the newest event time of
    each window, from which the end of the finished ones follows.
    """
    def counts(events: DataFrame) -> DataFrame:
        return wn.sliding_event_counts(events, extra=(F.max("event_time").alias("newest"),))

    names = list(settings.COUNT_COLUMNS.values())
    schema = counts(evops.accepted_events(messages)).schema
    stored = StoredTotals(path, ("user_id", "window"), {**dict.fromkeys(names, F.sum), "newest": F.max}, schema)
    _consume(messages, stored, counts, available_now, trigger_interval)
    return finished_windows(stored.read(messages.sparkSession), lateness)


def finished_windows(windows: DataFrame, lateness: str = settings.LATENESS) -> DataFrame:
    """The windows that ended ``lateness`` or more before the newest event of any."""
    closed = windows.agg((F.max("newest") - F.expr(f"interval {lateness}")).alias("closed"))
    return windows.join(F.broadcast(closed), F.col("window.end") <= F.col("closed")).drop("newest", "closed")
