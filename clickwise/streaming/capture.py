"""Streaming jobs over the event topic.

* interaction capture: decode every message and append its interaction row to
  a Parquet folder (no watermark, nothing is dropped);
* window features: per-user sliding-window counts of accepted events, closed by
  a global event-time watermark and appended to Parquet once per window;
* both together from one topic, until either stops.

Each query has its own checkpoint folder, which holds its source offsets and
its aggregation state together, so a restart resumes exactly where the last
committed micro-batch ended.  The file sink's commit log makes the output
exactly-once.  ``available_now=True`` processes everything available and
stops, which is how stored topics are replayed and how the jobs are tested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickwise import settings
from clickwise.operators import events as evops
from clickwise.operators import windows as wn


def start_sink(
    stream: DataFrame,
    path: str | None,
    checkpoint: str,
    fmt: str = "parquet",
    trigger_interval: str = settings.TRIGGER_INTERVAL,
    available_now: bool = False,
    output_mode: str = "append",
    query_name: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Start ``stream`` into a sink with its own checkpoint."""
    w = stream.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if path is not None:
        w = w.option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return w.start()


def interaction_capture(messages: DataFrame) -> DataFrame:
    """Interaction rows of every message: the stream to capture."""
    return evops.interaction_rows(messages)


def window_features(
    messages: DataFrame,
    lateness: str = settings.LATENESS,
    size: str = settings.WINDOW_SIZE,
    slide: str = settings.WINDOW_SLIDE,
) -> DataFrame:
    """Sliding-window counts of accepted events under a global watermark.

    Rejected messages are filtered out before the watermark, so they never move
    it.  In append mode a window is emitted once, when its end is at or before
    the watermark, and later events for it are dropped.
    """
    accepted = evops.accepted_events(messages).withWatermark("event_time", lateness)
    return wn.sliding_event_counts(accepted, size, slide)


def start_interaction_capture(messages: DataFrame, path: str, checkpoint: str, **kw) -> StreamingQuery:
    return start_sink(interaction_capture(messages), path, checkpoint, query_name=kw.pop("query_name", None), **kw)


def start_window_features(messages: DataFrame, path: str, checkpoint: str, lateness: str = settings.LATENESS, **kw) -> StreamingQuery:
    return start_sink(window_features(messages, lateness), path, checkpoint, query_name=kw.pop("query_name", None), **kw)


def run_together(queries: list[StreamingQuery], drain: bool, poll_s: float = 0.5) -> None:
    """Wait until one of ``queries`` stops, or with ``drain`` until all have.
    Whatever ends the wait, the queries that still run are stopped; the error of
    a failed one is raised."""
    try:
        while any(q.isActive for q in queries) and (drain or all(q.isActive for q in queries)):
            for q in queries:
                q.awaitTermination(poll_s)  # raises the query's error
        for q in queries:
            if not q.isActive:
                q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


def run_dual_stream(
    messages: DataFrame,
    interactions_path: str,
    interactions_checkpoint: str,
    features_path: str,
    features_checkpoint: str,
    **kw,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run interaction capture and window features from one topic until either
    stops, which stops the other (with ``available_now``, until both have
    drained their input)."""
    q1 = start_interaction_capture(messages, interactions_path, interactions_checkpoint, **kw)
    q2 = start_window_features(messages, features_path, features_checkpoint, **kw)
    run_together([q1, q2], drain=bool(kw.get("available_now")))
    return q1, q2
