"""Streaming per-user trailing counts with per-user state.

``groupBy(user_id).applyInPandasWithState`` keeps, per user, the largest event
time seen and the events retained in the trailing window.  Within a micro-batch
a user's rows may come in several chunks and in any order, so they are gathered
and processed in arrival order (partition, offset).  Seed rows, produced from a
saved consumer state, sort before every event of the user and are applied only
to a user without state, so a restart never re-applies them.  Offsets and state
live in one checkpoint, so stopping after any micro-batch and restarting gives
the same rows.  State never times out: trailing counts do not decay for idle
users.  Times are held as integer microseconds.

The state of a user is bounded by the events of one trailing window, and the
work per micro-batch is one pass over that batch's events per user.  Bound the
micro-batch with the source's own option (``maxFilesPerTrigger``,
``maxOffsetsPerTrigger``).
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clickwise import settings

_TYPES = tuple(settings.COUNT_COLUMNS.items())

# Rows fed to the state function: events (src 1) and seeds (src 0).
INPUT_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("src", IntegerType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("event_type", StringType()),
        StructField("t", LongType()),
        StructField("saved_max", LongType()),
        StructField("saved_types", ArrayType(StringType())),
        StructField("saved_times", ArrayType(LongType())),
    ]
)

STATE_SCHEMA = StructType(
    [
        StructField("m", LongType()),
        StructField("types", ArrayType(StringType())),
        StructField("times", ArrayType(LongType())),
    ]
)

OUTPUT_SCHEMA = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("t", LongType()),
        StructField("m", LongType()),
        StructField("is_late", BooleanType()),
        *[StructField(name, LongType()) for _, name in _TYPES],
    ]
)


def event_rows(events: DataFrame) -> DataFrame:
    """Accepted events as state-function input rows."""
    return events.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.lit(1).alias("src"),
        "partition",
        "offset",
        "event_type",
        F.unix_micros("event_time").alias("t"),
        F.lit(None).cast("bigint").alias("saved_max"),
        F.lit(None).cast("array<string>").alias("saved_types"),
        F.lit(None).cast("array<bigint>").alias("saved_times"),
    )


def seed_rows(saved: DataFrame) -> DataFrame:
    """Saved consumer state (consumer_state layout) as seed rows."""
    return saved.select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.lit(0).alias("src"),
        F.lit(-1).alias("partition"),
        F.lit(-1).cast("bigint").alias("offset"),
        F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("bigint").alias("t"),
        F.unix_micros("max_event_time").alias("saved_max"),
        F.transform("events", lambda e: e["event_type"]).alias("saved_types"),
        F.transform("events", lambda e: F.unix_micros(e["event_time"])).alias("saved_times"),
    )


def _update(window_us: int, lateness_us: int):
    names = [t for t, _ in _TYPES]
    read, written = [f.name for f in INPUT_SCHEMA.fields[1:]], [f.name for f in OUTPUT_SCHEMA.fields]

    def update(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Most users have few rows, for which plain lists take a fraction of the time.
        rows = sorted((r for chunk in chunks for r in zip(*(chunk[c].tolist() for c in read))), key=itemgetter(0, 1, 2))
        fresh = not state.exists
        m, types, times = (None, [], []) if fresh else state.get
        m, types, times = None if m is None else int(m), list(types), [int(t) for t in times]
        counts, begin, out = Counter(types), 0, []
        for src, partition, offset, event_type, t, saved_max, saved_types, saved_times in rows:
            if src == 0:
                if fresh:
                    m = int(saved_max)
                    saved = sorted(zip([int(x) for x in saved_times], list(saved_types)), key=lambda e: e[0])
                    times, types = [t for t, _ in saved], [n for _, n in saved]
                    counts, fresh = Counter(types), False
                continue
            fresh = False
            t = int(t)
            m = t if m is None else max(m, t)
            late = t < m - lateness_us
            if not late:
                # After every retained event with time <= t (stable by arrival).
                i = bisect_right(times, t, begin)
                times.insert(i, t)
                types.insert(i, event_type)
                counts[event_type] += 1
                # Expired events stay in the lists until the end, before begin.
                while times[begin] < m - window_us:
                    counts[types[begin]] -= 1
                    begin += 1
            out.append((partition, offset, int(key[0]), event_type, t, m, late, *(counts[n] for n in names)))
        if m is not None:
            state.update((m, types[begin:], times[begin:]))
        yield pd.DataFrame({c: list(v) for c, v in zip(written, zip(*out))} if out else {c: [] for c in written})

    return update


def trailing_counts_stream(
    events: DataFrame,
    seeds: DataFrame | None = None,
    window_us: int = settings.TRAILING_WINDOW_US,
    lateness_us: int = settings.TRAILING_LATENESS_US,
) -> DataFrame:
    """Streaming (or batch) trailing counts: one output row per accepted event,
    in the layout of the batch operator ``trailing.trailing_event_counts``."""
    rows = event_rows(events)
    if seeds is not None:
        rows = rows.unionByName(seed_rows(seeds))
    out = rows.groupBy("user_id").applyInPandasWithState(
        _update(window_us, lateness_us), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return out.select(
        "partition",
        "offset",
        F.col("user_id").cast("int").alias("user_id"),
        "event_type",
        F.timestamp_micros("t").alias("event_time"),
        F.timestamp_micros("m").alias("max_event_time"),
        "is_late",
        *[name for _, name in _TYPES],
    )


def _equals(value: str):
    return lambda x: x == F.lit(value)


def read_saved_state(spark, checkpoint: str, lateness_us: int = settings.TRAILING_LATENESS_US) -> DataFrame:
    """The per-user state of a stopped query's checkpoint, in the saved
    consumer_state layout (user_id bigint, events, max_event_time, watermark,
    counts)."""
    st = spark.read.format("statestore").load(checkpoint)
    g = F.col("value.groupState")
    ev = F.arrays_zip(g["types"].alias("event_type"), g["times"].alias("t"))
    events = F.transform(ev, lambda e: F.struct(e["event_type"].alias("event_type"), F.timestamp_micros(e["t"]).alias("event_time")))
    return st.select(
        F.col("key.user_id").alias("user_id"),
        events.alias("events"),
        F.timestamp_micros(g["m"]).alias("max_event_time"),
        F.timestamp_micros(g["m"] - F.lit(lateness_us)).alias("watermark"),
        *[F.size(F.filter(g["types"], _equals(t))).cast("bigint").alias(name) for t, name in _TYPES],
    )
