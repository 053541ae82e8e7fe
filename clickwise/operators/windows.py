"""Sliding-window activity counts per user.

Each event falls in ``size / slide`` windows; Spark expands it into that many
rows right before the partial aggregate, so the shuffle carries at most one row
per (user, window) per task.  The grouping key includes the window, so even a
very active user is spread over many reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise import settings
from clickwise.functions import events as ev
from clickwise.operators.scan import Running, running_aggregates
from clickwise.session import materialize


def sliding_event_counts(
    events: DataFrame,
    size: str = settings.WINDOW_SIZE,
    slide: str = settings.WINDOW_SLIDE,
    time_col: str = "event_time",
    extra: tuple[Column, ...] = (),
) -> DataFrame:
    """Per user and window ``[start, start + size)`` (starts aligned to the slide,
    in UTC), the number of events of each counted type.

    Events of other types still create their windows, which may be all zero.
    ``extra`` aggregates are added behind the counts.
    Works on batch input and, after ``withWatermark``, on streaming input.
    """
    slim = events.select("user_id", "event_type", time_col)
    return slim.groupBy("user_id", F.window(F.col(time_col), size, slide).alias("window")).agg(
        *ev.type_count_aggregates(F.col("event_type")), *extra
    )


def session_activity(events: DataFrame) -> DataFrame:
    """One row per user and session: its first and last event time, the length in
    microseconds, all events and those of each counted type.

    Events without a session id are left out.  A plain aggregate, combined before
    the shuffle.
    """
    names = {t: n.removesuffix("_5m") for t, n in settings.COUNT_COLUMNS.items()}
    return (
        events.where(F.col("session_id").isNotNull())
        .groupBy("user_id", "session_id")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            (F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))).alias("length_us"),
            F.count(F.lit(1)).alias("events"),
            *ev.type_count_aggregates(F.col("event_type"), names),
        )
    )


def session_funnel(events: DataFrame, steps: tuple[str, ...] = settings.FUNNEL_STEPS) -> DataFrame:
    """One row per user and session: the furthest of ``steps`` reached, and the time
    from the first event of each step to the next step's first event from then on.

    Durations are in microseconds, null where either event is missing.  Events
    without a session id are left out; other types only make the session count.
    """
    keys = ["user_id", "session_id"]

    def is_step(i: int) -> Column:
        return F.col("event_type") == F.lit(steps[i])

    # Repeated deliveries go before the events are read twice.
    known = F.when(F.col("event_type").isin(*steps), F.col("event_type")).alias("event_type")
    own = materialize(
        events.where(F.col("session_id").isNotNull()).select(*keys, known, F.unix_micros("event_time").alias("t")).distinct(), "session-steps"
    )
    begun = own.groupBy(*keys).agg(*[F.min(F.when(is_step(i), F.col("t"))).alias(f"first_{i}") for i in range(len(steps))])
    followed = (
        own.where(F.col("event_type").isin(*steps[1:])).join(begun, keys)
        .groupBy(*keys).agg(*[F.min(F.when(is_step(i) & (F.col("t") >= F.col(f"first_{i - 1}")), F.col("t"))).alias(f"next_{i}") for i in range(1, len(steps))])
    )
    furthest = F.coalesce(*[F.when(F.col(f"first_{i}").isNotNull(), F.lit(steps[i])) for i in reversed(range(len(steps)))])
    return begun.join(followed, keys, "left").select(
        *keys, furthest.alias("furthest_step"),
        *[(F.col(f"next_{i}") - F.col(f"first_{i - 1}")).alias(f"{steps[i - 1]}_to_{steps[i]}_us") for i in range(1, len(steps))],
    )


def feature_freshness(events: DataFrame, features: DataFrame) -> DataFrame:
    """Per user with an event: the newest event time, the end of the newest stored
    window and the lag between them in microseconds, null without a window.

    A lag of 0 or more means that no stored window reaches the newest event.
    Both sides are reduced to one row a user before the join.
    """
    newest = events.groupBy("user_id").agg(F.max("event_time").alias("newest_event_time"))
    stored = features.groupBy(F.col("user_id").alias("_user")).agg(F.max("window.end").alias("newest_window_end"))
    lag = F.unix_micros("newest_event_time") - F.unix_micros("newest_window_end")
    return newest.join(stored, newest["user_id"] == stored["_user"], "left").select("user_id", "newest_event_time", "newest_window_end", lag.alias("lag_us"))


def point_in_time_features(events: DataFrame, features: DataFrame, delay: str = settings.LATENESS, block: str = "1 hour") -> DataFrame:
    """Each event with the user's stored window features as they were known then:
    those of the latest window that ended ``delay`` or more before the event.

    feature_window_end and the counts are null where there is none.  Where several rows
    share a user and window end, each count is the largest of theirs; rows without a
    user or an end are ignored.  Events and windows are put in one order in time, which
    is scanned in blocks, so that a very active user is spread over many tasks.
    """
    names = list(settings.COUNT_COLUMNS.values())
    keys = ["partition", "offset", "item_id", "event_type", "event_time"]
    stored = (
        features.where(F.col("user_id").isNotNull() & F.col("window.end").isNotNull())
        .groupBy("user_id", F.col("window.end").alias("feature_window_end")).agg(*[F.max(n).alias(n) for n in names])
        .select("user_id", (F.col("feature_window_end") + F.expr(f"interval {delay}")).alias("at"), F.struct("feature_window_end", *names).alias("window"))
    )
    asked = events.select("user_id", F.col("event_time").alias("at"), F.struct(*keys).alias("event"))
    timeline = asked.unionByName(stored, allowMissingColumns=True).withColumn("block", F.window("at", block)["start"])
    # At the same instant a window comes first.
    seen = running_aggregates(timeline, ["user_id"], ["block"], [F.col("at"), F.col("event").isNotNull()], [Running("known", "max", F.col("window"))])
    return seen.where(F.col("event").isNotNull()).select(
        "event.partition", "event.offset", F.col("user_id").cast("int").alias("user_id"), "event.item_id", "event.event_type", "event.event_time", "known.*"
    )
