"""Per-user trailing activity counts under a per-user watermark.

Each user is processed in arrival order (topic partition, then offset).  For an
event e of user u:

    M(e)      the largest event time of u's accepted events up to e
              (and of u's saved state, when resuming)
    late(e)   t(e) < M(e) - lateness; a late event is dropped from the counts
    count_x   u's events that arrived no later than e, were not late, have
              type x and time in [M(e) - window, M(e)]

This module computes the same numbers as a stateful consumer would, but as a
batch of set operations that Spark can spread over a cluster:

* ``M`` is a running max in arrival order (a two-level parallel scan, see
  ``scan.running_aggregates``; arrival blocks are offset ranges, so no block
  holds more than ``arrival_block`` messages however hot the user);
* the accepted-so-far count of each type is a running sum in the same order;
* the events that have fallen out of the window are counted by a second scan
  in event-time order over the union of event times and one lookup row per
  event at ``M(e) - window`` (lookups first on ties).  No arrival condition is
  needed there, because an accepted event that arrives after e has time
  >= M(e) - lateness > M(e) - window, which requires lateness <= window.

count_x(e) = accepted-so-far(e) - fallen-out(e).  No self-join and no per-user
collection is involved, so a user holding a third of the data is spread over
many tasks.  Saved state (the consumer_state layout) enters as seed blocks
placed before the first real block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise import settings
from clickwise.operators.scan import Running, running_aggregates
from clickwise.session import materialize

COUNT_NAMES = tuple(settings.COUNT_COLUMNS.values())
_TYPES = tuple(settings.COUNT_COLUMNS.items())


def _check(lateness_us: int, window_us: int) -> None:
    if lateness_us < 0 or window_us < 0:
        raise ValueError("lateness and window must not be negative")
    if lateness_us > window_us:
        raise ValueError("the per-user lateness must not exceed the trailing window")


def _events(events: DataFrame, arrival_block: int, keep: tuple[str, ...] = ()) -> DataFrame:
    return events.select(
        *keep,
        "partition",
        "offset",
        "user_id",
        "event_type",
        "event_time",
        F.col("user_id").cast("bigint").alias("_uid"),
        F.unix_micros(F.col("event_time")).alias("_t"),
        F.floor(F.col("offset") / F.lit(arrival_block)).cast("bigint").alias("_ablk"),
    )


def _saved_events(saved: DataFrame) -> DataFrame:
    """Saved retained events, one row each, with their position in the list."""
    return saved.select(
        F.col("user_id").cast("bigint").alias("_uid"), F.posexplode("events").alias("_pos", "_e")
    ).select(
        "_uid",
        "_pos",
        F.col("_e.event_type").alias("event_type"),
        F.unix_micros(F.col("_e.event_time")).alias("_t"),
    )


def _seed(saved: DataFrame, cols: list) -> DataFrame:
    return saved.select(F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("_ablk"), *cols)


def with_user_watermark(
    events: DataFrame,
    saved: DataFrame | None = None,
    lateness_us: int = settings.TRAILING_LATENESS_US,
    arrival_block: int = 1 << 16,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Accepted events plus ``_uid``, ``_t`` (micros), ``_M`` (running max, micros),
    ``is_late`` and the ``max_event_time`` / ``watermark`` timestamps.  ``keep`` names
    further columns to keep."""
    ev = materialize(_events(events, arrival_block, keep))
    seeds = None
    if saved is not None:
        seeds = _seed(saved, [F.col("user_id").cast("bigint").alias("_uid"), F.unix_micros("max_event_time").alias("_M")])
    out = running_aggregates(ev, ["_uid"], ["partition", "_ablk"], [F.col("offset")], [Running("_M", "max", F.col("_t"))], seeds)
    return out.select(
        "*",
        (F.col("_t") < F.col("_M") - F.lit(lateness_us)).alias("is_late"),
        F.timestamp_micros(F.col("_M")).alias("max_event_time"),
        F.timestamp_micros(F.col("_M") - F.lit(lateness_us)).alias("watermark"),
    )


def per_user_watermark(events: DataFrame, **kw) -> DataFrame:
    """Per accepted event: its user's running max event time and watermark."""
    st = with_user_watermark(events, **kw)
    return st.select("partition", "offset", "user_id", "event_time", "max_event_time", "watermark")


def per_user_late_events(events: DataFrame, saved: DataFrame | None = None, **kw) -> DataFrame:
    """Accepted events strictly behind their user's watermark, with the lateness
    in microseconds."""
    st = with_user_watermark(events, saved, **kw)
    late = st.where(F.col("is_late"))
    return late.select(
        "partition", "offset", "user_id", "event_type", "event_time", "watermark",
        (F.unix_micros(F.col("watermark")) - F.col("_t")).alias("lateness_us"),
    )


def late_event_summary(events: DataFrame, **kw) -> DataFrame:
    """Per user: accepted, late and out-of-order (in time but behind an earlier
    event) counts, and the largest lateness.  A plain aggregate over the
    per-event flags, so it is combined map-side."""
    st = with_user_watermark(events, **kw)
    lateness = F.unix_micros(F.col("watermark")) - F.col("_t")
    return st.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("accepted_events"),
        F.count_if(F.col("is_late")).alias("late_events"),
        F.count_if(~F.col("is_late") & (F.col("_t") < F.col("_M"))).alias("out_of_order_events"),
        F.max(F.when(F.col("is_late"), lateness)).alias("max_lateness_us"),
    )


def trailing_event_counts(
    events: DataFrame,
    saved: DataFrame | None = None,
    window_us: int = settings.TRAILING_WINDOW_US,
    lateness_us: int = settings.TRAILING_LATENESS_US,
    arrival_block: int = 1 << 16,
    time_block_us: int = 60 * 1_000_000,
) -> DataFrame:
    """One row per accepted event with M, is_late and the five trailing counts.

    ``saved`` (consumer_state layout) resumes users from saved state: their
    retained events count as accepted before everything else and their saved
    max_event_time seeds M.  Saved count columns are not used.
    """
    _check(lateness_us, window_us)
    st = materialize(with_user_watermark(events, saved, lateness_us, arrival_block))

    # Accepted-so-far per type, in arrival order.
    not_late = ~F.col("is_late")
    specs = [
        Running(f"_c_{name}", "sum", F.when(not_late & (F.col("event_type") == F.lit(t)), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        for t, name in _TYPES
    ]
    seeds = None
    if saved is not None:
        se = _saved_events(saved)
        seed_counts = se.groupBy("_uid").agg(
            *[F.count_if(F.col("event_type") == F.lit(t)).alias(f"_c_{name}") for t, name in _TYPES]
        )
        seeds = _seed(seed_counts, ["_uid", *[f"_c_{name}" for _, name in _TYPES]])
    acc = materialize(running_aggregates(st, ["_uid"], ["partition", "_ablk"], [F.col("offset")], specs, seeds))

    # Fallen out of the window: value rows are accepted, non-late events (and
    # saved events); lookup rows carry each event and its threshold M - window.
    values = st.where(not_late).select(
        "_uid", F.col("_t").alias("_T"), F.lit(1).alias("_kind"),
        *[F.when(F.col("event_type") == F.lit(t), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(f"_v_{name}") for t, name in _TYPES],
    )
    if saved is not None:
        values = values.unionByName(
            _saved_events(saved).select(
                "_uid", F.col("_t").alias("_T"), F.lit(1).alias("_kind"),
                *[F.when(F.col("event_type") == F.lit(t), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(f"_v_{name}") for t, name in _TYPES],
            )
        )
    lookups = acc.select(
        "_uid",
        (F.col("_M") - F.lit(window_us)).alias("_T"),
        F.lit(0).alias("_kind"),
        *[F.lit(0).cast("bigint").alias(f"_v_{name}") for _, name in _TYPES],
        "partition", "offset", "user_id", "event_type", "event_time", "max_event_time", "is_late",
        *[f"_c_{name}" for _, name in _TYPES],
    )
    both = lookups.unionByName(values, allowMissingColumns=True).withColumn(
        "_tblk", F.floor(F.col("_T") / F.lit(time_block_us)).cast("bigint")
    )
    gone = running_aggregates(
        both, ["_uid"], ["_tblk"], [F.col("_T"), F.col("_kind")],
        [Running(f"_d_{name}", "sum", F.col(f"_v_{name}")) for _, name in _TYPES],
    )
    out = gone.where(F.col("_kind") == 0)
    return out.select(
        "partition", "offset", "user_id", "event_type", "event_time", "max_event_time", "is_late",
        *[(F.col(f"_c_{name}") - F.col(f"_d_{name}")).alias(name) for _, name in _TYPES],
    )


def user_state_snapshot(
    events: DataFrame,
    saved: DataFrame | None = None,
    window_us: int = settings.TRAILING_WINDOW_US,
    lateness_us: int = settings.TRAILING_LATENESS_US,
    arrival_block: int = 1 << 16,
) -> DataFrame:
    """Per user, the state after all accepted events: retained events ordered
    by time (saved ones first on ties, then arrival), M, watermark and counts.

    With ``saved``, users found only in the saved state keep their saved row and
    user_id stays bigint, as in the saved layout; otherwise user_id is int.
    """
    _check(lateness_us, window_us)
    st = with_user_watermark(events, saved, lateness_us, arrival_block)
    kept = st.where(~F.col("is_late")).select(
        "_uid", "event_type", "_t", F.lit(1).alias("_src"), "partition", "offset", F.lit(0).alias("_pos")
    )
    last = st.select("_uid", "_t")
    if saved is not None:
        se = _saved_events(saved)
        kept = kept.unionByName(
            se.select("_uid", "event_type", "_t", F.lit(0).alias("_src"), F.lit(-1).alias("partition"),
                      F.lit(-1).cast("bigint").alias("offset"), "_pos")
        )
        last = last.unionByName(saved.select(F.col("user_id").cast("bigint").alias("_uid"), F.unix_micros("max_event_time").alias("_t")))
    final_m = last.groupBy("_uid").agg(F.max("_t").alias("_final"))
    uid = F.col("_uid") if saved is not None else F.col("_uid").cast("int")
    return _states(kept, final_m, ["_uid"], window_us, lateness_us).withColumn("_uid", uid).withColumnRenamed("_uid", "user_id")


def user_state_changes(
    events: DataFrame,
    saved: DataFrame,
    window_us: int = settings.TRAILING_WINDOW_US,
    lateness_us: int = settings.TRAILING_LATENESS_US,
    arrival_block: int = 1 << 16,
) -> DataFrame:
    """The state of each user after each part of the events that has one of theirs.

    ``events`` come with a number ``part`` that never falls in arrival order.  A row is
    (user_id, part) and what ``user_state_snapshot`` would give for the user after the
    events up to that part.  All parts are computed together.
    """
    _check(lateness_us, window_us)
    st = with_user_watermark(events, saved, lateness_us, arrival_block, keep=("part",))
    own = saved.join(events.select(F.col("user_id").cast("bigint").alias("user_id")), "user_id", "left_semi")
    kept = st.where(~F.col("is_late")).select(
        "_uid", "event_type", "_t", F.lit(1).alias("_src"), "partition", "offset", F.lit(0).alias("_pos"), F.col("part").alias("_since")
    ).unionByName(
        _saved_events(own).select(
            "_uid", "event_type", "_t", F.lit(0).alias("_src"), F.lit(-1).alias("partition"),
            F.lit(-1).cast("bigint").alias("offset"), "_pos", F.lit(-1).alias("_since"),
        )
    )
    final_m = st.groupBy("_uid", "part").agg(F.max("_M").alias("_final"))
    return _states(kept, final_m, ["_uid", "part"], window_us, lateness_us, F.col("_since") <= F.col("part")).withColumnRenamed("_uid", "user_id")


def _states(kept: DataFrame, final_m: DataFrame, keys: list[str], window_us: int, lateness_us: int, arrived: Column | None = None) -> DataFrame:
    """The state for each row (keys, _final) of ``final_m``, from the events ``kept``
    that have ``arrived``."""

    # Only events of a user's last two buckets can be retained.  Joining on the
    # bucket as well spreads a very active user over many tasks.
    def bucket(t):
        return F.floor(t / F.lit(window_us + 1)).cast("bigint")

    recent = final_m.select(*keys, "_final", F.explode(F.array(bucket(F.col("_final")), bucket(F.col("_final")) - 1)).alias("_bucket"))
    retained = (
        kept.withColumn("_bucket", bucket(F.col("_t"))).join(recent, ["_uid", "_bucket"], "inner")
        .where(F.col("_t") >= F.col("_final") - F.lit(window_us))
    )
    if arrived is not None:
        retained = retained.where(arrived)
    lists = retained.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("_t", "_src", "partition", "offset", "_pos", "event_type"))).alias("_ev"),
        *[F.count_if(F.col("event_type") == F.lit(t)).alias(name) for t, name in _TYPES],
    )
    events_col = F.coalesce(
        F.transform(
            F.col("_ev"),
            lambda e: F.struct(e["event_type"].alias("event_type"), F.timestamp_micros(e["_t"]).alias("event_time")),
        ),
        F.array().cast("array<struct<event_type:string,event_time:timestamp>>"),
    )
    return final_m.join(lists, keys, "left").select(
        *keys,
        events_col.alias("events"),
        F.timestamp_micros(F.col("_final")).alias("max_event_time"),
        F.timestamp_micros(F.col("_final") - F.lit(lateness_us)).alias("watermark"),
        *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for _, name in _TYPES],
    )
