"""Interactions to preference ratings.

``pair_ratings`` is the heart of training input: one row per (user, item) with a
capped sum of event weights.  The aggregate is split into a map-side partial sum
and a final sum; the cap is applied after the final sum, so the result does not
depend on how rows are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise import settings
from clickwise.functions import events as ev

INTERACTION_COLUMNS = ("user_id", "item_id", "event_type", "event_time")


def clean_interactions(interactions: DataFrame) -> DataFrame:
    """Rows whose four columns are all non-null.

    Written as ``isNotNull`` tests rather than ``dropna`` so the filter reaches
    the Parquet scan as pushed filters.
    """
    cond = None
    for c in INTERACTION_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return interactions.where(cond).select(*INTERACTION_COLUMNS)


def with_row_id(interactions: DataFrame, name: str = "event_id") -> DataFrame:
    """Adds a unique 64-bit id; not consecutive, and not stable between runs.

    ``monotonically_increasing_id`` packs the partition index into the high bits,
    so ids are unique with no shuffle and no coordination.
    """
    return interactions.withColumn(name, F.monotonically_increasing_id())


def with_event_weight(interactions: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Adds event_weight: the type's weight, 0.0 for any other type or null."""
    return interactions.withColumn("event_weight", ev.event_weight(F.col("event_type"), weights))


def with_positive_flag(interactions: DataFrame, positive_types=None) -> DataFrame:
    """Adds is_positive: 1 for an exactly positive type, else 0."""
    return interactions.withColumn("is_positive", ev.positive_flag(F.col("event_type"), positive_types))


def weighted_events(interactions: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Clean rows whose weight is above 0, with the weight added."""
    w = with_event_weight(clean_interactions(interactions), weights)
    return w.where(F.col("event_weight") > 0)


def pair_ratings(
    interactions: DataFrame,
    weights: dict[str, float] | None = None,
    positive_types=None,
    cap: float = settings.RATING_CAP,
) -> DataFrame:
    """One row per (user_id, item_id) with at least one weighted event.

    rating is min(cap, sum of weights); last_event_time the latest weighted
    event; is_positive 1 if any weighted event is positive.
    """
    return counted_pair_ratings(interactions, weights, positive_types, cap).drop("events")


def counted_pair_ratings(
    interactions: DataFrame,
    weights: dict[str, float] | None = None,
    positive_types=None,
    cap: float = settings.RATING_CAP,
) -> DataFrame:
    """``pair_ratings`` with the number of weighted events behind each rating."""
    w = with_positive_flag(weighted_events(interactions, weights), positive_types)
    return w.groupBy("user_id", "item_id").agg(
        F.least(F.lit(float(cap)), F.sum("event_weight")).alias("rating"),
        F.max("event_time").alias("last_event_time"),
        F.max("is_positive").alias("is_positive"),
        F.count(F.lit(1)).alias("events"),
    )


def user_pair_counts(pairs: DataFrame) -> DataFrame:
    """Number of pairs per user."""
    return pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_pair_count"))


def item_pair_counts(pairs: DataFrame) -> DataFrame:
    """Number of pairs per item (popular items are hot keys; the partial
    aggregate collapses them before the shuffle)."""
    return pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_pair_count"))


def dataset_stats(interactions: DataFrame) -> DataFrame:
    """One row: clean rows, distinct users, distinct items (exact).

    Both distinct counts share one scan; Spark plans them with an Expand so the
    distinct work is spread over the shuffle rather than held in one task.
    """
    clean = clean_interactions(interactions)
    return clean.agg(
        F.count(F.lit(1)).alias("total_interactions"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("item_id").alias("unique_items"),
    )


def dataset_stats_approx(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: exact clean rows and HyperLogLog++ estimates of distinct users
    and items, with relative standard deviation ``rsd``.

    The sketch is merged map-side, so the whole job is one scan and a shuffle
    of one small sketch per task, whatever the size of the log.  With the default
    rsd of 1% the estimate is within 5% with overwhelming probability.
    """
    clean = clean_interactions(interactions)
    return clean.agg(
        F.count(F.lit(1)).alias("total_interactions"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_unique_users"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("approx_unique_items"),
    )


def merge_ratings(first: DataFrame, second: DataFrame, cap: float = settings.RATING_CAP) -> DataFrame:
    """Union two rating sets by name and sum per pair, capped."""
    both = first.select("user_id", "item_id", "rating").unionByName(second.select("user_id", "item_id", "rating"))
    return both.groupBy("user_id", "item_id").agg(F.least(F.lit(float(cap)), F.sum("rating")).alias("rating"))
