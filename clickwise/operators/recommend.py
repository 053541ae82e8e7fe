"""Candidate filtering, top-k ranking and recommendation lists.

Candidates are ``user_id, item_id, score`` rows from any model.  Ranking is by
score descending, then item_id ascending, so ties are decided the same way on
every run.  The per-user top-k is a ``row_number`` filter, which Spark executes
as a partial group limit before the shuffle: a user with a million candidates
ships only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise import settings


def restrict_to_users(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """Candidates of the given users only (a semi join, so the user list is
    de-duplicated by the join itself)."""
    return candidates.join(users.select("user_id"), "user_id", "left_semi")


def exclude_seen_items(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Candidates whose (user_id, item_id) is not among the seen pairs."""
    return candidates.join(seen.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")


def top_k(candidates: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """Per user, the k best candidates with their rank (1-based)."""
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("user_id", "item_id", "score", "rank")


def recommendation_lists(ranked: DataFrame) -> DataFrame:
    """One row per user: recommendations as (item_id, score, rank) ordered by rank.

    Rank leads the collected struct so sorting the array orders by rank; the
    list is bounded by k.
    """
    packed = ranked.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id", "score"))).alias("_recs")
    )
    recs = F.transform(
        F.col("_recs"),
        lambda r: F.struct(r["item_id"].alias("item_id"), r["score"].alias("score"), r["rank"].alias("rank")),
    )
    return packed.select("user_id", recs.alias("recommendations"))


def unseen_top_k(candidates: DataFrame, users: DataFrame | None, seen: DataFrame, k: int = settings.TOP_K) -> DataFrame:
    """Long-form top-k of candidates after restricting to ``users`` (when given)
    and removing ``seen`` pairs."""
    c = candidates if users is None else restrict_to_users(candidates, users)
    return top_k(exclude_seen_items(c, seen), k)


def recommendation_outcomes(served: DataFrame, events: DataFrame, since: str, positive_types=settings.POSITIVE_TYPES) -> DataFrame:
    """How each user acted on each recommended item from the instant ``since`` on.

    One row per row of ``served``, also for users who never came back.  Events are
    reduced to one row a user and item before they meet the recommendations.
    """
    positive = F.col("event_type").isin(*positive_types)
    acted = (
        events.where(F.col("event_time") >= F.lit(since).cast("timestamp")).where(F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id").agg(
            F.count_if(F.col("event_type") == "view").alias("views"),
            F.count_if(positive).alias("positive_events"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.min(F.when(positive, F.col("event_time"))).alias("first_positive_time"),
        )
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("views", "positive_events", "purchases")]
    return served.join(acted, ["user_id", "item_id"], "left").select("user_id", "item_id", "rank", *counts, "first_positive_time")
