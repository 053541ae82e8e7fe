"""Time-based hold-out split of rated pairs.

The rule, in order (changing the order changes the result):

1. count pairs per user and per item over all pairs;
2. eligible: positive pairs whose user and item each have >= 2 pairs;
3. per user, rank eligible pairs by time desc, then item desc; keep ranks 1-2;
4. per item, keep the single latest of those, ties to the larger user id;
   losers are not replaced and ranks are not recomputed;
5. rank 1 is test; rank 2 is validation when the user has >= 3 pairs;
6. every other pair is train.

Scale notes: pair counts are aggregates joined back (AQE may broadcast them
when they turn out small, and splits skewed partitions otherwise); the per-user
top-2 is a ``row_number`` filter that Spark turns into a partial group limit
below the shuffle; the per-item top-1 is a ``max(struct)`` aggregate, so a hot
item is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise import settings
from clickwise.operators import ratings as rt

SPLITS = ("train", "validation", "test")


class SplitError(RuntimeError):
    """A split cannot be used for evaluation."""


def holdout_eligibility(
    pairs: DataFrame,
    min_user_pairs: int = settings.MIN_USER_PAIRS,
    min_item_pairs: int = settings.MIN_ITEM_PAIRS,
) -> DataFrame:
    """Positive pairs whose user and item have enough pairs, with both counts."""
    users = rt.user_pair_counts(pairs).where(F.col("user_pair_count") >= min_user_pairs)
    items = rt.item_pair_counts(pairs).where(F.col("item_pair_count") >= min_item_pairs)
    positive = pairs.where(F.col("is_positive") == 1)
    return positive.join(users, "user_id", "inner").join(items, "item_id", "inner").select(
        "user_id", "item_id", "rating", "last_event_time", "is_positive", "user_pair_count", "item_pair_count"
    )


def latest_positive_pairs(eligible: DataFrame, per_user: int = 2) -> DataFrame:
    """Each user's ``per_user`` latest eligible pairs, numbered by time desc,
    item desc, as positive_rank."""
    w = Window.partitionBy("user_id").orderBy(F.col("last_event_time").desc(), F.col("item_id").desc())
    ranked = eligible.withColumn("positive_rank", F.row_number().over(w))
    return ranked.where(F.col("positive_rank") <= per_user).select(
        "user_id", "item_id", "last_event_time", "user_pair_count", "positive_rank"
    )


def one_holdout_per_item(latest: DataFrame) -> DataFrame:
    """Per item, the row with the latest time; on a tie the larger user id."""
    best = F.max(F.struct("last_event_time", "user_id", "user_pair_count", "positive_rank")).alias("best")
    return latest.groupBy("item_id").agg(best).select(
        F.col("best.user_id").alias("user_id"),
        "item_id",
        F.col("best.last_event_time").alias("last_event_time"),
        F.col("best.user_pair_count").alias("user_pair_count"),
        F.col("best.positive_rank").alias("positive_rank"),
    )


def holdout_labels(winners: DataFrame, min_validation_pairs: int = settings.MIN_VALIDATION_USER_PAIRS) -> DataFrame:
    """positive_rank 1 is test; rank 2 is validation for users with enough
    pairs; anything else is dropped."""
    split = (
        F.when(F.col("positive_rank") == 1, F.lit("test"))
        .when((F.col("positive_rank") == 2) & (F.col("user_pair_count") >= min_validation_pairs), F.lit("validation"))
    )
    return winners.select("user_id", "item_id", split.alias("split")).where(F.col("split").isNotNull())


def holdouts(pairs: DataFrame) -> DataFrame:
    """Labels of held-out pairs: user_id, item_id, split."""
    return holdout_labels(one_holdout_per_item(latest_positive_pairs(holdout_eligibility(pairs))))


def split_assignment(pairs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Every pair with its split: its hold-out label, else train."""
    labels = holdouts(pairs) if labels is None else labels
    joined = pairs.join(labels, ["user_id", "item_id"], "left")
    return joined.select(
        "user_id", "item_id", "rating", "last_event_time", "is_positive",
        F.coalesce(F.col("split"), F.lit("train")).alias("split"),
    )


def rating_sets(split_pairs: DataFrame) -> dict[str, DataFrame]:
    """The three rating sets (user_id, item_id, rating, is_positive) by name."""
    cols = ("user_id", "item_id", "rating", "is_positive")
    return {name: split_pairs.where(F.col("split") == name).select(*cols) for name in SPLITS}


def split_stats(split_pairs: DataFrame) -> DataFrame:
    """One row: pairs per split and distinct users with a positive test pair."""
    test_positive = (F.col("split") == "test") & (F.col("is_positive") == 1)
    return split_pairs.agg(
        F.count_if(F.col("split") == "train").alias("train_pairs"),
        F.count_if(F.col("split") == "validation").alias("validation_pairs"),
        F.count_if(F.col("split") == "test").alias("test_pairs"),
        F.count_distinct(F.when(test_positive, F.col("user_id"))).alias("test_users"),
    )


def require_positive_test(stats_row) -> None:
    """Raise SplitError when the split has no positive test pair."""
    if not stats_row or stats_row["test_users"] == 0:
        raise SplitError("the split has no positive test pair, so ranking cannot be evaluated")


def relevant_items(split_pairs: DataFrame) -> DataFrame:
    """Per user with a positive test pair: its positive test items, sorted.

    The lists are bounded by the user's test pairs (one under the hold-out rule).
    """
    rel = split_pairs.where((F.col("split") == "test") & (F.col("is_positive") == 1))
    return rel.groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def relevant_pairs(split_pairs: DataFrame) -> DataFrame:
    """Long form of the ground truth: distinct (user_id, item_id) positive test pairs."""
    rel = split_pairs.where((F.col("split") == "test") & (F.col("is_positive") == 1))
    return rel.select("user_id", "item_id").distinct()


def missing_from_train(labelled: DataFrame, split_col: str = "split") -> DataFrame:
    """One row: distinct test users and test items that no train row has.

    Users and items go through one union and one aggregate, so there is a single
    shuffle and no join; ids are de-duplicated map-side, which also defuses hot
    users and items.
    """
    s = F.col(split_col)
    rows = labelled.where(s.isin("train", "test"))
    ids = rows.select(F.lit(0).alias("kind"), F.col("user_id").cast("bigint").alias("id"), s.alias("split")).unionByName(
        rows.select(F.lit(1).alias("kind"), F.col("item_id").cast("bigint").alias("id"), s.alias("split"))
    )
    flags = ids.groupBy("kind", "id").agg(
        F.bool_or(F.col("split") == "test").alias("in_test"),
        F.bool_or(F.col("split") == "train").alias("in_train"),
    )
    missing = F.col("in_test") & ~F.col("in_train")
    return flags.agg(
        F.count_if(missing & (F.col("kind") == 0)).alias("missing_test_users"),
        F.count_if(missing & (F.col("kind") == 1)).alias("missing_test_items"),
    )


def require_vocabulary(row) -> None:
    """Raise SplitError naming both counts when test ids are missing from train."""
    users, items = row["missing_test_users"], row["missing_test_items"]
    if users or items:
        raise SplitError(f"test data has {users} users and {items} items that are missing from train")


def supplied_split_check(rating_splits: DataFrame) -> DataFrame:
    """Vocabulary check of a caller's rating sets, reported with a valid flag."""
    m = missing_from_train(rating_splits)
    return m.withColumn("valid", (F.col("missing_test_users") == 0) & (F.col("missing_test_items") == 0))


def supplied_split_merge(rating_splits: DataFrame, cap: float = settings.RATING_CAP) -> DataFrame:
    """Train plus validation rows with a rating, summed per pair and capped."""
    rows = rating_splits.where(F.col("split").isin("train", "validation") & F.col("rating").isNotNull())
    return rows.groupBy("user_id", "item_id").agg(F.least(F.lit(float(cap)), F.sum("rating")).alias("rating"))
