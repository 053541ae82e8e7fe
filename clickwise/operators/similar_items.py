"""Items that the same users choose.

Two items are as similar as the share of their users who chose both.  Items meet
through their common users, which costs the square of a user's items.  The few most
active users are therefore kept out of that join: a bit for each of them tells which
items they chose, and the bits of two items give their common users without a join.
Items that share only such users are found through the sets of bits that occur.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise import settings
from clickwise.session import materialize

#: Users with more items than this are held as bits ...
ACTIVE_ITEMS = 500
#: ... but no more than so many, the most active first.
ACTIVE_USERS = 8


def similar_items(
    pairs: DataFrame,
    k: int = settings.TOP_K,
    active_items: int = ACTIVE_ITEMS,
    active_users: int = ACTIVE_USERS,
) -> DataFrame:
    """(item_id, similar_item_id, rank, common_users, similarity): the ``k`` items
    most often chosen by the users of each item.

    ``pairs`` has distinct (user_id, item_id) rows.  similarity is the number of
    common users over that of users with either item; equal values go by ascending
    similar_item_id.  Items without a common user with another have no row.
    """
    pairs = materialize(pairs.select("user_id", "item_id"), "chosen-items")
    busiest = (
        pairs.groupBy("user_id").count().where(F.col("count") > active_items)
        .orderBy(F.desc("count"), "user_id").limit(active_users).collect()
    )
    bits = pairs.sparkSession.createDataFrame([(r["user_id"], 1 << i) for i, r in enumerate(busiest)], "user_id int, bit int")
    marked = pairs.join(F.broadcast(bits), "user_id", "left")
    items = materialize(marked.groupBy("item_id").agg(F.count("*").alias("users"), F.coalesce(F.bit_or("bit"), F.lit(0)).alias("active")), "items")

    def side(df: DataFrame, mark: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{c}_{mark}") for c in df.columns])

    # Items that a less active user has in common.
    others = marked.where("bit is null").select("user_id", "item_id")
    counted = (
        others.join(others.withColumnRenamed("item_id", "other"), "user_id").where("item_id < other")
        .groupBy("item_id", "other").agg(F.count("*").alias("shared"))
    )
    both_ways = counted.select(F.explode(F.array(F.struct("item_id", "other"), F.struct(F.col("other").alias("item_id"), F.col("item_id").alias("other")))).alias("p"), "shared")
    linked = (
        both_ways.select(F.col("p.item_id").alias("item_id_a"), F.col("p.other").alias("item_id_b"), "shared")
        .join(side(items, "a"), "item_id_a").join(side(items, "b"), "item_id_b")
    )

    # Items that only the most active users have in common: their number depends on
    # the two sets of bits alone.  For an item, those with a given number of common
    # users rank by their own users, then by id, so a few of each are enough.
    def first(df: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("users_b", "item_id_b")
        return df.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")

    chosen = items.where("active > 0")
    sets = chosen.select("active").distinct().withColumn("bit", F.explode(F.array(*[F.lit(1 << i) for i in range(max(1, active_users))]))).where("active & bit > 0")
    met = side(sets, "a").join(side(sets, "b"), F.col("bit_a") == F.col("bit_b")).select("active_a", "active_b").distinct()
    likely = met.join(first(side(chosen, "b"), "active_b"), "active_b").withColumn("held", F.bit_count(F.expr("active_a & active_b")))
    through_active = (
        first(likely, "active_a", "held").drop("held").join(side(chosen, "a"), "active_a")
        .where("item_id_a <> item_id_b").withColumn("shared", F.lit(0).cast("bigint"))
    )

    columns = ["item_id_a", "item_id_b", "users_a", "users_b", "active_a", "active_b"]
    common = F.col("shared") + F.bit_count(F.expr("active_a & active_b"))
    # A pair found both ways has its true number of common users in one of them.
    found = (
        linked.select(*columns, "shared").unionByName(through_active.select(*columns, "shared"))
        .groupBy(*columns).agg(F.max("shared").alias("shared"))
        .select(
            F.col("item_id_a").alias("item_id"), F.col("item_id_b").alias("similar_item_id"), common.alias("common_users"),
            (common / (F.col("users_a") + F.col("users_b") - common)).alias("similarity"),
        )
    )
    best = Window.partitionBy("item_id").orderBy(F.desc("similarity"), "similar_item_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "similar_item_id", "rank", "common_users", "similarity")
