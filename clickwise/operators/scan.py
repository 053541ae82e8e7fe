"""Running (prefix) aggregates per key that stay parallel under skew.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task, so a single very active user would serialise the job.  Here the order
is cut into blocks and the prefix is computed in two levels, the textbook
parallel scan:

1. within each (key, block), a running aggregate ordered by ``order_cols``;
2. per (key, block), the block total, then an exclusive running aggregate of
   block totals per key, ordered by ``block_cols`` (one row per block, so this
   table is far smaller than the data);
3. each row combines its local value with the prefix of earlier blocks.

The rows are shuffled once, for step 1.  Block totals are aggregated from the
input before their own shuffle.  Supported aggregates are ``max`` and ``sum``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Running:
    """A running aggregate: output name, ``"max"`` or ``"sum"``, input column."""

    name: str
    kind: str
    column: Column


def _fn(kind: str):
    if kind == "max":
        return F.max
    if kind == "sum":
        return F.sum
    raise ValueError(f"unsupported running aggregate: {kind}")


def running_aggregates(
    df: DataFrame,
    key_cols: list[str],
    block_cols: list[str],
    order_cols: list[Column],
    specs: list[Running],
    seed_blocks: DataFrame | None = None,
) -> DataFrame:
    """``df`` plus one column per spec: the aggregate over all rows of the same
    key up to and including this one, in (block_cols, order_cols) order.

    ``seed_blocks`` optionally holds extra block rows (key_cols, block_cols and
    one column per spec name) that take part in the prefix but carry no data
    rows, e.g. state carried over from an earlier run placed before the first
    real block.  Key and block columns must not be null.
    """
    local_w = (
        Window.partitionBy(*key_cols, *block_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = df
    for s in specs:
        local = local.withColumn(f"_local_{s.name}", _fn(s.kind)(s.column).over(local_w))

    # Block totals come straight from the input, combined before the shuffle, so
    # that only the running values above move every row.
    blocks = df.groupBy(*key_cols, *block_cols).agg(*[_fn(s.kind)(s.column).alias(s.name) for s in specs])
    if seed_blocks is not None:
        blocks = blocks.unionByName(seed_blocks.select(*key_cols, *block_cols, *[s.name for s in specs]))
    prior_w = (
        Window.partitionBy(*key_cols)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = blocks.select(
        *key_cols,
        *block_cols,
        *[_fn(s.kind)(F.col(s.name)).over(prior_w).alias(f"_prior_{s.name}") for s in specs],
    )
    joined = local.join(prior, [*key_cols, *block_cols], "left")
    out = joined
    for s in specs:
        lv, pv = F.col(f"_local_{s.name}"), F.col(f"_prior_{s.name}")
        if s.kind == "max":
            combined = F.greatest(lv, pv)
        else:
            combined = lv + F.coalesce(pv, F.lit(0))
        out = out.withColumn(s.name, combined)
    return out.drop(*[f"_local_{s.name}" for s in specs], *[f"_prior_{s.name}" for s in specs])
