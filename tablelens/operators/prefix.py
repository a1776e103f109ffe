"""Cumulative sums over an ordered column that scale past a single task.

A window ordered over a whole table (``Window.orderBy(v)`` with no partition), or
over one hot group, runs in one task. ``prefix_sums`` instead has Spark deal the rows
out by ranges of the order column and keeps the number of the range ("bucket"), so each
bucket is a separate window partition:

1. bucket totals: one small row per (group, bucket);
2. bucket offsets: a cumulative sum over those few totals;
3. within-bucket cumulative sums, one window partition per (group, bucket);
4. cumulative sum = offset of the bucket + sum within the bucket.

A group has each value once, so RANGE semantics (ties share a total) hold. No data is
brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.scratch import scratch_root

#: Number of ranges; by default there are as many as the data's size asks for.
DEFAULT_BUCKETS: int | None = None


def prefix_sums(
    df: DataFrame,
    order_col: str,
    amount_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``cum_<a>`` (sum of ``a`` over rows of the same group whose ``order_col``
    is at most this row's) and ``total_<a>`` (sum over the whole group).

    ``df`` must hold at most one row per (group, order value), as a histogram does,
    and no NULL order values. Group columns may be NULL; NULL is a group.

    The histogram with its buckets is checkpointed to the session's (shared) checkpoint
    folder first, so that both uses of it see the same ranges.
    """
    parts = list(partition_cols)
    scratch_root(df.sparkSession)
    by = [F.col(c) for c in (order_col, *parts)]
    ranged = df.repartitionByRange(*by) if buckets is None else df.repartitionByRange(buckets, *by)
    with_bucket = ranged.withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)

    totals = with_bucket.groupBy(*parts, "_bucket").agg(
        *[F.sum(a).alias(f"_bt_{a}") for a in amount_cols]
    )
    by_bucket = Window.partitionBy(*parts).orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parts)
    offsets = totals.select(
        *parts,
        "_bucket",
        *[F.coalesce(F.sum(f"_bt_{a}").over(before), F.lit(0)).alias(f"_off_{a}") for a in amount_cols],
        *[F.sum(f"_bt_{a}").over(whole).alias(f"total_{a}") for a in amount_cols],
    )

    keys = [with_bucket[p].eqNullSafe(offsets[p]) for p in parts] + [
        with_bucket["_bucket"] == offsets["_bucket"]
    ]
    joined = with_bucket.join(offsets, on=keys, how="inner").select(
        with_bucket["*"],
        *[offsets[f"_off_{a}"] for a in amount_cols],
        *[offsets[f"total_{a}"] for a in amount_cols],
    )
    in_bucket = (
        Window.partitionBy(*parts, "_bucket")
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined
    for a in amount_cols:
        out = out.withColumn(f"cum_{a}", F.col(f"_off_{a}") + F.sum(a).over(in_bucket))
    return out.drop("_bucket", *[f"_off_{a}" for a in amount_cols])
