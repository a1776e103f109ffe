"""Ranks, row numbers and running totals without a single-task window.

``Window.orderBy(...)`` with no partition sends the whole table to one task, and a
window partitioned by a hot key sends that key's rows to one task. These operators
work on the histogram of distinct (group, value) pairs instead, take cumulative
counts with :func:`tablelens.operators.prefix.prefix_sums`, and join the result
back to the rows. Group columns compare null-safely, so NULL is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.prefix import DEFAULT_BUCKETS, prefix_sums

# Rows per tie slot when numbering tied rows; bounds the size of one window partition.
DEFAULT_SLOT_ROWS = 1_000_000


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def rank_keys(
    df: DataFrame,
    value: str,
    partition_cols: Sequence[str] = (),
    buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """One row per distinct (group, value), NULL values included, with ``_greater``
    (rows of the group with a strictly higher value; for a NULL value, every
    non-NULL row of the group) and ``_tie_rows`` (rows sharing group and value).

    This table is as large as the number of distinct keys, usually far smaller
    than the rows; join it back to rank them.
    """
    parts = list(partition_cols)
    hist = df.where(F.col(value).isNotNull()).groupBy(*parts, value).agg(F.count(F.lit(1)).alias("_n"))
    cum = prefix_sums(hist, value, ["_n"], parts, buckets)
    ranked = cum.select(
        *parts,
        value,
        (F.col("total__n") - F.col("cum__n")).alias("_greater"),
        F.col("_n").alias("_tie_rows"),
    )
    # Rows with a NULL value come after every non-NULL row of their group.
    null_groups = (
        df.where(F.col(value).isNull())
        .groupBy(*parts)
        .agg(F.count(F.lit(1)).alias("_tie_rows"))
    )
    null_value = F.lit(None).cast(df.schema[value].dataType).alias(value)
    if parts:
        group_totals = hist.groupBy(*parts).agg(F.sum("_n").alias("_greater"))
        null_ranked = null_groups.join(
            group_totals, on=_null_safe_keys(null_groups, group_totals, parts), how="left"
        ).select(
            *[null_groups[p] for p in parts],
            null_value,
            F.coalesce(group_totals["_greater"], F.lit(0)).alias("_greater"),
            null_groups["_tie_rows"],
        )
    else:
        non_null_rows = hist.agg(F.coalesce(F.sum("_n"), F.lit(0))).scalar()
        null_ranked = null_groups.select(null_value, non_null_rows.alias("_greater"), "_tie_rows")
    return ranked.unionByName(null_ranked)


def attach_keys(df: DataFrame, keys_table: DataFrame, cols: Sequence[str], extra: Sequence[str]) -> DataFrame:
    """``df`` joined null-safely to a per-key table on ``cols``, adding ``extra``."""
    cond = _null_safe_keys(df, keys_table, cols)
    return df.join(keys_table, on=cond, how="inner").select(df["*"], *[keys_table[c] for c in extra])


def rank_desc(
    df: DataFrame,
    value: str,
    partition_cols: Sequence[str] = (),
    out: str = "rank",
    buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """SQL ``rank()`` by ``value`` descending, NULLs last: 1 + rows with a higher value.

    Rows with a NULL value share the rank 1 + (non-NULL rows of their group).
    """
    parts = list(partition_cols)
    keys = rank_keys(df, value, parts, buckets)
    return attach_keys(df, keys, parts + [value], ["_greater"]).withColumn(
        out, (F.col("_greater") + 1).cast("int")
    ).drop("_greater")


def _rank_parts(
    df: DataFrame, value: str, partition_cols: Sequence[str], buckets: int | None
) -> DataFrame:
    parts = list(partition_cols)
    keys = rank_keys(df, value, parts, buckets)
    return attach_keys(df, keys, parts + [value], ["_greater", "_tie_rows"])


def row_number_desc(
    df: DataFrame,
    value: str,
    partition_cols: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    out: str = "row_number",
    buckets: int | None = DEFAULT_BUCKETS,
    slot_rows: int = DEFAULT_SLOT_ROWS,
) -> DataFrame:
    """SQL ``row_number()`` by ``value`` descending, NULLs last.

    Each row gets 1 + (rows of its group with a higher value) + its position among
    the rows that tie with it. Tied rows are numbered in ``tiebreak`` order inside
    hash slots of at most about ``slot_rows`` rows, so even a huge tie never lands
    in one task; the order among ties is therefore open, as for SQL's row_number.
    """
    parts = list(partition_cols)
    based = _rank_parts(df, value, parts, buckets)
    n_slots = F.greatest(F.lit(1), F.ceil(F.col("_tie_rows") / F.lit(slot_rows)))
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    slotted = based.withColumn("_slot", F.pmod(row_hash, n_slots))

    tie_keys = parts + [value]
    slot_sizes = slotted.groupBy(*tie_keys, "_slot").agg(F.count(F.lit(1)).alias("_slot_n"))
    slot_order = Window.partitionBy(*tie_keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_offsets = slot_sizes.select(
        *tie_keys, "_slot", F.coalesce(F.sum("_slot_n").over(slot_order), F.lit(0)).alias("_slot_off")
    )
    keys = _null_safe_keys(slotted, slot_offsets, tie_keys) + [slotted["_slot"] == slot_offsets["_slot"]]
    with_off = slotted.join(slot_offsets, on=keys, how="inner").select(slotted["*"], slot_offsets["_slot_off"])

    order = [F.col(c).asc_nulls_last() for c in tiebreak] or [F.lit(0)]
    within = Window.partitionBy(*tie_keys, "_slot").orderBy(*order)
    numbered = with_off.withColumn(
        out, (F.col("_greater") + F.col("_slot_off") + F.row_number().over(within)).cast("int")
    )
    return numbered.drop("_greater", "_tie_rows", "_slot", "_slot_off")


def running_total(
    df: DataFrame,
    value: str,
    partition_cols: Sequence[str] = (),
    out: str = "running_total",
    buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """Sum of ``value`` over rows of the same group whose value is at most this row's.

    This is SQL ``sum(v) OVER (PARTITION BY g ORDER BY v)`` with its default RANGE
    frame: tied rows share one total. A NULL value gives NULL.
    """
    parts = list(partition_cols)
    hist = df.where(F.col(value).isNotNull()).groupBy(*parts, value).agg(F.sum(value).alias("_s"))
    cum = prefix_sums(hist, value, ["_s"], parts, buckets).select(*parts, value, F.col("cum__s").alias(out))
    keys = _null_safe_keys(df, cum, parts) + [df[value] == cum[value]]
    return df.join(cum, on=keys, how="left").select(df["*"], cum[out])
