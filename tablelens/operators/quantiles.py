"""Exact and approximate quantiles.

Spark's exact ``percentile`` and ``percentile_disc`` keep every value of a group in
one aggregation buffer. ``exact_quantiles`` instead reduces the column to a
histogram of distinct values (with map-side partial counts), takes cumulative
counts with the bucketed prefix sum, and picks each quantile with one more
aggregate, so no task holds more than a bucket of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.prefix import DEFAULT_BUCKETS, prefix_sums


def quantile_alias(p: float) -> str:
    """Column name for probability ``p``: 0.5 -> p50, 0.9 -> p90, 0.99 -> p99."""
    text = f"{p * 100:g}".replace(".", "_")
    return f"p{text}"


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float] = (0.5, 0.9, 0.99),
    buckets: int | None = DEFAULT_BUCKETS,
) -> DataFrame:
    """Nearest-rank quantiles over the non-NULL values of ``value``; one row.

    For each p the result is the smallest value v with at least p * N values at or
    below it. The comparison runs in exact integer arithmetic (p is read as the
    decimal fraction it is written as), so 0.9 * N never suffers rounding. All
    columns are NULL when there is no value.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    cum = prefix_sums(hist, value, ["_n"], (), buckets)
    picks = []
    for p in probs:
        frac = Fraction(str(p))
        reached = F.col("cum__n") * F.lit(frac.denominator) >= F.col("total__n") * F.lit(frac.numerator)
        picks.append(F.min(F.when(reached, F.col(value))).alias(quantile_alias(p)))
    return cum.agg(*picks)


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float] = (0.5, 0.9, 0.99),
    relative_error: float = 0.01,
) -> DataFrame:
    """Approximate quantiles with rank error at most ``relative_error`` * N; one row.

    Uses Spark's mergeable quantile summaries, so memory per task is bounded by
    about 1 / relative_error entries whatever the data size.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    arr = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    return df.agg(arr.alias("_q")).select(
        *[F.col("_q")[i].alias(quantile_alias(p)) for i, p in enumerate(probs)]
    )
