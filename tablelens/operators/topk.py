"""Top groups by a rounded mean, with exact half-up rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_rounded_half_up(total: Column, n: Column, digits: int = 2) -> Column:
    """``total / n`` for integer sums, rounded half away from zero, exactly.

    With ``m = 10 ** digits`` the result is ``sign * floor((2m|total| + n) / 2n) / m``,
    computed on the integer sum and count, so no binary rounding of the mean can
    move a half (80.125 gives 80.13). NULL when ``n`` is 0.
    """
    m = 10**digits
    num = F.lit(2 * m) * F.abs(total) + n
    den = F.lit(2) * n
    units = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.when(n > 0, F.signum(total) * units / F.lit(float(m)))


def top_groups_by_mean(
    df: DataFrame, keys: Sequence[str], value: str, k: int = 10, digits: int = 2, out: str = "avg"
) -> DataFrame:
    """The ``k`` groups with the highest mean of integer ``value``, rounded to ``digits``.

    Groups aggregate with map-side partial sums; ranking uses the rounded mean
    (NULL last), ties at the cut broken by the keys so the result is repeatable,
    and the top ``k`` is taken without a full sort (each task keeps its best k).
    """
    v = F.col(value)
    per_group = df.groupBy(*keys).agg(mean_rounded_half_up(F.sum(v), F.count(v), digits).alias(out))
    order = [F.desc_nulls_last(out)] + [F.asc_nulls_last(c) for c in keys]
    return per_group.orderBy(*order).limit(k)
