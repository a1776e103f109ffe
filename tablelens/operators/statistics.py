"""Correlation and least-squares regression, as single distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over pairs where both sides are non-NULL.

    Written with the ``regr_*`` co-moment aggregates and ``try_divide``, so a
    zero-variance side (or fewer than two pairs) gives NULL instead of failing
    under ANSI mode. A NaN on either side makes the result NaN.
    """
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def correlation_columns(
    target: str, features: Sequence[str], nulls: str = "zero", prefix: str = "corr_"
) -> list[Column]:
    """Aggregate columns: the correlation of ``target`` with each feature.

    ``nulls="zero"`` reads a missing value as 0, as ``DataFrame.stat.corr`` on the
    source column did, so every row contributes. ``nulls="drop"`` uses only rows
    where both values are present and neither is NaN.
    """
    if nulls not in ("zero", "drop"):
        raise ValueError("nulls must be 'zero' or 'drop'")
    y0 = F.col(target).cast("double")
    cols = []
    for f in features:
        x0 = F.col(f).cast("double")
        if nulls == "zero":
            y, x = F.coalesce(y0, F.lit(0.0)), F.coalesce(x0, F.lit(0.0))
        else:
            both = y0.isNotNull() & x0.isNotNull() & ~F.isnan(y0) & ~F.isnan(x0)
            y, x = F.when(both, y0), F.when(both, x0)
        cols.append(pearson(y, x).alias(f"{prefix}{f}"))
    return cols


def correlations(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    nulls: str = "zero",
    prefix: str = "corr_",
) -> DataFrame:
    """One row with the correlation of ``target`` with each feature, in one pass."""
    return df.agg(*correlation_columns(target, features, nulls, prefix))


def fit_linear_model(df: DataFrame, label: str, features: Sequence[str]):
    """Fit an unregularised least-squares linear model with an intercept.

    Uses Spark ML's normal-equation solver: each task sums its rows' outer products
    and the small k x k system is solved once, so the cost is one pass over the
    data. Coefficients are in the original units. Rows must be complete.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    lr = LinearRegression(
        featuresCol="_features",
        labelCol=label,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )
    return lr.fit(assembled.select("_features", F.col(label).cast("double").alias(label)))


def range_count(spark, start: int, end: int, above: int) -> DataFrame:
    """Count the integers of ``[start, end)`` greater than ``above``.

    ``spark.range`` generates the values inside the tasks, and the count combines
    per task, so nothing is materialised.
    """
    return spark.range(start, end).where(F.col("id") > above).agg(F.count(F.lit(1)).alias("n"))
