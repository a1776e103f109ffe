"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablelens.scratch import new_scratch_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither recompute it nor
    depend on the executors that made it."""
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
