"""Small mergeable summaries of PM2.5 per city and day, and quantiles answered from them.

A summary is a quantile sketch of the day's values. Merging the sketches of any days gives
the quantiles over all of them, without rereading a reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.calendar import date_from_parts
from tablelens.operators.quantiles import quantile_alias
from tablelens.plans.readings import readings
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import create_table, new_database, replace_partitions, stage

#: Size of a sketch. At 2000 the rank error stays well below one percent of the values.
SKETCH_SIZE = 2000
SUMMARY_COLUMNS = "city STRING, date DATE, n BIGINT, sketch BINARY, month STRING"


def summarise_days(df: DataFrame) -> DataFrame:
    """One summary per city and date of the readings with a PM2.5 value and a real date."""
    date = date_from_parts("year", "month", "day")
    return (
        df.select("city", date.alias("date"), F.col("pm25").cast("long").alias("pm25"))
        .where("date IS NOT NULL AND pm25 IS NOT NULL")
        .groupBy("city", "date")
        .agg(F.count("*").alias("n"), F.kll_sketch_agg_bigint("pm25", SKETCH_SIZE).alias("sketch"))
        .withColumn("month", F.date_format("date", "yyyy-MM"))
    )


def add_readings(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Add new readings to the summaries in ``table``, which is created if absent.

    Only summaries of the readings' own cities and days change: their sketches are merged.
    Only the month partitions of these days are written. Adding readings twice counts them
    twice.
    """
    create_table(spark, table, SUMMARY_COLUMNS, partition_by=["month"])
    new = summarise_days(df)
    held = spark.table(table).join(new.select("month").distinct(), "month", "left_semi")
    merged = held.unionByName(new).groupBy("city", "date", "month").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )
    replace_partitions(spark, stage(spark, merged, new_scratch_dir(spark, "summaries")), table)
    spark.catalog.refreshTable(table)


def rolling_quantiles(summaries: DataFrame, days: int = 30, probs: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """For each summary, ``n`` and the quantiles of its city's values over the last ``days`` days.

    The window runs over one row per day of a city.
    """
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    last = Window.partitionBy("city").orderBy(day).rangeBetween(1 - days, 0)
    merged = summaries.select("city", "date", F.sum("n").over(last).alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).over(last).alias("sketch"))
    answers = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("double").alias(quantile_alias(p)) for p in probs]
    return merged.select("city", "date", "n", *answers)


def city_rolling_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a summary per city and day, and answer each day's last 30 days from them."""
    table = f"{new_database(spark, 'air_summaries')}.city_days"
    add_readings(spark, readings(spark, data_dir), table)
    return rolling_quantiles(spark.table(table))
