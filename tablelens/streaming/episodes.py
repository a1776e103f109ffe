"""Heavy-pollution episodes per station, kept current as readings arrive.

Each batch turns its heavy hours into short runs and merges them with the episodes of the
stations it touches. It then saves all episodes of these stations, so the current ones are
those of each station's newest batch. A late reading can lengthen or join episodes at any
time, and no state is held between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.calendar import date_from_parts, hour_index, timestamp_from_parts
from tablelens.sources.feeds import AIR_READINGS_SCHEMA
from tablelens.streaming.jobs import _run, _source, read_batches

RUN_SCHEMA = "station STRING, first_h BIGINT, last_h BIGINT, peak_pm25 INT"


def heavy_runs(readings: DataFrame, threshold: float) -> DataFrame:
    """A run of one hour for each station and valid hour with PM2.5 at or above ``threshold``."""
    hour = hour_index(date_from_parts("year", "month", "day"), "hour")
    return (
        readings.where((F.col("pm25") >= threshold) & timestamp_from_parts("year", "month", "day", "hour").isNotNull())
        .groupBy("station", hour.alias("first_h"))
        .agg(F.max("pm25").alias("peak_pm25"))
        .select("station", "first_h", F.col("first_h").alias("last_h"), "peak_pm25")
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """Join runs of a station that overlap or follow each other without an hour between."""
    order = Window.partitionBy("station").orderBy("first_h", "last_h")
    before = F.max("last_h").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_h") > before + 1, F.lit(True)).cast("int")
    return (
        runs.withColumn("starts", starts)
        .withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("station", "run")
        .agg(F.min("first_h").alias("first_h"), F.max("last_h").alias("last_h"), F.max("peak_pm25").alias("peak_pm25"))
        .drop("run")
    )


def current_runs(batches: DataFrame) -> DataFrame:
    """The episodes that each station's newest batch saved."""
    newest = batches.groupBy("station").agg(F.max("batch_id").alias("batch_id"))
    return batches.join(newest, ["station", "batch_id"], "left_semi").drop("batch_id")


def pollution_episodes_stream(
    spark: SparkSession, source: str, work: str, threshold: float, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Episodes of consecutive hours with PM2.5 at or above ``threshold``, as of all files in ``source``.

    Returns ``station``, ``start_ts``, ``end_ts``, ``hours`` and ``peak_pm25``. Call it again with the same
    ``work`` folder and threshold to take in new files. A batch that is repeated after a stop
    replaces what it had saved.
    """
    saved = f"{work}/episodes"

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = heavy_runs(batch, threshold).persist()
        try:
            earlier = read_batches(batch.sparkSession, saved, RUN_SCHEMA).where(F.col("batch_id") < batch_id)
            held = current_runs(earlier).join(new.select("station").distinct(), "station", "left_semi")
            merge_runs(held.unionByName(new)).write.mode("overwrite").parquet(f"{saved}/batch_id={batch_id}")
        finally:
            new.unpersist()

    readings = _source(spark, source, AIR_READINGS_SCHEMA, max_files_per_trigger)
    _run(readings.writeStream.foreachBatch(merge), f"{work}/checkpoint")
    since = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start, end = (F.timestamp_add("HOUR", F.col(h).cast("int"), since) for h in ("first_h", "last_h"))
    return current_runs(read_batches(spark, saved, RUN_SCHEMA)).select(
        "station", start.alias("start_ts"), end.alias("end_ts"), (F.col("last_h") - F.col("first_h") + 1).alias("hours"), "peak_pm25"
    )
