"""The streaming jobs: seasonal means, hourly city means, word counts, score loads.

Each ``*_stream`` function starts its query on a source folder with an
``availableNow`` trigger (consume everything there, in order, in batches of
``max_files_per_trigger`` files, all new ones when None, then stop), waits for it, and
returns the current result read from the sink. Calling it again later, with the same ``work`` folder,
resumes from the checkpoint and consumes only new files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.calendar import season_label, timestamp_from_parts
from tablelens.functions.text import words
from tablelens.plans.scores import create_score_table, load_score_deliveries, score_table_rows
from tablelens.sources.catalog import create_database
from tablelens.sources.files import path_exists
from tablelens.sources.feeds import AIR_READINGS_SCHEMA, SCORE_FILES_SCHEMA, TEXT_LINES_SCHEMA


def _source(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None, fmt: str = "parquet"
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_writer(path: str):
    """foreachBatch sink: each batch replaces only its own ``batch_id=N`` folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, empty_schema: str) -> DataFrame:
    """All batch folders written so far, or no rows when no batch has written yet."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], f"{empty_schema}, batch_id INT")


def latest_per_key(
    spark: SparkSession, updates: str, keys: list[str], values: list[str], empty_schema: str
) -> DataFrame:
    """Each key's values from the newest batch that updated it (one aggregation)."""
    df = read_batches(spark, updates, empty_schema)
    return df.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


# ---------------------------------------------------------------- seasonal means


def seasonal_means_stream(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Per-season PM2.5 mean and row count, kept current as reading files arrive.

    A stateful streaming aggregation (state: one sum and two counts per season) in
    complete mode; each batch stores a full snapshot of the four rows, and the
    result is the newest snapshot. Every row counts, copies included.
    """
    readings = _source(spark, source, AIR_READINGS_SCHEMA, max_files_per_trigger)
    agg = readings.groupBy(season_label("month").alias("season")).agg(
        F.avg("pm25").alias("avg_pm25"), F.count(F.lit(1)).alias("n")
    )
    snapshots = f"{work}/snapshots"
    _run(agg.writeStream.outputMode("complete").foreachBatch(_batch_writer(snapshots)), f"{work}/checkpoint")
    all_snapshots = read_batches(spark, snapshots, "season STRING, avg_pm25 DOUBLE, n BIGINT")
    newest = all_snapshots.agg(F.max("batch_id")).scalar()
    return (
        all_snapshots.where(F.col("batch_id") == newest)
        .select("season", "avg_pm25", "n")
        .orderBy(F.desc_nulls_last("avg_pm25"), "season")
    )


# ---------------------------------------------------------------- hourly city means


def hourly_city_means_stream(
    spark: SparkSession,
    source: str,
    work: str,
    lateness_hours: int = 48,
    max_files_per_trigger: int | None = None,
    order_tolerance_hours: int = 0,
) -> DataFrame:
    """Hourly PM2.5 mean and distinct-reading count per city, from a feed arriving
    in ``received_at`` order.

    A row counts when its parts form a valid hour and it arrived at most
    ``lateness_hours`` after that hour; later rows are dropped. The event-time
    watermark trails the newest hour seen by the same delay, so the state of an
    hour (its de-duplication keys and running sums) is dropped once no row can
    still count for it. Copies sharing ``row_no`` count once.

    All files there at the start form one batch, since files written together overlap in
    time: read one after another, the first would move the watermark past the others. Set
    ``max_files_per_trigger`` only for files that follow each other in arrival time.

    ``order_tolerance_hours`` keeps state that much longer, for sources whose files
    can arrive out of ``received_at`` order by up to that many hours; the lateness
    rule itself does not change.
    """
    readings = _source(spark, source, AIR_READINGS_SCHEMA, max_files_per_trigger)
    ts = timestamp_from_parts("year", "month", "day", "hour")
    # The same wall-clock hour as an instant in UTC, which has no clock shifts;
    # watermarks need this type.
    event_at = F.try_make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0), F.lit("UTC"))
    lateness = F.make_dt_interval(F.lit(0), F.lit(lateness_hours))
    counted = (
        readings.select("row_no", "city", "pm25", "received_at", ts.alias("ts"), event_at.alias("event_at"))
        .where(F.col("ts").isNotNull() & (F.col("received_at") <= F.col("ts") + lateness))
        # one more hour: a row exactly at the watermark is dropped, and one that is exactly
        # lateness_hours late still counts
        .withWatermark("event_at", f"{lateness_hours + order_tolerance_hours + 1} hours")
        .dropDuplicates(["row_no", "event_at"])
    )
    agg = counted.groupBy("city", "event_at", "ts").agg(
        F.avg("pm25").alias("avg_pm25"), F.count(F.lit(1)).alias("n")
    )
    updates = f"{work}/updates"
    _run(agg.writeStream.outputMode("update").foreachBatch(_batch_writer(updates)), f"{work}/checkpoint")
    return latest_per_key(
        spark,
        updates,
        ["city", "ts"],
        ["avg_pm25", "n"],
        "city STRING, event_at TIMESTAMP, ts TIMESTAMP_NTZ, avg_pm25 DOUBLE, n BIGINT",
    )


# ---------------------------------------------------------------- word counts


def word_count_stream(
    spark: SparkSession, source: str, work: str, fmt: str = "parquet", max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Word frequencies kept current as text files arrive.

    ``fmt="text"`` reads plain text files (one row per line); ``"parquet"`` reads
    files with the text-lines schema. Counts are a stateful streaming aggregation
    in update mode; each batch stores the words it changed, and the result takes
    each word's newest count.
    """
    if fmt == "text":
        lines = _source(spark, source, "value STRING", max_files_per_trigger, "text")
    else:
        lines = _source(spark, source, TEXT_LINES_SCHEMA, max_files_per_trigger).select("value")
    counts = lines.select(F.explode(words("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    updates = f"{work}/updates"
    _run(counts.writeStream.outputMode("update").foreachBatch(_batch_writer(updates)), f"{work}/checkpoint")
    return latest_per_key(spark, updates, ["word"], ["n"], "word STRING, n BIGINT")


# ---------------------------------------------------------------- score loads


def score_loads_stream(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Apply score-file deliveries as they arrive to a day-partitioned score table.

    Each batch is loaded like a batch load: per file only the newest delivery
    counts (also against what the table holds), replacing the file's earlier rows
    in its day partition. Re-running a batch after a restart therefore changes
    nothing. The table lives under ``work``; a restart in a new session registers
    it again with its partitions.
    """
    db = "score_stream_" + hashlib.sha1(work.encode("utf-8")).hexdigest()[:12]
    create_database(spark, db, location=f"{work}/db")
    table = f"{db}.scores"
    if not spark.catalog.tableExists(table):
        create_score_table(spark, table, location=f"{work}/table")
        if path_exists(spark, f"{work}/table"):
            # Restarted in a new session: register the partitions already written.
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def load(batch: DataFrame, batch_id: int) -> None:
        # The load reads the batch more than once; keep it for the batch's duration.
        staging = f"{work}/staging/batch_{batch_id}"  # found again when the batch is repeated
        batch.persist()
        try:
            load_score_deliveries(batch.sparkSession, table, batch, staging)
        finally:
            batch.unpersist()

    deliveries = _source(spark, source, SCORE_FILES_SCHEMA, max_files_per_trigger)
    _run(deliveries.writeStream.foreachBatch(load), f"{work}/checkpoint")
    # Batches run in the stream's own session; drop this session's cached listing.
    spark.catalog.refreshTable(table)
    return score_table_rows(spark, table)
