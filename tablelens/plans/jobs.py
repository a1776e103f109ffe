"""End-to-end jobs over the readings feed: the seasonal report and the profile.

Each job reads a feed from a path and writes its output to a folder, so it can be
scheduled on its own (see ``python -m tablelens --help``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablelens.functions.calendar import season_label
from tablelens.operators.statistics import correlation_columns
from tablelens.plans import readings as R
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import stage
from tablelens.sources.feeds import AIR_READINGS_SCHEMA, MEASUREMENT_COLUMNS, SENSOR_CSV_COLUMNS, table_path
from tablelens.sources.files import csv_scan, csv_sink, rename_columns

SEASON_REPORT_SCHEMA = "season STRING, avg_pm25 DOUBLE, n BIGINT"
QUANTILE_PROBS = (0.5, 0.9, 0.99)


def read_feed(spark: SparkSession, src: str, fmt: str = "csv") -> DataFrame:
    """The readings feed with its declared types; CSV input has a header and NA for NULL.

    The header may use the feed's names or those of the sensor's own export, in any order.
    """
    if fmt != "csv":
        return spark.read.format(fmt).load(src)
    types = {f.name: f.dataType for f in StructType.fromDDL(AIR_READINGS_SCHEMA)}
    header = spark.read.option("header", True).csv(src).columns
    fields = [StructField(n, types.get(SENSOR_CSV_COLUMNS.get(n, n), StringType())) for n in header]
    return rename_columns(csv_scan(spark, src, schema=StructType(fields), null_value="NA"), SENSOR_CSV_COLUMNS)


def sensor_csv_report(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Write the seasonal report of a sensor CSV file to ``dst`` and profile its measures.

    One row per measure under its name in the export: missing values, values, their mean,
    spread and exact quantiles. NaN is neither missing nor a value.

    The file is parsed once: a single aggregation gives a row per measure for the profile and
    a row per month for the seasonal report.
    """
    measures = [F.struct(F.lit(k).alias("measure"), F.lit(None).cast("int").alias("month"), F.col(v).cast("double").alias("x")) for k, v in SENSOR_CSV_COLUMNS.items()]
    monthly = F.struct(F.lit(None).cast("string").alias("measure"), "month", F.col("pm25").cast("double").alias("x"))
    value = "CASE WHEN NOT isnan(x) THEN x END"
    totals = (
        read_feed(spark, src)
        .select(F.inline(F.array(*measures, monthly)))
        .groupBy("measure", "month")
        .agg(
            F.count("*").alias("rows"),
            F.sum("x").alias("pm25_sum"),
            F.count("x").alias("pm25_n"),
            F.count_if(F.col("x").isNull()).alias("n_missing"),
            *[F.expr(f"{f}({value})").alias(n) for f, n in (("count", "n_values"), ("avg", "mean"), ("stddev_samp", "stddev"), ("min", "min"), ("max", "max"))],
            F.expr(f"percentile_disc(array(0.5, 0.9, 0.99)) WITHIN GROUP (ORDER BY {value}) FILTER (WHERE measure IS NOT NULL)").alias("q"),
        )
    )
    totals = stage(spark, totals, new_scratch_dir(spark, "sensor_totals"))
    run_seasonal_report(spark, totals.where("measure IS NULL"), dst)
    return totals.where("measure IS NOT NULL").select(
        "measure", "n_missing", "n_values", "mean", "stddev", "min", "max", *[F.col("q")[i].alias(n) for i, n in enumerate(("median", "p90", "p99"))]
    )


def run_seasonal_report(spark: SparkSession, src: str | DataFrame, dst: str, fmt: str = "csv") -> None:
    """Write the per-season PM2.5 report as one CSV file with a header to ``dst``.

    ``src`` is the path of the feed, or a DataFrame of its totals (see ``season_means``).
    The folder's previous content is replaced, so a rerun leaves the same report.
    The report has four rows, so writing it from a single task costs nothing; the
    aggregation before it runs fully in parallel.
    """
    report = R.season_means(read_feed(spark, src, fmt)) if isinstance(src, str) else R.season_means(src, totals=True)
    csv_sink(report, dst, single_file=True)


def read_seasonal_report(spark: SparkSession, path: str) -> DataFrame:
    return csv_scan(spark, path, schema=SEASON_REPORT_SCHEMA).orderBy(F.desc_nulls_last("avg_pm25"), "season")


def seasonal_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seasonal report over the feed and return the written report."""
    out = new_scratch_dir(spark, "seasonal_report")
    run_seasonal_report(spark, table_path(data_dir, "air_readings"), out, fmt="parquet")
    return read_seasonal_report(spark, out)


# ---------------------------------------------------------------- profile


def calendar_cube(df: DataFrame) -> DataFrame:
    """PM2.5 sum, non-NULL count and row count per (year, month, hour, wind).

    Means merge exactly from sums and counts, so every grouped mean of the profile
    (by year and month, month, season, hour, wind) is derived from this cube,
    which holds a few thousand rows however large the feed is.
    """
    return df.groupBy("year", "month", "hour", "cbwd").agg(
        F.sum("pm25").alias("pm25_sum"), F.count("pm25").alias("pm25_n"), F.count(F.lit(1)).alias("rows")
    )


def cube_means(cube: DataFrame, keys: list, with_n: bool) -> DataFrame:
    """Mean PM2.5 (and row count) per ``keys``, merged from the calendar cube."""
    cols = [F.try_divide(F.sum("pm25_sum"), F.sum("pm25_n")).alias("avg_pm25")]
    if with_n:
        cols.append(F.sum("rows").cast("bigint").alias("n"))
    return cube.groupBy(*keys).agg(*cols)


def global_profile(df: DataFrame) -> DataFrame:
    """One pass over the feed, one row: missing counts, the PM2.5 summary,
    approximate quantiles and both forms of the weather correlations."""
    pm = F.col("pm25")
    return df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in MEASUREMENT_COLUMNS],
        F.count(pm).alias("count"),
        F.avg(pm).alias("mean"),
        F.stddev_samp(pm).alias("stddev"),
        F.min(pm).alias("min"),
        F.max(pm).alias("max"),
        F.percentile_approx(pm.cast("double"), list(QUANTILE_PROBS), 1000).alias("_q"),
        *correlation_columns("pm25", R.WEATHER_FEATURES, "zero", "corr_"),
        *correlation_columns("pm25", R.WEATHER_FEATURES, "drop", "pair_"),
    )


def exploration_sections(spark: SparkSession, data_dir: str, work: str) -> dict[str, DataFrame]:
    """Every section of the readings profile.

    The feed is scanned once for the calendar cube and once for the global row,
    both staged under ``work``; the grouped and global sections read those small
    tables. Exact quantiles, the heavy-pollution profile, the top hours and the
    preview read the feed themselves.
    """
    feed = R.readings(spark, data_dir)
    calendar_cube(feed).write.mode("errorifexists").parquet(f"{work}/calendar_cube")
    global_profile(feed).write.mode("errorifexists").parquet(f"{work}/global")
    cube = spark.read.parquet(f"{work}/calendar_cube")
    glob = spark.read.parquet(f"{work}/global")
    schema = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(feed.schema.fields, start=1)],
        "ordinal INT, column STRING, type STRING",
    )
    by_mean = [F.desc_nulls_last("avg_pm25")]
    return {
        "schema": schema,
        "preview": R.readings_preview(spark, data_dir),
        "missing_counts": glob.select(*[f"missing_{c}" for c in MEASUREMENT_COLUMNS]),
        "pm25_summary": glob.select("count", "mean", "stddev", "min", "max"),
        "by_year_month": cube_means(cube, ["year", "month"], True).orderBy(
            F.asc_nulls_first("year"), F.asc_nulls_first("month")
        ),
        "by_month": cube_means(cube, ["month"], False).orderBy(*by_mean, F.asc_nulls_first("month")),
        "by_season": cube_means(cube.withColumn("season", season_label("month")), ["season"], True).orderBy(
            *by_mean, "season"
        ),
        "by_hour": cube_means(cube, ["hour"], False).orderBy(F.asc_nulls_first("hour")),
        "by_wind": cube_means(cube, ["cbwd"], True).orderBy(*by_mean, F.asc_nulls_first("cbwd")),
        "quantiles_exact": R.pm25_quantiles_exact(spark, data_dir),
        "quantiles_approx": glob.select(
            *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILE_PROBS)]
        ),
        "heavy_pollution": R.heavy_pollution_profile(spark, data_dir),
        "top_hours": R.top_polluted_hours(spark, data_dir),
        "correlations": glob.select(*[f"corr_{f}" for f in R.WEATHER_FEATURES]),
        "correlations_pairwise": glob.select(
            *[F.col(f"pair_{f}").alias(f"corr_{f}") for f in R.WEATHER_FEATURES]
        ),
    }


def run_sensor_exploration(spark: SparkSession, data_dir: str, dst: str) -> DataFrame:
    """Write every profile section as a Parquet folder under ``dst``; list them.

    Returns one row per section with its row count, read from what was written.
    """
    sections = exploration_sections(spark, data_dir, f"{dst}/_work")
    summary = None
    for name, section in sections.items():
        path = f"{dst}/{name}"
        section.write.mode("errorifexists").parquet(path)
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("section"), "n_rows"
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary


def sensor_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the readings feed into a new folder; list the sections written."""
    return run_sensor_exploration(spark, data_dir, new_scratch_dir(spark, "sensor_profile"))


# ---------------------------------------------------------------- exploration from the sensor's CSV


def explore_sensor_csv(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Calendar, wind, heavy-pollution and correlation reports of a sensor CSV file alone.

    The file is parsed once. Each section becomes a report of its own, a Parquet folder below
    ``dst``. Returns them together: ``section``, ``item`` (the group as text, a missing part as NA),
    ``value`` and ``n``.
    """
    columns = ["year", "month", "hour", "cbwd", "pm25", *R.WEATHER_FEATURES]
    feed = stage(spark, read_feed(spark, src).select(columns), new_scratch_dir(spark, "sensor_rows"))
    cube = stage(spark, calendar_cube(feed).withColumn("season", season_label("month")), new_scratch_dir(spark, "sensor_cube"))

    def means(*keys: str) -> DataFrame:
        item = F.concat_ws("-", *[F.coalesce(F.col(k).cast("string"), F.lit("NA")) for k in keys])
        return cube_means(cube, list(keys), True).select(item.alias("item"), F.col("avg_pm25").alias("value"), "n")

    def weather(row: DataFrame, prefix: str, n: str) -> DataFrame:
        names = {v: k for k, v in SENSOR_CSV_COLUMNS.items()}
        items = [F.struct(F.lit(names[c]).alias("item"), F.col(f"{prefix}{c}").alias("value"), F.col(n).alias("n")) for c in R.WEATHER_FEATURES]
        return row.select(F.inline(F.array(*items)))

    related = feed.agg(F.count("*").alias("rows"), *correlation_columns("pm25", R.WEATHER_FEATURES, "zero", "corr_"))
    sections = {
        "year_month": means("year", "month"), "month": means("month"), "season": means("season"), "hour": means("hour"), "wind": means("cbwd"),
        "heavy": weather(R.heavy_weather(feed), "mean_", "count"), "correlation": weather(related, "corr_", "rows"),
    }
    saved = [stage(spark, rows, f"{dst}/{name}").select(F.lit(name).alias("section"), "item", "value", "n") for name, rows in sections.items()]
    return reduce(DataFrame.unionByName, saved)


SENSOR_CSV_EXPLORATION_SQL = f"""
WITH g AS (
  SELECT *, {R.SEASON_SQL} AS season, coalesce(year::TEXT, 'NA') AS y, coalesce(month::TEXT, 'NA') AS m FROM air_readings
),
heavy AS ({R.HEAVY_POLLUTION_PROFILE_SQL}),
related AS ({R.PM25_CORRELATIONS_SQL}),
total AS (SELECT count(*) AS n FROM air_readings)
SELECT 'year_month' AS section, y || '-' || m AS item, avg(pm25) AS value, count(*) AS n FROM g GROUP BY ALL
UNION ALL SELECT 'month', m, avg(pm25), count(*) FROM g GROUP BY ALL
UNION ALL SELECT 'season', season, avg(pm25), count(*) FROM g GROUP BY ALL
UNION ALL SELECT 'hour', coalesce(hour::TEXT, 'NA'), avg(pm25), count(*) FROM g GROUP BY ALL
UNION ALL SELECT 'wind', coalesce(cbwd, 'NA'), avg(pm25), count(*) FROM g GROUP BY ALL
UNION ALL SELECT 'heavy', unnest(['TEMP', 'DEWP', 'PRES', 'Iws']), unnest([mean_temp, mean_dewp, mean_pres, mean_iws]), count FROM heavy
UNION ALL SELECT 'correlation', unnest(['TEMP', 'DEWP', 'PRES', 'Iws']), unnest([corr_temp, corr_dewp, corr_pres, corr_iws]), n FROM related, total
"""
