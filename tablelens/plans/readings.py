"""Queries over the hourly air-quality feed (``air_readings``).

The feed is raw: about 1% of rows are re-sent copies sharing ``row_no``, time parts
can be invalid (month 13, day 30 in February, hour 24, NULL), ``pm25`` has gaps and
``temp`` can be NaN. Each query states whether copies count; the ones that count
each reading once remove copies with a shuffle on ``row_no`` (uniformly spread)
before grouping, and every grouping uses map-side partial aggregation, so a hot
city or station never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.calendar import (
    date_from_parts,
    hour_index,
    invalid_time_reason,
    season_label,
    timestamp_from_parts,
)
from tablelens.operators.quantiles import approx_quantiles, exact_quantiles
from tablelens.operators.statistics import correlations, fit_linear_model
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import new_database, save_table
from tablelens.sources.feeds import AIR_READINGS_SCHEMA, MEASUREMENT_COLUMNS, read_table, table_path
from tablelens.sources.files import csv_scan, csv_sink, dataset_copy

WEATHER_FEATURES = ["temp", "dewp", "pres", "iws"]

# SQL form of the season rule, for the SQL statements below.
SEASON_SQL = (
    "CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring' "
    "WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END"
)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_readings")


def distinct_readings(df: DataFrame, *cols: str) -> DataFrame:
    """One row per ``row_no`` with ``cols`` (all columns when none are named).

    Rows sharing ``row_no`` are identical copies, so de-duplicating on the row's
    values gives one row per ``row_no``. Written as ``distinct`` over the needed
    columns, it plans as a hash aggregation with map-side de-duplication, and the
    scan reads only those columns.
    """
    if cols:
        df = df.select("row_no", *[c for c in cols if c != "row_no"])
    return df.distinct()


# ---------------------------------------------------------------- grouped means


def season_means(df: DataFrame, totals: bool = False) -> DataFrame:
    """Mean PM2.5 and row count per season, highest mean first.

    ``df`` holds readings. With ``totals`` each of its rows sums up readings of one month:
    ``pm25_sum``, the number of values in it ``pm25_n``, and the number of ``rows``.
    """
    if totals:
        mean, n = F.try_divide(F.sum("pm25_sum"), F.sum("pm25_n")), F.sum("rows")
    else:
        mean, n = F.avg("pm25"), F.count(F.lit(1))
    return (
        df.groupBy(season_label("month").alias("season"))
        .agg(mean.alias("avg_pm25"), n.alias("n"))
        .orderBy(F.desc_nulls_last("avg_pm25"), "season")
    )


def pm25_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 and row count per meteorological season, highest mean first.

    Every row counts in ``n`` (re-sent copies and missing readings too), while the
    mean skips missing readings, so ``n`` cannot be used to weight means together.
    """
    return season_means(readings(spark, data_dir))


PM25_BY_SEASON_SQL = f"""
SELECT {SEASON_SQL} AS season, avg(pm25) AS avg_pm25, count(*) AS n
FROM air_readings GROUP BY 1 ORDER BY avg_pm25 DESC NULLS LAST, season
"""


def pm25_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 per calendar month with all years pooled, highest first."""
    return (
        readings(spark, data_dir)
        .groupBy("month")
        .agg(F.avg("pm25").alias("avg_pm25"))
        .orderBy(F.desc_nulls_last("avg_pm25"), F.asc_nulls_first("month"))
    )


PM25_BY_MONTH_SQL = """
SELECT month, avg(pm25) AS avg_pm25 FROM air_readings GROUP BY month
ORDER BY avg_pm25 DESC NULLS LAST, month NULLS FIRST
"""


def pm25_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 and row count per (year, month) as stored, in time order."""
    return (
        readings(spark, data_dir)
        .groupBy("year", "month")
        .agg(F.avg("pm25").alias("avg_pm25"), F.count(F.lit(1)).alias("n"))
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


PM25_BY_YEAR_MONTH_SQL = """
SELECT year, month, avg(pm25) AS avg_pm25, count(*) AS n FROM air_readings
GROUP BY year, month ORDER BY year NULLS FIRST, month NULLS FIRST
"""


def pm25_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 per hour of day (the invalid hour 24 included), in hour order."""
    return (
        readings(spark, data_dir)
        .groupBy("hour")
        .agg(F.avg("pm25").alias("avg_pm25"))
        .orderBy(F.asc_nulls_first("hour"))
    )


PM25_BY_HOUR_SQL = """
SELECT hour, avg(pm25) AS avg_pm25 FROM air_readings GROUP BY hour ORDER BY hour NULLS FIRST
"""


def pm25_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 and row count per wind direction exactly as stored, highest first."""
    return (
        readings(spark, data_dir)
        .groupBy("cbwd")
        .agg(F.avg("pm25").alias("avg_pm25"), F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc_nulls_last("avg_pm25"), F.asc_nulls_first("cbwd"))
    )


PM25_BY_WIND_SQL = """
SELECT cbwd, avg(pm25) AS avg_pm25, count(*) AS n FROM air_readings GROUP BY cbwd
ORDER BY avg_pm25 DESC NULLS LAST, cbwd NULLS FIRST
"""


def city_season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 and reading count per city and season, each reading counted once."""
    once = distinct_readings(readings(spark, data_dir), "city", "month", "pm25")
    return once.groupBy("city", season_label("month").alias("season")).agg(
        F.avg("pm25").alias("avg_pm25"), F.count(F.lit(1)).alias("n")
    )


CITY_SEASON_MEANS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (row_no) * FROM air_readings)
SELECT city, {SEASON_SQL} AS season, avg(pm25) AS avg_pm25, count(*) AS n
FROM once GROUP BY 1, 2
"""


def daily_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean PM2.5 and reading count per station, for real calendar dates."""
    once = distinct_readings(readings(spark, data_dir), "station", "year", "month", "day", "pm25")
    dated = once.withColumn("date", date_from_parts("year", "month", "day")).where(F.col("date").isNotNull())
    return dated.groupBy("station", "date").agg(F.avg("pm25").alias("avg_pm25"), F.count(F.lit(1)).alias("n"))


DAILY_STATION_MEANS_SQL = """
WITH once AS (SELECT DISTINCT ON (row_no) * FROM air_readings),
dated AS (
  SELECT station, pm25, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date
  FROM once WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
)
SELECT station, date, avg(pm25) AS avg_pm25, count(*) AS n FROM dated
WHERE date IS NOT NULL GROUP BY station, date
"""


#: Names of the daily PM2.5 levels and the highest daily mean of each; the last has no bound.
AIR_QUALITY_LEVELS = [("excellent", 35), ("good", 75), ("light", 115), ("moderate", 150), ("heavy", 250), ("severe", None)]
#: Hours of a day that must be measured before its mean counts.
COMPLETE_DAY_HOURS = 20


def air_quality_days(df: DataFrame) -> DataFrame:
    """Per city and year, the number and share of its complete days at each PM2.5 level.

    A re-sent reading counts once. The hours that a day has are kept as bits of one number,
    so a day costs one small row in the shuffle, however many stations its city has.
    """
    measured = df.where("pm25 IS NOT NULL").where(invalid_time_reason("year", "month", "day", "hour").isNull())
    days = (
        distinct_readings(measured, "city", "year", "month", "day", "hour", "pm25")
        .groupBy("city", "year", "month", "day")
        .agg(F.avg("pm25").alias("mean"), F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).alias("hours"))
        .where(F.col("hours") >= COMPLETE_DAY_HOURS)
    )
    level = F.coalesce(*[F.when(F.lit(True) if top is None else F.col("mean") <= top, F.lit(name)) for name, top in AIR_QUALITY_LEVELS])
    counts = days.groupBy("city", "year", level.alias("level")).agg(F.count("*").alias("n_days"))
    all_days = F.sum("n_days").over(Window.partitionBy("city", "year"))  # over one row per level
    return counts.withColumn("share", F.col("n_days") / all_days)


def city_air_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the yearly air quality report of every city as a table and return it."""
    table = f"{new_database(spark, 'air_quality')}.city_years"
    save_table(air_quality_days(readings(spark, data_dir)), table)
    return spark.table(table)


CITY_AIR_QUALITY_SQL = """
WITH r AS (
  SELECT DISTINCT ON (row_no) city, year, month, day, hour, pm25 FROM air_readings
  WHERE pm25 IS NOT NULL AND hour BETWEEN 0 AND 23 AND month BETWEEN 1 AND 12
    AND TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NOT NULL
),
d AS (SELECT city, year, avg(pm25) AS m FROM r GROUP BY city, year, month, day HAVING count(DISTINCT hour) >= 20),
l AS (
  SELECT city, year, CASE WHEN m <= 35 THEN 'excellent' WHEN m <= 75 THEN 'good' WHEN m <= 115 THEN 'light'
    WHEN m <= 150 THEN 'moderate' WHEN m <= 250 THEN 'heavy' ELSE 'severe' END AS level FROM d
)
SELECT city, year, level, count(*) AS n_days, count(*) / sum(count(*)) OVER (PARTITION BY city, year) AS share
FROM l GROUP BY city, year, level
"""


def station_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: readings received (each once) and the share without PM2.5."""
    once = distinct_readings(readings(spark, data_dir), "station", "pm25")
    return (
        once.groupBy("station")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("pm25").isNull()).alias("n_missing"))
        .withColumn("missing_rate", F.col("n_missing") / F.col("n_rows"))
    )


STATION_MISSING_RATES_SQL = """
WITH once AS (SELECT DISTINCT ON (row_no) * FROM air_readings)
SELECT station, count(*) AS n_rows, count(*) FILTER (WHERE pm25 IS NULL) AS n_missing,
       count(*) FILTER (WHERE pm25 IS NULL) / count(*) AS missing_rate
FROM once GROUP BY station
"""


def station_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in each station's hourly series between its first and last valid hour.

    Hours are counted as whole hours since the epoch from the date and the hour
    part, which is exact and independent of any time zone.
    """
    df = readings(spark, data_dir)
    ts = timestamp_from_parts("year", "month", "day", "hour")
    valid = df.select("station", ts.alias("ts"), date_from_parts("year", "month", "day").alias("d"), "hour").where(
        F.col("ts").isNotNull()
    )
    per_station = valid.groupBy("station").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(hour_index(F.col("d"), "hour")).alias("hours_present"),
        F.min(hour_index(F.col("d"), "hour")).alias("_first_h"),
        F.max(hour_index(F.col("d"), "hour")).alias("_last_h"),
    )
    return per_station.select(
        "station",
        "first_ts",
        "last_ts",
        "hours_present",
        (F.col("_last_h") - F.col("_first_h") + 1 - F.col("hours_present")).alias("hours_missing"),
    )


STATION_GAP_REPORT_SQL = """
WITH valid AS (
  SELECT station, TRY_CAST(printf('%04d-%02d-%02d %02d:00:00', year, month, day, hour) AS TIMESTAMP) AS ts
  FROM air_readings
  WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 AND hour BETWEEN 0 AND 23
)
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS hours_present,
       (date_diff('hour', min(ts), max(ts)) + 1 - count(DISTINCT ts))::BIGINT AS hours_missing
FROM valid WHERE ts IS NOT NULL GROUP BY station
"""


def station_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gap in a station's hourly series: first and last missing hour, and length.

    Valid reading hours are reduced to distinct (station, hour) pairs first, so a
    station's window holds at most one row per hour of its time span, however many
    rows or copies it has. The missing hours of a station add up to its
    ``hours_missing`` in :func:`station_gap_report`.
    """
    df = readings(spark, data_dir)
    hours = (
        df.select(
            "station",
            hour_index(date_from_parts("year", "month", "day"), "hour").alias("h"),
            timestamp_from_parts("year", "month", "day", "hour").alias("ts"),
        )
        .where(F.col("ts").isNotNull())
        .select("station", "h", "ts")
        .distinct()
    )
    prev = Window.partitionBy("station").orderBy("h")
    gaps = hours.select(
        "station", "ts", F.col("h"), F.lag("h").over(prev).alias("_prev_h"), F.lag("ts").over(prev).alias("_prev_ts")
    ).where(F.col("h") - F.col("_prev_h") > 1)
    return gaps.select(
        "station",
        F.timestamp_add("HOUR", F.lit(1), F.col("_prev_ts")).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("ts")).alias("gap_end"),
        (F.col("h") - F.col("_prev_h") - 1).alias("missing_hours"),
    )


STATION_GAP_RANGES_SQL = """
WITH v AS (
  SELECT DISTINCT station, TRY_CAST(printf('%04d-%02d-%02d %02d:00:00', year, month, day, hour) AS TIMESTAMP) AS ts
  FROM air_readings
  WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 AND hour BETWEEN 0 AND 23
),
l AS (SELECT station, ts, lag(ts) OVER (PARTITION BY station ORDER BY ts) AS prev FROM v WHERE ts IS NOT NULL)
SELECT station, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       (date_diff('hour', prev, ts) - 1)::BIGINT AS missing_hours
FROM l WHERE date_diff('hour', prev, ts) > 1
"""


def station_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and real calendar date: distinct valid hours present and their
    share of the day's 24, to flag days unfit for daily means.

    Copies and repeated hours count once; a row with a valid date but an invalid
    hour keeps the day listed without adding an hour.
    """
    df = readings(spark, data_dir)
    dated = df.select(
        "station",
        date_from_parts("year", "month", "day").alias("date"),
        F.when(F.col("hour").between(0, 23), F.col("hour")).alias("h"),
    ).where(F.col("date").isNotNull())
    return (
        dated.groupBy("station", "date")
        .agg(F.count_distinct("h").alias("hours_present"))
        .withColumn("completeness", F.col("hours_present") / F.lit(24.0))
    )


STATION_DAILY_COMPLETENESS_SQL = """
WITH dated AS (
  SELECT station, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date,
         CASE WHEN hour BETWEEN 0 AND 23 THEN hour END AS h
  FROM air_readings WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
)
SELECT station, date, count(DISTINCT h) AS hours_present, count(DISTINCT h) / 24.0 AS completeness
FROM dated WHERE date IS NOT NULL GROUP BY station, date
"""


def station_monthly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month, the reading with the highest PM2.5 and its
    weather; ties go to the earliest hour, then the lowest row number.

    Written as ``max`` over a struct whose leading fields are the ranking key, so
    it is an ordinary aggregation with map-side partial results: no window, and a
    station holding many rows adds one partial row per task.
    """
    df = readings(spark, data_dir)
    hidx = hour_index(date_from_parts("year", "month", "day"), "hour")
    valid = df.select(
        "station",
        "year",
        "month",
        "row_no",
        "pm25",
        "temp",
        "dewp",
        "pres",
        "iws",
        "cbwd",
        timestamp_from_parts("year", "month", "day", "hour").alias("ts"),
        hidx.alias("_h"),
    ).where(F.col("ts").isNotNull() & F.col("pm25").isNotNull())
    group = ["station", "year", "month"]
    # the highest value by a hash aggregate; only the rows that reach it are compared further
    highest = valid.groupBy(*group).agg(F.max("pm25").alias("pm25"))
    ties = valid.join(highest, [*group, "pm25"])
    rest = ["ts", "pm25", "temp", "dewp", "pres", "iws", "cbwd"]
    first = F.min(F.struct("_h", "row_no", *rest)).alias("_first")
    return ties.groupBy(*group).agg(first).select(*group, *[F.col(f"_first.{c}").alias(c) for c in rest])


STATION_MONTHLY_EXTREMES_SQL = """
WITH v AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d %02d:00:00', year, month, day, hour) AS TIMESTAMP) AS ts
  FROM air_readings
  WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 AND hour BETWEEN 0 AND 23
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY station, year, month ORDER BY pm25 DESC, ts ASC, row_no ASC) AS k
  FROM v WHERE ts IS NOT NULL AND pm25 IS NOT NULL
)
SELECT station, year, month, ts, pm25, temp, dewp, pres, iws, cbwd FROM r WHERE k = 1
"""


# ---------------------------------------------------------------- profiles


def readings_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row counting NULLs per measurement column; NaN is a value, not missing."""
    df = readings(spark, data_dir)
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in MEASUREMENT_COLUMNS])


READINGS_MISSING_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing_{c}" for c in MEASUREMENT_COLUMNS
) + " FROM air_readings"


def pm25_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-missing count, mean, sample standard deviation, minimum and maximum."""
    pm = F.col("pm25")
    return readings(spark, data_dir).agg(
        F.count(pm).alias("count"),
        F.avg(pm).alias("mean"),
        F.stddev_samp(pm).alias("stddev"),
        F.min(pm).alias("min"),
        F.max(pm).alias("max"),
    )


PM25_SUMMARY_SQL = """
SELECT count(pm25) AS count, avg(pm25) AS mean, stddev_samp(pm25) AS stddev,
       min(pm25) AS min, max(pm25) AS max FROM air_readings
"""


def pm25_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentiles of PM2.5."""
    return exact_quantiles(readings(spark, data_dir), "pm25", (0.5, 0.9, 0.99))


PM25_QUANTILES_EXACT_SQL = """
SELECT quantile_disc(pm25, 0.5) AS p50, quantile_disc(pm25, 0.9) AS p90,
       quantile_disc(pm25, 0.99) AS p99 FROM air_readings
"""


def pm25_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of PM2.5.

    Required accuracy is a 1% rank error; the summaries run at 0.1%, which costs
    little memory and keeps a margin below the bound.
    """
    return approx_quantiles(readings(spark, data_dir), "pm25", (0.5, 0.9, 0.99), relative_error=0.001)


def heavy_weather(df: DataFrame) -> DataFrame:
    """Mean weather and row count over the readings ``df`` at or above their exact PM2.5 p99.

    The threshold is a scalar subquery, so the filter and the means run in the same
    job as ordinary Spark stages; the source estimated it with a 1% rank error,
    which can make it the maximum, so the exact nearest-rank value is used.
    """
    q = exact_quantiles(df, "pm25", (0.99,)).select("p99").scalar()
    heavy = df.where(F.col("pm25") >= q)
    return heavy.agg(
        F.avg("temp").alias("mean_temp"),
        F.avg("dewp").alias("mean_dewp"),
        F.avg("pres").alias("mean_pres"),
        F.avg("iws").alias("mean_iws"),
        F.count(F.lit(1)).alias("count"),
    )


def heavy_pollution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weather during the heaviest pollution of the feed."""
    return heavy_weather(readings(spark, data_dir))


HEAVY_POLLUTION_PROFILE_SQL = """
WITH q AS (SELECT quantile_disc(pm25, 0.99) AS p99 FROM air_readings)
SELECT avg(temp) AS mean_temp, avg(dewp) AS mean_dewp, avg(pres) AS mean_pres,
       avg(iws) AS mean_iws, count(*) AS count
FROM air_readings, q WHERE pm25 >= q.p99
"""


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of hours in which a station's PM2.5 reached the feed's exact p99.

    Only heavy hours are put in order, at most one row per station and hour: within a run,
    the hour's number less its rank stays the same.
    """
    df = readings(spark, data_dir)
    threshold = exact_quantiles(df, "pm25", (0.99,)).select("p99").scalar()
    heavy = (
        df.where(F.col("pm25") >= threshold)
        .select(
            "station",
            "pm25",
            hour_index(date_from_parts("year", "month", "day"), "hour").alias("h"),
            timestamp_from_parts("year", "month", "day", "hour").alias("ts"),
        )
        .where(F.col("ts").isNotNull())
        .groupBy("station", "h", "ts")
        .agg(F.max("pm25").alias("pm25"))
    )
    rank = F.row_number().over(Window.partitionBy("station").orderBy("h"))
    return (
        heavy.withColumn("run", F.col("h") - rank)
        .groupBy("station", "run")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("hours"),
            F.max("pm25").alias("peak_pm25"),
        )
        .drop("run")
    )


POLLUTION_EPISODES_SQL = """
WITH q AS (SELECT quantile_disc(pm25, 0.99) AS p99 FROM air_readings),
h AS (
  SELECT station, TRY_CAST(printf('%04d-%02d-%02d %02d:00:00', year, month, day, hour) AS TIMESTAMP) AS ts, max(pm25) AS pm25
  FROM air_readings, q
  WHERE pm25 >= p99 AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 AND hour BETWEEN 0 AND 23
  GROUP BY station, ts HAVING ts IS NOT NULL
),
r AS (SELECT *, ts - to_hours(row_number() OVER (PARTITION BY station ORDER BY ts)) AS run FROM h)
SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hours, max(pm25) AS peak_pm25
FROM r GROUP BY station, run
"""


TOP_HOURS_COLUMNS = ["year", "month", "day", "hour", "pm25", "temp", "dewp", "pres", "iws", "cbwd"]


def top_polluted_hours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` readings with the highest PM2.5, with their time and weather.

    Planned as a top-k (each task keeps its best k, then one merge), not a sort.
    """
    df = readings(spark, data_dir)
    return df.orderBy(F.desc_nulls_last("pm25"), F.asc("row_no")).limit(k).select(*TOP_HOURS_COLUMNS)


TOP_POLLUTED_HOURS_SQL = f"""
SELECT {', '.join(TOP_HOURS_COLUMNS)} FROM air_readings ORDER BY pm25 DESC NULLS LAST, row_no LIMIT 20
"""


def pm25_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of PM2.5 with each weather feature, missing values read as 0."""
    return correlations(readings(spark, data_dir), "pm25", WEATHER_FEATURES, nulls="zero")


def pm25_correlations_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of PM2.5 with each weather feature over complete pairs only."""
    return correlations(readings(spark, data_dir), "pm25", WEATHER_FEATURES, nulls="drop")


def _corr_sql(y: str, x: str) -> str:
    return f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"


PM25_CORRELATIONS_SQL = (
    "SELECT "
    + ", ".join(
        _corr_sql("coalesce(pm25, 0)::DOUBLE", f"coalesce({f}, 0)::DOUBLE") + f" AS corr_{f}"
        for f in WEATHER_FEATURES
    )
    + " FROM air_readings"
)


PM25_CORRELATIONS_PAIRWISE_SQL = (
    "SELECT "
    + ", ".join(
        _corr_sql(
            f"CASE WHEN pm25 IS NOT NULL AND {f} IS NOT NULL AND NOT isnan({f}) THEN pm25::DOUBLE END",
            f"CASE WHEN pm25 IS NOT NULL AND {f} IS NOT NULL AND NOT isnan({f}) THEN {f}::DOUBLE END",
        )
        + f" AS corr_{f}"
        for f in WEATHER_FEATURES
    )
    + " FROM air_readings"
)


# ---------------------------------------------------------------- calendar and validation


def reading_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's date and on-the-hour zone-free timestamp; invalid parts give NULL."""
    return readings(spark, data_dir).select(
        "row_no",
        "station",
        date_from_parts("year", "month", "day").alias("date"),
        timestamp_from_parts("year", "month", "day", "hour").alias("ts"),
    )


READING_TIMESTAMPS_SQL = """
SELECT row_no, station,
  CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
       THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS date,
  CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 AND hour BETWEEN 0 AND 23
       THEN TRY_CAST(printf('%04d-%02d-%02d %02d:00:00', year, month, day, hour) AS TIMESTAMP) END AS ts
FROM air_readings
"""


def split_by_time_validity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, invalid rows with their first failing ``reason``)."""
    reason = invalid_time_reason("year", "month", "day", "hour")
    clean = df.where(reason.isNull())
    bad = df.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return clean, bad


def quarantine_readings(df: DataFrame, clean_table: str, quarantine_table: str) -> None:
    """Save valid rows to ``clean_table`` and invalid ones, with a reason, to
    ``quarantine_table``. Together they hold exactly the input rows."""
    clean, bad = split_by_time_validity(df)
    save_table(clean, clean_table)
    save_table(bad, quarantine_table)


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined readings (invalid reading time) with row_no, station and reason."""
    db = new_database(spark, "readings_checked")
    quarantine_readings(readings(spark, data_dir), f"{db}.readings_clean", f"{db}.readings_quarantine")
    return spark.table(f"{db}.readings_quarantine").select("row_no", "station", "reason")


READINGS_QUARANTINE_SQL = """
SELECT row_no, station, CASE
  WHEN year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL THEN 'null_part'
  WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month'
  WHEN day NOT BETWEEN 1 AND 31 OR year NOT BETWEEN 1 AND 9999
       OR TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NULL THEN 'bad_day'
  WHEN hour NOT BETWEEN 0 AND 23 THEN 'bad_hour' END AS reason
FROM air_readings
WHERE reason IS NOT NULL
"""


def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with re-sent copies removed, saved as a table and read back."""
    table = f"{new_database(spark, 'readings_once')}.readings"
    save_table(distinct_readings(readings(spark, data_dir)), table)
    return spark.table(table)


READINGS_DEDUP_SQL = "SELECT DISTINCT ON (row_no) * FROM air_readings"


# ---------------------------------------------------------------- loading, copies, previews


def load_shape(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Row and column count of a feed read from any local or distributed path.

    CSV input is read with a header, ``NA`` as NULL and the declared column types.
    """
    if fmt == "csv":
        df = csv_scan(spark, path, schema=schema or AIR_READINGS_SCHEMA, null_value="NA")
    else:
        df = spark.read.format(fmt).load(path)
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def readings_load_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows and columns of the readings feed."""
    return load_shape(spark, table_path(data_dir, "air_readings"))


READINGS_LOAD_SHAPE_SQL = "SELECT count(*) AS n_rows, 16 AS n_columns FROM air_readings"


def readings_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the feed."""
    return readings(spark, data_dir).limit(n)


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write ``df`` as CSV (header, ``NA`` for NULL) replacing ``path``; read it back typed."""
    csv_sink(df, path, null_value="NA")
    return csv_scan(spark, path, schema=schema, null_value="NA")


def readings_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed after a CSV write and a typed read-back: the same rows and types."""
    out = new_scratch_dir(spark, "readings_csv")
    return csv_round_trip(spark, readings(spark, data_dir), out, AIR_READINGS_SCHEMA)


def readings_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed copied to ORC in another folder and read back."""
    out = new_scratch_dir(spark, "readings_copy")
    return dataset_copy(spark, table_path(data_dir, "air_readings"), out, "parquet", "orc")


READINGS_ROWS_SQL = "SELECT * FROM air_readings"


# ---------------------------------------------------------------- model


def complete_weather_rows(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Readings (each once) whose PM2.5 and weather features are all present and not NaN."""
    cols = ["pm25"] + WEATHER_FEATURES
    complete = distinct_readings(readings(spark, data_dir), *extra, *cols).select(*extra, *cols)
    for c in cols:
        complete = complete.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    return complete


def pm25_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete reading with the saved PM2.5 weather model.

    Fits the model, saves it, loads it back as a scoring job would, and returns
    each reading's row number, observed PM2.5, prediction and residual. Scoring is
    a projection in every task; nothing is collected.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegressionModel

    rows = complete_weather_rows(spark, data_dir, "row_no")
    path = new_scratch_dir(spark, "pm25_model")
    fit_linear_model(rows, "pm25", WEATHER_FEATURES).write().save(path)
    model = LinearRegressionModel.load(path)
    features = VectorAssembler(inputCols=WEATHER_FEATURES, outputCol="_features").transform(rows)
    scored = model.setFeaturesCol("_features").setPredictionCol("predicted").transform(features)
    return scored.select(
        "row_no", "pm25", "predicted", (F.col("pm25") - F.col("predicted")).alias("residual")
    )


def pm25_weather_regression(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Least-squares model of PM2.5 on temperature, dew point, pressure and wind.

    Trained on complete, non-NaN rows, each reading once. The fitted model is saved to
    ``model_path`` (by default a new folder below the checkpoint folder), where
    ``LinearRegressionModel.load`` finds it to score new readings; the result lists its
    terms and coefficients.
    """
    model = fit_linear_model(complete_weather_rows(spark, data_dir), "pm25", WEATHER_FEATURES)
    model.write().save(model_path or new_scratch_dir(spark, "pm25_model"))
    terms = [("intercept", float(model.intercept))] + [
        (name, float(coef)) for name, coef in zip(WEATHER_FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term STRING, coefficient DOUBLE")
