"""Hourly PM2.5 series per station: complete series, and forecasts one day ahead.

A measured hour is a station's valid hour with at least one PM2.5 value; its value is their
mean. Windows run over one station's measured hours, so they hold at most one row for each
hour of its time span, however many readings and copies there are.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.calendar import date_from_parts, hour_index, timestamp_from_parts
from tablelens.operators.quantiles import exact_quantiles
from tablelens.operators.statistics import fit_linear_model
from tablelens.plans.readings import distinct_readings, readings
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import stage

#: Hours of a gap that one row is spread into at a time.
SPREAD = 1000


def measured_hours(df: DataFrame) -> DataFrame:
    """``station``, ``h`` (hours since 1970), ``ts`` and ``pm25`` of every measured hour."""
    parts = ("year", "month", "day", "hour")
    once = distinct_readings(df.where(F.col("pm25").isNotNull()), "station", *parts, "pm25")
    hour = hour_index(date_from_parts(*parts[:3]), "hour")
    return (
        once.select("station", hour.alias("h"), timestamp_from_parts(*parts).alias("ts"), "pm25")
        .where(F.col("ts").isNotNull())
        .groupBy("station", "h", "ts")
        .agg(F.avg("pm25").alias("pm25"))
    )


def fill_hours(measured: DataFrame) -> DataFrame:
    """Every hour from a station's first to its last measured one: ``station``, ``ts``, ``pm25``,
    ``gap_hours``.

    Hours in between lie on the straight line from the measured hour before to the one after;
    ``gap_hours`` is the length of their gap. A gap is spread out in steps, so one of many years
    never becomes a single long array.
    """
    order = Window.partitionBy("station").orderBy("h")
    steps = measured.select(
        "station", "ts", "pm25",
        F.coalesce(F.lead("h").over(order) - F.col("h"), F.lit(1)).alias("step"),
        F.lead("pm25").over(order).alias("after"),
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("step") - 1, F.lit(SPREAD)))
    hours = F.explode(F.sequence(F.col("start"), F.least("step", F.col("start") + SPREAD) - 1))
    spread = steps.withColumn("start", starts).withColumn("i", hours)
    return spread.select(
        "station",
        F.timestamp_add("HOUR", F.col("i").cast("int"), "ts").alias("ts"),
        F.when(F.col("i") == 0, F.col("pm25")).otherwise(F.col("pm25") + (F.col("after") - F.col("pm25")) * F.col("i") / F.col("step")).alias("pm25"),
        F.when(F.col("i") == 0, 0).otherwise(F.col("step") - 1).alias("gap_hours"),
    )


def station_series_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete hourly PM2.5 series of every station."""
    return fill_hours(measured_hours(readings(spark, data_dir)))


MEASURED_HOURS_SQL = """
measured AS (
  SELECT station, ts, avg(pm25) AS pm25 FROM (
    SELECT DISTINCT ON (row_no) station, pm25,
           TRY_CAST(printf('%04d-%02d-%02d %02d:00:00', year, month, day, hour) AS TIMESTAMP) AS ts
    FROM air_readings WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31 AND hour BETWEEN 0 AND 23
  ) WHERE ts IS NOT NULL AND pm25 IS NOT NULL GROUP BY station, ts
)"""

STATION_SERIES_FILL_SQL = f"""
WITH {MEASURED_HOURS_SQL},
n AS (SELECT *, lead(ts) OVER w AS next_ts, lead(pm25) OVER w AS next_pm25 FROM measured WINDOW w AS (PARTITION BY station ORDER BY ts)),
s AS (SELECT *, coalesce(date_diff('hour', ts, next_ts), 1) AS step FROM n),
g AS (SELECT *, unnest(range(step)) AS i FROM s)
SELECT station, ts + to_hours(i) AS ts, CASE WHEN i = 0 THEN pm25 ELSE pm25 + (next_pm25 - pm25) * i / step END AS pm25,
       CASE WHEN i = 0 THEN 0 ELSE step - 1 END AS gap_hours
FROM g
"""


# ---------------------------------------------------------------- forecasts one day ahead

#: What a forecast knows: the value a day before, and the means of the day and week up to then.
FEATURES = {"pm25_before": (-24, -24), "day_mean": (-47, -24), "week_mean": (-191, -24)}


def forecast_cases(measured: DataFrame) -> DataFrame:
    """Measured hours whose hour one day earlier is measured too, with the ``FEATURES``.

    Each feature is a mean over hours at least a day before.
    """
    order = Window.partitionBy("station").orderBy("h")
    means = [F.avg("pm25").over(order.rangeBetween(*span)).alias(name) for name, span in FEATURES.items()]
    return measured.select("*", *means).where(F.col("pm25_before").isNotNull())


def predicted(model: LinearRegressionModel) -> Column:
    """The model's forecast as an expression on the ``FEATURES``."""
    terms = [F.col(name) * float(c) for name, c in zip(FEATURES, model.coefficients.toArray())]
    return sum(terms, F.lit(float(model.intercept)))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared error of the forecasts and of repeating the last day's value."""

    def error(c: str) -> Column:
        return F.sqrt(F.avg((F.col(c) - F.col("pm25")) ** 2))

    return forecasts.agg(F.count("*").alias("n"), error("predicted").alias("rmse_predicted"), error("pm25_before").alias("rmse_before"))


def train_forecast(spark: SparkSession, df: DataFrame, work: str, train_share: float = 0.8) -> DataFrame:
    """Fit a forecast on the earlier hours of the readings ``df`` and test it on the later ones.

    The split is the earliest hour with at least ``train_share`` of all cases at or before it.
    Writes below ``work``: the ``model`` (a ``LinearRegressionModel`` to load for later forecasts), the
    ``forecasts`` after the split and their ``errors``. Returns the forecasts.
    """
    cases = stage(spark, forecast_cases(measured_hours(df)), f"{work}/cases")
    split = exact_quantiles(cases, "h", (train_share,)).first()[0]
    later = cases.where("false").withColumn("predicted", F.lit(0.0))
    if split is not None:
        model = fit_linear_model(cases.where(F.col("h") <= split), "pm25", list(FEATURES))
        model.write().save(f"{work}/model")
        later = cases.where(F.col("h") > split).withColumn("predicted", predicted(model))
    forecasts = stage(spark, later.select("station", "ts", "pm25", "pm25_before", "predicted"), f"{work}/forecasts")
    stage(spark, forecast_errors(forecasts), f"{work}/errors")
    return forecasts


def pm25_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of each station's PM2.5 one day ahead, for the last fifth of all cases."""
    return train_forecast(spark, readings(spark, data_dir), new_scratch_dir(spark, "forecast"))


#: The cases that are forecast, without the forecast itself.
PM25_FORECAST_CASES_SQL = f"""
WITH {MEASURED_HOURS_SQL},
cases AS (SELECT a.station, a.ts, a.pm25, b.pm25 AS pm25_before FROM measured a JOIN measured b ON a.station = b.station AND a.ts = b.ts + INTERVAL 24 HOUR)
SELECT * FROM cases WHERE ts > (SELECT quantile_disc(ts, 0.8) FROM cases)
"""
