"""Complete hourly series and forecasts. Small readings are made up for the tests."""

import datetime as dt
import math
import random

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from tablelens.plans import series
from tablelens.plans.readings import readings
from tablelens.scratch import new_scratch_dir

START = dt.datetime(2020, 1, 1)


def feed(spark, values):
    """Readings from (station, hours since the start, pm25)."""
    rows = []
    for i, (station, h, pm25) in enumerate(values):
        ts = START + dt.timedelta(hours=h)
        rows.append((i, station, ts.year, ts.month, ts.day, ts.hour, pm25))
    return spark.createDataFrame(rows, "row_no long, station string, year int, month int, day int, hour int, pm25 int")


def test_fill_equals_sql(spark, sf0001, odd_dir, oracle):
    for data_dir in (sf0001, odd_dir):
        oracle(series.station_series_fill_job(spark, data_dir), data_dir, series.STATION_SERIES_FILL_SQL)


def test_a_gap_of_years(spark):
    years = 24 * 365 * 30
    df = feed(spark, [("a", 0, 10), ("a", years, 20), ("a", years + 1, 5), ("b", 7, None), ("c", 3, 1), ("c", 3, 2)])
    got = series.fill_hours(series.measured_hours(df))
    assert got.where("station = 'a'").count() == years + 2
    middle = got.where(F.col("ts") == START + dt.timedelta(hours=years // 2)).first()
    assert (middle["pm25"], middle["gap_hours"]) == (15.0, years - 1)
    assert [tuple(r)[2:] for r in got.where("station != 'a'").collect()] == [(1.5, 0)]


def some_values(stations=3, hours=1500):
    pick, values = random.Random(1), []
    for s in range(stations):
        level = 60.0
        for h in range(hours):
            level += pick.gauss(0, 6) - 0.05 * (level - 60)
            if pick.random() < 0.9:
                values.append((f"s{s}", h, max(0, round(level))))
    return values


def test_only_earlier_readings_count(spark):
    values = some_values()
    work = [new_scratch_dir(spark, "forecast") for _ in range(2)]
    first = {(r["station"], r["ts"]): r for r in series.train_forecast(spark, feed(spark, values), work[0]).collect()}
    split = min(ts for _, ts in first)
    after = (split - START) // dt.timedelta(hours=1)
    changed = [(s, h, v if h < after else v + 500) for s, h, v in values]
    second = series.train_forecast(spark, feed(spark, changed), work[1]).collect()
    models = [LinearRegressionModel.load(f"{w}/model") for w in work]
    assert models[0].coefficients == models[1].coefficients and models[0].intercept == models[1].intercept
    assert len(second) == len(first)
    same = [r["predicted"] == first[r["station"], r["ts"]]["predicted"] for r in second if r["ts"] < split + dt.timedelta(hours=24)]
    assert same and all(same)


def test_forecast_beats_the_last_day(spark, sf001, oracle):
    got = series.pm25_forecast_job(spark, sf001).cache()
    oracle(got.drop("predicted"), sf001, series.PM25_FORECAST_CASES_SQL)
    errors = series.forecast_errors(got).first()
    assert errors["rmse_predicted"] < errors["rmse_before"]
    assert all(math.isfinite(r["predicted"]) for r in got.select("predicted").collect())


def test_no_cases(spark, sf0001):
    assert series.train_forecast(spark, readings(spark, sf0001).where("false"), new_scratch_dir(spark, "forecast")).count() == 0
