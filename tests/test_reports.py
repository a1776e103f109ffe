"""Reports compared with their SQL, and the sensor export's profile with plain Python."""

import math
import statistics

import pytest

from tablelens.plans import jobs, readings, sales, scores, text
from tablelens.scratch import new_scratch_dir
from tablelens.sources.feeds import SENSOR_CSV_COLUMNS
from tablelens.sources.files import csv_sink, rename_columns


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (sales.product_return_rates, sales.PRODUCT_RETURN_RATES_SQL),
        (sales.customer_retention, sales.CUSTOMER_RETENTION_SQL),
        (text.text_boilerplate_lines, text.TEXT_BOILERPLATE_LINES_SQL),
        (readings.station_monthly_extremes, readings.STATION_MONTHLY_EXTREMES_SQL),
        (readings.pollution_episodes, readings.POLLUTION_EPISODES_SQL),
        (sales.sales_returns_booking_job, sales.SALES_RETURNS_BOOKING_SQL),
        (scores.score_delivery_changes, scores.SCORE_DELIVERY_CHANGES_SQL),
    ],
)
def test_report_equals_its_sql(spark, oracle, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert oracle(query(spark, data_dir), data_dir, sql)


def test_sensor_export_profile(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/air_readings.parquet")
    work = new_scratch_dir(spark, "export")
    csv_sink(rename_columns(feed, {v: k for k, v in SENSOR_CSV_COLUMNS.items()}), f"{work}/in", null_value="NA")
    rows = feed.select(*SENSOR_CSV_COLUMNS.values()).collect()
    for r in jobs.sensor_csv_report(spark, f"{work}/in", f"{work}/out").collect():
        column = [row[SENSOR_CSV_COLUMNS[r["measure"]]] for row in rows]
        values = sorted(float(v) for v in column if v is not None and not math.isnan(v))
        assert (r["n_missing"], r["n_values"]) == (column.count(None), len(values))
        assert r["mean"] == pytest.approx(statistics.fmean(values)) and r["stddev"] == pytest.approx(statistics.stdev(values))
        ranks = [values[math.ceil(p * len(values) / 100) - 1] for p in (50, 90, 99)]
        assert [r["min"], r["max"], r["median"], r["p90"], r["p99"]] == [values[0], values[-1], *ranks]


def test_sensor_report_parses_the_file_once(spark, tmp_path):
    # readings made up for the test: missing months and values, NaN, a measure without values
    feed = [(1, 10, 1.5), (1, None, None), (2, 20, float("nan")), (7, 5, 2.5), (7, 5, 2.5), (None, 8, None), (13, None, -1.0)]
    df = spark.createDataFrame([(m, p, t, None) for m, p, t in feed], "month int, `pm2.5` int, TEMP double, Iws double")
    csv_sink(df.withColumns({c: df.month * 0 for c in ("DEWP", "PRES", "Is", "Ir")}), f"{tmp_path}/in", null_value="NA")
    got = jobs.sensor_csv_report(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not [f for f in got.inputFiles() if f"{tmp_path}/in" in f]
    found = {r["measure"]: tuple(r)[1:] for r in got.collect()}
    assert found["pm2.5"] == (2, 5, 9.6, pytest.approx(6.1886993787063), 5.0, 20.0, 8.0, 20.0, 20.0)
    assert found["TEMP"] == (2, 4, 1.375, pytest.approx(1.6520189667999), -1.0, 2.5, 1.5, 2.5, 2.5)
    assert found["Iws"] == (7, 0, *[None] * 7) and found["DEWP"][:2] == (1, 6)
    report = [tuple(r) for r in jobs.read_seasonal_report(spark, f"{tmp_path}/out").collect()]
    assert report == [tuple(r) for r in readings.season_means(jobs.read_feed(spark, f"{tmp_path}/in")).collect()]


def test_search_index_weights(spark):
    lines = [("a", "Oak oak elm"), ("a", "elm"), ("b", "elm, ash"), ("c", "elm"), ("d", "...")]
    found = {(r.word, r.file_name): (r.n, r.n_files, r.weight) for r in text.search_index(spark.createDataFrame(lines, "file_name string, value string")).collect()}
    expected = {("oak", "a"): (2, 1), ("elm", "a"): (2, 3), ("elm", "b"): (1, 3), ("elm", "c"): (1, 3), ("ash", "b"): (1, 1)}
    assert found == {k: (n, m, pytest.approx(n * math.log(4 / m))) for k, (n, m) in expected.items()}


def test_saved_search_index_agrees_with_word_counts(spark, sf0001):
    index = text.text_search_index_job(spark, sf0001).groupBy("word").agg({"n": "sum"})
    assert sorted(map(tuple, index.collect())) == sorted((r.word, r.n) for r in text.word_frequencies(spark, sf0001).collect())


def test_regression_model_is_saved_where_asked(spark, sf0001, tmp_path):
    from pyspark.ml.regression import LinearRegressionModel

    terms = {r.term: r.coefficient for r in readings.pm25_weather_regression(spark, sf0001, str(tmp_path / "model")).collect()}
    assert LinearRegressionModel.load(str(tmp_path / "model")).intercept == pytest.approx(terms["intercept"])
