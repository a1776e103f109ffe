"""Readings queries against their SQL statements, plus the edge cases of the rules."""

from __future__ import annotations

import pytest

from tablelens.plans import readings as R

ORACLE_CASES = [
    (R.pm25_by_season, R.PM25_BY_SEASON_SQL, True),
    (R.pm25_by_month, R.PM25_BY_MONTH_SQL, False),
    (R.pm25_by_year_month, R.PM25_BY_YEAR_MONTH_SQL, True),
    (R.pm25_by_hour, R.PM25_BY_HOUR_SQL, True),
    (R.pm25_by_wind, R.PM25_BY_WIND_SQL, False),
    (R.city_season_means, R.CITY_SEASON_MEANS_SQL, False),
    (R.daily_station_means, R.DAILY_STATION_MEANS_SQL, False),
    (R.station_missing_rates, R.STATION_MISSING_RATES_SQL, False),
    (R.station_gap_report, R.STATION_GAP_REPORT_SQL, False),
    (R.readings_missing_counts, R.READINGS_MISSING_COUNTS_SQL, False),
    (R.pm25_summary, R.PM25_SUMMARY_SQL, False),
    (R.pm25_quantiles_exact, R.PM25_QUANTILES_EXACT_SQL, False),
    (R.heavy_pollution_profile, R.HEAVY_POLLUTION_PROFILE_SQL, False),
    (R.pm25_correlations, R.PM25_CORRELATIONS_SQL, False),
    (R.pm25_correlations_pairwise, R.PM25_CORRELATIONS_PAIRWISE_SQL, False),
    (R.reading_timestamps, R.READING_TIMESTAMPS_SQL, False),
    (R.readings_quarantine, R.READINGS_QUARANTINE_SQL, False),
    (R.readings_dedup, R.READINGS_DEDUP_SQL, False),
    (R.readings_load_shape, R.READINGS_LOAD_SHAPE_SQL, False),
    (R.readings_csv_round_trip, R.READINGS_ROWS_SQL, False),
    (R.readings_copy, R.READINGS_ROWS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, oracle, request, folder, query, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    oracle(query(spark, data_dir), data_dir, sql, ordered=ordered, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_exact_quantiles_bucketed(spark, request, folder):
    from tablelens.operators.quantiles import exact_quantiles

    data_dir = request.getfixturevalue(folder)
    a = exact_quantiles(R.readings(spark, data_dir), "pm25", buckets=16).first()
    b = R.pm25_quantiles_exact(spark, data_dir).first()
    assert tuple(a) == tuple(b)


def test_exact_quantiles_rules(spark):
    df = spark.createDataFrame([(v,) for v in [None, 5, 1, 2, 2, 3, 4, 4, 4, 10, 9]], "v INT")
    from tablelens.operators.quantiles import exact_quantiles

    vals = sorted(v for v in [5, 1, 2, 2, 3, 4, 4, 4, 10, 9])
    r = exact_quantiles(df, "v", (0.5, 0.9, 0.99, 0.1), buckets=4).first()
    for p, got in zip((0.5, 0.9, 0.99, 0.1), r):
        want = min(v for v in vals if sum(1 for x in vals if x <= v) >= p * len(vals))
        assert got == want
    empty = spark.createDataFrame([(None,)], "v INT")
    assert tuple(exact_quantiles(empty, "v").first()) == (None, None, None)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_quantiles_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vals = sorted(r.pm25 for r in R.readings(spark, data_dir).select("pm25").collect() if r.pm25 is not None)
    got = R.pm25_quantiles_approx(spark, data_dir).first()
    n = len(vals)
    for p, q in zip((0.5, 0.9, 0.99), got):
        ranks = [i + 1 for i, v in enumerate(vals) if v == q]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n
    assert got.p50 <= got.p90 <= got.p99


def test_top_polluted_hours(spark, sf001):
    got = R.top_polluted_hours(spark, sf001).collect()
    vals = sorted((r.pm25 for r in R.readings(spark, sf001).collect() if r.pm25 is not None), reverse=True)[:20]
    assert [r.pm25 for r in got] == vals


def test_regression_matches_least_squares(spark, sf001):
    import numpy as np

    rows = [
        r for r in R.distinct_readings(R.readings(spark, sf001)).collect()
        if all(getattr(r, c) is not None and getattr(r, c) == getattr(r, c) for c in ["pm25", "temp", "dewp", "pres", "iws"])
    ]
    x = np.array([[1.0, r.temp, r.dewp, r.pres, r.iws] for r in rows])
    y = np.array([float(r.pm25) for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.term: r.coefficient for r in R.pm25_weather_regression(spark, sf001).collect()}
    want = dict(zip(["intercept", "temp", "dewp", "pres", "iws"], beta))
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-6 * max(1.0, abs(v))


def test_calendar_rules(spark):
    from tablelens.functions.calendar import date_from_parts, invalid_time_reason, season_label, timestamp_from_parts

    df = spark.createDataFrame(
        [(2024, 2, 30, 1), (2024, 2, 29, 24), (None, 1, 1, 1), (2023, 13, 1, 1), (2023, 12, 31, 23)],
        "y INT, m INT, d INT, h INT",
    )
    got = df.select(
        date_from_parts("y", "m", "d").alias("date"),
        timestamp_from_parts("y", "m", "d", "h").alias("ts"),
        invalid_time_reason("y", "m", "d", "h").alias("r"),
        season_label("m").alias("s"),
    ).collect()
    import datetime as dt

    assert [tuple(r) for r in got] == [
        (None, None, "bad_day", "Winter"),
        (dt.date(2024, 2, 29), None, "bad_hour", "Winter"),
        (None, None, "null_part", "Winter"),
        (None, None, "bad_month", "Fall"),
        (dt.date(2023, 12, 31), dt.datetime(2023, 12, 31, 23), None, "Winter"),
    ]


def test_correlation_null_rules(spark):
    from tablelens.operators.statistics import correlations

    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 6.0, 7.0), (None, 8.0, 7.0)], "y DOUBLE, x DOUBLE, c DOUBLE")
    zero = correlations(df, "y", ["x", "c"], nulls="zero").first()
    drop = correlations(df, "y", ["x", "c"], nulls="drop").first()
    assert abs(zero.corr_x - (-0.2)) < 1e-12 and zero.corr_c is None
    assert abs(drop.corr_x - 1.0) < 1e-12 and drop.corr_c is None


def test_model_predictions_follow_coefficients(spark, sf001):
    coef = {r.term: r.coefficient for r in R.pm25_weather_regression(spark, sf001).collect()}
    rows = R.pm25_model_predictions(spark, sf001)
    feats = R.complete_weather_rows(spark, sf001, "row_no")
    joined = rows.join(feats.drop("pm25"), "row_no").collect()
    assert len(joined) == rows.count() == feats.count()
    for r in joined[:200]:
        want = coef["intercept"] + sum(coef[f] * getattr(r, f) for f in R.WEATHER_FEATURES)
        assert abs(r.predicted - want) <= 1e-6 * max(1.0, abs(want))
        assert abs(r.residual - (r.pm25 - r.predicted)) <= 1e-9


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_gap_ranges(spark, oracle, request, folder):
    data_dir = request.getfixturevalue(folder)
    oracle(R.station_gap_ranges(spark, data_dir), data_dir, R.STATION_GAP_RANGES_SQL)
    totals = {}
    for r in R.station_gap_ranges(spark, data_dir).collect():
        totals[r.station] = totals.get(r.station, 0) + r.missing_hours
    for r in R.station_gap_report(spark, data_dir).collect():
        assert totals.get(r.station, 0) == r.hours_missing


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_daily_completeness(spark, oracle, request, folder):
    data_dir = request.getfixturevalue(folder)
    oracle(R.station_daily_completeness(spark, data_dir), data_dir, R.STATION_DAILY_COMPLETENESS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_monthly_extremes(spark, oracle, request, folder):
    data_dir = request.getfixturevalue(folder)
    oracle(R.station_monthly_extremes(spark, data_dir), data_dir, R.STATION_MONTHLY_EXTREMES_SQL)
