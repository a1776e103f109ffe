"""Small hand-built tables for the rules that the larger tables rarely hit."""

from __future__ import annotations

import datetime as dt

import pytest

from tablelens.plans import readings as R
from tablelens.plans import staff as S
from tablelens.sources.feeds import AIR_READINGS_SCHEMA, STAFF_SCHEMA


@pytest.fixture
def tables(spark, tmp_path):
    """``tables(name=(rows, schema), ...)`` writes Parquet tables; returns the folder."""

    def write(**named):
        for name, (rows, schema) in named.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def _reading(row_no, month, pm25, temp=1.0, year=2023, day=1, hour=0, city="A"):
    """A made-up reading row with the feed's columns."""
    received = dt.datetime(2023, 6, 1)
    return (row_no, "ST000001", city, year, month, day, hour, pm25, 0, temp, 1000.0, "NW", 1.0, 0, 0, received)


def test_seasons_with_odd_months_and_all_null_group(spark, tables):
    d = tables(air_readings=([
        _reading(1, None, 10), _reading(2, 13, 20), _reading(3, 1, None), _reading(4, 1, None), _reading(5, 7, 5),
    ], AIR_READINGS_SCHEMA))
    got = {r.season: (r.avg_pm25, r.n) for r in R.pm25_by_season(spark, d).collect()}
    assert got == {"Fall": (15.0, 2), "Winter": (None, 2), "Summer": (5.0, 1)}
    order = [r.season for r in R.pm25_by_season(spark, d).collect()]
    assert order == ["Fall", "Summer", "Winter"]


def test_all_null_measure(spark, tables):
    d = tables(air_readings=([_reading(1, 1, None), _reading(2, 2, None)], AIR_READINGS_SCHEMA))
    assert tuple(R.pm25_quantiles_exact(spark, d).first()) == (None, None, None)
    assert tuple(R.pm25_quantiles_approx(spark, d).first()) == (None, None, None)
    heavy = R.heavy_pollution_profile(spark, d).first()
    assert heavy["count"] == 0 and heavy.mean_temp is None
    s = R.pm25_summary(spark, d).first()
    assert (s["count"], s.mean, s.stddev, s["min"], s["max"]) == (0, None, None, None, None)


def test_nan_stays_a_value(spark, tables):
    d = tables(air_readings=([_reading(1, 1, 500, temp=float("nan")), _reading(2, 1, 1), _reading(3, 1, 2, temp=None)], AIR_READINGS_SCHEMA))
    missing = R.readings_missing_counts(spark, d).first()
    assert missing.missing_temp == 1
    heavy = R.heavy_pollution_profile(spark, d).first()
    assert heavy["count"] == 1 and heavy.mean_temp != heavy.mean_temp  # NaN
    pair = R.pm25_correlations_pairwise(spark, d).first()
    assert pair.corr_temp is None  # one complete non-NaN pair only


def test_single_row_groups_and_ties(spark, tables):
    # Made-up staff rows: a one-person department, tied maxima, a NULL department
    # and a department whose only salary is NULL.
    rows = [
        (1, "a", "Solo", 5000.0, None),
        (2, "b", "Two", 9000.0, None),
        (3, "c", "Two", 9000.0, None),
        (4, "d", "Two", 1000.0, None),
        (5, "e", None, 9999.0, None),
        (6, "f", "Empty", None, None),
    ]
    d = tables(staff=(rows, STAFF_SCHEMA), depts=([(1, "Two", "X", "m")], "dept_id BIGINT, dept_name STRING, location STRING, manager STRING"))
    stats = {r.department: r for r in S.department_salary_stats(spark, d).collect()}
    assert stats["Solo"].salary_stddev == 0.0
    assert stats["Empty"].salary_stddev is None and stats["Empty"].employee_count == 1
    top = sorted(r.name for r in S.department_top_earners(spark, d).collect())
    assert top == ["a", "b", "c"]
    ranks = {r.name: (r.dept_rank, r.overall_rank) for r in S.staff_salary_ranks(spark, d).collect()}
    assert ranks["e"][1] == 1 and ranks["b"][1] == ranks["c"][1] == 2 and ranks["a"][1] == 4
    assert ranks["d"] == (3, 5) and ranks["f"] == (1, 6)
    assert {ranks["b"][0], ranks["c"][0]} == {1, 2}
    running = {r.name: r.running_total for r in S.department_running_salary(spark, d).collect()}
    assert running == {"a": 5000.0, "b": 19000.0, "c": 19000.0, "d": 1000.0, "e": 9999.0, "f": None}
    left = sorted((r.name, r.location) for r in S.staff_department_left_join(spark, d).collect())
    assert ("e", None) in left and ("b", "X") in left and len(left) == 6
