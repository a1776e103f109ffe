"""Warehouse tables, catalog listing and the end-to-end jobs."""

from __future__ import annotations

import os

import pytest

from tablelens.plans import jobs as J
from tablelens.plans import readings as R
from tablelens.plans import warehouse as W
from tablelens.sources.feeds import AIR_READINGS_SCHEMA

from .conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_tables_load_counts(spark, oracle, request, folder):
    data_dir = request.getfixturevalue(folder)
    oracle(W.warehouse_tables_load(spark, data_dir), data_dir, W.WAREHOUSE_TABLES_LOAD_SQL)


def test_catalog(spark, oracle, sf001):
    oracle(W.warehouse_catalog(spark, sf001), sf001, W.WAREHOUSE_CATALOG_SQL)


def test_append_twice_doubles_and_partitions_follow_rows(spark, sf0001, tmp_path):
    db = "warehouse_twice_test"
    W.create_warehouse(spark, db, location=str(tmp_path / "db"))
    W.load_warehouse(spark, db, sf0001)
    W.load_warehouse(spark, db, sf0001)
    counts = {r.table_name: r.n_rows for r in W.table_row_counts(spark, db).collect()}
    src = {n: spark.read.parquet(os.path.join(sf0001, f"{n}.parquet")).count() for n in W.WAREHOUSE_TABLES}
    assert counts == {n: 2 * c for n, c in src.items()}
    parts = {r.partition for r in spark.sql(f"SHOW PARTITIONS {db}.product_sales").collect()}
    months = spark.read.parquet(os.path.join(sf0001, "product_sales.parquet")).select("year", "month").distinct()
    assert parts == {f"year={r.year}/month={r.month}" for r in months.collect()}


def test_report_job(spark, sf0001):
    got = {r.report: r.n_rows for r in W.warehouse_report_job(spark, sf0001).collect()}
    assert set(got) == {"staff_departments", "department_salary_stats", "product_revenue"}
    assert all(n > 0 for n in got.values())


def test_seasonal_report_from_csv(spark, sf0001, tmp_path):
    feed = R.readings(spark, sf0001)
    src, dst = str(tmp_path / "feed_csv"), str(tmp_path / "report")
    feed.write.option("header", True).option("nullValue", "NA").option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    ).csv(src)
    J.run_seasonal_report(spark, src, dst, fmt="csv")
    J.run_seasonal_report(spark, src, dst, fmt="csv")  # rerun replaces the folder
    files = [f for f in os.listdir(dst) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(dst, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "season,avg_pm25,n"
    got = [tuple(r) for r in J.read_seasonal_report(spark, dst).collect()]
    assert_same_rows(got, [tuple(r) for r in R.season_means(feed).collect()], ordered=True)


def test_seasonal_report_job(spark, oracle, sf001):
    oracle(J.seasonal_report_job(spark, sf001), sf001, R.PM25_BY_SEASON_SQL, ordered=True)


def test_csv_inference_without_marker_reads_strings(spark, tmp_path):
    # A dotted header over NA and 12: without the null marker the column is a string.
    path = tmp_path / "tiny.csv"
    path.write_text("pm2.5,x\nNA,1\n12,2\n")
    from tablelens.sources.files import csv_scan

    plain = csv_scan(spark, str(path))
    assert dict(plain.dtypes)["pm2.5"] == "string"
    marked = csv_scan(spark, str(path), null_value="NA")
    assert dict(marked.dtypes)["pm2.5"] == "int"


def test_load_shape_from_csv(spark, sf0001, tmp_path):
    feed = R.readings(spark, sf0001)
    src = str(tmp_path / "feed_csv")
    R.csv_round_trip(spark, feed, src, AIR_READINGS_SCHEMA)
    a = R.load_shape(spark, src, fmt="csv").first()
    b = R.readings_load_shape(spark, sf0001).first()
    assert tuple(a) == tuple(b) and b.n_columns == 16


def test_sensor_exploration_job(spark, sf0001):
    got = {r.section: r.n_rows for r in J.sensor_exploration_job(spark, sf0001).collect()}
    assert got["schema"] == 16 and got["preview"] == 5 and got["by_season"] >= 1


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_profile_sections_equal_the_queries(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    sections = J.exploration_sections(spark, data_dir, str(tmp_path / "work"))
    same = {
        "missing_counts": R.readings_missing_counts,
        "pm25_summary": R.pm25_summary,
        "by_year_month": R.pm25_by_year_month,
        "by_month": R.pm25_by_month,
        "by_season": R.pm25_by_season,
        "by_hour": R.pm25_by_hour,
        "by_wind": R.pm25_by_wind,
        "correlations": R.pm25_correlations,
        "correlations_pairwise": R.pm25_correlations_pairwise,
    }
    for name, query in same.items():
        got = [tuple(r) for r in sections[name].collect()]
        want = [tuple(r) for r in query(spark, data_dir).collect()]
        assert_same_rows(got, want, ordered=name not in ("by_month", "by_wind"), rel=1e-9)
    approx = sections["quantiles_approx"].first()
    assert approx.p50 <= approx.p90 <= approx.p99


def test_all_reports_equal_those_on_the_input(spark, sf0001, monkeypatch):
    listed = {r["report"]: tuple(r)[1:] for r in W.warehouse_all_reports_job(spark, sf0001).collect()}
    assert len(listed) == 20
    for name, report in W.REPORTS.items():
        df = report(spark, sf0001)
        assert listed[name] == (df.count(), len(df.columns)), name

    def broken(spark, data_dir):
        return spark.read.parquet(f"{data_dir}/none")

    monkeypatch.setitem(W.REPORTS, "staff_columns", broken)
    with pytest.raises(RuntimeError, match="staff_columns"):
        W.warehouse_all_reports_job(spark, sf0001)
