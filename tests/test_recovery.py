"""Loads that were stopped half-way, repeated loads, and feeds split over files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablelens.plans import jobs, scores
from tablelens.scratch import new_scratch_dir, unique_name
from tablelens.sources.catalog import create_database
from tablelens.sources.files import csv_scan, csv_sink, text_scan
from tablelens.streaming.jobs import hourly_city_means_stream

# made-up deliveries: (file, day, loaded_at, line number, line)
DAY = dt.datetime(2025, 3, 3)
FIRST = [("a.txt", "2025-03-03", DAY, 1, "1,Ann,Maths,50,2025-03-03"), ("b.txt", "2025-03-03", DAY, 1, "2,Bo,Maths,60,2025-03-03")]
SECOND = [("a.txt", "2025-03-03", DAY + dt.timedelta(1), 1, "1,Ann,Maths,55,2025-03-03")]
SCHEMA = "file_name string, day string, loaded_at timestamp_ntz, line_no int, line string"


def score_table(spark, managed=False):
    db, folder = unique_name("recovery"), new_scratch_dir(spark, "recovery")
    create_database(spark, db, location=folder)
    scores.create_score_table(spark, f"{db}.scores", location=None if managed else f"{folder}/scores")
    return f"{db}.scores", folder


def held(spark, table):
    spark.catalog.refreshTable(table)
    return sorted((r["student_id"], r["score"]) for r in spark.table(table).collect())


def test_partition_written_but_not_registered(spark):
    table, folder = score_table(spark)
    first = spark.createDataFrame(FIRST, SCHEMA)
    scores.load_score_deliveries(spark, table, first, f"{folder}/s1")
    spark.sql(f"DROP TABLE {table}")  # an external table: its files stay
    scores.create_score_table(spark, table, location=f"{folder}/scores")
    scores.load_score_deliveries(spark, table, first, f"{folder}/s1")
    assert held(spark, table) == [(1, 50), (2, 60)]


def test_partition_deleted_but_not_replaced(spark):
    table, folder = score_table(spark, managed=True)
    second = spark.createDataFrame(SECOND, SCHEMA)
    scores.load_score_deliveries(spark, table, spark.createDataFrame(FIRST, SCHEMA), f"{folder}/s1")
    scores.load_score_deliveries(spark, table, second, f"{folder}/s2")
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (day = '2025-03-03')")  # what a stop between deleting and moving leaves
    scores.load_score_deliveries(spark, table, second, f"{folder}/s2")
    assert held(spark, table) == [(1, 55), (2, 60)]


def test_a_stopped_load_into_a_named_table_is_finished(spark, tmp_path, monkeypatch):
    table, _ = score_table(spark, managed=True)
    old = [("c.txt", "2025-03-03", DAY, 1, "3,Cy,Maths,70,2025-03-03")]  # in no later input
    for name, rows in (("old", FIRST + old), ("new", SECOND)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/score_files.parquet")
    scores.load_all_scores(spark, f"{tmp_path}/old", table)
    replace = scores.replace_partitions

    def stopped(spark, df, table):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (day = '2025-03-03')")
        raise KeyboardInterrupt

    monkeypatch.setattr(scores, "replace_partitions", stopped)
    with pytest.raises(KeyboardInterrupt):
        scores.load_all_scores(spark, f"{tmp_path}/new", table)
    monkeypatch.setattr(scores, "replace_partitions", replace)
    for name in ("new", "old", "new"):  # older deliveries do not come back
        scores.load_all_scores(spark, f"{tmp_path}/{name}", table)
        assert held(spark, table) == [(1, 55), (2, 60), (3, 70)]


def test_reports_share_one_load(spark, sf0001, odd_dir):
    table = scores.load_all_scores(spark, sf0001)
    files = set(spark.table(table).inputFiles())
    scores.course_score_stats(spark, sf0001).collect()
    assert scores.load_all_scores(spark, sf0001) == table
    # a load with nothing new rewrites no partition
    scores.load_score_deliveries(spark, table, scores.score_files(spark, sf0001), new_scratch_dir(spark, "again"))
    assert set(spark.table(table).inputFiles()) == files
    assert scores.load_all_scores(spark, odd_dir) != table


def test_hourly_means_do_not_depend_on_the_number_of_files(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/air_readings.parquet")
    results = []
    for files in (1, 4):
        work = new_scratch_dir(spark, "hourly")
        feed.repartition(files).write.parquet(f"{work}/in")
        out = hourly_city_means_stream(spark, f"{work}/in", f"{work}/job")
        results.append({tuple(r) for r in out.select("city", "ts", "n").collect()})
    assert results[0] == results[1]


def test_a_reading_exactly_at_the_limit_counts(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/air_readings.parquet")
    base = feed.where("month BETWEEN 1 AND 12 AND day = 5 AND hour = 6 AND year IS NOT NULL AND pm25 IS NOT NULL").limit(1)
    hour = F.make_timestamp_ntz("year", "month", "day", "hour", F.lit(0), F.lit(0))
    work = new_scratch_dir(spark, "late")
    newest = base.withColumns({"day": F.lit(7), "row_no": F.lit(-1).cast("long"), "received_at": F.expr("make_timestamp_ntz(year, month, 7, hour, 0, 0)")})
    late = base.withColumn("received_at", hour + F.expr("INTERVAL 48 HOURS"))
    for part in (newest, late):
        part.coalesce(1).write.mode("append").parquet(f"{work}/in")
        out = hourly_city_means_stream(spark, f"{work}/in", f"{work}/job")
    assert out.count() == 2


def test_text_edges_survive(spark):
    work = new_scratch_dir(spark, "edges")
    rows = [(" a ", 1), ("b  ", 2), ("\tc", 3)]
    csv_sink(spark.createDataFrame(rows, "s string, n int"), f"{work}/csv")
    assert sorted(map(tuple, csv_scan(spark, f"{work}/csv", "s string, n int").collect())) == sorted(rows)
    lines = [("one\r",), ("two\rhalf",), ("three",)]
    spark.createDataFrame(lines, "value string").write.text(f"{work}/text")
    assert sorted(map(tuple, text_scan(spark, f"{work}/text").collect())) == sorted(lines)


def test_seasonal_report_from_the_sensor_export(spark, tmp_path):
    # made-up readings under the export's own header, in another order
    (tmp_path / "export.csv").write_text("No,pm2.5,month,year,DEWP,cbwd\n1,10,1,2020,NA,NW\n2,NA,1,2020,3,NW\n3,30,7,2020,4,cv\n")
    jobs.run_seasonal_report(spark, str(tmp_path / "export.csv"), str(tmp_path / "report"))
    report = jobs.read_seasonal_report(spark, str(tmp_path / "report")).collect()
    assert [(r["avg_pm25"], r["n"]) for r in report] == [(30.0, 1), (10.0, 2)]
