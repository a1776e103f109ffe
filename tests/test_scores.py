"""Score-file parsing, loading and reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablelens.plans import scores as C
from tablelens.sources.feeds import SCORE_FILES_SCHEMA

ORACLE_CASES = [
    (C.score_lines_parse, C.SCORE_LINES_PARSE_SQL, False),
    (C.score_parse_rejects, C.SCORE_PARSE_REJECTS_SQL, False),
    (C.score_partition_load_job, C.LOADED_SCORES_SQL, False),
    (C.score_partitions, C.SCORE_PARTITIONS_SQL, True),
    (C.course_score_stats, C.COURSE_SCORE_STATS_SQL, False),
    (C.top_students_by_average, C.TOP_STUDENTS_SQL, True),
    (C.daily_leaderboard_job, C.TOP_STUDENTS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, oracle, request, folder, query, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    oracle(query(spark, data_dir), data_dir, sql, ordered=ordered)


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, SCORE_FILES_SCHEMA)


def test_delimited_parsing_rules(spark):
    # Made-up malformed lines: quotes as plain characters, \N, bad and missing fields.
    rows = [
        ("f", "2025-03-03", dt.datetime(2025, 3, 3), 1, '1,"a,b'),
        ("f", "2025-03-03", dt.datetime(2025, 3, 3), 2, "2,\\N,c,7,2025-03-03\r"),
        ("f", "2025-03-03", dt.datetime(2025, 3, 3), 3, "x,,c,3,d,extra"),
        ("f", "2025-03-03", dt.datetime(2025, 3, 3), 4, "4"),
        ("f", "2025-03-03", dt.datetime(2025, 3, 3), 5, ""),
        ("f", "2025-03-03", dt.datetime(2025, 3, 3), 6, "2147483648,n,c,-5,e"),
        ("f", "2025-03-03", dt.datetime(2025, 3, 3), 7, "-7,n,c,9O,e"),
    ]
    got = _deliveries(spark, rows).select("line_no", *C.parse_score_line()).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == [
        (1, '"a', "b", None, None),
        (2, None, "c", 7, "2025-03-03\r"),
        (None, "", "c", 3, "d"),
        (4, None, None, None, None),
        (None, None, None, None, None),
        (None, "n", "c", -5, "e"),
        (-7, "n", "c", None, "e"),
    ]
    reasons = _deliveries(spark, rows).select("line_no", C.reject_reason().alias("r")).orderBy("line_no")
    assert [r.r for r in reasons.collect()] == [
        "field_count", None, "field_count", "field_count", "blank", "bad_id", "bad_score"
    ]


def test_reload_replaces_only_the_redelivered_file(spark, tmp_path):
    from tablelens.sources.catalog import create_database

    db = "scores_reload_test"
    create_database(spark, db, location=str(tmp_path / "db"))
    table = f"{db}.scores"
    C.create_score_table(spark, table)
    t1, t2, t3 = dt.datetime(2025, 3, 3, 17), dt.datetime(2025, 3, 4, 9), dt.datetime(2025, 3, 5, 9)
    # Made-up deliveries: two files on one day, one on the next, then a corrected
    # re-delivery, a stale one and a new file.
    first = _deliveries(spark, [
        ("a/score_20250303.txt", "2025-03-03", t1, 1, "1,x,m,50,2025-03-03"),
        ("a/score_20250303.txt", "2025-03-03", t1, 2, "2,y,m,60,2025-03-03"),
        ("b/score_20250303.txt", "2025-03-03", t1, 1, "3,z,m,70,2025-03-03"),
        ("a/score_20250304.txt", "2025-03-04", t1, 1, "1,x,m,80,2025-03-04"),
    ])
    C.load_score_deliveries(spark, table, first, str(tmp_path / "s1"))
    C.load_score_deliveries(spark, table, first, str(tmp_path / "s2"))  # rerun: no change
    assert spark.table(table).count() == 4
    corrected = _deliveries(spark, [("a/score_20250303.txt", "2025-03-03", t3, 1, "1,x,m,55,2025-03-03")])
    C.load_score_deliveries(spark, table, corrected, str(tmp_path / "s3"))
    stale = _deliveries(spark, [("a/score_20250303.txt", "2025-03-03", t2, 1, "9,old,m,1,2025-03-03")])
    C.load_score_deliveries(spark, table, stale, str(tmp_path / "s4"))
    got = sorted((r.student_id, r.score, r.day) for r in spark.table(table).collect())
    assert got == [(1, 55, "2025-03-03"), (1, 80, "2025-03-04"), (3, 70, "2025-03-03")]
    new_file = _deliveries(spark, [("c/score_20250303.txt", "2025-03-03", t2, 1, "7,q,m,40,2025-03-03")])
    C.load_score_deliveries(spark, table, new_file, str(tmp_path / "s5"))  # a new file is appended
    got = sorted((r.student_id, r.score, r.day) for r in spark.table(table).collect())
    assert got == [(1, 55, "2025-03-03"), (1, 80, "2025-03-04"), (3, 70, "2025-03-03"), (7, 40, "2025-03-03")]


def test_load_reads_only_the_delivered_days(spark, tmp_path):
    from tablelens.sources.catalog import create_database

    create_database(spark, "scores_days_test", location=str(tmp_path / "db"))
    table = "scores_days_test.scores"
    C.create_score_table(spark, table, location=str(tmp_path / "table"))

    def load(day, hour, score):
        rows = [(f"a/score_{day}.txt", f"2025-03-{day}", dt.datetime(2025, 3, 9, hour), 1, f"1,x,m,{score},")]
        C.load_score_deliveries(spark, table, _deliveries(spark, rows), str(tmp_path / f"{day}-{hour}"))

    load("03", 1, 50)
    load("04", 1, 60)
    # Deliberately corrupted for the test: a load that read this day would fail.
    for part in (tmp_path / "table/day=2025-03-03").glob("*part-*"):
        part.write_bytes(b"made up")
    load("04", 2, 65)
    load("05", 2, 70)
    got = spark.table(table).where("day > '2025-03-03'").select("day", "score").collect()
    assert sorted(map(tuple, got)) == [("2025-03-04", 65), ("2025-03-05", 70)]


def test_load_reads_each_line_twice(spark, tmp_path):
    """Once to see which deliveries are new, and once to write them. The lines are made up for the test."""
    C.create_score_table(spark, "twice_read_scores", location=str(tmp_path / "table"))
    read = spark.sparkContext.accumulator(0)

    def counted(name):
        read.add(1)
        return name

    counting = F.udf(counted).asNondeterministic()
    for hour in (1, 2):  # new files, then a newer delivery of one of them
        rows = [(f"{f}.txt", "2025-03-03", dt.datetime(2025, 3, 4, hour), n, f"{n},Ann,Art,{hour},x") for f in "abc"[: 4 - hour] for n in range(5)]
        before = read.value
        C.load_score_deliveries(spark, "twice_read_scores", _deliveries(spark, rows).withColumn("file_name", counting("file_name")), str(tmp_path / f"s{hour}"))
        assert read.value - before == 2 * len(rows)
    got = spark.table("twice_read_scores").groupBy("source_file").agg(F.sum("score")).collect()
    assert sorted(map(tuple, got)) == [("a.txt", 10), ("b.txt", 10), ("c.txt", 5)]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_half_up_rounding(spark):
    from tablelens.operators.topk import mean_rounded_half_up

    df = spark.createDataFrame([(641, 8), (-641, 8), (2, 3), (1, 0), (0, 5)], "s BIGINT, n BIGINT")
    got = [r.v for r in df.select(mean_rounded_half_up(F.col("s"), F.col("n")).alias("v")).collect()]
    assert got == [80.13, -80.13, 0.67, None, 0.0]
    one = [r.v for r in df.select(mean_rounded_half_up(F.col("s"), F.col("n"), 1).alias("v")).collect()]
    assert one == [80.1, -80.1, 0.7, None, 0.0]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_delivery_history(spark, oracle, request, folder):
    data_dir = request.getfixturevalue(folder)
    oracle(C.score_delivery_history(spark, data_dir), data_dir, C.SCORE_DELIVERY_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_score_distribution(spark, oracle, request, folder):
    data_dir = request.getfixturevalue(folder)
    oracle(C.course_score_distribution(spark, data_dir), data_dir, C.COURSE_SCORE_DISTRIBUTION_SQL)
