"""Staff queries against SQL, and the rank and running-total rules on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablelens.operators.ranking import rank_desc, row_number_desc, running_total
from tablelens.plans import staff as S

from .conftest import assert_same_rows

ORACLE_CASES = [
    (S.staff_columns, S.STAFF_COLUMNS_SQL, False),
    (S.staff_salary_above, S.STAFF_SALARY_ABOVE_SQL, False),
    (S.staff_sorted, S.STAFF_SORTED_SQL, False),
    (S.staff_salary_totals, S.STAFF_SALARY_TOTALS_SQL, False),
    (S.department_headcount, S.DEPARTMENT_HEADCOUNT_SQL, False),
    (S.departments_with_several, S.DEPARTMENTS_WITH_SEVERAL_SQL, False),
    (S.department_salary_stats, S.DEPARTMENT_SALARY_STATS_SQL, False),
    (S.staff_department_join, S.STAFF_DEPARTMENT_JOIN_SQL, False),
    (S.staff_department_left_join, S.STAFF_DEPARTMENT_LEFT_JOIN_SQL, False),
    (S.staff_above_average_salary, S.STAFF_ABOVE_AVERAGE_SALARY_SQL, False),
    (S.department_top_earners, S.DEPARTMENT_TOP_EARNERS_SQL, False),
    (S.department_running_salary, S.DEPARTMENT_RUNNING_SALARY_SQL, False),
    (S.staff_salary_band, S.STAFF_SALARY_BAND_SQL, False),
    (S.staff_hire_dates, S.STAFF_HIRE_DATES_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, oracle, request, folder, query, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    oracle(query(spark, data_dir), data_dir, sql, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_sorted_order(spark, request, folder):
    rows = S.staff_sorted(spark, request.getfixturevalue(folder)).collect()
    keys = [((r.department is not None, r.department or ""), -(r.salary if r.salary is not None else float("-inf"))) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_salary_ranks(spark, oracle, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = S.staff_salary_ranks(spark, data_dir)
    oracle(got.select("name", "department", "salary", "overall_rank"), data_dir, S.STAFF_OVERALL_RANK_SQL)
    # dept_rank: per department a permutation of 1..n, consistent with salary order.
    rows = got.collect()
    by_dept = {}
    for r in rows:
        by_dept.setdefault(r.department, []).append(r)
    for dept, rs in by_dept.items():
        assert sorted(r.dept_rank for r in rs) == list(range(1, len(rs) + 1))
        ordered = sorted(rs, key=lambda r: r.dept_rank)
        sal = [(-r.salary if r.salary is not None else float("inf")) for r in ordered]
        assert sal == sorted(sal)


def test_rank_rules_on_small_rows(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 3.0), ("a", None), (None, 5.0), (None, 5.0)],
        "g STRING, v DOUBLE",
    )
    ranks = rank_desc(df, "v", ["g"]).select("g", "v", "rank").collect()
    assert sorted(((r.g, r.v, r.rank) for r in ranks), key=str) == sorted(
        [("a", 1.0, 4), ("a", 2.0, 2), ("a", 2.0, 2), ("a", 3.0, 1), ("a", None, 5), (None, 5.0, 1), (None, 5.0, 1)],
        key=str,
    )
    totals = running_total(df, "v", ["g"]).collect()
    assert sorted(((r.g, r.v, r.running_total) for r in totals), key=str) == sorted(
        [("a", 1.0, 1.0), ("a", 2.0, 5.0), ("a", 2.0, 5.0), ("a", 3.0, 8.0), ("a", None, None),
         (None, 5.0, 10.0), (None, 5.0, 10.0)],
        key=str,
    )
    numbers = row_number_desc(df, "v", ["g"], tiebreak=["v"], slot_rows=1).collect()
    got = sorted(((r.g, r.v, r.row_number) for r in numbers), key=str)
    a = sorted((r for r in got if r[0] == "a"), key=lambda t: t[2])
    assert [t[2] for t in a] == [1, 2, 3, 4, 5]
    assert [t[1] for t in a] == [3.0, 2.0, 2.0, 1.0, None]
    assert sorted(t[2] for t in got if t[0] is None) == [1, 2]


def test_global_rank_many_buckets(spark):
    # Values spread over many buckets and many ties; compare with rank().
    df = spark.range(0, 5000).select((F.col("id") % 997).cast("double").alias("v"), F.col("id"))
    got = rank_desc(df, "v", (), buckets=16).select("id", "rank")
    from pyspark.sql import Window

    want = df.select("id", F.rank().over(Window.orderBy(F.desc("v"))).alias("rank"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_string_columns_unicode(spark, tmp_path):
    # Made-up names: a leading space, accents, CJK and a NULL department.
    rows = [(1, " Él", "Sales"), (2, "数据", None), (3, "straße", "İT")]
    path = str(tmp_path / "staff.parquet")
    spark.createDataFrame(rows, "id BIGINT, name STRING, department STRING").withColumn(
        "salary", F.lit(1.0)
    ).withColumn("hire_date", F.lit(None).cast("date")).write.parquet(path)
    got = S.staff_string_columns(spark, str(tmp_path)).collect()
    assert_same_rows(
        [tuple(r) for r in got],
        [
            (" Él", 3, " ÉL", "sales", " Él - Sales", " "),
            ("数据", 2, "数据", None, None, "数"),
            ("straße", 6, "STRASSE", "i̇t", "straße - İT", "s"),
        ],
    )


def test_salary_band_edges(spark, tmp_path):
    path = str(tmp_path / "staff.parquet")
    spark.createDataFrame(
        [(1, "a", "x", 9000.0), (2, "b", "x", 8999.0), (3, "c", "x", 7000.0), (4, "d", "x", 6999.0), (5, "e", "x", None)],
        "id BIGINT, name STRING, department STRING, salary DOUBLE",
    ).withColumn("hire_date", F.lit(None).cast("date")).write.parquet(path)
    got = {r.name: r.salary_level for r in S.staff_salary_band(spark, str(tmp_path)).collect()}
    assert got == {"a": "高薪", "b": "中薪", "c": "中薪", "d": "基础薪资", "e": "基础薪资"}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_bucketed_paths_match_windows(spark, request, folder):
    # Force the bucketed plan (no small-key shortcut) and compare with SQL windows.
    from pyspark.sql import Window

    base = S.staff(spark, request.getfixturevalue(folder)).select("id", "name", "department", "salary")
    got = rank_desc(base, "salary", ["department"], buckets=8)
    want = base.withColumn(
        "rank", F.rank().over(Window.partitionBy("department").orderBy(F.desc_nulls_last("salary")))
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    tot = running_total(base, "salary", ["department"], buckets=8)
    w = Window.partitionBy("department").orderBy("salary")
    want_tot = base.withColumn("running_total", F.when(F.col("salary").isNotNull(), F.sum("salary").over(w)))
    assert tot.exceptAll(want_tot).count() == 0 and want_tot.exceptAll(tot).count() == 0
    nums = row_number_desc(base, "salary", ["department"], tiebreak=["id"], buckets=8, slot_rows=3)
    rows = nums.collect()
    by_dept = {}
    for r in rows:
        by_dept.setdefault(r.department, []).append(r)
    for rs in by_dept.values():
        assert sorted(r.row_number for r in rs) == list(range(1, len(rs) + 1))
        ordered = sorted(rs, key=lambda r: r.row_number)
        sal = [(-r.salary if r.salary is not None else float("inf")) for r in ordered]
        assert sal == sorted(sal)


def test_nan_orders_above_numbers(spark):
    # NaN sorts above every number in Spark; ranks and totals must agree with SQL.
    from pyspark.sql import Window

    df = spark.createDataFrame(
        [("a", float("nan")), ("a", 3.0), ("a", 1.0), ("a", None), ("b", float("nan")), ("b", float("nan"))],
        "g STRING, v DOUBLE",
    )
    got = rank_desc(df, "v", ["g"], buckets=4)
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hire_dates_default_to_today(spark, sf0001):
    import datetime as dt

    rows = S.staff_hire_dates(spark, sf0001, as_of=None).where(F.col("hire_date").isNotNull()).limit(20).collect()
    today = spark.range(1).select(F.current_date().alias("d")).first().d
    assert rows and all(r.days_since_hire == (today - r.hire_date).days for r in rows)
    assert isinstance(today, dt.date)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_department_mismatches(spark, oracle, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = oracle(S.staff_department_mismatches(spark, data_dir), data_dir, S.STAFF_DEPARTMENT_MISMATCHES_SQL)
    assert all(r[2] != r[3] and r[2].strip().lower() == r[3].strip().lower() for r in rows)
