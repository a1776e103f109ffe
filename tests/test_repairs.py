"""Repaired staff and sales feeds, and verified backups. Small rows are made up for the tests."""

import datetime as dt

from tablelens.plans import repairs
from tablelens.plans.repairs import repair_sales, repair_staff
from tablelens.plans.sales import sales
from tablelens.plans.staff import depts, staff
from tablelens.sources.catalog import create_table
from tablelens.sources.feeds import PRODUCT_SALES_SCHEMA, STAFF_SCHEMA


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_staff_equals_sql_and_repairing_twice_changes_nothing(spark, sf0001, odd_dir, oracle):
    for data_dir in (sf0001, odd_dir):
        oracle(repairs.staff_repair_job(spark, data_dir), data_dir, repairs.STAFF_REPAIR_SQL)
        once = repair_staff(staff(spark, data_dir), depts(spark, data_dir))
        assert rows(repair_staff(once.drop("known"), depts(spark, data_dir))) == rows(once)


def test_only_clear_department_names_are_used(spark):
    names = spark.createDataFrame([(1, "Art"), (2, "ART "), (3, "Law"), (4, "Law"), (5, None)], "dept_id long, dept_name string")
    day = dt.date(2020, 1, 1)
    feed = [(1, " Ann ", "Art", 1.0, day), (1, " Ann ", "Art", 1.0, day), (2, "Bo", "art", 2.0, day), (3, "Cy", " law", None, None), (4, "Di", None, 1.0, day), (5, "Ed", "Zoo", 1.0, day)]
    got = repair_staff(spark.createDataFrame(feed, STAFF_SCHEMA), names).select("id", "name", "department", "known")
    assert rows(got) == [(1, "Ann", "Art", True), (2, "Bo", "art", False), (3, "Cy", "Law", True), (4, "Di", None, False), (5, "Ed", "Zoo", False)]


def test_sales_equals_sql_and_repairing_twice_changes_nothing(spark, sf0001, odd_dir, oracle):
    for data_dir in (sf0001, odd_dir):
        oracle(repairs.sales_repair_job(spark, data_dir), data_dir, repairs.SALES_REPAIR_SQL)
        once = repair_sales(sales(spark, data_dir))
        assert rows(repair_sales(once.drop("conflict"))) == rows(once)


def test_sales_spellings_and_conflicts(spark):
    feed = [("t1", "Pen", 1), ("t2", "PEN ", 1), ("t2", "Pen", 1), ("t3", "pen", 2), ("t3", "Pen", 3), ("t4", "INK", 1), ("t5", "Ink", 1), ("t5", " Ink", None)]
    df = spark.createDataFrame([(t, p, q, 1.0, None, 2024, 1) for t, p, q in feed], PRODUCT_SALES_SCHEMA)
    got = repair_sales(df).select("transaction_id", "product_name", "quantity", "conflict")
    assert rows(got) == [
        ("t1", "Pen", 1, False), ("t2", "Pen", 1, False), ("t3", "Pen", 2, True), ("t3", "Pen", 3, True),
        ("t4", "Ink", 1, False), ("t5", "Ink", 1, True), ("t5", "Ink", None, True),
    ]


def test_sales_are_shuffled_once_for_copies_and_once_for_conflicts(spark):
    feed = [("t1", "Pen", 1), ("t1", "PEN", 1), ("t2", "Pen", 2), ("t2", "Pen", 3), (None, "Pen", 4), (None, "Pen", 5), (None, "Pen", 5), ("t3", None, 1)]
    got = repair_sales(spark.createDataFrame([(t, p, q, 1.0, None, 2024, 1) for t, p, q in feed], PRODUCT_SALES_SCHEMA))
    # what is left to do: bring rows and numbers of versions together by transaction
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange ") <= 2
    assert rows(got.select("transaction_id", "quantity", "conflict")) == [("t1", 1, False), ("t2", 2, True), ("t2", 3, True), (None, 4, False), (None, 5, False)]
