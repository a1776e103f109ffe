"""Sales queries against SQL, plus partition pruning in the plans."""

from __future__ import annotations

import pytest

from tablelens.plans import sales as P

ORACLE_CASES = [
    (P.sales_one_month, P.SALES_ONE_MONTH_SQL, False),
    (P.sales_months_in, P.SALES_MONTHS_IN_SQL, False),
    (P.revenue_by_month, P.REVENUE_BY_MONTH_SQL, True),
    (P.product_revenue, P.PRODUCT_REVENUE_SQL, False),
    (P.sales_duplicate_transactions, P.SALES_DUPLICATE_TRANSACTIONS_SQL, False),
    (P.monthly_revenue_running_total, P.MONTHLY_REVENUE_RUNNING_TOTAL_SQL, True),
    (P.sales_partition_counts, P.SALES_PARTITION_COUNTS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, oracle, request, folder, query, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    oracle(query(spark, data_dir), data_dir, sql, ordered=ordered)


def test_product_revenue_order(spark, sf001):
    rows = P.product_revenue(spark, sf001).collect()
    rev = [r.total_revenue for r in rows if r.total_revenue is not None]
    assert rev == sorted(rev, reverse=True)
    assert all(r.total_revenue is not None for r in rows[: len(rev)])


def test_partition_filters_prune_folders(spark, sf001, tmp_path):
    out = str(tmp_path / "sales")
    P.write_partitioned(P.sales(spark, sf001), out, ["year", "month"])
    table = spark.read.parquet(out)
    one = P.filter_partition(table, year=2023, month=1)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan
    some = P.filter_partition_in(table, "month", [1, 2], year=2023)
    assert "PartitionFilters" in some._jdf.queryExecution().executedPlan().toString()
    assert one.count() == P.sales_one_month(spark, sf001).count()
    assert some.count() == P.sales_months_in(spark, sf001).count()


def test_single_file_filter_is_pushed_down(spark, sf001):
    plan = P.sales_one_month(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), EqualTo(year,2023), EqualTo(month,1)]" in plan


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_monthly_product_rank(spark, oracle, request, folder):
    data_dir = request.getfixturevalue(folder)
    oracle(P.sales_monthly_product_rank(spark, data_dir), data_dir, P.SALES_MONTHLY_PRODUCT_RANK_SQL)
