"""Sales reports over ``product_sales`` (partitioned by year and month).

Revenue is the sum of quantity times price over rows where both are present,
returns (negative quantities) included. Aggregations use map-side partial sums, so
a product holding a tenth of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.operators.ranking import rank_desc
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import append_rows, by_partition, create_table, new_database, partition_append, stage
from tablelens.sources.feeds import PRODUCT_SALES_SCHEMA, read_table

SALES_COLUMNS = ["transaction_id", "product_name", "quantity", "price", "customer_id", "year", "month"]


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_sales")


def revenue():
    """Row revenue: quantity times price, NULL when either is missing."""
    return F.col("quantity") * F.col("price")


# ---------------------------------------------------------------- partition filters


def filter_partition(df: DataFrame, **keys) -> DataFrame:
    """Rows of one partition, selected by ANDed equalities on partition keys.

    On a partitioned table these become partition filters (only matching folders
    are listed and read); on a single file they are pushed down to the Parquet
    reader, which skips row groups by their min/max statistics.
    """
    cond = None
    for k, v in keys.items():
        c = F.col(k) == F.lit(v)
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def filter_partition_in(df: DataFrame, key: str, values: Sequence, **keys) -> DataFrame:
    """Rows of several partitions: ``key IN values`` and equalities on other keys."""
    return filter_partition(df, **keys).where(F.col(key).isin(list(values)))


def sales_one_month(spark: SparkSession, data_dir: str, year: int = 2023, month: int = 1) -> DataFrame:
    """All sales rows of one month partition."""
    return filter_partition(sales(spark, data_dir), year=year, month=month)


SALES_ONE_MONTH_SQL = "SELECT * FROM product_sales WHERE year = 2023 AND month = 1"


def sales_months_in(spark: SparkSession, data_dir: str, year: int = 2023, months=(1, 2)) -> DataFrame:
    """All sales rows of several month partitions of one year."""
    return filter_partition_in(sales(spark, data_dir), "month", months, year=year)


SALES_MONTHS_IN_SQL = "SELECT * FROM product_sales WHERE year = 2023 AND month IN (1, 2)"


# ---------------------------------------------------------------- reports


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows and total sales value per (year, month), in time order."""
    return (
        sales(spark, data_dir)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum(revenue()).alias("total_sales"))
        .orderBy("year", "month")
    )


REVENUE_BY_MONTH_SQL = """
SELECT year, month, count(*) AS transaction_count, sum(quantity * price) AS total_sales
FROM product_sales GROUP BY year, month ORDER BY year, month
"""


def revenue_per_product(df: DataFrame) -> DataFrame:
    """Per product: rows, units, unweighted mean price and revenue, highest first."""
    return (
        df.groupBy("product_name")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.avg("price").alias("avg_price"),
            F.sum(revenue()).alias("total_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), "product_name")
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue report per product name as stored, highest revenue first."""
    return revenue_per_product(sales(spark, data_dir))


PRODUCT_REVENUE_SQL = """
SELECT product_name, count(*) AS transaction_count, sum(quantity)::BIGINT AS total_quantity,
       avg(price) AS avg_price, sum(quantity * price) AS total_revenue
FROM product_sales GROUP BY product_name ORDER BY total_revenue DESC NULLS LAST, product_name
"""


def sales_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids stored more than once, with their row and version counts.

    Two partial aggregations: distinct full rows (NULL equals NULL, as in grouping)
    with their multiplicity, then per transaction id. Both spread by hash, and the
    second moves only one row per version.
    """
    df = sales(spark, data_dir)
    versions = df.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


SALES_DUPLICATE_TRANSACTIONS_SQL = f"""
WITH v AS (SELECT {', '.join(SALES_COLUMNS)}, count(*) AS c FROM product_sales GROUP BY ALL)
SELECT transaction_id, sum(c)::BIGINT AS n_rows, count(*) AS n_versions FROM v
GROUP BY transaction_id HAVING sum(c) > 1
"""


def monthly_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales value and its running total from the first month, in time order.

    The data is first reduced to one row per month; only that short series (one
    row per month, however large the table) is ordered in a single window.
    """
    monthly = (
        sales(spark, data_dir)
        .groupBy("year", "month")
        .agg(F.coalesce(F.sum(revenue()), F.lit(0.0)).alias("revenue"))
    )
    upto = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_revenue", F.sum("revenue").over(upto)).orderBy("year", "month")


MONTHLY_REVENUE_RUNNING_TOTAL_SQL = """
WITH m AS (SELECT year, month, coalesce(sum(quantity * price), 0) AS revenue FROM product_sales GROUP BY year, month)
SELECT year, month, revenue, sum(revenue) OVER (ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS running_revenue
FROM m ORDER BY year, month
"""


def sales_monthly_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, every product ranked by revenue, ties sharing a rank (NULL last).

    Revenue is summed in exact decimal cents (prices carry two decimals), so equal
    revenues tie exactly whatever the summation order. Ranking runs on the
    per-month aggregate through the histogram-based rank operator.
    """
    cents = F.col("quantity").cast("decimal(12,0)") * F.col("price").cast("decimal(14,2)")
    monthly = sales(spark, data_dir).groupBy("year", "month", "product_name").agg(F.sum(cents).alias("_rev"))
    ranked = rank_desc(monthly, "_rev", ["year", "month"], out="revenue_rank")
    return ranked.select(
        "year", "month", "product_name", F.col("_rev").cast("double").alias("revenue"), "revenue_rank"
    )


SALES_MONTHLY_PRODUCT_RANK_SQL = """
WITH m AS (
  SELECT year, month, product_name, sum(quantity::DECIMAL(12,0) * price::DECIMAL(14,2)) AS rev
  FROM product_sales GROUP BY year, month, product_name
)
SELECT year, month, product_name, rev::DOUBLE AS revenue,
       rank() OVER (PARTITION BY year, month ORDER BY rev DESC NULLS LAST)::INT AS revenue_rank
FROM m
"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, units returned and the returned share per product, over all months."""
    units = F.coalesce(F.col("quantity"), F.lit(0))
    sold, returned = F.sum(F.greatest(units, F.lit(0))), F.sum(F.greatest(-units, F.lit(0)))
    per_product = sales(spark, data_dir).groupBy("product_name").agg(sold.alias("units_sold"), returned.alias("units_returned"))
    return per_product.withColumn("return_rate", F.try_divide("units_returned", "units_sold"))


PRODUCT_RETURN_RATES_SQL = """
SELECT product_name, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
       coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
       units_returned / nullif(units_sold, 0)::DOUBLE AS return_rate
FROM product_sales GROUP BY product_name
"""


def affinity(df: DataFrame) -> DataFrame:
    """Pairs of products with customers in common, and how far that exceeds chance.

    ``lift`` is the number of common customers over the number to expect if customers chose
    independently. Spellings that differ in case and outer spaces mean one product. Rows
    first collapse to one per customer and product, so a customer adds at most the pairs of
    the catalogue, and pairs are counted in the task that finds them before any shuffle.
    """
    spark = df.sparkSession
    bought = df.where("customer_id IS NOT NULL AND quantity > 0")
    baskets = bought.select("customer_id", F.lower(F.trim("product_name")).alias("product")).distinct()
    baskets = stage(spark, baskets, new_scratch_dir(spark, "baskets"))
    buyers = baskets.groupBy("product").agg(F.count("*").alias("n"))
    customers = baskets.agg(F.count_distinct("customer_id")).scalar()
    a, b = (baskets.withColumnRenamed("product", name) for name in ("product_a", "product_b"))
    pairs = a.join(b, "customer_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("n_both"))
    return (
        pairs.join(buyers.toDF("product_a", "n_a"), "product_a")
        .join(buyers.toDF("product_b", "n_b"), "product_b")
        .select("product_a", "product_b", "n_both", (F.col("n_both") * customers / (F.col("n_a") * F.col("n_b"))).alias("lift"))
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought by the same customers, at any time."""
    return affinity(sales(spark, data_dir))


PRODUCT_AFFINITY_SQL = """
WITH b AS (
  SELECT DISTINCT customer_id AS c, lower(trim(product_name)) AS p FROM product_sales
  WHERE customer_id IS NOT NULL AND quantity > 0
),
n AS (SELECT p, count(*) AS n FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS n_both,
       count(*) * (SELECT count(DISTINCT c) FROM b) / (any_value(nx.n) * any_value(ny.n))::DOUBLE AS lift
FROM b x JOIN b y ON x.c = y.c AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p GROUP BY ALL
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase, how many of its customers bought in each later month.

    Purchases first collapse to one row per customer and month, so a frequent customer
    weighs no more than any other in what follows.
    """
    month_no = F.col("year") * 12 + F.col("month") - 1
    bought = sales(spark, data_dir).where("customer_id IS NOT NULL AND quantity > 0")
    months = bought.select("customer_id", month_no.alias("month_no")).distinct()
    first = F.min("month_no").over(Window.partitionBy("customer_id"))
    cohorts = (
        months.withColumn("cohort", first)
        .groupBy("cohort", (F.col("month_no") - F.col("cohort")).alias("months_after"))
        .agg(F.count("*").alias("customers"))
    )
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cohorts.select(
        F.expr("int(cohort DIV 12)").alias("cohort_year"),
        F.expr("int(cohort % 12 + 1)").alias("cohort_month"),
        F.col("months_after").cast("int").alias("months_after"),
        "customers",
        (F.col("customers") / size).alias("retention"),
    )


CUSTOMER_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, year * 12 + month - 1 AS m FROM product_sales
  WHERE customer_id IS NOT NULL AND quantity > 0
),
c AS (SELECT m, min(m) OVER (PARTITION BY customer_id) AS f FROM m),
g AS (SELECT f, m - f AS a, count(*) AS n FROM c GROUP BY ALL)
SELECT (f // 12)::INT AS cohort_year, (f % 12 + 1)::INT AS cohort_month, a::INT AS months_after, n AS customers,
       n / (max(n) FILTER (a = 0) OVER (PARTITION BY f))::DOUBLE AS retention
FROM g
"""


def sales_returns_booking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book all returns in the latest month: rows per month before and after, and sales value.

    Other rows are loaded into a new partitioned table under their own month. The returns
    (negative quantities) are then appended to the latest month's partition by its name;
    no other partition is written.
    """
    table = f"{new_database(spark, 'sales_booking')}.product_sales"
    create_table(spark, table, PRODUCT_SALES_SCHEMA, partition_by=["year", "month"])
    rows = sales(spark, data_dir)
    returned = F.coalesce(F.col("quantity") < 0, F.lit(False))
    append_rows(spark, rows.where(~returned), table)
    held = spark.table(table).groupBy("year", "month").agg(F.count("*").alias("n_before"))
    before = stage(spark, held, new_scratch_dir(spark, "sales_before"))
    latest = rows.agg(F.max(F.struct("year", "month")).alias("at")).first()["at"]
    if latest is not None:
        partition_append(spark, rows.where(returned), table, latest.asDict())
    after = spark.table(table).groupBy("year", "month").agg(F.count("*").alias("n_after"), F.sum(revenue()).alias("total_sales"))
    return after.join(before, ["year", "month"], "left").select(
        "year", "month", F.coalesce("n_before", F.lit(0)).alias("n_before"), "n_after", "total_sales"
    )


SALES_RETURNS_BOOKING_SQL = """
WITH latest AS (SELECT year AS y, month AS m FROM product_sales ORDER BY year DESC, month DESC LIMIT 1),
b AS (
  SELECT coalesce(quantity < 0, false) AS returned, quantity * price AS value,
         CASE WHEN returned THEN y ELSE year END AS booked_year, CASE WHEN returned THEN m ELSE month END AS booked_month
  FROM product_sales, latest
)
SELECT booked_year AS year, booked_month AS month, count(*) FILTER (NOT returned) AS n_before,
       count(*) AS n_after, sum(value) AS total_sales
FROM b GROUP BY booked_year, booked_month
"""


# ---------------------------------------------------------------- partitioned table


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by`` (folder per value)."""
    by_partition(df, partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def partition_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count per partition with its ``k1=v1/k2=v2`` name, in key order."""
    name = F.concat_ws("/", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(*keys, name.alias("partition"), "n_rows")
        .orderBy(*keys)
    )


def sales_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partitions of the sales rows written partitioned by year and month, with counts.

    Counting reads only file footers and folder names, not column data.
    """
    out = new_scratch_dir(spark, "sales_by_month")
    write_partitioned(sales(spark, data_dir), out, ["year", "month"])
    return partition_counts(spark.read.parquet(out), ["year", "month"])


SALES_PARTITION_COUNTS_SQL = """
SELECT year, month, 'year=' || year || '/month=' || month AS partition, count(*) AS n_rows
FROM product_sales GROUP BY year, month ORDER BY year, month
"""
