"""Repairs of the staff and sales feeds, with clean and quarantine tables.

Each job repairs its feed once, saves the result in two tables and returns all rows from
them. Running a job on its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.plans.sales import SALES_COLUMNS, sales
from tablelens.plans.staff import depts, normalized_name, staff
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import by_partition, new_database, save_table, stage


def repair_staff(staff: DataFrame, depts: DataFrame) -> DataFrame:
    """One row per employee, with a trimmed name and the official name of the department.

    A department that matches no name exactly takes the only one that it equals without
    regard to case and outer spaces. If there is none, or more than one, it stays as it is and
    ``known`` is false.
    """
    names = depts.select("dept_name").distinct()
    loose = (
        names.groupBy(normalized_name(F.col("dept_name")).alias("plain"))
        .agg(F.count("*").alias("n"), F.min("dept_name").alias("only"))
        .where("n = 1")
    )
    found = F.coalesce("dept_name", "only")
    return (
        staff.distinct()  # rows that share an id are equal
        .join(names, F.col("department") == F.col("dept_name"), "left")
        .join(loose, normalized_name(F.col("department")) == F.col("plain"), "left")
        .select(
            "id",
            F.trim("name").alias("name"),
            F.coalesce(found, "department").alias("department"),
            "salary",
            "hire_date",
            found.isNotNull().alias("known"),
        )
    )


def staff_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the staff feed into the tables ``staff`` and ``staff_quarantine`` of a new database."""
    repaired = stage(spark, repair_staff(staff(spark, data_dir), depts(spark, data_dir)), new_scratch_dir(spark, "staff"))
    db = new_database(spark, "staff_repair")
    save_table(repaired.where("known").drop("known"), f"{db}.staff")
    save_table(repaired.where("NOT known").drop("known"), f"{db}.staff_quarantine")
    known, unknown = spark.table(f"{db}.staff"), spark.table(f"{db}.staff_quarantine")
    return known.withColumn("known", F.lit(True)).unionByName(unknown.withColumn("known", F.lit(False)))


STAFF_REPAIR_SQL = """
WITH names AS (SELECT DISTINCT dept_name FROM depts),
loose AS (SELECT lower(trim(dept_name)) AS plain, min(dept_name) AS only_name FROM names GROUP BY plain HAVING count(*) = 1)
SELECT DISTINCT id, trim(name) AS name, coalesce(dept_name, only_name, department) AS department, salary, hire_date,
       coalesce(dept_name, only_name) IS NOT NULL AS known
FROM staff LEFT JOIN names ON department = dept_name LEFT JOIN loose ON lower(trim(department)) = plain
"""


def repair_sales(sales: DataFrame) -> DataFrame:
    """Sales with one spelling per product and no copies; ``conflict`` marks transactions that
    still have more than one version.

    Spellings that differ in case and outer spaces mean one product. The one found in the most
    transactions wins, and the last in code-point order on a tie.

    The spellings are saved first, so that their size is known when the sales are joined with
    them: only a long list makes Spark shuffle the sales. The rows without copies are saved too,
    as they are needed twice.
    """
    spark, spelled = sales.sparkSession, F.trim("product_name")
    plain = F.lower(spelled)
    uses = sales.groupBy(spelled.alias("spelling")).agg(F.count_distinct("transaction_id").alias("n"))
    usual = uses.groupBy(F.lower("spelling").alias("plain")).agg(F.max(F.struct("n", "spelling"))["spelling"].alias("usual"))
    usual = stage(spark, usual, new_scratch_dir(spark, "spellings"))
    rows = (
        sales.join(usual, plain == F.col("plain"))
        .withColumn("product_name", F.col("usual"))
        .select(SALES_COLUMNS)
        .distinct()
    )
    rows = stage(spark, rows, new_scratch_dir(spark, "sales_rows"))
    several = rows.groupBy("transaction_id").agg(F.count("*").alias("versions")).where("versions > 1")
    return rows.join(several, "transaction_id", "left").select(*SALES_COLUMNS, F.col("versions").isNotNull().alias("conflict"))


def sales_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the sales feed into ``sales``, partitioned by year and month, and ``sales_quarantine``."""
    repaired = stage(spark, repair_sales(sales(spark, data_dir)), new_scratch_dir(spark, "sales"))
    db, months = new_database(spark, "sales_repair"), ["year", "month"]
    clean = by_partition(repaired.where("NOT conflict").drop("conflict"), months)
    clean.write.partitionBy(*months).saveAsTable(f"{db}.sales")
    save_table(repaired.where("conflict").drop("conflict"), f"{db}.sales_quarantine")
    clean, conflicts = spark.table(f"{db}.sales"), spark.table(f"{db}.sales_quarantine")
    return clean.withColumn("conflict", F.lit(False)).unionByName(conflicts.withColumn("conflict", F.lit(True)))


SALES_REPAIR_SQL = """
WITH uses AS (
  SELECT lower(trim(product_name)) AS plain, trim(product_name) AS spelling, count(DISTINCT transaction_id) AS n
  FROM product_sales GROUP BY ALL
),
usual AS (SELECT DISTINCT ON (plain) plain, spelling FROM uses ORDER BY plain, n DESC, spelling DESC),
kept AS (
  SELECT DISTINCT transaction_id, spelling AS product_name, quantity, price, customer_id, year, month
  FROM product_sales JOIN usual ON lower(trim(product_name)) = plain
)
SELECT *, count(*) OVER (PARTITION BY transaction_id) > 1 AS conflict FROM kept
"""
