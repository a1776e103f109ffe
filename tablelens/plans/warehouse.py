"""The staff-and-sales warehouse: a database with typed staff, department and
sales tables (sales partitioned by year and month), loaded by appending raw rows,
and the reports over it.

Each registered query builds its own database under the session's checkpoint
folder, so repeated or concurrent runs never see one another's rows.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.plans import sales, staff
from tablelens.plans.sales import revenue_per_product
from tablelens.plans.staff import salary_stats
from tablelens.scratch import new_scratch_dir, unique_name
from tablelens.sources.catalog import append_rows, create_database, create_table, describe_columns, stage
from tablelens.sources.feeds import DEPTS_SCHEMA, PRODUCT_SALES_SCHEMA, STAFF_SCHEMA, read_table, table_path

# Table name -> (declared columns, partition columns), in creation order.
WAREHOUSE_TABLES = {
    "staff": (STAFF_SCHEMA, []),
    "depts": (DEPTS_SCHEMA, []),
    "product_sales": (PRODUCT_SALES_SCHEMA, ["year", "month"]),
}

TABLE_COMMENTS = {
    "staff": "Employees",
    "depts": "Departments",
    "product_sales": "Sales transactions, partitioned by year and month",
}


def create_warehouse(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create the database and its three tables if absent."""
    create_database(spark, db, location=location, comment="Staff and sales warehouse")
    for name, (columns, parts) in WAREHOUSE_TABLES.items():
        create_table(spark, f"{db}.{name}", columns, partition_by=parts, comment=TABLE_COMMENTS[name])


def load_warehouse(spark: SparkSession, db: str, data_dir: str) -> None:
    """Append every input row, cast to the declared types, to its table.

    Appending twice stores every row twice, as the source system's INSERT INTO did.
    """
    for name in WAREHOUSE_TABLES:
        append_rows(spark, read_table(spark, data_dir, name), f"{db}.{name}")


def table_row_counts(spark: SparkSession, db: str) -> DataFrame:
    """One row per warehouse table with its row count."""
    counts = [
        spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in WAREHOUSE_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def new_warehouse(spark: SparkSession) -> str:
    """Create a fresh, uniquely named warehouse database; return its name."""
    db = unique_name("warehouse")
    create_warehouse(spark, db, location=new_scratch_dir(spark, "warehouse_db"))
    return db


def warehouse_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse, append the raw rows once, report rows per table."""
    db = new_warehouse(spark)
    load_warehouse(spark, db, data_dir)
    return table_row_counts(spark, db)


WAREHOUSE_TABLES_LOAD_SQL = """
SELECT 'staff' AS table_name, count(*) AS n_rows FROM staff
UNION ALL SELECT 'depts', count(*) FROM depts
UNION ALL SELECT 'product_sales', count(*) FROM product_sales
"""


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the loaded warehouse tables, partition columns last."""
    db = new_warehouse(spark)
    load_warehouse(spark, db, data_dir)
    return describe_columns(spark, [f"{db}.{name}" for name in WAREHOUSE_TABLES])


WAREHOUSE_CATALOG_SQL = """
SELECT * FROM (VALUES
  ('staff', 'id', 'bigint', 1, false), ('staff', 'name', 'string', 2, false),
  ('staff', 'department', 'string', 3, false), ('staff', 'salary', 'double', 4, false),
  ('staff', 'hire_date', 'date', 5, false),
  ('depts', 'dept_id', 'bigint', 1, false), ('depts', 'dept_name', 'string', 2, false),
  ('depts', 'location', 'string', 3, false), ('depts', 'manager', 'string', 4, false),
  ('product_sales', 'transaction_id', 'string', 1, false), ('product_sales', 'product_name', 'string', 2, false),
  ('product_sales', 'quantity', 'int', 3, false), ('product_sales', 'price', 'double', 4, false),
  ('product_sales', 'customer_id', 'string', 5, false), ('product_sales', 'year', 'int', 6, true),
  ('product_sales', 'month', 'int', 7, true)
) AS t(table_name, col_name, data_type, ordinal, is_partition)
"""


def warehouse_reports(spark: SparkSession, db: str) -> dict[str, DataFrame]:
    """The join, salary statistics and product revenue reports over the tables."""
    employees, depts, sold = (spark.table(f"{db}.{n}") for n in WAREHOUSE_TABLES)
    joined = employees.join(depts, employees["department"] == depts["dept_name"], "inner").select(
        employees["name"], employees["salary"], depts["dept_name"], depts["location"]
    )
    return {
        "staff_departments": joined,
        "department_salary_stats": salary_stats(employees),
        "product_revenue": revenue_per_product(sold),
    }


def warehouse_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and fill the warehouse, save its three reports as tables, and list
    each report with its row count."""
    db = new_warehouse(spark)
    load_warehouse(spark, db, data_dir)
    summary = None
    for name, report in warehouse_reports(spark, db).items():
        report.write.mode("errorifexists").saveAsTable(f"{db}.{name}")
        row = spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), "n_rows"
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary


# ---------------------------------------------------------------- all reports in one run

REPORTS = {
    f.__name__: f
    for f in (
        staff.staff_columns, staff.staff_salary_above, staff.staff_salary_totals, staff.department_headcount,
        staff.departments_with_several, staff.staff_sorted, staff.staff_department_join, staff.staff_department_left_join,
        staff.staff_above_average_salary, staff.department_top_earners, sales.sales_one_month, sales.sales_months_in,
        sales.revenue_by_month, staff.staff_string_columns, staff.staff_hire_dates, staff.staff_salary_band,
        staff.staff_salary_ranks, staff.department_running_salary, staff.department_salary_stats, sales.product_revenue,
    )
}


def run_all_reports(spark: SparkSession, data_dir: str, db: str, dst: str) -> DataFrame:
    """Load the warehouse into the new database ``db``, save every report below ``dst`` and list them.

    The tables' files lie where the reports look for their input, so these read the loaded
    tables alone. A report that fails has null counts and its ``error``; the others still run.
    """
    location = new_scratch_dir(spark, db)
    create_database(spark, db, location=location, comment="Staff and sales warehouse")
    for name, (columns, parts) in WAREHOUSE_TABLES.items():
        create_table(spark, f"{db}.{name}", columns, partition_by=parts, comment=TABLE_COMMENTS[name], location=table_path(location, name))
    load_warehouse(spark, db, data_dir)
    rows = []
    for name, report in REPORTS.items():
        try:
            saved = stage(spark, report(spark, location), f"{dst}/{name}")
            rows.append((name, saved.count(), len(saved.columns), None))
        except PySparkException as error:
            rows.append((name, None, None, str(error)[:500]))
    return spark.createDataFrame(rows, "report STRING, n_rows BIGINT, n_columns INT, error STRING")


def warehouse_all_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all reports on a new warehouse; raise if one of them fails."""
    listed = run_all_reports(spark, data_dir, unique_name("warehouse"), new_scratch_dir(spark, "warehouse_reports"))
    failed = listed.where("error IS NOT NULL").first()
    if failed:
        raise RuntimeError(f"report {failed['report']} failed: {failed['error']}")
    return listed.drop("error")
