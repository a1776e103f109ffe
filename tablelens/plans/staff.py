"""Staff and department reports: filters, group statistics, joins, subqueries,
ranks, running totals, sorts and scalar columns.

Departments compare exactly as stored (case and trailing spaces matter) and NULL
is a group of its own, as SQL ``GROUP BY`` does. One department can hold a third of
all staff rows, so nothing here runs a window partitioned by department directly:
ranks and running totals go through the histogram-based operators in
:mod:`tablelens.operators.ranking`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators.ranking import attach_keys, rank_keys, row_number_desc, running_total
from tablelens.sources.feeds import read_table

# Salary bands, highest first: (lower bound, label). Below the last bound, or with
# no salary, the default label applies.
SALARY_BANDS = [(9000, "高薪"), (7000, "中薪")]
DEFAULT_SALARY_BAND = "基础薪资"

# The as-of date for hire-date arithmetic in the registered query.
HIRE_DATES_AS_OF = dt.date(2026, 1, 1)


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staff")


def depts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "depts")


# ---------------------------------------------------------------- projections and filters


def staff_columns(spark: SparkSession, data_dir: str, cols=("name", "department", "salary")) -> DataFrame:
    """The chosen columns of every staff row; only those columns are read."""
    return staff(spark, data_dir).select(*cols)


STAFF_COLUMNS_SQL = "SELECT name, department, salary FROM staff"


def staff_salary_above(spark: SparkSession, data_dir: str, bound: float = 7000) -> DataFrame:
    """Staff rows earning strictly more than ``bound`` (pushed down to the scan)."""
    return staff(spark, data_dir).where(F.col("salary") > F.lit(bound))


STAFF_SALARY_ABOVE_SQL = "SELECT * FROM staff WHERE salary > 7000"


def staff_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff by department ascending (NULL first), then salary descending (NULL last).

    A distributed sort: rows are range-partitioned on the keys and each task sorts
    its range. The id comes last, so that many equal salaries don't share one range.
    """
    return (
        staff(spark, data_dir)
        .orderBy(F.asc_nulls_first("department"), F.desc_nulls_last("salary"), "id")
        .select("name", "department", "salary")
    )


STAFF_SORTED_SQL = """
SELECT name, department, salary FROM staff
ORDER BY department ASC NULLS FIRST, salary DESC NULLS LAST
"""


# ---------------------------------------------------------------- aggregates


def staff_salary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table count and salary mean, maximum, minimum and sum."""
    s = F.col("salary")
    return staff(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.avg(s).alias("avg_salary"),
        F.max(s).alias("max_salary"),
        F.min(s).alias("min_salary"),
        F.sum(s).alias("total_salary"),
    )


STAFF_SALARY_TOTALS_SQL = """
SELECT count(*) AS total_employees, avg(salary) AS avg_salary, max(salary) AS max_salary,
       min(salary) AS min_salary, sum(salary) AS total_salary FROM staff
"""


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean salary per department value."""
    return (
        staff(spark, data_dir)
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("emp_count"), F.avg("salary").alias("avg_salary"))
    )


DEPARTMENT_HEADCOUNT_SQL = """
SELECT department, count(*) AS emp_count, avg(salary) AS avg_salary FROM staff GROUP BY department
"""


def departments_with_several(spark: SparkSession, data_dir: str, more_than: int = 1) -> DataFrame:
    """Departments with more than ``more_than`` rows (a HAVING filter)."""
    return (
        staff(spark, data_dir)
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("emp_count"))
        .where(F.col("emp_count") > more_than)
    )


DEPARTMENTS_WITH_SEVERAL_SQL = """
SELECT department, count(*) AS emp_count FROM staff GROUP BY department HAVING count(*) > 1
"""


def salary_stats(df: DataFrame) -> DataFrame:
    """Per department: rows, min, max, mean and population standard deviation."""
    s = F.col("salary")
    return df.groupBy("department").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.min(s).alias("min_salary"),
        F.max(s).alias("max_salary"),
        F.avg(s).alias("avg_salary"),
        F.stddev_pop(s).alias("salary_stddev"),
    )


def department_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics per department, with the population deviation (divisor n)."""
    return salary_stats(staff(spark, data_dir))


DEPARTMENT_SALARY_STATS_SQL = """
SELECT department, count(*) AS employee_count, min(salary) AS min_salary, max(salary) AS max_salary,
       avg(salary) AS avg_salary, stddev_pop(salary) AS salary_stddev FROM staff GROUP BY department
"""


# ---------------------------------------------------------------- joins and subqueries


def staff_department_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department's name and location (inner equi-join).

    The department table is small and Spark broadcasts it when its measured size is
    under the broadcast threshold; otherwise both sides are shuffled on the key.
    """
    s, d = staff(spark, data_dir), depts(spark, data_dir)
    return s.join(d, s["department"] == d["dept_name"], "inner").select(
        s["name"], s["salary"], d["dept_name"], d["location"]
    )


STAFF_DEPARTMENT_JOIN_SQL = """
SELECT s.name, s.salary, d.dept_name, d.location FROM staff s JOIN depts d ON s.department = d.dept_name
"""


def staff_department_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with their department's location, NULL when it is unknown."""
    s, d = staff(spark, data_dir), depts(spark, data_dir)
    return s.join(d, s["department"] == d["dept_name"], "left").select(
        s["name"], s["department"], d["location"]
    )


STAFF_DEPARTMENT_LEFT_JOIN_SQL = """
SELECT s.name, s.department, d.location FROM staff s LEFT JOIN depts d ON s.department = d.dept_name
"""


def staff_above_average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees paid strictly more than the company-wide mean salary.

    The mean is an uncorrelated scalar subquery: computed once, then compared in
    the filter of the same plan.
    """
    s = staff(spark, data_dir)
    mean = s.agg(F.avg("salary")).scalar()
    return s.where(F.col("salary") > mean).select("name", "salary")


STAFF_ABOVE_AVERAGE_SALARY_SQL = """
SELECT name, salary FROM staff WHERE salary > (SELECT avg(salary) FROM staff)
"""


def group_max_rows(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of their group; ties all kept.

    A correlated subquery rewritten as an aggregate and a semi join. Rows with a
    NULL key or value never match.
    """
    maxima = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.max(value).alias("_max"))
    cond = [df[k] == maxima[k] for k in keys] + [df[value] == maxima["_max"]]
    return df.join(maxima, on=cond, how="left_semi")


def department_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each department, every employee paid the department's highest salary."""
    return group_max_rows(staff(spark, data_dir), ["department"], "salary").select("name", "department", "salary")


DEPARTMENT_TOP_EARNERS_SQL = """
SELECT name, department, salary FROM staff s
WHERE salary = (SELECT max(salary) FROM staff t WHERE t.department = s.department)
"""


def normalized_name(c: Column) -> Column:
    """A department name compared loosely: surrounding spaces trimmed, lower case."""
    return F.lower(F.trim(c))


def staff_department_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff rows whose department matches no department exactly, but does once
    spaces are trimmed and case is folded, with the name it should have.

    The exact misses come from an anti join; the repair from a join on the
    normalised name against the distinct department names (a small side that
    Spark broadcasts when its measured size allows).
    """
    s, d = staff(spark, data_dir), depts(spark, data_dir)
    names = d.select("dept_name").distinct()
    missed = s.where(F.col("department").isNotNull()).join(
        names, s["department"] == names["dept_name"], "left_anti"
    )
    fixes = names.select(F.col("dept_name").alias("suggested_department"), normalized_name(F.col("dept_name")).alias("_k"))
    return missed.join(fixes, normalized_name(missed["department"]) == fixes["_k"], "inner").select(
        "id", "name", "department", "suggested_department"
    )


STAFF_DEPARTMENT_MISMATCHES_SQL = """
WITH names AS (SELECT DISTINCT dept_name FROM depts),
missed AS (
  SELECT s.* FROM staff s WHERE s.department IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM names n WHERE n.dept_name = s.department)
)
SELECT m.id, m.name, m.department, n.dept_name AS suggested_department
FROM missed m JOIN names n ON lower(trim(m.department)) = lower(trim(n.dept_name))
"""


# ---------------------------------------------------------------- ranks and running totals


def staff_salary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number within the department by salary, and overall rank with shared ties.

    Both rank salary descending with NULLs last. Neither runs a window over the
    whole table or a whole department: see :mod:`tablelens.operators.ranking`.
    """
    base = staff(spark, data_dir).select("id", "name", "department", "salary", "hire_date")
    numbered = row_number_desc(
        base, "salary", ["department"], tiebreak=["id", "name", "hire_date"], out="dept_rank"
    )
    # Overall ranks per distinct salary, from the base rows, joined on once.
    overall = rank_keys(base, "salary")
    ranked = attach_keys(numbered, overall, ["salary"], ["_greater"])
    return ranked.select(
        "name", "department", "salary", "dept_rank", (F.col("_greater") + 1).cast("int").alias("overall_rank")
    )


def department_running_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative salary per department in ascending salary order; ties share a total."""
    base = staff(spark, data_dir).select("name", "department", "salary")
    return running_total(base, "salary", ["department"], out="running_total")


DEPARTMENT_RUNNING_SALARY_SQL = """
SELECT name, department, salary,
  CASE WHEN salary IS NOT NULL THEN sum(salary) OVER (PARTITION BY department ORDER BY salary
       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS running_total
FROM staff
"""

STAFF_OVERALL_RANK_SQL = """
SELECT name, department, salary, rank() OVER (ORDER BY salary DESC NULLS LAST) AS overall_rank FROM staff
"""


# ---------------------------------------------------------------- scalar columns


def salary_band(salary: Column) -> Column:
    """First matching band label from :data:`SALARY_BANDS`, else the default."""
    expr = None
    for bound, label in SALARY_BANDS:
        expr = (F.when if expr is None else expr.when)(salary >= F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_SALARY_BAND))


def staff_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's salary with its band label."""
    return staff(spark, data_dir).select("name", "salary", salary_band(F.col("salary")).alias("salary_level"))


STAFF_SALARY_BAND_SQL = """
SELECT name, salary, CASE WHEN salary >= 9000 THEN '高薪' WHEN salary >= 7000 THEN '中薪' ELSE '基础薪资' END
AS salary_level FROM staff
"""


def staff_string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name length in code points, case mappings, a combined label, first character."""
    name, dept = F.col("name"), F.col("department")
    return staff(spark, data_dir).select(
        name,
        F.length(name).alias("name_length"),
        F.upper(name).alias("upper_name"),
        F.lower(dept).alias("lower_dept"),
        F.concat(name, F.lit(" - "), dept).alias("employee_info"),
        F.substring(name, 1, 1).alias("first_char"),
    )


def staff_hire_dates(spark: SparkSession, data_dir: str, as_of: dt.date | None = HIRE_DATES_AS_OF) -> DataFrame:
    """Hire year, month and days since hiring as of ``as_of`` (today when None)."""
    ref = F.current_date() if as_of is None else F.lit(as_of)
    hd = F.col("hire_date")
    return staff(spark, data_dir).select(
        "name",
        hd,
        F.year(hd).alias("hire_year"),
        F.month(hd).alias("hire_month"),
        F.datediff(ref, hd).alias("days_since_hire"),
    )


STAFF_HIRE_DATES_SQL = """
SELECT name, hire_date, year(hire_date)::INT AS hire_year, month(hire_date)::INT AS hire_month,
       (DATE '2026-01-01' - hire_date)::INT AS days_since_hire FROM staff
"""
