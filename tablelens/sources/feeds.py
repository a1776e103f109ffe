"""Declared schemas of the input feeds and a loader for a folder of Parquet tables.

The schemas are given explicitly wherever a feed is read from text (CSV, delimited
lines), so no inference pass scans the input and types never depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Hourly air-quality readings, in feed column order.
AIR_READINGS_SCHEMA = (
    "row_no BIGINT, station STRING, city STRING, year INT, month INT, day INT, hour INT, "
    "pm25 INT, dewp INT, temp DOUBLE, pres DOUBLE, cbwd STRING, iws DOUBLE, "
    "snow_hours INT, rain_hours INT, received_at TIMESTAMP_NTZ"
)

# Raw lines of the daily score files, one row per line per delivery.
SCORE_FILES_SCHEMA = "file_name STRING, day STRING, loaded_at TIMESTAMP_NTZ, line_no INT, line STRING"

# Typed fields of one score line, by position.
SCORE_LINE_FIELDS = ["student_id", "student_name", "course_name", "score", "exam_date"]
SCORE_LINE_SCHEMA = "student_id INT, student_name STRING, course_name STRING, score INT, exam_date STRING"

STAFF_SCHEMA = "id BIGINT, name STRING, department STRING, salary DOUBLE, hire_date DATE"
DEPTS_SCHEMA = "dept_id BIGINT, dept_name STRING, location STRING, manager STRING"
PRODUCT_SALES_SCHEMA = (
    "transaction_id STRING, product_name STRING, quantity INT, price DOUBLE, "
    "customer_id STRING, year INT, month INT"
)
TEXT_LINES_SCHEMA = "file_name STRING, line_no INT, value STRING"

# Header names of the original hourly sensor CSV export, mapped to the feed's names.
SENSOR_CSV_COLUMNS = {
    "pm2.5": "pm25",
    "DEWP": "dewp",
    "TEMP": "temp",
    "PRES": "pres",
    "Iws": "iws",
    "Is": "snow_hours",
    "Ir": "rain_hours",
}

# Columns of the readings feed holding measurements (everything but identity and time).
MEASUREMENT_COLUMNS = ["pm25", "dewp", "temp", "pres", "iws", "snow_hours", "rain_hours", "cbwd"]


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))
