"""Daily score text files loaded from a folder into a table of a given name.

The folder holds a folder for each exam day, and the day's files lie anywhere below it:

    scores/2025-03-03/campus00001/score_20250303.txt

Files are lines of ``student_id,student_name,course_name,score,exam_date``, read by position
as in :mod:`tablelens.plans.scores`. Each load replaces the days it brings and leaves all
others alone, so repeating it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.plans.scores import parse_score_line
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import create_database, create_table, recover_partitions, replace_partitions
from tablelens.sources.files import text_scan

TABLE_COLUMNS = "student_id INT, student_name STRING, course_name STRING, score INT, exam_date STRING, day STRING"
DAY = r"\d{4}-\d{2}-\d{2}"


def _place(path: Column) -> list[Column]:
    """``day`` and ``file_name`` of a file's path: the last folder named like a day, and the
    path below it."""
    # listed paths escape some characters, but never a plus sign
    plain = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    parts = rf"^.*/({DAY})/(.+)$"
    return [F.regexp_extract(plain, parts, 1).alias("day"), F.regexp_extract(plain, parts, 2).alias("file_name")]


def score_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The typed line of every file below the day folders, with its ``day`` and ``file_name``."""
    lines = text_scan(spark, folder, recursive=True)
    return lines.select(*parse_score_line("value"), *_place(F.col("_metadata.file_path"))).where("day != ''")


def load_score_folder(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load the day folders in ``folder`` into ``table`` and report what each file brought in.

    The table is created if absent, partitioned by day, and so is its database (below the
    session's checkpoint folder). A load that was stopped is mended by running it again.
    Spark passes over empty files: they are not reported, and a day that has no other file
    stays as it was.

    Returns ``file_name``, ``day``, ``n_rows``, ``n_scores`` (rows with a score) and
    ``score_sum`` (null without scores) for each file.
    """
    database = table.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(database):
        create_database(spark, database, location=new_scratch_dir(spark, database))
    create_table(spark, table, TABLE_COLUMNS, partition_by=["day"])
    recover_partitions(spark, table)
    lines = score_folder_lines(spark, folder)
    replace_partitions(spark, lines, table)

    counts = F.count("*").alias("n_rows"), F.count("score").alias("n_scores"), F.sum("score").alias("score_sum")
    return lines.groupBy("file_name", "day").agg(*counts)
