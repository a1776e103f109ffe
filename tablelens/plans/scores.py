"""Daily exam-score files: parsing, loading into a day-partitioned table, reports.

Each row of ``score_files`` is one raw line of one delivery of a file
(``campusNNNNN/score_YYYYMMDD.txt``). A file can be delivered again; only its
newest delivery (greatest ``loaded_at``) counts, and loading it replaces the file's
earlier rows. Lines are read the way a comma-delimited text table reads them: split
at every comma (quotes are ordinary characters), fields by position, extra fields
dropped, missing fields and ``\\N`` as NULL, integers strictly ``-?[0-9]+`` that fit
in INT, strings kept exactly (spaces and a trailing carriage return included).
"""

from __future__ import annotations

import hashlib
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.parsing import is_strict_int, strict_int
from tablelens.operators.ranking import rank_desc
from tablelens.operators.topk import top_groups_by_mean
from tablelens.scratch import new_scratch_dir, scratch_root
from tablelens.sources.catalog import (
    append_rows,
    create_database,
    create_table,
    new_database,
    recover_partitions,
    replace_partitions,
    save_table,
    stage,
)
from tablelens.sources.feeds import read_table, table_path
from tablelens.sources.files import delimited_field, delimited_fields, path_exists

SCORE_COLUMNS = ["student_id", "student_name", "course_name", "score", "exam_date", "day"]

# The score table: typed fields, the lineage of each row (which delivery and line it
# came from, so a newer delivery can replace it) and the day partition, last.
SCORE_TABLE_COLUMNS = (
    "student_id INT, student_name STRING, course_name STRING, score INT, exam_date STRING, "
    "source_file STRING, loaded_at TIMESTAMP_NTZ, line_no INT, day STRING"
)


def score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_files")


def parse_score_line(line_col: str = "line") -> list:
    """Typed columns of a score line, by position."""
    f = delimited_fields(F.col(line_col), ",")
    return [
        strict_int(delimited_field(f, 1)).alias("student_id"),
        delimited_field(f, 2).alias("student_name"),
        delimited_field(f, 3).alias("course_name"),
        strict_int(delimited_field(f, 4)).alias("score"),
        delimited_field(f, 5).alias("exam_date"),
    ]


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Only the rows of each file's newest delivery.

    The newest ``loaded_at`` per file is a small aggregate (one row per file); the
    semi join that applies it is broadcast by adaptive execution when that
    aggregate is measured small, and shuffled on the file name otherwise.
    """
    newest = deliveries.groupBy("file_name").agg(F.max("loaded_at").alias("_newest"))
    cond = (deliveries["file_name"] == newest["file_name"]) & (deliveries["loaded_at"] == newest["_newest"])
    return deliveries.join(newest, cond, "left_semi")


def score_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every delivery parsed into typed fields by position."""
    return score_files(spark, data_dir).select("file_name", "loaded_at", "line_no", *parse_score_line())


# Shared SQL: the newest delivery of each file, split into fields.
_LATEST_SQL = """
latest AS (
  SELECT s.* FROM score_files s JOIN (SELECT file_name, max(loaded_at) AS m FROM score_files GROUP BY file_name) l
  ON s.file_name = l.file_name AND s.loaded_at = l.m
)"""


def _parsed_sql(source: str) -> str:
    def field(i):
        return f"nullif(string_split(line, ',')[{i}], '\\N')"

    def num(i):
        return f"CASE WHEN regexp_full_match({field(i)}, '-?[0-9]+') THEN TRY_CAST({field(i)} AS INTEGER) END"

    return (
        f"SELECT {num(1)} AS student_id, {field(2)} AS student_name, {field(3)} AS course_name, "
        f"{num(4)} AS score, {field(5)} AS exam_date, * FROM {source}"
    )


SCORE_LINES_PARSE_SQL = f"""
WITH p AS ({_parsed_sql('score_files')})
SELECT file_name, loaded_at, line_no, student_id, student_name, course_name, score, exam_date FROM p
"""

LOADED_SCORES_SQL = f"""
WITH {_LATEST_SQL}, p AS ({_parsed_sql('latest')})
SELECT student_id, student_name, course_name, score, exam_date, day FROM p
"""


def score_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery of every score file with its line count and whether it counts.

    A delivery counts when it is the file's newest; the newest is found with a
    window over the deliveries of one file, which are few.
    """
    per_delivery = score_files(spark, data_dir).groupBy("file_name", "loaded_at", "day").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    newest = F.max("loaded_at").over(Window.partitionBy("file_name"))
    return per_delivery.withColumn("is_current", F.col("loaded_at") == newest)


SCORE_DELIVERY_HISTORY_SQL = """
SELECT file_name, loaded_at, day, count(*) AS n_lines,
       loaded_at = max(loaded_at) OVER (PARTITION BY file_name) AS is_current
FROM score_files GROUP BY file_name, loaded_at, day
"""


def score_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each new delivery of a score file added or removed, and how many times.

    A line's occurrences count for its own delivery and against the one that follows, so
    the sums are the differences. Only a file's few deliveries are put in order.
    """
    lines = score_files(spark, data_dir)
    order = Window.partitionBy("file_name").orderBy("loaded_at")
    deliveries = lines.select("file_name", "loaded_at").distinct().select(
        "file_name",
        "loaded_at",
        F.when(F.lag("loaded_at").over(order).isNotNull(), F.col("loaded_at")).alias("_own"),
        F.lead("loaded_at").over(order).alias("_next"),
    )
    counts = lines.groupBy("file_name", "loaded_at", "line").agg(F.count("*").alias("n"))
    both = F.array(
        F.struct(F.col("_own").alias("loaded_at"), F.col("n").alias("diff")),
        F.struct(F.col("_next").alias("loaded_at"), (-F.col("n")).alias("diff")),
    )
    return (
        counts.join(deliveries, ["file_name", "loaded_at"])
        .select("file_name", "line", F.inline(both))
        .where("loaded_at IS NOT NULL")
        .groupBy("file_name", "loaded_at", "line")
        .agg(F.sum("diff").alias("diff"))
        .where("diff != 0")
        .select("file_name", "loaded_at", "line", F.expr("if(diff > 0, 'added', 'removed')").alias("change"), F.abs("diff").alias("n"))
    )


SCORE_DELIVERY_CHANGES_SQL = """
WITH d AS (
  SELECT file_name, loaded_at, lag(loaded_at) OVER (PARTITION BY file_name ORDER BY loaded_at) AS earlier
  FROM (SELECT DISTINCT file_name, loaded_at FROM score_files)
),
c AS (SELECT file_name, loaded_at, line, count(*) AS n FROM score_files GROUP BY ALL),
newer AS (SELECT d.file_name, d.loaded_at, line, n FROM d JOIN c USING (file_name, loaded_at) WHERE earlier IS NOT NULL),
older AS (SELECT d.file_name, d.loaded_at, line, n FROM d JOIN c ON c.file_name = d.file_name AND c.loaded_at = d.earlier),
x AS (
  SELECT file_name, loaded_at, line, coalesce(newer.n, 0) - coalesce(older.n, 0) AS diff
  FROM newer FULL JOIN older USING (file_name, loaded_at, line)
)
SELECT file_name, loaded_at, line, CASE WHEN diff > 0 THEN 'added' ELSE 'removed' END AS change, abs(diff) AS n
FROM x WHERE diff <> 0
"""


# ---------------------------------------------------------------- rejects


def reject_reason() -> F.Column:
    """First reason a score line does not parse cleanly, NULL when it does."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    f = delimited_fields(text, ",")
    fourth = F.try_element_at(f, F.lit(4))
    return (
        F.when(text == "", F.lit("blank"))
        .when(F.size(f) != 5, F.lit("field_count"))
        .when(~is_strict_int(F.element_at(f, 1)), F.lit("bad_id"))
        .when((fourth != F.lit("\\N")) & ~is_strict_int(fourth), F.lit("bad_score"))
    )


def score_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the counted deliveries that do not parse cleanly, with a reason.

    The rejects are saved to a quarantine table; the result reads it back.
    """
    lines = latest_deliveries(score_files(spark, data_dir))
    rejects = lines.select("file_name", "line_no", reject_reason().alias("reason"), "line").where(
        F.col("reason").isNotNull()
    )
    table = f"{new_database(spark, 'score_checks')}.score_rejects"
    save_table(rejects, table)
    return spark.table(table)


SCORE_PARSE_REJECTS_SQL = f"""
WITH {_LATEST_SQL},
t AS (SELECT *, regexp_replace(line, '\\r$', '') AS txt FROM latest),
f AS (SELECT *, string_split(txt, ',') AS fs FROM t),
r AS (
  SELECT file_name, line_no, line, CASE
    WHEN txt = '' THEN 'blank'
    WHEN len(fs) <> 5 THEN 'field_count'
    WHEN NOT regexp_full_match(fs[1], '-?[0-9]+') OR TRY_CAST(fs[1] AS INTEGER) IS NULL THEN 'bad_id'
    WHEN fs[4] <> '\\N' AND (NOT regexp_full_match(fs[4], '-?[0-9]+') OR TRY_CAST(fs[4] AS INTEGER) IS NULL)
      THEN 'bad_score'
  END AS reason FROM f
)
SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------- loading


def create_score_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the day-partitioned score table if absent."""
    create_table(spark, table, SCORE_TABLE_COLUMNS, partition_by=["day"], location=location)


def _typed_rows(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        *parse_score_line(),
        F.col("file_name").alias("source_file"),
        "loaded_at",
        "line_no",
        "day",
    )


def _rows_of_days(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Rows of ``table`` for the days that occur in ``rows``; other partitions are not read.

    The days are looked up first, as Spark prunes partitions by known values and not by a join.
    """
    days = [r.day for r in rows.select("day").distinct().collect()]
    return spark.table(table).where(F.col("day").isin(days))


def load_score_deliveries(spark: SparkSession, table: str, deliveries: DataFrame, staging: str) -> None:
    """Load deliveries of score files into ``table``, each replacing its file's rows.

    Only the newest delivery of each file counts, compared with the deliveries in
    the input and with the one already loaded, so loading an older delivery after
    a newer one changes nothing and rerunning any load gives the same table.

    * Deliveries that the table holds with all their lines are left out, so a load with
      nothing new writes nothing.
    * When none of the remaining files is in the table yet, their rows are appended and
      nothing else is touched.
    * Otherwise only the day partitions of these files are rewritten: the merged rows are
      staged under ``staging`` first, because a table cannot be overwritten by a plan that
      reads it.

    Safe after a stop at any point: partitions that were written but not registered are
    recovered first, and complete rows under ``staging`` are the result of the same load,
    stopped while it replaced partitions, so they are put in place again. Use a path of its
    own for each load, the same when that load is repeated.

    A file is assumed to belong to one day (its name carries the date).
    """
    recover_partitions(spark, table)
    if path_exists(spark, f"{staging}/_SUCCESS"):
        replace_partitions(spark, spark.read.parquet(staging), table)
        return
    delivery = ["source_file", "loaded_at", "day"]
    with ExitStack() as kept:

        def keep_rows(df: DataFrame) -> DataFrame:
            kept.callback(df.persist().unpersist)
            return df

        # One row per delivery tells what is to be done; the lines are then read once, to be written.
        sizes = keep_rows(deliveries.groupBy("file_name", "loaded_at", "day").count())
        held = keep_rows(_rows_of_days(spark, table, sizes).groupBy(*delivery).count())
        newest = latest_deliveries(sizes).where("day IS NOT NULL").withColumnRenamed("file_name", "source_file")
        pending = keep_rows(newest.join(held, [*delivery, "count"], "left_anti").select(*delivery))
        if not pending.take(1):
            return
        new_rows = _typed_rows(deliveries).join(pending, delivery, "left_semi")
        if not pending.join(held, ["source_file", "day"], "left_semi").take(1):
            append_rows(spark, new_rows, table)
            return
        combined = _rows_of_days(spark, table, pending).unionByName(new_rows)
        present = held.join(pending, "day", "left_semi").select(*delivery).unionByName(pending)
        latest = present.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
        # a delivery loaded again appears twice; its rows are identical
        rows = combined.join(latest, ["source_file", "loaded_at"], "left_semi").distinct()
        rows.write.mode("overwrite").parquet(staging)  # over what a stopped load left unfinished
    replace_partitions(spark, spark.read.parquet(staging), table)


def _feed_mark(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files at ``path``; reads no content."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return hashlib.sha1(f"{path} {listed.agg(F.sum(each), F.count('*')).first()}".encode()).hexdigest()[:16]


def _property(spark: SparkSession, table: str, key: str) -> str | None:
    found = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == key).first()
    return found["value"] if found else None


def load_all_scores(spark: SparkSession, data_dir: str, table: str | None = None) -> str:
    """Load every delivery of ``score_files`` into a table and return its name.

    Without a name, the table is called after the folder and the state of its files. Later
    reports on the same files find it and load nothing; changed files get a new table. A
    given ``table`` is created if absent and brought up to date. The database lies under the
    session's checkpoint folder, so on a cluster it is on shared storage.
    """
    own, mark = table is None, _feed_mark(spark, table_path(data_dir, "score_files"))
    if own:
        table = f"scores_{mark}.scores"
        if spark.catalog.tableExists(table) and _property(spark, table, "all_loaded") == "true":
            return table
    if "." in table and not spark.catalog.databaseExists(table.split(".")[0]):
        create_database(spark, table.split(".")[0], location=new_scratch_dir(spark, "scores_db"))
    create_score_table(spark, table)
    # a repeated load finds what a stopped one had staged; a later load has a path of its own
    loads = int(_property(spark, table, "loads") or 0)
    staging = f"{scratch_root(spark)}/score_rows-{table}-{mark}-{loads}"
    load_score_deliveries(spark, table, score_files(spark, data_dir), staging)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('loads' = '{loads + 1}', 'all_loaded' = '{str(own).lower()}')")
    return table


def score_table_rows(spark: SparkSession, table: str) -> DataFrame:
    """The loaded score table's typed fields and day."""
    return spark.table(table).select(*SCORE_COLUMNS)


def score_partition_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every score file into the day-partitioned score table and return it."""
    return score_table_rows(spark, load_all_scores(spark, data_dir))


# ---------------------------------------------------------------- reports over the table


def day_partition_counts(spark: SparkSession, table: str) -> DataFrame:
    """Day partitions holding rows, with their names and row counts, by day."""
    return (
        spark.table(table)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("day", F.concat(F.lit("day="), F.col("day")).alias("partition"), "n_rows")
        .orderBy("day")
    )


def score_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day partitions of the loaded score table with their row counts."""
    return day_partition_counts(spark, load_all_scores(spark, data_dir))


SCORE_PARTITIONS_SQL = f"""
WITH {_LATEST_SQL}
SELECT day, 'day=' || day AS partition, count(*) AS n_rows FROM latest GROUP BY day ORDER BY day
"""


def course_stats(df: DataFrame) -> DataFrame:
    """Per course: rows, scores, mean, min, max, population standard deviation."""
    s = F.col("score")
    return df.groupBy("course_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(s).alias("n_scores"),
        F.avg(s).alias("avg_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        F.stddev_pop(s).alias("stddev_score"),
    )


def course_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score statistics per course over the loaded score table."""
    return course_stats(score_table_rows(spark, load_all_scores(spark, data_dir)))


COURSE_SCORE_STATS_SQL = f"""
WITH loaded AS ({LOADED_SCORES_SQL})
SELECT course_name, count(*) AS n_rows, count(score) AS n_scores, avg(score) AS avg_score,
       min(score) AS min_score, max(score) AS max_score, stddev_pop(score) AS stddev_score
FROM loaded GROUP BY course_name
"""


def score_bands(df: DataFrame, width: int = 10) -> DataFrame:
    """Per course: score counts in bands ``[b, b + width)``; NULL band for absent scores."""
    band = (F.floor(F.col("score") / F.lit(width)) * F.lit(width)).cast("int")
    return df.groupBy("course_name", band.alias("band")).agg(F.count(F.lit(1)).alias("n"))


def course_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score counts per course in bands of ten points over the loaded score table."""
    return score_bands(score_table_rows(spark, load_all_scores(spark, data_dir)))


COURSE_SCORE_DISTRIBUTION_SQL = f"""
WITH loaded AS ({LOADED_SCORES_SQL})
SELECT course_name, (floor(score / 10) * 10)::INT AS band, count(*) AS n FROM loaded GROUP BY ALL
"""


def report_cards(df: DataFrame) -> DataFrame:
    """Per student and course: number of scores, mean, best, and place among the course's students.

    Rows without a student, course or score are left out. A student whose name is spelled in
    several ways has the most frequent one everywhere, on a tie the first in code-point
    order. Equal means share a place. A large course is ranked in ranges of its means, so
    its students need not fit in one task.
    """
    scored = df.where("student_id IS NOT NULL AND course_name IS NOT NULL AND score IS NOT NULL")
    spellings = scored.where("student_name IS NOT NULL").groupBy("student_id", "student_name").agg(F.count("*").alias("n"))
    names = spellings.groupBy("student_id").agg(F.min(F.struct(-F.col("n"), "student_name"))["student_name"].alias("student_name"))
    per_course = scored.groupBy("student_id", "course_name").agg(
        F.count("*").alias("n_scores"), F.avg("score").alias("avg_score"), F.max("score").alias("best_score")
    )
    sizes = per_course.groupBy("course_name").agg(F.count("*").alias("n_students"))
    placed = rank_desc(per_course, "avg_score", ["course_name"], out="place").join(sizes, "course_name")
    return placed.join(names, "student_id", "left").select(
        "student_id",
        "student_name",
        "course_name",
        "n_scores",
        "avg_score",
        "best_score",
        F.col("place").cast("bigint").alias("place"),
        "n_students",
    )


def student_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cards of all students over the loaded score table."""
    return report_cards(score_table_rows(spark, load_all_scores(spark, data_dir)))


STUDENT_REPORT_SQL = f"""
WITH loaded AS ({LOADED_SCORES_SQL}),
s AS (SELECT * FROM loaded WHERE student_id IS NOT NULL AND course_name IS NOT NULL AND score IS NOT NULL),
u AS (SELECT student_id, student_name, count(*) AS n FROM s WHERE student_name IS NOT NULL GROUP BY ALL),
names AS (SELECT DISTINCT ON (student_id) student_id, student_name FROM u ORDER BY student_id, n DESC, student_name),
c AS (
  SELECT student_id, course_name, count(*) AS n_scores, avg(score) AS avg_score, max(score) AS best_score
  FROM s GROUP BY student_id, course_name
)
SELECT student_id, student_name, course_name, n_scores, avg_score, best_score,
       rank() OVER (PARTITION BY course_name ORDER BY avg_score DESC) AS place,
       count(*) OVER (PARTITION BY course_name) AS n_students
FROM c LEFT JOIN names USING (student_id)
"""


def top_by_average(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (student_id, student_name) groups with the highest rounded mean score."""
    return top_groups_by_mean(df, ["student_id", "student_name"], "score", k=k, digits=2, out="avg_score")


def top_students_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten students with the highest average score over a loaded score table."""
    return top_by_average(score_table_rows(spark, load_all_scores(spark, data_dir)))


def daily_leaderboard_job(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the daily score files into the partitioned table, then rank students.

    The loaded table stays in the catalog for later queries, as ``table`` or under the name
    that ``load_all_scores`` finds again for the same files.
    """
    table = load_all_scores(spark, data_dir, table)
    return top_by_average(score_table_rows(spark, table))


TOP_STUDENTS_SQL = f"""
WITH loaded AS ({LOADED_SCORES_SQL}),
g AS (SELECT student_id, student_name, sum(score) AS s, count(score) AS n FROM loaded GROUP BY ALL)
SELECT student_id, student_name,
  CASE WHEN n > 0 THEN sign(s) * floor((200 * abs(s) + n) / (2 * n)) / 100.0 END AS avg_score
FROM g ORDER BY avg_score DESC NULLS LAST, student_id NULLS LAST, student_name NULLS LAST LIMIT 10
"""
