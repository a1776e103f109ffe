"""Quantiles from day summaries, vocabularies by file, and episodes from a stream."""

import os

import duckdb
import regex
from pyspark.sql import functions as F

from tablelens.plans import summaries, vocabulary
from tablelens.plans.readings import POLLUTION_EPISODES_SQL, readings
from tablelens.plans.text import text_lines, vocabulary_size
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import new_database
from tablelens.streaming.episodes import merge_runs, pollution_episodes_stream

RANKS = """
WITH v AS (
  SELECT city, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date, pm25 FROM air_readings
  WHERE pm25 IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
)
SELECT p, any_value(n) AS n, count(*) AS exact_n, count(*) FILTER (pm25 < q) AS below, count(*) FILTER (pm25 <= q) AS up_to
FROM (UNPIVOT answers ON p50, p90, p99 INTO NAME p VALUE q) a JOIN v ON v.city = a.city AND v.date BETWEEN a.date - 29 AND a.date
GROUP BY a.city, a.date, p
"""


def check_ranks(answers, data_dir):
    con = duckdb.connect()
    con.register("answers", answers.toPandas())
    con.execute(f"CREATE VIEW air_readings AS SELECT * FROM '{data_dir}/air_readings.parquet'")
    ranks = con.execute(RANKS).fetchall()
    for p, n, exact_n, below, up_to in ranks:
        target, slack = int(p[1:]) / 100 * n, 1 + 0.01 * n
        assert n == exact_n and below < up_to  # the value occurs
        assert below + 1 <= target + slack and up_to >= target - slack
    days = con.execute("SELECT count(*) FROM (SELECT DISTINCT city, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d FROM air_readings WHERE pm25 IS NOT NULL AND month <= 12 AND d IS NOT NULL)")
    assert len(ranks) == 3 * days.fetchone()[0]


def test_rolling_quantiles(spark, sf001):
    check_ranks(summaries.city_rolling_quantiles_job(spark, sf001), sf001)


def test_new_readings_change_their_own_days(spark, sf0001):
    table = f"{new_database(spark, 'summaries_test')}.days"
    feed = readings(spark, sf0001)
    summaries.add_readings(spark, feed.where("row_no % 3 != 0"), table)
    late = (F.col("row_no") % 3 == 0) & (F.col("year") == 2021)
    before = {(r["city"], r["date"]): bytes(r["sketch"]) for r in spark.table(table).collect()}
    summaries.add_readings(spark, feed.where(late), table)
    after = {(r["city"], r["date"]): r for r in spark.table(table).collect()}
    assert all(bytes(after[k]["sketch"]) == v for k, v in before.items() if k[1].year != 2021)
    whole = summaries.summarise_days(feed.where((F.col("row_no") % 3 != 0) | late))
    assert {k: r["n"] for k, r in after.items()} == {(r["city"], r["date"]): r["n"] for r in whole.collect()}


def test_vocabulary_growth(spark, sf0001):
    files = {}
    for row in text_lines(spark, sf0001).collect():
        files.setdefault(row["file_name"], set()).update(regex.findall(r"[\p{L}\p{N}_]+", row["value"].lower()))
    seen, expected = set(), []
    for name in sorted(files):
        others = set().union(*(w for n, w in files.items() if n != name))
        new = len(files[name] - seen)
        seen |= files[name]
        expected.append((name, len(files[name]), new, len(files[name] - others), len(seen)))
    got = sorted(tuple(r) for r in vocabulary.vocabulary_growth_job(spark, sf0001).collect())
    assert got == expected
    assert got[-1][-1] == vocabulary_size(spark, sf0001).first()[0]


def test_shared_words_and_files_without_words(spark):
    rows = [("a", "One two"), ("b", "two  three"), ("b", ""), ("c", "?!"), ("d", "TWO four")]
    words = vocabulary.file_words(spark.createDataFrame(rows, "file_name string, value string"))
    assert [tuple(r) for r in vocabulary.vocabulary_growth(words).orderBy("file_name").collect()] == [
        ("a", 2, 2, 1, 2), ("b", 2, 1, 1, 3), ("c", 0, 0, 0, 3), ("d", 2, 1, 1, 4),
    ]
    assert {tuple(r) for r in vocabulary.shared_words(words, ["a"], ["b", "c"]).collect()} == {("one", "some"), ("two", "both"), ("three", "others")}


def test_runs_merge(spark):
    runs = [("a", 1, 3, 5), ("a", 4, 4, 9), ("a", 6, 8, 1), ("a", 7, 7, 2), ("b", 5, 5, 3), ("a", 2, 3, 4)]
    got = merge_runs(spark.createDataFrame(runs, "station string, first_h long, last_h long, peak_pm25 int"))
    assert {tuple(r) for r in got.collect()} == {("a", 1, 4, 9), ("a", 6, 8, 2), ("b", 5, 5, 3)}


def test_episode_stream_resumes_and_takes_late_rows(spark, sf0001, oracle):
    feed = readings(spark, sf0001)
    work, source = new_scratch_dir(spark, "episodes"), new_scratch_dir(spark, "arrivals")
    threshold = duckdb.sql(f"SELECT quantile_disc(pm25, 0.99) FROM '{os.path.join(sf0001, 'air_readings.parquet')}'").fetchall()[0][0]
    part = F.pmod(F.xxhash64("row_no"), F.lit(4))  # hours arrive in any order
    for i in range(4):
        feed.where(part == i).write.mode("append").parquet(source)
        if i in (1, 3):  # stop half-way, and go on when more files are there
            got = pollution_episodes_stream(spark, source, work, threshold)
    oracle(got, sf0001, POLLUTION_EPISODES_SQL)
