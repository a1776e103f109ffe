"""Streaming jobs: consume files in arrival order, stop, resume, compare with batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablelens.plans import readings as R
from tablelens.plans import scores as C
from tablelens.plans import text as T
from tablelens.streaming import jobs as S

from .conftest import assert_same_rows


def write_arrivals(df, order_cols, folder, n_files):
    """Write ``df`` as ``n_files`` Parquet files, one after another, in order.

    Files are written sequentially so their modification times follow the order,
    which is the order a file stream source picks them up in.
    """
    ordered = df.withColumn("_chunk", F.ntile(n_files).over(__import__("pyspark").sql.Window.orderBy(*order_cols)))
    rows = ordered.select("_chunk").distinct().orderBy("_chunk").collect()
    for r in rows:
        ordered.where(F.col("_chunk") == r._chunk).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def _split_source(spark, df, order_cols, tmp_path, n_files=6):
    """Stage the first half of the arrivals, return (source, add_rest callback)."""
    staged = str(tmp_path / "all")
    write_arrivals(df, order_cols, staged, n_files)
    files = sorted(
        (f for f in os.listdir(staged) if f.endswith(".parquet")),
        key=lambda f: os.path.getmtime(os.path.join(staged, f)),
    )
    source = tmp_path / "source"
    source.mkdir()
    half = len(files) // 2

    def link(names):
        for name in names:
            os.link(os.path.join(staged, name), source / name)

    link(files[:half])
    return str(source), lambda: link(files[half:])


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_seasonal_means_resume(spark, folder, tmp_path):
    feed = R.readings(spark, folder)
    source, add_rest = _split_source(spark, feed, ["received_at", "row_no"], tmp_path)
    work = str(tmp_path / "work")
    S.seasonal_means_stream(spark, source, work).collect()
    add_rest()
    got = S.seasonal_means_stream(spark, source, work)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in R.season_means(feed).collect()], ordered=True)


def _hourly_brute_force(rows, lateness=dt.timedelta(hours=48)):
    seen, groups = set(), {}
    for r in rows:
        try:
            if None in (r.year, r.month, r.day, r.hour) or not 0 <= r.hour <= 23:
                continue
            ts = dt.datetime(r.year, r.month, r.day, r.hour)
        except ValueError:
            continue
        if r.received_at > ts + lateness or r.row_no in seen:
            continue
        seen.add(r.row_no)
        g = groups.setdefault((r.city, ts), [0, 0, 0])
        g[2] += 1
        if r.pm25 is not None:
            g[0] += r.pm25
            g[1] += 1
    return [(c, t, (s / k if k else None), n) for (c, t), (s, k, n) in groups.items()]


def test_hourly_city_means_resume(spark, folder, tmp_path):
    feed = R.readings(spark, folder)
    source, add_rest = _split_source(spark, feed, ["received_at", "row_no"], tmp_path)
    work = str(tmp_path / "work")
    S.hourly_city_means_stream(spark, source, work).count()
    add_rest()
    got = S.hourly_city_means_stream(spark, source, work).select("city", "ts", "avg_pm25", "n")
    assert_same_rows([tuple(r) for r in got.collect()], _hourly_brute_force(feed.collect()))


def test_word_count_resume(spark, folder, tmp_path):
    lines = T.text_lines(spark, folder)
    source, add_rest = _split_source(spark, lines, ["file_name", "line_no"], tmp_path)
    work = str(tmp_path / "work")
    S.word_count_stream(spark, source, work).count()
    add_rest()
    got = {r.word: r.n for r in S.word_count_stream(spark, source, work).collect()}
    want = {r.word: r.n for r in T.word_frequencies(spark, folder).collect()}
    assert got == want


def test_score_loads_resume(spark, folder, tmp_path):
    deliveries = C.score_files(spark, folder)
    source, add_rest = _split_source(spark, deliveries, ["loaded_at", "file_name", "line_no"], tmp_path)
    work = str(tmp_path / "work")
    S.score_loads_stream(spark, source, work).count()
    add_rest()
    got = S.score_loads_stream(spark, source, work)
    want = C.score_partition_load_job(spark, folder)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_empty_source_gives_empty_results(spark, tmp_path):
    source = tmp_path / "empty"
    source.mkdir()
    assert S.seasonal_means_stream(spark, str(source), str(tmp_path / "w1")).count() == 0
    assert S.hourly_city_means_stream(spark, str(source), str(tmp_path / "w2")).count() == 0
    assert S.word_count_stream(spark, str(source), str(tmp_path / "w3")).count() == 0
    assert S.score_loads_stream(spark, str(source), str(tmp_path / "w4")).count() == 0


def _forget_last_commit(work):
    """Drop the newest entry of the stream's commit log, as a crash right after the
    sink write (and before the commit) leaves it; the batch then runs again."""
    commits = os.path.join(work, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):  # the entry and the local file system's checksum
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return int(last)


def test_rerun_batch_after_crash_is_idempotent(spark, sf0001, tmp_path):
    lines = T.text_lines(spark, sf0001)
    source = str(tmp_path / "lines")
    write_arrivals(lines, ["file_name", "line_no"], source, 3)
    work = str(tmp_path / "words")
    before = {r.word: r.n for r in S.word_count_stream(spark, source, work).collect()}
    _forget_last_commit(work)
    after = {r.word: r.n for r in S.word_count_stream(spark, source, work).collect()}
    assert after == before == {r.word: r.n for r in T.word_frequencies(spark, sf0001).collect()}

    deliveries = C.score_files(spark, sf0001)
    source = str(tmp_path / "scores_src")
    write_arrivals(deliveries, ["loaded_at", "file_name", "line_no"], source, 3)
    work = str(tmp_path / "scores")
    first = sorted((tuple(r) for r in S.score_loads_stream(spark, source, work).collect()), key=repr)
    _forget_last_commit(work)
    again = sorted((tuple(r) for r in S.score_loads_stream(spark, source, work).collect()), key=repr)
    want = sorted((tuple(r) for r in C.score_partition_load_job(spark, sf0001).collect()), key=repr)
    assert first == again == want


def test_stateful_rerun_after_crash(spark, sf0001, tmp_path):
    feed = R.readings(spark, sf0001)
    source = str(tmp_path / "feed")
    write_arrivals(feed, ["received_at", "row_no"], source, 3)
    work = str(tmp_path / "hourly")
    S.hourly_city_means_stream(spark, source, work).count()
    _forget_last_commit(work)
    got = S.hourly_city_means_stream(spark, source, work).select("city", "ts", "avg_pm25", "n")
    assert_same_rows([tuple(r) for r in got.collect()], _hourly_brute_force(feed.collect()))


def test_hourly_tolerates_out_of_order_files(spark, sf0001, tmp_path):
    # Files handed over newest first: with enough tolerance nothing valid is lost.
    feed = R.readings(spark, sf0001)
    staged = str(tmp_path / "staged")
    write_arrivals(feed, ["received_at", "row_no"], staged, 3)
    files = sorted(
        (f for f in os.listdir(staged) if f.endswith(".parquet")),
        key=lambda f: os.path.getmtime(os.path.join(staged, f)),
    )
    source = tmp_path / "source"
    source.mkdir()
    work = str(tmp_path / "work")
    for name in reversed(files):
        os.link(os.path.join(staged, name), source / name)
        S.hourly_city_means_stream(spark, str(source), work, order_tolerance_hours=24 * 365 * 10).count()
    got = S.hourly_city_means_stream(spark, str(source), work, order_tolerance_hours=24 * 365 * 10)
    assert_same_rows(
        [tuple(r) for r in got.select("city", "ts", "avg_pm25", "n").collect()],
        _hourly_brute_force(feed.collect()),
    )
