"""The command-line entry point, run as a separate process."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args):
    env = dict(os.environ, PYTHONPATH=REPO)
    return subprocess.run(
        [sys.executable, "-m", "tablelens", *args], capture_output=True, text=True, env=env, timeout=600
    )


@pytest.fixture(scope="module")
def lines_file(tmp_path_factory):
    # Made-up prose for the test.
    path = tmp_path_factory.mktemp("words") / "words.txt"
    path.write_text("Spark and data\n\nspark, DATA and data!\n")
    return str(path)


def test_word_count_cli(lines_file, tmp_path):
    out = str(tmp_path / "out")
    res = _run("word-count", lines_file, out)
    assert res.returncode == 0, res.stderr
    assert "distinct words: 3" in res.stdout
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    assert lines == ["('data', 3)", "('and', 2)", "('spark', 2)"]
    again = _run("word-count", lines_file, out)
    assert again.returncode == 1


def test_missing_input_exits_non_zero(tmp_path):
    res = _run("word-count", str(tmp_path / "nope.txt"), str(tmp_path / "out"))
    assert res.returncode == 2


def test_seasonal_report_cli(spark, sf0001, tmp_path):
    from tablelens.plans import readings as R
    from tablelens.sources.feeds import AIR_READINGS_SCHEMA

    src = str(tmp_path / "feed_csv")
    R.csv_round_trip(spark, R.readings(spark, sf0001), src, AIR_READINGS_SCHEMA)
    out = str(tmp_path / "report")
    res = _run("seasonal-report", src, out, "--format", "csv")
    assert res.returncode == 0, res.stderr
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "season,avg_pm25,n" and 2 <= len(lines) <= 5
    seasons = [line.split(",")[0] for line in lines[1:]]
    assert seasons == [r.season for r in R.pm25_by_season(spark, sf0001).collect()]


def test_score_folder_and_warehouse_reports(tmp_path, sf0001):
    day = tmp_path / "scores" / "2025-03-03"
    day.mkdir(parents=True)
    (day / "a.txt").write_text("1,Ann,Maths,50,x\n2,Bo,Maths,90,x\n2,Bo,Art,,x\n")  # made up
    res = _run("score-folder", str(tmp_path / "scores"), "cli_scores.scores")
    assert res.returncode == 0, res.stderr
    assert res.stdout.splitlines()[-3:] == ["files: 1, rows: 3, scores: 2", "2\tBo\t90.0", "1\tAnn\t50.0"]
    res = _run("warehouse-reports", sf0001, "cli_warehouse", str(tmp_path / "reports"))
    assert res.returncode == 0, res.stderr
    assert len(os.listdir(tmp_path / "reports")) == 20
