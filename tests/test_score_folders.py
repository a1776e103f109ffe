"""Loads of score text files from day folders. Names and scores are made up."""

from pathlib import Path

import pytest

from tablelens.plans.score_folders import load_score_folder
from tablelens.scratch import unique_name


def write(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


@pytest.fixture
def table():
    return f"{unique_name('folder_load')}.scores"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_lines_and_report(spark, tmp_path, table):
    folder = write(tmp_path, {
        "2025-03-03/north/a b+c%.txt": b"1,Ann,Maths,50,2025-03-03\n\n2,Bo \xc3\xa9,Maths,absent,\\N\r\n3,Cy",
        "2025-03-03/south/a b+c%.txt": b"1,Di,Art,-7,x,extra\n",
        "2025-03-04/empty.txt": b"",
        "2025-03-04/north/none.txt": b"9O,Ed,Art,,\n",
        "notes.txt": b"not in a day's folder\n",
    })
    report = [
        ("north/a b+c%.txt", "2025-03-03", 4, 1, 50),
        ("north/none.txt", "2025-03-04", 1, 0, None),
        ("south/a b+c%.txt", "2025-03-03", 1, 1, -7),
    ]
    held = [
        (1, "Ann", "Maths", 50, "2025-03-03", "2025-03-03"),
        (1, "Di", "Art", -7, "x", "2025-03-03"),
        (2, "Bo é", "Maths", None, "\\N\r", "2025-03-03"),
        (3, "Cy", None, None, None, "2025-03-03"),
        (None, None, None, None, None, "2025-03-03"),  # the blank line
        (None, "Ed", "Art", None, "", "2025-03-04"),
    ]
    for _ in range(2):  # loading again changes nothing
        assert rows(load_score_folder(spark, folder, table)) == report
        assert rows(spark.table(table)) == sorted(held, key=str)


def test_only_loaded_days_change(spark, tmp_path, table):
    line = b"%d,Ann,Maths,50,x\n"
    first = write(tmp_path / "first", {f"2025-03-0{d}/f.txt": line % d for d in (3, 4)})
    load_score_folder(spark, first, table)
    second = write(tmp_path / "second", {"2025-03-04/g.txt": line % 40, "2025-03-06/f.txt": line % 6})
    assert len(rows(load_score_folder(spark, second, table))) == 2
    assert sorted(r["student_id"] for r in spark.table(table).collect()) == [3, 6, 40]
    assert {p["partition"] for p in spark.sql(f"SHOW PARTITIONS {table}").collect()} == {"day=2025-03-03", "day=2025-03-04", "day=2025-03-06"}


def test_a_stopped_load_is_mended(spark, tmp_path, table):
    folder = write(tmp_path, {f"2025-03-0{d}/f.txt": b"%d,Ann,Maths,50,x\n" % d for d in (3, 4)})
    load_score_folder(spark, folder, table)
    spark.sql(f"ALTER TABLE {table} DROP PARTITION (day = '2025-03-04')")  # what a stop before the new files are in place leaves
    load_score_folder(spark, folder, table)
    assert sorted(r["student_id"] for r in spark.table(table).collect()) == [3, 4]
