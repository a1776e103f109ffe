"""Delimited scans, partition loads and appends, renames and generated ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablelens.operators.statistics import range_count
from tablelens.sources import catalog
from tablelens.sources.feeds import SENSOR_CSV_COLUMNS
from tablelens.sources.files import csv_scan, delimited_scan, inline_rows, rename_columns


def test_delimited_scan_rules(spark, tmp_path):
    # Made-up malformed lines of a comma-delimited text table.
    path = tmp_path / "t.txt"
    path.write_text('1,"a,b\n2,\\N,7\nx,,3,extra\n4\n')
    got = [tuple(r) for r in delimited_scan(spark, str(path), "a INT, b STRING, c INT", ",").collect()]
    assert got == [(1, '"a', None), (2, None, 7), (None, "", 3), (4, None, None)]


def test_default_separator(spark, tmp_path):
    # Made-up rows separated by the default Ctrl-A delimiter.
    path = tmp_path / "t.txt"
    path.write_text("1\x01Ann\x01Sales\n2\x01Bo\x01\n")
    got = [tuple(r) for r in delimited_scan(spark, str(path), "id INT, name STRING, department STRING").collect()]
    assert got == [(1, "Ann", "Sales"), (2, "Bo", "")]


def test_partition_load_replaces_only_its_partition(spark, tmp_path):
    db = "partition_load_test"
    catalog.create_database(spark, db, location=str(tmp_path / "db"))
    table = f"{db}.scores"
    catalog.create_table(spark, table, "sid INT, name STRING, score INT, day STRING", partition_by=["day"])
    # Made-up daily score files, one of them empty.
    f1, f2, empty = tmp_path / "d1.txt", tmp_path / "d2.txt", tmp_path / "empty.txt"
    f1.write_text("1,a,90\n2,b,80\n")
    f2.write_text("3,c,70\n")
    empty.write_text("")
    catalog.partition_load(spark, str(f1), table, {"day": "2025-06-15"})
    catalog.partition_load(spark, str(f2), table, {"day": "2025-06-16"})
    catalog.partition_load(spark, str(f1), table, {"day": "2025-06-15"})  # again: no duplicates
    assert spark.table(table).count() == 3
    catalog.partition_load(spark, str(empty), table, {"day": "2025-06-15"})
    assert [tuple(r) for r in spark.table(table).collect()] == [(3, "c", 70, "2025-06-16")]
    parts = [r.partition for r in catalog.list_partitions(spark, table).collect()]
    assert "day=2025-06-16" in parts
    catalog.partition_append(spark, inline_rows(spark, [(4, "d", 60)], "sid INT, name STRING, score INT"), table, {"day": "2025-06-16"})
    catalog.partition_append(spark, inline_rows(spark, [(4, "d", 60)], "sid INT, name STRING, score INT"), table, {"day": "2025-06-16"})
    assert spark.table(table).where(F.col("day") == "2025-06-16").count() == 3
    assert table.split(".")[1] in [r.tableName for r in catalog.list_tables(spark, db).collect()]
    assert db in [r[0] for r in catalog.list_databases(spark).collect()]


def test_sensor_header_rename(spark, tmp_path):
    # A made-up export with the original dotted header.
    path = tmp_path / "sensor.csv"
    path.write_text("No,year,month,day,hour,pm2.5,DEWP,TEMP,PRES,cbwd,Iws,Is,Ir\n1,2010,1,1,0,NA,-21,-11.0,1021.0,NW,1.79,0,0\n2,2010,1,1,1,12,-21,-12.0,1020.0,NW,4.92,0,0\n")
    df = rename_columns(csv_scan(spark, str(path), null_value="NA"), SENSOR_CSV_COLUMNS)
    assert {"pm25", "dewp", "temp", "pres", "iws", "snow_hours", "rain_hours"} <= set(df.columns)
    assert [r.pm25 for r in df.orderBy("hour").collect()] == [None, 12]


def test_range_count(spark):
    assert range_count(spark, 0, 100_000, 100).first().n == 99_899


def test_constant_columns(spark):
    import datetime as dt

    from tablelens.functions.calendar import constant_columns

    at = dt.datetime(2026, 1, 1, 12, 0)
    row = spark.range(1).select(*constant_columns("Hello", at)).first()
    assert (row.label, row.at) == ("Hello", at)
    now = spark.range(1).select(*constant_columns("x")).first()
    assert now.at is not None


def test_copy_back_gives_the_input(spark, sf0001, tmp_path):
    import os

    from tablelens.sources.files import dataset_copy

    src = os.path.join(sf0001, "air_readings.parquet")
    orc = dataset_copy(spark, src, str(tmp_path / "copy_orc"), "parquet", "orc")
    back = dataset_copy(spark, str(tmp_path / "copy_orc"), str(tmp_path / "copy_back"), "orc", "parquet")
    original = spark.read.parquet(src)
    assert orc.schema == original.schema and back.schema == original.schema
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    assert back.count() == original.count()
