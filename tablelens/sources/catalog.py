"""Catalog databases and tables: create, append, replace partitions, list, describe.

Tables are Spark data-source tables stored as Parquet. Each is created with the
table option ``partitionOverwriteMode=dynamic``, so an overwriting insert replaces
exactly the partitions present in its input and leaves every other partition as
it was, whatever the session default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(
    spark: SparkSession, db: str, location: str | None = None, comment: str | None = None
) -> None:
    """Create database ``db`` if absent, at ``location`` when given."""
    stmt = f"CREATE DATABASE IF NOT EXISTS {_quote(db)}"
    if comment is not None:
        stmt += f" COMMENT {_sql_string(comment)}"
    if location is not None:
        stmt += f" LOCATION {_sql_string(location)}"
    spark.sql(stmt)


def create_table(
    spark: SparkSession,
    name: str,
    columns: str,
    partition_by: Sequence[str] = (),
    comment: str | None = None,
    location: str | None = None,
) -> None:
    """Create Parquet table ``name`` if absent.

    ``columns`` is a DDL column list that includes the partition columns; in the
    stored table they come last, in ``partition_by`` order.
    """
    stmt = f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns}) USING parquet"
    stmt += " OPTIONS ('partitionOverwriteMode' 'dynamic')"
    if partition_by:
        stmt += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location is not None:
        stmt += f" LOCATION {_sql_string(location)}"
    if comment is not None:
        stmt += f" COMMENT {_sql_string(comment)}"
    spark.sql(stmt)


def conform(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """``df`` projected to ``table``'s columns by name, in table order, cast to its types."""
    target = spark.table(table).schema
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def by_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal rows out by partition key before a partitioned write.

    Each partition then gets as many files as its size asks for, not one per task, and
    adaptive execution splits a large partition over several tasks.
    """
    return df.hint("rebalance", *keys) if keys else df


def partition_keys(spark: SparkSession, table: str) -> list[str]:
    """The partition columns of ``table``."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def append_rows(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, matching columns by name and casting to its types.

    Appending is not idempotent: loading the same rows twice stores them twice.
    Rows of a partitioned table land in the partitions named by their own values.
    """
    by_partition(conform(df, spark, table), partition_keys(spark, table)).write.insertInto(table, overwrite=False)


def replace_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that occur in ``df`` with ``df``'s rows.

    Other partitions are untouched. ``df`` must not read from ``table`` itself;
    stage such input first (see :func:`stage`).
    """
    by_partition(conform(df, spark, table), partition_keys(spark, table)).write.insertInto(table, overwrite=True)


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register the partition folders of ``table`` that the catalog does not know."""
    from tablelens.sources.files import path_exists

    described = spark.sql(f"DESCRIBE FORMATTED {_quote(table)}").where("col_name = 'Location'").first()
    if described and path_exists(spark, described["data_type"]):
        spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")


def insert_overwrite_partition(spark: SparkSession, df: DataFrame, table: str, partition: dict) -> None:
    """Replace one named partition with ``df``'s rows, even when ``df`` is empty.

    The partition value comes from the statement, not from the data.
    """
    view = f"_tablelens_src_{abs(hash((table, tuple(partition.items()))))}"
    target = spark.table(table).schema
    data_cols = [f for f in target.fields if f.name not in partition]
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in data_cols]).createOrReplaceTempView(view)
    spec = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in partition.items())
    cols = ", ".join(f"`{f.name}`" for f in data_cols)
    spark.sql(f"INSERT OVERWRITE TABLE {_quote(table)} PARTITION ({spec}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def partition_append(spark: SparkSession, df: DataFrame, table: str, partition: dict) -> None:
    """Append ``df``'s rows to one named partition; the value comes from ``partition``."""
    view = f"_tablelens_src_{abs(hash((table, tuple(partition.items()), 'append')))}"
    target = spark.table(table).schema
    data_cols = [f for f in target.fields if f.name not in partition]
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in data_cols]).createOrReplaceTempView(view)
    spec = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in partition.items())
    cols = ", ".join(f"`{f.name}`" for f in data_cols)
    spark.sql(f"INSERT INTO {_quote(table)} PARTITION ({spec}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def partition_load(
    spark: SparkSession, path: str, table: str, partition: dict, sep: str = ","
) -> None:
    """Replace one partition with the rows of a headerless delimited text file.

    The file is parsed by position with the table's column types; loading the same
    file again leaves the same rows, and other partitions are untouched.
    """
    from tablelens.sources.files import delimited_scan

    target = spark.table(table).schema
    data_schema = StructType([f for f in target.fields if f.name not in partition])
    insert_overwrite_partition(spark, delimited_scan(spark, path, data_schema, sep), table, partition)


def list_tables(spark: SparkSession, db: str | None = None) -> DataFrame:
    """Tables of ``db`` (the current database when None)."""
    return spark.sql(f"SHOW TABLES IN {_quote(db)}" if db else "SHOW TABLES")


def list_databases(spark: SparkSession) -> DataFrame:
    """All databases of the catalog."""
    return spark.sql("SHOW DATABASES")


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return _sql_string(v)
    return str(v)


def save_table(df: DataFrame, table: str) -> None:
    """Save ``df`` as a new Parquet catalog table; fail if the table exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)


def new_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database under the checkpoint folder; return its name."""
    from tablelens.scratch import new_scratch_dir, unique_name

    db = unique_name(label)
    create_database(spark, db, location=new_scratch_dir(spark, f"{label}_db"))
    return db


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Materialise ``df`` as Parquet at ``path`` and read it back, cutting lineage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """The table's partitions as ``k=v[/k2=v2]`` strings (column ``partition``)."""
    return spark.sql(f"SHOW PARTITIONS {_quote(table)}")


def describe_columns(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """One row per table column: name, type, position from 1, partition flag.

    Reads catalog metadata only; the result is as small as the tables' schemas.
    """
    rows = []
    for table in tables:
        short = table.rpartition(".")[2]
        cols = spark.catalog.listColumns(table)
        for i, c in enumerate(cols, start=1):
            rows.append((short, c.name, c.dataType, i, bool(c.isPartition)))
    return spark.createDataFrame(
        rows, "table_name STRING, col_name STRING, data_type STRING, ordinal INT, is_partition BOOLEAN"
    )
