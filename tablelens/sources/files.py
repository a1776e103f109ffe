"""File sources and sinks: CSV, plain text, delimited text, part files and copies.

All readers take explicit schemas when the caller has one, which avoids an extra
inference scan over the input. Writers overwrite or refuse to overwrite exactly as
documented per function; none of them deletes anything it did not write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType, StructType

# Formats for zone-free timestamps in text files, with full microsecond precision.
TIMESTAMP_NTZ_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` the columns get the declared names and types and no inference
    pass runs; without it, types are inferred (which reads the data twice).
    ``null_value`` is the text that stands for NULL, for example ``"NA"``.
    """
    reader = spark.read.option("header", True).option("timestampNTZFormat", TIMESTAMP_NTZ_TEXT_FORMAT)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, null_value: str | None = None, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing the folder at ``path``.

    Spaces around strings are kept. Strings with line breaks are not supported: a reader
    that splits files by line would see two rows.

    ``single_file`` writes one part file; use it only for small reports, since the
    last stage then runs as a single task.
    """
    out = df.coalesce(1) if single_file else df
    writer = (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_TEXT_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def text_scan(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """One row per line of the text files at ``path``, blank lines included.

    Lines end at a newline alone, so a carriage return stays in its line. ``recursive``
    also reads files in folders below.
    """
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", recursive).text(path)


def text_sink(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as text lines; fail if ``path`` exists."""
    lines.write.mode("errorifexists").text(path)


def part_files_scan(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read every part file of a job's output folder (or a glob) as one table."""
    return spark.read.format(fmt).load(path)


def dataset_copy(
    spark: SparkSession,
    src: str,
    dst: str,
    src_format: str = "parquet",
    dst_format: str = "orc",
    schema: str | None = None,
) -> DataFrame:
    """Copy a dataset to another location and format, preserving rows and types.

    The copy is a distributed read and write: every task copies its own split, so
    nothing passes through the driver. Returns the copy, read back with the
    source's schema so that types survive formats that do not store them.
    """
    reader = spark.read.format(src_format)
    if schema is not None:
        reader = reader.schema(schema)
    source = reader.load(src)
    source.write.mode("errorifexists").format(dst_format).save(dst)
    return spark.read.schema(source.schema).format(dst_format).load(dst)


def delimited_fields(line: Column, sep: str = ",") -> Column:
    """Split a delimited text line at every ``sep``; quotes are ordinary characters.

    ``split`` takes a regular expression, so the separator is quoted. A limit of -1
    keeps trailing empty fields.
    """
    return F.split(line, _regex_quote(sep), -1)


def delimited_field(fields: Column, position: int) -> Column:
    """Field ``position`` (from 1) of a split line: NULL when missing or ``\\N``."""
    return F.nullif(F.try_element_at(fields, F.lit(position)), F.lit("\\N"))


# Field separator of a delimited text table that declares none (Ctrl-A).
DEFAULT_FIELD_SEPARATOR = "\x01"


def delimited_scan(
    spark: SparkSession, path: str, schema: str | StructType, sep: str = DEFAULT_FIELD_SEPARATOR
) -> DataFrame:
    """Read headerless delimited text files by position, the way a text table does.

    Unlike CSV: quotes are ordinary characters, ``\\N`` is NULL, a missing field is
    NULL, extra fields are dropped, an empty string field stays empty, and a value
    that does not parse as its column's type (an empty one included) is NULL.
    Integer columns accept only an optional minus sign and ASCII digits.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    fields = delimited_fields(F.col("value"), sep)
    cols = []
    for i, f in enumerate(struct.fields, start=1):
        raw = delimited_field(fields, i)
        if isinstance(f.dataType, StringType):
            typed = raw
        elif isinstance(f.dataType, (IntegerType, LongType, ShortType, ByteType)):
            typed = F.when(raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast(f.dataType))
        else:
            typed = raw.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
    return text_scan(spark, path).select(*cols)


def inline_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A table from literal rows (for small lookup tables and examples)."""
    return spark.createDataFrame(rows, schema)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, including names with dots such as ``pm2.5``."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store).

    Creating a file-source DataFrame lists the path without reading data and
    fails with ``PATH_NOT_FOUND`` when it is missing.
    """
    try:
        spark.read.format("text").load(path)
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
