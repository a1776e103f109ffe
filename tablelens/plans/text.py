"""Word counts and line statistics over plain-text lines (``text_lines``).

Tokenising is a column expression (``regexp_extract_all`` or ``split``) exploded
into rows, so it runs in generated JVM code. Counting is a ``groupBy`` with
map-side partial counts: a word occurring in a third of all lines is pre-counted
in every task and only one row per task reaches the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.text import (
    TUPLE_LINE_PATTERN,
    is_blank,
    parse_python_tuple_text,
    python_tuple_repr,
    space_count,
    space_tokens,
    word_count,
    words,
)
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import new_database, save_table
from tablelens.sources.feeds import read_table, table_path
from tablelens.sources.files import part_files_scan, text_scan, text_sink


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def read_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Lines as a ``value`` column, from text files or from a table with ``value``."""
    if fmt == "text":
        return text_scan(spark, path)
    return spark.read.format(fmt).load(path).select("value")


# ---------------------------------------------------------------- tokens


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lower-case word occurrence, with its position in the line from 1."""
    return text_lines(spark, data_dir).select(
        "file_name", "line_no", F.posexplode(words("value")).alias("pos", "word")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


def space_tokens_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space token (empty ones included), position from 1."""
    return text_lines(spark, data_dir).select(
        "file_name", "line_no", F.posexplode(space_tokens("value")).alias("pos", "token")
    ).withColumn("pos", (F.col("pos") + 1).cast("int"))


SPACE_TOKENS_SQL = """
SELECT file_name, line_no, pos::INT AS pos, l[pos] AS token FROM (
  SELECT file_name, line_no, l, generate_subscripts(l, 1) AS pos
  FROM (SELECT file_name, line_no, string_split(value, ' ') AS l FROM text_lines))
"""


def word_frequency(lines: DataFrame) -> DataFrame:
    """Frequency of each lower-case word, most frequent first (ties by word)."""
    return (
        lines.select(F.explode(words("value")).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "word")
    )


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each lower-case word over all lines, most frequent first."""
    return word_frequency(text_lines(spark, data_dir))


def raw_token_frequency(lines: DataFrame) -> DataFrame:
    """Frequency of each single-space token exactly as written."""
    return (
        lines.select(F.explode(space_tokens("value")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


RAW_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS n FROM (SELECT unnest(string_split(value, ' ')) AS token FROM text_lines) GROUP BY token
"""


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct lower-case words (code points compared as they are)."""
    return (
        text_lines(spark, data_dir)
        .select(F.explode(words("value")).alias("word"))
        .agg(F.count_distinct("word").alias("n_words"))
    )


def vocabulary_size_approx(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct-word count with a HyperLogLog++ sketch.

    ``rsd`` is the sketch's relative standard deviation; 0.02 keeps the error well
    inside 10% while each task holds only a few kilobytes of sketch.
    """
    return (
        text_lines(spark, data_dir)
        .select(F.explode(words("value")).alias("word"))
        .agg(F.approx_count_distinct("word", rsd).alias("n_words_approx"))
    )


def line_stats(lines: DataFrame) -> DataFrame:
    """Lines, empty lines, blank lines, words and space tokens, in one pass."""
    v = F.col("value")
    return lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(v == "").alias("n_empty"),
        F.count_if(is_blank(v)).alias("n_blank"),
        F.coalesce(F.sum(word_count(v)), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.sum(space_count(v) + 1), F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def text_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, empty, blank, word and space-token counts over all lines."""
    return line_stats(text_lines(spark, data_dir))


# ---------------------------------------------------------------- jobs


def run_word_count(spark: SparkSession, src: str, dst: str, fmt: str = "text") -> int:
    """Count words in the lines at ``src`` and save ``('word', n)`` lines to ``dst``.

    The saved lines follow the frequency order (most frequent first). ``dst`` must
    not exist; the job fails rather than overwrite it. Returns the number of
    distinct words, counted from the saved output (one line per word), so the
    input is read only once.
    """
    freq = word_frequency(read_lines(spark, src, fmt))
    text_sink(freq.select(python_tuple_repr(F.col("word"), F.col("n")).alias("value")), dst)
    return spark.read.text(dst).count()


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read every part file of a word-count output folder as (word, n) rows."""
    lines = part_files_scan(spark, path, "text")
    return lines.select(
        F.regexp_extract("value", TUPLE_LINE_PATTERN, 1).alias("word"),
        F.regexp_extract("value", TUPLE_LINE_PATTERN, 2).cast("bigint").alias("n"),
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count over ``text_lines`` into a new folder; return its counts."""
    out = new_scratch_dir(spark, "word_count")
    run_word_count(spark, table_path(data_dir, "text_lines"), out, fmt="parquet")
    return read_word_counts(spark, out).orderBy(F.desc("n"), "word")


def word_count_output_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts read back from all part files that the word count job saved."""
    out = new_scratch_dir(spark, "word_count")
    run_word_count(spark, table_path(data_dir, "text_lines"), out, fmt="parquet")
    return read_word_counts(spark, out)


def run_raw_word_count(spark: SparkSession, src: str, dst: str, fmt: str = "text") -> None:
    """Count single-space tokens as written and save ``('token', n)`` lines to ``dst``."""
    counts = raw_token_frequency(read_lines(spark, src, fmt))
    text_sink(counts.select(python_tuple_repr(F.col("token"), F.col("n")).alias("value")), dst)


def read_raw_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw word-count output folder back as (token, n) rows."""
    return part_files_scan(spark, path, "text").select(
        parse_python_tuple_text(F.col("value")).alias("token"),
        F.regexp_extract("value", r", (-?[0-9]+)\)\z", 1).cast("bigint").alias("n"),
    )


def raw_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw space tokens over ``text_lines``, save them, return the saved counts."""
    out = new_scratch_dir(spark, "raw_word_count")
    run_raw_word_count(spark, table_path(data_dir, "text_lines"), out, fmt="parquet")
    return read_raw_token_counts(spark, out)


def text_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines that stand in several files, with the files and all occurrences.

    Occurrences are summed per line and file first, so a line that fills many files costs
    one row per file.
    """
    lines = read_table(spark, data_dir, "text_lines").select("file_name", F.regexp_replace("value", r"\r\z", "").alias("line"))
    per_file = lines.where(F.col("line").rlike(r"[^ \t\r]")).groupBy("line", "file_name").agg(F.count("*").alias("n"))
    return per_file.groupBy("line").agg(F.count("*").alias("n_files"), F.sum("n").alias("n_lines")).where("n_files > 1")


TEXT_BOILERPLATE_LINES_SQL = """
WITH l AS (SELECT file_name, CASE WHEN value LIKE '%' || chr(13) THEN value[:-2] ELSE value END AS line FROM text_lines)
SELECT line, count(DISTINCT file_name) AS n_files, count(*) AS n_lines
FROM l WHERE regexp_matches(line, '[^ \\t\\r]') GROUP BY line HAVING n_files > 1
"""


def search_index(lines: DataFrame) -> DataFrame:
    """Per word and file: occurrences, files with the word, and the word's weight there.

    The weight is the count times the logarithm of the inverse share of files with the
    word, so a word found in every file weighs nothing.
    """
    per_file = lines.select("file_name", F.explode(words("value")).alias("word")).groupBy("word", "file_name").agg(F.count("*").alias("n"))
    per_word = per_file.groupBy("word").agg(F.count("*").alias("n_files"))
    files = lines.agg(F.count_distinct("file_name")).scalar()
    return per_file.join(per_word, "word").select("word", "file_name", "n", "n_files", (F.col("n") * F.ln(files / F.col("n_files"))).alias("weight"))


def text_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the search index of all text files as a table in word order; return the table.

    In word order, a search reads only the parts of files whose value range holds its words.
    The range is over word and file, so a word found everywhere spreads over several tasks.
    """
    table = f"{new_database(spark, 'text_search')}.word_index"
    index = search_index(read_table(spark, data_dir, "text_lines"))
    save_table(index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name"), table)
    return spark.table(table)
