"""Vocabularies of text files: which words are new, shared, or found in one file only.

The distinct words of each file are saved once. Files are then compared through that table,
without rereading text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.text import words
from tablelens.operators.prefix import prefix_sums
from tablelens.plans.text import text_lines
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import stage


def file_words(lines: DataFrame) -> DataFrame:
    """The distinct words of each file. A null ``word`` stands for lines without words, so every
    file has a row."""
    return lines.select("file_name", F.explode_outer(words("value")).alias("word")).distinct()


def vocabulary_growth(vocabulary: DataFrame) -> DataFrame:
    """Per file of a ``file_words`` table, in order of names: ``n_words``, ``n_new`` (in no earlier
    file), ``n_only`` (in no other file) and ``n_so_far`` (in this and all earlier files).

    A word belongs to the first file that has it, so each count is one aggregation.
    """
    first = vocabulary.where("word IS NOT NULL").groupBy("word").agg(F.min("file_name").alias("file_name"), F.count("*").alias("files"))
    new = first.groupBy("file_name").agg(F.count("*").alias("n_new"), F.count_if(F.col("files") == 1).alias("n_only"))
    counts = (
        vocabulary.groupBy("file_name").agg(F.count("word").alias("n_words")).join(new, "file_name", "left").fillna(0, ["n_new", "n_only"])
    )
    return prefix_sums(counts, "file_name", ["n_new"]).select("file_name", "n_words", "n_new", "n_only", F.col("cum_n_new").alias("n_so_far"))


def shared_words(vocabulary: DataFrame, some: list[str], others: list[str]) -> DataFrame:
    """Words of a ``file_words`` table by where they occur: ``side`` is ``some``, ``others`` or ``both``."""
    inside = [F.max(F.col("file_name").isin(names)).alias(side) for side, names in (("some", some), ("others", others))]
    found = vocabulary.where(F.col("word").isNotNull() & F.col("file_name").isin(some + others)).groupBy("word").agg(*inside)
    side = F.when(F.col("some") & F.col("others"), "both").when(F.col("some"), "some").otherwise("others")
    return found.select("word", side.alias("side"))


def vocabulary_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the distinct words of each text file and report how the vocabulary grows."""
    saved = stage(spark, file_words(text_lines(spark, data_dir)), new_scratch_dir(spark, "file_words"))
    return vocabulary_growth(saved)
