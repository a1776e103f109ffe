"""Exact duplicates by progressive refinement: length, then prefix, then full content.

Texts are equal when they are identical after lower-casing A-Z. One pass groups the
documents by length and by a hash of the first characters. Only documents that share both
with another one have their full content hashed, and only documents that share that hash as
well meet in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.staging import staged
from tablelens.llm.texts import ascii_lower
from tablelens.sources.feeds import read_table

PREFIX_CHARS = 64
#: Bits in one of Spark's bitmaps.
BITMAP_BITS = 1 << 15
#: Bits set aside for each repeated key, so that few other keys share a bit with one.
BITS_PER_KEY = 16
#: The bound of what is broadcast: 32 MB of bitmaps, roomy up to 16 million repeated keys. Far
#: above that, more and more unique texts go through the next step too; results stay the same.
MAX_BITMAPS = 1 << 13
#: A group is large if it holds more than one in so many candidates; so there are fewer than this.
LARGE_GROUPS = 1000


def may_repeat(rows: DataFrame, key: Column, repeated: DataFrame) -> DataFrame:
    """``rows`` with ``again``, which is false only where ``key`` is surely not in ``repeated``.

    ``repeated`` has one column ``key`` of 64-bit hashes. They become bitmaps, as many as the
    number of keys asks for, which every task can hold. So no row moves.
    """
    repeated = staged(repeated, "repeated-keys")
    bits = BITMAP_BITS * min(MAX_BITMAPS, 1 + repeated.count() * BITS_PER_KEY // BITMAP_BITS)
    bit = F.pmod(F.col("key"), F.lit(bits))
    bitmaps = (
        repeated.select(bit.alias("bit")).groupBy(F.expr(f"bit DIV {BITMAP_BITS}").alias("bitmap_no"))
        .agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("bitmap"))
    )
    place = F.pmod(key, F.lit(bits))
    found = rows.withColumn("place", place).join(F.broadcast(bitmaps), F.expr(f"place DIV {BITMAP_BITS} = bitmap_no"), "left")
    byte = F.expr(f"int(conv(hex(substring(bitmap, int(place % {BITMAP_BITS} DIV 8) + 1, 1)), 16, 10))")
    again = F.coalesce(F.getbit(byte, (F.col("place") % 8).cast("int")) == 1, F.lit(False))
    return found.withColumn("again", again).drop("place", "bitmap_no", "bitmap")


def _with_candidates(rows: DataFrame) -> DataFrame:
    """``rows`` with ``again``: whether another row may have a ``text`` of equal length and prefix."""
    lowered = ascii_lower(F.col("text"))
    length, prefix = F.octet_length(lowered), F.xxhash64(F.substring(lowered, 1, PREFIX_CHARS))
    shared = rows.groupBy(length.alias("length"), prefix.alias("prefix")).count().where("count > 1")
    return may_repeat(rows, F.xxhash64(length, prefix), shared.select(F.xxhash64("length", "prefix").alias("key")))


def _join_groups(rows: DataFrame, large: DataFrame, small: DataFrame) -> DataFrame:
    """``rows`` with their group. The few large groups come to the rows, so that their many
    copies stay spread; the rows of small groups are dealt by digest."""
    of_small = rows.join(F.broadcast(large.select("digest")), "digest", "left_anti")
    return rows.join(F.broadcast(large), "digest").unionByName(of_small.join(small, "digest"))


def equal_texts(docs: DataFrame, id_col: str, text_col: str, all_digests: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Of equal texts the row with the largest id is kept; rows that repeat its id as well are
    marked alike. A null text is an empty one, and a null id is smaller than any other.
    ``digest`` is the SHA-256 of the lower-cased text; unless ``all_digests`` asks for it
    everywhere, it is null where length and prefix already prove that a text is unique. Such
    texts are not grouped in either case. Other columns of ``docs`` are ignored.
    """
    rows = _with_candidates(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    digest = F.sha2(ascii_lower(F.col("text")), 256)
    digest = digest if all_digests else F.when(F.col("again"), digest)
    rows = staged(rows.select("id", "again", digest.alias("digest")), "digests")
    candidates = rows.where("again")
    groups = candidates.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    large = F.col("group_size") * LARGE_GROUPS > F.lit(candidates.count())
    found = _join_groups(candidates, groups.where(large), groups.where(~large))
    kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    unique = rows.where("NOT again").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return found.select("id", "keep_id", "group_size", kept, "digest").unionByName(unique)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether the document stays."""
    found = equal_texts(read_table(spark, data_dir, "documents"), "doc_id", "text", all_digests=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts: one with the largest ``doc_id``.

    A null text is an empty one, and a null id is smaller than any other. Texts that are
    surely unique pass without a shuffle. The others are dealt by id and content, so a large
    group of copies spreads over all tasks. Columns of any name pass unchanged.
    """
    rows = _with_candidates(docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), "text"))
    rows = rows.withColumn("digest", F.when(F.col("again"), F.sha2(ascii_lower(F.col("text")), 256))).drop("again", "text")
    groups = staged(
        rows.where("digest IS NOT NULL").groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("n")), "equal-texts"
    )
    rows = may_repeat(rows, F.xxhash64("digest"), groups.where("n > 1").select(F.xxhash64("digest").alias("key")))
    keepers = groups.select("digest", F.col("keep_id").alias("id"))
    copies = rows.where("digest IS NOT NULL AND again").alias("copy")
    same = (F.col("copy.digest") == keepers["digest"]) & F.col("copy.id").eqNullSafe(keepers["id"])
    stay = copies.join(keepers, same, "left_semi").dropDuplicates(["id", "digest"])
    return rows.where("digest IS NULL OR NOT again").unionByName(stay).select("document.*")
