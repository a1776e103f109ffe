"""Groups of equal texts against plain Python."""

import hashlib
import string

from pyspark.sql import functions as F

from tablelens.llm import exact_dedup
from tablelens.llm.exact_dedup import drop_exact_duplicates, equal_texts, exact_duplicates, may_repeat

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected_groups(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    return {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items()
        for i in ids
    }


def test_odd_rows(spark):
    long = "x" * 200_000
    texts = ["Same Text", "same text", "SAME TEXT", "same texT ", "É", "é", "É", None, "", long, long.upper(), long + "y", "same prefix " * 9 + "a", "same prefix " * 9 + "b"]
    rows = list(enumerate(texts, 1))
    docs = spark.createDataFrame([(*r, "c", 5) for r in rows], "doc_id long, text string, digest string, length int")
    got = {tuple(r) for r in equal_texts(docs, "doc_id", "text", all_digests=True).collect()}
    assert got == expected_groups(rows)
    kept = drop_exact_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, _, _, stays, _ in expected_groups(rows) if stays)
    # what length and prefix already tell apart is not hashed
    assert {r["id"] for r in equal_texts(docs, "doc_id", "text").where("digest IS NULL").collect()} >= {4, 12}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (3, "A"), (None, "a"), (None, "b"), (None, "B")], "doc_id long, text string")
    assert sorted(map(tuple, drop_exact_duplicates(spark, docs, "").fillna(0).collect()))[-1] == (5, "a")
    assert drop_exact_duplicates(spark, docs, "").count() == 2
    got = equal_texts(docs, "doc_id", "text").collect()
    assert sorted((r["id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in got) == [
        (0, 0, 2, True), (0, 0, 2, True), (0, 5, 4, False), (3, 5, 4, False), (5, 5, 4, True), (5, 5, 4, True)
    ]
    assert equal_texts(docs.where("false"), "doc_id", "text").count() == 0
    assert drop_exact_duplicates(spark, docs.where("false"), "").count() == 0


def test_columns_of_any_name_pass_unchanged(spark):
    names = ["digest", "again", "id", "document", "place", "key", "_digest"]
    rows = [(1, "Same", *names), (2, "same", *names), (3, "other", *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    kept = drop_exact_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[1:]


def test_only_repeated_keys_are_marked(spark, monkeypatch):
    rows = spark.range(100_000).withColumn("hash", F.xxhash64("id"))
    repeated = rows.where("id % 10 = 3").select(F.col("hash").alias("key"))
    counts = dict(map(tuple, may_repeat(rows, F.col("hash"), repeated).where("again").groupBy(F.expr("id % 10 = 3")).count().collect()))
    assert counts[True] == 10_000 and counts[False] < 10_000
    # with too few bits, more rows go on, and none is lost
    monkeypatch.setattr(exact_dedup, "MAX_BITMAPS", 1)
    assert may_repeat(rows, F.col("hash"), repeated).where("again AND id % 10 = 3").count() == 10_000


def test_unique_texts_are_not_grouped(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "word " * i) for i in range(500)] + [(900, "word "), (901, "WORD ")], "doc_id long, text string")
    tables = {}
    write = exact_dedup.staged
    monkeypatch.setattr(exact_dedup, "staged", lambda df, label: tables.setdefault(label, write(df, label)))
    got = equal_texts(docs, "doc_id", "text", all_digests=True)
    assert got.where("digest IS NULL").count() == 0
    assert 3 <= tables["digests"].where("again").count() < 20


def test_query_over_documents(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert {tuple(r) for r in exact_duplicates(spark, sf001).collect()} == expected_groups(rows)
