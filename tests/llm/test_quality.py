"""Text statistics against plain Python, and rules learned from labels."""

import random
import re

from pyspark.sql import functions as F

from tablelens.llm.quality import FEATURES, document_quality, drop_poor_documents, judge, learn_rules, text_statistics, verdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_statistics_match_plain_python(spark):
    pick = random.Random(4)
    texts = [None, "", " \t\n\x0b\x0c\r", "one", "a b c d e a b c d e", "a a a a a a a", "a b c d e f a b c d e f g h", "x\n x\nx\n\n\nx\n \n", "<|>#é 😀 𝔸$"]
    texts += ["".join(pick.choice(["a", "b", "c", " ", " ", "\n", "#", "é "]) for _ in range(pick.randint(5, 400))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in enumerate(texts)], "doc_id long, text string, w string, poor int")
    got = {r["id"]: tuple(r)[1:] for r in text_statistics(docs, "doc_id", "text").select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: expected_counts(t) for i, t in enumerate(texts)}


def test_rules_find_a_planted_conjunction(spark):
    pick = random.Random(6)
    rows = []
    for i in range(1500):
        x = {name: pick.random() for name in FEATURES}
        poor = int(x["word_length"] > 0.7 and x["capital_share"] <= 0.4)
        rows.append((*x.values(), poor, i % 3 // 2))
    labelled = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in FEATURES) + ", poor int, fold int")
    rules = learn_rules(labelled)
    judged = labelled.withColumn("kept", verdict(rules))
    assert {c.feature for c in rules[0]} == {"word_length", "capital_share"}
    assert judged.where("kept AND poor = 1").count() < 0.15 * judged.where("poor = 1").count()
    assert judged.where("NOT kept AND poor = 0").count() < 0.01 * judged.where("poor = 0").count()
    assert learn_rules(labelled.where("false")) == learn_rules(labelled.where("poor = 0")) == []


def test_odd_tables(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "labels"))
    judged = judge(docs, labels, "doc_id", "text")
    assert judged.where("kept IS NULL OR (kept AND base_failed)").count() == 0
    assert judged.count() == docs.count()
    assert judge(docs.where("false"), labels, "doc_id", "text").count() == 0
    assert judge(docs.limit(50), labels.where("false"), "doc_id", "text").where("kept = base_failed").count() == 0


def test_query_rejects_poor_and_keeps_good_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    out = document_quality(spark, data_dir)
    assert out.where("base_failed != (n_words < 10 OR 100 * n_repeat_words > 20 * n_words)").count() == 0
    known = out.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").where("NOT base_failed")
    r = known.agg(F.avg(F.expr("CASE WHEN quality = 1 THEN int(kept) END")), F.avg(F.expr("CASE WHEN quality = 0 THEN int(kept) END"))).first()
    assert r[0] > 0.99 and r[1] < 0.2
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = drop_poor_documents(spark, docs, data_dir)
    assert kept.columns == docs.columns and kept.count() == out.where("kept").count()
