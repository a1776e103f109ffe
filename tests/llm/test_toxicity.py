"""Held-out accuracy, and a pair of terms that only counts together."""

import random

import numpy as np
import pyarrow as pa

from tablelens.llm.toxicity import document_toxicity, fit, fit_model, score_texts, text_terms


def test_pairs_that_no_sum_of_weights_separates():
    # made-up stand-ins: an insult is toxic only next to the name of a group
    pick = random.Random(2)
    texts, toxic = [], []
    for _ in range(3000):
        insult, group = pick.random() < 0.5, pick.random() < 0.5
        words = pick.choices([f"w{chr(97 + k)}" for k in range(20)], k=8) + ["grumble"] * insult + ["martians"] * group
        pick.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(float(insult != group))  # exclusive or: no linear model passes 75 %
    rows, terms = text_terms(pa.array(texts))
    labels = np.array(toxic)
    # neither term alone says anything, so they must be chosen as a pair
    model = fit(2000, rows[rows < 2000], terms[rows < 2000], labels[:2000])
    scores = model.score(3000, *text_terms(pa.array(texts), model.terms))
    assert ((scores[2000:] > 0.5) == labels[2000:]).mean() > 0.97


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "you clown"), (3, "fine words"), (3, "fine words")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, 0), (2, None), (99, 1)], "doc_id long, toxic int")
    for known in (labels, labels.where("false")):
        model = fit_model(docs, known, "doc_id", "text")
        got = score_texts(docs, "doc_id", "text", model).collect()
        assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    assert score_texts(docs.where("false"), "doc_id", "text", model).count() == 0


def test_query_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    got = document_toxicity(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    known = got.join(labels, "doc_id").where("held_out").toPandas()
    caught = known[known.predicted == 1]
    assert len(known) > 1000
    assert (caught.toxic == 1).mean() > 0.95
    assert (known[known.toxic == 1].predicted == 1).mean() > 0.8
