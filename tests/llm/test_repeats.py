"""Repeated byte strings: suffix arrays and the whole removal against brute force."""

import hashlib
import random

import numpy as np

from tablelens.llm import repeats
from tablelens.llm.repeats import cut_repeats, longer_grams, repeated_passages
from tablelens.llm.suffix_array import permuted_common_prefixes, suffix_array


def _common(a, b) -> int:
    n = 0
    while n < min(len(a), len(b)) and a[n] == b[n]:
        n += 1
    return n


def test_suffix_array_and_prefixes_match_plain_sorting():
    pick = random.Random(1)
    for _ in range(400):
        symbols = pick.choice([1, 2, 3, 5, 200])
        body = [pick.randint(1, symbols) for _ in range(pick.randint(1, 50))] * pick.randint(1, 3)
        text = np.array([*body, 0], np.uint8)
        plain = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        order = suffix_array(text)
        assert order.tolist() == plain
        shared, before = permuted_common_prefixes(text, order)
        for i, j in zip(plain[1:], plain):
            assert before[i] == j and shared[i] == _common(text[i:].tolist(), text[j:].tolist())


def marked(texts: list[bytes], span: int) -> list[np.ndarray]:
    """For each text, which bytes a repeated string covers."""
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - span + 1):
            seen[t[i : i + span]] = seen.get(t[i : i + span], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - span + 1):
            if seen[t[i : i + span]] > 1:
                gone[i : i + span] = True
        out.append(gone)
    return out


def brute_force(texts: list[bytes], span: int) -> list[bytes]:
    return [np.frombuffer(t, np.uint8)[~gone].tobytes() for t, gone in zip(texts, marked(texts, span))]


def runs_cut(texts: list[bytes], span: int) -> list[int]:
    return [int(np.diff(gone.astype(int), prepend=0).clip(0).sum()) for gone in marked(texts, span)]


def test_longer_grams_cover_each_window_once():
    for span, gram in ((400, 64), (100, 64), (100, 99), (80, 73)):
        for starts in range(1, span - gram + 2):
            for at in range(starts - 1, span - gram + 1):
                parts = longer_grams(starts, at, gram, span)
                assert [w for _, low, n, *_ in parts for w in range(low, low + n)] == list(range(starts))
                for _, low, n, place, length in parts:
                    assert gram < length <= span and n - 1 <= place and place + length <= span


def test_removal_matches_brute_force(spark):
    pick = random.Random(7)
    words = ["alpha", "beta", "gamma", "déjà", "vu", "\x00", "\x01", "\n"]
    passage = [" ".join(pick.choices(words, k=n)) for n in (20, 40, 90, 200)]
    texts = [None, "", "short", "a" * 300, "ab" * 90, "a" * 80, "a" * 79]
    for _ in range(60):
        parts = [" ".join(pick.choices(words, k=pick.randint(0, 30))) for _ in range(3)]
        texts.append(parts[0] + pick.choice(passage) + parts[1] + pick.choice(passage)[pick.randint(0, 60) :] + parts[2])
    texts += texts[-3:]
    rows = [(i if i else None, t, "x", 1) for i, t in enumerate(texts)]
    # "kept" and "ranges" also name columns of the result or of steps on the way
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, ranges int")
    got = {r["id"]: r for r in cut_repeats(docs, "doc_id", "text", span=80).collect()}
    expected = brute_force([(t or "").encode() for t in texts], 80)
    assert len(got) == len(texts)
    for (i, t, *_), kept in zip(rows, expected):
        assert bytes(got[i]["kept"]) == kept
        assert got[i]["n_bytes"] == len((t or "").encode())
        assert sum(r["b"] - r["a"] for r in got[i]["removed"]) == got[i]["n_bytes"] - len(kept)


def test_a_phrase_in_many_surroundings_is_not_compared_in_one_task(spark, monkeypatch):
    pick = random.Random(8)

    def noise(n):
        return "".join(pick.choices("abcdefghij é", k=n))

    phrase, ends = noise(75), [noise(30) for _ in range(5)]
    texts = [noise(pick.randint(20, 60)) + pick.choice(ends) + phrase + pick.choice(ends) + noise(40) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeats, "GROUP_BYTES", 2_000)
    sizes = spark.sparkContext.accumulator(0)
    compare = repeats._compare_examples

    def counted(batches, span):
        def seen():
            for batch in batches:
                largest = batch.groupby("anchor")["content"].agg(lambda c: sum(map(len, c))).max()
                sizes.add(int(largest > 2_000))
                yield batch

        return compare(seen(), span)

    monkeypatch.setattr(repeats, "_compare_examples", counted)
    got = {r["id"]: bytes(r["kept"]) for r in cut_repeats(docs, "doc_id", "text", span=100).collect()}
    expected = brute_force([t.encode() for t in texts], 100)
    assert [got[i] for i in range(len(texts))] == expected
    assert sum(map(len, expected)) < sum(len(t.encode()) for t in texts)
    assert sizes.value == 0


def test_repeated_rows_and_empty_tables(spark):
    text = "".join(chr(97 + i % 26) + str(i) for i in range(200))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text[::-1])], "doc_id long, text string")
    got = sorted((r["id"], len(r["kept"])) for r in cut_repeats(docs, "doc_id", "text").collect())
    assert got == [(1, 0), (1, 0), (2, len(text))]
    assert cut_repeats(docs.where("false"), "doc_id", "text").count() == 0


def test_query_over_documents(spark, sf0001):
    out = repeated_passages(spark, sf0001)
    assert out.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "has_repeats"]
    texts = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    kept = dict(zip((i for i, _ in texts), brute_force([t for _, t in texts], 400)))
    got = {r["doc_id"]: r for r in out.collect()}
    assert {i: r["n_bytes"] - r["n_removed"] for i, r in got.items()} == {i: len(k) for i, k in kept.items()}
    assert {i: r["kept_sha256"] for i, r in got.items()} == {i: hashlib.sha256(k).hexdigest() for i, k in kept.items()}
    assert {i: r["n_spans"] for i, r in got.items()} == dict(zip((i for i, _ in texts), runs_cut([t for _, t in texts], 400)))
    assert all(r["has_repeats"] == (r["n_removed"] > 0) for r in got.values())
