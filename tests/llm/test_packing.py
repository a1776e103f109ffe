"""Token ids against the library, and packings that hold every piece once."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablelens.llm.packing import pack_texts, packed_documents, plan_sequences
from tablelens.llm.token_ids import encoded_texts, vocabulary_path

ODD = [
    None, "", " ", "Don't stop, DON'T!", "x" * 30_000, "à J̌, İstanbul ΑΣ. ΣΑΣ", "\x1c tab\x0bform\x0cfeed\x85next line\xa0nb",
    "a<|endoftext|>b <|startoftext|>", "...", "1,234.5 m² ½ 𝔸𝔹 漢字 한글 한", "K Å ﬁ", "we're it's.", "é, é é. É", "word. word, WORD! word?!",
]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_word_ids_equal_those_of_whole_texts(sf0001):
    import pyarrow.parquet as pq

    texts = ODD + pq.read_table(os.path.join(sf0001, "documents.parquet"))["text"].to_pylist()
    got = [ids.tolist() for ids in encoded_texts(pa.array(texts), vocabulary_path())]
    assert got == library_ids(texts)


def test_every_letter_before_punctuation():
    letters = [chr(c) for c in range(0x80, 0x20000) if chr(c).isalpha()]
    texts = [" ".join(f"a{c}{mark} {c}b{c}, {c}" for c in letters[at : at + 500]) for at in range(0, len(letters), 500) for mark in ",."]
    got = [ids.tolist() for ids in encoded_texts(pa.array(texts), vocabulary_path())]
    assert got == library_ids(texts)


def test_plans_are_tight_and_complete():
    pick = random.Random(8)
    for trial in range(60):
        capacity = pick.choice([10, 64, 300])
        counts = Counter(pick.randint(1, capacity) for _ in range(pick.randint(0, 400)))
        if trial % 3 == 0 and counts:
            counts[pick.choice(list(counts))] += 500
        plans = plan_sequences(counts, capacity)
        packed = Counter()
        for alike, inside in plans:
            assert alike > 0 and sum(inside) <= capacity
            for n in inside:
                packed[n] += alike
        assert packed == +counts
        sequences, tokens = sum(a for a, _ in plans), sum(n * c for n, c in counts.items())
        assert sequences <= 11 / 9 * max(-(-tokens // capacity), sum(c for n, c in counts.items() if 2 * n > capacity)) + 1



def check_places(rows, capacity):
    inside = defaultdict(list)
    for r in rows:
        inside[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in inside.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(inside)


def test_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(3, ODD[3]), (None, "no id"), (None, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, length int, salt string")
    got = pack_texts(docs, "doc_id", "text", vocabulary_path(), capacity=50).collect()
    check_places(got, 50)
    expected = Counter()
    for (i, _), ids in zip(rows, library_ids([t for _, t in rows])):
        for piece, at in enumerate(range(0, len(ids), 50)):
            part = ids[at : at + 50]
            expected[i, piece, at, len(part), zlib.crc32(np.array(part, "<u4"))] += 1
    assert Counter((r["id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == expected
    assert pack_texts(docs.where("false"), "doc_id", "text", vocabulary_path()).count() == 0


def test_query_fills_its_sequences(spark, sf001):
    got = packed_documents(spark, sf001).collect()
    assert len({r["doc_id"] for r in got}) == 1000
    sequences = check_places(got, 4096)
    assert sequences <= 1.01 * sum(r["length"] for r in got) / 4096 + 1
