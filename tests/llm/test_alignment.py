"""Alignments of token ids against plain Python."""

import hashlib
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablelens.llm import alignment
from tablelens.llm.alignment import align_tokenizers, aligned_documents
from tablelens.llm.token_ids import vocabulary_path

PATHS = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
ODD = [
    None, "", " ", "  two  spaces ", "plain words, twice. plain words, twice.", "▁ is no space", "<s> </s> <|endoftext|> <0x41>",
    "tab\tnew\n\nline\r\x00\x1c", "à J̌ é ﬁ ½ m²", "漢字かな 한글 𝔸𝔹 😀😀", "x" * 5000, "don't WE'RE 12345", "١٢٣ ড় ढ़",
]


def expected(texts):
    """Token by token and pair by pair."""
    byte_level, pieces = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    byte_level.encode_special_tokens = True
    letters = alignment._byte_letters()
    links, rows = [], []
    for text in texts:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        bytes_a = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
        names = [pieces.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(s[3:5], 16)]) if pieces.is_byte(i) else s.replace("▁", " ").encode() for i, s in zip(b, names)]
        own, groups = [], []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            i = j = at_a = at_b = 0
            group = [], []
            while i < len(a):
                own.append((a[i], b[j]))
                end_a, end_b = at_a + len(bytes_a[i]), at_b + len(bytes_b[j])
                if end_a <= end_b:
                    group[0].append(a[i])
                    i, at_a = i + 1, end_a
                if end_b <= end_a:
                    group[1].append(b[j])
                    j, at_b = j + 1, end_b
                if at_a == at_b:
                    groups.append("|".join(",".join(map(str, g)) for g in group))
                    group = [], []
        else:
            a = b = []
        links.append(own)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append([len(a), len(b), len(groups), len(own), digest])
    totals = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (a, _), n in totals.items():
        most[a] = max(most[a], n)
    return [
        (*row[:4], sum(totals[p] == most[p[0]] for p in own), sum(totals[p] for p in own), row[4]) for own, row in zip(links, rows)
    ]


def test_odd_rows(spark):
    texts = [*ODD, ODD[4], "plain", "a long text goes on. " * 60_000]
    ids = [*range(len(ODD)), 4, None, -5]
    docs = spark.createDataFrame([(i, t, 3, 4, "x") for i, t in zip(ids, texts)], "key long, text string, id int, block int, pair string")
    got = [tuple(r) for r in align_tokenizers(docs, "key", "text", *PATHS).collect()]
    assert sorted(got, key=str) == sorted(((i, *e) for i, e in zip(ids, expected(texts))), key=str)
    assert align_tokenizers(docs.where("false"), "key", "text", *PATHS).count() == 0


def test_query(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "documents.parquet"))
    ids, texts = table["doc_id"].to_pylist(), table["text"].to_pylist()
    got = [tuple(r) for r in aligned_documents(spark, sf0001).collect()]
    assert sorted(got) == sorted((i, *e) for i, e in zip(ids, expected(texts)))
