"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into pieces. Two tokens are linked where their bytes
overlap, and places where both have a cut bound groups of tokens that cover the same bytes.
A pair of token ids is as good as the number of documents that hold it linked.

Workers do this with Arrow tables. The ids of all texts are flattened with the index of their
text, a running sum of token sizes gives each token's end, and a full join of both tables on
text and end gives every cut: between two cuts lies one token of each side, so each cut is one
link. Workers count pairs for a block of texts at a time; Spark adds the counts up and brings
each block the totals of its own pairs.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.staging import staged
from tablelens.llm.token_ids import vocabulary_path
from tablelens.sources.feeds import read_table

#: Bytes of text aligned at once, and bytes whose pairs are counted together.
CHUNK_BYTES = 1_000_000
BLOCK_BYTES = 16_000_000
#: Splits a text before pairs of bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, the other bytes in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class _ByteTokenizer:
    """Byte-level merges from a tokenizer's JSON file; special tokens in texts are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        special = {t["content"] for t in saved["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(map(letters.get, t)): i for t, i in saved["model"]["vocab"].items() if t not in special}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class _PieceTokenizer:
    """A SentencePiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.pieces = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.model.id_to_piece, ids))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class _Side:
    """One tokenizer with the bytes of its tokens as Arrow columns."""

    def __init__(self, tokenizer: _ByteTokenizer | _PieceTokenizer):
        self.encode = tokenizer.encode
        self.pieces = pa.array(tokenizer.pieces, pa.binary())
        self.sizes = pc.binary_length(self.pieces).cast(pa.int64())

    def tokens(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self.encode(texts), pa.list_(pa.int32()))

    def spells(self, tokens: pa.ListArray, texts: list[str]) -> np.ndarray:
        """Whether the bytes of each list of tokens are a space and the text."""
        joined = pc.take(self.pieces, tokens.flatten())
        data = memoryview(joined.buffers()[2] or b"").cast("B")
        at = np.frombuffer(joined.buffers()[1], np.int32)[tokens.offsets.to_numpy()].tolist() if len(joined) else [0] * (len(texts) + 1)
        return np.array([data[a:b] == (" " + text).encode() for a, b, text in zip(at, at[1:], texts)], bool)

    def ends(self, tokens: pa.ListArray, name: str) -> pa.Table:
        """Each token's text (``doc``), the place in it where the token ends, and its id."""
        ids, doc = tokens.flatten(), pc.list_parent_indices(tokens)
        total = pc.cumulative_sum(pc.take(self.sizes, ids))
        before = np.append(0, total.to_numpy())[tokens.offsets.to_numpy()[:-1]]
        return pa.table({"doc": doc, "end": pc.subtract(total, pc.take(pa.array(before), doc)), name: ids})


def _joined_groups(ids: pa.Array, closes: pa.Array) -> pa.Array:
    """The ids of each group in decimal with commas; ``closes`` marks the last of a group."""
    bounds = np.append(0, np.flatnonzero(closes.to_numpy(zero_copy_only=False)) + 1)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids.cast(pa.string())), ",")


def _offsets(doc: np.ndarray, n: int) -> np.ndarray:
    """Where the rows of each of ``n`` texts start and end in the ascending ``doc``."""
    return np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)


class Aligner:
    """Aligns a byte-level tokenizer (A) with a SentencePiece model (B)."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.a, self.b = _Side(_ByteTokenizer(bytes_path)), _Side(_PieceTokenizer(pieces_path))
        self.width = len(self.b.pieces)

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """Counts, digest of the groups, and linked pairs with their number, per text.

        A pair is ``a * width + b``. Texts that are empty, or that a tokenizer doesn't spell
        byte for byte, have no tokens.
        """
        a, b = self.a.tokens(texts), self.b.tokens(texts)
        exact = self.a.spells(a, texts) & self.b.spells(b, texts) & np.array([t != "" for t in texts], bool)
        rows = np.flatnonzero(exact)
        n = len(rows)
        a, b = (pa.concat_arrays([x.filter(pa.array(exact))]) for x in (a, b))
        cuts = (
            self.a.ends(a, "a").join(self.b.ends(b, "b"), ["doc", "end"], join_type="full outer", use_threads=False)
            .sort_by([("doc", "ascending"), ("end", "ascending")]).combine_chunks()
        )
        doc, ends_a, ends_b = (cuts[c].combine_chunks() for c in ("doc", "a", "b"))
        in_a, in_b = ends_a.is_valid(), ends_b.is_valid()
        both = pc.and_(in_a, in_b)
        groups = pc.binary_join_element_wise(
            _joined_groups(ends_a.drop_null(), both.filter(in_a)), _joined_groups(ends_b.drop_null(), both.filter(in_b)), "|"
        )
        of_group = _offsets(doc.filter(both).to_numpy(), n)
        spelled = pc.binary_join(pa.ListArray.from_arrays(pa.array(of_group), groups), ";")
        pair = pc.add(pc.multiply(pc.fill_null_backward(ends_a), self.width), pc.fill_null_backward(ends_b))
        pairs = pa.table({"doc": doc, "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
        of_pair = np.zeros(len(texts) + 1, np.int32)
        of_pair[rows + 1] = np.diff(_offsets(pairs["doc"].to_numpy(), n))
        of_pair = pa.array(np.cumsum(of_pair, dtype=np.int32))

        def spread(values: np.ndarray) -> pa.Array:
            out = np.zeros(len(texts), np.int64)
            out[rows] = values
            return pa.array(out)

        digests = np.full(len(texts), "", object)
        digests[rows] = [hashlib.sha256(s.encode()).hexdigest() for s in spelled.to_pylist()]
        return {
            "n_a": spread(a.value_lengths().to_numpy()),
            "n_b": spread(b.value_lengths().to_numpy()),
            "n_groups": spread(np.diff(of_group)),
            "n_links": spread(np.diff(_offsets(doc.to_numpy(), n))),
            "groups_sha256": pa.array(digests, pa.string()),
            "pairs": pa.ListArray.from_arrays(of_pair, pairs["pair"].combine_chunks().cast(pa.int32())),
            "times": pa.ListArray.from_arrays(of_pair, pairs["count_all"].combine_chunks().cast(pa.int32())),
        }


@functools.cache
def _aligner(bytes_path: str, pieces_path: str) -> Aligner:
    return Aligner(bytes_path, pieces_path)


_LISTS = [("pairs", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))]
_ALIGNED = pa.schema(
    [("block", pa.int64()), ("id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("groups_sha256", pa.string())]
    + [*_LISTS, ("pair", pa.int32()), ("documents", pa.int64())]
)
_ALIGNED_DDL = (
    "block long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<int>, times array<int>, pair int, documents long"
)


def _rows(columns: dict[str, pa.Array], block: int) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    columns = columns | {"block": pa.array(np.full(n, block))}
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in _ALIGNED], schema=_ALIGNED)


def _pair_counts(tables: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(tables).group_by("pair", use_threads=False).aggregate([("documents", "sum")]).rename_columns(["pair", "documents"])


def _align_texts(batches: Iterator[pa.RecordBatch], paths: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """A row per text and, after each block, a row per pair in it with its number of texts."""
    aligner = _aligner(*paths)
    block, size, held = TaskContext.get().partitionId() << 32, 0, []

    def counted() -> pa.RecordBatch:
        return _rows({c: held[0][c].combine_chunks() for c in ("pair", "documents")}, block)

    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        sizes, at = np.cumsum(pc.binary_length(texts).to_numpy()), 0
        while at < len(texts):
            done = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, "right")))
            found = aligner.align(texts.slice(at, to - at).to_pylist())
            yield _rows({"id": batch.column(0).slice(at, to - at), **found}, block)
            pairs = found["pairs"].flatten()
            held = [_pair_counts([*held, pa.table({"pair": pairs, "documents": pa.array(np.ones(len(pairs), np.int64))})])]
            size += sizes[to - 1] - done
            at = to
            if size >= BLOCK_BYTES:
                yield counted()
                block, size, held = block + 1, 0, []
    if held:
        yield counted()


_SCORED = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _score_links(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Sum up the totals of the pairs in each text of a block."""
    totals = totals.sort_by("pair")
    pairs, times = (texts[c].combine_chunks() for c in ("pairs", "times"))
    of = np.searchsorted(totals["pair"].to_numpy(), pairs.flatten().to_numpy())
    bounds = np.append(0, np.cumsum(pairs.value_lengths().to_numpy()))

    def summed(name: str) -> np.ndarray:
        running = np.append(0, np.cumsum(times.flatten().to_numpy() * totals[name].to_numpy()[of]))
        return np.diff(running[bounds])

    columns = {"n_best": summed("best"), "count_sum": summed("total")}
    return pa.table({c: columns.get(c, texts[c] if c in texts.column_names else None) for c in (f.split()[0] for f in _SCORED.split(", "))})


def align_tokenizers(docs: DataFrame, id_col: str, text_col: str, bytes_path: str, pieces_path: str) -> DataFrame:
    """Align two tokenizers over every text: one row per row of ``docs``.

    ``n_a``, ``n_b``: tokens of the byte-level tokenizer at ``bytes_path``, which gets a space before
    the text, and of the SentencePiece model at ``pieces_path``. ``n_groups``, ``n_links``: groups and
    links. ``count_sum``: over all links, how many rows hold their pair of ids linked; ``n_best``:
    links whose pair has the most rows of all pairs of its first id. ``groups_sha256``: digest of
    the ids by group, ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that a tokenizer does not spell byte for byte, have zeros
    and an empty digest. Ids may be null or repeat. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    aligned = staged(rows.mapInArrow(functools.partial(_align_texts, paths=(bytes_path, pieces_path)), _ALIGNED_DDL), "aligned")
    pairs = aligned.where("pair is not null").select(F.col("block").alias("of_block"), "pair", "documents")
    width = F.lit(_aligner(bytes_path, pieces_path).width)
    totals = staged(pairs.groupBy("pair").agg(F.sum("documents").alias("total")).withColumn("a", F.floor(F.col("pair") / width)), "pair-totals")
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    best = (F.col("total") == F.col("most")).cast("long").alias("best")
    known = pairs.join(totals.join(most, "a").select("pair", "total", best), "pair").select("of_block", "pair", "total", "best")
    texts = aligned.where("pair is null").select("block", "id", *_COUNTS, "groups_sha256", "pairs", "times")
    return texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_score_links, _SCORED)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece vocabulary align over all documents."""
    docs = read_table(spark, data_dir, "documents")
    paths = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    return align_tokenizers(docs, "doc_id", "text", *paths).withColumnRenamed("id", "doc_id")
