"""Removal of byte strings that occur more than once anywhere in a corpus.

A byte is removed when a string of ``span`` bytes that covers it also starts at another
place, in the same document or another. Strings never cross documents.

1. Each text is cut into runs of window starts that share a content anchor. Equal windows
   have equal anchors, so only runs with a common anchor can hold them.
2. Runs with equal content are counted, not compared: each of their windows is repeated.
3. Where one anchor has runs of different content, one example of each goes to a shard.
   There a suffix array (induced sorting) and its permuted common prefixes show which
   windows are shared.
   An anchor with many contents would outgrow a shard. Its runs get longer keys first: a
   window holds half of its other bytes before or after the anchor.
4. The repeated starts go back to their documents, and the bytes they cover are cut.

Only narrow rows, examples and texts keyed by document are shuffled. Copies collapse
before they meet, so no suffix array grows with how often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tablelens.llm.anchors import GRAM, gram_hashes, window_runs
from tablelens.llm.staging import staged
from tablelens.llm.suffix_array import permuted_common_prefixes, suffix_array
from tablelens.sources.feeds import read_table

#: Bytes of distinct examples that one suffix array covers; bounds a task's memory.
SHARD_BYTES = 6_000_000
#: Bytes of examples that one key may bring to a shard. Beyond them it is lengthened.
GROUP_BYTES = 250_000

_RUNS = "row_key long, first int, starts int, anchor long, digest long"
_EXAMPLES = "anchor long, digest long, starts int, content binary, crowded boolean"
_PARTS = "key long, part long, anchor long, digest long, base int, starts int, at int, gram int, content binary"
_SHARED = "anchor long, digest long, low int, high int"
# Only equality matters in a shard, so the two bytes that it needs as marks are swapped
# with two that UTF-8 never uses.
_MARKED = bytes.maketrans(b"\x00\x01", b"\xfe\xfd")


def _find_runs(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, parts = batch.column(0).to_numpy(), []
        for key, text in zip(keys, batch.column(1)):
            data = text.as_buffer()
            anchors, firsts, starts = window_runs(np.frombuffer(data, np.uint8), span)
            view, digest = memoryview(data), xxhash.xxh3_64_intdigest
            ends = (firsts + starts + span - 1).tolist()
            digests = np.fromiter(
                (digest(view[a:b]) for a, b in zip(firsts.tolist(), ends)), np.uint64, len(ends)
            )
            parts.append((np.full(len(ends), key), firsts, starts, anchors, digests.view(np.int64)))
        if parts:
            columns = [np.concatenate(column) for column in zip(*parts)]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types)],
                names=["row_key", "first", "starts", "anchor", "digest"],
            )


def _cut_examples(batches: Iterator[pd.DataFrame], span: int) -> Iterator[pd.DataFrame]:
    """The bytes of each example that a document was chosen to give."""
    for batch in batches:
        rows = [
            (anchor, digest, starts, data[first : first + starts + span - 1], crowded)
            for data, wanted in zip(batch["data"], batch["wanted"])
            for first, starts, anchor, digest, crowded in (
                (r["first"], r["starts"], r["anchor"], r["digest"], r["crowded"]) for r in wanted
            )
        ]
        yield pd.DataFrame(rows, columns=["anchor", "digest", "starts", "content", "crowded"])


def longer_grams(starts: int, at: int, gram: int, span: int) -> list[tuple[int, int, int, int, int]]:
    """Split a run whose windows all hold the ``gram`` bytes at ``at`` by what else they hold.

    A window holds at least half of its other bytes before or after them. Returns (side, first
    window, number of windows, place in the new run, length) of the longer strings that the
    windows of either part have in common. Equal windows fall into equal parts.
    """
    before = (span - gram + 1) // 2
    left = max(0, min(starts, at - before + 1))
    parts = [(0, 0, left, at - before, gram + before)] if left else []
    return parts + ([(1, left, starts - left, at - left, span - before + 1)] if left < starts else [])


def _lengthen(batches: Iterator[pa.RecordBatch], span: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Runs with longer keys: each example is split in two at most."""
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            content, at = r["content"], r["at"]
            if at is None:  # the anchor's place is known by its hash
                hashes = gram_hashes(np.frombuffer(content, np.uint8)).view(np.int64)
                at = r["starts"] - 1 + int((hashes[r["starts"] - 1 :] == r["anchor"]).argmax())
            for side, low, n, place, gram in longer_grams(r["starts"], at, r["gram"], span):
                part = content[low : low + n + span - 1]
                key, whole = digest(part[place : place + gram], side), digest(part)
                same = {"anchor": r["anchor"], "digest": r["digest"], "base": r["base"] + low}
                rows.append(
                    same | {"key": key - (1 << 63), "part": whole - (1 << 63), "starts": n, "at": place, "gram": gram, "content": part}
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _shared_in_crowds(examples: DataFrame, span: int) -> DataFrame:
    """Runs of repeated starts in examples whose anchor has too many for one shard.

    Their keys are lengthened until each group of examples with one key is small enough to be
    compared. Examples that become equal on the way are repeated as a whole. At last a key is
    a whole window, so every group ends.
    """
    lengthen = partial(_lengthen, span=span, schema=to_arrow_schema(StructType.fromDDL(_PARTS)))
    fresh = examples.selectExpr("anchor", "digest", "0 AS base", "starts", "CAST(NULL AS INT) AS at", f"{GRAM} AS gram", "content")
    found = []
    while not fresh.isEmpty():
        parts = staged(fresh.mapInArrow(lengthen, _PARTS), "longer-keys")
        one = F.struct("anchor", "digest", "base", "starts", "at", "gram", "content")
        contents = staged(parts.groupBy("key", "part").agg(F.count("*").alias("copies"), F.any_value(one).alias("one")), "longer-key-contents")
        repeated = contents.where("copies > 1").select("key", "part")
        found.append(parts.join(repeated, ["key", "part"], "left_semi").selectExpr("anchor", "digest", "base AS low", "base + starts - 1 AS high"))
        crowded = (F.sum(F.octet_length("one.content")) > GROUP_BYTES).alias("crowded")
        several = contents.groupBy("key").agg(F.count("*").alias("contents"), crowded).where("contents > 1").select("key", "crowded")
        groups = contents.join(several, "key")
        compared = _compared(groups.where("NOT crowded").selectExpr("key AS anchor", "part AS digest", "one.starts", "one.content"), span)
        single = contents.where("copies = 1").selectExpr("key", "part", "one.anchor", "one.digest", "one.base")
        shared = compared.selectExpr("anchor AS key", "digest AS part", "low", "high")
        found.append(shared.join(single, ["key", "part"]).selectExpr("anchor", "digest", "base + low AS low", "base + high AS high"))
        fresh = groups.where("crowded").select("one.*")
    return reduce(DataFrame.unionByName, found, examples.sparkSession.createDataFrame([], _SHARED))


def shared_starts(contents: list[bytes], starts: list[int], span: int) -> list[np.ndarray]:
    """For each content: which of its first ``starts`` windows occur elsewhere among all."""
    joined = b"\x01".join(c.translate(_MARKED) for c in contents) + b"\x01\x00"
    text = np.frombuffer(joined, np.uint8)
    shared, before = permuted_common_prefixes(text, suffix_array(text))
    long = shared >= span
    long[before[long]] = True
    out, at = [], 0
    for content, n in zip(contents, starts):
        out.append(long[at : at + n].nonzero()[0])
        at += len(content) + 1
    return out


def _compare_examples(batches: Iterator[pd.DataFrame], span: int) -> Iterator[pd.DataFrame]:
    """Runs of repeated starts in each example; rows arrive grouped by anchor."""
    held: list[tuple] = []
    size, last = 0, None

    def flush() -> pd.DataFrame:
        found = shared_starts([r[3] for r in held], [r[2] for r in held], span)
        rows = []
        for (anchor, digest, _, _), at in zip(held, found):
            if len(at):
                breaks = np.flatnonzero(np.diff(at) > 1)
                lows, highs = at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)]
                rows += [(anchor, digest, a, b) for a, b in zip(lows.tolist(), highs.tolist())]
        return pd.DataFrame(rows, columns=["anchor", "digest", "low", "high"])

    for batch in batches:
        for row in batch.itertuples(index=False, name=None):
            if size >= SHARD_BYTES and row[0] != last:
                yield flush()
                held, size = [], 0
            held.append(row)
            size, last = size + len(row[3]), row[0]
    if held:
        yield flush()


def _compared(examples: DataFrame, span: int) -> DataFrame:
    """Runs of repeated starts, from suffix arrays over whole groups of examples."""
    return (
        examples.select("anchor", "digest", "starts", "content")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(partial(_compare_examples, span=span), _SHARED)
    )


def _cut(data: bytes, ranges: list[dict] | None) -> tuple[bytes, list[tuple[int, int]]]:
    """``data`` without the union of ``ranges`` (from, to), and that union in order."""
    if not ranges:
        return data, []
    pairs = sorted((r["a"], r["b"]) for r in ranges)
    merged = [list(pairs[0])]
    for a, b in pairs[1:]:
        if a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    kept, at = [], 0
    for a, b in merged:
        kept.append(data[at:a])
        at = b
    kept.append(data[at:])
    return b"".join(kept), [tuple(m) for m in merged]


def _cut_rows(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = batch.column("data").to_pylist()
        cut = [_cut(d, r) for d, r in zip(data, batch.column("ranges").to_pylist())]
        columns = [
            batch.column("id"),
            [len(d) for d in data],
            [kept for kept, _ in cut],
            [[{"a": a, "b": b} for a, b in removed] for _, removed in cut],
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def cut_repeats(docs: DataFrame, id_col: str, text_col: str, span: int = 400) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_bytes``, ``kept`` (binary) and ``removed``.

    ``removed`` lists the cut byte ranges (``a`` to ``b``, exclusive) in order. A null text
    counts as empty; texts under ``span`` bytes are kept whole; a repeated row repeats its
    text and so loses it. Rows with a null id are treated like others. Other columns of
    ``docs`` are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"),
    ).withColumn("row_key", F.xxhash64("id", "data"))
    runs = staged(
        rows.where(F.octet_length("data") >= span)
        .select("row_key", "data")
        .mapInArrow(partial(_find_runs, span=span), _RUNS),
        "text-runs",
    )
    # One row per distinct content of a run, with a document to take an example from.
    contents = runs.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "first", "starts")).alias("example")
    )
    size = F.sum(F.col("example.starts") + (span - 1))
    several = (
        contents.groupBy("anchor")
        .agg(F.count("*").alias("contents"), (size > GROUP_BYTES).alias("crowded"))
        .where("contents > 1")
        .select("anchor", "crowded")
    )
    wanted = (
        contents.join(several, "anchor")
        .groupBy("example.row_key")
        .agg(F.expr("collect_list(struct(example.first, example.starts, anchor, digest, crowded))").alias("wanted"))
    )
    examples = staged(
        rows.join(wanted, "row_key").select("data", "wanted").mapInPandas(partial(_cut_examples, span=span), _EXAMPLES),
        "run-examples",
    )
    crowds = _shared_in_crowds(examples.where("crowded"), span)
    shared = staged(_compared(examples.where("NOT crowded"), span).unionByName(crowds), "shared-runs")
    whole = contents.where("copies > 1").selectExpr("anchor", "digest", "0 AS low", "example.starts - 1 AS high")
    ranges = (
        runs.join(whole.unionByName(shared), ["anchor", "digest"])
        .groupBy("row_key")
        .agg(F.expr(f"collect_list(struct(first + low AS a, first + high + {span} AS b))").alias("ranges"))
    )
    out = StructType(
        [
            StructField("id", docs.schema[id_col].dataType),
            *StructType.fromDDL("n_bytes long, kept binary, removed array<struct<a:int,b:int>>"),
        ]
    )
    return (
        rows.join(ranges, "row_key", "left")
        .select("id", "data", "ranges")
        .mapInArrow(partial(_cut_rows, schema=to_arrow_schema(out)), out)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated 400-byte strings leaves of each document.

    ``has_repeats`` tells whether anything was removed.
    """
    cut = cut_repeats(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return cut.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("removed") > 0).alias("has_repeats"),
    )
