"""Packing of tokenised documents into sequences of fixed length, best two fit.

Only the number of documents of each length matters to the packing, and there are no more
lengths than a sequence has tokens. So the plan is made from that short list, whatever the
size of the corpus: fill a sequence greedily with the longest documents that fit, then
replace its shortest one by the two unpacked documents that fill its place and the gap
best. A plan is repeated for as many sequences as the documents allow. Each document then
finds its place by its number among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from tablelens.llm.staging import staged
from tablelens.llm.token_ids import encoded_texts, vocabulary_path
from tablelens.sources.feeds import read_table

CAPACITY = 4096
#: Documents of one length are numbered in so many groups, so a frequent length is shared out.
SALTS = 256

_PIECES = "id {id}, piece int, start long, length long, ids_crc32 long"


def _cut_pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, pieces, starts, lengths, sums = [], [], [], [], []
        for row, ids in enumerate(encoded_texts(batch.column(1), vocabulary)):
            for piece, start in enumerate(range(0, len(ids), capacity)):
                part = ids[start : start + capacity]
                rows.append(row)
                pieces.append(piece)
                starts.append(start)
                lengths.append(len(part))
                sums.append(zlib.crc32(part))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
            + [pa.array(c, pa.int64()) for c in (starts, lengths, sums)],
            names=["id", "piece", "start", "length", "ids_crc32"],
        )


def token_pieces(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every row's token ids.

    A document over ``capacity`` ids is cut into full pieces and a rest. An end mark closes
    each document, so a null or empty text has one id.
    """
    schema = _PIECES.format(id=docs.schema[id_col].dataType.simpleString())
    return docs.select(id_col, text_col).mapInArrow(partial(_cut_pieces, vocabulary=vocabulary, capacity=capacity), schema)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Sequences as (how many alike, lengths inside), given the number of pieces per length."""
    lengths = np.array(sorted(n for n, c in counts.items() if c), np.int64)
    left = np.array([counts[n] for n in lengths], np.int64)
    plans = []
    while len(lengths):
        own, gap = Counter(), capacity
        while True:  # greedy: the longest piece that fits
            k = int(np.searchsorted(lengths, gap, "right")) - 1
            while k >= 0 and own[k] >= left[k]:
                k -= 1
            if k < 0:
                break
            take = int(min(gap // lengths[k], left[k] - own[k]))
            own[k] += take
            gap -= take * int(lengths[k])
        if gap and sum(own.values()) > 1:
            last = min(k for k in own if own[k])
            pair = _best_two(lengths, left - np.bincount(list(own.elements()), minlength=len(left)), gap + int(lengths[last]))
            if pair and lengths[pair[0]] + lengths[pair[1]] > lengths[last]:
                own[last] -= 1
                own.update(pair)
        own = +own
        alike = min(int(left[k]) // n for k, n in own.items())
        plans.append((alike, [int(lengths[k]) for k in own.elements()]))
        for k, n in own.items():
            left[k] -= alike * n
        if (left == 0).any():
            lengths, left = lengths[left > 0], left[left > 0]
    return plans


def _best_two(lengths: np.ndarray, left: np.ndarray, room: int) -> tuple[int, int] | None:
    """The two unpacked pieces that fill ``room`` best without passing it."""
    free = np.flatnonzero(left > 0)
    size = lengths[free]
    mate = np.searchsorted(size, room - size, "right") - 1
    # a piece needs another one of its length to be its own mate
    mate -= (mate == np.arange(len(free))) & (left[free] < 2)
    ok = np.flatnonzero(mate >= 0)
    if not len(ok):
        return None
    best = ok[np.argmax(size[ok] + size[mate[ok]])]
    return int(free[best]), int(free[mate[best]])


def places(plans: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """For each length, which numbers of its pieces go where: one row per plan and length."""
    rows, sequence, used = [], 0, Counter()
    for alike, inside in plans:
        offsets: dict[int, list[int]] = {}
        at = 0
        for length in inside:
            offsets.setdefault(length, []).append(at)
            at += length
        for length, own in offsets.items():
            rows.append((length, used[length], sequence, own))
            used[length] += alike * len(own)
        sequence += alike
    table = pd.DataFrame(rows, columns=["length", "first", "sequence", "offsets"])
    return table.sort_values(["length", "first"], ignore_index=True)


def _place(batches: Iterator[pa.RecordBatch], table: pd.DataFrame) -> Iterator[pa.RecordBatch]:
    shift = 1 << 48  # more than the pieces of any length
    first, sequence = table["first"].to_numpy(np.int64), table["sequence"].to_numpy(np.int64)
    keys = table["length"].to_numpy(np.int64) * shift + first
    sizes = table["offsets"].map(len).to_numpy(np.int64)
    heads = np.cumsum(sizes) - sizes
    offsets = np.array([x for own in table["offsets"] for x in own], np.int64)
    for batch in batches:
        number, length = (batch.column(c).to_numpy() for c in ("number", "length"))
        k = np.searchsorted(keys, length * shift + number, "right") - 1
        turn, slot = np.divmod(number - first[k], sizes[k])
        yield batch.drop_columns(["number"]).append_column("sequence_id", pa.array(sequence[k] + turn)).append_column(
            "offset", pa.array(offsets[heads[k] + slot])
        )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``token_pieces`` with their ``sequence_id`` and ``offset``.

    The pieces of a sequence follow each other without gaps. Pieces of equal length are
    interchangeable, so ties and repeated rows need no rule.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(SALTS)))
    counts = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    per_length = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = places(plan_sequences(per_length, capacity))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    in_group = F.row_number().over(Window.partitionBy("length", "salt").orderBy("id", "piece"))
    numbered = (
        salted.withColumn("number", in_group - 1)
        .join(starts, ["length", "salt"])
        .select(*pieces.columns, (F.col("number") + F.col("before")).alias("number"))
    )
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(partial(_place, table=table), schema)


def pack_texts(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of every row of ``docs`` and their places in as few sequences as found."""
    return pack(staged(token_pieces(docs, id_col, text_col, vocabulary, capacity), "token-pieces"), capacity)


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of ``docs`` and their places in sequences of 4096 tokens."""
    return pack_texts(docs, "doc_id", "text", vocabulary_path()).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return pack_stage(spark, read_table(spark, data_dir, "documents"), data_dir)
