"""Binary files of token ids in transposed, compressed blocks.

A file holds the ids of neighbouring documents in blocks of ``BLOCK`` ids. The four bytes of
an id go to four planes, so bytes that behave alike lie together (the upper ones are nearly
all zero) and each plane is compressed with zstandard. The file ends with an index:

    block planes .. | documents | chunks | footer (16 bytes)

``documents`` lists the key of each document (the smallest int64 stands for a missing one)
and how many ids it has, ``chunks`` where each block's planes start, how long they are and
how many ids they hold; both are compressed int64 arrays. The footer holds their lengths
(two uint32) and ``MAGIC``. A reader can seek to any block.

Each task writes one file to the shared folder under a name of its own. A table lists the
files of the tasks that succeeded, so one that was run twice or lost leaves nothing behind
that a reader would see.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablelens.llm.staging import staged
from tablelens.llm.token_ids import encoded_texts, vocabulary_path
from tablelens.scratch import new_scratch_dir
from tablelens.sources.feeds import read_table

BLOCK = 1 << 18
MAGIC = b"IDPLANE1"
LEVEL = 3
NO_KEY = -(1 << 63)


def pack_block(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of some ids, lowest bytes first."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return [zstandard.compress(np.ascontiguousarray(p).data, LEVEL) for p in planes]


def unpack_block(planes: list[bytes], count: int) -> np.ndarray:
    """The ids that ``pack_block`` was given."""
    out = np.empty((count, 4), np.uint8)
    for k, plane in enumerate(planes):
        out[:, k] = np.frombuffer(zstandard.decompress(plane, max_output_size=max(count, 1)), np.uint8)
    return out.view("<u4").ravel()


def write_ids(out, documents: Iterable[tuple[int | None, np.ndarray]]) -> tuple[int, int]:
    """Write (key, ids) pairs to the stream ``out``; returns how many documents and ids."""
    index, chunks, held, size, at = [], [], [], 0, 0

    def flush(ids: np.ndarray) -> None:
        nonlocal at
        planes = pack_block(ids)
        chunks.append([at, *map(len, planes), len(ids)])
        for plane in planes:
            out.write(plane)
            at += len(plane)

    for key, ids in documents:
        index.append([NO_KEY if key is None else key, len(ids)])
        held.append(ids)
        size += len(ids)
        while size >= BLOCK:
            joined = np.concatenate(held)
            flush(joined[:BLOCK])
            held, size = [joined[BLOCK:]], size - BLOCK
    if size:
        flush(np.concatenate(held))
    tails = [zstandard.compress(np.array(x, "<i8").tobytes(), LEVEL) for x in (index, chunks)]
    out.write(b"".join(tails) + np.array([len(t) for t in tails], "<u4").tobytes() + MAGIC)
    return len(index), sum(n for _, n in index)


def read_ids(source) -> Iterator[tuple[int | None, np.ndarray]]:
    """The (key, ids) pairs of one file, in order; ``source`` is a ``pyarrow`` input file."""
    end = source.size()
    source.seek(end - 16)
    footer = source.read(16)
    if footer[8:] != MAGIC:
        raise ValueError("not a file of token ids")
    sizes = np.frombuffer(footer[:8], "<u4").tolist()
    source.seek(end - 16 - sum(sizes))
    index, chunks = (np.frombuffer(zstandard.decompress(source.read(n)), "<i8") for n in sizes)
    blocks = iter(chunks.reshape(-1, 6).tolist())
    held = np.zeros(0, "<u4")
    for key, length in index.reshape(-1, 2).tolist():
        parts = [held]
        have = len(held)
        while have < length:
            at, *planes, count = next(blocks)
            source.seek(at)
            parts.append(unpack_block([source.read(n) for n in planes], count))
            have += count
        if len(parts) > 1:
            held = np.concatenate(parts)
        yield None if key == NO_KEY else key, held[:length]
        held = held[length:]


_FILES = "part int, path string, documents long, ids long"
_DIGESTS = "id long, start long, n_tokens long, ids_crc32 long"


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, vocabulary: str) -> Iterator[pa.RecordBatch]:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = TaskContext.get().partitionId()
    name = f"{part:06d}-{uuid.uuid4().hex}.ids"
    documents = (
        pair for batch in batches for pair in zip(batch.column(0).to_pylist(), encoded_texts(batch.column(1), vocabulary))
    )
    with store.open_output_stream(f"{path}/{name}") as out:
        written, ids = write_ids(out, documents)
    row = {"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"], "documents": [written], "ids": [ids]}
    yield pa.RecordBatch.from_pydict(row)


def write_token_files(docs: DataFrame, id_col: str, text_col: str, folder: str, vocabulary: str) -> DataFrame:
    """Write the token ids of all rows in ascending order of ``id_col`` and list the files.

    Returns ``part`` (order of the file), ``path``, ``documents``, ``ids`` and ``start`` (ids in
    all files before it). Null ids come first; repeated rows follow each other. A null or
    empty text has one id, the end mark.
    """
    files = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(partial(_write_part, folder=folder, vocabulary=vocabulary), _FILES)
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return staged(files, "token-file-list").withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def _digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            keys, starts, lengths, sums = [], [], [], []
            with store.open_input_file(name) as source:
                for key, ids in read_ids(source):
                    keys.append(key)
                    starts.append(start)
                    lengths.append(len(ids))
                    sums.append(zlib.crc32(np.ascontiguousarray(ids)))
                    start += len(ids)
            columns = [pa.array(c, pa.int64()) for c in (keys, starts, lengths, sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "ids_crc32"])


def file_digests(files: DataFrame) -> DataFrame:
    """Read listed files back, each in a task of its own: ``id``, ``start``, ``n_tokens``,
    ``ids_crc32`` per document."""
    # a given number of partitions is not merged, however short the list
    spread = files.repartitionByRange(max(1, files.count()), "part").select("path", "start")
    return spread.mapInArrow(_digest_files, _DIGESTS)


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the token files of all documents hold, read back from them."""
    docs = read_table(spark, data_dir, "documents")
    files = write_token_files(docs, "doc_id", "text", new_scratch_dir(spark, "token-files"), vocabulary_path())
    return file_digests(files).withColumnRenamed("id", "doc_id")
