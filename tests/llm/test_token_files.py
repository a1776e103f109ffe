"""Round trips through token files."""

import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablelens.llm.token_files import BLOCK, file_digests, pack_block, read_ids, token_file_documents, unpack_block, write_ids, write_token_files
from tablelens.llm.token_ids import vocabulary_path


def test_blocks_and_files_round_trip():
    pick = np.random.default_rng(1)
    for size in (0, 1, 7, 5000):
        ids = pick.integers(0, 1 << 32, size, dtype=np.uint64).astype("<u4")
        assert (unpack_block(pack_block(ids), size) == ids).all()
    lengths = [3, 0, 1, BLOCK - 4, 1, 2 * BLOCK + 17, 5, 0]
    documents = [(k if k else None, pick.integers(0, 50_000, n).astype("<u4")) for k, n in enumerate(lengths)]
    for part in (documents, []):
        out = io.BytesIO()
        assert write_ids(out, part) == (len(part), sum(len(ids) for _, ids in part))
        back = list(read_ids(pa.BufferReader(out.getvalue())))
        assert [k for k, _ in back] == [k for k, _ in part]
        assert all((a == b).all() for (_, a), (_, b) in zip(back, part))
    with pytest.raises(ValueError, match="token ids"):
        list(read_ids(pa.BufferReader(bytes(32))))


def expected(rows):
    tokenizer, at, out = Tokenizer.from_file(vocabulary_path()), 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        out.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        at += len(ids)
    return out


def test_odd_rows(spark, tmp_path):
    rows = [(5, "five"), (2, None), (9, ""), (None, "lost"), (7, "word " * 50_000), (-3, "minus"), (5, "five")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string")
    files = write_token_files(docs, "doc_id", "text", str(tmp_path / "ids"), vocabulary_path())
    assert sorted(map(tuple, file_digests(files).collect()), key=lambda r: r[1]) == expected(rows)
    none = write_token_files(docs.where("false"), "doc_id", "text", str(tmp_path / "none"), vocabulary_path())
    assert file_digests(none).count() == 0


def test_query_over_documents(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, token_file_documents(spark, sf0001).collect())) == expected(rows)
