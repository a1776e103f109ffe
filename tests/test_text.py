"""Text queries against plain-Python tokenisation of the same lines."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest
import regex

from tablelens.functions.text import parse_python_tuple_text, python_tuple_repr
from tablelens.plans import text as T

WORD = regex.compile(r"[\p{L}\p{N}_]+")


def _lines(data_dir):
    t = pq.read_table(os.path.join(data_dir, "text_lines.parquet")).to_pylist()
    return [(r["file_name"], r["line_no"], r["value"]) for r in t]


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_word_tokens(spark, folder):
    got = sorted(tuple(r) for r in T.word_tokens(spark, folder).collect())
    want = sorted(
        (f, n, i + 1, w) for f, n, v in _lines(folder) for i, w in enumerate(WORD.findall(v.lower()))
    )
    assert got == want


def test_space_tokens(spark, folder, oracle):
    got = sorted(tuple(r) for r in T.space_tokens_of_lines(spark, folder).collect())
    want = sorted((f, n, i + 1, t) for f, n, v in _lines(folder) for i, t in enumerate(v.split(" ")))
    assert got == want
    oracle(T.space_tokens_of_lines(spark, folder), folder, T.SPACE_TOKENS_SQL)


def _word_counter(folder):
    return collections.Counter(w for _, _, v in _lines(folder) for w in WORD.findall(v.lower()))


def test_word_frequencies_and_vocabulary(spark, folder):
    want = _word_counter(folder)
    rows = T.word_frequencies(spark, folder).collect()
    assert {r.word: r.n for r in rows} == dict(want)
    counts = [r.n for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert T.vocabulary_size(spark, folder).first().n_words == len(want)
    approx = T.vocabulary_size_approx(spark, folder).first().n_words_approx
    assert abs(approx - len(want)) <= 0.10 * len(want)


def test_word_count_job_round_trip(spark, folder):
    want = dict(_word_counter(folder))
    rows = T.word_count_job(spark, folder).collect()
    assert {r.word: r.n for r in rows} == want
    assert [r.n for r in rows] == sorted((r.n for r in rows), reverse=True)
    read_back = T.word_count_output_read(spark, folder).collect()
    assert {r.word: r.n for r in read_back} == want


def test_word_count_saved_lines(spark, folder, tmp_path):
    out = str(tmp_path / "wc")
    distinct = T.run_word_count(spark, os.path.join(folder, "text_lines.parquet"), out, fmt="parquet")
    want = _word_counter(folder)
    assert distinct == len(want)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted(repr((w, n)) for w, n in want.items())
    with pytest.raises(Exception):
        T.run_word_count(spark, os.path.join(folder, "text_lines.parquet"), out, fmt="parquet")


def test_raw_word_count(spark, folder, oracle):
    want = collections.Counter(t for _, _, v in _lines(folder) for t in v.split(" "))
    rows = T.raw_word_count_job(spark, folder).collect()
    assert {r.token: r.n for r in rows} == dict(want)
    oracle(T.raw_word_count_job(spark, folder), folder, T.RAW_TOKEN_COUNTS_SQL)


def test_text_line_stats(spark, folder):
    lines = [v for _, _, v in _lines(folder)]
    r = T.text_line_stats(spark, folder).first()
    assert r.n_lines == len(lines)
    assert r.n_empty == sum(1 for v in lines if v == "")
    assert r.n_blank == sum(1 for v in lines if set(v) <= {" ", "\t", "\r"})
    assert r.n_words == sum(len(WORD.findall(v.lower())) for v in lines)
    assert r.n_tokens == sum(len(v.split(" ")) for v in lines)


def test_tokeniser_edge_cases(spark):
    df = spark.createDataFrame([("Él's naïve_x 数据 big-data",), ("a  b ",), ("",), ("ΟΔΟΣ İ x²",)], "value STRING")
    from tablelens.functions.text import space_tokens, words

    got = [tuple(r) for r in df.select(words("value"), space_tokens("value")).collect()]
    assert got[0][0] == ["él", "s", "naïve_x", "数据", "big", "data"]
    assert got[1][1] == ["a", "", "b", ""]
    assert got[2] == ([], [""])
    assert got[3][0] == ["οδος", "i", "x²"]


def test_tuple_lines_round_trip(spark):
    # Made-up tokens with quotes, backslashes and control characters.
    texts = ["plain", "it's", 'say "hi"', "both ' and \"", "back\\slash", "tab\there", "cr\r", "\\t", ""]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "t STRING, n BIGINT")
    lines = df.select(python_tuple_repr(df.t, df.n).alias("value"))
    assert [r.value for r in lines.collect()] == [repr((t, i)) for i, t in enumerate(texts)]
    back = lines.select(parse_python_tuple_text(lines.value).alias("t")).collect()
    assert [r.t for r in back] == texts
