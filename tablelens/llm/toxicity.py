"""Toxicity of texts by a factorization machine over hashed terms.

A text's terms are its words and the beginnings of longer words, so inflected forms share
terms. Besides a weight per term, the model learns a short vector per term, and the product
of two vectors is the weight of the pair: two words that are harmless alone can count
together.

The model is fitted on a bounded sample of labelled rows, as many at every corpus size.
Terms that tell the classes apart, alone or in a pair, are chosen there; all texts are then
scored in place.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablelens.sources.feeds import read_table

#: Labelled documents that the model is fitted on: all, or the first by a hash of their id.
SAMPLE_ROWS = 12_000
TERMS = 2048  # chosen at most for what they say alone
#: The most frequent terms, whose pairs are tested, and how much more than either term a pair
#: must say; among half a million pairs, chance hardly gives as much.
PAIRED, PAIR_GAIN = 1024, 30.0
FACTORS = 8
EPOCHS = 40
THRESHOLD = 0.7
BEGINNINGS = (4, 5, 6)
CHUNK_BYTES = 8_000_000
MEMORY_WORDS = 1_000_000
_LETTERS = re.compile(r"[^\W\d_]+")


def terms_of(word: str) -> list[int]:
    """Hashed terms of what stands between two white spaces."""
    out = []
    for run in _LETTERS.findall(word.lower()):
        out.append(xxhash.xxh64_intdigest(run) >> 1)
        out += [xxhash.xxh64_intdigest(run[:n] + "*") >> 1 for n in BEGINNINGS if len(run) >= n]
    return out


@functools.cache
def _remembered(chosen: bytes) -> tuple[dict[str, tuple[int, ...]], dict[int, int]]:
    """Per worker: words seen so far with their chosen terms, and the terms' numbers."""
    return {}, {term: k for k, term in enumerate(np.frombuffer(chosen, np.int64).tolist())}


def text_terms(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which text has which term: row numbers and terms, each pair once.

    With ``chosen``, only those terms are looked for and given by their number in it.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    if chosen is None:
        found = [terms_of(w) for w in distinct]
    else:
        known, number = _remembered(chosen.tobytes())
        if len(known) > MEMORY_WORDS:
            known.clear()
        found = []
        for word in distinct:
            own = known.get(word)
            if own is None:
                own = known[word] = tuple(number[t] for t in terms_of(word) if t in number)
            found.append(own)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    flat = np.array([t for own in found for t in own], np.int64)
    starts = np.cumsum(sizes) - sizes
    which = words.indices.to_numpy()
    rows = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    hit = sizes[which] > 0
    which, rows = which[hit], rows[hit]
    pairs = np.unique(np.stack([rows, which]), axis=1) if len(rows) else np.zeros((2, 0), np.int64)
    rows, which = pairs
    lengths = sizes[which]
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths - starts[which], lengths)
    both = np.unique(np.stack([np.repeat(rows, lengths), flat[at]]), axis=1)
    return both[0], both[1]


@dataclass(frozen=True)
class FactorizationMachine:
    """``sigmoid(bias + sum of weights + sum over pairs of factor products)``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, n: int, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Scores of ``n`` texts, given which has which of the chosen terms."""
        total = self.bias + np.bincount(rows, self.weights[terms], n)
        total -= np.bincount(rows, (self.factors[terms] ** 2).sum(axis=1), n) / 2
        for k in range(self.factors.shape[1]):
            total += np.bincount(rows, self.factors[terms, k], n) ** 2 / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def label_ratio(in1: np.ndarray, in0: np.ndarray, n1: float, n0: float) -> np.ndarray:
    """Log-likelihood ratio of what occurs in ``in1`` of ``n1`` toxic and ``in0`` of ``n0`` other texts."""

    def part(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0)

    share = (in1 + in0) / max(n1 + n0, 1)
    return 2 * sum(part(a, n * share) + part(n - a, n * (1 - share)) for a, n in ((in1, n1), (in0, n0)))


def paired_terms(rows: np.ndarray, where: np.ndarray, toxic: np.ndarray, count: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Numbers of the frequent terms that say clearly more in a pair than either does alone."""
    frequent = np.argsort(-count, kind="stable")[:PAIRED]
    place = np.full(len(count), -1)
    place[frequent] = np.arange(len(frequent))
    keep = place[where] >= 0
    rows, at = rows[keep], place[where[keep]]
    order = np.argsort(rows, kind="stable")
    rows, at = rows[order], at[order]
    together = np.zeros((2, len(frequent), len(frequent)), np.float32)
    for low in range(0, len(toxic), 1000):
        a, b = np.searchsorted(rows, [low, low + 1000])
        has = np.zeros((min(1000, len(toxic) - low), len(frequent)), np.float32)
        has[rows[a:b] - low, at[a:b]] = 1
        for label in (0, 1):
            own = has[toxic[low : low + 1000] == label]
            together[label] += own.T @ own
    alone, found = ratio[frequent], np.zeros(len(frequent), bool)
    for k in range(len(frequent)):
        pair = label_ratio(together[1, k].astype(float), together[0, k].astype(float), toxic.sum(), (1 - toxic).sum())
        found[k] = (pair > np.maximum(alone, alone[k]) + PAIR_GAIN).any()
    return frequent[found]


def choose_terms(rows: np.ndarray, terms: np.ndarray, toxic: np.ndarray, most: int = TERMS) -> np.ndarray:
    """The terms whose presence says most about the label, and those that do so in pairs."""
    distinct, where = np.unique(terms, return_inverse=True)
    in1 = np.bincount(where, toxic[rows], len(distinct))
    in0 = np.bincount(where, 1 - toxic[rows], len(distinct))
    ratio = label_ratio(in1, in0, toxic.sum(), (1 - toxic).sum())
    best = np.argsort(-ratio, kind="stable")[:most]
    best = best[(ratio[best] > 6.6) & (in1 + in0 > 1)[best]]
    return distinct[np.union1d(best, paired_terms(rows, where, toxic, in1 + in0, ratio))]


def fit(
    n: int, rows: np.ndarray, terms: np.ndarray, toxic: np.ndarray, chosen: np.ndarray | None = None
) -> FactorizationMachine:
    """Fit by Adam on the logistic loss; both classes weigh the same.

    ``chosen`` (sorted) names the terms to use instead of those that ``choose_terms`` finds.
    """
    chosen = choose_terms(rows, terms, toxic) if chosen is None else chosen
    keep = np.isin(terms, chosen)
    rows, terms = rows[keep], np.searchsorted(chosen, terms[keep])
    order = np.argsort(rows, kind="stable")
    rows, terms = rows[order], terms[order]
    bounds = np.searchsorted(rows, np.arange(n + 1))
    pick = np.random.default_rng(0)
    size = len(chosen)
    state = [np.zeros(1), np.zeros(size), pick.normal(0, 0.05, (size, FACTORS))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in state]
    weight = np.where(toxic == 1, n / max(2 * toxic.sum(), 1), n / max(2 * (1 - toxic).sum(), 1))
    step = 0
    for _ in range(EPOCHS):
        mixed = pick.permutation(n)
        for at in range(0, n, 256):
            batch = mixed[at : at + 256]
            x = np.zeros((len(batch), size), np.float32)
            for k, row in enumerate(batch):
                x[k, terms[bounds[row] : bounds[row + 1]]] = 1
            bias, w, v = state
            inner = x @ v
            total = bias + x @ w + (inner**2 - x @ v**2).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - toxic[batch]) * weight[batch] / len(batch)
            pushed = x.T @ error
            slopes = [error.sum(keepdims=True), pushed + 1e-4 * w, x.T @ (error[:, None] * inner) - pushed[:, None] * v + 1e-3 * v]
            step += 1
            for p, (m, s), g in zip(state, moments, slopes):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(chosen, float(state[0][0]), state[1], state[2])


def _sample_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, terms = text_terms(batch.column(0))
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.ListArray.from_arrays(pa.array(bounds), pa.array(terms))], names=["toxic", "terms"]
        )


def fit_model(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most ``rows`` labelled documents; ``labels`` has ``id_col`` and ``toxic``."""
    chosen = (
        labels.where("toxic IN (0, 1)").select(F.col(id_col).alias("_labelled"), F.col("toxic").cast("int").alias("toxic"))
        .dropDuplicates(["_labelled"]).orderBy(F.xxhash64("_labelled"), "_labelled").limit(rows)
    )
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), F.col("id") == F.col("_labelled"))
        .select("text", "toxic")
        .mapInArrow(_sample_terms, "toxic int, terms array<long>")
        .toArrow()
    )
    toxic = sample["toxic"].to_numpy().astype(np.float64)
    lists = sample["terms"].combine_chunks()
    at = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return fit(len(toxic), at, lists.flatten().to_numpy(), toxic)


def _score(batches: Iterator[pa.RecordBatch], model: FactorizationMachine) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        scores, at = [], 0
        while at < len(batch):
            done = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, "right")))
            scores.append(model.score(to - at, *text_terms(batch.column(1).slice(at, to - at), model.terms)))
            at = to
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], names=["id", "score"])


def score_texts(docs: DataFrame, id_col: str, text_col: str, model: FactorizationMachine) -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row of ``docs``; a null text scores like an empty one."""
    out = StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL("score double")])
    return docs.select(id_col, text_col).mapInArrow(partial(_score, model=model), out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_model(docs, labels.where(~held_out), "doc_id", "text")
    scored = score_texts(docs, "doc_id", "text", model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
