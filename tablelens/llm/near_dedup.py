"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint bit is set when it is set in over half of the hashes of a text's word
shingles, so texts that share most shingles differ in few bits. Fingerprints at most
``max_bits`` apart are linked, and linked documents form a group.

Links are found without comparing all pairs, by the generalised pigeonhole principle:

1. Copies collapse: the search runs over distinct fingerprints.
2. Bits that tend to agree are put in the same part, so the parts vary independently.
3. If the thresholds of the parts add up to ``max_bits - parts + 1``, two linked
   fingerprints are within the threshold in at least one part. Dynamic programming
   chooses thresholds, unequal ones where the parts differ, by the number of probes and
   candidates that they are expected to cost.
4. Each fingerprint probes the part values within its threshold, and every candidate is
   verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.components import components
from tablelens.llm.staging import staged
from tablelens.sources.feeds import read_table

BITS = 64
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of a text as a signed 64-bit integer; 0 without words."""
    # bytes.split() parts at exactly space, tab, newline, vertical tab, form feed, return
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(gram), 42) for gram in grams], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """Columns ``id`` and ``fp`` of every row of ``docs``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), fingerprints(text_col).alias("fp"))


def _count_bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each pair of bits is set together, over one task's fingerprints."""
    both = np.zeros((BITS, BITS))
    for batch in batches:
        words = batch["fp"].to_numpy("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(words, axis=1, bitorder="little").astype(np.float32)
        both += bits.T @ bits
    i, j = np.indices(both.shape)
    yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": both.ravel().astype(np.int64)})


def group_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups, correlated ones together."""
    share = np.diag(both) / total
    spread = np.sqrt(share * (1 - share))
    spread[spread == 0] = 1
    tie = np.abs(both / total - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = BITS * (k + 1) // parts - BITS * k // parts
        group = [max(sorted(left), key=lambda b: tie[b, list(left)].max())]
        left.remove(group[0])
        while len(group) < size:
            best = max(sorted(left), key=lambda b: tie[b, group].sum())
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def within(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that at most 0, 1, .. ``most`` bits differ, given each bit's own chance."""
    exact = np.zeros(most + 1)
    exact[0] = 1.0
    for p in differ:
        exact[1:] = exact[1:] * (1 - p) + exact[:-1] * p
        exact[0] *= 1 - p
    return exact.cumsum()


def choose_thresholds(
    groups: list[list[int]], share: np.ndarray, equal_pairs: list[float], total: int, max_bits: int
) -> tuple[float, list[int]]:
    """The cheapest thresholds (-1: part not used) and their expected number of rows.

    ``equal_pairs`` holds the counted pairs that agree in a whole part. Pairs at a larger
    distance are estimated from it by how often single bits differ.
    """
    best = {0: (0.0, [])}
    goal = max_bits - len(groups) + 1
    for k, group in enumerate(groups):
        near = within(2 * share[group] * (1 - share[group]), max_bits)
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, max_bits + 1):
                rows = 0.0
                if t >= 0:
                    probes = sum(_choose(len(group), d) for d in range(t + 1)) / 2
                    rows = total * (1 + probes) + equal_pairs[k] * near[t] / max(near[0], 1e-300)
                key = used + t
                if key not in step or cost + rows < step[key][0]:
                    step[key] = (cost + rows, [*chosen, t])
        best = step
    return best[goal]


def _choose(n: int, k: int) -> int:
    return len(list(combinations(range(n), k))) if k < 3 else n * (n - 1) * (n - 2) // 6


def _mask(bits) -> int:
    """The signed 64-bit integer with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def similar_pairs(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct fingerprints (column ``fp``) within ``max_bits``."""
    counted = nodes.select("fp").mapInPandas(_count_bits, "i int, j int, n long").groupBy("i", "j").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS, BITS))
    for i, j, n in counted.collect():  # 64 x 64 numbers, whatever the size of the corpus
        both[i, j] = n
    total = nodes.count()
    if total < 2:
        return nodes.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where("false")
    share = np.diag(both) / total
    plans = {n: group_bits(both, total, n) for n in range(2, max_bits + 2)}
    masks = [(n, k, _mask(group)) for n, groups in plans.items() for k, group in enumerate(groups)]
    values = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(m)).alias("v")) for n, k, m in masks])
    agree = {
        (r["n"], r["k"]): r["pairs"]
        for r in nodes.select(F.inline(values)).groupBy("n", "k", "v").count()
        .groupBy("n", "k").agg(F.sum(F.col("count") * (F.col("count") - 1.0) / 2).alias("pairs")).collect()
    }
    _, groups, thresholds = min(
        (cost, groups, chosen)
        for n, groups in plans.items()
        for cost, chosen in [choose_thresholds(groups, share, [agree[n, k] for k in range(n)], total, max_bits)]
    )
    used = [(k, group, t) for k, (group, t) in enumerate(zip(groups, thresholds)) if t >= 0]
    index = nodes.select(
        F.col("fp").alias("b"),
        F.inline(F.array(*[F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(g))).alias("value")) for k, g, _ in used])),
    )
    flips = F.array(
        *[
            F.struct(F.lit(k).alias("part"), F.lit(_mask(g)).alias("mask"), F.array(*[F.lit(_mask(c)) for d in range(t + 1) for c in combinations(g, d)]).alias("flips"))
            for k, g, t in used
        ]
    )
    probes = (
        nodes.select(F.col("fp").alias("a"), F.inline(flips))
        .withColumn("own", F.col("a").bitwiseAND(F.col("mask")))
        .select("a", "part", "own", F.explode("flips").alias("flip"))
        .withColumn("value", F.col("own").bitwiseXOR(F.col("flip")))
        # two values that differ would meet from both sides; the larger one probes
        .where("value <= own")
        .select("a", "part", "value")
    )
    return (
        probes.join(index, ["part", "value"])
        .where(F.col("a") != F.col("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``fp`` and ``component``.

    ``component`` is the smallest id reachable over links of at most ``max_bits``
    differing bits. Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Repeated rows are copies of each other. Null ids are ignored when the smallest
    id is taken. Other columns of ``docs`` are ignored.
    """
    prints = staged(with_fingerprint(docs, id_col, text_col, shingle), "fingerprints")
    nodes = staged(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = components(similar_pairs(nodes, max_bits))
    linked = nodes.join(groups, nodes["fp"] == groups["node"], "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component"))
    return prints.join(linked.join(smallest, "root").select("fp", "component"), "fp").select("id", "fp", "component")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each near-duplicate group.

    Rows are told apart by id and text, so null or shared ids neither save a near copy nor
    drop another text. A null id counts as the largest. Columns of any name pass unchanged.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("content"))
    keyed = docs.select(F.struct("*").alias("document"), key.alias("row_key"))
    groups = near_duplicate_groups(keyed.select("row_key", "document.text"), "row_key", "text")
    dropped = groups.where("id != component").select(F.col("id").alias("row_key")).distinct()
    return keyed.join(dropped, "row_key", "left_anti").select("document.*")
