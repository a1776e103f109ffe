"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from tablelens.llm.components import components
from tablelens.llm.near_dedup import BITS, choose_thresholds, drop_near_duplicates, fingerprint, group_bits, near_duplicate_groups, near_duplicates, similar_pairs


def smallest_reachable(nodes, links):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def test_components_of_chains_stars_and_rings(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200)]
    links += [(pick.randint(300, 400), pick.randint(300, 400)) for _ in range(60)]
    pick.shuffle(links)
    expected = smallest_reachable({n for link in links for n in link if link[0] != link[1]}, [k for k in links if k[0] != k[1]])
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n: got.get(n, n) for n in expected} == expected


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick  brown\tfox\nJUMPS over Ünïcode space"
    words = ["the", "quick", "brown", "fox", "jumps", "over", "Ünïcode space"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert fingerprint(text) % (1 << BITS) == expected
    assert fingerprint("One TWO") % (1 << BITS) == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("share", [0.5, 0.15])
def test_pairs_match_brute_force(spark, share):
    pick = np.random.default_rng(5)
    bits = (pick.random((250, BITS)) < share).astype(np.uint8)
    bits[:, 1:8] = bits[:, :1]  # correlated bits
    near = bits[pick.integers(0, 250, 200)].copy()
    for row in near:
        row[pick.integers(0, BITS, pick.integers(1, 6))] ^= 1
    values = np.unique(np.packbits(np.vstack([bits, near]), axis=1).view("<i8").ravel())
    apart = np.bitwise_count(values[:, None].view(np.uint64) ^ values[None, :].view(np.uint64))
    expected = {(int(values[i]), int(values[j])) for i, j in zip(*np.nonzero(apart <= 3)) if i < j}
    nodes = spark.createDataFrame([(int(v),) for v in values], "fp long")
    assert {(r["a"], r["b"]) for r in similar_pairs(nodes).collect()} == expected


def test_thresholds_keep_the_pigeonhole_sum():
    both = np.full((BITS, BITS), 250.0)
    np.fill_diagonal(both, 500.0)
    for parts in (2, 3, 4):
        groups = group_bits(both, 1000, parts)
        assert sorted(b for g in groups for b in g) == list(range(BITS))
        _, chosen = choose_thresholds(groups, np.full(BITS, 0.5), [9.0 * k for k in range(parts)], 1000, 3)
        assert sum(chosen) == 3 - parts + 1


def test_groups_of_odd_rows(spark):
    words = [f"w{i}" for i in range(400)]
    one = " ".join(words)
    rows = [(9, one), (4, one.upper()), (4, one.upper()), (7, " ".join(words[:-1])), (1, None), (3, ""), (2, "else where"), (None, "else where")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, fp int, component string")
    got = {(r["id"], r["component"]) for r in near_duplicate_groups(docs, "doc_id", "text").collect()}
    assert {(9, 4), (4, 4), (1, 1), (3, 1), (2, 2), (None, 2)} <= got
    assert near_duplicate_groups(docs, "doc_id", "text").count() == len(rows)
    assert near_duplicate_groups(docs.where("false"), "doc_id", "text").count() == 0


def test_one_row_of_a_group_stays_whatever_the_ids(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(400)) for c in "vw")
    rows = [(None, one), (None, one.upper()), (None, one.capitalize()), (3, two), (5, two.upper()), (5, "another text"), (None, two.capitalize())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert len(got) == 3 and {(3, two), (5, "another text")} < set(got)
    assert [t.lower() for i, t in got if i is None] == [one]


def test_query_over_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    prints = {i: fingerprint(t) % (1 << BITS) for i, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = smallest_reachable(prints, links)
    got = near_duplicates(spark, sf0001).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
