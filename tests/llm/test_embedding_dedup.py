"""Linked vectors against a comparison of all pairs."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablelens.llm import embedding_dedup
from tablelens.llm.embedding_dedup import fit_index, link_vectors, near_duplicate_vectors, unit_vectors


def expected(ids, vectors, size, least=0.95):
    points, rows = unit_vectors(vectors, size)
    linked = points @ points.T >= least
    np.fill_diagonal(linked, False)
    out = [[i, 0, i] for i in ids]
    component = [ids[r] for r in rows]
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            low = min([component[i], *(component[j] for j in np.flatnonzero(linked[i]))])
            changed |= low != component[i]
            component[i] = low
    for row, links, low in zip(rows, linked.sum(axis=1), component):
        out[row][1:] = [int(links), low]
    return sorted(map(tuple, out))


def family(random, n, size, spread):
    """``n`` vectors around one direction."""
    return random.normal(size=size) + spread * random.normal(size=(n, size))


@pytest.mark.parametrize("kind", ["float", "double"])
def test_families_copies_and_odd_vectors(spark, monkeypatch, kind):
    monkeypatch.setattr(embedding_dedup, "CELL", 40)  # many cells, and blocks in the large ones
    random = np.random.default_rng(2)
    near = [family(random, n, 12, s) for n, s in ((300, 0.12), (40, 0.2), (30, 0.25), (200, 1))]
    vectors = np.concatenate(near).astype("f4").tolist()
    vectors += [vectors[0]] * 50 + [[2 * x for x in vectors[1]], [-x for x in vectors[2]]]
    vectors += [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf"), *[1.0] * 11], [None, *[1.0] * 11], [1.0] * 5, [1e-30] * 12, [1e30] * 12]
    ids = [int(i) for i in random.permutation(len(vectors))]
    rows = [(i, v, 5, "x", 1.0) for i, v in zip(ids, vectors)]
    frame = spark.createDataFrame(rows, f"id long, v array<{kind}>, cell int, key string, vector double")
    got = sorted(tuple(r) for r in link_vectors(frame, "id", "v").collect())
    truth = expected(ids, vectors, 12)
    assert sum(r[1] for r in got) >= 0.98 * sum(r[1] for r in truth)
    assert all(a[1] <= b[1] for a, b in zip(got, truth))
    assert np.mean([a[2] == b[2] for a, b in zip(got, truth)]) > 0.98
    assert {r[0]: r[1:] for r in got}[ids[-4]] == (0, ids[-4])


def test_no_rows_and_no_ids(spark):
    frame = spark.createDataFrame([(None, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [1.0, 2.1]), (5, [-1.0, 2.0])], "id long, v array<double>")
    got = sorted(map(str, map(tuple, link_vectors(frame, "id", "v").collect())))
    assert got == ["(4, 2, 4)", "(4, 2, 4)", "(5, 0, 5)", "(None, 2, 4)"]
    assert link_vectors(frame.where("false"), "id", "v").count() == 0


def test_hardest_neighbours_are_reached():
    random = np.random.default_rng(3)
    points, _ = unit_vectors(np.concatenate([family(random, 500, 16, 0.6) for _ in range(12)]).tolist(), 16)
    index = fit_index(points[::2], 200_000, 0.95)
    aside = random.normal(size=points.shape)
    aside -= (aside * points).sum(axis=1, keepdims=True) * points
    near = 0.95 * points + np.sqrt(1 - 0.95**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    met = [a[0] in b or b[0] in a for a, b in zip(index.cells(points), index.cells(near))]
    assert np.mean(met) > 0.97


def test_query(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "embeddings.parquet"))
    got = near_duplicate_vectors(spark, sf001).collect()
    truth = expected(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), 64)
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == truth
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
