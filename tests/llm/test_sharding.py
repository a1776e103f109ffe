"""Virtual slots: near-equal shards, gapless places and small edits of the map."""

import random
import zlib

from tablelens.llm.sharding import SLOTS, assign_slots, balanced_shards, document_shards, rebalance, slot_map
from tablelens.sources.catalog import new_database


def loads(placed, sizes, shards):
    return [sum(sizes.get(v, 0) for v, s in enumerate(placed) if s == k) for k in range(shards)]


def test_one_more_shard_only_takes_slots():
    pick = random.Random(2)
    sizes = {v: pick.randint(1, 900) for v in range(SLOTS)}
    before = assign_slots(sizes, 16)
    assert max(loads(before, sizes, 16)) - min(loads(before, sizes, 16)) <= 900
    after = rebalance(before, sizes, 17)
    moved = [(a, b) for a, b in zip(before, after) if a != b]
    assert {b for _, b in moved} == {16}
    assert len(moved) < 1.5 * SLOTS / 17
    grown = loads(after, sizes, 17)
    assert max(grown) - min(grown) <= 0.02 * max(grown)
    assert rebalance(after, sizes, 17) == after


def test_fewer_shards_empty_the_last(spark):
    sizes = {v: 1 + v % 7 for v in range(SLOTS)}
    before = assign_slots(sizes, 5)
    after = rebalance(before, sizes, 4)
    assert set(after) == {0, 1, 2, 3}
    assert all(b == a for a, b in zip(before, after) if a < 4)
    assert max(loads(after, sizes, 4)) - min(loads(after, sizes, 4)) <= 7


def test_added_documents_move_few_slots_and_old_versions_stay(spark):
    table = f"{new_database(spark, 'slot_maps_test')}.documents"
    pick = random.Random(5)
    rows = [(i, "x" * pick.randint(0, 400)) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def shards(df):
        got = balanced_shards(df, "doc_id", "text", table).collect()
        totals = [sum(r["size"] for r in got if r["shard"] == s) for s in range(16)]
        assert max(totals) - min(totals) <= 0.011 * max(totals)
        return {r["id"]: r["shard"] for r in got}, {r["map_version"] for r in got}

    first, version = shards(docs.where("doc_id < 9000"))
    assert version == {1} and shards(docs.where("doc_id < 9000")) == (first, {1})
    held = slot_map(spark, table, 1)
    second, version = shards(docs)
    assert version == {2} and slot_map(spark, table, 1) == held
    assert sum(second[i] != shard for i, shard in first.items()) < 0.05 * len(first)


def test_odd_rows_get_gapless_places(spark):
    rows = [(i, "ü" * (i % 50)) for i in range(1, 300)] + [(None, None), (None, ""), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")
    maps = new_database(spark, "slot_maps_test")
    got = balanced_shards(docs, "doc_id", "text", f"{maps}.odd", shards=4).collect()
    assert len(got) == len(rows)
    assert sorted((r["id"] or -1, r["size"], r["text_crc32"]) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    for shard in range(4):
        places = sorted(r["place"] for r in got if r["shard"] == shard)
        assert places == list(range(len(places)))
    assert balanced_shards(docs.where("false"), "doc_id", "text", f"{maps}.empty").count() == 0


def test_query_over_documents(spark, sf001):
    got = document_shards(spark, sf001).collect()
    assert len({r["doc_id"] for r in got}) == len(got) == 1000
    totals = [sum(r["size"] for r in got if r["shard"] == s) for s in range(16)]
    assert max(totals) - min(totals) < 0.02 * max(totals)
