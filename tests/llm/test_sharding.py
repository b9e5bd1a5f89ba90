"""Shards of nearly equal bytes, and maps that move few slots."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from civiclens.llm.sharding import (
    SHARDS, balanced_map, document_shards, load_map, map_table, rebalanced_map, save_map, shard_records, slot_sizes, with_slots,
)


def test_sample_table_lies_in_equal_shards(spark, data_dir):
    root = str(data_dir / "sf0.01")
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    loads, places = defaultdict(int), defaultdict(list)
    rows = document_shards(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(raw) + 8, zlib.crc32(raw), "bytes")
        loads[r.shard] += r["size"]
        places[r.shard].append(r.slot)
    assert sorted(loads) == list(range(SHARDS))
    assert max(loads.values()) - min(loads.values()) <= max(r["size"] for r in rows)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_odd_rows(spark, odd_docs, odd_rows, no_docs):
    sized = with_slots(odd_docs)
    assigned = balanced_map(slot_sizes(sized), 3)
    placed = shard_records(sized, map_table(spark, assigned)).collect()
    assert len(placed) == len(odd_rows)
    for shard in range(3):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in placed if r.doc_id == 8}) == 1
    assert shard_records(with_slots(no_docs), map_table(spark, assigned)).count() == 0


def test_growing_moves_slots_into_the_new_shard_alone():
    rng = random.Random(2)
    sizes = [rng.randrange(500, 1500) for _ in range(4096)]
    before = balanced_map(sizes, 24)
    after = rebalanced_map(before, sizes, 25)
    moved = [(a, b) for a, b in zip(before, after) if a != b]
    assert {b for _, b in moved} == {24} and len(moved) < 4096 / 25 * 1.3
    loads = [sum(s for s, a in zip(sizes, after) if a == shard) for shard in range(25)]
    assert max(loads) - min(loads) <= 0.02 * sum(sizes) / 25


def test_a_stored_map_is_edited_for_one_more_shard(spark, data_dir, scratch_dir):
    shards = lambda n: {r.doc_id: r.shard for r in document_shards(spark, str(data_dir / "sf0.1"), n, f"{scratch_dir}/map").collect()}
    before, same, after = shards(24), shards(24), shards(25)
    assert same == before
    moved = [d for d in before if before[d] != after[d]]
    assert set(after.values()) == set(range(25)) and len(moved) < 2 * len(before) / 25


def test_maps_are_stored_in_versions(spark, scratch_dir):
    save_map(spark, [0, 1, 0], scratch_dir)
    old = load_map(spark, scratch_dir)
    save_map(spark, [0, 1, 2], scratch_dir)
    assert [r.shard for r in load_map(spark, scratch_dir).orderBy("virtual_slot").collect()] == [0, 1, 2]
    assert [r.shard for r in old.orderBy("virtual_slot").collect()] == [0, 1, 0]
