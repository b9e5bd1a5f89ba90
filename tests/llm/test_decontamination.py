"""Benchmark leaks against an exhaustive alignment of every item with every text."""

from __future__ import annotations

import random
import tracemalloc

from civiclens.llm import decontamination
from civiclens.llm.decontamination import MAX_EDITS, Q, STEP, ItemIndex, benchmark_leaks, find_leaks, keep_clean, normalise


def fewest_edits(item: bytes, text: bytes) -> int:
    """Fewest edits that turn ``item`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def edited(text: str, edits: int, rng: random.Random) -> str:
    out = list(text)
    for _ in range(edits):
        at, kind = rng.randrange(len(out)), rng.randrange(3)
        out[at:at + (kind != 0)] = [rng.choice("xyz")] * (kind != 1)
    return "".join(out)


def test_search_finds_what_exhaustive_alignment_finds():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.randrange(2, 7)))
    items = [(i, normalise(" ".join(word() for _ in range(rng.randrange(6, 25))))) for i in range(8)]
    index = ItemIndex(items, MAX_EDITS)
    hits = 0
    for n in range(60):
        k = rng.randrange(len(items))
        part = edited(items[k][1].decode(), rng.randrange(0, 9), rng)
        text = normalise(" ".join([word(), word(), part, word(), word()]))
        want = {i: e for i, (_, item) in enumerate(items) if (e := fewest_edits(item, text)) <= index.edits[i]}
        assert index.search(text) == want
        hits += len(want)
    assert 20 < hits < 60


def test_items_in_long_texts_and_repetitive_texts():
    item = normalise("What is the tallest hill that can be seen from the old mill by the river?")
    index = ItemIndex([(1, item), (2, b"a" * 60)], MAX_EDITS)
    filler = b"nothing of note " * (STEP // 16 + 1)
    for at in (0, STEP - len(item) // 2, STEP, len(filler)):
        assert index.search(filler[:at] + b" " + item + b" " + filler) == {0: 0}
    assert index.search(filler) == {}
    assert index.search(b"a" * 3000) == {1: 0}


def test_odd_rows(spark, odd_docs, odd_rows, no_docs):
    items = spark.createDataFrame(
        [(1, "The river runs past the OLD mill, and the people"), (2, None), (3, ""), (4, "short"), (None, "ΣΑΣ 東京 🙂"), (1, "line one line two")],
        "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(odd_docs, items).collect()}
    assert found == {(1, 1), (2, 1), (8, 1), (None, 1), (9, None), (12, 1)}
    kept = keep_clean(odd_docs, items)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(d) for d, t, _ in odd_rows if d not in (1, 2, 8, 9, 12) and (d or t is None))
    assert find_leaks(no_docs, items).count() == 0 and find_leaks(odd_docs, items.where("false")).count() == 0
    assert keep_clean(odd_docs, items.where("false")).count() == len(odd_rows)


def test_every_item_held_by_the_sample_table_is_found(spark, sample, sample_rows):
    items = [(r.item_id, normalise(r.text)) for r in spark.read.parquet(f"{sample}/benchmark.parquet").collect()]
    want = {(d, i) for d, text, _ in sample_rows for i, item in items if len(item) >= Q and item in normalise(text)}
    assert want and want <= {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, sample).collect()}


def test_counting_in_pieces_changes_nothing(monkeypatch):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("ab") for _ in range(rng.randrange(1, 4)))
    items = [(i, normalise(" ".join(word() for _ in range(rng.randrange(10, 30))))) for i in range(12)] + [(12, b"ab " * 20 + b"ab")]
    index = ItemIndex(items, MAX_EDITS)
    texts = [normalise(" ".join(word() for _ in range(400)) + " " + edited(rng.choice(items)[1].decode(), rng.randrange(5), rng) + " ab" * rng.randrange(60)) for _ in range(30)]
    whole = [index.search(t) for t in texts]
    monkeypatch.setattr(decontamination, "POSTINGS", 50)
    assert [index.search(t) for t in texts] == whole and sum(map(len, whole)) > 30


def test_long_repetitive_text_is_searched_in_bounded_memory():
    items = [(0, normalise("tick tock " * 40))]
    text = normalise("tick tock " * 2_000_000)
    index = ItemIndex(items, MAX_EDITS)
    tracemalloc.start()
    try:
        assert index.search(text) == {0: 0}
        assert tracemalloc.get_traced_memory()[1] < 500_000_000
    finally:
        tracemalloc.stop()
