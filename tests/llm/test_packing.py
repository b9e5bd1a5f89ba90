"""Packing against a plain version of its rule, and the rows and limits that a packing must keep."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civiclens.llm.packing import pack_documents, packed_documents, place_pieces, sum_of_squares
from civiclens.llm.token_output import default_tokenizer_file


def plain_packing(lengths: list[int], size: int) -> list[int]:
    """Try each piece in every open sequence and in a new one, and count the squares anew each time."""
    gaps: list[int] = []
    for length in lengths:
        def squares(after: list[int]) -> int:
            return sum(after.count(g) ** 2 for g in set(after) - {0})

        options = [(squares(gaps[:i] + [g - length] + gaps[i + 1:]), g, i) for i, g in enumerate(gaps) if g >= length]
        options.append((squares([*gaps, size - length]), size, len(gaps)))
        _, _, i = min(options)
        gaps = gaps + [size] if i == len(gaps) else gaps
        gaps[i] -= length
    return sorted(gaps)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_pieces_go_where_the_squares_stay_smallest(lengths):
    places, offsets, gaps = sum_of_squares(lengths, 12)
    assert sorted(gaps) == plain_packing(lengths, 12)
    filled = [0] * len(gaps)
    for place, offset, length in zip(places, offsets, lengths):
        assert offset == filled[place]
        filled[place] += length
    assert [12 - f for f in filled] == gaps


@pytest.mark.parametrize("group_tokens", [1 << 20, 2000])
def test_few_sequences_in_any_number_of_groups(spark, group_tokens):
    share = F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000  # most documents are short
    pieces = spark.range(3000).select(F.col("id").alias("piece_id"), (1 + 99 * share ** 3).cast("int").alias("length"))
    placed = place_pieces(pieces, 100, group_tokens).join(pieces, "piece_id").toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(placed.piece_id) == list(range(3000))
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 100
    assert placed.sequence_id.nunique() <= 1.01 * placed.length.sum() / 100 + 1


def test_pieces_that_never_fill_a_sequence_end(spark):
    pieces = spark.range(200).select(F.col("id").alias("piece_id"), F.lit(60).alias("length"))
    assert place_pieces(pieces, 100, 500).select("sequence_id").distinct().count() == 200


def test_sequences_hold_every_text(spark, odd_docs, odd_rows, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    rows = pack_documents(odd_docs, default_tokenizer_file(), size=512, end_id=1, group_tokens=5000).collect()
    assert all(len(r.ids) <= 4 * 512 for r in rows)
    parts: dict = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        end = 0
        for p in r.pieces:
            assert p.offset == end and p.start == p.piece * 512
            end += p.length
            parts.setdefault(p.doc_id, []).append((p.piece, ids[p.offset:end]))
        assert end == len(ids)
    for doc_id in {r[0] for r in odd_rows}:
        expected = []
        for text in (r[1] for r in odd_rows if r[0] == doc_id):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            expected += [(k // 512, ids[k:k + 512]) for k in range(0, len(ids), 512)]
        assert sorted(parts[doc_id]) == sorted(expected)
    assert pack_documents(no_docs, default_tokenizer_file()).count() == 0


def test_sample_is_packed_tightly(spark, sample, sample_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    rows = {(r.doc_id, r.piece): r for r in packed_documents(spark, sample).collect()}
    for doc_id, text, _ in sample_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k in range(0, len(ids), 4096):
            row = rows.pop((doc_id, k // 4096))
            assert (row.start, row.length, row.ids_crc32) == (k, len(ids[k:k + 4096]), zlib.crc32(ids[k:k + 4096]))
    assert not rows
