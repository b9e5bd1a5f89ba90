"""Best-fit packing of documents into training sequences of a fixed length.

Documents are tokenized and only those longer than a sequence are cut. Pieces are then placed, longest first,
by the sum-of-squares rule: each goes where it makes the sum of the squared numbers of open sequences
per remaining gap smallest. That keeps all gaps in stock, so later pieces find one that they fill.

Pieces are dealt into groups of bounded size that are packed independently. The few sequences that a group leaves open
are taken apart and packed again with those of the other groups, in ever fewer groups, so the
total stays near the least possible at any size of corpus.

Defined results: a null text is an empty text, which has the end id alone; null and repeated doc_ids are
documents like others; an empty table gives no sequences; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.storage import stored, text_slices
from civiclens.llm.token_output import default_tokenizer_file, id_type, word_ids

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_TOKENS = 1 << 20
SLICE_CHARS = 16_000_000  # a word is looked up once in each slice
FULL_ENOUGH = 127 / 128  # sequences filled to this share aren't packed again
REPACKED = 1 / 4  # at most this share of a group's sequences, the least filled, so that every round is smaller
PLACES = "piece_id long, length int, sequence_id long, offset int, open boolean"


def sum_of_squares(lengths: list[int], size: int) -> tuple[list[int], list[int], list[int]]:
    """Sequence and offset of each piece, placed in the order given, and the gap left in each sequence."""
    n = np.zeros(size + 1, np.int64)  # open sequences by gap
    open_: list[list[int]] = [[] for _ in range(size + 1)]
    places, offsets, gaps = [], [], []
    for length in lengths:
        added = 2 * (n[: size - length] - n[length:size]) + 2  # to the sum of squares, for each gap from ``length``
        added[:1] = 1 - 2 * n[length]
        added[n[length:size] == 0] = np.iinfo(np.int64).max
        best = int(added.argmin()) if len(added) else 0
        if len(added) and added[best] <= 2 * n[size - length] + 1:
            gap = length + best
            place = open_[gap].pop()
            n[gap] -= 1
        else:
            gap, place = size, len(gaps)
            gaps.append(size)
        places.append(place)
        offsets.append(size - gap)
        gaps[place] = gap - length
        if gap > length:
            open_[gap - length].append(place)
            n[gap - length] += 1
    return places, offsets, gaps


def tokenized_pieces(docs: DataFrame, definition: str, end_id: int, size: int, dtype: str) -> DataFrame:
    """(piece_id, doc_id, piece, start, length, ids): every document's ids and ``end_id``, cut after each ``size`` ids."""
    bytes_each = np.dtype(dtype).itemsize
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, width = word_ids(shared.value, dtype), np.array([end_id], dtype).tobytes(), bytes_each * size
        piece_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for a, b in text_slices(batch.column(1).to_pylist(), SLICE_CHARS):
                rows = []
                for doc_id, ids in zip(batch.column(0)[a:b].to_pylist(), words.encode(batch.column(1)[a:b])):
                    ids += end
                    rows += [(doc_id, k, ids[k * width:(k + 1) * width]) for k in range(math.ceil(len(ids) / width))]
                doc_ids, pieces, ids = zip(*rows)
                k = np.array(pieces, np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(piece_id, piece_id + len(k))), pa.array(doc_ids, pa.int64()), pa.array(k),
                    pa.array(k.astype(np.int64) * size), pa.array(np.array([len(x) // bytes_each for x in ids], np.int32)), pa.array(ids, pa.binary()),
                ], ["piece_id", "doc_id", "piece", "start", "length", "ids"])
                piece_id += len(k)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "piece_id long, doc_id long, piece int, start long, length int, ids binary")


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """(piece_id, sequence_id, offset) of ``pieces`` (piece_id, length). A sequence is named after its first piece."""

    def pack(table: pa.Table) -> pa.Table:
        lengths, ids = table["length"].to_numpy(), table["piece_id"].to_numpy()
        order = np.lexsort((ids, -lengths))
        places, offsets, gaps = sum_of_squares(lengths[order].tolist(), size)
        firsts = ids[order][np.unique(places, return_index=True)[1]]
        still_open = np.array(gaps) > (1 - FULL_ENOUGH) * size
        still_open[np.argsort(gaps, kind="stable")[: math.ceil((1 - REPACKED) * len(gaps))]] = False
        return pa.table({
            "piece_id": ids[order], "length": lengths[order], "sequence_id": firsts[places],
            "offset": np.array(offsets, np.int32), "open": still_open[places]})

    whole = pieces.where(F.col("length") == size).select("piece_id", F.col("piece_id").alias("sequence_id"), F.lit(0).alias("offset"))
    done, rest = [whole], pieces.where(F.col("length") < size).select("piece_id", "length")
    while True:
        groups = math.ceil((rest.agg(F.sum("length")).first()[0] or 0) / group_tokens)
        dealt = rest.withColumn("group", F.pmod(F.xxhash64("piece_id"), F.lit(max(1, groups))))
        placed = stored(dealt.groupBy("group").applyInArrow(pack, PLACES), "packed-places")
        if groups <= 1:
            return reduce(DataFrame.union, [*done, placed.select("piece_id", "sequence_id", "offset")])
        done.append(placed.where("not open").select("piece_id", "sequence_id", "offset"))
        rest = placed.where("open").select("piece_id", "length")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Training sequences of ``docs`` (doc_id, text): sequence_id, ids, pieces.

    ``ids`` are little-endian unsigned 32-bit numbers, at most ``size`` of them; ``pieces`` says which
    part of which document lies where in them. ``tokenizer_file`` is read by the driver alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    dtype = id_type(definition, end_id)
    pieces = stored(tokenized_pieces(docs, definition, end_id, size, dtype), "packed-pieces")
    places = place_pieces(pieces.select("piece_id", "length"), size, group_tokens)
    laid = pieces.join(places, "piece_id").repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each run of pieces of the same sequence; a run may go on in the next batch."""
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            last = table.num_rows - int((table["sequence_id"].to_numpy() == table["sequence_id"][-1].as_py()).sum())
            held = table.slice(last)
            if last:
                yield sequences(table.slice(0, last))
        if held is not None:
            yield sequences(held)

    def sequences(table: pa.Table) -> pa.RecordBatch:
        ids, starts = np.unique(table["sequence_id"].to_numpy(), return_index=True)
        ends = np.append(starts, table.num_rows).astype(np.int32)
        parts = table["ids"].to_pylist()
        fields = ["doc_id", "piece", "start", "length", "offset"]
        structs = pa.StructArray.from_arrays([table[c].combine_chunks() for c in fields], fields)
        return pa.RecordBatch.from_arrays([
            pa.array(ids), pa.array([np.frombuffer(b"".join(parts[a:b]), dtype).astype("<u4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends), structs)], ["sequence_id", "ids", "pieces"])

    rows = laid.select("sequence_id", "doc_id", "piece", "start", "length", "offset", "ids")
    return rows.mapInArrow(
        join_ids, "sequence_id long, ids binary, pieces array<struct<doc_id: long, piece: int, start: long, length: int, offset: int>>")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of the ``documents`` table lies in the packed training sequences."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer_file())
    placed = packed.select("sequence_id", "ids", F.inline("pieces"))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
        F.crc32(F.substring("ids", F.col("offset") * 4 + 1, F.col("length") * 4)).alias("ids_crc32"),
        "sequence_id", F.col("offset").cast("long").alias("offset"))
