"""Benchmark decontamination: find documents that hold a benchmark item, allowing for edits.

If an item of m characters occurs with at most k edits, text and item share at least
m + 1 - q*(k + 1) character q-grams, and these lie on neighbouring diagonals (place in the
text less place in the item). So shared q-grams are counted in overlapping diagonal bands,
bands that reach the bound are kept, and a banded alignment decides.

Texts and items are compared lower-cased, with ASCII punctuation and white space as single
spaces; characters are UTF-8 bytes. The item index is sent to all workers in blocks of
at most ``INDEX_BYTES`` of item text; a larger benchmark takes more passes.

Defined results: null or empty texts match nothing; items with fewer than ``Q`` characters
are no evidence and match nothing; null ids stay null; rows that share an id are compared each by
its own text; other columns are ignored or, when filtering, kept.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Q = 8  # one 64-bit integer
MAX_EDITS = 0.08  # of an item's characters
INDEX_BYTES = 8_000_000
STEP = 1 << 20  # characters of a long text that are searched at once
POSTINGS = 2_000_000  # shared q-grams that are counted at once
TABLE_BITS = 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def normalise(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode().translate(SPACES).split())


def grams(text: bytes) -> np.ndarray:
    """The q-gram at each place as an integer."""
    return np.ndarray(max(0, len(text) - Q + 1), "<u8", text, strides=(1,)) if len(text) >= Q else np.empty(0, "<u8")


def slots(keys: np.ndarray) -> np.ndarray:
    return (keys * MULTIPLIER) >> np.uint64(64 - TABLE_BITS)


def alignment(item: bytes, region: bytes, low: int, high: int) -> int:
    """Fewest edits that turn ``item`` into a part of ``region``, over diagonals ``low`` to ``high``."""
    a, width = np.frombuffer(item, np.uint8), high - low + 1
    padded = np.zeros(len(item) + width + abs(low) + len(region), np.int16)
    padded[-min(low, 0):-min(low, 0) + len(region)] = np.frombuffer(region, np.uint8)  # 0 matches nothing
    padded = padded[max(low, 0):]
    offsets = np.arange(width)
    row = -offsets  # edits less the diagonal's place, so that an insertion costs nothing
    for i in range(len(a)):
        changed = row + (padded[i:i + width] != a[i])
        np.minimum(changed[:-1], row[1:] + 2, out=changed[:-1])  # a deletion
        row = np.minimum.accumulate(changed)
    return int((row + offsets).min())


class ItemIndex:
    """Postings of all q-grams of some benchmark items."""

    def __init__(self, items: list[tuple[int | None, bytes]], max_edits: float) -> None:
        self.items = items
        m = np.array([len(t) for _, t in items])
        self.edits = np.minimum((m * max_edits).astype(int), m // Q - 1)  # the bound is 1 at least
        self.bound = m + 1 - Q * (self.edits + 1)
        self.shift = np.array([int(k).bit_length() for k in self.edits])  # half a band: 2**shift > edits
        keys = np.concatenate([grams(t) for _, t in items] or [np.empty(0, "<u8")])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(items)), m - Q + 1)[order]
        self.place = np.concatenate([np.arange(n - Q + 1) for n in m] or [np.empty(0, int)])[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[slots(self.keys)] = True
        self.longest = int(m.max(initial=0))

    def search(self, text: bytes) -> dict[int, int]:
        """Items found in a normalised text, with the fewest edits of each."""
        found: dict[int, int] = {}
        overlap = 2 * self.longest + Q
        for start in range(0, max(1, len(text) - overlap), STEP):
            self._search(text[start:start + STEP + overlap], found)
        return found

    def _bands(self, at: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands of items and diagonals with their numbers of shared q-grams; place ``at[i]`` of the text has ``n[i]`` postings."""
        ends, parts = np.cumsum(n), []
        cuts = np.searchsorted(ends, np.arange(POSTINGS, ends[-1], POSTINGS)).tolist()
        for a, b in zip([0, *cuts], [*cuts, len(at)]):
            own = n[a:b]
            posting = np.repeat(first[a:b] - np.cumsum(own) + own, own) + np.arange(own.sum())
            item = self.item[posting]
            diagonal = np.repeat(at[a:b], own) - self.place[posting] + self.longest
            parts.append(np.unique((item << 32) | (diagonal >> self.shift[item]), return_counts=True))
        if len(parts) == 1:
            return parts[0]
        bands, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return bands, np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)

    def _search(self, text: bytes, found: dict[int, int]) -> None:
        keys = grams(text)
        at = np.flatnonzero(self.table[slots(keys)])
        if not len(at):
            return
        first, last = (np.searchsorted(self.keys, keys[at], side) for side in ("left", "right"))
        if (last - first).sum() > POSTINGS:  # repetitive text
            wanted = np.array([found.get(k) != 0 for k in range(len(self.items))])  # the others can't be found any better
            before = np.append(0, np.cumsum(wanted[self.item]))
            needed = before[last] > before[first]
            at, first, last = at[needed], first[needed], last[needed]
            overlap, middle = 2 * self.longest + Q, len(text) // 2
            if (last - first).sum() > POSTINGS and middle > 2 * overlap:
                self._search(text[:middle + overlap], found)
                self._search(text[middle:], found)
                return
        if not (last - first).any():
            return
        bands, counts = self._bands(at, first, last - first)
        both = counts.copy()
        both[:-1] += np.where(bands[1:] == bands[:-1] + 1, counts[1:], 0)  # a band and the next overlap
        for band in bands[both >= self.bound[bands >> 32]]:
            k = int(band >> 32)
            if found.get(k, 1 << 30) == 0:
                continue
            half, wanted = 1 << int(self.shift[k]), self.items[k][1]
            low = (int(band & 0xFFFFFFFF) << int(self.shift[k])) - self.longest - half
            begin = max(0, low)
            region = text[begin:low + 4 * half + len(wanted)]
            edits = 0 if wanted in region else alignment(wanted, region, low - begin, low - begin + 4 * half)
            if edits <= self.edits[k]:
                found[k] = min(edits, found.get(k, edits))


def item_indexes(benchmark: DataFrame, max_edits: float = MAX_EDITS, index_bytes: int = INDEX_BYTES) -> Iterator[ItemIndex]:
    """Indexes over all items, each of at most ``index_bytes`` of text (or one longer item)."""
    items, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").toLocalIterator():
        text = normalise(row["text"])
        if len(text) < Q:
            continue
        if items and size + len(text) > index_bytes:
            yield ItemIndex(items, max_edits)
            items, size = [], 0
        items.append((row["item_id"], text))
        size += len(text)
    if items:
        yield ItemIndex(items, max_edits)


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """(doc_id, item_id, edits) for each benchmark item that a document holds; clean documents have no row."""
    schema = "doc_id long, item_id long, edits int"

    def matches(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id.as_py(), shared.value.items[k][0], edits)
                    for doc_id, text in zip(batch.column(0), batch.column(1))
                    for k, edits in sorted(shared.value.search(normalise(text.as_py())).items())
                ]
                columns = list(zip(*rows)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))], ["doc_id", "item_id", "edits"])

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)

    found = [matches(index) for index in item_indexes(benchmark, max_edits)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)


def keep_clean(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; texts are filtered where they are read."""
    text = docs.columns.index("text")
    for index in item_indexes(benchmark, max_edits):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not shared.value.search(normalise(t.as_py())) for t in batch.column(text)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items held by documents of the ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
