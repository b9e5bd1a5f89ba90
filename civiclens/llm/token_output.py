"""Token-id files: the whole corpus tokenized and entropy-coded for parallel reading.

``write_token_files`` tokenizes every text, appends an end id to each document and writes
the ids in ascending doc_id order, or in an order that the caller gives, as blocks of whole documents. All blocks share one
frequency table and are coded by a static range asymmetric numeral system (``rans``);
each has its own checkpoints and checksum, so any block, or any part of one, is decoded
without the others. ``read_token_files`` turns the files back into one row per document.

The files are Parquet data sets on shared storage (``blocks``, and ``symbols`` with the
frequency table), so a lost executor costs only its unfinished tasks.

Defined results: a null text is an empty text, which has the end id alone; a null doc_id
comes first; rows that share a doc_id stay separate documents, ordered by their ids; an
empty table gives an empty file set; other columns are ignored.
"""

from __future__ import annotations

import os
import re
import string
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm import rans
from civiclens.llm.storage import stored, text_slices
from civiclens.sources.sinks import new_attempt_id, output_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_TOKENS = 1 << 20
CACHED_WORDS = 400_000
PUNCTUATION = string.punctuation.encode()
SPECIAL = b"<|"
#: Letters of Latin scripts beyond ASCII that have one code point in any normal form and one lower-case letter.
LATIN = re.compile("[a-zß-öø-ÿāăąćĉċčďđēĕėęěĝğġģĥħĩīĭįıĵķĺļľłńņňōŏőœŕŗřśŝşšţťũūŭůűųŵŷźżž]+")


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is printed, else one from 256 on."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printed else next(others)) for b in range(256)]


BYTE_LETTERS = dict(enumerate(byte_letters()))

BLOCK_SCHEMA = (
    "part int, seq long, first_token long, n_tokens long, doc_ids array<bigint>, "
    "doc_tokens array<bigint>, words binary, checkpoints binary, checksum long"
)


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class WordIds(dict):
    """Ids of words as bytes, encoded when first met and kept.

    Once ``CACHED_WORDS`` words are held they become the older half, from which words that are
    met again come back; the older half before them is forgotten. So common words stay.

    It serves tokenizers that drop white space, ignore case and never join letters to the
    punctuation after them. The ids of a text are then those of its words in turn, those of a
    word with punctuation at its end are those of both parts, and a word of Latin letters
    alone needs no normalising before the vocabulary model.
    """

    def __init__(self, definition: str, dtype: str) -> None:
        super().__init__()
        self.tokenizer, self.pack = _tokenizer(definition), {"<u2": "<%dH", "<u4": "<%dI"}[dtype]
        self.model, self.older = self.tokenizer.model, {}

    def __missing__(self, word: bytes) -> bytes:
        known = self.older.get(word)
        if known is not None:
            return self._keep(word, known)
        low = word.lower()
        core = low.rstrip(PUNCTUATION)
        if SPECIAL in word:  # may hold a special token, which is matched as it is written
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        elif low.isalpha():
            ids = [t.id for t in self.model.tokenize(low.decode())]
        elif core != low and core[-1:].isalpha():
            return self._keep(word, self[core] + self[low[len(core):]])
        elif LATIN.fullmatch(lowered := low.decode().lower()):
            ids = [t.id for t in self.model.tokenize(lowered.encode().decode("latin-1").translate(BYTE_LETTERS))]
        else:
            ids = self.tokenizer.encode(low.decode(), add_special_tokens=False).ids
        return self._keep(word, struct.pack(self.pack % len(ids), *ids))

    def _keep(self, word: bytes, ids: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text; a word that occurs several times in ``texts`` is looked up once."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().cast(pa.binary()).dictionary_encode()
        ids = pa.array([self[w] for w in coded.dictionary.to_pylist()], pa.large_binary()).take(coded.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy(zero_copy_only=False)))
        places = ends[words.offsets.to_numpy() - words.offsets[0].as_py()].tolist()
        data = ids.buffers()[2] or pa.py_buffer(b"")
        for start, end in zip(places, places[1:]):
            yield data[start:end].to_pybytes()


@lru_cache(maxsize=1)
def word_ids(definition: str, dtype: str) -> WordIds:
    """The words that this Python process has met, for all tasks that it runs."""
    return WordIds(definition, dtype)


def id_type(definition: str, end_id: int) -> str:
    """The smallest little-endian type that holds all ids of a tokenizer, and ``end_id``."""
    return "<u2" if max(_tokenizer(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def _tokenize(docs: DataFrame, definition: str, end_id: int, dtype: str, position: Column) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(shared.value, dtype), np.array([end_id], dtype).tobytes()
        for batch in batches:
            texts = batch.column(1)
            ids = [ids + end for a, b in text_slices(texts.to_pylist()) for ids in words.encode(texts[a:b])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), batch.column(2)], ["doc_id", "ids", "position"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", position.cast("string").alias("position"))
    return texts.mapInArrow(run, "doc_id long, ids binary, position string")


def _count_symbols(encoded: DataFrame, n_symbols: int, dtype: str) -> np.ndarray:
    """How often each id occurs in the whole corpus; at most one row per id reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_symbols, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype), minlength=n_symbols)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    counts = np.zeros(n_symbols, np.int64)
    for row in encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def _encode_blocks(encoded: DataFrame, freq: np.ndarray, dtype: str, block_tokens: int) -> DataFrame:
    shared = encoded.sparkSession.sparkContext.broadcast(freq)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = rans.FrequencyTable(shared.value), TaskContext.get().partitionId()
        docs: list[tuple[int | None, bytes]] = []
        seq = first = waiting = 0

        def block() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(ids for _, ids in docs), dtype)
            words, points = rans.encode(values, table)
            width = np.dtype(dtype).itemsize
            return pa.RecordBatch.from_pylist([{
                "part": part, "seq": seq, "first_token": first, "n_tokens": len(values),
                "doc_ids": [d for d, _ in docs], "doc_tokens": [len(ids) // width for _, ids in docs],
                "words": words, "checkpoints": points, "checksum": rans.checksum(words, points),
            }], schema=pa.schema([
                ("part", pa.int32()), ("seq", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                ("words", pa.binary()), ("checkpoints", pa.binary()), ("checksum", pa.int64()),
            ]))

        for batch in batches:
            for doc in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs.append(doc)
                waiting += len(doc[1]) // np.dtype(dtype).itemsize
                if waiting >= block_tokens:
                    yield block()
                    seq, first, waiting, docs = seq + 1, first + waiting, 0, []
        if docs:
            yield block()

    ordered = encoded.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id", "ids")
    return ordered.mapInArrow(run, BLOCK_SCHEMA)


def write_token_files(
    docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, out_dir: str | None = None,
    block_tokens: int = BLOCK_TOKENS, position: Column | None = None,
) -> str:
    """Tokenize ``docs`` (doc_id, text) and write them as token-id files; returns their folder.

    ``tokenizer_file`` is a definition for the tokenizers library of the kind that ``WordIds``
    serves. It is read by the driver alone. Documents are written by ascending ``position``, a
    text, if it is given, then by doc_id.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession
    n_symbols = max(_tokenizer(definition).get_vocab_size(), end_id + 1)
    dtype = id_type(definition, end_id)
    encoded = stored(_tokenize(docs, definition, end_id, dtype, F.lit(None) if position is None else position), "token-ids", out_dir)
    freq = rans.frequency_table(_count_symbols(encoded, n_symbols, dtype)).freq.astype(np.int64)
    path = f"{output_dir(spark, out_dir, 'corpus', 'token-files')}-{new_attempt_id()}"
    _encode_blocks(encoded, freq, dtype, block_tokens).write.parquet(f"{path}/blocks")
    rows = [(int(i), int(freq[i])) for i in np.flatnonzero(freq)]
    spark.createDataFrame(rows, "id int, freq int").coalesce(1).write.parquet(f"{path}/symbols")
    return path


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of token-id files: doc_id, start, n_tokens, ids_crc32 (and ids).

    ``start`` counts the ids of all documents before it. A block whose checksum differs from
    what was written raises an error.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    symbols = spark.read.parquet(f"{path}/symbols").collect()
    freq = np.zeros(max((r["id"] for r in symbols), default=0) + 1, np.int64)
    for row in symbols:
        freq[row["id"]] = row["freq"]
    before, offsets = 0, {}
    for row in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():  # one row per file
        offsets[row["part"]] = before
        before += row["n"]
    shared = spark.sparkContext.broadcast((freq, offsets))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freq, offsets = shared.value
        table = rans.FrequencyTable(freq)
        for batch in batches:
            for i in range(batch.num_rows):
                b = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if rans.checksum(b["words"], b["checkpoints"]) != b["checksum"]:
                    raise ValueError(f"block {b['seq']} of part {b['part']} is damaged")
                ids = rans.decode(b["words"], b["checkpoints"], b["n_tokens"], table).astype("<u4")
                ends = np.cumsum(b["doc_tokens"])
                starts = ends - b["doc_tokens"]
                crcs = [zlib.crc32(ids[s:e]) for s, e in zip(starts, ends)]
                columns = [
                    pa.array(b["doc_ids"], pa.int64()), pa.array(starts + offsets[b["part"]] + b["first_token"]),
                    pa.array(b["doc_tokens"], pa.int64()), pa.array(crcs, pa.int64()),
                ]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    return blocks.mapInArrow(run, schema)


def default_tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_documents(docs: DataFrame, position: Column | None = None) -> DataFrame:
    """Write ``docs`` as token-id files and return one row per document, read back from them."""
    return read_token_files(docs.sparkSession, write_token_files(docs, default_tokenizer_file(), position=position))


def encode_in_stored_order(docs: DataFrame) -> DataFrame:
    """Like ``encode_documents``, in the order in which a sorted table was written.

    That order is known of tables read straight from Parquet files; others are encoded by doc_id.
    """
    row = F.lpad(F.col("_metadata.row_index").cast("string"), 12, "0")
    part = F.lpad(F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1), 12, "0")  # numbers of more digits aren't padded in names
    position = F.concat_ws(":", part, "_metadata.file_name", row)
    try:
        docs.select(position)
    except AnalysisException:
        return encode_documents(docs)
    return encode_documents(docs, position)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token-id files of the whole ``documents`` table: place, length and checksum of each document."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"))
