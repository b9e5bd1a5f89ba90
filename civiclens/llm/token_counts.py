"""Token counts of a unigram tokenizer, without building any token.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character, and a
dynamic programme carries the best score and its number of tokens. White space is text like any
other: spaces become ``MARK``, one more stands before the text, and line breaks and runs of spaces
count. A character that isn't in the vocabulary scores ``UNKNOWN`` less than the worst piece and
counts as its UTF-8 bytes. Of equally good segmentations the one that was found first stays.

Defined results: null and empty texts have 0 tokens; a null doc_id stays null; rows that
share a doc_id are counted each by its own text; other columns are ignored.
"""

from __future__ import annotations

import math
import os
import re
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES_FILE = "piece_bpe_32k.model"
UNKNOWN = 10.0
MARK = "▁"  # stands for a space
CACHED_WORDS = 200_000
CACHED_SIZE = 64  # characters of the longest word that is kept


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """(piece, log score) of the text pieces in a SentencePiece model file, those of white space included.

    The file holds merge ranks, not probabilities. It orders pieces by how common they are; scores follow
    Zipf's law over that order.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kept = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))
    ]
    return [(piece, -math.log(rank + 1.0)) for rank, piece in enumerate(kept, 1)]


class PieceCounter(dict):
    """Number of tokens of each word, counted when first met and kept, up to ``CACHED_WORDS`` words.

    A word here is a stretch of text that no piece crosses the borders of: spaces with what follows them, or a line break.
    """

    def __init__(self, vocabulary: Sequence[tuple[str, float]]) -> None:
        import ahocorasick

        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN
        pieces = [piece for piece, _ in vocabulary]
        self.longest = max(map(len, pieces))
        breaks = "" if any("\n" in piece for piece in pieces) else "\n"
        crossed = any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.words = re.compile("(?s:.+)" if crossed else f"{MARK}+[^{MARK}{breaks}]*|[^{MARK}{breaks}]+" + "|\n" * bool(breaks))

    def __missing__(self, word: str) -> int:
        n = self.pieces(word)
        if len(word) <= CACHED_SIZE:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n

    def pieces(self, text: str) -> int:
        """Tokens of the best segmentation of ``text``; only as many places are kept as the longest piece has characters."""
        best, count = deque([0.0], self.longest), deque([0], self.longest)
        matches = self.automaton.iter(text)
        last, piece = next(matches, (-1, None))  # the longest piece that ends at a place comes first
        for end in range(len(text)):
            top, n, single = -math.inf, 0, False
            while last == end:
                size, score = piece
                total = best[-size] + score
                if total > top:
                    top, n = total, count[-size] + 1
                single |= size == 1
                last, piece = next(matches, (-1, None))
            if not single and best[-1] + self.unknown > top:
                top, n = best[-1] + self.unknown, count[-1] + len(text[end].encode())
            best.append(top)
            count.append(n)
        return count[-1]

    def count(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.words.findall(MARK + text.replace(" ", MARK)))) if text else 0


def count_tokens(docs: DataFrame, vocabulary: Sequence[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_tokens) under the unigram model of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(list(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document of the ``documents`` table."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), unigram_vocabulary(model_file))
