"""Piece counts against the unigram model of the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from civiclens.llm.token_counts import MARK, PIECES_FILE, PieceCounter, count_tokens, document_token_counts, unigram_vocabulary


def library_tokenizer(vocabulary) -> Tokenizer:
    worst = min(score for _, score in vocabulary)
    octets = [(f"<0x{i:02X}>", worst) for i in range(256)]  # for characters outside the vocabulary
    tokenizer = Tokenizer(models.Unigram([("<unk>", worst), *vocabulary, *octets], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(MARK, "always", split=False)
    return tokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return unigram_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))


def test_ties_and_unknown_characters_follow_the_library():
    rng = random.Random(4)
    for n in range(300):
        pieces = {MARK} | {"".join(rng.choice("abc" + MARK) if i == 0 else rng.choice("abc") for i in range(rng.randrange(1, 5))) for _ in range(12)}
        small = [(p, -float(rng.randrange(1, 5))) for p in sorted(pieces)]
        counter, library = PieceCounter(small), library_tokenizer(small)
        for _ in range(20):
            text = " ".join("".join(rng.choice("abcz?") for _ in range(rng.randrange(1, 9))) for _ in range(3))
            assert counter.count(text) == len(library.encode(text).ids), (small, text)


def test_odd_rows_and_sample_table(spark, odd_docs, odd_rows, no_docs, sample, sample_rows, vocabulary):
    library = library_tokenizer(vocabulary)
    want = lambda rows: sorted(((r[0], len(library.encode(r[1] or "").ids)) for r in rows), key=str)
    assert sorted(map(tuple, count_tokens(odd_docs, vocabulary).collect()), key=str) == want(odd_rows)
    assert sorted(map(tuple, document_token_counts(spark, sample).collect()), key=str) == want(sample_rows)
    assert count_tokens(no_docs, vocabulary).count() == 0


def test_unknown_characters_count_as_bytes_and_white_space_counts(vocabulary):
    counter, library = PieceCounter(vocabulary), library_tokenizer(vocabulary)
    assert counter.count("ᚠᚢᚦᚨᚱᚲ") == 1 + 6 * 3
    assert counter.count("a\n\nb") == counter.count("a") + 3
    for text in ["  a\n\nb  ᚠᚢ ", "\n", " ", "\t\tx\r\n  y", " 🙂 é 東京 ꙮ", "a" + " " * 50 + "b", "if (x) {\r\n    y();\r\n}"]:
        assert counter.count(text) == len(library.encode(text).ids), repr(text)
