"""Token-id files against the tokenizers library, and damaged files."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civiclens.llm import rans
from civiclens.llm.token_output import END_ID, WordIds, default_tokenizer_file, read_token_files, token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


def expected(rows, tokenizer) -> list[tuple]:
    docs = sorted(
        ((r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [END_ID]) for r in rows),
        key=lambda d: (d[0] is not None, d[0] or 0, np.array(d[1], "<u2").tobytes()))
    out, start = [], 0
    for doc_id, ids in docs:
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_files_hold_the_ids_of_odd_rows(spark, odd_docs, odd_rows, no_docs, tokenizer):
    path = write_token_files(odd_docs, default_tokenizer_file(), block_tokens=1000)
    found = read_token_files(spark, path)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == expected(odd_rows, tokenizer)
    assert read_token_files(spark, write_token_files(no_docs, default_tokenizer_file())).count() == 0
    ids = {r.doc_id: r.ids for r in read_token_files(spark, path, with_ids=True).collect()}
    assert ids[6] == tokenizer.encode("one", add_special_tokens=False).ids + [END_ID]


def test_files_hold_the_sample_table(spark, sample, sample_rows, tokenizer):
    assert sorted(map(tuple, token_files(spark, sample).collect()), key=lambda r: r[1]) == expected(sample_rows, tokenizer)


def test_damaged_blocks_are_refused(spark, odd_docs, scratch_dir):
    path = write_token_files(odd_docs, default_tokenizer_file())
    blocks = spark.read.parquet(f"{path}/blocks").withColumn("words", F.concat("words", F.lit(b"\0\0\0\0")))
    blocks.write.parquet(f"{scratch_dir}/damaged/blocks")
    spark.read.parquet(f"{path}/symbols").write.parquet(f"{scratch_dir}/damaged/symbols")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, f"{scratch_dir}/damaged").collect()


def test_words_have_the_ids_of_whole_texts(tokenizer):
    rng = random.Random(3)
    pieces = ["it's", "Don't", "end.", "...", "''", "'s", "a'", "x-y", "3.14", "<|endoftext|>", "ΑΣ", "é", "́", "🙂!", "東京", "ß", "İ", " ", " ", "\x1c", "\x85", "\x00", "Ab,", "l'eau", "(b)", "_", "a_b", "ﬁ"]
    words = WordIds(tokenizer.to_str(), "<u4")
    for _ in range(3000):
        text = "".join(rng.choice(pieces) + rng.choice(["", " ", " ", "\n"]) for _ in range(rng.randrange(8)))
        assert np.frombuffer(next(words.encode(pa.array([text], pa.string()))), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("n", [0, 1, rans.LANES, rans.LANES * rans.CHECKPOINT + 5, 3 * rans.LANES * rans.CHECKPOINT])
def test_coder_round_trip_from_any_checkpoint(n):
    values = np.minimum(np.random.default_rng(n).geometric(0.05, n), 999).astype(np.uint16)
    table = rans.frequency_table(np.bincount(values, minlength=1000))
    words, points = rans.encode(values, table)
    assert (rans.decode(words, points, n, table) == values).all()
    span = rans.LANES * rans.CHECKPOINT
    for k in range(-(-n // span)):
        assert (rans.decode(words, points, n, table, k, k + 1) == values[k * span:(k + 1) * span]).all()
