"""Splitting texts into words, a whole Arrow column at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_table(changes: dict[bytes, bytes]) -> bytes:
    """A table for ``translated`` that lower-cases A-Z and turns all bytes of each key into its value."""
    table = bytearray(bytes(range(256)).lower())
    for old, new in changes.items():
        for byte in old:
            table[byte] = new[0]
    return bytes(table)


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """``texts`` with each byte replaced by its entry of ``table``; a null text becomes empty.

    ``table`` maps ASCII to ASCII and keeps all other bytes, so the texts stay valid UTF-8.
    """
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    new = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    return pa.StringArray.from_buffers(len(texts), offsets, new, offset=texts.offset)


def coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words between ASCII white space, and for each occurrence its place among them and its text's."""
    split = pc.ascii_split_whitespace(texts)
    found, text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    is_word = pc.not_equal(pc.binary_length(found), 0)  # white space at the ends leaves empty strings
    coded = found.filter(is_word).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), text[is_word.to_numpy(zero_copy_only=False)]
