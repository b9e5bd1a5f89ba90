"""Storing intermediate tables, and working through batches of long texts in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

from civiclens.sources.sinks import stored

__all__ = ["stored", "text_slices"]


def text_slices(texts: list[str | None], max_chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``max_chars`` characters, at least one text each.

    They bound what a task holds in memory while it works through a batch of long texts.
    """
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > start and size + n > max_chars:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)
