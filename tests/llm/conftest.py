"""Documents for the corpus operators: odd rows made up for the tests, and the sample table."""

from __future__ import annotations

import pytest

PROSE = "the river runs past the old mill and the people of the town walk there in the evening"


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, source): nulls, repeats, ties, empty and long texts. All made up for the tests."""
    return [
        (1, PROSE, "a"), (2, PROSE + " again", "a"), (3, None, "a"), (4, "", None), (5, " \t\r\n ", "b"), (6, "one", "b"),
        (7, "One two", "b"), (8, PROSE.upper(), None), (8, PROSE.upper(), None), (9, "naïve café Straße ΣΑΣ 東京 🙂 é", "c"),
        (10, "word " * 60_000, "a"), (11, "x" * 50_000, "a"), (12, "line one\n\nline two\nline one\n", "a"),
        (13, "line two\nline one\nline one", "a"), (None, PROSE, "a"), (None, None, None), (14, "<|endoftext|> it's don't... (a) '' 3.14", "c"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows beside columns with names that operators use themselves."""
    rows = [(*row, 0, "x", 1.5, "y") for row in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, fp int, words string, knots double, component_id string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample_rows(spark, sample) -> list[tuple]:
    return [tuple(r) for r in spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text", "source").collect()]
