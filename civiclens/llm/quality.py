"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Each text is reduced to a few transformed statistics (length, repetition, symbols, case).
Each class gets a Gaussian with its own mean and a covariance shrunk towards the pooled
variances. A text's score is the difference of the two log densities, taken from Mahalanobis
distances through Cholesky factors inverted once, and mapped to a probability by a logistic
curve fitted on the same labelled rows.

Labels are learnt from all labelled rows outside the held-out fifth; only sums per task reach
the driver.

Defined results: a null text is an empty text and gets a score like any other; a document
whose label is null, or that has no label, is scored but not learnt from; without labelled
rows of both classes every score is the share of good rows (0.5 without any); rows that
share a doc_id are scored each by its own text; other columns are ignored.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.storage import stored

THRESHOLD = 0.3
SHRINKAGE = 0.1
HELD_OUT_FOLDS = 5
WINDOW = 64  # words
UPPER, LETTERS, DIGITS = (x.encode() for x in (string.ascii_uppercase, string.ascii_letters, string.digits))
SYMBOLS = "".join(sorted(set(string.punctuation) - set(".,"))).encode()
N_FEATURES = 9
BIN = 0.25  # width of the bins of log-density differences for the logistic curve


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text, finite for any text."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = max(1, len(words)), max(1, len(raw))
    count = lambda kept: len(raw) - len(raw.translate(None, kept))
    letters = max(1, count(LETTERS))
    repeats = sum(map(operator.eq, words, words[1:]))
    windows = [words[i:i + WINDOW] for i in range(0, len(words), WINDOW)]
    distinct = sum(len(set(w)) for w in windows)
    short = sum(len(w) == 1 for w in words)
    share = lambda part, whole: float(np.log(part / whole + 0.01))
    return [
        float(np.log1p(len(words))), float(np.log(size / n)), share(count(SYMBOLS), size), share(count(UPPER), letters),
        share(count(DIGITS), size), share(repeats, n), share(distinct, n), share(short, n), share(count(b".,"), n),
    ]


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and log normalisers by class, and the logistic curve."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        """Log density of class 1 less that of class 0, for each row."""
        logs = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return logs[1] - logs[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(x) + self.intercept, -700, 700)))


def held_out(doc_id: str = "doc_id", fold: int = 0) -> F.Column:
    """True for the fold of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == fold, F.lit(False))


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x): the statistics of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, x array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)


def _logistic(values: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through binned labels, by damped Newton steps."""
    design, n = np.column_stack([values, np.ones(len(values))]), good + bad
    target = (good + 1e-3) / (n + 2e-3)
    w = np.array([0.1, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -500, 500)))
        gradient = design.T @ (n * (target - p)) - 1e-3 * w
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), gradient)
        w += step * min(1.0, 1.0 / (np.abs(step).max() + 1e-12))
    return float(w[0]), float(w[1])


def fit_quality(stats: DataFrame, labels: DataFrame, label: str = "quality", shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit the discriminant on ``stats`` (doc_id, x) of the rows that ``labels`` (doc_id, ``label``) marks 0 or 1."""
    marked = labels.where(F.col(label).isin(0, 1) & ~held_out()).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("y"))
    rows = stats.join(marked, "doc_id").select("y", "x")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + N_FEATURES + N_FEATURES**2))
        for batch in batches:
            y, x = batch.column(0).to_numpy(), _matrix(batch.column(1))
            for c in (0, 1):
                own = x[y == c]
                total[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(total.tolist())], ["y", "sums"])

    total = np.zeros((2, 1 + N_FEATURES + N_FEATURES**2))
    for row in rows.mapInArrow(sums, "y long, sums array<double>").collect():  # two short rows per task
        total[row["y"]] += row["sums"]
    n = total[:, 0]
    if n.min() == 0:
        share = (n[1] + 1) / (n.sum() + 2)
        flat = np.zeros((2, N_FEATURES, N_FEATURES))
        return QualityModel(np.zeros((2, N_FEATURES)), flat, np.zeros(2), 0.0, float(np.log(share / (1 - share))))
    means = total[:, 1:1 + N_FEATURES] / n[:, None]
    spread = total[:, 1 + N_FEATURES:].reshape(2, N_FEATURES, N_FEATURES) / n[:, None, None] - np.einsum("ci,cj->cij", means, means)
    pooled = np.diag(np.einsum("c,cii->i", n / n.sum(), spread)) + 1e-4 * np.eye(N_FEATURES)
    chol = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled)
    model = QualityModel(means, np.linalg.inv(chol), -np.log(np.einsum("cii->ci", chol)).sum(axis=1))

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.round(np.clip(model.difference(_matrix(batch.column(1))), -100, 100) / BIN).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(at)], ["y", "bin"])

    counted = rows.mapInArrow(bins, "y long, bin long").groupBy("bin").agg(
        F.sum("y").alias("good"), F.sum(1 - F.col("y")).alias("bad")).collect()  # at most 801 rows
    table = np.array([(r["bin"] * BIN, r["good"], r["bad"]) for r in sorted(counted)], float)
    model.slope, model.intercept = _logistic(*table.T)
    return model


def score_statistics(stats: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) from stored statistics."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["doc_id", "score"])

    return stats.mapInArrow(run, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    stats = stored(document_statistics(docs), "statistics")
    scored = score_statistics(stats, fit_quality(stats, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score under ``threshold``; texts are filtered where they are read."""
    model = fit_quality(stored(document_statistics(docs), "statistics"), labels)
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array([statistics(t.as_py()) for t in batch.column(text)])
                yield batch.filter(pa.array(model.score(x) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document of the ``documents`` table, learnt from ``labels``."""
    return quality_scores(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
