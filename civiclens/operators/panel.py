"""Least-squares fits on panels: units observed over several periods.

Every unit and every period has an intercept of its own.  Unit intercepts, of which there may be any number, drop out when
each unit's means are subtracted; the few periods stay as columns.  What reaches the driver is one matrix of
sums with a row for each measure and period.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclens.sources.sinks import checkpointed

SINGULAR = 1e-10  # share of a measure's variation that the other columns must leave


def _sum_of(weights: Sequence[float], columns: Sequence[str]) -> Column:
    total = F.lit(0.0)
    for w, c in zip(weights, columns):
        total = total + F.lit(float(w)) * F.col(c)
    return total


def _products(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Sums of the products of all pairs of ``columns``."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    row = df.agg(*[F.coalesce(F.sum(F.col(columns[i]) * F.col(columns[j])), F.lit(0.0)).alias(f"{i}_{j}") for i, j in pairs]).first()
    out = np.zeros((len(columns), len(columns)))
    for i, j in pairs:
        out[i, j] = out[j, i] = row[f"{i}_{j}"]
    return out


def fixed_effects_fit(df: DataFrame, unit: str, period: str, y: str, measures: Sequence[str]) -> DataFrame:
    """(measure, coefficient, standard_error, n, units): fit of ``y`` on ``measures`` with an intercept per unit and period.

    Standard errors allow for related errors within a unit, without a small-sample correction.  Rows with a NULL are left out.  If
    the measures can't be told apart, all coefficients and errors are NULL.  A unit has few rows, one per period.
    """
    rows = df.select(unit, period, y, *measures).dropna()
    periods = sorted(r[0] for r in rows.select(period).distinct().collect())
    dummies = [f"_period{i}" for i in range(1, len(periods))]
    of_unit = Window.partitionBy(unit)
    values = rows.select(unit, *[F.col(c).cast("double").alias(c) for c in (y, *measures)], *[(F.col(period) == p).cast("double").alias(d) for d, p in zip(dummies, periods[1:])])
    within = checkpointed(values.select(unit, *[(F.col(c) - F.avg(c).over(of_unit)).alias(c) for c in (y, *measures, *dummies)]))
    size = within.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(unit).alias("units")).first()

    k = len(measures)
    m = _products(within, [*measures, *dummies, y])
    xx, xd, dd = m[:k, :k], m[:k, k:-1], m[k:-1, k:-1]
    on_periods = np.linalg.pinv(dd) @ xd.T  # each measure fitted on the periods
    a = xx - xd @ on_periods
    spread = np.sqrt(np.maximum(np.diag(a), 0))
    coefficients: list[float | None] = [None] * k
    errors: list[float | None] = [None] * k
    if (np.diag(a) > SINGULAR * np.diag(xx)).all() and np.linalg.eigvalsh(a / np.outer(spread, spread))[0] > SINGULAR:
        inverse = np.linalg.inv(a / np.outer(spread, spread)) / np.outer(spread, spread)
        slopes = inverse @ (m[:k, -1] - on_periods.T @ m[k:-1, -1])
        levels = np.linalg.pinv(dd) @ (m[k:-1, -1] - xd.T @ slopes)
        residual = F.col(y) - _sum_of(slopes, measures) - _sum_of(levels, dummies)
        left = within.select(unit, residual.alias("_e"), *[(F.col(c) - _sum_of(on_periods[:, i], dummies)).alias(c) for i, c in enumerate(measures)])
        b = _products(left.groupBy(unit).agg(*[F.sum(F.col(c) * F.col("_e")).alias(c) for c in measures]), list(measures))
        coefficients = [float(s) for s in slopes]
        errors = [float(e) for e in np.sqrt(np.maximum(np.diag(inverse @ b @ inverse), 0))]
    data = [(c, s, e, size["n"], size["units"]) for c, s, e in zip(measures, coefficients, errors)]
    return df.sparkSession.createDataFrame(data, "measure string, coefficient double, standard_error double, n long, units long")
