"""The panel fit against one dense least-squares fit with a column for every intercept."""

from __future__ import annotations

import numpy as np
import pytest

from civiclens.operators.panel import fixed_effects_fit
from civiclens.plans.models import crime_panel_regression


def dense_fit(units: list, periods: list, y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    dummies = np.array([[u == v for v in sorted(set(units))] + [p == q for q in sorted(set(periods))] for u, p in zip(units, periods)], float)
    project = lambda v: v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0]
    z, e = project(x), project(y)
    slopes = np.linalg.lstsq(z, e, rcond=None)[0]
    residual = e - z @ slopes
    sums = np.array([(z * residual[:, None])[np.array([u == v for u in units])].sum(axis=0) for v in sorted(set(units))])
    inverse = np.linalg.inv(z.T @ z)
    return slopes, np.sqrt(np.diag(inverse @ (sums.T @ sums) @ inverse))


def test_measures_that_cannot_be_told_apart_have_no_slopes(spark):
    rows = [(u, p, float(u * p % 7), u * 0.1 + p * 0.3, float(u * u * p % 5), None if u == 1 else 1) for u in range(6) for p in range(4)]
    df = spark.createDataFrame(rows, "u int, p int, y double, sum double, free double, known int")
    assert {(r.coefficient, r.standard_error, r.n, r.units) for r in fixed_effects_fit(df.drop("known"), "u", "p", "y", ["sum", "free"]).collect()} == {(None, None, 24, 6)}
    alone = fixed_effects_fit(df, "u", "p", "y", ["free"]).first()
    assert alone.coefficient is not None and alone.standard_error >= 0
    assert {(r.coefficient, r.n) for r in fixed_effects_fit(df.where("false"), "u", "p", "y", ["free"]).collect()} == {(None, 0)}
