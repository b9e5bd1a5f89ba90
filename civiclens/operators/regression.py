"""Least-squares fits and correlations computed in one aggregation pass.

The moments (n, sums, sums of squares and cross-products) are reduced by a
single ungrouped aggregate with map-side partial sums, then the fit is a few
column expressions over that one row; nothing is collected to the driver.
Integer inputs are summed as DECIMAL(38,0), so the sums are exact and the
determinant-style numerators and denominators are free of cancellation.  For
other numbers the centred sums are aggregated as such, so a constant column has
a variance of exactly 0; a zero denominator or negative radicand gives NULL
instead of raising.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclens.functions.expressions import equation_text

FIT_COLUMNS = [
    "n", "x_mean", "x_sum", "x_sum_sq", "y_mean", "y_sum", "y_sum_sq", "xy_sum",
    "slope", "intercept", "equation", "correlation",
]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _exact(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, _INTEGRAL):
        return F.col(c).cast("decimal(38,0)")
    return F.col(c).cast("double")


def _constant(c: str, n: Column) -> Column:
    """Whether all ``n`` values of a column are the same: rounding leaves a variance that is not quite 0."""
    return ((F.min(c) == F.max(c)) & (F.count(c) == n)).alias(f"{c}_constant")


def pair_moments(df: DataFrame, x: str, y: str, nulls: str = "pairwise") -> DataFrame:
    """One row of n, means, sums, sums of squares and the cross-product sum.

    ``nulls="pairwise"`` keeps only rows where both x and y are non-NULL.
    ``nulls="per_column"`` lets each sum skip only its own NULLs, with n the
    count of non-NULL y and xy summed over complete rows.
    """
    if nulls not in ("pairwise", "per_column"):
        raise ValueError("nulls must be 'pairwise' or 'per_column'")
    src = df.select(_exact(df, x).alias("x"), _exact(df, y).alias("y"))
    if nulls == "pairwise":
        src = src.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        n = F.count(F.lit(1))
    else:
        n = F.count("y")
    exact = all(isinstance(f.dataType, T.DecimalType) for f in src.schema.fields)
    if nulls == "pairwise" and not exact:
        a, b = F.col("x").cast("double"), F.col("y").cast("double")
        centred = [F.regr_sxx(b, a).alias("sxx"), F.regr_syy(b, a).alias("syy"), F.regr_sxy(b, a).alias("sxy")]
    elif not exact:
        centred = [_constant("x", n), _constant("y", n)]
    else:
        centred = []
    return src.agg(
        *centred,
        n.alias("n"),
        F.avg(F.col("x").cast("double")).alias("x_mean"),
        F.sum("x").alias("x_sum"),
        F.sum(F.col("x") * F.col("x")).alias("x_sum_sq"),
        F.avg(F.col("y").cast("double")).alias("y_mean"),
        F.sum("y").alias("y_sum"),
        F.sum(F.col("y") * F.col("y")).alias("y_sum_sq"),
        F.sum(F.col("x") * F.col("y")).alias("xy_sum"),
    )


def _dbl(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def fit_from_moments(m: DataFrame, corr_places: int | None = 2) -> DataFrame:
    """Slope, intercept, equation and Pearson r from a ``pair_moments`` row."""
    n = F.col("n")
    if "sxx" in m.columns:
        num, dx, dy = F.col("sxy"), F.col("sxx"), F.col("syy")
    else:
        num = n * F.col("xy_sum") - F.col("x_sum") * F.col("y_sum")
        dx = n * F.col("x_sum_sq") - F.col("x_sum") * F.col("x_sum")
        dy = n * F.col("y_sum_sq") - F.col("y_sum") * F.col("y_sum")
        if "x_constant" in m.columns:
            dx, dy = (F.when(F.col(f"{c}_constant"), 0).otherwise(d) for c, d in (("x", dx), ("y", dy)))
    slope = F.try_divide(_dbl(num), _dbl(dx))
    radicand = _dbl(dx) * _dbl(dy)
    r = F.try_divide(_dbl(num), F.when(radicand > 0, F.sqrt(radicand)))
    if corr_places is not None:
        r = F.round(r, corr_places)
    out = (
        m.withColumn("slope", slope)
        .withColumn("intercept", F.col("y_mean") - F.col("slope") * F.col("x_mean"))
        .withColumn("equation", equation_text("slope", "intercept"))
        .withColumn("correlation", r)
    )
    return out.select(
        F.col("n").cast("bigint").alias("n"),
        *(_dbl(c).alias(c) for c in FIT_COLUMNS[1:8]),
        "slope", "intercept", "equation", "correlation",
    )


def linear_fit(
    df: DataFrame, x: str, y: str, *, nulls: str = "pairwise", corr_places: int | None = 2
) -> DataFrame:
    """Least-squares line y = slope * x + intercept with moments and Pearson r: one fit row."""
    return fit_from_moments(pair_moments(df, x, y, nulls), corr_places)


def pearson_correlation(df: DataFrame, x: str, y: str, places: int | None = 2) -> DataFrame:
    """n and Pearson r over complete pairs; NULL for fewer than 2 pairs or zero variance."""
    fit = linear_fit(df, x, y, corr_places=places)
    return fit.select("n", F.when(F.col("n") >= 2, F.col("correlation")).alias("correlation"))


def grouped_linear_fit(
    df: DataFrame, group: str, x: str, y: str, *, min_n: int = 2, extra: Sequence[Column] = ()
) -> DataFrame:
    """Per group: n, slope and intercept of y on x over complete pairs.

    The moments are grouped aggregates, so each group is reduced map-side and
    no group's rows are ever gathered in one place.  ``extra`` adds further
    aggregates over the same pairs, written on the columns ``x`` and ``y``
    (for example the last x and its y), computed in the same pass.
    """
    src = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        group, _exact(df, x).alias("x"), _exact(df, y).alias("y")
    )
    m = src.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.avg(F.col("x").cast("double")).alias("mx"), F.avg(F.col("y").cast("double")).alias("my"),
        (F.min("x") < F.max("x")).alias("_varies"), *extra,
    )
    n = F.col("n")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((n >= min_n) & F.col("_varies"), F.try_divide(_dbl(num), _dbl(den)))
    extra_names = [c for c in m.columns if c not in (group, "n", "sx", "sy", "sxx", "sxy", "mx", "my", "_varies")]
    return m.select(group, n.cast("bigint").alias("n"), slope.alias("slope"), "mx", "my", *extra_names)
