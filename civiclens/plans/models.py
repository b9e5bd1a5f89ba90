"""Statistical models over the community table: OLS, clustering and a rate forecast.

The models reduce the data with distributed aggregates (cross-product sums,
per-community moments) or Spark ML estimators; only fixed-size statistics such
as a 5 x 5 cross-product matrix reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclens.operators.panel import fixed_effects_fit
from civiclens.plans.extended import ALL_YEARS, community_year_panel, crime_rate_trend_fit
from civiclens.plans.inputs import banded_census_by_name
from civiclens.plans.tables import YEAR, yearly_rates
from civiclens.sources.sinks import checkpointed

MODEL_TERMS = ("median_income", "uni_pct", "post_sec_pct", "non_edu_pct")


def _model_rows(spark: SparkSession, root: str, year: int, terms: Sequence[str]) -> DataFrame:
    rates = yearly_rates(spark, root, (year,)).select("community", "crime_rate")
    census = banded_census_by_name(spark, root, list(terms)).select("community", *terms)
    rows = rates.join(census, "community", "inner")
    cond = F.col("crime_rate").isNotNull()
    for t in terms:
        cond = cond & F.col(t).isNotNull()
    return rows.filter(cond).select(
        F.col("crime_rate").cast("double").alias("y"), *[F.col(t).cast("double").alias(t) for t in terms]
    )


def crime_rate_multivariate_model(
    spark: SparkSession, root: str, year: int = YEAR, terms: Sequence[str] = MODEL_TERMS
) -> DataFrame:
    """Ordinary least squares of the ``year`` crime rate on census measures.

    Two aggregation passes: the means, then the centred cross-product matrix
    (centring keeps the normal equations well conditioned for incomes near
    1e5).  The small matrix is solved on the driver; a rank-deficient design
    gives NULL coefficients.
    """
    rows = checkpointed(_model_rows(spark, root, year, terms))
    cols = ["y", *terms]
    means = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols]).collect()[0]
    n = int(means["n"])
    k = len(terms)
    schema = T.StructType([
        T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType()),
        T.StructField("n", T.LongType()), T.StructField("r2", T.DoubleType()),
    ])
    names = ["intercept", *terms]
    coef: list[float | None] = [None] * (k + 1)
    r2: float | None = None
    if n > k:
        centred = rows.select(*[(F.col(c) - F.lit(means[c])).alias(c) for c in cols])
        prods = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for i, a in enumerate(cols) for b in cols[i:]]
        s = centred.agg(*prods).collect()[0]
        m = np.zeros((k + 1, k + 1))
        for i, a in enumerate(cols):
            for j, b in enumerate(cols[i:], start=i):
                m[i, j] = m[j, i] = s[f"{a}*{b}"]
        xtx, xty, syy = m[1:, 1:], m[1:, 0], m[0, 0]
        if np.linalg.matrix_rank(xtx) == k:
            b = np.linalg.solve(xtx, xty)
            b0 = means["y"] - float(np.dot(b, [means[t] for t in terms]))
            coef = [float(b0), *[float(v) for v in b]]
            sse = syy - float(np.dot(b, xty))
            r2 = float(1.0 - sse / syy) if syy > 0 else None
    data = [(nm, c, n, r2 if coef[0] is not None else None) for nm, c in zip(names, coef)]
    return spark.createDataFrame(data, schema)


PANEL_MEASURES = ("disorder_count", "license_count", "request_count", "population")


def crime_panel_regression(
    spark: SparkSession, root: str, years: Sequence[int] = ALL_YEARS, measures: Sequence[str] = PANEL_MEASURES
) -> DataFrame:
    """How crime goes with disorder, licences, requests and population within communities.

    Lasting differences between communities and city-wide yearly changes have intercepts of their own;
    standard errors allow for related errors within a community.
    """
    fit = fixed_effects_fit(community_year_panel(spark, root, years), "community", "year", "crime_count", measures)
    return fit.withColumnRenamed("units", "communities")


CLUSTER_FEATURES = ("median_income", "uni_pct", "post_sec_pct", "crime_rate")


def community_clusters(
    spark: SparkSession, root: str, k: int = 4, year: int = YEAR, seed: int = 7,
    features: Sequence[str] = CLUSTER_FEATURES,
) -> DataFrame:
    """K-means clusters of communities by standardized income, education and crime rate.

    Communities missing any feature are left out.  Returns the community,
    its cluster id and the raw features, so clusters can be profiled.
    """
    rates = yearly_rates(spark, root, (year,)).select("community", "crime_rate")
    census = banded_census_by_name(spark, root, ["median_income", "uni_pct", "post_sec_pct"]).select(
        "community", "median_income", "uni_pct", "post_sec_pct"
    )
    rows = census.join(rates, "community", "inner")
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    rows = checkpointed(rows.filter(cond).select("community", *[F.col(f).cast("double").alias(f) for f in features]))
    vec = VectorAssembler(inputCols=list(features), outputCol="_raw").transform(rows)
    scaled = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_x", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    return out.select("community", F.col("cluster").cast("int").alias("cluster"), *features)


def crime_rate_forecast(spark: SparkSession, root: str, years: Sequence[int] = ALL_YEARS) -> DataFrame:
    """Next-year crime rate per community from its linear trend over ``years``.

    With two or more yearly rates the least-squares line is extended one year
    past the last year of ``years`` (never below 0); with one rate that rate
    is carried forward.
    """
    last = [F.max("x").cast("int").alias("last_year"), F.max_by("y", "x").cast("bigint").alias("last_rate")]
    fit = crime_rate_trend_fit(spark, root, years, extra=last)
    target = max(years) + 1
    base = min(years)
    trend = F.col("intercept_2012") + F.col("slope") * F.lit(target - base)
    forecast = F.when(F.col("slope").isNotNull(), F.greatest(trend, F.lit(0.0))).otherwise(
        F.col("last_rate").cast("double")
    )
    return fit.select(
        "community", "n", "last_year", "last_rate", F.lit(target).alias("forecast_year"),
        forecast.alias("forecast_rate"), "slope",
    )
