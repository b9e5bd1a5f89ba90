"""Further analyses and data-quality reports over the same catalogue.

Same conventions as ``civiclens.plans.analyses``: ``(spark, root)`` plus
parameters in, lazy DataFrame out; per-community rankings and windows only
ever run over rows already aggregated to (community, item) or
(community, period), so their partitions are bounded by the number of items
or periods, never by the number of raw rows of a busy community.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.functions.expressions import (
    contains_any,
    hours_between,
    norm_name,
    pct_change,
    rate_per_100k,
    safe_div,
    split_types,
    strict_bands,
    utc_instant,
    utc_month,
    utc_year,
)
from civiclens.operators.core import fill_month_gaps, first_per_key, group_totals, period_change, top_per_group
from civiclens.operators.quantiles import exact_group_median
from civiclens.operators.regression import grouped_linear_fit, linear_fit, pair_moments
from civiclens.operators.sketches import frequent_items
from civiclens.plans.analyses import DISORDER_SERVICES, REGULATED_KEYWORDS, request_volume_by_income
from civiclens.plans.inputs import (
    CENSUS_MEASURES,
    banded_census_by_name,
    census_rows,
    crime_rows,
    latest_requests,
    population_by_year,
    request_year,
)
from civiclens.plans.tables import PRIOR_YEAR, YEAR, YEARS, yearly_rates
from civiclens.sources.raw import read_raw
from civiclens.sources.sinks import checkpointed

ALL_YEARS = tuple(range(2012, 2020))
# University-share bands: low (0, 30), middle (30, 60), high (60, 100).
EDUCATION_BOUNDS = (0, 30, 60, 100)
EDUCATION_LABELS = ("low", "middle", "high")
# Licence-type keywords of food outlets.
FOOD_KEYWORDS = ("FOOD", "RESTAURANT")
FACT_TABLES = ("crime_stats", "business_licenses", "service_requests")


def unmatched_community_report(spark: SparkSession, root: str) -> DataFrame:
    """Community names in fact tables that match no census community, with row counts."""
    names = census_rows(spark, root).select("community").filter(F.col("community").isNotNull()).distinct()
    parts = [
        read_raw(spark, root, t).select(F.lit(t).alias("source"), norm_name("community").alias("community"))
        for t in FACT_TABLES
    ]
    facts = functools.reduce(DataFrame.unionByName, parts).filter(F.col("community").isNotNull())
    counts = facts.groupBy("source", "community").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(names, "community", "left_anti").select("source", "community", "rows")


def education_bands(
    spark: SparkSession, root: str,
    bounds: Sequence[float] = EDUCATION_BOUNDS, labels: Sequence[str] = EDUCATION_LABELS,
) -> DataFrame:
    """Label every census row by university share with open intervals."""
    return census_rows(spark, root).select(
        "census_id", "community", "uni_pct", strict_bands("uni_pct", bounds, labels).alias("education_band")
    )


def _requests(spark: SparkSession, root: str, cols: Sequence[str]) -> DataFrame:
    return latest_requests(spark, root, ["community", *cols]).filter(F.col("community").isNotNull())


def request_rate_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Requests per 100,000 residents per community and calendar year of the request."""
    req = _requests(spark, root, ["requested_at"]).withColumn("year", request_year())
    counts = req.groupBy("community", "year").agg(F.count(F.lit(1)).alias("request_count"))
    pop = population_by_year(spark, root).select("community", "year", "population")
    out = counts.join(pop, ["community", "year"], "inner")
    return out.select(
        "community", "year", "request_count", "population",
        rate_per_100k("request_count", "population").alias("rate"),
    )


def top_channel_by_community(spark: SparkSession, root: str) -> DataFrame:
    """Intake channel most used for each community's requests, ties kept."""
    req = _requests(spark, root, ["source"])
    return top_per_group(group_totals(req, "community", "source", None, "request_count"), "community", "request_count")


def request_volume_change(
    spark: SparkSession, root: str, prior_year: int = PRIOR_YEAR, year: int = YEAR
) -> DataFrame:
    """Requests made in ``prior_year`` vs ``year`` per community and the % change."""
    req = _requests(spark, root, ["requested_at"]).withColumn("year", request_year())
    counts = req.filter(F.col("year").isin(prior_year, year)).groupBy("community", "year").agg(
        F.count(F.lit(1)).alias("n")
    )
    return period_change(
        counts, "community", "year", "n", prior_year, year, names=("count_before", "count_after")
    ).select("community", "count_before", "count_after", "change_pct")


def population_crime_moments(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Exact moments of (population, incident count) over the ``year`` community pairs."""
    rates = yearly_rates(spark, root, (year,))
    m = pair_moments(rates, "population", "incident_count", "pairwise")
    return m.select(
        F.col("n").cast("bigint").alias("n"),
        *[F.col(c).cast("double").alias(c) for c in ("x_sum", "y_sum", "x_sum_sq", "y_sum_sq", "xy_sum")],
        F.col("x_mean").cast("double").alias("x_mean"), F.col("y_mean").cast("double").alias("y_mean"),
    )


def crime_population_fit(spark: SparkSession, root: str, years: Sequence[int] = YEARS) -> DataFrame:
    """Least-squares line of yearly incident count on population over all community-years."""
    fit = linear_fit(yearly_rates(spark, root, years), "population", "incident_count", nulls="pairwise")
    return fit.select("n", "slope", "intercept", "equation")


def household_request_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of household count with total requests across communities."""
    vol = request_volume_by_income(spark, root).select("community", "request_count")
    census = banded_census_by_name(spark, root, ["household_count"])
    pairs = vol.join(census, "community", "inner")
    fit = linear_fit(pairs, "household_count", "request_count", nulls="pairwise", corr_places=2)
    return fit.select("n", F.when(F.col("n") >= 2, F.col("correlation")).alias("correlation"))


def regulated_outlet_trend(
    spark: SparkSession, root: str, keywords: Sequence[str] = REGULATED_KEYWORDS
) -> DataFrame:
    """Liquor, alcohol and cannabis licences per community and status year."""
    lic = read_raw(spark, root, "business_licenses").select(
        norm_name("community").alias("community"), "status_year", "license_types"
    ).filter(F.col("community").isNotNull() & F.col("status_year").isNotNull())
    hits = lic.filter(contains_any("license_types", keywords))
    return hits.groupBy("community", "status_year").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.count_if(contains_any("license_types", ["CANNABIS"])).alias("cannabis"),
    )


def _group_sum(group: str) -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("group_category") == group, F.col("crime_count"))), F.lit(0))


def disorder_vs_crime_by_community(spark: SparkSession, root: str) -> DataFrame:
    """Per community and year: reported crime, reported disorder and their ratio."""
    rows = crime_rows(spark, root, ["community", "group_category", "crime_year", "crime_count"]).filter(
        F.col("community").isNotNull()
    )
    out = rows.groupBy("community", "crime_year").agg(
        _group_sum("crime").cast("bigint").alias("crime_count"),
        _group_sum("disorder").cast("bigint").alias("disorder_count"),
    )
    return out.withColumn("ratio", F.try_divide(F.col("disorder_count").cast("double"), F.col("crime_count")))


def approx_distinct_services_by_community(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct services and agencies per community (HyperLogLog++).

    A relative standard deviation of 2% keeps 5% error at better than two
    standard deviations while each group's sketch stays a few kilobytes, so
    many communities per task still fit the aggregation buffer.
    """
    rows = read_raw(spark, root, "service_requests").select(
        norm_name("community").alias("community"), "service_name", "agency"
    ).filter(F.col("community").isNotNull())
    return rows.groupBy("community").agg(
        F.approx_count_distinct("service_name", rsd).alias("services"),
        F.approx_count_distinct("agency", rsd).alias("agencies"),
    )


def _closed_hours(spark: SparkSession, root: str, cols: Sequence[str]) -> DataFrame:
    req = latest_requests(spark, root, ["requested_at", "closed_at", *cols])
    return req.withColumn(
        "hours",
        F.when(
            F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("requested_at")),
            hours_between("requested_at", "closed_at"),
        ),
    )


def approx_resolution_quantiles(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile hours to close per service.

    ``percentile_approx`` returns observed values whose rank is within
    closed / ``accuracy`` of the exact rank: 0.1% by default, inside the 1%
    the report needs, with a sketch of bounded size per service.
    """
    closed = _closed_hours(spark, root, ["service_name"]).filter(F.col("hours").isNotNull())
    out = closed.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("closed"),
        F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "service_name", "closed",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_request_communities(
    spark: SparkSession, root: str, share: float = 0.01, slack: float = 0.005
) -> DataFrame:
    """Communities with more than ``share`` of the request rows, in one bounded-memory pass."""
    rows = read_raw(spark, root, "service_requests").select(norm_name("community").alias("community"))
    return frequent_items(rows, "community", share, slack)


def crime_rate_trend_fit(
    spark: SparkSession, root: str, years: Sequence[int] = ALL_YEARS, extra: Sequence[Column] = ()
) -> DataFrame:
    """Per community: least-squares slope of the yearly rate against year, and the 2012 fit.

    ``extra`` adds aggregates over the same (x = year, y = crime_rate) pairs,
    computed in the fit's own pass.
    """
    rates = yearly_rates(spark, root, years).filter(F.col("crime_rate").isNotNull())
    fit = grouped_linear_fit(rates, "community", "year", "crime_rate", extra=extra)
    base = min(years)
    extra_names = [c for c in fit.columns if c not in ("community", "n", "slope", "mx", "my")]
    return fit.select(
        "community", "n", "slope",
        (F.col("my") - F.col("slope") * (F.col("mx") - F.lit(base))).alias("intercept_2012"),
        *extra_names,
    )


def food_outlets_by_community(
    spark: SparkSession, root: str, keywords: Sequence[str] = FOOD_KEYWORDS
) -> DataFrame:
    """Food-service licences per census community over all years, 0 when none."""
    names = census_rows(spark, root).select("community").filter(F.col("community").isNotNull()).distinct()
    lic = read_raw(spark, root, "business_licenses").select(
        norm_name("community").alias("community"), "license_types"
    )
    counts = lic.filter(contains_any("license_types", keywords)).groupBy("community").agg(
        F.count(F.lit(1)).alias("outlet_count")
    )
    return names.join(counts, "community", "left").select(
        "community", F.coalesce("outlet_count", F.lit(0)).cast("bigint").alias("outlet_count")
    )


def _crime_year_rows(spark: SparkSession, root: str, year: int) -> DataFrame:
    return crime_rows(spark, root, ["community", "group_category", "category", "crime_year", "crime_count"]).filter(
        (F.col("crime_year") == year) & F.col("community").isNotNull() & F.col("crime_count").isNotNull()
    )


def sector_leading_categories(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Per city sector, crime categories totalled over the communities each one leads."""
    rows = _crime_year_rows(spark, root, year).filter(F.col("group_category") == "crime")
    winners = top_per_group(group_totals(rows, "community", "category", "crime_count", "total"), "community", "total")
    sectors = banded_census_by_name(spark, root, ["sector"]).select("community", "sector").filter(F.col("sector").isNotNull())
    out = winners.join(sectors, "community", "inner")
    return out.groupBy("sector", "category").agg(
        F.sum("total").alias("crime_count"), F.count(F.lit(1)).alias("communities")
    )


def requests_with_stated_year(spark: SparkSession, root: str) -> DataFrame:
    """Request rows whose stated year is present and non-zero (every version kept)."""
    raw = read_raw(spark, root, "service_requests")
    return raw.filter(F.col("requested_year") != 0).select(
        "request_id", "updated_at", "service_name", "agency", "community", "requested_year"
    )


def service_agency_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct (service, agency) pairing over all versions, with its distinct requests."""
    raw = read_raw(spark, root, "service_requests").select("service_name", "agency", "request_id")
    return raw.groupBy("service_name", "agency").agg(F.count_distinct("request_id").alias("requests"))


def community_year_panel(spark: SparkSession, root: str, years: Sequence[int] = ALL_YEARS) -> DataFrame:
    """One wide row per community and year from population, crime, licences and requests.

    The four sources are projected to one long schema and reduced by a single
    grouped aggregate, instead of a chain of full outer joins.
    """
    ys = list(years)
    pop = population_by_year(spark, root, years=ys).select("community", "year", "population")
    crime = crime_rows(spark, root, ["community", "group_category", "crime_year", "crime_count"]).filter(
        F.col("community").isNotNull() & F.col("crime_year").isin(ys)
    ).select(
        "community", F.col("crime_year").alias("year"),
        F.when(F.col("group_category") == "crime", F.col("crime_count")).alias("_crime"),
        (F.col("group_category") == "crime").cast("int").alias("_crime_rows"),
        F.when(F.col("group_category") == "disorder", F.col("crime_count")).alias("_disorder"),
        (F.col("group_category") == "disorder").cast("int").alias("_disorder_rows"),
    )
    lic = read_raw(spark, root, "business_licenses").select(
        norm_name("community").alias("community"), F.col("status_year").alias("year"), F.lit(1).alias("_licence")
    ).filter(F.col("community").isNotNull() & F.col("year").isin(ys))
    req = _requests(spark, root, ["requested_at"]).select(
        "community", request_year().alias("year"), F.lit(1).alias("_request")
    ).filter(F.col("year").isin(ys))
    long = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), [pop, crime, lic, req]
    )
    out = long.groupBy("community", "year").agg(
        F.max("population").alias("population"),
        F.when(F.sum("_crime_rows") > 0, F.sum("_crime")).otherwise(F.lit(0)).cast("bigint").alias("crime_count"),
        F.when(F.sum("_disorder_rows") > 0, F.sum("_disorder")).otherwise(F.lit(0)).cast("bigint").alias("disorder_count"),
        F.coalesce(F.sum("_licence"), F.lit(0)).cast("bigint").alias("license_count"),
        F.coalesce(F.sum("_request"), F.lit(0)).cast("bigint").alias("request_count"),
    )
    return out.select(
        "community", F.col("year").cast("int").alias("year"), "population", "crime_count",
        "disorder_count", "license_count", "request_count",
        rate_per_100k("crime_count", "population").alias("crime_rate"),
    )


def crime_rate_trend(spark: SparkSession, root: str, years: Sequence[int] = ALL_YEARS) -> DataFrame:
    """Year-over-year change of each community's rate; a missing prior year gives NULL."""
    rates = yearly_rates(spark, root, years).select("community", "year", "crime_rate")
    w = Window.partitionBy("community").orderBy("year")
    prev = F.lag(F.struct("year", "crime_rate")).over(w)
    out = rates.withColumn("_prev", prev).filter(F.col("year") > F.lit(min(years)))
    prior = F.when(F.col("_prev.year") == F.col("year") - 1, F.col("_prev.crime_rate"))
    return out.select(
        "community", "year", F.col("crime_rate").alias("rate"), prior.alias("prior_rate"),
    ).withColumn("change_pct", pct_change("prior_rate", "rate"))


def crime_rate_rank_by_year(spark: SparkSession, root: str, years: Sequence[int] = YEARS) -> DataFrame:
    """Rank communities by crime rate within each year (ties share a rank).

    Ranks are found over the distinct rates of a year with their numbers of communities and joined
    back, so no task holds all communities of a year.  The rates are checkpointed first, which
    keeps the crime rows to a single scan.
    """
    rates = checkpointed(yearly_rates(spark, root, years).filter(F.col("crime_rate").isNotNull()).select(
        "year", "community", "crime_rate"
    ))
    counts = rates.groupBy("year", "crime_rate").agg(F.count(F.lit(1)).alias("_c"))
    higher = Window.partitionBy("year").orderBy(F.col("crime_rate").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("rank", (F.coalesce(F.sum("_c").over(higher), F.lit(0)) + 1).cast("int")).withColumn(
        "_rows", F.sum("_c").over(Window.partitionBy("year"))
    )
    pct = F.when(F.col("_rows") > 1, (F.col("rank") - 1) / (F.col("_rows") - 1)).otherwise(F.lit(0.0))
    return rates.join(ranks, ["year", "crime_rate"]).select(
        "year", "community", "crime_rate", "rank", pct.cast("double").alias("percentile")
    )


def category_share_by_community(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Share of each offence category in a community's ``year`` total count."""
    rows = _crime_year_rows(spark, root, year)
    cat = rows.groupBy("community", "category").agg(F.sum("crime_count").alias("category_count"))
    total = F.sum("category_count").over(Window.partitionBy("community"))
    return cat.withColumn("community_count", total).withColumn(
        "share", F.try_divide(F.col("category_count").cast("double"), F.col("community_count").cast("double"))
    )


def monthly_crime_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """City-wide crime and disorder per year and month with each month's share of its year."""
    rows = crime_rows(spark, root, ["group_category", "crime_year", "crime_month", "crime_count"])
    m = rows.groupBy("crime_year", "crime_month", F.col("group_category").alias("group")).agg(
        F.coalesce(F.sum("crime_count"), F.lit(0)).cast("bigint").alias("total")
    )
    year_total = F.sum("total").over(Window.partitionBy("crime_year", "group"))
    return m.withColumn("year_share", F.try_divide(F.col("total").cast("double"), year_total.cast("double")))


def rolling_twelve_month_crime(spark: SparkSession, root: str, last_year: int = 2019) -> DataFrame:
    """Per community and month: the month's crime count and the trailing twelve-month sum.

    Months run from the community's first month with rows to December of
    ``last_year``; months without rows are filled with 0.
    """
    rows = crime_rows(spark, root, ["community", "group_category", "crime_year", "crime_month", "crime_count"]).filter(
        (F.col("group_category") == "crime") & F.col("community").isNotNull()
    )
    idx = F.col("crime_year") * 12 + F.col("crime_month") - 1
    monthly = rows.groupBy("community", idx.alias("m")).agg(
        F.coalesce(F.sum("crime_count"), F.lit(0)).cast("bigint").alias("month_count")
    )
    last = last_year * 12 + 11
    full = fill_month_gaps(monthly.filter(F.col("m") <= last), "community", "month_count", last)
    w = Window.partitionBy("community").orderBy("m").rowsBetween(-11, 0)
    return full.select(
        "community",
        F.floor(F.col("m") / 12).cast("int").alias("crime_year"),
        (F.col("m") % 12 + 1).cast("int").alias("crime_month"),
        "month_count",
        F.sum("month_count").over(w).cast("bigint").alias("trailing_12"),
    )


def crime_spike_alerts(spark: SparkSession, root: str, months: int = 12, deviations: int = 3, last_year: int = 2019) -> DataFrame:
    """Months in which a community's crime count lies over ``deviations`` standard deviations above its previous ``months``.

    The month itself is no part of its baseline, and earlier spikes are.  The comparison is made in
    whole numbers (count x, sum S and sum of squares Q of the n months before), so an exact tie is no spike:
    x > S/n and (n - 1) (n x - S)^2 > d^2 n (n Q - S^2).
    """
    monthly = rolling_twelve_month_crime(spark, root, last_year).withColumn("m", F.col("crime_year") * 12 + F.col("crime_month"))
    before = Window.partitionBy("community").orderBy("m").rowsBetween(-months, -1)
    x = F.col("month_count").cast("decimal(12,0)")
    judged = monthly.select(
        "community", "crime_year", "crime_month", "month_count", F.count(F.lit(1)).over(before).alias("_n"),
        F.sum(x).over(before).cast("decimal(14,0)").alias("_s"), F.sum(x * x).over(before).cast("decimal(28,0)").alias("_q"),
    ).where(F.col("_n") == months)
    above = (x * months - F.col("_s")).cast("decimal(15,0)")
    spread = (F.col("_q") * months - F.col("_s") * F.col("_s")).cast("decimal(30,0)")
    spikes = judged.where((above > 0) & (above * above * (months - 1) > spread * (deviations * deviations * months)))
    deviation = F.sqrt(spread.cast("double") / (months * (months - 1)))
    return spikes.select(
        "community", "crime_year", "crime_month", "month_count", (F.col("_s").cast("double") / months).alias("expected"),
        deviation.alias("deviation"), F.try_divide(above.cast("double") / months, deviation).alias("z_score"))


def community_density(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Residents, crime, licences and requests per square kilometre of each community with a land area row."""
    areas = first_per_key(
        read_raw(spark, root, "community_areas").withColumn("community", norm_name("community")), "community", "area_id", ["land_area_km2"])
    counts = ["crime_count", "license_count", "request_count"]
    panel = community_year_panel(spark, root, (year,)).select("community", "population", *counts, F.lit(True).alias("_known"))
    out = areas.join(panel, "community", "left").select(
        "community", "land_area_km2", "population", *[F.when(F.col("_known"), F.col(c)).otherwise(F.lit(0)).alias(c) for c in counts])
    area = F.when(F.col("land_area_km2") > 0, F.col("land_area_km2"))
    per = {"population": "residents_per_km2", "crime_count": "crimes_per_km2", "license_count": "licenses_per_km2", "request_count": "requests_per_km2"}
    return out.select("*", *[safe_div(F.col(c), area).alias(name) for c, name in per.items()])


def income_band_summary(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Per income band: communities, residents, incidents, pooled and mean crime rate."""
    rates = yearly_rates(spark, root, (year,))
    census = banded_census_by_name(spark, root, ["income_band"])
    rows = rates.join(census, "community", "inner")
    both = F.col("population").isNotNull() & F.col("incident_count").isNotNull()
    out = rows.groupBy("income_band").agg(
        F.count(F.lit(1)).alias("communities"),
        F.sum("population").alias("population"),
        F.sum("incident_count").alias("incident_count"),
        F.sum(F.when(both, F.col("incident_count"))).alias("_pi"),
        F.sum(F.when(both, F.col("population"))).alias("_pp"),
        F.avg("crime_rate").alias("mean_rate"),
    )
    return out.select(
        "income_band", "communities", "population", "incident_count",
        rate_per_100k("_pi", "_pp").alias("pooled_rate"), "mean_rate",
    )


def request_resolution_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Per service and agency: requests, closed requests, mean and exact median hours to close."""
    req = checkpointed(_closed_hours(spark, root, ["service_name", "agency"]).select("service_name", "agency", "hours"))
    stats = req.groupBy("service_name", "agency").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("hours").alias("closed"),
        F.avg("hours").alias("mean_hours"),
    )
    med = exact_group_median(req, ["service_name", "agency"], "hours", "median_hours")
    keys = [stats["service_name"].eqNullSafe(med["service_name"]), stats["agency"].eqNullSafe(med["agency"])]
    out = stats.join(med, keys, "left")
    return out.select(
        stats["service_name"], stats["agency"], "requests", "closed", "mean_hours", "median_hours"
    )


def _month_index(ts: str, first_year: int) -> F.Column:
    """Index of the first month end at or after ``ts``; the end of January of ``first_year`` is 0."""
    y, m = utc_year(ts), utc_month(ts)
    idx = (y - first_year) * 12 + m - 1
    on_boundary = F.col(ts) == utc_instant(y, m)
    return F.when(on_boundary, idx - 1).otherwise(idx)


def monthly_backlog(req: DataFrame, key: str, first_year: int, last_year: int) -> DataFrame:
    """Requests open at each month end per ``key`` value, every value and month listed.

    ``req`` holds one row per request with requested_at, closed_at and ``key``.
    Each request adds +1 at the first month end it is open and -1 at the first
    month end after it closed (and a 0 at the first month, so every value is
    listed); a running sum over the months of each key value gives the backlog
    and is carried over months without a change.  One pass over the requests,
    one aggregate per (value, month); no request is ever paired with every month.
    """
    months = (last_year - first_year + 1) * 12
    start = F.greatest(_month_index("requested_at", first_year), F.lit(0))
    end = F.when(F.col("closed_at").isNull(), F.lit(months)).otherwise(
        F.least(_month_index("closed_at", first_year), F.lit(months))
    )
    s, e = F.col("_s"), F.col("_e")
    events = F.array(
        F.struct(F.lit(0).alias("m"), F.lit(0).alias("d")),
        F.when(s < e, F.struct(s.alias("m"), F.lit(1).alias("d"))),
        F.when((s < e) & (e < months), F.struct(e.alias("m"), F.lit(-1).alias("d"))),
    )
    spans = req.select(key, start.alias("_s"), end.alias("_e"))
    deltas = spans.select(key, F.explode(events).alias("_ev")).filter(F.col("_ev").isNotNull()).groupBy(
        key, F.col("_ev.m").alias("m")
    ).agg(F.sum("_ev.d").alias("d"))
    running = F.sum("d").over(Window.partitionBy(key).orderBy("m").rowsBetween(Window.unboundedPreceding, 0))
    levels = deltas.select(key, "m", running.alias("open_requests"))
    full = fill_month_gaps(levels, key, "open_requests", months - 1, carry=True)
    month = F.make_date(F.lit(first_year) + F.floor(F.col("m") / 12), F.col("m") % 12 + 1, F.lit(1))
    return full.select(month.alias("month"), key, "open_requests")


def open_request_backlog_monthly(
    spark: SparkSession, root: str, first_year: int = 2012, last_year: int = 2019
) -> DataFrame:
    """Requests open at each month end per agency (NULL agency included), 0 when none."""
    req = latest_requests(spark, root, ["requested_at", "closed_at", "agency"])
    return monthly_backlog(req, "agency", first_year, last_year)


def community_backlog_monthly(
    spark: SparkSession, root: str, first_year: int = 2012, last_year: int = 2019
) -> DataFrame:
    """Requests open at each month end per community (names normalized; NULL community dropped)."""
    req = latest_requests(spark, root, ["requested_at", "closed_at", "community"]).filter(
        F.col("community").isNotNull()
    )
    return monthly_backlog(req, "community", first_year, last_year).select("month", "community", "open_requests")


def agency_workload_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Requests per agency, calendar year and intake channel with the channel's share."""
    req = latest_requests(spark, root, ["requested_at", "agency", "source"]).withColumn("year", request_year())
    counts = req.groupBy("agency", "year", "source").agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("agency", "year"))
    return counts.withColumn("share", F.col("requests") / total)


def late_crime_rows_report(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per crime month: rows, rows published more than ``days`` after the month ended."""
    rows = crime_rows(spark, root, ["crime_year", "crime_month", "crime_count", "loaded_at"])
    ny = F.col("crime_year") + (F.col("crime_month") == 12).cast("int")
    nm = F.col("crime_month") % 12 + 1
    month_end = utc_instant(ny, nm)
    delay_us = F.unix_micros("loaded_at") - F.unix_micros(month_end)
    late = delay_us > F.lit(days * 86400 * 1_000_000)
    out = rows.withColumn("_late", late).withColumn("_delay_us", delay_us)
    return out.groupBy("crime_year", "crime_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_late").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("crime_count"))), F.lit(0)).cast("bigint").alias("late_count"),
        F.floor(F.max("_delay_us") / F.lit(86400 * 1_000_000)).cast("bigint").alias("max_delay_days"),
    )


def request_version_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per service: requests, input rows, versions, exact repeats and status changes."""
    raw = read_raw(spark, root, "service_requests").select("request_id", "updated_at", "status", "service_name")
    per = raw.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("updated_at").alias("versions"),
        F.max_by(F.struct("service_name", "status"), "updated_at").alias("_last"),
        F.min_by("status", "updated_at").alias("_first_status"),
    )
    return per.groupBy(F.col("_last.service_name").alias("service_name")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("rows").alias("input_rows"),
        F.sum("versions").alias("versions"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        F.count_if(F.col("versions") > 1).alias("multi_version"),
        F.count_if(~F.col("_last.status").eqNullSafe(F.col("_first_status"))).alias("changed_status"),
    )


def socio_crime_correlations(
    spark: SparkSession, root: str, year: int = YEAR, measures: Sequence[str] = CENSUS_MEASURES
) -> DataFrame:
    """Pearson correlation of the ``year`` crime rate with each census measure.

    All measures are reduced in one aggregation pass (n and three centred sums
    per measure over its complete pairs), then turned into one row per measure.
    """
    rates = yearly_rates(spark, root, (year,)).select("community", "crime_rate")
    census = banded_census_by_name(spark, root, list(measures)).select("community", *measures)
    rows = rates.join(census, "community", "inner")
    y = F.col("crime_rate").cast("double")
    aggs = []
    for i, m in enumerate(measures):
        both = F.col(m).isNotNull() & F.col("crime_rate").isNotNull()
        x = F.when(both, F.col(m).cast("double"))
        yy = F.when(both, y)
        aggs += [
            F.count(x).alias(f"n{i}"), F.regr_sxx(yy, x).alias(f"sxx{i}"), F.regr_syy(yy, x).alias(f"syy{i}"), F.regr_sxy(yy, x).alias(f"sxy{i}"),
        ]
    sums = rows.agg(*aggs)
    per_measure = []
    for i, m in enumerate(measures):
        n, rad = F.col(f"n{i}"), F.col(f"sxx{i}") * F.col(f"syy{i}")
        r = F.when((n >= 2) & (rad > 0), F.col(f"sxy{i}") / F.sqrt(rad))
        per_measure.append(F.struct(F.lit(m).alias("measure"), n.cast("bigint").alias("n"), r.alias("correlation")))
    return sums.select(F.inline(F.array(*per_measure)))


def license_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Licences per individual licence type and status year, multi-type licences split."""
    lic = read_raw(spark, root, "business_licenses").select("license_id", "status_year", "license_types")
    types = lic.select(
        "license_id", "status_year", F.explode(F.array_distinct(split_types("license_types"))).alias("license_type")
    )
    return types.groupBy("license_type", "status_year").agg(F.count_distinct("license_id").alias("licenses"))


def top_crime_rate_communities(spark: SparkSession, root: str, year: int = YEAR, top: int = 10) -> DataFrame:
    """The ``top`` communities with the highest ``year`` crime rate, ties at the cut kept.

    Only the ``top`` highest distinct rates can hold a qualifying row, so a
    bounded top-k of distinct rates (with their row counts) picks the cut and
    is broadcast back to the rows.  The rates (one row per community) are
    checkpointed first, so picking the cut and joining it back read the crime
    rows once.
    """
    rates = checkpointed(yearly_rates(spark, root, (year,)).filter(F.col("crime_rate").isNotNull()))
    hist = rates.groupBy("crime_rate").agg(F.count(F.lit(1)).alias("_c")).orderBy(F.col("crime_rate").desc()).limit(top)
    w = Window.orderBy(F.col("crime_rate").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # ``hist`` holds at most ``top`` rows, so this window and the broadcast are bounded.
    cut = hist.withColumn("_higher", F.coalesce(F.sum("_c").over(w), F.lit(0))).filter(F.col("_higher") < top)
    census = banded_census_by_name(spark, root, ["income_band"])
    out = rates.join(F.broadcast(cut), "crime_rate", "inner").join(census, "community", "left")
    return out.select(
        "community", "crime_rate", "income_band", (F.col("_higher") + 1).cast("int").alias("rank")
    ).orderBy("rank", "community")


def request_density_grid(spark: SparkSession, root: str, cell: float = 0.01) -> DataFrame:
    """Requests and distinct services per grid cell of ``cell`` degrees and year."""
    req = latest_requests(spark, root, ["requested_at", "latitude", "longitude", "service_name"]).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    scale = round(1 / cell)
    cells = req.select(
        F.floor(F.col("latitude") * scale).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") * scale).cast("bigint").alias("cell_lon"),
        request_year().alias("year"), "service_name",
    )
    return cells.groupBy("cell_lat", "cell_lon", "year").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("service_name").alias("services")
    )


def crime_rate_by_sector(spark: SparkSession, root: str, years: Sequence[int] = ALL_YEARS) -> DataFrame:
    """Pooled crime rate per city sector and year.

    Sums the yearly incident counts and populations of a sector's communities
    (census sector of the smallest census_id per name) over the communities
    where both are known, so a small community can't swing its sector's rate.
    """
    rates = yearly_rates(spark, root, years)
    sectors = banded_census_by_name(spark, root, ["sector"]).select("community", "sector").filter(
        F.col("sector").isNotNull()
    )
    rows = rates.join(sectors, "community", "inner")
    both = F.col("population").isNotNull() & F.col("incident_count").isNotNull()
    out = rows.groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("communities"),
        F.sum(F.when(both, F.col("incident_count"))).alias("incident_count"),
        F.sum(F.when(both, F.col("population"))).alias("population"),
    )
    return out.withColumn("pooled_rate", rate_per_100k("incident_count", "population"))


def resolution_time_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per service and calendar year of the request: closed requests and exact median hours to close."""
    req = checkpointed(_closed_hours(spark, root, ["service_name"]).filter(F.col("hours").isNotNull()).select(
        "service_name", request_year().alias("year"), "hours"
    ))
    counts = req.groupBy("service_name", "year").agg(
        F.count(F.lit(1)).alias("closed"), F.avg("hours").alias("mean_hours")
    )
    med = exact_group_median(req, ["service_name", "year"], "hours", "median_hours")
    return counts.join(med, ["service_name", "year"], "inner").select(
        "service_name", "year", "closed", "mean_hours", "median_hours"
    )


# Licence statuses that mean the licence is in force (compared upper-cased, trimmed).
IN_FORCE_STATUSES = ("LICENSED", "RENEWAL LICENSED")


def license_status_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per community and status year: licences whose dates contradict their status.

    ``licensed_after_expiry`` counts licences in force in a status year after
    the year they expired; ``expiry_before_issue`` counts licences that expire
    before they were first issued; ``missing_expiry`` counts licences with no
    expiry date.  Every (community, status_year) with a licence gets a row, so
    the counts read against ``licenses``; a NULL community or status year is its
    own group.  One aggregate with map-side combining, so a community holding
    most licences is summed in many tasks before the shuffle.
    """
    lic = read_raw(spark, root, "business_licenses").select(
        norm_name("community").alias("community"), "status_year", "status", "first_issued", "expiry_date"
    )
    in_force = F.upper(F.trim("status")).isin(list(IN_FORCE_STATUSES))
    return lic.groupBy("community", "status_year").agg(
        F.count(F.lit(1)).alias("licenses"),
        F.count_if(in_force & (F.year("expiry_date") < F.col("status_year"))).alias("licensed_after_expiry"),
        F.count_if(F.col("expiry_date") < F.col("first_issued")).alias("expiry_before_issue"),
        F.count_if(F.col("expiry_date").isNull()).alias("missing_expiry"),
    )


def category_rate_by_income_band(spark: SparkSession, root: str, year: int = YEAR) -> DataFrame:
    """Per income band and offence category: pooled ``year`` crime rate and share of the band's incidents.

    A band's communities are the census communities with a ``year`` population;
    ``population`` is theirs summed, so a community with no rows of a category
    still counts in that category's denominator.  ``pooled_rate`` is the
    category's incidents x 100,000 over the band's population; ``share_pct`` is
    the category's part of the band's incidents.  A NULL band is a group of its
    own.  Incidents are summed per (community, category) before the join, so
    the band tables hold one row per community and per (band, category).
    """
    pop = population_by_year(spark, root, years=(year,)).filter(F.col("population").isNotNull())
    census = banded_census_by_name(spark, root, ["income_band"])
    members = pop.select("community", "population").join(census, "community", "inner")
    bands = members.groupBy("income_band").agg(
        F.count(F.lit(1)).alias("communities"), F.sum("population").alias("population")
    )
    crime = crime_rows(spark, root, ["community", "category", "crime_year", "crime_count"]).filter(
        (F.col("crime_year") == year) & F.col("community").isNotNull()
    )
    per_community = crime.groupBy("community", "category").agg(F.sum("crime_count").alias("n"))
    per_band = per_community.join(members.select("community", "income_band"), "community", "inner").groupBy(
        "income_band", "category"
    ).agg(F.sum("n").alias("incident_count"))
    band_total = F.sum("incident_count").over(Window.partitionBy("income_band"))
    shares = per_band.withColumn(
        "share_pct",
        F.try_divide(F.col("incident_count").cast("double") * F.lit(100.0), band_total.cast("double")),
    )
    bands = bands.withColumnRenamed("income_band", "_band")
    out = shares.join(bands, shares["income_band"].eqNullSafe(bands["_band"]), "inner")
    return out.select(
        "income_band", "category", "communities", "population", "incident_count",
        rate_per_100k("incident_count", "population").alias("pooled_rate"), "share_pct",
    )


def request_mix_by_income_band(spark: SparkSession, root: str) -> DataFrame:
    """Per income band and service: current requests over all years and their share of the band's requests.

    Requests are counted once each (latest version), in census communities
    only; a NULL band is a group of its own.  Counts are taken per
    (community, service) before the join with the census.
    """
    req = latest_requests(spark, root, ["community", "service_name"]).filter(F.col("community").isNotNull())
    per_community = req.groupBy("community", "service_name").agg(F.count(F.lit(1)).alias("n"))
    census = banded_census_by_name(spark, root, ["income_band"])
    per_band = per_community.join(census, "community", "inner").groupBy("income_band", "service_name").agg(
        F.sum("n").alias("requests")
    )
    band_total = F.sum("requests").over(Window.partitionBy("income_band"))
    return per_band.select(
        "income_band", "service_name", "requests",
        (F.col("requests").cast("double") * F.lit(100.0) / band_total.cast("double")).alias("share_pct"),
    )


def license_rate_per_capita(spark: SparkSession, root: str) -> DataFrame:
    """Licences per 100,000 residents per community and status year, using that year's population.

    Licences are counted per (community, status_year) before the join, so the
    population join sees one row per key; community-years without a
    population row are left out.
    """
    lic = read_raw(spark, root, "business_licenses").select(
        norm_name("community").alias("community"), F.col("status_year").alias("year"), "license_id"
    ).filter(F.col("community").isNotNull() & F.col("year").isNotNull())
    counts = lic.groupBy("community", "year").agg(F.count("license_id").alias("licenses"))
    pop = population_by_year(spark, root).select("community", "year", "population")
    out = counts.join(pop, ["community", "year"], "inner")
    return out.select(
        "community", "year", "licenses", "population", rate_per_100k("licenses", "population").alias("rate"),
    )


def crime_category_trend(spark: SparkSession, root: str) -> DataFrame:
    """City-wide incidents per offence category and year, beside the previous year's and the % change.

    Every de-duplicated crime row counts, with or without a community.  The
    prior year is the calendar year before (NULL when that year has no rows of
    the category).  The window runs over one row per (category, year).
    """
    rows = crime_rows(spark, root, ["group_category", "category", "crime_year", "crime_count"])
    per_year = rows.groupBy("group_category", "category", F.col("crime_year").alias("year")).agg(
        F.sum("crime_count").alias("incidents")
    )
    w = Window.partitionBy("group_category", "category").orderBy("year")
    prev = F.lag(F.struct("year", "incidents")).over(w)
    out = per_year.withColumn("_prev", prev)
    prior = F.when(F.col("_prev.year") == F.col("year") - 1, F.col("_prev.incidents"))
    return out.select(
        "group_category", "category", "year", "incidents", prior.alias("prior_incidents"),
    ).withColumn("change_pct", pct_change("prior_incidents", "incidents"))


def income_band_rate_trend(spark: SparkSession, root: str, years: Sequence[int] = ALL_YEARS) -> DataFrame:
    """Per income band and year: communities, residents, incidents and pooled crime rate.

    The yearly community rates (one row per community and year) are joined to
    the census bands and summed per (band, year), so the pooled rate weighs
    each community by its residents.  A NULL band is a group of its own.
    """
    rates = yearly_rates(spark, root, years).filter(F.col("population").isNotNull())
    census = banded_census_by_name(spark, root, ["income_band"])
    out = rates.join(census, "community", "inner").groupBy("income_band", "year").agg(
        F.count(F.lit(1)).alias("communities"),
        F.sum("population").alias("population"),
        F.sum("incident_count").alias("incident_count"),
    )
    return out.withColumn("pooled_rate", rate_per_100k("incident_count", "population"))


def disorder_leads_crime(
    spark: SparkSession, root: str, years: Sequence[int] = ALL_YEARS, services: Sequence[str] = DISORDER_SERVICES
) -> DataFrame:
    """Lagged broken-windows test: does a rise in disorder requests come before a rise in crime?

    For every community and year t, x is the change in its disorder-type
    requests (current version per request, calendar year of requested_at)
    from t-1 to t, and y the change in its reported crime (de-duplicated rows
    of group 'crime') from t to t+1.  Only community-years with both counts
    are used (no zero filling), and a pair needs t-1 and t+1 among them.
    Returns one fit row of y on x: moments, line, equation and Pearson r.
    Counts are aggregated per (community, year) first, so the lag and lead
    windows run over at most one row per year of each community.
    """
    ys = list(years)
    req = latest_requests(spark, root, ["community", "service_name", "requested_at"]).filter(
        F.col("community").isNotNull() & F.col("service_name").isin(list(services))
    )
    disorder = req.withColumn("year", request_year()).filter(F.col("year").isin(ys)).groupBy(
        "community", "year"
    ).agg(F.count(F.lit(1)).alias("d"))
    crime = crime_rows(spark, root, ["community", "group_category", "crime_year", "crime_count"]).filter(
        F.col("community").isNotNull() & (F.col("group_category") == "crime") & F.col("crime_year").isin(ys)
    )
    counts = crime.groupBy("community", F.col("crime_year").alias("year")).agg(F.sum("crime_count").alias("c"))
    panel = disorder.join(counts, ["community", "year"], "inner")
    w = Window.partitionBy("community").orderBy("year")
    prev, nxt = F.lag(F.struct("year", "d")).over(w), F.lead(F.struct("year", "c")).over(w)
    steps = panel.select("year", "d", "c", prev.alias("_p"), nxt.alias("_n")).filter(
        (F.col("_p.year") == F.col("year") - 1) & (F.col("_n.year") == F.col("year") + 1)
    )
    pairs = steps.select(
        (F.col("d") - F.col("_p.d")).alias("x"), (F.col("_n.c") - F.col("c")).alias("y")
    )
    return linear_fit(pairs, "x", "y", nulls="pairwise", corr_places=2)


def outlet_opening_crime_effect(
    spark: SparkSession, root: str, years: Sequence[int] = ALL_YEARS, around: int = 12, keywords: Sequence[str] = REGULATED_KEYWORDS
) -> DataFrame:
    """Crime in the months before and after a liquor, alcohol or cannabis business opens, beside what its community would see by following the city.

    The expected count of a community and month is the community's total times the month's share of all crime.
    Openings are counted per community and month before they are paired with the months around them.
    """
    first, last = min(years) * 12, max(years) * 12 + 11
    rows = crime_rows(spark, root, ["community", "group_category", "crime_year", "crime_month", "crime_count"]).where(
        (F.col("group_category") == "crime") & F.col("community").isNotNull() & F.col("crime_year").isin(list(years)) & F.col("crime_month").between(1, 12))
    monthly = checkpointed(rows.groupBy("community", (F.col("crime_year") * 12 + F.col("crime_month") - 1).alias("m")).agg(
        F.coalesce(F.sum("crime_count"), F.lit(0)).alias("crimes")))
    totals = monthly.groupBy("community").agg(F.sum("crimes").alias("community_total"))
    city = monthly.groupBy("m").agg(F.sum("crimes").alias("n"))
    shares = city.crossJoin(F.broadcast(monthly.agg(F.sum("crimes").alias("all")))).select("m", F.try_divide("n", "all").alias("share"))  # one row
    opened = read_raw(spark, root, "business_licenses").where(F.col("community").isNotNull() & contains_any("license_types", keywords)).groupBy(
        norm_name("community").alias("community"), (F.year("first_issued") * 12 + F.month("first_issued") - 1).alias("opened")).agg(F.count(F.lit(1)).alias("n"))
    offsets = F.explode(F.sequence(F.lit(-around), F.lit(around)))
    pairs = opened.select("*", offsets.alias("months_after")).withColumn("m", F.col("opened") + F.col("months_after")).where(F.col("m").between(first, last))
    sums = pairs.join(monthly, ["community", "m"], "left").join(totals, "community", "left").join(shares, "m", "left").groupBy("months_after").agg(
        F.sum("n").alias("openings"), F.sum(F.col("n") * F.col("crimes")).alias("crime_count"),
        F.sum(F.col("n") * F.col("community_total") * F.col("share")).alias("expected_count"))
    every = spark.range(1).select(offsets.alias("months_after"))
    return every.join(sums, "months_after", "left").select(
        "months_after", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("openings", "crime_count")], F.coalesce("expected_count", F.lit(0.0)).alias("expected_count"),
    ).withColumn("ratio", safe_div(F.col("crime_count").cast("double"), F.col("expected_count")))
