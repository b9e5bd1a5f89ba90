"""Jobs over single service requests: repeats, histories, time to close, hot spots and forecasts.

Same conventions as ``civiclens.plans.analyses``: ``(spark, root)`` plus parameters in, a DataFrame out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.functions.expressions import hours_between, norm_name, utc_month, utc_year
from civiclens.operators.proximity import close_groups
from civiclens.plans.inputs import latest_requests
from civiclens.sources.raw import read_raw
from civiclens.sources.sinks import checkpointed, output_dir, read_committed, write_and_read

HOUR_MICROS = 3_600_000_000
# What is known of a request when it is made, from the coarsest to the finest group that a prediction may use.
INTAKE_LEVELS = ("service_name", "agency", "source")
LEAST_TRAINED = 200  # closed requests that a group needs before its own median is trusted
CUT_OFF = "2019-01-01 00:00:00Z"


def duplicate_request_groups(spark: SparkSession, root: str, metres: float = 250, days: float = 7) -> DataFrame:
    """Requests for the same service made close by within days, grouped under the first report.

    A chain of links of any length makes one group; requests without a valid location are left out.
    """
    req = latest_requests(spark, root, ["requested_at", "service_name", "latitude", "longitude"])
    located = req.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    points = located.select(
        F.col("request_id").alias("id"), F.col("service_name").alias("key"), F.col("requested_at").alias("at"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    return close_groups(points, metres, days * 86_400).select(
        F.col("id").alias("request_id"), F.col("first_id").alias("first_request_id"), "group_size",
        hours_between("first_at", "at").alias("hours_after_first"))


def request_closure_survival(spark: SparkSession, root: str, days: Sequence[int] = (1, 7, 30, 90, 365)) -> DataFrame:
    """Share of requests per service still open after some ``days`` (Kaplan-Meier), and how many were watched that long.

    Requests not yet closed count as open up to the newest update of the table.  They are reduced to
    counts per service and whole hour first.
    """
    marks = sorted(days)
    end = read_raw(spark, root, "service_requests").agg(F.max("updated_at").alias("end"))
    req = latest_requests(spark, root, ["requested_at", "closed_at", "service_name"]).crossJoin(F.broadcast(end))  # one row
    lasted = F.unix_micros(F.coalesce("closed_at", "end")) - F.unix_micros("requested_at")
    per_hour = req.withColumn("lasted", lasted).where("lasted >= 0").groupBy(
        "service_name", F.floor(F.col("lasted") / HOUR_MICROS).alias("hour")
    ).agg(F.count("closed_at").alias("closed"), F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy("service_name").orderBy(F.desc("hour"))
    kept = per_hour.withColumn("left", 1 - F.col("closed") / F.sum("n").over(later))
    bounds = [0, *(24 * d for d in marks)]
    # The shares of the spans between marks are multiplied in turn, so a later one is never above an earlier one.
    spans = [
        F.coalesce(F.product(F.when((F.col("hour") >= a) & (F.col("hour") < b), F.col("left"))), F.lit(1.0)).alias(f"s{i}")
        for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    watched = [F.coalesce(F.sum(F.when(F.col("hour") >= 24 * d, F.col("n"))), F.lit(0)).alias(f"n{i}") for i, d in enumerate(marks)]
    shares, share = [], F.lit(1.0)
    for i, d in enumerate(marks):
        share = share * F.col(f"s{i}")
        shares.append(F.struct(F.lit(d).alias("days"), share.alias("open_share"), F.col(f"n{i}").alias("at_risk")))
    return kept.groupBy("service_name").agg(*spans, *watched).select("service_name", F.inline(F.array(*shares)))


def request_history_periods(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every published state of each request with the period in which it was the newest; stored as a table.

    The rows valid at any instant are the request table as it was then.
    """
    columns = ["closed_at", "status", "service_name", "agency", "community"]
    raw = read_raw(spark, root, "service_requests").select("request_id", "updated_at", *columns)
    versions = raw.withColumn("community", norm_name("community")).dropDuplicates(["request_id", "updated_at"])
    by_time = Window.partitionBy("request_id").orderBy("updated_at")
    history = versions.select(
        "request_id", F.row_number().over(by_time).cast("long").alias("version"), F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_time).alias("valid_to"), *columns)
    return write_and_read(history, output_dir(spark, out_dir, "request_history"))


def requests_at(history: DataFrame, instant) -> DataFrame:
    """The request table as it was at ``instant``, from a ``request_history_periods`` table."""
    t = F.lit(instant)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def train_resolution_model(closed: DataFrame, model_dir: str, levels: Sequence[str] = INTAKE_LEVELS, least: int = LEAST_TRAINED) -> None:
    """Learn the median ``hours`` of ``closed`` requests for each combination of the first 0, 1, ... ``levels`` and save them.

    Medians come from mergeable summaries in one pass, so no group is gathered.  Groups with fewer than
    ``least`` requests are left to the coarser level; services and the whole are always kept.
    """
    medians = closed.rollup(*levels).agg(
        F.percentile_approx("hours", 0.5, 10_000).alias("median"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("g"))
    depth = F.lit(len(levels)) - F.bit_count("g")
    model = medians.withColumn("depth", depth.cast("int")).where((F.col("n") >= least) | (F.col("depth") <= 1)).where("median IS NOT NULL")
    write_and_read(model.select(*levels, "depth", "median", "n"), model_dir)


def predict_resolution(requests: DataFrame, model_dir: str, levels: Sequence[str] = INTAKE_LEVELS) -> DataFrame:
    """``requests`` with ``predicted_hours`` of the saved model: the median of the finest group it knows.

    Unseen and NULL values fall back to the coarser levels; without any trained request all are NULL.
    """
    model = read_committed(requests.sparkSession, model_dir)
    found = []
    for depth in range(len(levels), -1, -1):
        own = model.where(F.col("depth") == depth).select(
            *[F.col(c).alias(f"_{c}") for c in levels[:depth]], F.col("median").alias(f"_median{depth}"))
        on = F.lit(True)
        for c in levels[:depth]:
            on = on & F.col(c).eqNullSafe(F.col(f"_{c}"))
        side = own if depth else F.broadcast(own)  # one row
        requests = requests.join(side, on, "left").drop(*[f"_{c}" for c in levels[:depth]])
        found.append(f"_median{depth}")
    return requests.withColumn("predicted_hours", F.coalesce(*found).cast("double")).drop(*found)


def resolution_time_prediction(spark: SparkSession, root: str, cut_off: str = CUT_OFF, out_dir: str | None = None) -> DataFrame:
    """Hours that requests made from ``cut_off`` on will take to close, learnt from those closed before it."""
    req = latest_requests(spark, root, ["requested_at", "closed_at", *INTAKE_LEVELS])
    took = hours_between("requested_at", "closed_at")
    req = req.withColumn("hours", F.when(took >= 0, took))
    at = F.lit(cut_off).cast("timestamp")
    model_dir = output_dir(spark, out_dir, "models", "resolution_time")
    train_resolution_model(req.where((F.col("closed_at") < at) & F.col("hours").isNotNull()), model_dir)
    return predict_resolution(req.where(F.col("requested_at") >= at), model_dir).select(
        "request_id", "service_name", F.col("hours").alias("actual_hours"), "predicted_hours")


def request_hot_spots(spark: SparkSession, root: str, cell: float = 0.01, least_z: float = 1.96) -> DataFrame:
    """Map cells of ``cell`` degrees in and around which a service is requested significantly often (Getis-Ord Gi*).

    Requests are reduced to counts per service and cell, and each count is added to its eight neighbours.
    Cells whose surroundings have no request of the service can't be hot, so services and cells are never crossed.
    """
    req = latest_requests(spark, root, ["service_name", "latitude", "longitude"])
    located = req.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    scale, place = round(1 / cell), ["cell_lat", "cell_lon"]
    counts = checkpointed(located.groupBy(
        "service_name", F.floor(F.col("latitude") * scale).alias("cell_lat"), F.floor(F.col("longitude") * scale).alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("x")))
    around = F.inline(F.array(*[
        F.struct((F.col("cell_lat") + i).alias("cell_lat"), (F.col("cell_lon") + j).alias("cell_lon"), F.lit(i == j == 0).alias("own"))
        for i in (-1, 0, 1) for j in (-1, 0, 1)]))
    weights = counts.select(*place).distinct().select(around).groupBy(*place).agg(F.count(F.lit(1)).alias("w"), F.max("own").alias("used")).where("used")
    sums = counts.select("service_name", "x", around).groupBy("service_name", *place).agg(
        F.sum("x").alias("total"), F.sum(F.when(F.col("own"), F.col("x")).otherwise(0)).alias("requests"))
    x = F.col("x").cast("decimal(12,0)")
    services = counts.groupBy("service_name").agg(F.sum("x").alias("s"), F.sum(x * x).cast("decimal(26,0)").alias("q"))
    n = F.broadcast(counts.agg(F.count_distinct(*place).alias("n")))  # one row
    rows = sums.join(weights, place).join(services, "service_name").crossJoin(n)
    # With mean s/n and variance (n q - s^2)/n^2, both sides of the statistic are multiplied by n.
    whole = lambda c: F.col(c).cast("decimal(12,0)")
    above = (whole("n") * F.col("total") - whole("w") * F.col("s")).cast("double")
    spread = (whole("n") * F.col("q") - F.col("s").cast("decimal(18,0)") * F.col("s")).cast("double")
    share = F.try_divide((F.col("w") * (F.col("n") - F.col("w"))).cast("double"), F.col("n") - 1)
    return rows.withColumn("z_score", F.try_divide(above, F.sqrt(spread * share))).where(F.col("z_score") > least_z).select(
        "service_name", *place, "requests", "z_score")


def request_demand_forecast(spark: SparkSession, root: str, year: int = 2019, history: int = 7, trials: int = 3) -> DataFrame:
    """Requests that each service will receive in every month of ``year``, from the ``history`` years before.

    Each service is forecast by the plain rule that would have served it best in the last ``trials`` of these years:
    the mean month of all earlier years or of the last one, the same month of last year or of all earlier years, or a mean of two.
    """
    made = latest_requests(spark, root, ["service_name", "requested_at"]).groupBy(
        "service_name", utc_year("requested_at").alias("y"), utc_month("requested_at").alias("m")).agg(F.count(F.lit(1)).alias("made"))
    made = checkpointed(made.where(F.col("y") <= year))
    months = F.inline(F.array(*[F.struct(F.lit(y).alias("y"), F.lit(m).alias("m")) for y in range(year - history, year + 1) for m in range(1, 13)]))
    grid = made.where(F.col("y") < year).select("service_name").distinct().select("service_name", months)
    counts = grid.join(made, ["service_name", "y", "m"], "left").withColumn("made", F.coalesce("made", F.lit(0)))

    service = Window.partitionBy("service_name")
    by_year, by_month = service.orderBy("y"), Window.partitionBy("service_name", "m").orderBy("y")
    mean = lambda window, first: F.avg("made").over(window.rangeBetween(first, -1))
    known = counts.select(
        "*", mean(by_year, Window.unboundedPreceding).alias("level"), mean(by_year, -1).alias("last_level"),
        mean(by_month, Window.unboundedPreceding).alias("season"), mean(by_month, -1).alias("last_season"))
    rules = [F.col("level"), F.col("last_level"), F.col("season"), F.col("last_season"),
             (F.col("season") + F.col("last_season")) / 2, (F.col("level") + F.col("last_level")) / 2, (F.col("season") + F.col("last_level")) / 2]
    tried = F.col("y").between(year - trials, year - 1)
    error = lambda rule: F.sum(F.when(tried, F.abs(F.col("made") - rule))).over(service)
    best = F.array_min(F.array(*[F.struct(error(rule).alias("error"), F.lit(i).alias("i"), rule.alias("value")) for i, rule in enumerate(rules)]))
    return known.withColumn("best", best).where(F.col("y") == year).select(
        "service_name", F.make_date("y", "m", F.lit(1)).alias("month"), F.col("made").alias("actual_requests"), F.col("best.value").alias("predicted_requests"))
