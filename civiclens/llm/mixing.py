"""Mixing sources to target weights along a curriculum that changes over training.

Every source has a target number of words and a schedule, the density with which training
draws on it from time 0 to 1. The integral of the schedule is the source's cumulative
demand; inverting it turns a document's place in its source into a time. Documents sorted
by time follow all schedules at once, and every stretch of training has the mix due then.

Within a source, documents lie in the order of a hash. Their places come from a table of words
per source and hash range, so neither rows nor words of a source are gathered in one task.
A source whose target exceeds its size goes round again, at most ``MAX_EPOCHS`` times.

Defined results: a null text has no words; a null source is a source of its own, the last; a null
doc_id hashes like any value; rows that share a doc_id are taken alike; a source without words
has target 0 and is not taken; other columns are ignored or, when mixing, kept.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclens.llm.storage import stored

MAX_EPOCHS = 3
RANGES = 4096  # hash ranges per source
BROADCAST_ROWS = 1_000_000  # of about 60 bytes; a longer table of places is joined by a shuffle
ROW_BITS = 33  # monotonically_increasing_id: task above, row below
Schedule = Sequence[tuple[float, float]]  # (time, density), linear in between

#: Sources of little weight fade out, those of great weight come in.
SCHEDULES: dict[int, Schedule] = {1: [(0, 1.5), (1, 0.5)], 2: [(0, 1), (1, 1)], 3: [(0, 0.5), (1, 1.5)]}


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows``, stored, with their ``rank`` from 0 by ``order``; no task sees them all."""
    sorted_rows = stored(rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "mix-sources")
    task = F.shiftright("_id", ROW_BITS)
    tasks = sorted_rows.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
    first = F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")  # one row per task
    return sorted_rows.join(tasks.select("_task", first.alias("_first")), task == F.col("_task")).withColumn(
        "rank", F.col("_first") + F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1))).drop("_id", "_task", "_first")


def words_per_weight(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> float:
    """Words due per unit of weight when ``sources`` (words, weight) share all their words.

    A source gives ``max_epochs`` times its words at most. What it can't take goes to the others by weight, until none is above
    its limit. Only sums reach the driver.
    """
    most, unit = F.col("words") * max_epochs, 0.0
    while True:
        full = most <= F.col("weight") * F.lit(unit)
        row = sources.where("words > 0").agg(
            F.sum("words").alias("all"), F.sum(F.when(full, most)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        more = (row["all"] - (row["taken"] or 0)) / row["open"] if row["open"] else unit
        if more <= unit:
            return unit
        unit = more


def _knots(schedule: Schedule) -> list[tuple[float, float, float, float]]:
    """(share of the demand before, time, density, slope) for each stretch, densities scaled to a total of 1."""
    pairs = list(zip(schedule, schedule[1:]))
    total = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in pairs)
    out, before = [], 0.0
    for (t0, d0), (t1, d1) in pairs:
        out.append((before, float(t0), d0 / total, (d1 - d0) / total / (t1 - t0)))
        before += (t1 - t0) * (d0 + d1) / 2 / total
    return out


def _time(share: Column) -> Column:
    """Time at which the demand for a source reaches ``share`` of its target."""
    k = F.element_at(F.filter("knots", lambda x: x["before"] <= share), -1)
    area = share - k["before"]
    root = F.sqrt(F.greatest(F.lit(0.0), k["density"] * k["density"] + 2 * k["slope"] * area))
    return k["time"] + F.coalesce(F.try_divide(2 * area, k["density"] + root), F.lit(0.0))


def _sized(docs: DataFrame) -> DataFrame:
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    return docs.withColumns({
        "_words": F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long"),
        "_range": F.floor(place * RANGES).cast("int"), "_part": place * RANGES - F.floor(place * RANGES),
    })


def plan_mix(
    docs: DataFrame, weight_of: Callable[[Column], Column] = lambda rank: rank % 3 + 1,
    schedules: dict[int, Schedule] = SCHEDULES, max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """(doc, _words, _source_words, _target, _times): each row of ``docs`` whole, and the times at which training takes it.

    ``weight_of`` gives a source's weight by its rank among all sources; ``schedules`` gives
    the schedule by weight.
    """
    sized = _sized(docs.select("doc_id", "text", "source", F.struct("*").alias("doc")))
    ranges = stored(sized.groupBy("source", "_range").agg(F.sum("_words").alias("words"), F.count("*").alias("n")), "mix-ranges")
    found = ranked(ranges.groupBy("source").agg(F.sum("words").alias("words")), F.col("source").isNull(), F.col("source"))
    found = found.withColumn("weight", weight_of(F.col("rank")).cast("int"))
    target = F.least(F.col("words") * F.lit(float(max_epochs)), F.col("weight") * F.lit(words_per_weight(found, max_epochs)))
    curves = F.create_map(*(x for weight, schedule in schedules.items() for x in (F.lit(weight), F.array(*(
        F.struct(*(F.lit(float(v)).alias(k) for k, v in zip(("before", "time", "density", "slope"), knot))) for knot in _knots(schedule))))))
    sources = stored(found.select(
        F.col("source").alias("_s"), F.col("words").alias("_source_words"), target.alias("_target"), F.element_at(curves, F.col("weight")).alias("knots")), "mix-targets")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("_range")) - F.col("words")  # RANGES rows a source
    places = stored(ranges.select(
        F.col("source").alias("_p"), F.col("_range").alias("_r"), before.alias("_before"), F.col("words").alias("_range_words"), F.col("n").alias("_n")), "mix-places")
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    middle = F.col("_before") + F.when(F.col("_n") == 1, F.col("_words") / 2).otherwise(F.col("_range_words") * F.col("_part"))
    rounds = F.when(F.col("_source_words") > 0, F.ceil((F.col("_target") - F.col("_middle")) / F.col("_source_words"))).otherwise(0)
    copies = F.least(F.lit(max_epochs), F.greatest(F.lit(0), rounds)).cast("int")
    times = F.transform(
        F.slice(F.array(*(F.lit(i) for i in range(max_epochs))), F.lit(1), copies),
        lambda i: _time((i * F.col("_source_words") + F.col("_middle")) / F.col("_target")))
    joined = sized.join(places, F.col("source").eqNullSafe(F.col("_p")) & (F.col("_range") == F.col("_r"))).join(sources, F.col("source").eqNullSafe(F.col("_s")))
    return joined.withColumn("_middle", middle).withColumn("_times", times).select("doc", "_words", "_source_words", "_target", "_times")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents in training order; one that is due again later comes again. Ties are in the order of doc_id, then of a hash of the text."""
    due = plan_mix(docs).select("doc", F.explode("_times").alias("_time"))
    return due.orderBy("_time", "doc.doc_id", F.xxhash64("doc.text")).select("doc.*")


def document_mix(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken, times) of every document, in the order in which training first takes them."""
    plan = plan_mix(docs.select("doc_id", "text", "source")).orderBy(F.asc_nulls_last(F.get("_times", F.lit(0))), "doc.doc_id")
    return plan.select(
        "doc.doc_id", F.col("_words").alias("size"), F.col("_source_words").alias("source_size"), F.col("_target").alias("target"),
        (F.size("_times") * F.col("_words")).cast("long").alias("taken"), F.col("_times").alias("times"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table mixed to source weights 1, 2, 3 in turn: what the mix takes of each document, and when."""
    return document_mix(spark.read.parquet(f"{root}/documents.parquet"))
