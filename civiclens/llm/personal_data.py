"""Personal data in texts: strict patterns, and look-alikes that boosted trees accept.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Looser
patterns propose more spans of the same kinds, which may overlap. Gradient-boosted trees learn
from the format and the surroundings of the proposals which of them are real: those that a strict
pattern confirms are the positive examples. What decides strictly (a checksum, a plus
sign, a limit) is kept from the trees, so they also recognise data written a little differently.
A proposal is added if it overlaps no strict span and scores above the threshold of its kind, at which
held-out proposals of this kind reach ``PRECISION``. So many sure e-mail addresses don't excuse wrong card numbers.

The trees learn from at most ``TRAINING_ROWS`` proposals, chosen by hash, of which a quarter is held out. Every
proposal is scored, and all that the trees haven't learnt from count for the thresholds.
Repeated groups in the patterns are possessive, so long runs of digits or dots can't exhaust the stack.
All patterns search only zones: the stretches of a text that can hold a match, which one quick pattern finds.

Defined results: a null text is an empty text without spans; a null doc_id stays null; rows that
share a doc_id are searched each by its own text; without examples of both classes nothing
is added; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns. A match starts where a run starts or where the match before it ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser patterns for proposals of the same kinds.
PROPOSALS = {
    "email": r"(?:(?<![^\x20\x09-\x0D@])|\G)[^\x20\x09-\x0D@]++@[^\x20\x09-\x0D@]++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]{1,4}(?:[.,:][0-9]{1,4}){3}+",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20._-]?[0-9]){12,18}+(?![0-9])",
    "phone": r"(?:(?<![0-9])|\G)[0-9](?:[\x20().-]{0,2}[0-9]){8,14}+(?![0-9])",
}
#: Maximal stretches of the characters that matches of a kind consist of. No match crosses their borders.
NUMBERS = r"\+?[0-9][0-9\x20().,:_+-]{6,}+"
ADDRESSES = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D@]*+@[^\x20\x09-\x0D]*+"
TRAINING_ROWS = 20_000
PRECISION = 0.95
TREES, DEPTH = 20, 4
BLOCK = 256  # spans
HALVINGS = [1 << k for k in reversed(range(28))]
FEATURES = ("kind", "size", "digits", "letters", "dots", "spaces", "hyphens", "brackets", "first_digit", "after_space", "before_space", "at_start")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """(start, end, found, before, after) of all matches in code points, leftmost first, without overlap.

    ``before`` and ``after`` are the characters beside a match, empty at the ends of the text and
    between matches that touch. Places add up along the text. They are gathered in blocks, so a text
    with very many matches doesn't copy all spans for each further one.
    """
    span = "struct<start:int,end:int,found:string,before:string,after:string>"
    block = f"struct<at:int,spans:array<{span}>>"

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["b"])
        end = start + F.length(p["m"])
        found = F.struct(start, end, p["m"], F.substring(p["b"], -1, 1), F.substring(p["a"], 1, 1)).cast(span)
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(found)).alias("spans")).cast(block)

    def all_spans(pairs: Column) -> Column:
        none = F.array().cast(f"array<{span}>")
        first = F.struct(F.lit(0).alias("at"), none.alias("spans")).cast(block)
        begin = lambda done: F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans")).cast(block)
        blocks = F.aggregate(
            F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), F.array(first),
            lambda done, at: F.concat(done, F.array(F.aggregate(F.slice(pairs, at, F.lit(BLOCK)), begin(done), step))))
        return F.flatten(F.transform(blocks, lambda x: x["spans"]))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = _with(F.split(text, pattern, -1), lambda between: F.arrays_zip(between, found, F.slice(between, F.lit(2), F.size(between))))
    pairs = F.filter(zipped.cast("array<struct<b:string,m:string,a:string>>"), lambda p: p["m"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(pattern)), _with(pairs, all_spans)).otherwise(F.array().cast(f"array<{span}>"))


def zones(text: Column) -> Column:
    """(numbers, addresses): where the text can hold personal data."""
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")
    addresses = F.when(F.contains(text, F.lit("@")), matches(text, ADDRESSES)).otherwise(none)
    return F.struct(matches(text, NUMBERS).alias("numbers"), addresses.alias("addresses"))


def _in_zones(zones: Column, kind: str, pattern: str) -> Column:
    """``matches`` of the pattern in the zones for ``kind``, placed in the whole text."""
    def placed(zone: Column, m: Column) -> Column:
        return F.struct(
            (zone["start"] + m["start"]).alias("start"), (zone["start"] + m["end"]).alias("end"), m["found"].alias("found"),
            F.when(m["start"] == 0, zone["before"]).otherwise(m["before"]).alias("before"),
            F.when(zone["start"] + m["end"] == zone["end"], zone["after"]).otherwise(m["after"]).alias("after"))

    here = zones["addresses" if kind == "email" else "numbers"]
    return F.flatten(F.transform(here, lambda zone: F.transform(matches(zone["found"], pattern), lambda m: placed(zone, m))))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether up to 20 digits end in the right check digit."""
    padded, total = F.lpad(digits, 20, "0"), F.lit(0)
    for i in range(20):
        d = F.ascii(F.substring(padded, i + 1, 1)) - 48
        total = total + (d if i % 2 else 2 * d - F.when(d > 4, 9).otherwise(0))
    return total % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    n = F.length(_digits(found))
    if kind == "ip":
        return found.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)(?:\.|$)){4}$")
    if kind == "card":
        return n.between(13, 19) & passes_luhn(F.substring(_digits(found), 1, 20))
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def strict_spans(zones: Column) -> Column:
    """(kind, start, end) of what the strict patterns find, by kind and start. Matches that fail a check are dropped."""
    def of(kind: str) -> Column:
        valid = F.filter(_in_zones(zones, kind, PATTERNS[kind]), lambda m: _valid(kind, m["found"]))
        return F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    return F.concat(*map(of, KINDS))


def proposed_spans(zones: Column) -> Column:
    """(kind, start, end, features) of what the looser patterns find."""
    def described(kind: str, m: Column) -> Column:
        count = lambda chars: F.length(m["found"]) - F.length(F.regexp_replace(m["found"], chars, ""))
        values = (
            F.lit(KINDS.index(kind)), F.length(m["found"]), count("[0-9]"), count("[A-Za-z]"), count(r"\."), count(" "), count("-"),
            count("[()]"), F.ascii(F.regexp_extract(m["found"], "[0-9]", 0)), m["after"].rlike(r"^\s?$").cast("int"),
            m["before"].rlike(r"^[\s+]?$").cast("int"), (m["start"] == 0).cast("int"))
        return F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.array(*(v.cast("double") for v in values)).alias("features"))

    def of(kind: str) -> Column:
        return F.transform(_in_zones(zones, kind, PROPOSALS[kind]), lambda m: described(kind, m))

    return F.concat(*map(of, KINDS))


def _overlaps(strict: Column, keys: Column, p: Column, kind: str) -> Column:
    """Whether ``p`` overlaps a strict span of ``kind``: the last that starts before its end, found by halving."""
    end = F.lit(KINDS.index(kind) << 32) + p["end"]
    before = F.aggregate(F.lit(HALVINGS), F.lit(0), lambda n, half: F.when(F.get(keys, n + half - 1) < end, n + half).otherwise(n))
    return _with(F.get(strict, before - 1), lambda s: F.coalesce((s["kind"] == kind) & (s["end"] > p["start"]), F.lit(False)))


def kind_thresholds(levels: Iterable[Row]) -> dict[str, float]:
    """Lowest score above 0.5 for each kind from which on ``PRECISION`` of its proposals are good; kinds without one are left out.

    ``levels`` has the good proposals and all proposals by kind and score.
    """
    thresholds, good, n = {}, Counter(), Counter()
    for level in sorted(levels, key=lambda level: -level["score"]):
        kind = level["kind"]
        good[kind] += level["good"]
        n[kind] += level["n"]
        if good[kind] >= PRECISION * n[kind] and level["score"] > 0.5:
            thresholds[kind] = level["score"]
    return thresholds


def accepted_proposals(found: DataFrame) -> DataFrame:
    """(doc_id, text_hash, added) for documents with proposals that the trees accept."""
    # overlaps are found before the proposals get rows of their own, so no row carries all spans of its text
    checked = F.transform("proposed", lambda p: F.struct(
        p.alias("span"), F.array(*(_overlaps(F.col("strict"), F.col("keys"), p, kind) for kind in KINDS)).alias("over")))
    each = found.where(F.size("proposed") > 0).select("doc_id", "text_hash", checked.alias("checked")).select("doc_id", "text_hash", F.explode("checked").alias("p"))
    rows = stored(each.select(
        "doc_id", "text_hash", "p.span.kind", "p.span.start", "p.span.end",
        F.get("p.over", F.array_position(F.lit(list(KINDS)), F.col("p.span.kind")).cast("int") - 1).cast("double").alias("label"),
        F.exists("p.over", lambda x: x).alias("covered"),
        *(F.col("p.span.features")[i].alias(name if name != "kind" else "kind_no") for i, name in enumerate(FEATURES)),
        F.xxhash64("doc_id", "text_hash", "p.span.start").alias("order")), "proposals")
    nothing = rows.where("false").groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    names = ["kind_no" if name == "kind" else name for name in FEATURES]
    assembled = VectorAssembler(inputCols=names, outputCol="vector").transform(rows)
    sample = stored(rows.orderBy("order", "start", "end", "kind").limit(TRAINING_ROWS), "proposal-sample")
    held = F.pmod("order", F.lit(4)) == 0
    learnt = VectorAssembler(inputCols=names, outputCol="vector").transform(sample).where(~held)
    if learnt.select("label").distinct().count() < 2:
        return nothing
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(learnt.coalesce(1))
    score = F.round(vector_to_array("probability")[1], 2)
    last = sample.agg(F.max("order")).first()[0]  # the sample holds the lowest hashes
    levels = trees.transform(assembled.where(held | (F.col("order") > last))).groupBy("kind", score.alias("score")).agg(F.sum("label").alias("good"), F.count("*").alias("n"))
    thresholds = kind_thresholds(levels.collect())  # at most 101 rows a kind
    if not thresholds:
        return nothing
    enough = F.coalesce(*(F.when(F.col("kind") == kind, score >= threshold) for kind, threshold in thresholds.items()), F.lit(False))
    accepted = trees.transform(assembled.where(~F.col("covered") & F.col("kind").isin(list(thresholds)))).where(enough)
    return accepted.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, strict, spans): counts and strict spans, then all spans as kind:start:end."""
    text = F.coalesce(F.col("text"), F.lit(""))
    place = lambda s: F.shiftleft((F.array_position(F.lit(list(KINDS)), s["kind"]) - 1).cast("long"), 32) + s["start"]
    searched = docs.select("doc_id", text.alias("text")).select("doc_id", F.xxhash64("text").alias("text_hash"), zones(F.col("text")).alias("zones"))
    spans = searched.select("doc_id", "text_hash", strict_spans(F.col("zones")).alias("strict"), proposed_spans(F.col("zones")).alias("proposed"))
    found = stored(spans.withColumn("keys", F.transform("strict", place)), "spans")
    added = accepted_proposals(found).withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash"})
    both = found.drop("proposed", "keys").join(added, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), "left")
    rank = lambda s: F.array_position(F.lit(list(KINDS)), s["kind"])
    merged = F.array_sort(F.transform(
        F.concat("strict", F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>"))),
        lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return both.select(
        "doc_id", *map(count, KINDS), _joined(F.col("strict")).alias("strict"), _joined(merged).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("base_sha256", F.sha2("strict", 256)).select(
        "doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans")
