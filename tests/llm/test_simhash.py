"""Near-duplicate groups against a plain comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from civiclens.operators.components import connected_components
from civiclens.llm.simhash import keep_one_per_group, links, near_duplicates, simhash_groups


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(prints: dict[int, int], distance: int = 2) -> dict[int, int]:
    """Smallest value reachable from each fingerprint."""
    root = {fp: fp for fp in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and root[a] != (low := min(root[a], root[b], key=prints.get)):
                    root[a], changed = low, True
    return {fp: prints[r] for fp, r in root.items()}


def check(rows: list[tuple], found: list) -> None:
    fps = [(r[0], plain_fingerprint(r[1])) for r in rows]
    first: dict[int, int] = {}
    for doc_id, fp in fps:
        if doc_id is not None:
            first[fp] = min(doc_id, first.get(fp, doc_id))
    roots = plain_roots(first)
    want = sorted(((d, fp, roots[fp]) for d, fp in fps), key=str)
    assert sorted(((r.doc_id, r.fp % (1 << 64), r.component_id) for r in found), key=str) == want


def test_groups_of_odd_rows(odd_docs, odd_rows, no_docs):
    check(odd_rows, near_duplicates(odd_docs).collect())
    assert near_duplicates(no_docs).count() == 0


def test_groups_of_the_sample_table(spark, sample, sample_rows):
    found = simhash_groups(spark, sample)
    assert found.where(~F.col("fingerprint").rlike("^[0-9a-f]{16}$")).count() == 0
    check(sample_rows, found.select("doc_id", F.expr("cast(conv(fingerprint, 16, -10) as bigint)").alias("fp"), "component_id").collect())


def test_links_join_all_values_within_the_distance(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):  # chains of near values
        for _ in range(8):
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(v)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    found = {r.node: r.root for r in connected_components(links(spark.createDataFrame(signed, "fp long"))).collect()}
    want = plain_roots({v: v for (v,) in [(s[0] % (1 << 64),) for s in signed]})
    groups = lambda root_of: {frozenset(v for v in values if root_of(v) == r) for r in map(root_of, values)}
    sign = lambda v: v - (1 << 64) if v >> 63 else v
    assert groups(lambda v: found.get(sign(v), sign(v))) == groups(want.get)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    star = spark.range(1001, 3000).select(F.lit(1000).cast("long").alias("src"), F.col("id").alias("dst"))
    found = {r.node: r.root for r in connected_components(chain.union(star)).collect()}
    assert found == {**{i: 0 for i in range(1, 301)}, **{i: 1000 for i in range(1001, 3000)}}


def test_one_document_of_each_group_stays(odd_docs, odd_rows):
    kept = keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    fps = [plain_fingerprint(r.text) for r in kept.collect()]
    assert len(fps) == len(set(fps)) == len({plain_fingerprint(r[1]) for r in odd_rows})
