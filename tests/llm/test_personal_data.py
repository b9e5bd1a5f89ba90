"""Personal data against plain regular expressions. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from civiclens.llm.personal_data import KINDS, document_personal_data, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[str]:
    return [f"{k}:{m.start()}:{m.end()}" for k in KINDS for m in re.finditer(PLAIN[k], text or "") if valid(k, m[0])]


def test_strict_spans_of_odd_texts(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(6)
    parts = [
        "a.b@c.de", "@", "x@y", "x@y.z_w@v.u", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112",
        "+44 20 7946 0958", "+1 (555) 010-9999", "+", "++1", "5", ".", "-", " ", "🙂", "é", "\n", "a", "(", "4111111111111111", "0" * 17,
    ]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(1500)]
    texts += ["1." * 20_000, "1 " * 20_000, "a." * 20_000 + "@", "+1" + "-" * 20_000, ("mail a@b.cd " * 2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        want = plain_spans(text)
        assert found[i].strict == ",".join(want), repr(text[:200])
        assert set(want) <= set(found[i].spans.split(",")) if want else True
        assert [found[i][f"n_{k}"] for k in KINDS] == [sum(s.startswith(k) for s in want) for k in KINDS]
    assert find_personal_data(odd_docs).count() == len(odd_rows)
    assert find_personal_data(no_docs).count() == 0


def test_digests_of_the_sample_table(spark, sample, sample_rows):
    found = {r.doc_id: r.base_sha256 for r in document_personal_data(spark, sample).collect()}
    assert found == {d: hashlib.sha256(",".join(plain_spans(text)).encode()).hexdigest() for d, text, _ in sample_rows}


def test_each_kind_has_to_be_precise_by_itself(spark):
    """Six of ten phone-like numbers are confirmed by a plus sign, and 49 of 50 card-like numbers by their check digit."""
    mails = " ".join(f"mail{i}@example.org" for i in range(12))
    texts = [f"{mails} call {'+' if i % 10 < 6 else ''}44 20 7946 0958 or pay 411111111111111{2 if i % 50 == 49 else 1} now" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: set(r.spans.split(",")) - set(r.strict.split(",")) for r in find_personal_data(docs).collect()}
    assert {span.split(":")[0] for spans in added.values() for span in spans} == {"card"}
    assert all(bool(spans) == (i % 50 == 49) for i, spans in added.items())
