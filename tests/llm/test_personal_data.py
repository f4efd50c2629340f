"""Spans of personal data against a plain search, and the kinds that need a checksum or a nearby word."""

import random
import re

from roomflow.llm import personal_data as P

# The patterns as plain greedy expressions; the library's never try a run of characters twice.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _counts(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _expected(text: str | None) -> list[tuple]:
    found = [(m.start(), n, m.end(), kind) for n, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if _counts(kind, m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def _spans(spark, texts: list[str | None], **options) -> dict[int, list[tuple]]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    return {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in P.personal_data(docs, **options).collect()}


def test_common_kinds_equal_a_plain_search(spark):
    pick = random.Random(7)
    # All texts here are made up for the test.
    pieces = ["a", "b_", "@", ".", "-", " ", "+", "(", ")", "7", "12", "255", "256", "4111 1111 1111 1111", "+1 (202) 555-0143", "x@y.example", "10.0.0.1", "é", "😀", "\n"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(1, 25))) for _ in range(3000)]
    texts += [None, "", "a@b.c_x@d.ef@g.h", "1.2.3.4.5.6.7.8", "😀 x@y.example", "10.0.0.1 " * 5000]
    assert _spans(spark, texts, kinds=P.BASE) == {i: _expected(t) for i, t in enumerate(texts)}


def test_very_long_runs(spark):
    # A plain search would start again at every place of a run.
    texts = ["a" * 3_000_000 + "@x.example", "1 " * 200_000, "." * 999_999, "+" + "7" * 1_000_000, "7" * 1_000_000 + ".0.0.1"]
    assert _spans(spark, texts) == {0: [("email", 0, 3_000_010)], 1: [], 2: [], 3: [], 4: []}


def test_checksums_and_context(spark):
    # Specimen and invented numbers, made up for the test.
    cases = {
        "Pay to DE89 3704 0044 0532 0130 00 AND WAIT": ["DE89 3704 0044 0532 0130 00"],
        "Pay to DE89 3704 0044 0532 0130 01 AND WAIT": [],
        "GB29NWBK60161331926819": ["GB29NWBK60161331926819"],
        "phone (555) 010-4477, please": ["(555) 010-4477"],
        "Telefon: 030 555 0100.": ["030 555 0100"],
        "lot (555) 010-4477, please": [],
        "the headphones cost 555 010 4477": [],
        "SSN 219-09-9999": ["219-09-9999"],
        "part 219-09-9999": [],
        "phone +1 (202) 555-0143": ["+1 (202) 555-0143"],
        "phone 555-0143-7@mail.example": ["555-0143-7@mail.example"],
    }
    found = _spans(spark, list(cases))
    assert {t: [t[a:b] for _, a, b in found[i]] for i, t in enumerate(cases)} == cases


def test_empty_table(spark):
    assert P.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
