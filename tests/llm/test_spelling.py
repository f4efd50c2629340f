"""Spelling variants against a plain comparison of all pairs of words."""

import random

from roomflow.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    shorter = {a[:i] + a[i + 1 :] for i in range(len(a))}
    if len(a) == len(b):
        return a != b and any(a[:i] + a[i + 1 :] == b[:i] + b[i + 1 :] for i in range(len(a)))
    return b in shorter


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    form = {}
    for w, some in near.items():
        best = min(some, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (counts[w], len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w in counts}


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "ROWS", 8)  # crowded tiles are then cut into blocks
    pick = random.Random(3)
    counts = {"".join(pick.choices("abé", k=pick.randint(5, 7))): pick.randint(3, 40) for _ in range(400)}
    counts |= {"aaaaa": 90, "aaaaaa": 45, "aaaaaaa": 22, "x" * 3000: 8, "x" * 2999 + "y": 4, "x" * 3001: 3}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)]
    rows += [("rare", "x")] * 9 + [("seldom", "x")] * 2 + [(None, "x")] * 5
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, form string")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == _expected(counts)
    assert len(found) == len(counts)


def test_words_of_documents(spark):
    rows = [(1, "The HOUSES, Éclair  naïveté x", "a"), (2, None, "b"), (3, "", "c"), (4, "houses1houses", "d"), (4, "houses1houses", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = sorted((r.doc_id, r.word) for r in spelling.document_words(docs).collect())
    assert found == [(1, "houses"), (1, "naïveté"), (1, "Éclair")] + [(4, "houses")] * 4
    assert spelling.spelling_variants(spelling.document_words(docs.where("false"))).count() == 0
