"""Hard negatives against a plain search of all rows."""

import math
import random

from roomflow.llm import hard_negatives as H


def _expected(rows: list[tuple], anchors: set[int], positives: int, negatives: int, percent: int) -> set[tuple]:
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, own, vector in usable:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, label, v in usable if i != a)
        for p, i, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [(n, j) for n, j, label in scored if label != own and percent * -p <= 100 * -n <= 100 * -p]
            found |= {(a, i, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(fits[:negatives])}
    return found


def test_hard_negatives_equal_a_search_of_all_rows(spark, monkeypatch):
    monkeypatch.setattr(H, "ANCHORS_AT_ONCE", 20)
    monkeypatch.setattr(H, "CLUSTER", 4)
    pick = random.Random(5)
    rows = [(i, pick.randrange(3), [pick.gauss(0.4, 1 + i % 2) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, i % 3, rows[10][2]) for i in range(150)]  # a third of all rows are one vector, with ties throughout
    rows += rows[:20]  # repeated rows
    rows += [(600, None, [1.0] * 6), (610, 1, None), (620, 1, []), (630, 1, [None] * 6), (640, 1, [math.nan] * 6), (650, 1, [0.0] * 6), (660, 2, [2.0]), (670, 9, [1.0] * 6)]
    vectors = H.whole_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    anchors = {i for i, _, _ in rows if i % 10 == 0}
    for positives, negatives, percent in [(5, 5, 80), (2, 3, 95)]:
        found = H.hard_negatives(vectors, vectors.where("vec_id % 10 = 0"), positives, negatives, percent).collect()
        assert {tuple(r) for r in found} == _expected(rows, anchors, positives, negatives, percent)
        assert len({tuple(r) for r in found}) == len(found)
    assert H.hard_negatives(vectors.where("false"), vectors.where("false")).count() == 0
    assert H.hard_negatives(vectors, vectors.where("vec_id = 670")).count() == 0  # no other row of its label
