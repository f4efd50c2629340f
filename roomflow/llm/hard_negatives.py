"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Anchors are clustered by direction.  For each cluster the rows are sorted once
by the largest inner product that any member could have with them: a row's
length times the cosine of its angle to the cluster's centre, less the angle
of the member farthest from it.  Every member walks that list, and stops for
good where even the bound is below the worst score it still has a use for.
So no row is left out on a guess.

Each task sorts and walks its own rows and returns at most the best few of
them.  An eighth of the rows is searched first; what is found there tells all
later tasks where to stop, and keeps what they return from growing with their
number.  Anchors are handed out in groups of bounded size, one search of all
rows for each group.

Rows with a null label, or a vector that is null, empty or has null or
non-finite components, take no part.  Of vectors of different length the
shorter counts as filled up with zeros.  Equal scores rank by ``vec_id``.  Rows
repeated with the same id and score count once, and an anchor is never paired
with a row of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomflow.llm import tables

ANCHORS_AT_ONCE = 8192
CLUSTER = 128  # most anchors that share a list
STEP = 512  # rows of a list looked at together
FIRST_LOOK = 8  # one row in so many is searched first
_LOWEST, _LAST_ID = -(2**62), 2**63 - 1
_FOUND = "anchor_id long, band int, vec_id long, score long"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the vector as floor(256 x), for rows that take part."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return embeddings.where(F.col("label").isNotNull() & (F.size("embedding") > 0) & usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("v")
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    out[np.arange(width) < np.asarray(pc.list_value_length(column))[:, None]] = np.asarray(column.flatten())
    return out


class Anchors(NamedTuple):
    """Anchors in the order of their clusters, with the scores that each still has a use for.

    The last three have one column per band of scores: the best few rows of
    every band from ``floor`` (there up to ``floor_id``) to ``high`` are wanted.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    clusters: list[tuple[slice, np.ndarray, float]]  # members, centre, angle of the farthest member
    floor: np.ndarray
    floor_id: np.ndarray
    high: np.ndarray

    def within(self, floor: np.ndarray, high: np.ndarray) -> Anchors:
        return self._replace(floor=floor, floor_id=np.full(floor.shape, _LAST_ID), high=high)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-300)


def cluster(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Anchors:
    """Order anchors by the nearest of a few directions, and cut them into clusters."""
    directions = _unit(vectors)
    centres = directions[:: CLUSTER].copy()
    for _ in range(6):  # the steps of k-means, on directions
        nearest = (directions @ centres.T).argmax(1)
        for c in np.unique(nearest):
            centres[c] = _unit(directions[nearest == c].sum(0))
    order = np.lexsort((ids, (directions @ centres.T).max(1), nearest))
    ids, labels, vectors, directions, nearest = (x[order] for x in (ids, labels, vectors, directions, nearest))
    clusters = []
    for c in np.unique(nearest):
        a, b = np.searchsorted(nearest, [c, c + 1])
        for at in range(a, b, CLUSTER):
            members = slice(at, min(at + CLUSTER, b))
            centre = _unit(directions[members].sum(0))
            clusters.append((members, centre, float(np.arccos(np.clip(directions[members] @ centre, -1, 1)).max())))
    none = np.zeros((len(ids), 0), np.int64)
    return Anchors(ids, labels, vectors, clusters, none, none, none)


def _best(rows: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """The k best of each place, from (place, score, id); repeated ones count once."""
    place, score, ids = rows
    order = np.lexsort((ids, -score, place))
    place, score, ids = place[order], score[order], ids[order]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
    place, score, ids = place[new], score[new], ids[new]
    rank = np.arange(len(place)) - np.searchsorted(place, place)
    return place[rank < k], score[rank < k], ids[rank < k]


class Walk:
    """One cluster's search, batch by batch: its members' best rows so far."""

    def __init__(self, anchors: Anchors, number: int, same_label: bool, k: int):
        members, self.centre, self.angle = anchors.clusters[number]
        self.ids, self.labels, self.vectors = anchors.ids[members], anchors.labels[members], anchors.vectors[members]
        self.floor, self.floor_id, self.high = anchors.floor[members].copy(), anchors.floor_id[members].copy(), anchors.high[members]
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.same_label, self.k = same_label, k
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))

    def go_on(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, lengths: np.ndarray) -> None:
        """Search more rows: sort them by bound, then let every member walk the list."""
        apart = np.arccos(np.clip(x @ self.centre / np.maximum(lengths, 1e-300), -1, 1)) - self.angle
        bound = lengths * np.cos(np.maximum(apart, 0)) + 1e-6 * lengths  # room for rounding
        order = np.argsort(-bound)
        walking = np.arange(len(self.ids))
        for at in range(0, len(order), STEP):
            walking = walking[self.lengths[walking] * bound[order[at]] + 1e-6 >= self.floor[walking].min(1)]
            if not len(walking):
                break
            part = order[at : at + STEP]
            scores = self.vectors[walking] @ x[part].T
            wanted = (scores >= self.floor[walking].min(1)[:, None]) & (scores <= self.high[walking].max(1)[:, None])
            wanted &= ((self.labels[walking][:, None] == labels[part]) == self.same_label) & (self.ids[walking][:, None] != ids[part])
            member, row = np.nonzero(wanted)
            self._keep(walking[member], scores[member, row].astype(np.int64), ids[part[row]])

    def _keep(self, member: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        floor, bands = self.floor[member], self.floor.shape[1]
        inside = (score[:, None] > floor) | ((score[:, None] == floor) & (ids[:, None] <= self.floor_id[member]))
        at, band = np.nonzero(inside & (score[:, None] <= self.high[member]))
        if not len(at):
            return
        more = (member[at] * bands + band, score[at], ids[at])
        self.found = place, score, ids = _best(tuple(map(np.concatenate, zip(self.found, more))), self.k)
        full = np.flatnonzero(np.arange(len(place)) - np.searchsorted(place, place) == self.k - 1)
        self.floor.flat[place[full]], self.floor_id.flat[place[full]] = score[full], ids[full]


def _search(rows: DataFrame, anchors: Anchors, same_label: bool, k: int) -> DataFrame:
    """``anchor_id``, ``band``, ``vec_id`` and ``score`` of the k best rows in every band of every anchor."""
    shared = tables.share(rows.sparkSession, anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        walks = [Walk(anchors, n, same_label, k) for n in range(len(anchors.clusters))]
        for b in batches:
            x = _matrix(b["v"], anchors.vectors.shape[1])
            ids, labels, lengths = np.asarray(b["vec_id"]), np.asarray(b["label"]), np.linalg.norm(x, axis=1)
            for walk in walks:
                walk.go_on(ids, labels, x, lengths)
        for walk in walks:
            place, score, ids = walk.found
            member, band = np.divmod(place, anchors.floor.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(walk.ids[member]), pa.array(band.astype(np.int32)), pa.array(ids), pa.array(score)], names=["anchor_id", "band", "vec_id", "score"]
            )

    found = rows.mapInArrow(run, _FOUND).distinct()
    best = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _places(found: DataFrame, anchors: Anchors) -> tuple[np.ndarray, ...]:
    """Results brought to the driver, a few for each anchor of a group: place of the anchor, band, rank, score, id."""
    t = found.toArrow()
    order = np.argsort(anchors.ids)
    at = order[np.searchsorted(anchors.ids, np.asarray(t["anchor_id"]), sorter=order)]
    return at, *(np.asarray(t[c]) for c in ("band", "rank", "score", "vec_id"))


def _complete(rows: DataFrame, anchors: Anchors, same_label: bool, k: int) -> DataFrame:
    """:func:`_search`, told where to stop by a search of some of the rows."""
    some = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(FIRST_LOOK)) == 0)
    at, band, rank, score, ids = _places(_search(some, anchors, same_label, k), anchors)
    last = rank == k
    floor, floor_id = anchors.floor.copy(), anchors.floor_id.copy()
    floor[at[last], band[last]], floor_id[at[last], band[last]] = score[last], ids[last]
    return _search(rows, anchors._replace(floor=floor, floor_id=floor_id), same_label, k)


def _group_negatives(rows: DataFrame, group: DataFrame, width: int, positives: int, negatives: int, percent: int) -> DataFrame:
    some = group.toArrow().combine_chunks()
    some = some.to_batches()[0] if some.num_rows else pa.RecordBatch.from_pylist([], schema=some.schema)
    anchors = cluster(np.asarray(some["vec_id"]), np.asarray(some["label"]), _matrix(some["v"], width))
    every = np.ones((len(anchors.ids), 1), np.int64)
    at, _, rank, score, ids = _places(_complete(rows, anchors.within(every * _LOWEST, -every * _LOWEST), True, positives), anchors)
    # A band without a positive ends below where it begins, so it holds no row.
    high, positive = np.full((len(anchors.ids), positives), _LOWEST), np.zeros((len(anchors.ids), positives), np.int64)
    floor = -high
    high[at, rank - 1], floor[at, rank - 1], positive[at, rank - 1] = score, -(-score * percent // 100), ids
    found = _complete(rows, anchors.within(floor, high), False, negatives)
    pairs: dict[str, Any] = {"anchor_id": anchors.ids[at], "band": (rank - 1).astype(np.int32), "positive_id": ids, "positive_score": score}
    named = rows.sparkSession.createDataFrame(pa.table(pairs))
    return found.join(F.broadcast(named), ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels
    that score at most as high as that positive, and at least ``percent`` of it.

    Both inputs come from :func:`whole_vectors`.  Of anchors with the same id, one counts.
    """
    spark = vectors.sparkSession
    rows = tables.stored(vectors, "labelled-vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    asked = tables.stored(anchors.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("a")).select("vec_id", "a.*"), "anchors")
    groups = -(-asked.count() // ANCHORS_AT_ONCE)
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for n in range(groups):
        group = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == n)
        found = found.unionAll(tables.stored(_group_negatives(rows, group, width, positives, negatives, percent), "hard-negatives"))
    return found
