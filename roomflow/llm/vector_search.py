"""Exact top-k search by inner product with a pivot-distance index.

Vectors get one more component that brings all to the same length; the
largest inner product is then the smallest distance, and distances obey the
triangle inequality.  Every vector is keyed by its nearest pivot and its
distance to it, and sorted ranges of that key are packed into rings of at
most ``RING`` vectors.  A query first searches the ring nearest to it.  Its
k-th best score bounds the distance of anything better, so it goes on only to
rings that can hold such a vector: all of them are searched, none is skipped
on a guess.

Components are floor(256 x).  Vectors that are null or empty, or hold null or
non-finite components, take no part; of vectors of different length, the
shorter counts as filled up with zeros.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomflow.llm import tables

RING = 2048
QUERIES_AT_ONCE = 1024
PIVOTS = 16


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, the vector as whole numbers, for vectors that take part."""
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256).cast("double"))
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where((F.size("embedding") > 0) & usable).select("vec_id", x.alias("v"))


def _matrix(column: pd.Series | list, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for row, v in zip(out, column):
        row[: len(v)] = v
    return out


def _distances(x: np.ndarray, pivots: np.ndarray, longest: float, stored: bool) -> np.ndarray:
    """From each row to each pivot, all stored vectors lifted to length ``longest``."""
    own, theirs = (x**2).sum(1), (pivots**2).sum(1)
    lift = np.sqrt(np.maximum(longest**2 - own, 0)) if stored else np.zeros(len(x))
    length = np.full(len(x), longest**2) if stored else own
    inner = x @ pivots.T + lift[:, None] * np.sqrt(np.maximum(longest**2 - theirs, 0))
    return np.sqrt(np.maximum(length[:, None] + longest**2 - 2 * inner, 0))


def build_index(vectors: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Rings: ``ring``, ``pivot``, distances from ``near`` to ``far``, packed ``ids`` and ``vectors``."""
    shared = tables.share(vectors.sparkSession, (pivots, longest))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, longest = shared.value
        for b in batches:
            d = _distances(_matrix(b["v"].to_pylist(), pivots.shape[1]), pivots, longest, True)
            nearest = d.argmin(1)
            columns = [b["vec_id"], b["v"], pa.array(nearest.astype(np.int32)), pa.array(d[np.arange(len(d)), nearest])]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "v", "pivot", "distance"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = shared.value[0].shape[1]
        for b in batches:
            pivot, distance = np.asarray(b["pivot"]), np.asarray(b["distance"])
            for p in np.unique(pivot).tolist():
                mine = np.flatnonzero(pivot == p)
                for at in range(0, len(mine), RING):
                    part = mine[at : at + RING]
                    some = b.take(pa.array(part))
                    matrix = _matrix(some["v"].to_pylist(), width)
                    row = [p, distance[part].min(), distance[part].max(), np.asarray(some["vec_id"]).astype("<i8").tobytes(), matrix.astype("<f8").tobytes()]
                    yield pa.RecordBatch.from_pydict(dict(zip(["pivot", "near", "far", "ids", "vectors"], [[x] for x in row])), schema=rings)

    rings = pa.schema([("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())])
    order = ["pivot", "distance", "vec_id"]
    sorted_ = vectors.mapInArrow(keyed, "vec_id long, v array<double>, pivot int, distance double").repartitionByRange(*order).sortWithinPartitions(*order)
    made = sorted_.mapInArrow(packed, "pivot int, near double, far double, ids binary, vectors binary")
    return tables.stored(made.withColumn("ring", F.monotonically_increasing_id()), "vector-rings")


def _search(pairs: DataFrame, rings: DataFrame, k: int, blocks: int) -> DataFrame:
    """The k best vectors of each ring for each query paired with it, so many blocks of queries at a time."""
    pairs = pairs.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    needed = (
        pairs.select("ring", "block")
        .distinct()
        .join(rings.select("ring", "ids", "vectors"), "ring")
        .select(F.col("ring").alias("of_ring"), F.col("block").alias("for_block"), "ids", "vectors")
    )

    def best(queries: pd.DataFrame, ring: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in ring.iterrows():
            ids = np.frombuffer(r.ids, "<i8")
            vectors = np.frombuffer(r.vectors, "<f8").reshape(len(ids), -1)
            scores = _matrix(queries.v.to_list(), vectors.shape[1]) @ vectors.T
            for query, row in zip(queries.query_id.to_numpy(), scores):
                row = np.where(ids == query, -np.inf, row)
                at = np.flatnonzero(row >= np.partition(row, -k)[-k]) if len(row) > k else np.arange(len(row))
                at = at[np.lexsort((ids[at], -row[at]))][:k]
                out += [(query, ids[n], int(row[n])) for n in at if row[n] > -np.inf]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = pairs.groupBy("ring", "block").cogroup(needed.groupBy("of_ring", "for_block"))
    return found.applyInPandas(best, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own
    row left out: ``query_id``, ``rank``, ``vec_id``, ``score``; equal scores rank by ``vec_id``.

    Both inputs come from :func:`whole_numbers`.
    """
    spark = vectors.sparkSession
    vectors = tables.stored(vectors, "whole-vectors")
    size = vectors.agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, c: a + c * c))).alias("longest"), F.max(F.size("v")).alias("width")).first()
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    if size.width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()
    pivots, longest = _matrix([r.v for r in chosen], size.width), size.longest * (1 + 1e-12)
    index = build_index(vectors, pivots, longest)
    shared = tables.share(spark, (pivots, longest))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots, longest = shared.value
        for b in batches:
            x = _matrix(b["v"].to_pylist(), pivots.shape[1])
            columns = [b["vec_id"], b["v"], pa.array((x**2).sum(1)), pa.array(_distances(x, pivots, longest, False).tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["query_id", "v", "square", "to_pivots"])

    asked = tables.stored(queries.mapInArrow(measured, "query_id long, v array<double>, square double, to_pivots array<double>"), "vector-queries")
    blocks = -(-asked.count() // QUERIES_AT_ONCE) or 1
    # Least distance from a query to anything in a ring, by the triangle inequality.
    bounds = index.select("ring", "pivot", "near", "far")
    per_pivot = asked.select("query_id", "square", F.posexplode("to_pivots").alias("pivot", "d")).join(bounds, "pivot")
    gaps = per_pivot.select("query_id", "square", "ring", F.greatest(F.lit(0.0), F.col("near") - F.col("d"), F.col("d") - F.col("far")).alias("gap"))
    gaps = tables.stored(gaps, "ring-distances")
    first = gaps.groupBy("query_id").agg(F.min(F.struct("gap", "ring"))["ring"].alias("ring"))
    vectors_of = asked.select("query_id", "v")
    start = tables.stored(_search(first.join(vectors_of, "query_id"), index, k, blocks), "nearest-ring-results")
    limit = start.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
    reach = (F.col("square") + longest**2 - F.col("gap") ** 2) / 2 + 1e-6 * longest**2 + 1
    others = (
        gaps.join(limit, "query_id", "left")
        .where(F.coalesce("n", F.lit(0)) < k)
        .unionAll(gaps.join(limit, "query_id").where((F.col("n") >= k) & (reach >= F.col("kth"))))
        .join(first, ["query_id", "ring"], "left_anti")
        .select("query_id", "ring")
    )
    rest = _search(others.join(vectors_of, "query_id"), index, k, blocks)
    every = start.unionAll(rest).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return every.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, to judge the embedding space."""
    vectors = whole_numbers(tables.read(spark, root, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
