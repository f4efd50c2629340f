"""Near-duplicate documents by bottom-k sketches of their five-word shingles.

One hash function orders all shingles; a document's sketch is its smallest 64.
Documents with equal shingle sets form a class first, and only one of each
class goes on.  Sketches are then listed in inverted lists by runs of
consecutive retained values.  How long a run is follows from the least
similarity asked for: sets that reach it always share a run when both fit into
their sketches, and miss one in at most five pairs of a million otherwise, while
texts that merely quote the same passage seldom do.

Documents that meet in a list, directly or through others, form a family.  Each
family's full shingle sets come together once, in blocks of bounded size.  There
the sketches estimate every pair's similarity, the full sets decide, and only
links that join groups are returned: fewer than there are documents.  A family
of several blocks is joined through its first document where that is alike
enough; only what is still apart then meets the other blocks.  So no list is cut
off, no pair is skipped, and no table of pairs is ever written.

Null texts and texts without words have no shingles and are linked with
nothing; a text of fewer than five words has its whole sequence as shingle.
Rows that repeat a ``doc_id`` each get a row in the result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import tables, words
from roomflow.operators.components import connected_components
from roomflow.operators.joins import broadcast_if_small, semi_join_small

SHINGLE = 5
KEPT = 64  # values in a sketch
PERCENT = 85  # least similarity of linked documents, unless another is asked for
_MISSED = 5e-6  # most pairs at the least similarity that may lack a shared run
_BLOCK = 500  # documents compared at a time, on average
_BLOCK_SHINGLES = 2_000_000  # and their shingles
_STEP = np.uint64(0xD6E8FEB86659FD93)


def missed(percent: int, size: int) -> float:
    """The chance that sets this much alike share no run of ``size`` in their sketches."""
    share, ending = percent / 100, [1.0] + [0.0] * (size - 1)  # by length of the run so far
    for _ in range(KEPT):
        ending = [(1 - share) * sum(ending), *(share * x for x in ending[:-1])]
    return sum(ending)


def run_sizes(percent: int) -> dict[int, tuple[int, int | None]]:
    """Lengths of the runs to list, each with the least and most shingles of the sets it is for.

    Of u shingles in two sets, d at most are not shared; these cut the others
    into d + 1 stretches, so one has (u - d) / (d + 1) or more.  Sets without
    any difference are copies and need no runs.
    """
    longest = max(r for r in range(1, KEPT) if r == 1 or missed(percent, r) <= _MISSED)
    sure, size = {}, longest
    for u in range(2 * KEPT, 0, -1):
        if d := u * (100 - percent) // 100:
            sure[u] = size = min(size, -(-(u - d) // (d + 1)))
    found = {}
    for size in sorted(set(sure.values())):
        unions = [u for u, s in sure.items() if s == size]
        found[size] = (max(size, -(-min(unions) * percent // 100)), None if size == sure[2 * KEPT] else max(unions))
    return found


def least_estimate(percent: int) -> float:
    """The least similarity of two sketches from which their full sets are compared.

    Sets that are alike enough fall below it far more seldom than they lack a shared run.
    """
    share, k, below = percent / 100, 0, (1 - percent / 100) ** KEPT
    while below <= _MISSED / 20:
        k += 1
        below += math.comb(KEPT, k) * share**k * (1 - share) ** (KEPT - k)
    return k / KEPT


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes of one document's word hashes."""
    if len(hashes) >= SHINGLE:
        found = hashes[: len(hashes) - SHINGLE + 1].copy()
        for k in range(1, SHINGLE):
            found = found * _STEP + hashes[k : len(hashes) - SHINGLE + 1 + k]
    else:
        found = np.zeros(min(1, len(hashes)), np.uint64)
        for h in hashes:
            found = (found + np.uint64(len(hashes))) * _STEP + h
    # Kept within 63 bits, so that Spark's signed order is the hash order.
    return np.unique(words.mix(found) >> np.uint64(1))


def _shingled(docs: DataFrame, schema: str, columns) -> DataFrame:
    """``docs`` with ``columns`` made from each text's shingle set in place of ``text``."""
    tables.share(docs.sparkSession, None)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            hashes, rows = words.word_hashes(batch["text"])
            sets = [shingles(hashes[a:b]) for a, b in zip(rows[:-1], rows[1:])]
            made = columns(sets)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *made.values()], names=[*kept, *made])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(run, ", ".join([*(f"{c} {kinds[c]}" for c in kept), schema]))


def _longs(sets: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(ends, values.astype(np.int64))


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: shingle count ``n``, two checksums of its set, and its ``sketch``."""
    checksum = lambda s, k: int((words.mix(s + np.uint64(k)).sum(dtype=np.uint64) if len(s) else np.uint64(0)).astype(np.int64))

    def columns(sets: list[np.ndarray]) -> dict[str, pa.Array]:
        return {
            "n": pa.array([len(s) for s in sets], pa.int64()),
            "sum_1": pa.array([checksum(s, 1) for s in sets], pa.int64()),
            "sum_2": pa.array([checksum(s, 2) for s in sets], pa.int64()),
            "sketch": _longs([s[:KEPT] for s in sets]),
        }

    return _shingled(docs.select("doc_id", "text"), "n long, sum_1 long, sum_2 long, sketch array<long>", columns)


def _lists(heads: DataFrame, percent: int) -> DataFrame:
    """Inverted lists with several documents: ``key``, ``doc_id``, ``n`` and the list's ``least`` document."""
    runs = lambda size: F.transform(
        F.sequence(F.lit(1), F.size("sketch") - size + 1), lambda i: F.xxhash64(F.slice("sketch", i, size))
    )
    none = F.array().cast("array<long>")
    inside = lambda least, most: F.col("n") >= least if most is None else F.col("n").between(least, most)
    keys = F.array_distinct(F.concat(*[F.when(inside(*n), runs(size)).otherwise(none) for size, n in run_sizes(percent).items()]))
    postings = heads.select(F.explode(keys).alias("key"), "doc_id", "n")
    shared = postings.groupBy("key").agg(F.count("*").alias("length"), F.min("doc_id").alias("least")).where("length > 1")
    return postings.join(shared.drop("length"), "key")


def _families(heads: DataFrame, percent: int) -> DataFrame:
    """Documents that meet others in lists: ``doc_id``, ``family`` (its smallest id) and its number of ``blocks``."""
    lists = tables.stored(_lists(heads, percent), "inverted-lists")
    # Every document first takes the smallest id of its lists; that alone unites most families.
    first = tables.stored(lists.groupBy("doc_id").agg(F.min("least").alias("label"), F.max("n").alias("n")), "first-labels")
    labels = lists.select("key", "doc_id").join(first, "doc_id").select("key", "label")
    apart = labels.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    edges = labels.join(apart, "key").select(F.col("label").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
    found = connected_components(edges.unionAll(first.select("doc_id", "label").where("doc_id != label")))
    found = found.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    sizes = found.join(first, "doc_id").groupBy("family").agg(_blocks(F.count("*"), F.sum("n")).alias("blocks"))
    return found.join(broadcast_if_small(sizes.where("blocks > 1")), "family", "left").fillna(1, ["blocks"])


def _blocks(documents: F.Column, shingles: F.Column) -> F.Column:
    return F.ceil(F.greatest(documents / _BLOCK, shingles / _BLOCK_SHINGLES))


def joining_links(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between documents that are alike enough, as many as it takes to join their ``groups``."""
    likely, most = least_estimate(percent), np.iinfo(np.int64).max
    sizes, group, links = np.array([len(s) for s in sets]), groups.copy(), []
    sketch = np.full((len(sets), KEPT), most)  # a set's sketch is the start of the sorted set
    for row, s in zip(sketch, sets):
        row[: len(s)] = s[:KEPT]
    top = np.where(sizes > KEPT, sketch[:, -1], most - 1)
    for i, own in enumerate(sets):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        others = others[np.minimum(sizes[others], len(own)) * 100 >= np.maximum(sizes[others], len(own)) * percent]
        if not len(others):
            continue
        # Both sketches hold every value of their set up to the smaller of their largest values.
        mine, theirs, limit = own[:KEPT], sketch[others], np.minimum(top[others], top[i])
        shared = (mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs).sum(1)
        union = np.searchsorted(mine, limit, side="right") + (theirs <= limit[:, None]).sum(1) - shared
        others = others[shared >= likely * union]
        if not len(others):
            continue
        values = np.concatenate([sets[k] for k in others])
        same = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        both = np.add.reduceat(same, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        for k in others[both * 100 >= (sizes[others] + len(own) - both) * percent]:
            if group[k] != group[i]:
                links.append((int(ids[i]), int(ids[k])))
                group[group == group[k]] = group[i]
    return links


def _linked(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Joining links (a, b) within each block of ``doc_id``, ``component`` and ``shingles``."""

    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id").combine_chunks()
        sets = [np.asarray(s.values) for s in block["shingles"]]
        found = joining_links(block["doc_id"].to_numpy(), block["component"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return rows.select(*keys, "doc_id", "component", "shingles").groupBy(*keys).applyInArrow(link, "a long, b long")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all near-duplicates of each family in ``sets``."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    # The family's first document visits every block.
    block = F.explode(F.when(F.col("doc_id") == F.col("family"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own)))
    links = tables.stored(_linked(sets.withColumn("component", F.col("doc_id")).withColumn("block", block), ["family", "block"], percent), "links")
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return links
    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    placed = large.join(broadcast_if_small(found), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    # Documents outside a family's largest group meet all blocks; those inside it need not meet each other.
    groups = placed.groupBy("family", "component").agg(F.count("*").alias("documents"), F.sum(F.size("shingles")).alias("size"))
    total = lambda c: F.sum(c) - F.max(F.struct("documents", "component", "size"))[c]
    largest = F.max(F.struct("documents", "component", "size"))
    plan = groups.groupBy("family").agg(
        largest["component"].alias("main"),
        _blocks(largest["documents"], largest["size"]).alias("inner"),
        _blocks(total("documents"), total("size")).alias("outer"),
    )
    placed = placed.join(broadcast_if_small(tables.stored(plan.where("outer > 0"), "families-apart")), "family")
    inside = F.col("component") == F.col("main")
    spread = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    place = F.when(inside, F.col("outer") + spread(F.col("inner"))).otherwise(spread(F.col("outer")))
    last = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    meets = placed.withColumn("place", place).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    meets = meets.withColumn("i", F.least("place", "other")).withColumn("j", F.greatest("place", "other"))
    return links.unionAll(tables.stored(_linked(meets, ["family", "i", "j"], percent), "links-between-blocks"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id`` (an integer), ``n_shingles`` and ``component_id``, the smallest id linked with the document.

    Documents are linked if ``percent`` (50 to 99) of the shingles in either are in both.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = tables.stored(sketches(docs), "sketches")
    same = ["n", "sum_1", "sum_2"]
    copies = every.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies")).where("copies > 1")
    members = tables.stored(
        every.select("doc_id", *same).join(broadcast_if_small(copies), same, "left").select("doc_id", "n", F.coalesce("class_id", "doc_id").alias("class_id")),
        "copy-classes",
    )
    heads = semi_join_small(every.select("doc_id", "n", "sketch"), members.where("n > 0 and doc_id = class_id"), ["doc_id"])
    families = tables.stored(_families(heads, percent), "families")
    sets = _shingled(docs.join(broadcast_if_small(families), "doc_id"), "shingles array<long>", lambda s: {"shingles": _longs(s)})
    found = connected_components(_links(tables.stored(sets.where(F.size("shingles") > 0), "shingle-sets"), percent))
    found = found.select(F.col("node").alias("class_id"), "component")
    return members.join(broadcast_if_small(found), "class_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class_id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group to keep."""
    found = near_duplicates(tables.read(spark, root, "documents"), 85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
