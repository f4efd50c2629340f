"""Language-model scores from a log-frequency Bloom filter.

The filter stores how often words and word pairs occur in the training text.
Counts are quantised to levels that grow by a quarter; an n-gram of level q is
entered once for every level up to q, so its count is found by probing levels
until one is missing.  All entries of an n-gram lie in one 64 kB block: blocks
are filled where their n-grams meet after a shuffle, and together they make
the filter.  Its size follows the number of entries.  It is filled and broadcast
in ranges of up to ``MOST_BYTES``, and of a filter with several ranges a worker
holds one at a time.

A word's probability mixes its share after the word before with its share in
the whole text.  The weight depends on how common the word before is, and is
fitted by expectation maximisation on all training texts with each counted
place left out.  A token enters the fit only through three count levels, so the
texts are read once and summed up by these.

Null and empty texts consist of the end token alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import tables, words

BITS_PER_ENTRY = 16
MOST_BYTES = 256 << 20  # of a filter in memory at a time
_BLOCK_BITS = 1 << 19
_PROBES = 5
_KEYS_AT_ONCE = 1 << 15  # looked up together
_EXACT_WORDS = 1_000_000  # most common words whose exact counts are broadcast
_END = np.uint64(0x5851F42D4C957F2D)  # the end token; also stands before the first word
_PAIR = np.uint64(0xD6E8FEB86659FD93)
_LEVEL = np.uint64(0x9E3779B97F4A7C15)
LEVELS = [1]
while LEVELS[-1] < 1 << 50:
    LEVELS.append(max(LEVELS[-1] + 1, int(LEVELS[-1] * 1.25)))
LEVELS = np.array(LEVELS)
# The count that a level stands for: the geometric middle of its range.
_MIDDLE = np.concatenate(([0.0], np.sqrt(LEVELS[:-1] * (LEVELS[1:] - 1.0))))


@dataclass(frozen=True)
class Range:
    """Consecutive blocks of a filter, from block ``first`` of ``total`` on."""

    blocks: np.ndarray  # one row of 64 kB per block
    first: int
    total: int

    @staticmethod
    def bits(keys: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte in the block and bit in the byte, for every probe of each key."""
        h = words.mix(keys + level.astype(np.uint64) * _LEVEL)
        a, b = h & np.uint64(0xFFFFFFFF), (h >> np.uint64(32)) | np.uint64(1)
        bit = (a[:, None] + b[:, None] * np.arange(_PROBES, dtype=np.uint64)) % np.uint64(_BLOCK_BITS)
        return (bit >> np.uint64(3)).astype(np.int64), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8)

    def level(self, keys: np.ndarray) -> np.ndarray:
        """Highest level of each key, 0 if absent.

        Keys are looked up block by block, a few at a time, so that the bits in use stay in the processor's cache.
        """
        block = block_of(keys, self.total) - self.first
        # Short numbers are sorted in linear time.
        order = np.argsort(block.astype(np.uint16) if len(self.blocks) <= 1 << 16 else block, kind="stable")
        keys, start, found = keys[order], block[order] * (_BLOCK_BITS // 8), np.empty(len(keys), np.int64)
        for at in range(0, len(keys), _KEYS_AT_ONCE):
            part = slice(at, at + _KEYS_AT_ONCE)
            found[order[part]] = self._level(keys[part], start[part])
        return found

    def _level(self, keys: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Levels of keys whose blocks begin at the bytes ``start``.

        Most n-grams are rare, so levels are doubled until one is missing; the
        gap below it is then bisected.
        """
        last = len(LEVELS) - 2
        low = self._has(keys, start, np.ones(1, np.int64)).astype(np.int64)
        high = low.copy()
        rising = np.flatnonzero(low)
        while rising.size:
            tried = np.minimum(2 * low[rising], last)
            there = self._has(keys[rising], start[rising], tried)
            high[rising] = np.where(there, tried, tried - 1)
            low[rising[there]] = tried[there]
            rising = rising[there & (tried < last)]
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_] + 1) // 2
            there = self._has(keys[open_], start[open_], middle)
            low[open_[there]] = middle[there]
            high[open_[~there]] = middle[~there] - 1
        return low

    def _has(self, keys: np.ndarray, start: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Whether all bits of each key at its level are set; keys drop out at the first missing one."""
        h = words.mix(keys + level.astype(np.uint64) * _LEVEL)
        # Places in a block need fewer than 32 bits, also of their sums.
        bit, step = h.astype(np.uint32), (h >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        flat, left = self.blocks.reshape(-1), None
        for _ in range(_PROBES):
            inside = bit & np.uint32(_BLOCK_BITS - 1)
            byte = flat.take(start + (inside >> np.uint32(3)))
            there = np.flatnonzero((byte >> (inside & np.uint32(7)).astype(np.uint8)) & np.uint8(1))
            left = there if left is None else left.take(there)
            start, step = start.take(there), step.take(there)
            bit = bit.take(there) + step
        found = np.zeros(len(keys), bool)
        found[left] = True
        return found


@dataclass(frozen=True)
class Filter:
    ranges: list[Broadcast]
    size: int  # blocks per range
    total: int

    def level(self, keys: np.ndarray) -> np.ndarray:
        """Highest level of each key, 0 if absent."""
        if len(self.ranges) == 1:
            return self.ranges[0].value.level(keys)
        owner, found = block_of(keys, self.total) // self.size, np.zeros(len(keys), np.int64)
        for k in np.unique(owner).tolist():
            here = owner == k
            found[here] = self.ranges[k].value.level(keys[here])
            vars(self.ranges[k]).pop("_value", None)  # frees the memory; ``value`` reads the range again
        return found


def block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    return ((words.mix(keys ^ _PAIR) >> np.uint64(33)) % np.uint64(blocks)).astype(np.int64)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all rows, each row closed by the end token, and where rows start."""
    hashes, rows = words.word_hashes(column)
    return np.insert(hashes, rows[1:], _END), rows + np.arange(len(rows))


def _pairs(tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token, and the hash of both."""
    before = np.concatenate(([_END], tokens[:-1]))
    before[rows[:-1]] = _END
    return before, words.mix(before * _PAIR + tokens)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, in no certain order, and the place of each value among them."""
    coded = pa.array(values).dictionary_encode()
    return np.asarray(coded.dictionary), np.asarray(coded.indices)


def _counted(docs: DataFrame, keys: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """(key, count) over all texts; each task first sums its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            found, count = (np.concatenate(part) for part in zip(*held))
            order = np.argsort(found, kind="stable")  # merges the parts, each of which is sorted
            found = found[order]
            first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1]))[: len(found)])
            return found[first], np.add.reduceat(count[order], first) if len(found) else count

        def packed() -> Iterator[pa.RecordBatch]:
            found, count = summed()
            for a in range(0, len(found), 200_000):
                part = slice(a, a + 200_000)
                yield pa.RecordBatch.from_arrays([pa.array(found[part].astype(np.int64)), pa.array(count[part])], names=["key", "count"])

        for batch in words.slices(batches, "text"):
            held.append(np.unique(keys(batch["text"]), return_counts=True))
            size += len(held[-1][0])
            if size > 3_000_000:
                held = [summed()]
                size = len(held[0][0])
                if size > 2_000_000:
                    yield from packed()
                    held, size = [], 0
        if held:
            yield from packed()

    return docs.select("text").mapInArrow(run, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def _filter(counts: DataFrame) -> Filter:
    """Enter all counts; blocks are filled in parallel and only they reach the driver."""
    spark = counts.sparkSession
    level = sum((F.col("count") >= int(x)).cast("int") for x in LEVELS[:40].tolist())
    entries = counts.agg(F.sum(level)).first()[0] or 1  # of very common words, some more; they are few
    blocks = -(-int(entries) * BITS_PER_ENTRY // _BLOCK_BITS)
    size = max(MOST_BYTES * 8 // _BLOCK_BITS, 1)
    tables.share(spark, None)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            block = block_of(np.asarray(b["key"]).astype(np.uint64), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), b["key"], b["count"]], names=["block", "key", "count"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}
        for b in batches:
            keys, top = np.asarray(b["key"]).astype(np.uint64), np.searchsorted(LEVELS, np.asarray(b["count"]), side="right")
            block = np.asarray(b["block"])
            for k in np.unique(block).tolist():
                own.setdefault(k, np.zeros(_BLOCK_BITS // 8, np.uint8))
            for q in range(1, int(top.max(initial=0)) + 1):
                here = top >= q
                byte, bit = Range.bits(keys[here], np.full(int(here.sum()), q))
                order = np.argsort(block[here], kind="stable")
                owner, byte, bit = block[here][order], byte[order], bit[order]
                edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
                for a, z in zip(edges[:-1], edges[1:]):
                    np.bitwise_or.at(own[int(owner[a])], byte[a:z].ravel(), bit[a:z].ravel())
        for k, bits in own.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([bits.tobytes()], pa.binary())], names=["block", "bits"])

    placed, ranges = counts.mapInArrow(place, "block int, key long, count long"), []
    for first in range(0, blocks, size):
        filled = np.zeros((min(size, blocks - first), _BLOCK_BITS // 8), np.uint8)
        own = placed.where(F.col("block").between(first, first + size - 1)).repartition("block")
        for r in own.mapInArrow(fill, "block int, bits binary").toLocalIterator():
            filled[r.block - first] = np.frombuffer(r.bits, np.uint8)
        ranges.append(tables.share(spark, Range(filled, first, blocks)))
    return Filter(ranges, size, blocks)


@dataclass(frozen=True)
class Model:
    singles: Filter
    pairs: Filter
    tokens: int
    distinct: int
    weights: np.ndarray  # of the pair's share, by level of the word before

    def levels(self, tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count levels per token: of the word before, of both together, of the token."""
        found, at = _distinct(tokens)
        level = self.singles.level(found)[at]
        before, pair = _pairs(tokens, rows)
        before_level = np.concatenate((level[-1:], level[:-1]))
        before_level[rows[:-1]] = self.singles.level(np.array([_END]))[0]
        both = np.flatnonzero((level > 0) & (before_level > 0))
        together = np.zeros(len(tokens), np.int64)
        found, at = _distinct(pair[both])
        together[both] = self.pairs.level(found)[at]
        return before_level, together, level

    def shares(self, before: np.ndarray, together: np.ndarray, level: np.ndarray, less: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Share after the word before and share overall, for tokens of these levels.
        ``less``: counts are lowered by this much, for text that was counted."""
        after = np.maximum(_MIDDLE[together] - less, 0) / np.maximum(_MIDDLE[before] - less, 1)
        overall = (np.maximum(_MIDDLE[level] - less, 0) + 1) / (self.tokens + self.distinct + 1)
        return np.minimum(after, 1), overall

    def log10(self, tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
        levels = self.levels(tokens, rows)
        after, overall = self.shares(*levels)
        weight = self.weights[levels[0]]
        return np.log10(weight * after + (1 - weight) * overall)


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, count) of every token of the texts, written to the shared folder."""
    tables.share(docs.sparkSession, None)
    return tables.stored(_counted(docs, lambda c: _tokens(c)[0]), "word-counts")


def train(docs: DataFrame, counts: DataFrame) -> Model:
    """Build the model and fit its mixing weights, both on all texts."""
    singles = _filter(counts)
    total = counts.agg(F.sum("count").alias("n"), F.count("*").alias("v")).first()
    pairs = _filter(tables.stored(_counted(docs, lambda c: _pairs(*_tokens(c))[1]), "pair-counts"))
    model = Model(singles, pairs, total.n or 0, total.v or 0, np.full(len(LEVELS), 0.2))
    shape = (len(LEVELS),) * 3
    alike = _counted(docs, lambda c: np.ravel_multi_index(model.levels(*_tokens(c)), shape)).toArrow()
    code, count = (alike[c].to_numpy() for c in ("key", "count"))
    levels = np.unravel_index(code, shape)
    after, overall = model.shares(*levels, less=1)
    level, weights = levels[0], model.weights.copy()
    for _ in range(12):
        part = weights[level] * after
        part = count * part / (part + (1 - weights[level]) * overall)
        weights = (np.bincount(level, part, len(weights)) + 0.2) / (np.bincount(level, count, len(weights)) + 2)
    return Model(singles, pairs, model.tokens, model.distinct, np.clip(weights, 1e-4, 0.999))


def scored(docs: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """Per document: ``n_tokens``, ``n_known``, ``score`` and ``log_counts``, the
    sum of log10(count + 1) over its tokens.

    Exact counts of the commonest words are broadcast; the other words of each
    document meet theirs in a join.
    """
    spark = docs.sparkSession
    sizes = counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count"))
    held, floor = 0, 1 << 62
    for r in sizes.toLocalIterator():
        if held + r.words > _EXACT_WORDS:
            break
        held, floor = held + r.words, r["count"]
    frequent = counts.where(F.col("count") >= floor).toArrow()
    keys, count = (np.asarray(frequent[c].combine_chunks()) for c in ("key", "count"))
    order = np.argsort(keys)
    shared = tables.share(spark, (keys[order], np.log10(count[order] + 1.0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = shared.value
        for batch in words.slices(batches, "text"):
            tokens, rows = _tokens(batch["text"])
            signed = tokens.astype(np.int64)
            found, place = _distinct(signed)
            at = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))[place]
            exact = keys[at] == signed if len(keys) else np.zeros(len(signed), bool)
            rest = np.concatenate(([0], np.cumsum(~exact)))[rows].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(rows)),
                    pa.array(words.sums_by_row(exact, rows).astype(np.int64)),
                    pa.array(words.sums_by_row(np.where(exact, logs[at] if len(keys) else 0.0, 0.0), rows)),
                    pa.array(words.sums_by_row(model.log10(tokens, rows), rows)),
                    pa.ListArray.from_arrays(rest, signed[~exact]),
                ],
                names=["doc_id", "n_tokens", "n_known", "log_counts", "score", "rest"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    found = tables.stored(
        docs.select("doc_id", "text").mapInArrow(
            run, f"doc_id {kind}, n_tokens long, n_known long, log_counts double, score double, rest array<long>"
        ),
        "token-scores",
    )
    rare = (
        found.select("doc_id", F.explode("rest").alias("key"))
        .join(counts.where(F.col("count") < floor), "key")
        .groupBy("doc_id")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    )
    return found.join(rare, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))).alias("log_counts"),
        "score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of the other six sevenths, next to a plain word-frequency score."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    training = docs.where(~held_out)
    counts = word_counts(training)
    model = train(training, counts)
    scale = float(np.log10(model.tokens + model.distinct + 1))
    return scored(docs, counts, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )
