"""Toxicity by compression distance.

Two zstandard dictionaries are trained on passages of labelled texts.  Both
hold the words common in ordinary texts.  The toxic one also holds the
phrases of up to three words that toxic texts use in far more contexts than
ordinary ones do, so it learns threats made of ordinary words as well as
insults.  Every text is read in overlapping windows of eight words, each
compressed with either dictionary; the bytes that the toxic one saves are the
window's gain.  Unseen forms of a toxic stem gain too, since compression
matches parts of words.  How many windows reach each gain is turned into a
probability by a calibrated logistic curve.

Training reads a bounded sample of labelled rows (``sample_toxic`` and
``sample_ordinary``); scoring covers every window of every text.  Null and
empty texts are scored as texts without any gain.  Repeated rows are scored
alike, each on its own; an id with several labels counts with one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import logistic, tables, words
from roomflow.operators.joins import semi_join_small

WINDOW = 8  # words; half a window lies between the starts of two
_STEP = WINDOW // 2
_GAINS = 8  # gains of 1 to this many bytes are told apart
_LOSSES = (-1, -3)  # windows that the ordinary dictionary compresses better
_CHANCE = 0.0005  # contexts per text that a phrase may have by chance
_AT_ONCE = 50_000  # windows compressed in one call
_CLEAN = np.arange(256, dtype=np.uint8)  # lower-cases A-Z and turns white space into spaces
_CLEAN[65:91] += 32
_CLEAN[9:14] = 32


@dataclass(frozen=True)
class Dictionaries:
    """Contents of the two compression dictionaries."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class Model:
    dictionaries: Dictionaries
    curve: logistic.Logistic


def windows_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of each window, and where each row's windows start;
    ``rows`` says where each row's words start."""
    count = np.diff(rows)
    many = np.where(count > 0, np.maximum(-(-(count - _STEP) // _STEP), 1), 0)
    starts = np.concatenate(([0], np.cumsum(many)))
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], many)
    first = np.repeat(rows[:-1], many) + place * _STEP
    return first, np.minimum(first + WINDOW, np.repeat(rows[1:], many)) - 1, starts


class Gains:
    """Compresses windows with both dictionaries."""

    def __init__(self, d: Dictionaries) -> None:
        import zstandard

        # A zstandard window that covers the dictionary, and matches from 3 bytes on.
        settings = zstandard.ZstdCompressionParameters(
            window_log=20, hash_log=17, chain_log=18, search_log=5, min_match=3, target_length=32,
            strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self.compressors = [
            zstandard.ZstdCompressor(
                compression_params=settings,
                dict_data=zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for x in (d.ordinary, d.toxic)
        ]

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Gains of all windows of all rows, and where each row's windows start."""
        data, offsets = words.text_bytes(column)
        _, rows, begin, end = words.located_hashes(data, offsets)
        first, last, starts = windows_of(rows)
        raw, gains = _CLEAN[data].tobytes(), np.zeros(len(first), np.int64)
        for at in range(0, len(first), _AT_ONCE):
            cut = slice(at, at + _AT_ONCE)
            texts = [b" " + raw[a:b] + b" " for a, b in zip(begin[first[cut]].tolist(), end[last[cut]].tolist())]
            sizes = [np.fromiter(map(len, c.multi_compress_to_buffer(texts)), np.int64, len(texts)) for c in self.compressors]
            gains[cut] = sizes[0] - sizes[1]
        return gains, starts

    def features(self, column: pa.Array) -> np.ndarray:
        """Per row: the share of its windows that reach each gain or loss, also on a log scale, and their number."""
        gains, starts = self.of(column)
        reached = np.column_stack([gains[:, None] >= np.arange(1, _GAINS + 1), gains[:, None] <= np.array(_LOSSES)])
        reach, count = words.sums_by_row(reached.astype(np.float32), starts), np.diff(starts).astype(float)
        return np.column_stack([np.log((reach + 0.05) / (count[:, None] + 6)), reach / (count[:, None] + 1), np.log1p(count)])


def phrases(sample: DataFrame) -> DataFrame:
    """Every phrase of one to three words of ``sample``, with the word ``before`` it."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    own = F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rest = lambda n: F.slice("own", n, F.greatest(F.size("own"), F.lit(1)))
    aligned = F.arrays_zip(F.concat(F.array(F.lit("")), F.col("own")).alias("before"), F.col("own").alias("a"), rest(2).alias("b"), rest(3).alias("c"))
    placed = sample.select("half", "toxic", own.alias("own")).select("half", "toxic", F.inline(aligned).alias("before", "a", "b", "c"))
    joined = F.array(F.col("a"), F.concat("a", F.lit(" "), "b"), F.concat("a", F.lit(" "), "b", F.lit(" "), "c"))
    return placed.select("half", "toxic", "before", F.explode(joined).alias("phrase")).where("phrase is not null")


def _contexts(found: DataFrame, name: str) -> DataFrame:
    """Per phrase: after how many different words it stands, in either half of the sample."""
    seen = found.select("phrase", "half", "before").distinct()
    return seen.groupBy("phrase").agg(*[F.count_if(F.col("half") == h).alias(f"{name}{h}") for h in (0, 1)])


def marked_phrases(sample: DataFrame, least: int = 5) -> DataFrame:
    """Phrases that stand in at least ``least`` contexts of toxic texts, with their contexts
    in toxic (``t0``, ``t1``) and ordinary texts (``o0``, ``o1``) of either half.

    Contexts are counted instead of documents, so copies of one text count once.
    """
    every = phrases(sample)
    toxic = tables.stored(_contexts(every.where("toxic = 1"), "t").where(F.col("t0") + F.col("t1") >= least), "toxic-phrases")
    ordinary = _contexts(semi_join_small(every.where("toxic = 0"), toxic, ["phrase"], 1_000_000), "o")
    return toxic.join(ordinary, "phrase", "left").na.fill(0)


def common_words(sample: DataFrame, most: int) -> list[str]:
    """The words that occur in most ordinary texts, most frequent first."""
    own = F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))).alias("word")
    counts = sample.where("toxic = 0").select(own).where("word != ''").groupBy("word").count()
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(most).collect()]


def build_dictionaries(
    marked: DataFrame, common: list[str], sizes: dict[tuple[int, int], int], halves: tuple[int, ...], most: int = 2_000, lift: int = 10
) -> Dictionaries:
    """Dictionaries from the given halves of the sample; ``sizes`` counts its texts by half and label.

    The toxic one gets up to ``most`` phrases that are over ``lift`` times as usual in toxic texts.
    """
    total = lambda kind: sum((F.col(f"{kind}{h}") for h in halves), F.lit(0))
    n = [max(sum(sizes.get((h, label), 0) for h in halves), 1) for label in (0, 1)]
    # Both bars are shares of the texts, so a larger sample does not let more chance phrases in.
    typical: Column = total("t") / n[1] > lift * (total("o") / n[0] + _CHANCE)
    chosen = marked.where((total("t") >= 5) & typical).orderBy(total("t").desc(), "phrase").limit(most)
    toxic = [r.phrase for r in chosen.select("phrase").collect()]
    known = set(toxic)
    usual_words = [w for w in common if w not in known]
    text = lambda found: " ".join(reversed(found)).encode() + b" "
    shared = b" " + text(usual_words)
    # The ordinary one is filled up with words that it holds already, so that both are of like length.
    return Dictionaries(shared + text(toxic), shared + text(usual_words[-len(toxic) :] if toxic else []))


def _features(labelled: DataFrame, d: Dictionaries) -> tuple[np.ndarray, np.ndarray]:
    shared = tables.share(labelled.sparkSession, d)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = Gains(shared.value)
        for batch in words.slices(batches, "text"):
            rows = pa.array(gains.features(batch["text"]).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["toxic"], rows], names=["toxic", "x"])

    found = labelled.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(run, "toxic int, x array<double>").collect()
    return np.array([r.x for r in found]).reshape(len(found), 2 * (_GAINS + len(_LOSSES)) + 1), np.array([r.toxic for r in found], float)


def train(
    docs: DataFrame, labels: DataFrame, sample_toxic: int = 5_000, sample_ordinary: int = 10_000
) -> Model:
    """Learn from documents with a ``toxic`` label of 0 or 1.

    At most ``sample_toxic`` and ``sample_ordinary`` labelled documents are
    used, chosen by a hash of their ids.  The curve is fitted on texts that the
    dictionaries of the other half did not see.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = known.where("toxic = 1").orderBy(order).limit(sample_toxic).unionAll(
        known.where("toxic = 0").orderBy(order).limit(sample_ordinary)
    )
    sample = tables.stored(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("half", F.pmod(order, F.lit(2))),
        "toxicity-sample",
    )
    sizes = {(r.half, r.toxic): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    marked, common = tables.stored(marked_phrases(sample), "marked-phrases"), common_words(sample, 4_000)
    x, y = [], []
    for half in (0, 1):
        found = _features(sample.where(F.col("half") != half), build_dictionaries(marked, common, sizes, (half,)))
        x.append(found[0])
        y.append(found[1])
    whole = build_dictionaries(marked, common, sizes, (0, 1))
    return Model(whole, logistic.fit(np.concatenate(x), np.concatenate(y)))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with ``score``: its probability of being toxic."""
    shared = tables.share(docs.sparkSession, model)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").alias("text"))
    schema = packed.select("row").schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains, curve = Gains(shared.value.dictionaries), shared.value.curve
        for batch in words.slices(batches, "text"):
            score = pa.array(curve.probability(gains.features(batch["text"])))
            yield pa.RecordBatch.from_arrays([batch["row"], score], names=["row", "score"])

    return packed.mapInArrow(run, schema)


def held_out(column: str = "doc_id") -> F.Column:
    """Rows kept out of training: a fifth, by a checksum of the id."""
    return F.crc32(F.col(column).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw the held-out fifth."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    labels = tables.read(spark, root, "labels").where(~held_out())
    found = scored(docs, train(docs, labels))
    return found.select(
        "row.doc_id",
        held_out("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
