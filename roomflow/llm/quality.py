"""Text quality by hierarchical empirical Bayes.

A document classifier judges each text by its form: signs per word, capital
letters, repeated words, table bars.  Its log-odds are one piece of evidence.
The other is where the text comes from: for every host, and every path below a
host, the posterior share of good documents is estimated from the classifier's
own judgements.  A site with few documents is shrunk towards the level above
it, and a host towards the whole corpus, by as much as sites of that level
differ in truth.  Site statistics are plain grouped sums, combined before the
shuffle, so a host with a third of all rows costs no more than any other.

Null and empty texts count as texts without words; null site columns form a
site of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import logistic, tables, words

_KIND = np.zeros(256, np.uint8)  # of each byte: 1 letter, 2 capital, 3 digit, 4 white space, 5 sign
_KIND[33:127] = 5
_KIND[97:123] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[32, 9, 10, 11, 12, 13]] = 4
_KIND[128:] = 1


def features(column: pa.Array) -> np.ndarray:
    """Per row: length, shares of capitals, digits and signs, the share of words
    that repeat the word before or an earlier one, and of words that are signs or end in several."""
    data, offsets = words.text_bytes(column)
    hashes, rows, starts, ends = words.located_hashes(data, offsets)
    count = np.diff(rows).astype(float)
    size = np.diff(offsets).astype(float)
    kind = _KIND[data]
    share = lambda k: words.sums_by_row((kind == k).astype(np.float32), offsets) / (size + 10)
    row_of = np.repeat(np.arange(len(count)), np.diff(rows))
    again = np.zeros(len(hashes), np.float32)
    again[1:] = (hashes[1:] == hashes[:-1]) & (row_of[1:] == row_of[:-1])
    distinct = np.zeros(len(count))
    if len(hashes):
        pair = np.unique(words.mix(hashes + row_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
        np.add.at(distinct, row_of[pair], 1)
    last, before = kind[ends - 1], kind[np.maximum(ends - 2, 0)]
    long = ends - starts > 1
    signs = ((last == 5) & long & (before == 5)).astype(np.float32)
    bars = (~long & (last == 5)).astype(np.float32)
    shouted = ((kind[starts] == 2) & long & (before == 2)).astype(np.float32)
    per_word = [words.sums_by_row(x, rows) / (count + 5) for x in (again, signs, bars, shouted)]
    return np.column_stack(
        [np.log1p(count), share(2), share(3), share(5), 1 - distinct / np.maximum(count, 1), *per_word, *[np.sqrt(x) for x in per_word]]
    )


def _log_odds(docs: DataFrame, curve: logistic.Logistic, kept: list[str]) -> DataFrame:
    """``kept`` columns of each document with the classifier's ``log_odds``."""
    shared = tables.share(docs.sparkSession, curve)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            odds = np.clip(shared.value.log_odds(features(batch["text"])), -12, 12)
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(odds)], names=["row", "log_odds"])

    return packed.mapInArrow(run, packed.select("row").schema.add("log_odds", "double"))


def train(docs: DataFrame, labels: DataFrame, sample: int = 12_000) -> logistic.Logistic:
    """Fit the document classifier on at most ``sample`` rows labelled ``quality`` 0 or 1, chosen by a hash."""
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            x = pa.array(features(batch["text"]).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["quality"], x], names=["quality", "x"])

    tables.share(docs.sparkSession, None)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    found = labelled.mapInArrow(run, "quality int, x array<double>").collect()
    width = len(features(pa.array(["a"]))[0])
    return logistic.fit(np.array([r.x for r in found]).reshape(len(found), width), np.array([r.quality for r in found], float))


def _level(counts: DataFrame, keys: list[str], parent: DataFrame | float, name: str) -> DataFrame:
    """Posterior share of good documents per site of one level.

    The prior of a site is its parent's posterior, weighted as so many
    documents as fit the spread between sites (method of moments).
    """
    sites = counts.groupBy(*keys).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    if isinstance(parent, float):
        sites = sites.withColumn("prior", F.lit(parent))
    else:
        sites = sites.join(parent, sites[keys[0]].eqNullSafe(parent["up"]))
    share = F.col("good") / F.col("n")
    usual = F.col("prior") * (1 - F.col("prior"))
    spread = sites.agg(
        F.sum(F.col("n") * (share - F.col("prior")) ** 2).alias("seen"),
        F.sum(usual).alias("chance"),
        F.sum(F.col("n") * usual).alias("most"),
    ).first()
    between = max((spread.seen or 0) - (spread.chance or 0), 0) / max((spread.most or 0) - (spread.chance or 0), 1e-9)
    weight = float(np.clip(1 / max(between, 1e-6) - 1, 1, 1e6))
    return sites.select(*keys, ((F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)).alias(name))


def scored(docs: DataFrame, curve: logistic.Logistic, host: str = "source", path: str = "lang") -> DataFrame:
    """``doc_id``, the three pieces of evidence and ``score``, the probability of good quality."""
    judged = tables.stored(
        _log_odds(docs, curve, ["doc_id", host, path]).select(
            "row.doc_id", F.col(f"row.{host}").alias("host"), F.col(f"row.{path}").alias("path"), "log_odds"
        ),
        "quality-evidence",
    )
    good = 1 / (1 + F.exp(-F.col("log_odds")))
    counts = tables.stored(judged.groupBy("host", "path").agg(F.sum(good).alias("good"), F.count("*").alias("n")), "quality-sites")
    total = counts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = ((total.good or 0) + 1) / ((total.n or 0) + 2)
    hosts = _level(counts, ["host"], overall, "host_share")
    paths = _level(counts, ["host", "path"], hosts.select(F.col("host").alias("up"), F.col("host_share").alias("prior")), "path_share")
    sites = paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host")))
    sites = sites.select(F.col("p.host").alias("s_host"), F.col("p.path").alias("s_path"), "host_share", "path_share")
    logit = lambda p: F.log(p / (1 - p))
    together = judged.join(
        sites, F.col("host").eqNullSafe(F.col("s_host")) & F.col("path").eqNullSafe(F.col("s_path")), "left"
    )
    odds = F.col("log_odds") + logit(F.col("path_share")) - float(np.log(overall / (1 - overall)))
    return together.select("doc_id", "log_odds", "host_share", "path_share", (1 / (1 + F.exp(-odds))).alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its form and its site's record, to choose training text."""
    docs = tables.read(spark, root, "documents")
    found = scored(docs, train(docs, tables.read(spark, root, "labels")))
    return found.withColumn("good", F.col("score") >= 0.5)
