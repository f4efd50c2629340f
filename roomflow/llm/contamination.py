"""Benchmark passages in training text, found through a positional inverted index.

The index holds a posting for every place where one of the benchmark's rarest
words stands in the training text: the word, the document, the position and
the words around it.  A benchmark window of ten words is looked up by its
rarest word alone; the offset-adjusted positions of its other words are then
intersected within the posting's surroundings, so the long posting lists of
common words are never built or shuffled.  Everything runs as DataFrame
expressions.

Words are runs of 0-9, a-z and characters above 0x7F, with A-Z lower-cased.
An item of fewer than ten words is one window; null texts and items without
words match nothing.  Documents are told apart by ``doc_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import tables

WINDOW = 10
_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words broadcast at a time: some 50 MB. More of them are looked up in several passes.
_WORDS_AT_ONCE = 500_000


def _split(text: Column) -> Column:
    """Words of a text as written; an empty string may stand at either end."""
    return F.split(F.coalesce(text, F.lit("")), _SEPARATOR)


def _lowered(words: Column) -> Column:
    return F.transform(words, lambda w: F.translate(w, _UPPER, _LOWER))


def _around(words: Column, at: Column) -> Column:
    """The up to nine words on either side of position ``at``, and the word itself."""
    return F.slice(words, F.greatest(at - WINDOW + 2, F.lit(1)), F.least(at, F.lit(WINDOW - 1)) + WINDOW)


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """``item_id`` as string and ``words``, for items that have words."""
    words = F.filter(_lowered(_split(F.col("text"))), lambda w: w != "")
    return benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)


def _found_words(docs: DataFrame, terms: DataFrame, *columns: Column) -> DataFrame:
    """Every place of a document word that is in ``terms`` (column ``term``, distinct).

    Terms are matched in full lower case, which A-Z lower-casing implies.
    They are broadcast in blocks of bounded size.
    """
    blocks = -(-terms.count() // _WORDS_AT_ONCE) or 1
    placed = docs.select("doc_id", _split(F.col("text")).alias("words")).select("doc_id", "words", F.posexplode("words").alias("at", "word"))
    placed = placed.withColumn("term", F.lower("word"))
    parts = [
        placed.join(F.broadcast(terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == b)), "term").select("term", *columns)
        for b in range(blocks)
    ]
    return reduce(DataFrame.unionAll, parts)


def anchors(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every window of every item, its word that is rarest in the training text.

    One row per chosen place in an item: ``term``, ``item_id``, the item's
    words around it (``item_words``, with the place at index ``item_at``), where
    in these the windows start that chose the place (``starts``, from 1) and
    how many words in a row make a match (``needed``).
    """
    placed = items.select("item_id", "words", F.posexplode("words").alias("at", "word")).withColumn("term", F.lower("word"))
    terms = tables.stored(placed.select("term").distinct(), "benchmark-words")
    counts = tables.stored(_found_words(docs, terms).groupBy("term").count(), "benchmark-word-counts")
    # Each word belongs to the windows that start at most nine words before it.
    last = F.greatest(F.size("words") - WINDOW, F.lit(0))
    starts = F.sequence(F.greatest(F.col("at") - WINDOW + 1, F.lit(0)), F.least(F.col("at"), last))
    key = F.xxhash64("item_id", "words").alias("item")
    windows = placed.where(F.greatest(F.col("at") - WINDOW + 1, F.lit(0)) <= F.least(F.col("at"), last))
    chosen = (
        windows.select(key, "term", "at", F.explode(starts).alias("start"))
        .join(counts, "term", "left")
        .groupBy("item", "start")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "at")).alias("rarest"))
        .where("rarest.count > 0")
        .groupBy("item", "rarest.term", "rarest.at")
        .agg(F.collect_set("start").alias("starts"))
    )
    return chosen.join(items.withColumn("item", key).dropDuplicates(["item"]), "item").select(
        "term",
        "item_id",
        _around(F.col("words"), F.col("at")).alias("item_words"),
        F.least("at", F.lit(WINDOW - 1)).alias("item_at"),
        F.transform("starts", lambda s: (s - F.greatest(F.col("at") - WINDOW + 1, F.lit(0)) + 1).cast("int")).alias("starts"),
        F.least(F.size("words"), F.lit(WINDOW)).alias("needed"),
    )


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: ``term``, ``doc_id``, position ``at`` and the words around it."""
    at = F.col("at")
    return _found_words(
        docs, terms, F.col("doc_id"), at, _around(F.col("words"), at).alias("near"), F.least(at, F.lit(WINDOW - 1)).alias("near_at")
    )


def _in_a_row(step: int) -> Column:
    """How many words next to the anchor agree, going left (-1) or right (1)."""
    same = [
        F.get("near", F.col("near_at") + step * k).eqNullSafe(F.get("item_words", F.col("item_at") + step * k))
        & F.get("near", F.col("near_at") + step * k).isNotNull()
        for k in range(1, WINDOW)
    ]
    found = F.lit(WINDOW - 1)
    for k in range(WINDOW - 1, 0, -1):
        found = F.when(~F.coalesce(same[k - 1], F.lit(False)), F.lit(k - 1)).otherwise(found)
    return found


def matches(index: DataFrame, chosen: DataFrame) -> DataFrame:
    """Places where an item's anchor meets its surroundings in a document.

    ``first`` and ``last`` bound the agreeing words; ``exact`` tells whether
    they hold a whole window, and ``close`` whether all words of a window that
    chose the anchor stand within nine words of it, in any order.
    """
    absent = F.array_except("item_words", "near")
    close = F.exists("starts", lambda s: ~F.arrays_overlap(F.slice("item_words", s, WINDOW), absent))
    return (
        index.withColumn("near", _lowered(F.col("near")))
        .join(chosen, "term")
        .where(F.get("near", F.col("near_at")) == F.get("item_words", F.col("item_at")))
        .select("doc_id", "item_id", "at", "needed", _in_a_row(-1).alias("left"), _in_a_row(1).alias("right"), close.alias("close"))
        .withColumn("exact", F.col("left") + F.col("right") + 1 >= F.col("needed"))
        .where("exact or close")
        .select("doc_id", "item_id", (F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("last"), "exact", "close")
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document with exact or close matches: ``n_hit`` words inside exact
    matches, ``items`` (sorted ids of items with exact ones) and ``n_close`` items."""
    chosen = tables.stored(anchors(docs, benchmark_items(benchmark)), "benchmark-anchors")
    index = tables.stored(postings(docs, chosen.select("term").distinct()), "benchmark-postings")
    found = tables.stored(matches(index, chosen).distinct(), "benchmark-matches")
    covered = (
        found.where("exact")
        .select("doc_id", "first", "last")
        .distinct()
        .select("doc_id", F.explode(F.sequence("first", "last")).alias("at"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_hit"))
    )
    items = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.count_distinct(F.when(F.col("close"), F.col("item_id"))).alias("n_close"),
    )
    return items.join(covered, "doc_id", "left").select("doc_id", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "items", "n_close")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Report every document's overlap with the benchmark, to keep test answers out of training."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    words = F.col("words")
    # One empty string may stand before the first and one after the last separator.
    edges = (F.element_at(words, 1) == "").cast("int") + ((F.element_at(words, -1) == "") & (F.size(words) > 1)).cast("int")
    sizes = docs.select("doc_id", _split(F.col("text")).alias("words")).select("doc_id", (F.size(words) - edges).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(contamination(docs, tables.read(spark, root, "benchmark")), "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce("n_close", F.lit(0)).alias("n_close"),
    )
