"""Chat transcripts from logged snapshots, each conversation kept in its longest form.

Chat services often log a conversation again after every turn, so a log holds
many conversations that are just the start of longer ones.  Each turn gets a
rolling hash of all turns up to it.  A conversation whose last hash occurs at
an earlier turn of another one is a prefix of that one and is dropped by an
anti-join; of equal conversations the one with the smallest id stays.  What is
left is rendered with role markers.

Turns are ordered by ``turn``, and turns that repeat in every column count
once.  Null roles and texts are rendered as empty; a null turn number comes
first.  A conversation is handled in parts of ``PART`` turns, also for the
rolling hash, so one of any length spreads over many tasks; only the sums of
its parts are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomflow.llm import tables

PART = 1_000  # turn numbers in one part
_HASH = "decimal(38,0)"
_RANGE = 2**61 - 1


def _turns(log: DataFrame) -> DataFrame:
    """Distinct turns with their part, and ``order``: turn, role and text decide among equals."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    rows = log.select("conv_id", turn.alias("turn"), text("role").alias("role"), text("text").alias("text")).distinct()
    return rows.withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / PART))


def _before(sums: DataFrame, value: str) -> Column:
    """Running total of ``value`` over the parts of a conversation before this one."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn: its place ``n`` in the conversation from 1, and ``hash`` of all turns up to it.

    The hash adds up one value per place, role and text, so it can be summed
    within parts first and then across them.
    """
    narrow = turns.select("conv_id", "part", "turn", "role", F.xxhash64("text", F.lit(1)).alias("text_1"), F.xxhash64("text", F.lit(2)).alias("text_2"))
    within = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text_1", "text_2")
    sizes = narrow.groupBy("conv_id", "part").agg(F.count("*").alias("size"))
    starts = sizes.select("conv_id", "part", _before(sizes, "size").alias("start"))
    placed = tables.stored(
        narrow.withColumn("at", F.row_number().over(within))
        .join(starts, ["conv_id", "part"])
        .withColumn("n", F.col("start") + F.col("at"))
        .select("conv_id", "part", "n", F.pmod(F.xxhash64("n", "role", "text_1", "text_2"), F.lit(_RANGE)).cast(_HASH).alias("value")),
        "turn-hashes",
    )
    sums = placed.groupBy("conv_id", "part").agg(F.sum("value").alias("sum"))
    offsets = sums.select("conv_id", "part", _before(sums, "sum").alias("offset"))
    running = F.sum("value").over(Window.partitionBy("conv_id", "part").orderBy("n").rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("running", running).join(offsets, ["conv_id", "part"]).select(
        "conv_id", "n", (F.col("offset") + F.col("running")).cast(_HASH).alias("hash")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and number of turns of conversations that no other one continues."""
    hashes = tables.stored(prefix_hashes(turns), "prefix-hashes")
    lengths = hashes.groupBy("conv_id").agg(F.max("n").alias("n"))
    whole = hashes.join(lengths, ["conv_id", "n"])
    # Equal conversations: the smallest id stays. One row per content is enough to look up prefixes.
    kept = whole.groupBy("n", "hash").agg(F.min("conv_id").alias("conv_id"))
    longer = (
        hashes.withColumnRenamed("n", "at")
        .join(lengths, "conv_id")
        .where(F.col("at") < F.col("n"))
        .select(F.col("at").alias("n"), "hash")
        .distinct()
    )
    return kept.join(longer, ["n", "hash"], "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def render(log: DataFrame) -> DataFrame:
    """Maximal conversations as text with role markers.

    One row per conversation and part of up to ``PART`` turn numbers; nearly
    every conversation has one part.
    """
    turns = _turns(log)
    marked = F.concat(F.lit("<|im_start|>"), "role", F.lit("\n"), "text", F.lit("<|im_end|>\n"))
    order = F.struct("turn", "role", F.xxhash64("text", F.lit(1)).alias("text_1"), F.xxhash64("text", F.lit(2)).alias("text_2"), marked.alias("line"))
    return (
        turns.join(maximal_conversations(turns), "conv_id")
        .groupBy("conv_id", "n_turns", "part")
        .agg(F.array_sort(F.collect_list(order)).alias("lines"))
        .select("conv_id", "n_turns", "part", F.array_join("lines.line", "").alias("chat"))
    )


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Chat training text from the conversation log, without conversations that others continue."""
    return render(tables.read(spark, root, "conversations"))
