"""From raw documents to training tokens, in five stages.

Every stage takes what its predecessor kept: toxic texts go first, then poor
ones, then all but one of each group of near-duplicates, then texts that quote
the benchmark.  What remains is tokenized.  Each stage's rows are written to
the shared checkpoint folder before the next one starts, so a lost executor
never repeats an earlier stage.

Rows without ``doc_id`` are judged for toxicity only, since the later filters
name the documents to drop by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomflow.llm import bpe, contamination, near_duplicates, quality, tables, toxicity
from roomflow.operators.joins import anti_join_small, semi_join_small


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    labels = tables.read(spark, sf_dir, "labels").where(~toxicity.held_out())
    return toxicity.scored(docs, toxicity.train(docs, labels)).where("score < 0.5").select("row.*")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely of good quality than not."""
    curve = quality.train(docs, tables.read(spark, sf_dir, "labels"))
    return anti_join_small(docs, quality.scored(docs, curve).where("score < 0.5"), ["doc_id"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (80 % alike or more): the one with the smallest id.

    A row that occurs several times with one id and text stays once.
    """
    groups = tables.stored(near_duplicates.near_duplicates(docs, 80).where("doc_id != component_id").select("doc_id"), "near-duplicates")
    kept = anti_join_small(docs, groups, ["doc_id"])
    # Only rows whose id occurs again are shuffled.
    again = tables.stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    return anti_join_small(kept, again, ["doc_id"]).unionAll(semi_join_small(kept, again, ["doc_id"]).dropDuplicates(["doc_id", "text"]).select(*kept.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any window of a benchmark item."""
    found = contamination.contamination(docs, tables.read(spark, sf_dir, "benchmark"))
    return anti_join_small(docs, tables.stored(found.where("n_hit > 0").select("doc_id"), "contaminated"), ["doc_id"])


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (packed 32-bit integers)."""
    encoded = bpe.encode_and_decode(docs, bpe.tokenizer_definition())
    digests = [F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")]
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", *digests)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the tokens."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
