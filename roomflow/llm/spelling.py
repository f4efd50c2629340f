"""Spelling variants: words one edit apart, and the commoner form each stands for.

Two words differ by one inserted, deleted or replaced code point exactly if
the lengths of their common prefix and common suffix add up to the longer
word's length less one.  That is tested for whole tiles of words at a time, on
matrices of padded code points.

Only words that can be one edit apart meet in a tile.  The longer word's places
are cut into three parts; the edit lies in one of them, so both words agree in
all letters outside it.  Words are dealt into tiles by those letters, and a
crowded tile is cut into blocks, all pairs of which are compared.  Tiles return
one row per word, never pairs.

Null texts hold no words and null words are left out.  Repeated rows count as
further occurrences of their words.  Words hold no U+0000.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomflow.llm import tables
from roomflow.operators.joins import broadcast_if_small

LETTERS = r"[A-Za-zÀ-ÿ]"
PARTS = 3
ROWS = 512  # words in a tile on average; one of over twice as many is cut into blocks
_CELLS = 1 << 22  # code points in a tile: tiles of very long words hold fewer words
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame, least_length: int = 5) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least so many letters, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}+"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def _codes(words: list[str], width: int) -> np.ndarray:
    found = np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
    return found.astype(np.uint8) if found.max() < 256 else found


def single_edits(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two blocks that are one edit apart, seen from the part of the longer word where the edit lies."""
    column = lambda name: left[name].to_numpy()
    i, j = np.nonzero(column("key")[:, None] == right.key.to_numpy())
    full = np.maximum(column("size")[i], right["size"].to_numpy()[j]) == column("longer")[i]
    i, j = i[full], j[full]
    a, b, width = left.word.to_list(), right.word.to_list(), int(max(left["size"].max(), right["size"].max()))
    forward, backward = (_codes(a, width), _codes(b, width)), (_codes([w[::-1] for w in a], width), _codes([w[::-1] for w in b], width))

    def common(codes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        length, some = np.full(len(i), width), max(1, _CELLS // width)
        for at in range(0, len(i), some):
            differ = codes[0][i[at : at + some]] != codes[1][j[at : at + some]]
            length[at : at + some] = np.where(differ.any(1), differ.argmax(1), width)
        return length

    prefix = common(forward)
    near = (prefix >= column("first")[i]) & (prefix < column("end")[i]) & (prefix + common(backward) >= column("longer")[i] - 1)
    return i[near], j[near]


def _tile(group: pd.DataFrame) -> pd.DataFrame:
    """Per word of a tile: how many words are one edit away, and the commonest of them."""
    group = group.sort_values(["n", "word"], ascending=[False, True])
    i, j = group[["i", "j"]].iloc[0]
    left, right = group[group.block == i], group[group.block == j]
    found = [pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []})]
    if len(left) and len(right):
        a, b = single_edits(left, right)
        for own, other, mine, theirs in [(left, right, a, b), (right, left, b, a)][: 1 if i == j else 2]:
            order = np.lexsort((theirs, mine))  # the commonest first, as the rows are
            some, first, count = np.unique(mine[order], return_index=True, return_counts=True)
            best = other.iloc[theirs[order][first]]
            found.append(pd.DataFrame({"word": own.word.to_numpy()[some], "n_near": count, "form": best.word.to_numpy(), "form_n": best.n.to_numpy()}))
    return pd.concat(found[1:] or found)


def _places(word: str) -> Column:
    """What a word is dealt by: per length of the longer word and part of it, the letters outside that part."""
    size, found = F.length(word), []
    for longer in (size, size + 1):
        for part in range(PARTS):
            first, end = F.floor(longer * part / PARTS), F.floor(longer * (part + 1) / PARTS)
            kept = [F.substring(word, F.lit(1), first), F.substring(word, size - longer + end + 1, longer - end)]
            key = F.xxhash64(longer, F.lit(part), *kept)
            found.append(F.struct(key.alias("key"), longer.alias("longer"), first.cast("int").alias("first"), end.cast("int").alias("end")))
    return F.array(*found)


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and its commonest neighbour ``form`` with ``form_n``, for words with any.

    ``words`` has distinct ``word`` and how often each occurs, ``n``.
    """
    tables.share(words.sparkSession, None)
    dealt = words.select("word", "n", F.length("word").alias("size"), F.inline(_places("word")))
    scale = F.length(F.bin("longer"))
    rows = F.least(F.lit(ROWS), F.greatest(F.lit(1), F.lit(_CELLS) / F.pow(F.lit(2), F.col("scale")))).cast("int")
    dealt = dealt.withColumn("scale", scale).withColumn("rows", rows)
    # One row per binary order of magnitude of the length: 32 at most.
    totals = F.broadcast(dealt.groupBy("scale").agg(F.ceil(F.count("*") / F.first("rows")).alias("tiles")))
    dealt = dealt.join(totals, "scale").withColumn("tile", F.pmod("key", "tiles"))
    crowded = dealt.groupBy("scale", "tile").agg(F.ceil(F.count("*") / (2 * F.first("rows"))).alias("blocks")).where("blocks > 1")
    dealt = dealt.join(broadcast_if_small(crowded), ["scale", "tile"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.pmod(F.xxhash64("word"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(F.least(o, "block").alias("i"), F.greatest(o, "block").alias("j")))
    dealt = dealt.withColumn("block", block).select("*", F.inline(pairs))
    columns = ["scale", "tile", "i", "j", "block", "key", "longer", "first", "end", "size", "word", "n"]
    found = dealt.select(*columns).groupBy("scale", "tile", "i", "j").applyInPandas(_tile, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word on its way from ``form`` to ``form``.

    A form is at least twice as common as its word, so ways are short and never
    closed.  Each round doubles the steps taken.
    """
    found = tables.stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(onward, "root", "left_semi").isEmpty():
            return found
        found = tables.stored(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Every word of so many code points and occurrences with its count ``n``, its near words and its form.

    ``form`` is the near word with the largest count (of equal ones the first
    in code-point order), if that is at least twice the word's own; ``root`` is
    where following forms ends, the word itself if it has none.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    counts = tables.stored(counts, "word-counts")
    near = tables.stored(neighbours(counts), "near-words")
    found = counts.join(near, "word", "left")
    commoner = F.col("form_n") >= 2 * F.col("n")
    found = found.withColumn("form", F.when(commoner, F.col("form"))).withColumn("form_n", F.when(commoner, F.col("form_n")))
    ends = roots(found.where("form is not null"))
    return found.join(ends, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
