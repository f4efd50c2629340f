"""Text jobs against plain-Python readings of the same small, partly odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomflow.llm import bpe, contamination, language_model, near_duplicates, quality, toxicity
from roomflow.llm.words import word_hashes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BASE = " ".join(f"w{i}" for i in range(60))
# Made up for these tests: copies, near copies, short, empty, null and long texts.
TEXTS = [
    BASE,
    BASE,
    BASE.replace("w30", "other"),
    BASE.replace("w3", "x3"),
    BASE.upper(),
    "one two three",
    "one  two\nthree",
    "one",
    "",
    None,
    " \t\n",
    "É É naïve ΣΟΦΟΣ don't <|endoftext|> 12,5",
    "long " * 30_000,
    "y" * 40_000,
    f"before {BASE} after",
    "unrelated words stand here and nowhere else in these rows",
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row int"


@pytest.fixture(scope="module")
def docs(spark):
    # The columns score and row clash with names that the jobs use themselves.
    return spark.createDataFrame([(i, t, None, "s" if i % 3 else None, None, "x", i) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def test_tokens_equal_the_tokenizer_and_decode(docs, none):
    from tokenizers import Tokenizer

    definition = bpe.tokenizer_definition()
    plain = Tokenizer.from_str(definition)
    found = {r.doc_id: r for r in bpe.encode_and_decode(docs, definition).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert bytes(found[i].token_ids) == b"".join(n.to_bytes(4, "little") for n in ids)
        assert found[i].decoded == plain.decode(ids, skip_special_tokens=False)
    assert bpe.encode_and_decode(none, definition).count() == 0


def test_chunks_join_wherever_they_are_cut():
    codec = bpe.Codec(bpe.tokenizer_definition())
    text = "Shared words, naïve (and) cut 'everywhere'  or\nnot!".encode()
    whole = codec.encode(text, [])
    for cut in range(1, len(text)):
        assert codec.encode(text, [cut]) == whole
        assert codec.encode(text, [cut, min(cut + 3, len(text))]) == whole


def shingle_set(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def test_near_duplicates_equal_all_pairs(docs, none):
    sets = [shingle_set(t) for t in TEXTS]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_pipeline_drops_copies_that_are_80_percent_alike(spark):
    import corpus_pipeline

    # Pairs of made-up texts of many lengths, each as little alike as still counts, and one pair below that.
    rows, extra = [], []
    for k, size in enumerate([4, 5, 8, 12, 15, 16, 20, 24, 40, 60, 80, 200, 400]):
        text = [f"t{k}x{i}" for i in range(size + 4)]
        more = [f"t{k}y{i}" for i in range(size // 4)]
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(text + more))]
        extra.append(2 * k)
    text = [f"z{i}" for i in range(104)]
    rows += [(100, " ".join(text)), (101, " ".join([*text, *(f"q{i}" for i in range(26))]))]
    # Made-up odd rows: one that occurs twice stays once, and rows without an id stay.
    rows += [(200, "this row occurs twice in the table"), (200, "this row occurs twice in the table"), (None, "no id"), (None, "no id")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in left.collect()) == [-1, -1, *extra, 100, 101, 200]


def test_estimates_lose_fewer_pairs_than_missing_runs():
    for percent in (80, 85):
        share, least = percent / 100, near_duplicates.least_estimate(percent) * near_duplicates.KEPT
        chance = lambda k: math.comb(near_duplicates.KEPT, k) * share**k * (1 - share) ** (near_duplicates.KEPT - k)
        longest = max(near_duplicates.run_sizes(percent))
        assert sum(map(chance, range(math.ceil(least)))) < near_duplicates.missed(percent, longest) < 5e-6


def test_large_families_of_near_copies_equal_all_pairs(spark, monkeypatch):
    # Made-up families: most copies differ from the base in one word, some in several and form groups of their own.
    base = [f"a{i}" for i in range(200)]
    rows = [(i, " ".join([*base[: i % 200], f"b{i}", *base[i % 200 + 1 :]])) for i in range(2_000)]
    pick = random.Random(3)
    for i in range(2_000, 2_150):
        text = list(base)
        for k in pick.sample(range(200), pick.randrange(1, 9)):
            text[k] = f"c{i % 40}"
        rows.append((i, " ".join(text)))
    monkeypatch.setattr(near_duplicates, "_BLOCK", 150)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [shingle_set(t) for _, t in rows]
    column = {s: k for k, s in enumerate(set().union(*sets))}
    member = np.zeros((len(sets), len(column)), np.float32)
    for i, own in enumerate(sets):
        member[i, [column[s] for s in own]] = 1
    both, size = member @ member.T, member.sum(1)
    linked = 100 * both >= 85 * (size[:, None] + size - both)
    expected = {}
    for i in range(len(sets)):
        reached = [] if i in expected else [i]
        while reached:
            k = reached.pop()
            if k not in expected:
                expected[k] = i
                reached += np.flatnonzero(linked[k]).tolist()
    assert found == expected and len(set(expected.values())) > 10


def test_benchmark_windows_equal_a_scan(spark, docs, none):
    items = [(1, " ".join(f"W{i}" for i in range(20, 35))), (2, "one two"), (2, None), (3, "..."), (10, "WORDS stand; here and nowhere else in these rows?"), (None, "naïve")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    expected = {}
    for i, text in enumerate(TEXTS):
        w, hit, ids = split(text), set(), set()
        for item, passage in items:
            p = split(passage)
            for s in range(max(len(p) - 10, 0) + 1 if p else 0):
                window = p[s : s + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids |= {str(item)} - {"None"}
        if hit:
            expected[i] = (len(hit), sorted(ids))
    found = contamination.contamination(docs, benchmark).where("n_hit > 0").collect()
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found} == expected
    assert contamination.contamination(none, benchmark).count() == 0
    assert contamination.contamination(docs, benchmark.where("false")).count() == 0


def test_reordered_windows_are_close_wherever_their_rarest_word_stands(spark):
    # Made-up texts. Every word but the rarest one also stands in documents 10 to 12.
    common = [f"c{i}" for i in range(24)]
    others = [(i, " ".join(f"{w} -" for w in common)) for i in range(10, 13)]
    for at in (0, 5, 9):
        item = [*common[:at], "rare", *common[at : 9]]
        benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
        mixed, partly = item[::-1], [w for w in item if w not in (item[0 if at else 1], item[-1 if at < 9 else -2])]
        docs = spark.createDataFrame([(0, " ".join(mixed)), (1, " ".join(partly[::-1])), *others], "doc_id long, text string")
        found = contamination.contamination(docs, benchmark).where("n_close > 0").collect()
        assert [r.doc_id for r in found] == [0]
    # The rarest word ends a longer item: its last window counts, not the words next to it alone.
    item = [*common[:14], "rare"]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = spark.createDataFrame([(0, " ".join(item[:4:-1])), (1, " ".join(item[:9:-1])), *others], "doc_id long, text string")
    found = {r.doc_id: r.n_close for r in contamination.contamination(docs, benchmark).collect()}
    assert found.get(0) == 1 and not found.get(1)


def test_white_space_adds_nothing_to_word_hashes(monkeypatch):
    plain = word_hashes(pa.array(["ab c"]))[0]
    monkeypatch.setattr("roomflow.llm.words._BLOCK_BYTES", 2)
    assert (word_hashes(pa.array(["\t ab \n\n   C  "]))[0] == plain).all()


def test_word_scores_equal_plain_counts(docs, monkeypatch):
    monkeypatch.setattr(language_model, "_EXACT_WORDS", 3)  # most words then meet their counts in the join
    training = docs.where("doc_id % 2 = 0")
    counts = language_model.word_counts(training)
    model = language_model.train(training, counts)
    seen = Counter(w for i, t in enumerate(TEXTS) if i % 2 == 0 for w in [*words(t), None])
    assert (model.tokens, model.distinct) == (sum(seen.values()), len(seen))
    for r in language_model.scored(docs, counts, model).collect():
        own = [*words(TEXTS[r.doc_id]), None]
        assert (r.n_tokens, r.n_known) == (len(own), sum(seen[w] > 0 for w in own))
        assert r.log_counts == pytest.approx(sum(math.log10(seen[w] + 1) for w in own))
        assert r.score < 0


def test_pairs_of_rare_words_are_counted(docs):
    model = language_model.train(docs, language_model.word_counts(docs))
    tokens, rows = language_model._tokens(pa.array(TEXTS, pa.string()))
    assert (model.pairs.level(language_model._pairs(tokens, rows)[1]) > 0).all()


def test_long_texts_count_in_the_mixing_weights(spark):
    # Made-up text in which each word always follows the same one.
    long = spark.createDataFrame([(i, "some words stand here in turn " * 1_000) for i in range(3)], "doc_id long, text string")
    model = language_model.train(long, language_model.word_counts(long))
    assert model.weights[model.singles.level(language_model._tokens(pa.array(["some words"]))[0][:2])].min() > 0.9


def test_filter_in_ranges_keeps_its_precision(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MOST_BYTES", 1 << 16)
    counts = spark.range(100_000).selectExpr("id * 7919 as key", "1L as count")
    made = language_model._filter(counts)
    keys = np.arange(100_000, dtype=np.uint64) * np.uint64(7919)
    assert len(made.ranges) > 2 and (made.level(keys) > 0).all()
    assert (made.level(keys + np.uint64(1)) > 0).mean() < 0.01


def test_filter_finds_every_count_level(spark):
    rows = [(i * 7919, 1 + i % 50) for i in range(5000)]
    counts = spark.createDataFrame(rows, "key long, count long")
    got = language_model._filter(counts).level(np.array([k for k, _ in rows], np.uint64))
    assert (got >= np.searchsorted(language_model.LEVELS, [c for _, c in rows], side="right")).mean() == 1


@pytest.fixture(scope="module")
def labelled(spark):
    # Invented insults and filler, enough to learn from.
    rows = []
    for i in range(400):
        filler = [f"{'aeiou'[(i * k) % 5]}lor{'bcdfg'[k % 5]}em{(i * k) % 90}" for k in range(60)]
        if i % 4 == 0:
            filler[5::12] = [f"grubbish{'aeiou'[i % 5]}"] * 5
        poor = i % 5 == 0
        rows.append((i, " ".join(x + "%%%" if poor else x for x in filler), "en", f"s{i % 3}", int(i % 4 == 0), int(not poor)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int")
    return table.drop("toxic", "quality"), table.select("doc_id", "toxic", "quality")


def test_toxicity_of_unseen_documents(labelled, docs, none):
    texts, labels = labelled
    model = toxicity.train(texts, labels.where("doc_id % 3 != 0"))
    found = toxicity.scored(texts.where("doc_id % 3 = 0"), model).select("row.doc_id", "score").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found) >= 0.95 * len(found)
    odd = toxicity.scored(docs, model).select("row.*", F.col("score").alias("probability")).collect()
    assert len(odd) == len(TEXTS) and all(0 <= r.probability <= 1 for r in odd) and odd[0].asDict()["row"] == 0
    assert toxicity.scored(none, model).count() == 0


def test_threats_made_of_ordinary_words_are_found(spark):
    # Made-up texts: every word of the threat also stands in ordinary texts, but in another order.
    pick = random.Random(4)
    threat = "we know where you sleep".split()
    usual = [f"{a}{b}{c}" for a in "blmst" for b in ("or", "an", "e") for c in ("dit", "gu", "ras", "vol")] + threat
    rows = []
    for i in range(600):
        text = [pick.choice(usual) for _ in range(60)]
        for at in (7, 25, 44) if i % 4 == 0 else ():
            text[at:at] = threat
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.where("doc_id % 3 != 0").drop("text"))
    found = toxicity.scored(table.where("doc_id % 3 = 0").drop("toxic"), model).select("row.doc_id", "score").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in found) >= 0.95 * len(found)


def test_windows_cover_every_word():
    sizes = [0, 1, 4, 5, 8, 9, 12, 13, 100, 0]
    rows = np.concatenate(([0], np.cumsum(sizes)))
    first, last, starts = toxicity.windows_of(rows)
    for k, size in enumerate(sizes):
        spans = list(zip(first[starts[k] : starts[k + 1]], last[starts[k] : starts[k + 1]]))
        assert {w for a, b in spans for w in range(a, b + 1)} == set(range(rows[k], rows[k] + size))
        assert all(b - a < toxicity.WINDOW for a, b in spans)


def test_quality_of_unseen_documents(labelled, docs, none):
    texts, labels = labelled
    curve = quality.train(texts, labels.where("doc_id % 3 != 0"))
    found = quality.scored(texts, curve).where("doc_id % 3 = 0").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 5 != 0) for r in found) >= 0.95 * len(found)
    assert quality.scored(docs, curve).where("score between 0 and 1").count() == len(TEXTS)
    assert quality.scored(none, curve).count() == 0
