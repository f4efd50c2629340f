"""Archives, vectors, conversations, licences and the pipeline on small, partly odd rows."""

import datetime
import hashlib
import math
import random

from roomflow.llm import chat, vector_search, warc


def test_archives_give_back_every_page(spark, tmp_path):
    # Made-up pages: equal payloads, record ends inside a payload, null and empty ones.
    long = "<p>é</p>" * 40
    html = [long, long, "short", "short", "", None, "a\r\n\r\nWARC/1.1\r\n\r\n" * 30, "x" * 300_000, long]
    at = datetime.datetime(2026, 1, 1)
    rows = [(i, None if i == 3 else f"http://www.b{i % 2}.example/p?q={i % 3}#f", h, at + datetime.timedelta(seconds=9 - i), "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured timestamp, run string")
    warc.write_archives(pages, str(tmp_path / "a"))
    found = warc.merged_history(warc.read_archives(spark, str(tmp_path / "a"))).collect()
    keys = [(r.url_key, r.captured, r.page_id) for r in found]
    assert keys == sorted(keys) and len(keys) == len(html)
    for r in found:
        body = (html[r.page_id] or "").encode()
        first = next(i for i, h in enumerate(html) if (h or "").encode() == body)
        again = len(body) >= 100 and first != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first) if again else ("response", None))


def test_loser_tree_merges_any_number_of_runs():
    pick = random.Random(1)
    for k in range(10):
        runs = [sorted((pick.randrange(20), i) for _ in range(pick.randrange(12))) for i in range(k)]
        assert list(warc.LoserTree([iter(r) for r in runs])) == sorted(sum(runs, []))


def test_vector_search_equals_brute_force(spark):
    pick = random.Random(2)
    rows = [(i, [pick.gauss(0, 1 + i % 3) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)]  # ties
    rows += [(400, None), (401, []), (402, [1.0, None]), (403, [math.nan] * 8), (404, [math.inf] * 8), (405, [3.0])]
    vectors = vector_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(vectors, vectors.where("vec_id % 10 = 7 or vec_id > 310")).collect()}
    expected = {}
    for q in (i for i in usable if i % 10 == 7 or i > 310):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores)}
    assert found == expected
    assert vector_search.top_k(vectors.where("false"), vectors).count() == 0


def test_only_maximal_conversations_are_rendered(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART", 2)  # conversations then span several parts
    # Invented chat turns: 2 continues 1, 3 equals 2, 4 only shares the first turn.
    turn = lambda c, n, text: (c, n, "user" if n % 2 == 0 else "assistant", text, "x")
    rows = [turn(1, n, f"t{n}") for n in range(3)] + [turn(c, n, f"t{n}") for c in (2, 3) for n in range(5)] + [turn(4, 0, "t0"), turn(4, 1, "else")]
    rows += [turn(4, 1, "else"), (5, None, None, None, "x"), (6, 0, "user", "", "x")]
    log = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    texts = {}
    for r in sorted(chat.render(log).collect(), key=lambda r: r.part):
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.chat
    say = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert set(texts) == {2, 4, 5, 6}
    assert texts[2] == "".join(say("user" if n % 2 == 0 else "assistant", f"t{n}") for n in range(5))
    assert texts[4] == say("user", "t0") + say("assistant", "else")
    assert chat.render(log.where("false")).count() == 0


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_dir):
    import corpus_pipeline
    from roomflow.llm import tables

    root = f"{data_dir}/sf0.001"
    docs = tables.read(spark, root, "documents")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = tables.stored(stage(spark, docs, root), "kept")
        assert kept.columns == docs.columns and kept.join(docs, "doc_id", "left_anti").count() == 0
        docs = kept
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() == sizes[-1]
