"""The operators on a few made-up documents with nulls, empty texts, copies and clashing columns."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telefeat.llm.decontaminate import measure_contamination
from telefeat.llm.jaccard import near_duplicates
from telefeat.llm.licences import find_licences, train_classifier
from telefeat.llm.sharding import shuffle_into_shards
from telefeat.llm.substrings import remove_repeats
from telefeat.llm.topk import quantised, top_k
from telefeat.llm.toxicity import PRIOR, score_toxicity, train_grammar
from telefeat.llm.warc import mark_revisits, read_archives, write_archives

LONG = " ".join(f"w{i * i % 977}x{i}" for i in range(120))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG), (2, LONG), (3, f"start {LONG[:500]} end"), (4, None), (5, ""), (6, "short text")]
    return spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id bigint, text string, shard int")


def test_near_duplicates(docs):
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}


def test_repeats_are_cut(docs):
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in remove_repeats(docs, 400).collect()}
    assert got == {1: (b"", 1), 2: (b"", 1), 3: (b"start  end", 1), 4: (b"", 0), 5: (b"", 0), 6: (b"short text", 0)}


def removed_by_counting(texts, size):
    """What is left of each text, by counting every string of `size` bytes."""
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    left = []
    for t in texts:
        gone = {j for i in range(len(t) - size + 1) if seen[t[i : i + size]] > 1 for j in range(i, i + size)}
        left.append(bytes(b for j, b in enumerate(t) if j not in gone))
    return left


@pytest.mark.parametrize("most_kinds", [1, 4000])
def test_repeats_match_counting(spark, most_kinds):
    draw = random.Random(5)
    word = lambda n: "".join(draw.choice("abé ") for _ in range(n))
    shared = [word(n) for n in (30, 60, 90, 400)]
    texts = ["".join(draw.choice([word(draw.randrange(50)), draw.choice(shared), draw.choice(shared)[draw.randrange(25) :]]) for _ in range(draw.randrange(8)))
             for _ in range(120)] + ["a" * 500, word(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, 40, most_kinds, unique_ids=most_kinds > 1).collect()}
    assert got == dict(enumerate(removed_by_counting([t.encode() for t in texts], 40)))


def test_short_repeats_stay_and_rows_need_no_id(spark):
    prose = lambda n, start: " ".join(f"word{start + i}" for i in range(n))
    texts = [f"{a} {shared} {b}" for shared in (prose(45, 0), prose(55, 500)) for a, b in ((prose(20, 1000), "x"), ("y", prose(20, 2000)))]
    texts += [prose(70, 3000)] * 2
    docs = spark.createDataFrame([(i, t) for i, t in zip((None, 1, 1, None, 2, 2), texts)], "doc_id bigint, text string")
    got = Counter((r.doc_id, r.n_removed > 0, r.n_spans) for r in remove_repeats(docs, 200, least_words=51).collect())
    assert got == Counter([(None, False, 0), (1, False, 0), (1, True, 1), (None, True, 1), (2, True, 1), (2, True, 1)])
    assert remove_repeats(docs.limit(0)).count() == 0


def test_vectors_are_all_compared_or_fail(spark):
    frame = lambda rows: quantised(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    vectors = frame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (2, [3.0, 0.0]), (3, [600.0, 1.0]), (4, None), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [None, 1.0])])
    got = top_k(vectors, vectors.where("id < 3"), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 3, 256 * 153600), (1, 2, 2, 256 * 768), (1, 3, 2, 256 * 128), (2, 1, 3, 128 * 153600 + 128 * 256), (2, 2, 1, 128 * 256)]
    with pytest.raises(Exception, match="too large"):
        frame([(1, [600_000.0])]).collect()


def test_without_labels_the_prior_grammar_holds(spark, docs):
    for labels in ([], [(1, None)], [(99, 1)]):
        model = train_grammar(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert model == ([], PRIOR) and score_toxicity(docs, *model).where("score < 0.5").count() == 6
    assert score_toxicity(docs.limit(0), *train_grammar(docs.limit(0), docs.select("doc_id", F.lit(1).alias("toxic")))).count() == 0


def test_contamination(spark, docs):
    items = spark.createDataFrame([(7, LONG[:300]), (8, "short TEXT"), (9, None)], "item_id bigint, text string")
    got = {r.doc_id: (r.n_hit > 0, r["items"]) for r in measure_contamination(docs, items).collect()}
    assert got == {1: (True, [7]), 2: (True, [7]), 3: (True, [7]), 4: (False, []), 5: (False, []), 6: (True, [8])}


def test_shards_are_even(docs):
    rows = shuffle_into_shards(docs, shards=4, rows_per_strip=2).collect()
    assert sorted((r.shard, r.slot) for r in rows) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (3, 0)]
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é</p>" * 300
    pages = spark.createDataFrame([(1, "http://a/ b", page), (2, None, page), (3, "http://c", None)], "page_id bigint, url string, html string")
    write_archives(mark_revisits(pages), f"{tmp_path}/warc")
    got = {r.record_id: (r.record_type, r.refers_to_id, r.payload_bytes, r.payload) for r in read_archives(spark, f"{tmp_path}/warc", split_bytes=100).collect()}
    n = len(page.encode())
    assert got == {"<urn:x-page:1>": ("revisit", "<urn:x-page:2>", n, None), "<urn:x-page:2>": ("response", None, n, page.encode()),
                   "<urn:x-page:3>": ("response", None, 0, b"")}


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeats])
def test_repeated_rows_stay_once(spark, stage):
    rows = [(1, LONG), (1, LONG), (2, "short text"), (2, "another text"), (3, None), (3, None)]
    got = stage(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert Counter(map(tuple, got)) == Counter(set(rows))


def test_rows_without_id_are_cleaned(spark, tmp_path):
    spark.createDataFrame([(7, LONG[:300])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, LONG), (None, LONG), (None, f"start {LONG} end"), (None, "short text")], "doc_id bigint, text string")
    clean = lambda stage: Counter(map(tuple, stage(spark, docs, str(tmp_path)).collect()))
    assert clean(corpus_pipeline.drop_near_copies) == Counter([(1, LONG), (None, "short text")])
    assert clean(corpus_pipeline.cut_repeats) == Counter([(1, ""), (None, ""), (None, "start  end"), (None, "short text")])
    assert clean(corpus_pipeline.drop_contaminated) == Counter([(None, "short text")])


def test_wrapped_notices_are_found(spark):
    terms = "you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation"
    texts = [f"/*\n * This program is free software: {terms.format('')}\n */\nint x;", f" * This library is free software; {terms.format('Lesser ')}",
             "# you can redistribute\n# it and/or modify it\n# under the terms of\n# the GNU General\n# Public License",
             "some words\nReleased under the MIT License.\nmore words", "it under the terms of the agreement\nyou can modify it", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sorted((r.doc_id, r.family) for r in find_licences(docs, train_classifier(docs)).collect())
    assert got == [(0, "gpl"), (1, "lgpl"), (2, "gpl"), (3, "mit")]
