"""Benchmark passages against a plain search through every text."""

import hashlib
import re

import pytest

from telefeat.llm.common import read_table
from telefeat.llm.decontaminate import benchmark_windows, contamination_job, find_windows, index_postings
from tests.conftest import data_dir


def words(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_equals_plain_search(spark, scale):
    windows = {}
    for item in read_table(spark, data_dir(scale), "benchmark").collect():
        w = words(item.text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(item.item_id)
    sizes = {len(w) for w in windows}
    expected = []
    for doc in read_table(spark, data_dir(scale), "documents").collect():
        w, hit, items = words(doc.text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        named = ",".join(sorted(str(i) for i in items if i is not None))
        expected.append((doc.doc_id, len(w), len(hit), len(items - {None}), hashlib.sha256(named.encode()).hexdigest(), len(hit) > 0 and 20 * len(hit) >= len(w)))
    got = [tuple(r) for r in contamination_job(spark, data_dir(scale)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(r[5] for r in got)


def test_near_matches_need_all_words_close_by(spark):
    docs = spark.createDataFrame([(1, "a rare phrase of words"), (2, "rare, a well worn phrase of words"), (3, "a rare thing " + "x " * 9 + "phrase of words"),
                                  (4, None), (None, "of words a rare phrase"), (1, "a rare phrase of words")], "doc_id bigint, text string")
    windows = benchmark_windows(spark.createDataFrame([(7, "A rare phrase of words"), (8, ""), (9, "absent words")], "item_id bigint, text string"))
    index = index_postings(docs)
    found = lambda slack: {(r.doc_id, r.start, r.length, tuple(r["items"])) for r in find_windows(docs, index, windows, slack).collect()}
    assert found(0) == {(1, 0, 5, (7,))}
    assert {r[0] for r in found(3)} == {1, 2, None}
    assert find_windows(docs.limit(0), index_postings(docs.limit(0)), windows).count() == 0
