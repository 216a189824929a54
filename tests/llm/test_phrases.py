"""Collocations against plain counting, on the given documents and on made-up ones."""

import os
import re
from collections import Counter

import pytest

from telefeat.llm.common import read_table
from telefeat.llm.phrases import best_per_language, collocations, collocations_job, frequent_phrases


def counted(rows, support, longest, k):
    """The same collocations from counts in one dictionary."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    candidates = {p: a for p, a in f.items() if a >= support and len(p) > 2}
    covered = Counter()
    for (lang, *words), a in candidates.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                covered[part] = max(covered[part], a)
    out = {}
    for (lang, *words), a in candidates.items():
        if 100 * covered[(lang, *words)] >= 50 * a:
            continue
        cuts = [(f[(lang, *words[:i])], f[(lang, *words[i:])]) for i in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (x * y), i, x, y) for i, (x, y) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i, p.decode(), -a, x, y, n[lang], -s) for lang, found in out.items() for i, (s, a, p, x, y) in enumerate(sorted(found)[:k], 1)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_counting(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = [tuple(r) for r in collocations_job(spark, base).collect()]
    rows = [tuple(r) for r in read_table(spark, base, "documents").select("text", "lang").collect()]
    assert len(got) == len(set(got)) and set(got) == counted(rows, 10, 3, 2000)


def test_odd_texts(spark):
    rows = [(None, None), ("", "en"), ("A b. a B\tc, a  b c", None), ("a b c " * 40_000, "en"), ("Ä b|x y", "und"), ("a b", ""), ("\x1f a b", "en")] * 3
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, n int").repartition(5)
    for support, longest, k in ((3, 4, 100), (7, 2, 1)):
        got = best_per_language(collocations(frequent_phrases(docs, support, longest, shards=2)), k)
        assert {(r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got.collect()} == counted(rows, support, longest, k)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert best_per_language(collocations(frequent_phrases(docs))).count() == 0
