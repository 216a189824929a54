"""Nearest vectors against scoring every pair."""

import math

import numpy as np
import pytest

from telefeat.llm.common import read_table
from telefeat.llm.topk import ImpactIndex, nearest_embeddings_job
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_equals_scoring_every_pair(spark, scale):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, data_dir(scale), "embeddings").select("vec_id", "embedding").collect()]
    rows = [(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = set()
    for q, mine in {i: min(v for j, v in rows if j == i) for i, _ in rows if i % 50 == 0}.items():
        scored = sorted((-sum(a * b for a, b in zip(mine, v)), i) for i, v in rows if i != q and len(v) == len(mine))
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)}
    got = [tuple(r)[:4] for r in nearest_embeddings_job(spark, data_dir(scale)).collect()]
    assert got and len(got) == len(expected) and set(got) == expected


def test_search_leaves_postings_unread():
    vectors = np.floor(256 * np.random.default_rng(4).normal(size=(4000, 32)) / 6).astype(np.int32)
    index = ImpactIndex(np.arange(4000), vectors)
    q, v, s = index.search(np.arange(50), vectors[:50], 5)
    scores = vectors.astype(int) @ vectors[:50].T.astype(int)
    scores[np.arange(50), np.arange(50)] = np.iinfo(int).min
    assert s.reshape(50, 5).tolist() == np.sort(scores, axis=0)[-5:][::-1].T.tolist()
    assert index.read < 0.9 * 50 * np.count_nonzero(vectors)
