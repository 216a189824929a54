"""Shards have exact sizes, lose no row and mix the rows evenly."""

import zlib
from collections import Counter

import pytest

from telefeat.llm.common import read_table
from telefeat.llm.sharding import shard_documents_job, shuffle_into_shards
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_document_has_one_place(spark, scale):
    texts = [(r.doc_id, (r.text or "").encode()) for r in read_table(spark, data_dir(scale), "documents").select("doc_id", "text").collect()]
    rows = shard_documents_job(spark, data_dir(scale)).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in texts)
    sizes = [len(texts) // 16 + (s < len(texts) % 16) for s in range(16)]
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s, n in enumerate(sizes) for i in range(n)]


def test_blocks_of_many_strips_mix_evenly(spark):
    # A third of the rows has no id, and some rows are repeated.
    rows = [(None if i % 3 == 0 else i, f"text {i - i % 50 if i > 2900 else i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = shuffle_into_shards(docs, shards=3, rows_per_strip=40, max_blocks=5).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(3) for i in range(1000)]
    # Rows that were neighbours, here the first thousand, fall into every tenth of every shard alike.
    early = Counter((r.shard, r.slot // 100) for r in got if int(r.text.split()[1]) < 1000)
    assert len(early) == 30 and sum((n - 100 / 3) ** 2 / (100 / 3) for n in early.values()) < 60
