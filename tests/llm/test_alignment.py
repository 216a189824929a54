"""Aligned tokens against a plain walk over both libraries' results."""

import hashlib
import os
from collections import Counter

import pytest

from telefeat.llm.alignment import align_documents_job, align_tokens
from telefeat.llm.common import read_table
from telefeat.llm.pieces import default_model

RANKS = os.path.join(os.path.dirname(default_model()), "byte_bpe_50k.tiktoken")


def walked(texts):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of each text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json")), SentencePieceProcessor(model_file=default_model())
    a.encode_special_tokens = True
    # The byte that each letter of a byte-level entry stands for: printable ones themselves, the others from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(sorted(set(range(256)) - set(plain)))}
    aligned = []
    for text in texts:
        tokens = []
        if text:
            tokens = [[(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                      [(i, bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in tokens):
            aligned.append(([], [], []))
            continue
        ends = []
        for side in tokens:
            at, found = 0, {}
            for i, t in side:
                at += len(t)
                found[at] = i
            ends.append(found)
        shared = sorted(ends[0].keys() & ends[1].keys())
        parts = []
        for side in ends:
            cut, part = [], []
            for end, i in side.items():
                part.append(str(i))
                if end in ends[0] and end in ends[1]:
                    cut.append(",".join(part))
                    part = []
            parts.append(cut)
        groups = ["|".join(pair) for pair in zip(*parts)]
        aligned.append(([len(t) for t in tokens], groups, [(ends[0][e], ends[1][e]) for e in shared]))
    counts = Counter(link for _, _, links in aligned for link in links)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(*(sizes or (0, 0)), len(groups), len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for sizes, groups, links in aligned]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_a_plain_walk(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = read_table(spark, base, "documents").select("doc_id", "text").collect()
    got = {r[0]: tuple(r)[1:] for r in align_documents_job(spark, base).collect()}
    assert len(got) == len(docs) and got == dict(zip((d.doc_id for d in docs), walked([d.text for d in docs])))


def test_odd_texts(spark):
    texts = [None, "", "<|endoftext|> <s> </s>", "▁ marks a space", "  two  spaces \n\t\r\n", "日本 😀 é \x00\x1f", "a" * 3000, "word " * 30_000, "same text", "same text"]
    docs = spark.createDataFrame([(None, t, "x", i) for i, t in enumerate(texts)], "doc_id bigint, text string, LINKS string, n int").repartition(3)
    got = align_tokens(docs, RANKS, default_model()).collect()
    assert [tuple(r)[2:] for r in sorted(got, key=lambda r: r.n)] == walked(texts)
    assert align_tokens(docs.limit(0), RANKS, default_model()).count() == 0
