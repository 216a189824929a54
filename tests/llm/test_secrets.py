"""Secrets in given documents against one pattern at a time, and links on made-up texts."""

import hashlib
import os
import re

import pytest

from telefeat.llm.common import read_table
from telefeat.llm.secrets import find_secrets, find_secrets_job

# Everything that looks like a credential here is made up for the test.
KEY = "AKIA" + "Q7" * 8
OPAQUE = "aB3" * 9


def strong(text):
    """Kind, start and end of the strong secrets, straight from their definition."""
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
    found = [(m.start(), 0, "assign", m.end()) for m in assigned.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_the_patterns(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = {r.doc_id: r.text or "" for r in read_table(spark, base, "documents").collect()}
    got = find_secrets_job(spark, base).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = strong(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in expected) for k in ("assign", "access", "hex"))
        assert [s for s in r.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex")] == expected


def secrets_of(spark, *texts):
    docs = spark.createDataFrame([(None, t, "x") for t in texts], "doc_id bigint, text string, SECRETS string").coalesce(1)
    cut = lambda text, span: text[span.start : span.end] if span else None
    return [[(s.kind, text[s.start : s.end], cut(text, s.identifier), cut(text, s.endpoint)) for s in r.secrets]
            for text, r in zip(texts, find_secrets(docs).collect())]


def test_weak_secrets_need_their_other_parts(spark):
    far = "word " * 100
    got = secrets_of(
        spark, f"user = ann\nhost = db.example\npassword = abcdefg\n{OPAQUE}", "password = abcdefg", OPAQUE, f"user = ann\n\n{OPAQUE} password = abcdefg",
        f"user = ann {far} {OPAQUE}", f"é {KEY} {OPAQUE}", "redis://bob:pass word", "see redis://bob:hunter2@cache.example/0", "", None,
        f"https://a.example/ {OPAQUE}", "token = abc")
    assert got == [
        [("short", "password = abcdefg", "ann", "db.example"), ("opaque", OPAQUE, "ann", "db.example")], [], [], [], [],
        [("access", KEY, None, None), ("opaque", OPAQUE, KEY, None)], [], [("login", "hunter2", "bob", "cache.example")], [], [], [], []]


def test_long_text_and_repeated_parts(spark):
    text = f"client_id: me42 secret: abcdefgh {'x' * 50} " * 20_000
    got, = secrets_of(spark, text)
    assert len(got) == 20_000 and set(got) == {("short", "secret: abcdefgh", "me42", None)}


def test_no_documents(spark):
    assert secrets_of(spark) == []
