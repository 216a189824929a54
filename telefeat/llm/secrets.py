"""Secrets in texts, linked with the other parts of the credential they belong to.

Some secrets show by their form alone. Others are weak candidates: a short password or an opaque string is
worth a report only beside what it opens. Access identifiers and endpoints are therefore found as well, each
with its scope: the characters around it, up to `reach` on either side, within its paragraph. An interval
join over the places of a whole batch of texts links every secret with the nearest identifier and endpoint
whose scope it lies in; weak candidates without such parts are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.llm.common import bounded, read_table, without

# Kinds in the order in which secrets of one start are listed. The last three are weak.
KINDS = ("assign", "access", "hex", "login", "short", "opaque")
CASELESS = re.ASCII | re.IGNORECASE
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", CASELESS)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# A name and a password before the host of an address.
LOGIN = re.compile(r"://([^\s:/@]+):([^\s:/@]+)@([A-Za-z0-9.-]+)")
OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
MIXED = re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])")
IDENTIFIER = re.compile(
    r"""\b(?:user(?:_?name)?|login|account|client_?id|app_?id|tenant_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._+-]{3,})""", CASELESS)
ENDPOINT = re.compile(r"""\b(?:https?|ftp|ssh|jdbc:\w+|\w+sql|mongodb|redis|amqp)://(?![^\s/@]+@)[^\s"'<>]+|\b(?:host(?:name)?|endpoint|server)["']?\x20*[:=]\x20*["']?([A-Za-z0-9.-]{3,})""", CASELESS)
PARAGRAPH_END = re.compile(r"\n[ \t]*\r?\n")
SHORTEST_ASSIGNED, SHORTEST_WEAK = 12, 6
SPAN = "struct<start:int,end:int>"
SECRET = f"array<struct<kind:string,start:int,end:int,identifier:{SPAN},endpoint:{SPAN}>>"


def parts_of(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]], list[tuple[int, int]]]:
    """The possible secrets (kind, start, end), identifiers and endpoints of a text, in no order."""
    secrets, identifiers = [], [m.span(1) for m in IDENTIFIER.finditer(text)]
    for m in ASSIGNED.finditer(text):
        size = m.end(2) - m.start(2)
        if size >= SHORTEST_WEAK:
            secrets.append((0 if size >= SHORTEST_ASSIGNED else 4, *m.span()))
    for m in ACCESS.finditer(text):
        secrets.append((1, *m.span()))
        identifiers.append(m.span())
    secrets += [(2, *m.span()) for m in HEX.finditer(text)]
    endpoints = [m.span(1) if m[1] else m.span() for m in ENDPOINT.finditer(text)]
    for m in LOGIN.finditer(text):
        secrets.append((3, *m.span(2)))
        identifiers.append(m.span(1))
        endpoints.append(m.span(3))
    known = sorted([s[1:] for s in secrets] + endpoints + identifiers)
    starts, reached = [a for a, _ in known], np.maximum.accumulate([b for _, b in known] or [0])
    for m in OPAQUE.finditer(text):
        if MIXED.match(m[0]):
            before = np.searchsorted(starts, m.end()) - 1  # the last known part that begins before its end
            if before < 0 or reached[before] <= m.start():
                secrets.append((5, *m.span()))
    return secrets, identifiers, endpoints


def disjoint(parts: list[tuple[int, int]]) -> np.ndarray:
    """The parts in order, without those that begin inside an earlier one."""
    kept, reached = [], 0
    for start, end in sorted(parts):
        if start >= reached:
            kept.append((start, end))
            reached = end
    return np.array(kept, dtype=np.int64).reshape(-1, 2)


def nearest(starts: np.ndarray, ends: np.ndarray, parts: np.ndarray, scopes: np.ndarray, reach: int) -> np.ndarray:
    """For each secret the nearest part in whose scope it lies, or -1; a part of the secret itself proves nothing.

    `parts` are disjoint and in order, `scopes` has where paragraphs end.
    """
    best, least = np.full(len(starts), -1), np.full(len(starts), reach + 1)
    paragraph = np.searchsorted(scopes, starts, "right")
    for at in (np.searchsorted(parts[:, 1], starts, "right") - 1, np.searchsorted(parts[:, 0], ends)):
        there = np.flatnonzero((at >= 0) & (at < len(parts)))
        part = parts[at[there]]
        gap = np.maximum(part[:, 0] - ends[there], starts[there] - part[:, 1])
        near = (np.searchsorted(scopes, part[:, 0], "right") == paragraph[there]) & (gap < least[there])
        best[there[near]], least[there[near]] = at[there[near]], gap[near]
    return best


def link_parts(texts: list[str | None], reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, kind, start and end of every secret that counts, and the places of its identifier and endpoint (-1: none)."""
    secrets, identifiers, endpoints, scopes, begins, at = [], [], [], [], [], 0
    for i, text in enumerate(texts):
        text = text or ""
        begins.append(at)
        found = parts_of(text)
        secrets += [(i, kind, at + a, at + b) for kind, a, b in found[0]]
        identifiers += [(at + a, at + b) for a, b in found[1]]
        endpoints += [(at + a, at + b) for a, b in found[2]]
        if found[0]:
            scopes += [at + m.end() for m in PARAGRAPH_END.finditer(text)]
        at += len(text) + 1
        scopes.append(at)
    rows = np.array(sorted(secrets, key=lambda s: (s[2], s[1])), dtype=np.int64).reshape(-1, 4)
    sides = []
    for parts in (identifiers, endpoints):
        parts = disjoint(parts)
        which = nearest(rows[:, 2], rows[:, 3], parts, np.array(scopes), reach)
        spans = parts[which] if len(parts) else np.zeros((len(rows), 2), np.int64)
        sides.append(np.where(which[:, None] >= 0, spans - np.array(begins, dtype=np.int64)[rows[:, 0]][:, None], -1))
    named, placed = (side[:, 0] >= 0 for side in sides)
    kind = rows[:, 1]
    counts = (kind < 3) | ((kind == 3) & named) | ((kind == 4) & (named | placed)) | ((kind == 5) & named)
    rows[:, 2:] -= np.array(begins, dtype=np.int64)[rows[:, 0]][:, None]
    return rows[counts], sides[0][counts], sides[1][counts]


def find_secrets(docs: DataFrame, text: str = "text", to: str = "secrets", reach: int = 400) -> DataFrame:
    """`docs` with the secrets of a text column: kind, start, end, and the linked identifier and endpoint.

    Strong kinds are `assign` (a value of 12 characters or more given to a name like `token`), `access` (an access
    key id) and `hex` (16 or more lower-case hexadecimal digits). Weak kinds are `login` (a password within an
    address), `short` (an assigned value of 6 to 11 characters), reported with an identifier or endpoint in reach, and
    `opaque` (a long string of mixed letters and digits), reported with an identifier. Places count characters and
    `end` is exclusive. Null and empty texts have no secrets. An existing column `to` is replaced.
    """
    docs = without(docs, to)
    at = docs.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, at):
            rows, identifiers, endpoints = link_parts(batch.column(at).to_pylist(), reach)
            whole = lambda x: pa.array(x.astype(np.int32))
            span = lambda s: pa.StructArray.from_arrays([whole(s[:, 0]), whole(s[:, 1])], ["start", "end"], mask=pa.array(s[:, 0] < 0))
            found = pa.StructArray.from_arrays(
                [pa.array(np.array(KINDS, dtype=object)[rows[:, 1]], pa.string()), whole(rows[:, 2]), whole(rows[:, 3]), span(identifiers), span(endpoints)],
                ["kind", "start", "end", "identifier", "endpoint"])
            ends = np.searchsorted(rows[:, 0], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(whole(ends), found)], [*batch.schema.names, to])

    return docs.mapInArrow(scan, docs.withColumn(to, F.lit(None).cast(SECRET)).schema)


def find_secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each strong kind every document holds, and where all secrets stand."""
    found = find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    strong = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    spans = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(spans(strong), 256).alias("base_sha256"), spans("secrets").alias("spans"))
