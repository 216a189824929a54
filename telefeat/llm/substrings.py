"""Removal of long byte strings that occur more than once in a corpus.

A suffix of the corpus starts at every byte, too many to sort. Nearby suffixes are therefore kept
together: each string of the wanted length is represented by its rarest-looking part, its anchor,
and consecutive strings with the same anchor form a stretch. Only stretches whose anchor occurs again
matter. Of those, equal ones are settled at once. The others, at the ends of repeated passages, are
dealt out by ranges of their leading token (the anchor's hash), whose splitters Spark samples. There
they are cut into their suffixes and sorted; neighbours that agree are repeats. Splitters fall between
tokens, and tokens that go on in the next batch are carried over, so no repeat lies across a boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.llm.common import bounded, gather, offsets, read_table, stored
from telefeat.llm.lm import mix

PLACE_BITS = np.uint64(31)
SLICE_BYTES = 1 << 20


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9FB21C651E98DF25) + b
    return x ^ (x >> np.uint64(29))


def string_hashes(data: np.ndarray, size: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of `size` bytes, and of all of `part` bytes, a power of two below it."""
    power, length, done, whole, parts = mix(data.astype(np.uint64) + np.uint64(1)), 1, 0, None, None
    while length <= size:
        if length == part:
            parts = power
        if size & length:  # strings are put together from powers of two, the smallest first
            whole = power if whole is None else combine(whole[: len(data) - done - length + 1], power[done:])
            done += length
        power = combine(power[:-length], power[length:]) if len(power) > length else power[:0]
        length *= 2
    return whole[: max(0, len(data) - size + 1)], parts


def window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each `size` neighbouring values."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    return np.minimum(values[: len(values) - size + length], values[size - length :])


def stretches_of(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Stretches within texts laid end to end: text, start in the text, number of strings, anchor's hash, content hash."""
    part = 1 << (size // 2).bit_length() - 1
    nothing = (np.array([], np.int64),) * 5
    if len(data) < size:
        return nothing
    whole, parts = string_hashes(data, size, part)
    places = np.arange(len(parts), dtype=np.uint64)
    anchors = (window_minimum(mix(parts) >> PLACE_BITS << PLACE_BITS | places, size - part + 1) & np.uint64((1 << 31) - 1)).astype(np.int64)
    of = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[: len(whole)]
    inside = np.arange(len(whole)) + size <= ends[of]
    new = np.ones(len(whole), np.bool_)
    new[1:] = (anchors[1:] != anchors[:-1]) | (of[1:] != of[:-1])
    first = np.flatnonzero(new & inside)
    last = np.append(np.flatnonzero(new)[1:], len(whole))[np.searchsorted(np.flatnonzero(new), first)] - 1
    last = np.minimum(last, ends[of[first]] - size)
    begins = np.concatenate([[0], ends[:-1]])
    content = mix(combine(combine(whole[first], whole[last]), (last - first).astype(np.uint64)))
    return of[first], first - begins[of[first]], last - first + 1, mix(parts[anchors[first]]).view(np.int64), content.view(np.int64)


def texts_of(batch: pa.RecordBatch, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed texts laid end to end, and where each ends."""
    unpack = zstandard.ZstdDecompressor().decompress
    texts = [unpack(t) for t in batch.column(at).to_pylist()]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def packed(docs: DataFrame, unique_ids: bool) -> DataFrame:
    """`doc_id` and the compressed `text` of each row, and `row`, its unique id or else a number that is stored with it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in bounded(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([squeeze((t or "").encode()) for t in batch.column(1).to_pylist()], pa.binary())], ["doc_id", "text"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, "doc_id bigint, text binary")
    if unique_ids:
        return rows.withColumn("row", F.col("doc_id"))
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "packed-texts")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by `key`, cut between batches so that equal keys stay together."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut)
    if held is not None and held.num_rows:
        yield held


def find_repeats(texts: DataFrame, size: int, most_kinds: int) -> DataFrame:
    """`row`, `start`, `count` for `packed` texts: runs of places where a string starts that also starts elsewhere.

    An anchor with more than `most_kinds` different surroundings is too much for one sort; its
    strings are counted one by one instead, spread over all tasks.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1, SLICE_BYTES // 4):
            of, start, count, anchor, content = stretches_of(*texts_of(batch, 1), size)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of)), *map(pa.array, (start, count, anchor, content))],
                                             ["row", "start", "count", "anchor", "content"])

    stretches = stored(texts.select("row", "text").mapInArrow(cut, "row bigint, start bigint, count bigint, anchor bigint, content bigint"), "stretches")
    alike = stretches.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start")).alias("first"))
    repeated = alike.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("uses")).where("uses > 1").drop("uses")
    known = alike.join(repeated, "anchor")
    marked = stored(stretches.join(known, ["anchor", "content"]).select(
        "row", "start", "count", "anchor", (F.col("copies") > 1).alias("equal"), (F.col("kinds") > most_kinds).alias("hot"),
        ((F.col("kinds") > 1) & (F.struct("row", "start") == F.col("first"))).alias("sorted")), "repeated-anchors")

    wanted = marked.where("sorted").groupBy("row").agg(F.collect_list(F.struct("start", "count", "anchor", "equal", "hot")).alias("parts"))
    strings, any_hot = marked.where("sorted").agg(F.sum("count"), F.max("hot")).first()

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in bounded(batches, 1, SLICE_BYTES // 4):
            rows = [(d, p, t[p["start"] : p["start"] + p["count"] + size - 1])
                    for d, t, ps in zip(*(c.to_pylist() for c in batch.columns)) for t in [unpack(t)] for p in ps]
            for i in range(0, len(rows), 4000):
                ids, parts, texts = zip(*rows[i : i + 4000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in (*((([p[k] for p in parts]), t) for k, t in (("anchor", pa.int64()), ("hot", pa.bool_()), ("start", pa.int64()), ("equal", pa.bool_()))),
                                                 (ids, pa.int64()), (texts, pa.binary()))], ["anchor", "hot", "start", "equal", "row", "text"])

    def suffixes(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each string: its hash, its row, and its place in the row's text."""
        each = pc.binary_length(table.column("text")).to_numpy().astype(np.int64) - size + 1
        hashes = []
        for i in range(0, len(each), 2000):
            data = np.frombuffer(b"".join(table.column("text").slice(i, 2000).to_pylist()), np.uint8)
            count = each[i : i + 2000]
            hashes.append(gather(string_hashes(data, size, 1)[0], offsets(count + size - 1)[:-1], count))
        return np.concatenate(hashes), np.repeat(np.arange(len(each)), each), np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            hashes, row, place = suffixes(table)
            order = np.argsort(hashes, kind="stable")
            agree = hashes[order][1:] == hashes[order][:-1]
            repeat = np.zeros(len(hashes), np.bool_)
            repeat[order[1:][agree]] = repeat[order[:-1][agree]] = True
            repeat &= ~table.column("equal").to_numpy()[row]  # those are known to repeat
            joined = repeat[1:] & repeat[:-1] & (row[1:] == row[:-1])
            edge = np.flatnonzero(repeat & ~np.concatenate([[False], joined]))
            stop = np.flatnonzero(repeat & ~np.concatenate([joined, [False]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (table.column("row").to_numpy()[row[edge]], table.column("start").to_numpy()[row[edge]] + place[edge], stop - edge + 1)],
                                             ["row", "start", "count"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                table = pa.Table.from_batches([batch.slice(i, 2000)])
                hashes, row, place = suffixes(table)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (table.column("row").to_numpy()[row], table.column("start").to_numpy()[row] + place,
                                                                        table.column("equal").to_numpy()[row], hashes.view(np.int64))], ["row", "start", "equal", "string"])

    around = texts.select("row", "text").join(wanted, "row").mapInArrow(surroundings, "anchor bigint, hot boolean, start bigint, equal boolean, row bigint, text binary")
    found = (around.where("not hot").repartitionByRange(max(1, math.ceil((strings or 0) / 2_000_000)), "anchor").sortWithinPartitions("anchor")
             .mapInArrow(sort, "row bigint, start bigint, count bigint"))
    if any_hot:
        single = stored(around.where("hot").mapInArrow(spread, "row bigint, start bigint, equal boolean, string bigint"), "strings")
        again = single.groupBy("string").count().where("count > 1").select("string")
        found = found.union(single.where("not equal").join(again, "string").select("row", "start", F.lit(1).cast("long")))
    return marked.where("equal").select("row", "start", "count").union(found)


def remove_repeats(docs: DataFrame, size: int = 400, most_kinds: int = 1000, least_words: int = 0, unique_ids: bool = False) -> DataFrame:
    """`doc_id`, `kept` (the remaining bytes), `n_bytes`, `n_removed`, `n_spans` of each row.

    Removes every byte covered by a string of `size` bytes that also starts anywhere else, in the
    same text or another; strings don't reach across texts. All copies go. With `least_words`, stretches
    of fewer words stay. A null text is empty. Rows count one by one, whether or not their doc_id is null
    or repeated; a caller who knows that each row has a doc_id of its own can say so with `unique_ids`, which
    saves a stored copy of the texts. A text is held by one task at a time, whatever its length.
    """
    texts = packed(docs, unique_ids)
    runs = find_repeats(texts, size, most_kinds).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "count"))).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in bounded(batches, 1, SLICE_BYTES):
            out = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                text, spans = unpack(text), []
                for run in found or ():
                    start, stop = run["start"], run["start"] + run["count"] + size - 1
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], stop)
                    else:
                        spans.append([start, stop])
                if least_words:
                    spans = [s for s in spans if len(text[s[0] : s[1]].split()) >= least_words]
                edges = [0, *(e for s in spans for e in s), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((doc, kept, len(text), len(text) - len(kept), len(spans)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = texts.join(runs, "row", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(remove, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def kept_text(kept: str = "kept", removed: str = "n_removed") -> F.Column:
    """Remaining bytes as text, without those of a letter that a cut has split."""
    text = F.col(kept).cast("string")
    return F.when(F.col(removed) > 0, F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))).otherwise(text)


def remove_repeats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), kept_text().alias("text"))
