"""Language-model scores of texts from n-gram counts in log-frequency Bloom filters.

A word pair with count c is entered once for each level up to log c; asking for the levels one by
one until the first miss gives its count back, rounded down on a log scale. Counts of single words
are kept exactly. Both are cut into slices by hash, each small enough for one task to build and to
hold. The slices lie in the shared folder, and every scoring task reads them one after another, so
neither the driver nor a worker ever holds the whole model, however large the corpus makes it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.llm.common import bounded, file_system, offsets, read_table
from telefeat.session import work_dir

BASE = 1.5  # ratio of neighbouring count levels
BITS_PER_ENTRY, PROBES = 12, 7
START, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class CountFilter:
    """A Bloom filter of (key, level) entries that returns approximate counts, never too small a level."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
        at = mix(keys + np.uint64(level * int(START) % 2**64))
        step = (at >> np.uint64(32)) | np.uint64(1)
        for _ in range(PROBES):
            yield at % np.uint64(size)
            at = at + step

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        levels = 1 + np.floor(np.log(counts) / math.log(BASE) + 1e-9).astype(int)
        flags = np.zeros(max(64, int(levels.sum()) * BITS_PER_ENTRY + 7 & ~7), np.bool_)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in cls.places(keys[levels >= level], level, len(flags)):
                flags[at] = True
        return cls(np.packbits(flags, bitorder="little"))

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """For each key the least count of its level; 0 if it was never entered, but for rare errors."""
        out, alive, level = np.zeros(len(keys)), np.arange(len(keys)), 1
        while len(alive):
            hit = np.ones(len(alive), np.bool_)
            for at in self.places(keys[alive], level, len(self.bits) * 8):
                hit &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(np.bool_)
            alive = alive[hit]
            out[alive] = math.ceil(BASE ** (level - 1) - 1e-9)
            level += 1
        return out


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The token keys of some texts end to end, and how many each text has.

    Tokens are words between white space with A-Z in lower case, then one end; a null text is empty.
    """
    words = [(t or "").encode().lower().split() for t in texts]
    sizes = np.array([len(w) + 1 for w in words], dtype=np.int64)
    keys = np.full(int(sizes.sum()), END, np.uint64)
    inner = np.ones(len(keys), np.bool_)
    inner[np.cumsum(sizes) - 1] = False
    flat = np.empty(len(keys) - len(texts), dtype=object)
    flat[:] = [w.decode("latin-1") for ws in words for w in ws]
    if len(flat):
        keys[inner] = pd.util.hash_array(flat)
    return keys, sizes


def pairs_of(keys: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token the key of the one before it (START at a text's start), and of the pair."""
    before = np.concatenate([[START], keys[:-1]])
    before[offsets(sizes)[:-1]] = START
    return before, mix(before * np.uint64(3) + keys)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def groups(batches: Iterator[pa.RecordBatch], at: int, max_bytes: int) -> Iterator[list[pa.RecordBatch]]:
    """Runs of small batches with about `max_bytes` of text together."""
    held, size = [], 0
    for batch in bounded(batches, at):
        held.append(batch)
        size += batch.column(at).nbytes
        if size >= max_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


class LanguageModel:
    """Where the slices of a fitted model lie, and the totals that smoothing needs."""

    def __init__(self, path: str, slices: int, tokens: int, distinct: int, texts: int):
        self.path, self.slices, self.tokens, self.distinct, self.texts = path, slices, tokens, distinct, texts

    def read(self, kind: str, part: int) -> tuple[np.ndarray, np.ndarray] | None:
        """One slice from the shared folder."""
        where, inner = file_system(self.path)
        folder = f"{inner}/kind={kind}/slice={part}"
        if where.get_file_info(folder).type == fs.FileType.NotFound:
            return None
        names = [f.path for f in where.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".parquet")]
        row = pq.ParquetFile(where.open_input_file(names[0])).read(columns=["keys", "counts"])
        return tuple(np.frombuffer(row.column(c)[0].as_py(), t) for c, t in (("keys", np.uint64 if kind == "word" else np.uint8), ("counts", np.int64)))

    def look_up(self, kind: str, keys: np.ndarray) -> np.ndarray:
        """The training counts of many keys, slice by slice."""
        part = (keys % np.uint64(self.slices)).astype(np.int32)
        order, out = np.argsort(part, kind="stable"), np.zeros(len(keys))
        ends = np.searchsorted(part[order], np.arange(self.slices + 1))
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            if a == b or (found := self.read(kind, i)) is None:
                continue
            mine = order[a:b]
            if kind == "pair":
                out[mine] = CountFilter(found[0]).counts(keys[mine])
            else:
                at = np.minimum(np.searchsorted(found[0], keys[mine]), len(found[0]) - 1)
                out[mine] = np.where(found[0][at] == keys[mine], found[1][at], 0)
        return out


def train_model(texts: DataFrame, text: str = "text", slice_bytes: int = 32 << 20) -> LanguageModel:
    """Count the words and word pairs of all texts and store them in slices.

    The number of slices follows the size of the corpus. An empty corpus gives an empty model.
    """
    path = f"{work_dir(texts.sparkSession, 'lm')}/counts"
    texts = texts.select(text)
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slices = max(1, math.ceil(size / slice_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 0, slice_bytes // 2):
            parts = [tokens_of(b.column(0).to_pylist()) for b in group]
            found = {"word": np.concatenate([k for k, _ in parts]), "pair": np.concatenate([pairs_of(*p)[1] for p in parts])}
            for kind, keys in found.items():
                keys, counts = counted(keys)
                part = (keys % np.uint64(slices)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(slices + 1))
                for i, (a, b) in enumerate(zip(ends, ends[1:])):
                    if a < b:
                        mine = order[a:b]
                        yield pa.RecordBatch.from_pydict({"kind": [kind], "slice": pa.array([i], pa.int32()), "keys": [keys[mine].tobytes()],
                                                          "counts": [counts[mine].astype(np.uint32).tobytes()]})

    def merge(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(k.as_buffer(), np.uint64) for k in table.column("keys")])
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in table.column("counts")])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        kind = table.column("kind")[0].as_py()
        held = (keys, counts) if kind == "word" else (CountFilter.of(keys, counts).bits, np.array([], np.int64))
        return pa.table({"kind": [kind], "slice": table.column("slice")[:1].combine_chunks(), "keys": [held[0].tobytes()], "counts": [held[1].tobytes()],
                         "total": [int(counts.sum())], "distinct": [len(keys)], "texts": [int(counts[keys == END].sum()) if kind == "word" else 0]})

    merged = (texts.mapInArrow(count, "kind string, slice int, keys binary, counts binary").groupBy("kind", "slice")
              .applyInArrow(merge, "kind string, slice int, keys binary, counts binary, total bigint, distinct bigint, texts bigint"))
    merged.write.partitionBy("kind", "slice").parquet(path)
    read = texts.sparkSession.read.schema("total bigint, distinct bigint, texts bigint, kind string, slice int").parquet(path)
    totals = read.where("kind = 'word'").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct", "texts")]).first()
    return LanguageModel(path, slices, *totals)


def score_texts(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id", prior: float = 2.0,
                group_bytes: int = 32 << 20) -> DataFrame:
    """`key`, `n_tokens`, `n_known`, `base_score` and `score` of every text.

    `base_score` is the log10 probability under add-one smoothed word counts. `score` lets each word
    depend on the one before: (count of the pair + prior * base) / (count of the first + prior).
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 1, group_bytes):
            parts = [tokens_of(b.column(1).to_pylist()) for b in group]
            keys, sizes = (np.concatenate(x) for x in zip(*parts))
            distinct, codes = np.unique(keys, return_inverse=True)
            count = model.look_up("word", distinct)[codes]
            _, pair = pairs_of(keys, sizes)
            starts = offsets(sizes)[:-1]
            context = np.concatenate([[0], count[:-1]])
            context[starts] = model.texts
            base = (count + 1) / (model.tokens + model.distinct + 1)
            both = np.minimum(model.look_up("pair", pair), np.minimum(count, context))
            full = (both + prior * base) / (context + prior)
            total = lambda x: np.add.reduceat(x, starts)
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([b.column(0) for b in group]), pa.array(sizes), pa.array(total((count > 0).astype(np.int64))),
                 pa.array(total(np.log10(base))), pa.array(total(np.log10(full)))],
                [key, "n_tokens", "n_known", "base_score", "score"])

    docs = docs.select(key, text)
    kind = docs.schema[key].dataType.simpleString()
    return docs.mapInArrow(score, f"`{key}` {kind}, n_tokens bigint, n_known bigint, base_score double, score double")


def score_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under a model of the documents outside the held-out fold."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = train_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
