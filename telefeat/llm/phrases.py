"""Phrase collocations: word sequences that occur far more often than their parts would together.

Frequent phrases are mined by partitioning. The corpus is cut into a few shards; a phrase that occurs
`support` times in all occurs at least `support / shards` times in one of them. Each shard is mined
completely at this lower support, and the union of what the shards found is counted again over the whole
corpus, exactly. The first pass counts hashes of phrases, so it moves no text. Its findings reach
the second one as a table of bits with a fixed size; where the table is crowded, more phrases are counted
than need be, and the result stays the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telefeat.llm.common import bounded, read_table, stored
from telefeat.llm.lm import mix

TABLE_BITS = 27  # the table of candidates has 2^27 bits, 16 MB
HASH_BITS = 40  # what the first pass keeps of a phrase's hash; phrases that share it count as one there
CHUNK_BYTES = 2 << 20
NO_LANGUAGE = "und"
# What each byte is: 0 part of a word, 1 space between words, 2 end of a piece.
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = 1
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


class Chunk:
    """The words of some texts: `word` numbers them, `spelled` has each number's bytes."""

    def __init__(self, texts: list[str | None], languages: list[str | None]):
        encoded = [(t or "").encode().lower() for t in texts]
        data = b"\n".join(encoded) + b"\n"
        kind = KINDS[np.frombuffer(data, np.uint8)]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False)).astype(np.int32)  # a word's start, its end, the next one's start
        spans = pa.Array.from_buffers(pa.binary(), max(0, len(edges) - 1), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        starts = edges[::2]
        self.word = spans.indices.to_numpy()[::2].astype(np.int64)
        self.spelled = spans.dictionary
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
        self.languages, codes = np.unique([NO_LANGUAGE if lang is None else lang for lang in languages], return_inverse=True)
        ends = np.cumsum([len(t) + 1 for t in encoded])
        self.language = codes[np.searchsorted(ends, starts, side="right")].astype(np.int64)

    def phrases(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For 1 word up to `longest`: each distinct phrase's hash, its number of occurrences, and where it first begins.

        A phrase is known by the number of its beginning and its last word, so different ones never share a count.
        """
        names = pd.util.hash_array(np.array([n.encode() for n in self.languages.tolist()], dtype=object))
        words = pd.util.hash_array(self.spelled.to_numpy(zero_copy_only=False))
        number, hashes = self.language, names[self.language]
        for size in range(1, longest + 1):
            n = len(self.word) - size + 1
            if n <= 0:
                return
            last = self.word[size - 1 :]
            inside = np.flatnonzero(self.piece[:n] == self.piece[size - 1 :])
            number, hashes = number[:n] * len(self.spelled) + last, mix(hashes[:n] * np.uint64(3) + words[last])
            number = pd.factorize(number)[0]
            code, distinct = pd.factorize(number[inside])
            first = np.zeros(len(distinct), np.int64)
            first[code[::-1]] = inside[::-1]
            yield hashes[first], np.bincount(code, minlength=len(distinct)), first


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Batches of a text and its language, in bounded pieces."""
    for batch in bounded(batches, 0, CHUNK_BYTES):
        chunk = Chunk(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        if len(chunk.word):
            yield chunk


def candidate_table(texts: DataFrame, support: int, longest: int, shards: int) -> np.ndarray:
    """Bits set at the hash of every phrase that is frequent in some shard."""

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        for chunk in chunks(batches):
            for hashes, counts, _ in chunk.phrases(longest):
                yield pa.RecordBatch.from_pydict({"phrase": (hashes & np.uint64(2**HASH_BITS - 1)).astype(np.int64) | shard << HASH_BITS, "n": counts})

    found = texts.mapInArrow(mine, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= math.ceil(support / shards))
    bit = F.col("phrase").bitwiseAND(2**TABLE_BITS - 1)
    filled = found.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(phrase & 63))")).alias("bits")).toArrow()
    table = np.zeros(2**TABLE_BITS // 64, np.int64)
    table[filled.column("at").to_numpy()] = filled.column("bits").to_numpy()
    return table


def frequent_phrases(docs: DataFrame, support: int = 10, longest: int = 3, shards: int = 4) -> DataFrame:
    """`lang`, `size`, `phrase`, `n`: every phrase of up to `longest` words that occurs `support` times in a language.

    Words are what stands between spaces and tabs, with A-Z in lower case; phrases don't reach across
    `. , ; : ! ?` or line ends. `size` 0 with an empty phrase counts all words of the language. Texts without
    a language are `und`; null and empty texts have no words.
    """
    texts = docs.select("text", F.col("lang").cast("string").alias("lang"))
    table = docs.sparkSession.sparkContext.broadcast(candidate_table(texts, support, longest, shards))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = table.value
        for chunk in chunks(batches):
            spoken = chunk.languages.tolist()
            yield pa.RecordBatch.from_pydict({"lang": spoken, "size": pa.array([0] * len(spoken), pa.int32()), "phrase": [""] * len(spoken),
                                              "n": np.bincount(chunk.language, minlength=len(spoken))})
            for size, (hashes, counts, first) in enumerate(chunk.phrases(longest), 1):
                at = (hashes & np.uint64(2**TABLE_BITS - 1)).astype(np.int64)
                wanted = np.flatnonzero(held[at >> 6] >> (at & 63) & 1)
                words = [chunk.spelled.take(pa.array(chunk.word[first[wanted] + i])) for i in range(size)]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array(chunk.languages.astype(object)[chunk.language[first[wanted]]], pa.string()),
                    "size": pa.array(np.full(len(wanted), size, np.int32)),
                    "phrase": pc.binary_join_element_wise(*words, b" ").cast(pa.string()), "n": counts[wanted]})

    counted = texts.mapInArrow(count, "lang string, size int, phrase string, n long")
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | (F.col("size") == 0))


def collocations(frequent: DataFrame, covered_percent: int = 50) -> DataFrame:
    """`lang`, `phrase`, `a`, `l`, `r`, `n`, `score` of the phrases of two words or more in `frequent_phrases`.

    Cut in two, a phrase that occurs `a` times scores floor(1000000 * a * a / (l * r)), where `l` and `r` count its
    parts; its weakest cut holds, the first among equals. A phrase goes if a longer one holds it in at least
    `covered_percent` of its occurrences.
    """
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    counts = frequent.select("lang", "phrase", "n")
    found = frequent.where("size > 1")
    within = (found.where("size > 2").select("lang", "phrase", "size", "n", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part"))
              .select("lang", "phrase", "n", "part", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part") + 1)).alias("start"))
              .groupBy("lang", part(F.col("start"), F.col("part")).alias("phrase")).agg(F.max("n").alias("longer")))
    own = (found.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))
           .select("lang", "phrase", "size", F.col("n").alias("a")))
    cuts = own.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size")).alias("right"))
    for end, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(end), F.col("n").alias(count)), ["lang", end])
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    cuts = cuts.withColumns({"above": F.lit(1000000).cast("decimal(7,0)") * wide("a") * wide("a"), "below": wide("l") * wide("r")})
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    totals = frequent.where("size = 0").select("lang", "n")
    return best.join(F.broadcast(totals), "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_per_language(scored: DataFrame, k: int = 2000, parts: int = 64) -> DataFrame:
    """`rank` and the columns of the `k` best collocations of each language, chosen in parts first."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    first = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= k)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= k)


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two or three words in each language."""
    frequent = stored(frequent_phrases(read_table(spark, base_dir, "documents")), "frequent-phrases")
    return best_per_language(collocations(frequent)).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
