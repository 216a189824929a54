"""Alignment of two tokenizers: which tokens of one end where tokens of the other end.

A batch of texts is tokenized twice, and everything after that stays in Arrow. Token lists are flattened,
with the index of each token's text; running sums of token lengths give every token's end in its text. A hash
join on text and end finds the ends that both tokenizers share. They cut the text into groups, and the tokens
that end there are linked. Each batch counts its pairs of linked tokens; Spark adds the counts up and sends
every batch those of its own pairs, so no worker holds the pairs of the whole corpus.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.llm.common import bounded, offsets, read_table, stored, without
from telefeat.llm.pieces import MARK, default_model

CHUNK_BYTES = 1 << 20
# How the byte-level vocabulary cuts texts before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens:
    """The tokens of some texts end to end: `id`, `text` (the index of its text) and `end` (its last byte's place, plus one)."""

    def __init__(self, lists: list[list[int]], spelling: pa.Array, texts: pa.Array):
        ids = pa.array(lists, pa.list_(pa.int32()))
        spelled = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spelling.take(ids.flatten())), pa.scalar(b"", pa.large_binary()))
        same = pc.equal(spelled, texts)  # texts that a tokenizer changes have no tokens
        self.same = same.to_numpy(zero_copy_only=False)
        self.ids = ids

    def keep(self, kept: np.ndarray, lengths: np.ndarray) -> pa.Table:
        ids = pc.if_else(pa.array(kept), self.ids, pa.scalar([], self.ids.type))
        self.counts = pc.list_value_length(ids).to_numpy().astype(np.int64)
        flat, text = pc.list_flatten(ids), pc.list_parent_indices(ids)
        run = pc.cumulative_sum(pa.array(lengths).take(flat)).to_numpy()
        starts = offsets(self.counts)[:-1]
        before = np.where(starts > 0, run[starts - 1], 0) if len(run) else np.zeros(len(starts), np.int64)
        end = run - before[text.to_numpy()]
        return pa.table({"text": text.cast(pa.int64()), "end": end, "id": flat, "place": np.arange(len(flat))})


class Tokenizers:
    """A byte-level vocabulary (A) and a SentencePiece one (B), with the bytes of every token."""

    def __init__(self, ranks_file: str, model_file: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=model_file)
        spelled = {i: t for t, i in ranks.items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.spelling_a = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())
        self.spelling_b = pa.array([bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)], pa.large_binary())
        lengths = lambda spelling: pc.binary_length(spelling).to_numpy()
        self.lengths_a, self.lengths_b = lengths(self.spelling_a), lengths(self.spelling_b)
        # Token ids as text after a comma, a bar and a semicolon.
        most = max(len(self.spelling_a), len(self.spelling_b))
        self.numbers = pa.array([f"{mark}{i}" for mark in ",|;" for i in range(most)], pa.large_string())
        self.most = most

    def align(self, texts: list[str | None]) -> pa.Table:
        """For each text its token counts, groups, links and the digest of its groups; links are pairs `a * 2^32 + b`."""
        spaced = pa.array([" " + t if t else "" for t in texts], pa.large_string()).cast(pa.large_binary())
        a = Tokens([self.a.encode_ordinary(" " + t) if t else [] for t in texts], self.spelling_a, spaced)
        b = Tokens(self.b.encode([t or "" for t in texts], num_threads=1), self.spelling_b, spaced)
        kept = a.same & b.same
        left, right = a.keep(kept, self.lengths_a), b.keep(kept, self.lengths_b)
        links = left.join(right, ["text", "end"], join_type="inner", right_suffix=" b", use_threads=False).sort_by("place")
        last_a, last_b, of = (links.column(c).to_numpy() for c in ("place", "place b", "text"))
        n_links = np.bincount(of, minlength=len(texts))
        pairs = links.column("id").to_numpy().astype(np.int64) << 32 | links.column("id b").to_numpy()
        return pa.table({"n_a": a.counts, "n_b": b.counts, "n_links": n_links, "groups_sha256": self.digests(left, right, last_a, last_b, a.counts + b.counts),
                         "links": pa.ListArray.from_arrays(offsets(n_links).astype(np.int32), pairs)})

    def digests(self, left: pa.Table, right: pa.Table, last_a: np.ndarray, last_b: np.ndarray, counts: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written `a1,a2|b1;a3|b2`; empty for texts without tokens."""
        size_a, size_b = (np.diff(last, prepend=-1) for last in (last_a, last_b))
        group_a, group_b = (np.repeat(np.arange(len(size)), size) for size in (size_a, size_b))
        code = np.empty(len(group_a) + len(group_b), np.int64)
        at_a = np.arange(len(group_a)) + offsets(size_b)[group_a]  # after the B tokens of earlier groups
        at_b = np.arange(len(group_b)) + offsets(size_a)[group_b + 1]  # after the A tokens of its own group too
        code[at_a], code[at_b] = left.column("id").to_numpy(), right.column("id").to_numpy()
        code[at_b[last_b - size_b + 1]] += self.most  # a group's first B token follows a bar
        code[at_a[last_a - size_a + 1]] += 2 * self.most
        written = self.numbers.take(pa.array(code))
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets(counts).astype(np.int32), written), pa.scalar("", pa.large_string()))
        return [hashlib.sha256(memoryview(t.as_buffer())[1:]).hexdigest() if n else "" for t, n in zip(joined, counts)]


@lru_cache(maxsize=1)
def tokenizers(ranks_file: str, model_file: str) -> Tokenizers:
    return Tokenizers(ranks_file, model_file)


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str, text: str = "text") -> DataFrame:
    """`docs` without the text, with `n_a`, `n_b`, `n_groups`, `n_links`, `n_best`, `count_sum` and `groups_sha256`.

    A is a byte-level vocabulary as ranks and B a SentencePiece model; both read the text after one space. Two tokens
    are linked where they end together. `count_sum` adds up how often each linked pair is linked in all of `docs`;
    `n_best` counts links whose pair is the most frequent one of its B token, ties included. Null and empty texts,
    and those that a tokenizer changes, have no tokens. Both files must be readable under the same path by every worker.
    """
    results = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    docs = without(docs, *results, "links", "batch")
    at = docs.columns.index(text)
    others = [c for i, c in enumerate(docs.columns) if i != at]
    kinds = {"batch": "long", "n_a": "long", "n_b": "long", "n_links": "long", "groups_sha256": "string", "links": "array<long>"}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(ranks_file, model_file)
        for batch in bounded(batches, at, CHUNK_BYTES):
            found = both.align(batch.column(at).to_pylist())
            number = int.from_bytes(os.urandom(7))  # stored with the rows, so it stays the same from here on
            columns = [c for i, c in enumerate(batch.columns) if i != at] + [pa.array(np.full(batch.num_rows, number))]
            yield pa.RecordBatch.from_arrays(columns + [c.combine_chunks() for c in found.columns], others + list(kinds))
            del found, columns
            pa.default_memory_pool().release_unused()

    empty = docs.drop(text).withColumns({c: F.lit(None).cast(t) for c, t in kinds.items()})
    aligned = stored(docs.mapInArrow(align, empty.schema), "aligned")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({"batch": batch.column(0).take(pc.list_parent_indices(batch.column(1))), "pair": pc.list_flatten(batch.column(1))})
            yield from table.group_by(["batch", "pair"], use_threads=False).aggregate([([], "count_all")]).rename_columns(["batch", "pair", "n"]).to_batches()

    used = stored(aligned.select("batch", "links").mapInArrow(count, "batch long, pair long, n long").groupBy("batch", "pair").agg(F.sum("n").alias("n")), "pairs")
    counts = used.groupBy("pair").agg(F.sum("n").alias("total"))
    b = F.col("pair").bitwiseAND(2**32 - 1)
    best = counts.groupBy(b.alias("b")).agg(F.max("total").alias("most"))
    counts = counts.withColumn("b", b).join(best, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    known = used.select("batch", "pair").join(counts, "pair")

    def total(mine: pa.Table, pairs: pa.Table) -> pa.Table:
        links = mine.column("links").combine_chunks()
        flat = pa.table({"row": pc.list_parent_indices(links).cast(pa.int64()), "pair": pc.list_flatten(links)})
        found = flat.join(pairs.select(["pair", "total", "best"]), "pair", join_type="inner", use_threads=False)
        found = found.set_column(3, "best", found.column("best").cast(pa.int64())).group_by("row", use_threads=False).aggregate([("total", "sum"), ("best", "sum")])
        sums = np.zeros((2, mine.num_rows), np.int64)
        sums[:, found.column("row").to_numpy()] = found.column("best_sum").to_numpy(), found.column("total_sum").to_numpy()
        values = {"n_a": mine["n_a"], "n_b": mine["n_b"], "n_groups": mine["n_links"], "n_links": mine["n_links"], "n_best": sums[0], "count_sum": sums[1],
                  "groups_sha256": mine["groups_sha256"]}
        return pa.table({**{c: mine[c] for c in others}, **values})

    shape = docs.drop(text).withColumns({c: F.lit(None).cast("string" if c == "groups_sha256" else "long") for c in results})
    return aligned.groupBy("batch").cogroup(known.groupBy("batch")).applyInArrow(total, shape.schema)


def align_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies meet in every document."""
    ranks = os.path.join(os.path.dirname(default_model()), "byte_bpe_50k.tiktoken")
    return align_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"), ranks, default_model())
