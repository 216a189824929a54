"""Exact top-k search by inner product over an impact-ordered index.

Vectors have integer components, each of which is a posting: dimension, vector, impact. An index
block holds the posting lists of some thousand vectors in segments of falling impact. A query takes
in one segment at a time. What the unread segments can still add to a vector's score is bounded by
the norm of its unread part, so most vectors are soon proved out of the top k; a query stops reading
when few are left, and those are scored again exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telefeat.llm.common import read_table

RESULT = "query_id long, vec_id long, score long"
LARGEST = 2**27  # beyond it a 64-bit score could overflow


def quantised(vectors: DataFrame, scale: int = 256, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """`id`, `v`: vectors as integers, floor(scale * x) of each component x.

    Rows whose id or vector is null, or that hold a null or non-finite component, are left out. A finite component
    too large for exact scores (524,288 and more at the usual scale) raises an error, so that no vector is lost unseen.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))  # false for NaN, which is above all numbers
    whole = lambda x: F.when(F.abs(x.cast("double") * scale) < LARGEST, F.floor(x.cast("double") * scale).cast("int")).otherwise(
        F.raise_error(F.lit("a vector's component is too large for an exact score")).cast("int"))
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(F.col(key).cast("long").alias("id"), F.transform(vector, whole).alias("v"))


class ImpactIndex:
    """Posting lists of one block's vectors, a list per dimension, in segments whose impact halves each time.

    `read` counts the postings that searches have taken in, one for each query that used it.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.read = ids, vectors, 0
        size, self.segments = np.abs(vectors), []
        top = int(size.max(initial=0)).bit_length()
        for bits in range(top, 0, -1):
            low = 1 if bits <= top - 6 else 1 << (bits - 1)  # the last segment takes all small impacts
            dimension, row = np.nonzero(((size >= low) & (size < 1 << bits)).T)
            cuts = np.searchsorted(dimension, np.arange(vectors.shape[1] + 1))
            lists = [(d, row[i:j], vectors[row[i:j], d].astype(np.float64)) for d, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
            unread = np.where(size < low, vectors, 0).astype(np.float64)
            self.segments.append((lists, np.sqrt((unread**2).sum(axis=1))))
            if low == 1:
                break

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, few: int = 512) -> tuple[np.ndarray, ...]:
        """Query ids, vector ids and scores of the k best vectors of each query, ties to the smaller id.

        A query reads no further segment once at most `few` vectors can still be among its best.
        """
        weights = queries.astype(np.float64)
        norms = np.sqrt((weights**2).sum(axis=1))
        own = self.ids[:, None] == query_ids[None, :]
        possible, reading, scores = ~own, np.arange(len(query_ids)), np.where(own, -np.inf, 0.0)
        rounding = 1e-9 * (1 + np.abs(self.vectors).max(initial=0))
        for lists, unread in self.segments:
            for d, rows, impacts in lists:
                scores[rows] += impacts[:, None] * weights[reading, d]
                self.read += len(rows) * len(reading)
            if len(self.ids) > k:
                slack = (unread[:, None] + rounding) * norms[reading]
                proved = np.partition(scores - slack, -k, axis=0)[-k]
                possible[:, reading] = (scores + slack >= proved) & ~own[:, reading]
            more = possible[:, reading].sum(axis=0) > few
            reading, scores = reading[more], scores[:, more]
            if not len(reading):
                break
        q, v = np.nonzero(possible.T)
        exact = np.concatenate([np.einsum("ij,ij->i", queries[q[i : i + 65536]].astype(np.int64), self.vectors[v[i : i + 65536]].astype(np.int64))
                                for i in range(0, max(1, len(q)), 65536)])
        order = np.lexsort((self.ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        first = np.searchsorted(q, q)
        best = np.arange(len(q)) - first < k
        return query_ids[q[best]], self.ids[v[best]], exact[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """`query_id`, `rank`, `vec_id`, `score` of the k best vectors for each query but itself.

    Both inputs come from `quantised`. Vectors meet only queries of as many dimensions. Every block
    of vectors meets every block of queries in a task of bounded size; only the k best of each
    block go on. If there are fewer than k other vectors, all are returned. Rows that share an id are all found, but
    not by their own id, which asks once, with its least vector.
    """
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    n_vectors, n_queries = (max(1, math.ceil(df.count() / rows)) for df, rows in ((vectors, block_rows), (queries, query_rows)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("id", "v", F.size("v").alias("d"), block(n_vectors).alias("b")).select("*", every(n_queries).alias("q"))
    right = queries.select("id", "v", F.size("v").alias("d"), block(n_queries).alias("q")).select("*", every(n_vectors).alias("b"))

    def search(mine: pa.Table, asked: pa.Table) -> pa.Table:
        def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1) if table.num_rows and len(flat) else np.zeros((table.num_rows, 1), np.int32)

        found = []
        if mine.num_rows and asked.num_rows:
            index, (ids, rows) = ImpactIndex(*arrays(mine)), arrays(asked)
            found = [index.search(ids[i : i + 16], rows[i : i + 16], k) for i in range(0, len(ids), 16)]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.array([], np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    keys = ["d", "b", "q"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(search, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest other embeddings of every fiftieth one."""
    vectors = quantised(read_table(spark, base_dir, "embeddings"))
    return top_k(vectors, vectors.where("id % 50 = 0"))
