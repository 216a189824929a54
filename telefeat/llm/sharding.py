"""A uniform shuffle of a data set into shards of exact size.

The number of rows that every source block sends to every target cell is drawn beforehand from
the multivariate hypergeometric law, the law that a uniform permutation of all rows would give.
Blocks then permute their rows locally and deal them out by these counts, and cells permute what
they receive. Blocks and cells are cut into strips by hash, whose counted sizes say where each strip
begins, so a task sorts one strip however large the data set is. No global sort takes place, and
shard sizes differ by one row at most.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telefeat.llm.common import read_table, stored, without


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of `draws` items taken without replacement are good.

    Walks outwards from the most likely value, so the steps follow the standard deviation.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    at_mode = math.exp(choose(good, mode) + choose(bad, draws - mode) - choose(good + bad, draws))
    left = rng.random() - at_mode
    down, up, p_down, p_up = mode, mode, at_mode, at_mode
    while left > 0 and (down > low or up < high):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
    return mode


def communication_matrix(block_rows: list[int], cell_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each cell; row and column sums are exact."""
    rng, room, matrix = random.Random(seed), list(cell_rows), []
    for rows in block_rows:
        left, rest, sent = rows, sum(room), []
        for i, free in enumerate(room):
            n = hypergeometric(rng, free, rest - free, left)
            sent.append(n)
            rest, left = rest - free, left - n
            room[i] -= n
        matrix.append(sent)
    return matrix


def strip_starts(rows: DataFrame, group: str, strip: str) -> DataFrame:
    """How many rows of each `group` lie in earlier strips: `group`, `strip`, `before`, `rows`."""
    earlier = Window.partitionBy(group).orderBy(strip).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(group, strip).agg(F.count("*").alias("rows"))
    return stored(sizes.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))), "strips")


def shuffle_into_shards(docs: DataFrame, shards: int = 16, keys: Sequence[str] = ("doc_id", "text"), seed: int = 20,
                        rows_per_strip: int = 25_000, max_blocks: int = 1000) -> DataFrame:
    """`docs` with `shard` (from 0) and `slot`, the row's place within its shard (gapless from 0).

    Any row may have any value, null included; columns already named shard or slot are replaced.
    Chance is drawn from a hash of `keys`. Rows that agree in all of them share a strip, and each
    still gets a place of its own. An empty table gives an empty result. The matrix is bounded by
    `max_blocks` squared (and by `shards`); larger tables have more strips to a block.
    """
    spark = docs.sparkSession
    docs = without(docs, "shard", "slot")
    total = docs.count()
    n_blocks = max(1, min(max_blocks, math.ceil(total / rows_per_strip)))
    per_cell = max(rows_per_strip, math.ceil(total / max_blocks))
    strips = max(1, math.ceil(total / n_blocks / rows_per_strip))
    draw = lambda i: F.xxhash64(F.lit(seed + i), *keys)
    among = lambda n, i: F.pmod(draw(i), F.lit(n)).cast("int")
    drawn = [among(n_blocks, 0).alias("block"), among(strips, 1).alias("strip"), draw(2).alias("here"), among(strips, 3).alias("cell_strip"), draw(4).alias("there")]

    starts = strip_starts(docs.select(*drawn), "block", "strip")
    counts = dict(starts.groupBy("block").agg(F.sum("rows")).collect())
    cells = []  # shard, first slot, rows
    for shard in range(shards):
        size = total // shards + (shard < total % shards)
        cells += [(shard, at, min(per_cell, size - at)) for at in range(0, max(size, 1), per_cell)]
    matrix = communication_matrix([counts.get(b, 0) for b in range(n_blocks)], [c[2] for c in cells], seed)
    cuts = F.broadcast(spark.createDataFrame([(b, list(accumulate(row))) for b, row in enumerate(matrix)], "block int, cuts array<bigint>"))
    places = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(at).cast("bigint").alias("first")) for s, at, _ in cells])
    # Rows that tie in both draws are alike in all that follows, so every evaluation deals out the same counts.
    rank = lambda group, strip, *order: F.row_number().over(Window.partitionBy(group, strip).orderBy(*order)) - 1 + F.col("before")

    def dealt(*columns: Column) -> DataFrame:
        """The rows with the cell that the matrix sends them to."""
        ranked = docs.select(*columns, *drawn).join(starts.drop("rows"), ["block", "strip"]).withColumn("rank", rank("block", "strip", "here", "there"))
        return ranked.drop("before").join(cuts, "block").withColumn("cell", F.size(F.filter("cuts", lambda cut: cut <= F.col("rank"))))

    arrivals = strip_starts(dealt(), "cell", "cell_strip").drop("rows")
    return (dealt(F.struct("*").alias("row")).select("row", "cell", "cell_strip", "here", "there").join(arrivals, ["cell", "cell_strip"])
            .withColumn("at", rank("cell", "cell_strip", "there", "here")).withColumn("place", F.get(places, F.col("cell")))
            .select("row.*", F.col("place.shard").alias("shard"), (F.col("place.first") + F.col("at")).alias("slot")))


def shard_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard among 16 equal ones, with the size and checksum of its text."""
    placed = shuffle_into_shards(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
