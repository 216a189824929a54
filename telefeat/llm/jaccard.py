"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A grouped prefix join. All documents order their shingles alike, rare ones first, and any two that
are similar share one within a short prefix. Documents with equal sets count as one; those with the
same prefix and size form a group, and groups are compared instead of documents: by size, and by how
much of their prefixes they share. What remains falls into small clusters, whose members are then
expanded and verified on their full sets.

A shingle found in very many prefixes is a sign of many copies of one text. Its groups are not
paired but join one cluster at once, which costs one edge each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.llm.common import bounded, offsets, read_table, stored
from telefeat.llm.components import connected_components
from telefeat.llm.lm import END, mix, tokens_of

COUNTERS = 1 << 22  # of the frequency sketch, a fixed number at any scale
FEW = 50  # documents that may share a prefix shingle and still be compared group by group


def shingle_keys(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all n-grams of some texts end to end, with repeats, and the text each belongs to.

    A text of fewer words has all of them as one; a text without words has none.
    """
    keys, sizes = tokens_of(texts)
    ends = np.cumsum(sizes) - 1
    count = np.where(sizes > 1, np.maximum(1, sizes - words), 0)
    of = np.repeat(np.arange(len(texts)), count)
    at = np.arange(len(of)) - offsets(count)[of] + (ends - sizes + 1)[of]
    out = np.zeros(len(of), np.uint64)
    for i in range(words):
        place = np.minimum(at + i, ends[of])
        out = mix(out * np.uint64(3) + keys[place])  # past the last word stands the end token
    return out, of


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram keys, sorted within each text, and each text's number of them."""
    keys, of = shingle_keys(texts, words)
    order = np.lexsort((keys, of))
    keys, of = keys[order], of[order]
    new = np.ones(len(keys), np.bool_)
    new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    return keys[new], np.bincount(of[new], minlength=len(texts))


def frequency_levels(docs: DataFrame, words: int) -> bytes:
    """How often shingles occur in the corpus, as the log of a counter that some of them share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in bounded(batches, 0):
            keys, _ = shingle_keys(batch.column(0).to_pylist(), words)
            total += np.bincount((keys % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
        for i, part in enumerate(np.split(total, 64)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "counts": [part.tobytes()]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.uint32).astype(np.int64) for c in table.column("counts"))
        return pa.table({"part": table.column("part")[:1].combine_chunks(), "levels": [np.floor(4 * np.log2(total + 1)).astype(np.uint8).tobytes()]})

    parts = {r.part: r.levels for r in docs.select("text").mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, levels binary").collect()}
    return b"".join(bytes(parts.get(i, bytes(COUNTERS // 64))) for i in range(64))


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """`doc_id`, `n` (set size), `x` and `y` (a 128-bit fingerprint of the set) and `prefix`."""
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, words))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = np.frombuffer(levels.value, np.uint8)
        for batch in bounded(batches, 1):
            keys, n = shingle_sets(batch.column(1).to_pylist(), words)
            of = np.repeat(np.arange(len(n)), n)
            ends = offsets(n)
            total = lambda v: np.diff(np.concatenate([[np.uint64(0)], np.cumsum(v, dtype=np.uint64)])[ends]).view(np.int64)
            order = np.lexsort((keys, level[(keys % np.uint64(COUNTERS)).astype(np.int64)], of))
            kept = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
            first = np.arange(len(keys)) - ends[of] < kept[of]
            prefix = pa.ListArray.from_arrays(pa.array(offsets(kept).astype(np.int32)), pa.array(keys[order][first].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(total(mix(keys))), pa.array(total(mix(keys ^ END))), prefix],
                                             ["doc_id", "n", "x", "y", "prefix"])

    return stored(docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n bigint, x bigint, y bigint, prefix array<bigint>"), "signatures")


def candidate_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Edges `a`, `b` between documents, such that each pair of similar ones is connected.

    `sets` has a row per distinct set: `doc_id`, `n`, `prefix`.
    """
    sets = sets.withColumn("grp", F.xxhash64("n", "prefix"))
    groups = sets.groupBy("grp").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    listed = groups.select("grp", "doc_id", "n", F.size("prefix").alias("p"), "members", F.explode("prefix").alias("key"))
    usage = listed.groupBy("key").agg(F.sum("members").alias("docs"), F.min("doc_id").alias("hub"), F.count("*").alias("groups")).where("groups > 1")
    shared = stored(listed.join(usage, "key"), "shared-prefixes")
    same_group = sets.join(groups.where("members > 1").select("grp", F.col("doc_id").alias("b")), "grp").select(F.col("doc_id").alias("a"), "b")
    hubs = shared.where(F.col("docs") > FEW).select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))

    few = shared.where(F.col("docs") <= FEW)
    often = shared.where(F.col("docs") > FEW).groupBy("grp").agg(F.count("*").alias("often"))
    left, right = (few.select("key", *[F.col(c).alias(f"{c}{i}") for c in ("grp", "doc_id", "n", "p")]) for i in (1, 2))
    pairs = (left.join(right, "key").where((F.col("grp1") < F.col("grp2")) & (100 * F.least("n1", "n2") >= percent * F.greatest("n1", "n2")))
             .groupBy("grp1", "grp2").agg(F.count("*").alias("common"), *[F.first(c).alias(c) for c in ("doc_id1", "doc_id2", "n1", "n2", "p1", "p2")]))
    # Similar sets have at least `needed` in common, and at most what lies behind one prefix is not in
    # both prefixes. Keys in many prefixes weren't counted, so all of them are taken as common.
    needed = F.ceil(percent * (F.col("n1") + F.col("n2")) / (100 + percent) - 1e-9)
    behind = F.greatest(F.col("n1") - F.col("p1"), F.col("n2") - F.col("p2"))
    for i in (1, 2):
        pairs = pairs.join(often.select(F.col("grp").alias(f"grp{i}"), F.col("often").alias(f"often{i}")), f"grp{i}", "left")
    near = pairs.where(F.col("common") + F.least(*[F.coalesce(f"often{i}", F.lit(0)) for i in (1, 2)]) + behind >= needed)
    return same_group.union(hubs).union(near.select("doc_id1", "doc_id2"))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.searchsorted(a, b)
    common = int((a[np.minimum(at, len(a) - 1)] == b).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def verified_links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever the similar pairs among `sets` connect.

    Each set meets the one with most links first: among copies of one text that settles most cases.
    Then only sets that aren't connected to it yet are compared, singly if few, else by counting
    over an inverted list of all sets.
    """
    label, links, degree = np.arange(len(sets)), [], np.zeros(len(sets), int)
    flat = of = None

    def link(i: int, j: int) -> None:
        links.append((i, j))
        degree[[i, j]] += 1
        label[label == label[i]] = label[j]

    for i in range(1, len(sets)):
        hub = int(degree[:i].argmax())
        if similar(sets[hub], sets[i], percent):
            link(i, hub)
        others = np.flatnonzero(label[:i] != label[i])
        if len(others) > 100:
            if flat is None:
                flat, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                order = np.argsort(flat, kind="stable")
                flat, of = flat[order], of[order]
                sizes = np.array([len(s) for s in sets])
            a, b = np.searchsorted(flat, sets[i], "left"), np.searchsorted(flat, sets[i], "right")
            common = np.bincount(of[np.repeat(a - offsets(b - a)[:-1], b - a) + np.arange(int((b - a).sum()))], minlength=len(sets))[others]
            others = others[100 * common >= percent * (sizes[others] + len(sets[i]) - common)]
        for j in others.tolist():
            if label[j] != label[i] and similar(sets[i], sets[j], percent):
                link(i, j)
    return links


def verify(docs: DataFrame, clusters: DataFrame, words: int, percent: int, most_shingles: int = 2_000_000) -> DataFrame:
    """Links `a`, `b` among the documents of each cluster (`doc_id`, `n`, `cluster`).

    Small clusters share tasks. One with more than `most_shingles` is cut into blocks, and each pair
    of blocks is compared in a task of its own.
    """
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / most_shingles).cast("int").alias("blocks"))
    bins = max(1, math.ceil((clusters.agg(F.sum("n")).first()[0] or 0) / most_shingles) * 2)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = (clusters.join(sizes, "cluster").select("doc_id", "cluster", "blocks", block.alias("mine"), other.alias("other"))
              .select("doc_id", "cluster", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(F.col("cluster")).alias("task"),
                      F.when(F.col("blocks") == 1, -1).otherwise(F.least("mine", "other")).alias("i"), F.greatest("mine", "other").alias("j")))
    texts = docs.select("doc_id", "text").join(clusters.select("doc_id"), "doc_id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            keys, n = shingle_sets(batch.column(1).to_pylist(), words)
            ends = offsets(n)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([keys[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], ["doc_id", "keys"])

    def compare(table: pa.Table) -> pa.Table:
        table, found = table.sort_by([("cluster", "ascending"), ("doc_id", "ascending")]), []
        ids, cluster = table.column("doc_id").to_numpy(), table.column("cluster").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(cluster)) + 1).tolist(), len(ids)]
        keys = table.column("keys").combine_chunks()
        for a, b in zip(cuts, cuts[1:]):
            found += [(ids[a + i], ids[a + j]) for i, j in verified_links([np.frombuffer(keys[i].as_buffer(), np.uint64) for i in range(a, b)], percent)]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return (texts.mapInArrow(sets, "doc_id bigint, keys binary").join(placed, "doc_id").groupBy("task", "i", "j").applyInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of each document, from `doc_id` (unique) and `text`.

    Two documents are linked if their sets of `words`-word shingles have a Jaccard similarity of at
    least `percent` hundredths; a component is what links connect, named by its smallest doc_id.
    Null and empty texts have no shingles and are components of their own.
    """
    signed = signatures(docs, words, percent)
    by_set = ["n", "x", "y"]
    sets = stored(signed.where("n > 0").groupBy(by_set).agg(F.min("doc_id").alias("doc_id"), F.first("prefix").alias("prefix")), "sets")
    clusters = connected_components(candidate_edges(sets.select("doc_id", "n", "prefix"), percent))
    clusters = stored(clusters.join(sets.select(F.col("doc_id").alias("node"), "n"), "node").select(F.col("node").alias("doc_id"), "n", F.col("component").alias("cluster")), "clusters")
    linked = connected_components(verify(docs, clusters, words, percent))
    named = sets.join(linked, F.col("doc_id") == F.col("node"), "left").select(*by_set, F.coalesce("component", "doc_id").alias("component_id"))
    return signed.join(named, by_set, "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), words=4, percent=85)
