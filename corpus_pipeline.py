"""Clean a corpus for language-model training, stage by stage.

Every stage takes all documents that the one before kept. Toxic documents go, one of each group of
near copies stays, passages that occur more than once are cut out, documents with benchmark text go,
and the rest is encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.llm import decontaminate, jaccard, pieces, substrings, toxicity
from telefeat.llm.common import read_table, stored

# A passage is cut if it has over fifty words. It is looked for by this many bytes, which fifty words of prose exceed;
# passages of very short words, under four letters with their space, can have more words and yet stay.
REPEATED_BYTES, REPEATED_WORDS = 200, 51


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.7, learned from all labels."""
    model = toxicity.train_grammar(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, *model, to="toxicity of text").where(F.col("toxicity of text") < 0.7).select(*docs.columns)


def distinct_rows(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text, with a `row key` that no other row has.

    The key is the doc_id, or a large hash where texts share a doc_id or have none. Only rows
    without a doc_id of their own are compared.
    """
    again = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    again = decontaminate.broadcast_if_small(again)
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    once = docs.where("doc_id is not null").join(again, "doc_id", "left_anti").select(*docs.columns, F.col("doc_id").alias("row key"))
    others = docs.join(again, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))
    return once.union(others.dropDuplicates(["doc_id", "text"]).select("*", hashed.alias("row key")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group.

    A repeated row stays once. A missing doc_id, or one that several texts share, counts as larger
    than all others.
    """
    rows = distinct_rows(docs)
    copies = (jaccard.near_duplicates(rows.select(F.col("row key").alias("doc_id"), "text"), words=5, percent=80)
              .where("component_id != doc_id").select(F.col("doc_id").alias("row key")))
    return rows.join(copies, "row key", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their texts without passages of over fifty words that occur again.

    A repeated row stays once and is no repeat of itself. Bytes of a letter that a cut has split go
    too. A null text stays null.
    """
    rows = distinct_rows(docs)
    keyed = rows.select(F.col("row key").alias("doc_id"), "text")
    cut = substrings.remove_repeats(keyed, REPEATED_BYTES, least_words=REPEATED_WORDS, unique_ids=True)
    kept = cut.select(F.col("doc_id").alias("row key"), substrings.kept_text().alias("kept text"))
    others = rows.withColumn("text", F.col("text").isNotNull()).join(kept, "row key")
    text = F.when(F.col("text"), F.col("kept text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return others.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    measured = decontaminate.measure_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    found = measured.where(decontaminate.is_contaminated()).select(F.col("doc_id").alias("found id"), F.col("version").alias("found version"))
    same = F.col("doc_id").eqNullSafe(F.col("found id")) & (F.xxhash64("text") == F.col("found version"))
    return docs.join(found, same, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document."""
    return pieces.encode_pieces(docs.select("doc_id", "text"), pieces.default_model()).select("doc_id", "pieces")


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("cut repeated passages", cut_repeats),
    ("drop benchmark text", drop_contaminated),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
