"""Benchmark passages in a corpus, found through a positional inverted index.

The index has a posting for every word of the corpus: which word, which document, which place. Each
stored file orders the postings of its documents by word, so indexing needs no shuffle. A window is
some consecutive words of a benchmark item. For each window the lists of its rarest words are read;
moved back by the words' places in the window, they agree where the window may start. Only documents
with such a place are cut into words again, to decide there. Lists of frequent words are never joined.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telefeat.llm.common import read_table, stored

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """The words of a text, with A-Z in lower case; none for null."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, NOT_A_WORD), ""), F.array().cast("array<string>"))


def broadcast_if_small(df: DataFrame, most_rows: int = 200_000, most_bytes: int = 64 << 20) -> DataFrame:
    """Have `df` sent to all workers if it is measured to be small; a shuffle joins it otherwise."""
    size = F.coalesce(F.sum(F.octet_length(F.struct("*").cast("string"))), F.lit(0))
    rows, held = df.limit(most_rows + 1).agg(F.count("*"), size).first()
    return F.broadcast(df) if rows <= most_rows and held <= most_bytes else df


def named(docs: DataFrame) -> DataFrame:
    """`docs` as `doc_id`, `version` (a hash of the text), `doc` (a hash of both) and `text`.

    Repeated doc_ids are told apart by their text.
    """
    return docs.select("doc_id", F.xxhash64("text").alias("version"), F.xxhash64("doc_id", "text").alias("doc"), "text")


def index_postings(docs: DataFrame) -> DataFrame:
    """The stored postings of all words of `docs`: `word` (a hash), `doc`, `pos` (from 0)."""
    words = named(docs).select("doc", F.posexplode(words_of("text")).alias("pos", "spelling"))
    return stored(words.select(F.xxhash64("spelling").alias("word"), "doc", "pos").sortWithinPartitions("word", "doc", "pos"), "postings")


def benchmark_windows(items: DataFrame, size: int = 13) -> DataFrame:
    """Distinct windows: `window`, `phrase` and the `items` that hold it; a shorter item is one window."""
    words = items.select("item_id", words_of("text").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - size + 1))
    return (words.select("item_id", "w", F.explode(starts).alias("at")).select("item_id", F.slice("w", F.col("at"), size).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item_id").alias("items")).withColumn("window", F.xxhash64("phrase")))


def rarest_words(index: DataFrame, windows: DataFrame, lists: int) -> DataFrame:
    """For each window the `lists` words that the corpus has least often: `word`, `offset`, `window`, `asked`.

    A window with a word that the corpus lacks can't occur and is left out.
    """
    places = windows.select("window", F.size("phrase").alias("length"), F.posexplode("phrase").alias("offset", "spelling")).withColumn("word", F.xxhash64("spelling"))
    rank = F.row_number().over(Window.partitionBy("window").orderBy("count", "word", "offset"))
    known = F.count("*").over(Window.partitionBy("window"))
    return stored(places.join(index.groupBy("word").count(), "word").select("*", rank.alias("rank"), known.alias("known"))
                  .where((F.col("known") == F.col("length")) & (F.col("rank") <= lists))
                  .select("word", "offset", "window", F.least(F.lit(lists), "length").alias("asked")), "rarest-words")


def find_windows(docs: DataFrame, index: DataFrame, windows: DataFrame, slack: int = 0) -> DataFrame:
    """Where windows occur in `docs`: `doc_id`, `version`, `start` (from 0), `length`, `items`.

    `index` holds the postings of `docs`. With `slack`, a window also matches where all its words
    stand, in any order, within the stretch that begins `slack` words before it and ends as many
    after, aligned at its rarest word.
    """
    rarest = rarest_words(index, windows, lists=1 if slack else 2)
    start = F.col("pos") - F.col("offset")
    starts = (index.join(broadcast_if_small(rarest), "word").select("doc", "window", "asked", "offset", start.alias("start"))
              .groupBy("doc", "window", "start").agg(F.count_distinct("offset").alias("agree"), F.max("asked").alias("asked"))
              .where("agree = asked"))
    possible = stored(starts.join(broadcast_if_small(windows), "window").groupBy("doc").agg(F.collect_list(F.struct("start", "phrase", "items")).alias("found")), "possible-places")
    length = F.size("m.phrase")
    first = F.greatest(F.lit(0), F.col("m.start") - slack)
    stretch = F.slice("words", first + 1, F.greatest(F.lit(0), F.col("m.start") + length + slack - first))
    match = F.size(F.array_except("m.phrase", stretch)) == 0 if slack else (F.col("m.start") >= 0) & (stretch == F.col("m.phrase"))
    # Equal documents give equal matches; one of them is enough.
    texts = named(docs).join(broadcast_if_small(possible), "doc")
    return (texts.select("doc_id", "version", words_of("text").alias("words"), "found").select("doc_id", "version", "words", F.explode("found").alias("m")).where(match)
            .select("doc_id", "version", F.col("m.start").alias("start"), length.alias("length"), F.col("m.items").alias("items")))


def measure_contamination(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """`doc_id`, `version`, `n_words`, `n_hit` and the found `items` for each document.

    `n_hit` counts the words inside any occurrence of a window. Documents without words have none.
    Items without an id count as hits, but can't be named.
    """
    matches = find_windows(docs, index_postings(docs), benchmark_windows(items, window))
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")))
    found = (matches.groupBy(F.col("doc_id").alias("id"), F.col("version").alias("of"))
             .agg(spans.alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
             .select("id", "of", covered["n"].cast("long").alias("n_hit"), "items"))
    sizes = named(docs).select("doc_id", "version", F.size(words_of("text")).cast("long").alias("n_words"))
    return sizes.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of")), "left").select(
        "doc_id", "version", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast(items.select(F.array("item_id")).schema[0].dataType)).alias("items"))


def is_contaminated() -> Column:
    """At least a twentieth of the words are a benchmark's."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and which items it holds."""
    measured = measure_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    ids = F.concat_ws(",", F.sort_array(F.transform("items", lambda i: i.cast("string"))))
    return measured.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                           F.sha2(ids, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
