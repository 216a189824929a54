"""Licence notices in texts: a trained paragraph classifier whose findings templates confirm.

A multinomial logistic regression over runs of one to three words names a paragraph's licence family
or calls it unknown. It learns from licence names within usual phrases ("released under the ..."),
from longer notices with words left out, and, as unknown, from sentences that only speak of a
licence and from ordinary paragraphs of the corpus. The least accepted probability is calibrated on
unknown sentences that training did not see. A prediction counts only if the paragraph also holds
most of one template of that family. Paragraphs are the sentences of single lines and, for notices
wrapped over several lines, the sentence around each line break. One that names several licences is
read once for each, without the names of the others.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.llm.common import read_table
from telefeat.session import work_dir

UNKNOWN = "unknown"
LEAST_SIMILARITY = 0.7
SENTENCE_END = r"[.!?;]\s+"
# Paragraphs with one of these words may be notices, so none is a plain example.
MARKS = r"(?i)licen[sc]e|public domain|reserved|permission|redistribution|copying|\bcc0"

# Names of licences, in lower case and without punctuation.
NAMES = {
    "apache": ["apache license version 2 0", "apache license 2 0", "apache license", "apache software license"],
    "mit": ["mit license", "mit x11 license", "expat license"],
    "gpl": ["gnu general public license version 3", "gnu general public license version 2", "gnu general public license v2 0",
            "gnu general public license", "gnu gpl version 3", "gnu gpl v2 or later", "gnu gpl", "gpl license"],
    "lgpl": ["gnu lesser general public license version 3", "gnu lesser general public license version 2 1",
             "gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl license"],
    "agpl": ["gnu affero general public license version 3", "gnu affero general public license", "gnu agpl", "agpl license"],
    "bsd": ["bsd 3 clause license", "bsd 2 clause license", "bsd license", "simplified bsd license", "new bsd license", "3 clause bsd license"],
    "isc": ["isc license"],
    "mpl": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license"],
    "epl": ["eclipse public license version 2 0", "eclipse public license v 1 0", "eclipse public license"],
    "cc-by": ["creative commons attribution 4 0 international license", "creative commons attribution 3 0 unported license",
              "creative commons attribution license"],
    "cc-by-sa": ["creative commons attribution sharealike 4 0 international license", "creative commons attribution share alike 3 0 unported license",
                 "creative commons attribution sharealike license"],
    "cc-by-nc": ["creative commons attribution noncommercial 4 0 international license", "creative commons attribution non commercial 3 0 unported license",
                 "creative commons attribution noncommercial license"],
    "public-domain": ["public domain", "cc0 1 0 universal", "unlicense"],
}
# Short identifiers, which name a licence only after words such as "identifier" or "under".
IDENTIFIERS = {
    "apache": ["apache 2 0"], "mit": ["mit"], "isc": ["isc"], "mpl": ["mpl 2 0", "mpl 1 1"], "epl": ["epl 2 0", "epl 1 0"],
    "gpl": ["gpl 2 0 only", "gpl 2 0 or later", "gpl 3 0 only", "gpl 3 0 or later", "gplv2", "gplv3"],
    "lgpl": ["lgpl 2 1 only", "lgpl 2 1 or later", "lgpl 3 0 only", "lgpl 3 0 or later", "lgplv3"],
    "agpl": ["agpl 3 0 only", "agpl 3 0 or later", "agplv3"], "bsd": ["bsd 2 clause", "bsd 3 clause"],
    "cc-by": ["cc by 4 0", "cc by 3 0"], "cc-by-sa": ["cc by sa 4 0", "cc by sa 3 0"], "cc-by-nc": ["cc by nc 4 0", "cc by nc 3 0"],
    "public-domain": ["cc0 1 0", "cc0"],
}
# Sentences of notices that need no licence name, or hold it within fixed words.
NOTICES = {
    "apache": ["you may not use this file except in compliance with the license", "you may obtain a copy of the license at"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "gpl": ["you can redistribute it and or modify it under the terms of the gnu general public license"],
    "lgpl": ["you can redistribute it and or modify it under the terms of the gnu lesser general public license"],
    "agpl": ["you can redistribute it and or modify it under the terms of the gnu affero general public license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "public-domain": ["this is free and unencumbered software released into the public domain"],
    "proprietary": ["all rights reserved", "no part of this publication may be reproduced without permission"],
}
PHRASES = ["{}", "the {}", "licensed under the {}", "released under the {}", "available under the {}", "this work is licensed under a {}",
           "distributed under the terms of the {}", "it under the terms of the {} as published by", "subject to the terms of the {}",
           "this project is licensed under the {} see the license file for details", "license {}", "released into the {}", "dedicated to the {}"]
IDENTIFIER_PHRASES = ["spdx license identifier {}", "license {}", "licensed under {}", "released under {}", "available under {} license", "{} licensed"]
# Sentences that speak of a licence without granting it. OTHER stands for any word that tells nothing, so that a name
# amid such words, neither granted nor a title, is no notice.
OTHER = "otherword"
MENTIONS = [f"{OTHER} {{}} {OTHER}", f"{OTHER} the {{}} {OTHER}", f"{OTHER} {OTHER} the {{}}", f"the {{}} {OTHER} {OTHER}",
            "the {} was written by", "a talk about the {} and its history", "critics say that the {} is too long", "the {} differs from others",
            "many companies avoid the {}", "lawyers compared the {} with", "what does the {} mean", "this is not licensed under the {}",
            "it was never released under the {}", "questions about the {}", "unlike the {}", "he explained how the {} works",
            "she read the {} before", "incompatible with the {}", "we do not use the {}", "they argued over the {} for years",
            "a book that fell into the {}", "the {} requires that", "whether the {} applies"]
OTHERS = ["he lost his driver license", "a fishing license costs", "the license plate of the car", "she has a license to teach", "all seats are reserved",
          "the table was reserved for", "he asked for permission to leave", "permission was refused", "redistribution of income and land",
          "the right to stay is reserved for members", "copying the homework of others", "a reserved and quiet person", "the license fee was raised",
          "the city issued a license to the restaurant", "without permission from the owner", "rights reserved to the states"]


def templates(family: str) -> list[list[str]]:
    """The word pairs of each text that confirms a family."""
    short = [f"{before} {name}" for name in IDENTIFIERS.get(family, []) for before in ("identifier", "license", "under")]
    short += [f"{name} licensed" for name in IDENTIFIERS.get(family, [])]
    texts = NAMES.get(family, []) + NOTICES.get(family, []) + short
    return [[" ".join(p) for p in zip(t.split(), t.split()[1:])] for t in texts if " " in t] + [[t] for t in texts if " " not in t]


FAMILIES = sorted({*NAMES, *NOTICES})


def _spelled(texts: list[str]) -> str:
    """A pattern for lower-case texts of whole words, whatever stands between these; the longest are tried first."""
    either = "|".join(sorted(texts, key=len, reverse=True)).replace("license", "licen[sc]e").replace(" ", "[^a-z0-9]+")
    return f"(?<![a-z0-9])(?:{either})(?![a-z0-9])"


def marks(least_similarity: float) -> str:
    """A pattern that every lower-case paragraph fits which holds this share of any template.

    Of each template it has one word pair more than a paragraph may lack, the longest and so rarest ones.
    """
    every = [set(t) for family in FAMILIES for t in templates(family)]
    chosen: set[str] = set()
    for template in sorted(every, key=lambda t: (len(t), sorted(t))):
        lacking = len(template) - max(1, math.ceil(least_similarity * len(template) - 1e-9))
        best = sorted(template - chosen, key=lambda pair: (len(pair), pair), reverse=True)
        chosen.update(best[: max(0, lacking + 1 - len(template & chosen))])
    return _spelled(sorted(chosen))


def _named(family: str) -> str:
    return _spelled(NAMES[family] + IDENTIFIERS.get(family, []))


def without_names(text: Column, families: Column) -> Column:
    """Lower-case `text` without the licence names of `families`, and without the "and", "or" and "the" that go with them."""
    gap, joint = "[^a-z0-9]+", "(?<![a-z0-9])(?:and|or|and/or)"
    article = f"(?:(?<![a-z0-9])(?:the|an?){gap})?"
    patterns = {f: f"{joint}{gap}{article}{_named(f)}|{article}{_named(f)}(?:{gap}{joint}(?![a-z0-9]))?" for f in NAMES}
    known = F.create_map(*[F.lit(x) for item in patterns.items() for x in item])
    return F.when(F.size(families) == 0, text).otherwise(F.regexp_replace(text, F.array_join(F.transform(families, lambda f: known[f]), "|"), " "))


def _examples(spark: SparkSession, per_notice: int) -> DataFrame:
    """`family` and `paragraph` of names in phrases, and of notices with words left out; mentions and fragments are unknown."""
    pairs = [(family, phrase.format(name)) for names, phrases in ((NAMES, PHRASES), (IDENTIFIERS, IDENTIFIER_PHRASES))
             for family, all_names in names.items() for name in all_names for phrase in phrases]
    pairs += [(UNKNOWN, phrase.format(name)) for names in NAMES.values() for name in names for phrase in MENTIONS] + [(UNKNOWN, t) for t in OTHERS] * 5
    whole = spark.createDataFrame(pairs, "family string, paragraph string")
    notices = [(family, text) for family, texts in NOTICES.items() for text in texts]
    made = (spark.createDataFrame(notices, "family string, notice string")
            .select("family", F.split("notice", " ").alias("all"), F.explode(F.sequence(F.lit(0), F.lit(per_notice - 1))).alias("v")))
    fragment = F.col("v") % 4 == 3
    kept = F.when(F.col("v") == 0, 100).when(fragment, 30).otherwise(92)
    words = F.filter("all", lambda w, i: F.pmod(F.xxhash64(w, i, F.col("v"), F.col("family")), F.lit(100)) < kept)
    return whole.union(made.select(F.when(fragment, UNKNOWN).otherwise(F.col("family")).alias("family"), F.array_join(words, " ").alias("paragraph")))


def paragraphs(docs: DataFrame) -> DataFrame:
    """The sentences of each line."""
    return docs.select("doc_id", F.explode(F.split("text", rf"\n|{SENTENCE_END}")).alias("paragraph")).where("paragraph != ''")


def line_breaks(docs: DataFrame) -> DataFrame:
    """The sentence around each line break as `paragraph`: `before` it the end of one line, `after` it those that follow.

    Comment marks at the ends of lines are left out, and lines without anything else are passed over.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line: F.trim(line, F.lit(" \t\r*#/;-"))), lambda line: line != "")
    most_lines = max(len(t.split()) for ts in NOTICES.values() for t in ts)
    sides = F.transform("lines", lambda line, i: F.struct(
        F.element_at(F.split(line, SENTENCE_END), -1).alias("before"),
        F.get(F.split(F.array_join(F.slice("lines", i + 2, most_lines), " "), SENTENCE_END, 2), F.lit(0)).alias("after")))
    return (docs.select("doc_id", lines.alias("lines")).select("doc_id", F.inline(sides)).where(r"after != '' and not before rlike '[.!?;]$'")
            .select("doc_id", F.concat_ws(" ", "before", "after").alias("paragraph"), "before", "after"))


def words_of(text: str) -> Column:
    """Lower-case words between a mark for the start and one for the end."""
    plain = F.regexp_replace(F.lower(text), "licence", "license")
    return F.flatten(F.array(F.array(F.lit("^")), F.array_remove(F.split(plain, "[^a-z0-9]+"), ""), F.array(F.lit("$"))))


class LicenceClassifier:
    """The fitted features and model, and the least probability that counts."""

    def __init__(self, features: PipelineModel, model: LogisticRegressionModel, families: list[str], least: float = 0.5):
        self.features, self.model, self.families, self.least = features, model, families, least

    def predict(self, texts: DataFrame) -> DataFrame:
        """`texts` with its likeliest `family`, that one's `probability` and the `similarity` of its best template.

        `similarity` is the share of the template's word pairs that the paragraph holds; 0 for the unknown class.
        """
        scored = self.model.transform(self.features.transform(texts.withColumn("grams1", words_of("paragraph"))))
        p = vector_to_array("probability")
        named = scored.select(*texts.columns, F.concat("grams1", "grams2").alias("grams"), p.alias("p")).select(
            *texts.columns, "grams", F.array_max("p").alias("probability"),
            F.get(F.array(*map(F.lit, self.families)), (F.array_position("p", F.array_max("p")) - 1).cast("int")).alias("family"))
        known = F.create_map(*[x for f in FAMILIES for x in (F.lit(f), F.array(*[F.array(*map(F.lit, t)) for t in templates(f)]))])
        shares = F.transform(known[F.col("family")], lambda t: F.size(F.array_intersect(t, F.col("grams"))) / F.size(t))
        return named.withColumn("similarity", F.when(F.col("family") != UNKNOWN, F.array_max(shares)).otherwise(0.0)).drop("grams")


def sample(docs: DataFrame, most: int) -> DataFrame:
    """One text for each of the `most` doc_ids with the least hashes. Only hashes meet in one task."""
    key = F.xxhash64("doc_id")
    last = docs.select(key.alias("key")).distinct().orderBy("key").limit(most).agg(F.max("key")).first()[0]
    return docs.where(key <= F.lit(last)).groupBy("doc_id").agg(F.min("text").alias("text"))


def train_classifier(docs: DataFrame, per_notice: int = 40, sampled_docs: int = 1000, false_positives: float = 0.01) -> LicenceClassifier:
    """Fit on examples and on the paragraphs of at most `sampled_docs` documents, chosen by hash of doc_id.

    Sampled paragraphs with words of notices are left out, as they may be some. A third of the
    unknown examples is kept from training. Of those, at most the share `false_positives` may pass,
    not counting those that no template confirms.
    """
    spark = docs.sparkSession
    may_be_notice = F.col("paragraph").rlike(MARKS) | F.lower("paragraph").rlike(marks(LEAST_SIMILARITY))
    plain = paragraphs(sample(docs, sampled_docs)).where(~may_be_notice).select(F.lit(UNKNOWN).alias("family"), "paragraph")
    examples = _examples(spark, per_notice)
    unseen = (F.col("family") == UNKNOWN) & (F.pmod(F.xxhash64("paragraph"), F.lit(3)) == 0)
    families = [UNKNOWN, *FAMILIES]
    known = [r.words for r in examples.select(words_of("paragraph").alias("words")).distinct().collect()]
    stages = [NGram(n=n, inputCol="grams1", outputCol=f"grams{n}") for n in (2, 3)]
    for n in (1, 2, 3):
        vocabulary = sorted({" ".join(w[i : i + n]) for w in known for i in range(len(w) - n + 1) if OTHER not in w[i : i + n]})
        stages.append(CountVectorizerModel.from_vocabulary(vocabulary, inputCol=f"grams{n}", outputCol=f"counts{n}").setBinary(True))
    stages.append(VectorAssembler(inputCols=["counts1", "counts2", "counts3"], outputCol="features"))
    features = Pipeline(stages=stages).fit(examples.withColumn("grams1", words_of("paragraph")))
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    train = examples.where(~unseen).union(plain).withColumn("label", number.cast("double")).withColumn("grams1", words_of("paragraph"))
    fitted = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=60, family="multinomial").fit(features.transform(train))
    # The stored copy leaves out the training summary, which holds the session and can't be sent to tasks.
    path = f"{work_dir(spark, 'licences')}/model"
    fitted.save(path)
    classifier = LicenceClassifier(features, LogisticRegressionModel.load(path), families)
    unknown = examples.where(unseen).select("paragraph")
    allowed = int(unknown.count() * false_positives)
    above = [r.probability for r in classifier.predict(unknown).where(F.col("similarity") >= LEAST_SIMILARITY).orderBy(F.desc("probability"))
             .select("probability").limit(allowed + 1).collect()]
    classifier.least = max(0.5, above[allowed] + 1e-9) if len(above) > allowed else 0.5
    return classifier


def find_licences(docs: DataFrame, classifier: LicenceClassifier, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """`doc_id`, `paragraph`, `family`, `probability`, `similarity` of each confirmed notice.

    A paragraph has a row for each licence that it grants. Null and empty texts have no paragraphs. The
    sentence around a line break counts only for licences that neither side grants alone, as that side is
    found by itself. Rows that share a doc_id are each searched.
    """
    can_match = F.col("paragraph").rlike(marks(least_similarity))
    named = F.array_compact(F.array(*[F.when(F.col("lower").rlike(_named(f)), F.lit(f)) for f in NAMES]))
    # The text is read for each named licence without the others' names, and for notices that need no name without any.
    readings = F.transform(F.concat("named", F.array(F.lit(None).cast("string"))), lambda f: F.struct(
        f.alias("only"), F.filter("named", lambda g: ~g.eqNullSafe(f)).alias("others")))
    is_notice = ((F.col("probability") >= classifier.least) & (F.col("similarity") >= least_similarity)
                 & F.coalesce(F.col("family") == F.col("only"), ~F.array_contains("others", F.col("family"))))

    def search(texts: DataFrame) -> DataFrame:
        """The notices of `texts`, whose columns are kept in `whole`."""
        lower = texts.select(F.struct(*texts.columns).alias("whole"), F.lower("paragraph").alias("lower")).where(F.col("lower").rlike(marks(least_similarity)))
        read = lower.withColumn("named", named).select("whole", "lower", F.inline(readings))
        return classifier.predict(read.select("whole", "only", "others", without_names(F.col("lower"), F.col("others")).alias("paragraph")).where(can_match)).where(is_notice)

    found = [F.col(f"whole.{c}") for c in ("doc_id", "paragraph")] + [F.col(c) for c in ("family", "probability", "similarity")]
    docs = docs.select("doc_id", "text")
    wrapped = search(line_breaks(docs))
    for side in ("before", "after"):
        notice = F.struct("whole", "only", "others", "family", "probability", "similarity").alias("notice")
        alone = classifier.predict(wrapped.select(notice, "only", "others", without_names(F.lower(f"whole.{side}"), F.col("others")).alias("paragraph")))
        wrapped = alone.where(~(is_notice & (F.col("family") == F.col("notice.family")))).select("notice.*")
    return search(paragraphs(docs)).select(found).union(wrapped.select(found))


def scan_licences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence families that each document's notices name; none gives an empty list.

    Rows that share a doc_id pool their notices.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    notices = (find_licences(docs, train_classifier(docs)).groupBy("doc_id")
               .agg(F.sort_array(F.collect_set("family")).alias("families"), F.count("*").alias("notices"), F.min("probability").alias("least_probability")))
    return docs.select("doc_id").join(notices, "doc_id", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"),
        F.coalesce("notices", F.lit(0).cast("long")).alias("notices"), "least_probability")
