"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

Small transducers read a clause's words side by side: one marks insults, one threats, one whether
somebody is addressed, one whether a negation governs the insult, and one whether the clause
reports somebody else's speech. Their composition maps a clause to a kind, such as "an insult,
addressed, not negated". A text's score is logistic in how many clauses of each kind it has, so a
quoted or negated insult weighs less than the word alone would.

The insult words themselves are learned, as word beginnings that labelled toxic texts use in many
contexts and clean ones do not; inflected forms of any language are thus covered.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.llm.common import bounded, read_table, stored, without

# Word classes in English, French, German and Spanish.
THREATS = "kill hurt destroy tuer frapper détruire töten schlagen vernichten matar golpear destruir".split()
TARGETS = "you your yours he she they him her them tu toi vous ton ta tes du dich dir ihr euch tú te usted ustedes".split()
NEGATIONS = "not no never isn't aren't don't ne pas jamais nicht kein keine nie nunca jamás".split()
REPORTS = "said says called quoted claimed reported dit disait sagte meinte nannte dijo dice llamó".split()
CLASSES = {w: c for c, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[^.,;:!?\n]+")
PREFIX_SIZES = range(4, 10)

# Transducers: what each reads of the word classes, as state -> class -> next state. A class that a
# state does not list leads back to the state under None, or else leaves the state as it is.
INSULT = {0: {"insult": 1}}
THREAT = {0: {"threat": 1}}
TARGET = {0: {"target": 1}}
REPORT = {0: {"report": 1}}
# A negation governs an insult or a threat among the next three words; state 4 remembers that it did.
NEGATION = {0: {"negation": 3}, 3: {"insult": 4, "threat": 4, None: 2}, 2: {"insult": 4, "threat": 4, None: 1},
            1: {"insult": 4, "threat": 4, None: 0}}
MACHINES = (INSULT, THREAT, TARGET, NEGATION, REPORT)

KINDS = ("bare", "addressed", "negated", "reported", "threat")
# Log-odds of each kind before any label is seen, and of a text without matches.
PRIOR = {"bare": 4.0, "addressed": 5.0, "negated": 0.5, "reported": 1.0, "threat": 4.0, "none": -3.0}


class Grammar:
    """The composed transducers, with learned insults and weights."""

    def __init__(self, insults: list[str], weights: dict[str, float]):
        self.insults, self.weights = set(insults), weights
        self.tags: dict[str, str | None] = {}
        self.moves: dict[tuple, tuple] = {}

    def tag(self, word: str) -> str | None:
        """The class of a word; forms of one insult share a beginning, a trailing $ marks whole words."""
        if word not in self.tags:
            if len(self.tags) > 500_000:
                self.tags.clear()
            known = f"{word}$" in self.insults or any(word[:n] in self.insults for n in PREFIX_SIZES if n <= len(word))
            self.tags[word] = "insult" if known else CLASSES.get(word)
        return self.tags[word]

    def kind(self, clause: str) -> str | None:
        """What the composition of all transducers makes of a clause."""
        state = (0,) * len(MACHINES)
        for word in WORD.findall(clause):
            step = (state, self.tag(word))
            if step not in self.moves:
                self.moves[step] = tuple(m.get(s, {}).get(step[1], m.get(s, {}).get(None, s)) for m, s in zip(MACHINES, state))
            state = self.moves[step]
        insult, threat, target, negation, report = state
        if not (insult or threat and target):
            return None
        if negation == 4:
            return "negated"
        if report:
            return "reported"
        return "threat" if threat and target else "addressed" if target else "bare"

    def counts(self, text: str | None) -> Counter:
        """Matched clauses of a text by kind."""
        text = (text or "").lower()
        if not any(self.tag(w) in ("insult", "threat") for w in set(WORD.findall(text))):
            return Counter()
        return Counter(k for clause in CLAUSE.findall(text) if (k := self.kind(clause)))

    def score(self, text: str | None) -> float:
        found = self.counts(text)
        odds = self.weights["none"] + sum(self.weights[k] * (1 + math.log(n)) for k, n in found.items())
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def learn_insults(texts: DataFrame, least_contexts: int = 6, most_clean: float = 0.01) -> list[str]:
    """Word beginnings, or whole words, typical of toxic texts, from `text` and `toxic`.

    Each is counted once for every different word before it, so that copies of one text do not
    make its words look typical. Of beginnings within each other, the shortest good one is kept.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 0):
            found = set()
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = WORD.findall(text.lower())
                found.update((before, word, toxic) for before, word in zip(["", *words], words))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else ([],) * 3, (pa.string(), pa.string(), pa.int32()))],
                                             ["before", "word", "toxic"])

    beginnings = [F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in PREFIX_SIZES]
    parts = F.explode(F.array_compact(F.array(F.concat("word", F.lit("$")), *beginnings))).alias("part")
    contexts = (texts.select("text", "toxic").mapInArrow(pairs, "before string, word string, toxic int").distinct()
                .select("before", "toxic", parts).distinct().groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    typical = (F.col("toxic") >= max(1, least_contexts)) & (F.col("clean") <= F.lit(most_clean) * F.col("toxic"))
    good = {r.part for r in contexts.where(typical).select("part").collect()}
    return sorted(p for p in good if not any(p[:n] in good for n in PREFIX_SIZES if n < len(p.rstrip("$")) or p[-1] == "$" and n < len(p)))


def fit_weights(found: list[Counter], labels: list[int], prior_strength: float = 0.1) -> dict[str, float]:
    """Logistic regression by Newton steps, drawn towards the prior weights."""
    names = [*KINDS, "none"]
    x = np.array([[1 + math.log(f[k]) if f[k] else 0 for k in KINDS] + [1] for f in found], dtype=float).reshape(-1, len(names))
    y, prior = np.array(labels, dtype=float), np.array([PRIOR[k] for k in names])
    w = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + prior_strength * np.eye(len(w)), x.T @ (y - p) - prior_strength * (w - prior))
        w += np.clip(step, -2, 2)
    return dict(zip(names, w.tolist()))


def train_grammar(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> tuple[list[str], dict[str, float]]:
    """Learn from at most `per_class` toxic and twice as many clean labelled texts, spread over tasks.

    Rows enter by the hash of their doc_id. Only the numbers of matched clauses come together. Without
    labels of either class, the prior weights hold and no insult is known.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = (known.where("toxic = 1").orderBy(order).limit(per_class)
              .union(known.where("toxic = 0").orderBy(order).limit(2 * per_class)))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").where("text is not null")
    texts = stored(rows.distinct(), "labelled-texts")
    insults = learn_insults(texts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults, PRIOR)
        for batch in bounded(batches, 0):
            found = [grammar.counts(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([[f[k] for k in KINDS] for f in found], pa.list_(pa.int32()))], ["text", "toxic", "found"])

    counted = texts.mapInArrow(count, "text string, toxic int, found array<int>").orderBy("text", "toxic").select("found", "toxic").collect()
    if not counted:
        return [], dict(PRIOR)
    return insults, fit_weights([Counter(dict(zip(KINDS, r.found))) for r in counted], [r.toxic for r in counted])


def score_toxicity(docs: DataFrame, insults: list[str], weights: dict[str, float], text: str = "text", to: str = "score") -> DataFrame:
    """`docs` with a score in `to`, from 0 to 1; null and empty texts get the score of a text without matches.

    An existing column `to` is replaced.
    """
    docs = without(docs, to)
    at = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults, weights)
        for batch in bounded(batches, at):
            scores = pa.array([grammar.score(t) for t in batch.column(at).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, to])

    return docs.mapInArrow(score, docs.withColumn(to, F.lit(0.0)).schema)


def held_out(modulus: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == fold, F.lit(False))


def score_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labels outside the held-out third."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_grammar(docs, read_table(spark, base_dir, "labels").where(~held_out(3, 1)))
    return score_toxicity(docs, *model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
