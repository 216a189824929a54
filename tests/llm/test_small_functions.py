"""The operators' task-side functions against brute force, on texts made up for the tests."""

import random

import numpy as np

from telefeat.llm.jaccard import verified_links
from telefeat.llm.lm import CountFilter, mix
from telefeat.llm.pieces import WORD, Vocabulary, default_model
from telefeat.llm.sharding import communication_matrix
from telefeat.llm.topk import ImpactIndex
from telefeat.llm.toxicity import PRIOR, Grammar, learn_insults


def test_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    ours, library, rng = Vocabulary(default_model()), SentencePieceProcessor(model_file=default_model()), random.Random(3)
    for _ in range(500):
        text = "".join(rng.choice(["a", "th", "ing", " ", "   ", "\n", "é", "日", "😀", "0", "."]) for _ in range(rng.randrange(1, 20)))
        words = WORD.findall(" " + text)
        ids = dict(ours.encode_words(set(words)))
        assert [i for w in words for i in ids[w]] == library.encode(text)


def test_matrix_has_exact_sums():
    matrix = communication_matrix([40, 0, 61], [34, 34, 33], 5)
    assert [sum(r) for r in matrix] == [40, 0, 61] and [sum(c) for c in zip(*matrix)] == [34, 34, 33]


def test_count_filter_keeps_levels():
    keys = mix(np.arange(2000, dtype=np.uint64))
    held = CountFilter.of(keys[:1000], np.repeat([1, 40], 500))
    assert (held.counts(keys[:500]) >= 1).all() and (held.counts(keys[500:1000]) >= 26).all()
    assert (held.counts(keys[1000:]) > 0).mean() < 0.02


def test_search_is_exact_with_ties():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-60, 60, (300, 8)).astype(np.int32)
    vectors[10:20] = vectors[5]
    ids = np.arange(300)
    q, v, s = ImpactIndex(ids, vectors).search(ids[:30], vectors[:30], 5, few=6)
    scores = vectors.astype(int) @ vectors[:30].T.astype(int)
    for i in range(30):
        best = [j for j in np.lexsort((ids, -scores[:, i])) if j != i][:5]
        assert v[q == i].tolist() == best and s[q == i].tolist() == scores[best, i].tolist()


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    base = np.arange(100)
    sets = [np.unique(np.concatenate([np.delete(base, rng.integers(0, 100, 5)), rng.integers(1000, 9000, 5)])).astype(np.uint64) for _ in range(150)]
    sets += [np.unique(rng.integers(0, 10**6, 50)).astype(np.uint64) for _ in range(150)]

    def parts(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    every = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 85 * (len(sets[i]) + len(sets[j]) - n)]
    assert parts(verified_links(sets, 85)) == parts(every)


def test_grammar_weighs_clauses():
    grammar = Grammar(["fool$"], PRIOR)  # made-up lexicon
    assert [grammar.kind(c) for c in ("you fool", "a fool", "not a fool", "he said fool", "fools")] == ["addressed", "bare", "negated", "reported", None]
    assert grammar.score("you fool") > 0.7 > grammar.score("she said so") == grammar.score(None)


def test_insults_are_counted_over_all_tasks(spark):
    # Made up for the test: each text has the word after another one, so only together do they make it typical.
    texts = [(f"{w} blorpish{end}", 1) for w, end in zip("one two three four five six".split(), ("", "", "ly", "", "ly", ""))]
    texts += [(f"same gromp {i}", 1) for i in range(20)] + [(f"{w} table", y) for w in "abcdefg" for y in (0, 1)]
    assert learn_insults(spark.createDataFrame(texts, "text string, toxic int").repartition(6)) == ["blor"]
