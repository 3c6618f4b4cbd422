"""Class-model scores against a word-by-word version on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens.llm import class_model
from spendlens.llm import text as words

RARE = class_model.RARE


def made_up_texts(n: int, seed: int) -> list[str | None]:
    """Invented sentences in which names, verbs and places follow one another."""
    rng = random.Random(seed)
    pick = lambda kind, size: f"{kind}{int(size * rng.random() ** 2)}"
    sentence = lambda: f"the {pick('name', 60)} {pick('verb', 40)} in {pick('place', 50)} ."
    return [" ".join(sentence() for _ in range(rng.randint(1, 6))) for _ in range(n)] + [None, "", "the"]


def hashes_of(tokens: list[str]) -> list[int]:
    return words.block(pa.array(tokens)).word_hashes().view(np.int64).tolist()


@pytest.fixture(scope="module")
def training(spark):
    return spark.createDataFrame(list(enumerate(made_up_texts(300, 1))), "doc_id long, text string").repartition(3).cache()


@pytest.fixture(scope="module")
def lexicon(training):
    return class_model.word_classes(training, class_model.word_counts(training), frequent_words=40).cache()


def test_every_word_has_the_class_its_neighbours_make_likeliest(training, lexicon):
    texts = [(t or "").split() for t in made_up_texts(300, 1)]
    counts = Counter(w for t in texts for w in t)
    names = dict(zip(hashes_of(sorted(counts)), sorted(counts), strict=True))
    found = {names[r.word]: (r["n"], r["class"]) for r in lexicon.collect()}
    assert {w: n for w, (n, _) in found.items()} == counts
    assert all(2 <= c < class_model.CLASSES for _, c in found.values())

    frequent = {names[r.word] for r in class_model.word_counts(training).orderBy(F.desc("n"), "word").limit(40).collect()}
    class_of = lambda w: 0 if w is None else found[w][1] if w in frequent else RARE
    between = np.zeros((class_model.CLASSES,) * 2)
    around: dict[str, Counter] = {w: Counter() for w in counts if w not in frequent}
    for t in texts:
        path = [None, *t, None]
        for a, b in zip(path, path[1:], strict=False):
            between[class_of(a), class_of(b)] += 1
        for a, w, b in zip(path, path[1:], path[2:], strict=False):
            if w in around:
                around[w][class_of(a), class_of(b)] += 1
    into, out, prior = between.sum(axis=0), between.sum(axis=1), 0.1
    room = prior * class_model.CLASSES

    def likelihood(w: str, k: int) -> float:
        each = lambda a, b: math.log((between[a, k] + prior) * (between[k, b] + prior) / ((into[k] + room) * (out[k] + room)))
        return sum(n * each(a, b) for (a, b), n in around[w].items())

    for w in around:
        best = max(likelihood(w, k) for k in range(2, class_model.CLASSES) if into[k])
        assert likelihood(w, found[w][1]) == pytest.approx(best)


def test_exchange_ends_where_no_move_helps():
    rng = np.random.default_rng(3)
    bigrams = rng.integers(0, 9, (14, 14)) * rng.integers(0, 2, (14, 14))
    own = class_model.exchange_classes(bigrams.astype(float), classes=5)

    def likelihood(own: np.ndarray) -> float:
        member = np.eye(5)[own]
        between = member.T @ bigrams @ member
        h = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return h(between) - h(between.sum(axis=0)) - h(between.sum(axis=1))

    assert own[:2].tolist() == [0, 1] and own[2:].min() >= 2
    for u in range(2, 14):
        for k in range(2, 5):
            assert likelihood(np.where(np.arange(14) == u, k, own)) <= likelihood(own) + 1e-6


@pytest.mark.parametrize("common_words", [30, 10**6])
def test_scores_equal_a_word_by_word_version(spark, training, common_words):
    texts = made_up_texts(20, 2) + ["the name1 never seen words in place2 .", "never never"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in class_model.class_model_scores(docs, training, frequent_words=40, common_words=common_words).collect()}

    lexicon = class_model.word_classes(training, class_model.word_counts(training), frequent_words=40).cache()
    common = set(class_model._common(lexicon, common_words).hashes.view(np.int64).tolist())
    assert len(common) <= common_words
    known = {r.word: (r["n"], r["class"]) for r in lexicon.collect()}
    path_of = lambda t: [None, *(hashes_of((t or "").split()) if (t or "").split() else []), None]
    before = lambda w: 0 if w is None else known[w][1] if w in common else RARE
    moves = np.full((class_model.CLASSES,) * 2, 0.1)
    for t in made_up_texts(300, 1):
        for a, b in zip(path_of(t), path_of(t)[1:], strict=False):
            moves[before(a), 0 if b is None else known[b][1]] += 1
    moves[:, RARE] = 0
    moves /= moves.sum(axis=1, keepdims=True)
    size, types, times = Counter(), Counter(), Counter(n for n, _ in known.values())
    for n, k in known.values():
        size[k] += n
        types[k] += 1
    discount = min(max(times[1] / max(times[1] + 2 * times[2], 1), 0.1), 0.9)
    room = [0 if k == 0 else discount * types[k] / size[k] if size[k] else 1 for k in range(class_model.CLASSES)]
    others = max(times[1] ** 2 / (2 * max(times[2], 1)), len(known))

    def chance(a: int | None, b: int | None) -> float:
        if b is None:
            return moves[before(a), 0]
        if b not in known:
            return float(moves[before(a)] @ room) / others
        n, k = known[b]
        return moves[before(a), k] * (n - discount) / size[k]

    for i, t in enumerate(texts):
        path = path_of(t)
        assert found[i].score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(path, path[1:], strict=False)))
    # All words and the end together, with the unseen ones, have probability 1 after any word.
    for a in [None, *list(known)[:5]]:
        total = chance(a, None) + sum(chance(a, b) for b in known) + others * chance(a, -1)
        assert total == pytest.approx(1)


def test_invented_words_score_below_real_text(spark, training):
    real = made_up_texts(30, 4)[:30]
    invented = [" ".join(f"{w[::-1]}q{i}" for w in t.split()) for i, t in enumerate(real)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(real + invented)], "doc_id long, text string")
    score = {r.doc_id: r.score / r.n_tokens for r in class_model.class_model_scores(docs, training).collect()}
    assert all(score[i] > score[i + 30] for i in range(30))
