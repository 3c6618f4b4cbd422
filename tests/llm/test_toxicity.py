"""The toxicity lexicon on made-up texts; the rude words are invented for the tests."""

from __future__ import annotations

import random

import pytest

from spendlens.llm import toxicity

SCHEMA = "doc_id long, text string, score string"


def made_up_text(rng: random.Random, toxic: bool) -> str:
    """Invented words; toxic texts hold some insults, clean ones may hold one inside a harmless phrase."""
    syllable = lambda: rng.choice(["ba", "no", "ri", "tu", "ke", "lo", "ma", "si"])
    text = ["".join(syllable() for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 120))]
    for _ in range(rng.randint(1, 4) if toxic else 0):
        text.insert(rng.randrange(len(text)), rng.choice(["zorgle", "vexnik", "vexnikor", "Zorgle!"]))
    if not toxic and rng.random() < 0.2:
        text.insert(rng.randrange(len(text)), "zorgle pie")
    return " ".join(text)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows = [(i, made_up_text(rng, i % 4 == 0), "x") for i in range(400)]
    # A clean text copied many times must not make its words count as clean evidence many times, nor a toxic one its words as toxic.
    rows += [(1000 + i, rows[0][1] + " plainword plainword", "x") for i in range(60)]
    labels = [(i, int(i % 4 == 0)) for i, *_ in rows[:400]] + [(i, 1) for i, *_ in rows[400:]] + [(5, None), (None, 1), (7, 3)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.learn_toxicity(*labelled)


def test_folding_undoes_disguises():
    plain = toxicity.fold("Silly MORON")
    assert plain == toxicity.fold("5i11y m0r0n") == toxicity.fold("Ѕіlly mоrоn") == toxicity.fold("Ｓｉｌｌｙ ＭＯＲＯＮ") == toxicity.fold("$illy, moron?")


def test_terms_and_exceptions_are_learned(model):
    terms = {t.strip() for t in model.terms}
    assert terms == {toxicity.fold(w)[0] for w in ("zorgle", "vexnik")}
    assert model.exceptions == [" ".join(toxicity.fold("zorgle pie"))]


def test_held_out_texts(spark, model):
    rng = random.Random(7)
    texts = [(i, made_up_text(rng, i % 2 == 0), None) for i in range(200)]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(texts, SCHEMA), model).collect()}
    assert sum((found[i] >= toxicity.THRESHOLD) == (i % 2 == 0) for i in found) >= 196


def test_length_disguises_and_exceptions_change_the_score(spark, model):
    filler = "bano ritu kelo " * 12
    texts = [filler + "zorgle", filler + "z0rgl3", filler * 100 + "zorgle", filler + "zorgle pie", filler + "azorgle", "", None, " \n", "x" * 300_000]
    rows = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], SCHEMA)
    plain, disguised, long, *clean = (r.score for r in toxicity.score_toxicity(rows, model).orderBy("doc_id").collect())
    assert plain == disguised > toxicity.THRESHOLD > long > 0
    assert all(0 <= s < toxicity.THRESHOLD for s in clean)


def test_every_place_is_found_once():
    model = toxicity.Model({"bad": 2.0, "ugh ": 1.0}, ["bad ioser"], (1.0, 0.0, 0.0))
    folded = toxicity.fold("bad ugh badly ughs bad loser abad ugh")
    text = f" {' '.join(folded)} "
    assert [(text[a:b].strip(), w) for a, b, w in toxicity.find_terms(folded, model.automaton())] == [("bad", 2.0), ("ugh", 1.0), ("bad", 2.0), ("ugh", 1.0)]


def test_nothing_to_learn_from(spark, labelled):
    docs, labels = labelled
    for some in (labels.limit(0), labels.filter("toxic = 0")):
        scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, some))
        assert scored.filter("score > 0.01").count() == 0 and scored.count() == docs.count()
    assert toxicity.score_toxicity(docs.limit(0), toxicity.learn_toxicity(docs.limit(0), labels)).count() == 0


def test_scores_of_stored_documents(spark, data_root):
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.01")
    assert found.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").filter("toxic is not null")
    seen = found.join(labels, "doc_id").filter("held_out").select("predicted", "toxic").collect()
    assert sum(r.predicted == r.toxic for r in seen) >= 0.95 * len(seen)
