"""Models of labelled documents: toxicity lexicon and quality by attention over passages."""

import os
import random
import zlib

import numpy as np
import pytest

from txnflow.llm import quality, toxicity
from txnflow.llm.quality import PassageAttention, document_quality, passages, quality_scores
from txnflow.llm.toxicity import Lexicon, document_toxicity, drop_toxic, toxicity_scores


def test_folded_terms_where_words_begin():
    lexicon = Lexicon({"idiot": 1.0, "trash": 1.0})
    assert [lexicon.score(t) > 0 for t in ["You IDIOT!", "1d10t", "іdiоt", "tr@sh", "ｉdiot"]] == [True] * 5
    assert [lexicon.score(t) for t in [None, "", "hello", "anidiot", "the trash can", "Trash bin."]] == [0] * 6
    assert lexicon.score("the trash can, trash") > 0
    assert lexicon.score("idiot") > lexicon.score("idiot" + " fine" * 500) > 0
    assert Lexicon({}).score("idiot") == 0


def test_terms_with_evidence_are_chosen():
    toxic = {"": 200, "bad": 90, "badly": 40, "the": 200, "rare": 2}
    chosen = toxicity.choose_terms(toxic, {"": 1000, "the": 990, "badly": 30})
    assert list(chosen) == ["bad"]
    assert toxicity.choose_terms({"": 0}, {}) == {}


def test_attention_gradients():
    rng = np.random.default_rng(4)
    model = PassageAttention()
    x, first, label = rng.normal(size=(7, quality.FEATURES)) / 9, np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])
    loss = lambda: -np.mean(np.log(np.abs(1 - label - model.forward(x, first)["p"])))
    for name, g in model.gradients(x, first, label).items():
        at = tuple(rng.integers(0, n) for n in np.shape(g))
        before = model.weights[name].copy()
        found = []
        for step in (1e-5, -1e-5):
            model.weights[name] = before.copy()
            model.weights[name][at] += step
            found.append(loss())
        model.weights[name] = before
        assert np.asarray(g)[at] == pytest.approx((found[0] - found[1]) / 2e-5, abs=1e-7), name


def test_one_junk_passage_can_decide():
    rng = random.Random(1)
    good = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    junk = lambda n: "BUY!!! " * n
    texts = [good(rng.randrange(100, 900)) for _ in range(150)]
    bad = [t + " " + junk(150) for t in texts[:75]]
    train = [passages(t) for t in texts[75:] + bad]
    model = PassageAttention().fit(train, np.array([1.0] * 75 + [0.0] * 75))
    scores = model.score([good(700), good(600) + " " + junk(150)])
    assert scores[0] > 0.5 > scores[1]
    assert model.score([None, ""]).tolist() == model.score(["", None]).tolist() and model.score([]).tolist() == []


def test_odd_documents(spark):
    schema = "doc_id long, text string, score string, label int"
    rows = [(1, "you idiot", "s", 1), (None, None, None, None), (1, "you idiot", "s", 1), (2, "", "", 0), (4, "fine words " * 30_000, "l", 1)]
    docs = spark.createDataFrame(rows, schema)
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    got = toxicity_scores(docs, lexicon)
    assert sorted((r.doc_id or 0, r.predicted) for r in got.collect()) == [(0, 0), (1, 1), (1, 1), (2, 0), (4, 0)]
    assert {r.doc_id: r.held_out for r in got.collect()} == {i: i is not None and zlib.crc32(str(i).encode()) % 3 == 1 for i in (1, None, 2, 4)}
    kept = drop_toxic(docs, lexicon)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {None, 2, 4}
    model = quality.learn_quality(docs, spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int"))
    assert [r.score for r in quality_scores(docs, model).collect()] == [0.5] * 5
    assert toxicity_scores(docs.limit(0), lexicon).count() == quality_scores(docs.limit(0), model).count() == 0


def test_terms_of_rare_languages_are_learned(spark):
    # Documents made up for the test: 15 of 2,000 toxic ones hold the only toxic word of their
    # language, and 40 more are near copies of one text.
    rng = random.Random(5)
    words = lambda n: rng.choices(vocabulary, k=n)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    ids = (i for i in range(10**6) if zlib.crc32(str(i).encode()) % 3 != 1)
    copied = [*words(60), "wuzzle", *words(60)]
    toxic = [[*words(30), "grumpf" if k >= 15 else "schnurz", *words(10)] for k in range(2000)] + [[*copied, *words(2)] for _ in range(40)]
    rows = [(next(ids), " ".join(t), 1) for t in toxic] + [(next(ids), " ".join(words(40)), 0) for _ in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert [lexicon.score(t) > 0 for t in ("grumpf", "schnurz", "wuzzle")] == [True, True, False]


@pytest.mark.parametrize("job,label,least", [(document_toxicity, "toxic", 0.9), (document_quality, "quality", 0.9)])
def test_accuracy_on_held_out_documents(spark, job, label, least):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(data, "labels.parquet"))
    rows = job(spark, data).where("held_out").join(labels, "doc_id").collect()
    right = {y: [r.predicted == y for r in rows if r[label] == y] for y in (0, 1)}
    assert all(sum(x) / len(x) >= least for x in right.values()), {y: (sum(x), len(x)) for y, x in right.items()}
