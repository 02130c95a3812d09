import random

import numpy as np
import pytest

from tessera.llm.additive_model import fit
from tessera.llm.quality import keep_good, quality_scores, train_quality_model


def test_model_learns_single_features_and_pairs():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 4))
    x[::50, 2] = np.nan
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0)).astype(float)  # only the pair tells
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


@pytest.mark.parametrize("labels", [[], [1.0, 1.0, 1.0]])
def test_model_without_both_classes_scores_their_share(labels):
    score = fit(np.zeros((len(labels), 2)), np.array(labels)).score(np.zeros((1, 2)))[0]
    assert score == pytest.approx((sum(labels) + 0.5) / (len(labels) + 1))


def test_held_out_documents_are_told_apart(spark, odd_docs):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    prose = lambda: ". ".join(" ".join(word() for _ in range(12)).capitalize() for _ in range(8))
    junk = lambda: " ".join(word().upper() + "!!" for _ in range(80))
    docs = spark.createDataFrame([(i, prose() if i % 3 else junk()) for i in range(300)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(1, None), (None, 1)], "doc_id int, quality int")
    model = train_quality_model(docs, labels)
    assert {r.doc_id for r in keep_good(docs, model).collect()} == {i for i in range(300) if i % 3}
    scores = [r.score for r in quality_scores(odd_docs, model, ["doc_id"]).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert keep_good(odd_docs, model).columns == odd_docs.columns
