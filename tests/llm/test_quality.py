"""Document quality: held-out accuracy, the fit against plain formulas, odd rows. All texts are made up."""

import random

import numpy as np
import pytest

from tidemark.llm import quality

DOCS = "doc_id bigint, text string, score string, _stats int"


def prose(rng, n):
    words = [rng.choice(["the", "a", "harbour", "boats", "of", "morning", "sails", "and"]) for _ in range(n)]
    return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, n, 9)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    good = [prose(rng, rng.randrange(5, 300)) for _ in range(120)]
    bad = [" ".join(w + rng.choice(["$$$", "%%", "!!"]) for w in prose(rng, 60).split()) for _ in range(40)]
    return [(t, 1) for t in good] + [(t, 0) for t in bad]


def test_held_out_documents_are_told_apart(spark, texts):
    odd = [None, "", " \n ", "½", "word " * 200_000]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate([t for t, _ in texts] + odd)], DOCS)
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts) if i % 4] + [(3, 7), (5, None), (9999, 1)],
                                   "doc_id bigint, quality int")
    got = {r.doc_id: r.score for r in quality.rate(docs, labels).collect()}
    assert len(got) == len(texts) + len(odd) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.3) == y for i, (_, y) in enumerate(texts) if i % 4 == 0)
    assert got[len(texts)] == got[len(texts) + 1]
    assert quality.rate(docs, labels).columns == ["doc_id", "_stats", "score"]


def test_labels_that_are_missing_or_all_alike(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts[:5])], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id bigint, quality int")
    assert {r.score for r in quality.rate(docs, labels).collect()} == {0.0}
    assert {r.score for r in quality.rate(docs, labels.where("false")).collect()} == {0.5}
    assert quality.rate(docs.where("false"), labels).count() == 0


def test_scores_are_those_of_the_plain_densities():
    rng = np.random.default_rng(0)
    rows = [rng.normal(size=(50, 3)) @ rng.normal(size=(3, 3)) + k for k in (0, 1)]
    model = quality.Discriminant.fit(np.array([50.0, 50.0]), np.stack([r.sum(0) for r in rows]),
                                     np.stack([r.T @ r for r in rows]), 0.0, 0.0, 0.0)
    asked = rng.normal(size=(20, 3))

    def density(x, r):
        cov, away = np.cov(r.T, bias=True), x - r.mean(0)
        return np.exp(-0.5 * away @ np.linalg.inv(cov) @ away) / np.sqrt(np.linalg.det(cov))

    plain = [density(x, rows[1]) / (density(x, rows[0]) + density(x, rows[1])) for x in asked]
    assert np.allclose(model.score(asked), plain)
