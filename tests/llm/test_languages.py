"""Language labels against a plain Viterbi search, with texts without letters and with many languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clinilake.llm import languages
from clinilake.llm.languages import Model, label_words, words_of


def plain_labels(scores: np.ndarray, penalty: float) -> list[int]:
    """The best labels of one text, word by word."""
    best, paths = scores[0].tolist(), [[i] for i in range(scores.shape[1])]
    for row in scores[1:]:
        top = max(range(len(best)), key=best.__getitem__)
        moved = [(best[top] - penalty, paths[top]) if best[i] < best[top] - penalty else (best[i], paths[i]) for i in range(len(best))]
        best, paths = [b + s for (b, _), s in zip(moved, row)], [[*p, i] for i, (_, p) in enumerate(moved)]
    return paths[max(range(len(best)), key=best.__getitem__)]


@pytest.mark.parametrize("n_languages", [3, 200])
def test_labels_equal_a_plain_search(n_languages, monkeypatch):
    monkeypatch.setattr(languages, "SCORES_AT_ONCE", 5_000)
    pick, chance = random.Random(1), np.random.default_rng(1)
    model = Model([f"l{i:03}" for i in range(n_languages)], chance.normal(size=(languages.TRIGRAM_BUCKETS, n_languages)) * 3, np.ones((languages.N_SCRIPTS, n_languages), bool))
    texts = [" ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 9))) for _ in range(pick.randint(1, 40))) for _ in range(30)]
    words = words_of(texts)
    labels = label_words(model, words, 4.0)
    scores = np.add.reduceat(model.scores[words.trigrams], words.bounds[:-1])
    for i in range(len(texts)):
        own = words.text == i
        assert labels[own].tolist() == plain_labels(scores[own], 4.0)


def test_texts_without_a_letter(spark):
    learned = spark.createDataFrame([("the cat and the dog", "en"), ("बिल्ली और कुत्ता", "hi")], "text string, lang string")
    texts = ["3 × 4 = 12 ÷ 1", "١٢٣", "१२३", "😀 !", None, "", "the dog", "और कुत्ता १२"]
    rows = [(t, 1, "clash") for t in texts]
    found = languages.predict(spark.createDataFrame(rows, "text string, doc_id long, score string"), languages.train(learned), "text", "score")
    assert found.columns == ["text", "lang_pred", "score"]
    assert {r.text: r.lang_pred for r in found.collect()} == {t: "und" for t in texts[:6]} | {"the dog": "en", "और कुत्ता १२": "hi"}
