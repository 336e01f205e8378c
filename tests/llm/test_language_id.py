"""Test the GRU language identifier with gradient checks and held-out documents."""

import numpy as np
import pytest

from tallyguard.llm import gru
from tallyguard.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_identifier,
)
from tallyguard.llm.queries import document_languages
from tests.llm.corpus import documents


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.ByteGru(
        *(array.astype(float) for array in gru.ByteGru.random(3, 4, rng))
    )
    windows = rng.integers(0, 6, (5, 7), np.uint8)
    labels = np.array([0, 1, 2, 1, 0])
    windows[0, 4:] = gru.PADDING

    def loss(model):
        label_probs = model.probabilities(windows)[:, labels, np.arange(5)]
        return -np.log(label_probs[windows.T != gru.PADDING]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        model_plus, model_minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (loss(model_plus) - loss(model_minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_held_out_accuracy(spark, corpus_dir, corpus_rows):
    rows = document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(corpus_rows)
    is_correct = []
    for row in rows:
        document = corpus_rows[row.doc_id]
        assert 0 <= row.score <= 1
        assert (row.lang_pred != "und") == any(map(str.isalpha, document["text"] or ""))
        if row.held_out and document["lang"]:
            is_correct.append(row.lang_pred == document["lang"])
    assert len(is_correct) > 40 and np.mean(is_correct) > 0.95


def test_prediction_uses_full_text(spark):
    train_df = documents(
        spark, ["ab ba " * 99, "xy yx " * 99, "12", "q"], lang=[*"axn", None]
    )
    identifier = train_identifier(train_df, steps=40)
    assert identifier.languages == ("a", "x")
    mixed_text = "ab ba " * 1000 + "xy yx " * 3000
    corpus_df = documents(
        spark, [mixed_text, mixed_text, "1 2", None], doc_id=[1, 1, None, 3]
    )
    predictions = sorted(
        row[1:] for row in identify_languages(corpus_df, identifier).collect()
    )
    assert (
        predictions == [("und", 0.0)] * 2 + [("x", pytest.approx(0.75, abs=0.03))] * 2
    )
    assert (
        filter_by_language(corpus_df, identifier).collect() == corpus_df.collect()[:2]
    )


def test_empty_training_set(spark, empty_corpus_dir):
    corpus_df = documents(spark, ["some text", ""])
    identifier = train_identifier(corpus_df)
    assert (
        filter_by_language(corpus_df, identifier).collect() == corpus_df.collect()[:1]
    )
    predictions = identify_languages(corpus_df, identifier).collect()
    assert sorted(predictions) == [(0, "und", 0.0), (1, "und", 0.0)]
    assert document_languages(spark, empty_corpus_dir).collect() == []
