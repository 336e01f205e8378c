"""Test the language model with brute-force counts, gradient checks and held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyguard.llm.language_model import score_documents, train_language_model
from tallyguard.llm.log_bilinear import LogBilinear
from tallyguard.llm.queries import language_model_scores, read_documents
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, tokenize


@pytest.fixture
def network():
    return LogBilinear(np.random.default_rng(0).normal(0, 0.7, (2 * 9 + 2, 5)))


def test_probabilities_sum_to_one_in_every_context(network):
    trigrams = np.indices((9, 9, 9)).reshape(3, -1)
    probabilities = np.exp(
        network.log_probabilities(trigrams, network.log_normalisers())
    )
    assert probabilities.reshape(81, 9).sum(1) == pytest.approx(np.ones(81))


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    trigrams = rng.integers(0, 9, (3, 8))
    noise = rng.integers(0, 9, (2, 3))
    log_noise = rng.normal(size=9)
    step = rng.normal(0, 1e-6, network.weights.shape)

    def loss(weights):
        def log_odds(targets):
            examples = np.vstack([trigrams[:2], targets])
            scores = LogBilinear(weights).log_probabilities(examples, np.zeros((9, 9)))
            return scores - log_noise[targets]

        noise_loss = sum(
            np.logaddexp(0, log_odds(np.repeat(samples, 4))).sum()
            for samples in noise.T
        )
        return np.logaddexp(0, -log_odds(trigrams[2])).sum() + noise_loss

    finite_difference = (
        loss(network.weights + step) - loss(network.weights - step)
    ) / 2
    gradient = network.gradient(trigrams, noise, log_noise)
    assert finite_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_counts_and_base_scores(spark, corpus_dir, corpus_rows):
    tokens = {
        doc_id: [*tokenize(row["text"]), None] for doc_id, row in corpus_rows.items()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens}
    counts = Counter(
        token for doc_id in tokens if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    ]
    rows = language_model_scores(spark, corpus_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, medium_dir):
    rows = language_model_scores(spark, medium_dir).filter("held_out").collect()
    gain = sum(row.score - row.base_score for row in rows) / sum(
        row.n_tokens for row in rows
    )
    assert gain > 0.2 and np.mean([row.score > row.base_score for row in rows]) > 0.9


def test_joined_and_in_memory_counts_give_same_scores(spark, small_dir, no_broadcast):
    corpus_df = read_documents(spark, small_dir)
    models = [
        train_language_model(
            corpus_df, frequent_words=20, common_words=num_words, averagings=1
        )
        for num_words in (20, 100_000)
    ]
    joined, in_memory = (
        score_documents(corpus_df.union(corpus_df), model).collect() for model in models
    )
    assert_same_rows(joined, in_memory)
    assert len(joined) == 2 * len(set(joined))


def test_empty_training_set(spark, empty_corpus_dir):
    model = train_language_model(read_documents(spark, empty_corpus_dir), averagings=1)
    rows = score_documents(
        documents(spark, [None, "a b"], doc_id=[None, 1]), model
    ).collect()
    assert sorted(row[1:5] for row in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert (
        score_documents(read_documents(spark, empty_corpus_dir), model).collect() == []
    )
