"""Document scoring with a log-bilinear language model trained on the corpus.

Each text is tokenised into words plus an end-of-text token. The network predicts a symbol:
end-of-text, a frequent word, or a suffix bucket of rarer words. Within a bucket, word probabilities
use add-one smoothed corpus counts, and unseen words share one extra count, so the result is a
normalised probability.

Word counting and training use every token. A bounded number of the most common words' counts is
broadcast; the rest of the vocabulary, which grows with the corpus, is looked up with a join.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm import arrays
from tallyguard.llm.log_bilinear import LogBilinear, Trainer
from tallyguard.llm.tasks import (
    Batches,
    Columns,
    map_text_batches,
    sum_over_partitions,
    rebatch_by_text_size,
)
from tallyguard.llm.words import Words, select_texts
from tallyguard.operators.lookup import lookup_join
from tallyguard.sources.scratch import materialize, scratch_space

# Symbol IDs are ordered: suffix buckets, end-of-text, then frequent words.
NUM_SUFFIX_BUCKETS = 509
END_SYMBOL = NUM_SUFFIX_BUCKETS

_MAX_COMMON_WORD_LENGTH = 64
_WORD_COUNT_BATCH_BYTES = 8 << 20
_PARTIAL_SCORES_SCHEMA = """doc_id long, n_tokens long, n_common long, log_counts double,
    model_score double, rare array<string>"""


def _encode_words(words: Words, ranks: np.ndarray, n_frequent: int) -> np.ndarray:
    """Map each word to its symbol ID, given its frequency rank."""
    last_indices = words.starts + words.lengths - 1
    suffixes = (
        words.data[last_indices]
        + 256 * (words.lengths > 1) * words.data[last_indices - 1]
    )
    return np.where(
        ranks < n_frequent, END_SYMBOL + 1 + ranks, suffixes % NUM_SUFFIX_BUCKETS
    )


def _lookup_ranks(words: pa.Array, ranked_words: pa.Array) -> np.ndarray:
    """Return each word's index in ``ranked_words``, or ``len(ranked_words)`` if it is missing."""
    return pc.index_in(words, ranked_words).fill_null(len(ranked_words)).to_numpy()


def _build_trigrams(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return one column per token: the two preceding symbols, then the token itself.

    The start of each text is padded with ``END_SYMBOL``.
    """
    offsets = arrays.lengths_to_offsets(counts + 2)
    padded = np.full(offsets[-1] + 2, END_SYMBOL, np.uint16)
    padded[arrays.concat_ranges(offsets[:-1] + 2, counts)] = symbols
    starts = arrays.concat_ranges(offsets[:-1], counts + 1)
    return np.stack([padded[step:].take(starts) for step in range(3)])


@dataclass(frozen=True)
class _Scorer:
    """The part of the model that is broadcast to executors."""

    common_words: pa.Array
    common_counts: np.ndarray
    symbol_mass: np.ndarray
    network: LogBilinear
    normalisers: np.ndarray

    def score(self, batch: pa.RecordBatch) -> Columns:
        """Compute partial scores for each text, excluding the counts of its ``rare`` words."""
        words = Words.between_spaces(batch["text"])
        strings = words.strings()
        ranks = _lookup_ranks(strings, self.common_words)
        symbols = _encode_words(words, ranks, self.network.symbols - END_SYMBOL - 1)
        log_probs = self.network.log_probabilities(
            _build_trigrams(symbols, words.counts), self.normalisers
        )
        symbol_scores = arrays.row_sums(
            log_probs, arrays.lengths_to_offsets(words.counts + 1)
        ) / math.log(10)
        log_masses = arrays.row_sums(np.log10(self.symbol_mass)[symbols], words.offsets)
        log_counts = np.log10(np.append(self.common_counts, 0) + 1)[ranks]
        rare_indices = np.flatnonzero(ranks == len(self.common_words))
        rare_offsets = np.searchsorted(rare_indices, words.offsets).astype(np.int32)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": words.counts + 1,
            "n_common": words.counts - np.diff(rare_offsets),
            "log_counts": arrays.row_sums(log_counts, words.offsets),
            "model_score": symbol_scores - log_masses,
            "rare": pa.ListArray.from_arrays(rare_offsets, strings.take(rare_indices)),
        }


@dataclass(frozen=True)
class LanguageModel:
    """The materialised ``word, count`` table, training corpus statistics, and the scorer."""

    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int
    scorer: _Scorer


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts = Words.between_spaces(batch["text"]).strings().value_counts()
        return {"word": counts.field("values"), "count": counts.field("counts")}

    partial_counts = map_text_batches(
        texts.select("text"),
        count_batch,
        "word string, count long",
        _WORD_COUNT_BATCH_BYTES,
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _most_frequent_words(
    word_counts: DataFrame, histogram: np.ndarray, limit: int
) -> pa.Table:
    """Return up to ``limit`` words by descending count, applying a count cutoff before sorting."""
    top_bins = histogram[np.cumsum(histogram[:, 1]) - histogram[:, 1] < limit]
    min_count = int(top_bins[-1, 0]) if len(top_bins) else 0
    is_short = F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    eligible = word_counts.filter((F.col("count") >= min_count) & is_short)
    return eligible.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def _symbol_counts(word_counts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Count the training tokens and distinct words that map to each symbol."""
    n_symbols = END_SYMBOL + 1 + len(vocabulary)

    def count_partition(batches: Batches) -> np.ndarray:
        totals = np.zeros((2, n_symbols))
        for batch in batches:
            words = Words.between_spaces(batch["word"])
            symbols = _encode_words(
                words, _lookup_ranks(batch["word"], vocabulary), len(vocabulary)
            )
            totals += [
                np.bincount(symbols, weights, n_symbols)
                for weights in (batch["count"], None)
            ]
        return totals

    return sum_over_partitions(word_counts, count_partition, (2, n_symbols))


def _train_and_average(
    texts: DataFrame,
    state: np.ndarray,
    vocabulary: pa.Array,
    unigram: np.ndarray,
    seed: list[int],
) -> np.ndarray:
    """Train a model on each partition and average the results, weighted by token count.

    ``state`` stacks the weights and their sums of squared gradients.
    """

    def train_partition(batches: Batches) -> np.ndarray:
        trainer = Trainer(*state, unigram, [*seed, TaskContext.get().partitionId()])
        for batch in rebatch_by_text_size(batches):
            words = Words.between_spaces(batch["text"])
            symbols = _encode_words(
                words, _lookup_ranks(words.strings(), vocabulary), len(vocabulary)
            )
            trainer.learn(_build_trigrams(symbols, words.counts))
        return (
            np.append([trainer.model.weights, trainer.squares], 1.0) * trainer.examples
        )

    total = sum_over_partitions(
        texts.select("text"), train_partition, (state.size + 1,)
    )
    return (
        (total[:-1] / total[-1]).astype(np.float32).reshape(state.shape)
        if total[-1]
        else state
    )


def train_language_model(
    documents: DataFrame,
    *,
    frequent_words: int = 2048,
    dimensions: int = 16,
    averagings: int = 3,
    common_words: int = 250_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on all texts for one epoch. Empty input yields a uniform distribution over symbols.

    Args:
        frequent_words: Number of words with a dedicated symbol, at most 8,000. Each task holds one
            normaliser per pair of symbols.
        averagings: Number of model averaging rounds. Each round trains on a different shard of
            the documents.
        common_words: Number of word counts to broadcast instead of joining. Does not affect scores.
    """
    if frequent_words > min(common_words, 8000):
        raise ValueError(
            "There can be at most 8,000 frequent words, and no more than common ones"
        )
    texts = select_texts(documents)
    n_documents = texts.count()
    word_counts = materialize(_count_words(texts), "word-counts")
    # Safe to collect: N tokens produce fewer than sqrt(2 N) distinct word counts.
    by_count = word_counts.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = np.column_stack(by_count.sort_by([("count", "descending")]).columns)
    top_words = _most_frequent_words(word_counts, histogram, common_words)
    ranked_words = top_words["word"].combine_chunks()
    vocabulary = pa.array(ranked_words[:frequent_words].to_pylist(), pa.string())

    token_counts, distinct_counts = _symbol_counts(word_counts, vocabulary)
    token_counts[END_SYMBOL] = n_documents
    unigram = (token_counts + 1) / (token_counts + 1).sum()
    weights = LogBilinear.from_unigram(unigram, dimensions, seed).weights
    state = np.stack([weights, np.ones_like(weights)])
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, int(token_counts.sum() // averagings // (16 * state.size))
    )
    for shard_id in range(averagings):
        shard = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(averagings)) == shard_id
        )
        state = _train_and_average(
            shard.coalesce(n_partitions), state, vocabulary, unigram, [seed, shard_id]
        )

    network = LogBilinear(state[0])
    symbol_mass = (
        token_counts + distinct_counts + (np.arange(network.symbols) <= END_SYMBOL)
    )
    scorer = _Scorer(
        ranked_words,
        top_words["count"].to_numpy(),
        symbol_mass,
        network,
        network.log_normalisers(),
    )
    n_tokens = int(histogram.prod(1).sum()) + n_documents
    n_distinct = int(histogram[:, 1].sum()) + bool(n_documents)
    return LanguageModel(word_counts, n_documents, n_tokens, n_distinct, scorer)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity`` per row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is that of an
    add-one smoothed unigram baseline. ``n_known`` counts the tokens seen in training. A null or
    empty text is a single end-of-text token. Duplicate rows are preserved, and identical texts get
    identical scores. Empty input returns no rows.
    """
    spark = documents.sparkSession
    scorer = spark.sparkContext.broadcast(model.scorer)
    scored = map_text_batches(
        select_texts(documents),
        lambda batch: scorer.value.score(batch),
        _PARTIAL_SCORES_SCHEMA,
        _WORD_COUNT_BATCH_BYTES,
    )
    with scratch_space(spark, "scores") as scratch:
        partial_scores = scratch.keep(
            scored.withColumn("row", F.monotonically_increasing_id())
        )
        rare_words = partial_scores.select("row", F.explode("rare").alias("word"))
        # Cast to decimal so the sum does not depend on row order.
        log_count = F.log10(F.col("count") + 1).cast("decimal(14,12)")
        rare_stats = (
            lookup_join(
                rare_words, model.word_counts, "word", salt_by="row", how="inner"
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(log_count).cast("double").alias("log_rare"),
            )
        )
        n_tokens = F.col("n_tokens")
        log_rare = F.coalesce("log_rare", F.lit(0.0))
        n_known = (
            F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + min(model.documents, 1)
        )
        numerators = F.col("log_counts") + log_rare + math.log10(model.documents + 1)
        base_score = numerators - n_tokens * math.log10(
            model.tokens + model.distinct_tokens + 1
        )
        score = F.col("model_score") + F.col("log_counts") + log_rare
        report = partial_scores.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
        )
        return materialize(report, "scores")
