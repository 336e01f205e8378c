"""Language identification with a byte-level recurrent network.

Each text is split into windows, and the network's per-byte language probabilities are averaged over
the document. Only training uses a sample; prediction reads every byte and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm import arrays, gru
from tallyguard.llm.tasks import Columns, map_text_batches
from tallyguard.llm.words import select_texts
from tallyguard.operators.lookup import lookup_join
from tallyguard.sources.scratch import scratch_space

UNDETERMINED = "und"
WINDOW_BYTES = 96

_LETTER = r"\p{L}"
_EXCERPT_BYTES = 8 * WINDOW_BYTES
_WINDOW_BATCH_SIZE = 1000


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language labels and the trained network, which is None if there was no training data."""

    languages: tuple[str, ...]
    network: gru.ByteGru | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return language probabilities averaged over each text's bytes, or 0 for an empty text."""
        windows, counts = _split_into_windows(texts)
        sums = np.zeros((len(windows), len(self.languages)))
        for start in range(0, len(windows) if self.network else 0, _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            byte_probs = self.network.probabilities(windows[batch])
            byte_probs *= np.ascontiguousarray(
                windows[batch].T != gru.PADDING, np.float32
            )[:, None]
            sums[batch] = byte_probs.sum(0).T
        pooled = arrays.row_sums(sums, arrays.lengths_to_offsets(counts))
        return pooled / np.maximum(pooled.sum(1, keepdims=True), 0.5)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return padded, fixed-length byte windows and the window count per text."""
    data, offsets = arrays.get_binary_buffers(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW_BYTES)
    remaining_bytes = np.repeat(lengths, counts) - WINDOW_BYTES * arrays.concat_ranges(
        0, counts
    )
    windows = np.full((counts.sum(), WINDOW_BYTES), gru.PADDING, np.uint8)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return windows, counts


def train_identifier(
    labelled: DataFrame,
    *,
    per_language: int = 1000,
    max_examples: int = 50_000,
    hidden: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Args:
        per_language: Approximate number of documents to sample per language. Each contributes one
            excerpt of up to 768 bytes from a random offset.
        max_examples: Maximum total sample size, since training runs in memory.
        hidden: Hidden units per direction. Increase this and ``steps`` for more than a few
            languages.
    """
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    max_offset = F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0))
    start = F.pmod(row_hash, max_offset + 1).cast("int") + 1
    excerpts = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select(
        "lang",
        row_hash.alias("draw"),
        F.substring(F.col("text").cast("binary"), start, _EXCERPT_BYTES).alias(
            "excerpt"
        ),
    )
    with scratch_space(labelled.sparkSession, "language-sizes") as scratch:
        lang_counts = scratch.keep(labelled.groupBy("lang").count())
        # Scaling the hash by the language's row count approximates its rank in a random ordering.
        rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
        candidates = lookup_join(excerpts, lang_counts, "lang", salt_by="draw").filter(
            rank <= per_language
        )
        sample = candidates.orderBy(rank, "lang").limit(max_examples).collect()
    if not sample:
        return LanguageIdentifier((UNDETERMINED,), None)
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), False, True
    )
    windows, counts = _split_into_windows(
        pa.array([row.excerpt for row in sample], pa.binary())
    )
    network = gru.train(
        windows, np.repeat(labels, counts), hidden=hidden, steps=steps, seed=seed
    )
    return LanguageIdentifier(tuple(languages), network)


def _predict(
    df: DataFrame, identifier: LanguageIdentifier, passthrough_col: str
) -> DataFrame:
    """Return ``passthrough_col``, ``lang_pred`` and ``score`` for each row."""
    model = df.sparkSession.sparkContext.broadcast(identifier)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        probs = model.value.probabilities(batch["text"])
        predictions = np.array(model.value.languages, object)[probs.argmax(1)]
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        return {
            passthrough_col: batch[passthrough_col],
            "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
            "score": probs.max(1) * has_letter,
        }

    schema = (
        f"{df.select(passthrough_col).schema.toDDL()}, lang_pred string, score double"
    )
    return map_text_batches(
        df.withColumn("has_letter", F.col("text").rlike(_LETTER)), predict_batch, schema
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every row, including duplicates.

    Each row is scored independently on its full text. Texts that are null, empty or contain no
    letters get ``und`` with score 0, as do all texts if there was no training data. Ties resolve
    to the language that sorts first. Empty input returns no rows.
    """
    return _predict(select_texts(documents), identifier, "doc_id")


def filter_by_language(
    documents: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose text is in one of the model's languages, preserving all columns.

    Without training data no language can be ruled out, so only texts with no letters are dropped.
    """
    if identifier.network is None:
        return documents.filter(F.col("text").rlike(_LETTER))
    rows = documents.filter(F.col("text").isNotNull()).select(
        F.struct("*").alias("row"), "text"
    )
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return _predict(rows, identifier, "row").filter(is_accepted).select("row.*")
