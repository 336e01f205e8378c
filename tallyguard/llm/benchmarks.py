"""Benchmark items encoded for contamination search, and the checks that verify a match."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm import arrays
from tallyguard.llm.words import Words, text_or_empty

PASSAGE_WORDS, SECTION_WORDS = 32, 64
# Shorter word sequences can match by chance, so they are not evidence of contamination.
MIN_ITEM_WORDS = 5
# An item without an answer is treated as a completion task, with its last words as the answer.
_SUFFIX_WORDS = 5

# Term id for out-of-vocabulary words.
UNKNOWN = -1


class Spans(NamedTuple):
    """Word ranges in a flat array. ``owner`` is the index of each one's parent span or text."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def whole(cls, offsets: np.ndarray) -> "Spans":
        """Create one span covering each text."""
        return cls(np.arange(len(offsets) - 1), offsets[:-1], np.diff(offsets))

    def cut(self, max_words: int) -> "Spans":
        """Split each span evenly into the fewest chunks of at most ``max_words`` words."""
        counts = -(-self.length // max_words)
        parent = arrays.row_indices(counts)
        chunk_idx = arrays.concat_ranges(0, counts)
        start, end = (
            self.length[parent] * i // counts[parent]
            for i in (chunk_idx, chunk_idx + 1)
        )
        return Spans(parent, self.start[parent] + start, end - start)

    def pick(self, indices: np.ndarray | slice) -> "Spans":
        """Select the spans at the given indices."""
        return Spans(*(field[indices] for field in self))

    def padded(self, terms: np.ndarray, pad_value: int) -> np.ndarray:
        """Return a matrix of term ids with one row per span, right-padded with ``pad_value``."""
        positions = np.arange(self.length.max(initial=0))
        rows = terms.take(self.start[:, None] + positions, mode="clip")
        return np.where(positions < self.length[:, None], rows, pad_value)


@dataclass(frozen=True)
class BenchmarkBlock:
    """A bounded batch of benchmark items. Term ids index into the ``vocabulary`` of word hashes.

    Long items are split into sections, and a match on any section counts as contamination.
    """

    item_ids: np.ndarray
    vocabulary: np.ndarray
    terms: np.ndarray
    sections: Spans
    answers: Spans

    @classmethod
    def of(cls, items: pa.Table) -> "BenchmarkBlock":
        """Build a block from a table with columns ``item_id, text, answer``."""
        texts = pa.concat_arrays(
            [items[name].combine_chunks() for name in ("text", "answer")]
        )
        words = Words.without_punctuation(texts)
        vocabulary, terms = np.unique(words.hashes(), return_inverse=True)
        questions = Spans.whole(words.offsets[: len(items) + 1])
        explicit_answers = Spans.whole(words.offsets[len(items) :])
        suffix_starts = questions.start + questions.length - _SUFFIX_WORDS
        answers = explicit_answers._replace(
            start=np.where(
                explicit_answers.length, explicit_answers.start, suffix_starts
            ),
            length=np.where(
                explicit_answers.length, explicit_answers.length, _SUFFIX_WORDS
            ),
        )
        has_min_words = questions.length >= MIN_ITEM_WORDS
        usable = questions._replace(length=np.where(has_min_words, questions.length, 0))
        item_ids = items["item_id"].to_numpy()
        return cls(
            item_ids,
            vocabulary,
            terms.astype(np.int32),
            usable.cut(SECTION_WORDS),
            answers,
        )

    def read(self, texts: pa.Array) -> tuple[np.ndarray, Spans]:
        """Tokenize the texts and return the term id of every word and the span of each text."""
        words = Words.without_punctuation(texts)
        terms = pc.index_in(pa.array(words.hashes()), pa.array(self.vocabulary))
        return terms.fill_null(UNKNOWN).to_numpy(), Spans.whole(words.offsets)

    def subsequence_shares(
        self,
        section_indices: np.ndarray,
        windows: np.ndarray,
        weights: np.ndarray,
        min_overlap: float,
    ) -> np.ndarray:
        """Score each section-window pair by its weighted longest common subsequence (LCS).

        Scores are fractions of the section's total weight. Pairs whose shared words cannot reach
        ``min_overlap`` in any order skip the alignment and score 0.
        """
        section_terms = self.sections.pick(section_indices).padded(self.terms, UNKNOWN)
        term_weights = np.where(section_terms == UNKNOWN, 0, weights[section_terms])
        term_weights /= term_weights.sum(1, keepdims=True)
        is_match = section_terms[:, :, None] == windows[:, None, :]
        candidates = np.flatnonzero(
            (is_match.any(2) * term_weights).sum(1) >= min_overlap
        )

        lcs_scores = np.zeros(
            (len(candidates), windows.shape[1] + 1), term_weights.dtype
        )
        for matches, weight in zip(
            is_match[candidates].swapaxes(0, 1), term_weights[candidates].T
        ):
            extended = np.maximum(
                lcs_scores[:, 1:], lcs_scores[:, :-1] + matches * weight[:, None]
            )
            lcs_scores[:, 1:] = np.maximum.accumulate(extended, axis=1)
        overlaps = np.zeros(len(section_indices))
        overlaps[candidates] = np.minimum(lcs_scores[:, -1], 1)
        return overlaps

    def has_answer(self, item_idx: int, terms: np.ndarray) -> bool:
        """Return whether ``terms`` contains the item's answer verbatim."""
        start = self.answers.start[item_idx]
        length = self.answers.length[item_idx]
        match_starts = np.arange(len(terms) - length + 1)
        for offset, term in enumerate(self.terms[start : start + length]):
            match_starts = match_starts[terms[match_starts + offset] == term]
        return bool(len(match_starts))


def iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    """Collect the distinct benchmark items to the driver in blocks of about ``block_bytes``."""
    answer = (
        F.coalesce("answer", F.lit("")) if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.filter(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        F.make_valid_utf8(answer).alias("answer"),
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.octet_length("answer"))).first()[0]
        or 0
    )
    num_blocks = -(-total_bytes // block_bytes)
    for block_idx in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        )
        table = block_items.distinct().toArrow()
        block = BenchmarkBlock.of(
            table.sort_by([(name, "ascending") for name in items.columns])
        )
        if len(block.sections.owner):
            yield block
