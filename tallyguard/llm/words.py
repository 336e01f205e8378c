"""Splitting texts into words, as a Spark expression and for whole batches in numpy."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array, lower: bool = True) -> "Words":
        """Split texts into matches of :data:`WORD_PATTERN`, lowercasing ASCII by default."""
        data, text_offsets = arrays.get_binary_buffers(
            pc.ascii_lower(texts) if lower else texts
        )
        return cls._runs(
            data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Lowercase and split on whitespace and ASCII or typographic (U+2000-U+203F) punctuation."""
        data, text_offsets = arrays.get_binary_buffers(pc.utf8_lower(texts))
        in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        in_word[punctuation_starts[:, None] + np.arange(3)] = False
        return cls._runs(data, text_offsets, in_word)

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        padded = np.pad(in_word, 1)
        prev_in_word = padded[:-1]
        next_in_word = padded[1:]
        continues_word = prev_in_word & next_in_word
        continues_word[text_offsets] = False
        starts = np.flatnonzero(next_in_word ^ continues_word)
        ends = np.flatnonzero(prev_in_word ^ continues_word)
        return cls(
            data, in_word, starts, ends - starts, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words in order as an Arrow string array."""
        packed = arrays.to_binary_array(
            self.data[self.in_word], arrays.lengths_to_offsets(self.lengths)
        )
        return packed.view(pa.string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return arrays.mix64(arrays.mix64(chunks) + remaining_bytes.view(np.uint64))

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        num_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        chunk_offsets = 8 * arrays.concat_ranges(1, num_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                self.lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes
