"""Encoding texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyguard.llm import arrays
from tallyguard.llm.words import Words

_REMEMBERED_BYTES = 96 << 20
_TEXT_BATCH_SIZE = 1000
_WORDS_AT_ONCE = 128
# A delimiter that is a single token in nearly every vocabulary and is rare in prose.
_DIVIDER = "^"


@dataclass
class TextEncoder:
    """Encodes whole texts and appends ``end_id`` to each. Broadcast it to use it in tasks.

    Attributes:
        definition: The contents of a tokenizer file, so executors do not need the file itself.
        by_word: Encode each distinct word once and cache its ids, which is several times
            faster. Only valid for tokenizers that drop whitespace and encode words independently.
        plain_specials: Treat special token strings in the input as ordinary text.
    """

    definition: str
    end_id: int
    by_word: bool = False
    plain_specials: bool = False
    _remembered: pa.Table | None = None

    @classmethod
    def from_file(cls, path: str, end_id: int, **options: bool) -> "TextEncoder":
        """Create an encoder from a local tokenizer file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, **options)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        if self.by_word:
            words = Words.between_spaces(texts, lower=False)
            dict_encoded = words.strings().dictionary_encode()
            id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            offsets = id_lists.offsets.to_numpy()[words.offsets]
        else:
            id_lists = self._tokenize(texts)
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), offsets[1:], self.end_id)
        return ids, np.diff(offsets).astype(np.int64) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        id_lists = []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(id_lists), np.uint32)
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _tokenize_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Yield each word's token ids, encoding each batch as one text to reduce per-text overhead.

        A delimiter follows each word. If its id also occurs within a word, that batch falls back
        to encoding words individually.
        """
        delimiter_ids = self._ids(_DIVIDER)
        delimiter = f" {_DIVIDER} "
        for start in range(0, len(words), _WORDS_AT_ONCE):
            batch = words[start : start + _WORDS_AT_ONCE]
            ids = self._ids(
                delimiter.join(batch.to_numpy(zero_copy_only=False)) + delimiter
            )
            ends = (
                np.flatnonzero(ids == delimiter_ids) if len(delimiter_ids) == 1 else ()
            )
            if len(ends) == len(batch):
                offsets = np.append(0, ends - np.arange(len(batch))).astype(np.int32)
                yield pa.ListArray.from_arrays(offsets, ids[ids != delimiter_ids])
            else:
                yield self._tokenize(batch)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, using a size-bounded LRU cache."""
        cache = self._remembered or pa.table(
            {"word": words[:0], "ids": self._tokenize(words[:0])}
        )
        word_indices = pc.index_in(cache["word"], words)
        is_hit = word_indices.is_valid()
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        chunks = [
            *cache["ids"].filter(is_hit).chunks,
            *self._tokenize_words(words.take(miss_indices)),
        ]
        ids = pa.chunked_array(chunks, cache["ids"].type).combine_chunks()
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

        recent_first = [
            pa.table({"word": words, "ids": ids}),
            cache.filter(pc.invert(is_hit)),
        ]
        cache = pa.concat_tables(recent_first).combine_chunks()
        self._remembered = cache[
            : len(cache) * _REMEMBERED_BYTES // max(cache.nbytes, 1)
        ]
        return ids
