"""Test round-trip storage of token IDs and random access to individual tokens."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyguard.errors import JobError
from tallyguard.llm import dac, tokenizing
from tallyguard.llm.queries import stored_token_ids, word_tokenizer_file
from tallyguard.llm.token_store import (
    read_token_store,
    lookup_tokens,
    write_token_store,
)
from tallyguard.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(word_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, max_examples=60, database=None)
@given(st.integers(0, 1500), st.integers(1, 32))
def test_dac_round_trip(count, bits):
    values = (2 ** (np.random.default_rng(count).random(count) * bits) - 1).astype(
        np.uint32
    )
    reader = dac.DacReader(pa.BufferReader(b"before" + dac.encode(values)), 6)
    assert reader.read_all().tolist() == list(reader) == values.tolist()


def test_dac_compresses_small_values_and_random_access_reads_few_bytes():
    values = np.random.default_rng(0).integers(0, 16, 100_000, np.uint32)
    values[77_777] = 2**32 - 1
    encoded, read_sizes = dac.encode(values), []

    class CountingFile:
        def read_at(self, size, offset):
            read_sizes.append(size)
            return encoded[offset : offset + size]

    assert dac.DacReader(CountingFile())[77_777] == 2**32 - 1
    assert len(encoded) < 65_000 and sum(read_sizes) < 300


def test_word_cache_eviction_does_not_change_token_ids(
    encode, corpus_rows, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    encoder = TextEncoder.from_file(word_tokenizer_file(), 1, by_word=True)
    for text in [row["text"] or "" for row in corpus_rows.values()][:40]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


@pytest.mark.parametrize("divider", ["^", "the", "unheardofword", " "])
def test_batched_word_encoding_is_independent_of_delimiter(
    encode, monkeypatch, divider
):
    monkeypatch.setattr(tokenizing, "_DIVIDER", divider)
    monkeypatch.setattr(tokenizing, "_WORDS_AT_ONCE", 3)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "^",
        "x^2 ^^ a^ ^b the THE unheardofword it 's",
    ]
    encoder = TextEncoder.from_file(word_tokenizer_file(), 1, by_word=True)
    for batch in ([""], texts, texts[::-1]):
        ids, counts = encoder.encode(pa.array(batch))
        assert ids.tolist() == [token for text in batch for token in encode(text)]
        assert counts.tolist() == [len(encode(text)) for text in batch]


def test_stored_ids_match_tokenizer_output(spark, encode, corpus_dir, corpus_rows):
    expected, start = [], 0
    for doc_id, row in corpus_rows.items():
        ids = np.array(encode(row["text"]), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_token_ids(spark, corpus_dir).collect()) == expected


def test_looks_up_tokens_across_files_and_segments(spark, encode, tmp_path):
    texts = [*EDGE_CASE_TEXTS[:9], "twice", "twice", "no id"]
    store_dir = str(tmp_path / "a store")
    corpus_df = documents(spark, texts, doc_id=[*range(10), 9, None])
    encoder = TextEncoder.from_file(word_tokenizer_file(), 1)
    write_token_store(corpus_df, encoder, store_dir, segment_bytes=10)
    ids = [token for text in texts for token in encode(text)]
    stored_rows = read_token_store(spark, store_dir).orderBy("start").collect()
    assert (
        np.frombuffer(b"".join(row.ids for row in stored_rows), "<u4").tolist() == ids
    )
    assert [row.doc_id for row in stored_rows] == [*range(10), 9, None]
    positions_df = spark.range(-2, len(ids) + 2).toDF("position")
    assert sorted(lookup_tokens(positions_df, store_dir).collect()) == list(
        enumerate(ids)
    )
    with pytest.raises(JobError, match="not empty"):
        write_token_store(corpus_df, encoder, store_dir)


def test_empty_corpus(spark, empty_corpus_dir):
    assert stored_token_ids(spark, empty_corpus_dir).collect() == []
