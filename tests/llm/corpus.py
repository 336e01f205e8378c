"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Two words",
    "12345 !!! 67890",
    "Ünï çode ΣΊΣΥΦΟΣ 漢字 😀 é ́ a\x00b a\x00 a \x1c   it's",
    "say <|endoftext|> and<|startoftext|>go",
    "x" * 5000,
    "again and " * 10_000,
    "the same line\nthe same line\n \n \nthe same line\r\nanother one",
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "range",
    "size",
    "score",
    "copies",
    "kept",
    "words",
    "group",
    "count",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_words(rng: random.Random, length: int) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution, as in natural text."""
    return [f"w{int(50_000 ** rng.random())}" for _ in range(length)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.randrange(10**6)}" if n in positions else word
        for n, word in enumerate(words)
    ]


def table(texts: Iterable[str | None], **columns: Sequence) -> pa.Table:
    """Build an Arrow documents table. By default, IDs start at 0 and lang and source are null."""
    texts = list(texts)
    data = {
        "text": texts,
        "lang": [None] * len(texts),
        "source": [None] * len(texts),
        **columns,
    }
    doc_ids = pa.array(data.pop("doc_id", range(len(texts))), pa.int64())
    string_columns = {
        name: pa.array(values, pa.string()) for name, values in data.items()
    }
    extra_columns = {
        name: pa.array([name] * len(texts), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
    }
    return pa.table({"doc_id": doc_ids, **string_columns, **extra_columns})


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame using :func:`table`."""
    return spark.createDataFrame(table(texts, **columns))
