"""Test benchmark contamination detection and the accuracy of its SVD and sequence alignment."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tallyguard.llm.benchmarks import PASSAGE_WORDS, BenchmarkBlock
from tallyguard.llm.decontamination import (
    contamination_report,
    find_contamination,
    decontaminate,
)
from tallyguard.llm.latent_space import fit_latent_space, term_matrix
from tallyguard.llm.queries import benchmark_contamination
from tests.llm.corpus import documents, replace_random_words, generate_words

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def make_benchmark_df(spark, items):
    rows = [(item_id, " ".join(words), None) for item_id, words in enumerate(items)]
    return spark.createDataFrame(rows, BENCHMARK_SCHEMA)


def make_benchmark_block(items):
    texts = [" ".join(words) for words in items]
    columns = {"item_id": range(len(texts)), "text": texts, "answer": [""] * len(texts)}
    return BenchmarkBlock.of(pa.table(columns))


def test_detects_exactly_the_copied_items(spark, corpus_dir, corpus_rows, benchmark):
    items = benchmark.to_pylist()
    expected = {
        doc_id: [
            item["item_id"] for item in items if item["text"] in (row["text"] or "")
        ]
        for doc_id, row in corpus_rows.items()
    }
    rows = benchmark_contamination(spark, corpus_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.item_ids for row in rows} == expected
    )
    assert all(row.contaminated == bool(row.item_ids) for row in rows)


def test_detects_reworded_items_across_blocks_but_not_reversed_items(spark):
    rng = random.Random(5)
    items = [generate_words(rng, rng.randint(30, 150)) for _ in range(60)]
    variants = [replace_random_words(rng, words, len(words) // 6) for words in items]
    variants += [words[::-1] for words in items]
    texts = [
        generate_words(rng, rng.randrange(300)) + words + generate_words(rng, 40)
        for words in variants
    ]
    texts[0] = generate_words(rng, 300_000) + texts[0]
    corpus_df = documents(spark, [", ".join(words).upper() for words in texts])
    benchmark_df = make_benchmark_df(spark, items)
    matches = (
        find_contamination(corpus_df, benchmark_df, block_bytes=20_000)
        .select("doc_id", "item_id")
        .collect()
    )
    assert sorted(matches) == [(n, n) for n in range(60)]


def test_detects_items_with_high_document_frequency(spark):
    rng = random.Random(8)
    items = [generate_words(rng, 20) for _ in range(200)]
    texts = [generate_words(rng, 9) + items[0] + generate_words(rng, 30)] * 300
    texts += [
        generate_words(rng, rng.randrange(40)) + items[1] + generate_words(rng, 30)
        for _ in range(300)
    ]
    texts += [generate_words(rng, 60) for _ in range(300)]
    benchmark_df = make_benchmark_df(spark, items)
    matches_df = find_contamination(
        documents(spark, map(" ".join, texts)), benchmark_df
    ).select("doc_id", "item_id")
    assert sorted(matches_df.collect()) == [(n, n // 300) for n in range(600)]


def test_partial_question_match_requires_answer(spark):
    # This question is synthetic.
    question = (
        "which river runs past the old mill north of town according to local maps"
    )
    reworded = "tell me which river flows past the old mill, north of town"
    items = [
        (1, question, "The Quill"),
        (2, question, "The Quill"),
        (3, "old mill", None),
    ]
    benchmark_df = spark.createDataFrame(
        [*items, items[0], (4, None, None), (None, question, "")], BENCHMARK_SCHEMA
    )
    texts = [f"{reworded}: “the Quill”", reworded, question, question, None]
    matches_df = find_contamination(
        documents(spark, texts, doc_id=[0, 1, 2, 2, None]), benchmark_df
    )
    assert sorted(matches_df.select("doc_id", "item_id", "has_answer").collect()) == [
        (0, 1, True),
        (0, 2, True),
        (2, 1, False),
        (2, 2, False),
    ]


def test_removes_only_contaminated_rows_when_ids_are_null(spark):
    rng = random.Random(4)
    item = generate_words(rng, 30)
    clean = " ".join(generate_words(rng, 50))
    contaminated = " ".join(generate_words(rng, 10) + item)
    corpus_df = documents(
        spark,
        [contaminated, clean, contaminated, clean, clean],
        doc_id=[None, None, 1, 2, 2],
    )
    clean_df = decontaminate(corpus_df, make_benchmark_df(spark, [item])).orderBy(
        "doc_id"
    )
    assert clean_df.columns == corpus_df.columns
    assert clean_df.select("doc_id", "text").collect() == [
        (None, clean),
        (2, clean),
        (2, clean),
    ]


def test_randomized_svd_approximates_exact_svd(spark):
    rng = random.Random(1)
    block = make_benchmark_block([generate_words(rng, 30) for _ in range(20)])
    texts = [" ".join(generate_words(rng, 200)) for _ in range(60)]
    space = fit_latent_space(
        documents(spark, texts).select("text"), block, 20, passes=2, seed=0
    )
    terms, spans = block.read(pa.array(texts))
    identity = np.eye(len(space.idf))
    matrices = [
        term_matrix(term_ids, text_spans.cut(PASSAGE_WORDS), space.idf).unit_rows()
        @ identity
        for term_ids, text_spans in ((terms, spans), (block.terms, block.sections))
    ]
    expected = np.linalg.svd(
        np.vstack([matrix / np.sqrt(len(matrix)) for matrix in matrices])
    ).S[:20]
    assert space.singular_values == pytest.approx(expected, rel=0.02)


def test_weighted_lcs_matches_recursive_reference():
    rng = np.random.default_rng(2)
    block = make_benchmark_block(
        [rng.choice(list("abcdef"), length) for length in (5, 12, 30)]
    )
    weights = rng.random(len(block.vocabulary))
    regions = rng.integers(-1, 5, (3, 25))
    expected = []
    for start, length, region in zip(
        block.sections.start, block.sections.length, regions
    ):
        item = block.terms[start : start + length]

        @cache
        def weighted_lcs(i, j, item=tuple(item), region=tuple(region)):
            if i == len(item) or j == len(region):
                return 0
            match_score = weighted_lcs(i + 1, j + 1) + weights[item[i]] * (
                item[i] == region[j]
            )
            return max(match_score, weighted_lcs(i + 1, j), weighted_lcs(i, j + 1))

        expected.append(weighted_lcs(0, 0) / weights[item].sum())
    assert block.subsequence_shares(np.arange(3), regions, weights, 0) == pytest.approx(
        expected
    )


def test_report_evaluates_null_id_rows_individually(spark):
    rng = random.Random(8)
    item, clean = (" ".join(generate_words(rng, 40)) for _ in range(2))
    texts = [item, item, clean, None, item, clean]
    corpus_df = documents(spark, texts, doc_id=[None, None, None, None, 1, 2])
    report_df = contamination_report(
        corpus_df, spark.createDataFrame([(7, item)], ["item_id", "text"])
    )
    actual = Counter(
        (row.doc_id, row.contaminated, *row.item_ids) for row in report_df.collect()
    )
    assert actual == {
        (None, True, 7): 2,
        (None, False): 2,
        (1, True, 7): 1,
        (2, False): 1,
    }


def test_empty_tables(spark, empty_corpus_dir):
    assert benchmark_contamination(spark, empty_corpus_dir).collect() == []
    assert (
        find_contamination(
            documents(spark, ["text"]), spark.createDataFrame([], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
