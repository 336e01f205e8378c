"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallyguard.llm import arrays, hyperminhash
from tallyguard.llm.components import label_components
from tallyguard.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from tallyguard.llm.queries import near_duplicate_groups
from tallyguard.sources.scratch import scratch_space
from tests.llm.corpus import documents, replace_random_words, generate_words, tokenize


def cluster_by_brute_force(texts, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize(text)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted((n, len(shingles[n]), labels[n], labels[n] == n) for n in shingles)


def build_sketches(hash_sets):
    offsets = arrays.lengths_to_offsets(np.array([len(hashes) for hashes in hash_sets]))
    return hyperminhash.sketch(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]), offsets
    )


@pytest.mark.parametrize("size", [20, 300, 50_000])
@pytest.mark.parametrize("shared", [0.0, 0.5, 0.9])
def test_jaccard_estimate_is_within_tolerance(size, shared):
    hashes = np.random.default_rng(size).integers(0, 2**64, 2 * size, np.uint64)
    start = round(size * (1 - shared))
    sketches = build_sketches([hashes[:size], hashes[start : start + size]])
    estimate, _ = hyperminhash.estimate_jaccard(
        sketches[0], size, sketches[1:], np.array([size])
    )
    assert estimate[0] == pytest.approx(shared / (2 - shared), abs=0.08)


def test_collision_correction_matches_disjoint_sets():
    registers = build_sketches(
        np.random.default_rng(0).integers(0, 2**64, (400, 3000), np.uint64)
    )
    collisions = [(registers[:row] == registers[row]).sum(1) for row in range(400)]
    expected = hyperminhash.expected_collisions(3000, np.array([3000]))[0]
    assert np.concatenate(collisions).mean() == pytest.approx(expected, rel=0.1)


def test_sample_and_edge_case_clusters_match_brute_force(
    spark, corpus_dir, corpus_rows
):
    expected = cluster_by_brute_force(
        {n: row["text"] for n, row in corpus_rows.items()}, 3, 85
    )
    assert sum(not row[3] for row in expected) > 10
    assert sorted(near_duplicate_groups(spark, corpus_dir).collect()) == expected


def test_large_cluster_preserves_edges_across_blocks(spark, no_broadcast):
    rng = random.Random(3)
    base = generate_words(rng, 150)
    variants = [replace_random_words(rng, base, rng.randint(1, 7)) for _ in range(150)]
    variants += [
        replace_random_words(rng, words, rng.randint(1, 4)) for words in variants[:70]
    ]
    variants += [
        base[: rng.randint(90, 130)] + generate_words(rng, rng.randint(0, 30))
        for _ in range(50)
    ]
    rng.shuffle(variants)
    texts = [" ".join(words) for words in variants + [variants[0]] * 100]
    expected = cluster_by_brute_force(dict(enumerate(texts)), 5, 80)
    assert 30 < sum(row[3] for row in expected) < 200
    actual_df = find_near_duplicates(documents(spark, texts), block_bytes=200_000)
    assert sorted(actual_df.collect()) == expected


def test_threshold_is_inclusive_and_duplicate_rows_get_same_result(spark):
    texts = ["a b c d e", "a b c d", "a b c d", "a b c x", None, "a b c d e"]
    corpus_df = documents(spark, texts, doc_id=[5, 7, 7, 1, 2, None])
    actual = (
        find_near_duplicates(corpus_df, shingle_words=1).orderBy("doc_id").collect()
    )
    assert [(row.doc_id, row.component_id, row.kept) for row in actual] == [
        (None, None, True),
        (1, 1, True),
        (2, 2, True),
        (5, 5, True),
        *[(7, 5, False)] * 2,
    ]


def test_removes_duplicate_rows_and_duplicates_with_null_ids(spark):
    rows = [
        (5, "a b c d e"),
        (5, "a b c d e"),
        (None, "a b c d"),
        (None, "x y"),
        (None, "X Y"),
    ]
    rows += [(None, "alone"), (8, None), (8, "k l m n o"), (9, " "), (9, "k l m n")]
    corpus_df = documents(
        spark, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    deduplicated_df = remove_near_duplicates(corpus_df, shingle_words=1)
    assert deduplicated_df.columns == corpus_df.columns
    assert sorted(
        ((row.text or "").lower(), row.doc_id) for row in deduplicated_df.collect()
    ) == [
        ("", 8),
        ("a b c d e", 5),
        ("alone", None),
        ("k l m n o", 8),
        ("x y", None),
    ]


def test_contracts_graph_too_large_for_one_task(spark):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [*zip(nodes, nodes[1:]), *((1000, n) for n in range(900, 1000))]
    with scratch_space(spark, "test") as scratch:
        edges_df = spark.createDataFrame(edges, "node long, other long")
        actual = dict(label_components(edges_df, scratch, task_links=200).collect())
    assert actual == dict.fromkeys(range(400), 0) | dict.fromkeys(range(900, 1001), 900)


def test_empty_corpus(spark, empty_corpus_dir):
    assert near_duplicate_groups(spark, empty_corpus_dir).collect() == []
