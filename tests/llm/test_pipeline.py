"""Test that each pipeline stage processes the output of the previous stage."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tallyguard.llm import selection
from tallyguard.llm.queries import read_documents
from tallyguard.sources.scratch import materialize
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, table, tokenize
from tests.llm.test_near_duplicates import cluster_by_brute_force


def test_each_stage_produces_expected_output(spark, corpus_dir, corpus_rows, benchmark):
    docs_df = input_df = read_documents(spark, corpus_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir), "stage")
        results.append([(row.doc_id, row.text) for row in docs_df.collect()])
    lang_filtered, deduplicated, decontaminated, mixed, sharded = results

    ids_with_letters = {
        n for n, row in corpus_rows.items() if any(map(str.isalpha, row["text"] or ""))
    }
    labelled_ids = {n for n in ids_with_letters if corpus_rows[n]["lang"]}
    assert labelled_ids <= dict(lang_filtered).keys() <= ids_with_letters
    clusters = cluster_by_brute_force(dict(lang_filtered), 5, 80)
    assert sorted(dict(deduplicated)) == [
        doc_id for doc_id, _, _, is_canonical in clusters if is_canonical
    ]
    benchmark_texts = benchmark["text"].to_pylist()
    assert set(decontaminated) == {
        row
        for row in deduplicated
        if not any(text in row[1] for text in benchmark_texts)
    }
    assert (
        len(decontaminated) < len(deduplicated) < len(lang_filtered) < len(corpus_rows)
    )
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(tokenize(text)) for _, text in rows) for rows in (decontaminated, mixed)
    )
    assert 1.35 < words_after / words_before < 1.65
    assert sorted(sharded) == sorted(mixed)


def test_handles_nulls_in_every_column_and_duplicate_rows(
    spark, corpus_rows, benchmark, tmp_path
):
    rows = [row for row in corpus_rows.values() if row["lang"]][:60] * 2
    columns = {
        name: [
            None if index % 60 % null_interval == 0 else row[name]
            for index, row in enumerate(rows)
        ]
        for name, null_interval in {
            "doc_id": 3,
            "source": 4,
            "lang": 5,
            "text": 7,
        }.items()
    }
    benchmark_text = benchmark["text"][0].as_py()
    columns["text"][3] = f"{benchmark_text} {benchmark_text}"
    input_table = table(columns.pop("text"), **columns)
    pq.write_table(input_table, tmp_path / "documents.parquet")
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert max(Counter(row.text for row in result).values()) == 2
    assert all(row.text and benchmark_text not in row.text for row in result)
    assert all(any(row[name] is None for row in result) for name in columns)
    assert all(
        row[name] == name
        for row in result
        for name in CONFLICTING_COLUMN_NAMES
        if name != "size"
    )


def test_empty_corpus(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_anti_join_does_not_broadcast_large_id_list(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(selection, "_BROADCAST_IDS", 1)
    corpus_df = documents(spark, "abcd")
    remaining_df = selection.anti_join_ids(corpus_df, corpus_df.filter("doc_id < 2"))
    assert sorted(row.text for row in remaining_df.collect()) == ["c", "d"]
    assert (
        "Broadcast" not in remaining_df._jdf.queryExecution().executedPlan().toString()
    )
