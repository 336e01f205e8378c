"""Corpus fixtures: the provided documents plus edge cases, and an empty corpus."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus


def _write_corpus(output_dir: Path, documents: pa.Table, benchmark: pa.Table) -> str:
    (output_dir / "documents.parquet").mkdir()
    for part in range(3):
        rows = documents.take(pa.array(range(part, len(documents), 3), pa.int64()))
        pq.write_table(rows, output_dir / "documents.parquet" / f"part-{part}.parquet")
    pq.write_table(benchmark, output_dir / "benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def benchmark(small_dir: str) -> pa.Table:
    return pq.read_table(Path(small_dir, "benchmark.parquet"))


@pytest.fixture(scope="session")
def corpus_dir(
    small_dir: str, benchmark: pa.Table, tmp_path_factory: pytest.TempPathFactory
) -> str:
    base_docs = pq.read_table(Path(small_dir, "documents.parquet")).to_pydict()
    edge_case_indices = range(len(corpus.EDGE_CASE_TEXTS))
    documents = corpus.table(
        base_docs["text"] + corpus.EDGE_CASE_TEXTS,
        doc_id=base_docs["doc_id"]
        + [(-1) ** n * (2**40 + n) for n in edge_case_indices],
        lang=base_docs["lang"] + [None for _ in edge_case_indices],
        source=base_docs["source"]
        + [(None, "", "é")[n % 3] for n in edge_case_indices],
    )
    return _write_corpus(tmp_path_factory.mktemp("corpus"), documents, benchmark)


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir: str) -> dict[int, dict]:
    rows = (
        pq.read_table(Path(corpus_dir, "documents.parquet"))
        .sort_by("doc_id")
        .to_pylist()
    )
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def empty_corpus_dir(
    benchmark: pa.Table, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return _write_corpus(
        tmp_path_factory.mktemp("no-corpus"), corpus.table([]), benchmark
    )
