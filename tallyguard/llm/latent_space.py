"""Latent semantic analysis using a distributed randomised SVD of TF-IDF passage vectors.

The matrix ``A`` has one row per corpus or benchmark passage. Its columns are limited to the
benchmark vocabulary, since other terms do not contribute to a dot product with a benchmark item.
The benchmark and corpus get equal total weight; otherwise the space would capture only the most
frequent words in the corpus.

``A`` is never materialised. Each task multiplies its own passages, and only the sum ``A'A Q`` for a
tall-skinny matrix ``Q`` is sent over the network. See Halko, Martinsson and Tropp, "Finding
structure with randomness" (2011).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyguard.llm import arrays
from tallyguard.llm.benchmarks import PASSAGE_WORDS, UNKNOWN, BenchmarkBlock, Spans
from tallyguard.llm.tasks import Batches, sum_over_partitions, rebatch_by_text_size

_OVERSAMPLING = 16
# Large enough that a task's output matrix is small relative to its input text.
_PASSAGES_PER_TASK = 200_000
# Dense matrix rows gathered per batch, small enough to fit in the CPU cache.
_GATHER_BATCH_SIZE = 512


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        counts = np.bincount(self.rows, minlength=self.shape[0])
        starts = arrays.lengths_to_offsets(counts)
        row_order = np.argsort(counts, kind="stable")
        lengths, group_starts = np.unique(counts[row_order], return_index=True)
        for length, rows in zip(lengths, np.split(row_order, group_starts[1:])):
            if not length:
                continue
            entries = starts[rows, None] + np.arange(length)
            values = self.values[entries][:, None]
            columns = self.columns[entries]
            batch_size = max(_GATHER_BATCH_SIZE // length, 1)
            for start in range(0, len(rows), batch_size):
                batch = slice(start, start + batch_size)
                product[rows[batch]] = (
                    values[batch] @ dense.take(columns[batch], axis=0)
                )[:, 0]
        return product

    def transposed(self) -> "SparseMatrix":
        """Return the transpose, sorted by row."""
        order = np.sort(self.columns << 32 | np.arange(len(self.columns))) & 0xFFFFFFFF
        return SparseMatrix(
            self.columns[order], self.rows[order], self.values[order], self.shape[::-1]
        )

    def unit_rows(self) -> "SparseMatrix":
        """Return the matrix with L2-normalised rows."""
        norms = np.sqrt(np.bincount(self.rows, self.values**2)).astype(np.float32)
        return self._replace(values=self.values / norms[self.rows])

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the Gram matrix ``A'A`` by a dense matrix."""
        return self.transposed() @ (self @ dense)


def term_matrix(
    terms: np.ndarray, passages: Spans, weights: np.ndarray
) -> SparseMatrix:
    """Build a passage-term matrix of term frequencies scaled by ``weights``."""
    term_ids = terms[arrays.concat_ranges(passages.start, passages.length)]
    packed_coords = (arrays.row_indices(passages.length) << 32 | term_ids)[
        term_ids != UNKNOWN
    ]
    packed_coords, counts = np.unique(packed_coords, return_counts=True)
    columns = packed_coords & 0xFFFFFFFF
    values = counts.astype(np.float32) * weights[columns]
    return SparseMatrix(
        packed_coords >> 32, columns, values, (len(passages.start), len(weights))
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in place, leaving all-zero rows unchanged."""
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[
        :, None
    ]
    return vectors


@dataclass(frozen=True)
class LatentSpace:
    """Passage-level IDF weights, with the top singular values and right singular vectors.

    Components shared by several benchmark passages are scaled down to the weight of one passage, so
    features common to all prose do not inflate every similarity. This scaling ignores the corpus;
    otherwise a benchmark item would be down-weighted the more often it had leaked.
    """

    idf: np.ndarray
    singular_values: np.ndarray
    basis: np.ndarray

    def project(self, terms: np.ndarray, passages: Spans) -> np.ndarray:
        """Project passages into the latent space."""
        return term_matrix(terms, passages, self.idf) @ self.basis


def _passage_frequencies(
    texts: DataFrame, block: BenchmarkBlock
) -> tuple[np.ndarray, float]:
    """Return the number of corpus passages containing each term, and the total passage count."""
    ones = np.ones(len(block.vocabulary), np.float32)

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros(len(ones) + 1)
        for batch in rebatch_by_text_size(batches):
            terms, spans = block.read(batch["text"])
            matrix = term_matrix(terms, spans.cut(PASSAGE_WORDS), ones)
            counts += np.append(
                np.bincount(matrix.columns, minlength=len(ones)), matrix.shape[0]
            )
        return counts

    counts = sum_over_partitions(texts, count_partition, (len(ones) + 1,))
    return counts[:-1], counts[-1]


def _multiply_corpus_gram(
    texts: DataFrame, block: BenchmarkBlock, idf: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    dense_broadcast = texts.sparkSession.sparkContext.broadcast(dense)

    def multiply_partition(batches: Batches) -> np.ndarray:
        product = np.zeros(dense_broadcast.value.shape)
        for batch in rebatch_by_text_size(batches):
            terms, spans = block.read(batch["text"])
            matrix = term_matrix(terms, spans.cut(PASSAGE_WORDS), idf)
            product += matrix.unit_rows().gram_times(dense_broadcast.value)
        return product

    try:
        return sum_over_partitions(texts, multiply_partition, dense.shape)
    finally:
        dense_broadcast.destroy()


def _orthonormalize(columns: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.linalg.qr(columns).Q, np.float32)


def fit_latent_space(
    texts: DataFrame, block: BenchmarkBlock, rank: int, passes: int, seed: int
) -> LatentSpace:
    """Fit the SVD on all passages of ``texts`` and a benchmark block, in ``1 + passes`` scans."""
    frequencies, n_passages = _passage_frequencies(texts, block)
    idf = (1 + np.log((1 + n_passages) / (1 + frequencies))).astype(np.float32)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    texts = texts.coalesce(max(parallelism, int(n_passages // _PASSAGES_PER_TASK)))
    passages = block.sections.cut(PASSAGE_WORDS)
    _, distinct_indices = np.unique(
        passages.padded(block.terms, UNKNOWN), return_index=True, axis=0
    )
    benchmark_matrix = term_matrix(
        block.terms, passages.pick(distinct_indices), idf
    ).unit_rows()

    n_probes = min(rank + _OVERSAMPLING, len(idf))
    probes = _orthonormalize(
        np.random.default_rng(seed).normal(size=(len(idf), n_probes))
    )
    # A shifted power iteration on the benchmark rows alone needs no corpus scan and saves a pass.
    product = benchmark_matrix.gram_times(probes) + 1e-3 * probes
    for _ in range(passes):
        probes = _orthonormalize(product)
        product = _multiply_corpus_gram(texts, block, idf, probes) / max(n_passages, 1)
        product += benchmark_matrix.gram_times(probes) / benchmark_matrix.shape[0]

    # A Q W has orthonormal columns for W = (Q'A'A Q)^(-1/2), so A'A Q W is A projected onto them.
    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ product)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    projected = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, values, _ = np.linalg.svd(projected, full_matrices=False)
    basis = vectors / np.maximum(np.linalg.norm(benchmark_matrix @ vectors, axis=0), 1)
    return LatentSpace(
        idf, values[:rank], np.ascontiguousarray(basis[:, :rank], np.float32)
    )
