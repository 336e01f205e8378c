"""Detection of verbatim or paraphrased benchmark items in a corpus by latent semantic retrieval.

Each text is split into passages with 50% overlap. A passage is a candidate if it has high cosine
similarity to a benchmark passage in the latent space. A candidate counts as contamination if the
surrounding window contains most of the item in order, or a substantial part of it plus its answer.
Words are IDF-weighted, so common words contribute little. The corpus is scanned but never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.records import union_all
from tallyguard.llm.benchmarks import (
    PASSAGE_WORDS,
    UNKNOWN,
    BenchmarkBlock,
    Spans,
    iter_benchmark_blocks,
)
from tallyguard.llm.latent_space import LatentSpace, fit_latent_space, normalize_rows
from tallyguard.llm.selection import select_document_keys, document_key, anti_join_ids
from tallyguard.llm.tasks import Batches, Columns, map_partitions, rebatch_by_text_size
from tallyguard.llm.words import select_texts
from tallyguard.sources.scratch import materialize, scratch_space

_CONTAMINATION_SCHEMA = (
    "doc_id long, item_id long, cosine double, overlap double, has_answer boolean"
)
_COSINE_BATCH_SIZE = 4_000_000
_VERIFY_BATCH_SIZE = 2000


@dataclass(frozen=True)
class MatchThresholds:
    """Minimum cosine for a candidate, and overlap to confirm it with or without the answer."""

    cosine: float = 0.4
    overlap: float = 0.6
    overlap_with_answer: float = 0.4


@dataclass(frozen=True)
class _ContaminationDetector:
    block: BenchmarkBlock
    space: LatentSpace
    evidence: MatchThresholds

    def leaks(self, batches: Batches) -> Iterator[Columns]:
        passages = self.block.sections.cut(PASSAGE_WORDS)
        benchmark_vectors = normalize_rows(
            self.space.project(self.block.terms, passages)
        )
        # Lower the threshold for items under half a passage, as surrounding text dilutes the match.
        min_cosines = self.evidence.cosine * np.sqrt(
            np.minimum(2 * passages.length / PASSAGE_WORDS, 1)
        )
        for batch in rebatch_by_text_size(batches):
            terms, doc_spans = self.block.read(batch["text"])
            for candidates, passage_idx, cosine in self._candidates(
                terms, doc_spans, benchmark_vectors, min_cosines
            ):
                yield self._confirm(
                    batch,
                    terms,
                    doc_spans,
                    candidates,
                    passages.owner[passage_idx],
                    cosine,
                )

    def _candidates(
        self,
        terms: np.ndarray,
        doc_spans: Spans,
        benchmark_vectors: np.ndarray,
        min_cosines: np.ndarray,
    ) -> Iterator[tuple[Spans, np.ndarray, np.ndarray]]:
        """Yield batches of candidates' starting spans, benchmark passage indices and cosines."""
        half_passages = doc_spans.cut(PASSAGE_WORDS // 2)
        batch_size = max(_COSINE_BATCH_SIZE // max(benchmark_vectors.shape), 1)
        for batch_start in range(0, len(half_passages.owner), batch_size):
            spans = half_passages.pick(slice(batch_start, batch_start + batch_size + 1))
            vectors = self.space.project(terms, spans)
            vectors[:-1] += (
                vectors[1:] * (np.diff(spans.owner) == 0).astype(np.float32)[:, None]
            )
            cosines = normalize_rows(vectors[:batch_size]) @ benchmark_vectors.T
            hits = np.flatnonzero(cosines >= min_cosines.astype(np.float32))
            for i in range(0, len(hits), _VERIFY_BATCH_SIZE):
                span_idx, passage_idx = np.divmod(
                    hits[i : i + _VERIFY_BATCH_SIZE], len(benchmark_vectors)
                )
                yield spans.pick(span_idx), passage_idx, cosines[span_idx, passage_idx]

    def _confirm(
        self,
        batch: pa.RecordBatch,
        terms: np.ndarray,
        doc_spans: Spans,
        candidates: Spans,
        section_indices: np.ndarray,
        cosine: np.ndarray,
    ) -> Columns:
        block = self.block
        thresholds = self.evidence
        docs = doc_spans.pick(candidates.owner)
        item_indices = block.sections.owner[section_indices]
        margin = block.sections.length[section_indices]
        start = np.maximum(candidates.start - margin, docs.start)
        end = np.minimum(
            candidates.start + PASSAGE_WORDS + margin, docs.start + docs.length
        )
        windows = Spans(candidates.owner, start, end - start).padded(terms, UNKNOWN)
        min_overlap = min(thresholds.overlap, thresholds.overlap_with_answer)
        overlap = block.subsequence_shares(
            section_indices, windows, self.space.idf, min_overlap
        )

        answer_end = np.minimum(
            end + block.answers.length[item_indices], docs.start + docs.length
        )
        has_answer = np.zeros(len(section_indices), bool)
        for i in np.flatnonzero(overlap >= min_overlap):
            has_answer[i] = block.has_answer(
                item_indices[i], terms[start[i] : answer_end[i]]
            )
        is_contaminated = (overlap >= thresholds.overlap) | has_answer
        return {
            "doc_id": batch["doc_id"].take(candidates.owner[is_contaminated]),
            "item_id": block.item_ids[item_indices[is_contaminated]],
            "cosine": cosine[is_contaminated].astype(np.float64),
            "overlap": overlap[is_contaminated],
            "has_answer": has_answer[is_contaminated],
        }


def _run_detector(detector: _ContaminationDetector, texts: DataFrame) -> DataFrame:
    broadcast_detector = texts.sparkSession.sparkContext.broadcast(detector)
    return map_partitions(
        texts,
        lambda batches: broadcast_detector.value.leaks(batches),
        _CONTAMINATION_SCHEMA,
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    evidence: MatchThresholds = MatchThresholds(),
    rank: int = 256,
    passes: int = 1,
    block_bytes: int = 256 << 10,
    seed: int = 0,
) -> DataFrame:
    """Return one ``doc_id, item_id, cosine, overlap, has_answer`` row per document-item match.

    Case and punctuation are ignored. Null and empty texts never match, nor do items with a null id
    or fewer than five words. A document that contains several items, even identical ones, gets a
    row for each. Duplicate rows count once. If either input is empty, the result is empty.

    Args:
        benchmark: A DataFrame with ``item_id``, ``text`` and an optional ``answer`` column.
        rank: Number of dimensions in the latent space.
        passes: Number of corpus scans for the SVD. Each one after the first is a power iteration.
        block_bytes: Approximate size of each benchmark block held in memory and broadcast.
            Each block scans the corpus ``passes + 2`` times.
    """
    if passes < 1:
        raise ValueError("The decomposition needs at least one pass")
    spark = documents.sparkSession
    texts = select_texts(documents).withColumn("text", F.make_valid_utf8("text"))
    with scratch_space(spark, "leaks") as scratch:
        block_matches = [spark.createDataFrame([], _CONTAMINATION_SCHEMA).limit(0)]
        for block in iter_benchmark_blocks(benchmark, block_bytes):
            space = fit_latent_space(texts.select("text"), block, rank, passes, seed)
            block_matches.append(
                scratch.keep(
                    _run_detector(_ContaminationDetector(block, space, evidence), texts)
                )
            )
        max_scores = [
            F.round(F.max(name), 4).alias(name) for name in ("cosine", "overlap")
        ]
        pairs = union_all(block_matches).groupBy("doc_id", "item_id")
        return materialize(
            pairs.agg(*max_scores, F.max("has_answer").alias("has_answer")), "leaks"
        )


def _find_contamination_by_key(
    documents: DataFrame, benchmark: DataFrame, evidence: MatchThresholds
) -> DataFrame:
    return find_contamination(
        documents.withColumn("doc_id", document_key()), benchmark, evidence=evidence
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    evidence: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns.

    Rows that share an id are kept or dropped together. A row with a null id is evaluated on its
    own text.
    """
    return anti_join_ids(
        documents,
        _find_contamination_by_key(documents, benchmark, evidence),
        document_key(),
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    evidence: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return each row's ``contaminated`` flag, matching ``item_ids`` and maximum ``overlap``.

    The flagged rows are exactly those that :func:`decontaminate` drops, including any with null ids.
    """
    matches = _find_contamination_by_key(documents, benchmark, evidence)
    matches_by_doc = matches.groupBy(F.col("doc_id").alias("key")).agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return (
        select_document_keys(documents)
        .join(matches_by_doc, "key", "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        )
    )
