"""The near-duplicate criterion, with task-local sketching and candidate verification."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tallyguard.llm import arrays, hyperminhash
from tallyguard.llm.tasks import Columns
from tallyguard.llm.words import Words

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_digest binary, registers binary"
SHINGLE_SCHEMA = "doc_id long, shingle long"
ROOT_SCHEMA = "hub long, doc_id long, root long"

# A pair is verified unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int
    threshold: Fraction
    banding: hyperminhash.Banding

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Compute the size, 128-bit digest and sketch registers of each text's shingle set."""
        hashes, offsets = self._hashed_sets(batch)
        digest_halves = [
            arrays.row_sums(values, offsets)
            for values in (hashes, arrays.mix64(hashes))
        ]
        row_offsets = np.arange(len(offsets))
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "set_digest": arrays.to_binary_array(
                np.stack(digest_halves, 1), 2 * row_offsets
            ),
            "registers": arrays.to_binary_array(
                hyperminhash.sketch(hashes, offsets),
                hyperminhash.NUM_BUCKETS * row_offsets,
            ),
        }

    def shingles(self, batch: pa.RecordBatch) -> Columns:
        """Return one row per distinct shingle of each text."""
        hashes, offsets = self._hashed_sets(batch)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        return {"doc_id": doc_ids, "shingle": hashes.view(np.int64)}

    def connect(self, tile: pa.Table) -> pa.Table:
        """Find the connected components of a tile, which is one or two blocks of a cluster.

        Rows marked ``attached`` are already connected to the cluster's ``hub``. Every other row
        gets a ``root``: the hub if it is now connected to it, otherwise its component's lowest id.
        """
        ids, blocks, attached = (
            tile[name].to_numpy() for name in ("doc_id", "block", "attached")
        )
        registers = arrays.get_binary_buffers(tile["registers"].combine_chunks())[0]
        registers = registers.view(hyperminhash.REGISTER_DTYPE).reshape(len(ids), -1)
        band_keys = self.banding.keys(registers)
        words = Words.between_spaces(tile["text"].combine_chunks())
        shingles, offsets = hyperminhash.exact_shingle_sets(words, self.shingle_words)
        shingle_sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        shingle_mask = np.zeros(shingles.max() + 1, bool)

        hub = tile["hub"][0].as_py()
        is_single_block = blocks.min() == blocks.max()
        roots = np.where(attached, hub, ids)
        for row in range(1, len(ids)):
            is_eligible = (roots[:row] != roots[row]) & (
                is_single_block | (blocks[:row] != blocks[row])
            )
            candidates = np.flatnonzero(is_eligible)
            candidates = candidates[(band_keys[candidates] == band_keys[row]).any(1)]
            candidates = self._promising(registers, sizes, row, candidates)
            shingle_mask[shingle_sets[row]] = True
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                intersection = np.count_nonzero(
                    shingle_mask.take(shingle_sets[candidate])
                )
                if self._reached(
                    int(intersection), int(sizes[row] + sizes[candidate] - intersection)
                ):
                    root_pair = (roots[row], roots[candidate])
                    merged_root = hub if hub in root_pair else min(root_pair)
                    roots[(roots == root_pair[0]) | (roots == root_pair[1])] = (
                        merged_root
                    )
                    candidates = candidates[roots[candidates] != roots[row]]
            shingle_mask[shingle_sets[row]] = False
        return pa.table({"hub": tile["hub"], "doc_id": ids, "root": roots}).filter(
            ~attached
        )

    def _hashed_sets(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return hyperminhash.hashed_shingle_sets(
            Words.between_spaces(batch["text"]), self.shingle_words
        )

    def _promising(
        self, registers: np.ndarray, sizes: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that may meet the threshold, highest Jaccard estimate first."""
        estimate, num_buckets = hyperminhash.estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        threshold = float(self.threshold)
        margin = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / num_buckets)
            + 1 / num_buckets
        )
        order = np.argsort(-estimate)
        return candidates[order[(estimate >= threshold - margin)[order]]]

    def _reached(self, intersection: int, union: int) -> bool:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
