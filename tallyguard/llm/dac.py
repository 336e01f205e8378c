"""Directly addressable codes (DACs), based on Brisaboa, Ladra and Navarro (2013).

Each value is split into chunks, least significant bits first. Level ``k`` stores the ``k``-th chunk
of each value that has one, plus a continuation bitmap. A value's index on the next level is the
number of set bits before it, which a rank directory provides from one block of the bitmap. Small
values therefore take little space, and any value can be read with a few seeks, without decoding
its neighbours.

All fields are little-endian::

    "DAC1", number of levels (u32)
    per level: chunk width in bits (u64), number of chunks (u64)
    per level: the chunks, packed in pairs; then, except on the last level,
               per 512 chunks: the number of preceding set bits (u64) and their bitmap (64 bytes)
"""

import struct
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

_MAGIC = b"DAC1"
_HEADER = struct.Struct("<4sI")
_LEVEL_HEADER = struct.Struct("<QQ")
_BLOCK = 512
_DIRECTORY = np.dtype([("rank", "<u8"), ("bits", "u1", _BLOCK // 8)])
# A pair of chunks is byte-aligned at each of these widths.
_WIDTHS = (4, 8, 12, 16)


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the per-level chunk widths that minimise the encoded size of ``values``."""
    chunk_counts = {
        shift: np.count_nonzero(values >= 1 << shift) for shift in range(4, 32, 4)
    }
    chunk_counts[0] = len(values)

    @cache
    def find_best_layout(shift: int) -> tuple[float, tuple[int, ...]]:
        candidates = []
        for width in _WIDTHS:
            if chunk_counts.get(shift + width):
                remaining_bits, widths = find_best_layout(shift + width)
                bits = width + 8 * _DIRECTORY.itemsize / _BLOCK
                candidates.append(
                    (chunk_counts[shift] * bits + remaining_bits, (width, *widths))
                )
            else:
                candidates.append((chunk_counts[shift] * width, (width,)))
        return min(candidates)

    return find_best_layout(0)[1]


def _pack(chunks: np.ndarray, width: int) -> bytes:
    pairs = chunks[::2].astype("<u4")
    pairs[: len(chunks) // 2] |= chunks[1::2] << width
    return np.ndarray(len(pairs), f"V{width // 4}", pairs, strides=(4,)).tobytes()


def _unpack(data: bytes, width: int, count: int) -> np.ndarray:
    pairs = np.ndarray(-(-count // 2), "<u4", data + bytes(4), strides=(width // 4,))
    return np.stack([pairs, pairs >> width], 1).ravel()[:count] & (1 << width) - 1


def _build_rank_directory(continuation_bits: np.ndarray) -> bytes:
    padded = np.pad(continuation_bits, (0, -len(continuation_bits) % _BLOCK))
    blocks = np.zeros(len(padded) // _BLOCK, _DIRECTORY)
    blocks["bits"] = np.packbits(padded, bitorder="little").reshape(len(blocks), -1)
    blocks["rank"][1:] = np.bitwise_count(blocks["bits"]).sum(1).cumsum()[:-1]
    return blocks.tobytes()


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as a DAC."""
    widths = find_optimal_widths(values)
    header = [_HEADER.pack(_MAGIC, len(widths))]
    body = []
    for level, width in enumerate(widths, 1):
        header.append(_LEVEL_HEADER.pack(width, len(values)))
        body.append(_pack(values & (1 << width) - 1, width))
        if level < len(widths):
            continuation_bits = values >= 1 << width
            body.append(_build_rank_directory(continuation_bits))
            values = values.take(np.flatnonzero(continuation_bits)) >> width
    return b"".join(header + body)


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks_at: int

    @property
    def directory_at(self) -> int:
        return self.chunks_at + -(-self.count // 2) * (self.width // 4)

    @property
    def directory_size(self) -> int:
        return -(-self.count // _BLOCK) * _DIRECTORY.itemsize


class DacReader:
    """Random-access reader for the DAC that starts at ``offset`` in an open file."""

    def __init__(self, file: pa.NativeFile, offset: int = 0) -> None:
        magic, num_levels = _HEADER.unpack(file.read_at(_HEADER.size, offset))
        if magic != _MAGIC:
            raise ValueError(f"No directly addressable code starts at byte {offset}")
        level_headers = file.read_at(
            num_levels * _LEVEL_HEADER.size, offset + _HEADER.size
        )
        self._file, self._levels = file, []
        level_offset = offset + _HEADER.size + len(level_headers)
        for width, count in _LEVEL_HEADER.iter_unpack(level_headers):
            self._levels.append(level := _Level(width, count, level_offset))
            level_offset = level.directory_at + level.directory_size

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        """Decode the value at ``index``, reading at most 76 bytes per level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            pair = self._number(level.width // 4, level.chunks_at, index // 2)
            value |= (pair >> index % 2 * level.width & (1 << level.width) - 1) << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(index, _BLOCK)
            entry = self._number(_DIRECTORY.itemsize, level.directory_at, block)
            bitmap, rank = divmod(entry, 1 << 64)
            if not bitmap >> bit & 1:
                break
            index = rank + (bitmap & (1 << bit) - 1).bit_count()
            shift = shift + level.width
        return value

    def _number(self, size: int, start: int, index: int) -> int:
        return int.from_bytes(self._file.read_at(size, start + index * size), "little")

    def read_all(self) -> np.ndarray:
        """Decode all values, working from the last level to the first."""
        high_bits = None
        for level in reversed(self._levels):
            packed = self._file.read_at(
                level.directory_at - level.chunks_at, level.chunks_at
            )
            values = _unpack(packed, level.width, level.count)
            if high_bits is not None:
                directory = self._file.read_at(level.directory_size, level.directory_at)
                bitmap = np.frombuffer(directory, _DIRECTORY)["bits"]
                continuation_bits = np.unpackbits(bitmap, bitorder="little")
                values[np.flatnonzero(continuation_bits.view(bool))] |= (
                    high_bits << level.width
                )
            high_bits = values
        return high_bits
