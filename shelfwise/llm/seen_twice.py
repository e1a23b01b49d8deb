"""Two Bloom filters that tell hashes seen again from those seen once, filled on the whole cluster.

The filters have a fixed size, so they can be merged piece by piece and shipped
to every task. A hash that was seen twice is always found; one seen once is
found by chance, the more often the fuller the filters are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import slices

PROBES = 3
PIECES = 32


class SeenTwice:
    """Two Bloom filters over 64-bit hashes: those seen, and those seen again."""

    def __init__(self, once: np.ndarray, twice: np.ndarray):
        self.once, self.twice = once, twice

    @classmethod
    def empty(cls, bits: int) -> SeenTwice:
        return cls(np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8))

    @classmethod
    def unpacked(cls, packed: tuple[bytes, bytes], bits: int) -> SeenTwice:
        return cls(*[np.frombuffer(pa.decompress(p, bits // 8, codec="zstd"), np.uint8).copy() for p in packed])

    def packed(self) -> tuple[bytes, bytes]:
        return tuple(pa.compress(f.tobytes(), codec="zstd", asbytes=True) for f in (self.once, self.twice))

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes; one that stands here twice counts as seen again."""
        values, counts = np.unique(hashes, return_counts=True)
        mark(self.twice, values[(counts > 1) | marked(self.once, values)])
        mark(self.once, values)

    def merge(self, other: SeenTwice) -> None:
        self.twice |= other.twice | (self.once & other.once)
        self.once |= other.once


def places(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The bits of each hash, one row per probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) % np.uint64(8 * len(bitmap)) for i in range(PROBES)])


def mark(bitmap: np.ndarray, hashes: np.ndarray) -> None:
    at = places(bitmap, hashes).ravel()
    np.bitwise_or.at(bitmap, at >> np.uint64(3), (1 << (at & np.uint64(7))).astype(np.uint8))


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = places(bitmap, hashes)
    return ((bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def unpacked_filter(packed: bytes, bits: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, bits // 8, codec="zstd"), np.uint8)


def twice_seen(docs: DataFrame, hashes_of: Callable[[str], np.ndarray], bits: int, text: str = "text") -> bytes:
    """The packed filter of the hashes that ``hashes_of`` gives more than once over all texts.

    Every task fills filters of its own. They are cut into ``PIECES``, and the
    pieces of one place are merged by one task each, so the session only
    collects the finished filter, whose size is ``bits``.
    """
    size = bits // 8 // PIECES

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenTwice.empty(bits)
        for batch in batches:
            for part in slices(batch, 0):
                hashes = [hashes_of(value) for value in part.column(0).to_pylist()]
                seen.add(np.concatenate([np.empty(0, np.uint64), *hashes]))
        for piece in range(PIECES):
            at = slice(piece * size, (piece + 1) * size)
            once, twice = SeenTwice(seen.once[at], seen.twice[at]).packed()
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "once": [once], "twice": [twice]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, SeenTwice] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                piece, once, twice = (column[row].as_py() for column in batch.columns)
                merged.setdefault(piece, SeenTwice.empty(8 * size)).merge(SeenTwice.unpacked((once, twice), 8 * size))
        for piece, seen in merged.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "twice": [seen.packed()[1]]})

    filled = docs.select(F.coalesce(F.col(text), F.lit(""))).mapInArrow(fill, "piece int, once binary, twice binary")
    pieces = filled.repartition(PIECES, "piece").mapInArrow(merge, "piece int, twice binary").collect()
    whole = np.zeros(bits // 8, np.uint8)
    for piece, twice in pieces:
        whole[piece * size : (piece + 1) * size] = unpacked_filter(bytes(twice), 8 * size)
    return pa.compress(whole.tobytes(), codec="zstd", asbytes=True)
