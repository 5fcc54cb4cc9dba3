"""Partial sums per n-gram, serialized into compact blocks for shuffling."""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard

from threadmood.llm.buffers import run_starts

_ROWS_PER_MERGE = 1_500_000


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash for each row of the unsigned integer columns."""
    # The increment and the multipliers come from the SplitMix64 generator.
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column
        hashes += 0x9E3779B97F4A7C15
        hashes *= 0xBF58476D1CE4E5B9
        hashes ^= hashes >> 32
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 32
    return hashes


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each hash to a shard. Shards are equal ranges, so sorted hashes are in shard order."""
    return (keys >> 32) * n_shards >> 32


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of unsigned integers using NumPy's much faster plain sort.

    The low bits of each key are replaced with its index. A second sort fixes the few keys that
    differ only in those bits, which takes a single pass on nearly sorted input.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys.astype(np.uint64) << 64 - 8 * keys.itemsize
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def downcast_unsigned(column: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned type that holds them."""
    return column.astype(np.min_scalar_type(column.max(initial=0)), copy=False)


class Tally(NamedTuple):
    """Columnar n-gram aggregates: one ``words`` column per position, plus the ``sums`` columns."""

    words: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def merge(cls, parts: Iterable["Tally"]) -> "Tally | None":
        """Incrementally aggregate partial sums by n-gram. Return None if ``parts`` is empty."""
        buffered, pending_rows = [], 0
        for part in parts:
            buffered.append(part)
            pending_rows += len(part.sums[0])
            if pending_rows > _ROWS_PER_MERGE:
                buffered, pending_rows = [cls._added(buffered)], 0
        return cls._added(buffered) if pending_rows else next(iter(buffered), None)

    @classmethod
    def _added(cls, parts: Sequence["Tally"]) -> "Tally":
        words = [
            np.concatenate(column) for column in zip(*(part.words for part in parts))
        ]
        keys = hash_rows(words)
        order = stable_argsort(keys)
        starts = run_starts(keys[order])
        sums = (
            np.concatenate(column)[order]
            for column in zip(*(part.sums for part in parts))
        )
        totals = [
            downcast_unsigned(np.add.reduceat(column, starts, dtype=np.uint64))
            for column in sums
        ]
        first_idx = order[starts]
        return cls([column[first_idx] for column in words], totals)

    def to_blocks(self, n_shards: int, span: int = 1) -> Iterator[tuple[int, bytes]]:
        """Yield a compressed block per ``span`` consecutive shards, keyed by one of those shards.

        The first word column is sorted and delta-encoded. Each byte plane of each column is then
        compressed separately, which brings frequency-ranked word ids close to their entropy.
        """
        shard_groups = downcast_unsigned(
            assign_shards(hash_rows(self.words), n_shards) // span
        )
        order = stable_argsort(self.words[0])
        order = order[np.argsort(shard_groups[order], kind="stable")]
        columns = [column[order] for column in (*self.words, *self.sums)]
        header = bytes(
            [len(self.words), len(columns), *(column.itemsize for column in columns)]
        )
        compressor = zstandard.ZstdCompressor(level=1)
        for start, stop in pairwise([*run_starts(shard_groups[order]), len(order)]):
            first, *rest = (column[start:stop] for column in columns)
            stream, parts = compressor.compressobj(), [header]
            for column in np.diff(first, prepend=first.dtype.type(0)), *rest:
                for plane in column.view(np.uint8).reshape(stop - start, -1).T:
                    parts.append(stream.compress(plane.tobytes()))
                    parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            base_shard = int(shard_groups[order[start]]) * span
            block = b"".join([*parts, stream.flush()])
            yield base_shard + zlib.crc32(block) % min(
                span, n_shards - base_shard
            ), block

    @classmethod
    def from_block(cls, block: bytes) -> "Tally":
        """Deserialize a block produced by ``to_blocks``."""
        width, sizes = block[0], block[2 : 2 + block[1]]
        data = (
            zstandard.ZstdDecompressor()
            .decompressobj()
            .decompress(block[2 + len(sizes) :])
        )
        planes = np.frombuffer(data, np.uint8).reshape(sum(sizes), -1)
        deltas, *rest = (
            np.stack(list(group), axis=1).view(f"u{len(group)}").ravel()
            for group in np.split(planes, np.cumsum(list(sizes))[:-1])
        )
        return cls(
            [np.cumsum(deltas, dtype=deltas.dtype), *rest[: width - 1]],
            rest[width - 1 :],
        )
