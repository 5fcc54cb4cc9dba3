"""Exact arithmetic on integer vectors stored as bit planes.

Plane i holds bit i of every component of a vector, packed 64 components per word. Components use
two's complement, so plane i has weight 2^i, negated for the last (sign) plane. The dot product of
two vectors is the sum, over all pairs of planes, of both weights times the popcount of their AND.

Bit-plane arrays have shape (planes, words, vectors).
"""

import numpy as np
import pyarrow as pa

from threadmood.llm.buffers import binary_array, text_bytes

WORD_BITS = 64

_WORD = np.dtype("<u8")
# Sized so that a batch stays in the CPU cache during the popcount.
_WORDS_PER_BATCH = 100_000


def words_per_plane(dimensions: int) -> int:
    """Return the number of 64-bit words in one plane."""
    return -(-dimensions // WORD_BITS)


def pack(vectors: np.ndarray) -> np.ndarray:
    """Pack the rows of a matrix into the fewest bit planes that fit every component."""
    vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % WORD_BITS)))
    depth = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    bits = ((vectors >> plane & 1).astype(bool) for plane in range(depth))
    return np.stack(
        [np.packbits(row, axis=1, bitorder="little").view(_WORD).T for row in bits]
    )


def unpack(planes: np.ndarray) -> np.ndarray:
    """Invert ``pack``, returning the matrix with its rows zero-padded to a word boundary."""
    by_vector = np.ascontiguousarray(planes.swapaxes(1, 2)).view(np.uint8)
    bits = np.unpackbits(by_vector, axis=2, bitorder="little")
    return np.einsum("p,pvc->vc", _weights(planes), bits)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise dot products between a small ``left`` and a large ``right`` vector set."""
    result = np.zeros((left.shape[2], right.shape[2]), np.int64)
    step = _WORDS_PER_BATCH // max(left.size, 1) + 1
    for tile in (
        slice(start, start + step) for start in range(0, right.shape[2], step)
    ):
        for weight, plane in zip(_weights(right), right):
            popcounts = np.bitwise_count(left[:, :, :, None] & plane[:, None, tile])
            result[:, tile] += np.einsum(
                "p,pwlr->lr", weight * _weights(left), popcounts
            )
    return result


def squared_norms(planes: np.ndarray) -> np.ndarray:
    """Compute the squared L2 norm of each vector."""
    weights = _weights(planes)
    return sum(
        np.einsum("p,pwv->v", weight * weights, np.bitwise_count(planes & plane))
        for weight, plane in zip(weights, planes)
    )


def to_bytes(planes: np.ndarray) -> pa.Array:
    """Serialize each vector's planes, dropping redundant sign-extension planes."""
    depth, n_words, _ = planes.shape
    differs_from_sign = (planes[:-1] != planes[-1]).any(axis=1)
    depths = (differs_from_sign * np.arange(1, depth)[:, None]).max(
        axis=0, initial=0
    ) + 1
    trimmed_planes = planes.transpose(2, 0, 1)[np.arange(depth) < depths[:, None]]
    offsets = np.concatenate([[0], np.cumsum(depths)]) * n_words * _WORD.itemsize
    return binary_array(trimmed_planes.tobytes(), offsets).cast(pa.binary())


def from_bytes(serialized: pa.Array, n_words: int) -> np.ndarray:
    """Deserialize the output of ``to_bytes``, sign-extending all vectors to a common bit depth."""
    data, offsets = text_bytes(serialized)
    starts = offsets // (n_words * _WORD.itemsize)
    depths = np.diff(starts)
    indices = starts[:-1] + np.minimum(
        np.arange(depths.max(initial=1))[:, None], depths - 1
    )
    return np.ascontiguousarray(
        data.view(_WORD).reshape(-1, n_words)[indices].swapaxes(1, 2)
    )


def _weights(planes: np.ndarray) -> np.ndarray:
    weights = 1 << np.arange(len(planes), dtype=np.int64)
    weights[-1] *= -1
    return weights
