"""Content-defined chunking by rolling hash, so identical passages split the same at any offset."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from threadmood.llm.buffers import text_bytes

# Rolling window size in bytes, which is also the hash width in bits.
WINDOW_BYTES = 16

# A pseudorandom value for each possible byte.
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(2 * 256), "<u2")


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the Gear hash (Xia et al., 2014) at each byte: ``2 * prev_hash + table[byte]``."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def split_into_chunks(texts: pa.Array, mean_bytes: int) -> list[list[bytes]]:
    """Split each text into content-defined chunks. Null or empty text yields no chunks.

    A boundary is placed at any character, even mid-word, where the hash is below a threshold, unless
    it closely follows the start of the text or another candidate boundary. Each boundary depends
    only on nearby bytes.
    """
    data, offsets = text_bytes(texts)
    candidates = (
        np.flatnonzero(rolling_hashes(data)[:-1] < 2**WINDOW_BYTES // mean_bytes) + 1
    )
    relative_offsets = (
        candidates - offsets[np.searchsorted(offsets, candidates, "right") - 1]
    )
    is_char_start = data[candidates] & 0xC0 != 0x80
    candidates = np.union1d(
        candidates[is_char_start & (relative_offsets >= WINDOW_BYTES)], offsets
    )
    boundaries = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= mean_bytes // 8], offsets
    )
    buffer = data.tobytes()
    chunks = [buffer[start:stop] for start, stop in pairwise(boundaries.tolist())]
    return [
        chunks[first:end]
        for first, end in pairwise(np.searchsorted(boundaries, offsets).tolist())
    ]
