"""Arrow batches of texts as numpy buffers, for the work that is done inside tasks."""

from collections.abc import Iterator
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 1024 * 1024

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + whitespace).encode(),
    (ascii_lowercase + " " * len(whitespace)).encode(),
)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a list into slices, in each of which the sizes after the first sum to under ``limit``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of whole texts with about ``limit`` bytes each, which bound a task's memory."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def runs(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return np.flatnonzero(differs)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets that bound each. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The stretches of a buffer between 64-bit byte offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """The words of several texts.

    Attributes:
        data: every word followed by one space.
        offsets: where each word starts in ``data``, and where the last one's space ends.
        counts: the number of words in each text.
    """

    data: bytes
    offsets: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space, and lower-case A to Z."""
    data, bounds = text_bytes(texts)
    data = np.frombuffer(
        np.insert(data, bounds[1:], _SPACE).tobytes().translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    in_word = data != _SPACE
    ends_word = ~in_word & np.roll(in_word, 1)
    words_before = np.searchsorted(
        np.flatnonzero(ends_word), bounds + np.arange(len(bounds))
    )
    data = data[in_word | ends_word]
    offsets = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
    return Words(data.tobytes(), offsets, np.diff(words_before))
