"""Tokenize documents and split them into pieces that fit a training sequence."""

import re
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from threadmood.llm.buffers import binary_array, chunks, runs, text_bytes

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 64

_TOKENIZE_CHUNK_BYTES = 4 * 1024 * 1024
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


class Encoder:
    """Produces the same ids as a ``tokenizers`` definition, without adding special tokens.

    A plain byte-level BPE never merges across the space or newline before a word. For such
    tokenizers, texts are split there and each distinct word is encoded once, which is several times
    faster. For all other tokenizers, each text is encoded in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self._plain = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and (pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space)
            and all(
                re.fullmatch(r"[<\[]\S*", token.content) and not token.rstrip
                for token in added
            )
        )
        self._opens_word = np.full(256, self._plain)
        self._opens_word[list(_WHITESPACE_LEAD_BYTES + b"<[")] = False
        # Byte-level BPE maps printable bytes to themselves and the rest to code points from 256 up.
        alphabet = set(map(ord, ByteLevel.alphabet()))
        remapped = iter(sorted(alphabet - set(range(256))))
        self._spelling = [
            byte if byte in alphabet else next(remapped) for byte in range(256)
        ]
        self._merge = tokenizer.model.tokenize
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and the offsets bounding each text. Null counts as empty."""
        data, bounds = text_bytes(texts)
        is_separator = (data == ord(" ")) | (data == ord("\n"))
        is_separator[bounds[bounds > 0] - 1] = False
        separators = np.flatnonzero(is_separator)
        word_breaks = separators[self._opens_word[data[separators + 1]]]
        # A space belongs to the following word, while a newline is encoded separately.
        line_starts = word_breaks[data[word_breaks] == ord("\n")] + 1
        word_offsets = np.sort(
            np.concatenate([word_breaks, line_starts, bounds]), kind="stable"
        )
        words = binary_array(data, word_offsets).dictionary_encode()
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        get_cached = self._known.get
        encoded = [
            get_cached(word) or self._learn(word)
            for word in words.dictionary.to_numpy(False)
        ]
        ids, offsets = text_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            offsets[np.searchsorted(word_offsets, bounds)] // ID_TYPE.itemsize,
        )

    def _learn(self, word: bytes) -> bytes:
        stripped = word.rstrip(b".,:;!?")
        if not (
            self._plain
            and stripped.removeprefix(b" ").decode("utf-8", "replace").isalpha()
        ):
            text = word.decode("utf-8", "replace")
            ids = array(
                "I", self._tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
        elif stripped == word:
            # A run of letters is a single pre-token, so only the BPE merges need to be applied.
            tokens = self._merge(word.decode("latin-1").translate(self._spelling))
            ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            parts = stripped, word[len(stripped) :]
            ids = b"".join(
                [self._known.get(part) or self._learn(part) for part in parts]
            )
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize (``doc_id``, ``text``) rows, append ``end_id`` to each, and split long documents.

    Only documents longer than ``max_length`` tokens are split, and every piece but the first has
    exactly that length. Null or empty text yields only the end token. Every row is a document, even
    if its id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    No shuffle is required.

    Args:
        tokenizer_file: path to a ``tokenizers`` JSON file. It only needs to exist on the driver.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
        and ``ids`` as little-endian unsigned 32-bit integers.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        partial(_tokenize_and_split, definition, max_length, end_id), _PIECE_SCHEMA
    )


def _tokenize_and_split(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition.value)
        for part in chunks(batch["text"], _TOKENIZE_CHUNK_BYTES):
            ids, bounds = encoder.encode(batch["text"][part])
            ids = np.insert(ids, bounds[1:], end_id)
            n_tokens = np.diff(bounds) + 1
            n_pieces = -(-n_tokens // max_length)
            doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
            piece_idx = runs(0, n_pieces)
            stop = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_length
            length = np.minimum(stop, max_length)
            offsets = np.concatenate([[0], np.cumsum(length)]) * ID_TYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][part].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": binary_array(ids, offsets).cast(pa.binary()),
                }
            )
