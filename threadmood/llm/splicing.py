"""Merge the token ids of separately encoded chunks into the ids of the full text.

Ids are passed around as bytes, ``ID_BYTES`` per id, so concatenation and comparison are cheap.
"""

from array import array
from collections.abc import Iterable
from functools import partial

from tokenizers import Tokenizer

from threadmood.llm.word_ids import WordIdCache, supports_word_caching

ID_BYTES = 4

_MIN_CONTEXT_LENGTH = 8


class ChunkedEncoder:
    """Encodes UTF-8 chunks with a ``tokenizers`` definition and re-encodes their boundaries."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode_whole = partial(_encode_whole, tokenizer)
        use_word_cache = supports_word_caching(tokenizer)
        self._words = (
            WordIdCache(tokenizer, self._encode_whole) if use_word_cache else None
        )
        added = tokenizer.get_added_tokens_decoder().values()
        self._reach = max(
            [_MIN_CONTEXT_LENGTH, *(len(token.content.encode()) for token in added)]
        )

    def encode(self, text: bytes) -> bytes:
        """Encode a single chunk in isolation, without adding special tokens."""
        if self._words is None:
            return self._encode_whole(text)
        return b"".join(map(self._words.__getitem__, text.split()))

    def splice(self, text: bytes, chunks: Iterable[tuple[int, bytes]]) -> bytes:
        """Return the ids of the full text, given each chunk's byte length and ids in order."""
        ids, boundary = bytearray(), 0
        for length, chunk_ids in chunks:
            if boundary:
                self._mend(ids, chunk_ids, text, boundary, boundary + length)
            else:
                ids += chunk_ids
            boundary += length
        return bytes(ids)

    def _mend(
        self, ids: bytearray, chunk_ids: bytes, text: bytes, boundary: int, end: int
    ) -> None:
        """Extend the ids of ``text[:boundary]`` in place to those of ``text[:end]``.

        A window from a space before the boundary to one after it is re-encoded, both in full and as
        two halves. It is widened until each half reproduces the ids being replaced, and the full
        window starts and ends with the same tokens as the halves. The boundary then has no effect
        outside the window.
        """
        context_length = self._reach
        while True:
            start = max(text.rfind(b" ", 0, max(boundary - context_length, 0)), 0)
            stop = text.find(b" ", boundary + context_length, end)
            stop = end if stop < 0 else stop
            left = self.encode(text[start:boundary]) if start else bytes(ids)
            right = self.encode(text[boundary:stop]) if stop < end else chunk_ids
            window = self.encode(text[start:stop])
            left_matches = not start or (
                ids.endswith(left) and window.startswith(left[:ID_BYTES])
            )
            right_matches = stop == end or (
                chunk_ids.startswith(right) and window.endswith(right[-ID_BYTES:])
            )
            if left_matches and right_matches:
                ids[len(ids) - len(left) :] = window + chunk_ids[len(right) :]
                return
            context_length = 2 * max(
                context_length, min(boundary - start, stop - boundary)
            )


def _encode_whole(tokenizer: Tokenizer, text: bytes) -> bytes:
    encoding = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False)
    return array("i", encoding.ids).tobytes()
