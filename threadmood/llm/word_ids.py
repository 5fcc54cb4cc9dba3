"""Cache token ids per word, for tokenizers that encode a word the same way in any context."""

import json
import re
from array import array
from collections.abc import Callable

from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

MAX_CACHED_WORDS = 700_000
MAX_CACHED_WORD_LENGTH = 64

# Split pattern of lowercasing end-of-word tokenizers: contractions, letters, a digit, or symbols.
_WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Precomposed Latin and Cyrillic letters that lowercase to one character, then trailing punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+)([.,:;!?]*)")


def supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Check if a tokenizer is known to lowercase, drop whitespace and never merge across it."""
    collapse_whitespace = normalizers.Replace(Regex(r"\s+"), " ")
    split = pre_tokenizers.Split(Regex(_WORD_END_SPLIT), "removed", invert=True)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    expected = (
        normalizers.Sequence(
            [normalizers.NFC(), collapse_whitespace, normalizers.Lowercase()]
        ),
        pre_tokenizers.Sequence([split, byte_level]),
    )
    actual = tokenizer.normalizer, tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return list(map(_get_step_config, actual)) == list(
        map(_get_step_config, expected)
    ) and all(re.fullmatch(r"[<\[]\S*", token.content) for token in added)


class WordIdCache(dict[bytes, bytes]):
    """Token ids of recently seen words, for a tokenizer that passes ``supports_word_caching``.

    Args:
        encode: encodes arbitrary text using the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[bytes], bytes]):
        self._merge = tokenizer.model.tokenize
        self._encode = encode
        # Byte-level BPE maps printable bytes to themselves and the rest to code points from 256 up.
        alphabet = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        remapped = iter(sorted(alphabet - set(range(256))))
        self._spelling = [
            byte if byte in alphabet else next(remapped) for byte in range(256)
        ]

    def __missing__(self, word: bytes) -> bytes:
        word_match = _PLAIN_WORD.fullmatch(word.decode(errors="replace"))
        if not word_match:
            ids = self._encode(word)
        elif (letters := word_match[1].lower().encode()) != word:
            ids = self[letters] + self[word_match[2].encode()]
        else:
            # Lowercase letters already form a single pre-token, so only the BPE merges are needed.
            tokens = self._merge(word.decode("latin-1").translate(self._spelling))
            ids = array("i", [token.id for token in tokens]).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _get_step_config(
    step: normalizers.Normalizer | pre_tokenizers.PreTokenizer | None,
) -> dict | None:
    return None if step is None else json.loads(step.__getstate__())
