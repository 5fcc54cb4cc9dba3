"""Tokenization shared by the word-based models, producing one row per token of each text."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.text import (
    WORD_CHARACTER,
    WORD_PATTERN,
    has_lower_case,
    lower_each,
    tokens,
)
from threadmood.operators.lookup import measure_size_in_bytes
from threadmood.scoring.modifiers import Modifiers

# Size limit for symbols (about 200,000 phrases), since they are sent to every task in the plan.
SYMBOL_BYTES = 16 * 1024 * 1024


def _is_word(token: Column) -> Column:
    return token.rlike(rf"\A{WORD_PATTERN}\z")


def _escape_regex(text: str) -> str:
    return re.sub(r"[^\w ]", lambda match: rf"\x{{{ord(match[0]):x}}}", text)


def _fold_case(character: str) -> str:
    """Map characters that a case-insensitive regex treats as equal to one canonical character."""
    upper = character.upper()
    return (upper if len(upper) == 1 else character).lower()[0]


def _build_trie_pattern(entries: list[str]) -> str:
    """Build a prefix-trie regex from sorted, distinct strings, preferring the longest match."""
    prefix = commonprefix(entries)
    if len(entries) == 1:
        return _escape_regex(prefix)
    suffix_groups = groupby(
        (entry[len(prefix) :] for entry in entries), lambda suffix: suffix[:1]
    )
    branches = [_build_trie_pattern(list(suffixes)) for _, suffixes in suffix_groups]
    return f"{_escape_regex(prefix)}(?:{'|'.join(reversed(branches))})"


@dataclass(frozen=True)
class Symbols:
    """Word table entries that are not single words, such as emoticons, emoji and phrases.

    Matching is case-insensitive and runs left to right. The longest symbol that does not split a
    word becomes one token.
    """

    entries: tuple[str, ...]

    @classmethod
    def of(cls, *tables: DataFrame) -> "Symbols":
        """Collect symbols from the ``word`` column. They are inlined in the plan as one regex.

        Raises:
            ValueError: if their total size exceeds ``SYMBOL_BYTES``. Single words are not counted.
        """
        entries_df = reduce(DataFrame.union, (table.select("word") for table in tables))
        symbols_df = entries_df.filter(
            (F.col("word") != "") & ~_is_word(F.col("word"))
        ).distinct()
        if measure_size_in_bytes(symbols_df) > SYMBOL_BYTES:
            raise ValueError(
                f"The symbols and phrases take more than {SYMBOL_BYTES} bytes."
            )
        return cls(tuple(sorted(word for (word,) in symbols_df.collect())))

    @cached_property
    def pattern(self) -> str:
        """A regex that matches a symbol, falling back to a word."""
        if not self.entries:
            return WORD_PATTERN
        entries = sorted({"".join(map(_fold_case, entry)) for entry in self.entries})
        first_chars = _escape_regex("".join(sorted({entry[0] for entry in entries})))
        inside_word = f"(?<={WORD_CHARACTER}){WORD_CHARACTER}"
        return f"(?iu:(?=[{first_chars}]){_build_trie_pattern(entries)})(?!{inside_word})|{WORD_PATTERN}"

    def count(self, text: Column | str) -> Column:
        """Count the symbol tokens in a text."""
        return F.size(
            F.filter(tokens(text, self.pattern), lambda token: ~_is_word(token))
        )


def tokenize_texts(
    texts_df: DataFrame,
    key_cols: Sequence[str],
    modifiers: Modifiers,
    look_back: int,
    symbols: Symbols | None = None,
) -> DataFrame:
    """Explode ``text`` into token rows, at least one per text. A null ``word`` marks padding.

    Each row has everything the scoring rules need, but omits the full text and its word array so
    that the cost stays linear in the text length.

    Returns:
        A DataFrame with ``key_cols``, the lowercase ``word``, its original form (``_written``),
        whether all caps would count as emphasis (``_can_shout``), the context columns from
        ``modifiers``, and the text's token (``_length``) and exclamation (``_exclamations``) counts.
    """
    raw_tokens = tokens("text", WORD_PATTERN if symbols is None else symbols.pattern)
    without_exclamations = F.replace("text", F.lit("!"), F.lit(""))
    token_arrays_df = texts_df.withColumn("_written", raw_tokens).select(
        *key_cols,
        F.size("_written").alias("_length"),
        has_lower_case("text").alias("_can_shout"),
        (F.octet_length("text") - F.octet_length(without_exclamations)).alias(
            "_exclamations"
        ),
        "_written",
        lower_each("_written").alias("word"),
    )
    tokens_df = modifiers.tokens(token_arrays_df, key_cols, look_back)
    if symbols is None:
        return tokens_df
    return tokens_df.withColumn(
        "_can_shout", F.col("_can_shout") & F.col("_written").rlike(r"\p{L}")
    )
