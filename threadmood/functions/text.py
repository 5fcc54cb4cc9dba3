"""Column expressions for cleaning, concatenating and tokenizing text."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Characters to trim: Unicode whitespace plus the four ASCII separator control characters.
WHITE_SPACE = UNICODE_WHITE_SPACE + "\x1c\x1d\x1e\x1f"

# A word is a maximal run of Unicode letters and straight apostrophes.
WORD_CHARACTER = r"[\p{L}']"
WORD_PATTERN = f"{WORD_CHARACTER}+"
_NON_WHITE_SPACE = f"[^{UNICODE_WHITE_SPACE}]"


@cache
def string_array(values: tuple[str, ...]) -> Column:
    """Build an ``array<string>`` literal, which may be empty."""
    return F.lit(list(values)).cast("array<string>")


def single_line(text: Column | str) -> Column:
    """Replace each line feed with a space. Null becomes an empty string."""
    return F.coalesce(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit(""))


def combine_text(title: Column | str, body: Column | str) -> Column:
    """Concatenate title and body with a space into a single trimmed line."""
    return F.btrim(single_line(F.concat_ws(" ", title, body)), F.lit(WHITE_SPACE))


def is_non_empty(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only Unicode whitespace."""
    return ~F.coalesce(F.rlike(text, F.lit(_NON_WHITE_SPACE)), F.lit(False))


def has_lower_case(text: Column | str) -> Column:
    """Check whether a string contains a lowercase letter in any script."""
    return F.rlike(text, F.lit(r"\p{Ll}"))


def tokens(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text, preserving case. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def lower_each(texts: Column | str) -> Column:
    """Lowercase each string in an array."""
    return F.transform(texts, lambda text: F.lower(text))


def words(text: Column | str) -> Column:
    """Tokenize text, then lowercase it. Lowercasing first could split a word, e.g. at U+0130."""
    return lower_each(tokens(text))


def contains_all(array: Column | str, required: Column | str) -> Column:
    """Check whether ``array`` contains all ``required`` elements; true if none are required."""
    return F.forall(required, lambda element: F.array_contains(array, element))


def _fold_case(text: Column) -> Column:
    """Lowercase text and normalize final sigma, the only context-sensitive case mapping."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def contains_all_words(text: Column, keywords: Column) -> Column:
    """Check whether the text contains all the lowercase ``keywords`` as whole words.

    A substring prefilter rejects most rows, so they are never tokenized.
    """
    is_candidate = F.forall(
        keywords, lambda word: _fold_case(text).contains(_fold_case(word))
    )
    return is_candidate & contains_all(words(text), keywords)
