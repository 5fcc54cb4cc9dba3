"""Replace personally identifiable information (PII) with keyed, format-preserving pseudonyms."""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.columns import unwrap, wrap
from threadmood.llm.feistel import permute_fields
from threadmood.llm.pii_formats import FORMATS, PiiFormat

_REWRITE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, length: int>>"
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})


def pseudonymize(
    docs: DataFrame, key: bytes, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Pseudonymize the PII in the ``text`` column and report the replaced spans.

    Covers card numbers, IBANs, social security numbers, phone numbers, IP addresses, email
    addresses in any script, and dates (numeric, English, French, Spanish or German). Only valid
    values are replaced, each with another valid value in the same format.

    The mapping is a permutation that depends only on ``key``: equal values get the same pseudonym
    across documents and runs, distinct values stay distinct, and no lookup table is stored. No
    shuffle is required.

    All rows and other columns are preserved. Text without PII, including null, empty or very long
    text, is unchanged and has no spans. Duplicate rows stay equal, and empty input returns no rows.

    Returns:
        The input rows with the rewritten ``text``, ``n_replaced`` and ``spans``: each pseudonym's
        ``kind``, zero-based ``start`` and ``length`` in code points. Existing columns with these
        names are overwritten.
    """
    return _rewrite_documents(docs, key, 1, formats)


def restore(
    docs: DataFrame, key: bytes, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key.

    A single-digit day or month may gain a leading zero. If four digits immediately precede a
    grouped card number, they may be matched as its first group, and the number is not restored.
    """
    return _rewrite_documents(docs, key, -1, formats)


def _rewrite_documents(
    docs: DataFrame, key: bytes, steps: int, formats: Sequence[PiiFormat]
) -> DataFrame:
    if not key:
        raise ValueError("The key must not be empty.")
    rewrite_udf = F.arrow_udf(
        lambda texts: _rewrite_batch(key, steps, formats, texts), _REWRITE_SCHEMA
    )
    # Prefilter in the JVM: every format contains a digit, an at sign or closely spaced colons.
    candidate_text = F.when(
        F.col("text").rlike("[0-9@:](?:(?<!:)|[A-Fa-f]{0,4}:)"), F.col("text")
    )
    return unwrap(
        wrap(docs, new=rewrite_udf(candidate_text)),
        text=F.coalesce("new.text", "row.text"),
        n_replaced=F.size("new.spans"),
        spans=F.col("new.spans"),
    )


def _rewrite_batch(
    key: bytes, steps: int, formats: Sequence[PiiFormat], texts: pa.Array
) -> pa.Array:
    """Return each row's rewritten text and spans. The text is null if nothing was replaced."""
    results = []
    for text in (value.as_py() or "" for value in texts):
        parts = []
        spans = []
        last_end = 0
        length_delta = 0
        for match, kind, pseudonym in _iter_replacements(text, key, steps, formats):
            parts += text[last_end : match.start()], pseudonym
            spans.append((kind, match.start() + length_delta, len(pseudonym)))
            last_end = match.end()
            length_delta = length_delta + len(pseudonym) - len(match[0])
        results.append(("".join([*parts, text[last_end:]]) if spans else None, spans))
    return pa.array(
        results, pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
    )


def _iter_overlapping_matches(pattern: str, text: str) -> Iterator[re.Match]:
    """Yield matches, including overlaps, so an invalid match cannot hide one that starts inside it."""
    search, start = re.compile(pattern).search, 0
    while match := search(text, start):
        yield match
        start = match.start() + 1


def _iter_replacements(
    text: str, key: bytes, steps: int, formats: Sequence[PiiFormat]
) -> Iterator[tuple[re.Match, str, str]]:
    """Yield valid, non-overlapping matches from left to right, each with its kind and pseudonym."""
    candidates = [
        (match, fmt)
        for fmt in formats
        for match in _iter_overlapping_matches(fmt.pattern, text)
    ]
    last_end = 0
    for match, fmt in sorted(candidates, key=lambda candidate: candidate[0].start()):
        if match.start() < last_end:
            continue
        try:
            pseudonym = fmt.rewrite(
                match[0], partial(permute_fields, key, steps, fmt.kind)
            )
        except ValueError:
            continue
        if pseudonym != match[0]:
            last_end = match.end()
            yield match, fmt.kind, pseudonym
