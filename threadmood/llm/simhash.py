"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.buffers import Words, chunks, run_starts, runs, split_words
from threadmood.llm.columns import unwrap, wrap
from threadmood.llm.components import connected_components
from threadmood.llm.hamming import BITS, find_hamming_edges
from threadmood.llm.joins import hint_shuffle_hash, salted_join
from threadmood.operators.ranking import first_per_key
from threadmood.runtime import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Bits are counted in the four 16-bit lanes of a long; the batch size keeps them from overflowing.
_LANE_MASK = np.uint64(0x0001_0001_0001_0001)
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    Words are split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    words, or the whole text if it is shorter, is joined with spaces and hashed with XXH64. A bit is
    set if it is set in more than half of the hashes. Null text or text without words gives 0.
    """
    return F.arrow_udf(
        lambda texts: _compute_fingerprints(shingle_words, texts), "long"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group (``doc_id``, ``text``) rows into connected components of similar fingerprints.

    Fingerprints are deduplicated before the search, so exact copies add no search cost. All
    shingles of a text are used, regardless of its length. Null and blank texts have fingerprint 0
    and are matched like any other. Every row is included, even if its id is null or duplicated.
    Other columns are ignored, and empty input returns no rows.

    Returns:
        For each row, ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in its group,
        null only if all ids are null) and ``group_size``.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    component_id = F.col("leader.doc_id").alias("component_id")
    return members.select("member.doc_id", "fingerprint", component_id, "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties between rows with the same
    id are broken by row hashes, so the result is deterministic.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    leaders = (
        members.filter(F.col("member") == F.col("leader")).select("member").distinct()
    )
    tiebreak = F.xxhash64(F.struct("*").dropFields("text").cast("string"))
    # Duplicates are dropped before the only shuffle of the texts, which the join then reuses. Spark
    # would push a semi join below that step and shuffle the texts twice.
    deduped = first_per_key(
        wrap(docs, member=_member_key(), lot=tiebreak), ["member"], ["lot"]
    )
    return unwrap(deduped.join(hint_shuffle_hash(leaders), "member"))


def _member_key() -> Column:
    """Build a key that identifies rows by id and text hash, and sorts by id with nulls last."""
    member = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    # Nullable fields match the schema on read-back, so a join needs no cast and no extra shuffle.
    return member.cast("struct<unnamed: boolean, doc_id: long, text_hash: long>")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``member`` key, ``fingerprint``, group ``leader`` and ``group_size``."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    members = materialize(docs.select(_member_key().alias("member"), fingerprint_col))
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(
            F.min("member").alias("first"), F.count("*").alias("n")
        )
    )
    edges = find_hamming_edges(
        fingerprints.select(F.col("fingerprint").alias("code")), max_distance
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = materialize(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n").alias("group_size")
    )
    with_groups = salted_join(
        with_roots.select("fingerprint", "root"), groups, "root", "fingerprint"
    )
    return salted_join(members, with_groups.drop("root"), "fingerprint", "member")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    parts = [
        _compute_simhash(split_words(texts[part]), shingle_words)
        for part in chunks(texts)
    ]
    return pa.array(np.concatenate(parts))


def _compute_simhash(words: Words, shingle_words: int) -> np.ndarray:
    data, offsets, word_counts = words
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = runs(np.cumsum(word_counts) - word_counts, shingle_counts)
    shingle_docs = np.repeat(np.arange(len(word_counts)), shingle_counts)
    bit_counts = np.zeros((len(word_counts), BITS), np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(shingle_docs), _SHINGLE_BATCH_SIZE):
        doc_idx, word_idx = (
            array[i : i + _SHINGLE_BATCH_SIZE] for array in (shingle_docs, first_words)
        )
        spans = zip(
            offsets[word_idx].tolist(),
            (offsets[word_idx + widths[doc_idx]] - 1).tolist(),
        )
        hashes = np.array(
            [digest(data[start:end], HASH_SEED) for start, end in spans], "<u8"
        )
        doc_starts = run_starts(doc_idx)
        for shift in range(16):
            lanes = np.add.reduceat((hashes >> shift) & _LANE_MASK, doc_starts)
            bit_counts[doc_idx[doc_starts], shift::16] += lanes.view("<u2").reshape(
                -1, 4
            )
    majority = 2 * bit_counts > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
