"""Deduplicate lines across documents, keeping each line in the earliest document that has it.

Only line hashes are sorted, and the result is one compact bitmap per document. The bitmaps can be
persisted and applied the next time the documents are read.
"""

import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.buffers import chunks
from threadmood.llm.columns import null_to_empty, unwrap, wrap
from threadmood.llm.joins import hint_shuffle_hash
from threadmood.runtime import materialize, get_shared_dir

MIN_LENGTH = 10

LineHash = tuple[int, int]

_MAX_DOC_ID = 2**63 - 1
_LINE_POSITION_SCHEMA = "document long, text_hash long, position int"


def compute_keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Compute bitmaps of the lines to keep, given rows with ``doc_id`` and ``text``.

    Text is split on line feeds. The dedup key is the line, trimmed of ASCII whitespace and
    ASCII-lowercased. A key of at least ``min_length`` code points is owned by the smallest
    ``doc_id`` that contains it. The owner keeps every occurrence and other documents drop theirs.
    Keys are compared by 128-bit hash. There is no limit on line or text length.

    Null or empty text is treated as one empty line. Rows with the same id count as one document
    and are not deduplicated against each other. A null id is treated as the largest possible id.
    Empty input produces no bitmaps.

    Returns:
        ``document`` (the id), ``text_hash`` and ``bitmap`` for each text with lines to drop. The
        bitmap is zlib-compressed and has one bit per line, least significant bit first, which is
        set if the line is kept. Lines past the end of the bitmap are also kept.
    """
    texts = docs.select(
        *(key.alias(name) for name, key in _document_key_columns().items()), "text"
    )
    lines = texts.mapInArrow(
        partial(_hash_lines, min_length),
        f"high long, low long, {_LINE_POSITION_SCHEMA}",
    )
    # Materialize so that sampling the range partition bounds does not hash the corpus again.
    lines = materialize(lines.withColumn("origin", F.spark_partition_id()))
    # Range partition on the full sort key, so a very common line is spread over many tasks.
    sort_keys = ["high", "low", "document", "position"]
    sorted_lines = _checkpoint(
        lines.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(*sort_keys)
    )
    return (
        sorted_lines.mapInArrow(
            partial(_find_duplicate_lines, _get_boundary_line_owners(sorted_lines)),
            _LINE_POSITION_SCHEMA,
        )
        .groupBy("document", "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
        .select(
            "document",
            "text_hash",
            F.arrow_udf(_encode, "binary")("dropped").alias("bitmap"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of each ``text`` using the materialized output of ``compute_keep_bitmaps``.

    All rows and columns are preserved. Adds ``n_lines`` (before filtering) and ``n_dropped``,
    overwriting existing columns with those names. Null text stays null, and text with every line
    dropped becomes an empty string.
    """
    join_keys = _document_key_columns()
    joined = wrap(docs, **join_keys).join(
        hint_shuffle_hash(bitmaps), list(join_keys), "left"
    )
    remove_lines_udf = F.arrow_udf(
        _remove_flagged_lines, "text string, n_lines long, n_dropped long"
    )
    return unwrap(
        joined.withColumn("cut", remove_lines_udf(null_to_empty("row.text"), "bitmap")),
        text=F.coalesce("cut.text", "row.text"),
        n_lines=F.col("cut.n_lines"),
        n_dropped=F.col("cut.n_dropped"),
    )


def dedup_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Deduplicate lines across ``docs`` by applying the result of ``compute_keep_bitmaps``."""
    return apply_bitmaps(docs, materialize(compute_keep_bitmaps(docs, min_length)))


def _document_key_columns() -> dict[str, Column]:
    """Return join keys that match a bitmap to its text, even with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return {"document": doc_id, "text_hash": F.xxhash64("text")}


def _checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike writing a table, this preserves partitioning and sort order."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def _get_boundary_line_owners(sorted_lines: DataFrame) -> dict[LineHash, int]:
    """Map each partition's last line hash to its owner's id (at most one entry per partition)."""
    # Invert the hash so that min() selects the last line hash, then its smallest document id.
    last_line = F.min(F.struct(F.bitwise_not("high"), F.bitwise_not("low"), "document"))
    owners = {}
    for _, (high, low, doc_id) in (
        sorted_lines.groupBy(F.spark_partition_id()).agg(last_line).collect()
    ):
        owners[~high, ~low] = min(doc_id, owners.get((~high, ~low), doc_id))
    return owners


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        lines = pc.split_pattern(rows["text"].fill_null(""), "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        digests = map(
            xxhash.xxh3_128_digest,
            keys.take(eligible_indices).cast(pa.binary()).to_pylist(),
        )
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
        row_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
        yield pa.record_batch(
            {
                "high": high,
                "low": low,
                "document": rows["document"].take(row_indices),
                "text_hash": rows["text_hash"].take(row_indices),
                "position": (
                    eligible_indices - lines.offsets.to_numpy()[row_indices]
                ).astype(np.int32),
            }
        )


def _find_duplicate_lines(
    owners_at_bounds: Mapping[LineHash, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition and yield the lines that occur outside their owning document."""
    carried_owners = owners_at_bounds
    for batch in batches:
        high, low, doc_ids = (
            batch[name].to_numpy() for name in ("high", "low", "document")
        )
        is_new_hash = np.concatenate(
            [[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        )
        owners = doc_ids[is_new_hash]
        owners[0] = carried_owners.get((high[0], low[0]), owners[0])
        carried_owners = {(high[-1], low[-1]): owners[-1]}
        is_duplicate = doc_ids != owners[np.cumsum(is_new_hash) - 1]
        yield batch.select(["document", "text_hash", "position"]).filter(is_duplicate)


def _encode(dropped: pa.Array) -> pa.Array:
    bitmaps = []
    for positions in dropped.to_pylist():
        keep_mask = np.ones((max(positions) // 8 + 1) * 8, bool)
        keep_mask[positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask, bitorder="little")))
    return pa.array(bitmaps, pa.binary())


def _remove_flagged_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """Return each row's line counts and filtered text. The text is null if there is no bitmap."""
    n_lines = pc.count_substring(texts, "\n").to_numpy().astype(np.int64) + 1
    n_dropped = np.zeros_like(n_lines)
    filtered_texts = [None] * len(texts)
    for row in pc.indices_nonzero(bitmaps.is_valid()).to_pylist():
        packed = np.frombuffer(zlib.decompress(bitmaps[row].as_py()), np.uint8)
        keep_mask = np.unpackbits(packed, bitorder="little").tolist()
        lines = texts[row].as_buffer().to_pybytes().split(b"\n")
        filtered_texts[row] = b"\n".join(compress(lines, chain(keep_mask, repeat(1))))
        n_dropped[row] = keep_mask.count(0)
    fields = [
        pa.array(filtered_texts, pa.binary()).view(pa.string()),
        n_lines,
        n_dropped,
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_lines", "n_dropped"])
