"""Byte-pair encoding that deduplicates repeated passages so each is encoded only once.

Texts are split into content-defined chunks and scanned three times:

1. Each section of the scan emits its chunk digests, and Spark finds the duplicates.
2. The first section containing a duplicate chunk encodes it, and Spark distributes the token ids to
   every section that contains it.
3. Each document is assembled from those ids and its unshared segments, re-encoding the boundaries.

Only digests and the token ids of shared chunks are shuffled, once per section regardless of how
many copies it contains. Nothing that grows with the corpus is broadcast or collected to the driver.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadmood.llm.buffers import slices_by_size
from threadmood.llm.columns import unwrap, wrap
from threadmood.llm.content_chunks import WINDOW_BYTES, split_into_chunks
from threadmood.llm.sections import (
    SECTION_BYTES,
    deliver,
    read_section_rows,
    iter_sections,
    with_partition_id,
)
from threadmood.llm.splicing import ID_BYTES, ChunkedEncoder
from threadmood.runtime import materialize

CHUNK_BYTES = 512

_DIGEST_BYTES = 16
_IDS_AT_ONCE = 1_000_000
_ENCODED = "doc_id long, ids array<int>, n_chunks long, n_shared long"

Batches = Iterator[pa.RecordBatch]


class _EncodingContext(NamedTuple):
    """Tokenizer definition and settings shared by all tasks of an encoding job."""

    definition: Broadcast
    chunk_bytes: int
    section_bytes: int

    def splicer(self) -> ChunkedEncoder:
        return ChunkedEncoder(self.definition.value)

    def chunks(self, batches: Batches) -> Iterator[bytes]:
        for batch in batches:
            for chunks in split_into_chunks(batch["text"], self.chunk_bytes):
                yield from chunks


def encode_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    with_decoded: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """Encode each row's full ``text`` exactly as the tokenizer would, adding no special tokens.

    Truncation and padding are disabled, so texts may have any length. Null or empty text yields no
    ids. Each input row produces one output row, including duplicates and rows with a null
    ``doc_id``. Empty input produces empty output. Other columns are ignored.

    ``docs`` is scanned three times, so it should be materialized. If row order differs between
    scans, fewer chunks are reused but the ids are the same.

    Args:
        tokenizer_file: path to a ``tokenizers`` JSON file for a BPE model without dropout. It does
            not need to exist on the executors.
        with_decoded: also add the output of ``decode_documents``, in the same Python pass.
        chunk_bytes: target chunk size in bytes.
        section_bytes: bytes of text for which a task keeps shared ids in memory at a time.

    Returns:
        ``doc_id``, ``ids``, ``n_chunks``, and ``n_shared`` (the number of chunks that used a shared
        encoding).
    """
    if not WINDOW_BYTES <= chunk_bytes <= 2**WINDOW_BYTES:
        raise ValueError(
            f"Chunks must have {WINDOW_BYTES} to {2**WINDOW_BYTES} bytes, not {chunk_bytes}."
        )
    job = _EncodingContext(
        _broadcast_tokenizer(docs, tokenizer_file), chunk_bytes, section_bytes
    )
    texts = with_partition_id(docs.select(F.col("doc_id").cast("long"), "text"))
    chunk_counts = materialize(
        texts.mapInArrow(
            partial(_count_chunks, job), "section long, digest binary, uses long"
        )
    )
    assignments = (
        chunk_counts.groupBy("digest")
        .agg(F.min("section").alias("section"), F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
        .drop("uses")
    )
    shared_ids = texts.mapInArrow(
        partial(_encode_shared_chunks, job, deliver(assignments)),
        "digest binary, ids binary",
    )
    ids_by_section = chunk_counts.select("section", "digest").join(
        shared_ids.hint("merge"), "digest"
    )
    schema = f"{_ENCODED}, decoded string" if with_decoded else _ENCODED
    return texts.mapInArrow(
        partial(_assemble_documents, job, deliver(ids_by_section), with_decoded), schema
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` column.

    An existing ``decoded`` column is replaced; all others are kept. Null ``ids`` decode to an empty
    string, and null or out-of-vocabulary elements are skipped. Arrays may have any length, duplicate
    rows are preserved, and empty input produces empty output. No shuffle is required.
    """
    tokenizer_broadcast = _broadcast_tokenizer(encoded, tokenizer_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = None
        for ids in batches:
            decoder = decoder or _BatchDecoder(
                Tokenizer.from_str(tokenizer_broadcast.value)
            )
            lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
            yield from (
                decoder.decode(ids[row_slice])
                for row_slice in slices_by_size(lengths, _IDS_AT_ONCE)
            )

    decoded = decode.asNondeterministic()("ids")
    return unwrap(wrap(encoded, decoded=decoded), decoded=F.col("decoded"))


def _broadcast_tokenizer(rows: DataFrame, tokenizer_file: str) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )


def _digest(chunk: bytes) -> bytes | None:
    """Hash a chunk, or return None if it has no space, since splicing would fully re-encode it."""
    return hashlib.sha256(chunk).digest()[:_DIGEST_BYTES] if b" " in chunk else None


def _count_chunks(job: _EncodingContext, batches: Batches) -> Batches:
    for section, rows in iter_sections(batches, job.section_bytes):
        digest_counts = Counter(filter(None, map(_digest, job.chunks(rows))))
        yield pa.record_batch(
            {
                "section": np.full(len(digest_counts), section),
                "digest": pa.array(digest_counts, pa.binary()),
                "uses": pa.array(digest_counts.values(), pa.int64()),
            }
        )


def _encode_shared_chunks(
    job: _EncodingContext, duties: str, batches: Batches
) -> Batches:
    encoder = None
    for section, rows in iter_sections(batches, job.section_bytes):
        assigned = {
            digest
            for part in read_section_rows(duties, section)
            for digest in part["digest"].tolist()
        }
        if not assigned:
            continue
        encoder = encoder or job.splicer()
        chunks = {
            digest: chunk
            for chunk in job.chunks(rows)
            if (digest := _digest(chunk)) in assigned
        }
        ids = pa.array(map(encoder.encode, chunks.values()), pa.binary())
        yield pa.record_batch({"digest": pa.array(chunks, pa.binary()), "ids": ids})


def _assemble_documents(
    job: _EncodingContext, deliveries: str, with_decoded: bool, batches: Batches
) -> Batches:
    encoder = decoder = None
    for section, rows in iter_sections(batches, job.section_bytes):
        encoder, shared_ids = encoder or job.splicer(), {}
        for part in read_section_rows(deliveries, section):
            shared_ids.update(zip(part["digest"].tolist(), part["ids"].tolist()))
        for batch in rows:
            documents = split_into_chunks(batch["text"], job.chunk_bytes)
            ids, n_shared = zip(
                *(_encode_text(encoder, chunks, shared_ids) for chunks in documents)
            )
            offsets = np.cumsum([0, *map(len, ids)]) // ID_BYTES
            columns = {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(ids), np.int32)
                ),
                "n_chunks": list(map(len, documents)),
                "n_shared": n_shared,
            }
            if with_decoded:
                decoder = decoder or _BatchDecoder(encoder.tokenizer)
                columns["decoded"] = decoder.decode(columns["ids"])
            yield pa.record_batch(columns)


def _encode_text(
    encoder: ChunkedEncoder, chunks: list[bytes], shared_ids: Mapping[bytes, bytes]
) -> tuple[bytes, int]:
    """Return a text's ids and shared chunk count. Adjacent unshared chunks are encoded together."""
    cached_ids = [shared_ids.get(_digest(chunk)) for chunk in chunks]
    segments = []
    for is_cache_miss, run in groupby(
        zip(chunks, cached_ids), lambda pair: pair[1] is None
    ):
        if is_cache_miss:
            unshared_text = b"".join(chunk for chunk, _ in run)
            segments.append((len(unshared_text), encoder.encode(unshared_text)))
        else:
            segments.extend((len(chunk), ids) for chunk, ids in run)
    return encoder.splice(b"".join(chunks), segments), len(
        cached_ids
    ) - cached_ids.count(None)


class _BatchDecoder:
    """Decodes token ids with one vectorized vocabulary lookup per batch."""

    def __init__(self, tokenizer: Tokenizer):
        vocab_size = max(tokenizer.get_vocab().values(), default=-1) + 1
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self._is_token = np.append(self._tokens.is_valid().to_numpy(False), False)
        self._joiner = tokenizer.decoder

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        is_token = self._is_token[ids.clip(-1, len(self._tokens))]
        offsets = np.cumsum([0, *pc.list_value_length(id_lists).fill_null(0).tolist()])
        offsets -= np.searchsorted(np.flatnonzero(~is_token), offsets)
        tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(ids[is_token]))
        if self._joiner is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._joiner.decode, tokens.tolist()), pa.string())
