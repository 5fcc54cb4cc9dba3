"""Compute the n-gram counts needed for Kneser-Ney smoothing in Spark.

The first pass counts words and assigns their ids. The second counts the highest-order n-grams.
Each lower order is then derived from the one above: every distinct n-gram adds 1 to its suffix's
continuation count, and adds its own count to its prefix's context statistics.

Tasks pre-aggregate before shuffling, and rows are hash partitioned on the whole n-gram, so frequent
words and contexts do not cause skew. Nothing is pruned. With many shards, the shuffle takes
multiple hops so that no partial aggregate is split into more than ``FAN_OUT`` blocks.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.buffers import binary_array, chunks, split_words
from threadmood.llm.hash_arrays import (
    ShardedHashMap,
    Layout,
    ShardWriter,
    create_file,
    make_mappable,
    open_file,
)
from threadmood.llm.routed_lookup import (
    LookupProxy,
    apply_with_lookups,
    materialize_with_row_ids,
)
from threadmood.llm.tallies import Tally, hash_rows, downcast_unsigned
from threadmood.sources.files import Location

SHARD_TEXT_BYTES = 12 * 1024 * 1024
FAN_OUT = 512
UNKNOWN_ID, START_ID, FIRST_WORD_ID = range(3)

# Words are hashed with a trailing space, so the empty string's hash is free for the end token.
_END_HASH = xxhash.xxh3_64_intdigest(b"")
_COUNTING_BYTES = 12 * 1024 * 1024
_MANIFEST = "manifest.json"
# Sentinel order that identifies the vocabulary table in the manifest.
_VOCABULARY = 0

# Each row is either a data block addressed to a shard or the metadata record of a written file.
_MESSAGE = "shard int, block binary, order int, file string, total long, frequencies array<long>"
_ARROW_MESSAGE = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.binary(),
        "order": pa.int32(),
        "file": pa.string(),
        "total": pa.int64(),
        "frequencies": pa.list_(pa.int64()),
    }
)


class CountTable(NamedTuple):
    """A persisted table with summary statistics for its first column, the count.

    Attributes:
        table: for the vocabulary, each word's count and id. For n-grams, the count, plus four
            context statistics for all but the highest order: the total count of the n-grams that
            extend this one, and how many of them have a count of 1, 2 and 3+.
        frequencies: the counts of counts for 1, 2, 3, 4 and 5+.
    """

    table: ShardedHashMap | LookupProxy
    total: int
    frequencies: list[int]


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, each terminated by an end-of-text token.

    Attributes:
        hashes: the hash of each distinct token.
        indices: each token's index into ``hashes``.
        counts: the number of tokens in each text.
    """

    hashes: np.ndarray
    indices: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize on ASCII whitespace and lowercase ASCII letters. Null is treated as empty."""
        data, offsets, counts = split_words(texts)
        words = binary_array(data, offsets).dictionary_encode()
        hashes = [
            *map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)),
            _END_HASH,
        ]
        indices = np.insert(
            words.indices.to_numpy(), np.cumsum(counts), len(hashes) - 1
        )
        return cls(np.array(hashes, np.uint64), indices, counts + 1)

    def padded(self, ids: np.ndarray, order: int) -> np.ndarray:
        """Map tokens to ``ids`` (one per hash), left-padding each text with ``order - 1`` start ids."""
        pad_positions = np.repeat(np.cumsum(self.counts) - self.counts, order - 1)
        return np.insert(
            downcast_unsigned(ids.astype(np.uint64))[self.indices],
            pad_positions,
            START_ID,
        )


def ngram_columns(ids: np.ndarray, order: int) -> list[np.ndarray]:
    """Return all sliding windows of ``order`` ids, as one column per n-gram position."""
    return [
        ids[position : len(ids) - order + 1 + position] for position in range(order)
    ]


def count_ngrams(
    docs: DataFrame, folder: str, order: int, shard_text_bytes: int = SHARD_TEXT_BYTES
) -> None:
    """Count the n-grams in ``text`` and save them to a new folder writable by all executors.

    The manifest is written last and lists only the files from successful task attempts.

    Args:
        shard_text_bytes: bytes of input text per shard of each table, which bounds task memory.
    """
    texts = docs.select("text")
    sc = docs.sparkSession.sparkContext
    location = Location(sc, folder)
    if location.has_data():
        raise FileExistsError(f"{folder} is not empty.")
    total_bytes = (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 0
    )
    layout = Layout.of(
        max(sc.defaultParallelism, math.ceil(total_bytes / shard_text_bytes))
    )
    # Executors identify a copied folder by its basename alone, so each model needs unique names.
    manifest = _Manifest(order, *layout, uuid.uuid4().hex, [])
    folder = location.qualified()

    def write_tables(
        messages: DataFrame, finish: Callable, kind: str, n_levels: int
    ) -> None:
        write_partition = partial(
            _write_file, manifest.path(folder, kind), layout, finish
        )
        for _ in range(n_levels):
            for span in _shard_spans_per_hop(layout.shards)[1:]:
                messages = _shuffle_by_shard(
                    messages, layout, partial(_merge_and_forward, layout.shards, span)
                )
            messages = _shuffle_by_shard(messages, layout, write_partition)
        manifest.records.extend(
            record.asDict() for record in messages.drop("block").collect()
        )

    word_counts = texts.mapInArrow(partial(_count_words, layout.shards), _MESSAGE)
    write_tables(word_counts, _finalize_vocabulary_shard, "words", 1)
    vocabulary = manifest.counts(sc, folder, "words", {_VOCABULARY: 2})[0].table
    write_tables(
        _count_highest_order_ngrams(texts, vocabulary, order),
        _finalize_ngram_shard,
        "ngrams",
        order,
    )
    with create_file(folder, _MANIFEST) as file:
        file.write(json.dumps(manifest._asdict()).encode())


def load_counts(
    spark: SparkSession, folder: str
) -> tuple[CountTable, list[CountTable]]:
    """Load the vocabulary and n-gram tables (from order 1 up) written by ``count_ngrams``."""
    sc = spark.sparkContext
    folder = Location(sc, folder).qualified()
    with open_file(folder, _MANIFEST) as file:
        manifest = _Manifest(**json.load(file))
    widths = dict(enumerate([5] * (manifest.order - 1) + [1], 1))
    (vocabulary,) = manifest.counts(sc, folder, "words", {_VOCABULARY: 2})
    return vocabulary, manifest.counts(sc, folder, "ngrams", widths)


class _Manifest(NamedTuple):
    """A model's settings and one metadata record per table file."""

    order: int
    shards: int
    per_file: int
    name: str
    records: list[dict]

    def path(self, folder: str, kind: str) -> str:
        return f"{folder}/{kind}-{self.name}"

    def counts(
        self, sc: SparkContext, folder: str, kind: str, widths: Mapping[int, int]
    ) -> list[CountTable]:
        """Return a table per order and column count in ``widths``, ready for workers to memory-map."""
        path = self.path(folder, kind)
        layout = Layout(self.shards, self.per_file)
        on_all_executors = not self.records or make_mappable(sc, path)
        tables = []
        for order, width in widths.items():
            order_records = [
                record for record in self.records if record["order"] == order
            ]
            files = {
                record["shard"] // self.per_file: record["file"]
                for record in order_records
            }
            table = ShardedHashMap(path, files, layout, width, on_all_executors)
            frequencies = [
                sum(record["frequencies"][n] for record in order_records)
                for n in range(5)
            ]
            tables.append(
                CountTable(
                    table, sum(record["total"] for record in order_records), frequencies
                )
            )
        return tables


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Tokens]:
    for batch in batches:
        for chunk in chunks(batch["text"], _COUNTING_BYTES):
            yield Tokens.of(batch["text"][chunk])


def _count_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count words, pre-aggregating each whole batch before the shuffle because words repeat often."""
    for batch in batches:
        partial_counts = (
            Tally([tokens.hashes], [downcast_unsigned(np.bincount(tokens.indices))])
            for tokens in _iter_token_chunks([batch])
        )
        yield _blocks(Tally.merge(partial_counts), shards)


def _count_highest_order_ngrams(
    texts: DataFrame, vocabulary: ShardedHashMap, order: int
) -> DataFrame:
    shards = vocabulary.layout.shards
    if vocabulary.everywhere:
        return texts.mapInArrow(
            partial(_count_highest_order_batches, vocabulary, order, shards), _MESSAGE
        )

    def count_batch(proxies: list[LookupProxy], batch: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _count_highest_order_batches(*proxies, order, shards, batch.to_batches())
        )

    return apply_with_lookups(
        materialize_with_row_ids(texts), [[vocabulary]], count_batch, _MESSAGE
    )


def _count_highest_order_batches(
    vocabulary: ShardedHashMap | LookupProxy,
    order: int,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tokens in _iter_token_chunks(batches):
        _, ids = vocabulary.find(hash_rows([tokens.hashes]))
        columns = ngram_columns(tokens.padded(ids, order), order)
        words = [column[columns[-1] != START_ID] for column in columns]
        tally = Tally.merge([Tally(words, [np.ones(len(tokens.indices), np.uint8)])])
        yield _blocks(tally, shards)


def _shard_spans_per_hop(shards: int) -> list[int]:
    """Return how many consecutive shards a block may span at each shuffle hop."""
    return (
        [1]
        if shards <= FAN_OUT
        else [*(FAN_OUT * n for n in _shard_spans_per_hop(-(-shards // FAN_OUT))), 1]
    )


def _shuffle_by_shard(
    messages: DataFrame, layout: Layout, handler: Callable
) -> DataFrame:
    """Repartition messages by output file, sort by shard and apply ``handler`` to each partition."""
    partitioned = messages.repartitionById(
        layout.files, (F.col("shard") / layout.per_file).cast("int")
    )
    return partitioned.sortWithinPartitions("shard").mapInArrow(handler, _MESSAGE)


def _sum_blocks_by_shard(
    batches: Iterator[pa.RecordBatch], records: list[dict]
) -> Iterator[tuple[int, Tally]]:
    """Yield the merged counts for each shard, appending any file metadata rows to ``records``."""

    def iter_blocks() -> Iterator[dict]:
        for message in (message for batch in batches for message in batch.to_pylist()):
            if message["block"] is None:
                records.append(message)
            else:
                yield message

    for shard, shard_messages in groupby(iter_blocks(), itemgetter("shard")):
        yield shard, Tally.merge(
            Tally.from_block(message["block"]) for message in shard_messages
        )


def _merge_and_forward(
    shards: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = []
    for _, tally in _sum_blocks_by_shard(batches, records):
        yield _blocks(tally, shards, span)
    yield _to_message_batch(records)


def _write_file(
    folder: str, layout: Layout, finish: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's shards, yielding counts for the next lower order and then file metadata."""
    records = []
    writer = None
    total = 0
    frequencies = 0
    for shard, tally in _sum_blocks_by_shard(batches, records):
        order, columns, lower_order_counts = finish(layout.shards, shard, tally)
        writer = writer or ShardWriter(folder, layout)
        writer.add(shard, hash_rows(tally.words), columns)
        total += int(columns[0].sum())
        frequencies += np.bincount(np.minimum(columns[0], 5).astype(int), minlength=6)[
            1:
        ]
        if lower_order_counts:
            yield _blocks(lower_order_counts, layout.shards)
    if writer:
        writer.close()
        summary = {"total": total, "frequencies": frequencies.tolist()}
        records.append({"shard": shard, "order": order, "file": writer.name} | summary)
    yield _to_message_batch(records)


def _finalize_vocabulary_shard(
    shards: int, shard: int, tally: Tally
) -> tuple[int, list, None]:
    """Assign word ids, interleaved across shards and by descending frequency within each shard."""
    (counts,) = tally.sums
    ranks = np.argsort(np.argsort(~counts, kind="stable"))
    return (
        _VOCABULARY,
        [counts, downcast_unsigned(FIRST_WORD_ID + ranks * shards + shard)],
        None,
    )


def _finalize_ngram_shard(
    shards: int, shard: int, tally: Tally
) -> tuple[int, list, Tally | None]:
    """Return a shard's n-gram order, value columns and partial counts for the next lower order."""
    if len(tally.words) == 1:
        return 1, tally.sums, None
    # A sequence of only start tokens is a context but never an n-gram, so its count is 0.
    is_observed = tally.sums[0] > 0
    words = [column[is_observed] for column in tally.words]
    counts = tally.sums[0][is_observed]
    zeros = np.zeros(len(counts), np.uint8)
    ones = np.ones(len(counts), np.uint8)
    count_buckets = [
        (np.minimum(counts, 3) == bucket).view(np.uint8) for bucket in (1, 2, 3)
    ]
    suffixes = Tally(words[1:], [ones, zeros, zeros, zeros, zeros])
    contexts = Tally(words[:-1], [zeros, counts, *count_buckets])
    return len(words), tally.sums, Tally.merge([suffixes, contexts])


def _blocks(tally: Tally, shards: int, span: int | None = None) -> pa.RecordBatch:
    """Serialize a tally into block messages for one shuffle hop (the first by default)."""
    blocks = tally.to_blocks(shards, span or _shard_spans_per_hop(shards)[0])
    return _to_message_batch(
        [{"shard": shard, "block": block} for shard, block in blocks]
    )


def _to_message_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _ARROW_MESSAGE)
