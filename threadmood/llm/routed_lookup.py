"""Distributed lookups for processing text against hash maps too large for a single executor.

Texts are hash-partitioned into buckets of bounded size (the ``lot`` column). Each bucket's distinct
keys are routed to the task that owns their shard file, which reads the file in one sequential pass
and sends the matches back to the bucket.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.columns import null_to_empty, wrap
from threadmood.llm.hash_arrays import ShardedHashMap
from threadmood.llm.tallies import assign_shards
from threadmood.llm.vectors import as_lists, as_matrix
from threadmood.runtime import materialize

LOT_BYTES = 4 * 1024 * 1024

_QUESTION = "lot long, table long, key long, shard long"
_ANSWER = "lot long, table long, key long, counts array<long>"


class LookupProxy:
    """Per-bucket hash map proxy that serves already fetched results and records requested keys."""

    def __init__(self, answers: pa.Table, width: int):
        keys = answers["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._counts = np.vstack(
            [as_matrix(answers["counts"], width)[order], np.zeros(width)]
        )
        self.asked: list[np.ndarray] = []

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Look up keys like ``ShardedHashMap.find``, returning zeros for keys not yet fetched."""
        keys, inverse = np.unique(keys, return_inverse=True)
        self.asked.append(keys)
        indices = np.searchsorted(self._keys, keys)
        return (self._counts[indices].T * (self._keys[indices] == keys)).take(
            inverse, axis=1
        )


BatchTransform = Callable[[list[LookupProxy], pa.Table], pa.Table]


def materialize_with_row_ids(docs: DataFrame) -> DataFrame:
    """Materialize each document as a ``row`` struct with a unique id in ``number``."""
    return materialize(wrap(docs, number=F.monotonically_increasing_id()))


def apply_with_lookups(
    rows: DataFrame,
    steps: Sequence[Sequence[ShardedHashMap]],
    work: BatchTransform,
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the ``number`` and ``text`` columns of each bucket of rows.

    Args:
        rows: the output of ``materialize_with_row_ids``.
        steps: hash maps with the same layout, grouped into lookup rounds. The keys requested in a
            round may depend on the results of earlier rounds. ``work`` runs one extra time per
            round to collect those keys.
    """
    tables = [table for step in steps for table in step]
    widths = [table.width for table in tables]
    layout = tables[0].layout
    total_bytes = (
        rows.agg(F.sum(F.octet_length(null_to_empty("row.text")) + 1)).first()[0] or 1
    )
    bucket_id = F.pmod(
        F.xxhash64("number"), F.lit(math.ceil(total_bytes / LOT_BYTES))
    ).alias("lot")
    buckets = rows.select(bucket_id, "number", "row.text").groupBy("lot")

    def apply_to_buckets(
        transform: BatchTransform, responses: DataFrame, output_schema: str
    ) -> DataFrame:
        def process_bucket(texts: pa.Table, matches: pa.Table) -> pa.Table:
            matches_by_table = (
                matches.filter(pc.field("table") == table_id)
                for table_id in range(len(widths))
            )
            return transform(list(map(LookupProxy, matches_by_table, widths)), texts)

        return buckets.cogroup(responses.groupBy("lot")).applyInArrow(
            process_bucket, output_schema
        )

    responses = rows.sparkSession.createDataFrame([], _ANSWER)
    for step in steps:
        collect_requests = partial(
            _collect_lookup_requests, work, list(map(tables.index, step)), layout.shards
        )
        requests = (
            apply_to_buckets(collect_requests, responses, _QUESTION)
            .repartitionById(
                layout.files, (F.col("shard") / layout.per_file).cast("int")
            )
            .sortWithinPartitions("shard")
        )
        responses = responses.union(
            materialize(requests.mapInArrow(partial(_answer, tables), _ANSWER))
        )
    return apply_to_buckets(work, responses, schema)


def _collect_lookup_requests(
    work: BatchTransform,
    wanted: list[int],
    shards: int,
    excerpts: list[LookupProxy],
    texts: pa.Table,
) -> pa.Table:
    work(excerpts, texts)
    keys_by_table = [
        pc.unique(np.concatenate(excerpts[table_id].asked)).to_numpy()
        for table_id in wanted
    ]
    keys = np.concatenate(keys_by_table)
    return pa.table(
        {
            "lot": np.full(len(keys), texts["lot"][0].as_py()),
            "table": np.repeat(wanted, list(map(len, keys_by_table))),
            "key": keys.view(np.int64),
            "shard": assign_shards(keys, shards).view(np.int64),
        }
    )


def _answer(
    tables: list[ShardedHashMap], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for table_id in batch["table"].unique().tolist():
            requests = batch.filter(pc.equal(batch["table"], table_id)).drop_columns(
                "shard"
            )
            counts = tables[table_id].find(requests["key"].to_numpy().view(np.uint64)).T
            responses = requests.append_column(
                "counts", as_lists(counts.astype(np.int64))
            )
            yield responses.filter(counts.any(axis=1))
