"""Bin-pack document pieces into as few training sequences as possible, without splitting them."""

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.columns import unwrap, wrap
from threadmood.llm.cutting_stock import Pattern, plan_bins
from threadmood.llm.joins import hint_shuffle_hash
from threadmood.operators.ranking import with_rank
from threadmood.runtime import materialize

_SLOT_COLUMNS = (
    "length",
    "first_place",
    "bins",
    "per_bin",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on rows with a ``length`` column.

    Only the length histogram, at most ``capacity`` rows, is collected to the driver.
    ``cutting_stock`` uses it to plan how many sequences to fill with each pattern of lengths, and
    each piece is assigned a slot by its rank among pieces of the same length. Pieces that fill a
    whole sequence skip the shuffle. Pieces within a sequence are contiguous from offset 0.

    Each row is packed separately, including duplicates. Rows whose length is null, non-positive or
    above ``capacity`` get nulls in both columns. Empty input returns no rows.
    """
    length = F.col("length")
    indexed_pieces = materialize(
        wrap(
            pieces,
            length=F.when(length.between(1, capacity), length.cast("long")),
            number=F.monotonically_increasing_id(),
        )
    )
    short_pieces = indexed_pieces.filter(length < capacity)
    demand = np.zeros(capacity + 1, np.int64)
    for size, count in short_pieces.groupBy("length").count().collect():
        demand[size] = count
    plan = plan_bins(demand)

    # Safe to broadcast: there are a few rows per pattern, and capacity bounds the pattern count.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(plan)))
    slot = F.col("place") - F.col("first_place")
    assignments = (
        with_rank(short_pieces.select("number", "length"), ["length"], ["number"])
        .join(slots, "length")
        .filter(slot.between(0, F.col("bins") * F.col("per_bin") - 1))
        .select(
            "number",
            # Assign adjacent pieces round-robin to spread a document's copies across sequences.
            (F.col("first_sequence") + slot % F.col("bins")).alias("sequence_id"),
            (F.col("first_offset") + F.floor(slot / F.col("bins")) * length).alias(
                "offset"
            ),
        )
    )
    packed = short_pieces.join(hint_shuffle_hash(assignments), "number")
    full_or_invalid = indexed_pieces.filter((length == capacity) | length.isNull())
    return unwrap(
        packed, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    ).union(
        unwrap(
            full_or_invalid,
            sequence_id=F.when(length == capacity, F.col("number") + plan.total()),
            offset=F.when(length == capacity, F.lit(0).cast("long")),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into rows of ``sequence_id``, ``doc_ids``, ``lengths`` and ``ids``.

    Pieces with a null ``sequence_id`` are dropped. Null ``doc_id`` values and duplicate pieces are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )


def _build_slot_table(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build a table mapping rank ranges to sequences and offsets, one row per pattern and length."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern, n_bins in plan.items():
        offset = 0
        for length, per_bin in pattern:
            rows.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    n_bins,
                    per_bin,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += n_bins * per_bin
            offset += length * per_bin
        sequence_id += n_bins
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
