"""Hamming distance search over 64-bit codes, using multi-index hashing (Norouzi et al., 2012).

Each code is split into segments. Two codes within the maximum distance are within a much smaller
radius in at least one segment, so it is enough to probe an index of each segment's values with the
Hamming ball around that segment, then verify the full distance of each candidate.

Hamming balls are enumerated inside tasks and never shuffled. To allow this, a segment of radius r
is split into 2r + 1 blocks, of which r + 1 must match in both codes. Each combination of r + 1
blocks is an anchor, the partition key of one index table. When many codes share a segment value,
they are recursively indexed on their remaining bits instead of being compared pairwise.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.buffers import runs, slices_by_size
from threadmood.llm.joins import broadcast_if_small
from threadmood.runtime import materialize

BITS = 64
# 32-bit segments keep random collisions rare among billions of codes.
SEGMENTS = 2
SHARD_CODES = 250_000
# When two groups both exceed this size, indexing is cheaper than pairwise comparison.
CROWD = 1000

_CANDIDATES_AT_ONCE = 500_000


class IndexTable(NamedTuple):
    """The bit positions of a segment and its anchor, and the XOR masks to probe the segment with."""

    segment: list[int]
    anchor: list[int]
    ball: list[np.uint64]


def build_index_tables(
    max_distance: int, num_segments: int = SEGMENTS
) -> list[IndexTable]:
    """Build index tables that together cover every pair of codes within ``max_distance``.

    Each XOR mask in a segment's Hamming ball goes to the first table whose anchor it preserves.
    """
    tables = []
    for segment, radius in _segments(list(range(BITS)), max_distance, num_segments):
        ball = _hamming_ball(segment, radius)
        for blocks in combinations(np.array_split(segment, 2 * radius + 1), radius + 1):
            anchor = np.concatenate(blocks).tolist()
            anchor_mask = _mask(anchor)
            tables.append(
                IndexTable(
                    segment,
                    anchor,
                    [xor_mask for xor_mask in ball if not xor_mask & anchor_mask],
                )
            )
            ball = [xor_mask for xor_mask in ball if xor_mask & anchor_mask]
    return tables


def find_hamming_edges(
    codes: DataFrame,
    max_distance: int,
    num_segments: int = SEGMENTS,
    shard_codes: int = SHARD_CODES,
) -> DataFrame:
    """Find edges between similar codes in a materialized table of distinct longs named ``code``.

    Args:
        shard_codes: larger buckets are split into shards of about this many codes, and each pair
            of shards is compared in its own task. No candidate is skipped.

    Returns:
        ``(one, other)`` edges with the same connected components as the graph of all pairs within
        ``max_distance``. Each task returns fewer edges than it has codes, regardless of density.
    """
    tables = build_index_tables(max_distance, num_segments)
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(2 * codes.count() / shard_codes))
    anchors = (
        F.col("code").bitwiseAND(int(_mask(t.anchor).view(np.int64))) for t in tables
    )
    bucket_ids = F.array(
        *(F.pmod(F.xxhash64(anchor), F.lit(num_buckets)) for anchor in anchors)
    )
    entries = codes.select("code", F.posexplode(bucket_ids).alias("table", "bucket"))

    required_shards = F.ceil(F.count("*") / shard_codes).cast("int").alias("shards")
    skewed_buckets = materialize(
        entries.groupBy("table", "bucket").agg(required_shards).filter("shards > 1")
    )
    num_shards = F.coalesce("shards", F.lit(1))
    sharded = (
        entries.join(broadcast_if_small(skewed_buckets), ["table", "bucket"], "left")
        .withColumn("own", F.pmod(F.hash("code"), num_shards))
        .withColumn("met", F.explode(F.sequence(F.lit(0), num_shards - 1)))
        .withColumns(
            {"first": F.least("own", "met"), "second": F.greatest("own", "met")}
        )
    )

    def find_group_edges(group: pa.Table) -> pa.Table:
        table = tables[group["table"][0].as_py()]
        src, dst = find_spanning_edges(
            group["code"].to_numpy().view(np.uint64), table, max_distance
        )
        return pa.table({"one": src.view(np.int64), "other": dst.view(np.int64)})

    group_keys = ["table", "bucket", "first", "second"]
    return (
        sharded.select(*group_keys, "code")
        .groupBy(*group_keys)
        .applyInArrow(find_group_edges, "one long, other long")
    )


def find_spanning_edges(
    codes: np.ndarray, table: IndexTable, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search one index table and link each code to the first code in its connected component."""
    roots = np.arange(len(codes))
    remaining_bits = [bit for bit in range(BITS) if bit not in table.segment]
    for left, right in _find_candidate_pairs(
        codes, table, remaining_bits, max_distance
    ):
        within_distance = np.bitwise_count(codes[left] ^ codes[right]) <= max_distance
        roots = _union_sets(roots, left[within_distance], right[within_distance])
    is_non_root = roots != np.arange(len(codes))
    return codes[is_non_root], codes[roots[is_non_root]]


def _mask(bits: Iterable[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _segments(
    bits: list[int], distance: int, count: int
) -> list[tuple[list[int], int]]:
    """Return segments and radii such that a pair exceeding every radius exceeds ``distance``."""
    budgets = map(len, np.array_split(np.arange(distance + 1), count))
    segments = np.array_split(bits, count)
    return [
        (segment.tolist(), budget - 1)
        for segment, budget in zip(segments, budgets)
        if budget
    ]


def _hamming_ball(bits: list[int], radius: int) -> list[np.uint64]:
    return [
        _mask(flipped)
        for size in range(radius + 1)
        for flipped in combinations(bits, size)
    ]


def _find_candidate_pairs(
    codes: np.ndarray, table: IndexTable, remaining_bits: list[int], distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs whose segments differ by a mask in ``table.ball``.

    Includes every such pair within ``distance`` over the segment and ``remaining_bits``.
    """
    segments = codes & _mask(table.segment)
    order = np.argsort(segments)
    values, starts, counts = np.unique(
        segments[order], return_index=True, return_counts=True
    )
    for xor_mask in table.ball:
        probes = values ^ xor_mask
        probe_idx = np.flatnonzero(probes >= values)
        match_idx = np.searchsorted(values, probes[probe_idx]).clip(max=len(values) - 1)
        is_match = values[match_idx] == probes[probe_idx]
        if not is_match.any():
            continue
        probe_idx = probe_idx[is_match]
        match_idx = match_idx[is_match]
        is_large = (np.minimum(counts[probe_idx], counts[match_idx]) > CROWD) & (
            len(remaining_bits) >= SEGMENTS
        )
        for groups in map(np.unique, zip(probe_idx[is_large], match_idx[is_large])):
            members = order[runs(starts[groups], counts[groups])]
            remaining_distance = distance - int(xor_mask).bit_count()
            for left, right in _find_large_bucket_candidates(
                codes[members], remaining_bits, remaining_distance
            ):
                yield members[left], members[right]
        probe_idx = probe_idx[~is_large]
        match_idx = match_idx[~is_large]
        left = order[runs(starts[probe_idx], counts[probe_idx])]
        match_idx = np.repeat(match_idx, counts[probe_idx])
        for batch in slices_by_size(counts[match_idx], _CANDIDATES_AT_ONCE):
            match_counts = counts[match_idx[batch]]
            yield np.repeat(left[batch], match_counts), order[
                runs(starts[match_idx[batch]], match_counts)
            ]


def _find_large_bucket_candidates(
    codes: np.ndarray, bits: list[int], distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index ``bits`` and yield candidates covering all pairs within ``distance`` on those bits."""
    for segment, radius in _segments(bits, distance, SEGMENTS):
        remaining_bits = [bit for bit in bits if bit not in segment]
        yield from _find_candidate_pairs(
            codes,
            IndexTable(segment, [], _hamming_ball(segment, radius)),
            remaining_bits,
            distance,
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets joined by each edge. ``roots`` maps each item to its set's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
