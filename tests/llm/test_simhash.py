"""Tests for near-duplicate detection: SimHash, the Hamming index and connected components."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_same_rows, collect_column, collect_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    read_documents,
    reference_split_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from threadmood.llm import hamming
from threadmood.llm.components import connected_components
from threadmood.llm.hamming import (
    find_hamming_edges,
    build_index_tables,
    find_spanning_edges,
)
from threadmood.llm.queries import near_duplicates, read_table
from threadmood.llm.simhash import drop_near_duplicates


def reference_fingerprint(text):
    words = reference_split_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(codes, distance):
    left, right = np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= distance)
    return zip(codes[left].tolist(), codes[right].tolist())


def reference_components(edges):
    """Map each node to its connected component, ignoring self-loops."""
    components = {}
    for src, dst in edges:
        if dst not in components.get(src, {src}):
            merged = frozenset(components.get(src, {src}) | components.get(dst, {dst}))
            components |= dict.fromkeys(merged, merged)
    return components


def generate_clustered_codes(seed, num_clusters, cluster_size, max_flips):
    random = np.random.default_rng(seed)
    codes = {
        centre ^ sum(1 << bit for bit in random.permutation(64)[:flips].tolist())
        for centre in random.integers(0, 2**64, num_clusters, np.uint64).tolist()
        for flips in random.integers(0, max_flips + 1, cluster_size)
    }
    return np.array(sorted(codes), np.uint64)


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (1, 2), (3, 2), (4, 2), (4, 3), (6, 2)]
)
def test_index_components_match_all_pairs_comparison(distance, segments):
    codes = generate_clustered_codes(distance, 500, 4, distance // 2 + 2)
    tables = build_index_tables(distance, segments)
    edges = (
        zip(*find_spanning_edges(codes, index_table, distance))
        for index_table in tables
    )
    actual = reference_components(
        (int(src), int(dst)) for batch in edges for src, dst in batch
    )
    assert actual == reference_components(find_close_pairs(codes, distance))


def test_index_tables_have_long_anchors_and_no_duplicate_probes():
    tables = build_index_tables(4)
    assert min(len(index_table.anchor) for index_table in tables) >= 18
    assert sum(len(index_table.ball) for index_table in tables) == (1 + 32 + 496) + (
        1 + 32
    )


@pytest.mark.parametrize("shift", [0, 32])
def test_reindexing_skewed_segments_preserves_components(monkeypatch, shift):
    monkeypatch.setattr(hamming, "CROWD", 3)
    shared_mask = np.uint64(0xFFFF_7FEE << shift)
    codes = np.unique(generate_clustered_codes(shift, 500, 4, 7) & ~shared_mask)
    codes = np.union1d(codes, generate_clustered_codes(1, 2, 150, 6))
    edges = (
        zip(*find_spanning_edges(codes, index_table, 4))
        for index_table in build_index_tables(4)
    )
    actual = reference_components(
        (int(src), int(dst)) for batch in edges for src, dst in batch
    )
    assert actual == reference_components(find_close_pairs(codes, 4))


def test_codes_sharing_a_segment_avoid_all_pairs_comparison():
    codes = (
        np.unique(np.random.default_rng(0).integers(0, 2**32, 50_000, np.uint64)) << 32
    )
    candidates = (
        hamming._find_candidate_pairs(codes, index_table, [*range(32, 64)], 4)
        for index_table in build_index_tables(4)[:10]
    )
    assert (
        sum(len(left) for batches in candidates for left, _ in batches)
        < len(codes) ** 2 / 500
    )


def test_sharding_dense_cluster_preserves_components(spark):
    codes = np.union1d(
        generate_clustered_codes(0, 1, 600, 5), generate_clustered_codes(1, 100, 4, 4)
    )
    signed_df = table(spark, "code long", zip(codes.view(np.int64).tolist()))
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(find_hamming_edges(signed_df, 4, shard_codes=100))
    ]
    assert reference_components(edges) == reference_components(
        find_close_pairs(codes, 4)
    )
    assert len(set(edges)) < len(list(find_close_pairs(codes, 4))) / 4


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(-1, -n) for n in range(2, 300)]
        + [(99, 98)] * 2
    )
    roots = dict(
        collect_rows(connected_components(table(spark, "one long, other long", edges)))
    )
    assert (
        reference_components(roots.items()) == reference_components(edges)
        and len(set(roots.values())) == 3
    )


def test_near_duplicates_query_matches_brute_force(spark, any_corpus):
    docs = [
        (doc["doc_id"], reference_fingerprint(doc["text"]))
        for doc in read_documents(any_corpus)
    ]
    groups = reference_components(
        find_close_pairs(np.array([code for _, code in docs], np.uint64), 4)
    )
    members = [(doc_id, code, groups.get(code, code)) for doc_id, code in docs]
    sizes = Counter(group for *_, group in members)
    min_ids = {}
    for doc_id, _, group in sorted(
        member for member in members if member[0] is not None
    ):
        min_ids.setdefault(group, doc_id)
    expected = [
        (n, f"{code:016x}", min_ids.get(group), sizes[group])
        for n, code, group in members
    ]
    assert_same_rows(near_duplicates(spark, any_corpus), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(0, 3000)
    rows = [
        (5, text + " more"),
        (3, text.upper()),
        (None, text),
        (None, "alone"),
        (3, "other"),
    ]
    rows += [(8, "said twice")] * 2 + [(9, None), (10, " ")]
    docs = with_conflicting_columns(
        table(spark, TEXTS_SCHEMA, rows), "fingerprint", "leader"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(
        collect_column(deduped_df, "member")
    ) == {"mine"}
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[n] for n in (1, 3, 4, 5, 7)]
    )


def test_drop_near_duplicates_shuffles_texts_once_after_partial_dedup(
    spark, sample_dir, capsys
):
    drop_near_duplicates(read_table(spark, sample_dir, "documents")).explain()
    plan_above_scan = capsys.readouterr().out.partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit.*Partial", plan_above_scan)
