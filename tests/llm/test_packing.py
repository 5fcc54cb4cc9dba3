"""Tests for document tokenization and sequence packing."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    read_documents,
    table,
    with_conflicting_columns,
)
from threadmood.llm.cutting_stock import best_patterns, plan_bins, round_solution
from threadmood.llm.packing import assemble_sequences, pack_pieces
from threadmood.llm.queries import packed_pieces
from threadmood.llm.tokenizing import Encoder, tokenize_into_pieces

_FRAGMENTS = [
    *" \n\t\r.,!?'<[\xa0\x85\x1c 　é€好🙂7",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=12).map("".join)


def assert_contiguous(placements, capacity):
    """Assert that (sequence, offset, length) rows are contiguous from 0; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def validate_and_count_bins(lengths, capacity):
    demand = np.bincount(lengths, minlength=capacity + 1)
    plan, packed_counts = plan_bins(demand), Counter()
    for pattern, num_bins in plan.items():
        assert (
            num_bins > 0
            and sum(length * count for length, count in pattern) <= capacity
        )
        packed_counts.update({length: count * num_bins for length, count in pattern})
    assert packed_counts == Counter(lengths.tolist())
    return plan.total(), round_solution({}, demand).total()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(st.lists(_TEXTS, min_size=300, max_size=400))
def test_encoder_matches_tokenizer_ids(tokenizer_file, name, texts):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text("utf-8")
    ids, offsets = Encoder(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]


def test_knapsack_finds_best_pattern_for_each_length():
    prices = np.array([0, 0, 0.15, 0.35, 0, 0, 0, 0.6, 0, 0, 0])
    assert list(best_patterns(prices)) == [
        ((3, 2), (2, 2)),
        ((3, 3),),
        ((7, 1), (3, 1)),
    ]


def test_linear_program_finds_optimum_missed_by_best_fit():
    lengths = np.repeat([51, 27, 26, 23], [600, 600, 600, 1200])
    assert validate_and_count_bins(lengths, 100) == (900, 1100)


@pytest.mark.parametrize(("low", "high"), [(1, 128), (1, 9), (20, 80)])
def test_bin_count_is_close_to_lower_bound(low, high):
    lengths = np.random.default_rng(low).integers(low, high, 30_000)
    num_bins, num_best_fit_bins = validate_and_count_bins(lengths, 128)
    assert num_bins <= min(num_best_fit_bins, 1.005 * math.ceil(lengths.sum() / 128))


def brute_force_min_bins(lengths, capacity, loads=()):
    """Return the minimum number of bins by trying every bin for every item."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = {
        load: n for n, load in enumerate([*loads, 0]) if load + first <= capacity
    }
    candidates = (
        (*loads[:n], load + first, *loads[n + 1 :]) for load, n in feasible_bins.items()
    )
    return min(
        brute_force_min_bins(rest, capacity, candidate) for candidate in candidates
    )


def test_small_plans_match_brute_force():
    for lengths in np.random.default_rng(0).integers(3, 12, (12, 10)):
        assert validate_and_count_bins(lengths, 16)[0] == brute_force_min_bins(
            sorted(lengths, reverse=True), 16
        )


def test_every_token_is_packed_once_into_nearly_full_sequences(
    spark, any_corpus, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for doc in read_documents(any_corpus):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024)]
        pieces = enumerate(zip(starts, np.split(np.array(ids, "<u4"), starts[1:])))
        expected += [
            (doc["doc_id"], n, start, len(ids), zlib.crc32(ids))
            for n, (start, ids) in pieces
        ]
    rows = collect_rows(packed_pieces(spark, any_corpus))
    assert_same_rows([row[:5] for row in rows], expected)
    num_sequences = assert_contiguous([(*row[5:], row[3]) for row in rows], 1024)
    assert num_sequences <= 1.005 * math.ceil(sum(row[3] for row in rows) / 1024) + 1


def test_assembled_sequences_concatenate_piece_token_ids(spark, tokenizer_file):
    docs = table(spark, TEXTS_SCHEMA, [(1, "a b c d e f"), (2, None)])
    packed = pack_pieces(tokenize_into_pieces(docs, tokenizer_file, 4, 2), 4)
    sequences = assemble_sequences(packed).select("doc_ids", "lengths", "ids")
    ids = Tokenizer.from_file(tokenizer_file).encode("a b c d e f").ids
    head, tail = (np.array([*part, 2], "<u4").tobytes() for part in (ids[:3], ids[3:]))
    assert_same_rows(sequences, [([1, 2], [3, 1], head), ([1], [4], tail)])


def test_duplicate_rows_get_distinct_positions_and_invalid_lengths_are_unassigned(
    spark,
):
    pieces = table(spark, "length int", [(3,)] * 90 + [(10,), (None,), (0,), (11,)])
    packed = pack_pieces(with_conflicting_columns(pieces, "place", "offset"), 10)
    rows = collect_rows(packed.select("sequence_id", "offset", "length", "place"))
    assert {row[2:] for row in rows if row[0] is None} == {
        (n, "mine") for n in (None, 0, 11)
    }
    assert assert_contiguous([row[:3] for row in rows if row[0] is not None], 10) == 31
