"""Tests for mixing sources according to target weights."""

from collections import defaultdict
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_column, collect_rows
from tests.llm.corpus import (
    read_documents,
    reference_split_words,
    run_sql,
    table,
    with_conflicting_columns,
)
from threadmood.llm import joins
from threadmood.llm.mixing import mix_sources, repeat_documents
from threadmood.llm.queries import SOURCE_TARGETS_SQL, source_mix

SIZES_SCHEMA = "doc_id long, source string, words long"
WEIGHTS_SCHEMA = "source string, weight double"


def run_mix_sources(spark, rows, weights, **options):
    docs = table(spark, SIZES_SCHEMA, rows)
    return mix_sources(
        docs, table(spark, WEIGHTS_SCHEMA, weights), F.col("words"), **options
    )


def test_targets_match_sql_and_are_met_within_half_a_document(spark, any_corpus):
    rows = collect_rows(source_mix(spark, any_corpus))
    assert_same_rows([row[:4] for row in rows], run_sql(any_corpus, SOURCE_TARGETS_SQL))
    by_source = defaultdict(list)
    for _, size, _, target, sampled_size, source, copies in rows:
        assert sampled_size == size * copies and 0 <= copies <= 3
        by_source[source, target].append((size, sampled_size))
    for (_, target), documents in by_source.items():
        sizes, sampled_sizes = zip(*documents)
        assert abs(sum(sampled_sizes) - target) <= max(sizes) / 2


def reference_sampling_hash(doc_id, size):
    """Return the signed xxHash64 of (0, doc_id, size), seeding each hash with the previous one."""
    digest = 42
    for value, width in ((0, 4), (doc_id, 8), (size, 8)):
        digest = xxhash.xxh64_intdigest(value.to_bytes(width, "little"), digest)
    return digest - (digest >> 63 << 64)


def test_query_matches_python_reference(spark, sample_dir):
    sizes_by_source = defaultdict(dict)
    for doc in read_documents(sample_dir):
        sizes_by_source[doc["source"]][doc["doc_id"]] = len(
            reference_split_words(doc["text"])
        )
    totals = {source: sum(sizes.values()) for source, sizes in sizes_by_source.items()}
    weights, targets = {
        source: n % 3 + 1 for n, source in enumerate(sorted(sizes_by_source))
    }, {}
    while weights:
        budget_per_weight = Fraction(
            sum(totals.values()) - sum(targets.values()), sum(weights.values())
        )
        capped = {
            s: 3 * totals[s]
            for s, weight in weights.items()
            if weight * budget_per_weight > 3 * totals[s]
        }
        targets |= capped or {
            name: weight * budget_per_weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    expected = []
    for source, sizes in sizes_by_source.items():
        epochs, remaining = divmod(targets[source], totals[source])
        for doc_id, size in sorted(
            sizes.items(), key=lambda doc: reference_sampling_hash(*doc)
        ):
            expected.append(
                (doc_id, float(targets[source]), epochs + (2 * remaining > size))
            )
            remaining -= size
    assert_same_rows(
        source_mix(spark, sample_dir).select("doc_id", "target", "copies"), expected
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    # A third of 1,000 exceeds the cap for "a"; half of the remaining 970 then exceeds the cap for "b".
    rows = [(0, "a", 10), (1, "b", 140), (2, "c", 850)]
    mix = run_mix_sources(spark, rows, [(name, 1.0) for name in "abc"])
    assert_same_rows(
        mix.select("target", "copies"), [(30.0, 3), (420.0, 3), (550.0, 1)]
    )


def test_invalid_weights_and_sizes_do_not_contribute_to_mix(spark):
    rows = [
        (0, None, 4),
        (1, None, None),
        (2, None, -3),
        (3, "nan", 50),
        (4, "unlisted", 50),
    ]
    mix = run_mix_sources(
        spark, rows, [(None, 1.0), (None, 1.0), ("nan", float("nan")), ("absent", 9.0)]
    )
    expected = [(0, 12.0, 12), (1, 12.0, 0), (2, 12.0, 0), (3, 0.0, 0), (4, 0.0, 0)]
    assert_same_rows(mix.select("doc_id", "target", "taken"), expected)


def test_sampling_depends_on_seed_but_not_query_plan(spark, monkeypatch, setting):
    rows = [(doc_id, "hot" if doc_id % 3 else "cold", 10) for doc_id in range(600)]

    def get_copy_counts(rows, seed):
        mix = run_mix_sources(spark, rows, [("hot", 1.0), ("cold", 3.0)], seed=seed)
        return dict(collect_rows(mix.select("doc_id", "copies")))

    baseline = get_copy_counts(rows, 1)
    assert sum(baseline.values()) == 600 and baseline != get_copy_counts(rows, 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert get_copy_counts(rows[::-1], 1) == baseline


@pytest.mark.parametrize("share", [0.0, 2.0])
def test_repeated_documents_preserve_input_columns(spark, share):
    docs = with_conflicting_columns(
        table(spark, SIZES_SCHEMA, [(1, "a", 5)]), "draw", "weight", "Taken"
    )
    mix = mix_sources(
        docs, table(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), F.col("words"), share
    )
    assert mix.columns == [
        *docs.columns[:-1],
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
    ]
    assert collect_column(repeat_documents(mix), "draw") == ["mine"] * int(share)
