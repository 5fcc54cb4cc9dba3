"""Tests for the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    read_documents,
    is_held_out,
    reference_split_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from threadmood.llm import (
    hash_arrays,
    language_model,
    ngram_counts,
    routed_lookup,
    tallies,
)
from threadmood.llm.hash_arrays import ShardedHashMap, Layout, ShardWriter
from threadmood.llm.language_model import (
    estimate_discounts,
    load_language_model,
    score_documents,
    train_language_model,
)
from threadmood.llm.queries import language_model_scores
from threadmood.llm.tallies import Tally

START, END = "\t", "\n"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.kept = {}
        self.total = Counter()
        self.spared = defaultdict(float)
        for _ in range(order):
            counts_of_counts = Counter(counts.values())
            discounts = estimate_discounts(
                [counts_of_counts[count] for count in (1, 2, 3, 4)]
            )
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
                self.spared[ngram[:-1]] += count - self.kept[ngram]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + reference_split_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.kept.get(ngram, 0) + self.spared[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts([100, 0, 1, 1])
        == estimate_discounts([1, 1, 90, 1])
        == (0.5, 1.0, 1.5)
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(seed, 200) for seed in range(20)], 3)
    for *context, _ in model.grams(generate_text(0, 5) + " unseen words"):
        vocabulary = [*model.words, "unknown"]
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_query_matches_reference_model(spark, any_corpus):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_documents(any_corpus)]
    model = ReferenceModel(
        [text for doc_id, text in docs if not is_held_out(doc_id, 5)], 3
    )
    num_train_tokens = model.words.total()
    expected = []
    for doc_id, text in docs:
        counts = np.array([model.words[ngram[-1]] for ngram in model.grams(text)])
        baseline = float(
            np.log10(
                (counts + 0.5) / (num_train_tokens + 0.5 * (len(model.words) + 1))
            ).sum()
        )
        token_counts = len(counts), int((counts > 0).sum()), num_train_tokens
        expected.append(
            (doc_id, is_held_out(doc_id, 5), *token_counts, baseline, model.score(text))
        )
    rows = collect_rows(language_model_scores(spark, any_corpus).drop("perplexity"))
    assert_same_rows(rows, expected)
    if len(rows) > 100:
        assert (
            sum(
                score - baseline
                for _, held_out, *_, baseline, score in rows
                if held_out
            )
            > 0
        )


@pytest.mark.parametrize("order", [1, 2, 5])
def test_each_ngram_order_matches_reference_with_small_batches_and_shards(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(tallies, "_ROWS_PER_MERGE", 50)
    monkeypatch.setattr(language_model, "_TOKENS_AT_ONCE", 17)
    train_texts = [generate_text(seed % 25, 150) for seed in range(30)] + [None]
    train_docs = table(spark, TEXTS_SCHEMA, enumerate(train_texts)).repartition(3)
    model = train_language_model(
        train_docs, str(tmp_path / "a model"), order, shard_text_bytes=3000
    )

    eval_texts = [train_texts[3], generate_text(99, 80) + " new", ""]
    reference = ReferenceModel(train_texts, order)
    eval_docs = with_conflicting_columns(
        table(spark, TEXTS_SCHEMA, enumerate(eval_texts)), "scores", "score"
    )
    expected = [
        (
            n,
            "mine",
            reference.score(text),
            10 ** (-reference.score(text) / len(reference.grams(text))),
        )
        for n, text in enumerate(eval_texts)
    ]
    scored = score_documents(eval_docs, model).select(
        "doc_id", "scores", "score", "perplexity"
    )
    assert_same_rows(scored, expected)


def test_model_trained_on_empty_corpus_has_only_unknown_token(spark, tmp_path):
    model = train_language_model(table(spark, TEXTS_SCHEMA, []), str(tmp_path))
    scored = score_documents(table(spark, TEXTS_SCHEMA, [(1, "two words")]), model)
    assert collect_rows(scored.drop("doc_id", "text")) == [(3, 0, 0.0, 0.0, 1.0)]


def test_saved_model_can_be_distributed_to_executors(spark, tmp_path, monkeypatch):
    docs = table(spark, TEXTS_SCHEMA, [(1, "to be or not to be")])
    expected = collect_rows(
        score_documents(docs, train_language_model(docs, f"{tmp_path}/model"))
    )
    with pytest.raises(FileExistsError):
        train_language_model(docs, f"{tmp_path}/model")
    copy_path = shutil.copytree(tmp_path / "model", tmp_path / "copy")
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda folder: False)
    assert (
        collect_rows(score_documents(docs, load_language_model(spark, str(copy_path))))
        == expected
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_model_too_large_for_one_executor_matches_reference(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(hash_arrays, "MAX_FILES", 3)
    monkeypatch.setattr(hash_arrays, "MAPPED_BYTES", 0)
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda folder: mounted)
    monkeypatch.setattr(ngram_counts, "FAN_OUT", 6)
    monkeypatch.setattr(routed_lookup, "LOT_BYTES", 4000)
    monkeypatch.delattr(type(spark.sparkContext), "addFile")
    texts = [generate_text(seed % 25, 150) for seed in range(30)] + [
        None,
        f"{generate_text(99, 80)} new",
        "",
    ]
    docs = table(spark, TEXTS_SCHEMA, enumerate(texts))
    reference = ReferenceModel(texts[:31], 3)
    model = train_language_model(
        docs.filter("doc_id < 31"), str(tmp_path), shard_text_bytes=300
    )
    assert (
        model.vocabulary.table.layout.shards > 100
        and len([*tmp_path.rglob("*.arrow")]) == 12
    )
    scored = score_documents(with_conflicting_columns(docs, "lot"), model)
    expected = [(n, "mine", reference.score(text)) for n, text in enumerate(texts)]
    assert_same_rows(scored.select("doc_id", "number", "score"), expected)


def test_block_and_file_counts_are_bounded_for_large_shard_counts():
    tally = Tally([np.arange(200_000, dtype=np.uint32)], [np.ones(200_000, np.uint8)])
    for num_shards in (87_000, 9_000_000):
        blocks = ngram_counts._blocks(tally, num_shards)
        assert (
            len(blocks) <= ngram_counts.FAN_OUT
            and max(blocks["shard"].tolist()) < num_shards
        )
        assert Layout.of(num_shards).files <= hash_arrays.MAX_FILES


@pytest.mark.parametrize("kind", [np.uint8, np.uint32, np.uint64])
@pytest.mark.parametrize("count", [0, 1, 4096])
def test_stable_argsort_matches_numpy(kind, count):
    rng = np.random.default_rng(count)
    keys = rng.integers(0, np.iinfo(kind).max, count, kind)
    keys >>= rng.integers(0, 8 * keys.itemsize, count, kind)
    assert np.array_equal(tallies.stable_argsort(keys), np.argsort(keys, kind="stable"))


def test_block_round_trip_preserves_values_of_any_width():
    words = [
        np.array([2**64 - 1, 0, 7, 7], np.uint64),
        np.array([1, 2, 3, 300], np.uint16),
    ]
    tally = Tally(words, [np.array([1, 2**40, 0, 5], np.uint64)])
    parts = [Tally.from_block(block) for _, block in tally.to_blocks(2)]
    rows = [row for part in parts for row in zip(*part.words, *part.sums)]
    assert sorted(rows) == sorted(zip(*tally.words, *tally.sums))


def test_lookup_distinguishes_hashes_differing_only_in_low_bits(tmp_path):
    keys = np.array([9, 3, 2**20, 5], np.uint64)
    folder = tmp_path.as_uri()
    writer = ShardWriter(folder, Layout(2, 1))
    writer.add(0, keys << 15, [keys * 2])
    writer.close()
    hash_map = ShardedHashMap(
        folder, {0: writer.name}, Layout(2, 1), width=1, everywhere=True
    )
    lookup_keys = (
        np.array([5, 4, 9, 10, 3, 2**20, 2**20 + 1, 2**48 + 5], np.uint64) << 15
    )
    assert hash_map.find(lookup_keys).tolist() == [[10, 0, 18, 0, 6, 2**21, 0, 0]]


def test_shard_lookup_is_zero_copy_and_unwritten_shards_are_empty(tmp_path):
    keys = np.arange(100_000, dtype=np.uint64) << 20 | 2**62
    layout = Layout(4, 4)
    writer = ShardWriter(tmp_path.as_uri(), layout)
    writer.add(1, keys, [np.ones(len(keys), np.uint8)])
    writer.close()
    hash_map = ShardedHashMap(
        tmp_path.as_uri(), {0: writer.name}, layout, width=1, everywhere=True
    )
    allocated_before = pa.total_allocated_bytes()
    assert hash_map.find(np.arange(4, dtype=np.uint64) << 62).tolist() == [[0, 1, 0, 0]]
    assert pa.total_allocated_bytes() - allocated_before < 1000
    assert hash_map._read(0, 1)[0].ctypes.data == hash_map._arrays(1)[0].ctypes.data
