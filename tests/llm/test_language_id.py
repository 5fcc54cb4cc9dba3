"""Tests for language identification."""

from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_column, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    read_documents,
    is_held_out,
    generate_text,
    table,
    with_conflicting_columns,
    write_documents,
)
from threadmood.llm import gru, language_id
from threadmood.llm.language_id import (
    LanguageIdentifier,
    identify_languages,
    filter_identified,
    train_identifier,
)
from threadmood.llm.queries import document_languages

LABELLED_DOCUMENTS = [
    (n, generate_text(n, 30, lang), lang) for n, lang in enumerate(["xa", "yo"] * 20)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_identifier(
        table(spark, DOCUMENTS_SCHEMA, LABELLED_DOCUMENTS), steps=40
    )


@pytest.fixture
def network():
    return gru.Network(
        *(w.astype(float) for w in gru.init_network(3, 4, np.random.default_rng(0)))
    )


def reference_probabilities(network, text):
    """Run the GRU one byte at a time and return the mean label probabilities over all bytes."""

    def hidden_states(direction, window):
        state = np.zeros(network.recurrent.shape[-1])
        for byte in window:
            input_proj = network.embedding[direction, :, byte]
            hidden_proj = [state @ weights for weights in network.recurrent[direction]]
            update, reset = (
                1 / (1 + np.exp(-2 * (input_proj[n] + hidden_proj[n]))) for n in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    data, byte_probs = text.encode(), []
    for window in (
        data[start : start + gru.WINDOW_BYTES]
        for start in range(0, len(data), gru.WINDOW_BYTES)
    ):
        for forward, backward in zip(
            hidden_states(0, window), reversed([*hidden_states(1, window[::-1])])
        ):
            logits = network.output[0] @ forward + network.output[1] @ backward
            exp_logits = np.exp(logits + network.bias[:, 0])
            byte_probs.append(exp_logits / exp_logits.sum())
    return np.mean(byte_probs, axis=0)


def generate_synthetic_text(language, seed, num_words):
    """Generate text in a synthetic language. All such languages share the same alphabet."""
    language_rng = Random(language)
    text_rng = Random(f"{language} {seed}")
    syllables = [
        language_rng.choice(ascii_lowercase) + language_rng.choice("aeiou")
        for _ in range(16)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


def test_predictions_match_reference_forward_pass(spark, network):
    texts = ["a", generate_text(0, 9), generate_text(1, 40, "yo"), "é" * 32]
    identifier = LanguageIdentifier(
        ["a", "b", "c"], network, np.full(3, 0.9), np.full(3, 0.1)
    )
    mean_probs = (reference_probabilities(network, text) for text in texts)
    expected = [
        (n, "abc"[p.argmax()], float(p.max() - 0.1) / 0.8)
        for n, p in enumerate(mean_probs)
    ]
    actual = identify_languages(
        table(spark, TEXTS_SCHEMA, enumerate(texts)), identifier
    )
    assert_same_rows(actual.drop("text"), expected)


def test_ties_resolve_to_first_language(spark, network):
    tied_network = network._replace(
        output=0 * network.output, bias=np.array([[-1.0], [0], [0]])
    )
    identifier = LanguageIdentifier(
        ["a", "b", "c"], tied_network, np.ones(3), np.zeros(3)
    )
    actual = identify_languages(
        table(spark, TEXTS_SCHEMA, [(0, generate_text(0, 50))]), identifier
    )
    assert collect_column(actual, "lang_pred") == ["b"]


def test_windows_are_sampled_from_entire_text(spark):
    text = "".join(letter * 4000 for letter in ascii_lowercase)
    _, sample = language_id._sample_documents(
        table(spark, DOCUMENTS_SCHEMA, [(0, text, "xa")]), 10, 10, 0
    )
    windows, _ = language_id._sample_windows(sample.filter("NOT aside"), 0, 500)
    assert len(windows) == 500 and set(map(chr, windows[:, 0])) == set(ascii_lowercase)


@pytest.mark.parametrize("languages", [4, 30, 100])
def test_filter_keeps_monolingual_and_drops_mixed_texts_for_any_language_count(
    spark, languages
):
    labelled = [
        (0, generate_synthetic_text(n % languages, n, 80), f"l{n % languages}")
        for n in range(3000)
    ]
    identifier = train_identifier(table(spark, DOCUMENTS_SCHEMA, labelled))
    monolingual = [
        (0, generate_synthetic_text(n % languages, -n, 40)) for n in range(1, 501)
    ]
    mixed_pairs = (
        [generate_synthetic_text((n + m) % languages, -n, 150) for m in (0, 1)]
        for n in range(1, 101)
    )
    docs = table(
        spark, TEXTS_SCHEMA, monolingual + [(1, " ".join(pair)) for pair in mixed_pairs]
    )
    retained_ids = collect_column(filter_identified(docs, identifier), "doc_id")
    assert retained_ids.count(0) >= 0.97 * 500 and retained_ids.count(1) <= 0.05 * 100


def test_backpropagation_matches_finite_differences(network):
    windows, text_indices = gru.split_into_windows(
        pa.array([generate_text(0, 12), "é b"])
    )
    symbols = windows.T
    labels = np.array([2, 0])[text_indices]

    def loss():
        label_probs = gru.predict_position_probabilities(network, symbols)[
            :, labels, np.arange(len(labels))
        ]
        return -np.log(label_probs[symbols != gru.PAD]).mean()

    for weights, grad in zip(network, gru.gradient(network, symbols, labels)):
        delta = np.random.default_rng(1).normal(0, 1e-6, weights.shape)
        weights += delta
        loss_plus = loss()
        weights -= 2 * delta
        assert (loss_plus - loss()) / 2 == pytest.approx((grad * delta).sum(), rel=1e-5)
        weights += delta


def test_predictions_use_bidirectional_context_and_ignore_padding(network):
    windows, _ = gru.split_into_windows(pa.array(["abc", "Xbc", "abX"]))
    padded, unpadded = (
        gru.predict_position_probabilities(network, symbols)
        for symbols in (windows.T, windows.T[:3])
    )
    assert padded[:3] == pytest.approx(unpadded) and not padded[3:].any()
    assert len(set(unpadded[1, 0])) == 3


def test_held_out_documents_are_identified(spark, sample_dir):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in read_documents(sample_dir)}
    rows = collect_rows(document_languages(spark, sample_dir))
    expected_split = [(doc_id, is_held_out(doc_id, 3)) for doc_id in true_labels]
    assert_same_rows([row[:2] for row in rows], expected_split)
    assert all(0 <= score <= 1 for *_, score in rows)
    assert (
        np.mean(
            [
                lang == true_labels[doc_id]
                for doc_id, held_out, lang, _ in rows
                if held_out
            ]
        )
        > 0.96
    )


def test_held_out_labels_do_not_leak_and_texts_without_letters_are_undetermined(
    spark, tmp_path
):
    docs = [
        (n, text, "secret" if is_held_out(n, 3) else lang)
        for n, text, lang, _ in EDGE_CASE_DOCUMENTS
    ]
    write_documents(tmp_path / "documents.parquet", docs)
    rows = collect_rows(document_languages(spark, str(tmp_path)))
    assert len(rows) == len(docs) and any(lang == "secret" for *_, lang in docs)
    assert {row[2] for row in rows} == {"xa", "yo", "und"}
    assert {(row[0], row[3]) for row in rows if row[2] == "und"} == {
        (n, 0) for n in (3, 4, 5, 6)
    }


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert collect_rows(document_languages(spark, empty_corpus)) == []


def test_long_text_is_scored_without_truncation(spark, identifier):
    prefix = generate_text(1, 100_000)
    suffix = generate_text(2, 200_000, "yo")
    docs = with_conflicting_columns(
        table(spark, TEXTS_SCHEMA, [(0, prefix + suffix)]), "found", "score"
    )
    expected_score = pytest.approx(
        len(suffix.encode()) / len((prefix + suffix).encode()), abs=0.02
    )
    actual = identify_languages(docs, identifier).select("found", "lang_pred", "score")
    assert collect_rows(actual) == [("mine", "yo", expected_score)]


def test_filter_drops_letterless_and_evenly_mixed_texts(spark, identifier):
    rows = [
        (0, generate_text(50, 20)),
        (1, generate_text(51, 200) + generate_text(52, 110, "yo")),
        (2, "1 2"),
        (3, None),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows), "score")
    assert_same_rows(filter_identified(docs, identifier), docs.filter("doc_id = 0"))
    assert sorted(
        collect_column(filter_identified(docs, train_identifier(docs)), "doc_id")
    ) == [0, 1]


def test_training_is_independent_of_row_order(spark, identifier):
    retrained = train_identifier(
        table(spark, DOCUMENTS_SCHEMA, LABELLED_DOCUMENTS[::-1]).repartition(3),
        steps=40,
    )
    assert all(map(np.array_equal, retrained.network, identifier.network))
