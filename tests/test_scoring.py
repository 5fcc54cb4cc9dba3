"""Tests for the lexicon-based models and custom Python classifiers."""

import math
import shutil
from dataclasses import replace
from random import Random

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from tests.building import create_df
from tests.comparing import assert_same_rows, collect_column, collect_rows
from tests.odd_tables import LEXICON, MODIFIERS
from tests.plain_scoring import reference_scores
from threadmood import schemas
from threadmood.functions.text import tokens
from threadmood.operators import lookup
from threadmood.schemas import LONG, METRICS, MODEL_METRICS, STRING, build_schema
from threadmood.scoring import code_model
from threadmood.scoring.code_model import (
    CodeClassifier,
    ModelStorageError,
    predict_with_bisection,
    make_bag_of_words_loader,
)
from threadmood.scoring.scorer import Scorer, score_with_symbols
from threadmood.scoring.starter import build_starter_scorer
from threadmood.scoring.tokens import Symbols

EDGE_CASE_TEXTS = [
    "good",
    "not very good!",
    "very very very GREAT day",
    "GREAT DAY",
    "no, the kiln. Good",
    "no the old kiln good",
    "good but bad however great",
    "great however bad",
    "good awful!!",
    "café οδος bug!",
    "bad!!!!!!!",
    "flat odd",
    "a 好",
    "123 !",
    "bug",
]


def create_texts_df(spark, texts):
    rows = [{"number": number, "text": text} for number, text in enumerate(texts)]
    return create_df(spark, build_schema(number=LONG, text=STRING), rows)


def assert_scores_match_reference(spark, scorer, texts):
    expected = [(number, *reference_scores(text)) for number, text in enumerate(texts)]
    assert_same_rows(scorer.score(create_texts_df(spark, texts)), expected)


def test_scores_match_hand_computed_values(spark, scorer):
    # "good" is 1.9, boosted to 2.193 and negated to -1.62282; "!" adds 0.292 to the magnitude.
    expected = (0, 1 / (1 + math.exp(-1)), -0.455, 0.78, 0.0, 0.593, 0.407, -0.4432)
    assert_same_rows(
        scorer.score(create_texts_df(spark, ["not very good!"])), [expected]
    )


def test_zero_net_valence_gets_no_emphasis(spark, scorer):
    # Floating-point error makes 0.1 + 0.2 - 0.3 slightly positive.
    scores_df = scorer.score(create_texts_df(spark, ["café οδος bug!!!"]))
    assert collect_column(scores_df, "vader_compound") == [0.0]


@pytest.mark.parametrize(
    "limit", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_scoring_rules_match_reference(spark, scorer, monkeypatch, limit):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    assert_scores_match_reference(spark, scorer, EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "limit", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_large_modifier_table_does_not_change_scores(
    spark, odd_dir, monkeypatch, limit
):
    def read_table(name):
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        unused_df = spark.range(10_020).selectExpr("'unused' || id", "'booster'")
        return df.union(unused_df) if name == "modifiers" else df

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    assert_scores_match_reference(
        spark, Scorer.build(spark, read_table), EDGE_CASE_TEXTS
    )


def test_symbols_use_longest_case_insensitive_whole_token_match(spark):
    valences = {":)": 2.0, ":))": 3.0, "🔥": 1.0, "well-known": 0.5, "good": 1.0}
    entries = [(word, valence, valence / 4, 1.0) for word, valence in valences.items()]
    lexicon_df = spark.createDataFrame(entries, schemas.LEXICON)
    modifiers_df = spark.createDataFrame(
        [("don’t", "negator"), ("", "booster")], schemas.MODIFIERS
    )
    cases = {
        "ok:):)": (2, 4.0),
        "ok :)) 🔥good": (2, 5.0),
        "a WELL-KNOWN one": (1, 0.5 + 0.733),
        "well-knowns, unwell-known": (0, 0.0),
        "Don’t be good": (1, -0.74),
    }
    scores_df = score_with_symbols(
        create_texts_df(spark, cases), lexicon_df, modifiers_df
    ).orderBy("number")
    assert collect_rows(scores_df.select("symbols", "vader_compound")) == [
        (count, round(total / math.sqrt(total**2 + 15), 4))
        for count, total in cases.values()
    ]


def test_large_symbol_table_tokenization_matches_reference(spark, monkeypatch):
    rng = Random(0)
    fragments = [*"abcΣςé'  -:)(|\\.🔥", "ab"]
    entries = {
        "".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(6000)
    }
    entries_df = spark.createDataFrame([(entry,) for entry in entries], "word string")
    symbols = Symbols.of(entries_df)
    word_re = regex.compile(r"[\p{L}']+")
    vocab = {entry.upper() for entry in symbols.entries}

    def reference_tokenize(text):
        start = 0
        while start < len(text):
            ends = (
                end
                for end in range(len(text), start, -1)
                if text[start:end].upper() in vocab
            )
            boundary_ends = (
                end
                for end in ends
                if not word_re.fullmatch(text[end - 1 : end + 1].ljust(2))
            )
            token = (
                text[start : next(boundary_ends, start)]
                or (word_re.match(text, start) or [""])[0]
            )
            start += len(token) or 1
            yield from filter(None, [token])

    texts = ["".join(rng.choices([*fragments, "B", "σ"], k=40)) for _ in range(300)]
    tokens_df = create_texts_df(spark, texts).select(tokens("text", symbols.pattern))
    assert collect_rows(tokens_df) == [([*reference_tokenize(text)],) for text in texts]

    monkeypatch.setattr("threadmood.scoring.tokens.SYMBOL_BYTES", 1000)
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        Symbols.of(entries_df)


_FRAGMENTS = st.sampled_from(
    [*LEXICON, *MODIFIERS, "GOOD", "Bad", "NOT", "!", "'", "é", "9", "\t"]
)


@given(
    st.lists(
        st.lists(_FRAGMENTS, max_size=12).map(" ".join), min_size=100, max_size=150
    )
)
def test_generated_text_scores_match_reference(spark, scorer, texts):
    assert_scores_match_reference(spark, scorer, texts)


def test_long_text_is_not_truncated(spark, scorer):
    assert_scores_match_reference(
        spark, scorer, ["good " + "kiln " * 200_000 + "but AWFUL"]
    )


@pytest.mark.parametrize(
    ("table", "lost"),
    [("word_weights", ["classifier"]), ("modifiers", ["polarity", "valence"])],
)
def test_corrupt_model_nulls_only_its_own_columns(
    spark, odd_dir, tmp_path, table, lost
):
    model_dir = shutil.copytree(odd_dir, tmp_path / "lists")
    # Simulate a corrupt Parquet file.
    (model_dir / f"{table}.parquet").write_text("not Parquet")
    (row,) = collect_rows(
        Scorer.load(spark, str(model_dir)).score(create_texts_df(spark, ["good"]))
    )
    null_metrics = [metric for metric, value in zip(METRICS, row[1:]) if value is None]
    assert null_metrics == [metric for model in lost for metric in MODEL_METRICS[model]]


def test_storage_error_propagates_instead_of_nulling_scores(spark, odd_dir):
    def read_failing_table(name):
        df = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        return df.filter("assert_true(word = '', 'The storage timed out.') IS NULL")

    with pytest.raises(Exception, match="The storage timed out"):
        Scorer.build(spark, read_failing_table, ["classifier"])


def test_scorer_without_models_keeps_rows_with_null_scores(spark):
    assert collect_rows(Scorer().score(create_texts_df(spark, ["good"]))) == [
        (0, *[None] * 7)
    ]


def test_starter_scorer_separates_positive_and_negative_text(spark):
    texts_df = create_texts_df(
        spark, ["I really love this, thanks!", "Awful docs, and not helpful."]
    )
    scores_df = build_starter_scorer(spark).score(texts_df).orderBy("number")
    positive, negative = collect_rows(
        scores_df.select("flair", "tb_polarity", "vader_compound")
    )
    assert min(positive) > 0 > max(negative)


@pytest.mark.parametrize("batch_size", [1, 3, 1000])
def test_prediction_error_nulls_only_the_failing_row(spark, batch_size):
    def predict_or_raise(texts):
        if "poison" in texts or len(texts) > batch_size:
            raise RuntimeError("The whole batch fails.")
        return [(text.upper(), 0.75) for text in texts]

    texts_df = create_texts_df(
        spark, ["positive", "poison", "negative", "positive", "poison"]
    ).coalesce(1)
    scores_df = CodeClassifier(lambda: predict_or_raise, batch_size).apply(texts_df)
    assert collect_column(scores_df, "flair") == [0.75, None, -0.75, 0.75, None]


def test_classifier_load_failure_does_not_affect_other_models(spark, scorer):
    def failing_loader():
        raise OSError("No weights.")

    scores_df = replace(scorer, classifier=CodeClassifier(failing_loader)).score(
        create_texts_df(spark, ["good"])
    )
    assert_same_rows(scores_df, [(0, None, *reference_scores("good")[1:])])


@pytest.mark.parametrize("limit", [0, lookup.BROADCAST_BYTES])
def test_bag_of_words_scores_are_independent_of_broadcast_threshold(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", limit)
    weights_df = spark.sql(
        "VALUES ('good', 2D), ('bad', -3D), ('rare', 1D) AS t(word, weight)"
    )
    texts_df = create_texts_df(
        spark, ["Good day", "good BAD", "12", "four words too many"]
    )
    scores_df = CodeClassifier(make_bag_of_words_loader(weights_df, 0.0, 3), 3).apply(
        texts_df
    )
    expected = [1 / (1 + math.exp(-2)), -1 / (1 + math.exp(-1)), 0.5, None]
    assert collect_column(scores_df, "flair") == pytest.approx(expected)


def test_unreadable_weights_raise_model_storage_error(spark, monkeypatch):
    def raise_storage_error(path):
        raise OSError("The storage does not answer.")

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    loader = make_bag_of_words_loader(
        spark.sql("SELECT 'good' AS word, 2D AS weight"), 0.0, 3
    )
    monkeypatch.setattr(code_model.ds, "dataset", raise_storage_error)
    with pytest.raises(ModelStorageError):
        predict_with_bisection(loader(), ["good", "day"])


def test_predictions_stay_aligned_with_inputs():
    def predict_non_empty(texts):
        return [(text, 1.0) for text in texts if text]

    assert predict_with_bisection(predict_non_empty, ["a", "", "b"]) == [
        ("a", 1.0),
        (None, None),
        ("b", 1.0),
    ]
