"""Tests for loading pretrained models, using a tiny synthetic network and lexicons."""

import math

import numpy as np
import pytest

from tests.building import create_df
from tests.comparing import assert_same_rows
from threadmood.schemas import LONG, STRING, build_schema
from threadmood.scoring.pretrained import OnnxModel, load_pretrained_scorer

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

# (negative, positive) logits for each token.
LOGITS = {
    "[PAD]": (0, 0),
    "[UNK]": (0, 0),
    "[CLS]": (0, 0),
    "good": (0, 1),
    "bad": (3, 0),
}

POLARITY_XML = """<?xml version="1.0"?>
<sentiment language="en">
<word form="good" sense="agreeable" polarity="1.0" subjectivity="0.75" />
<word form="Good" sense="in order" polarity="0.5" subjectivity="0.25" />
</sentiment>"""


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode numbered fields as a protocol buffer message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _build_logit_sum_model() -> bytes:
    """Build a serialized ONNX model that sums the logits of its input tokens."""

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    weights = np.array(list(LOGITS.values()), np.float32).tobytes()
    axes = _encode_message((1, "axes"), (8, 1), (20, 7))
    keepdims = _encode_message((1, "keepdims"), (3, 0), (20, 2))
    graph = _encode_message(
        (
            1,
            _encode_message((1, "table"), (1, "input_ids"), (2, "each"), (4, "Gather")),
        ),
        (
            1,
            _encode_message(
                (1, "each"), (2, "logits"), (4, "ReduceSum"), (5, axes), (5, keepdims)
            ),
        ),
        (2, "summing"),
        (
            5,
            _encode_message(
                (1, len(LOGITS)), (1, 2), (2, 1), (8, "table"), (9, weights)
            ),
        ),
        (11, encode_value_info("input_ids", 7)),
        (12, encode_value_info("logits", 1)),
    )
    return _encode_message((1, 7), (7, graph), (8, _encode_message((2, 11))))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("pretrained")
    vocabulary = {token: token_id for token_id, token in enumerate(LOGITS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", vocabulary["[CLS]"])]
    )
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(_build_logit_sum_model())
    (model_dir / "valence.tsv").write_text(
        'good\t1.0\t0.9\t[1, 2, 0]\n":(\t-2.0\t0.5\t[-2]\n'
    )
    (model_dir / "polarity.xml").write_text(POLARITY_XML)
    return model_dir


def sigmoid(margin):
    return 1 / (1 + math.exp(-margin))


def test_long_text_is_scored_across_all_windows(folder):
    model = OnnxModel(
        str(folder / "model.onnx"), str(folder / "tokenizer.json"), window=4
    )
    predictions = model(["good so far " + "and so on " * 38 + "but ends bad", "good"])
    assert_same_rows(
        predictions, [("NEGATIVE", sigmoid(2 / 40)), ("POSITIVE", sigmoid(1))]
    )


def test_pretrained_scorer_loads_all_three_models(spark, folder):
    rows = [{"number": 1, "text": "good"}, {"number": 2, "text": "bad, not good"}]
    texts = create_df(spark, build_schema(number=LONG, text=STRING), rows)
    scores = load_pretrained_scorer(spark, str(folder)).score(texts)
    assert_same_rows(
        scores.select(
            "number", "flair", "tb_polarity", "tb_subjectivity", "vader_compound"
        ),
        [(1, sigmoid(1), 0.75, 0.5, 0.25), (2, -sigmoid(2), -0.375, 0.5, -0.1877)],
    )


def test_pretrained_scorer_supports_emoticons_and_custom_modifiers(spark, folder):
    (folder / "modifiers.tsv").write_text("hardly\tnegator\nnot\tnegator\n")
    texts = create_df(
        spark,
        build_schema(number=LONG, text=STRING),
        [{"number": 1, "text": 'hardly ":('}],
    )
    scores = load_pretrained_scorer(spark, str(folder), with_symbols=True).score(texts)
    assert_same_rows(
        scores.select("vader_compound"), [(round(1.48 / (1.48**2 + 15) ** 0.5, 4),)]
    )
