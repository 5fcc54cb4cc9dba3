"""Batch inference with a user-supplied Python classifier."""

import logging
import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.scores import NEGATIVE, POSITIVE, signed_confidence
from threadmood.functions.text import WORD_PATTERN
from threadmood.operators.lookup import Lookup
from threadmood.runtime import new_scratch_path

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Prediction = tuple[str | None, float | None]
TextModel = Callable[[Sequence[str]], Sequence[Prediction]]

DEFAULT_BATCH_SIZE = 1000

_NULL_PREDICTION: Prediction = (None, None)


class ModelStorageError(Exception):
    """Raised when a model cannot read its data. This is not an input error, so the task fails."""


def predict_with_bisection(model: TextModel, texts: Sequence[str]) -> list[Prediction]:
    """Run the model on a batch, bisecting on failure so only failing texts get null predictions."""
    try:
        predictions = [
            (str(label), float(confidence)) for label, confidence in model(texts)
        ]
        if len(predictions) != len(texts):
            raise ValueError(f"{len(predictions)} answers for {len(texts)} texts")
        return predictions
    except ModelStorageError:
        raise
    except Exception as error:
        if len(texts) == 1:
            logging.getLogger(__name__).info(
                "The classifier failed on a text: %r", error
            )
            return [_NULL_PREDICTION]
    mid = len(texts) // 2
    return predict_with_bisection(model, texts[:mid]) + predict_with_bisection(
        model, texts[mid:]
    )


@dataclass(frozen=True)
class CodeClassifier:
    """A binary classifier that runs in Python on the executors.

    Attributes:
        load: builds the model, once per task. The model maps a batch of texts to one
            ``(label, confidence)`` pair each.
        batch_size: maximum number of texts per model call.
    """

    load: Callable[[], TextModel]
    batch_size: int = DEFAULT_BATCH_SIZE

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"The batch size must be positive, not {self.batch_size}.")

    def apply(self, texts: DataFrame) -> DataFrame:
        """Add a ``flair`` column with the signed confidence for ``text``.

        The score is null for texts that fail individually, and for all texts if the model fails to
        load. Only the ``text`` column is serialized to the Python workers.
        """
        load_model = self.load
        batch_size = self.batch_size

        @F.pandas_udf("label string, confidence double")
        def classify(chunks: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            try:
                model = load_model()
            except Exception:
                logging.getLogger(__name__).exception(
                    "The classifier could not be loaded."
                )
                model = None
            for chunk in chunks:
                predictions = []
                for start in range(0, len(chunk), batch_size):
                    batch = chunk.iloc[start : start + batch_size].tolist()
                    nulls = [_NULL_PREDICTION] * len(batch)
                    predictions += (
                        nulls if model is None else predict_with_bisection(model, batch)
                    )
                yield pd.DataFrame(predictions, columns=["label", "confidence"])

        # Mark the UDF nondeterministic, or Spark may inline it in a later filter and run it twice.
        classified = texts.withColumn("_answer", classify.asNondeterministic()("text"))
        flair = signed_confidence(F.col("_answer.label"), F.col("_answer.confidence"))
        return classified.withColumn("flair", flair).drop("_answer")


class BagOfWordsModel:
    """A lightweight ``TextModel`` for exercising ``CodeClassifier`` without a neural network.

    To mimic a fixed context window, it rejects the whole batch if any text exceeds ``max_words``.
    """

    def __init__(self, weights: Mapping[str, float], bias: float, max_words: int):
        self._weights = weights
        self._bias = bias
        self._max_words = max_words
        self._find_words = regex.compile(WORD_PATTERN).findall

    def __call__(self, texts: Sequence[str]) -> list[Prediction]:
        # Each word but the last takes at least two characters, so most texts can skip this check.
        long_texts = (text for text in texts if len(text) > 2 * self._max_words)
        if any(len(self._find_words(text)) > self._max_words for text in long_texts):
            raise ValueError(f"A text has more than {self._max_words} words.")
        return [self._answer(text) for text in texts]

    def _answer(self, text: str) -> Prediction:
        weights = (
            self._weights.get(word.lower(), 0.0) for word in self._find_words(text)
        )
        margin = self._bias + math.fsum(weights)
        return NEGATIVE if margin < 0 else POSITIVE, 1 / (1 + math.exp(-abs(margin)))


def make_bag_of_words_loader(
    word_weights: DataFrame, bias: float, max_words: int
) -> Callable[[], TextModel]:
    """Build a ``CodeClassifier.load`` function from a ``word`` and ``weight`` table of any size.

    A table too large to broadcast is written to the shared directory, which must be accessible
    through a PyArrow filesystem. Each batch then reads only the weights for the words it contains.
    """
    weights_df = word_weights.select("word", "weight").dropna()
    if Lookup.measure(weights_df, "word").fits_broadcast:
        weights_bc = weights_df.sparkSession.sparkContext.broadcast(
            dict(weights_df.collect())
        )
        return lambda: BagOfWordsModel(weights_bc.value, bias, max_words)
    folder = new_scratch_path(weights_df.sparkSession, "weights")
    weights_df.write.parquet(folder)
    return lambda: partial(_predict_from_storage, folder, bias, max_words)


def _predict_from_storage(
    folder: str, bias: float, max_words: int, texts: Sequence[str]
) -> list[Prediction]:
    words = {
        word.lower() for text in texts for word in regex.findall(WORD_PATTERN, text)
    }
    word_filter = ds.field("word").isin(pa.array(words, pa.string()))
    try:
        matches = ds.dataset(folder).to_table(filter=word_filter).to_pydict()
    except (OSError, pa.ArrowException) as error:
        raise ModelStorageError(f"The weights at {folder} cannot be read.") from error
    return BagOfWordsModel(
        dict(zip(matches["word"], matches["weight"])), bias, max_words
    )(texts)
