"""Scoring texts with multiple models in a single pass."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, NumberFormatException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.operators.lookup import Lookup
from threadmood.runtime import run_concurrently
from threadmood.schemas import METRICS, MODEL_METRICS
from threadmood.scoring.models import (
    LinearClassifier,
    PolarityModel,
    ValenceModel,
    WordModel,
)
from threadmood.scoring.modifiers import load_modifiers
from threadmood.scoring.tokens import Symbols, tokenize_texts

logger = logging.getLogger(__name__)

ALL_MODELS = tuple(MODEL_METRICS)


class Classifier(Protocol):
    """A classifier backed by custom code or a fitted MLlib model rather than a word table."""

    def apply(self, texts_df: DataFrame) -> DataFrame:
        """Add a ``flair`` column with the signed confidence for ``text``."""


def _build_vocabulary(models: Sequence[WordModel]) -> Lookup:
    """Merge the models' word tables into one lookup so that each token is joined only once."""
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (model.words.table for model in models),
    )
    agg_exprs = [
        F.max(name).alias(name) for model in models for name in model.value_columns
    ]
    total_size = sum(model.words.size for model in models)
    return Lookup(union_df.groupBy("word").agg(*agg_exprs), "word", total_size)


def _is_permanent_table_error(error: Exception) -> bool:
    """Return whether an error is non-retryable because a table is missing or malformed."""
    is_invalid_table = isinstance(error, AnalysisException | NumberFormatException)
    return is_invalid_table or "is not a Parquet file" in str(error)


def score_texts(
    texts_df: DataFrame, models: Sequence[WordModel], symbols: Symbols | None = None
) -> DataFrame:
    """Replace ``text`` with the metrics of the given models, which must share the same modifiers.

    The remaining columns must form a unique key, or tokens from duplicate rows are aggregated
    together. Tokenization, lookup and partial aggregation run in one stage, so at most one row per
    text is shuffled, and none if the input is already partitioned by its key.
    """
    key_cols = [name for name in texts_df.columns if name != "text"]
    if not models:
        return texts_df.select(*key_cols)
    widest_model = max(models, key=lambda model: model.look_back)
    in_vocabulary = F.coalesce(
        *(model.value_columns[0] for model in models)
    ).isNotNull()
    # Out-of-vocabulary words do not affect totals. Keep the first token so every text has a row.
    tokens_df = (
        _build_vocabulary(models)
        .join(
            tokenize_texts(
                texts_df,
                key_cols,
                widest_model.modifiers,
                widest_model.look_back,
                symbols,
            ),
            key_cols,
            "left",
        )
        .filter(in_vocabulary | (F.col("_position") == 1))
    )
    agg_exprs = [
        expr.alias(name) for model in models for name, expr in model.totals.items()
    ]
    score_exprs = [
        expr.alias(name) for model in models for name, expr in model.scores.items()
    ]
    return tokens_df.groupBy(*key_cols).agg(*agg_exprs).select(*key_cols, *score_exprs)


def score_with_symbols(
    texts_df: DataFrame, lexicon_df: DataFrame, modifiers_df: DataFrame
) -> DataFrame:
    """Replace ``text`` with a ``symbols`` count and the metrics of both lexicon models.

    All entries in both tables can match, including those that are not single words; see ``Symbols``.
    """
    symbols = Symbols.of(lexicon_df, modifiers_df)
    modifiers = load_modifiers(modifiers_df)
    models = [PolarityModel(lexicon_df, modifiers), ValenceModel(lexicon_df, modifiers)]
    with_counts_df = texts_df.withColumn("symbols", symbols.count("text").cast("long"))
    return score_texts(with_counts_df, models, symbols)


@dataclass(frozen=True)
class Scorer:
    """The set of models used by a scoring job. Metrics of omitted models are null.

    Attributes:
        classifier: if set, overrides any ``LinearClassifier`` in ``word_models``.
        symbols: non-word tokens for the word models to match; none by default.
    """

    word_models: Sequence[WordModel] = ()
    classifier: Classifier | None = None
    symbols: Symbols | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        model_names: Sequence[str] = ALL_MODELS,
        *,
        with_symbols: bool = False,
    ) -> "Scorer":
        """Build a scorer from Parquet tables ``word_weights``, ``lexicon`` and ``modifiers``."""

        def load_table(name: str) -> DataFrame:
            return spark.read.parquet(f"{model_dir}/{name}.parquet")

        return cls.build(spark, load_table, model_names, with_symbols=with_symbols)

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        model_names: Sequence[str] = ALL_MODELS,
        *,
        with_symbols: bool = False,
    ) -> "Scorer":
        """Build a scorer from the word tables that ``load_table`` returns by name.

        Models with missing or malformed tables are logged and skipped. Any other error, such as a
        transient storage failure, is raised, since skipping would null the scores of a whole run.

        Args:
            with_symbols: also match the emoticons, emoji and phrases in the tables.
        """
        builders: dict[str, Callable[[], WordModel]] = {
            "classifier": lambda: LinearClassifier(load_table("word_weights")),
            "polarity": lambda: PolarityModel(
                load_table("lexicon"), load_modifiers(load_table("modifiers"))
            ),
            "valence": lambda: ValenceModel(
                load_table("lexicon"), load_modifiers(load_table("modifiers"))
            ),
        }

        def try_build_model(name: str) -> WordModel | None:
            try:
                return builders[name]()
            except (PySparkException, Py4JJavaError) as error:
                if not _is_permanent_table_error(error):
                    raise
                logger.warning(
                    "The %s model is left out, as it failed to load: %s", name, error
                )
                return None

        results = run_concurrently(
            spark, [partial(try_build_model, name) for name in model_names]
        )
        word_models = tuple(model for model in results if model is not None)
        if with_symbols and any(model.look_back for model in word_models):
            return cls(
                word_models,
                symbols=Symbols.of(load_table("lexicon"), load_table("modifiers")),
            )
        return cls(word_models)

    def score(self, texts_df: DataFrame) -> DataFrame:
        """Replace ``text`` with all seven metrics. The remaining columns must form a unique key."""
        key_cols = [name for name in texts_df.columns if name != "text"]
        word_models = self.word_models
        if self.classifier is not None:
            texts_df = self.classifier.apply(texts_df)
            word_models = [
                m for m in word_models if not isinstance(m, LinearClassifier)
            ]
        scored_df = score_texts(texts_df, word_models, self.symbols)
        missing_metrics = set(METRICS) - set(scored_df.columns)
        null_cols = dict.fromkeys(missing_metrics, F.lit(None).cast("double"))
        return scored_df.withColumns(null_cols).select(*key_cols, *METRICS)
