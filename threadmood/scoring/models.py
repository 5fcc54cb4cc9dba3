"""Word-based sentiment models.

Each model defines a word lookup table, aggregations over a text's tokens, and expressions that
compute scores from those aggregates. ``scorer.score_texts`` runs any set of them in a single pass.
"""

from abc import ABC, abstractmethod
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.functions.numbers import clamp, finite
from threadmood.functions.text import has_lower_case
from threadmood.operators.lookup import Lookup
from threadmood.scoring.modifiers import BOOSTER, NEGATOR, LiteralModifiers, Modifiers


class WordModel(ABC):
    """Base class for models that score a text from per-word values.

    The constructor scans the whole word table, so an unreadable table or a missing column fails
    fast rather than partway through a scoring job.

    Attributes:
        value_columns: required word table columns; words with a null in any of them are dropped.
        look_back: number of preceding tokens to check for modifiers.
    """

    value_columns: tuple[str, ...]
    look_back = 0

    def __init__(self, table: DataFrame, modifiers: Modifiers | None = None):
        values = [
            finite(F.col(name).cast("double")).alias(name)
            for name in self.value_columns
        ]
        self.words = Lookup.measure(table.select("word", *values).dropna(), "word")
        self.modifiers = modifiers or LiteralModifiers()

    @property
    @abstractmethod
    def totals(self) -> dict[str, Column]:
        """Aggregations over a text's tokens. Out-of-vocabulary words have null values or no row."""

    @property
    @abstractmethod
    def scores(self) -> dict[str, Column]:
        """Expressions that compute the model's metrics from ``totals``."""

    def _negated(self) -> Column:
        """Return whether a negator occurs in the token's look-back window."""
        offsets = range(1, self.look_back + 1)
        return reduce(
            or_, (self.modifiers.follows(NEGATOR, offset) for offset in offsets)
        )


class LinearClassifier(WordModel):
    """A bag-of-words logistic classifier. ``flair`` is its signed confidence."""

    value_columns = ("weight",)

    BIAS = 0.25

    @cached_property
    def totals(self) -> dict[str, Column]:
        return {"_margin": self.BIAS + F.coalesce(F.sum("weight"), F.lit(0.0))}

    @cached_property
    def scores(self) -> dict[str, Column]:
        margin = F.col("_margin")
        confidence = 1 / (1 + F.exp(-F.abs(margin)))
        return {"flair": F.when(margin < 0, -confidence).otherwise(confidence)}


class PolarityModel(WordModel):
    """Mean polarity and subjectivity of in-vocabulary words, adjusted for boosters and negation."""

    value_columns = ("polarity", "subjectivity")
    look_back = 2

    BOOSTER_FACTOR = 1.3
    NEGATION_FACTOR = -0.5

    @cached_property
    def totals(self) -> dict[str, Column]:
        boost = F.when(
            self.modifiers.follows(BOOSTER, 1), self.BOOSTER_FACTOR
        ).otherwise(1.0)
        negation = F.when(self._negated(), self.NEGATION_FACTOR).otherwise(1.0)
        in_vocabulary = F.col("polarity").isNotNull()
        polarity = clamp(F.col("polarity") * boost * negation, -1.0, 1.0)
        subjectivity = clamp(F.col("subjectivity") * boost, 0.0, 1.0)
        return {
            "_polarity": F.avg(F.when(in_vocabulary, polarity)),
            "_subjectivity": F.avg(F.when(in_vocabulary, subjectivity)),
        }

    @cached_property
    def scores(self) -> dict[str, Column]:
        return {
            "tb_polarity": F.coalesce("_polarity", F.lit(0.0)),
            "tb_subjectivity": F.coalesce("_subjectivity", F.lit(0.0)),
        }


class ValenceModel(WordModel):
    """Positive, negative and neutral proportions and a compound score, based on word valences.

    The rules for all caps, boosters, negation, contrast and exclamation marks follow Hutto and
    Gilbert, "A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text" (2014).
    """

    value_columns = ("valence",)
    look_back = 3

    # Valence magnitude increments for all caps, and for a booster one, two or three tokens back.
    CAPITALS_STEP = 0.733
    BOOSTER_STEPS = (0.293, 0.27835, 0.2637)
    # Multipliers for a negated word, and for words before and after the first contrast word.
    NEGATION_FACTOR = -0.74
    BEFORE_CONTRAST = 0.5
    AFTER_CONTRAST = 1.5
    # Emphasis added per exclamation mark, and the maximum number of marks counted.
    EXCLAMATION_STEP = 0.292
    MAX_EXCLAMATIONS = 4
    # The compound score of a sum s is s / sqrt(s * s + NORMALIZER).
    NORMALIZER = 15

    # Valences are summed as fixed-point integers scaled by UNITS. Emphasis depends on whether a sum
    # is zero and on which side is larger, so floating-point error must not affect those checks.
    UNITS = 10**10

    def _token_valence(self) -> Column:
        """Return a token's rule-adjusted valence scaled by ``UNITS``, or null if it has none."""
        valence = F.when(F.col("valence") != 0, F.col("valence"))
        position = F.col("_position")
        contrast_position = F.col("_pivot")
        has_caps_emphasis = F.col("_can_shout") & ~has_lower_case("_written")
        boost = F.when(has_caps_emphasis, self.CAPITALS_STEP).otherwise(0.0)
        for offset, increment in enumerate(self.BOOSTER_STEPS, start=1):
            boost += F.when(
                self.modifiers.follows(BOOSTER, offset), increment
            ).otherwise(0.0)
        negation = F.when(self._negated(), self.NEGATION_FACTOR).otherwise(1.0)
        contrast = (
            F.when(position < contrast_position, self.BEFORE_CONTRAST)
            .when(position > contrast_position, self.AFTER_CONTRAST)
            .otherwise(1.0)
        )
        adjusted = (valence + F.signum(valence) * boost) * negation * contrast
        return F.rint(adjusted * self.UNITS).cast("long")

    @cached_property
    def totals(self) -> dict[str, Column]:
        valence = self._token_valence()
        exclamations = F.least(
            F.max("_exclamations"), F.lit(self.MAX_EXCLAMATIONS)
        ).cast("long")
        return {
            "_valence": F.sum(valence),
            "_positive": F.sum(F.when(valence > 0, self.UNITS + valence).otherwise(0)),
            "_negative": F.sum(F.when(valence < 0, self.UNITS - valence).otherwise(0)),
            "_neutral": (F.max("_length") - F.count(valence)) * self.UNITS,
            "_emphasis": exclamations * round(self.EXCLAMATION_STEP * self.UNITS),
        }

    @cached_property
    def scores(self) -> dict[str, Column]:
        valence = F.col("_valence")
        emphasis = F.col("_emphasis")
        positive = F.col("_positive")
        negative = F.col("_negative")
        class_sums = {
            "vader_pos": positive + F.when(positive > negative, emphasis).otherwise(0),
            "vader_neg": negative + F.when(negative > positive, emphasis).otherwise(0),
            "vader_neu": F.when(valence.isNull(), 1).otherwise(F.col("_neutral")),
        }
        total = sum(class_sums.values())
        raw_score = F.coalesce(
            (valence + F.signum(valence) * emphasis) / self.UNITS, F.lit(0.0)
        )
        proportions = {
            metric: F.round(value / total, 3) for metric, value in class_sums.items()
        }
        compound = F.round(
            raw_score / F.sqrt(raw_score * raw_score + self.NORMALIZER), 4
        )
        return {**proportions, "vader_compound": compound}
