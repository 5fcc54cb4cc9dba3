"""Small hand-written English word lists that let the library score text out of the box.

They cover only the most common sentiment words. For real analyses, load full word tables with
``Scorer.load`` or pretrained models with ``pretrained.load_pretrained_scorer``.
"""

from pyspark.sql import DataFrame, SparkSession

from threadmood.schemas import LEXICON, MODIFIERS, WORD_WEIGHTS
from threadmood.scoring.scorer import Scorer

# Sentiment words by valence, on a scale from -4 to 4.
WORDS_BY_VALENCE = {
    3.0: "amazing awesome best brilliant excellent fantastic love loved perfect superb wonderful",
    2.0: "beautiful elegant enjoy enjoyed fun glad good great happy helpful nice proud thanks",
    1.0: "better clean clear easy fast fine fixed handy interesting reliable smooth solid useful",
    -1.0: "boring bug confusing difficult error issue missing problem slow stuck unclear weird",
    -2.0: "angry annoying bad broken crash fail failed frustrating painful poor sad ugly wrong",
    -3.0: "awful disaster disgusting garbage hate hated horrible nightmare terrible useless worst",
}

# Modifiers that negate, intensify or contrast the sentiment of other words.
WORDS_BY_KIND = {
    "negator": "aren't can't cannot didn't doesn't don't isn't never no not wasn't without won't",
    "booster": "absolutely completely extremely highly incredibly really so totally truly very",
    "contrast": "but however",
}


def build_starter_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Build the three word tables, deriving polarity, subjectivity and weight from valence."""
    valences = [
        (word, v) for v, words in WORDS_BY_VALENCE.items() for word in words.split()
    ]
    modifiers = [
        (word, kind) for kind, words in WORDS_BY_KIND.items() for word in words.split()
    ]
    lexicon = [(word, v, v / 3, (1 + abs(v)) / 4) for word, v in valences]
    weights = [(word, v / 2) for word, v in valences]
    return {
        "lexicon": spark.createDataFrame(lexicon, LEXICON),
        "modifiers": spark.createDataFrame(modifiers, MODIFIERS),
        "word_weights": spark.createDataFrame(weights, WORD_WEIGHTS),
    }


def build_starter_scorer(spark: SparkSession) -> Scorer:
    """Build a scorer with all three models from the starter word lists."""
    return Scorer.build(spark, build_starter_tables(spark).get)
