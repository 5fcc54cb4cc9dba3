"""Sentiment modifiers (negators, boosters, contrast words) and per-token modifier context."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmood.functions.text import string_array
from threadmood.operators.lookup import Lookup

NEGATOR = "negator"
BOOSTER = "booster"
CONTRAST = "contrast"

# Up to this many modifiers, inlining literals is faster than a join. Both give the same scores.
MAX_LITERAL_MODIFIERS = 200


@dataclass(frozen=True)
class LiteralModifiers:
    """A small set of modifiers, grouped by kind and inlined in the query plan as literals."""

    words: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def follows(self, kind: str, offset: int) -> Column:
        """Return whether the token ``offset`` positions back is a modifier of the given kind."""
        # ``isin`` compiles to one comparison per word, which makes the loop too large for the JIT.
        return F.array_contains(
            string_array(self.words.get(kind, ())), F.col(f"_back{offset}")
        )

    def tokens(
        self, texts_df: DataFrame, key_cols: Sequence[str], look_back: int
    ) -> DataFrame:
        """Explode the ``word`` and ``_written`` arrays. A text with no words yields one null token.

        Each token gets a 1-based ``_position``, the lag columns used by ``follows``, and
        ``_pivot``, the position of the first contrast word in its text.
        """
        null_long = F.lit(None).cast("long")
        positions = [
            F.array_position("word", word) for word in self.words.get(CONTRAST, ())
        ]
        contrast_pos = F.array_min(
            F.array(null_long, *(F.nullif(p, F.lit(0)) for p in positions))
        )
        lag_arrays = [
            F.concat(F.array_repeat(F.lit(""), offset), "word").alias(f"_back{offset}")
            for offset in range(1, look_back + 1)
        ]
        return _explode_tokens(texts_df.withColumn("_pivot", contrast_pos), *lag_arrays)


@dataclass(frozen=True)
class JoinedModifiers:
    """A modifier set of any size, backed by a lookup table from ``word`` to ``_kinds``."""

    kinds: Lookup

    def follows(self, kind: str, offset: int) -> Column:
        """Return whether the token ``offset`` positions back is a modifier of the given kind."""
        return F.array_contains(f"_back{offset}", kind)

    def tokens(
        self, texts_df: DataFrame, key_cols: Sequence[str], look_back: int
    ) -> DataFrame:
        """Explode tokens like ``LiteralModifiers.tokens``, using a join and a per-text window."""
        window = Window.partitionBy(*key_cols)
        lag_cols = {
            f"_back{offset}": F.lag("_kinds", offset).over(window.orderBy("_position"))
            for offset in range(1, look_back + 1)
        }
        contrast_pos = F.min(
            F.when(F.array_contains("_kinds", CONTRAST), F.col("_position"))
        ).over(window)
        tokens_df = self.kinds.join(_explode_tokens(texts_df), key_cols, "left")
        return tokens_df.withColumns(lag_cols | {"_pivot": contrast_pos})


Modifiers = LiteralModifiers | JoinedModifiers


def load_modifiers(df: DataFrame) -> Modifiers:
    """Load modifiers from ``word`` and ``kind`` (``negator``, ``booster`` or ``contrast``)."""
    df = df.select("word", "kind").dropna().filter(F.col("word") != "")
    rows = df.limit(MAX_LITERAL_MODIFIERS + 1).collect()
    if len(rows) > MAX_LITERAL_MODIFIERS:
        kinds_df = df.groupBy("word").agg(F.collect_set("kind").alias("_kinds"))
        return JoinedModifiers(Lookup.measure(kinds_df, "word"))
    words = {
        kind: tuple(sorted(row.word for row in rows if row.kind == kind))
        for _, kind in rows
    }
    return LiteralModifiers(words)


def _explode_tokens(df: DataFrame, *arrays: Column) -> DataFrame:
    other_cols = [name for name in df.columns if name not in ("word", "_written")]
    position = F.coalesce(F.col("pos") + 1, F.lit(1)).alias("_position")
    tokens_df = df.select(
        *other_cols, F.posexplode_outer(F.arrays_zip("word", "_written", *arrays))
    )
    return tokens_df.select(*other_cols, position, "col.*")
