"""Score documents with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.buffers import chunks
from threadmood.llm.columns import unwrap, wrap
from threadmood.llm.joins import hint_shuffle_hash
from threadmood.llm.ngram_counts import (
    SHARD_TEXT_BYTES,
    START_ID,
    CountTable,
    Tokens,
    count_ngrams,
    load_counts,
    ngram_columns,
)
from threadmood.llm.routed_lookup import (
    LookupProxy,
    apply_with_lookups,
    materialize_with_row_ids,
)
from threadmood.llm.tallies import hash_rows

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
BASELINE_PRIOR = 0.5

_SCORING_BYTES = 4 * 1024 * 1024
_TOKENS_AT_ONCE = 750_000
_SCORES = "n_tokens long, n_known long, base_score double, score double"


class LanguageModel(NamedTuple):
    """Locations and totals of a model's count tables. The counts themselves stay in storage."""

    vocabulary: CountTable
    ngrams: list[CountTable]

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.vocabulary.total

    @property
    def outcomes(self) -> int:
        """The vocabulary size, plus one for the unknown token."""
        return sum(self.vocabulary.frequencies) + 1


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Count all n-grams in the ``text`` column and write the counts to a new ``folder``.

    Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token.
    Null or empty text yields only that token, and duplicate rows are counted each time. A model
    trained on empty input contains only the unknown token, which then has probability 1.
    """
    if order < 1:
        raise ValueError(f"The order must be positive, not {order}.")
    count_ngrams(docs, folder, order, shard_text_bytes)
    return load_language_model(docs.sparkSession, folder)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by ``train_language_model`` in this or an earlier Spark application."""
    return LanguageModel(*load_counts(spark, folder))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the ``text`` of every row without truncation.

    Workers memory-map the model files, which avoids a shuffle. If the model exceeds
    ``MAPPED_BYTES``, the lookup hashes are shuffled by file instead, so no executor needs the whole
    model. Both strategies produce the same scores.

    Returns:
        The input rows with ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` (the
        unigram log10 probability, additively smoothed by ``BASELINE_PRIOR``), ``score`` (the
        model's log10 probability) and ``perplexity``. Existing columns with these names are
        overwritten. Null text is scored as empty, duplicate rows are preserved, and empty input
        returns no rows.
    """
    if all(counts.table.everywhere for counts in (model.vocabulary, *model.ngrams)):
        score_udf = F.arrow_udf(
            lambda texts: _score(model, texts), _SCORES
        ).asNondeterministic()
        scored = wrap(docs, scores=score_udf("text"))
    else:
        scored = _score_with_shuffle(docs, model)
    score_columns = "n_tokens", "n_known", "base_score", "score"
    return unwrap(
        scored,
        **{name: F.col("scores")[name] for name in score_columns},
        perplexity=F.pow(10.0, -F.col("scores.score") / F.col("scores.n_tokens")),
    )


def estimate_discounts(frequencies: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the counts of counts for 1 to 4."""
    if not all(frequencies[:4]):
        return FALLBACK_DISCOUNTS
    scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
    discounts = tuple(
        n - (n + 1) * scale * frequencies[n] / frequencies[n - 1] for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _score_with_shuffle(docs: DataFrame, model: LanguageModel) -> DataFrame:
    def score_batch(proxies: list[LookupProxy], batch: pa.Table) -> pa.Table:
        levels = zip([model.vocabulary, *model.ngrams], proxies)
        vocabulary, *ngrams = (counts._replace(table=proxy) for counts, proxy in levels)
        scores = _score(
            LanguageModel(vocabulary, ngrams), batch["text"].combine_chunks()
        )
        return pa.table({"number": batch["number"], "scores": scores})

    rows = materialize_with_row_ids(docs)
    lookup_steps = [[model.vocabulary.table], [level.table for level in model.ngrams]]
    scores = apply_with_lookups(
        rows, lookup_steps, score_batch, f"number long, scores struct<{_SCORES}>"
    )
    return rows.join(hint_shuffle_hash(scores), "number")


def _score(model: LanguageModel, texts: pa.Array) -> pa.Array:
    token_chunks = (Tokens.of(texts[chunk]) for chunk in chunks(texts, _SCORING_BYTES))
    return pa.concat_arrays([_score_tokens(model, tokens) for tokens in token_chunks])


def _score_tokens(model: LanguageModel, tokens: Tokens) -> pa.Array:
    counts, ids = model.vocabulary.table.find(hash_rows([tokens.hashes]))
    baseline = (counts + BASELINE_PRIOR) / (
        model.train_tokens + BASELINE_PRIOR * model.outcomes
    )
    context_size = len(model.ngrams) - 1
    ids = tokens.padded(ids, len(model.ngrams))
    probabilities = [
        _probabilities(model, ids[start - context_size : start + _TOKENS_AT_ONCE])
        for start in range(context_size, len(ids), _TOKENS_AT_ONCE)
    ]
    per_token = {
        "n_known": (counts > 0).astype(np.int64)[tokens.indices],
        "base_score": np.log10(baseline)[tokens.indices],
        "score": np.log10(
            np.concatenate(probabilities)[ids[context_size:] != START_ID]
        ),
    }
    doc_offsets = np.cumsum(tokens.counts) - tokens.counts
    sums = [np.add.reduceat(values, doc_offsets) for values in per_token.values()]
    return pa.StructArray.from_arrays([tokens.counts, *sums], ["n_tokens", *per_token])


def _probabilities(model: LanguageModel, ids: np.ndarray) -> np.ndarray:
    """Return the probability of each token with a full context, interpolating from a uniform base."""
    n_scored = len(ids) - len(model.ngrams) + 1
    probabilities = np.full(n_scored, 1 / model.outcomes)
    n1, n2, *n3_plus = model.ngrams[0].frequencies
    context_stats = np.array(
        [[model.ngrams[0].total], [n1], [n2], [sum(n3_plus)]], float
    )
    for order, level in enumerate(model.ngrams, 1):
        ngram_stats = level.table.find(hash_rows(ngram_columns(ids, order)))
        counts = ngram_stats[0, -n_scored:]
        discounts = np.array([0, *estimate_discounts(level.frequencies)])
        discounted_counts = counts - discounts[np.minimum(counts, 3).astype(int)]
        mass = discounted_counts + (discounts[1:] @ context_stats[1:]) * probabilities
        np.divide(mass, context_stats[0], out=probabilities, where=context_stats[0] > 0)
        # The n-gram that ends just before a token is its context at the next order.
        context_stats = ngram_stats[1:, -n_scored - 1 : -1]
    return probabilities
