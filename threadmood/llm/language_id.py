"""Document language identification with a byte-level recurrent network."""

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.buffers import chunks
from threadmood.llm.columns import unwrap, wrap
from threadmood.llm.gru import (
    PAD,
    WINDOW_BYTES,
    Network,
    AdamTrainer,
    split_into_windows,
    predict_position_probabilities,
    init_network,
)
from threadmood.operators.ranking import first_per_key, top_per_group
from threadmood.runtime import materialize

UNDETERMINED = "und"
# A text scoring below this is in an unknown language or mixes several languages.
MIN_SCORE = 0.6

# Every Nth sampled document is held out for early stopping and score calibration.
HOLDOUT_EVERY = 8
BATCH_WINDOWS = 96
STEPS_PER_ROUND = 100
# Learning rate schedule. It advances when a round improves the loss by less than ``MIN_GAIN``.
LEARNING_RATES = (0.04, 0.012, 0.004)
MIN_GAIN = 0.02

_HOLDOUT_WINDOWS = 2048
_MIN_HOLDOUT_SIZE = 32
# Sized so that a batch's hidden states fit in one core's CPU cache.
_INFERENCE_BATCH_WINDOWS = 1024


class LanguageIdentifier(NamedTuple):
    """A trained language identification model. ``network`` is None if there are no languages.

    Attributes:
        own: each language's mean per-byte probability on holdout texts in that language.
        foreign: each language's mean per-byte probability on holdout texts in other languages.
    """

    languages: list[str]
    network: Network | None = None
    own: np.ndarray | None = None
    foreign: np.ndarray | None = None


def train_identifier(
    labelled_docs: DataFrame,
    max_per_language: int = 1000,
    max_documents: int = 50_000,
    hidden_size: int | None = None,
    steps: int = 10_000,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on a bounded, seeded sample of rows with ``text`` and ``lang``.

    The sampled texts stay in Spark untruncated, and each round samples windows at random offsets
    within them. Training stops early when the holdout loss plateaus.

    Rows whose language is null or ``UNDETERMINED``, or whose text has no letters, are ignored, and
    duplicate rows count once. If no rows remain, the model has no languages. The result depends
    only on the texts and labels, not on their order or partitioning.

    Args:
        max_per_language: the maximum number of documents sampled per language.
        max_documents: the maximum total sample size, split evenly across languages.
        hidden_size: the hidden state size per direction. The default grows with the language count.
        steps: the maximum number of gradient steps.
    """
    languages, sample = _sample_documents(
        labelled_docs, max_per_language, max_documents, seed
    )
    if not languages:
        return LanguageIdentifier([])
    rng = np.random.default_rng(seed)
    num_languages = len(languages)
    trainer = AdamTrainer(
        init_network(
            num_languages,
            hidden_size or 8 * math.ceil(math.sqrt(num_languages / 12)),
            rng,
        )
    )
    holdout = _sample_windows(
        sample.filter("aside"),
        0,
        max(_HOLDOUT_WINDOWS // num_languages, _MIN_HOLDOUT_SIZE),
    )
    learning_rates = list(LEARNING_RATES)
    best_loss = math.inf
    next_window_id = 0
    while learning_rates and trainer.steps < steps:
        num_batches = min(STEPS_PER_ROUND, steps - trainer.steps)
        windows_per_language = math.ceil(num_batches * BATCH_WINDOWS / num_languages)
        windows, labels = _sample_windows(
            sample.filter("NOT aside"), next_window_id, windows_per_language
        )
        next_window_id += windows_per_language
        for batch in np.array_split(rng.permutation(len(labels)), num_batches):
            trainer.step(windows[batch].T, labels[batch], learning_rates[0])
        loss, _ = _evaluate(trainer.network, *holdout)
        if loss > best_loss - MIN_GAIN:
            learning_rates.pop(0)
        best_loss = min(best_loss, loss)
    _, confusion = _evaluate(trainer.network, *holdout)
    in_language_probs = confusion.diagonal()
    background_probs = (confusion.sum(axis=0) - in_language_probs) / max(
        num_languages - 1, 1
    )
    return LanguageIdentifier(
        languages, trainer.network, in_language_probs, background_probs
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing columns with those names.

    The network classifies every byte of ``text``, window by window. A document's probabilities are
    averaged over its bytes, and ties go to the first language in code-point order. The score is the
    top language's probability, rescaled so that 0 is its mean on texts in other languages and 1 is
    its mean on texts in that language. It therefore estimates the fraction of the text written in
    that language, regardless of the number of languages.

    A text that is null or has no letters is ``UNDETERMINED`` with score 0, as is every text if the
    model has no languages. Duplicate rows are scored independently, and an empty input returns no
    rows. No shuffle is required.
    """
    if identifier.network is None:
        return unwrap(wrap(docs), lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0))
    # Mark the UDF nondeterministic, or Spark may inline it into a later filter and run it twice.
    predict_udf = F.arrow_udf(
        lambda texts: _predict(identifier, texts), "lang string, score double"
    )
    prediction = predict_udf.asNondeterministic()(F.when(_has_letter(), F.col("text")))
    return unwrap(
        wrap(docs, found=prediction),
        lang_pred=F.col("found.lang"),
        score=F.col("found.score"),
    )


def filter_identified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    if identifier.network is None:
        return docs.filter(_has_letter())
    scored_docs = identify_languages(wrap(docs, text=F.col("text")), identifier)
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return unwrap(scored_docs.filter(is_identified))


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_documents(
    labelled_docs: DataFrame, max_per_language: int, max_documents: int, seed: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and a materialized sample with the texts in a ``bytes`` column.

    Each row has a ``label``, a holdout flag (``aside``), and an index (``number``) among the
    ``peers`` rows with the same label and split. A language with too few documents for a holdout
    set is evaluated on its training documents.
    """
    valid_docs = labelled_docs.filter(
        (F.col("lang") != UNDETERMINED) & _has_letter()
    ).select(
        "lang",
        F.xxhash64(F.lit(seed), "text").alias("draw"),
        F.col("text").cast("binary"),
    )
    # Keep the minimum hash per language and bucket, so a dominant language does not cause skew.
    bucket = F.pmod(F.hash("draw"), F.lit(max_per_language))
    min_hashes = (
        valid_docs.groupBy("lang", bucket)
        .agg(F.min("draw").alias("draw"))
        .select("lang", "draw")
    )
    ranked = top_per_group(min_hashes, ["lang"], ["draw"], max_per_language)
    hashes_by_split = defaultdict(list)
    for lang, text_hash, rank in (
        ranked.orderBy("place", "lang").limit(max_documents).collect()
    ):
        hashes_by_split[lang, rank % HOLDOUT_EVERY == 0].append(text_hash)
    languages = sorted({lang for lang, _ in hashes_by_split})
    assignments = []
    for label, lang in enumerate(languages):
        for is_holdout in (False, True):
            hashes = hashes_by_split[lang, is_holdout] or hashes_by_split[lang, False]
            assignments += [
                (lang, text_hash, label, is_holdout, i, len(hashes))
                for i, text_hash in enumerate(hashes)
            ]
    schema = "lang string, draw long, label int, aside boolean, number long, peers long"
    assignments_df = F.broadcast(
        labelled_docs.sparkSession.createDataFrame(assignments, schema)
    )
    texts = valid_docs.withColumnRenamed("text", "bytes").join(
        assignments_df, ["lang", "draw"]
    )
    return languages, materialize(
        first_per_key(texts, ["label", "aside", "number"], ["bytes"])
    )


def _sample_windows(
    sample: DataFrame, first_id: int, num_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``num_windows`` windows per language, numbered from ``first_id``, and their labels.

    Windows are sampled round-robin from a language's documents, each at a random byte offset.
    """
    doc_first_id = first_id + F.pmod(F.col("number") - first_id, "peers")
    window_ids = F.sequence(
        doc_first_id, F.lit(first_id + num_windows - 1).cast("long"), "peers"
    )
    num_offsets = F.greatest(F.length("bytes") - WINDOW_BYTES, F.lit(0)) + 1

    def extract_window(window_id: Column) -> Column:
        position = (F.pmod(F.xxhash64("draw", window_id), num_offsets) + 1).cast("int")
        return F.struct(
            window_id.alias("turn"),
            F.substring("bytes", position, WINDOW_BYTES).alias("window"),
        )

    selected_docs = sample.filter(doc_first_id < first_id + num_windows)
    windows_df = selected_docs.select(
        "label", F.inline(F.transform(window_ids, extract_window))
    )
    sorted_windows = windows_df.toArrow().sort_by(
        [("label", "ascending"), ("turn", "ascending")]
    )
    return (
        split_into_windows(sorted_windows["window"].combine_chunks())[0],
        sorted_windows["label"].to_numpy(),
    )


def _sum_window_probabilities(
    network: Network, windows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's slice and its ``(window, label)`` probabilities summed over bytes."""
    for start in range(0, len(windows), _INFERENCE_BATCH_WINDOWS):
        batch = slice(start, start + _INFERENCE_BATCH_WINDOWS)
        yield batch, predict_position_probabilities(
            network, windows[batch].T.copy()
        ).sum(axis=0, dtype=float).T


def _evaluate(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean window loss and a confusion matrix of mean probabilities per true label."""
    prob_sums = np.vstack(
        [batch_sums for _, batch_sums in _sum_window_probabilities(network, windows)]
    )
    true_label_probs = prob_sums[np.arange(len(labels)), labels] / (windows != PAD).sum(
        axis=1
    )
    confusion = np.zeros((prob_sums.shape[1],) * 2)
    np.add.at(confusion, labels, prob_sums)
    return -np.log(true_label_probs + 1e-9).mean(), confusion / confusion.sum(
        axis=1, keepdims=True
    )


def _predict(identifier: LanguageIdentifier, texts: pa.Array) -> pa.Array:
    languages, network, in_language_probs, background_probs = identifier
    prob_sums = np.zeros((len(texts), len(languages)))
    for chunk in chunks(texts):
        windows, text_indices = split_into_windows(texts[chunk])
        for batch, batch_sums in _sum_window_probabilities(network, windows):
            np.add.at(prob_sums[chunk], text_indices[batch], batch_sums)
    totals = prob_sums.sum(axis=1)
    top_labels = prob_sums.argmax(axis=1)
    top_probs = np.divide(
        prob_sums.max(axis=1), totals, out=np.zeros_like(totals), where=totals > 0
    )
    scores = (top_probs - background_probs[top_labels]) / np.maximum(
        in_language_probs - background_probs, 1e-9
    )[top_labels]
    predicted_langs = pa.array([*languages, UNDETERMINED]).take(
        np.where(totals > 0, top_labels, len(languages))
    )
    return pa.StructArray.from_arrays(
        [predicted_langs, scores.clip(0, 1)], ["lang", "score"]
    )
