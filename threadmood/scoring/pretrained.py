"""Scoring with pretrained models: a neural classifier in ONNX format and two full lexicons.

None of them is bundled with the library. The lexicons supply word values to this library's own
rules, so scores approximate those of the original tools but do not match them exactly.
The classifier requires ``onnxruntime`` and ``tokenizers`` on the executors.
"""

import sys
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.scores import NEGATIVE, POSITIVE
from threadmood.schemas import MODIFIERS
from threadmood.scoring.code_model import Prediction, CodeClassifier
from threadmood.scoring.scorer import Scorer
from threadmood.scoring.starter import build_starter_tables
from threadmood.sources.files import Location

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Inference batch size, in token windows.
WINDOWS_PER_CALL = 32


class OnnxModel:
    """A ``TextModel`` backed by an ONNX model that maps token ids to negative and positive logits.

    Texts longer than ``window`` tokens are split into multiple windows rather than truncated, and
    the logits are averaged, weighted by window length.
    """

    def __init__(self, model_file: str, tokenizer_file: str, window: int):
        import onnxruntime
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._room = window - self._tokenizer.num_special_tokens_to_add(False)
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(model_file, options)

    def __call__(self, texts: Sequence[str]) -> list[Prediction]:
        windows = [
            (index, ids)
            for index, text in enumerate(texts)
            for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        weighted_sums = np.zeros(len(texts))
        token_counts = np.zeros(len(texts))
        for start in range(0, len(windows), WINDOWS_PER_CALL):
            text_indices, ids = zip(*windows[start : start + WINDOWS_PER_CALL])
            lengths = np.array([len(window) for window in ids])
            np.add.at(
                weighted_sums, list(text_indices), self._margins(ids, lengths) * lengths
            )
            np.add.at(token_counts, list(text_indices), lengths)
        margins = weighted_sums / np.maximum(token_counts, 1)
        return [
            (NEGATIVE if m < 0 else POSITIVE, 1 / (1 + np.exp(-abs(m))))
            for m in margins
        ]

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._room)
        processed = self._tokenizer.post_process(encoding)
        return [window.ids for window in (processed, *processed.overflowing)]

    def _margins(self, windows: Sequence[list[int]], lengths: np.ndarray) -> np.ndarray:
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        input_names = [model_input.name for model_input in self._network.get_inputs()]
        input_feed = {name: inputs[name].astype(np.int64) for name in input_names}
        logits = self._network.run(None, input_feed)[0]
        return logits[:, 1] - logits[:, 0]


def load_onnx_classifier(
    spark: SparkSession, model_path: str, tokenizer_path: str, window: int = 512
) -> CodeClassifier:
    """Ship a network and its ``tokenizer.json`` to the executors, and wrap them as a classifier."""
    file_names = []
    for path in (model_path, tokenizer_path):
        spark.sparkContext.addFile(path)
        file_names.append(path.rpartition("/")[2])
    return CodeClassifier(lambda: OnnxModel(*map(SparkFiles.get, file_names), window))


def read_valence_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV lexicon whose first two columns are a word and its mean valence."""
    raw_df = spark.read.csv(
        path, schema="word STRING, valence DOUBLE", sep="\t", quote=""
    )
    return raw_df.groupBy(F.lower("word").alias("word")).agg(
        F.avg("valence").alias("valence")
    )


def read_polarity_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read XML ``<word form= polarity= subjectivity=>`` elements, averaging a word's senses."""
    schema = "_form STRING, _polarity DOUBLE, _subjectivity DOUBLE"
    senses_df = spark.read.xml(path, rowTag="word", schema=schema)
    return senses_df.groupBy(F.lower("_form").alias("word")).agg(
        F.avg("_polarity").alias("polarity"),
        F.avg("_subjectivity").alias("subjectivity"),
    )


def load_pretrained_scorer(
    spark: SparkSession, model_dir: str, *, with_symbols: bool = False
) -> Scorer:
    """Load a folder's ``model.onnx``, ``tokenizer.json``, ``valence.tsv`` and ``polarity.xml``.

    If it also has a ``modifiers.tsv`` of words and their kinds, those replace the starter ones.
    """
    valence_df = read_valence_lexicon(spark, f"{model_dir}/valence.tsv")
    polarity_df = read_polarity_lexicon(spark, f"{model_dir}/polarity.xml")
    tables = build_starter_tables(spark) | {
        "lexicon": valence_df.join(polarity_df, "word", "full")
    }
    modifiers_file = Location(spark.sparkContext, f"{model_dir}/modifiers.tsv")
    if modifiers_file.exists():
        tables["modifiers"] = spark.read.csv(
            modifiers_file.path, MODIFIERS, sep="\t", quote=""
        )
    scorer = Scorer.build(
        spark, tables.get, ["polarity", "valence"], with_symbols=with_symbols
    )
    classifier = load_onnx_classifier(
        spark, f"{model_dir}/model.onnx", f"{model_dir}/tokenizer.json"
    )
    return replace(scorer, classifier=classifier)
