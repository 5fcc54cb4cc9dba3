"""Shared data directory fixtures for the corpus tests."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_documents
from tests.llm.plain_lloyd import write_embeddings
from threadmood.llm.queries import TOKENIZER_FILE

_CONVERSATIONS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

_EDGE_CASE_EMBEDDINGS = [
    (0, [0.5, -0.25, 0.001]),
    (0, [0.5, -0.25, 0.001]),
    (-100, [0.0, 0.0, 0.0]),
    (100, None),
    (200, [1.0, None, 1.0]),
    (300, [1.0, float("nan"), 1.0]),
    (1, [float("inf"), 0.0, 0.0]),
    (2, []),
    (3, [-0.0001]),
    (None, [1.0, 1.0, 1.0]),
    *((vec_id, [0.25, vec_id % 2, -1.0]) for vec_id in range(30, 10, -1)),
]


def _write_tables(
    data_dir: Path, documents: list[tuple], embeddings: list[tuple]
) -> str:
    write_documents(data_dir / "documents.parquet", documents)
    write_embeddings(data_dir, embeddings)
    pq.write_table(_CONVERSATIONS.empty_table(), data_dir / "conversations.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small corpus tables with edge-case rows."""
    return _write_tables(
        tmp_path_factory.mktemp("awkward"), EDGE_CASE_DOCUMENTS, _EDGE_CASE_EMBEDDINGS
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty corpus tables."""
    return _write_tables(tmp_path_factory.mktemp("none"), [], [])


@pytest.fixture(params=["sample_dir", "awkward_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    """Path to a public byte-level BPE tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
