"""Small test corpora and related helpers. All texts are synthetic."""

import re
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.building import create_df

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string, n_chars long"

SYLLABLES = {"xa": "ka ti mo ru se".split(), "yo": "blé frø spü gwä zî".split()}


def generate_text(seed: int, n_words: int, lang: str = "xa") -> str:
    """Generate random words in a synthetic language."""
    rng = Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


SHARED_LINE = "All rights are reserved"

# Nulls in every column, blank and very long texts, unusual whitespace, and duplicate texts and ids.
EDGE_CASE_DOCUMENTS = [
    (0, f"{generate_text(0, 60)}\n{SHARED_LINE}", "xa", "web"),
    (1, f" {SHARED_LINE.upper()}\t\r\n{generate_text(1, 60)}\nshort\n", "xa", "web"),
    (2, f"{generate_text(0, 60)}\n{SHARED_LINE}".upper(), "xa", "Web"),
    (3, None, None, None),
    (4, "", "xa", "books"),
    (5, " \t\n\x0b\x0c\r", "yo", "books"),
    (6, "12 + 30 = 42", None, "books"),
    (7, generate_text(7, 60_000), "xa", None),
    (8, generate_text(8, 80, "yo"), "yo", "é"),
    (8, generate_text(8, 80, "yo"), "yo", "é"),
    (9, f"short\n{generate_text(9, 40, 'yo')}", "yo", "web"),
    (9, f"{SHARED_LINE}\nÉa\xa0ÉA 🙂 \0 \x1c it's", "yo", "web"),
    (None, f"{generate_text(10, 50)}\n{SHARED_LINE}", "xa", "web"),
    (None, generate_text(11, 50, "yo"), None, "books"),
    (-12, "Éa éa", "yo", "blank"),
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    schema = StructType.fromDDL(schema_ddl)
    return create_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])


def write_documents(path: Path, rows: Iterable[Sequence]) -> str:
    """Write ``(doc_id, text, lang, source)`` tuples to a Parquet file."""
    column_types = {"doc_id": pa.int64()} | dict.fromkeys(
        ("text", "lang", "source"), pa.string()
    )
    records = [
        dict(zip(column_types, row), n_chars=row[1] and len(row[1]) or 0)
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, pa.schema(column_types | {"n_chars": pa.int64()})
        ),
        path,
    )
    return str(path)


def read_documents(data_dir: str) -> list[dict]:
    """Read the documents table in ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def is_held_out(doc_id: int | None, n_folds: int) -> bool:
    """Return whether a document is in the holdout fold that the queries exclude from training."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 1


def reference_split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' internal column names, each set to ``mine``."""
    conflicting_names = ("row", "key", "salt", "member", "number", "a.b", *names)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in conflicting_names))
