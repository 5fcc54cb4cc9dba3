"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last return exactly their input columns, so extra columns pass through regardless of name.
Every stage processes full texts of any length and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.llm.columns import unwrap, word_count, wrap
from threadmood.llm.language_id import filter_identified, train_identifier
from threadmood.llm.line_dedup import dedup_lines
from threadmood.llm.mixing import assign_cyclic_weights, mix_sources, repeat_documents
from threadmood.llm.packing import pack_pieces
from threadmood.llm.queries import (
    SEQUENCE_TOKENS,
    WEIGHT_PERIOD,
    tokenize_with_checksums,
    read_table,
)
from threadmood.llm.simhash import drop_near_duplicates
from threadmood.runtime import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on labelled rows and drop texts it cannot confidently identify.

    Texts that are null, empty or have no letters are dropped. Rows with a null ``lang`` are
    classified but excluded from training; if all labels are null, every text with a letter is kept.
    Duplicate rows are kept or dropped together.
    """
    return filter_identified(docs, train_identifier(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and update ``n_chars``.

    All rows are kept, even if their text becomes empty, and null texts stay null. Rows with the
    same id are not deduplicated against each other. Null ids sort last.
    """
    wrapped_df = wrap(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # Clear the nested text to avoid shuffling a second copy; it is overwritten on unwrap anyway.
    deduped_df = dedup_lines(
        wrapped_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    )
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(F.col("n_dropped") > 0, n_chars).otherwise(
            F.col("row.n_chars")
        )
    return unwrap(deduped_df, **updates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group; null ids sort last.

    Null and blank texts form a single group. Duplicate rows are also grouped together.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document 0 to 3 times with its original id.

    A null source sorts last, and null or blank texts have size 0. Duplicate rows all count
    towards their source's size and are sampled the same number of times.
    """
    wrapped_df = wrap(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    weights = assign_cyclic_weights(docs, WEIGHT_PERIOD)
    return unwrap(
        repeat_documents(mix_sources(wrapped_df, weights, word_count("row.text")))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with their token ``ids``, into training sequences.

    Each copy of a document is packed independently. A null or empty text yields only the end token.
    Input columns other than ``doc_id`` and ``text`` are dropped.
    """
    packed_df = pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
