"""Exact maximum inner product search (MIPS)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmood.llm.segment_bounds import Block, find_top_k_matches
from threadmood.operators.ranking import top_per_group
from threadmood.runtime import materialize

BLOCK_COMPONENTS = 2_000_000

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any is null or non-finite."""
    values = (F.col(embedding) if isinstance(embedding, str) else embedding).cast(
        "array<double>"
    )
    # Unlike a lambda, array_contains supports codegen. It returns null if the array contains a
    # null and has no match.
    has_nan, has_inf, has_neg_inf = (
        F.array_contains(values, float(x)) for x in ("nan", "inf", "-inf")
    )
    return F.when(
        ~(has_nan | has_inf | has_neg_inf),
        F.transform(values, lambda x: F.floor(x * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query.

    Both inputs need ``vec_id`` and an integer ``vector``. They are partitioned into blocks of
    bounded size, and each block pair is searched within a task using ``segment_bounds``. Nothing is
    broadcast, so there is no limit on the number of queries.

    A query never matches its own id, ties go to the smaller id, and fewer than ``k`` rows are
    returned if there are not enough candidates. Rows with a null id or vector are dropped. Null
    components are treated as 0, and shorter vectors are zero-padded. Scores are clamped to the
    range of a long. Identical queries are deduplicated, and distinct queries with the same id share
    one ranking; ``candidates`` is not deduplicated. Other columns are ignored, and the result is
    empty if either input is empty.

    Returns:
        ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}.")
    inputs = _materialize_with_block_key(
        _select_valid_vectors(queries).distinct()
    ), _materialize_with_block_key(_select_valid_vectors(candidates))
    shapes = [df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in inputs]
    dim = max(length or 1 for _, length in shapes)
    num_query_blocks, num_candidate_blocks = (
        max(1, math.ceil(num_rows * dim / block_components)) for num_rows, _ in shapes
    )
    num_candidate_blocks = max(
        num_candidate_blocks,
        queries.sparkSession.sparkContext.defaultParallelism // num_query_blocks,
    )

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not (len(query_rows) and len(candidate_rows)):
            return _MATCH_SCHEMA.empty_table()
        matches = find_top_k_matches(
            _to_block(query_rows, dim), _to_block(candidate_rows, dim), k
        )
        return pa.table(list(matches), _MATCH_SCHEMA)

    matches = (
        _replicate_to_block_pairs(
            inputs[0], "down", num_query_blocks, "across", num_candidate_blocks
        )
        .groupBy("down", "across")
        .cogroup(
            _replicate_to_block_pairs(
                inputs[1], "across", num_candidate_blocks, "down", num_query_blocks
            ).groupBy("down", "across")
        )
        .applyInArrow(search_block_pair, "query_id long, vec_id long, score long")
    )
    ranked = top_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _materialize_with_block_key(df: DataFrame) -> DataFrame:
    """Materialize a stable per-row key, ``lot``, that balances blocks even with many duplicates."""
    return materialize(
        df.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    )


def _replicate_to_block_pairs(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each row to one block and replicate it for every block of the other input."""
    other_block_ids = F.explode(
        F.sequence(F.lit(0), F.lit(num_other_blocks - 1))
    ).alias(other_block_col)
    block_id = F.pmod("lot", F.lit(num_blocks)).cast("int").alias(block_col)
    return df.select("vec_id", "vector", block_id, other_block_ids)


def _to_block(rows: pa.Table, dim: int) -> Block:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    vectors = np.zeros((len(rows), dim), np.int64)
    vectors[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).fill_null(0)
    return Block.of(rows["vec_id"].to_numpy(), vectors)
