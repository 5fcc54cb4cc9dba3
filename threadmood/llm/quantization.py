"""Product quantization to one byte per subvector (Jegou, Douze and Schmid, 2011).

Codebooks are trained on all rows with Lloyd's algorithm. Each subvector's code and exact distance
are stored with the vector between iterations, which avoids recomputing most distances: if the
assigned centroid has not moved, it is still the nearest of the unmoved centroids, so only the moved
ones need to be checked (Kaukoranta, Franti and Nevalainen, 2000).

Each iteration takes one scan and one write. Only per-batch sums are shuffled, never the vectors.
"""

from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.functions.evaluation import prevent_filter_pushdown
from threadmood.llm.buffers import binary_array, text_bytes
from threadmood.llm.columns import unwrap, wrap
from threadmood.llm.vectors import (
    as_lists,
    as_matrix,
    update_centroids,
    pack_vectors,
    check_distance_overflow,
    tally,
    unpack_vectors,
)
from threadmood.runtime import materialize, new_scratch_path
from threadmood.sources.files import Location

MAX_ENTRIES = 256

_STEP = "code binary, distances binary, error long, tally array<long>"
# Float multiplication is much faster, and these types represent integers exactly up to the limits.
_EXACT_FLOATS = {np.float32: 2**24, np.float64: 2**53}


class Assignment(NamedTuple):
    """The nearest centroid's index and squared distance for each row and subvector."""

    codes: np.ndarray
    distances: np.ndarray


class QuantizationResult(NamedTuple):
    """Trained codebooks and the encoded training rows.

    Attributes:
        codebooks: integer array of shape (parts, entries, subvector dimension).
        rows: the input rows, with the vector replaced by its ``code`` (one byte per subvector)
            and squared reconstruction ``error``.
    """

    codebooks: np.ndarray
    rows: DataFrame


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, iterations: int = 2
) -> QuantizationResult:
    """Train one codebook per subvector of the integer ``vector`` column and encode all rows.

    Codebooks are initialized from the vectors with the smallest ``vec_id``, and have fewer than
    ``entries`` centroids if there are not enough rows. Each centroid is updated to the floored mean
    of its assigned subvectors, or left unchanged if it has none. Ties go to the lowest index.

    Rows with a null vector are dropped, and empty input returns empty codebooks and no rows. Null
    components are treated as 0, and vectors are zero-padded to a common length that is a multiple
    of ``parts``. Rows are not deduplicated; equal ids are ordered by vector, and null ids sort
    last. Other columns are preserved but rewritten on every iteration, so keep them small.
    Existing ``code`` and ``error`` columns are overwritten.
    """
    if parts < 1 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"There must be at least one part, and 1 to {MAX_ENTRIES} entries."
        )
    with ExitStack() as cleanup_stack:
        state = _materialize(_prepare_vectors(vectors), cleanup_stack)
        codebooks, moved = _init_codebooks(state, parts, entries), None
        for _ in range(iterations):
            with cleanup_stack.pop_all():
                state = _materialize(
                    _with_assignments(state, codebooks, moved), cleanup_stack
                )
            previous, codebooks = codebooks, update_centroids(
                state.select("step.tally"), codebooks
            )
            moved = (codebooks != previous).any(axis=2)
            if not moved.any():
                break
        return QuantizationResult(
            codebooks,
            materialize(_to_encoded_rows(_with_assignments(state, codebooks, moved))),
        )


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Encode vectors with existing codebooks, in the format of ``QuantizationResult.rows``."""
    return _to_encoded_rows(
        _with_assignments(_prepare_vectors(vectors), codebooks, None)
    )


def decode_vectors(encoded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``approximation``, the vector reconstructed from ``code`` (null if the code is null)."""
    parts, _, subvector_dim = codebooks.shape

    def decode(code: pa.Array) -> pa.Array:
        codes = _to_code_matrix(code.fill_null(bytes(parts)), parts)
        return as_lists(
            codebooks[np.arange(parts), codes].reshape(len(code), parts * subvector_dim)
        )

    approximation = F.when(
        F.col("code").isNotNull(), F.arrow_udf(decode, "array<long>")("code")
    )
    return unwrap(
        wrap(encoded, approximation=approximation), approximation=F.col("approximation")
    )


def assign_codes(subvectors: np.ndarray, codebooks: np.ndarray) -> Assignment:
    """Assign each subvector to its nearest centroid by searching the full codebook."""
    nearest = [
        _nearest(subvectors[:, part], codebook)
        for part, codebook in enumerate(codebooks)
    ]
    return Assignment(*(np.column_stack(columns) for columns in zip(*nearest)))


def reassign_codes(
    subvectors: np.ndarray,
    codebooks: np.ndarray,
    moved: np.ndarray,
    previous: Assignment,
) -> Assignment:
    """Update ``previous`` for the ``moved`` centroids. The result matches ``assign_codes``."""
    result = Assignment(previous.codes.astype(np.int64), previous.distances.copy())
    for part, codebook in enumerate(codebooks):
        moved_codes = np.flatnonzero(moved[part])
        if not len(moved_codes):
            continue
        codes = result.codes[:, part]
        distances = result.distances[:, part]
        is_stale = moved[part, codes]
        stale_rows = np.flatnonzero(is_stale)
        cached_rows = np.flatnonzero(~is_stale)
        codes[stale_rows], distances[stale_rows] = _nearest(
            subvectors[stale_rows, part], codebook
        )

        candidates, new_dists = _nearest(
            subvectors[cached_rows, part], codebook[moved_codes]
        )
        candidates = moved_codes[candidates]
        old_dists = distances[cached_rows]
        is_better = (new_dists < old_dists) | (
            (new_dists == old_dists) & (candidates < codes[cached_rows])
        )
        codes[cached_rows[is_better]], distances[cached_rows[is_better]] = (
            candidates[is_better],
            new_dists[is_better],
        )
    return result


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (lowest on ties) and squared distance."""
    sq_norms, entry_sq_norms = (
        np.einsum("ij,ij->i", rows, rows) for rows in (points, entries)
    )
    upper_bound = 3 * int(max(sq_norms.max(initial=0), entry_sq_norms.max(initial=0)))
    dtype = next(
        (dtype for dtype, limit in _EXACT_FLOATS.items() if upper_bound <= limit),
        np.int64,
    )
    partial_dists = points.astype(dtype) @ (-2 * entries.T).astype(dtype)
    partial_dists += entry_sq_norms.astype(dtype)
    nearest = partial_dists.argmin(axis=1)
    return (
        nearest,
        partial_dists[np.arange(len(points)), nearest].astype(np.int64) + sq_norms,
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Pack each non-null vector, record its ``length`` and nest the other columns in ``row``."""

    def pack(vector: pa.Array) -> pa.Array:
        matrix = as_matrix(vector, pc.max(pc.list_value_length(vector)).as_py() or 0)
        check_distance_overflow(matrix)
        return pack_vectors(matrix)

    packed = F.arrow_udf(pack, "binary").asNondeterministic()("vector")
    vectors = vectors.withColumn("vector", prevent_filter_pushdown(F.col("vector")))
    rows = wrap(
        vectors.filter(F.col("vector").isNotNull()),
        vector=packed,
        length=F.size("vector"),
    )
    return rows.withColumn("row", F.col("row").dropFields("vector"))


def _materialize(rows: DataFrame, cleanup_stack: ExitStack) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage until ``cleanup_stack`` is closed."""
    spark = rows.sparkSession
    scratch_dir = Location(spark.sparkContext, new_scratch_path(spark, "assignment"))
    path = f"{cleanup_stack.enter_context(scratch_dir.as_new_folder())}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _init_codebooks(state: DataFrame, parts: int, entries: int) -> np.ndarray:
    subvector_dim = -(-(state.agg(F.max("length")).first()[0] or 0) // parts)
    seed_ids = state.select("row.vec_id").dropna().orderBy("vec_id").take(entries)
    if len(seed_ids) == entries:
        state = state.filter(F.col("row.vec_id") <= seed_ids[-1].vec_id)
    unpack = F.arrow_udf(
        lambda packed: as_lists(unpack_vectors(packed, parts * subvector_dim)),
        "array<long>",
    )
    unpacked = state.select(
        "row.vec_id", F.slice(unpack("vector"), 1, "length").alias("vector")
    )
    seed_rows = unpacked.orderBy(F.asc_nulls_last("vec_id"), "vector").take(entries)
    seeds = pa.array([row.vector for row in seed_rows], pa.list_(pa.int64()))
    return (
        as_matrix(seeds, parts * subvector_dim)
        .reshape(len(seeds), parts, subvector_dim)
        .swapaxes(0, 1)
    )


def _with_assignments(
    state: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None
) -> DataFrame:
    previous_cols = [] if moved is None else ["step.code", "step.distances"]
    assign_udf = F.arrow_udf(
        lambda *columns: _assign_batch(codebooks, moved, *columns), _STEP
    )
    assignment = assign_udf.asNondeterministic()("vector", *previous_cols)
    return state.select("row", "vector", assignment.alias("step"))


def _to_encoded_rows(state: DataFrame) -> DataFrame:
    return unwrap(state, code=F.col("step.code"), error=F.col("step.error"))


def _to_code_matrix(code: pa.Array, parts: int) -> np.ndarray:
    return text_bytes(code)[0].reshape(len(code), parts)


def _assign_batch(
    codebooks: np.ndarray, moved: np.ndarray | None, *columns: pa.Array
) -> pa.Array:
    """Assign codes to a batch of vectors, storing its partial sums in the first row's ``tally``."""
    parts, entries, subvector_dim = codebooks.shape
    vectors = unpack_vectors(columns[0], parts * subvector_dim)
    subvectors = vectors.reshape(len(vectors), parts, subvector_dim)
    if moved is None:
        codes, distances = assign_codes(subvectors, codebooks)
    else:
        previous = Assignment(
            _to_code_matrix(columns[1], parts), unpack_vectors(columns[2], parts)
        )
        codes, distances = reassign_codes(subvectors, codebooks, moved, previous)
    centroid_ids = (codes + np.arange(parts) * entries).ravel()
    sums = tally(
        subvectors.reshape(codes.size, subvector_dim), centroid_ids, parts * entries
    ).ravel()
    offsets = np.arange(len(vectors) + 1)
    fields = {
        "code": binary_array(codes.astype(np.uint8).tobytes(), offsets * parts).cast(
            pa.binary()
        ),
        "distances": pack_vectors(distances),
        "error": distances.sum(axis=1),
        "tally": pa.ListArray.from_arrays(
            np.minimum(offsets, 1).astype(np.int32) * len(sums), sums
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
