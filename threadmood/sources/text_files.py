"""Read raw files as numbered lines or CSV records, with the same semantics at any file size.

Spark splits a large file across tasks, so a task knows neither how many lines precede its split
nor whether it starts inside a quoted field. Each task therefore computes local counts for both
cases, and one summary row per split resolves which applies. Files are never loaded whole.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from threadmood.operators.lookup import Lookup
from threadmood.operators.ranking import with_rank
from threadmood.runtime import materialize
from threadmood.sources.csv_text import ends_inside_quotes, is_empty_record
from threadmood.sources.files import Location


class TextFiles:
    """Reader for optionally compressed text files that match a glob under the given paths.

    Args:
        by_name: order files by name instead of modification time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | list[str],
        pattern: str = "*",
        *,
        by_name: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._pattern = pattern
        self._order = ["file"] if by_name else ["modificationTime", "file"]
        self._ids: DataFrame | None = None

    def ids(self) -> DataFrame:
        """Return each ``file`` with a ``file_id`` assigned in file order. Files are listed once."""
        if self._ids is None:
            # The binaryFile source opens a file only if its ``content`` column is used.
            files = self._spark.read.load(
                self._path, "binaryFile", pathGlobFilter=self._pattern
            )
            metadata = files.select(
                "modificationTime", F.col("_metadata.file_path").alias("file")
            )
            sc = self._spark.sparkContext
            if isinstance(self._path, str) and Location(sc, self._path).is_file():
                ranked = metadata.withColumn("place", F.lit(1).cast("long"))
            else:
                ranked = with_rank(metadata, [], self._order)
            self._ids = ranked.select("file", F.col("place").alias("file_id"))
        return self._ids

    def lines(self) -> DataFrame:
        """Return ``file_id``, 1-based ``line_no`` and each ``line`` without its LF or CRLF."""
        lines = materialize(self._scan())
        splits = lines.groupBy("split").agg(
            F.count("*").alias("size"), F.min("row").alias("first")
        )
        offset = F.coalesce(F.sum("size").over(_preceding_splits_window()), F.lit(0))
        return self._joined(
            lines, splits.withColumn("shift", offset - F.col("first") + 1)
        ).select(
            "file_id",
            (F.col("row") + F.col("shift")).alias("line_no"),
            F.regexp_replace("line", r"\r\z", "").alias("line"),
        )

    def csv_records(self, *, spread: bool = True) -> DataFrame:
        """Return ``file_id``, ``record_no`` (0 for the header) and each non-empty ``record``.

        Args:
            spread: repartition all records evenly for expensive downstream work. Otherwise only
                the lines of multi-line records are shuffled.
        """
        progress = _progress(F.col("split"), F.col("line"))
        lines = materialize(self._scan().withColumn("progress", progress))
        splits = lines.groupBy("split").agg(
            F.max_by("progress", "row").alias("progress")
        )
        record_count = _select_by_quote_state("records")
        is_partial = _select_by_quote_state("partial")
        split_offsets = splits.withColumn(
            "starts_inside", _starts_inside_quotes()
        ).withColumn(
            "before",
            F.coalesce(F.sum(record_count).over(_preceding_splits_window()), F.lit(0)),
        )
        numbered = (
            self._joined(lines, split_offsets.drop("progress"))
            .filter(is_partial | ~is_empty_record(F.col("line")))
            .withColumn("record_no", F.col("before") + record_count - 1)
        )
        if not spread:
            single_line_df = numbered.filter(~is_partial).select(
                "file_id", "record_no", "line"
            )
            if lines.filter("progress.partial_if_outside").isEmpty():
                return single_line_df.withColumnRenamed("line", "record")
            return _assemble_records(numbered.filter(is_partial)).union(single_line_df)
        # Spark would size partitions by compressed bytes, a poor estimate of downstream cost.
        num_partitions = max(
            self._spark.sparkContext.defaultParallelism, lines.rdd.getNumPartitions()
        )
        return _assemble_records(
            numbered.repartition(num_partitions, "file_id", "record_no")
        )

    def _scan(self) -> DataFrame:
        lines = self._spark.read.text(
            self._path, lineSep="\n", pathGlobFilter=self._pattern
        )
        file_path = F.col("_metadata.file_path")
        block_start = F.col("_metadata.file_block_start")
        return lines.select(
            F.struct(file_path.alias("file"), block_start.alias("start")).alias(
                "split"
            ),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line"),
        )

    def _joined(self, lines: DataFrame, splits: DataFrame) -> DataFrame:
        """Join each line to its split's columns and its ``file_id``."""
        split_metadata = splits.join(
            self.ids(), F.col("split.file") == F.col("file")
        ).drop("file")
        return Lookup.measure(materialize(split_metadata), "split").join(lines, ["row"])


def _preceding_splits_window() -> WindowSpec:
    file_window = Window.partitionBy("split.file").orderBy("split.start")
    return file_window.rowsBetween(Window.unboundedPreceding, -1)


def _assemble_records(lines: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("split.start", "row", "line")))
    record = F.array_join(sorted_lines["line"], "\n").alias("record")
    return lines.groupBy("file_id", "record_no").agg(record)


def _select_by_quote_state(field: str) -> Column:
    """Select the variant of a ``progress`` field that matches the split's initial quote state."""
    inside, outside = (
        F.col(f"progress.{field}_if_{case}") for case in ("inside", "outside")
    )
    return F.when(F.col("starts_inside"), inside).otherwise(outside)


def _progress(split: Column, line: Column) -> Column:
    """Compute the running CSV parser state for each line of a split.

    ``records`` counts the records started so far, ``quoted`` is true if the line ends inside
    quotes, and ``partial`` is true if the line is not a complete record. Each is computed twice:
    assuming the split starts outside quotes, and assuming it starts inside.
    """
    dtypes = {"records": "long", "quoted": "boolean", "partial": "boolean"}
    dtypes = {
        f"{name}_if_{case}": dtypes[name]
        for case in ("outside", "inside")
        for name in dtypes
    }

    def advance_state(
        record_count: int, quoted: bool, line_flags: list[np.ndarray]
    ) -> list[np.ndarray]:
        # Each line either resets the quote state to a fixed value, toggles it, or preserves it.
        is_empty, opens, stays_open = line_flags
        parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.where(opens == stays_open, np.arange(len(opens)), -1)
        )
        ends_quoted = parity ^ np.where(
            last_reset < 0, quoted, (opens ^ parity)[last_reset]
        )
        starts_quoted = np.append(quoted, ends_quoted[:-1])
        return [
            record_count + np.cumsum(~(starts_quoted | is_empty)),
            ends_quoted,
            starts_quoted | ends_quoted,
        ]

    @F.arrow_udf(", ".join(map(" ".join, dtypes.items())))
    def track_state(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        current_split = states = None
        for batch in batches:
            splits, *flags = (column.to_numpy(zero_copy_only=False) for column in batch)
            boundaries = np.flatnonzero(splits[1:] != splits[:-1]) + 1
            for split_ids, *line_flags in zip(
                *(np.split(column, boundaries) for column in (splits, *flags))
            ):
                if split_ids[0] != current_split:
                    current_split, states = split_ids[0], [(0, False), (0, True)]
                cases = [advance_state(*state, line_flags) for state in states]
                states = [
                    (record_counts[-1], quoted[-1])
                    for record_counts, quoted, _ in cases
                ]
                yield pa.StructArray.from_arrays(cases[0] + cases[1], list(dtypes))

    end_states = (
        ends_inside_quotes(line, starts_inside) for starts_inside in (False, True)
    )
    return track_state.asNondeterministic()(
        F.xxhash64(split), is_empty_record(line), *end_states
    )


def _starts_inside_quotes() -> Column:
    """Return whether a split starts inside quotes by folding over the file's preceding splits."""

    def next_state(quoted: Column, progress: Column) -> Column:
        return F.when(quoted, progress.quoted_if_inside).otherwise(
            progress.quoted_if_outside
        )

    return F.aggregate(
        F.collect_list("progress").over(_preceding_splits_window()),
        F.lit(False),
        next_state,
    )
