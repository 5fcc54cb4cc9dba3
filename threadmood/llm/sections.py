"""Route rows to the task that scans the matching text, so the text itself is never shuffled.

A section is a size-bounded range of consecutive rows in one partition. A first scan summarizes each
section, Spark computes the rows each one needs and writes them partitioned by section, and the next
scan reads only the rows for its own section.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.buffers import chunks, run_starts
from threadmood.runtime import new_scratch_path
from threadmood.sources.files import Location

SECTION_BYTES = 64 * 1024 * 1024

_SECTIONS_PER_PARTITION = 2**32


def with_partition_id(texts: DataFrame) -> DataFrame:
    """Add the ``partition`` column that ``iter_sections`` requires alongside ``text``."""
    return texts.withColumn("partition", F.spark_partition_id())


def iter_sections(
    batches: Iterator[pa.RecordBatch], section_bytes: int
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield the id of each section in a partition, together with its rows in small batches.

    Section boundaries depend on the order and lengths of the texts, not on how Spark batches them.
    """

    def assign_section_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for batch in filter(len, batches):
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
                + 1
            )
            base_id = batch["partition"][0].as_py() * _SECTIONS_PER_PARTITION
            section_ids = (
                base_id + (bytes_read + np.cumsum(sizes) - sizes) // section_bytes
            )
            bytes_read += sizes.sum()
            for start, stop in pairwise([*run_starts(section_ids), len(batch)]):
                rows = batch.slice(start, stop - start)
                yield from (
                    (int(section_ids[start]), rows[part])
                    for part in chunks(rows["text"])
                )

    for section_id, group in groupby(assign_section_ids(), itemgetter(0)):
        yield section_id, map(itemgetter(1), group)


def deliver(rows: DataFrame) -> str:
    """Write rows to shared scratch storage, partitioned by ``section``, and return the URI."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "deliveries")
    rows.repartition("section").write.partitionBy("section").parquet(path)
    return Location(spark.sparkContext, path).qualified()


def read_section_rows(uri: str, section_id: int) -> Iterator[pa.RecordBatch]:
    """Read the rows that ``deliver`` wrote for one section. Runs inside a task."""
    fs, path = resolve_filesystem(uri)
    files = fs.get_file_info(
        FileSelector(f"{path}/section={section_id}", allow_not_found=True)
    )
    for file in files:
        if file.extension == "parquet":
            with fs.open_input_file(file.path) as source:
                yield from pq.ParquetFile(source).iter_batches(use_threads=False)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
