"""Read-only maps from hashes to rows of counts, stored as sorted arrays that workers memory-map."""

import uuid
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles

from threadmood.llm.buffers import run_starts
from threadmood.llm.sections import resolve_filesystem
from threadmood.llm.tallies import (
    hash_rows,
    downcast_unsigned,
    assign_shards,
    stable_argsort,
)
from threadmood.sources.files import Location

# Maximum number of files per map, regardless of the shard count.
MAX_FILES = 4096
# Maximum size of a directory of maps that every executor may have to hold in full.
MAPPED_BYTES = 16 * 1024**3

# Each file has one record batch per shard, holding that shard's arrays as an Arrow IPC stream.
_FILE = pa.schema({"arrays": pa.large_binary()})


class Layout(NamedTuple):
    """A map's shard count and the number of consecutive shards per file."""

    shards: int
    per_file: int

    @classmethod
    def of(cls, num_shards: int) -> "Layout":
        """Return the layout that uses as many files as allowed."""
        return cls(num_shards, -(-num_shards // MAX_FILES))

    @property
    def files(self) -> int:
        """The number of files."""
        return -(-self.shards // self.per_file)


class ShardWriter:
    """Writes the shards of one file, in ascending order.

    The file ``name`` is unique, so a retried or speculative task cannot corrupt a file that is
    in use.
    """

    def __init__(self, folder: str, layout: Layout):
        self.name = f"{uuid.uuid4().hex}.arrow"
        self._layout = layout
        self._file = create_file(folder, self.name)
        self._writer = pa.ipc.new_file(self._file, _FILE)

    def add(self, shard: int, keys: np.ndarray, columns: Sequence[np.ndarray]) -> None:
        """Write a shard's rows. Any skipped shards are written as empty."""
        batch = _sorted_rows(self._layout.shards, keys, columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write(batch)
        num_skipped = (
            shard % self._layout.per_file - self._writer.stats.num_record_batches
        )
        for payload in [None] * num_skipped + [sink.getvalue().to_pybytes()]:
            self._writer.write(pa.record_batch([[payload]], _FILE))

    def close(self) -> None:
        """Finalize and close the file."""
        self._writer.close()
        self._file.close()


def _sorted_rows(
    num_shards: int, keys: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Build a sorted batch of 48-bit in-shard hashes and dictionary-encoded rows of counts."""
    order = stable_argsort(keys * num_shards)
    codes = pa.array(hash_rows(columns)).dictionary_encode().indices.to_numpy()
    row_by_code = np.zeros(codes.max() + 1, np.int64)
    row_by_code[codes] = np.arange(len(codes))
    names = [str(i) for i in range(len(columns))]
    distinct_rows = pa.StructArray.from_arrays(
        [downcast_unsigned(column[row_by_code]) for column in columns], names
    )
    rows = pa.DictionaryArray.from_arrays(
        downcast_unsigned(codes)[order], distinct_rows
    )
    return pa.record_batch(
        [*_stored_bits(keys[order], num_shards), rows], ["high", "low", "row"]
    )


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for writing. ``folder`` must include a URI scheme."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for reading. ``folder`` must include a URI scheme."""
    filesystem, path = resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def make_mappable(spark_context: SparkContext, folder: str) -> bool:
    """Make a fully written directory available for memory mapping on every executor.

    Returns False if it exceeds ``MAPPED_BYTES``. Otherwise returns True, and Spark copies it to
    each executor unless it is already mounted.
    """
    within_limit = Location(spark_context, folder).size() <= MAPPED_BYTES
    if within_limit and not _is_mounted(folder):
        spark_context.addFile(folder, recursive=True)
    return within_limit


class ShardedHashMap:
    """A hash map backed by numbered files, each memory-mapped lazily on first access.

    Attributes:
        everywhere: whether any task may look up any hash. If not, each should read only one file.
    """

    def __init__(
        self,
        folder: str,
        files: Mapping[int, str],
        layout: Layout,
        width: int,
        everywhere: bool,
    ):
        self._folder, self._files = folder, files
        self.layout = layout
        self.width = width
        self.everywhere = everywhere
        self._readers: dict[int, pa.ipc.RecordBatchFileReader] = {}
        self._shards: dict[int, list[np.ndarray]] = {}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Look up hashes and return ``(column, key)`` counts, with zeros for missing keys."""
        order = stable_argsort(keys)
        keys, inverse = keys[order], np.empty_like(order)
        unique_starts = run_starts(keys)
        inverse[order] = np.repeat(
            np.arange(len(unique_starts)), np.diff(unique_starts, append=len(keys))
        )
        keys = keys[unique_starts]
        counts = np.zeros((self.width, len(keys)))
        shard_ids = assign_shards(keys, self.layout.shards)
        for start, stop in pairwise([*run_starts(shard_ids), len(keys)]):
            arrays = self._arrays(int(shard_ids[start]))
            if not arrays:
                continue
            stored_high, stored_low, codes, *columns = arrays
            (high, low), last_idx = (
                _stored_bits(keys[start:stop], self.layout.shards),
                len(stored_high) - 1,
            )
            idx = np.searchsorted(stored_high, high).clip(max=last_idx)
            while (
                should_advance := (stored_high[idx] == high)
                & (stored_low[idx] < low)
                & (idx < last_idx)
            ).any():
                idx += should_advance
            matches = np.flatnonzero(
                (stored_high[idx] == high) & (stored_low[idx] == low)
            )
            rows = codes[idx[matches]]
            counts[:, start + matches] = [column[rows] for column in columns]
        return counts.take(inverse, axis=1)

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._shards:
            if not self.everywhere:
                self._shards.clear()
            self._shards[shard] = self._read(*divmod(shard, self.layout.per_file))
        return self._shards[shard]

    def _read(self, file: int, batch_index: int) -> list[np.ndarray]:
        if file not in self._files:
            return []
        if file not in self._readers:
            self._readers[file] = pa.ipc.open_file(self._open(self._files[file]))
        reader = self._readers[file]
        # The data buffer is a zero-copy view of the mapped file; reading the value would copy it.
        stream = (
            batch_index < reader.num_record_batches
            and reader.get_batch(batch_index)[0].buffers()[-1]
        )
        if not stream:
            return []
        high, low, rows = pa.ipc.open_stream(stream).read_next_batch().columns
        return [
            array.to_numpy()
            for array in (high, low, rows.indices, *rows.dictionary.flatten())
        ]

    def _open(self, name: str) -> pa.NativeFile:
        if _is_mounted(self._folder):
            return pa.memory_map(f"{resolve_filesystem(self._folder)[1]}/{name}")
        if self.everywhere:
            return pa.memory_map(
                f"{SparkFiles.get(self._folder.rpartition('/')[2])}/{name}"
            )
        return open_file(self._folder, name)


def _stored_bits(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's position in its shard's range, so sorted lookups read a file in order."""
    positions = keys * num_shards
    return (positions >> 32).astype(np.uint32), (positions >> 16).astype(np.uint16)


def _is_mounted(folder: str) -> bool:
    return folder.startswith("file:")
