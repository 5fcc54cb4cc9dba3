"""File system operations missing from Spark's Python API, for any Hadoop-compatible storage."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext

# Spark's readers skip names that start with a dot or an underscore.
_VISIBLE_FILES_GLOB = "[^._]*"
_BLOCK_BYTES = 1024 * 1024
_APPEND_CAPABILITY = "fs.capability.paths.append"

FileState = tuple[int, int]


@cache
def _java_class(context: SparkContext, name: str) -> JavaClass:
    return getattr(context._jvm, f"org.apache.hadoop.{name}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Location:
    """A file or directory on the Hadoop file system that its path resolves to."""

    def __init__(self, context: SparkContext, path: str):
        self._context = context
        self.path = path.rstrip("/")
        self._hadoop_path = _java_class(context, "fs.Path")
        self._here = self._hadoop_path(self.path)
        self._storage = self._here.getFileSystem(context._jsc.hadoopConfiguration())

    def at(self, path: str) -> "Location":
        """Return a location for ``path`` that uses the same Spark context."""
        return Location(self._context, path)

    def child(self, name: str) -> "Location":
        """Return the location of an entry in this directory."""
        return self.at(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._storage.makeQualified(self._here).toString()

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if the storage is not mounted."""
        scheme, _, path = self.qualified().partition(":")
        return "/" + path.lstrip("/") if scheme == "file" else None

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._storage.exists(self._here)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self.exists() and self._storage.getFileStatus(self._here).isFile()

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self.exists() and not self.is_file()

    def is_plain_file(self) -> bool:
        """Return whether this is a mounted file with no Hadoop checksum for edits to invalidate."""
        parent, _, name = self.qualified().rpartition("/")
        is_mounted = self.mounted_path() is not None
        return (
            is_mounted
            and self.is_file()
            and not self.at(f"{parent}/.{name}.crc").exists()
        )

    def is_appendable(self) -> bool:
        """Return whether this is a file that supports in-place appends, as on HDFS."""
        if self.mounted_path() is not None:
            return self.is_plain_file()
        return self.is_file() and self._storage.hasPathCapability(
            self._here, _APPEND_CAPABILITY
        )

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree."""
        return self._storage.getContentSummary(self._here).getLength()

    def state(self) -> FileState:
        """Return the size and modification time, used for change detection."""
        if not self.exists():
            return 0, 0
        return (
            self.size(),
            self._storage.getFileStatus(self._here).getModificationTime(),
        )

    def is_compressed(self) -> bool:
        """Return whether the path's suffix matches a compression codec."""
        return self._codec() is not None

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of the file, decompressing if necessary."""
        raw_stream = self._storage.open(self._here)
        codec = self._codec()
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def last_byte(self) -> bytes:
        """Read the last byte of a non-empty file."""
        with closing(self._storage.open(self._here)) as stream:
            stream.seek(self.size() - 1)
            return bytes([stream.read()])

    def write(self, prefix: bytes, *files: "Location") -> None:
        """Create a file, write ``prefix`` and then stream the contents of ``files`` into it."""
        with closing(self._storage.create(self._here, False)) as sink:
            sink.write(prefix)
            for file in files:
                file._copy_to(sink)

    def go_on_with(self, source: "Location", offset: int) -> bool:
        """Start or resume appending ``source`` at ``offset``. Return False on content mismatch."""
        with closing(self._storage.append(self._here)) as sink:
            # Use the stream position: the listed file size may be too small after a writer crash.
            written = sink.getPos() - offset
            pairs = zip(self._blocks(offset), source._blocks()) if written > 0 else ()
            if written < 0 or any(
                old[: len(new)] != new[: len(old)] for old, new in pairs
            ):
                return False
            if written < source.size():
                source._copy_to(sink, written)
        return True

    def names(self) -> Iterator[str]:
        """Lazily iterate over the non-hidden names in this directory, in ascending order."""
        return (
            status.getPath().getName() for status in self._matches(_VISIBLE_FILES_GLOB)
        )

    def names_descending(self, pattern: str = _VISIBLE_FILES_GLOB) -> Iterator[str]:
        """Lazily iterate over this directory's names matching ``pattern``, in descending order."""
        return (
            status.getPath().getName() for status in reversed(self._matches(pattern))
        )

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match ``pattern``."""
        return len(self._matches(pattern))

    def has_data(self) -> bool:
        """Return whether the path is a file, or a directory with a non-hidden entry."""
        return self.is_file() or self.count(_VISIBLE_FILES_GLOB) > 0

    def has_subfolders(self) -> bool:
        """Return whether this directory contains a non-hidden, non-empty subdirectory."""
        return self.count(f"{_VISIBLE_FILES_GLOB}/*") > 0

    def holds_only(self, pattern: str) -> bool:
        """Return whether every entry in this directory is hidden or matches ``pattern``."""
        return self.count(_VISIBLE_FILES_GLOB) <= self.count(pattern)

    def rename(self, path: str) -> None:
        """Rename the file or directory to ``path``, which must not exist."""
        target = self._hadoop_path(path)
        can_rename = self.exists() and not self._storage.exists(target)
        if not (can_rename and self._storage.rename(self._here, target)):
            raise OSError(f"Could not rename {self.path} to {path}.")

    def make_folder(self) -> None:
        """Create a directory at this path, which must not exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._storage.mkdirs(self._here)

    def make_temporary_folder(self) -> None:
        """Create a directory at this path that is deleted when the application exits."""
        self.make_folder()
        self._storage.deleteOnExit(self._here)

    @contextmanager
    def as_new_folder(self) -> Iterator[str]:
        """Create a temporary directory at this path and delete it when the context exits."""
        self.make_temporary_folder()
        try:
            yield self.path
        finally:
            self._storage.delete(self._here, True)
            self._storage.cancelDeleteOnExit(self._here)

    def _blocks(self, offset: int = 0) -> Iterator[bytes]:
        with closing(self._storage.open(self._here)) as stream:
            stream.seek(offset)
            while block := stream.readNBytes(_BLOCK_BYTES):
                yield bytes(block)

    def _copy_to(self, sink: JavaObject, offset: int = 0) -> None:
        with closing(self._storage.open(self._here)) as stream:
            stream.seek(offset)
            _java_class(self._context, "io.IOUtils").copyBytes(
                stream, sink, _BLOCK_BYTES
            )

    def _codec(self) -> JavaObject | None:
        codec_factory = _java_class(
            self._context, "io.compress.CompressionCodecFactory"
        )
        return codec_factory(self._context._jsc.hadoopConfiguration()).getCodec(
            self._here
        )

    def _matches(self, pattern: str) -> Sequence:
        """Return the Hadoop ``FileStatus`` of each matching path, sorted by path."""
        folder = escape_glob(self.path)
        if folder != self.path and not self.exists():
            folder = self.path
        return self._storage.globStatus(self._hadoop_path(f"{folder}/{pattern}")) or ()
