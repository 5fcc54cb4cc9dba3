"""Read, append to and rewrite a CSV in place while it is shared with other programs."""

import bz2
import csv
import gzip
import io
import os
import re
import shutil
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote as decode_url

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmood.functions.evaluation import prevent_filter_pushdown
from threadmood.functions.text import string_array
from threadmood.sources.commits import add_behind, recover, swap_in
from threadmood.sources.csv_records import Records, merge_headers
from threadmood.sources.csv_text import (
    ends_inside_quotes,
    split_fields,
    unquote,
    strip_line_ending,
)
from threadmood.sources.files import Location, FileState, escape_glob
from threadmood.sources.loose_files import ROWS_PER_TASK
from threadmood.sources.text_files import TextFiles

_HEADER_BYTES = 128 * 1024
_RECORDS_PER_FILE = 2**40

# File suffix -> (Spark codec name, compress function). These codecs allow concatenated streams.
_COMPRESSIONS = {".gz": ("gzip", gzip.compress), ".bz2": ("bzip2", bz2.compress)}
_UNCOMPRESSED = "none", bytes


class Header(NamedTuple):
    """A CSV header: column names, raw bytes without the line ending, and the line ending."""

    names: tuple[str, ...] = ()
    written: bytes = b""
    line_end: str = "\n"

    def becoming(self, names: tuple[str, ...]) -> "Header":
        """Return a header for ``names``, reusing the raw bytes if columns are only appended."""
        reused = len(self.names) if names[: len(self.names)] == self.names else 0
        buffer = io.StringIO()
        csv.writer(buffer).writerow(names[reused:])
        parts = self.written if reused else b"", buffer.getvalue().removesuffix(
            "\r\n"
        ).encode()
        return Header(names, b",".join(filter(None, parts)), self.line_end)


class _Scan(NamedTuple):
    """Scan result: the records, the ``TextFiles.ids``, and the positions of repeated headers."""

    records: Records
    files: DataFrame
    repeated_headers: DataFrame


class CsvFile:
    """A single CSV file, or a directory of files that share a header and are read in name order.

    Writes preserve the layout. A new CSV is a single file unless its path ends in a slash. Both
    layouts are read and written in parallel, except that a single file on non-mounted storage is
    assembled by streaming its bytes. That includes appends if the file system does not support
    them, so use a directory for large CSVs on such storage.

    Concurrent writers are not supported. If another program writes during a rewrite, the rewrite
    fails and that program's changes are preserved.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._location = recover(spark, path)
        self.path = self._location.path
        exists = self._location.exists()
        self._is_folder = self._location.is_folder() if exists else path.endswith("/")

    def header(self) -> Header:
        """Return the header, which has no column names if the CSV is missing or blank."""
        location = self._location
        files = map(location.child, location.names()) if self._is_folder else [location]
        headers = (
            _read_header(file) for file in files if file.is_file() and file.size()
        )
        return next((header for header in headers if header.names), Header())

    def records(self) -> Records:
        """Read the current records, skipping empty lines and repeated headers.

        Raises:
            ValueError: if a quote is unclosed, a record has more fields than the header, or files
                in a directory have different headers. Any of these could misalign columns.
        """
        names = self._names()
        if not names:
            return Records(
                (), self._spark.createDataFrame([], "place long, record string")
            )
        return self._scan(names).records

    def _names(self) -> tuple[str, ...]:
        if self._is_folder and self._location.has_subfolders():
            raise ValueError(f"{self.path} is not a CSV: it holds further folders.")
        return self.header().names

    def _scan(self, names: tuple[str, ...]) -> _Scan:
        files = TextFiles(self._spark, escape_glob(self.path), by_name=True)
        position = (F.col("file_id") - 1) * _RECORDS_PER_FILE + F.col("record_no")
        record = prevent_filter_pushdown(strip_line_ending(F.col("record")))
        df = files.csv_records(spread=False).withColumn("record", record)
        # Concatenated files may each have started with a byte order mark.
        fields = split_fields(F.ltrim("record", F.lit("\ufeff")))
        header_token = max(re.split(r"\W", " ".join(names), flags=re.ASCII), key=len)
        is_header = F.col("record").contains(header_token)
        is_header &= F.transform(fields, unquote) == string_array(names)
        error = (
            F.when(
                ends_inside_quotes(F.col("record"), False),
                "opens a quote that never closes",
            )
            .when(
                (F.col("record_no") == 0) & ~is_header,
                "is not the header of the first file",
            )
            .when(F.size(fields) > len(names), "has more fields than the header")
        )
        checks_df = df.select(
            "file_id", "record_no", prevent_filter_pushdown(error).alias("fault")
        )
        first = checks_df.orderBy(F.isnull("fault"), "file_id", "record_no").first()
        if first is None:
            raise ValueError(
                f"Spark takes {self.path} for a hidden file. Give it another name."
            )
        if first.fault:
            file = files.ids().filter(F.col("file_id") == first.file_id).first().file
            raise ValueError(f"Record {first.record_no} of {file} {first.fault}.")
        df = df.withColumn("place", position)
        records = Records(names, df.filter(~is_header).select("place", "record"))
        return _Scan(
            records, files.ids(), df.filter(is_header & (F.col("record_no") > 0))
        )

    def has_columns(self, names: Sequence[str]) -> bool:
        """Return whether records with these columns can be appended without changing the header."""
        existing_names = self.header().names
        return (
            not existing_names or merge_headers(existing_names, names) == existing_names
        )

    def append(self, records: Records) -> None:
        """Append records in order, matching columns by name.

        Only the new records are written, unless they add a column, which requires a full rewrite.
        """
        header = self.header()
        if not header.names:
            self.replace(records)
        elif not self.has_columns(records.names):
            self.rewrite(lambda existing: existing.followed_by(records).in_file_order())
        else:
            write = (
                self._write_later_files if self._is_folder else self._write_later_bytes
            )
            write = partial(write, header, records.under(header.names))
            if self._is_folder or self._location.is_appendable():
                add_behind(self._spark, self.path, write)
            else:
                swap_in(
                    self._spark, self.path, partial(self._write_extended_copy, write)
                )

    def state(self) -> FileState:
        """Return the size and modification time, used to detect concurrent writes."""
        return self._location.state()

    def replace(
        self, records: Records, expected_state: FileState | None = None
    ) -> None:
        """Overwrite the CSV with ``records``, preserving their order.

        Args:
            expected_state: the ``state`` the CSV must still have, if the records derive from it.
        """

        def write(staging_path: str) -> None:
            self._write_whole(
                self.header().becoming(records.names), records, staging_path
            )
            self._require_state(expected_state)

        swap_in(self._spark, self.path, write)

    def rewrite(self, transform: Callable[[Records], Records]) -> None:
        """Overwrite the CSV with the result of applying ``transform`` to its records."""
        expected_state = self.state()
        self.replace(transform(self.records()), expected_state)

    def rewrite_tail(
        self,
        transform: Callable[[Records], Records],
        find_start: Callable[[Records], int | None],
    ) -> None:
        """Like ``rewrite``, but keep a directory's files that end before the first affected record.

        Args:
            transform: receives the records from a file boundary to the end of the CSV.
            find_start: returns the first ``place`` that ``transform`` modifies or depends on, or
                None if it would change nothing. Repeated headers also count as affected.
        """
        expected_state = self.state()
        names = self._names()
        if not (self._is_folder and names):
            self.rewrite(transform)
            return
        records, files, repeated_headers = self._scan(names)
        positions = find_start(records), repeated_headers.agg(F.min("place")).first()[0]
        if positions == (None, None):
            return
        n_intact = min(pos for pos in positions if pos is not None) // _RECORDS_PER_FILE
        if not n_intact:
            self.replace(transform(records), expected_state)
            return
        tail = records.with_rows(
            records.rows.filter(F.col("place") >= n_intact * _RECORDS_PER_FILE)
        )
        dirty = sorted(
            files.filter(F.col("file_id") > n_intact)
            .select("file_id", "file")
            .collect()
        )
        superseded = [decode_url(file.rpartition("/")[2]) for _, file in dirty]

        def write(staging_path: str) -> None:
            self._write_later_files(self.header(), transform(tail), staging_path)
            self._require_state(expected_state)

        states = {name: self._location.child(name).state() for name in superseded}
        add_behind(self._spark, self.path, write, states)

    def _require_state(self, expected_state: FileState | None) -> None:
        if expected_state not in (None, self.state()):
            raise OSError(
                f"Another program wrote to {self.path} meanwhile. Run the job again."
            )

    def _compression(self) -> tuple[str, Callable[[bytes], bytes]]:
        suffix = os.path.splitext(self.path)[1]
        if self._location.is_compressed() and suffix not in _COMPRESSIONS:
            raise ValueError(
                f"{self.path} cannot be written. Use a plain, gzip or bzip2 CSV."
            )
        return _COMPRESSIONS.get(suffix, _UNCOMPRESSED)

    def _write_whole(self, header: Header, records: Records, path: str) -> None:
        target = self._location.at(path)
        header_line = header.written + header.line_end.encode()
        if not self._is_folder:
            self._write_file(header_line, header, records, target)
            return
        if not _write_parts_with_header(header, records, target, "part"):
            target.child("part-header.csv").write(header_line)

    def _write_later_bytes(self, header: Header, records: Records, path: str) -> None:
        # A compressed file can't be checked for a trailing newline, and an empty line is harmless.
        has_newline = (
            not self._location.is_compressed() and self._location.last_byte() == b"\n"
        )
        prefix = b"" if has_newline else header.line_end.encode()
        self._write_file(prefix, header, records, self._location.at(path))

    def _write_later_files(self, header: Header, records: Records, path: str) -> None:
        """Write part files whose names sort after all existing files in the directory."""
        staging_dir = self._location.at(path)
        last_name = next(self._location.names_descending())
        stem, _, suffix = last_name.rpartition("~")
        if not (stem and suffix[:8].isdigit()):
            stem, suffix = last_name, "0"
        _write_parts_with_header(
            header, records, staging_dir, f"{stem}~{int(suffix[:8]) + 1:08d}"
        )

    def _write_extended_copy(
        self, write_extra: Callable[[str], None], path: str
    ) -> None:
        with self._location.at(f"{path}.extra").as_new_folder() as folder:
            write_extra(f"{folder}/bytes")
            self._location.at(path).write(
                b"", self._location, self._location.at(f"{folder}/bytes")
            )

    def _write_file(
        self, prefix: bytes, header: Header, records: Records, file: Location
    ) -> None:
        codec, compress = self._compression()
        with _staged_part_files(
            records.rows.select("record"), file, header.line_end, codec
        ) as parts:
            _concatenate(self._spark, compress(prefix), parts, file)


def _read_header(file: Location) -> Header:
    lines = io.BytesIO(file.first_bytes(_HEADER_BYTES)).readlines()
    reader = csv.reader(line.decode("utf-8-sig", "replace") for line in lines)
    try:
        names = next(filter(None, reader), ())
    except csv.Error as error:
        raise ValueError(
            f"{file.path} does not start with a CSV header: {error}"
        ) from None
    raw_header = b"".join(lines[: reader.line_num])
    if len(raw_header) == _HEADER_BYTES:
        raise ValueError(
            f"{file.path} has no header within its first {_HEADER_BYTES} bytes."
        )
    line_end = "\r\n" if raw_header.endswith(b"\r\n") else "\n"
    return Header(tuple(names), raw_header.strip(b"\r\n"), line_end)


@contextmanager
def _staged_part_files(
    lines: DataFrame, beside: Location, line_end: str, codec: str = "none"
) -> Iterator[list[Location]]:
    """Write ``lines`` to a temporary directory and yield the non-empty part files in order."""
    with beside.at(f"{beside.path}.parts").as_new_folder() as path:
        folder = beside.at(f"{path}/text")
        lines.write.option("maxRecordsPerFile", 0).text(folder.path, codec, line_end)
        names = sorted(folder.names(), key=lambda name: int(name.split("-")[1]))
        yield [part for part in map(folder.child, names) if part.size()]


def _write_parts_with_header(
    header: Header, records: Records, folder: Location, stem: str
) -> int:
    """Write part files, each with the header, to a new directory and return the file count."""
    header_line = F.lit(header.written + header.line_end.encode()).cast("string")
    prefix = F.when(F.monotonically_increasing_id() % ROWS_PER_TASK == 0, header_line)
    lines = records.rows.select(F.concat_ws("", prefix, "record"))
    folder.make_folder()
    with _staged_part_files(lines, folder, header.line_end) as parts:
        for index, part in enumerate(parts):
            part.rename(f"{folder.path}/{stem}-{index:08d}.csv")
    return len(parts)


def _concatenate(
    spark: SparkSession, prefix: bytes, parts: list[Location], file: Location
) -> None:
    """Concatenate ``prefix`` and ``parts`` into one file, in parallel on mounted storage."""
    target = file.mounted_path()
    if target is None:
        file.write(prefix, *parts)
        return

    @F.arrow_udf("long")
    def copy(paths: pa.Array, offsets: pa.Array) -> pa.Array:
        with open(target, "r+b") as sink:
            for path, offset in zip(paths.tolist(), offsets.tolist()):
                sink.seek(offset)
                with open(path, "rb") as source:
                    shutil.copyfileobj(source, sink)
            sink.flush()
            os.fsync(sink.fileno())
        return offsets

    with open(target, "xb") as output:
        output.write(prefix)
    if parts:
        offsets = accumulate((part.size() for part in parts[:-1]), initial=len(prefix))
        plan = pa.table(
            {"path": [part.mounted_path() for part in parts], "offset": list(offsets)}
        )
        copy_df = spark.createDataFrame(plan).select(copy("path", "offset"))
        copy_df.write.format("noop").mode("overwrite").save()
