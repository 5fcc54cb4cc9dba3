"""Parquet tables with atomic commits and support for idempotent writes."""

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmood.operators.lookup import filter_by_keys
from threadmood.operators.ranking import first_per_key
from threadmood.schemas import conform_to_schema
from threadmood.sources.files import Location

# Upserts between compaction checks. The table is compacted if upserts are at least half its size.
# This keeps reads cheap and bounds the total rewrite cost at twice the size of the upserts.
UPSERTS_PER_CHECK = 32

_FOLDER_NAME = re.compile(r"write-(\d+)-(replace|append|upsert)-\w*-\w+")


class _Commit(NamedTuple):
    number: int
    kind: str
    folder: str


def is_stored_table(spark: SparkSession, path: str) -> bool:
    """Return whether a ``StoredTable`` has been written to ``path``."""
    return Location(spark.sparkContext, path).count("write-*") > 0


class StoredTable:
    """A merge-on-read table stored as a sequence of numbered Parquet folders, one per commit.

    Spark's overwrite mode deletes the old data before writing the new, and its append mode can
    expose partial results. Here each write goes to a new folder that is committed only once Spark
    adds the ``_SUCCESS`` marker, so a job can replace a table it is reading and can safely fail at
    any point. Nothing is renamed or deleted. Concurrent writers are not supported.

    Each write accepts an optional ``label`` as an idempotency key and is skipped if that label is
    already committed. A retried run or micro-batch therefore takes effect exactly once.

    Args:
        key: the columns that identify a row for ``upsert``.
        version: a column whose highest value wins an upsert conflict. Defaults to last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        version: str | None = None,
    ):
        self._spark = spark
        self._location = Location(spark.sparkContext, path)
        self.path = self._location.path
        self.schema = schema
        self.key = list(key)
        self._version = version

    def read(self) -> DataFrame:
        """Return a snapshot isolated from later writes. A table with no commits is empty.

        Only upserted keys are merged. The remaining rows are scanned with filter pushdown and
        are not shuffled as long as the set of upserted keys is small.
        """
        commits = self._current()
        upserts = [commit for commit in commits if commit.kind == "upsert"]
        if not upserts:
            return self._scan(commits)
        base_commits = [commit for commit in commits if commit.kind != "upsert"]
        upserted_keys = self._scan(upserts).select(*self.key)
        candidates = self._numbered(upserts)
        if self._version:
            candidates = candidates.union(
                filter_by_keys(self._numbered(base_commits), upserted_keys)
            )
        precedence = [F.desc(name) for name in (self._version, "_write") if name]
        latest_df = first_per_key(candidates, self.key, precedence).drop("_write")
        return filter_by_keys(self._scan(base_commits), upserted_keys, "anti").union(
            latest_df
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._labelled(label))

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows``, whose keys must be new, and return them as read back from storage."""
        return self._write("append", rows, label)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._write("replace", rows, label)

    def upsert(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them as read back from storage.

        Only these rows are written; ``read`` merges them with the existing rows.
        """
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to upsert by.")
        commits = self._current()
        if self._needs_compaction(commits) and not self.has(label):
            self.compact()
        return self._write("upsert" if commits else "replace", rows, label)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single folder that any Parquet reader can use."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """List the folders that are no longer read, for the owner's retention policy to remove."""
        return [commit.folder for commit in self._finished()][len(self._current()) :]

    def _finished(self, pattern: str = "write-*") -> Iterator[_Commit]:
        """Yield completed commits, newest first. Older commits are checked lazily."""
        for name in self._location.names_descending(pattern):
            match = _FOLDER_NAME.fullmatch(name)
            if match and self._location.count(f"{name}/_SUCCESS"):
                yield _Commit(int(match[1]), match[2], f"{self.path}/{name}")

    def _labelled(self, label: str) -> list[_Commit]:
        return list(self._finished(f"write-*-*-{label}-*")) if label else []

    def _current(self) -> list[_Commit]:
        """Return the commits back to and including the latest ``replace``, newest first."""
        commits = []
        for commit in self._finished():
            commits.append(commit)
            if commit.kind == "replace":
                break
        return commits

    def _needs_compaction(self, commits: list[_Commit]) -> bool:
        upserts = [commit for commit in commits if commit.kind == "upsert"]
        if not upserts or len(upserts) % UPSERTS_PER_CHECK:
            return False
        sizes = {
            commit: Location(self._spark.sparkContext, commit.folder).size()
            for commit in commits
        }
        return 2 * sum(sizes[commit] for commit in upserts) >= sum(sizes.values())

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return conform_to_schema(
                self._spark.range(0).drop("id").limit(0), self.schema
            )
        return self._spark.read.schema(self.schema).parquet(
            *(commit.folder for commit in commits)
        )

    def _numbered(self, commits: list[_Commit]) -> DataFrame:
        """Scan the given commits, adding a ``_write`` column that sorts in commit order."""
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        return self._scan(commits).withColumn(
            "_write", F.substring_index(relative_path, "-", 2)
        )

    def _write(self, kind: str, rows: DataFrame, label: str) -> DataFrame:
        if not re.fullmatch(r"\w*", label, re.ASCII):
            raise ValueError(
                f"A label may hold only letters, digits and underscores: {label!r}"
            )
        existing_commits = self._labelled(label)
        if existing_commits:
            return self._scan(existing_commits)
        last_commit = next(self._finished(), None)
        if last_commit is None:
            self._require_own_location()
        commit_number = 1 if last_commit is None else last_commit.number + 1
        folder = f"{self.path}/write-{commit_number:08d}-{kind}-{label}-{uuid.uuid4().hex[:8]}"
        writer = conform_to_schema(rows, self.schema).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder
        )
        return self._scan([_Commit(commit_number, kind, folder)])

    def _require_own_location(self) -> None:
        """Raise if the path contains unrelated files, which a new table would silently ignore."""
        if self._location.is_file() or not self._location.holds_only("write-*"):
            raise FileExistsError(
                f"{self.path} holds files that are not a stored table. "
                "Import them into a new location first."
            )


def append_to_table(path: str, rows: DataFrame, label: str = "") -> DataFrame:
    """Append to the stored table at ``path``, using the schema of ``rows``."""
    return StoredTable(rows.sparkSession, path, rows.schema).append(rows, label)
