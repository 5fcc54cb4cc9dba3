"""Crash-safe overwrites and appends for files and directories.

Each change is fully staged in the ``<path>.versions`` directory, then committed by a single rename.
The next reader or writer calls ``recover``, which rolls committed changes forward and ignores
uncommitted ones. Stored data is never deleted: previous versions remain in that directory.

========================  =========================================================================
``<version>-new``         staged replacement, committed once ``<version>-replaced`` exists.
``<version>-replaced``    backup of the previous version.
``<version>-kept``        backup of a file that was replaced atomically.
``<version>-extra``       staged append, committed once renamed to ``<version>-adding-<n>``.
``<version>-adding-<n>``  committed append that is being applied at byte offset ``n``.
``<version>-added``       completed append.
``<version>-retired``     files in a directory that were superseded by the appended files.
========================  =========================================================================
"""

import json
import logging
import os
import shutil
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from threadmood.sources.files import Location, FileState

logger = logging.getLogger(__name__)

_BLOCK_BYTES = 1024 * 1024
_SUPERSEDED = "_superseded.json"

WriteFn = Callable[[str], object]


def swap_in(spark: SparkSession, path: str, write: WriteFn) -> None:
    """Create or replace a file or directory with the output that ``write`` puts at a staging path.

    The staged version is moved into place only once complete, so ``write`` can safely read the
    current version or fail.
    """
    target = recover(spark, path)
    version_path = _new_version_path(target)
    staged = target.at(f"{version_path}-new")
    backup = target.at(f"{version_path}-replaced")
    write(staged.path)
    if not target.exists():
        staged.rename(target.path)
    elif not _replace_atomically(target, staged, target.at(f"{version_path}-kept")):
        target.rename(backup.path)
        try:
            _move(staged, target)
        except Exception:
            backup.rename(target.path)
            raise


def add_behind(
    spark: SparkSession,
    path: str,
    write: WriteFn,
    superseded: Mapping[str, FileState] | None = None,
) -> None:
    """Append the output that ``write`` stages: files to a directory, or bytes to a file.

    A target file must satisfy ``Location.is_appendable``. Existing data is not rewritten.

    Args:
        superseded: the directory's trailing files that the new files replace, in order, mapped to
            their expected states. They are moved out in reverse order, stopping at the first file
            whose state has changed.
    """
    target = recover(spark, path)
    version_path = _new_version_path(target)
    staged = target.at(f"{version_path}-extra")
    write(staged.path)
    if superseded:
        target.at(f"{version_path}-retired").make_folder()
        staged.child(_SUPERSEDED).write(json.dumps(dict(superseded)).encode())
    pending = target.at(
        f"{version_path}-adding-{target.size() if target.is_file() else 0}"
    )
    staged.rename(pending.path)
    if not _finish_append(target, pending):
        raise OSError(
            f"Another program wrote to {path} during an append, which is incomplete."
        )


def recover(spark: SparkSession, path: str) -> Location:
    """Roll forward any committed but interrupted changes to ``path`` and return its location."""
    target = Location(spark.sparkContext, path)
    versions_dir = target.at(f"{target.path}.versions")
    for name in versions_dir.names_descending("*-{new,adding-*}"):
        pending = versions_dir.child(name)
        if not name.endswith("-new"):
            outcome = "Completed" if _finish_append(target, pending) else "Gave up"
            logger.warning("%s an interrupted append to %s.", outcome, path)
        elif versions_dir.child(name.removesuffix("-new") + "-replaced").exists():
            if target.exists() and pending.exists():
                raise FileExistsError(
                    f"A job stopped while replacing {path}, and something else is there now. "
                    f"Merge it with {pending.path}, and move that away."
                )
            _move(pending, target)
            logger.warning("Completed an interrupted replacement of %s.", path)
    return target


def _new_version_path(target: Location) -> str:
    return f"{target.path}.versions/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _move(source: Location, target: Location) -> None:
    """Rename ``source`` to ``target``, unless a concurrent reader's recovery already did so."""
    try:
        source.rename(target.path)
    except OSError:
        if source.exists() or not target.exists():
            raise


def _replace_atomically(target: Location, staged: Location, backup: Location) -> bool:
    """Atomically replace a file, keeping a hard-linked backup. Return False if unsupported."""
    if not (target.is_plain_file() and staged.is_plain_file()):
        return False
    real_path = os.path.realpath(target.mounted_path())
    shutil.copymode(real_path, staged.mounted_path())
    try:
        os.link(real_path, backup.mounted_path())
    except OSError:
        return False
    os.replace(staged.mounted_path(), real_path)
    return True


def _finish_append(target: Location, pending: Location) -> bool:
    """Apply the remainder of a pending append. Return False on a conflicting concurrent change."""
    version_path, _, offset = pending.path.rpartition("-adding-")
    if pending.is_file():
        succeeded = target.is_file() and _write_rest(target, pending, int(offset))
    else:
        succeeded = target.is_folder()
        if succeeded:
            _swap_files(target, pending, target.at(f"{version_path}-retired"))
    _move(pending, target.at(f"{version_path}-{'added' if succeeded else 'extra'}"))
    return succeeded


def _swap_files(
    target_dir: Location, pending_dir: Location, retired_dir: Location
) -> None:
    """Move new files in before moving superseded ones out, so readers never miss a record."""
    manifest = pending_dir.child(_SUPERSEDED)
    superseded = (
        json.loads(manifest.first_bytes(manifest.size())) if manifest.exists() else {}
    )
    for name in pending_dir.names():
        _move(pending_dir.child(name), target_dir.child(name))
    for name, expected_state in reversed(superseded.items()):
        file = target_dir.child(name)
        if not file.exists():
            continue
        if file.state() != tuple(expected_state):
            logger.warning("Another program wrote to %s, so it stays.", file.path)
            return
        _move(file, retired_dir.child(name))


def _write_rest(file: Location, pending: Location, start: int) -> bool:
    """Idempotently append ``pending`` at byte offset ``start``. Return False on a conflict."""
    if file.mounted_path() is None:
        return file.go_on_with(pending, start)
    if file.size() < start:
        return False
    with open(file.mounted_path(), "r+b") as target, open(
        pending.mounted_path(), "rb"
    ) as source:
        target.seek(start)
        while expected_bytes := source.read(_BLOCK_BYTES):
            existing_bytes = target.read(len(expected_bytes))
            if not expected_bytes.startswith(existing_bytes):
                return False
            target.write(expected_bytes[len(existing_bytes) :])
        target.flush()
        os.fsync(target.fileno())
    return True
