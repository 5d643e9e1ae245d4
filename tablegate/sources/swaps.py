"""Staged table writes, committed by renaming directories and files so that a failed write leaves the table intact.

New data is written under ``_staging`` and old data is moved to ``_replaced``. Spark's readers skip both. This module
never deletes table data: retention of replaced versions is left to the operator.
"""

import posixpath
import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tablegate.runtime.files import StoragePath

STAGING, REPLACED = "_staging", "_replaced"
_COMPLETE = "_COMPLETE"

# Writes a table to the given directory, which does not exist yet.
WriteFn = Callable[[str], None]


def unique_name() -> str:
    """Return a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def replace_folder(spark: SparkSession, path: str, write_fn: WriteFn) -> None:
    """Stage a write and swap it into ``path``, keeping the old version in the parent's ``_replaced/<name>/<time>``."""
    parent, name = posixpath.split(path.rstrip("/"))
    version = unique_name()
    staging_dir = posixpath.join(parent, STAGING, version)
    write_fn(staging_dir)
    target = StoragePath(spark, path)
    backup = StoragePath(spark, posixpath.join(parent, REPLACED, name, version))
    if target.exists():
        target.rename(backup)
    try:
        StoragePath(spark, staging_dir).rename(target)
    finally:
        if not target.exists() and backup.exists():
            backup.rename(target)


def add_files(spark: SparkSession, path: str, write_fn: WriteFn) -> None:
    """Stage files, then move them into the table at ``path``. ``recover_pending_appends`` resumes interrupted moves."""
    staging_dir = f"{path}/{STAGING}/{unique_name()}"
    write_fn(staging_dir)
    StoragePath(spark, f"{staging_dir}/{_COMPLETE}").write_text()
    move_files(spark, staging_dir, path)
    StoragePath(spark, staging_dir).remove()


def recover_pending_appends(spark: SparkSession, path: str) -> None:
    """Complete any ``add_files`` call interrupted while moving files, so no append is left partially applied."""
    for name in StoragePath(spark, f"{path}/{STAGING}").names():
        if StoragePath(spark, f"{path}/{STAGING}/{name}/{_COMPLETE}").exists():
            move_files(spark, f"{path}/{STAGING}/{name}", path)


def move_files(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Recursively move data into ``target_dir``. Partitions not yet in the target are moved with a single rename."""
    for name in StoragePath(spark, source_dir).visible_names():
        source = StoragePath(spark, f"{source_dir}/{name}")
        target = StoragePath(spark, f"{target_dir}/{name}")
        if target.exists() and not source.is_file():
            move_files(spark, f"{source_dir}/{name}", f"{target_dir}/{name}")
        else:
            source.rename(target)
