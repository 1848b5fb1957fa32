"""Shared file system utilities: temporary workspaces, lineage truncation and atomic publishing.

Existing data is never overwritten. Each call deletes only the uniquely named folders that it created.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallygate.errors import ConfigError, StorageError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _delete_folder(spark: SparkSession, owned_folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, owned_folder)
    file_system.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def resolve_literal_path(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Return the path and reader options that make Spark read exactly the existing file or folder ``path``.

    Spark's readers expand glob patterns and skip files whose names start with an underscore or a dot. Glob
    characters are escaped, and a hidden file is mounted under a visible name with ViewFs, which copies no data.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if (
        not hadoop_path.getName().startswith(("_", "."))
        or file_system.getFileStatus(hadoop_path).isDirectory()
    ):
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", path), {}
    target = file_system.makeQualified(hadoop_path).toUri().toString()
    mount_table = f"view-{uuid.uuid5(uuid.NAMESPACE_URL, target)}"
    link_name = "file" + re.sub(r"[^\w.]", "", hadoop_path.getName())
    return f"viewfs://{mount_table}/{link_name}", {
        f"fs.viewfs.mounttable.{mount_table}.link./{link_name}": target
    }


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def list_folder_numbers(
    spark: SparkSession, folder: str, label: str, before: int | None = None
) -> list[int]:
    """Return the numbers of the subfolders named ``<label>=<number>``, in ascending order."""
    prefix = f"{label}="
    numbers = (
        int(name.removeprefix(prefix))
        for name in list_folder(spark, folder)
        if name.startswith(prefix)
    )
    return sorted(number for number in numbers if before is None or number < before)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def change_suffixes(
    spark: SparkSession, owned_folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Recursively rename the part files that the caller just wrote to use a suffix Spark's writers cannot produce."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, owned_folder)
    for entry in file_system.listStatus(hadoop_path):
        path = entry.getPath().toString()
        if entry.isDirectory():
            change_suffixes(spark, path, old_suffix, new_suffix)
        elif path.endswith(old_suffix):
            _, new_path = _resolve_hadoop_path(
                spark, path.removesuffix(old_suffix) + new_suffix
            )
            if file_system.exists(new_path) or not file_system.rename(
                entry.getPath(), new_path
            ):
                raise StorageError(f"Unable to give {path} the ending {new_suffix}.")


def format_partition_name(column: str, value: str) -> str:
    """Return the Hive-style partition folder name for a value, percent-encoding unsafe ASCII characters."""
    escaped = re.sub(
        r"[^\w.\x80-\U0010ffff-]", lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{column}={escaped}"


@functools.cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return a temporary folder that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="tallygate-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_root:
        return configured_root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ConfigError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_local_root().name


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current :func:`workspace`, or in the shared folder if none is active."""
    return f"{_workspace.get() or get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    df.write.parquet(path)
    if path.rpartition("/")[0] == get_shared_root(spark):
        # No workspace will clean up this table. Deleting it on exit is safe, as no DataFrame outlives the process.
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, truncating its lineage.

    Unlike caching, this survives executor loss. Unlike ``checkpoint``, it preserves column pruning and gives the
    optimizer accurate size statistics, where estimates would otherwise compound across iterative joins. The table
    is deleted when the current :func:`workspace` exits, or on process exit if none is active.
    """
    return _write_and_reload(df, new_temp_path(df.sparkSession, "step"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a temporary workspace whose materialized tables are deleted on exit.

    DataFrames that depend on those tables must not be used afterwards. The yielded function materializes
    a single result outside the workspace.
    """
    result_path = new_temp_path(spark, "step")
    workspace_path = new_temp_path(spark, "workspace")
    token = _workspace.set(workspace_path)
    try:
        yield lambda df: _write_and_reload(df, result_path)
    finally:
        _workspace.reset(token)
        _delete_folder(spark, workspace_path)


def publish(spark: SparkSession, target: str, write: Callable[[str], None]) -> bool:
    """Publish the folder ``target`` atomically and idempotently.

    ``write`` populates a hidden sibling staging folder, which is then renamed to ``target``. If the target is
    already published, nothing is written and ``False`` is returned, so an interrupted job can be safely rerun.
    """
    if exists(spark, f"{target}/{SUCCESS_MARKER}"):
        return False
    if exists(spark, target):
        raise StorageError(
            f"{target} exists but is not a finished output. Inspect it and move it away."
        )
    file_system, hadoop_path = _resolve_hadoop_path(spark, target)
    staging_path = f"{file_system.makeQualified(hadoop_path).getParent()}/_staging-{uuid.uuid4().hex}"
    try:
        write(staging_path)
        mark(spark, f"{staging_path}/{SUCCESS_MARKER}")
        if file_system.exists(hadoop_path) or not file_system.rename(
            _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
        ):
            raise StorageError(
                f"Unable to publish {target}; another job may be writing it."
            )
    finally:
        _delete_folder(spark, staging_path)
    return True
