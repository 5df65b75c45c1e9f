"""Path and file utilities for any Hadoop-compatible file system."""

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Thread-local property, inherited by child threads, that holds the directory of the current `scratch_scope`.
_SCRATCH_SCOPE_KEY = "tickloom.scratchScope"


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto `directory`."""
    return posixpath.join(str(directory), *parts)


def make_unique_path(directory: str, prefix: str) -> str:
    """Return a unique path under `directory`."""
    return join_path(directory, f"{prefix}-{uuid.uuid4().hex}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_entry_names(spark: SparkSession, path: str) -> set[str]:
    """Return a directory's entry names, a file's own name, or an empty set if `path` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {status.getPath().getName() for status in statuses}


def count_entries(spark: SparkSession, path: str) -> int:
    """Return the number of entries in a directory, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker or a line of counters."""
    write_bytes(spark, path, text.encode())


def publish(spark: SparkSession, draft: str, path: str) -> bool:
    """Atomically rename the staged file or directory `draft` to `path`. Return False if `path` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    return not fs.exists(hadoop_path) and fs.rename(
        _get_fs_and_path(spark, draft)[1], hadoop_path
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by `write_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_metadata(spark: SparkSession, path: str, note: dict) -> None:
    """Overwrite a small JSON metadata file. Two copies are written so that one stays intact if the writer crashes."""
    for target_path in (f"{path}.next", path):
        write_text(spark, target_path, json.dumps(note))


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by `write_metadata`, or return None if it does not exist."""
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        return json.loads(read_text(spark, f"{path}.next"))


def get_mtime_millis(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds, according to the file system's clock."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def set_mtimes_in_name_order(spark: SparkSession, pattern: str) -> None:
    """Assign ascending modification times to matching files in name order, since streams read the oldest files first."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = sorted(
        fs.globStatus(hadoop_path), key=lambda status: status.getPath().getName()
    )
    latest_mtime = max((status.getModificationTime() for status in statuses), default=0)
    for index, status in enumerate(statuses):
        fs.setTimes(status.getPath(), latest_mtime + index, -1)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    On a cluster, it must be set in `spark.checkpoint.dir`. Only local mode, which runs on one
    machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique directory under the shared directory, deleted when its `scratch_scope` or the application exits."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    path = make_unique_path(scope_dir or get_shared_dir(spark), f"tickloom-{purpose}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    if not scope_dir:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch directories created in a `with` block under a new parent directory that is deleted on exit."""
    sc = spark.sparkContext
    path = make_unique_path(get_shared_dir(spark), "tickloom-scope")
    outer_scope_dir = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope_dir)
        fs.delete(hadoop_path, True)
