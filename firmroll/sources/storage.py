"""Utilities for directories and small marker files on the Spark cluster's file system."""

import tempfile
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may go without; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmroll-"))
    return sc.getCheckpointDir()


def output_path(spark: SparkSession, output_dir: str | None, *names: str) -> str:
    """Return a job's output path under ``output_dir``, defaulting to a new shared directory."""
    return join(output_dir or _unique_path(spark, "output"), *names)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new temporary path in the shared directory, deleted when the application exits."""
    scratch_dir = _unique_path(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return join(scratch_dir, purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast only if it is small.
    """
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, resolved against the default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int | None:
    """Return the total size of all files at or under the path, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def row_group_sizes(spark: SparkSession, path: str) -> list[int]:
    """Read the row count of each row group from a Parquet file's footer."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    reader_cls = getattr(
        spark.sparkContext._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    )
    with closing(reader_cls.open(fs.getConf(), hadoop_path)) as reader:
        return [row_group.getRowCount() for row_group in reader.getRowGroups()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, non-hidden names in a small directory, or ``[]`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.getParent().suffix(f"/.{uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


class OwnedPaths:
    """Tracks the files and directories a writer creates, so that it only deletes its own."""

    def __init__(self, spark: SparkSession):
        self._spark, self._last_needed = spark, {}

    def claim(self, path: str, version: int) -> str:
        """Register a path that is about to be written for ``version``. It must not exist yet."""
        if exists(self._spark, path):
            raise FileExistsError(path)
        self._last_needed[path] = version
        return path

    def expire(
        self, version: int, active_paths: set[str], retained_versions: int
    ) -> None:
        """Delete registered paths that have been unused for ``retained_versions`` versions."""
        self._last_needed |= dict.fromkeys(
            active_paths & self._last_needed.keys(), version
        )
        for path, last_used_version in list(self._last_needed.items()):
            if last_used_version <= version - retained_versions:
                fs, hadoop_path = _get_fs_and_path(self._spark, path)
                fs.delete(hadoop_path, True)
                del self._last_needed[path]


def _unique_path(spark: SparkSession, kind: str) -> str:
    return join(shared_folder(spark), f"firmroll-{kind}-{uuid4().hex}")


def _get_fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
