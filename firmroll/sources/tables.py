"""Readers for input tables, each a ``<name>.parquet`` file or directory under a common root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from firmroll.sources import storage

# Process a backlog in micro-batches of this size, so an interruption loses at most one batch's work.
DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 * 1024**3)}

# By default, the file source skips files more than a week older than the newest one it has seen.
_NO_AGE_LIMIT = {"maxFileAge": "36500d"}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return storage.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, **batch_limit: str
) -> DataFrame:
    """Read an input table as a stream of its existing files, followed by newly added ones.

    ``batch_limit`` is the file source's ``maxFilesPerTrigger`` or ``maxBytesPerTrigger``.
    """
    path = table_path(tables_dir, name)
    if not storage.is_folder(spark, path):
        # The file source only accepts directories and globs, so match the single file with a glob.
        path = table_path(tables_dir, f"{{{name}}}")
    schema = read_table(spark, tables_dir, name).schema
    return file_stream_reader(spark, schema, **batch_limit).parquet(path)


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, **batch_limit: str
) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size and no file age limit."""
    limits = batch_limit or DEFAULT_BATCH_LIMIT
    return spark.readStream.schema(schema).options(**_NO_AGE_LIMIT, **limits)
