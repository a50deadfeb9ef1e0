"""Lossless CSV reading and writing for reports and exports, in UTF-8 with a header row."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are doubled, whitespace is preserved, null is an empty field and the empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Values may contain line breaks, so files are not splittable and their size must be capped.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV folder at ``path`` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.options(**_CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def write_report(df: DataFrame, path: str, *sort_cols: Column | str) -> DataFrame:
    """Write a small aggregate as a single CSV file sorted by ``sort_cols``."""
    return write_csv(df.repartition(1).sortWithinPartitions(*sort_cols), path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV folder written by ``write_csv``."""
    # With the default nullValue, the reader would also convert "" to null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", nullValue=uuid4().hex
    )
    return reader.csv(path)
