"""Readers for the job inputs in ``tables_dir``.

Each input is a Parquet table. If a table is missing, its reader falls back to source files or to the
daily job's output, so jobs can also run against a landing folder or a run's output directory.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.delimited import COMMA
from firmroll.operators import layers
from firmroll.plans import journal, stages
from firmroll.schema import REPORT_DAY
from firmroll.sources import archives, bronze, storage
from firmroll.sources.layout import repartition_for_parallelism
from firmroll.sources.tables import read_table, stream_table, table_path

# Maps each table to the folder that is read when the table is missing.
_FALLBACK_FOLDERS = {
    "landed_archives": "zip",
    "bronze_lines": stages.BRONZE,
    "stage_runs": stages.JOURNAL,
}


def discover_input_sources(spark: SparkSession, tables_dir: str) -> journal.Delivery:
    """Locate the bronze files and archives available for the daily job to load."""
    return journal.Delivery(
        csv_dir=_find_fallback_folder(spark, tables_dir, "bronze_lines"),
        lines_table=_table(spark, tables_dir, "bronze_lines"),
        zip_dir=_find_fallback_folder(spark, tables_dir, "landed_archives"),
        archives_table=_table(spark, tables_dir, "landed_archives"),
    )


def read_input_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an input table by name, using its fallback source if the table is missing."""
    readers = {
        "bronze_lines": line_rows,
        "establishments": raw_rows,
        "landed_archives": archive_rows,
        "stage_runs": attempt_rows,
    }
    if name in readers:
        return readers[name](spark, tables_dir)
    return read_table(spark, tables_dir, name)


def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the landed archives."""
    if folder := _find_fallback_folder(spark, tables_dir, "landed_archives"):
        return archives.list_archives(spark, folder)
    return read_table(spark, tables_dir, "landed_archives")


def get_bronze_locations(
    spark: SparkSession, tables_dir: str
) -> tuple[list[str], str | None]:
    """Return the bronze folders and the path of the lines table.

    For a run's output directory, these are the locations used by the latest load.
    """
    if table := _table(spark, tables_dir, "bronze_lines"):
        return [], table
    for run in journal.iter_runs(spark, storage.join(tables_dir, stages.JOURNAL)):
        if run.bronze_folders() or run.delivery.lines_table:
            return run.bronze_folders(), run.delivery.lines_table
    if folder := _find_fallback_folder(spark, tables_dir, "bronze_lines"):
        return [folder], None
    raise bronze.NoBronzeFile(
        f"{tables_dir} has neither bronze files nor a table of their lines."
    )


def has_csv_files(spark: SparkSession, tables_dir: str) -> bool:
    """Return whether bronze contains any CSV files, including empty ones."""
    try:
        folders, table = get_bronze_locations(spark, tables_dir)
    except bronze.NoBronzeFile:
        return False
    if any(
        bronze.Folder.listed(spark, folder, COMMA.suffix).file_count
        for folder in folders
    ):
        return True
    return bool(table) and bronze.has_files(
        _read_line_table(spark, table), COMMA.suffix
    )


def line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the bronze lines with their line numbers."""
    folders, table = get_bronze_locations(spark, tables_dir)
    dfs = [bronze.Folder.listed(spark, folder).numbered_lines() for folder in folders]
    if table:
        dfs.append(_read_line_table(spark, table))
    return reduce(DataFrame.union, dfs)


def read_unnumbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the bronze lines, partitioned for parallel parsing.

    Line numbers are omitted because computing them for a folder requires a shuffle.
    """
    folders, table = get_bronze_locations(spark, tables_dir)
    dfs = [bronze.Folder.listed(spark, folder).lines() for folder in folders]
    if table:
        dfs.append(
            repartition_for_parallelism(_read_line_table(spark, table).drop("line_no"))
        )
    return reduce(DataFrame.union, dfs)


def line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bronze lines with their line numbers as files arrive."""
    table_args = (spark, tables_dir, "bronze_lines")
    if not (folder := _find_fallback_folder(*table_args)):
        return repartition_for_parallelism(
            stream_table(*table_args), read_table(*table_args)
        )
    if storage.exists(spark, storage.join(tables_dir, stages.JOURNAL)):
        raise bronze.NoBronzeFile(
            f"{tables_dir} is a run's output; no files land there."
        )
    return bronze.Folder.listed(spark, folder, COMMA.suffix).line_stream()


def layer_path(spark: SparkSession, folder: str, layer: str) -> str:
    """Return a layer's path in the latest published run, or directly under ``folder`` if none."""
    runs = journal.iter_runs(spark, storage.join(folder, stages.JOURNAL))
    published_run = next((run for run in runs if run.is_published), None)
    return (
        published_run.layer_path(folder, layer)
        if published_run
        else storage.join(folder, layer)
    )


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the base extract without transformations."""
    return spark.read.parquet(_base_extract_path(spark, tables_dir))


def get_extract_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """Return a hash of the names, sizes and modification times of the base extract's files."""
    files_df = spark.read.load(_base_extract_path(spark, tables_dir), "binaryFile")
    file_hash = F.xxhash64(
        F.substring_index("path", "/", -1), "length", "modificationTime"
    )
    return files_df.agg(F.hex(F.coalesce(F.bit_xor(file_hash), F.lit(0)))).first()[0]


def read_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the base extract rows that pass the cleaning filter, preserving their raw values."""
    return layers.filter_valid_rows(raw_rows(spark, tables_dir))


def compute_gold_rows(
    spark: SparkSession, tables_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Clean and enrich the base extract lazily, so unused columns are pruned."""
    return layers.gold(raw_rows(spark, tables_dir), as_of)


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the records delivered after the base extract."""
    return read_table(spark, tables_dir, "establishment_updates")


def attempt_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the metrics for the daily job's stage attempts."""
    if folder := _find_fallback_folder(spark, tables_dir, "stage_runs"):
        return journal.read_attempt_metrics(spark, folder)
    return read_table(spark, tables_dir, "stage_runs")


def stream_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream stage attempt metrics as they are logged."""
    if folder := _find_fallback_folder(spark, tables_dir, "stage_runs"):
        return journal.stream_attempt_metrics(spark, folder)
    return stream_table(spark, tables_dir, "stage_runs")


def _read_line_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(bronze.LINE_SCHEMA).parquet(path)


def _base_extract_path(spark: SparkSession, tables_dir: str) -> str:
    if table := _table(spark, tables_dir, "establishments"):
        return table
    raw_path = layer_path(spark, tables_dir, stages.RAW)
    return (
        raw_path
        if storage.exists(spark, raw_path)
        else table_path(tables_dir, "establishments")
    )


def _table(spark: SparkSession, tables_dir: str, name: str) -> str | None:
    path = table_path(tables_dir, name)
    return path if storage.exists(spark, path) else None


def _find_fallback_folder(
    spark: SparkSession, tables_dir: str, table: str
) -> str | None:
    """Return the fallback folder, or None if ``table`` exists or the folder is missing."""
    folder = storage.join(tables_dir, _FALLBACK_FOLDERS[table])
    is_table_missing = not _table(spark, tables_dir, table)
    return folder if is_table_missing and storage.exists(spark, folder) else None
