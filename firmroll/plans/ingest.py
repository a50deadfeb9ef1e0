"""Jobs that ingest archives and bronze files and report on their data quality issues."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.functions.delimited import COMMA, SEMICOLON
from firmroll.operators import inference, records
from firmroll.plans import stages
from firmroll.plans.inputs import (
    archive_rows,
    get_bronze_locations,
    has_csv_files,
    line_rows,
    read_unnumbered_lines,
)
from firmroll.sources import archives, bronze
from firmroll.sources.layout import rebalance_for_write
from firmroll.sources.parquet import write_layer
from firmroll.sources.storage import output_path
from firmroll.sources.task_files import list_files


def extract_archives(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the landed ZIP archives into the bronze folder and return a manifest.

    A corrupt archive yields no files and is listed once as ``broken``. The remaining archives
    are still extracted.
    """
    archives_df = archive_rows(spark, tables_dir)
    manifest = archives.unpack(
        archives_df, output_path(spark, output_dir, stages.BRONZE)
    )
    return manifest.rows.drop("file_name", "error")


def bronze_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the bronze files with their sizes and flag unexpected CSV layouts before loading."""
    listings = [
        list_files(spark, folder)
        for folder in get_bronze_locations(spark, tables_dir)[0]
    ]
    files_df = reduce(DataFrame.union, listings) if listings else None
    return records.build_file_inventory(line_rows(spark, tables_dir), files_df)


def bronze_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile record counts from bronze to gold per CSV file, to trace dropped records."""
    return records.build_load_audit(read_unnumbered_lines(spark, tables_dir))


def ingest_raw_layer(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the headerless Latin-1 CSV files into the raw layer as 30 string columns.

    Raises ``NoBronzeFile`` and leaves the layer unchanged if there are no CSV files.
    """
    if not has_csv_files(spark, tables_dir):
        raise bronze.NoBronzeFile(
            f"No bronze file of {tables_dir} ends in {COMMA.suffix}."
        )
    lines_df = read_unnumbered_lines(spark, tables_dir)
    return stages.write_raw(lines_df, output_path(spark, output_dir, stages.RAW)).rows


def ingest_semicolon_files(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load semicolon-delimited files with doubled quotes and multiline fields into a raw layer."""
    lines_df = line_rows(spark, tables_dir)
    path = output_path(spark, output_dir, f"{stages.RAW}_semicolon")
    return stages.write_raw(lines_df, path, SEMICOLON, keep=("file_name",)).rows


def quarantine_malformed_lines(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine CSV lines that a load would pad or truncate, with their file and line number."""
    malformed_df = rebalance_for_write(
        records.find_malformed_lines(line_rows(spark, tables_dir))
    )
    return write_layer(
        malformed_df, output_path(spark, output_dir, "quarantine", "lines")
    ).rows


def infer_bronze_types(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bronze with inferred column types and report which columns lose leading zeros.

    Only lines with exactly 30 fields are used, since the others may have misaligned fields.
    """
    parsed_df = records.parse(read_unnumbered_lines(spark, tables_dir))
    well_formed_df = parsed_df.filter(~F.col("malformed")).drop("malformed")
    folder = output_path(spark, output_dir)
    types_df = write_layer(
        inference.infer_types(well_formed_df), f"{folder}/bronze_types"
    ).rows
    write_layer(
        inference.apply_types(well_formed_df, types_df), f"{folder}/bronze_typed"
    )
    return types_df.drop("type_name")
