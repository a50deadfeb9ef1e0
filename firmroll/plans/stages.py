"""Stages of the daily job. Each overwrites one output and reports what it wrote.

Stages take DataFrames and paths, so any scheduler can run them; ``daily`` runs them in order.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.functions.delimited import COMMA, Dialect
from firmroll.functions.measures import total
from firmroll.operators import kpis, layers, profile, records
from firmroll.sources.csv_files import write_report
from firmroll.sources.parquet import Written, write_layer

log = logging.getLogger(__name__)

# Layer names, used for both folders and published tables.
BRONZE = "bronze"
RAW = "silver_raw"
CLEAN = "silver_clean"
GOLD = "gold"
TABLES = (BRONZE, RAW, CLEAN, GOLD)

# Output folders for the daily job's layers, journal and reports.
LAYERS = "layers"
JOURNAL = "journal"
PROFILE = "gold_profile"
INVALID_OPENING_DATES = "unreadable_openings"
SUMMARY = "estatisticas_resumo.csv"
STATE_COUNTS = "estatisticas_empresas_por_uf.csv"
RUN_LOG = "monitoramento_log.csv"


@dataclass(frozen=True)
class DateValidationResult:
    """Result of a strict write: the invalid date report, plus gold if validation passed."""

    report: DataFrame
    gold: Written | None

    @property
    def passed(self) -> bool:
        return self.gold is not None


def write_raw(
    lines: DataFrame, path: str, dialect: Dialect = COMMA, keep: tuple[str, ...] = ()
) -> Written:
    """Parse the dialect's files into the raw layer, counting ``malformed`` records."""
    parsed_df = records.parse(lines, dialect, keep)
    raw = write_layer(
        parsed_df, path, omit=("malformed",), malformed=F.count_if("malformed")
    )
    if malformed_count := raw.counts["malformed"]:
        log.warning(
            "Of %d rows in %s, %d were padded or cut.",
            raw.row_count,
            path,
            malformed_count,
        )
    return raw


def write_clean(raw_df: DataFrame, path: str) -> Written:
    """Drop invalid rows, fill nulls with defaults and write the clean layer."""
    return write_layer(layers.clean(raw_df), path)


def write_gold(clean_df: DataFrame, path: str, as_of: date) -> Written:
    """Enrich clean rows into gold, counting invalid opening dates as ``unreadable_openings``."""
    invalid_count = F.count_if(layers.has_invalid_opening_date())
    gold = write_layer(
        layers.enrich(clean_df, as_of), path, unreadable_openings=invalid_count
    )
    if count := gold.counts["unreadable_openings"]:
        log.warning(
            "Of %d rows in %s, %d have an unreadable opening.",
            gold.row_count,
            path,
            count,
        )
    return gold


def write_gold_strictly(
    clean_df: DataFrame, path: str, report_path: str, as_of: date
) -> DateValidationResult:
    """Write gold only if every provided opening date is valid; otherwise leave ``path`` as is."""
    invalid_dates = layers.unreadable_openings(layers.enrich(clean_df, as_of))
    report = write_layer(invalid_dates, report_path, offending_rows=total("row_count"))
    if report.row_count:
        log.warning(
            "Gold was not written: %d rows have an unreadable opening date; see %s.",
            report.counts["offending_rows"],
            report_path,
        )
        return DateValidationResult(report.rows, None)
    return DateValidationResult(report.rows, write_gold(clean_df, path, as_of))


def write_profile(gold: DataFrame, path: str) -> Written:
    """Write the column profile, reporting the input row count as ``profiled_rows``."""
    return write_layer(
        profile.table_profile(gold), path, profiled_rows=F.max("total_rows")
    )


def write_summary(gold: DataFrame, path: str) -> DataFrame:
    """Write the key/value summary as a single CSV file."""
    return write_report(kpis.summary(gold), path, kpis.summary_order())


def write_state_counts(gold: DataFrame, path: str) -> DataFrame:
    """Write row counts per state as a single CSV file, in descending order of count."""
    counts = kpis.state_counts(gold).toDF("UF", "count")
    return write_report(counts, path, *kpis.state_order()).toDF("uf", "count")
