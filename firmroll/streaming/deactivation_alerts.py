"""Establishment deactivation alerts, with corrections for late-arriving versions.

A late version can fall anywhere in an establishment's history, so the status of every version is
retained. Each batch recomputes alerts only for the establishments it contains and appends the
differences to a changelog: a ``change`` of 1 raises an alert and -1 retracts it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmroll.functions.measures import is_active
from firmroll.operators.changes import filter_valid_updates
from firmroll.operators.sieve import bloom_filter_candidates
from firmroll.operators.skew import HotKeys
from firmroll.operators.windows import Windows
from firmroll.plans.inputs import get_extract_fingerprint, raw_rows
from firmroll.schema import IDENTIFIER, STATUS, VERSION_COLUMNS
from firmroll.sources.snapshots import Snapshot
from firmroll.sources.storage import output_path
from firmroll.sources.tables import stream_table
from firmroll.streaming.batches import apply_batches

_VERSIONS, _ALERT_LOG = "versions", "alert_log"
_ALERT_COLUMNS = ("update_id", *IDENTIFIER, "extracted_at", "uf", STATUS)


def stream_deactivation_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each update that deactivates an active establishment."""
    folder = output_path(spark, output_dir, "deactivation_alerts")
    updates_df = stream_table(spark, tables_dir, "establishment_updates")
    fingerprint = get_extract_fingerprint(spark, tables_dir)
    start(
        raw_rows(spark, tables_dir), updates_df, folder, origin=fingerprint
    ).awaitTermination()
    return read(spark, folder)


def start(
    base: DataFrame,
    updates_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    origin: str | None = None,
) -> StreamingQuery:
    """Load the active establishments from ``base`` on the first run, then stream ``updates_df``.

    Restarting with a different ``origin`` raises ``ExtractChangedError``.
    """
    versions = (
        filter_valid_updates(updates_df)
        .filter(F.col(STATUS).isNotNull())
        .select(*_ALERT_COLUMNS)
    )
    tables = Snapshot(base.sparkSession, folder)
    tables.require_origin(origin)
    if _VERSIONS not in tables:
        # Nulls sort first, which orders the base rows before all updates.
        null_version = {
            name: F.lit(None).cast(versions.schema[name].dataType)
            for name in VERSION_COLUMNS
        }
        active_df = (
            filter_valid_updates(base)
            .filter(is_active())
            .withColumns(null_version)
            .select(*_ALERT_COLUMNS)
        )
        tables.replace(_VERSIONS, active_df.distinct(), IDENTIFIER)
        tables.declare(
            _ALERT_LOG,
            _net_changes(active_df.withColumn("change", F.lit(1))).schema,
            IDENTIFIER,
        )
        tables.commit()
    return apply_batches(versions, tables, _update_alerts, trigger_interval)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current alerts, excluding retracted ones."""
    return _net_changes(read_log(spark, folder)).drop("change")


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full changelog of raised and retracted alerts."""
    return Snapshot(spark, folder).read(_ALERT_LOG)


def _update_alerts(tables: Snapshot, batch: DataFrame) -> None:
    batch_keys_df = tables.append(_VERSIONS, batch).select(*IDENTIFIER).distinct()
    key = F.struct(*IDENTIFIER)
    versions, alert_log_df = (
        bloom_filter_candidates(
            tables.read_around(table, batch_keys_df), key, batch_keys_df.select(key)
        )
        for table in (_VERSIONS, _ALERT_LOG)
    )
    hot_keys = HotKeys(versions, IDENTIFIER, tables.row_count(_VERSIONS))
    alerts_df = hot_keys.per_key(
        hot_keys.join(versions, batch_keys_df, "left_semi"), _find_deactivations
    )
    logged_df = hot_keys.join(alert_log_df, batch_keys_df, "left_semi")
    reversals_df = logged_df.withColumn("change", -F.col("change"))
    tables.append(
        _ALERT_LOG,
        _net_changes(
            alerts_df.withColumn("change", F.lit(1)).unionByName(reversals_df)
        ),
    )


def _find_deactivations(versions: DataFrame, windows: Windows) -> DataFrame:
    lagged_df = windows.look_back(
        versions.distinct(),
        VERSION_COLUMNS,
        1,
        lambda window: {"was_active": F.lag(is_active()).over(window)},
    )
    return lagged_df.filter(F.col("was_active") & ~is_active()).drop("was_active")


def _net_changes(changes_df: DataFrame) -> DataFrame:
    net_df = changes_df.groupBy(*_ALERT_COLUMNS).agg(F.sum("change").alias("change"))
    return net_df.filter(F.col("change") != 0)
