"""Apply streaming micro-batches to stored tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firmroll.session import apply_default_settings, get_shuffle_partitions
from firmroll.sources import storage
from firmroll.sources.snapshots import Snapshot

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A self-terminating query must not leak open state stores and their native threads.
_UNLOAD_STORE_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def checkpointed_writer(
    stream_df: DataFrame, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``folder``.

    The query polls for new files at ``trigger_interval``, such as "5 minutes". If that is None,
    it processes the available files and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.trigger(**trigger)
    return writer.option("checkpointLocation", storage.join(folder, "checkpoint"))


def apply_batches(
    stream_df: DataFrame,
    tables: Snapshot,
    process_batch: Callable[[Snapshot, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and commit ``tables`` with the batch ID.

    Spark replays the last batch if the query stopped before checkpointing it as complete. The
    committed batch ID identifies a batch that was already applied, making replays idempotent.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == tables.batch_id + 1:
            process_batch(tables, batch_df)
            tables.commit(batch_id)
        elif batch_id == tables.batch_id:
            # A replayed batch must still be consumed so that Spark commits its state stores.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The checkpoint in {tables.folder} does not belong to its tables."
            )

    # A query copies the session config when it starts, so the settings can be unset afterwards.
    applied_keys = apply_default_settings(
        stream_df.sparkSession,
        _STATE_STORE_SETTINGS | ({} if trigger_interval else _UNLOAD_STORE_SETTINGS),
    )
    try:
        writer = checkpointed_writer(
            stream_df, tables.folder, trigger_interval
        ).outputMode("update")
        return writer.foreachBatch(apply_once).start()
    finally:
        for key in applied_keys:
            stream_df.sparkSession.conf.unset(key)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream without a watermark, emitting each row in the batch it first appears in.

    To avoid skew, rows are first deduplicated with a salt derived from the input partition ID, so
    a heavily duplicated row reaches the final deduplication task at most once per salt value.
    """
    salt = F.spark_partition_id() % get_shuffle_partitions(stream_df.sparkSession)
    return (
        stream_df.withColumn("_lane", salt)
        .dropDuplicates()
        .drop("_lane")
        .dropDuplicates()
    )
