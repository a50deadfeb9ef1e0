"""A stored gold layer that supports incremental upserts without a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmroll.operators import layers, sieve
from firmroll.operators.changes import filter_valid_updates, get_latest_records
from firmroll.operators.skew import HotKeys
from firmroll.schema import COLUMNS, IDENTIFIER, VERSION_COLUMNS
from firmroll.sources.snapshots import Snapshot

# Compaction is forced once the ratio of change rows to base rows exceeds this threshold. This
# limits write amplification to a few rewrites per row on average, however small the merges are.
COMPACTION_RATIO = 0.1

_BASE, _CHANGES = "base", "changes"


class MergedGold:
    """A merge-on-read gold layer made of a large base table and an append-only change log.

    A merge writes only the changed records. Until compaction, reads replace the old versions with
    the new ones, using a Bloom filter to keep unchanged rows out of the join's shuffle. Writes are
    not visible to other readers until the caller commits ``tables``.
    """

    def __init__(self, tables: Snapshot, as_of: date):
        self.tables, self.as_of = tables, as_of

    def load(self, raw_df: DataFrame) -> DataFrame:
        """Run a full load from an extract and return the stored gold rows."""
        unversioned_df = raw_df.withColumns(dict.fromkeys(VERSION_COLUMNS, F.lit(None)))
        return self._set_base(self._as_gold(unversioned_df))

    def merge(
        self, updates_df: DataFrame, versions_df: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the latest update per identifier, unless the same or a newer version is stored.

        Returns the appended rows. If the stored versions of these identifiers are already known,
        pass them as ``versions_df`` to skip the lookup.
        """
        if versions_df is None:
            compacted_df = self.tables.read(_BASE).filter(
                F.col("update_id").isNotNull()
            )
            versions_df = self.tables.read(_CHANGES).unionByName(compacted_df)
        stored_df = versions_df.select(
            *(F.col(key_col).alias(f"stored_{key_col}") for key_col in IDENTIFIER),
            F.struct(*VERSION_COLUMNS).alias("stored_version"),
        )
        is_stale = [
            *(F.col(key_col) == F.col(f"stored_{key_col}") for key_col in IDENTIFIER),
            F.struct(*VERSION_COLUMNS) <= F.col("stored_version"),
        ]
        upserts_df = get_latest_records(filter_valid_updates(updates_df)).join(
            stored_df, is_stale, "left_anti"
        )
        appended_df = self.tables.append(_CHANGES, self._as_gold(upserts_df))
        if (
            self.tables.row_count(_CHANGES)
            > self.tables.row_count(_BASE) * COMPACTION_RATIO
        ):
            self.fold()
        return appended_df

    def fold(self) -> None:
        """Compact any pending changes into the base table, so that reads are a plain scan."""
        if self.tables.row_count(_CHANGES):
            self._set_base(self._current())

    def read(self) -> DataFrame:
        """Return the current gold rows with their ``update_id``, which is null for extract rows."""
        df = layers.with_age(self._current(), self.as_of)
        return df.select(
            *(name for name in df.columns if name not in VERSION_COLUMNS), "update_id"
        )

    def _current(self) -> DataFrame:
        base_df = self.tables.read(_BASE)
        changes_df = self.tables.read(_CHANGES)
        if not self.tables.row_count(_CHANGES):
            return base_df
        join_key = F.struct(*IDENTIFIER)
        hot_keys = HotKeys(base_df, IDENTIFIER, self.tables.row_count(_BASE))
        candidates_df = sieve.bloom_filter_candidates(
            base_df, join_key, changes_df.select(join_key)
        )
        unchanged_df = sieve.bloom_filter_misses(
            base_df, join_key, changes_df.select(join_key)
        ).unionByName(
            hot_keys.join(candidates_df, changes_df.select(*IDENTIFIER), "left_anti")
        )
        # A single merge writes only one version per record, so it needs no deduplication.
        latest_df = (
            changes_df
            if self.tables.is_one_write(_CHANGES)
            else get_latest_records(changes_df)
        )
        return unchanged_df.unionByName(latest_df)

    def _as_gold(self, raw_df: DataFrame) -> DataFrame:
        version_cols = F.col("extracted_at").cast("timestamp_ntz"), F.col(
            "update_id"
        ).cast("bigint")
        return layers.gold(raw_df.select(*COLUMNS, *version_cols), self.as_of)

    def _set_base(self, gold_df: DataFrame) -> DataFrame:
        self.tables.declare(_CHANGES, gold_df.schema)
        return self.tables.replace(_BASE, gold_df)
