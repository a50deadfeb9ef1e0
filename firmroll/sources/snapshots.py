"""Parquet tables with atomic multi-table commits.

A transaction writes new Parquet directories, then a small commit file listing the directories of
every table. Readers use the latest commit file, so a transaction that fails before committing is
never visible and the previous snapshot remains readable.
"""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmroll.sources import storage
from firmroll.sources.layout import rebalance_for_write
from firmroll.sources.parquet import write_layer

# Once a table has this many data directories, the next append compacts the smaller half into one.
MOST_FOLDERS = 32

# A writer deletes its own files once they have been unreferenced for this many of its commits.
# The retention period gives in-flight readers time to finish.
KEPT_COMMITS = 10

# Keyed tables are hashed into this many buckets and stored sorted by bucket.
_BUCKETS, _BUCKET = 1 << 14, "_bucket"

_COMMITS = "commits"


class ExtractChangedError(RuntimeError):
    """Raised when the stored tables were built from a base extract other than the current one."""


class Snapshot:
    """The latest committed tables in ``folder``, plus this instance's uncommitted changes.

    Supports concurrent readers but only one writer at a time. ``batch_id`` is the last micro-batch
    applied to the tables, or -1 if there is none. ``origin`` identifies the extract used for the
    initial load and is stored in each commit.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        commits = storage.list_names(spark, self._path(_COMMITS))
        manifest = {"number": 0, "batch_id": -1, "tables": {}}
        if commits:
            manifest = json.loads(
                storage.read_text(spark, self._path(_COMMITS, commits[-1]))
            )
        self.number: int = manifest["number"]
        self.batch_id: int = manifest["batch_id"]
        self.origin: str | None = manifest.get("origin")
        self._tables: dict[str, dict] = manifest["tables"]
        self._own = storage.OwnedPaths(spark)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """Read the table's current rows. Later changes do not affect the returned DataFrame."""
        return self._scan(table, list(self._tables[table]["folders"])).drop(_BUCKET)

    def read_around(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the buckets of a keyed table that the keys in ``keys_df`` hash to.

        Parquet statistics let the scan skip other buckets, so a small lookup reads few pages.
        Returns the whole table if the bucket filter would not be selective.
        """
        metadata = self._tables[table]
        buckets = keys_df.select(_bucket(metadata["keys"])).distinct().collect()
        in_list = ", ".join(["-1", *(str(bucket_id) for (bucket_id,) in buckets)])
        df = self._scan(table, list(metadata["folders"]))
        is_selective = len(buckets) < _BUCKETS // 4
        return (df.filter(f"{_BUCKET} IN ({in_list})") if is_selective else df).drop(
            _BUCKET
        )

    def row_count(self, table: str) -> int:
        """Return the table's row count from metadata, without a scan."""
        return sum(self._tables[table]["folders"].values())

    def is_one_write(self, table: str) -> bool:
        """Return whether all of the table's rows come from a single write."""
        return len(self._tables[table]["folders"]) <= 1

    def require_origin(self, origin: str | None) -> None:
        """Record the base extract, raising if existing tables were built from a different one."""
        if self._tables and origin != self.origin:
            raise ExtractChangedError(
                f"{self.folder} rests on an earlier extract; use a new folder."
            )
        self.origin = origin

    def declare(
        self, table: str, schema: StructType | str, keys: Sequence[str] = ()
    ) -> None:
        """Create or reset the table as empty. ``keys`` are the bucket keys for ``read_around``."""
        schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
        self._tables[table] = {"schema": schema_ddl, "keys": list(keys), "folders": {}}

    def replace(
        self, table: str, rows: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and read them back."""
        self.declare(table, rows.schema, keys)
        return self._add_folder(table, self._regrouped(table, rows) if keys else rows)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and read back only the appended rows."""
        folders = self._tables[table]["folders"]
        if len(folders) >= MOST_FOLDERS:
            folders_to_compact = sorted(folders, key=folders.get)[: MOST_FOLDERS // 2]
            merged_df = self._scan(table, folders_to_compact).drop(_BUCKET)
            self._add_folder(table, self._regrouped(table, merged_df))
            for name in folders_to_compact:
                del folders[name]
        return self._add_folder(table, rows)

    def commit(self, batch_id: int | None = None) -> None:
        """Atomically publish all changes made since the last commit."""
        version = self.number + 1
        batch_id = self.batch_id if batch_id is None else batch_id
        manifest = dict(
            number=version, batch_id=batch_id, origin=self.origin, tables=self._tables
        )
        commit_path = self._own.claim(
            self._path(_COMMITS, f"{version:012d}.json"), version
        )
        storage.create_text(self.spark, commit_path, json.dumps(manifest))
        self.number, self.batch_id = version, batch_id
        self._own.expire(version, self._used_folders(), KEPT_COMMITS)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by earlier writers or failed writes, for a retention job."""
        existing_paths = (
            self._path(table, name)
            for table in self._tables
            for name in storage.list_names(self.spark, self._path(table))
        )
        return sorted(set(existing_paths) - self._used_folders())

    def _used_folders(self) -> set[str]:
        entries = self._tables.items()
        return {
            self._path(table, name)
            for table, entry in entries
            for name in entry["folders"]
        }

    def _regrouped(self, table: str, rows: DataFrame) -> DataFrame:
        """Repartition for full-size files. Keyed tables use bucket ranges and split hot buckets."""
        if keys := self._tables[table].get("keys"):
            return rows.repartitionByRange(_bucket(keys), F.hash(*rows.columns))
        return rebalance_for_write(rows)

    def _add_folder(self, table: str, rows: DataFrame) -> DataFrame:
        if keys := self._tables[table].get("keys"):
            rows = rows.withColumn(_BUCKET, _bucket(keys)).sortWithinPartitions(_BUCKET)
        name = f"{self.number + 1:012d}-{uuid4().hex}"
        result = write_layer(
            rows, self._own.claim(self._path(table, name), self.number + 1)
        )
        if result.row_count:
            self._tables[table]["folders"][name] = result.row_count
        return result.rows.drop(_BUCKET)

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self._tables[table]['schema']}, {_BUCKET} int"
        )
        df = reader.parquet(*(self._path(table, name) for name in folders))
        # An always-false filter lets the optimizer eliminate joins with an empty table.
        return df if folders else df.filter("false")

    def _path(self, *names: str) -> str:
        return storage.join(self.folder, *names)


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS)).cast("int")
