"""Targets for publishing layers as named tables: the Spark catalog or a relational database."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmroll.functions.text import quoted
from firmroll.session import run_concurrently
from firmroll.sources import storage

DEFAULT_DATABASE = "registry"


class Target(ABC):
    """Base class for destinations that store named tables."""

    @abstractmethod
    def publish(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace each table."""

    @abstractmethod
    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a published table."""

    def description(self, spark: SparkSession) -> dict:
        """Return target metadata for the journal; must exclude connection URLs and credentials."""
        return {"kind": type(self).__name__}

    def publish_stored(self, spark: SparkSession, paths: Mapping[str, str]) -> None:
        """Publish layers that are already stored as Parquet."""
        self.publish(
            spark, {name: spark.read.parquet(path) for name, path in paths.items()}
        )

    def row_count(self, spark: SparkSession, name: str) -> int:
        """Return the row count of a published table."""
        return self.read(spark, name).count()


@dataclass(frozen=True)
class Catalog(Target):
    """Parquet tables in a database of the session's catalog, with their files in ``folder``.

    A stored layer is registered in place as an external table, so no data is moved. With
    ``copy_layers`` it is copied instead, giving the table its own files.
    """

    folder: str
    database: str = DEFAULT_DATABASE
    copy_layers: bool = False

    def description(self, spark: SparkSession) -> dict:
        settings = asdict(self) | {"folder": storage.qualified(spark, self.folder)}
        return {"kind": Catalog.__name__, "settings": settings}

    def publish(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        folder = self._create_database(spark)

        def save_table(name: str) -> None:
            writer = tables[name].write.format("parquet").mode("overwrite")
            writer.saveAsTable(self._table(name), path=storage.join(folder, name))

        run_concurrently(spark, (partial(save_table, name) for name in tables))

    def publish_stored(self, spark: SparkSession, paths: Mapping[str, str]) -> None:
        if self.copy_layers:
            super().publish_stored(spark, paths)
            return
        self._create_database(spark)

        def register_table(name: str) -> None:
            table = self._table(name)
            path = storage.qualified(spark, paths[name])
            exists = spark.catalog.tableExists(table)
            if exists and spark.table(table).dtypes == spark.read.parquet(path).dtypes:
                # Switch the location atomically so the table stays available to readers.
                spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_literal(path)}")
            else:
                spark.sql(f"DROP TABLE IF EXISTS {table}")
                spark.catalog.createTable(table, path, "parquet")

        run_concurrently(spark, (partial(register_table, name) for name in paths))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self._table(name))

    def _create_database(self, spark: SparkSession) -> str:
        folder = storage.qualified(spark, self.folder)
        database = quoted(self.database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(folder)}"
        )
        return folder

    def _table(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"


@dataclass(frozen=True)
class Jdbc(Target):
    """Tables in a relational database, written by executors over up to ``connections`` sessions.

    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC source. Each task
    writes in one transaction, but a task lost just after committing is retried, duplicating rows.
    Source and target row counts are therefore reconciled, and a mismatch fails the load.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def publish(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        write_options = {"numPartitions": str(self.connections), "batchsize": "10000"}
        for name, df in tables.items():
            df.write.jdbc(
                self.url, name, "overwrite", {**write_options, **self.options}
            )
            actual_count = self.row_count(spark, name)
            expected_count = df.count()
            if actual_count != expected_count:
                raise RuntimeError(
                    f"Table {name} holds {actual_count} rows instead of {expected_count}."
                )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.jdbc(self.url, name, properties=dict(self.options))

    def row_count(self, spark: SparkSession, name: str) -> int:
        """Return the row count, pushed down to the database to avoid transferring rows."""
        return int(
            self.read(spark, f"(SELECT COUNT(*) AS n FROM {name}) counted").first()[0]
        )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
