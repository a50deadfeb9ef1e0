"""Test publishing layers as named tables and profiling the written output."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from firmroll.plans import layers
from firmroll.sources.bronze import has_files
from firmroll.sources.databases import Catalog, Jdbc
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.tables import create_input_df, record, write_tables

# The URL and password are placeholders; these tests never open a connection.
JDBC_TARGET = Jdbc(
    "jdbc:postgresql://db.example/registry", {"password": "made-up"}, connections=4
)


@pytest.fixture
def jdbc_tables(spark, monkeypatch):
    """Mock Spark's JDBC reader and writer, capturing written DataFrames by table name."""
    tables = {}

    def mock_write(writer, url, table, mode, properties):
        assert (url, mode) == (JDBC_TARGET.url, "overwrite")
        assert (
            properties.items() >= {"password": "made-up", "numPartitions": "4"}.items()
        )
        tables[table] = writer._df

    def mock_read(reader, url, table, properties):
        if table in tables:
            return tables[table]
        (name,) = (name for name in tables if f"FROM {name})" in table)
        return spark.sql(
            f"SELECT * FROM {table.replace(name, '{rows}')}", rows=tables[name]
        )

    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_write)
    monkeypatch.setattr(DataFrameReader, "jdbc", mock_read)
    return tables


def test_republishing_overwrites_tables(spark, odd_tables, tmp_path):
    target = Catalog(str(tmp_path / "it's here"), "again")
    layers.publish_layer_tables(spark, odd_tables, target=target)
    single_row_dir = write_tables(tmp_path / "fewer", establishments=[record(7)])
    published_df = layers.publish_layer_tables(spark, single_row_dir, target=target)
    expected = [("gold", 1), ("silver_clean", 1), ("silver_raw", 1)]
    assert collect_sorted_values(published_df, "table_name", "row_count") == expected
    assert collect_sorted_values(spark.table("again.gold"), "cnpj_basico", "ativo") == [
        ("00000007", True)
    ]


def test_has_files_stops_at_first_matching_partition(spark):
    file_name_col = F.when(F.col("id") == 0, "a.csv").otherwise(
        F.raise_error("A later split was read.")
    )
    assert has_files(
        spark.range(8, numPartitions=8).select(file_name_col.alias("file_name")), ".csv"
    )


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        ([], False),
        ([None, "", "a.CSV", "a.csv.tmp"], False),
        ([None, *["a.txt"] * 30, "z.csv", "z.csv"], True),
    ],
)
def test_has_files_matches_exact_suffix_in_any_partition(spark, names, expected):
    lines_df = spark.createDataFrame([(name,) for name in names], "file_name string")
    assert has_files(lines_df, ".csv") is expected


@pytest.mark.parametrize("copy_layers", [False, True])
def test_stored_layer_is_copied_only_when_requested(spark, tmp_path, copy_layers):
    df = create_input_df(spark, "establishments", [record()])
    df.write.parquet(str(tmp_path / "layer"))
    target = Catalog(str(tmp_path / "tables"), "stored", copy_layers)
    target.publish_stored(spark, {"raw": str(tmp_path / "layer")})
    table_df = target.read(spark, "raw")
    assert_same_rows(table_df, df)
    assert {"/tables/" in file for file in table_df.inputFiles()} == {copy_layers}


def test_publishes_layers_to_jdbc_target(spark, tmp_path, jdbc_tables):
    tables_dir = write_tables(tmp_path, establishments=[record(1), record(2, uf=None)])
    published_df = layers.publish_layer_tables(spark, tables_dir, target=JDBC_TARGET)
    expected = [("gold", 1), ("silver_clean", 1), ("silver_raw", 2)]
    assert collect_sorted_values(published_df, "table_name", "row_count") == expected
    assert sorted(jdbc_tables) == [name for name, _ in expected]


def test_publish_fails_on_row_count_mismatch(spark, monkeypatch, jdbc_tables):
    def write_twice(writer, url, table, mode, properties):
        jdbc_tables[table] = writer._df.union(writer._df)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    with pytest.raises(RuntimeError, match="6 rows instead of 3"):
        JDBC_TARGET.publish(spark, {"gold": spark.range(3)})


def test_jdbc_repr_omits_credentials():
    assert repr(JDBC_TARGET) == "Jdbc(connections=4)"


@pytest.mark.parametrize("rows", [[], [*map(record, range(5)), record(uf=None)]])
def test_partition_stats_are_consistent_with_row_counts(spark, tmp_path, rows):
    tables_dir = write_tables(tmp_path, establishments=rows)
    layer_stats = collect_rows(layers.layer_partition_profile(spark, tables_dir))
    valid_count = len(rows[:-1])
    expected = [
        ("gold", valid_count, 34),
        ("silver_clean", valid_count, 30),
        ("silver_raw", len(rows), 30),
    ]
    assert (
        collect_sorted_values(layer_stats, "layer", "row_count", "num_cols") == expected
    )
    for stats in layer_stats:
        num_partitions = stats["num_partitions"]
        assert (
            stats["min_rows"] * num_partitions
            <= stats["row_count"]
            <= stats["max_rows"] * num_partitions
        )
        assert (stats["min_rows"] > 0) == (num_partitions > 0) == bool(rows)
