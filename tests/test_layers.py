"""Test writing and overwriting layers, reports and exports."""

from datetime import date

from pyspark.sql import functions as F

from firmroll.operators import layers
from firmroll.plans import stages
from firmroll.plans.inputs import compute_gold_rows, raw_rows
from firmroll.schema import REPORT_DAY
from firmroll.sources import parquet
from firmroll.sources.csv_files import write_csv
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.tables import create_input_df, record


def create_clean_df(spark, *rows):
    return layers.clean(create_input_df(spark, "establishments", list(rows)))


def read_single_csv_lines(directory):
    (file,) = directory.glob("*.csv")
    return file.read_text().splitlines()


def test_cleaning_fills_nulls_but_not_empty_strings(spark):
    (row,) = collect_rows(
        create_clean_df(spark, record(1, cep="", uf=""), record(2, municipio=None))
    )
    actual = [
        row[name]
        for name in ("nome_fantasia", "pais", "fax", "cep", "uf", "telefone_1")
    ]
    assert actual == ["SEM_NOME", "BRASIL", "NAO_INFORMADO", "", "", None]


def test_cleaning_is_idempotent_and_row_counts_reconcile(spark, odd_tables):
    raw_df = raw_rows(spark, odd_tables)
    clean_df = layers.clean(raw_df)
    assert_same_rows(layers.clean(clean_df), clean_df)
    assert (
        clean_df.count() + layers.filter_rejected_rows(raw_df).count() == raw_df.count()
    )


def test_write_gold_overwrites_and_reports_invalid_dates(spark, tmp_path):
    stages.write_gold(create_clean_df(spark, record(9)), str(tmp_path), REPORT_DAY)
    rows = [
        record(1),
        record(2, data_inicio_atividade="0"),
        record(3, data_inicio_atividade=None),
    ]
    result = stages.write_gold(
        create_clean_df(spark, *rows), str(tmp_path), date(2014, 3, 1)
    )
    assert (result.row_count, result.counts) == (3, {"unreadable_openings": 1})
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path)), "idade_em_anos"
    ) == [None, None, 2]


def test_failed_strict_validation_preserves_existing_gold(spark, tmp_path):
    def write(*rows):
        paths = (str(tmp_path / name) for name in ("gold", "report"))
        return stages.write_gold_strictly(
            create_clean_df(spark, *rows), *paths, REPORT_DAY
        )

    assert write(record(1), record(2, data_inicio_atividade=None)).passed
    failed_result = write(record(3), record(4, data_inicio_atividade="20190229"))
    assert not failed_result.passed
    assert collect_sorted_values(failed_result.report, "kind", "first_company") == [
        ("impossible", "00000004")
    ]
    gold_df = spark.read.parquet(str(tmp_path / "gold"))
    assert collect_sorted_values(gold_df, "cnpj_basico") == ["00000001", "00000002"]


def test_reads_and_overwrites_single_state_partition(spark, tmp_path):
    path = str(tmp_path)
    states = ["", "../x", "RJ", "SP", "SP ", "sp"]
    df = create_input_df(
        spark, "establishments", [record(uf=uf, fax="old") for uf in states]
    )
    parquet.write_by_state(df, path)
    for uf in ("SP", "", "SP"):
        updated_df = parquet.read_by_state(spark, path).withColumn("fax", F.lit("new"))
        parquet.overwrite_state_partition(updated_df, path, uf)
    parquet.overwrite_state_partition(df.limit(0), path, "RJ")

    expected = [
        ("", "new"),
        ("../x", "old"),
        ("SP", "new"),
        ("SP ", "old"),
        ("sp", "old"),
    ]
    assert (
        collect_sorted_values(parquet.read_by_state(spark, path), "uf", "fax")
        == expected
    )
    assert collect_sorted_values(parquet.read_by_state(spark, path, "sp"), "uf") == [
        "sp"
    ]


def test_malformed_states_share_partition_but_are_overwritten_independently(
    spark, tmp_path
):
    path = str(tmp_path)
    codes = [f"0131010{digit}" for digit in range(3)]
    df = create_input_df(
        spark, "establishments", [record(uf=code, fax="old") for code in codes]
    )
    parquet.write_by_state(df, path)
    parquet.overwrite_state_partition(
        df.withColumn("fax", F.lit("new")), path, codes[1]
    )
    actual = collect_sorted_values(parquet.read_by_state(spark, path), "uf", "fax")
    assert len(list(tmp_path.glob("state=*"))) == 1
    assert actual == list(zip(codes, ["old", "new", "old"]))
    assert collect_sorted_values(
        parquet.read_by_state(spark, path, codes[1]), "fax"
    ) == ["new"]


def test_full_overwrite_removes_stale_state_partitions(spark, setting, tmp_path):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for uf in ("SP", "RJ"):
        parquet.write_by_state(
            create_input_df(spark, "establishments", [record(uf=uf)]), str(tmp_path)
        )
    assert collect_sorted_values(parquet.read_by_state(spark, str(tmp_path)), "uf") == [
        "RJ"
    ]


def test_csv_round_trip_preserves_all_values(spark, odd_tables, tmp_path):
    gold_df = compute_gold_rows(spark, odd_tables).withColumn(
        "control", F.lit('"\x00\r')
    )
    assert_same_rows(write_csv(gold_df, str(tmp_path)), gold_df)


def test_state_report_is_single_file_sorted_by_count_descending(spark, tmp_path):
    df = create_clean_df(spark, *(record(uf=uf) for uf in ("SP", "AP", "SP", "AC", "")))
    stages.write_state_counts(df, str(tmp_path))
    assert read_single_csv_lines(tmp_path) == [
        "UF,count",
        "SP,2",
        '"",1',
        "AC,1",
        "AP,1",
    ]


def test_summary_is_single_file_with_fixed_row_order(spark, tmp_path):
    rows = [
        record(1),
        record(2, situacao_cadastral="2", cnae_fiscal_principal="0111301"),
        record(3, situacao_cadastral=None, data_inicio_atividade="20250101"),
    ]
    stages.write_summary(
        layers.enrich(create_clean_df(spark, *rows), REPORT_DAY), str(tmp_path)
    )
    assert read_single_csv_lines(tmp_path) == [
        "estatistica,valor",
        "total_empresas,3",
        "empresas_ativas,1",
        "empresas_inativas,1",
        "empresas_sem_situacao,1",
        "idade_media_empresas,8.666667",
        "top_10_cnae,\"[('5611201', 2), ('0111301', 1)]\"",
        "ano_com_mais_aberturas,2012",
        "quantidade_aberturas_no_top_ano,2",
    ]
