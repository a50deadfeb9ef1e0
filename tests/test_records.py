"""Tests for reading bronze files. Test data is synthetic; malformed lines are intentional."""

import csv
import io
from random import Random

import pytest

from firmroll.functions.delimited import SEMICOLON
from firmroll.operators import inference, records
from firmroll.plans import ingest, stages
from firmroll.schema import COLUMNS, RAW_SCHEMA
from firmroll.sources import bronze
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.tables import csv_line, file_lines, create_input_df, record

# Maps each input line to the expected values of its first three fields.
LINES = {
    '01,"",x': ("01", None, "x"),
    "02,,y": ("02", None, "y"),
    "03, , z ": ("03", " ", " z "),
    '04,"a, b",ção': ("04", "a, b", "ção"),
    r'05,"a \"q\" b",t': ("05", 'a "q" b', "t"),
    '06,"a ""q"" b",t': ("06", '"a ""q"" b"', "t"),
    '07,a "q" b,t': ("07", 'a "q" b', "t"),
    '08,"left, open': ("08", "left, open", None),
    "09,a\\b,c\r": ("09", "a\\b", "c\r"),
    "#10,a\rb,\x85": ("#10", "a\rb", "\x85"),
    "\x00,\x00,\xff": ("\x00", "\x00", "\xff"),
    "\r": ("\r", None, None),
    ",": (None, None, None),
    '"': (None, None, None),
    "11" + ",x" * 30_000: ("11", "x", "x"),
}


def create_bronze_lines_df(spark, *lines, name="a.csv"):
    return create_input_df(spark, "bronze_lines", file_lines(name, *lines))


def test_parses_comma_separated_fields(spark):
    parsed_df = records.parse(
        create_bronze_lines_df(spark, *LINES, "", " \t"), keep=["line_no"]
    )
    actual = collect_sorted_values(parsed_df, "line_no", *COLUMNS[:3])
    assert actual == [
        (line_no, *fields) for line_no, fields in enumerate(LINES.values(), 1)
    ]


def test_parses_random_lines_with_mixed_quoting_styles(spark):
    rng = Random(0)

    def generate_field_case(style):
        value = "".join(rng.choices('a ,"\tç', k=rng.randrange(5)))
        if style in ("escaped", "left open"):
            return (
                '"' + value.replace('"', '\\"') + ('"' if style == "escaped" else ""),
                value,
            )
        value = value.replace(",", "")
        if style == "doubled" and '"' in value:
            return ('"' + value.replace('"', '""') + '"',) * 2
        return (value.lstrip('"'),) * 2

    styles = ["bare", "escaped", "doubled"]
    lines = []
    expected = []
    field_counts = {}
    for line_no in range(1, 3000):
        field_styles = rng.choices(styles, k=rng.choice([1, 2, 28, 29, 29, 30]))
        field_styles.append(rng.choice([*styles, "left open"]))
        raw_fields, values = zip(*map(generate_field_case, field_styles))
        fields = dict.fromkeys(COLUMNS) | dict(
            zip(COLUMNS, (value or None for value in values))
        )
        lines.append(",".join(raw_fields))
        expected.append({"line_no": line_no, **fields, "malformed": len(values) != 30})
        field_counts |= {line_no: len(values)} if len(values) != 30 else {}

    lines = create_bronze_lines_df(spark, *lines)
    assert_same_rows(records.parse(lines, keep=["line_no"]), expected)
    assert (
        dict(
            collect_sorted_values(
                records.find_malformed_lines(lines), "line_no", "field_count"
            )
        )
        == field_counts
    )


def test_parse_matches_spark_csv_reader(spark, tmp_path):
    lines = [
        *list(LINES)[:8],
        '12,"a, ""q"", b",t',
        '13,"a"b,t',
        csv_line() + ",surplus",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines), encoding="latin-1")
    expected_df = spark.read.csv(str(tmp_path), RAW_SCHEMA, encoding="ISO-8859-1")
    assert_same_rows(
        records.parse(create_bronze_lines_df(spark, *lines)).drop("malformed"),
        expected_df,
    )


def test_malformed_count_matches_quarantined_lines(spark, tmp_path):
    quoted_line = csv_line(nome_fantasia=r'"a, \"b\", c"')
    lines_df = create_bronze_lines_df(
        spark, csv_line(), "", csv_line() + ",", "1,2", quoted_line, '"open,' * 40
    )
    stage_result = stages.write_raw(lines_df, str(tmp_path))
    quarantined = collect_sorted_values(
        records.find_malformed_lines(lines_df), "line_no", "reason"
    )
    assert (stage_result.row_count, stage_result.counts) == (5, {"malformed": 3})
    assert quarantined == [(3, "long"), (4, "short"), (6, "short")]


def test_reassembles_multiline_records_across_blocks(spark):
    values = ["a;b", 'say "x"', "one\ntwo", '"\n\n"', "back\\", "\n;\r\n", '"\x00']
    expected = [record(i, complemento=values[i % 7]) for i in range(6000)]
    expected.append(record(complemento="line\n" * 9000))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter=";", quoting=csv.QUOTE_ALL, lineterminator="\n"
    )
    writer.writerows(row.values() for row in expected)
    lines_df = create_bronze_lines_df(
        spark, *buffer.getvalue().split("\n"), name="a.dsv"
    ).repartition(5)
    assert_same_rows(records.parse(lines_df, SEMICOLON).drop("malformed"), expected)


def test_unclosed_quote_does_not_consume_subsequent_lines_or_files(spark):
    lines = file_lines("a.dsv", '"1"', '"2";"open', '"3"') + file_lines(
        "b.dsv", '"4"', " "
    )
    parsed_df = records.parse(create_input_df(spark, "bronze_lines", lines), SEMICOLON)
    assert collect_sorted_values(parsed_df, "cnpj_basico") == [" ", "1", "2", "3", "4"]


@pytest.mark.parametrize(("longest_field", "apart"), [(10**6, 0), (10**4, 2 * 4096)])
def test_field_size_limit_bounds_multiline_merging(
    spark, monkeypatch, longest_field, apart
):
    monkeypatch.setattr(records, "LONGEST_FIELD_BYTES", longest_field)
    inner_lines = [str(i) for i in range(3 * 4096)]
    lines = file_lines("a.dsv", '"first', *inner_lines, 'last"', '"two', 'lines"')
    actual = collect_sorted_values(
        records.parse(create_input_df(spark, "bronze_lines", lines), SEMICOLON),
        "cnpj_basico",
    )
    assert len(actual) == apart + 2 and "two\nlines" in actual
    assert sorted("\n".join(actual).split()) == sorted(
        [*inner_lines, "first", "last", "two", "lines"]
    )


def test_line_numbers_are_sequential_across_file_splits(
    spark, setting, monkeypatch, tmp_path
):
    monkeypatch.setattr(bronze, "HIDDEN_SPLIT_BYTES", 1000)
    setting("spark.sql.files.maxPartitionBytes", 2048)
    files = {"a b+ç%20.csv": [f"{i},ção" for i in range(2000)], "b.txt": ["x", "", "y"]}
    files |= {
        "_c.csv": ["ção " + "x" * 95] * 45 + ["y" * 2500, "", "z"],
        ".d.csv": ["1"],
        "_e=f": ["2"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="latin-1")
    expected = [
        line for name, lines in files.items() for line in file_lines(name, *lines)
    ]
    assert_same_rows(
        bronze.Folder.listed(spark, str(tmp_path)).numbered_lines(), expected
    )


def test_ingest_reads_bronze_directory_without_lines_table(spark, tmp_path):
    (tmp_path / "bronze").mkdir()
    (tmp_path / "bronze" / "a.csv").write_text(f"{csv_line(1)}\n\n2,short\n")
    (tmp_path / "bronze" / "b.CSV").write_text(csv_line(3))
    raw_df = ingest.ingest_raw_layer(spark, str(tmp_path))
    quarantined_df = ingest.quarantine_malformed_lines(spark, str(tmp_path))
    assert collect_sorted_values(raw_df, "cnpj_basico") == ["00000001", "2"]
    assert collect_sorted_values(quarantined_df, "file_name", "line_no") == [
        ("a.csv", 3)
    ]


def test_inventory_includes_hidden_and_empty_files(spark, tmp_path):
    (tmp_path / "bronze").mkdir()
    for name, content in {
        "_a.csv": b"1,2\r\n\r\n3",
        "empty.csv": b"",
        ".notes": b"x\n",
    }.items():
        (tmp_path / "bronze" / name).write_bytes(content)
    inventory_df = ingest.bronze_file_inventory(spark, str(tmp_path))
    assert collect_sorted_values(
        inventory_df,
        "file_name",
        "line_count",
        "record_count",
        "size_bytes",
        "csv_files",
    ) == [
        (".notes", 1, 1, 2, 2),
        ("_a.csv", 3, 2, 8, 2),
        ("empty.csv", 0, 0, 0, 2),
    ]


def test_inference_requires_digit_before_or_after_decimal_point(spark):
    df = spark.createDataFrame(
        [(".5", "5.", "-.5e1", ".")], "a string, b string, c string, d string"
    )
    actual = collect_sorted_values(inference.infer_types(df), "position", "max_value")
    assert actual == [(0, 0.5), (1, 5), (2, -5), (3, None)]


def test_inferred_types_are_wide_enough_for_all_values(spark):
    values = [("007", " -1.5e2 ", "1,5", None, "1"), ("+8", "2", "3", None, "9" * 20)]
    df = spark.createDataFrame(
        values, "a string, b string, c string, d string, e string"
    )
    typed_df = inference.apply_types(df, inference.infer_types(df))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "double",
    ]
    assert {"a": 7, "b": -150.0, "c": "1,5", "d": None, "e": 1.0} in collect_rows(
        typed_df
    )
