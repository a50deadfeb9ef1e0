"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from firmroll.cli import main
from firmroll.jobs import JOBS
from tests.compare import collect_sorted_values
from tests.tables import csv_line, record, write_tables


def test_job_accepts_parameters_as_cli_options(spark, tmp_path):
    tables_dir = write_tables(tmp_path, establishments=[record()])
    output_dir = str(tmp_path / "ages")
    main(
        [
            "age_distribution",
            "--tables-dir",
            tables_dir,
            "--as-of",
            "2017-06-01",
            "--save",
            output_dir,
        ]
    )
    assert collect_sorted_values(
        spark.read.parquet(output_dir), "idade_em_anos", "active"
    ) == [(5, 1)]


def test_as_of_date_defaults_to_today(spark, tmp_path):
    opening_date = date.fromordinal(date.today().toordinal() - 3 * 365).strftime(
        "%Y%m%d"
    )
    tables_dir = write_tables(
        tmp_path, establishments=[record(data_inicio_atividade=opening_date)]
    )
    main(
        [
            "age_distribution",
            "--tables-dir",
            tables_dir,
            "--save",
            str(tmp_path / "ages"),
        ]
    )
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "ages")), "idade_em_anos"
    ) == [3]


def test_daily_job_runs_and_resumes_from_csv_directory(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(csv_line())
    output_args = ["--output-dir", str(tmp_path / "out"), "--database", "by_command"]
    main(
        [
            "daily",
            "--csv-dir",
            str(tmp_path / "in"),
            "--day",
            "2013-06-01",
            *output_args,
        ]
    )
    main(["resume", *output_args])
    assert collect_sorted_values(spark.table("by_command.gold"), "idade_em_anos") == [1]
    assert capsys.readouterr().out.count("load_database") == 2

    main(["refresh", "--day", "2014-06-01", *output_args[:2]])
    assert collect_sorted_values(spark.table("by_command.gold"), "idade_em_anos") == [2]
    main(["superseded", *output_args[:2]])
    assert capsys.readouterr().out.endswith("/out/layers/1/gold\n")


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [job for job in JOBS if f"`{job}`" not in readme] == []


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert [job for job in JOBS if job not in help_words] == []
