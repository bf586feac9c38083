"""Tests for the command-line interface."""

from datetime import date

import pytest

from furrow import cli


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_write_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["full_mapping_run", "--input", "in"])
    assert "--output" in capsys.readouterr().err


def test_job_writes_to_output_dir(spark, run, awkward_dir, tmp_path):
    run(
        "composite_chip_export",
        "--input",
        awkward_dir,
        "--output",
        tmp_path,
        "--chip-size",
        4,
    )
    assert len(spark.read.parquet(str(tmp_path / "ndvi_chips")).first().ndvi) == 16


def test_report_is_printed_or_written_to_parquet(
    spark, run, awkward_dir, tmp_path, capsys
):
    run("class_balance", "--input", awkward_dir)
    assert "is_unbalanced" in capsys.readouterr().out
    run(
        "band_expression",
        "--input",
        awkward_dir,
        "--output",
        tmp_path,
        "--formulas",
        '{"half": "B1 / 2"}',
    )
    assert (
        spark.read.parquet(str(tmp_path / "band_expression")).first().formula == "half"
    )
