from datetime import date
from pathlib import Path

import pytest

from tablecraft.cli import build_parser, main
from tablecraft.jobs import get_all_jobs


def test_help_and_docs_list_every_job():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for listing in (build_parser().format_help(), job_docs):
        assert [name for name in get_all_jobs() if name not in listing] == []


def test_cli_options_match_job_parameters():
    arguments = (
        "daily_matchup_run in --output-dir out --run-day 2025-01-02 --strict".split()
    )
    options = build_parser().parse_args(arguments)
    assert (options.output_dir, options.run_day, options.strict) == (
        "out",
        date(2025, 1, 2),
        True,
    )


def test_job_that_writes_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["clean_trips", "in"])
    assert "--output-dir" in capsys.readouterr().err


def test_save_as_writes_result_to_parquet(spark, sample_dir, tmp_path):
    assert (
        main(["head_tail", sample_dir, "--rows", "2", "--save-as", f"{tmp_path}/ends"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/ends").count() == 4


def test_failed_check_prints_error_and_returns_nonzero(spark, sample_dir, capsys):
    assert main(["schedule_code_check", sample_dir, "--strict"]) == 1
    assert "Unknown team codes" in capsys.readouterr().err
