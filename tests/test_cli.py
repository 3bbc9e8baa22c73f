"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from stopwise import cli
from stopwise.sources.tables import Table


def test_help_and_documentation_describe_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    docs_path = Path(__file__).parents[1] / "docs" / "jobs.md"
    for name, job in cli.jobs().items():
        assert name in help_text
        assert f"| `{name}` | {job.__doc__.splitlines()[0]} |" in docs_path.read_text()


def test_table_saved_by_job_is_not_written_twice(spark, small_dir, tmp_path):
    cli.main(
        ["ingest_tracking_dump", small_dir, "--output-dir", f"{tmp_path}/new folder"]
    )
    assert [path.name for path in (tmp_path / "new folder").iterdir()] == ["dump"]


def test_prints_result_without_output_dir(spark, small_dir, capsys):
    cli.main(["outlier_removal", small_dir, "--max-sec", "1234"])
    assert "1234" in capsys.readouterr().out
