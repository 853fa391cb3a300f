import pytest

from rollbook import cli
from rollbook.catalog import discover_jobs, get_job_summary
from rollbook.storage import read_report


def test_every_job_has_summary():
    assert all(get_job_summary(job).endswith(".") for job in discover_jobs().values())


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "unduplicated_headcount" in capsys.readouterr().out


def test_job_runs_and_writes_output(spark, rough, tmp_path, capsys):
    cli.main(
        [
            "top_major_changes",
            "--data-dir",
            rough,
            "--output-dir",
            str(tmp_path),
            "--top",
            "2",
        ]
    )
    assert "from_major" in capsys.readouterr().out
    assert read_report(spark, str(tmp_path / "top_major_changes")).count() == 2
