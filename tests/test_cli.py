from __future__ import annotations

import pytest

from caretally.catalog import discover_jobs
from caretally.cli import main
from tests.support import write_sources


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in discover_jobs())


def test_query_with_options_writes_queryable_output(spark, tmp_path, capsys):
    input_dir = write_sources(tmp_path / "in", reconciliation_exceptions=[{}])
    output_dir = str(tmp_path / "out")
    options = [
        "--as-of",
        "2024-04-18",
        "--output-dir",
        output_dir,
        "--file-format",
        "csv",
    ]

    assert main(["oldest_exceptions", input_dir, *options]) == 0
    assert (
        main(["sql", output_dir, "SELECT days_open * 1000 FROM oldest_exceptions"]) == 0
    )
    assert main(["tables", output_dir]) == 0

    stdout = capsys.readouterr().out
    assert (
        "17000" in stdout
        and f"oldest_exceptions\t{output_dir}/oldest_exceptions/" in stdout
    )


def test_missing_sources_log_error_and_exit_with_status_1(spark, tmp_path, caplog):
    assert main(["quality_summary", str(tmp_path)]) == 1
    assert "care_clients, care_workers" in caplog.text
