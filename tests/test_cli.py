"""Tests for the CLI, following a single grower's workflow from CSV files to an evaluated model."""

from datetime import date

import pytest

from acequia import cli
from acequia.sources.readers import table
from acequia.sources.writers import write_table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a command in the test Spark session and returns its exit code and output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command_line):
        exit_code = cli.main(command_line.split())
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_options_use_job_parameter_types_and_defaults():
    options = cli.build_parser().parse_args(
        "collect-weather --files a --sites b --output c --start 2025-06-01".split()
    )
    assert (options.start, options.end) == (date(2025, 6, 1), None)
