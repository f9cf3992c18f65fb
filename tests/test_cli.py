"""Tests for the command-line interface."""

from datetime import date

import pytest

from docloom import cli


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_job_parameters_become_cli_options():
    options = cli.build_parser().parse_args(
        ["customer_analysis", "--source", "tables", "--as-of", "2024-06-30"]
    )
    assert (options.job.__name__, options.source, options.as_of) == (
        "customer_analysis",
        "tables",
        date(2024, 6, 30),
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_publishes_tables_to_output(sample_source, store):
    assert (
        cli.main(
            [
                "order_index_sync",
                "--source",
                sample_source,
                "--output",
                store.root.location,
            ]
        )
        == 0
    )
    assert set(store.current().tables) == {"documents", "rejects"}


def test_report_job_publishes_result_table(sample_source, store):
    assert (
        cli.main(
            [
                "top_customers",
                "--source",
                sample_source,
                "--size",
                "2",
                "--output",
                store.root.location,
            ]
        )
        == 0
    )
    assert store.read(cli.RESULT_TABLE).count() == 2


def test_failed_job_exits_with_1_and_publishes_nothing(tmp_path, store):
    assert (
        cli.main(
            [
                "order_index_sync",
                "--source",
                str(tmp_path),
                "--output",
                store.root.location,
            ]
        )
        == 1
    )
    assert store.current().number == 0
