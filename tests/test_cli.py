"""Test the command-line interface."""

import pytest

from ticketloom.cli import build_parser, discover_jobs, main


def test_every_job_has_a_subcommand():
    parser = build_parser()
    for name, job in discover_jobs().items():
        assert parser.parse_args([name, "--data", "somewhere"]).job is job


def test_options_are_passed_to_job(spark, small_data, tmp_path):
    options = [
        "--min-recent",
        "1",
        "--min-z",
        "-5",
        "--limit",
        "2",
        "--boroughs",
        "Corvale",
    ]
    output = f"{tmp_path}/spikes"
    assert (
        main(
            ["borough_term_spikes", "--data", small_data, "--output", output, *options]
        )
        == 0
    )
    assert [row.borough for row in spark.read.parquet(output).collect()] == [
        "Corvale"
    ] * 2


@pytest.mark.usefixtures("spark")
def test_status_lists_materialized_outputs(small_data, workspace, capsys):
    assert (
        main(["normalize_source", "--data", small_data, "--workspace", workspace]) == 0
    )
    assert "unique_key" in capsys.readouterr().out
    assert main(["status", "--workspace", workspace]) == 0
    name, path, _, unit = capsys.readouterr().out.split()
    assert (name, path.startswith(workspace), unit) == (
        "normalized_tickets_historic",
        True,
        "rows",
    )


@pytest.mark.usefixtures("spark")
def test_missing_input_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    assert main(["top_tokens", "--data", str(tmp_path)]) == 1
    assert "tickets_current is missing" in capsys.readouterr().err
