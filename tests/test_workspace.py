"""Stored outputs are reused when complete and up to date, and rebuilt otherwise."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_data,
    get_manifest_path,
    newest,
    read,
    to_row_tuples,
    versions,
)
from ticketloom.plans.ingest import ingest_tickets, tickets_per_year
from ticketloom.plans.preprocess import preprocess_tickets, token_quality
from ticketloom.sources import files
from ticketloom.sources.files import HadoopFileSystem
from ticketloom.sources.workspace import Workspace


def numbers(spark, workspace, count, stamp="same"):
    output = Workspace(spark, workspace).ensure_table(
        "numbers", stamp, lambda: spark.range(count)
    )
    return output.table("numbers").count()


def test_complete_output_is_reused_and_stale_output_is_rebuilt(spark, workspace):
    assert numbers(spark, workspace, 10) == 10
    assert numbers(spark, workspace, 20) == 10
    assert numbers(spark, workspace, 30, stamp="other") == 30


def find_data_file(output_dir):
    return next(output_dir.glob("*/part-*"))


@pytest.mark.parametrize(
    "damage",
    [
        lambda output_dir: find_data_file(output_dir).unlink(),
        lambda output_dir: find_data_file(output_dir).write_bytes(b"PAR1"),
        lambda output_dir: get_manifest_path(output_dir).unlink(),
        lambda output_dir: get_manifest_path(output_dir).write_text('{"stamp": "sa'),
    ],
    ids=["short", "unreadable", "unfinished", "half a manifest"],
)
def test_corrupt_output_is_rebuilt(spark, workspace, damage):
    numbers(spark, workspace, 10)
    damage(newest(workspace, "numbers"))
    assert numbers(spark, workspace, 20) == 20


def test_failed_build_keeps_previous_version_as_latest(spark, workspace):
    def build(output):
        output.write_table("numbers", spark.range(3))
        raise InterruptedError

    numbers(spark, workspace, 10)
    with pytest.raises(InterruptedError):
        Workspace(spark, workspace).publish("numbers", "other", build)
    assert Workspace(spark, workspace).latest("numbers").facts == {"rows": 10}


def test_run_can_only_discard_versions_it_published(spark, workspace):
    first_run = Workspace(spark, workspace)
    second_run = Workspace(spark, workspace)
    output = first_run.publish("note", "", lambda out: out.write_json("text", "é"))
    second_run.discard(output)
    assert second_run.latest("note").json("text") == "é"
    first_run.discard(output)
    assert not Path(output.path).exists()
    with pytest.raises(FileExistsError):
        first_run.files.create_folder(workspace)


def test_same_size_change_among_thousands_of_files_triggers_rebuild(
    spark, workspace, monkeypatch
):
    def build(output):
        (partition_dir := Path(output.path, "table", "year=2020")).mkdir(parents=True)
        for i in range(2_100):
            (partition_dir / f"part-{i}").write_bytes(b"rows")

    original_path = Workspace(spark, workspace).ensure("many", "", build).path
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    monkeypatch.setattr(
        client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k)
    )
    assert Workspace(spark, workspace).ensure("many", "", build).path == original_path
    assert len(calls) < 2_100

    Path(original_path, "table", "year=2020", "part-1777").write_bytes(b"sown")
    assert Workspace(spark, workspace).ensure("many", "", build).path != original_path


def test_fingerprint_is_independent_of_listing_strategy(spark, tmp_path, monkeypatch):
    root = tmp_path / "odd [é] 100%"
    for name in ("a b", "x=1/c", "_y=2/d", "_SUCCESS", ".crc", "_temporary/e", "empty"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("" if name == "empty" else name)
    direct_fingerprint = HadoopFileSystem(spark).fingerprint(str(root))
    monkeypatch.setattr(files, "MAX_DIRECT_ENTRIES", 0)
    assert HadoopFileSystem(spark).fingerprint(str(root)) == direct_fingerprint
    (root / "x=1/c").unlink()
    assert HadoopFileSystem(spark).fingerprint(str(root)) != direct_fingerprint


def test_only_changed_source_is_renormalized(spark, tmp_path, small_data, workspace):
    data = make_data(tmp_path)
    preprocess_tickets(spark, data, workspace)
    truncated_table = read(small_data, "tickets_current").slice(0, 100)
    pq.write_table(truncated_table, tmp_path / "tickets_current.parquet")
    expected_count = 100 + len(read(small_data, "tickets_historic"))
    assert token_quality(spark, data, workspace).first().rows_total == expected_count
    assert ingest_tickets(spark, data, workspace).count() == expected_count
    builds = versions(workspace)
    assert (
        builds["normalized_tickets_current"],
        builds["normalized_tickets_historic"],
    ) == (2, 1)


def test_year_filter_prunes_partitions(spark, small_data, capsys):
    report_df = tickets_per_year(spark, small_data, years=[2021])
    assert [row[0] for row in to_row_tuples(report_df)] == [2021]
    report_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*year#\d+ = 2021", capsys.readouterr().out)
