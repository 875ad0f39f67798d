"""Streaming results match the batch SQL regardless of file arrival order and restarts."""

import itertools
import os
import random
import shutil
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_data, read, to_row_tuples, run_sql
from ticketloom.plans import streams, streams_sql
from ticketloom.sources import feed as feed_files
from ticketloom.sources.feed import get_feed_schema, read_feed_stream, write_feed
from ticketloom.sources.tables import SCHEMAS
from ticketloom.streaming import feed_job, sinks, spikes
from ticketloom.streaming.feed_job import Watch

SQL = {
    streams.stream_classify_tickets: streams_sql.CLASSIFIED_TICKETS,
    streams.stream_class_probabilities: streams_sql.CLASS_PROBABILITIES,
    streams.stream_live_pulse: streams_sql.FINAL_PULSE,
    streams.stream_daily_agreement: streams_sql.DAILY_AGREEMENT,
    streams.stream_district_volume: streams_sql.DISTRICT_VOLUME,
    streams.stream_term_spikes: streams_sql.FINAL_SPIKES,
}


@pytest.fixture(scope="module")
def data(tmp_path_factory, small_data):
    """Build a feed that follows the history, with a late burst partly on the window boundary."""
    rng = random.Random(2)
    start = datetime(2026, 1, 1)
    feed = read(small_data, "ticket_feed").to_pylist()
    for i, row in enumerate(feed):
        row["created_date"] = start + timedelta(hours=i - rng.choice([0, 0, 2_000]))
    end = feed[-1]["created_date"] = start + timedelta(days=20)
    offsets = [timedelta(0), timedelta(microseconds=1), -timedelta(days=29)]
    for i, offset in enumerate(offsets):
        event_time = end - timedelta(days=30) - offset
        feed.insert(
            140 * i, {"created_date": event_time, "problem_detail": "stereo " * 80}
        )
    return make_data(tmp_path_factory.mktemp("feed"), ticket_feed=[*feed, {}, feed[-1]])


def list_commits(workspace):
    return list(Path(workspace).glob("streams/*/*/checkpoint/commits/[0-9]*"))


def delete_last_commit(workspace):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    last_commit = max(list_commits(workspace), key=lambda commit: int(commit.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_output_is_exactly_once_after_crash_recovery(
    spark, data, tmp_path, workspace, job
):
    columns = get_feed_schema(
        labelled=job is not streams.stream_class_probabilities
    ).names
    feed_df = spark.read.schema(SCHEMAS["ticket_feed"]).parquet(
        f"{data}/ticket_feed.parquet"
    )
    write_feed(feed_df.select(columns), f"{tmp_path}/all")
    files = sorted((tmp_path / "all").glob("*.csv"))
    input_dir = tmp_path / "watched"
    input_dir.mkdir()

    for file in files[:2]:
        shutil.copy(file, input_dir)
    job(spark, data, workspace, watch=Watch(str(input_dir)))
    delete_last_commit(workspace)
    for file in files[2:]:
        shutil.copy(file, input_dir)
    result = job(spark, data, workspace, watch=Watch(str(input_dir)))

    expected = run_sql(data, SQL[job])
    assert len(files) > 2 and len(expected) > 0
    assert_same_rows(result.drop("processed_at"), expected)


def test_replay_sets_processed_at_and_is_idempotent(spark, odd_data):
    first = streams.stream_classify_tickets(spark, odd_data).toArrow()
    assert first["processed_at"].null_count == 0
    assert_same_rows(
        first.drop("processed_at"), run_sql(odd_data, streams_sql.CLASSIFIED_TICKETS)
    )
    assert_same_rows(streams.stream_classify_tickets(spark, odd_data), first)


def test_replay_reads_one_file_per_batch(spark, data, workspace, monkeypatch):
    monkeypatch.setattr(feed_files, "_MIN_FILES", 7)
    streams.stream_classify_tickets(spark, data, workspace)
    assert (
        len(list_commits(workspace))
        == len(list(Path(workspace).glob("feed_files/*/feed/*.csv")))
        == 7
    )


def test_long_replay_into_view_uses_larger_batches(spark, data, workspace, monkeypatch):
    monkeypatch.setattr(feed_files, "_MAX_FILE_ROWS", 10)
    monkeypatch.setattr(spikes, "MIN_ROWS_TO_SETTLE", 150)
    result = streams.stream_term_spikes(spark, data, workspace)
    assert len(list(Path(workspace).glob("feed_files/*/feed/*.csv"))) > 30
    assert 1 < len(list_commits(workspace)) <= feed_job.REPLAY_BATCHES
    assert_same_rows(result, run_sql(data, streams_sql.FINAL_SPIKES))


def test_period_total_includes_recent_occurrences(spark, tmp_path, workspace):
    timestamps = [datetime(2026, 1, 10) + timedelta(minutes=n) for n in range(200)]
    history = [
        {"unique_key": "1", "created_date": ts.isoformat(), "problem_detail": "stereo"}
        for ts in timestamps
    ]
    data = make_data(
        tmp_path, ticket_feed=[], tickets_current=history, tickets_historic=[]
    )
    streams.stream_term_spikes(spark, data, workspace)
    [counts_path] = Path(workspace).glob("streams/*/*/log/history/*/uses.parquet")
    totals_df = spark.read.parquet(str(counts_path)).filter("day IS NULL")
    assert to_row_tuples(totals_df.select("term", "uses")) == [("stereo", 200)]


def test_counts_stored_without_totals_produce_same_deltas(spark):
    rows = [("a", 0, None, None, 5), ("a", 0, 0, 10, 2), ("a", 0, 0, 30, 1)]
    schema = "term string, period long, day long, at long, uses long"
    prior_df = spikes._split_recent_counts(spark.createDataFrame(rows, schema))
    batch_df = spikes._split_recent_counts(
        spark.createDataFrame([("a", 0, 0, 40, 3)], schema)
    )
    deltas_df = spikes._changes(prior_df, batch_df, [0], 5, 20)
    assert to_row_tuples(deltas_df) == [("a", 3 - 2, 0, 3, 11**2 - 8**2)]


def test_stream_handles_large_lexicon(spark, tmp_path, small_data):
    suffixes = itertools.islice(itertools.product("bcdfghjk", repeat=6), 150_000)
    lexicon = [
        {"word": "zq" + "".join(letters), "is_stop": True} for letters in suffixes
    ]
    data = make_data(
        tmp_path, lexicon=lexicon + read(small_data, "lexicon").to_pylist()
    )
    result = streams.stream_classify_tickets(spark, data).drop("processed_at")
    assert_same_rows(result, run_sql(data, streams_sql.CLASSIFIED_TICKETS))


def test_row_count_check_allows_archived_files_and_rejects_duplicated_rows(
    spark, data, tmp_path, workspace, monkeypatch, caplog
):
    (input_dir := tmp_path / "in coming").mkdir()

    def ingest_ticket(key):
        (input_dir / f"{key}.csv").write_text(
            f"{','.join(get_feed_schema().names)}\n{key},,,,,,,\n"
        )
        return streams.stream_classify_tickets(
            spark, data, workspace, watch=Watch(str(input_dir))
        )

    ingest_ticket("1")
    (input_dir / "1.csv").unlink()
    assert ingest_ticket("2").count() == 2 and "archived too early" not in caplog.text
    for count_file in Path(workspace).glob("streams/*/*/rows_in/*.json"):
        count_file.unlink()
    assert ingest_ticket("2").count() == 2 and "archived too early" in caplog.text
    original_append = sinks.append_to_table
    duplicated_key = F.explode(F.array_repeat("unique_key", 2))
    monkeypatch.setattr(
        sinks,
        "append_to_table",
        lambda df, path: original_append(
            df.withColumn("unique_key", duplicated_key), path
        ),
    )
    with pytest.raises(RuntimeError, match="given 3 rows but stored 4"):
        ingest_ticket("3")


def test_spikes_read_a_bounded_number_of_tables_per_batch(
    spark, tmp_path, workspace, monkeypatch
):
    start = datetime(2026, 1, 1)
    original_changes = spikes._changes
    tables_read = []

    def spy_changes(prior_df, *args):
        tables_read.append(
            len({file.partition(".parquet/")[0] for file in prior_df.inputFiles()})
        )
        return original_changes(prior_df, *args)

    monkeypatch.setattr(spikes, "_changes", spy_changes)
    monkeypatch.setattr(spikes, "MIN_ROWS_TO_SETTLE", 150)
    days = [start + timedelta(days=2 * n) for n in range(30)]
    batches = [
        [(ts, "stereo " * n), (ts - timedelta(40), "stereo")]
        for n, ts in enumerate(days)
    ]
    feed = [
        {"created_date": ts, "problem_detail": text}
        for rows in batches
        for ts, text in rows
    ]
    history = [
        {
            "unique_key": "1",
            "created_date": f"{year}-0{month}-01",
            "problem_detail": "stereo",
        }
        for year in range(2021, 2026)
        for month in (1, 4, 7)
    ]
    data = make_data(
        tmp_path, ticket_feed=feed, tickets_current=history, tickets_historic=[]
    )
    (input_dir := tmp_path / "watched").mkdir()
    for batch_id, rows in enumerate(batches):
        lines = [
            ",".join(get_feed_schema().names),
            *(f",{ts},,,{text},,," for ts, text in rows),
        ]
        (input_dir / f"{batch_id:02}.csv").write_text("\n".join(lines))
        os.utime(input_dir / f"{batch_id:02}.csv", (time.time() + batch_id,) * 2)
        if batch_id == 16:
            streams.stream_term_spikes(
                spark, data, workspace, watch=Watch(str(input_dir))
            )
            delete_last_commit(workspace)
    result = streams.stream_term_spikes(
        spark, data, workspace, watch=Watch(str(input_dir))
    )
    assert result.count() == 1 and len(tables_read) == 31 and max(tables_read) == 3
    assert_same_rows(result, run_sql(data, streams_sql.FINAL_SPIKES))


def test_state_partitions_option_applies_only_to_stream(spark, data, workspace):
    streams.stream_daily_agreement(spark, data, workspace, state_partitions=2)
    assert len(list(Path(workspace).glob("streams/*/*/checkpoint/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_recovers_after_deleting_old_versions_and_checkpoint(
    spark, data, workspace
):
    expected = run_sql(data, streams_sql.FINAL_PULSE)
    streams.stream_live_pulse(spark, data, workspace)
    for manifest in sorted(Path(workspace).glob("live_pulse/*.json"))[:-2]:
        manifest.unlink()
    assert_same_rows(streams.stream_live_pulse(spark, data, workspace), expected)

    [checkpoint] = Path(workspace).glob("streams/live_pulse/*/checkpoint")
    shutil.rmtree(checkpoint)
    assert_same_rows(streams.stream_live_pulse(spark, data, workspace), expected)


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path):
    (tmp_path / "watched").mkdir()
    feed_df = read_feed_stream(spark, f"{tmp_path}/watched", get_feed_schema())
    writer = sinks.append_to_table(feed_df, f"{tmp_path}/table")
    query = sinks.start(writer, f"{tmp_path}/checkpoint", interval="100 milliseconds")
    try:
        query.processAllAvailable()
        lines = ",".join(feed_df.columns) + "\r\n7,2026-01-02 03:04:05,,,,,,1\r\n"
        (tmp_path / "new.csv").write_text(lines)
        (tmp_path / "watched" / "new.csv").hardlink_to(tmp_path / "new.csv")
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "checkpoint/commits/0").exists()
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    [row] = spark.read.parquet(f"{tmp_path}/table").collect()
    assert (row.unique_key, row.created_date.second, row.longitude) == ("7", 5, 1.0)
