"""Tests for downloaded export pages. The malformed bodies are synthetic test data."""

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    make_data,
    read,
    to_row_tuples,
    run_sql,
    versions,
)
from ticketloom.plans import downloads
from ticketloom.plans.downloads import (
    append_downloaded_tickets,
    consolidate_export_pages,
    download_outcomes,
    pages_to_refetch,
)
from ticketloom.plans.downloads_sql import (
    CONSOLIDATED_PAGES,
    PAGES_TO_REFETCH,
    TICKET_STORE,
)
from ticketloom.sources.workspace import Workspace

HEADER = "unique_key,descriptor\n"


def pages(data_dir, *rows):
    columns = ("page_no", "attempt", "body")
    return make_data(data_dir, export_pages=[dict(zip(columns, row)) for row in rows])


def records(df):
    return sorted(
        to_row_tuples(df.select("page_no", "record_no", "unique_key", "problem_detail"))
    )


def test_keeps_latest_valid_attempt_and_reports_failed_pages(spark, tmp_path):
    data_dir = pages(
        tmp_path,
        (1, 1, HEADER + "1,old\n"),
        (1, 2, HEADER + '001," a,""b""\nc"\n2,"N/A"\n"",N/A \n'),
        (1, 3, HEADER + "1,cut of"),
        (2, 1, None),
        (3, 1, HEADER + '1,"open\n'),
        (4, 1, HEADER + "1,a\n2\n"),
        (5, 1, HEADER + "1,a\n"),
        (5, 2, HEADER),
        (6, 1, ""),
    )
    assert records(consolidate_export_pages(spark, data_dir)) == [
        (1, 1, "001", ' a,"b"\nc'),
        (1, 2, "2", None),
        (1, 3, None, "N/A "),
    ]
    assert sorted(to_row_tuples(pages_to_refetch(spark, data_dir))) == [
        (2, 1, "no body"),
        (3, 1, "open quote"),
        (4, 1, "wrong field count"),
        (6, 1, "breaks off"),
    ]
    assert_same_rows(
        pages_to_refetch(spark, data_dir), run_sql(data_dir, PAGES_TO_REFETCH)
    )


def test_csv_writer_output_round_trips(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('ab ,"\n\\é🐭', k=rng.randint(1, 9))) for _ in range(300)
    ]
    texts.append('say "", ' * 30_000)
    page_rows = []
    for quoting in (csv.QUOTE_ALL, csv.QUOTE_MINIMAL):
        body = io.StringIO()
        writer = csv.writer(body, quoting=quoting, lineterminator="\n")
        writer.writerows(
            [("problem_detail", "other", "unique_key"), *((t, t, "7") for t in texts)]
        )
        page_rows.append((quoting, 1, body.getvalue()))
    expected = [
        (page, i, "7", text)
        for page, _, _ in page_rows
        for i, text in enumerate(texts, 1)
    ]
    assert records(
        consolidate_export_pages(spark, pages(tmp_path, *page_rows))
    ) == sorted(expected)


def test_interrupted_run_resumes_without_gaps_or_duplicates(
    spark, tmp_path, workspace, monkeypatch
):
    original_store_part = downloads._store_part
    part_bytes = downloads.PART_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    page_numbers = range(part_bytes // 40_000 + 2)
    data_dir = pages(
        tmp_path,
        *((n, 1, f"unique_key,other\n{n},{'x' * 40_000}\n") for n in page_numbers),
    )

    def interrupt_on_second_part(*args):
        if versions(workspace)["raw_tickets"]:
            raise InterruptedError
        return original_store_part(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(downloads, "_store_part", interrupt_on_second_part)
        consolidate_export_pages(spark, data_dir, workspace)
    for _ in range(2):
        result_df = consolidate_export_pages(spark, data_dir, workspace)
        assert records(result_df) == [
            (page_no, 1, str(page_no), None) for page_no in page_numbers
        ]
        assert versions(workspace)["raw_tickets"] == 2


def test_result_is_independent_of_part_size(spark, medium_data, workspace):
    total_size = sum(
        len(body or "")
        for body in read(medium_data, "export_pages")["body"].to_pylist()
    )
    result_df = consolidate_export_pages(
        spark, medium_data, workspace, part_bytes=total_size // 3
    )
    assert_same_rows(result_df, run_sql(medium_data, CONSOLIDATED_PAGES))
    assert versions(workspace)["raw_tickets"] == 3


def test_append_is_idempotent_and_order_independent(spark, tmp_path, workspace):
    dated_body = "unique_key,created_date,descriptor\n9,2021-03-04,mice\n"
    later_pages = [
        (1, 2, HEADER + "1,new\n"),
        (2, 1, HEADER + "2,b\n,c\n"),
        (3, 1, dated_body),
        (4, 1, dated_body),
    ]
    earlier_pages = [
        (1, 1, HEADER + "1,old\n"),
        (2, 2, HEADER + "2,cut"),
        (3, 2, HEADER),
        (4, 3, dated_body),
    ]
    data_dir = pages(tmp_path / "data", *later_pages)
    delivery_dir = pages(tmp_path / "other", *earlier_pages)
    expected = run_sql(
        pages(tmp_path / "all", *earlier_pages, *later_pages), TICKET_STORE
    )
    append_downloaded_tickets(spark, data_dir, workspace)
    for _ in range(2):
        store_df = append_downloaded_tickets(
            spark, data_dir, workspace, delivery=f"{delivery_dir}/export_pages.parquet"
        )
        assert_same_rows(store_df, expected)
        assert (
            versions(workspace)["ticket_store"],
            versions(workspace)["ticket_store_pages"],
        ) == (1, 2)
    assert Workspace(spark, workspace).latest("ticket_store_pages").facts["rows"] == 1

    lexicon = {"word": ["mice"], "is_stop": [False], "lemma": ["vermin"]}
    pq.write_table(pa.table(lexicon), f"{data_dir}/lexicon.parquet")
    appended_df = append_downloaded_tickets(spark, data_dir, workspace).filter(
        "page_no > 2"
    )
    assert to_row_tuples(appended_df.select("page_no", "year", "tokens")) == [
        (4, 2021, ("vermin",))
    ]


def test_upserts_only_refetched_pages(spark, tmp_path, workspace):
    initial_pages = [
        (1, 1, HEADER + "1,a\n"),
        (2, 1, HEADER + "2,b\n3,c\n"),
        (3, 1, None),
    ]
    consolidate_export_pages(spark, pages(tmp_path, *initial_pages), workspace)
    data_dir = pages(
        tmp_path, *initial_pages, (2, 2, HEADER + "2,new\n"), (3, 2, HEADER + "4,d\n")
    )
    result_df = consolidate_export_pages(spark, data_dir, workspace)
    assert records(result_df) == [
        (1, 1, "1", "a"),
        (2, 1, "2", "new"),
        (3, 1, "4", "d"),
    ]
    assert Workspace(spark, workspace).latest("raw_tickets").facts["rows"] == 2


def test_pulls_with_overlapping_page_numbers_are_isolated(spark, tmp_path, workspace):
    first_valid_body = HEADER + "2,é\n"
    refetched_body = HEADER + "3,c\n"
    pulls = {
        "export_pages": [(1, 1, HEADER + "1,a\n"), (2, 1, HEADER)],
        "backfill_pages": [
            (1, 1, "cut"),
            (1, 2, first_valid_body),
            (1, 3, refetched_body),
            (2, 1, None),
        ],
    }
    columns = ("page_no", "attempt", "body")
    tables = {
        pull: [dict(zip(columns, row)) for row in rows] for pull, rows in pulls.items()
    }
    data_dir = make_data(tmp_path, **tables)

    export_df, backfill_df = (
        consolidate_export_pages(spark, data_dir, workspace, pull=p) for p in pulls
    )
    assert (records(export_df), records(backfill_df)) == (
        [(1, 1, "1", "a")],
        [(1, 1, "3", "c")],
    )
    failed_pages = [
        to_row_tuples(pages_to_refetch(spark, data_dir, workspace, pull=pull))
        for pull in pulls
    ]
    assert failed_pages == [[], [(2, 1, "no body")]]
    assert sorted(to_row_tuples(download_outcomes(spark, data_dir))) == [
        ("backfill_pages", 1, "breaks off", 1, 3),
        ("backfill_pages", 1, "no body", 1, 0),
        ("backfill_pages", 2, "first sound", 1, 27),
        ("backfill_pages", 3, "sound again", 1, 26),
        ("export_pages", 1, "first sound", 2, 48),
    ]
