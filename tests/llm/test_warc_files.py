"""Test reading WARC files record by record. All records and file corruption are synthetic."""

import gzip
import random

from tests.llm.support import get_physical_plan
from tests.llm.test_warc import MONDAY, response, revisit
from ticketloom.llm.warc import parse_records, resolve_revisits
from ticketloom.llm.warc_files import read_warc


def group_by_file(df):
    records_by_file = {}
    for row in sorted(df.collect(), key=lambda row: row.record_no):
        records_by_file.setdefault(row.file.rpartition("/")[2], []).append(
            (row.record, row.defect)
        )
    return records_by_file


def test_plain_and_gzipped_files_give_the_same_records(spark, tmp_path):
    bodies = [
        b"",
        response("inner", "p", 1),
        random.Random(1).randbytes(2_500_000),
        b"last",
    ]
    records = [response(f"r{n}", "p", n, body=body) for n, body in enumerate(bodies)]
    crawl_dir = tmp_path / "crawl é 100%"
    crawl_dir.mkdir()
    (crawl_dir / "plain.warc").write_bytes(b"".join(records))
    (crawl_dir / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "notes.txt").write_bytes(records[0])

    records_df = read_warc(spark, str(tmp_path))
    expected = [(record.removesuffix(b"\r\n\r\n"), None) for record in records]
    filenames = ("plain.warc", "members.warc.gz", "whole.warc.gz")
    assert group_by_file(records_df) == dict.fromkeys(filenames, expected)
    assert "Exchange" not in get_physical_plan(records_df)


def test_reports_corruption_and_preserves_valid_records(spark, tmp_path):
    valid_record = response("a", "p", 1, body=b"x" * 99)
    no_length_record = b"WARC/1.0\r\nWARC-Type: x\r\n\r\n"
    compressed = gzip.compress(valid_record)
    files = {
        "cut.warc": valid_record + valid_record[:-20],
        "headless.warc": b"junk\n" + no_length_record + b"\xff\r\n\r\n" + valid_record,
        "cut.warc.gz": compressed + compressed[:40],
        "plain.warc.gz": valid_record,
        "empty.warc": b"",
    }
    for filename, content in files.items():
        (tmp_path / filename).write_bytes(content)
    valid_row = (valid_record[:-4], None)
    assert group_by_file(read_warc(spark, str(tmp_path))) == {
        "cut.warc": [valid_row, (valid_record[:-20], "cut off")],
        "headless.warc": [(no_length_record, "no length"), valid_row],
        "cut.warc.gz": [valid_row, (None, "bad compression")],
        "plain.warc.gz": [(None, "bad compression")],
    }


def test_resolves_revisit_across_files(spark, tmp_path):
    assert read_warc(spark, str(tmp_path)).collect() == []
    truncated_record = response("cut", "p", 2, MONDAY, body=b"x" * 99)[:-20]
    (tmp_path / "first.warc").write_bytes(
        response("full", "p", 1, MONDAY) + truncated_record
    )
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(revisit("again", "p", 3, MONDAY))
    )
    (row,) = resolve_revisits(parse_records(read_warc(spark, str(tmp_path)))).collect()
    assert (row.record_id, row.outcome, row.payload) == ("again", "resolved", b"full")
