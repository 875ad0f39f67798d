"""Jobs that ingest downloaded CSV pages into the raw and preprocessed ticket tables."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.functions.expressions import total
from ticketloom.operators.joins import broadcast_if_small, join_lookup
from ticketloom.operators.pages import (
    DOWNLOAD_KEY_COLUMNS,
    summarize_attempt_outcomes,
    audit_pages,
    parse_page_records,
    with_checksum,
)
from ticketloom.plans.preprocess import (
    PREPROCESSED_COLUMNS,
    ensure_preprocessed,
    preprocessed,
)
from ticketloom.project import PREPROCESSED, Project
from ticketloom.sources.tables import API_PAGE_TABLES, SCHEMAS, read_table
from ticketloom.sources.tickets import normalize
from ticketloom.sources.workspace import Output

log = logging.getLogger(__name__)

MAIN_PULL = "export_pages"

RAW_TICKETS = "raw_tickets"
TICKET_STORE = "ticket_store"
STORED_PAGES = "ticket_store_pages"

# A default-sized part parses in a few seconds, which bounds the work lost if a run is interrupted.
PART_BYTES_PER_CORE = 2 * 2**20

# Identify a stored ticket's source record; null for tickets that did not come from a page.
_LINEAGE_COLUMNS = {"page_no": "bigint", "record_no": "int", "attempt": "int"}


def consolidate_export_pages(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    pull: str = MAIN_PULL,
    part_bytes: int | None = None,
) -> DataFrame:
    """Parse downloaded CSV pages into one raw table with all ticket fields as strings.

    Uses the latest valid download of each page. The table is written in parts, each with a manifest
    of its downloads, so a rerun after an interruption or a new download parses only what is missing.
    `pull` names the source table of pages, and each pull has its own raw table.
    """
    project = Project(spark, data_dir, workspace)
    downloads = project.table(pull)
    name = _pull_output_name(RAW_TICKETS, pull)
    audit = ensure_page_audit(project, pull).table("pages")
    selected = audit.filter(F.col("records") > 0).select(
        *DOWNLOAD_KEY_COLUMNS, "records", "bytes"
    )

    existing_parts = list(project.workspace.versions(name, project.stamp()))
    processed = _read_parts(existing_parts, "downloads", like=selected)
    batches = _split_page_batches(
        selected.join(processed, list(DOWNLOAD_KEY_COLUMNS), "anti"), part_bytes
    )
    new_parts = [_store_part(project, name, downloads, pages) for pages in batches]

    records = _read_parts(
        existing_parts + new_parts, "records", like=parse_page_records(downloads)
    )
    if existing_parts:
        superseded = processed.join(
            selected, list(DOWNLOAD_KEY_COLUMNS), "anti"
        ).checkpoint()
        records = join_lookup(records, superseded, DOWNLOAD_KEY_COLUMNS, "anti")
    return records.drop("attempt", "checksum")


def pages_to_refetch(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    pull: str = MAIN_PULL,
) -> DataFrame:
    """List the pages with no valid download, along with why their last attempt failed."""
    pages = ensure_page_audit(Project(spark, data_dir, workspace), pull).table("pages")
    return pages.filter(F.isnull("attempt")).select(
        "page_no", "last_attempt", "last_defect"
    )


def download_outcomes(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    pulls: Sequence[str] = API_PAGE_TABLES,
) -> DataFrame:
    """Count download attempts by outcome for each pull, to help tune the retry limit."""
    project = Project(spark, data_dir, workspace)
    counts = (
        summarize_attempt_outcomes(project.table(pull)).select(
            F.lit(pull).alias("pull"), "*"
        )
        for pull in pulls
    )
    return reduce(DataFrame.union, counts)


def append_downloaded_tickets(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    *,
    delivery: str | None = None,
    part_bytes: int | None = None,
) -> DataFrame:
    """Append pages from export_pages, or from another `delivery`, to the preprocessed tickets.

    The load is idempotent and independent of delivery order: the store keeps each page's highest
    valid attempt. Only new pages and those with a higher attempt than the stored one are parsed, and
    existing data is never rewritten. Returns all tickets in the store.
    """
    project = Project(spark, data_dir, workspace)
    source = ensure_preprocessed(project)
    null_lineage = {
        name: F.lit(None).cast(dtype) for name, dtype in _LINEAGE_COLUMNS.items()
    }
    base_df = _with_year(source.table(PREPROCESSED).withColumns(null_lineage))
    base = project.workspace.ensure_table(
        TICKET_STORE, source.stamp, lambda: base_df, ["year"]
    )

    if delivery:
        downloads = read_table(spark, delivery, SCHEMAS["export_pages"])
        audit = audit_pages(downloads).checkpoint()
    else:
        downloads, audit = project.table("export_pages"), ensure_page_audit(
            project
        ).table("pages")
    valid_pages = audit.filter(F.col("attempt").isNotNull()).select(
        *DOWNLOAD_KEY_COLUMNS, "records", "bytes"
    )

    def with_stored_attempt(pages: DataFrame, parts: list[Output]) -> DataFrame:
        stored = _read_parts(parts, "downloads", like=valid_pages).groupBy("page_no")
        return pages.join(
            stored.agg(F.max("attempt").alias("stored")), "page_no", "left"
        )

    parts = list(project.workspace.versions(STORED_PAGES))
    rules_stamp = project.stamp("lexicon", "label_map")
    pending = (
        with_stored_attempt(valid_pages, parts)
        .filter("stored IS NULL OR attempt > stored")
        .drop("stored")
    )
    parts += [
        _store_pages(project, downloads, batch, rules_stamp)
        for batch in _split_page_batches(pending, part_bytes)
    ]

    appended = _read_parts(
        [part for part in parts if part.facts["rules"] == rules_stamp],
        "tickets",
        like=base_df,
    )
    # Reprocess stored text after a lexicon or label map change, as the delivery may no longer exist.
    if stale_parts := [part for part in parts if part.facts["rules"] != rules_stamp]:
        reprocessed = preprocessed(
            project,
            _read_parts(stale_parts, "tickets", like=base_df),
            *_LINEAGE_COLUMNS,
        )
        appended = appended.union(_with_year(reprocessed))
    manifest = _read_parts(parts, "downloads", like=valid_pages)
    superseded = with_stored_attempt(manifest, parts).filter("attempt < stored")
    current = join_lookup(
        appended, superseded.checkpoint(), ["page_no", "attempt"], "anti"
    )
    return base.table(TICKET_STORE).union(current).drop("attempt")


def ensure_page_audit(project: Project, pull: str = MAIN_PULL) -> Output:
    """Materialize the per-page validation results of a pull as the `pages` table, if needed."""

    def build(output: Output) -> None:
        pages = output.write_table("pages", audit_pages(project.table(pull)))
        output.facts["pages_to_refetch"] = pages.filter(F.isnull("attempt")).count()

    audit = project.workspace.ensure(
        _pull_output_name("page_audit", pull), project.stamp(pull), build
    )
    if refetch_count := audit.facts["pages_to_refetch"]:
        log.warning(
            "%d pages must be fetched again; pages_to_refetch lists them", refetch_count
        )
    return audit


def _pull_output_name(output: str, pull: str) -> str:
    return output if pull == MAIN_PULL else f"{output}_of_{pull}"


def _read_parts(parts: list[Output], table: str, like: DataFrame) -> DataFrame:
    """Read `table` from all parts in a single scan, using the schema of `like`."""
    if not parts:
        return like.limit(0)
    reader = like.sparkSession.read.schema(like.schema).option(
        "ignoreInvalidPartitionPaths", True
    )
    return reader.parquet(*(part.table_path(table) for part in parts)).select(
        like.columns
    )


def _split_page_batches(pages: DataFrame, size: int | None) -> list[DataFrame]:
    """Split pages by page number range into batches of roughly `size` bytes."""
    size = (
        size or PART_BYTES_PER_CORE * pages.sparkSession.sparkContext.defaultParallelism
    )
    num_batches = math.ceil(pages.agg(total("bytes")).first()[0] / size)
    if num_batches <= 1:
        return [pages] * num_batches
    pages, page_no = pages.checkpoint(), F.col("page_no")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    min_page, split_points, max_page = pages.agg(
        F.min(page_no), F.percentile_approx(page_no, quantiles), F.max(page_no)
    ).first()
    bounds = sorted({min_page - 1, *split_points, max_page})
    return [
        pages.filter((page_no > low) & (page_no <= high))
        for low, high in pairwise(bounds)
    ]


def _write_page_manifest(
    downloads: DataFrame, pages: DataFrame, part: Output
) -> DataFrame:
    """Write a part's manifest of downloads and return their parsed records."""
    manifest = part.write_table("downloads", pages)
    min_page, max_page, row_count = manifest.agg(
        F.min("page_no"), F.max("page_no"), total("records")
    ).first()
    part.facts["rows"] = row_count
    in_range = with_checksum(
        downloads.filter(F.col("page_no").between(min_page, max_page))
    )
    return parse_page_records(
        in_range.join(broadcast_if_small(manifest), list(DOWNLOAD_KEY_COLUMNS), "semi")
    )


def _store_part(
    project: Project, name: str, downloads: DataFrame, pages: DataFrame
) -> Output:
    def build(part: Output) -> None:
        part.write_table("records", _write_page_manifest(downloads, pages, part))

    return project.workspace.publish(name, project.stamp(), build)


def _store_pages(
    project: Project, downloads: DataFrame, pages: DataFrame, rules_stamp: str
) -> Output:
    def build(part: Output) -> None:
        normalized = normalize(
            _write_page_manifest(downloads, pages, part), *_LINEAGE_COLUMNS
        )
        part.write_table(
            "tickets",
            _with_year(preprocessed(project, normalized, *_LINEAGE_COLUMNS)),
            ["year"],
        )
        part.facts["rules"] = rules_stamp

    return project.workspace.publish(STORED_PAGES, "", build)


def _with_year(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        *PREPROCESSED_COLUMNS, F.year("created_date").alias("year"), *_LINEAGE_COLUMNS
    )
