"""Resolve WARC "not modified" revisit records to their original responses.

The as-of join uses metadata only. It is range-partitioned by URL and time to avoid skew from
frequently captured URLs. Payloads are shuffled only when a revisit references them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketloom.functions.expressions import evaluate_once
from ticketloom.llm.spread import (
    partition_by_range,
    salted_join,
    select_one_per_identity,
)
from ticketloom.llm.storage import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# HTTP status codes whose responses contain the full resource.
FULL_STATUSES = (200, 203)

# Headers that a 304 must not update (RFC 9111, section 3.2): those that describe the stored
# payload, and hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Tracking query parameters, which never affect the content returned.
TRACKING_PARAMETERS = r"^(utm_\w+|gclid|fbclid)(=|$)"

_BLANK_LINE = "\r\n\r\n"
_URL_PATTERN = r"^<?([^:/?#]+://[^/?#>]*)?([^?#>]*)\??([^#>]*)"


def canonical_url(url: Column) -> Column:
    """Normalise a URL by lowercasing its scheme and host and sorting its query parameters.

    Default ports, tracking parameters and the fragment are dropped. Null or blank URLs return null.
    """
    origin, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    origin = F.regexp_replace(
        F.lower(origin), r"^(?:(http://.*):80|(https://.*):443)$", "$1$2"
    )
    path = F.when((path == "") & (origin != ""), "/").otherwise(path)
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS)
    )
    full_url = F.concat(
        origin, path, F.lit("?"), F.array_join(F.sort_array(parameters), "&")
    )
    return F.regexp_substr(full_url, F.lit(r"(?s)^.*[^?]"))


def parse_records(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse uncompressed WARC records, one per row, into the input schema of `resolve_revisits`.

    Missing or malformed fields are null.
    """
    content = F.col(record_col).cast("binary")
    with_headers = df.select(
        content.alias("content"),
        evaluate_once(F.substring_index(content.cast("string"), _BLANK_LINE, 2)).alias(
            "heads"
        ),
    )
    warc, http = (F.get(F.split("heads", _BLANK_LINE), index) for index in (0, 1))
    sections = with_headers.select(
        "content", "heads", warc.alias("warc"), http.alias("http")
    )

    def get_field(name: str) -> Column:
        pattern = rf"(?i)\r\n{name}:[ \t]*([^\r]*[^\r \t])"
        return F.get(F.regexp_extract_all("warc", F.lit(pattern), 1), 0)

    separator_len = len(_BLANK_LINE)
    payload_len = (
        get_field("Content-Length").try_cast("int")
        - F.octet_length("http")
        - separator_len
    )
    return sections.select(
        get_field("WARC-Record-ID").alias("record_id"),
        get_field("WARC-Type").alias("record_type"),
        get_field("WARC-Target-URI").alias("target_uri"),
        get_field("WARC-Date").try_cast("timestamp").alias("date"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Payload-Digest").alias("payload_digest"),
        (
            get_field("WARC-Truncated").isNotNull()
            | (
                F.length("content") - F.octet_length("heads") - separator_len
                < payload_len
            )
        ).alias("truncated"),
        F.regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(F.col("http")).alias("headers"),
        F.col("content")
        .substr(F.octet_length("heads") + separator_len + 1, payload_len)
        .alias("payload"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per server-not-modified revisit, repeats included, with the response it stands for.

    Its candidate is the latest full, untruncated response for the same canonical URL from strictly
    before it; of simultaneous ones, that with the greatest `record_id`. The `outcome` is

    - "resolved" if their validators agree. The row then has the candidate's `status` and `payload`,
      and its `headers` as updated by the revisit's. With other outcomes these three are null.
    - "validator_mismatch" if they differ: the content changed in a capture that is not here.
    - "unverified" if the two share no validator.
    - "no_original" if there is no candidate, as for a revisit without URL or date.

    The other columns are `record_id`, `url`, `date`, `original_id` and `original_date`.
    """
    is_full_response = (
        (F.col("record_type") == "response")
        & F.col("status").isin(*FULL_STATUSES)
        & ~F.col("truncated").eqNullSafe(True)
        & F.col("payload").isNotNull()
    )
    is_not_modified = F.col("profile").contains(NOT_MODIFIED_PROFILE)
    is_revisit = (F.col("record_type") == "revisit") & is_not_modified
    response = F.struct("status", "headers", "payload_digest", "payload")
    capture = F.struct(
        "date", "record_id", F.xxhash64("target_uri", response).alias("content")
    )
    classified = records.select(
        F.when(is_full_response, capture).alias("capture"),
        F.when(is_revisit, F.struct("record_id", "headers", "payload_digest")).alias(
            "revisit"
        ),
        canonical_url(F.col("target_uri")).alias("url"),
        "date",
        response.alias("response"),
    )
    events = materialize(classified.drop("response"))
    has_join_keys = F.col("url").isNotNull() & F.col("date").isNotNull()
    events = events.filter(
        F.col("revisit").isNotNull() | (F.col("capture").isNotNull() & has_join_keys)
    )

    revisits = materialize(_with_latest_capture(events))
    capture_counts = events.groupBy("capture").count()
    capture_counts = capture_counts.join(
        revisits.select("capture").distinct(), "capture"
    )
    # The single-row generator stops Catalyst from inlining the parsing into the join's filters.
    originals = select_one_per_identity(
        classified.select(F.inline(F.array(F.struct("capture", "response")))),
        F.col("capture"),
        capture_counts.withColumnRenamed("capture", "identity"),
    )
    joined = salted_join(revisits, originals, "capture").withColumn(
        "outcome", _outcome()
    )
    is_resolved = F.col("outcome") == "resolved"
    headers = _merge_headers(F.col("response.headers"), F.col("revisit.headers"))
    return joined.select(
        "revisit.record_id",
        "url",
        "date",
        "outcome",
        F.col("capture.record_id").alias("original_id"),
        F.col("capture.date").alias("original_date"),
        F.when(is_resolved, F.col("response.status")).alias("status"),
        F.when(is_resolved, headers).alias("headers"),
        F.when(is_resolved, F.col("response.payload")).alias("payload"),
    )


def _with_latest_capture(events: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier `capture` of its URL."""
    # Nulls sort first, so a revisit precedes captures with the same timestamp.
    partitioned = partition_by_range(
        events, "url", "date", "capture", "revisit.record_id"
    )
    # One row per range: carry over the last preceding capture for URLs that span range boundaries.
    last_capture = F.max(
        F.when(F.col("capture").isNotNull(), F.struct("url", "capture"))
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = partitioned.groupBy("_range").agg(last_capture.alias("last"))
    carryover = carryover.select(
        "_range", F.max("last").over(preceding_ranges).alias("carried")
    )

    url_window = Window.partitionBy("_range", "url").orderBy("date", "capture")
    latest = F.coalesce(
        F.last("capture", ignorenulls=True).over(
            url_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        F.when(F.col("carried.url") == F.col("url"), F.col("carried.capture")),
    )
    joined = partitioned.join(F.broadcast(carryover), "_range")
    return joined.select("url", "date", "revisit", latest.alias("capture")).dropna(
        subset="revisit"
    )


def _outcome() -> Column:
    """Derive the outcome by comparing the validators of a revisit and its candidate.

    A payload digest mismatch rejects the candidate. Otherwise ETag takes precedence, followed by
    Last-Modified and then the digest.
    """

    def get_header_pair(name: str) -> list[Column]:
        return [
            _get_header(F.col(f"{side}.headers"), name)
            for side in ("revisit", "response")
        ]

    new_etag, old_etag = get_header_pair("etag")
    # A weak ETag matches a stored weak or strong ETag; a strong ETag requires an exact match.
    same_etag = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    new_date, old_date = get_header_pair("last-modified")
    new_digest = F.upper("revisit.payload_digest")
    old_digest = F.upper("response.payload_digest")
    same_digest = F.when(
        F.substring_index(new_digest, ":", 1) == F.substring_index(old_digest, ":", 1),
        new_digest == old_digest,
    )
    is_match = F.coalesce(
        F.when(~same_digest, False), same_etag, new_date == old_date, same_digest
    )
    return (
        F.when(F.col("capture").isNull(), "no_original")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("unverified")
    )


def _merge_headers(stored: Column, incoming: Column) -> Column:
    """Upsert the unprotected incoming headers, replacing all stored headers of the same name."""
    stored, incoming = (
        F.coalesce(headers, F.array()) for headers in (stored, incoming)
    )
    connection = F.array_join(_filter_headers(incoming, "connection")["value"], ",")
    protected = F.concat(
        F.lit(list(PROTECTED_HEADERS)), F.split(F.lower(connection), r"\s*,\s*")
    )
    updates = F.filter(
        incoming, lambda header: ~F.array_contains(protected, F.lower(header["name"]))
    )
    replaced = F.array_except(
        F.transform(incoming["name"], lambda name: F.lower(name)), protected
    )
    unchanged = F.filter(
        stored,
        lambda header: ~F.array_contains(replaced, F.lower(header["name"])).eqNullSafe(
            True
        ),
    )
    return F.concat(unchanged, updates)


def _filter_headers(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)


def _get_header(headers: Column, name: str) -> Column:
    return F.get(_filter_headers(headers, name), 0)["value"]


def _parse_headers(header_block: Column) -> Column:
    """Parse the headers after the status line into (`name`, `value`), joining folded lines."""
    lines = F.split(F.regexp_replace(header_block, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        lambda line: F.struct(
            F.trim(F.substring_index(line, ":", 1)).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")).alias(
                "value"
            ),
        ),
    )
