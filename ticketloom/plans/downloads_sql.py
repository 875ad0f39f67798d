"""DuckDB SQL equivalents of the `downloads` jobs."""

from ticketloom.plans.common_sql import TICKETS, labelled, normalized, query, tokenised
from ticketloom.sources.tables import API_PAGE_TABLES
from ticketloom.sources.tickets import TICKET_COLUMNS, get_column_aliases

# Parse each download into CSV fields, indexed by record number and position within the record.
_DOWNLOADS_TEMPLATE = r"""
cut AS (
    SELECT page_no, attempt, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS n
    FROM (SELECT *, regexp_extract_all(body, '("[^"]*"|[^",\n])*[,\n]') AS pieces
          FROM {pull})),
numbered AS (
    SELECT *, piece[:-2] AS written,
           count(*) FILTER (piece[-1] = chr(10)) OVER (
               PARTITION BY page_no, attempt ORDER BY n
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::INT AS record_no
    FROM cut),
fields AS (
    SELECT page_no, attempt, record_no,
           row_number() OVER (PARTITION BY page_no, attempt, record_no ORDER BY n) AS place,
           count(*) OVER (PARTITION BY page_no, attempt, record_no) AS width,
           if(written[1] = '"', replace(written[2:-2], '""', '"'), written) AS value
    FROM numbered),
downloads AS (
    SELECT page_no, attempt,
           CASE WHEN body IS NULL THEN 'no body'
                WHEN NOT ends_with(body, chr(10)) THEN 'breaks off'
                WHEN len(string_split(body, '"')) % 2 = 0 THEN 'open quote'
                WHEN widths > 1 THEN 'wrong field count' END AS defect
    FROM {pull}
    LEFT JOIN (SELECT page_no, attempt, count(DISTINCT width) AS widths FROM fields GROUP BY ALL)
    USING (page_no, attempt))"""

_DOWNLOADS = _DOWNLOADS_TEMPLATE.format(pull="export_pages")

_VALUES = ", ".join(
    f"max(nullif(nullif(f.value, ''), 'N/A')) FILTER (h.value IN {get_column_aliases(name)}) AS {name}"
    for name in TICKET_COLUMNS
)

_RECORDS = f"""
    SELECT page_no, f.record_no, {_VALUES}
    FROM (SELECT page_no, max(attempt) AS attempt FROM downloads WHERE defect IS NULL GROUP BY ALL)
    JOIN fields f USING (page_no, attempt) JOIN fields h USING (page_no, attempt, place)
    WHERE h.record_no = 0 AND f.record_no > 0
    GROUP BY page_no, f.record_no"""

CONSOLIDATED_PAGES = query(_DOWNLOADS, _RECORDS)

_NORMALIZED_RECORDS = normalized(
    "records", "problem", "problem_detail", "location_type", "page_no", "record_no"
)

TICKET_STORE = query(
    TICKETS,
    _DOWNLOADS,
    f"""
records AS ({_RECORDS}),
together AS (SELECT * FROM tickets UNION ALL BY NAME {_NORMALIZED_RECORDS}),
labelled AS ({labelled("together")})""",
    f"""
    SELECT unique_key, created_date, closed_date, agency, problem, label AS label_canonical,
           problem_detail, borough, incident_zip, latitude, longitude, status, tokens,
           year(created_date)::INT AS year, page_no, record_no
    FROM ({tokenised("labelled")})""",
)

PAGES_TO_REFETCH = query(
    _DOWNLOADS,
    """
    SELECT page_no, max(attempt) AS last_attempt, arg_max(defect, attempt) AS last_defect
    FROM downloads GROUP BY page_no HAVING count(defect) = count(*)""",
)

_OUTCOMES_TEMPLATE = query(
    _DOWNLOADS_TEMPLATE,
    """
    SELECT '{pull}' AS pull, attempt,
           coalesce(defect, if(attempt = secured_at, 'first sound', 'sound again')) AS outcome,
           count(*) AS downloads, coalesce(sum(strlen(body)), 0)::BIGINT AS bytes
    FROM downloads JOIN {pull} USING (page_no, attempt)
    LEFT JOIN (SELECT page_no, min(attempt) AS secured_at FROM downloads
               WHERE defect IS NULL GROUP BY ALL) USING (page_no)
    GROUP BY ALL""",
)

DOWNLOAD_OUTCOMES = " UNION ALL ".join(
    f"({_OUTCOMES_TEMPLATE.format(pull=pull)})" for pull in API_PAGE_TABLES
)
