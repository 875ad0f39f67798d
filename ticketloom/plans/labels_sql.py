"""DuckDB SQL equivalents of the `labels` plans."""

from ticketloom.plans.common_sql import LABELLED, labelled, query, strip_whitespace


def _rank_by_frequency(column: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, {column} NULLS LAST)::INT AS rank,
           {column}, count(*) AS tickets
    FROM labelled GROUP BY {column}"""


TOP_RAW_LABELS = query(LABELLED, f"{_rank_by_frequency('problem')} QUALIFY rank <= 30")

TOP_CANONICAL_LABELS = query(
    LABELLED, f"{_rank_by_frequency('label')} QUALIFY rank <= 30"
)

LABEL_RANK_COMPARISON = query(
    LABELLED,
    f"""
    SELECT rank, problem AS raw_label, r.tickets AS raw_count,
           label AS canonical_label, c.tickets AS canonical_count
    FROM ({_rank_by_frequency("problem")}) r LEFT JOIN ({_rank_by_frequency("label")}) c USING (rank) WHERE rank <= 15""",
)

LABEL_MERGE_SUMMARY = query(
    LABELLED,
    """
    SELECT count(DISTINCT [problem]) AS raw_labels, count(DISTINCT [label]) AS canonical_labels,
           raw_labels - canonical_labels AS collapsed
    FROM labelled""",
)

LABEL_SPELLING_AUDIT = query(
    """
spellings AS (
    SELECT problem, true AS is_current FROM tickets_current
    UNION ALL SELECT complaint_type, false FROM tickets_historic)""",
    f"""
    SELECT problem, label,
           lower({strip_whitespace("problem")}) IN (SELECT raw_label FROM label_map) AS is_mapped,
           count(*) FILTER (is_current) AS current_tickets,
           count(*) FILTER (NOT is_current) AS historic_tickets
    FROM ({labelled("spellings")}) WHERE problem IS NOT NULL GROUP BY problem, label""",
)
