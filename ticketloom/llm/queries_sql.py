"""DuckDB reference queries for the corpus query results that can be expressed in SQL."""

_TEXTS_CTE = """
texts AS (
    SELECT doc_id, source, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
"""

EXACT_DUPLICATE_GROUPS = f"""
WITH {_TEXTS_CTE}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""

# For any choice of capped sources, allocating the remaining budget gives a lower bound on the true
# words per unit of weight, so the query takes the maximum level.
MIX_TARGETS = rf"""
WITH {_TEXTS_CTE},
sized AS (
    SELECT doc_id, source, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS size FROM texts
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized
    GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source)
)
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
