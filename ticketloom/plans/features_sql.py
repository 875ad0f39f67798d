"""DuckDB SQL equivalents of the `features` jobs."""

from ticketloom.plans.common_sql import CORPUS, buckets, query

_TERM_OCCURRENCES = f"""{CORPUS},
documents AS (SELECT row_number() OVER () AS document, * FROM corpus WHERE len(tokens) > 0),
{buckets("(SELECT DISTINCT unnest(tokens) AS token FROM corpus)")},
uses AS (
    SELECT document, unique_key, token AS term, (hash % 16384)::INT AS bucket,
           (hash % 4096)::INT AS small_bucket
    FROM (SELECT document, unique_key, unnest(tokens) AS token FROM documents)
    JOIN hashes USING (token))"""


def _tfidf(key: str) -> str:
    return f"""
    SELECT unique_key, {key}, tf, df,
           if(df < 10, 0, tf * ln(((SELECT count(*) FROM documents) + 1) / (df + 1))) AS weight
    FROM (SELECT unique_key, {key}, count(*)::INT AS tf, count(*) OVER (PARTITION BY {key}) AS df
          FROM uses GROUP BY document, unique_key, {key})"""


TFIDF_HASHED = query(_TERM_OCCURRENCES, _tfidf("bucket"))

TFIDF_TERMS = query(_TERM_OCCURRENCES, _tfidf("term"))

TOKEN_BUCKETS = query(
    _TERM_OCCURRENCES,
    """
    SELECT term AS token, count(*) AS occurrences,
           bucket AS classifier_bucket, small_bucket AS regressor_bucket,
           count(*) OVER (PARTITION BY bucket) - 1 AS classifier_collisions,
           count(*) OVER (PARTITION BY small_bucket) - 1 AS regressor_collisions
    FROM uses GROUP BY term, bucket, small_bucket""",
)
