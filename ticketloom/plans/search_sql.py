"""DuckDB reference query for the exact nearest-neighbour job in `search`."""

from ticketloom.plans.common_sql import labelled, query

PROBE_MATCHES = query(
    f"""
pairs AS (
    SELECT probe_id, phrase, unique_key, label, problem_detail,
           list_cosine_similarity(p.embedding::DOUBLE[], t.embedding::DOUBLE[]) AS similarity
    FROM probe_phrases p, ({labelled("ticket_vectors")}) t)""",
    """
    SELECT probe_id,
           row_number() OVER (
               PARTITION BY probe_id
               ORDER BY similarity DESC, unique_key, problem_detail, label NULLS LAST)::INT AS rank,
           * EXCLUDE (probe_id)
    FROM pairs QUALIFY rank <= 3""",
)
