"""DuckDB reference query for the `topics` job that needs no model fitting."""

from ticketloom.plans.common_sql import CORPUS, query

TOPIC_VOCABULARY = query(
    CORPUS,
    """
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
           count(*) AS occurrences, count(DISTINCT document) AS documents
    FROM (SELECT row_number() OVER () AS document, unnest(tokens) AS term
          FROM corpus WHERE len(tokens) >= 2)
    GROUP BY term HAVING documents >= 10 QUALIFY term_index < 2000""",
)
