"""DuckDB SQL equivalents of the `ingest` plans."""

from ticketloom.plans.common_sql import HISTORIC, TICKETS, query

NORMALIZED_SOURCE = HISTORIC

INGESTED_TICKETS = query(
    TICKETS, " SELECT *, year(created_date)::INT AS year FROM tickets"
)

TICKETS_PER_YEAR = query(
    TICKETS,
    """
    SELECT year(created_date)::INT AS year, count(*) AS tickets,
           count(DISTINCT unique_key) AS distinct_keys,
           min(created_date) AS first_created, max(created_date) AS last_created
    FROM tickets GROUP BY 1""",
)
