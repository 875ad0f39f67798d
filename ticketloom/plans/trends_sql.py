"""DuckDB reference queries for the `trends` jobs."""

from ticketloom.plans.common_sql import BOROUGH_EXPR, CORPUS, LABELLED, query


def spikes(source_table: str, zero_fill: bool = False, area: str = "'city'") -> str:
    """Build the CTEs that compute `spikes` per `area` from a table with created_date and tokens."""
    zero_fill_sql = """
        UNION ALL SELECT area, term, unnest(range(first_period, last_period + 1)), 0
        FROM recent, span"""
    return f"""
dated AS (
    SELECT {area} AS area, created_date, tokens,
           floor(epoch(created_date) / 2592000)::BIGINT AS period
    FROM {source_table} WHERE created_date IS NOT NULL),
span AS (
    SELECT max(created_date) - INTERVAL 30 DAYS AS since,
           min(period) AS first_period, max(period) AS last_period
    FROM dated),
uses AS (SELECT *, unnest(tokens) AS term FROM dated WHERE area IS NOT NULL),
recent AS (
    SELECT area, term, count(*) AS recent_count FROM uses, span WHERE created_date >= since
    GROUP BY area, term HAVING count(*) >= 50),
history AS (
    SELECT area, term, avg(n) AS hist_mean, coalesce(stddev_samp(n), 1) AS hist_sd
    FROM (SELECT area, term, period, sum(n)::BIGINT AS n
          FROM (SELECT area, term, period, 1 AS n FROM uses {zero_fill_sql if zero_fill else ""})
          GROUP BY area, term, period)
    GROUP BY area, term),
spikes AS (
    SELECT *, (recent_count - hist_mean) / hist_sd AS z_score
    FROM recent JOIN history USING (area, term) WHERE hist_sd > 0 AND z_score > 3
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY round(z_score, 6) DESC, term) <= 50)"""


TERM_SPIKES = query(CORPUS, spikes("corpus"), " SELECT * EXCLUDE (area) FROM spikes")

ZERO_FILLED_TERM_SPIKES = query(
    CORPUS, spikes("corpus", zero_fill=True), " SELECT * EXCLUDE (area) FROM spikes"
)

BOROUGH_TERM_SPIKES = query(
    CORPUS,
    spikes("corpus", zero_fill=True, area=BOROUGH_EXPR),
    " SELECT area AS borough, * EXCLUDE (area) FROM spikes",
)

DAILY_VOLUME_ANOMALIES = query(
    LABELLED,
    f"""
counts AS (
    SELECT kind, name, day, count(*) AS tickets
    FROM (SELECT unnest(['city', 'label', 'borough']) AS kind,
                 unnest(['all', label, area]) AS name, created_date::DATE AS day
          FROM (SELECT *, {BOROUGH_EXPR} AS area FROM labelled))
    WHERE name IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
histories AS (
    SELECT c.kind, c.name, c.day, avg(coalesce(h.tickets, 0)) AS hist_mean,
           stddev_samp(coalesce(h.tickets, 0)) AS hist_sd
    FROM (SELECT *, day - unnest(range(1, 31))::INT AS earlier FROM counts
          WHERE day - 30 >= (SELECT min(day) FROM counts)) c
    LEFT JOIN counts h ON h.kind = c.kind AND h.name = c.name AND h.day = c.earlier
    GROUP BY ALL)""",
    """
    SELECT *, (tickets - hist_mean) / nullif(hist_sd, 0) AS z_score,
           coalesce(tickets >= 50 AND round(z_score, 6) > 3, false) AS is_spike
    FROM counts LEFT JOIN histories USING (kind, name, day)""",
)
