"""DuckDB reference queries for the output of the `streams` jobs once the whole feed is consumed."""

from ticketloom.plans.common_sql import CLASSIFIED_FEED, CORPUS, FEED, query
from ticketloom.plans.geography_sql import placed
from ticketloom.plans.trends_sql import spikes
from ticketloom.plans.triage_sql import LATEST_TICKETS

# Omits the processing timestamp, which is non-deterministic.
CLASSIFIED_TICKETS = query(
    CLASSIFIED_FEED,
    """
    SELECT unique_key, problem_detail AS original_text, s.label AS predicted_category,
           probability AS confidence, created_date
    FROM feed JOIN scores s USING (tokens) WHERE rank = 1""",
)

CLASS_PROBABILITIES = query(
    CLASSIFIED_FEED,
    """
    SELECT unique_key, created_date, agency, borough, latitude, longitude, problem_detail,
           (list_position(ranks, 1) - 1)::INT AS prediction, probability
    FROM feed JOIN (SELECT tokens, list(rank ORDER BY label) AS ranks,
                           list(probability ORDER BY label) AS probability
                    FROM scores GROUP BY tokens) USING (tokens)""",
)

FINAL_PULSE = query(
    LATEST_TICKETS,
    """
    SELECT (SELECT count(*) FROM ticket_feed) AS rows_seen, count(*) AS newest_rows,
           count(*) FILTER (actual_category = predicted_category) AS agreeing,
           agreeing / nullif(newest_rows, 0) AS agreement,
           min(created_date) AS oldest_shown, max(created_date) AS most_recent
    FROM newest""",
)

DAILY_AGREEMENT = query(
    CLASSIFIED_FEED,
    """
    SELECT created_date::DATE AS day, predicted_category, count(*) AS tickets,
           count(*) FILTER (label = predicted_category) AS agreeing,
           avg(confidence) AS mean_confidence
    FROM classified WHERE created_date IS NOT NULL GROUP BY ALL""",
)

DISTRICT_VOLUME = query(
    CLASSIFIED_FEED,
    placed("classified"),
    """
    SELECT coalesce(district, 'none') AS district, predicted_category, count(*) AS tickets,
           max(created_date) AS latest_created
    FROM placed GROUP BY ALL""",
)

FINAL_SPIKES = query(
    CORPUS,
    FEED,
    """
everything AS (
    SELECT created_date, tokens FROM corpus UNION ALL SELECT created_date, tokens FROM feed)""",
    spikes("everything"),
    " SELECT * EXCLUDE (area) FROM spikes",
)
