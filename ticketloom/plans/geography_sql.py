"""DuckDB SQL equivalents of the `geography` plans."""

from ticketloom.plans.common_sql import (
    BOROUGH_EXPR,
    CORPUS,
    RESOLUTION_HOURS_EXPR,
    TICKETS,
    lower_median,
    query,
)


def placed(source: str) -> str:
    """Build the `placed` CTE, adding `district` to `source` by ray casting against each ring."""
    return f"""
rings AS (
    SELECT district, polygon, unnest(rings) AS corners, generate_subscripts(rings, 1) AS ring
    FROM (SELECT boro_cd AS district, unnest(polygons) AS rings,
                 generate_subscripts(polygons, 1) AS polygon FROM districts)),
edges AS (
    SELECT district, polygon, ring, a.lon AS ax, a.lat AS ay, b.lon AS bx, b.lat AS by_,
           least(a.lat, b.lat) AS low, greatest(a.lat, b.lat) AS high
    FROM (SELECT *, unnest(corners[:-2]) AS a, unnest(corners[2:]) AS b FROM rings)),
ring_tests AS (
    SELECT latitude, longitude, district, polygon, ring,
           bool_or(side = 0 AND longitude BETWEEN least(ax, bx) AND greatest(ax, bx)) AS touches,
           count(*) FILTER (latitude < high AND side * (by_ - ay) > 0) % 2 = 1 AS encloses
    FROM (SELECT *, (bx - ax) * (latitude - ay) - (by_ - ay) * (longitude - ax) AS side
          FROM (SELECT DISTINCT latitude, longitude FROM {source})
          JOIN edges ON latitude BETWEEN low AND high)
    GROUP BY ALL),
containing AS (
    SELECT DISTINCT latitude, longitude, district FROM ring_tests
    GROUP BY latitude, longitude, district, polygon
    HAVING bool_or(ring = 1 AND encloses) AND NOT bool_or(touches OR (ring > 1 AND encloses))),
placed AS (SELECT s.*, district FROM {source} s LEFT JOIN containing USING (latitude, longitude))"""


def _term_lift_sql(
    source: str, group_col: str, min_occurrences: int, limit: int
) -> str:
    return f"""
    SELECT {group_col},
           row_number() OVER (PARTITION BY {group_col} ORDER BY n / of_term DESC, term)::INT AS rank,
           term, n AS occurrences, (n / of_group) / (of_term / of_all) AS lift
    FROM (SELECT {group_col}, term, count(*) AS n, sum(count(*)) OVER (PARTITION BY term) AS of_term,
                 sum(count(*)) OVER (PARTITION BY {group_col}) AS of_group,
                 sum(count(*)) OVER () AS of_all
          FROM (SELECT {group_col}, unnest(tokens) AS term FROM {source}) GROUP BY {group_col}, term)
    WHERE {group_col} IS NOT NULL AND n >= {min_occurrences} QUALIFY rank <= {limit}"""


PROFILES = f"""
local AS (
    SELECT area AS borough, label, tokens FROM (SELECT *, {BOROUGH_EXPR} AS area FROM corpus)
    WHERE area IS NOT NULL AND len(tokens) > 0),
volumes AS (SELECT borough, count(*) AS tickets FROM local GROUP BY borough),
profiles AS (
    SELECT * FROM (
        SELECT borough, 'label' AS kind,
               row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, label)::INT AS rank,
               label AS name, count(*) AS n, NULL::DOUBLE AS lift
        FROM local WHERE label IS NOT NULL GROUP BY borough, label QUALIFY rank <= 5
        UNION ALL
        SELECT borough, 'term', rank, term, occurrences, lift
        FROM ({_term_lift_sql("local", "borough", 100, 15)}))
    JOIN volumes USING (borough))"""

BOROUGH_PROFILES = query(CORPUS, PROFILES, " SELECT * FROM profiles")

BOROUGH_HEADLINE = query(
    CORPUS,
    PROFILES,
    """
    SELECT coalesce(sum(tickets), 0)::BIGINT AS total_tickets,
           first(borough ORDER BY tickets DESC, borough) AS highest_borough,
           max(tickets) AS highest_tickets,
           first(borough ORDER BY tickets, borough) AS lowest_borough,
           min(tickets) AS lowest_tickets
    FROM volumes""",
)

ASSIGNED_DISTRICTS = query(
    TICKETS,
    placed("tickets"),
    " SELECT unique_key, latitude, longitude, district FROM placed",
)

DISTRICT_FINGERPRINTS = query(
    CORPUS, placed("corpus"), _term_lift_sql("placed", "district", 50, 10)
)

DISTRICT_PROFILES = query(
    CORPUS,
    placed("labelled"),
    f"""
timed AS (
    SELECT district, label, if(span > 0 AND span < 17520, span, NULL) AS hours
    FROM (SELECT *, {RESOLUTION_HOURS_EXPR} AS span FROM placed))""",
    f"""
    SELECT district, coalesce(n, 0) AS tickets, label AS top_label,
           coalesce(of_label, 0) AS top_label_tickets, coalesce(closed, 0) AS resolved, median_hours
    FROM (SELECT boro_cd AS district FROM districts)
    LEFT JOIN (SELECT district, count(*) AS n, count(hours) AS closed,
                      {lower_median("hours")} AS median_hours
               FROM timed GROUP BY district) USING (district)
    LEFT JOIN (SELECT district, label, count(*) AS of_label FROM timed WHERE label IS NOT NULL
               GROUP BY district, label
               QUALIFY row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, label) = 1)
    USING (district)""",
)
