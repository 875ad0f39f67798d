"""DuckDB SQL equivalents of the `clusters` jobs that need no fitting or estimation."""

from ticketloom.plans.common_sql import labelled, query, tokenised

_MEMBERS = f"""
labelled AS ({labelled("ticket_vectors")}),
nearest AS (
    SELECT embedding, copies, cluster_id,
           list_distance(embedding::DOUBLE[], center) ** 2 AS squared_distance
    FROM (SELECT embedding, count(*) AS copies FROM ticket_vectors GROUP BY 1), saved_centers
    QUALIFY row_number() OVER (PARTITION BY embedding ORDER BY squared_distance, cluster_id) = 1),
members AS (SELECT * FROM ({tokenised("labelled")}) JOIN nearest USING (embedding)),
shares AS (
    SELECT cluster_id, label, count(*) AS tickets,
           count(*) / sum(count(*)) OVER (PARTITION BY cluster_id) AS fraction
    FROM members WHERE label IS NOT NULL GROUP BY cluster_id, label)"""

ASSIGNED_CLUSTERS = query(
    _MEMBERS, " SELECT unique_key, label, cluster_id, squared_distance FROM members"
)

CLUSTER_TOP_TERMS = query(
    _MEMBERS,
    """
    SELECT cluster_id,
           row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, term)::INT AS rank,
           term, count(*) AS occurrences
    FROM (SELECT cluster_id, unnest(tokens) AS term FROM members)
    GROUP BY cluster_id, term QUALIFY rank <= 10""",
)

CLUSTER_LABEL_CROSSTAB = query(_MEMBERS, " SELECT * FROM shares")

CLUSTER_TOP_LABELS = query(
    _MEMBERS,
    """
    SELECT *, 100 * tickets / sum(tickets) OVER (PARTITION BY cluster_id) AS pct_of_top3,
           100 * tickets / cluster_size AS pct_of_cluster
    FROM (SELECT cluster_id,
                 row_number() OVER (PARTITION BY cluster_id ORDER BY tickets DESC, label)::INT
                     AS rank,
                 label, tickets
          FROM shares QUALIFY rank <= 3)
    JOIN (SELECT cluster_id, count(*) AS cluster_size FROM members GROUP BY cluster_id)
    USING (cluster_id)""",
)

CLUSTER_ENTROPY = query(
    _MEMBERS,
    """
    SELECT *, row_number() OVER (ORDER BY round(entropy, 9) DESC, cluster_id) = 1 AS is_widest
    FROM (SELECT cluster_id, sum(tickets)::BIGINT AS tickets, count(*) AS distinct_labels,
                 sum(-fraction * log2(fraction)) AS entropy
          FROM shares GROUP BY cluster_id)""",
)

# Computed by definition over all pairs of distinct embeddings, so only suitable for small tables.
CLUSTER_SILHOUETTE = query(
    _MEMBERS,
    """
points AS MATERIALIZED (
    SELECT row_number() OVER () AS point, embedding::DOUBLE[] AS vector, copies, cluster_id
    FROM nearest),
distances AS (
    SELECT p.point, p.copies, p.cluster_id, o.cluster_id AS other, sum(o.copies) AS size,
           sum(o.copies * list_distance(p.vector, o.vector) ** 2) AS summed
    FROM points p, points o GROUP BY ALL),
sides AS (
    SELECT point, copies, cluster_id, count(*) AS clusters,
           min(summed / nullif(size - 1, 0)) FILTER (other = cluster_id) AS a,
           min(summed / size) FILTER (other <> cluster_id) AS b
    FROM distances GROUP BY ALL),
sums AS (
    SELECT cluster_id, sum(copies)::BIGINT AS members,
           sum(copies * coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FILTER (clusters > 1)
               AS summed
    FROM sides GROUP BY cluster_id)""",
    """
    SELECT cluster_id, members, summed / members AS silhouette,
           sum(summed) OVER () / sum(members) OVER () AS overall_silhouette
    FROM sums""",
)
