"""DuckDB definitions of the queries in :mod:`ringfence.queries.calibration`."""

from ringfence.queries.shared_sql import RUN_DAY, SCORING_PIPELINE_CTE, TAGGED_CTE

_CLUSTER_CTES = f"""{SCORING_PIPELINE_CTE}, {TAGGED_CTE},
held_out_rows AS (
    SELECT session_key, tag, cluster_id, distance FROM tagged JOIN scores USING (session_key) WHERE held_out
),
clusters AS (
    SELECT cluster_id, count(*) FILTER (tag = 1) AS positives, count(*) FILTER (tag = 0) AS negatives,
        positives / (positives + 6 * negatives) AS purity, positives > 594 * negatives AS is_risky,
        max(distance) AS max_distance, list(distance ORDER BY distance) AS distances
    FROM held_out_rows
    GROUP BY cluster_id
),
radii AS (
    SELECT *, below + (h - floor(h)) * (above - below) AS radius
    FROM (
        SELECT *, (len(distances) - 1) * purity AS h,
            distances[floor(h)::BIGINT + 1] AS below, distances[ceil(h)::BIGINT + 1] AS above
        FROM clusters
    )
)"""

CLUSTER_PURITY = (
    f"WITH RECURSIVE {_CLUSTER_CTES} SELECT * EXCLUDE (distances) FROM clusters"
)

CLUSTER_RADIUS = f"WITH RECURSIVE {_CLUSTER_CTES} SELECT cluster_id, len(distances) AS n_rows, purity, radius FROM radii"

CONFUSION_TABLE = f"""
WITH RECURSIVE {_CLUSTER_CTES}
SELECT tag, count(*) FILTER (is_risky) AS in_risky, count(*) FILTER (NOT is_risky) AS not_in_risky
FROM held_out_rows JOIN clusters USING (cluster_id)
GROUP BY tag
"""

CROSS_VALIDATE_CLUSTERS = f"""
WITH RECURSIVE {_CLUSTER_CTES},
folded AS (SELECT *, ('0x' || left(md5(session_key), 1))::INT // 4 AS fold FROM held_out_rows),
chosen AS (
    SELECT tested AS fold, cluster_id, max(max(distance)) OVER (PARTITION BY tested) AS distance_limit
    FROM folded JOIN range(4) folds(tested) ON fold <> tested
    GROUP BY tested, cluster_id
    HAVING sum(tag) > 594 * sum(1 - tag)
)
SELECT folded.fold, count(*) FILTER (tag = 1) AS positives, count(*) FILTER (tag = 0) AS negatives,
    count(*) FILTER (tag = 1 AND distance <= distance_limit) AS caught,
    count(*) FILTER (tag = 0 AND distance <= distance_limit) AS false_alarms,
    caught / nullif(caught + 6 * false_alarms, 0) AS weighted_precision, caught / nullif(positives, 0) AS recall
FROM folded LEFT JOIN chosen USING (fold, cluster_id)
GROUP BY folded.fold
"""

PURITY_THRESHOLD_SWEEP = f"""
WITH RECURSIVE {_CLUSTER_CTES},
selections AS (
    SELECT threshold_pct, count(cluster_id) AS n_clusters, coalesce(sum(c.positives), 0)::BIGINT AS positives,
        coalesce(sum(c.negatives), 0)::BIGINT AS negatives, max(max_distance) AS distance_limit
    FROM (VALUES (50), (80), (90), (95), (99)) thresholds(threshold_pct)
    LEFT JOIN clusters c ON 100 * c.positives > threshold_pct * (c.positives + 6 * c.negatives)
    GROUP BY threshold_pct
)
SELECT threshold_pct, n_clusters, positives, negatives,
    positives / nullif(positives + 6 * negatives, 0) AS weighted_precision,
    positives / (SELECT nullif(sum(tag), 0) FROM held_out_rows) AS recall, distance_limit
FROM selections
"""

FLAG_BY_CLUSTER_RADIUS = f"""
WITH RECURSIVE {_CLUSTER_CTES}
SELECT session_key, cluster_id, distance, radius, distance <= radius AS within_radius,
    distance <= (SELECT max(max_distance) FROM clusters WHERE is_risky) AS within_limit
FROM scores JOIN radii USING (cluster_id)
WHERE radii.is_risky AND session_date = {RUN_DAY}
"""

RECALIBRATE_MODEL = f"""
WITH RECURSIVE {_CLUSTER_CTES}
SELECT (SELECT count(*) FROM held_out_rows) AS held_out_rows,
    coalesce(list(cluster_id ORDER BY cluster_id), []) AS risky_clusters, max(max_distance) AS distance_limit
FROM clusters
WHERE is_risky
"""
