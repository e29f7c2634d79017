"""DuckDB definitions of the exact (non-approximate) queries in :mod:`ringfence.queries.monitoring`."""

from ringfence.queries.shared_sql import (
    ACTIONS_CTE,
    CUSTOMER_LINKS_CTE,
    MODEL_COMPONENTS_CTE,
    SCORING_PIPELINE_CTE,
    SCORES_CTE,
    session_means_cte,
    session_modes_cte,
)

CLUSTER_PROFILES = f"""
WITH RECURSIVE {SCORING_PIPELINE_CTE},
traffic AS (SELECT cluster_id, flagged, feature, category FROM scores JOIN modes USING (session_key)),
overall AS (
    SELECT feature, category, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS overall_share
    FROM traffic GROUP BY feature, category
),
leaders AS (
    SELECT cluster_id, feature, category, count(*) AS session_days,
        count(*) / sum(count(*)) OVER (PARTITION BY cluster_id, feature) AS cluster_share
    FROM traffic
    WHERE flagged
    GROUP BY cluster_id, feature, category
    QUALIFY row_number() OVER (PARTITION BY cluster_id, feature ORDER BY count(*) DESC, category) = 1
)
SELECT cluster_id, feature, category AS top_category, session_days, cluster_share,
    cluster_share / overall_share AS lift
FROM leaders JOIN overall USING (feature, category)
"""

CLUSTER_EXEMPLARS = f"""
WITH RECURSIVE {SCORING_PIPELINE_CTE}
SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY distance, session_key))::INT AS exemplar_rank,
    session_key, distance, is_risky
FROM scores
QUALIFY exemplar_rank <= 10
"""

DAILY_CLUSTER_VOLUME = f"""
WITH RECURSIVE {SCORING_PIPELINE_CTE},
volumes AS (
    SELECT session_date, cluster_id, count(*) AS session_days, count(*) FILTER (flagged) AS flagged,
        avg(distance) AS mean_distance, count(*) / sum(count(*)) OVER (PARTITION BY session_date) AS day_share
    FROM scores
    GROUP BY session_date, cluster_id
)
SELECT today.*, today.session_days / earlier.session_days AS growth
FROM volumes today
LEFT JOIN volumes earlier
    ON earlier.cluster_id = today.cluster_id AND earlier.session_date = today.session_date - 1
"""

COMPARE_MODELS = f"""
WITH RECURSIVE {session_means_cte()}, {session_modes_cte()}, models AS (FROM model_store), {MODEL_COMPONENTS_CTE}, {SCORES_CTE}
SELECT s.model_version, s.session_date, count(*) AS session_days, count(*) FILTER (s.flagged) AS flagged,
    count(*) FILTER (s.flagged AND NOT c.flagged) AS only_this,
    count(*) FILTER (c.flagged AND NOT s.flagged) AS only_current
FROM scores s JOIN scores c USING (session_key)
WHERE c.model_version = (SELECT max(model_version) FROM model_store)
GROUP BY s.model_version, s.session_date
"""

MATCH_CLUSTERS = f"""
WITH RECURSIVE {session_means_cte()}, {session_modes_cte()}, models AS (FROM model_store), {MODEL_COMPONENTS_CTE}, {SCORES_CTE},
newest AS (FROM scores WHERE model_version = (SELECT max(model_version) FROM model_store)),
pairs AS (
    SELECT s.model_version, s.cluster_id, c.cluster_id AS successor_id, s.is_risky AS was_risky, c.is_risky,
        count(*) AS shared
    FROM scores s JOIN newest c ON c.session_key = s.session_key AND c.model_version <> s.model_version
    GROUP BY ALL
)
SELECT model_version, cluster_id, session_days, successor_id, shared,
    shared / (session_days + successor_days - shared) AS overlap, was_risky, is_risky
FROM pairs
JOIN (SELECT model_version, cluster_id, count(*) AS session_days FROM scores GROUP BY ALL)
    USING (model_version, cluster_id)
JOIN (SELECT cluster_id AS successor_id, count(*) AS successor_days FROM newest GROUP BY ALL) USING (successor_id)
QUALIFY row_number() OVER (PARTITION BY model_version, cluster_id ORDER BY shared DESC, successor_id) = 1
"""

DETECTION_LEAD_TIME = f"""
WITH RECURSIVE {SCORING_PIPELINE_CTE}, {CUSTOMER_LINKS_CTE}, {ACTIONS_CTE},
leads AS (
    SELECT cluster_id, customerid, min(action_date) - min(run_date) AS lead_days
    FROM links JOIN scores USING (session_key) LEFT JOIN actions USING (customerid)
    WHERE flagged
    GROUP BY ALL
)
SELECT cluster_id, count(*) AS customers, count(*) FILTER (lead_days < 0) AS actioned_before,
    count(*) FILTER (lead_days = 0) AS actioned_same_day, count(*) FILTER (lead_days > 0) AS actioned_later,
    count(*) FILTER (lead_days IS NULL) AS never_actioned, median(lead_days) FILTER (lead_days > 0) AS median_lead_days
FROM leads
GROUP BY cluster_id
"""

BACKTEST_FLAGS = f"""
WITH RECURSIVE {SCORING_PIPELINE_CTE}, {CUSTOMER_LINKS_CTE},
fraud_links AS (
    FROM links WHERE customerid IN (
        SELECT customer_id::VARCHAR FROM customer_reports
        UNION SELECT customer_id::VARCHAR FROM customer_status WHERE status = 'Fraud'
    )
),
outcomes AS (
    SELECT session_date, flagged AS is_flagged,
        EXISTS (FROM session_reports r WHERE r.sessionid = s.sessionid)
            OR EXISTS (FROM fraud_links f WHERE f.session_key = s.session_key) AS is_confirmed
    FROM scores s
)
SELECT session_date, count(*) AS session_days, count(*) FILTER (is_flagged) AS flagged,
    count(*) FILTER (is_confirmed) AS confirmed,
    count(*) FILTER (is_flagged AND is_confirmed) AS flagged_confirmed,
    flagged_confirmed / nullif(flagged, 0) AS flag_precision,
    flagged_confirmed / nullif(confirmed, 0) AS flag_recall
FROM outcomes
GROUP BY session_date
"""
