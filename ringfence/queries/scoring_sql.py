"""DuckDB definitions of the queries in :mod:`ringfence.queries.scoring`."""

from ringfence.queries.shared_sql import (
    ACTIONS_CTE,
    CANDIDATES_CTE,
    CURRENT_MODEL_CTE,
    LATE_CATEGORY_ROWS_SQL,
    CUSTOMER_LINKS_CTE,
    RUN_DAY,
    SCORING_PIPELINE_CTE,
    SCORES_CTE,
    SPLIT_LINES_CTE,
    late_numeric_rows_sql,
    session_means_cte,
    session_modes_cte,
)

EMBED_SESSIONS = (
    f"WITH RECURSIVE {SCORING_PIPELINE_CTE} SELECT session_key, embedding FROM scores"
)

ASSIGN_CLUSTERS = f"""
WITH RECURSIVE {SCORING_PIPELINE_CTE} SELECT session_key, sessionid, session_date, cluster_id, distance FROM scores
"""

FLAG_SESSIONS = f"{ASSIGN_CLUSTERS} WHERE flagged AND session_date = {RUN_DAY}"

RESOLVE_CUSTOMERS = f"""
WITH RECURSIVE {SCORING_PIPELINE_CTE}, {CUSTOMER_LINKS_CTE}
SELECT session_key, customerid, cluster_id, distance
FROM scores JOIN links USING (session_key)
WHERE flagged AND session_date = {RUN_DAY}
"""

SUPPRESSED_CUSTOMERS = f"""
WITH RECURSIVE {CANDIDATES_CTE}
SELECT customerid, detection_date FROM candidates WHERE run_date = {RUN_DAY} AND detection_date IS NOT NULL
"""

SCORE_DAY = f"""
WITH RECURSIVE {CANDIDATES_CTE}
SELECT customerid FROM candidates WHERE run_date = {RUN_DAY} AND detection_date IS NULL
"""

SCORE_DELIVERED_FILES = f"""
WITH {SPLIT_LINES_CTE}, numeric_feed AS ({late_numeric_rows_sql("2023-04-09")}), category_feed AS ({LATE_CATEGORY_ROWS_SQL})
FROM ({SCORE_DAY})
"""

SCORE_LOADED_FEEDS = f"""
WITH {SPLIT_LINES_CTE}, numeric_feed AS ({late_numeric_rows_sql("2023-04-09")}), category_feed AS ({LATE_CATEGORY_ROWS_SQL})
FROM (WITH RECURSIVE {SCORING_PIPELINE_CTE} SELECT session_key, cluster_id, distance, flagged FROM scores)
"""

BACKFILL_ACTION_LISTS = f"""
WITH RECURSIVE {CANDIDATES_CTE}
SELECT run_date, customerid FROM candidates
WHERE run_date BETWEEN DATE '2023-04-01' AND DATE '2023-04-10' AND detection_date IS NULL
"""

SCORING_FUNNEL = f"""
WITH RECURSIVE {CANDIDATES_CTE},
todays AS (FROM candidates WHERE run_date = {RUN_DAY})
SELECT coalesce(sum(n_rows), 0)::BIGINT AS numeric_rows, count(*) AS session_days,
    count(*) FILTER (session_key NOT IN (SELECT session_key FROM modes)) AS without_categories,
    count(*) FILTER (is_risky) AS in_risky_cluster, count(*) FILTER (flagged) AS flagged,
    (SELECT count(*) FROM todays) AS candidates, (SELECT count(detection_date) FROM todays) AS suppressed,
    (SELECT count(*) FROM todays WHERE detection_date IS NULL) AS listed
FROM scores
WHERE session_date = {RUN_DAY}
"""

RESCORE_LATE_ROWS = f"""
WITH {SPLIT_LINES_CTE},
all_numeric AS (FROM numeric_feed UNION ALL BY NAME ({late_numeric_rows_sql("2023-04-09")})),
all_categories AS (FROM category_feed UNION ALL BY NAME ({LATE_CATEGORY_ROWS_SQL})),
on_time AS (WITH RECURSIVE {SCORING_PIPELINE_CTE} SELECT session_key, flagged AS was_flagged FROM scores),
rescored AS (
    WITH RECURSIVE {session_means_cte("all_numeric")}, {session_modes_cte("all_categories")}, {CURRENT_MODEL_CTE}, {SCORES_CTE}
    FROM scores
)
SELECT session_key, cluster_id, distance, flagged, was_flagged
FROM rescored LEFT JOIN on_time USING (session_key)
WHERE session_date = {RUN_DAY}
"""

MERGE_ACTION_LEDGER = f"""
WITH {ACTIONS_CTE}
SELECT customerid, min(action_date) AS first_action, max(action_date) AS last_action,
    count(DISTINCT action_date) AS action_days
FROM actions
GROUP BY customerid
"""
