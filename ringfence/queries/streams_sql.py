"""DuckDB definitions of the final results of the queries in :mod:`ringfence.queries.streams`."""

from ringfence.queries.shared_sql import (
    CANDIDATES_CTE,
    CATEGORY_COUNTS_CTE,
    ELIGIBLE_CTE,
    EVENT_DAY,
    MARCH_DATE_FILTER,
    SCORING_PIPELINE_CTE,
    pivot_categories_sql,
    session_means_cte,
    session_modes_cte,
)

STREAM_FEED_INGEST = f"""
SELECT CASE WHEN sessionid IS NULL THEN 'no_sessionid' WHEN day IS NULL THEN 'no_day' ELSE 'stored' END AS outcome,
    CASE WHEN sessionid IS NOT NULL THEN day END AS session_date,
    count(*) AS n_rows, count(DISTINCT sessionid) AS sessions
FROM (SELECT sessionid, {EVENT_DAY} AS day FROM category_feed)
GROUP BY ALL
"""

STREAM_SESSION_MEANS = (
    f"WITH {session_means_cte()} SELECT session_key, n_rows, features FROM means"
)

STREAM_SESSION_MODES = f"""
WITH {session_modes_cte()} SELECT session_key, n_rows, {pivot_categories_sql("category")} FROM modes GROUP BY ALL
"""

STREAM_FLAG_SESSIONS = f"""
WITH RECURSIVE {SCORING_PIPELINE_CTE} SELECT session_key, session_date, cluster_id, distance FROM scores WHERE flagged
"""

STREAM_VALUE_COUNTS = f"WITH {CATEGORY_COUNTS_CTE} SELECT *, bad_counts / counts AS fraud_rate FROM category_counts"

STREAM_SESSION_LABELS = f"""
WITH {ELIGIBLE_CTE}
SELECT sessionid, n_events, (count(*) FILTER (feed = 'b') > 0)::INT AS tag2,
    (count(*) FILTER (feed = 'a') > 0)::INT AS tag4, min(report_ts) AS first_report_ts
FROM (SELECT sessionid, count(*) AS n_events FROM eligible WHERE sessionid IS NOT NULL GROUP BY sessionid)
LEFT JOIN (FROM session_reports WHERE feed IN ('a', 'b') AND report_ts::DATE {MARCH_DATE_FILTER}) USING (sessionid)
GROUP BY sessionid, n_events
"""

STREAM_ACTION_LIST = f"""
WITH RECURSIVE {CANDIDATES_CTE} SELECT run_date, customerid FROM candidates WHERE detection_date IS NULL
"""
