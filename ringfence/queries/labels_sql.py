"""DuckDB definitions of the queries in :mod:`ringfence.queries.labels`."""

from ringfence.queries.shared_sql import LABELLED_CTE, MARCH_DATE_FILTER

LABEL_SESSIONS = f"WITH {LABELLED_CTE} FROM labelled"

LABEL_SUMMARY = f"""
WITH {LABELLED_CTE},
sizes AS (
    SELECT 'risky' AS label_group, count(*) AS n_rows,
        count(DISTINCT sessionid) AS sessions, count(DISTINCT customerid) AS customers
    FROM labelled WHERE tag = 1
    UNION ALL
    SELECT 'good', count(*), count(DISTINCT sessionid), count(DISTINCT customerid) FROM labelled WHERE tag = 0
    UNION ALL
    SELECT 'all', count(*), count(DISTINCT sessionid), count(DISTINCT customerid) FROM labelled
)
SELECT *, coalesce(sessions / nullif(max(sessions) OVER (), 0), 0) AS session_share FROM sizes
"""

LABEL_FEED_OVERLAP = f"""
WITH {LABELLED_CTE}
SELECT tag1, tag2, tag3, tag4, count(*) AS n_rows,
    count(DISTINCT sessionid) AS sessions, count(DISTINCT customerid) AS customers,
    count(*) / (SELECT count(*) FROM labelled) AS row_share
FROM labelled
GROUP BY tag1, tag2, tag3, tag4
"""

DAILY_FRAUD_PRIOR = f"""
WITH {LABELLED_CTE}
SELECT event_date, count(DISTINCT sessionid) AS sessions,
    count(DISTINCT sessionid) FILTER (tag = 1) AS risky_sessions, risky_sessions / sessions AS fraud_prior
FROM flagged_events
WHERE sessionid IS NOT NULL
GROUP BY event_date
"""

LABEL_DELAY = """
WITH first_days AS (
    SELECT customerid, min(event_ts::DATE) AS first_day
    FROM signup_events WHERE customerid NOT IN ('NULL', '0') GROUP BY customerid
),
delays AS (
    SELECT min(report_date - first_day)::INT AS delay_days
    FROM first_days JOIN customer_reports ON customer_id::VARCHAR = customerid AND report_date >= first_day
    GROUP BY customerid
)
SELECT delay_days, count(*) AS customers,
    sum(count(*)) OVER (ORDER BY delay_days) / (SELECT count(*) FROM delays) AS cumulative_share
FROM delays
GROUP BY delay_days
"""

MERGE_LATE_LABELS = f"""
WITH {LABELLED_CTE},
at_close AS (
    SELECT DISTINCT sessionid, customerid,
        greatest(tag2, tag3, tag4, EXISTS (
            FROM customer_reports WHERE customer_id::VARCHAR = customerid AND report_date {MARCH_DATE_FILTER}
        )::INT) AS tag_at_close,
        (SELECT min(report_date) FROM customer_reports
            WHERE customer_id::VARCHAR = customerid AND report_date >= DATE '2023-04-01') AS late_report
    FROM labelled
    WHERE sessionid IS NOT NULL
)
SELECT sessionid, customerid, tag_at_close, greatest(tag_at_close, (late_report IS NOT NULL)::INT) AS tag,
    CASE WHEN tag_at_close = 0 THEN late_report END AS relabelled_on
FROM at_close
"""

LINKED_ACCOUNT_GROUPS = """
WITH RECURSIVE visits AS (
    SELECT DISTINCT sessionid, customerid FROM signup_events
    WHERE sessionid IS NOT NULL AND customerid NOT IN ('NULL', '0')
),
spokes AS (SELECT DISTINCT customerid AS a, min(customerid) OVER (PARTITION BY sessionid) AS b FROM visits),
edges AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached AS (
    SELECT a AS customerid, a AS origin FROM edges GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = customerid WHERE origin < b
),
members AS (SELECT customerid, min(origin) AS group_id FROM reached GROUP BY customerid)
SELECT customerid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    count(fraud_id) OVER (PARTITION BY group_id) AS fraud_customers
FROM members
LEFT JOIN (SELECT DISTINCT customer_id::VARCHAR AS fraud_id FROM customer_status WHERE status = 'Fraud')
    ON fraud_id = customerid
"""
