"""DuckDB definitions of the queries in :mod:`ringfence.queries.ingest`."""

from ringfence.queries.shared_sql import (
    CATEGORY_COLUMNS,
    EVENT_DAY,
    LATE_CATEGORY_ROWS_SQL,
    CUSTOMER_LINKS_CTE,
    RUN_DAY,
    SCALAR_COLUMNS,
    SPLIT_LINES_CTE,
    PARSED_VECTOR,
    try_cast_double_sql,
    delivered_rows_sql,
    keyed_rows_sql,
    late_numeric_rows_sql,
)

LOAD_CATEGORY_FILES = f"""
WITH {SPLIT_LINES_CTE}, delivered AS ({LATE_CATEGORY_ROWS_SQL})
SELECT session_key, sessionid, event_time, {CATEGORY_COLUMNS} FROM ({keyed_rows_sql("delivered")})
"""

LOAD_NUMERIC_FILES = f"""
WITH {SPLIT_LINES_CTE}, delivered AS ({late_numeric_rows_sql("2023-04-09")})
SELECT session_key, {SCALAR_COLUMNS}, {PARSED_VECTOR} AS vec FROM ({keyed_rows_sql("delivered")})
"""

LOAD_TAG_FILES = f"""
WITH {SPLIT_LINES_CTE}, delivered AS ({delivered_rows_sql("training_tags_", "2023-04-07", "tag")})
SELECT session_key, sessionid, event_time, CASE WHEN n = floor(n) THEN try_cast(n AS INT) END AS tag
FROM (SELECT *, {try_cast_double_sql("tag")} AS n FROM ({keyed_rows_sql("delivered")}))
"""

AUDIT_FEED_FILES = f"""
WITH {SPLIT_LINES_CTE},
kinds AS (
    SELECT file_path, header IS NOT NULL AS header_ok,
        CASE WHEN line_no = 1 THEN NULL
            WHEN line_text = '' THEN 'empty'
            WHEN fields IS NULL THEN 'broken'
            WHEN len(fields) > len(header) THEN 'long'
            WHEN len(fields) < len(header) THEN 'short'
            ELSE 'complete' END AS kind
    FROM split_lines LEFT JOIN headers USING (file_path)
)
SELECT file_path, header_ok, count(kind) AS data_lines,
    CASE WHEN header_ok THEN count(*) FILTER (kind = 'empty') END AS empty_lines,
    CASE WHEN header_ok THEN count(*) FILTER (kind = 'broken') END AS broken_lines,
    CASE WHEN header_ok THEN count(*) FILTER (kind = 'long') END AS long_lines,
    CASE WHEN header_ok THEN count(*) FILTER (kind = 'short') END AS short_lines,
    CASE WHEN header_ok THEN count(*) FILTER (kind = 'complete') END AS complete_lines
FROM kinds
GROUP BY file_path, header_ok
"""

_TOKENS = "string_split(nullif(vec, ''), ' ')"
_FEED_SPECIFIC_CHECKS = {
    "numeric_feed": {
        "vec_missing": "count(*) FILTER (coalesce(vec, '') = '')",
        "vec_short": f"count(*) FILTER (len({_TOKENS}) < 128)",
        "vec_long": f"count(*) FILTER (len({_TOKENS}) > 128)",
        "vec_bad_token": f"count(*) FILTER (len([t FOR t IN {_TOKENS}[1:128] IF {try_cast_double_sql('t')} IS NULL]) > 0)",
        "not_finite": f"count(*) FILTER (len([x FOR x IN [{SCALAR_COLUMNS}] IF NOT isfinite(x)]) > 0)",
    },
    "category_feed": {},
    "training_tags": {
        "bad_tag": "count(*) FILTER (coalesce(tag, -1) NOT IN (0, 1))",
        "conflicting_tag": f"""(
            SELECT count(*) FROM (
                FROM ({keyed_rows_sql("training_tags")}) WHERE tag IN (0, 1)
                QUALIFY count(DISTINCT tag) OVER (PARTITION BY session_key) = 2
            )
        )""",
    },
}

VALIDATE_FEEDS = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{check_name}' AS problem, {bad_rows_expr} AS bad_rows, count(*) AS total_rows FROM {feed}"
    for feed, feed_checks in _FEED_SPECIFIC_CHECKS.items()
    for check_name, bad_rows_expr in {
        "no_sessionid": "count(*) FILTER (sessionid IS NULL)",
        "no_day": f"count(*) FILTER ({EVENT_DAY} IS NULL)",
        "repeated": f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed}))",
        **feed_checks,
    }.items()
)

_PROFILED_COLUMNS = {
    "signup_events": (
        "count(DISTINCT sessionid)",
        "count(DISTINCT customerid)",
        "event_ts::DATE",
    ),
    "numeric_feed": ("count(DISTINCT sessionid)", "NULL", EVENT_DAY),
    "category_feed": ("count(DISTINCT sessionid)", "NULL", EVENT_DAY),
    "training_tags": ("count(DISTINCT sessionid)", "NULL", EVENT_DAY),
    "customer_status": ("NULL", "count(DISTINCT customer_id)", "NULL::DATE"),
    "customer_reports": ("NULL", "count(DISTINCT customer_id)", "report_date"),
    "session_reports": ("count(DISTINCT sessionid)", "NULL", "report_ts::DATE"),
    "detections": ("NULL", "count(DISTINCT customerid)", "detection_date"),
    "risk_alerts": ("NULL", "count(DISTINCT customer_id)", "alert_date"),
    "enforcements": ("NULL", "count(DISTINCT customerid)", "last_updated::DATE"),
}

TABLE_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, {sessions_expr} AS sessions, {customers_expr} AS customers,
    min({date_expr}) AS first_day, max({date_expr}) AS last_day FROM {table}"""
    for table, (sessions_expr, customers_expr, date_expr) in _PROFILED_COLUMNS.items()
)

EXTRACT_SESSION_LINKS = f"""
WITH {CUSTOMER_LINKS_CTE} SELECT session_key, sessionid, customerid FROM links WHERE run_date = {RUN_DAY}
"""
