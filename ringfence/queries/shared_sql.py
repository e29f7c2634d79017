"""DuckDB common table expressions (CTEs) shared by the SQL definitions of several queries."""

CATEGORY_FEATURE_NUMBERS = range(1, 28)
CATEGORY_COLUMNS = ", ".join(f"cat_feat{number}" for number in CATEGORY_FEATURE_NUMBERS)
CATEGORY_NAMES = (
    "[" + ", ".join(f"'cat_feat{number}'" for number in CATEGORY_FEATURE_NUMBERS) + "]"
)
SCALAR_COLUMNS = ", ".join(f"num_feat{number}" for number in range(1, 9))

RUN_DAY = "DATE '2023-04-09'"
MARCH_DATE_FILTER = "BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'"

UNPIVOT_CATEGORIES = f"""
    unnest({CATEGORY_NAMES}) AS feature,
    unnest([coalesce(c, '') FOR c IN [{CATEGORY_COLUMNS}]]) AS category"""

EVENT_DAY = """CASE WHEN regexp_matches(event_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND event_time >= '0001'
    THEN try_cast(left(event_time, 10) AS DATE) END"""


def try_cast_double_sql(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double, or to null if it is not a finite decimal."""
    return f"""CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def keyed_rows_sql(table: str) -> str:
    """Return a query that adds the session key and date to ``table``, dropping rows with no session ID or valid date."""
    return f"""
    SELECT *, sessionid || '-' || left(event_time, 10) AS session_key
    FROM (SELECT *, {EVENT_DAY} AS session_date FROM {table})
    WHERE sessionid IS NOT NULL AND session_date IS NOT NULL"""


def pivot_categories_sql(value_expr: str) -> str:
    """Return aggregate expressions that pivot ``value_expr`` into one column per categorical ``feature``."""
    return ", ".join(
        f"max({value_expr}) FILTER (feature = 'cat_feat{n}') AS cat_feat{n}"
        for n in CATEGORY_FEATURE_NUMBERS
    )


PARSED_VECTOR = f"list_resize([{try_cast_double_sql('t')} FOR t IN string_split(coalesce(vec, ''), ' ')], 128)"

ELIGIBLE_CTE = f"""
eligible AS (
    SELECT *, event_ts::DATE AS event_date FROM signup_events
    WHERE event_ts::DATE {MARCH_DATE_FILTER} AND challengetype = 'Pass' AND customerid <> 'NULL'
)"""

LABELLED_CTE = f"""{ELIGIBLE_CTE},
flagged_events AS (
    SELECT *, greatest(tag1, tag2, tag3, tag4) AS tag
    FROM (
        SELECT e.*,
            EXISTS (FROM customer_reports r
                WHERE r.customer_id::VARCHAR = e.customerid AND report_date >= DATE '2023-03-01')::INT AS tag1,
            EXISTS (FROM session_reports r
                WHERE r.sessionid = e.sessionid AND feed = 'b' AND report_ts::DATE {MARCH_DATE_FILTER})::INT AS tag2,
            EXISTS (FROM customer_status s
                WHERE s.customer_id::VARCHAR = e.customerid AND status = 'Fraud')::INT AS tag3,
            EXISTS (FROM session_reports r
                WHERE r.sessionid = e.sessionid AND feed = 'a' AND report_ts::DATE {MARCH_DATE_FILTER})::INT AS tag4
        FROM eligible e
    )
),
labelled AS (
    SELECT DISTINCT sessionid, customerid, {CATEGORY_COLUMNS}, tag1, tag2, tag3, tag4, tag FROM flagged_events
)"""

CATEGORY_COUNTS_CTE = f"""{LABELLED_CTE},
category_counts AS (
    SELECT feature, category, count(*) AS counts, sum(tag)::BIGINT AS bad_counts
    FROM (SELECT tag, {UNPIVOT_CATEGORIES} FROM labelled)
    GROUP BY feature, category
)"""


def session_means_cte(table: str = "numeric_feed") -> str:
    """Return the ``means`` and ``named_means`` CTEs, which average the numeric features of ``table`` per session-day."""
    return f"""
means AS (
    SELECT session_key, sessionid, session_date, n_rows, list(mean ORDER BY slot) AS features
    FROM (
        SELECT session_key, sessionid, session_date, slot,
            count(*) AS n_rows, avg(x) FILTER (isfinite(x)) AS mean
        FROM (
            SELECT session_key, sessionid, session_date,
                unnest(range(136)) AS slot, unnest([{SCALAR_COLUMNS}] || {PARSED_VECTOR}) AS x
            FROM ({keyed_rows_sql(table)})
        )
        GROUP BY ALL
    )
    GROUP BY ALL
),
named_means AS (
    SELECT session_key, session_date, unnest(features) AS mean,
        unnest(['num_feat' || i FOR i IN range(1, 9)] || ['vec_' || i FOR i IN range(128)]) AS feature
    FROM means
)"""


def session_modes_cte(table: str = "category_feed") -> str:
    """Return the ``modes`` CTE, which selects the most frequent category in ``table`` per session-day and feature."""
    return f"""
modes AS (
    SELECT session_key, session_date, feature,
        first(category ORDER BY n DESC, category) AS category, sum(n)::BIGINT AS n_rows
    FROM (
        SELECT session_key, session_date, feature, category, count(*) AS n
        FROM (SELECT session_key, session_date, {UNPIVOT_CATEGORIES} FROM ({keyed_rows_sql(table)}))
        GROUP BY ALL
    )
    GROUP BY session_key, session_date, feature
)"""


MODEL_COMPONENTS_CTE = """
model_features AS (
    SELECT model_version, generate_subscripts(features, 1) - 1 AS feature_index, unnest(features, max_depth := 2)
    FROM models
),
model_rates AS (SELECT model_version, unnest(rates, max_depth := 2) FROM models)"""

CURRENT_MODEL_CTE = f"models AS (FROM model_store ORDER BY model_version DESC LIMIT 1), {MODEL_COMPONENTS_CTE}"

ENCODED_CTE = """
encoded AS (
    SELECT u.model_version, m.session_key, m.feature, coalesce(l.r, u.r) AS rate
    FROM modes m
    JOIN model_rates u ON u.feature = m.feature AND u.category = 'unseen'
    LEFT JOIN model_rates l
        ON l.model_version = u.model_version AND l.feature = m.feature AND l.category = m.category
)"""

INPUTS_CTE = f"""{ENCODED_CTE},
inputs AS (
    SELECT model_version, session_key, feature, feature_index, lo, hi, coalesce(n.mean, e.rate, -1) AS x
    FROM (
        SELECT session_key, unnest((SELECT list(f) FROM model_features f), max_depth := 2) FROM means
    )
    LEFT JOIN named_means n USING (session_key, feature)
    LEFT JOIN encoded e USING (model_version, session_key, feature)
)"""

SCORES_CTE = f"""{INPUTS_CTE},
activations AS (
    SELECT model_version, session_key, 0 AS depth,
        list((x - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END ORDER BY feature_index) AS v
    FROM inputs
    GROUP BY model_version, session_key
    UNION ALL
    SELECT model_version, session_key, depth + 1,
        [greatest(0, unit[2] + list_dot_product(unit[1], v))
            FOR unit IN list_zip(layers[depth + 1].weights, layers[depth + 1].bias)]
    FROM activations JOIN models USING (model_version)
    WHERE depth < len(layers)
),
scores AS (
    SELECT model_version, session_key, sessionid, session_date, n_rows, v AS embedding,
        (list_position(distances, list_min(distances)) - 1)::INT AS cluster_id,
        list_min(distances) AS distance,
        list_contains(risky_clusters, cluster_id) AS is_risky,
        coalesce(is_risky AND distance <= distance_limit, false) AS flagged
    FROM (
        SELECT model_version, session_key, v, risky_clusters, distance_limit,
            [list_distance(c, v) FOR c IN centroids] AS distances
        FROM activations JOIN models USING (model_version)
        WHERE depth = len(layers)
    )
    JOIN means USING (session_key)
)"""

SCORING_PIPELINE_CTE = (
    f"{session_means_cte()}, {session_modes_cte()}, {CURRENT_MODEL_CTE}, {SCORES_CTE}"
)

TAGGED_CTE = f"""
tagged AS (
    SELECT session_key, tag, left(md5('111:' || session_key), 1) < '4' AS held_out
    FROM ({keyed_rows_sql("training_tags")})
    WHERE tag IN (0, 1)
        AND session_key IN (SELECT session_key FROM ({keyed_rows_sql("numeric_feed")}))
        AND session_key IN (SELECT session_key FROM ({keyed_rows_sql("category_feed")}))
)"""

CUSTOMER_LINKS_CTE = """
links AS (
    SELECT DISTINCT sessionid || '-' || strftime(event_ts, '%Y-%m-%d') AS session_key, sessionid, customerid,
        event_ts::DATE AS run_date
    FROM signup_events
    WHERE sessionid IS NOT NULL AND event_ts IS NOT NULL AND customerid <> '0'
)"""

ACTIONS_CTE = """
actions AS (
    FROM (
        SELECT customerid, detection_date AS action_date FROM detections
        UNION SELECT customer_id::VARCHAR, alert_date FROM risk_alerts WHERE risk_level = 'CRITICAL'
        UNION SELECT customerid::VARCHAR, last_updated::DATE FROM enforcements WHERE status = 'Enforced'
    )
    WHERE customerid IS NOT NULL AND action_date IS NOT NULL
)"""

CANDIDATES_CTE = f"""{SCORING_PIPELINE_CTE}, {CUSTOMER_LINKS_CTE}, {ACTIONS_CTE},
candidates AS (
    SELECT c.run_date, c.customerid, min(action_date) AS detection_date
    FROM (SELECT run_date, customerid FROM links JOIN scores USING (session_key) WHERE flagged) c
    LEFT JOIN actions a ON a.customerid = c.customerid AND a.action_date >= c.run_date
    GROUP BY ALL
)"""


def split_lines(archive_table: str) -> str:
    """Return the ``split_lines`` (parsed CSV fields, null if malformed) and ``headers`` (valid headers) CTEs."""
    return f"""
split_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ] END AS fields
    FROM {archive_table}
),
headers AS (
    FROM (SELECT file_path, [lower(f) FOR f IN fields] AS header FROM split_lines WHERE line_no = 1)
    WHERE list_has_all(header, ['sessionid', 'event_time']) AND list_unique(header) = len(header)
)"""


SPLIT_LINES_CTE = split_lines("feed_lines")


def delivered_rows_sql(prefix: str, day_pattern: str, columns: str) -> str:
    """Return a query that selects ``columns`` as strings from the valid lines in the ``<prefix><day>.csv`` folders."""
    column_names = ["sessionid", "event_time", *columns.split(", ")]
    select_list = ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
        for name in column_names
    )
    return f"""
    SELECT * EXCLUDE (file_path) FROM (
        SELECT file_path, {select_list}
        FROM split_lines JOIN headers USING (file_path)
        WHERE line_no <> 1 AND len(fields) <= len(header)
            AND regexp_matches(file_path, '^{prefix}{day_pattern}[.]csv/')
    )
    WHERE starts_with(file_path, '{prefix}' || left(event_time, 10) || '.csv/')"""


def late_numeric_rows_sql(day_pattern: str) -> str:
    """Return a query that reads the delivered numeric files and casts their scalar features to doubles."""
    scalar_casts = ", ".join(
        f"{try_cast_double_sql(name)} AS {name}" for name in SCALAR_COLUMNS.split(", ")
    )
    subquery = delivered_rows_sql(
        "num_feat_daily_", day_pattern, f"vec, {SCALAR_COLUMNS}"
    )
    return f"SELECT sessionid, event_time, vec, {scalar_casts} FROM ({subquery})"


LATE_CATEGORY_ROWS_SQL = delivered_rows_sql(
    "cat_feat_daily_", "2023-04-09", CATEGORY_COLUMNS
)
