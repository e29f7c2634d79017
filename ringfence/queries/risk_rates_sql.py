"""DuckDB definitions of the queries in :mod:`ringfence.queries.risk_rates`."""

from ringfence.queries.shared_sql import (
    CATEGORY_COLUMNS,
    CATEGORY_COUNTS_CTE,
    CURRENT_MODEL_CTE,
    UNPIVOT_CATEGORIES,
    ENCODED_CTE,
    LABELLED_CTE,
    TAGGED_CTE,
    pivot_categories_sql,
    session_modes_cte,
)

_RISK_TABLE_CTES = f"""{CATEGORY_COUNTS_CTE},
fraud_prior AS (
    SELECT coalesce(count(DISTINCT sessionid) FILTER (tag = 1) / nullif(count(DISTINCT sessionid), 0), 0)
    FROM labelled
),
ranked AS (
    SELECT *, bad_counts / counts AS fraud_rate,
        sum(counts) OVER (PARTITION BY feature) AS total,
        max(counts) OVER (PARTITION BY feature) AS top_count,
        row_number() OVER by_count AS count_rank,
        sum(counts) OVER by_count AS covered,
        row_number() OVER (
            PARTITION BY feature
            ORDER BY CASE WHEN counts > 5 THEN bad_counts / counts ELSE 0 END DESC, counts DESC, category
        ) AS rate_rank
    FROM category_counts
    WINDOW by_count AS (PARTITION BY feature ORDER BY counts DESC, category)
),
vocabulary AS (
    FROM (
        SELECT *, count_rank <= 20 AS by_count, rate_rank <= 20 AS by_rate,
            count_rank <= 50 AND 5 * (covered - counts) < 4 * total AS by_coverage
        FROM ranked
    )
    WHERE 50 * top_count >= total AND (by_count OR by_rate OR by_coverage)
),
risk_table AS (
    SELECT feature, category, false AS is_fallback, counts AS f, fraud_rate AS r FROM vocabulary
    UNION
    SELECT feature, 'unseen', true, 0, (FROM fraud_prior) FROM vocabulary
),
new_rates AS (FROM risk_table WHERE is_fallback OR category <> 'unseen')"""

BUILD_RISK_TABLE = f"WITH {_RISK_TABLE_CTES} FROM risk_table"

VALUE_STATS = f"""
WITH {_RISK_TABLE_CTES}
SELECT feature, category, false AS is_fallback, counts, counts - bad_counts AS good_counts, bad_counts,
    counts / total AS frac, covered / total AS cumsum_frac, fraud_rate
FROM ranked
UNION
SELECT feature, 'unseen', true, 0, 0, 0, 0, 1, (FROM fraud_prior) FROM ranked
"""

SCREEN_FEATURES = f"""
WITH {CATEGORY_COUNTS_CTE}
SELECT feature, count(*) AS categories, first(category ORDER BY counts DESC, category) AS top_category,
    max(counts) / sum(counts) AS top_share, 50 * max(counts) >= sum(counts) AS kept
FROM category_counts
GROUP BY feature
"""

SELECT_VOCABULARY = f"""
WITH {_RISK_TABLE_CTES} SELECT feature, category, count_rank, by_count, by_rate, by_coverage FROM vocabulary
"""

ROLLING_RISK_RATES = f"""
WITH {LABELLED_CTE},
daily AS (
    SELECT event_date, feature, category, count(*) AS counts, sum(tag)::BIGINT AS bad_counts
    FROM (
        SELECT event_date, tag, {UNPIVOT_CATEGORIES}
        FROM (SELECT DISTINCT event_date, sessionid, customerid, {CATEGORY_COLUMNS}, tag FROM flagged_events)
    )
    GROUP BY ALL
)
SELECT *, (sum(counts) OVER week)::BIGINT AS counts_7d,
    sum(bad_counts) OVER week / sum(counts) OVER week AS fraud_rate_7d
FROM daily
WINDOW week AS (PARTITION BY feature, category ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

RISK_ENCODE = f"""
WITH {_RISK_TABLE_CTES}, {session_modes_cte()}, model_rates AS (SELECT 0 AS model_version, * FROM new_rates), {ENCODED_CTE}
SELECT session_key, {pivot_categories_sql("rate")}
FROM modes LEFT JOIN encoded USING (session_key, feature)
GROUP BY session_key
"""

RISK_RATE_DRIFT = f"""
WITH {_RISK_TABLE_CTES}, {CURRENT_MODEL_CTE}
SELECT feature, category,
    CASE WHEN o.r IS NULL THEN 'added' WHEN n.r IS NULL THEN 'removed' ELSE 'kept' END AS change_kind,
    o.r AS r_old, n.r AS r_new, n.r - o.r AS r_change
FROM model_rates o FULL JOIN new_rates n USING (feature, category)
"""

RISK_RATE_AUC = f"""
WITH {session_modes_cte()}, {CURRENT_MODEL_CTE}, {ENCODED_CTE}, {TAGGED_CTE},
ranked AS (
    SELECT feature, tag,
        rank() OVER (PARTITION BY feature ORDER BY rate)
            + (count(*) OVER (PARTITION BY feature, rate) - 1) / 2 AS mid_rank
    FROM tagged JOIN encoded USING (session_key)
)
SELECT feature, count(*) FILTER (tag = 1) AS positives, count(*) FILTER (tag = 0) AS negatives,
    (sum(mid_rank) FILTER (tag = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT DISTINCT feature FROM model_rates) LEFT JOIN ranked USING (feature)
GROUP BY feature
"""

ENCODE_ALL_CATEGORIES = f"""
WITH {_RISK_TABLE_CTES}, {session_modes_cte()},
smoothed AS (
    SELECT feature, category, (bad_counts + 5 * (FROM fraud_prior)) / (counts + 5) AS r
    FROM category_counts WHERE category <> 'unseen'
),
fallbacks AS (SELECT DISTINCT feature, (FROM fraud_prior) AS fallback FROM category_counts)
SELECT session_key, {pivot_categories_sql("coalesce(r, fallback)")}
FROM modes LEFT JOIN smoothed USING (feature, category) LEFT JOIN fallbacks USING (feature)
GROUP BY session_key
"""
