"""DuckDB definitions of the queries in :mod:`ringfence.queries.features`."""

from ringfence.queries.shared_sql import (
    CURRENT_MODEL_CTE,
    INPUTS_CTE,
    SPLIT_LINES_CTE,
    TAGGED_CTE,
    keyed_rows_sql,
    late_numeric_rows_sql,
    pivot_categories_sql,
    session_means_cte,
    session_modes_cte,
)

_TAGGED_INPUT_CTES = f"""{session_means_cte()}, {session_modes_cte()}, {CURRENT_MODEL_CTE}, {INPUTS_CTE}, {TAGGED_CTE},
vectors AS (SELECT session_key, list(x ORDER BY feature_index) AS features FROM inputs GROUP BY session_key),
ranges AS (
    SELECT feature, feature_index::INT AS feature_index, min(x) AS lo, max(x) AS hi
    FROM inputs JOIN tagged USING (session_key)
    WHERE NOT held_out
    GROUP BY ALL
)"""

CONSOLIDATE_NUMERIC = f"WITH {session_means_cte()} FROM means"

CONSOLIDATE_CATEGORIES = f"""
WITH {session_modes_cte()}
SELECT session_key, session_date, {pivot_categories_sql("category")} FROM modes GROUP BY ALL
"""

MERGE_LATE_FEATURES = f"""
WITH {SPLIT_LINES_CTE},
late AS ({late_numeric_rows_sql("[0-9-]{10}")}),
all_rows AS (FROM numeric_feed UNION ALL BY NAME FROM late),
{session_means_cte("all_rows")}
SELECT session_key, n_rows, coalesce(n_late, 0) AS late_rows, features
FROM means
LEFT JOIN (SELECT session_key, count(*) AS n_late FROM ({keyed_rows_sql("late")}) GROUP BY ALL) USING (session_key)
"""

ASSEMBLE_SCORING_SET = f"""
WITH {_TAGGED_INPUT_CTES}
SELECT session_key, session_key IN (SELECT session_key FROM modes) AS has_categories, features FROM vectors
"""

ASSEMBLE_TRAINING_SET = (
    f"WITH {_TAGGED_INPUT_CTES} FROM tagged JOIN vectors USING (session_key)"
)

FIT_SCALER = f"WITH {_TAGGED_INPUT_CTES} FROM ranges"

SCALE_TRAINING_SET = f"""
WITH {_TAGGED_INPUT_CTES},
scaled AS (
    SELECT session_key,
        list((x - r.lo) / CASE WHEN r.hi = r.lo THEN 1 ELSE r.hi - r.lo END ORDER BY r.feature_index) AS features
    FROM inputs JOIN ranges r USING (feature)
    GROUP BY session_key
)
FROM tagged JOIN scaled USING (session_key)
"""

FEED_JOIN_COVERAGE = f"""
WITH sightings AS (
    SELECT session_key, session_date, 'numeric' AS source FROM ({keyed_rows_sql("numeric_feed")})
    UNION SELECT session_key, session_date, 'categories' FROM ({keyed_rows_sql("category_feed")})
    UNION SELECT session_key, session_date, 'tags' FROM ({keyed_rows_sql("training_tags")}) WHERE tag IN (0, 1)
)
SELECT session_date, 'numeric' IN sources AS has_numeric, 'categories' IN sources AS has_categories,
    'tags' IN sources AS has_tag, count(*) AS session_days
FROM (SELECT session_key, session_date, list(source) AS sources FROM sightings GROUP BY ALL)
GROUP BY ALL
"""

FEATURE_RANGE_DRIFT = f"""
WITH {session_means_cte()}, {CURRENT_MODEL_CTE}
SELECT session_date, feature, count(*) AS session_days, count(*) FILTER (mean IS NULL) AS n_missing,
    count(*) FILTER (lo - mean > 1e-9) AS n_below, count(*) FILTER (mean - hi > 1e-9) AS n_above,
    avg(mean) AS mean_value
FROM named_means JOIN model_features USING (feature)
GROUP BY ALL
"""

VOCABULARY_COVERAGE = f"""
WITH {session_modes_cte()}, {CURRENT_MODEL_CTE},
counted AS (
    SELECT session_date, feature, category, r IS NULL OR category = 'unseen' AS falls_back, count(*) AS n
    FROM modes LEFT JOIN model_rates USING (feature, category)
    WHERE feature IN (SELECT feature FROM model_rates)
    GROUP BY ALL
)
SELECT session_date, feature, sum(n)::BIGINT AS session_days,
    coalesce(sum(n) FILTER (falls_back), 0)::BIGINT AS n_fallback, n_fallback / session_days AS fallback_share,
    first(category ORDER BY n DESC, category) FILTER (falls_back) AS top_fallback
FROM counted
GROUP BY session_date, feature
"""
