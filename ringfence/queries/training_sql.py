"""DuckDB definitions of the queries in :mod:`ringfence.queries.training` that have a unique expected result."""

from ringfence.queries.shared_sql import (
    CATEGORY_COUNTS_CTE,
    SCORING_PIPELINE_CTE,
    TAGGED_CTE,
    try_cast_double_sql,
    keyed_rows_sql,
    split_lines,
)

_BATCH_PAIRS_CTE = f"""{SCORING_PIPELINE_CTE}, {TAGGED_CTE},
batched AS (
    SELECT session_key, tag, row_number() OVER (ORDER BY md5(session_key), tag) - 1 AS place,
        place // 516 AS batch_id,
        [x / greatest(sqrt(list_dot_product(embedding, embedding)), 1e-6) FOR x IN embedding] AS unit
    FROM tagged JOIN scores USING (session_key)
),
pairs AS (
    SELECT batch_id, a.place, a.tag, b.tag AS other_tag, a.session_key < b.session_key AS counted_once,
        list_dot_product(a.unit, b.unit) / 0.2 AS s
    FROM batched a JOIN batched b USING (batch_id)
)"""

_RISKY_POINTS_CTE = f"""{SCORING_PIPELINE_CTE}, {TAGGED_CTE},
points AS (
    SELECT row_number() OVER (ORDER BY session_key) AS point, cluster_id, embedding
    FROM tagged JOIN scores USING (session_key)
    WHERE tag = 1 AND NOT held_out
)"""

BATCH_SIMILARITY = f"""
WITH RECURSIVE {_BATCH_PAIRS_CTE}
SELECT batch_id, least(tag, other_tag) AS tag_low, greatest(tag, other_tag) AS tag_high, count(*) AS n_pairs,
    avg(s) AS mean_similarity, min(s) AS min_similarity, max(s) AS max_similarity
FROM pairs
WHERE counted_once
GROUP BY ALL
"""

CONTRASTIVE_LOSS = f"""
WITH RECURSIVE {_BATCH_PAIRS_CTE}
SELECT batch_id, count(*) AS n_rows, sum(tag)::BIGINT AS positives, avg(row_loss) AS loss
FROM (
    SELECT batch_id, place, tag, ln(sum(exp(s))) - avg(s) FILTER (tag = other_tag) AS row_loss
    FROM pairs GROUP BY batch_id, place, tag
)
GROUP BY batch_id
"""

CLUSTER_SILHOUETTE = f"""
WITH RECURSIVE {_RISKY_POINTS_CTE},
to_clusters AS (
    SELECT p.point, p.cluster_id = q.cluster_id AS own,
        avg(list_distance(p.embedding, q.embedding) ** 2) AS spread
    FROM points p JOIN points q ON p.point <> q.point
    GROUP BY p.point, p.cluster_id, q.cluster_id
),
point_scores AS (
    SELECT point, min(spread) FILTER (own) AS a, min(spread) FILTER (NOT own) AS b FROM to_clusters GROUP BY point
)
SELECT cluster_id, count(*) AS n_rows, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM points LEFT JOIN point_scores USING (point)
GROUP BY cluster_id
"""

TRAINING_FILES_CTE = f"""{split_lines("training_lines")},
files AS (
    FROM (
        SELECT file_path, header,
            regexp_extract(file_path, '^([a-z_]+)([0-9]{{4}}-[0-9][0-9]-[0-9][0-9])[.]csv/', ['prefix', 'day'])
                AS folder
        FROM headers
    )
    WHERE try_cast(folder.day AS DATE) >= DATE '0001-01-01'
),
kept AS (
    SELECT file_path, folder, header, fields,
        nullif(fields[list_position(header, 'sessionid')], '') || '-' || folder.day AS session_key
    FROM split_lines JOIN files USING (file_path)
    WHERE line_no <> 1 AND len(fields) <= len(header) AND session_key IS NOT NULL
        AND starts_with(fields[list_position(header, 'event_time')], folder.day)
)"""

DERIVE_FEATURE_LIST = f"""
WITH {TRAINING_FILES_CTE}, {CATEGORY_COUNTS_CTE},
kinds(prefix, kind) AS (VALUES ('num_feat_training_', 'numeric'), ('cat_feat_training_', 'category')),
brought AS (
    SELECT *, coalesce('vec_' || token, name) AS feature
    FROM (
        SELECT *, unnest(CASE WHEN kind = 'numeric' AND name = 'vec' THEN range(128) ELSE [NULL] END) AS token
        FROM (
            SELECT kind, file_path, folder, unnest(header) AS name, generate_subscripts(header, 1) AS place
            FROM files JOIN kinds ON kinds.prefix = folder.prefix
        )
        WHERE name NOT IN ('', 'sessionid', 'event_time', 'tag')
            AND NOT (kind = 'numeric' AND name IN ['vec_' || i FOR i IN range(128)])
    )
),
filled AS (
    SELECT kind, feature, count(*) FILTER (if(kind = 'numeric', {try_cast_double_sql("cell")} IS NOT NULL, cell <> '')) AS filled
    FROM (
        SELECT kind, feature, if(token IS NULL, fields[place], split_part(fields[place], ' ', token + 1)) AS cell
        FROM brought JOIN kept USING (file_path)
    )
    GROUP BY ALL
),
features AS (
    SELECT kind, feature, token, folder.prefix, count(*) AS n_files, min(folder.day)::DATE AS first_day,
        coalesce(max(filled), 0) AS filled_rows
    FROM brought LEFT JOIN filled USING (kind, feature)
    GROUP BY ALL
),
inputs AS (
    SELECT kind, feature, (row_number() OVER (ORDER BY kind DESC, token NULLS FIRST, feature) - 1)::INT AS feature_index
    FROM features
    WHERE if(kind = 'numeric', filled_rows > 0, feature IN (
        SELECT feature FROM category_counts GROUP BY feature HAVING 50 * max(counts) >= sum(counts)
    ))
)
SELECT kind, feature, feature_index, n_files, first_day,
    (SELECT count(*) FROM kept WHERE kept.folder.prefix = features.prefix) AS n_rows, filled_rows
FROM features LEFT JOIN inputs USING (kind, feature)
"""

_EXPORT_DATE_FILTER = "BETWEEN DATE '2023-04-01' AND DATE '2023-04-10'"

EXPORT_TRAINING_FILES = f"""
WITH risky_customers AS (
    SELECT customer_id::VARCHAR FROM customer_reports WHERE report_date >= DATE '2023-04-01'
    UNION SELECT customer_id::VARCHAR FROM customer_status WHERE status = 'Fraud'
),
risky_sessions AS (SELECT sessionid FROM session_reports WHERE feed IN ('a', 'b') AND report_ts::DATE {_EXPORT_DATE_FILTER}),
tags AS (
    SELECT sessionid || '-' || strftime(event_ts, '%Y-%m-%d') AS session_key, event_ts::DATE AS session_date,
        max(coalesce(customerid IN (FROM risky_customers) OR sessionid IN (FROM risky_sessions), false))::INT AS tag
    FROM signup_events
    WHERE event_ts::DATE {_EXPORT_DATE_FILTER} AND challengetype = 'Pass' AND customerid <> 'NULL' AND sessionid <> ''
    GROUP BY ALL
)
FROM tags
JOIN (SELECT session_key, count(*) AS numeric_rows FROM ({keyed_rows_sql("numeric_feed")}) GROUP BY ALL) USING (session_key)
JOIN (SELECT session_key, count(*) AS category_rows FROM ({keyed_rows_sql("category_feed")}) GROUP BY ALL) USING (session_key)
WHERE tag = 1 OR ('0x' || left(md5('keep:' || session_key), 8))::BIGINT % 6 = 0
"""
