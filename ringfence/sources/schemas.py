"""The declared schemas of the input tables."""

from __future__ import annotations

from ringfence.settings import CATEGORY_FEATURES, NUMERIC_LAYOUT

FEED_KEYS = {"sessionid": "string", "event_time": "string"}
_CATEGORY_SCHEMA = dict.fromkeys(CATEGORY_FEATURES, "string")
_NUMERIC_SCHEMA = {
    NUMERIC_LAYOUT.vector: "string",
    **dict.fromkeys(NUMERIC_LAYOUT.scalars, "double"),
}
_ARCHIVED_LINES_SCHEMA = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
}

FEATURE_COLUMNS = frozenset(_CATEGORY_SCHEMA | _NUMERIC_SCHEMA)
"""Columns required only by the jobs that use them, since feature sets vary between models."""

SCHEMAS: dict[str, dict[str, str]] = {
    "signup_events": {
        "sessionid": "string",
        "customerid": "string",
        "event_ts": "timestamp_ntz",
        "challengetype": "string",
        **_CATEGORY_SCHEMA,
    },
    "numeric_feed": FEED_KEYS | _NUMERIC_SCHEMA,
    "category_feed": FEED_KEYS | _CATEGORY_SCHEMA,
    "training_tags": FEED_KEYS | {"tag": "int"},
    "customer_status": {"customer_id": "bigint", "status": "string"},
    "customer_reports": {"customer_id": "bigint", "report_date": "date"},
    "session_reports": {
        "sessionid": "string",
        "report_ts": "timestamp_ntz",
        "feed": "string",
    },
    "detections": {"customerid": "string", "detection_date": "date", "feed": "string"},
    "risk_alerts": {
        "customer_id": "bigint",
        "alert_date": "date",
        "risk_level": "string",
    },
    "enforcements": {
        "customerid": "bigint",
        "last_updated": "timestamp_ntz",
        "status": "string",
    },
    "feed_lines": _ARCHIVED_LINES_SCHEMA,
    "training_lines": _ARCHIVED_LINES_SCHEMA,
    "model_store": {
        "model_version": "bigint",
        "features": "array<struct<feature: string, lo: double, hi: double>>",
        "rates": "array<struct<feature: string, category: string, f: bigint, r: double>>",
        "layers": "array<struct<weights: array<array<double>>, bias: array<double>>>",
        "centroids": "array<array<double>>",
        "risky_clusters": "array<int>",
        "distance_limit": "double",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
