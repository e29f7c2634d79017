"""Test the reports against hand-calculated results on a small dataset.

The embedding is ``num_feat1``, or 0 if it is negative or missing, and the centroids are at 0 and 10. The current model
flags cluster 1 up to distance 2; the previous model flags cluster 0 up to distance 0.5.
"""

from datetime import date, datetime
from hashlib import md5
from itertools import count

import pytest

from ringfence.operators.calibration import (
    cross_validate,
    purity_by_cluster,
    threshold_sweep,
)
from ringfence.queries.catalog import QUERIES
from tests.awkward import write_tables
from tests.helpers import collect_sorted_rows, precompute_test_results

MAR1, MAR2, APR1, APR2, APR4 = (
    date(2023, *day) for day in ((3, 1), (3, 2), (4, 1), (4, 2), (4, 4))
)
EMPTY_FEATURES = [f"cat_feat{i}" for i in range(2, 28)]


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def model(version, risky_cluster, limit):
    return {
        "model_version": version,
        "features": table(
            "feature lo hi", ("num_feat1", 0.0, 1.0), ("cat_feat1", 0.0, 1.0)
        ),
        "rates": table(
            "feature category f r",
            *(("cat_feat1", category, 1, rate) for category, rate in RATES.items()),
        ),
        "layers": [{"weights": [[1.0, 0.0]], "bias": [0.0]}],
        "centroids": [[0.0], [10.0]],
        "risky_clusters": [risky_cluster],
        "distance_limit": limit,
    }


RATES = {"a": 0.8, "b": 0.2, "unseen": 0.5}
INPUT_TABLES = {
    "model_store": [
        model(2, risky_cluster=1, limit=2.0),
        model(1, risky_cluster=0, limit=0.5),
    ],
    "numeric_feed": table(
        "sessionid event_time num_feat1",
        *(
            (session, "2023-04-01", x)
            for session, x in [
                ("s1", 9.0),
                ("s1", 11.0),
                ("s2", 12.0),
                ("s3", 5.0),
                ("s4", None),
            ]
        ),
        ("s1", "2023-04-02", 13.0),
        ("s5", "2023-04-04", -2.0),
        (None, "2023-04-01", 10.0),
        ("s1", "2023-04-31", 10.0),
    ),
    "category_feed": table(
        "sessionid event_time cat_feat1",
        *(
            (session, "2023-04-01", x)
            for session, x in [("s1", "b"), ("s1", "a"), ("s2", "b"), ("s3", None)]
        ),
        ("s6", "2023-04-01", "unseen"),
        ("s1", "2023-04-02", "b"),
    ),
    "training_tags": table(
        "sessionid event_time tag",
        *(
            (session, "2023-04-01", tag)
            for session, tag in [("s1", 1), ("s2", 1), ("s3", 0), ("s4", -1)]
        ),
        *((session, "2023-04-02", tag) for session, tag in [("s1", 0), ("s7", 1)]),
    ),
    "signup_events": table(
        "sessionid customerid event_ts challengetype cat_feat1",
        ("m1", "1", datetime(2023, 3, 1, 23, 59), "Pass", "a"),
        ("m1", "1", datetime(2023, 3, 2), "Pass", "a"),
        ("m2", "2", datetime(2023, 3, 1), "Pass", "c"),
        ("m2", "3", datetime(2023, 3, 1), "Pass", "c"),
        ("m3", "NULL", datetime(2023, 3, 1), "Pass", "a"),
        ("m4", "4", datetime(2023, 3, 2), "Fail", "a"),
        (None, "5", datetime(2023, 3, 2), "Pass", "a"),
        ("m5", "007", datetime(2023, 3, 2), "Pass", "c"),
        *(("s1", customer, datetime(2023, 4, 1), "Pass", "a") for customer in "16"),
        *(("s2", customer, datetime(2023, 4, 1), "Pass", "a") for customer in "089"),
    ),
    "customer_status": table(
        "customer_id status", (2, "Fraud"), (3, "fraud"), (0, "Fraud")
    ),
    "customer_reports": table(
        "customer_id report_date",
        *((1, date(2023, *day)) for day in [(2, 20), (3, 4), (3, 9)]),
        *[(4, MAR2), (7, MAR2), (5, None)],
    ),
    "session_reports": table(
        "sessionid report_ts feed",
        ("m2", datetime(2023, 3, 2), "a"),
        ("m5", datetime(2023, 4, 1), "b"),
        ("s3", None, None),
    ),
    "detections": table(
        "customerid detection_date", ("1", MAR2), ("1", APR4), ("6", APR2), ("9", None)
    ),
    "risk_alerts": table(
        "customer_id alert_date risk_level",
        (8, date(2023, 4, 5), "CRITICAL"),
        (9, APR1, "HIGH"),
    ),
    "enforcements": [],
}

EXPECTED = {
    "label_delay": [(0, 1, 0.5), (3, 1, 1.0)],
    "label_feed_overlap": [
        (0, 0, 0, 0, 2, 1, 2, 0.4),
        (0, 0, 0, 1, 1, 1, 1, 0.2),
        (0, 0, 1, 1, 1, 1, 1, 0.2),
        (1, 0, 0, 0, 1, 1, 1, 0.2),
    ],
    "daily_fraud_prior": [(MAR1, 2, 2, 1.0), (MAR2, 2, 1, 0.5)],
    "feed_join_coverage": [
        (APR1, False, True, False, 1),
        (APR1, True, False, False, 1),
        (APR1, True, True, True, 3),
        (APR2, False, False, True, 1),
        (APR2, True, True, True, 1),
        (APR4, True, False, False, 1),
    ],
    "feature_range_drift": [
        (APR1, "num_feat1", 4, 1, 0, 3, 9.0),
        (APR2, "num_feat1", 1, 0, 0, 1, 13.0),
        (APR4, "num_feat1", 1, 0, 1, 0, -2.0),
    ],
    "vocabulary_coverage": [
        (APR1, "cat_feat1", 4, 2, 0.5, ""),
        (APR2, "cat_feat1", 1, 0, 0.0, None),
    ],
    "risk_rate_auc": [("cat_feat1", 2, 2, 2.5 / 4)],
    "risk_rate_drift": [
        ("cat_feat1", "a", "kept", 0.8, 0.5, -0.3),
        ("cat_feat1", "b", "removed", 0.2, None, None),
        ("cat_feat1", "c", "added", None, 2 / 3, None),
        ("cat_feat1", "unseen", "kept", 0.5, 2 / 3, 1 / 6),
        *((feature, "", "added", None, 3 / 5, None) for feature in EMPTY_FEATURES),
        *(
            (feature, "unseen", "added", None, 2 / 3, None)
            for feature in EMPTY_FEATURES
        ),
    ],
    "cluster_profiles": [
        (1, "cat_feat1", "a", 1, 0.5, 2.0),
        *((1, name, "", 2, 1.0, 1.0) for name in EMPTY_FEATURES),
    ],
    "daily_cluster_volume": [
        (APR1, 0, 2, 0, 2.5, 0.5, None),
        (APR1, 1, 2, 2, 1.0, 0.5, None),
        (APR2, 1, 1, 0, 3.0, 1.0, 0.5),
        (APR4, 0, 1, 0, 0.0, 1.0, None),
    ],
    "compare_models": [
        *[(1, APR1, 4, 1, 1, 2), (1, APR2, 1, 0, 0, 0), (1, APR4, 1, 1, 1, 0)],
        *[(2, APR1, 4, 2, 0, 0), (2, APR2, 1, 0, 0, 0), (2, APR4, 1, 0, 0, 0)],
    ],
    "match_clusters": [
        (1, 0, 3, 0, 3, 1.0, True, False),
        (1, 1, 3, 1, 3, 1.0, False, True),
    ],
    "backtest_flags": [
        (APR1, 4, 2, 2, 1, 0.5, 0.5),
        (APR2, 1, 0, 0, 0, None, None),
        (APR4, 1, 0, 0, 0, None, None),
    ],
    "detection_lead_time": [(1, 4, 1, 0, 2, 1, 2.5)],
    "table_profile": [
        ("category_feed", 6, 4, None, APR1, APR2),
        ("customer_reports", 6, None, 4, date(2023, 2, 20), date(2023, 3, 9)),
        ("customer_status", 3, None, 3, None, None),
        ("detections", 4, None, 3, MAR2, APR4),
        ("enforcements", 0, None, 0, None, None),
        ("numeric_feed", 9, 5, None, APR1, APR4),
        ("risk_alerts", 2, None, 2, APR1, date(2023, 4, 5)),
        ("session_reports", 3, 3, None, MAR2, APR1),
        ("signup_events", 13, 7, 11, MAR1, APR1),
        ("training_tags", 6, 5, None, APR1, APR2),
    ],
}


@pytest.fixture(scope="module")
def reports(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("world"), INPUT_TABLES)
    return precompute_test_results(
        request,
        lambda name: collect_sorted_rows(QUERIES[name](spark, data_dir)),
        "name",
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_results(reports, name):
    assert reports[name,].result() == [
        pytest.approx(row) for row in sorted(EXPECTED[name])
    ]


def test_threshold_sweep_selects_clusters_strictly_above_each_threshold(spark):
    # Purities: 6 / (6 + 6) = 0.5, 54 / (54 + 6) = 0.9, and 0.
    rows = (
        [(0, 1, 9.0)] * 6
        + [(0, 0, 1.0)]
        + [(1, 1, 2.0)] * 54
        + [(1, 0, 3.0), (2, 0, 7.0)]
    )
    sweep_df = threshold_sweep(
        purity_by_cluster(
            spark.createDataFrame(rows, "cluster_id int, tag int, distance double")
        )
    )
    assert collect_sorted_rows(sweep_df) == [
        *((threshold, 1, 54, 1, 0.9, 0.9, 3.0) for threshold in (50, 80)),
        *((threshold, 0, 0, 0, None, 0.0, None) for threshold in (90, 95, 99)),
    ]


def test_cross_validation_evaluates_each_fold_with_calibration_from_other_fold(spark):
    fold0_key, fold1_key = (
        next(str(i) for i in count() if md5(str(i).encode()).digest()[0] // 128 == fold)
        for fold in (0, 1)
    )
    # Calibrating on fold 0 selects both clusters with distance limit 2; fold 1 selects only cluster 1 with limit 3.
    rows = [
        (fold0_key, 1, 0, 2.0),
        (fold0_key, 1, 1, 1.0),
        (fold1_key, 0, 0, 2.0),
        (fold1_key, 1, 0, 1.0),
        (fold1_key, 1, 1, 3.0),
    ]
    held_out_df = spark.createDataFrame(
        rows, "session_key string, tag int, cluster_id int, distance double"
    )
    assert collect_sorted_rows(cross_validate(held_out_df, folds=2)) == [
        (0, 2, 0, 1, 0, 1.0, 0.5),
        (1, 2, 1, 1, 1, 1 / 7, 0.5),
    ]
