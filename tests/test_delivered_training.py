"""Test training from CSV directories: the training set, feature list and settings."""

import json
import shutil
from datetime import date

import pytest

from ringfence.cli import main
from ringfence.model import CATEGORY, NUMERIC, Feature
from ringfence.operators.columns import MissingColumnsError
from ringfence.operators.scoring import score_sessions
from ringfence.plans.delivered_training import run_delivered_training
from ringfence.plans.training import search_encoders
from ringfence.queries import training
from ringfence.queries.shared_sql import try_cast_double_sql
from ringfence.queries.training_sql import DERIVE_FEATURE_LIST, TRAINING_FILES_CTE
from ringfence.scratch import materialize
from ringfence.settings import DateRange, EncoderSettings, JobSettings
from ringfence.sources.choices import (
    FEATURE_LIST_FILE,
    read_feature_list,
    write_feature_list,
)
from ringfence.sources.deliveries import TRAINING_FEEDS
from ringfence.sources.model_store import ModelStore
from ringfence.sources.tables import TableReader
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql

DAYS = DateRange(date(2023, 4, 7), date(2023, 4, 9))
FAST_TRAINING_SETTINGS = JobSettings().changed(
    {"encoder": {"max_epochs": 2}, "clusters": {"count": 3}}
)
ADDED_COLUMN = "z.odd `name"


@pytest.fixture(scope="module")
def trained(spark, awkward_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("delivered")
    assignments_df = training.train_delivered_files(
        spark, awkward_dir, settings=FAST_TRAINING_SETTINGS, folder=str(base_dir)
    )
    return (
        base_dir,
        materialize(assignments_df),
        ModelStore(spark, str(base_dir / "models")).load(),
    )


def test_model_features_are_inferred_from_input_files(spark, awkward_dir, trained):
    base_dir, _, model = trained
    reference = run_sql(
        awkward_dir,
        f"FROM ({DERIVE_FEATURE_LIST}) WHERE feature_index >= 0 ORDER BY feature_index",
    )
    expected = [Feature(row["kind"], row["feature"]) for row in reference.to_pylist()]
    assert (
        read_feature_list(spark, str(base_dir / "models" / FEATURE_LIST_FILE))
        == expected
    )
    assert model.manifest.features == tuple(feature.name for feature in expected)
    assert model.manifest.features[:5] == (
        " num_feat1",
        "num_feat1",
        "num_feat9",
        ADDED_COLUMN,
        "vec_0",
    )


def test_each_valid_tag_record_yields_row_with_mean_of_added_feature(
    awkward_dir, trained
):
    sql = f"""
    WITH {TRAINING_FILES_CTE},
    cells AS (
        SELECT folder.prefix, session_key, fields[list_position(header, 'tag')] AS tag,
            fields[list_position(header, '{ADDED_COLUMN}')] AS added
        FROM kept
    ),
    means AS (
        SELECT session_key, coalesce(avg({try_cast_double_sql("added")}), -1) AS mean
        FROM cells WHERE prefix = 'num_feat_training_' GROUP BY ALL
    )
    SELECT session_key, ({try_cast_double_sql("tag")})::INT AS tag, mean
    FROM cells JOIN means USING (session_key)
    WHERE prefix = 'training_tags_' AND {try_cast_double_sql("tag")} IN (0, 1)
        AND session_key IN (SELECT session_key FROM cells WHERE prefix = 'cat_feat_training_')
    """
    actual = (
        trained[1].selectExpr("session_key", "tag", "features[3] AS mean").toArrow()
    )
    assert actual.num_rows > 0
    assert_same_rows(actual, run_sql(awkward_dir, sql))


def test_reloaded_model_reproduces_training_scores(spark, awkward_dir, trained):
    base_dir, assignments_df, model = trained
    feeds = [feed.for_model(model.manifest) for feed in TRAINING_FEEDS[:2]]
    reader = TableReader(spark, awkward_dir).with_deliveries(
        str(base_dir / "files"), feeds, DAYS
    )
    scores = dict(
        collect_sorted_rows(
            score_sessions(reader.feature_feeds(), model), "session_key", "distance"
        )
    )
    for key, distance in collect_sorted_rows(assignments_df, "session_key", "distance"):
        assert scores[key] == pytest.approx(distance, abs=1e-9)


def test_training_accepts_tuned_settings_cli_overrides_and_explicit_feature_list(
    spark, trained, tmp_path
):
    base_dir, assignments_df, _ = trained
    training_df = materialize(
        assignments_df.selectExpr(
            "session_key", "tag", "held_out", "features", "hash(session_key) AS row_id"
        )
    )
    candidates = [
        EncoderSettings(layer_sizes=sizes, max_epochs=1) for sizes in ((7, 3), (5,))
    ]
    best_trial = (
        search_encoders(
            training_df, candidates, FAST_TRAINING_SETTINGS.clusters, str(tmp_path)
        )
        .filter("chosen")
        .first()
    )
    write_feature_list(
        spark,
        str(tmp_path),
        [Feature(CATEGORY, "cat_feat2"), Feature(NUMERIC, "num_feat1")],
    )

    options = {
        "files": base_dir / "files",
        "first-day": DAYS.first,
        "last-day": DAYS.last,
        "risk-table": base_dir / "risk_table",
        "models": tmp_path / "models",
        "feature-list": tmp_path / FEATURE_LIST_FILE,
        "settings": tmp_path / "encoder_settings.json",
        "clusters-count": 2,
    }
    main(["train", *(f"--{name}={value}" for name, value in options.items())])
    model = ModelStore(spark, str(tmp_path / "models")).load()
    assert [len(layer.bias) for layer in model.layers] == best_trial.layer_sizes
    assert (model.manifest.features, len(model.centroids)) == (
        ("cat_feat2", "num_feat1"),
        2,
    )


def test_error_names_missing_feature_or_tag_column(spark, trained, tmp_path):
    input_dir = shutil.copytree(trained[0] / "files", tmp_path / "files")
    risk_table_path = str(trained[0] / "risk_table")
    with pytest.raises(MissingColumnsError, match="num_feat77"):
        run_delivered_training(
            spark,
            str(input_dir),
            DAYS,
            risk_table_path,
            str(tmp_path),
            features=[Feature(NUMERIC, "num_feat77")],
        )

    for feed in TRAINING_FEEDS[1:]:
        (input_dir / feed.folder_name(DAYS.last)).mkdir()
        (input_dir / feed.folder_name(DAYS.last) / "part.csv").write_text(
            "sessionid,event_time,label\n"
        )
    with pytest.raises(MissingColumnsError, match="column tag"):
        run_delivered_training(
            spark,
            str(input_dir),
            DateRange.single(DAYS.last),
            risk_table_path,
            str(tmp_path),
        )


def test_rejects_unknown_setting():
    assert JobSettings().changed(
        json.loads('{"encoder": {"layer_sizes": [4, 2]}}')
    ).encoder.layer_sizes == (4, 2)
    with pytest.raises(ValueError, match="layer_size"):
        JobSettings().changed({"encoder": {"layer_size": 4}})
