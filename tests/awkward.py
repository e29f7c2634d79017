"""Small input tables of edge-case values. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringfence.settings import CATEGORY_FEATURES, NUMERIC_LAYOUT
from ringfence.sources.schemas import SCHEMAS, to_ddl

Rows = list[dict]

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "NA",
        "null",
        "unseen",
        "7",
        "007",
        "a",
        "A",
        " a ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
    ],
    *[
        "#note",
        "tab\tbed",
        "line\nbreak",
        "line\r\nend\r",
        "\u00e9",
        "e\u0301",
        "\uffee",
        "\U0001f600",
        "x" * 9000,
    ],
]
SESSION_IDS = [
    None,
    "",
    " s1",
    "S1",
    "s1-2023-04-09",
    "s,\n\U0001f600",
    *["stuck"] * 12,
    *(f"s{n}" for n in range(40)),
]
NUMERIC_CUSTOMER_IDS = [None, 0, -5, 2**53, 2**53 + 1, *range(1, 45)]
CUSTOMER_IDS = [
    *["NULL", "0"] * 4,
    *EDGE_CASE_TEXTS[:-1],
    None,
    *(str(number) for number in NUMERIC_CUSTOMER_IDS if number),
]
EVENT_TIMES = [
    *[
        None,
        "",
        "NaT",
        "2023-02-30",
        "2023-4-9",
        " 2023-04-09",
        "0000-01-01",
        "\uff12\uff10\uff12\uff13-04-09",
    ],
    *[
        "2023-04-09",
        "2023-04-09T23:59:59.999",
        "2023-04-09 junk",
        "2023-04-099",
        "2023-04-10 00:00:00",
    ]
    * 2,
    *["2023-04-06 10:00:00", "2023-04-07"] * 5,
    *["2024-02-29", "0001-01-01 00:00:00", "1582-10-10", "9999-12-31"],
]
INVALID_NUMERIC_TOKENS = [
    *["", "nan", "inf", "-Infinity", "0,5", "1e999", "0x10", "1d", "1f"],
    *["\t1", "1\u2028", "\u0663", "1e", ".", "+"],
]
VALID_NUMERIC_TOKENS = ["0", "0.25", "+.5", "1.", "-1.5", "25E-2", "007", "-0.0"]
NUMERIC_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    -3.0,
    0.5,
    1.0,
    2.25,
    4.0,
    7.5,
]
TIMESTAMPS = [
    None,
    *(
        datetime(2023, month, 1) - timedelta(microseconds=offset)
        for month in (3, 4)
        for offset in (0, 1)
    ),
    *(datetime(2023, 3, day, 12) for day in (2, 8, 9, 20)),
    *(
        datetime(2023, 4, day) - timedelta(microseconds=offset)
        for day in (7, 9, 10)
        for offset in (0, 1)
    ),
]
DAYS = [
    None,
    date(2023, 4, 30),
    *(timestamp.date() for timestamp in TIMESTAMPS if timestamp),
]


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    """Write ``rows`` to a single Parquet file using the declared schema of table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[name])))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each table to ``<output_dir>/<name>.parquet`` and return the directory path."""
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def generate_edge_case_tables(seed: int = 15) -> dict[str, Rows]:
    """Generate all input tables, sampling from short lists so ties, duplicates and boundary values are common."""
    rng = random.Random(seed)

    def generate_rows(size: int, **choices: Sequence) -> Rows:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(size)
        ]
        return rows + rng.choices(rows, k=size // 8)

    categories = {
        name: [None, *rng.sample(EDGE_CASE_TEXTS, rng.randint(1, 6))]
        for name in CATEGORY_FEATURES
    }
    categories["cat_feat1"] = [None, *EDGE_CASE_TEXTS]
    categories["cat_feat2"] = [f"v{int(rng.expovariate(0.04))}" for _ in range(500)]
    categories["cat_feat3"] = [f"scattered{i}" for i in range(5000)]
    categories["cat_feat4"] = [None]
    keys = {"sessionid": SESSION_IDS, "event_time": EVENT_TIMES}
    vectors = [None, "", " ", *(_generate_vector_text(rng) for _ in range(40))]
    outcomes = [None, "pass", *["Pass"] * 6]
    events = generate_rows(
        900,
        sessionid=SESSION_IDS,
        customerid=CUSTOMER_IDS,
        event_ts=TIMESTAMPS,
        challengetype=outcomes,
        **categories,
    )
    chained_events = [
        {"sessionid": f"chain{i // 2}", "customerid": f"link{(i + 1) // 2}"}
        for i in range(60)
    ]
    return {
        "signup_events": [
            *events,
            *chained_events,
            {"sessionid": "own", "customerid": "lone"},
        ],
        "numeric_feed": generate_rows(
            500,
            **keys,
            vec=vectors,
            **dict.fromkeys(NUMERIC_LAYOUT.scalars, NUMERIC_VALUES),
        ),
        "category_feed": generate_rows(500, **keys, **categories),
        "training_tags": generate_rows(220, **keys, tag=[None, -1, 0, *[1] * 6]),
        "customer_status": generate_rows(
            30,
            customer_id=NUMERIC_CUSTOMER_IDS,
            status=[None, "Fraud", "fraud", "Normal"],
        ),
        "customer_reports": generate_rows(
            25, customer_id=NUMERIC_CUSTOMER_IDS, report_date=DAYS
        ),
        "session_reports": generate_rows(
            40,
            sessionid=SESSION_IDS,
            report_ts=TIMESTAMPS,
            feed=[None, "A", "a", "a", "b", "b"],
        ),
        "detections": generate_rows(
            40,
            customerid=CUSTOMER_IDS,
            detection_date=DAYS,
            feed=[None, "rules", "manual"],
        ),
        "risk_alerts": generate_rows(
            40,
            customer_id=NUMERIC_CUSTOMER_IDS,
            alert_date=DAYS,
            risk_level=[None, "CRITICAL", "critical"],
        ),
        "enforcements": generate_rows(
            40,
            customerid=NUMERIC_CUSTOMER_IDS,
            last_updated=TIMESTAMPS,
            status=["Enforced", "ENFORCED"],
        ),
        "feed_lines": _generate_archived_lines(
            rng, _build_late_folder_specs(categories, vectors)
        ),
        "model_store": [
            _model(rng, version=10, sizes=(6, 5, 4), n_categories=9, limit=1.6),
            _model(rng, version=2, sizes=(3,), n_categories=0, limit=9.0),
            _model(rng, version=9, sizes=(4, 2), n_categories=27, limit=None),
        ],
        "training_lines": _generate_archived_lines(
            rng, _build_training_folder_specs(categories, vectors)
        ),
    }


def _generate_vector_text(rng: random.Random) -> str:
    tokens = rng.choice(
        [VALID_NUMERIC_TOKENS, VALID_NUMERIC_TOKENS * 9 + INVALID_NUMERIC_TOKENS]
    )
    text = " ".join(rng.choices(tokens, k=rng.choice([1, 127, 128, 128, 128, 129])))
    return text + rng.choice(["", "", " ", " x"])


def _model(
    rng: random.Random,
    version: int,
    sizes: Sequence[int],
    n_categories: int,
    limit: float | None,
) -> dict:
    categorical_features = CATEGORY_FEATURES[:n_categories]
    feature_names = rng.sample(
        [*categorical_features, *NUMERIC_LAYOUT.features[1:12], "vec_127"],
        n_categories + 12,
    )
    layer_widths = (len(feature_names), *sizes)
    centroids = [[rng.uniform(0, 2) for _ in range(sizes[-1])] for _ in range(12)]
    return {
        "model_version": version,
        "features": [
            {"feature": name, "lo": 0.0, "hi": rng.choice([0.0, 2.0, 4.0])}
            for name in feature_names
        ],
        "rates": [
            {
                "feature": name,
                "category": category,
                "f": rng.randint(0, 9),
                "r": rng.choice([0.0, 0.25, 0.5, 1.0]),
            }
            for name in categorical_features
            for category in sorted({"unseen", *rng.sample(EDGE_CASE_TEXTS, 15)})
        ],
        "layers": [
            {
                "weights": [
                    [rng.gauss(0, n_in**-0.5) for _ in range(n_in)]
                    for _ in range(n_out)
                ],
                "bias": [0.75] * n_out,
            }
            for n_in, n_out in zip(layer_widths, layer_widths[1:])
        ],
        "centroids": centroids + centroids[:3],
        "risky_clusters": [0, 1, 3, 4, 6, 7, 9, 10, 14],
        "distance_limit": limit,
    }


def _build_late_folder_specs(
    categories: Mapping[str, Sequence], vectors: Sequence
) -> dict[str, Mapping]:
    numeric_choices = dict.fromkeys(
        NUMERIC_LAYOUT.scalars, VALID_NUMERIC_TOKENS * 2 + INVALID_NUMERIC_TOKENS
    ) | {"vec": vectors}
    return {
        "cat_feat_daily_2023-04-09.csv": categories,
        "cat_feat_daily_2023-04-09.csv.old": categories,
        "num_feat_daily_2023-04-09.csv": numeric_choices,
        "num_feat_daily_2023-04-07.csv": numeric_choices,
        "num_feat_daily_2023-02-30.csv": numeric_choices,
        "training_tags_2023-04-07.csv": {
            "tag": ["0", "1", "1.0", "-1", "0.5", "yes", " 1", "1e20", None]
        },
    }


def _build_training_folder_specs(
    categories: Mapping[str, Sequence], vectors: Sequence
) -> dict[str, Mapping]:
    time_choices = {
        "event_time": [
            "2023-04-07",
            "2023-04-07T01:02:03.5",
            "2023-04-07 23:59:59",
            "2023-04-08",
            None,
        ]
    }
    numeric_choices = dict.fromkeys(
        ["num_feat1", "z.odd `name", " num_feat1", "vec_3", "tag", ""],
        VALID_NUMERIC_TOKENS + INVALID_NUMERIC_TOKENS,
    )
    category_choices = dict(list(categories.items())[:4]) | {"cat_feat28": ["x", None]}
    return {
        "num_feat_training_2023-04-07.csv": time_choices
        | numeric_choices
        | {"vec": vectors},
        "num_feat_training_2023-04-09.csv": {
            "num_feat9": VALID_NUMERIC_TOKENS,
            "never": ["text", None],
        },
        "num_feat_training_2023-04-07.csv.old": time_choices
        | {"stale": VALID_NUMERIC_TOKENS},
        "num_feat_training_2023-02-30.csv": {"undated": VALID_NUMERIC_TOKENS},
        "cat_feat_training_2023-04-07.csv": time_choices | category_choices,
        "training_tags_2023-04-07.csv": time_choices
        | {"tag": ["0", "0.0", "1", "1.0", "-1", "0.5", None]},
    }


def _generate_archived_lines(
    rng: random.Random, folder_specs: Mapping[str, Mapping[str, Sequence]]
) -> Rows:
    def format_csv_field(text: str | None) -> str:
        text = (text or "").replace("\r", "").replace("\n", "")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_csv_record(
        columns: Sequence[str], choices: Mapping[str, Sequence]
    ) -> str:
        fields = [
            format_csv_field(rng.choice(choices.get(name, ["other"])))
            for name in columns
        ]
        malformed = [
            [],
            fields[:-2],
            [*fields, ""],
            [*fields[:-1], 'a"b'],
            ['"open', *fields[1:]],
            ['"a"b', *fields[1:]],
        ]
        return ",".join(rng.choice(malformed) if rng.random() < 0.25 else fields)

    lines = []
    for folder, folder_choices in folder_specs.items():
        choices = {
            "sessionid": [*SESSION_IDS, *["late"] * 5],
            "event_time": EVENT_TIMES,
            **folder_choices,
        }
        names = list(choices)
        files = {
            "plain.csv": (names, ",".join(names)),
            "_reversed \u00e9.csv": (
                names[::-1],
                ",".join(f'"{name.upper()}"' for name in names[::-1]),
            ),
            "nested/.partial=1.csv": (
                ["note", *names[:5]],
                ",".join(["note", *names[:5]]),
            ),
            "no-key.csv": (names[1:], ",".join(names[1:])),
            "twice.csv": ([*names, "sessionid"], ",".join([*names, "SessionId"])),
            "broken-header.csv": (names, ",".join(names) + '"'),
            "marked.csv": (names, "\ufeff" + ",".join(names)),
            "headless.csv": (names, None),
        }
        lines.append(
            {
                "file_path": f"{folder}/header-only.csv",
                "line_no": 1,
                "line_text": ",".join(names),
            }
        )
        for name, (columns, header) in files.items():
            texts = [
                header,
                ",".join(columns),
                *(generate_csv_record(columns, choices) for _ in range(40)),
            ]
            numbered_lines = (
                (1 + 700 * i, text)
                for i, text in enumerate(texts + texts[-3:])
                if text is not None
            )
            lines += [
                {"file_path": f"{folder}/{name}", "line_no": line_no, "line_text": text}
                for line_no, text in numbered_lines
            ]
    return lines
