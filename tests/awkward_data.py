"""A small dataset of edge cases. All rows, including the malformed text, are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortloom.schema import FEATURES, PROFILE_FEATURES, PROFILE_SCHEMA, USAGE_FEATURES

GUEST, LOWEST, HIGHEST = 7, -(2**63), 2**63 - 1
KEYS = [LOWEST, -3, 0, *range(1, 60), HIGHEST]

EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        "\t12\r\n",
        "+12",
        "12.",
        ".5",
        "120E-1",
        "-0",
        "007",
        "9223372036854775808",
        "1e30",
    ),
    *(
        "1e999",
        "NaN",
        "inf",
        "7d",
        "0x1p3",
        "12,5",
        "1 2",
        "٣٥",
        "\x0b12",
        "12\u2028",
        ".",
        "e5",
        "1e",
    ),
    *('said "no"', "two\nlines", "ends in \\", "a\rb", "9" * 5000 + "x"),
]

EDGE_CASE_LINES = [
    "",
    " \t",
    ",".join(PROFILE_SCHEMA.names),
    "id_cliente",
    '"101","30","2","0.5","1","0","1e1"',
    ' 102 , 30 ,,\t.5,"  3 ","",\r',
    "103,30.0,2,0.5,1,0,10",
    "103,31,2,0.5,1,0,10",
    "+0103,32,2,0.5,1,0,10",
    "104,2147483648,2,0.5,1,0,10",
    "105,-2147483648,2,0.5,1,0,1e999",
    '106,30,2,"0,5",1,0,10',
    '107,30,2, "0.5",1,0,10',
    '108,30,2,"0.5"x,1,0,10',
    '109,30,2,0"5,1,0,10',
    '110,30,2,"0.5,1,0,10',
    '111,30,2,"say ""1"",2",1,0,10',
    "112,30,2",
    "113,30,2,0.5,1,0,10,",
    ",30,2,0.5,1,0,10",
    ",old,2,0.5,1,0,10",
    ",,,,,,",
    "9223372036854775808,30,2,0.5,1,0,10",
    '114,30,2,0.5,1,0,"' + 'long ""note"", ' * 3000 + '"',
]


def body(**overrides: str) -> str:
    """Build a request body with every feature, taking `overrides` as raw JSON values."""
    return (
        "{"
        + ", ".join(f'"{name}": {overrides.get(name, 20)}' for name in FEATURES)
        + "}"
    )


EDGE_CASE_JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        '"true"',
        '" 41 "',
        '"4\\u0031"',
        '"x:true"',
        "[3]",
        "[true]",
        '{"edad": 3}',
    ),
    *("-0", "4.5E+1", '"1e999"', "123456789012345678901234567890", '""'),
    *(
        "NaN",
        "Infinity",
        "01",
        "1.",
        "+1",
        "[1,]",
        "[NaN]",
        "true5",
        "'x'",
        '"\\x"',
        '"tab\there"',
        "",
    ),
]

EDGE_CASE_PAYLOADS = [
    *(None, "", " ", "null", "7", '"text"', "[]", "{}", "edad=30"),
    *(body(edad=value) for value in EDGE_CASE_JSON_VALUES),
    *(
        body() + suffix
        for suffix in (" \n", "x", ",", "]", "}", body(), "," + body(), "]} ")
    ),
    *(
        f"[{body()}]",
        body()[:-1],
        body().replace('"', "'"),
        "\ufeff" + body(),
        f'{{"data": {body()}}}',
    ),
    *(body().replace("edad", key) for key in ("Edad", "edad ", "\\u0065dad")),
    *(
        body(edad=first)[:-1] + f', "edad": {last}}}'
        for first, last in ((1, 90), (90, "null"), ("true", '"true"'))
    ),
    body()[:-1] + ', "extra": {"a": 1, "a": [null, {"damage": 2}]}, "damage": "none"}',
    json.dumps(
        json.loads(body(gasto_mensual="true")),
        indent="\t",
        sort_keys=True,
        separators=(",", " :\n"),
    ),
]


def make_k_selection_metrics(inertias: list[float], silhouettes: list[float]) -> dict:
    return {
        "inertia_by_k": [
            {"k": k, "inertia": value} for k, value in enumerate(inertias, 2)
        ][::-1],
        "silhouette_by_k": [
            {"k": k, "silhouette": value} for k, value in enumerate(silhouettes, 2)
        ],
    }


RUN_DOCUMENTS = [
    {},
    {
        "k_optimo": None,
        "feature_columns": None,
        "preprocessing_summary": None,
        "comparison_models": None,
    },
    {
        "k_optimo": 3,
        "varianza_pca": 1,
        **make_k_selection_metrics([100, 40, 35, 31, 28, 26, 25], [0.2, 0.3]),
    },
    {
        "feature_columns": [],
        "comparison_models": [],
        **make_k_selection_metrics([70, 60, 50, 40], [0.1, 0.3, 0.3, 0.2, 0.0]),
    },
    {
        "feature_columns": ["edad", "segment", "Edad", "gasto_mensual", "edad"],
        **make_k_selection_metrics([5, 5, 5], []),
    },
    {
        "feature_columns": ["pc1"],
        "trained_at": "2025-03-01T01:30:00.000001-03:00",
        **make_k_selection_metrics([9], [-0.5]),
    },
    {
        "preprocessing_summary": {
            "fuentes": [],
            "nulls_before": {},
            "outlier_counts": {"a": 2, "b": 3},
        }
    },
    {
        "business_takeaway": 'señal "再生" 🎬: null\n',
        "comparison_models": [{"name": "ward", "silhouette": 0}],
    },
]
MALFORMED_DOCUMENTS = [
    "",
    '[{"k_optimo": 3}]',
    '{"k_optimo": 3} x',
    '{"varianza_pca": NaN}',
    '{"k_optimo": 3, "a',
]


def write_table(
    folder: Path, name: str, rows: list, **column_types: pa.DataType
) -> None:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(column_types)),
        folder / f"{name}.parquet",
    )


def write_edge_case_dataset(folder: Path) -> None:
    rng = random.Random(5)
    _write_sources(folder, rng)
    _write_published_tables(folder, rng)
    _write_requests(folder, rng)
    texts = [
        json.dumps(document, indent=2, ensure_ascii=False) for document in RUN_DOCUMENTS
    ]
    rows = list(enumerate(texts + MALFORMED_DOCUMENTS))
    write_table(
        folder, "run_documents", rows, run_id=pa.int64(), metrics_text=pa.string()
    )


def _write_sources(folder: Path, rng: random.Random) -> None:
    keys = [
        *KEYS,
        *[GUEST] * 40,
        *range(20, 35),
        None,
        None,
        999,
        999,
        *range(101, 115),
    ]
    line_numbers = rng.sample(range(-50, 1000), len(keys))
    usage_rows = [
        (
            line_no,
            key,
            EDGE_CASE_CELLS[index % len(EDGE_CASE_CELLS)],
            *(str(rng.randint(0, 60)) for _ in USAGE_FEATURES[1:]),
        )
        for index, (line_no, key) in enumerate(zip(line_numbers, keys))
    ]
    usage_types = dict.fromkeys(USAGE_FEATURES, pa.string())
    write_table(
        folder,
        "usage_export",
        usage_rows,
        line_no=pa.int64(),
        id_cliente=pa.int64(),
        **usage_types,
    )

    def make_profile(key: int) -> tuple:
        age = rng.choice([None, 20, 35, 41, 58, 900])
        fraction = Decimal(rng.randint(0, 64) * 625) / 10_000
        return (
            key,
            age,
            rng.randint(1, 5),
            fraction,
            2,
            int(rng.random() < 0.1),
            Decimal(rng.randint(1, 99)),
        )

    profiles = [make_profile(key) for key in [*KEYS, 500]]
    profile_types = [pa.int32(), pa.int32(), pa.decimal128(12, 4)] * 2
    write_table(
        folder,
        "subscriber_profiles",
        profiles,
        id_cliente=pa.int64(),
        **dict(zip(PROFILE_FEATURES, profile_types)),
    )

    csv_rows = [*profiles, *(make_profile(GUEST) for _ in range(30))]
    lines = EDGE_CASE_LINES + [
        ",".join("" if cell is None else str(cell) for cell in row) for row in csv_rows
    ]
    write_table(
        folder,
        "profile_file",
        list(enumerate(lines))[::-1],
        line_no=pa.int64(),
        line_text=pa.string(),
    )


def _write_published_tables(folder: Path, rng: random.Random) -> None:
    def make_customer(key: int, segment: int) -> list:
        return [
            key,
            *(rng.randint(0, 30) + 10.0 * segment for _ in FEATURES[:-2]),
            0.0,
            2.5,
            segment,
        ]

    customers = [make_customer(key, rng.choice([0, 0, 0, 2, 5])) for key in KEYS]
    for row, missing_value in zip(customers, [None, math.nan, math.inf, -math.inf]):
        row[rng.randint(1, 3)] = missing_value
    singleton_segment_row = make_customer(700, 6)
    null_spend_row = make_customer(701, 7)
    null_spend_row[2] = None
    feature_types = dict.fromkeys(FEATURES, pa.float64())
    rows = [
        *customers,
        *customers[:6],
        *[customers[9]] * 30,
        singleton_segment_row,
        null_spend_row,
    ]
    write_table(
        folder,
        "labelled_customers",
        rows,
        id_cliente=pa.int64(),
        **feature_types,
        segment=pa.int64(),
    )

    scaler_rows = [
        (
            name,
            position,
            20.0,
            rng.uniform(8, 20),
            rng.uniform(-0.5, 0.5),
            rng.uniform(-0.5, 0.5),
        )
        for position, name in enumerate(FEATURES, start=1)
    ]
    scaler_types = dict.fromkeys(
        ["mean_value", "scale_value", "pc1_loading", "pc2_loading"], pa.float64()
    )
    write_table(
        folder,
        "model_scaler",
        scaler_rows[::-1],
        feature=pa.string(),
        feature_pos=pa.int32(),
        **scaler_types,
    )
    centres = [
        (segment, *[value] * len(FEATURES))
        for segment, value in ((3, 1e3), (2, -1.0), (1, -0.25), (0, 0.25))
    ]
    write_table(folder, "model_centres", centres, segment=pa.int64(), **feature_types)


def _write_requests(folder: Path, rng: random.Random) -> None:
    valid_payloads = [
        body(**{name: rng.randint(0, max_value) for name in FEATURES})
        for max_value in [10, 30, 60] * 10
    ]
    midnight = datetime(2025, 4, 1, tzinfo=UTC)
    offsets = [
        timedelta(0),
        timedelta(microseconds=-1),
        timedelta(hours=2),
        timedelta(days=-7),
        timedelta(days=-20),
    ]
    requests = [
        (
            request_id,
            midnight + rng.choice(offsets),
            rng.choice([None, GUEST, GUEST, 1, 2, HIGHEST]),
            payload,
        )
        for request_id, payload in enumerate(EDGE_CASE_PAYLOADS + valid_payloads)
    ]
    write_table(
        folder,
        "score_requests",
        requests + requests[::5] + requests[-1:] * 20,
        request_id=pa.int64(),
        requested_at=pa.timestamp("us", "UTC"),
        id_cliente=pa.int64(),
        payload=pa.string(),
    )
