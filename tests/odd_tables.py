"""Small test tables consisting mostly of edge cases. All values, including the malformed text, are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scoreloom.loans import CREDIT_BUCKET_LABELS, RAW_RECORD_SCHEMA
from scoreloom.tables import SCHEMAS

HOT_APPLICANT = 7
MICROSECOND = timedelta(microseconds=1)
NOW = datetime(2025, 2, 1)

EDGE_CASE_VALUES = {
    "age": [None, -3, 0, 17, 18, 100, 101],
    "gender": [
        None,
        "",
        "NA",
        "female",
        "Male ",
        "Fe\u0301minin",
        "Féminin",
        "Ｍale",
        "\U0001f600",
    ]
    + ['a "quoted", long ' + "remark " * 500, "two\nlines", "back\\slash"],
    "annual_income": [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -1.0,
        15000.0,
        1e12,
        20000.125,
    ],
    "credit_score": [None, 0, 1, 580, 581, 670, 740, 850, 851],
    "loan_amount": [None, math.nan, math.inf, 0.0, 1000.0, 80000.005],
    "employment_years": [None, -1, 0],
    "debt_to_income": [None, math.nan, -math.inf, 0.0, 0.9, 1.6, 0.0625],
    "previous_defaults": [None, 3],
}
EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    ",".join(RAW_RECORD_SCHEMA.names),
    "\ufeff1,30,Male,1,600,1,1,0.1,0,1",
    "1;30;Male;1;600;1;1;0.1;0;1",
    "1,30,Male,1,600,1,1,0.1,0",
    "1,30,Male,1,600,1,1,0.1,0,1,",
    '1,30,"Male,1,600,1,1,0.1,0,1',
    '1,30,"Ma"le,1,600,1,1,0.1,0,1',
    '1,30,Ma"le,1,600,1,1,0.1,0,1',
    '"1","3.0e1","a ""b"", c"," 5e4 ","+600",".5","1.","0.1","-0","1"',
    "9223372036854775807,30,Male,1,600,0,1,0.1,0,1",
    "9223372036854775808,30,Male,1,600,1,1,0.1,0,1",
    "1,30.5,Male,1,600,1,1,0.1,0,1",
    "1,forty,Male,1,600,1,1,0.1,0,1",
    "1,30,Male,$1,600,1,1,31%,0,1",
    "1,30,Male,Infinity,600,1,1,0.1,0,1",
    "1,30,Male,1e999,600,1,1,0.1,0,1",
    "1,30,Male,1d,600,1,1,0.1,0,1",
    "1,30,Male, ,600,1,1,0.1,0,1",
    "1,30, NA,1,600,1,1,0.1,0,2",
    '1,30,"",NaN,"NULL",None,N/A,null,NA,',
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"7"',
    '[{"applicant_id": 7}]',
    "{}",
    "{'applicant_id': 7}",
    '{"applicant_id": 7',
    '{"applicant_id": 7} x',
    '{"applicant_id": 7}{}',
    '{"applicant_id": 7,}',
    '{"applicant_id": 07}',
    '{"applicant_id": NaN}',
    '{"applicant_id": null}',
    '{"Applicant_ID": 7}',
    '{"data": {"applicant_id": 7}}',
    '{"applicant_id": 1, "applicant_id": 2}',
    '{"applicant_id": 1, "applicant_id": null}',
    '{"applicant_id": 7.0}',
    '{"applicant_id": 0.7e1}',
    '{"applicant_id": 7.5}',
    '{"applicant_id": -7}',
    '{"applicant_id": "007"}',
    '{"applicant_id": "7.0"}',
    '{"applicant_id": "-7"}',
    '{"applicant_id": true}',
    '{"applicant_id": [7]}',
    '{"applicant_id": 9223372036854775807}',
    '{"applicant_id": 9223372036854775808}',
    ' {\n "note": "' + "x" * 5000 + '", "applicant_id" : 3\n}\n',
]


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all tables to a directory as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all tables. A third share one applicant key, and timestamps cluster on range boundaries."""
    factory = _RowFactory(seed)
    rng = factory.rng
    history = [
        {
            "feature_row_id": i,
            "event_timestamp": factory.time(),
            "created_at": factory.time(0),
            **factory.applicant(),
        }
        for i in range(400)
    ]
    incoming = [
        {
            "application_id": 2**40 + i,
            "applied_at": (
                None
                if i % 50 == 0
                else NOW - timedelta(days=rng.randrange(20)) - i % 2 * MICROSECOND
            ),
            "received_at": factory.time(0),
            **factory.applicant(income=42000),
            "credit_score": rng.choice(
                [rng.uniform(500, 800)] * 9
                + [580.1, 580.5, 581.5, math.nan, math.inf, None]
            ),
        }
        for i in range(240)
    ]
    bodies = EDGE_CASE_BODIES + [
        f'{{"applicant_id": {factory.key()}}}' for _ in range(200)
    ]
    requests = [
        {"request_id": i, "requested_at": factory.time(0), "body": body}
        for i, body in enumerate(bodies)
    ]
    return {
        "loan_applications": [
            {"application_id": i - 5, "applied_at": factory.time(), **factory.decided()}
            for i in range(500)
        ],
        "incoming_applications": factory.with_copies(incoming),
        "application_lines": factory.lines(),
        "feature_history": factory.with_copies(history),
        "online_features": [
            {
                **factory.applicant(),
                "applicant_id": key,
                "event_timestamp": factory.time(0),
            }
            for key in range(5, 70)
        ],
        "prediction_requests": factory.with_copies(requests),
        "served_predictions": factory.with_copies(
            [factory.served(i) for i in range(600)]
        ),
        "candidate_scores": [factory.scored(i) for i in range(700)],
        "training_runs": _runs(),
        "model_versions": [factory.version(version) for version in range(1, 5)],
        "alias_changes": _build_alias_changes(),
    }


class _RowFactory:
    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def key(self) -> int:
        return HOT_APPLICANT if self.rng.random() < 1 / 3 else self.rng.randrange(60)

    def time(self, null_rate: float = 0.03) -> datetime | None:
        rng = self.rng
        if rng.random() < null_rate:
            return None
        anchors = [
            NOW,
            datetime(2024, 10, 1),
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, rng.randint(1, 12), 1),
        ]
        days = (
            rng.choice([0, 0, 0, 30, 365, rng.randrange(60), rng.randrange(900)])
            if rng.random() < 0.97
            else 3650
        )
        return (
            rng.choice(anchors)
            - timedelta(days=days)
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND
        )

    def applicant(self, income: int = 58000) -> dict:
        rng = self.rng
        typical_values = {
            "age": rng.randint(21, 64),
            "gender": rng.choice(["Male", "Male", "Female", "Female", "Nonbinary"]),
            "annual_income": round(rng.gauss(income, 15000), 2),
            "credit_score": rng.randint(500, 820),
            "loan_amount": round(rng.uniform(1000, 40000), 3),
            "employment_years": rng.randrange(35),
            "debt_to_income": round(rng.uniform(0, 0.7), 4),
            "previous_defaults": rng.choice([0, 0, 0, 1, 2]),
        }
        edge_values = {
            name: rng.choice(values)
            for name, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.08
        }
        return {
            "applicant_id": None if rng.random() < 0.03 else self.key(),
            **typical_values,
            **edge_values,
        }

    def decided(self) -> dict:
        row = self.applicant()
        label = int((row["credit_score"] or 0) + self.rng.gauss(0, 40) > 650)
        return {
            **row,
            "approved": (
                label if self.rng.random() < 0.95 else self.rng.choice([None, 2])
            ),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Duplicate 10% of the rows, repeat the last row until it is about a third of the table, and shuffle."""
        duplicated = (
            rows
            + self.rng.sample(rows, len(rows) // 10)
            + [rows[-1]] * (len(rows) // 2)
        )
        return self.rng.sample(duplicated, len(duplicated))

    def lines(self) -> list[dict]:
        def format_csv_field(value: object) -> str:
            text = "" if value is None else str(value).replace("\n", " ")
            return (
                '"' + text.replace('"', '""') + '"'
                if "," in text or self.rng.random() < 0.1
                else text
            )

        rows = [self.decided() for _ in range(300)]
        records = [
            ",".join(format_csv_field(row[name]) for name in RAW_RECORD_SCHEMA.names)
            for row in rows
        ]
        files = {
            "a.csv": records[:250],
            "A.csv": records[240:] + EDGE_CASE_LINES,
            "only header.csv": [],
            "blank.csv": [" "],
        }
        numbered_lines = [
            {
                "file_name": name,
                "line_no": line_no,
                "delivered_at": NOW - timedelta(days=days_ago),
                "raw_line": line,
            }
            for days_ago, (name, lines) in zip((400, 20, 3, 1), files.items())
            for line_no, line in enumerate(
                [",".join(RAW_RECORD_SCHEMA.names), *lines], start=1
            )
        ]
        return [
            {"line_id": line_id, **line} for line_id, line in enumerate(numbered_lines)
        ]

    def served(self, prediction_id: int) -> dict:
        rng = self.rng
        return {
            "prediction_id": prediction_id,
            "applicant_id": self.key(),
            "served_at": self.time(0),
            "replica": rng.choice(["a", "A", "a "]),
            "model_version": rng.choice([None, 0, 1, 2, 2, 2, 3, 3, 4]),
            "approval_probability": rng.choice(
                [round(rng.random(), 2)] * 9 + [None, math.nan]
            ),
            "approved": rng.random() < 0.5,
        }

    def scored(self, score_id: int) -> dict:
        rng, application = self.rng, self.decided()
        candidate = rng.choice(
            [
                "random_forest",
                "gradient_boosting",
                'few "values"\n',
                "constant",
                "one label",
            ]
        )
        score = min(
            1.0, max(0.0, rng.gauss(0.35 + 0.3 * (application["approved"] or 0), 0.2))
        )
        score = {'few "values"\n': round(score, 1), "constant": 0.5}.get(
            candidate, score
        )
        if rng.random() < 0.07:
            score = rng.choice([None, math.nan, math.inf, 0.5, 0.50004, 0.07, -1, 2])
        return {
            **application,
            "score_id": score_id,
            "candidate": candidate,
            "is_test": rng.random() < 0.4,
            "approved": 1 if candidate == "one label" else application["approved"],
            "score": score,
        }

    def version(self, model_version: int) -> dict:
        rng, is_forest = self.rng, model_version % 2 == 1
        splits = [
            ("credit_score", 580.0),
            ("credit_score", 660.0),
            ("credit_score_bucket", 0.0),
            ("age", 40.0),
        ]
        splits += [
            ("credit_score_bucket", 2.5),
            ("income_to_loan_ratio", 3.0),
            ("debt_to_income", 0.3),
        ]
        nodes = []
        for tree_no, depth in ((0, 3), (2, 2), (5, 0)):
            for node_no in range(2 ** (depth + 1) - 1):
                feature, threshold = rng.choice(splits)
                children = {"left_no": 2 * node_no + 2, "right_no": 2 * node_no + 1}
                split = {"feature": feature, "threshold": threshold, **children}
                leaf = {
                    "leaf_value": rng.randrange(65) / 64 - (0 if is_forest else 0.5)
                }
                nodes.append(
                    {
                        "tree_no": tree_no,
                        "node_no": node_no,
                        **(split if node_no < 2**depth - 1 else leaf),
                    }
                )
        return {
            "model_version": model_version,
            "created_at": datetime(2024, model_version, 1),
            "model_type": "random_forest" if is_forest else "gradient_boosting",
            "source_run_id": [None, "full", "bare", "gone"][model_version - 1],
            "promoted_by": None if model_version == 1 else "training_job",
            "bucket_order": (
                list(CREDIT_BUCKET_LABELS)
                if model_version == 4
                else sorted(CREDIT_BUCKET_LABELS)
            ),
            "base_margin": 0.0 if is_forest else 0.125,
            "nodes": rng.sample(nodes, len(nodes)),
        }


def _runs() -> list[dict]:
    params = [
        {"name": "training_rows", "value": "12"},
        {"name": "blank", "value": None},
        {"name": None, "value": "x"},
    ]
    metrics = [
        {"name": "roc_auc", "value": 0.9},
        {"name": "loss", "value": math.nan},
        None,
    ]
    common = {"run_name": "random_forest", "started_at": datetime(2024, 1, 1)}
    return [
        {
            "run_id": "full",
            "cycle_id": 3,
            "status": "FINISHED",
            "params": params,
            "metrics": metrics,
            **common,
        },
        {
            "run_id": "bare",
            "cycle_id": 8,
            "status": "FAILED",
            "params": None,
            "metrics": [],
            **common,
        },
        {
            "run_id": "Gone",
            "cycle_id": 1,
            "status": "FINISHED",
            "params": params,
            "metrics": None,
            **common,
        },
    ]


def _build_alias_changes() -> list[dict]:
    changes = [
        (1, "champion", 1, datetime(2024, 1, 1)),
        (5, "champion", 2, datetime(2024, 10, 1)),
        (2, "champion", 3, datetime(2024, 3, 10, 2, 30)),
        (4, "champion", 1, datetime(2024, 10, 1)),
        (3, "challenger", 4, datetime(2024, 12, 1)),
    ]
    return [
        dict(zip(("change_id", "alias_name", "model_version", "changed_at"), change))
        for change in changes
    ]
