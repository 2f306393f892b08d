"""Generate small random tables in which nearly every row contains an edge case or invalid value.

All data is synthetic, including the intentionally malformed JSON and the corrupted files.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime

from assayer.spec import LAB
from tests.support import at

NOT_FINITE = (math.nan, math.inf, -math.inf)
RUNS = [f"run{number}" for number in range(30)]
MODELS = [
    "score_rf_model",
    "score_rf_model",
    "score_xgb_model",
    "Score_RF_model",
    "é",
    "é",
    "",
    *"abcdefgh",
]
METRICS = [
    "r2_score",
    "r2_score",
    "r2_score",
    "rmse",
    "rmse",
    "rmse",
    "mae",
    "mse",
    "accuracy",
    "R2_Score",
    "rmse ",
]
STATUSES = ["completed", "completed", "completed", "failed", "started", "Completed"]
BROKEN_JSON = [
    None,
    "",
    "ping",
    "null",
    "[]",
    '[{"a": 1}]',
    "{}",
    "{",
    '{"a": 1} x',
    "{} {}",
    "{'a': 1}",
    '"{}"',
    "7",
]


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases, chance: float = 0.15):
        return self.choice(edge_cases or (None,)) if self.random() < chance else default

    def time(self) -> datetime:
        """Return a random timestamp from a small set, so ties are common. Many are boundary values for the jobs."""
        return at(
            self.pick(1, 2, 3, 8, 9, 15, 16, 22, 28, 28),
            self.pick(0, 0, 5.75, 6, 12, 23, 23.5, 24, 1e-9 * 278),
        )

    def run(self) -> str | None:
        return self.mostly(
            self.pick(RUNS[0], self.choice(RUNS), self.choice(RUNS)),
            None,
            "ghost",
            "RUN1",
            "new1",
            "new2",
        )

    def members(self, **fields) -> dict:
        edge_cases = (None, 5, True, "true", [], {}, "", ["rf"])
        return {
            key: self.mostly(value, *edge_cases, chance=0.1)
            for key, value in fields.items()
            if self.random() < 0.8
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 4)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        "lab_samples": _generate_samples(rng),
        "incoming_files": [_file(rng, file_index) for file_index in range(40)],
        "api_requests": rng.with_copies(
            [_generate_request(rng, request_id) for request_id in range(500)]
        ),
        "prediction_log": rng.with_copies(
            [_prediction(rng, prediction_id) for prediction_id in range(600)]
        ),
        "model_runs": [_run(rng, run_id) for run_id in RUNS],
        "tracker_calls": rng.with_copies(
            [_generate_call(rng, call_id) for call_id in range(900)]
        ),
        "model_metrics": [
            {
                "metric_id": index - 5,
                "run_id": rng.run(),
                "metric_name": rng.choice(METRICS),
                "metric_value": rng.mostly(
                    rng.pick(0.5, 0.6, 0.85, 0.9, 0.0, -0.0, -0.25), *NOT_FINITE
                ),
                "metric_type": rng.pick("test", "training", None),
                "created_at": rng.mostly(rng.time()),
            }
            for index in range(400)
        ],
        "model_versions": [
            {
                "model_name": name,
                "version": version,
                "stage": rng.pick(
                    "none",
                    "none",
                    "staging",
                    "staging",
                    "production",
                    "production",
                    "archived",
                    "Staging",
                ),
                "run_id": rng.run(),
                "creation_time": rng.time(),
            }
            for name in dict.fromkeys(MODELS[:-1])
            for version in rng.sample(range(-2, 14), rng.randint(1, 9))
        ],
        "dataset_versions": [
            {
                "dataset_id": dataset_id,
                "dataset_name": (
                    "core" if dataset_id < 5 else rng.pick("lot", "Lot", "other")
                ),
                "dataset_version": f"v{dataset_id}.0",
                "dataset_path": f"/data/{min(dataset_id, 7)}",
                "dataset_size_bytes": rng.mostly(1000),
                "created_at": rng.mostly(rng.time()),
            }
            for dataset_id in range(1, 10)
        ],
        "data_lineage": [
            {
                "lineage_id": lineage_id,
                "run_id": rng.run(),
                "dataset_id": rng.mostly(rng.randint(0, 10)),
                "usage_type": rng.pick("train", "train", "test", "Train", None),
            }
            for lineage_id in range(150)
        ],
        "workflow_events": [
            {
                "event_id": event_id,
                "dag_id": "d",
                "event_type": "info",
                "event_message": "",
                "created_at": rng.mostly(rng.time()),
            }
            for event_id in range(40)
        ],
        "notification_history": [
            {
                "notification_id": notification_id,
                "event_id": rng.mostly(rng.randint(0, 45)),
            }
            | dict.fromkeys(["channel", "recipient", "message", "status"], "x")
            for notification_id in range(80)
        ],
        "model_files": [_generate_model_file(rng, file_id) for file_id in range(400)],
        "model_requests": rng.with_copies(
            [_generate_model_request(rng, request_id) for request_id in range(300)]
        ),
    }


def _generate_model_file(rng: _RandomDataGenerator, file_id: int) -> dict:
    def maybe_corrupt(default, *edge_cases):
        return rng.mostly(default, None, *edge_cases, chance=0.02)

    def generate_vector(size: int) -> list[float] | None:
        return maybe_corrupt(
            [rng.pick(0.5, 1.0, 2.0) for _ in range(size - 1)]
            + [maybe_corrupt(1.0, 0.0, *NOT_FINITE)],
            [],
            [1.0],
        )

    def generate_split(index: int) -> dict | None:
        children = {
            "left_child": maybe_corrupt(index + 1, index),
            "right_child": maybe_corrupt(4, 5),
        }
        return maybe_corrupt(
            {
                "input_no": maybe_corrupt(index, -1, 2, 11),
                "threshold": maybe_corrupt(rng.pick(1.0, 300.0)),
                **children,
            }
        )

    return {
        "file_id": file_id,
        "model_name": rng.choice(MODELS),
        "version": rng.randint(-2, 13),
        "model_type": maybe_corrupt(rng.pick("rf", "gb"), "RF"),
        **{
            "means": generate_vector(11),
            "scales": generate_vector(11),
            "components": generate_vector(22),
        },
        **{
            "intercept": maybe_corrupt(5.0, math.nan),
            "learning_rate": maybe_corrupt(0.1, math.inf),
        },
        "roots": maybe_corrupt([0, 1, maybe_corrupt(3, 5, -1)], []),
        "nodes": maybe_corrupt(
            [
                generate_split(0),
                generate_split(1),
                *({"value": maybe_corrupt(rng.random(), math.nan)} for _ in range(3)),
            ],
            [],
        ),
    }


def _generate_model_request(rng: _RandomDataGenerator, request_id: int) -> dict:
    def generate_features() -> dict | None:
        edge_cases = (None, 1e3, *NOT_FINITE)
        values = {
            feature.name: rng.mostly(_value(rng, feature), *edge_cases, chance=0.005)
            for feature in LAB.features
        }
        return rng.mostly(values, chance=0.03)

    return {
        "request_id": request_id,
        "received_at": rng.time(),
        "model_name": rng.mostly(rng.choice(MODELS), chance=0.05),
        "records": rng.mostly(
            [generate_features() for _ in range(rng.randint(0, 4))], chance=0.05
        ),
    }


def _value(rng: _RandomDataGenerator, feature) -> float:
    return round(
        feature.low + (feature.high - feature.low) * rng.randint(0, 10) / 10, 3
    )


def _generate_samples(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for dataset_id, row_count in {
        1: 120,
        2: 60,
        3: 1,
        4: 25,
        5: 30,
        7: 2,
        9: 20,
        -(2**40): 10,
    }.items():
        for _ in range(row_count):
            row = {
                feature.name: rng.mostly(
                    _value(rng, feature),
                    None,
                    -0.0,
                    -1.0,
                    1e3,
                    rng.random(),
                    *NOT_FINITE,
                    chance=0.08,
                )
                for feature in LAB.features
            }
            row |= {
                "dataset_id": dataset_id,
                "loaded_at": rng.time(),
                "quality": rng.mostly(rng.randint(4, 7)),
                "site": rng.pick(
                    "a", "A", "a ", "", None, "é", "é", f"only {dataset_id}"
                ),
                "organic": rng.pick(True, False, None),
            }
            overrides = {
                1: {"citric_acid": 0.1},
                4: {"ph": None, "citric_acid": 0.1, "organic": None},
                7: dict.fromkeys(LAB.content),
            }
            rows.append(row | overrides.get(dataset_id, {}))
    equivalents = {None: math.nan, 0.0: -0.0}
    variants = [
        row
        | {name: equivalents.get(row[name], row[name]) for name in LAB.feature_names}
        for row in rows
    ]
    rows += rng.choices(variants[:180], k=40) + [
        row | {"dataset_id": 6} for row in variants if row["dataset_id"] == 5
    ]
    return [
        row | {"sample_id": key}
        for row, key in zip(rows, rng.sample(range(-500, 5000), len(rows)), strict=True)
    ]


def _file(rng: _RandomDataGenerator, index: int) -> dict:
    delimiter = rng.pick(",", ";")
    newline = rng.pick("\n", "\r\n")
    headers = rng.sample(list(LAB.header_names.values()), rng.mostly(12, 11, 1))
    headers += rng.mostly(
        [], ["pH"], ["note", "ph", "note"], [""], [" alcohol"], chance=0.3
    )
    edge_cases = (
        "",
        "NA",
        "NaN",
        '""',
        '"7.4"',
        "word",
        " 1",
        "1d",
        "1e999",
        "Infinity",
        "0x10",
        "5.5",
        "3e10",
        '"',
        "nan",
    )
    lines = [delimiter.join(rng.mostly(header, f'"{header}"') for header in headers)]
    for _ in range(rng.pick(0, 1, 8, 20)):
        width = rng.mostly(len(headers), 1, len(headers) + 2)
        cells = [
            rng.mostly(
                rng.pick("5", "+6.", ".5e1", "7.4", "-0", "0"), *edge_cases, chance=0.03
            )
            for _ in range(width)
        ]
        line = delimiter.join(cells)
        lines += rng.mostly(
            [line],
            [line, line.replace("7.4", "7.40").replace("NA", "")],
            ["", line],
            [" ", line],
        )
    content = rng.mostly("", newline) + newline.join(lines) + rng.pick("", newline)
    file_name = rng.mostly(
        f"samples-{index}.csv",
        f"SAMPLES-{index}.CSV",
        f"samples-{index}.csv.tmp",
        f"_{index}",
        f".{index}",
    )
    file_name = rng.mostly(file_name, f"samples-{index} é+%20[1]:*.csv")
    return {
        "file_name": file_name,
        "arrived_at": rng.time(),
        "content": rng.mostly(content, "", newline, chance=0.1),
    }


def _generate_record(rng: _RandomDataGenerator) -> object:
    record = {}
    for feature in LAB.features:
        value = _value(rng, feature)
        edge_cases = (
            None,
            True,
            "high",
            " 1",
            "NaN",
            "1e999",
            [1],
            {"a": 1},
            -1,
            str(value),
            str(value),
            f"{value:e}",
        )
        record[
            rng.mostly(
                feature.request_name, feature.name.upper(), feature.name, chance=0.02
            )
        ] = rng.mostly(value, *edge_cases, chance=0.03)
    return rng.mostly(record, None, [record], {}, 3, json.dumps(record), chance=0.05)


def _generate_request(rng: _RandomDataGenerator, request_id: int) -> dict:
    model = rng.pick("rf", "rf", "gb", "gb", "RF")
    bodies = {
        "/predict": rng.members(
            features=_generate_record(rng), model_name=model, Model_Name="x"
        ),
        "/model/predict": rng.members(
            features=_generate_record(rng), features_list=[_generate_record(rng)]
        ),
        "/predict/batch": rng.members(
            features_list=[_generate_record(rng) for _ in range(rng.randint(0, 3))],
            model_name=model,
        ),
        "/model/train": rng.members(
            model_type=rng.pick("gb", "compare", "svm"), model_name="x"
        ),
        "/trigger/training": rng.members(
            model_name=rng.choice(MODELS[:4]),
            trigger_source="ci",
            dataset_version=rng.pick("latest", "v1.0", "v2.0", "v9.0"),
            hyperparameters=rng.members(
                n_estimators=rng.pick(3, 3.0, "3", 0, 2**31), max_depth=rng.pick(2, -2)
            ),
            force_training=rng.random() < 0.2,
            deployment_target=rng.mostly("production", "moon"),
            user="someone",
        ),
        "/trigger/evaluation": rng.members(
            model_run_id=rng.run(),
            evaluation_dataset="x",
            metrics=rng.choices([*METRICS, None, 1], k=rng.randint(0, 4)),
        ),
        "/trigger/dataset-check": rng.members(
            dataset_path=f"/data/{rng.randint(1, 8)}",
            reference_dataset=f"/data/{rng.randint(1, 8)}",
            drift_threshold=rng.pick(0, 0.5, 30, -1, "0.5"),
        ),
        "/Predict": {},
    }
    endpoint = rng.choice([*bodies, "/trigger/training"])
    body_json = json.dumps(bodies[endpoint], indent=rng.pick(None, 1))
    return {
        "request_id": request_id,
        "received_at": rng.time(),
        "endpoint": endpoint,
        "body": rng.mostly(body_json, body_json[:-1], *BROKEN_JSON),
    }


def _prediction(rng: _RandomDataGenerator, prediction_id: int) -> dict:
    return {
        "prediction_id": prediction_id,
        "run_id": rng.mostly(
            rng.choice(RUNS[: rng.pick(1, 5, 20)]), None, "ghost", chance=0.05
        ),
        "client_id": rng.mostly(rng.randint(0, 20)),
        "served_at": rng.time(),
        "logged_at": rng.time(),
        "status": rng.mostly("ok", "error", "OK"),
        "latency_ms": rng.mostly(rng.random(), None, *NOT_FINITE),
        "predicted": rng.mostly(
            rng.pick(5.0, 5.5, 5 + rng.random()), None, *NOT_FINITE
        ),
        "actual": rng.pick(5, 5, 5, 6, None),
    }


def _run(rng: _RandomDataGenerator, run_id: str) -> dict:
    return {
        "run_id": run_id,
        "dag_id": rng.pick("daily", "Daily", "all"),
        "task_id": "train_model",
        "execution_date": rng.time(),
        "model_name": rng.choice(MODELS[:4]),
        "model_type": rng.pick("rf", "gb", "RF", None),
        "training_status": rng.choice(STATUSES),
        "training_duration_seconds": rng.mostly(90.0, None, *NOT_FINITE),
        "training_start_time": rng.mostly(rng.pick(rng.time(), rng.time(), at(28, 23))),
        "training_end_time": rng.mostly(rng.time()),
        "deployed": rng.pick(True, True, False, None),
        "deployment_stage": rng.pick("production", "production", "staging", None),
        "updated_at": rng.mostly(rng.time()),
        "experiment_name": rng.pick("nightly", "tuning", "nightly ", None),
    }


def _generate_call(rng: _RandomDataGenerator, call_id: int) -> dict:
    def inject_nulls(**fields) -> dict | None:
        return rng.mostly(
            {name: rng.mostly(value, chance=0.1) for name, value in fields.items()},
            chance=0.05,
        )

    params = '{"a": 1, "A": [1, {"x": null}], "b": "t\\u00e9 \\"q\\"", "": "", "c": null, "a": {"z": 0.5, "y": true}}'
    args_by_op = {
        "create_run": {
            "new_run": inject_nulls(
                dag_id="d",
                task_id="t",
                execution_date=rng.time(),
                model_name=rng.choice(MODELS),
                model_type="gb",
            )
        },
        "update_run": {
            "run_update": inject_nulls(
                status=rng.choice(STATUSES),
                duration_seconds=rng.pick(None, float(call_id), math.nan),
                stage=rng.pick(None, "staging", "production"),
                deployed=True,
            )
        },
        "log_metrics": {
            "metrics": rng.mostly(
                [
                    inject_nulls(name="m", value=rng.mostly(1.5, *NOT_FINITE))
                    for _ in range(rng.randint(0, 4))
                ]
            )
        },
        "log_parameters": {"params": rng.mostly(params, *BROKEN_JSON, chance=0.4)},
        "register_model": {"model_name": rng.mostly(rng.choice(MODELS))},
        "register_dataset": {
            "dataset": inject_nulls(
                name=rng.pick("core", "lot"),
                version=f"v{rng.randint(1, 9)}.0",
                path=f"/{call_id}",
                size_bytes=call_id,
                row_count=call_id,
            )
        },
        "log_artifact": {
            "artifact": inject_nulls(
                type=rng.pick("model_file", "report"),
                path=rng.pick("/a", "/A", "/b"),
                size_bytes=call_id,
            )
        },
        "log_fold": {
            "fold": inject_nulls(
                grid_index=rng.randint(0, 4),
                params=str(call_id),
                fold_no=rng.randint(0, 1),
                score=rng.mostly(rng.pick(0.1, 0.2, 0.1 + 1e-12), *NOT_FINITE),
                fit_seconds=rng.mostly(1.0, *NOT_FINITE),
            )
        },
        "task_outcome": {
            "task": inject_nulls(
                dag_id="d",
                task_id=rng.pick("train_model", "other", ""),
                state=rng.pick("success", "retry", "failed", "skipped", "FAILED"),
                try_number=2,
                start_date=rng.time(),
                end_date=rng.time(),
                error=rng.pick("", "100%s\nof it"),
            )
        },
        "notify": {
            "alert": inject_nulls(
                level="warning",
                subject=rng.pick("s", ""),
                message="m",
                channels=rng.choices(
                    ["db", "email", "slack", "Slack", None], k=rng.randint(0, 4)
                ),
            )
        },
        "delete_run": {},
    }
    op = rng.choice([*args_by_op, "update_run"])
    extra_args = args_by_op[rng.choice(list(args_by_op))]
    call = {
        "call_id": call_id,
        "called_at": rng.time(),
        "op": op,
        "run_id": rng.run(),
        "kind": rng.pick("test", None),
    }
    return call | extra_args | args_by_op[op]
