"""Helpers for building test input directories. All rows and corrupted values are synthetic."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.sources.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 9)

_NON_NULL_COLUMNS = {
    *(
        "row_id",
        "line_id",
        "transaction_id",
        "transaction_dt",
        "request_id",
        "received_at",
        "update_id",
        "exported_at",
    ),
    *("txn_id", "event_time", "logged_at", "metric_name", "point_time"),
}
_CLEAN_TABLES = {"model_weights", "entity_store", "card_lines", "score_requests"}
_EDGE_CASE_NUMBERS = [
    0.0,
    -0.0,
    -1.0,
    -2.5,
    0.1,
    0.3,
    0.5,
    0.6,
    0.7,
    0.9,
    1.0,
    1.5,
    50.0,
]
_EDGE_CASE_VALUES = {
    "double": [None, math.nan, math.inf, -math.inf, *_EDGE_CASE_NUMBERS],
    "string": [
        None,
        "",
        " ",
        "nan",
        "a#b",
        "PASS",
        "pass ",
        "1",
        "\u00e9",
        "e\u0301",
        "\uff5e",
        "\U0001f4e7",
    ],
    "int": [None, -1, 2, 127],
    "bigint": [None, -1],
}
# Values assigned to about a third of the rows to simulate data skew.
_SKEWED_VALUES = {
    "score_log": {
        "customer_id": 7,
        "device_id": "gateway-pool",
        "risk_score": 0.3,
        "amount": 0.1,
    },
    "wide_train": {"card1": 777, "addr1": None},
    "entity_updates": {"entity_type": "device_info", "entity_id": "gateway-pool"},
    "metric_points": {
        "metric_name": "Duration",
        "point_time": START + timedelta(hours=2, minutes=30),
    },
}


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_rows(data_dir, table_name: str, rows: list[dict], parts: int = 1) -> str:
    """Append ``rows`` to a table's directory as new Parquet files. Missing columns are written as null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))
    rows_per_file = math.ceil(len(rows) / parts)
    for part in range(parts):
        # Rename atomically so a running stream never sees a partial file. Set mtime because it determines the read order.
        file_index = len(list(table_dir.iterdir()))
        temp_path = table_dir / "_arriving"
        pq.write_table(table.slice(part * rows_per_file, rows_per_file), temp_path)
        os.utime(temp_path, (START.timestamp() + file_index,) * 2)
        temp_path.rename(table_dir / f"part-{file_index:03d}.parquet")
    return str(data_dir)


def make_score_log_row(txn_id: int, seconds: float = 0, **columns) -> dict:
    """Build a score log row for customer 1, timestamped ``seconds`` after ``START``."""
    timestamp = START + timedelta(seconds=seconds)
    return {
        "txn_id": txn_id,
        "event_time": timestamp,
        "logged_at": timestamp,
        "customer_id": 1,
        **columns,
    }


def write_edge_case_copy(source_dir, target_dir) -> str:
    """Copy all tables, injecting nulls, non-finite numbers, boundary values, unusual strings, hot keys, tied timestamps and duplicates."""
    rng = random.Random(1)
    for table_name, schema in TABLE_SCHEMAS.items():
        rows = read_rows(source_dir, table_name)
        if table_name == "score_log":
            # Duplicates must stay identical, so deduplicate now and recreate them after corrupting the rows.
            rows = list({row["txn_id"]: row for row in rows}.values())
        protected_columns = _NON_NULL_COLUMNS | (
            {"is_fraud"} if table_name == "wide_train" else set()
        )
        column_types = {
            field.name: field.dataType.simpleString()
            for field in schema
            if field.name not in protected_columns
        }
        for row in [] if table_name in _CLEAN_TABLES else rows:
            if rng.random() < 1 / 3:
                row.update(_SKEWED_VALUES.get(table_name, {}))
            for column, data_type in column_types.items():
                if rng.random() < 0.12:
                    row[column] = rng.choice(_EDGE_CASE_VALUES.get(data_type, [None]))
            if table_name == "wide_train" and rng.random() < 0.1:
                row["is_fraud"] = rng.choice([1, 2])
            if table_name == "score_log" and rng.random() < 0.4:
                offset = timedelta(
                    minutes=5 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
                )
                row["event_time"] = START + offset
        if table_name in ("score_log", "score_requests"):
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        rng.shuffle(rows)
        write_rows(target_dir, table_name, rows, parts=3)
    return str(target_dir)
