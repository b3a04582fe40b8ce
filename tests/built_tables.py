"""Builders for empty and edge-case copies of the project's tables, used as test data."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FIXED_SIZE_TABLES = ("data_sources", "model_store")
UNIQUE_ID_TABLES = (
    "measurements",
    "lake_rows",
    "holdout_rows",
    "wide_rows",
    "wide_holdout",
    "orders",
)
DUPLICATE_ID_TABLES = ("staged_rows", "row_targets")
SCALABLE_TABLES = (
    *UNIQUE_ID_TABLES,
    *DUPLICATE_ID_TABLES,
    "embeddings",
    "csv_lines",
    "serving_requests",
)

MONDAY = datetime(2025, 3, 10, tzinfo=UTC)
EDGE_CASE_VALUES = {
    pa.float64(): [
        None,
        np.nan,
        np.inf,
        -np.inf,
        1e39,
        -1e300,
        0.0,
        -3.5,
        2.4999999999,
        999.9,
    ],
    pa.int64(): [None, -1, 3, 2**40],
    pa.timestamp("us", "UTC"): [None, MONDAY, MONDAY - timedelta(microseconds=1)],
}

# Synthetic CSV lines and request payloads for cases that the real data does not cover.
EDGE_CASE_LINES = [
    ",,,,",
    ",,,,,",
    '1,2,3,4,"say ""hi"", twice"',
    '"1,5",2,3,4,setosa',
    "1f,2,3,4,setosa",
    "1,Infinity,3,4,setosa",
    "1,2, NA,4,setosa",
    "5.,-.5e1,+3,4e0,back\\slash",
    "#1,2,3,4,setosa",
    "1,2,3,٤,setosa",
    '1,2,3,4,six" tall',
    "7",
]
EDGE_CASE_PAYLOADS = [
    "null",
    "4",
    '"[[1,2,3,4]]"',
    "{}",
    "[{}]",
    "[[]]",
    "[null]",
    "[[1,2,3,4]] x",
    "[[1,2,3,4]]]",
    "[[1,2,3,4]],[[1,2,3,4]]",
    "[[1,2,3,true]]",
    '[[1,2,3,"4"]]',
    "[[1,2,3,[4]]]",
    "[[1,2,3,3e38]]",
    "[[1,2,3,-4e38]]",
    "[[1,2,3],[1,2,3,4,5]]",
    '[[1,2,3,4],{"body":1}]',
    "[[null,null,null,null]]",
    '{"Instances":[[1,2,3,4]]}',
    '{"instances":"[[1,2,3,4]]"}',
    '{"instances":{"a":[1,2,3,4]}}',
    '{"body":{"instances":[[1,2,3,4]]}}',
    '[{"instances":[[1,2,3,4]]}]',
    '[{"body":"","data":{"instances":[[1,2,3,4]]}}]',
    '[{"body":"x","data":{"instances":[[1,2,3,4]]}}]',
    '[{"body":{"instances":null},"data":{"instances":[[1,2,3,4]]}}]',
    '[{"b\\u006fdy":{"instances":[[1,2,3,4]]}}]',
    "{'instances':[[1,2,3,4]]}",
    '{"tag":":a\\":","tag" :{"":1,"":2},"instances":[[1,2,3,4]]}',
    '[{"id":1,"id":2,"body":{"x":1,"x":1},"data":{"instances":[[1,2,3,4]]}}]',
]


def empty_copy(source: str, folder: Path) -> str:
    """Write empty copies of the tables, keeping rows only in the source and model tables."""
    for name in (*FIXED_SIZE_TABLES, *SCALABLE_TABLES):
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            table if name in FIXED_SIZE_TABLES else table.slice(0, 0),
            folder / f"{name}.parquet",
        )
    return str(folder)


def awkward_copy(source: str, folder: Path) -> str:
    """Copy the tables, adding edge cases, feature noise and, in some, one third duplicate rows."""
    rng = np.random.default_rng(0)
    for name in (*FIXED_SIZE_TABLES, *SCALABLE_TABLES):
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        if name in (*UNIQUE_ID_TABLES, *DUPLICATE_ID_TABLES):
            _inject_edge_cases(rows, list(table.schema)[1:], rng)
        elif name == "embeddings":
            vector = rows[0]["embedding"]
            invalid_embeddings = (
                None,
                [],
                vector[1:],
                [*vector, 1.0],
                [None, *vector[1:]],
                [np.nan, *vector[1:]],
            )
            for row, embedding in zip(rows, invalid_embeddings):
                row["embedding"] = embedding
        elif name == "csv_lines":
            for file_id, lines in enumerate(
                (EDGE_CASE_LINES, ["1,+2, 3 ,4.0,10", "5,6,7,8,2"])
            ):
                numbered_lines = enumerate([rows[0]["line_text"], *lines], 1)
                rows += [
                    {"file_id": file_id, "line_no": n, "line_text": t}
                    for n, t in numbered_lines
                ]
        elif name == "serving_requests":
            rows += [
                rows[-1] | {"request_id": n, "payload": p}
                for n, p in enumerate(EDGE_CASE_PAYLOADS)
            ]
        if name in (*DUPLICATE_ID_TABLES, "serving_requests"):
            rows += [rows[len(rows) // 2]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _inject_edge_cases(
    rows: list[dict], fields: list[pa.Field], rng: np.random.Generator
) -> None:
    for row in rows:
        for field in fields:
            edge_cases = EDGE_CASE_VALUES.get(field.type)
            if edge_cases and rng.random() < 0.02:
                row[field.name] = edge_cases[rng.integers(len(edge_cases))]
            elif field.type == pa.float64() and row[field.name] and rng.random() < 0.5:
                row[field.name] += rng.normal(0, 0.01)
