"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from roomtide.cross_checks import cross_check_sql
from roomtide.sources.schemas import INPUT_SCHEMAS


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


_DEFAULT_STAY = {
    "hotel": "City Hotel",
    "is_canceled": 0,
    "lead_time": 20,
    "stays_in_weekend_nights": 1,
    "stays_in_week_nights": 1,
    "adults": 2,
    "children": 0.0,
    "babies": 0,
    "meal": "BB",
    "country": "PRT",
    "market_segment": "Direct",
    "distribution_channel": "Direct",
    "is_repeated_guest": 0,
    "previous_cancellations": 0,
    "previous_bookings_not_canceled": 0,
    "reserved_room_type": "A",
    "booking_changes": 0,
    "deposit_type": "No Deposit",
    "days_in_waiting_list": 0.0,
    "customer_type": "Transient",
    "adr": 100.0,
    "required_car_parking_spaces": 0,
    "total_of_special_requests": 0,
}

# Default field values for each table, so tests only need to set the fields they care about.
_DEFAULT_ROWS = {
    "hotels": {
        "hotel_name": "Test House",
        "hotel": "City Hotel",
        "market_id": 1,
        "capacity": 4,
        "current_adr": 120.0,
    },
    "bookings": {
        **_DEFAULT_STAY,
        "arrival_date": date(2024, 12, 20),
        "arrival_date_year": 2024,
        "arrival_date_month": "December",
        "arrival_date_week": 51,
        "total_stay": 2,
        "total_guests": 2.0,
        "revenue": 200.0,
        "source": "synthetic",
        "loaded_at": utc(2024, 12, 21, 6),
    },
    "booking_feed": {
        **{name: str(value) for name, value in _DEFAULT_STAY.items()},
        "origin": "mirror",
        "arrival_date_year": "2016",
        "arrival_date_month": "March",
        "arrival_date_day_of_month": "5",
    },
    "external_regs": {
        "market_id": 1,
        "ds": date(2025, 1, 1),
        "loaded_at": utc(2024, 1, 1),
    },
    "forecast_log": {
        "run_id": 1,
        "issued_at": utc(2024, 12, 1),
        "metric": "occupancy",
        "yhat": 0.5,
    },
    "score_log": {
        "booking_id": 1,
        "scored_at": utc(2024, 12, 1),
        "model_version": "v1",
    },
    "booking_requests": {"received_at": utc(2024, 12, 31)},
    "overbooking_requests": {"stay_date": date(2025, 1, 10)},
    "service_usage": {"strength": 1.0, "posted_at": utc(2024, 6, 1)},
    "reviews": {
        "review_date": date(2024, 12, 2),
        "score": 8.0,
        "received_at": utc(2024, 12, 2, 12),
    },
    "model_replies": {
        "review_id": 1,
        "task": "sentiment",
        "http_status": 200,
        "received_at": utc(2024, 12, 2, 12),
    },
    "lexicon": {"subjectivity": 0.5},
    "events": {"user_id": 1, "event_type": "view", "value": 10.0},
}


def make_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an input table from partial rows. The first column falls back to the 1-based row number."""
    schema = INPUT_SCHEMAS[name]
    full_rows = [
        {"hotel_id": 1, schema.names[0]: row_number, **_DEFAULT_ROWS[name], **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    assert {field for row in full_rows for field in row} <= {"hotel_id", *schema.names}
    return pa.Table.from_pylist(full_rows, to_arrow_schema(schema))


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(make_table(name, rows), INPUT_SCHEMAS[name])


def deliver(data_dir: str, **tables: Iterable[Mapping[str, Any]] | pa.Table) -> None:
    """Append one Parquet file to each named input table."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_table(name, rows)
        pq.write_table(table, table_dir / f"{uuid4().hex}.parquet")


def corrupt_parquet_files(directory: str) -> None:
    for path in Path(directory).rglob("*.parquet"):
        path.write_text("deliberately damaged for the test")


def read_input(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def run_cross_check_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named cross-check query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(cross_check_sql()[name]).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def collect_as_dict(
    df: DataFrame, key_cols: str | tuple[str, ...], value_cols: str | tuple[str, ...]
) -> dict:
    """Collect a DataFrame into a dict that maps `key_cols` to `value_cols`. Keys must be unique."""

    def get_values(row: dict, columns: str | tuple[str, ...]) -> Any:
        return (
            row[columns]
            if isinstance(columns, str)
            else tuple(row[name] for name in columns)
        )

    records = df.toArrow().to_pylist()
    result = {get_values(row, key_cols): get_values(row, value_cols) for row in records}
    assert len(result) == len(records)
    return result


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return type(left) is type(right) and left == right


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    inexact_type_checks = (pa.types.is_floating, pa.types.is_nested)
    sort_cols = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in inexact_type_checks)
    ]
    return table.sort_by([(name, "ascending") for name in sort_cols]).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"\n got    {actual_row}\n wanted {expected_row}"
