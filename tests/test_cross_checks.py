"""Compare every job that has a cross-check query with its SQL result on regular, dirty and empty data."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from roomtide.catalog import get_jobs
from roomtide.cross_checks import cross_check_sql
from roomtide.sources.schemas import INPUT_SCHEMAS
from tests.support import assert_same_rows, run_cross_check_sql, deliver, read_input

CHECKED_JOBS = sorted(get_jobs().keys() & cross_check_sql().keys())

# Nullable columns per table. For tables not listed, all but the first three columns are nullable.
NULLABLE_COLUMNS = {
    "bookings": [
        "arrival_date",
        "arrival_date_year",
        "arrival_date_week",
        "children",
        "meal",
        "country",
        "market_segment",
        "distribution_channel",
        "days_in_waiting_list",
        "adr",
        "revenue",
        "source",
    ],
    "external_regs": INPUT_SCHEMAS["external_regs"].names[2:-1],
    "forecast_log": ["yhat", "yhat_lower", "yhat_upper"],
    "score_log": ["cancel_prob"],
    "service_usage": ["service", "strength"],
    "reviews": ["review_date", "nationality", "score", "text"],
    "model_replies": ["review_id", "http_status", "prompt", "body"],
    "lexicon": [],
    "events": INPUT_SCHEMAS["events"].names[1:],
}
TABLES_ALLOWING_DUPLICATES = (
    "external_regs",
    "forecast_log",
    "score_log",
    "booking_requests",
    "service_usage",
    "reviews",
    "events",
)
HOT_KEYS = {
    "bookings": "hotel_id",
    "score_log": "booking_id",
    "reviews": "text",
    "model_replies": "review_id",
    "events": "user_id",
}


@pytest.fixture(scope="module")
def rough_data(small_data, tmp_path_factory):
    """The small tables, deliberately damaged for the test: more nulls, repeated rows and hot keys, in two files."""
    data_dir = str(tmp_path_factory.mktemp("rough"))
    rng = np.random.default_rng(7)

    def inject_value(table, column, fraction, value):
        new_values = pc.if_else(
            rng.random(table.num_rows) < fraction,
            pa.scalar(value, table[column].type),
            table[column],
        )
        return table.set_column(table.column_names.index(column), column, new_values)

    for name in INPUT_SCHEMAS:
        table = read_input(small_data, name)
        if name in TABLES_ALLOWING_DUPLICATES:
            # Rows that share an ID must stay identical, so deduplicate now and add duplicates after injecting values.
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
        if name in HOT_KEYS:
            table = inject_value(
                table, HOT_KEYS[name], 1 / 3, pc.max(table[HOT_KEYS[name]]).as_py()
            )
        for column in NULLABLE_COLUMNS.get(name, table.column_names[3:]):
            table = inject_value(
                table, column, 0.01 if name == "booking_feed" else 0.15, None
            )
        row_indices = np.arange(table.num_rows)
        if name in TABLES_ALLOWING_DUPLICATES:
            row_indices = np.append(
                row_indices, rng.choice(row_indices, len(row_indices) // 3)
            )
        for file_indices in np.array_split(rng.permutation(row_indices), 2):
            deliver(data_dir, **{name: table.take(file_indices)})
    return data_dir


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    deliver(data_dir, **dict.fromkeys(INPUT_SCHEMAS, ()))
    return data_dir


@pytest.fixture(scope="module", params=["medium_data", "rough_data", "empty_data"])
def outcomes(request, spark):
    """Run each selected job and its cross-check query. Planning dominates small jobs, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_job_and_sql(name):
        return get_jobs()[name](spark, data_dir).toArrow(), run_cross_check_sql(
            name, data_dir
        )

    with ThreadPoolExecutor(5) as pool:
        return request.param, {
            name: pool.submit(run_job_and_sql, name) for name in sorted(selected_jobs)
        }


@pytest.mark.parametrize("name", CHECKED_JOBS)
def test_job_matches_cross_check_sql(outcomes, name):
    dataset_name, futures = outcomes
    actual, expected = futures[name].result()
    assert expected.num_rows > 0 or dataset_name == "empty_data"
    assert_same_rows(actual, expected)
