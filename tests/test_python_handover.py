"""Tests for what data is sent to Python workers and in what format, which drives training time on large tables."""

import re
from datetime import date, timedelta

import numpy as np
import pytest

from roomtide.operators import features, forecast_model
from roomtide.operators.signals import SIGNALS
from roomtide.session import BATCH_BYTES, BATCH_ROWS, batching_by_rows
from roomtide.sources.scratch import create_local_df
from tests.support import deliver, make_input_df

COUNTRIES = [f"C{i:03d}" for i in range(200)]
CATEGORIES = dict.fromkeys(features.CATEGORICAL, []) | {
    "meal": ["BB", "HB"],
    "country": COUNTRIES,
}


@pytest.fixture
def bookings(spark):
    meals = ("BB", "HB", "hb", None)
    countries = ("C000", "C199", "atlantis", None)
    rows = [
        {"meal": meal, "country": country, "adr": 80.5}
        for meal in meals
        for country in countries
    ]
    return make_input_df(
        spark,
        "bookings",
        [*rows, {"adr": None}, {"adr": float("nan")}, {"lead_time": 2_000_000}],
    )


def test_compact_encoding_matches_full_encoding(bookings):
    compact_df = bookings.select(*features.compact_columns(CATEGORIES))
    assert [name for name, dtype in compact_df.dtypes if dtype == "string"] == [
        "_country"
    ]
    (batch,) = compact_df.toArrow().combine_chunks().to_batches()
    expected = features.coded(bookings.toArrow(), CATEGORIES)
    np.testing.assert_array_equal(
        features.encode_compact_rows(batch, CATEGORIES), expected
    )


def test_batch_byte_limit_is_disabled_until_outermost_context_exits(spark):
    session = spark.newSession()
    with pytest.raises(KeyError), batching_by_rows(session):
        with batching_by_rows(session):
            pass
        assert session.conf.get(BATCH_BYTES) == str(2**31 - 1)
        raise KeyError
    assert BATCH_BYTES not in session.conf.getAll


@pytest.mark.parametrize(
    ("name", "value"), [(BATCH_BYTES, "1000000"), (BATCH_ROWS, "0")]
)
def test_batch_byte_limit_is_preserved_when_set_explicitly_or_rows_are_unlimited(
    spark, name, value
):
    session = spark.newSession()
    session.conf.set(name, value)
    byte_limit = session.conf.get(BATCH_BYTES)
    with batching_by_rows(session):
        assert session.conf.get(BATCH_BYTES) == byte_limit
    assert session.conf.get(BATCH_BYTES) == byte_limit


def test_fit_groups_by_hotel_and_matches_per_metric_fits(spark, capsys):
    cutoff = date(2024, 1, 20)
    value_schema = ", ".join(f"{name} double" for name in ("y", *SIGNALS))
    rows = [
        (
            1,
            metric,
            cutoff + timedelta(offset),
            5.0 + offset % period,
            *[None] * len(SIGNALS),
        )
        for metric, start_offset, period in (
            ("adr", -15, 3),
            ("occupancy", 0, 2),
            ("revenue", -40, 7),
        )
        for offset in range(start_offset, 5)
    ]
    series_df = create_local_df(
        spark, rows, f"hotel_id bigint, metric string, ds date, {value_schema}"
    )
    combined_df = forecast_model.fit(series_df, [cutoff])
    combined_df.explain()
    assert re.search(r"FlatMapGroupsInArrow \[hotel_id#\w+\]", capsys.readouterr().out)
    adr_df, revenue_df = (
        forecast_model.fit(series_df.filter(series_df.metric == name), [cutoff])
        for name in ("adr", "revenue")
    )
    assert sorted(combined_df.collect()) == adr_df.collect() + revenue_df.collect()


def test_fourier_cache_recomputes_only_when_date_range_expands(monkeypatch):
    compute_fourier_terms = forecast_model.waves
    calls = []
    cache = forecast_model._FourierCache()
    monkeypatch.setattr(
        forecast_model,
        "waves",
        lambda days: calls.append(days) or compute_fourier_terms(days),
    )
    for days in map(
        np.array,
        (
            [19_000, 19_400],
            [19_001, 19_001, 19_399],
            [18_000, 18_005],
            [18_500, 19_400],
        ),
    ):
        np.testing.assert_array_equal(cache.of(days), compute_fourier_terms(days))
    assert len(calls) == 2
