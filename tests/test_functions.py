import hashlib
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, parse_json

from roomtide.functions import dates, distributions, json_values, numeric, text
from roomtide.sources.scratch import create_local_df
from tests.support import utc


@pytest.fixture
def evaluate(spark):
    def run(column_fn, data_types, *rows):
        column_names = [f"c{i}" for i in range(len(data_types.split()))]
        ddl = ", ".join(
            f"{name} {data_type}"
            for name, data_type in zip(column_names, data_types.split())
        )
        input_df = create_local_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], ddl
        )
        return [
            row[0]
            for row in input_df.select(column_fn(*map(col, column_names))).collect()
        ]

    return run


def test_normal_cdf_is_accurate_to_double_precision(evaluate):
    points = [*np.linspace(-9, 9, 181).tolist(), -1e12, 1e12]
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in points]
    assert evaluate(distributions.normal_cdf, "double", *points) == pytest.approx(
        expected, rel=0, abs=1e-14
    )
    assert evaluate(distributions.normal_cdf, "double", None) == [None]


def test_student_p_value_matches_published_critical_values(evaluate):
    critical_values = [
        (12.706205, 1),
        (4.302653, 2),
        (3.182446, 3),
        (-2.228139, 10),
        (2.039513, 31),
        (1.962339, 1000),
    ]
    p_values = evaluate(
        distributions.student_two_sided_p, "double bigint", *critical_values
    )
    assert p_values == pytest.approx([0.05] * 6, abs=1e-7)
    edge_cases = [(0.0, 5), (1e9, 4), (None, 4), (None, 0), (None, -1)]
    assert evaluate(
        distributions.student_two_sided_p, "double bigint", *edge_cases
    ) == [1.0, 0.0, None, None, None]


def test_comparisons_tolerate_floating_point_error(evaluate):
    values = (0.1 + 0.2, 0.3001)
    assert evaluate(lambda x: numeric.above(x, 0.3), "double", *values) == [False, True]
    assert evaluate(lambda x: numeric.at_most(x, 0.3), "double", *values) == [
        True,
        False,
    ]


def test_clip_preserves_nulls(evaluate):
    assert evaluate(
        lambda x: numeric.clip(x, 0.0, 1.0), "double", -1.0, 0.4, 7.0, None
    ) == [0.0, 0.4, 1.0, None]


def test_magnitude_buckets_preserve_order(evaluate):
    buckets = evaluate(
        lambda x: numeric.magnitude_bucket(x, 128),
        "double",
        -1e308,
        -5.0,
        -1e-300,
        0.0,
        1e-9,
        2.0,
        1e308,
    )
    assert buckets == sorted(buckets)
    assert buckets[-1] - buckets[0] < 1420 * 128


def test_invalid_date_parts_return_null(evaluate):
    invalid_parts = [
        (2015, "February", 29),
        (2016, "march", 1),
        (2016, "May", 0),
        (1899, "May", 1),
        (10**6, "May", 10**6),
    ]
    assert evaluate(
        dates.date_from_parts, "int string int", (2016, "February", 29), *invalid_parts
    ) == [
        date(2016, 2, 29),
        *[None] * len(invalid_parts),
    ]


def test_utc_date_and_week_start_ignore_session_time_zone(evaluate):
    assert evaluate(
        dates.utc_date, "timestamp", utc(2024, 12, 29, 23, 59), utc(1969, 12, 31, 1)
    ) == [
        date(2024, 12, 29),
        date(1969, 12, 31),
    ]
    sunday = date(2024, 12, 29)
    monday = date(2024, 12, 30)
    assert evaluate(dates.week_start, "date", sunday, monday) == [
        date(2024, 12, 23),
        monday,
    ]


def test_text_keys_ignore_case_and_surrounding_whitespace(evaluate):
    key, empty_key = (
        hashlib.md5(normalised.encode()).hexdigest()[:20]
        for normalised in ("ótimo  hotel", "")
    )
    texts = ("\t ÓTIMO  Hotel\r\n", "ótimo  hotel", " ", None)
    assert evaluate(text.text_key, "string", *texts) == [key, key, empty_key, empty_key]


def test_words_tokenises_on_non_letters(evaluate):
    tokens = evaluate(text.words, "string", "Péssimo! 5star wi-fi 部屋", None)
    assert tokens == [["péssimo", "star", "wi", "fi", "部屋"], []]


def test_json_validation_requires_single_complete_value(evaluate):
    # These response bodies are synthetic test data.
    valid = ['{"a": 1}', " [1]\n", "null", "7"]
    malformed = [
        '{"a": 1}{"a": 1}',
        '{"a": 1} bye',
        '{"a": 1}]',
        "1,2",
        '{"a": ',
        "{'a': 1}",
        "NaN",
        "",
        '"',
        None,
    ]
    assert set(evaluate(json_values.is_one_json_value, "string", *valid)) == {True}
    assert set(evaluate(json_values.is_one_json_value, "string", *malformed)) == {False}


def test_json_fields_are_never_coerced(evaluate):
    bodies = [
        '{"x": 1}',
        '{"x": 2.5e-1}',
        '{"x": "1"}',
        '{"x": true}',
        '{"x": null}',
        '{"x": [1]}',
        "[]",
    ]

    def extract_field(extractor):
        return evaluate(
            lambda body: extractor(parse_json(body), "$.x"), "string", *bodies
        )

    assert extract_field(json_values.number_at) == [
        1.0,
        0.25,
        None,
        None,
        None,
        None,
        None,
    ]
    assert extract_field(json_values.text_at) == [
        None,
        None,
        "1",
        None,
        None,
        None,
        None,
    ]
    assert extract_field(json_values.flag_at) == [
        None,
        None,
        None,
        True,
        None,
        None,
        None,
    ]
