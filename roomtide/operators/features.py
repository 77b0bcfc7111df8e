"""Definitions and encoding of the twenty booking features used by the cancellation models.

Numeric features keep their column name. Each category becomes a one-hot indicator named ``<column>_<value>``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat,
    count,
    inline,
    lit,
    stddev_pop,
    substring,
    unwrap_udt,
    upper,
)

from roomtide.functions.numeric import sum_columns, fill_null, positive_or_default
from roomtide.functions.reshape import make_struct, explode_cases

# Default values for fields omitted from a scoring request.
REQUEST_DEFAULTS = {
    "hotel": "Resort Hotel",
    "lead_time": 30,
    "arrival_date_month": "July",
    "total_stay": 3,
    "total_guests": 2.0,
    "meal": "BB",
    "country": "PRT",
    "market_segment": "Online TA",
    "distribution_channel": "TA/TO",
    "is_repeated_guest": 0,
    "previous_cancellations": 0,
    "previous_bookings_not_canceled": 0,
    "reserved_room_type": "A",
    "booking_changes": 0,
    "deposit_type": "No Deposit",
    "days_in_waiting_list": 0.0,
    "customer_type": "Transient",
    "required_car_parking_spaces": 0,
    "total_of_special_requests": 1,
    "adr": 120.0,
}
FEATURE_COLUMNS = tuple(REQUEST_DEFAULTS)
CATEGORICAL = tuple(
    name for name, default in REQUEST_DEFAULTS.items() if isinstance(default, str)
)
NUMERIC = tuple(name for name in FEATURE_COLUMNS if name not in CATEGORICAL)
ENCODED_COLUMNS = (*NUMERIC, *CATEGORICAL)
# Above this cardinality, a linear search per row costs more than sending the strings to Python for a hash lookup.
_MAX_SEARCHED_CATEGORIES = 64


def complete_requests(requests: DataFrame) -> DataFrame:
    """Normalize the country to three uppercase letters and fill null fields with defaults (batch or streaming)."""
    normalized_df = requests.withColumn("country", substring(upper("country"), 1, 3))
    return normalized_df.select(
        "request_id",
        "hotel_id",
        *(
            fill_null(name, default).alias(name)
            for name, default in REQUEST_DEFAULTS.items()
        ),
        sum_columns(col(name).isNull().cast("int") for name in REQUEST_DEFAULTS).alias(
            "n_defaulted"
        ),
    )


def _indicator_name(column: Column | str, category: Column) -> Column:
    return concat(lit(column), lit("_"), category)


def fit_scaling(bookings: DataFrame) -> DataFrame:
    """Compute each numeric feature's mean and population standard deviation, using 1 for a constant feature."""
    stats = bookings.agg(
        *(
            make_struct(
                n_rows=count(name),
                mean=avg(name),
                deviation=positive_or_default(stddev_pop(name), 1.0),
            ).alias(name)
            for name in NUMERIC
        )
    )
    return (
        stats.unpivot([], list(NUMERIC), "feature", "learned")
        .select("feature", "learned.*")
        .filter("n_rows > 0")
    )


def fit_indicators(bookings: DataFrame) -> DataFrame:
    """Return each observed category with its indicator name and row count."""
    exploded_categories = explode_cases(
        "column_name", {name: {"category": col(name)} for name in CATEGORICAL}
    )
    return (
        bookings.select(exploded_categories)
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_rows"))
        .withColumn("feature", _indicator_name(col("column_name"), col("category")))
    )


def indicator_names(bookings: DataFrame) -> list[str]:
    """Return the sorted indicator names of all categories, however rare. This vocabulary is part of the model."""
    return sorted(
        row.feature for row in fit_indicators(bookings).select("feature").collect()
    )


def fit_encoding(bookings: DataFrame) -> DataFrame:
    """Return the scaling statistics and indicators as a single table with one row per feature."""
    return fit_scaling(bookings).unionByName(
        fit_indicators(bookings), allowMissingColumns=True
    )


def encode(rows: DataFrame, key: str, encoding: DataFrame) -> DataFrame:
    """Standardize numeric features and one-hot encode known categories, returning one row per key and feature.

    The encoding is applied with a join, so it supports any number of categories.
    """
    feature_structs = [
        *(
            make_struct(feature=name, value=col(name).cast("double"))
            for name in NUMERIC
        ),
        *(
            make_struct(feature=_indicator_name(name, col(name)), value=1.0)
            for name in CATEGORICAL
        ),
    ]
    encoded = (col("value") - fill_null("mean", 0.0)) / fill_null("deviation", 1.0)
    matched_df = rows.select(key, inline(array(*feature_structs))).join(
        encoding, "feature"
    )
    return matched_df.select(key, "feature", encoded.alias("encoded"))


def with_feature_vectors(rows: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Add a sparse ``features`` vector of the numeric features followed by the given indicators.

    Unseen categories set no indicator. ``matched`` holds the indices of the row's categories in ``indicators``.
    """
    tokens = array(
        *(fill_null(_indicator_name(name, col(name)), "") for name in CATEGORICAL)
    )
    # MLlib rejects an empty vocabulary; the placeholder has no underscore, so it never matches a category.
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(indicators) or ["none"], "_names", "_indicators"
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC, "_indicators"], outputCol="features"
    )
    vectors = assembler.transform(
        vectorizer.transform(rows.fillna(0, list(NUMERIC)).withColumn("_names", tokens))
    )
    return vectors.withColumn("matched", unwrap_udt("_indicators")["indices"]).drop(
        "_names", "_indicators"
    )


def categories_by_column(indicators: Sequence[str]) -> dict[str, list[str]]:
    """Map each categorical column to its categories, in indicator order."""
    return {
        name: [
            ind.removeprefix(f"{name}_")
            for ind in indicators
            if ind.startswith(f"{name}_")
        ]
        for name in CATEGORICAL
    }


def coded(
    rows: pa.RecordBatch | pa.Table,
    categories: Mapping[str, list[str]],
    fills: Mapping[str, float] | None = None,
) -> np.ndarray:
    """Encode Arrow data as a matrix with one row for each of ``ENCODED_COLUMNS``.

    Categories are encoded as their index in ``categories``, or -1 if unseen. Null numeric values are filled
    from ``fills``, defaulting to 0.
    """
    numeric_arrays = [
        rows[name].cast(pa.float64()).fill_null((fills or {}).get(name, 0))
        for name in NUMERIC
    ]
    codes = [
        pc.index_in(rows[name], pa.array(categories[name], rows[name].type)).fill_null(
            -1
        )
        for name in CATEGORICAL
    ]
    return np.array([column.to_numpy() for column in (*numeric_arrays, *codes)])


def compact_columns(
    categories: Mapping[str, list[str]], names: Sequence[str] = ENCODED_COLUMNS
) -> list[Column]:
    """Return the named feature columns, index-encoding low-cardinality categoricals for faster transfer to Python."""

    def compact_column(name: str) -> Column:
        if name in NUMERIC or len(categories[name]) > _MAX_SEARCHED_CATEGORIES:
            return col(name)
        vocabulary = lit(list(categories[name])).cast("array<string>")
        return array_position(vocabulary, col(name).cast("string")).cast("int") - 1

    return [compact_column(name).alias(f"_{name}") for name in names]


def encode_compact_rows(
    rows: pa.RecordBatch, categories: Mapping[str, list[str]]
) -> np.ndarray:
    """Encode a batch of ``compact_columns`` in the same format as ``coded``. Omitted features are all zeros."""
    matrix = np.zeros((len(ENCODED_COLUMNS), len(rows)))
    input_cols = rows.column_names
    for matrix_row, name in zip(matrix, ENCODED_COLUMNS):
        if f"_{name}" not in input_cols:
            continue
        values = rows[f"_{name}"]
        if name in CATEGORICAL and not pa.types.is_integer(values.type):
            values = pc.index_in(values, pa.array(categories[name], values.type))
        matrix_row[:] = (
            values.cast(pa.float64())
            .fill_null(-1 if name in CATEGORICAL else 0)
            .to_numpy()
        )
    return matrix


def feature_sources(indicators: Sequence[str]) -> list[tuple[int, int | None]]:
    """Return the row index in the ``coded`` matrix and the category code of each feature.

    Numeric features come first, with a code of None, followed by the indicators.
    """
    source_by_indicator = {
        f"{name}_{category}": (ENCODED_COLUMNS.index(name), code)
        for name, vocabulary in categories_by_column(indicators).items()
        for code, category in enumerate(vocabulary)
    }
    return [
        *((row_idx, None) for row_idx in range(len(NUMERIC))),
        *(source_by_indicator[name] for name in indicators),
    ]


def feature_matrix(
    rows: pa.RecordBatch | pa.Table,
    indicators: Sequence[str],
    indices: Sequence[int] | None = None,
) -> np.ndarray:
    """Build a dense (features x samples) matrix of all numeric features and indicators, or those at ``indices``."""
    encoded = coded(rows, categories_by_column(indicators))
    sources = feature_sources(indicators)
    selected_sources = sources if indices is None else [sources[i] for i in indices]
    matrix = np.empty((len(selected_sources), len(rows)))
    for i, (row_idx, code) in enumerate(selected_sources):
        matrix[i] = encoded[row_idx] if code is None else encoded[row_idx] == code
    return matrix
