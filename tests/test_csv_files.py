import gzip
from datetime import date
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from roomtide.plans.loading import REQUIRED_BOOKING_COLUMNS
from roomtide.sources import schemas
from roomtide.sources.csv_files import export_csv, read_csv
from roomtide.sources.store import READ_ERRORS, VersionedFolder
from tests.support import assert_same_rows, make_input_df, utc

# Synthetic strings that CSV writers and readers often corrupt.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "NULL",
    "\\N",
    '"',
    '""',
    '"quoted", and more',
    "back\\slash\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "end\r",
    "\n",
    "\ttabbed\t",
    "  padded  ",
    "#comment",
    "nul\x00byte",
    "\x00",
    '"\x00',
    "\N{BYTE ORDER MARK}mark",
    "\N{LINE SEPARATOR}\x85",
    "部屋 🛏️",
    "text",
    "long " * 20_000,
]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.none() | st.text() | st.text(' ,"\\\r\n\x00a'), min_size=20))
@example(EDGE_CASE_TEXTS)
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    reviews_df = make_input_df(
        spark, "reviews", [{"text": text, "nationality": text} for text in texts]
    )
    reviews_df = reviews_df.select(
        "text", *reviews_df.drop("text", "nationality").columns, "nationality"
    )
    export_dir = export_csv(
        reviews_df, VersionedFolder(spark, str(tmp_path_factory.mktemp("export")))
    )
    assert_same_rows(read_csv(spark, export_dir, reviews_df.schema), reviews_df)


def test_round_trip_preserves_numeric_and_timestamp_precision(spark, store_dir):
    edge_case_row = {
        "adr": 0.1 + 0.2,
        "revenue": 1e-300,
        "children": -1e21,
        "loaded_at": utc(2024, 4, 6, 14, 30, 1, 999_999),
    }
    bookings_df = make_input_df(
        spark, "bookings", [edge_case_row, {"arrival_date": None, "booking_id": 2**62}]
    )
    loaded_df = read_csv(
        spark,
        export_csv(bookings_df, VersionedFolder(spark, store_dir)),
        schemas.BOOKINGS,
    )
    assert (
        loaded_df.orderBy("booking_id").toArrow().to_pylist()
        == bookings_df.toArrow().to_pylist()
    )


def test_new_export_replaces_previous_export(spark, store_dir):
    export_folder = VersionedFolder(spark, store_dir)
    for row_count in (5, 2):
        export_csv(make_input_df(spark, "reviews", [{}] * row_count), export_folder)
    assert read_csv(spark, export_folder.current(), schemas.REVIEWS).count() == 2


def test_external_csv_columns_are_matched_by_header_name(spark, data_dir):
    Path(data_dir, "export.csv").write_bytes(
        b"adr,note,arrival_date,booking_id\r\n99.5,ignored,2024-03-01,7\r\n"
    )
    row = read_csv(spark, data_dir, schemas.BOOKINGS).first()
    assert (row.booking_id, row.arrival_date, row.adr, row.country) == (
        7,
        date(2024, 3, 1),
        99.5,
        None,
    )


def test_error_lists_missing_required_columns(spark, data_dir):
    Path(data_dir, "export.csv").write_text(
        "booking_id,arrival_date,hotel,is_canceled\n1,2024-03-01,City Hotel,0\n"
    )
    with pytest.raises(ValueError, match="adr, lead_time"):
        read_csv(spark, data_dir, schemas.BOOKINGS, REQUIRED_BOOKING_COLUMNS)


def test_read_fails_on_type_mismatch(spark, data_dir):
    Path(data_dir, "export.csv").write_text("booking_id,adr\n1,cheap\n")
    with pytest.raises(READ_ERRORS, match="cheap"):
        read_csv(spark, data_dir, schemas.BOOKINGS).collect()


def test_reads_files_with_mixed_line_endings_column_order_and_compression(
    spark, tmp_path
):
    (tmp_path / "from unix.csv").write_bytes(b'review_id,text\n1,"a\r\nb"\n2,plain\n')
    (tmp_path / "windows.csv").write_bytes(b'review_id,text\r\n3,"c\nd"\r\n4,plain\r\n')
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b"text,review_id\r\nlast,5\r\n")
    )
    (tmp_path / "empty.csv").write_bytes(b"")
    df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("review_id bigint, text string")
    )
    assert sorted(df.collect()) == [
        (1, "a\r\nb"),
        (2, "plain"),
        (3, "c\nd"),
        (4, "plain"),
        (5, "last"),
    ]
