"""Lossless CSV import and export in the RFC 4180 dialect.

An unquoted empty field is null and a quoted empty field is an empty string, so no null sentinel is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from roomtide.sources import files
from roomtide.sources.store import VersionedFolder
from roomtide.validation import require_columns

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap the file size.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write the DataFrame as CSV to a new directory."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(output_dir)


def export_csv(df: DataFrame, export: VersionedFolder) -> str:
    """Write the DataFrame as a new version that supersedes any previous export, and return its directory."""
    with export.new_version() as version_dir:
        write_csv(df, version_dir)
    return version_dir


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    required: Iterable[str] = (),
) -> DataFrame:
    """Read CSV files with LF or CRLF line endings into the given schema, matching columns by header name.

    Headers and line endings may vary between files. Missing columns are read as null unless they are ``required``.
    A value that cannot be parsed as its column's type fails the job instead of silently becoming null.
    """
    files_by_header = defaultdict(list)
    for file_path in map(unquote, spark.read.text(path).inputFiles()):
        files_by_header[files.read_first_line(spark, file_path)].append(file_path)
    files_by_header.pop(b"", None)
    header_groups = (
        files_by_header.items()
        if len(files_by_header) > 1
        else [(next(iter(files_by_header), b""), path)]
    )
    return reduce(
        DataFrame.union,
        (
            _read_csv_with_header(spark, *group, schema, tuple(required))
            for group in header_groups
        ),
    )


def _read_csv_with_header(
    spark: SparkSession,
    header_line: bytes,
    path: str | list[str],
    schema: StructType,
    required: Iterable[str],
) -> DataFrame:
    # Set the line separator explicitly; with auto-detection Spark also normalizes line breaks in quoted fields.
    line_sep = "\r\n" if header_line.endswith(b"\r") else "\n"

    def build_reader() -> DataFrameReader:
        # Spark parses unquoted empty fields as nullValue; a random sentinel cannot collide with real data.
        return spark.read.options(
            **_CSV_OPTIONS, multiLine=True, lineSep=line_sep, nullValue=uuid4().hex
        )

    header = build_reader().csv(path).columns
    require_columns(path, header, required)
    file_fields = [
        schema[name] if name in schema.names else StructField(name, StringType())
        for name in header
    ]
    df = build_reader().csv(
        path, StructType(file_fields), enforceSchema=False, mode="FAILFAST"
    )
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in header
    }
    return df.withColumns(missing_columns).select(*schema.names)
