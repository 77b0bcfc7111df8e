"""File listing and small text file I/O, using the same Hadoop FileSystem that Spark writes tables to."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_first_line(spark: SparkSession, path: str, max_bytes: int = 1 << 16) -> bytes:
    """Return the bytes before the first line feed of a plain or compressed file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as stream:
        head = (codec.createInputStream(stream) if codec else stream).readNBytes(
            max_bytes
        )
    return bytes(head).partition(b"\n")[0]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_session_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named temporary directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/roomtide-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
