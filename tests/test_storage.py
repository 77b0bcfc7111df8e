from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from roomtide.sources import store
from roomtide.sources.scratch import materialize, create_scratch_dir, create_local_df
from roomtide.sources.store import StoredTable
from tests.support import collect_as_dict


@pytest.fixture
def table(spark, store_dir):
    return StoredTable(spark, store_dir)


@pytest.fixture
def rows(spark):
    return lambda **values: create_local_df(
        spark, values.items(), "key string, value int"
    )


def content(table):
    return collect_as_dict(table.read(), "key", "value")


def test_unwritten_table_does_not_exist_and_raises_on_read(table):
    assert not table.exists() and not table.is_readable()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_accepts_df_read_from_same_table(table, rows):
    original_df = table.replace(rows(a=1))
    table.replace(original_df.withColumn("value", col("value") + 1))
    assert content(table) == {"a": 2}
    assert collect_as_dict(original_df, "key", "value") == {"a": 1}


def test_failed_write_preserves_previous_version(table, rows):
    table.replace(rows(a=1))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("value", raise_error("stopped").cast("int"))
        )
    assert content(table) == {"a": 1}
    table.replace(rows(b=2))
    assert content(table) == {"b": 2}


def test_interrupted_write_is_not_committed(table, rows):
    with pytest.raises(KeyboardInterrupt), table.new_version() as version_dir:
        rows(a=1).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert not table.exists()


def test_append_is_idempotent_per_write_id(table, rows):
    for write_id, df in (
        ("load-1", rows(a=1)),
        ("load-2", rows(b=2)),
        ("load-1", rows(a=1)),
    ):
        table.append(df, write_id)
    assert content(table) == {"a": 1, "b": 2}


def test_upsert_keeps_latest_value_before_and_after_compaction(
    table, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    expected = {}
    for updates in ({"a": 1, "b": 1}, {"b": 2, "c": 2}, {"b": 3}, {"a": 4}, {"d": 5}):
        table.upsert(rows(**updates), ["key"])
        expected |= updates
        assert content(table) == expected
    assert [version.kind for version in table.versions()] == [
        "whole",
        *["change", "change", "whole"] * 2,
    ]


def test_empty_table_preserves_schema(table, rows):
    table.replace(rows())
    assert table.read().dtypes == [("key", "string"), ("value", "int")]


def test_corrupt_file_makes_table_unreadable(table, rows, store_dir):
    table.replace(rows(a=1))
    next(Path(store_dir).rglob("*.parquet")).write_text(
        "deliberately damaged for the test"
    )
    assert table.exists() and not table.is_readable()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session)
