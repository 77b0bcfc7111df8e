from roomtide.sources import keyed_cache
from roomtide.sources.keyed_cache import KeyedCache
from roomtide.sources.scratch import create_local_df
from tests.support import deliver, collect_as_dict, utc


def test_repeated_appends_are_compacted_into_one_file_per_bucket(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(keyed_cache, "MAX_ADDITIONS", 2)
    cache = KeyedCache(spark, store_dir, "key", "key long, square long", n_buckets=2)
    snapshots = []
    for start_key in (0, 20, 40):
        cache.add(
            create_local_df(
                spark,
                [(key, key**2) for key in range(start_key, start_key + 20)],
                cache.columns,
            )
        )
        snapshots.append(cache.read())
    assert collect_as_dict(cache.read(), "key", "square") == {
        key: key**2 for key in range(60)
    }
    assert [
        df.selectExpr("input_file_name()").distinct().count() for df in snapshots
    ] == [2, 4, 2]
