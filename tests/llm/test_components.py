import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from roomtide.llm.components import connected_components
from roomtide.llm.tiles import compare_within_buckets
from roomtide.sources.scratch import create_local_df
from tests.llm.support import reference_connected_components
from tests.support import collect_as_dict


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(-300, 0)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((2999, leaf) for leaf in range(2000, 2500)),
        *((rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(300)),
        (7, 7),
    ]
    expected = reference_connected_components(
        [node for edge in edges for node in edge], edges
    )
    components_df = connected_components(
        create_local_df(spark, edges, "a long, b long"), links_per_task=100
    )
    assert collect_as_dict(components_df, "node", "root") == {
        node: root for node, root in expected.items() if node != root
    }


def test_empty_edge_list_returns_no_components(spark):
    assert (
        connected_components(create_local_df(spark, [], "a long, b long")).collect()
        == []
    )


@pytest.mark.usefixtures("small_batches")
def test_skewed_bucket_pairs_are_compared_exactly_once_in_bounded_tiles(spark):
    def generate_pairs(batch, tile_bounds):
        members = list(zip(batch["node"].to_pylist(), batch["side"].to_pylist()))
        pairs = [
            {"low": min(a, b), "high": max(a, b), "tile_rows": int(stop - start)}
            for start, stop in pairwise(tile_bounds)
            for (a, side), (b, other_side) in combinations(members[start:stop], 2)
            if side == -other_side
        ]
        return pa.RecordBatch.from_pylist(
            pairs, pa.schema(dict.fromkeys(["low", "high", "tile_rows"], pa.int64()))
        )

    entries = [(node, 0 if node < 200 else node // 3) for node in range(600)]
    bucketed_df = create_local_df(spark, entries, "node long, bucket long")
    rows = compare_within_buckets(
        bucketed_df,
        ["bucket"],
        20,
        generate_pairs,
        "low long, high long, tile_rows long",
    ).collect()
    expected = [
        (a, b)
        for (a, bucket), (b, other_bucket) in combinations(entries, 2)
        if bucket == other_bucket
    ]
    assert Counter((row.low, row.high) for row in rows) == Counter(expected)
    assert max(row.tile_rows for row in rows) < 70
