"""Stream deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds the key's state. A producer
    stuck in a retry loop would overload that task, so each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
