"""Distributed training and scoring of an n-gram language model with Katz backoff (Katz, 1987).

    P(w | h) = d(c) * c / total(h)     if the n-gram hw was seen c times
             = backoff(h) * P(w | h')  otherwise, where h' is h without its first word

The discounts d are Good-Turing estimates, and backoff(h) redistributes exactly the discounted mass to the words
not seen after h. The model is neither pruned nor broadcast: it is stored in tables, and each chunk of documents
looks up each of its distinct n-grams once. N-grams are sharded by their own hash, so frequent words or
histories do not cause shard skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import islice
from math import log10
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    xxhash64,
)

from roomtide.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    value_counts,
    dense_rank_hashes,
    argsort_hashes,
    find_run_starts,
)
from roomtide.llm.blocks import CODECS, FAN_OUT, Records, ShardRouter, decode_blocks
from roomtide.llm.ngrams import TokenChunk, ngram_keys
from roomtide.llm.staging import stage, write_table
from roomtide.llm.texts import slice_text_batches, sanitized_text
from roomtide.operators.numbering import number_rows
from roomtide.sources import files
from roomtide.sources.scratch import create_scratch_dir
from roomtide.validation import require_range

ORDER = 2
# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

_NGRAM_SCHEMA = "history long, suffix long, count long, `order` int"
_HISTORY_SCHEMA = "history long, total long, log_backoff double, `order` int"
_STAT_COLUMNS = ("count", "total", "log_backoff")
_BATCHES_PER_BLOCK = 64


class TaskLimits(NamedTuple):
    """Limits on how much data a task holds at a time. They do not affect results."""

    chunk_bytes: int = 7 << 20
    shard_ngrams: int = 1 << 20
    fan_out: int = FAN_OUT


class KatzModel(NamedTuple):
    """A trained model: n-gram and history tables in ``folder``, both partitioned by order, plus metadata.

    ``discounts[n - 1][c]`` is the discount ratio for an n-gram seen c times; the last entry applies to all higher
    counts. The discounted unigram mass is split among out-of-vocabulary words, whose number is assumed to be the
    vocabulary size plus one.
    """

    folder: str
    discounts: list[list[float]]
    n_ngrams: list[int]
    n_tokens: int
    unigram_total: int
    log_unknown: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        return cls(
            **{
                **json.loads(files.read_text(spark, f"{folder}/model.json")),
                "folder": folder,
            }
        )

    @property
    def order(self) -> int:
        return len(self.discounts)

    def ngrams(self, spark: SparkSession, order: int) -> DataFrame:
        """Return ``history``, ``suffix``, ``count`` and ``key`` for every n-gram of the given order."""
        df = (
            spark.read.schema(_NGRAM_SCHEMA)
            .parquet(f"{self.folder}/ngrams")
            .filter(col("order") == order)
        )
        return df.drop("order").withColumn("key", xxhash64("history", "suffix"))

    def histories(self, spark: SparkSession, order: int) -> DataFrame:
        """Return ``history``, ``total`` and ``log_backoff`` for the given n-gram order (2 or higher)."""
        df = spark.read.schema(_HISTORY_SCHEMA).parquet(f"{self.folder}/histories")
        return df.filter(col("order") == order).drop("order")


def good_turing_discounts(n_with_count: Mapping[int, int]) -> list[float]:
    """Return the Good-Turing discount ratios for counts 0 to ``MAX_DISCOUNTED_COUNT`` + 1.

    A count is left undiscounted if its estimate falls outside (0, 1), as can happen with small or repetitive data.
    """
    n = [n_with_count.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    discounts = [1.0] * len(n)
    correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1] if n[1] else 1
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if n[count] and correction < 1:
            estimate = (
                (count + 1) * n[count + 1] / (count * n[count]) - correction
            ) / (1 - correction)
            discounts[count] = estimate if 0 < estimate < 1 else 1.0
    return discounts


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct key, sorted by key."""
    sort_indices = argsort_hashes(keys)
    starts = find_run_starts(keys[sort_indices])
    return sort_indices[starts], np.add.reduceat(
        counts[sort_indices], starts, dtype=np.int64
    )


def _compute_record_keys(records: Records) -> np.ndarray:
    return ngram_keys(records["history"], records["suffix"])


def _count_chunks(
    max_order: int,
    route: ShardRouter,
    chunk_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, chunk_bytes, None):
        chunk = TokenChunk.of(batch["text"])
        for order in range(1, max_order + 1):
            ngrams = chunk.ngrams(order)
            indices, counts = _sum_counts_by_key(ngrams.key, ngrams.exist)
            indices = indices[counts > 0]
            counts = counts[counts > 0]
            yield route.send(
                {
                    "history": ngrams.history[indices],
                    "suffix": ngrams.suffix[indices],
                    "count": counts,
                },
                order,
            )


def _count_shard(blocks: pa.Table) -> pa.Table:
    records = decode_blocks(blocks)
    indices, counts = _sum_counts_by_key(
        _compute_record_keys(records), records["count"]
    )
    by_history = argsort_hashes(records["history"][indices])
    key_cols = {
        name: records[name][indices[by_history]].view(np.int64)
        for name in ("history", "suffix")
    }
    order = np.full(len(indices), blocks["stream"][0].as_py(), np.int32)
    return pa.table({**key_cols, "count": counts[by_history], "order": order})


def _discounted_count(discounts: list[float]) -> Column:
    return (
        col("count")
        * lit(discounts)[least("count", lit(MAX_DISCOUNTED_COUNT + 1)).cast("int")]
    )


def _compute_backoff_weights(
    spark: SparkSession, model: KatzModel, order: int
) -> DataFrame:
    """Compute each history's total and log10 backoff weight.

    A history with no discounted mass gets a pseudocount of 1, so that no word has zero probability.
    """
    lower_order = model.ngrams(spark, order - 1)
    if order == 2:
        lower_order = lower_order.withColumn("total", lit(model.unigram_total))
    else:
        lower_order = lower_order.join(model.histories(spark, order - 1), "history")
    lower_order = lower_order.select(
        col("key").alias("suffix"),
        (_discounted_count(model.discounts[order - 2]) / col("total")).alias(
            "probability"
        ),
    )
    history_sums = (
        model.ngrams(spark, order)
        .join(lower_order, "suffix")
        .groupBy("history")
        .agg(
            F.sum("count").alias("seen"),
            F.sum(col("count") - _discounted_count(model.discounts[order - 1])).alias(
                "freed"
            ),
            F.sum("probability").alias("taken_below"),
        )
    )
    pseudocount = (col("freed") == 0).cast("long")
    total = col("seen") + pseudocount
    backoff = (col("freed") + pseudocount) / total / (1 - col("taken_below"))
    return history_sums.select(
        "history", total.alias("total"), F.log10(backoff).alias("log_backoff")
    )


def _build_model_from_counts(
    spark: SparkSession, folder: str, max_order: int
) -> KatzModel:
    """Derive the discounts and other model metadata from each order's count-of-counts histogram."""
    ngrams = spark.read.schema(_NGRAM_SCHEMA).parquet(f"{folder}/ngrams")
    by_count = ngrams.groupBy("order", least("count", lit(MAX_DISCOUNTED_COUNT + 2)))
    histograms: list[dict[int, int]] = [{} for _ in range(max_order)]
    n_tokens = 0
    for order, count, n_ngrams, n_occurrences in by_count.agg(
        F.count("*"), F.sum("count")
    ).collect():
        histograms[order - 1][count] = n_ngrams
        n_tokens += n_occurrences if order == 1 else 0
    discounts = list(map(good_turing_discounts, histograms))
    sizes = [sum(histogram.values()) for histogram in histograms]
    leftover_mass = sum(
        histograms[0].get(count, 0) * count * (1 - ratio)
        for count, ratio in enumerate(discounts[0])
    )
    total = n_tokens + (leftover_mass == 0)
    return KatzModel(
        folder,
        discounts,
        sizes,
        n_tokens,
        total,
        log10((leftover_mass or 1) / total / (sizes[0] + 1)),
    )


def fit_katz(
    docs: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    sizing: TaskLimits = TaskLimits(),
) -> KatzModel:
    """Fit a model on all rows, including duplicates, and write it to a new ``folder`` (default: a scratch directory).

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-document token; a null or
    empty text yields only that token. Empty input gives a model with an empty vocabulary that assigns
    probability 1 to every text.
    """
    require_range("order", order, 1, 6)
    spark = docs.sparkSession
    texts = docs.select(sanitized_text().alias("text"))
    folder = folder or create_scratch_dir(spark)
    n_shards = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // sizing.chunk_bytes + 1
    router = ShardRouter.to(
        n_shards, sizing.fan_out, _compute_record_keys, "history", "suffix", "count"
    )
    blocks = router.deliver(
        texts.mapInArrow(
            partial(_count_chunks, order, router, sizing.chunk_bytes), router.schema
        )
    )
    write_table(
        blocks.groupBy("stream", "shard").applyInArrow(_count_shard, _NGRAM_SCHEMA),
        f"{folder}/ngrams",
        "order",
    )
    model = _build_model_from_counts(spark, folder, order)
    for ngram_order in range(2, order + 1):
        write_table(
            _compute_backoff_weights(spark, model, ngram_order),
            f"{folder}/histories/order={ngram_order}",
        )
    files.write_text(spark, f"{folder}/model.json", json.dumps(model._asdict()))
    return model


def _pack_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, chunk_bytes, None):
        chunk, doc_ids = TokenChunk.of(batch["text"]), to_list_array(
            batch["doc_id"], [len(batch)]
        )
        blocks = {
            name: [CODECS[name].pack(values)]
            for name, values in chunk._asdict().items()
        }
        yield pa.record_batch(
            {"doc_ids": doc_ids, "size": [len(chunk.tokens)], **blocks}
        )


def _stage_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Tokenize documents into chunks and materialize them so that task retries read the same chunks.

    Each chunk gets a unique ``address``, evenly spaced below 2**32. The address and an n-gram's rank within the
    chunk together form the ``slot`` used to route that n-gram's lookup response back to the chunk.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    schema = (
        "doc_ids array<bigint>, size long, words binary, tokens binary, n_tokens binary"
    )
    chunks = texts.mapInArrow(partial(_pack_chunks, chunk_bytes), schema)
    chunks = stage(chunks.withColumn("chunk", monotonically_increasing_id()))
    numbered = number_rows(chunks.select("chunk"), [col("chunk")], "number")
    address = (col("number") - 1) * (2**32 // max(chunks.count(), 1))
    return chunks.join(
        stage(numbered.select("chunk", address.alias("address"))), "chunk"
    )


def _emit_lookup_requests(
    order: int, route: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, address in enumerate(batch["address"].to_pylist()):
            keys, _ = value_counts(
                TokenChunk(**decode_blocks(batch[i : i + 1])).ngrams(order).key
            )
            yield route.send(
                {
                    "key": keys,
                    "slot": np.arange(len(keys), dtype=np.uint64) + (address << 32),
                }
            )


def _emit_model_entries(
    route: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while batch_group := list(islice(batches, _BATCHES_PER_BLOCK)):
        table = pa.Table.from_batches(batch_group)
        yield route.send(
            {
                name: table[name].to_numpy().astype(CODECS[name].dtype)
                for name in route.fields
            }
        )


def _resolve_lookups(
    order: int, way_back: ShardRouter, questions: pa.Table, entries: pa.Table
) -> pa.Table:
    """Return the statistics for each requested key, or zeros if the key is not in the model."""
    requests = decode_blocks(questions)
    model_entries = decode_blocks(entries)
    indices = (
        pc.index_in(requests["key"], pa.array(model_entries["key"]))
        .fill_null(-1)
        .to_numpy()
    )
    stats = {name: np.append(model_entries[name], 0)[indices] for name in _STAT_COLUMNS}
    return pa.table(way_back.send({"slot": requests["slot"], **stats}, order))


def _look_up_ngram_stats(
    chunks: DataFrame,
    model: KatzModel,
    order: int,
    request_router: ShardRouter,
    way_back: ShardRouter,
) -> DataFrame:
    """Look up the count of each chunk's distinct n-grams, plus their totals and backoff weights as histories."""
    spark = chunks.sparkSession
    entries = model.ngrams(spark, order).select("key", "count")
    if order < model.order:
        entries = entries.join(
            model.histories(spark, order + 1).withColumnRenamed("history", "key"),
            "key",
            "left",
        )
    else:
        entries = entries.withColumns({"total": lit(0), "log_backoff": lit(0.0)})
    entry_router = request_router._replace(fields=("key", *_STAT_COLUMNS))
    entry_blocks = entry_router.deliver(
        entries.fillna(0).mapInArrow(
            partial(_emit_model_entries, entry_router), entry_router.schema
        )
    )
    requests = request_router.deliver(
        chunks.mapInArrow(
            partial(_emit_lookup_requests, order, request_router), request_router.schema
        )
    )
    shards = requests.groupBy("shard").cogroup(entry_blocks.groupBy("shard"))
    return way_back.deliver(
        shards.applyInArrow(partial(_resolve_lookups, order, way_back), way_back.schema)
    )


def _score_chunk(model: KatzModel, stored: pa.Table, answers: pa.Table) -> pa.Table:
    chunk = TokenChunk(**decode_blocks(stored))

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, sizes_to_offsets(chunk.n_tokens)[:-1])

    # Evaluate the recursion bottom-up: each order uses its own estimate for a seen n-gram and backs off otherwise.
    log_probability = model.log_unknown
    total = model.unigram_total
    log_backoff = 0.0
    for order in range(1, model.order + 1):
        key, _, _, is_valid = chunk.ngrams(order)
        stats = decode_blocks(answers.filter(pc.equal(answers["stream"], order)))
        counts = stats["count"]
        indices = np.argsort(stats["slot"], kind="stable")[dense_rank_hashes(key)]
        discounted = (
            counts
            * np.array(model.discounts[order - 1])[
                np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)
            ]
        )[indices]
        log_probability = log_probability + log_backoff * is_valid
        np.log10(
            discounted / np.maximum(total, 1),
            out=log_probability,
            where=is_valid & (discounted > 0),
        )
        total = stats["total"][np.roll(indices, 1)]
        log_backoff = stats["log_backoff"][np.roll(indices, 1)]
        if order == 1:
            smoothed_total = model.n_tokens + BASELINE_SMOOTHING * (
                model.n_ngrams[0] + 1
            )
            n_known = sum_per_document((counts > 0).astype(np.int64)[indices])
            baseline = sum_per_document(
                np.log10((counts + BASELINE_SMOOTHING) / smoothed_total)[indices]
            )
    return pa.table(
        {
            "doc_id": stored["doc_ids"].combine_chunks().flatten(),
            "n_tokens": chunk.n_tokens,
            "n_known": n_known,
            "base_score": baseline,
            "score": sum_per_document(log_probability),
        }
    )


def score_with_katz(
    docs: DataFrame, model: KatzModel, sizing: TaskLimits = TaskLimits()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the text's log10 probability, and ``base_score`` is its log10 probability under a unigram model
    with add-0.1 smoothing. A null or empty text is scored as a single end-of-document token. Rows with null or
    duplicate ids are scored independently.
    """
    chunks = _stage_chunks(docs, sizing.chunk_bytes)
    n_chunks, n_tokens = chunks.agg(
        F.count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    # Use twice as many response shards as chunks so that no two chunks share a shard.
    response_router = ShardRouter.to(
        2 * n_chunks + 1, sizing.fan_out, itemgetter("slot"), "slot", *_STAT_COLUMNS
    )
    responses = []
    for order in range(model.order, 0, -1):
        n_shards = max(n_tokens, model.n_ngrams[order - 1]) // sizing.shard_ngrams + 1
        request_router = ShardRouter.to(
            n_shards, sizing.fan_out, itemgetter("key"), "key", "slot"
        )
        responses.append(
            stage(
                _look_up_ngram_stats(
                    chunks, model, order, request_router, response_router
                )
            )
        )

    sharded_chunks = chunks.withColumn(
        "shard", shiftright(col("address") * response_router.levels[-1], 32)
    )
    groups = sharded_chunks.groupBy("shard").cogroup(
        reduce(DataFrame.union, responses).groupBy("shard")
    )
    scores = groups.applyInArrow(
        partial(_score_chunk, model),
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
