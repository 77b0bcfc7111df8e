"""Replay calls to the hosted text models from recorded replies, including retries and the fallback.

The k-th call for a review and task gets the k-th recorded reply, or times out if there is none. The number of
calls per review is small and bounded, so every possible call is generated as a row and window functions select
the ones that are actually made.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    nvl2,
    try_parse_json,
    when,
)

from roomtide.functions.json_values import (
    allow_duplicate_json_keys,
    is_one_json_value,
    number_at,
)
from roomtide.functions.numeric import clip, case_when, fill_null
from roomtide.functions.reshape import make_struct
from roomtide.operators import sentiment
from roomtide.operators.grouping import top_n_per_group
from roomtide.operators.model_calls import MODEL_LOADING, RATE_LIMITED, CallPolicy
from roomtide.operators.model_replies import (
    HOSTED_TASKS,
    HTTP_OK,
    parse_chat_replies,
    parse_hosted_replies,
)

CHAT_TASK = "llm"
# Default retry delay when a model is loading and its reply has no estimated time.
MODEL_LOADING_SECONDS = 20.0
RESULT_SCHEMA = "text_key string, engine string, label string"


def replay_calls(
    texts: DataFrame, replies: DataFrame, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Return one row per call made for each ``review_id``, with its reply and the subsequent ``wait_seconds``.

    Hosted tasks are called sequentially and retried only when rate limited or while the model is loading.
    If the sentiment task ultimately fails, or a successful reply is not valid JSON, the review immediately
    falls back to the chat model.
    """
    allow_duplicate_json_keys(replies.sparkSession)
    n_attempts = policy.retries + 1
    call_plan = [*product(HOSTED_TASKS, range(1, n_attempts + 1)), (CHAT_TASK, 1)]
    call_structs = (
        make_struct(turn=i, task=task, attempt=attempt)
        for i, (task, attempt) in enumerate(call_plan)
    )
    valid_replies = replies.filter(
        col("review_id").isNotNull() & col("task").isin(*HOSTED_TASKS, CHAT_TASK)
    )
    ranked_replies = top_n_per_group(
        valid_replies, ["review_id", "task"], ["reply_id"], n_attempts
    ).selectExpr(
        "review_id", "task", "rank_no AS attempt", "reply_id", "http_status", "body"
    )

    task = col("task")
    status = col("http_status")
    body = col("body")
    will_retry = fill_null(status.isin(RATE_LIMITED, MODEL_LOADING), False) & (
        col("attempt") < n_attempts
    )
    will_retry &= task != CHAT_TASK
    failed = when(status == HTTP_OK, ~is_one_json_value(body)).otherwise(
        (task == HOSTED_TASKS[0]) & ~will_retry
    )
    estimated_time = when(
        is_one_json_value(body), number_at(try_parse_json(body), "$.estimated_time")
    )
    delay = case_when(
        [
            (~will_retry, 0.0),
            (status == RATE_LIMITED, policy.backoff_seconds * col("attempt")),
        ],
        fill_null(
            clip(estimated_time, 0.0, policy.max_wait_seconds), MODEL_LOADING_SECONDS
        ),
    )
    review_window = Window.partitionBy("review_id")
    return (
        texts.select("review_id", inline(array(*call_structs)))
        .join(ranked_replies, ["review_id", "task", "attempt"], "left")
        .repartition("review_id")
        .withColumn(
            "last_turn",
            F.min(when(~will_retry, col("turn"))).over(
                Window.partitionBy("review_id", "task")
            ),
        )
        .filter("turn <= last_turn")
        .withColumn(
            "failed_turn",
            F.min(when(failed & (task != CHAT_TASK), col("turn"))).over(review_window),
        )
        .filter(
            nvl2(
                "failed_turn",
                (task == CHAT_TASK) | (col("turn") <= col("failed_turn")),
                task != CHAT_TASK,
            )
        )
        .select(
            "review_id",
            "turn",
            "task",
            "attempt",
            "reply_id",
            "http_status",
            "body",
            delay.alias("wait_seconds"),
        )
    )


def resolve_labels(texts: DataFrame, calls: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the ``label`` and the ``engine`` that produced it for each ``distinct_texts`` row, given the calls."""
    fallback_ids = calls.filter(col("task") == CHAT_TASK).select("review_id")
    hosted_labels = parse_hosted_replies(calls).join(
        fallback_ids, "review_id", "left_anti"
    )
    api_labels = hosted_labels.select(
        "review_id", lit("hosted").alias("engine"), "label"
    ).union(parse_chat_replies(calls).select("review_id", lit("llm"), "label"))
    lexicon_labels = sentiment.lexicon_scores(
        texts.join(api_labels, "review_id", "left_anti"), ["text_key"], lexicon
    )
    labeled_texts = texts.join(api_labels, "review_id").select(
        "text_key", "engine", "label"
    )
    return labeled_texts.union(
        lexicon_labels.select("text_key", lit("lexicon"), "label")
    )


def call_costs(calls: DataFrame) -> DataFrame:
    return calls.groupBy("review_id").agg(
        count("*").cast("int").alias("n_calls"),
        count_if(col("attempt") > 1).cast("int").alias("n_retries"),
        F.sum("wait_seconds").alias("wait_seconds"),
    )
