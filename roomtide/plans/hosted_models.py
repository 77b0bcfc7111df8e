"""Review scoring with hosted text models (the only job that needs network access) and its offline replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from roomtide.operators import call_replay, model_replies, sentiment
from roomtide.operators.model_calls import CallPolicy, EndpointClient, call_models
from roomtide.operators.numbering import number_rows
from roomtide.plans.reviews import ANALYSIS_CACHE
from roomtide.sources import schemas
from roomtide.sources.model_endpoints import HttpEndpoints
from roomtide.sources.scratch import materialize
from roomtide.sources.workspace import REPLY_LOG_TABLE, Workspace

__all__ = ["hosted_sentiment_scoring", "hosted_call_replay"]

CALL_LOG = "replayed_calls"
REPLAY_CACHE = "replayed_results"


def fetch_and_log_replies(
    workspace: Workspace, endpoints: EndpointClient, policy: CallPolicy
) -> DataFrame:
    """Call the models for each distinct text with no cached result or valid reply, then log and return the replies."""
    logged_replies = workspace.replies()
    pending = sentiment.distinct_texts(workspace.input("reviews"))
    for parsed_replies in (
        model_replies.parse_hosted_replies(logged_replies),
        model_replies.parse_chat_replies(logged_replies),
    ):
        pending = pending.join(parsed_replies, "review_id", "left_anti")
    if workspace.has_table(ANALYSIS_CACHE):
        pending = pending.join(
            workspace.table(ANALYSIS_CACHE).read(), "text_key", "left_anti"
        )

    max_reply_id = logged_replies.agg(F.max("reply_id")).first()[0] or 0
    calls = materialize(call_models(pending, endpoints, policy))
    replies = (
        number_rows(calls, [col("review_id"), col("call_no")], "reply_id")
        .withColumns(
            {
                "reply_id": col("reply_id") + max_reply_id,
                "prompt": lit(None).cast("string"),
            }
        )
        .select(*schemas.MODEL_REPLIES.names)
    )
    workspace.table(REPLY_LOG_TABLE).append(replies)
    return replies


def hosted_sentiment_scoring(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    *,
    sentiment_url: str,
    irony_url: str,
    aspects_url: str,
    chat_url: str = "",
    token_variable: str = "",
    calls_per_second: float = CallPolicy.calls_per_second,
    lanes: int = CallPolicy.lanes,
) -> DataFrame:
    """Send every unscored review text to the hosted models and log the replies for downstream review jobs."""
    urls = {
        "sentiment": sentiment_url,
        "irony": irony_url,
        "aspects": aspects_url,
        "llm": chat_url,
    }
    policy = CallPolicy(calls_per_second, lanes, chat_fallback=bool(chat_url))
    return fetch_and_log_replies(
        Workspace(spark, data_dir, store_dir),
        HttpEndpoints(urls, token_variable),
        policy,
    )


def hosted_call_replay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay the recorded replies for each distinct review text and report call counts and wait times.

    Every call is logged and every result is cached. Cache hits make no calls.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    cache = workspace.cache(REPLAY_CACHE, "text_key", call_replay.RESULT_SCHEMA)
    reviews = sentiment.each_review_once(
        workspace.input("reviews").select("review_id", "text")
    )
    texts = materialize(
        sentiment.distinct_texts(reviews, count("*").alias("n_reviews"))
    )
    cache_misses = cache.missing(texts)
    calls = materialize(call_replay.replay_calls(cache_misses, workspace.replies()))
    if not calls.isEmpty():
        workspace.table(CALL_LOG).append(calls)
        cache.add(
            call_replay.resolve_labels(cache_misses, calls, workspace.input("lexicon"))
        )
    return (
        texts.join(cache.read(), "text_key")
        .select("review_id", "n_reviews", "engine", "label")
        .join(call_replay.call_costs(calls), "review_id", "left")
        .fillna(0)
        .withColumnRenamed("review_id", "analysed_review_id")
    )
