"""Call hosted text models on reviews, subject to a cluster-wide rate limit."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.operators.model_replies import ASPECT_LABELS, HTTP_OK, LABELS

EndpointClient = Callable[[str, dict], tuple[int | None, str | None]]

RATE_LIMITED, MODEL_LOADING = 429, 503
CHAT_PROMPT = (
    f"Read the hotel review below, minding sarcasm, and answer with one JSON object and nothing else. Give label "
    f"(one of {', '.join(LABELS)}), polarity (-1 to 1), confidence (0 to 1), sarcasm_flag, themes (a list of words) "
    f"and aspects (an object with a number from -1 to 1, or null, for each of {', '.join(ASPECT_LABELS)})."
)
_CALL_SCHEMA = "review_id bigint, call_no int, task string, http_status int, received_at timestamp, body string"


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit and retry settings. At most ``lanes`` tasks run, each throttled to its share of ``calls_per_second``."""

    calls_per_second: float = 2.0
    lanes: int = 8
    retries: int = 3
    backoff_seconds: float = 3.0
    max_wait_seconds: float = 30.0
    chat_fallback: bool = True

    def wait_before_retry(self, attempt: int, body: str | None) -> float:
        """Return the retry delay in seconds: the model's estimated load time if given, otherwise a linear backoff."""
        try:
            delay = float(json.loads(body)["estimated_time"])
        except (TypeError, ValueError, KeyError):
            delay = self.backoff_seconds * attempt
        return min(max(0.0, delay), self.max_wait_seconds)


def call_models(
    reviews: DataFrame, client: EndpointClient, policy: CallPolicy
) -> DataFrame:
    """Call the models on each review's ``text`` and return one row per call, including failed calls.

    The irony and aspect models are called only if the sentiment call succeeded, and the chat model only if
    it failed. Every evaluation of the result repeats the calls, so it should be materialized immediately.
    """
    schema = StructType.fromDDL(_CALL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def call_with_retries(task: str, payload: dict) -> Iterator[dict]:
        for attempt in range(1, policy.retries + 2):
            next_call_at = time.monotonic() + policy.lanes / policy.calls_per_second
            status, body = client(task, payload)
            yield {
                "task": task,
                "http_status": status,
                "received_at": datetime.now(timezone.utc),
                "body": body,
            }
            time.sleep(max(next_call_at - time.monotonic(), 0))
            if status not in (RATE_LIMITED, MODEL_LOADING) or attempt > policy.retries:
                return
            time.sleep(policy.wait_before_retry(attempt, body))

    def analyse_text(text: str) -> list[dict]:
        calls = list(call_with_retries("sentiment", {"inputs": text}))
        if calls[-1]["http_status"] == HTTP_OK:
            aspect_params = {
                "candidate_labels": list(ASPECT_LABELS.values()),
                "multi_label": True,
            }
            calls += [
                *call_with_retries("irony", {"inputs": text}),
                *call_with_retries(
                    "aspects", {"inputs": text, "parameters": aspect_params}
                ),
            ]
        elif policy.chat_fallback:
            calls += call_with_retries("llm", {"inputs": f"{CHAT_PROMPT}\n\n{text}"})
        return calls

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            calls = [
                {"review_id": row["review_id"], "call_no": call_no, **call}
                for row in batch.to_pylist()
                for call_no, call in enumerate(analyse_text(row["text"] or ""), start=1)
            ]
            yield pa.RecordBatch.from_pylist(calls, arrow_schema)

    return (
        reviews.select("review_id", "text")
        .repartition(policy.lanes, "review_id")
        .mapInArrow(process_partition, schema)
    )
