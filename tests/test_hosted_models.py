"""Tests for hosted model calls. The endpoints, responses and token are all fake."""

import io
import json
from collections import Counter
from urllib import error, request, response

import pytest

from roomtide.operators.model_calls import CallPolicy, call_models
from roomtide.sources.model_endpoints import HttpEndpoints
from tests.support import deliver, make_input_df

FAST_CALL_POLICY = CallPolicy(calls_per_second=1e6, lanes=2, backoff_seconds=0.0)


def make_flaky_endpoints():
    """Build fake endpoints that return HTTP 429 once for one text, always for another, and no response for a third."""
    call_counts = Counter()

    def handle_request(task, payload):
        text = payload["inputs"].splitlines()[-1]
        call_counts[task, text] += 1
        if text == "unreachable":
            return None, None
        if task == "llm":
            return 200, '{"label": "Negative"}'
        if text == "always busy" or (
            text == "busy once" and task == "sentiment" and call_counts[task, text] == 1
        ):
            return 429, "slow down"
        return 200, '[[{"label": "positive", "score": 0.9}]]'

    return handle_request


def test_calls_respect_rate_limit(spark):
    reviews_df = make_input_df(spark, "reviews", [{"text": "fine"}] * 8)
    calls = call_models(
        reviews_df, make_flaky_endpoints(), CallPolicy(calls_per_second=20, lanes=1)
    ).collect()
    # A response can arrive anywhere in its rate-limit interval, so count only the intervals between the first and last.
    assert (calls[-1].received_at - calls[0].received_at).total_seconds() >= (
        len(calls) - 2
    ) / 20


@pytest.mark.parametrize(
    ("body", "wait"),
    [
        ('{"estimated_time": 12}', 12),
        ('{"estimated_time": 900}', 30),
        ("busy", 6),
        (None, 6),
    ],
)
def test_retry_delay_uses_estimated_model_load_time(body, wait):
    assert CallPolicy().wait_before_retry(2, body) == wait


def test_http_endpoints_return_status_and_body(monkeypatch):
    def fake_urlopen(req, timeout):
        assert req.get_header("Authorization") == "Bearer made-up-token"
        status = json.loads(req.data)["inputs"]
        if status is None:
            raise TimeoutError
        if status != 200:
            raise error.HTTPError(
                req.full_url, status, "refused", {}, io.BytesIO(b"body")
            )
        return response.addinfourl(io.BytesIO(b"body"), {}, req.full_url, status)

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_TOKEN", "made-up-token")
    endpoints = HttpEndpoints({"irony": "https://models.invalid/irony"}, "MODEL_TOKEN")
    responses = [endpoints("irony", {"inputs": status}) for status in (200, 503, None)]
    assert responses == [(200, "body"), (503, "body"), (None, None)]
