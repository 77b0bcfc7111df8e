"""HTTP client for hosted text models."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from http.client import HTTPException
from urllib import error, request


@dataclass(frozen=True)
class HttpEndpoints:
    """POST a JSON payload to a task's URL and return ``(status, body)``, or ``(None, None)`` if there is no response.

    The bearer token is read on each executor from the named environment variable, so it is never serialized into
    a query plan.
    """

    urls: Mapping[str, str]
    token_variable: str = ""
    timeout_seconds: float = 25.0

    def __call__(self, task: str, payload: dict) -> tuple[int | None, str | None]:
        headers = {"Content-Type": "application/json"}
        if self.token_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.token_variable]}"
        http_request = request.Request(
            self.urls[task], json.dumps(payload).encode(), headers
        )
        try:
            with request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except error.HTTPError as http_error:
            return http_error.code, http_error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None
