"""Query a lookup service for many keys from Spark tasks, with rate limiting and a log of every request.

Enrichment gets its responses from a *provider*: a function that takes distinct keys and an attempt limit and returns
an attempt log. :func:`live_provider` calls a service, and :func:`recorded_provider` reads previously logged responses.
"""

from __future__ import annotations

import json
import math
import random
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, array, col, struct, when

from canteiro.arguments import require_at_least
from canteiro.functions.responses import RETRYABLE_STATUSES
from canteiro.operators.skew import join_salted
from canteiro.schemas import FAILED, NOT_FOUND, OK, RETRY
from canteiro.scratch import new_scratch_path, write_and_read
from canteiro.sources.task_io import Record, expand_rows

# Maximum retry delays in seconds, for the Retry-After header and for exponential backoff respectively.
MAX_REQUESTED_WAIT = 60.0
MAX_BACKOFF = 30.0

_LOG_SCHEMA = "attempt int, http_status int, verdict string, wait_seconds double, retry_after string, body string"


class LookupRequest(NamedTuple):
    """A lookup request. ``row`` is the full input row, for lookups that need more than the key."""

    cnpj: str
    attempt: int
    row: Record


class LookupResponse(NamedTuple):
    """A lookup response. A missing ``http_status`` indicates a transport failure."""

    http_status: int | None = None
    body: str | None = None
    retry_after: str | None = None


Lookup = Callable[[LookupRequest], LookupResponse]
Provider = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class RateLimit:
    """Throttling settings: concurrent requests, and a pause after every ``batch_size`` keys across all tasks."""

    parallelism: int = 10
    batch_size: int = 50
    pause_seconds: float = 0.5
    jitter_seconds: float = 0.5
    sleep: Callable[[float], Any] = time.sleep

    def __post_init__(self) -> None:
        require_at_least(1, parallelism=self.parallelism, batch_size=self.batch_size)
        require_at_least(
            0, pause_seconds=self.pause_seconds, jitter_seconds=self.jitter_seconds
        )

    def wait_after(self, attempt: int, response: LookupResponse) -> float:
        """Return the retry delay in seconds, from an integer Retry-After header or else exponential backoff."""
        retry_after = response.retry_after or ""
        if (
            response.http_status in RETRYABLE_STATUSES
            and retry_after.isascii()
            and retry_after.isdigit()
        ):
            return min(float(retry_after), MAX_REQUESTED_WAIT)
        exponent = min(attempt - 1, math.ceil(math.log2(MAX_BACKOFF)))
        return min(2.0**exponent + self.jitter_seconds * random.random(), MAX_BACKOFF)


def fetch_by_key(
    keys: DataFrame,
    lookup: Lookup,
    max_attempts: int,
    rate_limit: RateLimit = RateLimit(),
    log_path: str | None = None,
) -> DataFrame:
    """Call ``lookup`` for each of the distinct ``keys``, retrying until a terminal response or ``max_attempts``.

    Each of the ``rate_limit.parallelism`` tasks sends one request at a time, which bounds the load regardless of
    cluster size. An ``OSError`` from ``lookup`` counts as a transport failure. The log is written before it is
    returned, so reading it sends no requests. Requests are only repeated if a task fails midway and is rerun.
    """
    require_at_least(1, max_attempts=max_attempts)
    keys_between_pauses = math.ceil(rate_limit.batch_size / rate_limit.parallelism)
    keys_processed = 0

    def send_request(request: LookupRequest) -> LookupResponse:
        try:
            return lookup(request)
        except OSError:
            return LookupResponse()

    def fetch_with_retries(row: Record) -> Iterator[Record]:
        nonlocal keys_processed
        if (
            keys_processed
            and keys_processed % keys_between_pauses == 0
            and rate_limit.pause_seconds
        ):
            rate_limit.sleep(rate_limit.pause_seconds)
        keys_processed += 1
        for attempt in count(1):
            response = send_request(LookupRequest(row["cnpj"], attempt, row))
            verdict = classify_lookup_response(response)
            delay = (
                rate_limit.wait_after(attempt, response)
                if verdict == RETRY and attempt < max_attempts
                else None
            )
            yield {
                **response._asdict(),
                "attempt": attempt,
                "verdict": verdict,
                "wait_seconds": delay,
            }
            if delay is None:
                return
            rate_limit.sleep(delay)

    attempts = expand_rows(
        keys.repartition(rate_limit.parallelism, "cnpj"),
        fetch_with_retries,
        _LOG_SCHEMA,
        ["cnpj"],
    )
    return write_and_read(
        attempts, log_path or new_scratch_path(keys.sparkSession, "calls")
    )


def classify_lookup_response(response: LookupResponse) -> str:
    """Classify a response so that a task can decide whether to retry. Consistent with ``classify_response``."""
    if response.http_status == 200:
        return OK if _is_json_object(response.body) else RETRY
    verdict_by_status = {
        None: RETRY,
        404: NOT_FOUND,
        **dict.fromkeys(RETRYABLE_STATUSES, RETRY),
    }
    return verdict_by_status.get(response.http_status, FAILED)


def live_provider(
    lookup: Lookup, rate_limit: RateLimit = RateLimit(), log_folder: str | None = None
) -> Provider:
    """Create a provider that calls ``lookup``. If ``log_folder`` is set, each run's attempt log is saved there."""

    def fetch_responses(keys: DataFrame, max_attempts: int) -> DataFrame:
        log_path = log_folder and f"{log_folder}/calls-{uuid.uuid4().hex}"
        return fetch_by_key(
            keys.select("cnpj"), lookup, max_attempts, rate_limit, log_path
        )

    return fetch_responses


def filter_recorded_attempts(
    responses: DataFrame, pass_no: int, max_attempts: int
) -> DataFrame:
    """Filter a response log to attempts 1 through ``max_attempts`` of the given pass."""
    return responses.filter(
        (col("pass_no") == pass_no) & col("attempt").between(1, max_attempts)
    )


def recorded_provider(responses: DataFrame, pass_no: int) -> Provider:
    """Create a provider that reads one pass of a response log. A semi join on the keys avoids parsing unused bodies."""

    def read_responses(keys: DataFrame, max_attempts: int) -> DataFrame:
        attempts = filter_recorded_attempts(responses, pass_no, max_attempts)
        return join_salted(attempts, keys.select("cnpj"), ["cnpj"], "left_semi")

    return read_responses


def with_recorded_responses(
    keys: DataFrame, attempts: DataFrame, max_attempts: int
) -> DataFrame:
    """Attach up to ``max_attempts`` logged responses to each key, for use by :func:`replay_answer`."""
    response = struct("http_status", "body", "retry_after")
    by_attempt = [
        any_value(when(col("attempt") == n, response), True)
        for n in range(1, max_attempts + 1)
    ]
    return keys.join(
        attempts.groupBy("cnpj").agg(array(*by_attempt).alias("answers")),
        "cnpj",
        "left",
    )


def replay_answer(call: LookupRequest) -> LookupResponse:
    """Return the recorded response for a request. Use as the lookup in a dry run to avoid calling the service."""
    responses = call.row["answers"]
    return LookupResponse(**(responses and responses[call.attempt - 1] or {}))


def _is_json_object(body: str | None) -> bool:
    """Check whether ``body`` is a strict JSON object. Duplicate keys and NaN are rejected to match Spark's parsing."""

    def reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        members = dict(pairs)
        if len(members) < len(pairs):
            raise ValueError("repeated member name")
        return members

    try:
        return isinstance(
            json.loads(
                body or "", object_pairs_hook=reject_duplicate_keys, parse_constant=int
            ),
            dict,
        )
    except (ValueError, RecursionError):
        return False
