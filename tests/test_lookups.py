"""Test lookup service requests. All services are faked, so no network connection is opened."""

import io
import pickle
from collections import Counter
from http.client import HTTPConnection

import pytest
from pyspark import TaskContext

from canteiro.operators.lookups import resolve_attempts, classify_attempts
from canteiro.sources.fetch import (
    LookupResponse,
    LookupRequest,
    RateLimit,
    fetch_by_key,
    classify_lookup_response,
)
from canteiro.sources.http_lookup import HttpLookup
from tests.support import assert_rows, collect_rows


def test_retries_stop_on_terminal_response_and_log_reads_do_not_refetch(
    spark, tmp_path
):
    responses_by_key = {
        "found": [
            LookupResponse(429, None, "7"),
            TimeoutError(),
            LookupResponse(200, "{}"),
            LookupResponse(404),
        ],
        "gone": [LookupResponse(404)],
        "refused": [LookupResponse(501)],
        "garbled": [LookupResponse(200, "[]", "9")] * 9,
    }

    def record_event(event):
        with open(tmp_path / "events", "a") as events_file:
            print(event, file=events_file)

    def lookup(request):
        record_event(request.cnpj)
        response = responses_by_key[request.cnpj][request.attempt - 1]
        if isinstance(response, Exception):
            raise response
        return response

    keys_df = spark.createDataFrame([(key,) for key in responses_by_key], ["cnpj"])
    attempts_df = fetch_by_key(
        keys_df, lookup, 4, RateLimit(jitter_seconds=0, sleep=record_event)
    )
    waits = {
        "found": [7.0, 2.0, None],
        "gone": [None],
        "refused": [None],
        "garbled": [1.0, 2.0, 4.0, None],
    }
    expected = [
        (key, attempt, wait)
        for key in waits
        for attempt, wait in enumerate(waits[key], 1)
    ]
    assert_rows(attempts_df.select("cnpj", "attempt", "wait_seconds"), expected)
    outcomes = {
        "found": "ok",
        "gone": "nao_encontrado",
        "refused": "erro",
        "garbled": "erro",
    }
    assert_rows(
        resolve_attempts(attempts_df, 4).select("cnpj", "status_consulta"),
        outcomes.items(),
    )
    expected_events = [key for key, _, _ in expected] + [
        str(wait) for _, _, wait in expected if wait
    ]
    assert Counter((tmp_path / "events").read_text().split()) == Counter(
        expected_events
    )


def test_rate_limit_caps_parallelism_and_pauses_between_batches(spark, tmp_path):
    def lookup(_request):
        return LookupResponse(404, str(TaskContext.get().partitionId()))

    def record_sleep(seconds):
        with open(tmp_path / "pauses", "a") as pauses_file:
            print(seconds, file=pauses_file)

    keys_df = spark.range(0, 100, 1, 20).selectExpr("string(id) AS cnpj")
    attempts_df = fetch_by_key(
        keys_df,
        lookup,
        1,
        RateLimit(parallelism=2, batch_size=20, pause_seconds=0.25, sleep=record_sleep),
    )
    requests_per_task = dict(collect_rows(attempts_df.groupBy("body").count()))
    assert len(requests_per_task) == 2
    assert (tmp_path / "pauses").read_text().split() == ["0.25"] * sum(
        (n - 1) // 10 for n in requests_per_task.values()
    )


@pytest.mark.parametrize(
    "attempt, answer, shortest, longest",
    [
        (1, LookupResponse(429, None, "0"), 0, 0),
        (1, LookupResponse(503, None, "9" * 400), 60, 60),
        (3, LookupResponse(429, None, "1.5"), 4, 4.5),
        (3, LookupResponse(429, None, "²"), 4, 4.5),
        (2, LookupResponse(200, "", "9"), 2, 2.5),
        (5000, LookupResponse(), 30, 30),
    ],
)
def test_retry_delay_is_within_bounds(attempt, answer, shortest, longest):
    assert shortest <= RateLimit().wait_after(attempt, answer) <= longest


def test_python_and_spark_response_classifiers_agree(spark):
    bodies = [
        "{}",
        " {}\n",
        "{} x",
        "[]",
        '{"a": NaN}',
        '{"a": 1, "a": 2}',
        '{"a": "\t"}',
        "\ufeff{}",
        "\f{}",
        "",
        None,
    ]
    responses = [
        (status, body)
        for status in (None, 200, 204, 301, 403, 404, 429, 500, 501, 504)
        for body in bodies
    ]
    classified_df = classify_attempts(
        spark.createDataFrame(responses, "http_status int, body string")
    ).drop("payload")
    assert_rows(
        classified_df,
        [
            (*response, classify_lookup_response(LookupResponse(*response)))
            for response in responses
        ],
    )


def test_rejects_settings_below_one(spark):
    keys_df = spark.range(0)
    invalid_calls = [
        lambda: RateLimit(parallelism=0),
        lambda: fetch_by_key(keys_df, print, 0),
        lambda: resolve_attempts(keys_df, 0),
    ]
    for invalid_call in invalid_calls:
        with pytest.raises(ValueError, match="at least 1"):
            invalid_call()


class ScriptedSocket:
    """Fake socket that records requests and replays canned responses."""

    def __init__(self, replies):
        self.replies = list(replies)
        self.requests = []
        self.timeouts = []

    def settimeout(self, seconds):
        self.timeouts.append(seconds)

    def sendall(self, request):
        self.requests.append(request.split(b"\r\n")[0].decode())
        if isinstance(self.replies[0], Exception):
            raise self.replies.pop(0)

    def makefile(self, _mode):
        return io.BytesIO(self.replies.pop(0))

    def close(self):
        pass


@pytest.fixture
def scripted(monkeypatch):
    def install_socket(*replies):
        socket = ScriptedSocket(replies)

        def connect(connection):
            socket.settimeout(connection.timeout)
            connection.sock = socket

        monkeypatch.setattr(HTTPConnection, "connect", connect)
        return socket

    return install_socket


def test_redirects_are_same_host_only_and_bounded(scripted):
    def build_redirect(location):
        return f"HTTP/1.1 308 Moved\r\nLocation: {location}\r\nContent-Length: 0\r\n\r\n".encode()

    not_found_reply = b"HTTP/1.1 404 Not found\r\nContent-Length: 0\r\n\r\n"
    socket = scripted(
        build_redirect("/v2/1"),
        not_found_reply,
        build_redirect("http://other.invalid/1"),
        *[build_redirect("/ring")] * 6,
    )
    lookup = HttpLookup("http://lookup.invalid/v1/{cnpj}")
    assert [lookup(LookupRequest("1", 1, {})).http_status for _ in range(3)] == [
        404,
        308,
        None,
    ]
    assert socket.requests[:3] == [
        f"GET /{version}/1 HTTP/1.1" for version in ("v1", "v2", "v1")
    ]


def test_https_redirect_is_followed_and_updates_url_template(scripted, monkeypatch):
    monkeypatch.setattr(
        "ssl.SSLContext.wrap_socket", lambda context, socket, **kwargs: socket
    )
    https_redirect = b"HTTP/1.1 301 Moved\r\nLocation: https://lookup.invalid/1\r\nContent-Length: 0\r\n\r\n"
    scripted(https_redirect, b"HTTP/1.1 404 Not found\r\nContent-Length: 0\r\n\r\n")
    lookup = HttpLookup("http://lookup.invalid/{cnpj}")
    assert lookup(
        LookupRequest("1", 1, {})
    ).http_status == 404 and lookup.url_template.startswith("https:")


def test_http_lookup_reuses_connection_and_reconnects_after_failure(scripted):
    ok_reply = 'HTTP/1.1 200 OK\r\nContent-Length: 11\r\n\r\n{"a": "ç"}'.encode()
    throttled_reply = (
        b"HTTP/1.1 429 Slow down\r\nretry-after: 3\r\nContent-Length: 0\r\n\r\n"
    )
    socket = scripted(
        ok_reply,
        throttled_reply,
        ConnectionResetError(),
        ok_reply,
        TimeoutError(),
        ok_reply[:-3],
        ok_reply,
    )
    lookup = HttpLookup(
        "http://lookup.invalid/v1/{cnpj}?full=1", connect_timeout=2, read_timeout=9
    )
    responses = [lookup(LookupRequest("1/2", 1, {})) for _ in range(6)]
    expected_ok = LookupResponse(200, '{"a": "ç"}')
    assert responses == [
        expected_ok,
        LookupResponse(429, "", "3"),
        expected_ok,
        LookupResponse(),
        LookupResponse(),
        expected_ok,
    ]
    assert socket.requests == ["GET /v1/1%2F2?full=1 HTTP/1.1"] * 7
    assert socket.timeouts == [2, 9] * 4
    assert pickle.loads(pickle.dumps(lookup)) == lookup
