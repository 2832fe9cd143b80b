"""Download the latest archive of each feed in parallel, directly to shared storage."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from itertools import cycle
from typing import Any
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from canteiro.arguments import require_at_least
from canteiro.functions.dates import utc_timestamp_literal
from canteiro.scratch import materialize
from canteiro.sources.archives import open_archive
from canteiro.sources.filesystem import FileSystem
from canteiro.sources.task_io import Record, expand_rows, read_chunks, write_file


@dataclass(frozen=True)
class DownloadPolicy:
    """Download settings: attempts per feed, concurrency, socket timeout and maximum retry backoff.

    A transfer is aborted as soon as it exceeds ``max_bytes``. Set it to 0 for no limit.
    """

    attempts: int = 3
    parallelism: int = 8
    timeout_seconds: float = 300.0
    max_wait_seconds: float = 10.0
    max_bytes: int = 0
    sleep: Callable[[float], Any] = time.sleep

    def __post_init__(self) -> None:
        require_at_least(1, attempts=self.attempts, parallelism=self.parallelism)


def download_archives(
    feeds: DataFrame, folder: str, policy: DownloadPolicy = DownloadPolicy()
) -> DataFrame:
    """Download each ``feed_id`` from its array of mirror ``urls`` and return an archives table with one row per feed.

    Mirrors are tried round-robin until one returns a complete ZIP file. If all attempts fail, the row describes the
    last attempt and its ``error``, and the loader rejects it as a failed fetch.
    """
    folder = FileSystem(feeds.sparkSession, folder).location

    def download_with_retries(feed: Record) -> Iterator[Record]:
        result: Record = {"error": "no address"}
        for attempt, url in zip(range(policy.attempts), cycle(feed["urls"] or ())):
            if attempt:
                policy.sleep(min(2**attempt / 2, policy.max_wait_seconds))
            result = _download_archive(
                url, f"{folder}/archive-{feed['archive_id']}.zip", policy
            )
            if not result["error"]:
                break
        yield result

    run_id = lit(uuid.uuid4().hex)
    requests = feeds.withColumns(
        {
            "archive_id": xxhash64(run_id, "feed_id"),
            "landed_at": utc_timestamp_literal(),
        }
    )
    archives = expand_rows(
        requests.repartition(policy.parallelism, "feed_id"),
        download_with_retries,
        "announced_bytes bigint, path string, error string",
        keep=["archive_id", "feed_id", "landed_at"],
    )
    return materialize(archives, "downloads")


def _download_archive(url: str, path: str, policy: DownloadPolicy) -> Record:
    try:
        with urlopen(
            Request(url, headers={"User-Agent": "canteiro"}),
            timeout=policy.timeout_seconds,
        ) as response:
            content_length = response.headers.get("Content-Length", "")
            size, _ = write_file(
                path, read_chunks(response, (policy.max_bytes or math.inf) + 1)
            )
    except (OSError, HTTPException) as error:
        return {"error": repr(error)}
    result = {
        "path": path,
        "announced_bytes": int(content_length) if content_length.isdecimal() else None,
    }
    with open_archive(result) as (_, archive):
        is_complete = archive is not None and result["announced_bytes"] in (
            None,
            0,
            size,
        )
    return {**result, "error": None if is_complete else "not a whole ZIP file"}
