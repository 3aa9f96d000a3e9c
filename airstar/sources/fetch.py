"""Downloading manifest URLs on the executors, with bounded retries.

Executors run Python here: each task fetches its URLs one after the other and
hands every result on at once, so a task holds one body at a time and the number
of running tasks bounds the number of concurrent requests.  A transport error, 429
or a 5xx status is retried up to ``max_attempts`` times; the delay starts at
``base_delay`` seconds and doubles, and the timeout grows by ``timeout_step`` each
attempt.  A body that can't be decoded is final: asking again would bring the same.
Every URL gets exactly one result row.

Fetching is a side effect, so results are written once and read back; reading them
again downloads nothing.
"""

from __future__ import annotations

import gzip
import math
import time
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "url string, status int, attempts int, error string, content string"
RESULT_FIELDS = pa.schema([("url", pa.string()), ("status", pa.int32()), ("attempts", pa.int32()),
                           ("error", pa.string()), ("content", pa.string())])
URLS_PER_TASK = 1000   # what a lost executor has to download again at most, per task


@dataclass(frozen=True)
class RetryPolicy:
    max_attempts: int = 5
    base_delay: float = 10.0
    timeout: float = 60.0
    timeout_step: float = 30.0


def open_url(url: str, timeout: float) -> tuple[int, bytes]:
    """Default transport: ``file://`` paths and HTTP(S); returns (status, body)."""
    if url.startswith("file://"):
        try:
            with open(url[len("file://"):], "rb") as fh:
                return 200, fh.read()
        except FileNotFoundError:
            return 404, b""
    req = urllib.request.Request(url, headers={"User-Agent": "airstar-fetch"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, b""


def retryable(status: int) -> bool:
    """Whether a later request may be answered differently."""
    return status == 429 or 500 <= status <= 599


def decode(url: str, body: bytes | None) -> str:
    """Text of a download; '.gz' files are decompressed first.  Raises ``ValueError`` if it is none."""
    if body is None:
        raise ValueError("no body")
    if url.endswith(".gz"):
        if not body:
            raise ValueError("empty gzip file")
        try:
            body = gzip.decompress(body)
        except (OSError, EOFError, zlib.error) as err:
            raise ValueError(f"broken gzip file: {err}") from err
    return body.decode("utf-8")


def fetch_one(url: str, policy: RetryPolicy,
              transport: Callable[[str, float], tuple[int, bytes]],
              sleep: Callable[[float], None] = time.sleep) -> dict:
    """Fetch one URL with retries; always returns one result record."""
    for attempt in range(1, policy.max_attempts + 1):
        status = error = content = None
        try:
            status, body = transport(url, policy.timeout + policy.timeout_step * (attempt - 1))
        except Exception as err:  # transport failure: retried like a 5xx
            error = f"{type(err).__name__}: {err}"
        if status is not None and not retryable(status):
            if status == 200:
                try:
                    content = decode(url, body)
                except ValueError as err:
                    error = str(err)
            break
        if attempt < policy.max_attempts:
            sleep(policy.base_delay * 2 ** (attempt - 1))
    return {"url": url, "status": status, "attempts": attempt, "error": error, "content": content}


def _each_row(fetch: Callable[[dict], dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist([fetch(batch.slice(i, 1).to_pylist()[0])], RESULT_FIELDS)
    return run


def _stored(results: DataFrame, path: str) -> DataFrame:
    results.write.parquet(path)
    return results.sparkSession.read.schema(RESULT_SCHEMA).parquet(path)


def fetch_files(manifest: DataFrame, path: str, policy: RetryPolicy = RetryPolicy(),
                transport: Callable[[str, float], tuple[int, bytes]] = open_url) -> DataFrame:
    """(url, status, attempts, error, content) of every distinct manifest URL, stored at ``path``."""
    urls = manifest.select("url").distinct()
    tasks = max(manifest.sparkSession.sparkContext.defaultParallelism, math.ceil(urls.count() / URLS_PER_TASK))
    return _stored(urls.repartition(tasks, "url").mapInArrow(
        _each_row(lambda row: fetch_one(row["url"], policy, transport)), RESULT_SCHEMA), path)


def recorded_answers(statuses: list[int | None] | None, body: bytes | None) -> Callable[[str, float], tuple[int, bytes]]:
    """A transport that gives the recorded answers in turn and then repeats the last one.

    A null status is a failure of the transport; without answers it is always 404.
    """
    left = list(statuses or [404])

    def transport(url: str, timeout: float) -> tuple[int, bytes]:
        status = left.pop(0) if len(left) > 1 else left[0]
        if status is None:
            raise OSError("no answer")
        return status, body
    return transport


def fetch_from_mirror(manifest: DataFrame, mirror: DataFrame, path: str,
                      policy: RetryPolicy = RetryPolicy(base_delay=0)) -> DataFrame:
    """Like ``fetch_files``, but from a table (url, answers, body) of what a mirror answers.

    URLs that the mirror lacks are answered with 404.
    """
    answers = mirror.select("url", F.transform("answers", lambda x: x["status"]).alias("statuses"), "body")
    return _stored(manifest.select("url").distinct().join(answers, "url", "left").mapInArrow(
        _each_row(lambda row: fetch_one(row["url"], policy, recorded_answers(row["statuses"], row["body"]))),
        RESULT_SCHEMA), path)
