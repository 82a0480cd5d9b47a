"""Fetch planned source requests on the executors, with retries and backoff.

The request plan (one row per city and window, from ``request_plan``) is spread
over ``concurrency`` partitions; each task fetches its requests one after the
other, so ``concurrency`` bounds the number of requests in flight against the
source.  Every attempt becomes one row in the same shape as the stored
``fetch_attempts`` table, so ``fetch_outcomes``, ``payload_check`` and
``payload_flatten`` resolve live fetches exactly as they resolve recorded ones.
Store the attempts once (for example as Parquet) before validating: every
action on an unstored result would fetch again.

A request is retried after an error (including HTTP 4xx), a timeout, a body
that is not a JSON object or has no ``daily`` member; it stops at the first
usable response or after ``max_attempts``, waiting ``backoff * 2**(k-1)``
seconds after failed attempt ``k``.  The transport and the sleep are
parameters, so tests run without a network.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.spec import BACKOFF_SECONDS, MAX_ATTEMPTS

ATTEMPT_SCHEMA = ("attempt_id bigint, request_id bigint, city_id string, window_start date, "
                  "window_end date, attempt int, requested_at timestamp, http_status int, "
                  "error string, body string")

# A transport takes (url, timeout seconds) and returns (HTTP status, body text),
# raising on connection errors and timeouts.
Transport = Callable[[str, float], tuple[int, str]]

USER_AGENT = "dayledger/0.1"


def http_transport(url: str, timeout: float) -> tuple[int, str]:
    """Fetch ``url`` over HTTP; HTTP errors come back as their status and body."""
    request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace")


def _usable_body(body: str | None) -> bool:
    try:
        payload = json.loads(body) if body is not None else None
    except ValueError:
        return False
    return isinstance(payload, dict) and "daily" in payload


def fetch_one(url: str, transport: Transport, max_attempts: int, backoff: float,
              timeout: float, sleep: Callable[[float], None]) -> list[tuple]:
    """All attempts of one request: (attempt, requested_at, status, error, body)."""
    out = []
    for attempt in range(1, max_attempts + 1):
        requested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        status, error, body = None, None, None
        try:
            status, body = transport(url, timeout)
            if status != 200:
                error = f"HTTP Error {status}"
        except Exception as exc:
            error = str(exc) or type(exc).__name__
        out.append((attempt, requested_at, status, error, body))
        if error is None and _usable_body(body):
            break
        if attempt < max_attempts:
            sleep(backoff * 2 ** (attempt - 1))
    return out


def _fetch_partition(transport: Transport, max_attempts: int, backoff: float, timeout: float,
                     sleep: Callable[[float], None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                for attempt, at, status, error, body in fetch_one(
                        r.url, transport, max_attempts, backoff, timeout, sleep):
                    rows.append({
                        "attempt_id": int(r.request_id) * 16 + attempt,
                        "request_id": int(r.request_id), "city_id": r.city_id,
                        "window_start": r.start_date, "window_end": r.end_date,
                        "attempt": attempt, "requested_at": at, "http_status": status,
                        "error": error, "body": body,
                    })
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in ATTEMPT_SCHEMA.split(", ")])
            out["http_status"] = out["http_status"].astype("Int32")
            yield out
    return run


def fetch_requests(plan: DataFrame, transport: Transport = http_transport,
                   concurrency: int = 8, max_attempts: int = MAX_ATTEMPTS,
                   backoff: float = BACKOFF_SECONDS, timeout: float = 30.0,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every request of ``plan`` (city_id, start_date, end_date, url).

    Returns one row per attempt in the ``fetch_attempts`` shape; request ids are
    a stable hash of city and window, so a re-fetch of the same plan lines up.
    """
    # Ship the fetch functions by value: executors need not have this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keyed = plan.select(
        # Below 2**58, so attempt ids (request id * 16 + attempt) fit in a long.
        F.pmod(F.xxhash64("city_id", "start_date", "end_date"), F.lit(2 ** 58)).alias("request_id"),
        "city_id", "start_date", "end_date", "url")
    return keyed.repartition(concurrency).mapInPandas(
        _fetch_partition(transport, max_attempts, backoff, timeout, sleep), ATTEMPT_SCHEMA)
