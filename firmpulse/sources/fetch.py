"""Fetch one document per key from a provider and persist every raw response before processing.

The caller supplies the transport: a function that takes a request row as a dictionary and returns
the response text. It handles credentials, proxies and rate limiting, so these are never written
to a table. Spark may retry a task, so requests must be idempotent.
"""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from firmpulse.sources.scratch import materialize
from firmpulse.sources.stored_tables import AppendTable
from firmpulse.sources.tables import RESPONSE_SCHEMA

Transport = Callable[[dict[str, Any]], str | bytes | None]

log = logging.getLogger(__name__)

_MAX_RESPONSES_IN_MEMORY = 200
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"

# HTTP client errors often include the request URL with its credentials, which must be redacted.
_CREDENTIAL_PATTERN = re.compile(
    r"""(
        (?:api[_-]?key|secret|password) ["']? \s* [=:] \s* ["']?
        | (?: token= | -token:\s* | token["']\s*:\s* ) ["']?   # a parameter, header or member, not the plain word
        | (?: bearer | authorization["']?:\s*["']?(?:token|basic) ) \s+
        | ://(?=[^\s/@]+@)
    )[^\s&"'@]+""",
    re.IGNORECASE | re.VERBOSE,
)


def fetch(requests: DataFrame, transport: Transport, concurrency: int) -> DataFrame:
    """Fetch one response per request. Failures are recorded in ``fetch_error`` and do not affect other requests.

    Every evaluation of the result calls the provider, from at most ``concurrency`` tasks at once.
    """

    def send_request(
        request: dict[str, Any],
    ) -> tuple[datetime, str | None, str | None]:
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        try:
            payload = transport(request)
            return (
                fetched_at,
                payload if isinstance(payload, str | None) else str(payload, "utf-8"),
                None,
            )
        except Exception as error:
            return fetched_at, None, _CREDENTIAL_PATTERN.sub(r"\1***", str(error))

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_RESPONSES_IN_MEMORY):
                rows = batch.iloc[start : start + _MAX_RESPONSES_IN_MEMORY].to_dict(
                    "records"
                )
                yield pd.DataFrame(
                    [
                        (row["kind"], row["request_key"], *send_request(row))
                        for row in rows
                    ]
                )

    responses = requests.repartition(concurrency, "kind", "request_key").mapInPandas(
        fetch_partition,
        "kind string, request_key string, fetched_at timestamp_ntz, payload string, fetch_error string",
    )
    return responses.withColumn(
        "response_id", xxhash64("kind", "request_key", "fetched_at")
    )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at the in-memory response limit, since requests can be as large as responses."""
    original_size = spark.conf.get(_ARROW_BATCH_SIZE_CONF)
    spark.conf.set(
        _ARROW_BATCH_SIZE_CONF,
        (
            original_size
            if 0 < int(original_size) < _MAX_RESPONSES_IN_MEMORY
            else _MAX_RESPONSES_IN_MEMORY
        ),
    )
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_SIZE_CONF, original_size)


class ResponseStore:
    """Append-only store for the raw responses of all fetch runs, partitioned by ``run_id``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"kind string, {RESPONSE_SCHEMA}, run_id string"
        self._table = AppendTable(
            spark, path, schema, key=["kind", "request_key"], partition="run_id"
        )

    def read(self, kind: str | None = None) -> DataFrame:
        responses = self._table.read()
        return responses.where(col("kind") == kind) if kind else responses

    def fetch_missing(
        self,
        requests: DataFrame,
        transport: Transport,
        run_id: str,
        concurrency: int = 1,
        instalments: int = 10,
        stop_after: int | None = None,
    ) -> None:
        """Fetch the requests that have no stored response for this run.

        Requests must be unique by ``kind`` and ``request_key``. Responses are written in ``instalments``
        batches, so an interruption loses at most one batch and calling again with the same ``run_id``
        resumes the run. ``stop_after`` limits the number of batches, for example to stay within a daily quota.
        """
        batch_id_col = pmod(xxhash64("kind", "request_key"), lit(instalments))
        pending = materialize(self._table.without_stored(requests, [run_id]))
        for batch_id in range(instalments)[:stop_after]:
            responses = fetch(
                pending.where(batch_id_col == batch_id), transport, concurrency
            )
            with _limit_arrow_batch_size(requests.sparkSession):
                self._table.append(responses.withColumn("run_id", lit(run_id)))
            log.info(
                "Run %s stored instalment %d of %d", run_id, batch_id + 1, instalments
            )
