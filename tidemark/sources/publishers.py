"""Transports that turn a DataFrame of requests into a DataFrame of responses.

Recorded transports join requests with previously recorded responses, for replays, backfills and tests.
Live transports call the publishers from the executors.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.sql import exprs, over
from tidemark.joins import skew_join
from tidemark.schemas import API_RESPONSES_SCHEMA, FILE_RESPONSES_SCHEMA
from tidemark.session import materialize, materialize_as_table, new_scratch_dir
from tidemark.sources.store import Table
from tidemark.sources.tables import read_table

MAX_ATTEMPTS = 5
MAX_IN_FLIGHT = 5
QUOTA_MESSAGE = "daily threshold"

# The request parameter in which each publisher expects its API key.
API_KEY_PARAMETERS = {"bls": "registrationkey", "fred": "api_key", "bea": "UserID"}


class ApiTransport(Protocol):
    """Interface for sending requests to the JSON API publishers."""

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Send rendered requests and return one `API_RESPONSES_SCHEMA` row per attempt. Rereading doesn't resend them."""


class FileTransport(Protocol):
    """Interface for downloading from the file publisher."""

    def download(
        self, requests_df: DataFrame, checkpoint_dir: str | None = None
    ) -> DataFrame:
        """Return the validator and last `FILE_RESPONSES_SCHEMA` row for each `url` and `validator` (an ETag, or empty).

        `checkpoint_dir` tracks the progress of this run. Responses already saved there aren't requested again.
        """


@dataclass(frozen=True)
class RecordedApiTransport:
    """Replays all recorded responses for each request's entry, across all runs."""

    replies: DataFrame

    def send(self, requests_df: DataFrame) -> DataFrame:
        return skew_join(
            self.replies, requests_df.select("entry_id"), "entry_id", "left_semi"
        )


@dataclass(frozen=True)
class RecordedFileTransport:
    """Replays the last recorded response for each request's URL."""

    replies: DataFrame

    def download(
        self, requests_df: DataFrame, checkpoint_dir: str | None = None
    ) -> DataFrame:
        recency_expr = (
            f"row_number() {over(['url'], 'attempt DESC, response_id DESC')} AS recency"
        )
        latest_df = (
            self.replies.selectExpr("*", recency_expr)
            .where("recency = 1")
            .drop("recency")
        )
        return latest_df.join(requests_df, "url")


def load_recorded_transports(
    spark: SparkSession, data_dir: str
) -> tuple[RecordedApiTransport, RecordedFileTransport]:
    """Create transports that replay the responses recorded in `data_dir`."""
    api_responses_df, file_responses_df = (
        read_table(spark, data_dir, name)
        for name in ("api_responses", "file_responses")
    )
    return RecordedApiTransport(api_responses_df), RecordedFileTransport(
        file_responses_df
    )


class HttpResponse(NamedTuple):
    """The result of one HTTP request. All fields are None if the connection failed."""

    http_status: int | None = None
    content_type: str | None = None
    etag: str | None = None
    content: bytes | None = None


def send_http_request(
    url: str, headers: dict[str, str], body: bytes | None, timeout: float
) -> HttpResponse:
    """Send a GET, or a POST if there is a body. Exceptions are suppressed, since they may expose an API key in the URL."""
    if not url.lower().startswith(("http://", "https://")):
        return HttpResponse()
    try:
        try:
            response = urlopen(
                Request(url, body, {"User-Agent": "tidemark", **headers}),
                timeout=timeout,
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            return HttpResponse(
                response.status,
                response.headers["Content-Type"],
                response.headers["ETag"],
                response.read(),
            )
    except (OSError, HTTPException, ValueError):
        return HttpResponse()


@dataclass(frozen=True)
class RetryingClient:
    """An HTTP client that pauses before each request and retries with exponential backoff. Durations are in seconds."""

    timeout: float = 30
    pause: float = 1
    first_wait: float = 4
    longest_wait: float = 70
    call: Callable[[str, dict[str, str], bytes | None, float], HttpResponse] = (
        send_http_request
    )
    sleep: Callable[[float], None] = time.sleep

    def attempts(
        self, url: str, headers: dict[str, str], body: bytes | None = None
    ) -> Iterator[dict]:
        delay = self.pause
        for attempt in range(1, MAX_ATTEMPTS + 1):
            self.sleep(delay)
            response = self.call(url, headers, body, self.timeout)
            yield {
                **response._asdict(),
                "attempt": attempt,
                "fetched_at": datetime.now(timezone.utc),
            }
            if (
                response.http_status is not None
                and response.http_status != 429
                and response.http_status < 500
            ):
                return
            delay = min(self.first_wait * 2 ** (attempt - 1), self.longest_wait)


def _execute_requests(
    requests_df: DataFrame,
    handler: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply `handler` to each partition's requests. Materialize the result, or every action will resend them."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for response in handler(
            request for batch in batches for request in batch.to_pylist()
        ):
            yield pa.RecordBatch.from_pylist([response], arrow_schema)

    return requests_df.mapInArrow(process_partition, schema)


def _random_response_id_base() -> int:
    """Return a random base for a run's response ids, so that responses from different runs don't look like duplicates."""
    return uuid.uuid4().int % (1 << 62)


@dataclass(frozen=True)
class LiveApiTransport:
    """Calls the JSON API publishers, with at most `in_flight` concurrent requests per publisher.

    API keys are added just before sending and redacted from responses, so they are never written to a table.
    """

    api_keys: Mapping[str, str] = field(repr=False)
    client: RetryingClient = RetryingClient()
    in_flight: int = MAX_IN_FLIGHT

    def send(self, requests_df: DataFrame) -> DataFrame:
        serial_expr = (
            f"{_random_response_id_base()}L + entry_id * {MAX_ATTEMPTS} AS serial"
        )
        partitioned_df = requests_df.selectExpr(
            "entry_id", "source", "run_date", "url", "body", serial_expr
        ).repartition(
            4 * self.in_flight * len(API_KEY_PARAMETERS),
            *exprs("source", f"pmod(hash(entry_id), {self.in_flight})"),
        )
        return materialize_as_table(
            _execute_requests(partitioned_df, self._converse, API_RESPONSES_SCHEMA)
        )

    def _converse(self, requests: Iterator[dict]) -> Iterator[dict]:
        # If a publisher has no API key or its quota is exhausted, skip the call and return a cached error response.
        unauthorized = {
            "http_status": 401,
            "attempt": 1,
            "fetched_at": datetime.now(timezone.utc),
            "body": None,
        }
        cached_errors = {
            source: unauthorized
            for source in API_KEY_PARAMETERS
            if not self.api_keys.get(source)
        }
        for request in requests:
            source = request["source"]
            for response in (
                [cached_errors[source]]
                if source in cached_errors
                else self._attempts(request)
            ):
                if source == "bls" and _is_quota_exceeded(response["body"] or ""):
                    cached_errors[source] = {**response, "attempt": 1}
                yield {
                    **request,
                    **response,
                    "response_id": request["serial"] + response["attempt"],
                }

    def _attempts(self, request: dict) -> Iterator[dict]:
        api_key = self.api_keys[request["source"]]
        auth_params = {API_KEY_PARAMETERS[request["source"]]: api_key}
        if request["body"] is None:
            responses = self.client.attempts(
                f"{request['url']}&{urlencode(auth_params)}", {}
            )
        else:
            body = json.dumps({**json.loads(request["body"]), **auth_params}).encode()
            responses = self.client.attempts(
                request["url"], {"Content-Type": "application/json"}, body
            )
        for response in responses:
            content = response.pop("content")
            redacted_body = (
                None
                if content is None
                else content.decode("utf-8", "replace").replace(api_key, "[key]")
            )
            yield {**response, "body": redacted_body}


def _is_quota_exceeded(body: str) -> bool:
    return QUOTA_MESSAGE in body and "REQUEST_SUCCEEDED" not in body


@dataclass(frozen=True)
class LiveFileTransport:
    """Downloads files over `lanes` concurrent connections. The defaults respect the file publisher's rate limits.

    Responses are checkpointed after about `slice_size` downloads per connection, so a failed task or interrupted run
    repeats at most one batch.
    """

    client: RetryingClient = RetryingClient(timeout=60, pause=10, first_wait=8)
    lanes: int = 1
    slice_size: int = 25

    def download(
        self, requests_df: DataFrame, checkpoint_dir: str | None = None
    ) -> DataFrame:
        spark = requests_df.sparkSession
        schema = f"{FILE_RESPONSES_SCHEMA}, validator string"
        join_keys = ["url", "validator"]
        response_table = Table(
            spark, checkpoint_dir or new_scratch_dir(spark, "replies"), schema
        )
        with_id_df = requests_df.selectExpr(
            *join_keys,
            f"xxhash64(url, validator, {_random_response_id_base()}L) AS response_id",
        )
        pending_df = materialize(
            with_id_df.join(response_table.read(), join_keys, "left_anti")
        )
        num_batches = math.ceil(pending_df.count() / (self.lanes * self.slice_size))
        for batch_index in range(num_batches):
            batch_df = pending_df.where(
                f"pmod(xxhash64(url), {num_batches}) = {batch_index}"
            )
            response_table.append(
                _execute_requests(
                    batch_df.repartition(self.lanes, "url"), self._converse, schema
                )
            )
        return response_table.read().join(requests_df, join_keys, "left_semi")

    def _converse(self, requests: Iterator[dict]) -> Iterator[dict]:
        for request in requests:
            headers = (
                {"If-None-Match": request["validator"]} if request["validator"] else {}
            )
            *_, response = self.client.attempts(request["url"], headers)
            if response["http_status"] == 304:
                response["etag"] = request["validator"]
            yield {**request, **response}
