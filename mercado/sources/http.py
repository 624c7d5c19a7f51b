"""Extract step of the feed jobs: fetch endpoints that each return a JSON array.

The requests are a DataFrame of ``(payload_id, endpoint, url)``; the fetch
runs in ``mapInPandas`` tasks, so many endpoints (or many pages of one) are
fetched in parallel across executors, each task with its own connections.
Every response is kept as delivered, with its HTTP status and content type,
in the shape of the saved-responses table; decoding, validation and
quarantine happen afterwards in :mod:`mercado.sources.payloads`, so a bad
response is recorded rather than lost.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import urllib.error
import urllib.request
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from mercado import schemas

DEFAULT_TIMEOUT = 30.0
# Responses leave a task once their bodies hold so many bytes.
BYTES_AT_ONCE = 16 << 20

# Bodies leave the task as bytes, so that none is lost to decoding.
_AS_BYTES = ", ".join(f"{f.name} {'binary' if f.name == 'body' else f.dataType.simpleString()}" for f in schemas.FEED_PAYLOADS.fields)


def _body(response) -> bytes | None:
    """The bytes that came, also of a response that was cut off; None when there were none."""
    try:
        return response.read() or None
    except http.client.IncompleteRead as error:
        return error.partial or None


def _fetch_one(opener: urllib.request.OpenerDirector, url: str | None, timeout: float) -> tuple[int, str | None, bytes | None]:
    try:
        try:
            response = opener.open(url or "", timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            return getattr(response, "status", None) or 200, response.headers.get("Content-Type"), _body(response)
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError):
        # No response at all: status 0, no body.  The decoder quarantines it.
        return 0, None, None


def fetch_endpoints(
    requests: DataFrame, timeout: float = DEFAULT_TIMEOUT, handlers: Sequence[type[urllib.request.BaseHandler]] = ()
) -> DataFrame:
    """Fetch every request's URL; one row per request, shaped as ``feed_payloads``.

    ``handlers`` are added to the ones that urllib opens URLs with.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opener = urllib.request.build_opener(*handlers)
        columns = [f.name for f in schemas.FEED_PAYLOADS.fields]
        for batch in batches:
            rows, size = [], 0
            for payload_id, endpoint, url in zip(batch["payload_id"], batch["endpoint"], batch["url"]):
                fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, content_type, body = _fetch_one(opener, url, timeout)
                rows.append((payload_id, endpoint, fetched_at, status, content_type, body))
                size += len(body or b"")
                if size >= BYTES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    fetched = requests.select("payload_id", "endpoint", "url").mapInPandas(fetch, _AS_BYTES)
    return fetched.withColumn("body", F.col("body").cast("string"))


class EndpointSource(DataSource):
    """Endpoints as a table that Spark reads: ``spark.read.format("endpoints")``.

    The option ``urls`` is a JSON object of endpoint names and their URLs.  Every URL is a
    partition of its own, whose response leaves the task as soon as it is there.
    """

    @classmethod
    def name(cls) -> str:
        return "endpoints"

    def schema(self) -> str:
        return _AS_BYTES

    def reader(self, schema: StructType) -> DataSourceReader:
        return _EndpointReader(json.loads(self.options["urls"]), float(self.options.get("timeout", DEFAULT_TIMEOUT)))


class _EndpointReader(DataSourceReader):
    def __init__(self, urls: dict[str, str], timeout: float) -> None:
        self.urls, self.timeout = urls, timeout

    def partitions(self) -> list[InputPartition]:
        return [InputPartition((i, name, url)) for i, (name, url) in enumerate(sorted(self.urls.items()), 1)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        payload_id, endpoint, url = partition.value
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield payload_id, endpoint, fetched_at, *_fetch_one(urllib.request.build_opener(), url, self.timeout)


def read_endpoints(spark: SparkSession, urls: dict[str, str], timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """One response per endpoint, errors with their status, shaped as ``feed_payloads``."""
    spark.dataSource.register(EndpointSource)
    fetched = spark.read.format("endpoints").options(urls=json.dumps(urls), timeout=timeout).load()
    return fetched.withColumn("body", F.col("body").cast("string"))


def endpoint_requests(spark: SparkSession, endpoints: dict[str, str], first_id: int = 1) -> DataFrame:
    """A request table for a mapping of endpoint name to URL."""
    rows = [(first_id + i, name, url) for i, (name, url) in enumerate(sorted(endpoints.items()))]
    return spark.createDataFrame(rows, "payload_id bigint, endpoint string, url string")
