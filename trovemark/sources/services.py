"""HTTP requests with retries, run inside Spark tasks. Each attempt is returned as a row."""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSE_SCHEMA = "attempt int, status_code int, body string, elapsed_ms int"

Response = tuple[int | None, str | None, int]


def http_get(url: str, timeout_s: float) -> tuple[int, str]:
    """Send a GET request and return its status code and body, even for an HTTP error status."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_s)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class ServiceClient:
    """HTTP client for the price and exchange rate services, with retry and timeout settings.

    ``price_url`` contains an ``{item}`` placeholder, and both rate URLs contain ``{currency}``.
    ``connections`` limits the number of concurrent requests across the cluster.
    """

    price_url: str
    rate_today_url: str
    rate_last_url: str
    tries: int = 3
    timeout_s: float = 10.0
    first_pause_s: float = 1.0
    connections: int = 8
    get: Callable[[str, float], tuple[int, str]] = http_get

    @classmethod
    def from_session(cls, spark: SparkSession) -> ServiceClient:
        """Read the addresses from the ``spark.trovemark.*`` settings."""
        return cls(
            price_url=spark.conf.get("spark.trovemark.priceUrl"),
            rate_today_url=spark.conf.get("spark.trovemark.rateTodayUrl"),
            rate_last_url=spark.conf.get("spark.trovemark.rateLastUrl"),
            connections=int(
                spark.conf.get("spark.trovemark.connections", str(cls.connections))
            ),
        )

    def attempts(self) -> Iterator[int]:
        """Yield attempt numbers starting at 1, with exponential backoff before each retry."""
        yield 1
        for retry in range(self.tries - 1):
            time.sleep(self.first_pause_s * 2**retry)
            yield retry + 2

    def ask(self, url: str) -> Response:
        """Send one request and return its status code, body and elapsed milliseconds.

        The status code and body are ``None`` if no response is received.
        """
        start_time = time.monotonic()
        try:
            status, body = self.get(url, self.timeout_s)
        except (OSError, HTTPException):
            status = body = None
        return status, body, round((time.monotonic() - start_time) * 1000)


def _response_has_value(response: Response, *path: str | int) -> bool:
    """Check for a 200 response with a truthy JSON value at ``path``, which needs no retry."""
    status, body, _ = response
    if status != HTTPStatus.OK:
        return False
    try:
        value = json.loads(body)
        for key in path:
            value = value[key]
    except (ValueError, LookupError, TypeError):
        return False
    return bool(value)


def _request_price_with_retries(
    services: ServiceClient, item_id: str, encoded_name: str
) -> Iterator[tuple]:
    for attempt in services.attempts():
        response = services.ask(services.price_url.format(item=encoded_name))
        yield item_id, attempt, *response
        if _response_has_value(response, "success") and _response_has_value(
            response, "lowest_price"
        ):
            return


def _request_rate_with_retries(
    services: ServiceClient, currency: str
) -> Iterator[tuple]:
    endpoints = {"today": services.rate_today_url, "last": services.rate_last_url}
    for attempt in services.attempts():
        for endpoint, url in endpoints.items():
            response = services.ask(url.format(currency=currency.lower()))
            yield currency, endpoint, attempt, *response
            if _response_has_value(response, "rates", 0, "mid"):
                return
            if response[0] != HTTPStatus.NOT_FOUND:
                break


def _fetch_responses(
    requests_df: DataFrame,
    services: ServiceClient,
    request_fn: Callable[..., Iterator[tuple]],
    schema: str,
) -> DataFrame:
    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                row
                for args in batch.itertuples(index=False)
                for row in request_fn(services, *args)
            ]
            yield pd.DataFrame(rows, dtype=object)

    return requests_df.repartition(
        services.connections, *requests_df.columns
    ).mapInPandas(fetch_partition, schema)


def fetch_prices(items: DataFrame, services: ServiceClient) -> DataFrame:
    """Fetch the price of each ``item_id`` by its ``encoded_name``, retrying if none is returned."""
    requests_df = items.select("item_id", "encoded_name")
    return _fetch_responses(
        requests_df,
        services,
        _request_price_with_retries,
        f"item_id string, {_RESPONSE_SCHEMA}",
    )


def fetch_rates(currencies: DataFrame, services: ServiceClient) -> DataFrame:
    """Fetch today's rate for each ``currency``, or the last published rate if today has none."""
    requests_df = currencies.select("currency")
    return _fetch_responses(
        requests_df,
        services,
        _request_rate_with_retries,
        f"currency string, endpoint string, {_RESPONSE_SCHEMA}",
    )
