"""Authenticate once per endpoint and run, then send DataFrames of requests.

Passwords and tokens stay in memory, in one :class:`RequestConfig` per endpoint. They are never stored in
request or page columns, so they cannot leak into checkpoints, landed files, query plans or logs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from threading import Lock
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata, create_local_frame
from tablewright.functions.urls import merge_pairs_to_map, is_set
from tablewright.functions.variants import as_string, get_member
from tablewright.operators.documents import with_json
from tablewright.workspace import cut_lineage

AUTHORIZATION = "authorization"
MAX_ENDPOINTS = 100_000


@dataclass(frozen=True)
class RequestConfig:
    """HTTP settings for one endpoint. Its headers must only be sent to the host of ``home_url``."""

    method: str
    home_url: str
    headers: Mapping[str, str] = field(repr=False)


RequestConfigs = Mapping[int, RequestConfig]


class Transport(Protocol):
    """Executes requests, given as rows with ``endpoint_id``, ``url`` and ``payload_json``."""

    wave_growth: int
    """Factor by which the prefetch window may grow between waves when the page count is unknown."""
    links_per_round: int | None
    """Number of next-page links to follow between checkpoints, or ``None`` for no intermediate checkpoints."""
    max_pages: int | None
    """Page limit above which a scan is treated as runaway and fails its endpoint, or ``None`` for no limit."""
    calls_out: bool
    """Whether requests reach real hosts. If so, one job sends them at a time and the responses are materialized."""
    pages_keyed_answers: bool
    """Whether the response to a batch of keys can be paginated."""

    def send(self, requests: DataFrame, configs: RequestConfigs) -> DataFrame:
        """Send the requests and add each one's final ``status`` and ``body``; both are null if there is no response."""

    def send_keys(self, requests: DataFrame, configs: RequestConfigs) -> DataFrame:
        """Like :meth:`send`, for requests whose payload is a batch of keys."""

    def ask_for_tokens(self, requests: DataFrame, configs: RequestConfigs) -> DataFrame:
        """Like :meth:`send`, for requests whose responses contain secrets and must not be persisted."""

    def follow(
        self, requests: DataFrame, configs: RequestConfigs, most_pages: int | None
    ) -> DataFrame:
        """Follow the links at ``next_path``, returning one row per page with ``url``, ``page_no`` and ``is_last``.

        Numbering continues from each request's ``page_no``. ``visited`` holds the MD5 hashes of earlier URLs, and a
        link to any of them ends pagination. Pagination may stop early after ``most_pages`` pages.
        """


@dataclass(frozen=True)
class ApiClient:
    transport: Transport
    calls: RequestConfigs
    _turn: Lock = field(default_factory=Lock, repr=False)

    @classmethod
    def connect(cls, specs: DataFrame, transport: Transport) -> ApiClient:
        """Build each endpoint's headers, exchanging credentials for a token where required.

        Basic credentials override a configured authorization header; a bearer token does not.
        """
        endpoints = collect_metadata(
            _select_credentials(specs), "endpoints", MAX_ENDPOINTS
        )
        auth_configs = {
            row.endpoint_id: RequestConfig(
                "GET", row.auth_url, {AUTHORIZATION: row.basic} if row.basic else {}
            )
            for row in endpoints
            if row.auth_mode == "exchange"
            and row.auth_url
            and AUTHORIZATION not in row.headers
        }
        tokens = (
            _exchange_tokens(specs.sparkSession, transport, auth_configs)
            if auth_configs
            else {}
        )

        configs = {}
        for row in endpoints:
            headers = dict(row.headers)
            token = (
                row.access_token
                if row.auth_mode == "bearer"
                else tokens.get(row.endpoint_id)
            )
            if token:
                headers.setdefault(AUTHORIZATION, f"Bearer {token}")
            elif row.auth_mode == "basic" and row.basic:
                headers[AUTHORIZATION] = row.basic
            configs[row.endpoint_id] = RequestConfig(
                row.http_method or "GET", row.data_url or "", headers
            )
        return cls(transport, configs)

    def send(self, requests: DataFrame) -> DataFrame:
        return self._ask(self.transport.send, requests)

    def send_keys(self, requests: DataFrame) -> DataFrame:
        return self._ask(self.transport.send_keys, requests)

    def follow(self, requests: DataFrame, most_pages: int | None = None) -> DataFrame:
        return self._ask(
            partial(self.transport.follow, most_pages=most_pages), requests
        )

    def masked_headers(self, spark: SparkSession) -> DataFrame:
        """Return each endpoint's request headers, with the authorization value replaced by its SHA-256 hash."""
        rows = [
            (
                endpoint_id,
                name,
                (
                    hashlib.sha256(value.encode()).hexdigest()
                    if name == AUTHORIZATION
                    else value
                ),
            )
            for endpoint_id, config in self.calls.items()
            for name, value in config.headers.items()
        ]
        return create_local_frame(
            spark, rows, "endpoint_id bigint, header_name string, header_value string"
        )

    def _ask(
        self,
        send: Callable[[DataFrame, RequestConfigs], DataFrame],
        requests: DataFrame,
    ) -> DataFrame:
        if not self.transport.calls_out:
            return send(requests, self.calls)
        with self._turn:
            return cut_lineage(send(requests, self.calls))


def _select_credentials(specs: DataFrame) -> DataFrame:
    def lowercase_key(pair: Column) -> Column:
        return pair.withField("key", F.lower(pair.key))

    encoded = F.translate(
        F.base64(F.encode(F.concat_ws(":", "username", "password"), "UTF-8")),
        "\r\n",
        "",
    )
    return specs.select(
        "endpoint_id",
        "http_method",
        "data_url",
        "auth_mode",
        "auth_url",
        "access_token",
        merge_pairs_to_map(F.transform("headers", lowercase_key)).alias("headers"),
        F.when(
            is_set("username") & is_set("password"), F.concat(F.lit("Basic "), encoded)
        ).alias("basic"),
    )


def _exchange_tokens(
    spark: SparkSession, transport: Transport, auth_configs: RequestConfigs
) -> dict[int, str | None]:
    rows = [
        (endpoint_id, config.home_url, None)
        for endpoint_id, config in auth_configs.items()
    ]
    requests = create_local_frame(
        spark, rows, "endpoint_id bigint, url string, payload_json string"
    )
    responses = transport.ask_for_tokens(requests, auth_configs)
    successful_responses = with_json(
        responses.filter(F.col("status") == 200), "body", "answer"
    )
    tokens = successful_responses.select(
        "endpoint_id", as_string(get_member("answer", "access_token"))
    )
    return dict(collect_metadata(tokens, "tokens", MAX_ENDPOINTS))
