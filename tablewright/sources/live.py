"""Call live HTTP APIs from the executors.

A retried task resends its requests, so endpoints must be idempotent. Jobs that use this
transport persist its responses before anything else reads them.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, islice
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
import requests as http
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.session import register_pickle_by_value
from tablewright.sources.client import RequestConfig, RequestConfigs
from tablewright.sources.gate import ACCEPTED, FIRST_SERVER_ERROR, OK, TOO_MANY_REQUESTS

# The only configured headers sent cross-origin; any other header could contain credentials.
CROSS_ORIGIN_SAFE_HEADERS = frozenset(
    {"accept", "accept-encoding", "accept-language", "content-type", "user-agent"}
)

_PAGES_PER_BATCH = 16
_MAX_REDIRECTS = 10
_METHOD_PRESERVING_REDIRECTS = (307, 308)

HttpResult = tuple[int | None, str | None]
Fetch = Callable[[str], HttpResult]
Pager = Callable[[dict, Fetch], Iterator[dict]]


@dataclass(frozen=True)
class LiveApi:
    """An HTTP transport that runs ``max_concurrency`` tasks, each sending one request at a time.

    Requests to the same host use at most ``per_host`` of those tasks; a next-link chain counts toward the host of its
    first page. A sync checkpoints each chain's position every ``links_per_round`` pages.

    Timeouts, rate limiting and server errors are retried up to ``retries`` times, using the server's
    ``Retry-After`` or else exponential backoff starting at ``backoff_seconds``. Set ``max_pages`` to
    guard against an API that ignores the offset or reports an implausible total.
    """

    max_concurrency: int = 64
    per_host: int = 8
    timeout_seconds: float = 60.0
    retries: int = 1
    backoff_seconds: float = 1.0
    max_pause_seconds: float = 120.0
    wave_growth: int = 2
    max_pages: int | None = None
    open_session: Callable[[], http.Session] = http.Session
    links_per_round: int = 64
    pages_keyed_answers = calls_out = True

    def send(self, requests: DataFrame, configs: RequestConfigs) -> DataFrame:
        return self._run(requests, configs, _fetch_one_page)

    send_keys = ask_for_tokens = send

    def follow(
        self, requests: DataFrame, configs: RequestConfigs, most_pages: int | None
    ) -> DataFrame:
        """Follow each chain for up to ``most_pages`` pages in one task, since each link comes from the previous page."""

        def paginate(request: dict, fetch: Fetch) -> Iterator[dict]:
            return islice(
                _iter_linked_pages(request, fetch, self.max_pages), most_pages
            )

        return self._run(
            requests.withColumn("is_last", F.lit(False)), configs, paginate
        )

    def fetch(
        self,
        session: http.Session,
        config: RequestConfig,
        payload: str | None,
        url: str,
    ) -> HttpResult:
        """Send a request with retries. Return the last attempt's status and body, or nulls if it got no response."""
        for attempt in range(self.retries + 1):
            response = self._try_once(session, config, payload, url)
            if attempt == self.retries or not _is_retryable(response):
                break
            time.sleep(self._pause(response, attempt))
        return (
            (None, None)
            if response is None
            else (response.status_code, _decode_body(response))
        )

    def _pause(self, response: http.Response | None, attempt: int) -> float:
        retry_after = (
            "" if response is None else response.headers.get("Retry-After", "")
        )
        return min(
            (
                int(retry_after)
                if retry_after.isdecimal()
                else self.backoff_seconds * 2**attempt
            ),
            self.max_pause_seconds,
        )

    def _try_once(
        self,
        session: http.Session,
        config: RequestConfig,
        payload: str | None,
        url: str,
    ) -> http.Response | None:
        """Send a request, following redirects manually so that each host gets only the headers meant for it."""
        method = config.method
        try:
            for _ in range(_MAX_REDIRECTS):
                headers = (
                    {"content-type": "application/json"} if payload else {}
                ) | headers_for(config, url)
                data = payload.encode() if payload else None
                response = session.request(
                    method,
                    url,
                    headers=headers,
                    data=data,
                    timeout=self.timeout_seconds,
                    allow_redirects=False,
                )
                if not response.is_redirect:
                    break
                url = urljoin(url, response.headers["location"])
                if response.status_code not in _METHOD_PRESERVING_REDIRECTS:
                    method, payload = "GET", None
        except (http.RequestException, ValueError):
            return None
        return response

    def _run(
        self, requests: DataFrame, configs: RequestConfigs, pager: Pager
    ) -> DataFrame:
        schema = requests.selectExpr(
            "*", "CAST(NULL AS int) AS status", "CAST(NULL AS string) AS body"
        ).schema
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for pages in batched(
                self._fetch_all(rows, configs, pager), _PAGES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(pages, arrow_schema)

        register_pickle_by_value()
        host = F.lower(
            F.regexp_extract("url", r"\A\s*+[^:/]*+://(?:[^/?#]*@)?([^/?#:]*)", 1)
        )
        salt = F.pmod(F.xxhash64("url", "payload_json"), F.lit(self.per_host))
        return requests.repartition(self.max_concurrency, host, salt).mapInArrow(
            fetch_partition, schema
        )

    def _fetch_all(
        self, requests: Iterator[dict], configs: RequestConfigs, pager: Pager
    ) -> Iterator[dict]:
        """Fetch pages with one session per endpoint, so that connections are reused but cookies are not shared."""
        with ExitStack() as stack:
            sessions = defaultdict(lambda: stack.enter_context(self.open_session()))
            for request in requests:
                endpoint_id = request["endpoint_id"]
                fetch = partial(
                    self.fetch,
                    sessions[endpoint_id],
                    configs[endpoint_id],
                    request["payload_json"],
                )
                yield from pager(request, fetch)


def headers_for(config: RequestConfig, url: str) -> dict[str, str]:
    """Return all of an endpoint's headers for a same-origin URL, and only the cross-origin safe ones otherwise."""
    is_same_origin = (
        urlsplit((url or "").lower())[:2] == urlsplit(config.home_url.lower())[:2]
    )
    return {
        name: value
        for name, value in config.headers.items()
        if is_same_origin or name in CROSS_ORIGIN_SAFE_HEADERS
    }


def with_parameter(url: str, name: str, value: object) -> str:
    """Append a query parameter, matching the behavior of ``functions.urls.add_parameter``."""
    return url + f"{'&' if '?' in url else '?'}{name}={value}".replace(" ", "%20")


def parse_page_count_and_size(
    status: int | None, body: str | None, count_path: str, limit_path: str
) -> tuple[int, int]:
    """Return the page count and page size from a probe response, or ``(0, 0)`` if it is unusable."""
    page = _parse_json_object(body) if status in (OK, ACCEPTED) else None
    raw_values = [str(_get_by_path(page, path)) for path in (count_path, limit_path)]
    total, page_size = (
        map(int, raw_values)
        if all(re.fullmatch(r"-?[0-9]{1,19}", text) for text in raw_values)
        else (0, 0)
    )
    return (
        (-(-total // page_size), page_size) if total > 0 and page_size > 0 else (0, 0)
    )


def _is_retryable(response: http.Response | None) -> bool:
    return (
        response is None
        or response.status_code == TOO_MANY_REQUESTS
        or response.status_code >= FIRST_SERVER_ERROR
    )


def _decode_body(response: http.Response) -> str:
    """Decode the body using its declared charset, falling back to UTF-8, the JSON default."""
    if "charset" not in response.headers.get("content-type", "").lower():
        response.encoding = "utf-8"
    return response.text.removeprefix("\N{BYTE ORDER MARK}")


def _fetch_one_page(request: dict, fetch: Fetch) -> Iterator[dict]:
    status, body = fetch(request["url"])
    yield {**request, "status": status, "body": body}


def _iter_linked_pages(
    request: dict, fetch: Fetch, max_pages: int | None
) -> Iterator[dict]:
    url = request["url"]
    visited = set(request["visited"] or ())
    for page_no in count(request["page_no"]):
        status, body = fetch(url)
        visited.add(_hash_url(url))
        link = (
            _parse_next_link(body, request["next_path"])
            if status == OK and request["next_path"]
            else None
        )
        is_last = (
            not link
            or _hash_url(link) in visited
            or (max_pages is not None and page_no >= max_pages)
        )
        response = {
            "page_no": page_no,
            "url": url,
            "is_last": is_last,
            "status": status,
            "body": body,
        }
        yield {**request, **response, "visited": None}
        if is_last:
            return
        url = link


def _hash_url(url: str) -> str:
    return hashlib.md5(url.encode(errors="replace")).hexdigest()


def _parse_next_link(body: str, path: str) -> str | None:
    page = _parse_json_object(body)
    value = (
        _get_by_path(page, path) if page and page.get("status_code", OK) == OK else None
    )
    return value.strip() if isinstance(value, str) else None


def _parse_json_object(body: str) -> dict | None:
    try:
        value = json.loads(body)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _get_by_path(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value
