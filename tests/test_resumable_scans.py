"""Check that scan checkpoints and filter pushdown reduce API requests. The HTTP sessions and token are fake."""

import json
import sys
import uuid
from collections import Counter
from functools import partial
from unittest.mock import Mock
from urllib.parse import parse_qsl, urlsplit

import pytest
import requests
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tablewright import LiveApi, cli
from tablewright.sources.client import ApiClient
from tablewright.sources.offset_source import read_offset_pages
from tablewright.sources.specs import build_initial_requests
from tests.awkward_rows import HOST, make_pairs, make_spec
from tests.helpers import create_table_df, collect_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_COUNT = 7
PAGINATION_SETTINGS = {
    "count_path": "total",
    "limit_path": "size",
    "offset_param": "at",
    "limit_param": "n",
    "static_limit": 1,
}
SETTINGS = PAGINATION_SETTINGS | {
    "next_path": "next",
    "auth_mode": "bearer",
    "access_token": "made-up",
}


class CountingApi(requests.Session):
    """Fake API that serves ``PAGE_COUNT`` pages and logs each request to a separate file.

    The last page links back to the second.
    """

    def __init__(self, folder, broken_page=None):
        super().__init__()
        self.folder = folder
        self.broken_page = broken_page

    def request(self, method, url, headers, **options):
        query = {name: int(value) for name, value in parse_qsl(urlsplit(url).query)}
        (self.folder / f"{uuid.uuid4().hex}.call").write_text(
            json.dumps(query.get("at", -1))
        )
        page = query.get("at", 0)
        body = {
            "total": str(PAGE_COUNT),
            "size": 1,
            "next": f"{HOST}/e?at={page % (PAGE_COUNT - 1) + 1}",
        }
        response = requests.Response()
        response.status_code = (
            404 if page == self.broken_page or "authorization" not in headers else 200
        )
        response._content = json.dumps(
            [{}] * (page < PAGE_COUNT) if "n" in query else body
        ).encode()
        return response


def connect(spark, specs, scans, folder, broken_page=None):
    folder.mkdir(exist_ok=True)
    specs = create_table_df(spark, "endpoint_specs", specs)
    session_factory = partial(CountingApi, folder, broken_page)
    client = ApiClient.connect(
        specs,
        LiveApi(
            max_concurrency=2,
            per_host=2,
            links_per_round=3,
            open_session=session_factory,
        ),
    )
    return (
        build_initial_requests(specs, create_table_df(spark, "scan_requests", scans)),
        client,
    )


def count_requests_by_page(folder):
    """Count requests by page. Requests without an offset are counted under -1."""
    return Counter(json.loads(file.read_text()) for file in folder.glob("*.call"))


def test_offset_source_filter_pushdown_reduces_requests(spark, tmp_path):
    specs = [
        make_spec(endpoint_id, f"e{endpoint_id}", "offset", **SETTINGS)
        for endpoint_id in (1, 2)
    ]
    scans = [
        {
            "request_id": n,
            "endpoint_id": min(n, 2),
            "params": make_pairs(("who", str(n))),
        }
        for n in (1, 2, 3, 4)
    ]

    def read_with_filter(name, condition):
        pages_df = read_offset_pages(
            *connect(spark, specs, scans, tmp_path / name), F.expr(condition)
        )
        return sorted(
            collect_tuples(pages_df.select("request_id", "page_no", "status"))
        ), count_requests_by_page(tmp_path / name)

    rows, calls = read_with_filter("all", "true")
    assert rows == [
        (scan, page, 200) for scan in (1, 2, 3, 4) for page in range(-1, PAGE_COUNT)
    ]
    assert [calls[page] for page in range(PAGE_COUNT)] == [4] * PAGE_COUNT
    rows, calls = read_with_filter(
        "pages", "endpoint_id = 1 AND page_no > 2 AND page_no <= 4"
    )
    assert (rows, calls.keys(), calls[3], calls[4]) == (
        [(1, 3, 200), (1, 4, 200)],
        {-1, 3, 4},
        1,
        1,
    )
    assert read_with_filter("scans", "request_id IN (2, 4) AND page_no = 6") == (
        [(2, 6, 200), (4, 6, 200)],
        {-1: 2, 6: 2},
    )


def test_cli_fetches_only_pages_matching_filter(spark, tmp_path, monkeypatch):
    specs = [make_spec(1, "e", "offset", **SETTINGS)]
    scans = [{"request_id": 1, "endpoint_id": 1}]
    for name, rows in {"endpoint_specs": specs, "scan_requests": scans}.items():
        create_table_df(spark, name, rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    transport = LiveApi(per_host=2, open_session=partial(CountingApi, tmp_path))
    monkeypatch.setattr(cli, "LiveApi", Mock(return_value=transport))
    assert (
        cli.main(
            [
                "fetch",
                "--data",
                str(tmp_path),
                "--where",
                "page_no = 5",
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out")).select("page_no", "verdict")
    ) == [(5, "ok")]
    assert count_requests_by_page(tmp_path).keys() == {-1, 5}
