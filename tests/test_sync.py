"""Tests for API ingestion over the live HTTP transport, using fake sessions instead of the network.

All hosts, passwords and tokens are dummy test values.
"""

import io
import json
import sys
import time
import uuid
from urllib.parse import parse_qsl, urlsplit

import pytest
import requests
from pyspark import cloudpickle

from tablewright import LiveApi
from tablewright.sources import live
from tablewright.sources.client import RequestConfig
from tablewright.sources.gate import RejectedResponseError, validate_responses
from tablewright.sources.tables import read_table
from tests.awkward_rows import HOST
from tests.helpers import create_table_df, collect_tuples

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OTHER_HOST = "https://elsewhere.example"
CALL = RequestConfig(
    "POST",
    HOST,
    {"authorization": "Bearer made-up", "x-api-key": "made-up", "accept": "*/*"},
)
PEOPLE = [{"id": f"p{number}", "pets": [number]} for number in range(7)]


def make_response(status, body=None, **headers):
    response = requests.Response()
    response.status_code, response.raw = status, io.BytesIO(
        json.dumps(body, ensure_ascii=False).encode()
    )
    response.headers.update(
        {name.replace("_", "-"): value for name, value in headers.items()}
    )
    return response


class ScriptedSession(requests.Session):
    """Fake session that replays the given responses or exceptions in order and records each request."""

    def __init__(self, *responses):
        super().__init__()
        self.answers, self.sent = list(responses), []

    def request(self, method, url, **kwargs):
        self.sent.append((method, url, kwargs))
        if isinstance(response := self.answers.pop(0), Exception):
            raise response
        return response


class PaginatedApi(requests.Session):
    """Fake API with one endpoint per pagination mode, each requiring its own authentication scheme."""

    def request(self, method, url, headers, data, **kwargs):
        path = urlsplit(url).path[1:]
        query = {name: int(value) for name, value in parse_qsl(urlsplit(url).query)}
        expected_auth = {
            "token": "Basic dTptYWRlLXVw",
            "counted": "Bearer made-up-traded",
            "linked": "Bearer made-up-fixed",
        }
        if headers.get("authorization") != (
            expected_auth.get(path) if url.startswith(HOST) else None
        ):
            return make_response(401)
        offset = query.get("from", 0)
        payloads = {
            "token": {"access_token": "made-up-traded"},
            "counted": {
                "total": len(PEOPLE),
                "size": 3,
                "items": PEOPLE[offset : offset + 3],
            },
            "people": PEOPLE[offset : offset + query.get("n", 0)],
            "endless": PEOPLE[:1],
            "linked": {
                "next": f"{OTHER_HOST if offset else HOST}/linked?from={offset % 3 + 1}",
                "at": offset,
            },
            "echo": {
                "method": method,
                "sent": json.loads(data or "null"),
                "total": 5,
                "size": 2,
            },
        }
        return (
            make_response(200, payloads[path])
            if path in payloads
            else make_response(404)
        )


class RecordingApi(PaginatedApi):
    """Fake API that logs each request's URL, start time and end time to a separate file."""

    def __init__(self, folder):
        super().__init__()
        self.folder = folder

    def request(self, method, url, **kwargs):
        start_time = time.time()
        time.sleep(0.05)
        (self.folder / f"{uuid.uuid4().hex}.call").write_text(
            json.dumps([url, start_time, time.time()])
        )
        return super().request(method, url, **kwargs)


def test_transient_failures_are_retried_with_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(live.time, "sleep", delays.append)
    session = ScriptedSession(
        requests.Timeout(),
        make_response(503),
        make_response(429, Retry_After="7"),
        make_response(200, "é"),
    )
    assert LiveApi(retries=5, timeout_seconds=9).fetch(session, CALL, None, HOST) == (
        200,
        '"é"',
    )
    assert delays == [1, 2, 7]
    assert {kwargs["timeout"] for _, _, kwargs in session.sent} == {9}

    assert (
        LiveApi(retries=5).fetch(ScriptedSession(make_response(404)), CALL, None, HOST)[
            0
        ]
        == 404
    )
    assert LiveApi().fetch(
        ScriptedSession(make_response(500), requests.ConnectionError()),
        CALL,
        None,
        HOST,
    ) == (None, None)


@pytest.mark.parametrize(
    "other",
    [
        OTHER_HOST,
        HOST.replace("https", "http"),
        f"{HOST}:8443",
        f"{HOST}@elsewhere.example",
    ],
)
def test_cross_origin_redirect_strips_credentials(other):
    session = ScriptedSession(
        make_response(307, location="/moved"),
        make_response(302, location=other),
        make_response(200),
    )
    LiveApi().fetch(session, CALL, "{}", HOST)
    [_, (method, url, same_origin_kwargs), (last_method, _, cross_origin_kwargs)] = (
        session.sent
    )
    assert (method, url, same_origin_kwargs["data"]) == ("POST", f"{HOST}/moved", b"{}")
    assert same_origin_kwargs["headers"].items() >= CALL.headers.items()
    assert (
        last_method,
        cross_origin_kwargs["headers"],
        cross_origin_kwargs["data"],
    ) == ("GET", {"accept": "*/*"}, None)


def test_strict_validation_raises_after_quarantining_rejected_responses(
    spark, tmp_path
):
    rows = [
        {"response_id": 1, "endpoint_id": 1, "status": 200, "body": "{}"},
        {"response_id": 2, "endpoint_id": 1, "status": 500},
    ]
    specs_df = create_table_df(spark, "endpoint_specs", [])
    responses_df = create_table_df(spark, "api_responses", rows)
    assert (
        validate_responses(
            specs_df,
            responses_df.filter("status = 200"),
            str(tmp_path / "none"),
            strict=True,
        ).count()
        == 1
    )
    with pytest.raises(RejectedResponseError, match="bad_status"):
        validate_responses(specs_df, responses_df, str(tmp_path / "one"), strict=True)
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "one")).select("response_id", "verdict")
    ) == [(2, "bad_status")]
