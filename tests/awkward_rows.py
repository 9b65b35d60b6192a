"""Edge-case rows for the query tests. All data is synthetic, including credentials and corrupted text."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count

FIRST_ID = 9_000_000
HOST = "https://awkward.example"
START = datetime(2024, 3, 1, tzinfo=UTC)

NON_OBJECT_BODIES = [
    None,
    "",
    " \t\r\n",
    "null",
    "[ ]",
    '"{}"',
    '[{"id":1}]',
    '{"id":1} trailing',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1},0]',
    '{"id":1,"id":2}',
    '{"id":1,"a":{"b":1,"\\u0062":2}}',
    '{"id":NaN}',
    '{"id":01}',
    "{'id':1}",
    '{"id":"line\nbreak"}',
    '{"id":1',
]
TIMES = [
    "2024-02-29T01:02:03.123456789+05:30",
    "2024-01-31T23:59:59-19:59",
    "2000-02-29T00:00:00Z",
    "1500-03-01T00:00:00-00:30",
    "1900-02-29T00:00:00Z",
    "0999-01-01T00:00:00Z",
    "2024-01-01T24:00:00Z",
    "2024-01-01T23:59:60Z",
    "2024-01-01T00:00:00+20:00",
    "2024-01-01T00:00:00+0100",
    "2024-01-01T00:00:00Z\n",
    "2024-01-01t00:00:00z",
    "２０２４-01-01T00:00:00Z",
    "2024-01-01",
]
TEXTS = [
    "",
    "null",
    " padded ",
    'say "hi", twice',
    "a\r\nb",
    "a\rb",
    "ends\n",
    "back\\",
    '\\"',
    "#hash",
    "007",
    "😀 ß",
    '"',
]


def make_nested(depth, leaf):
    for level in range(depth):
        leaf = [leaf, None] if level % 3 == 0 else {"in": leaf, "note": "[{"}
    return leaf


def make_sections(depth):
    return (
        [
            7,
            {"name": f"s{depth}", "cents": depth, "sections": make_sections(depth - 1)},
            {"cents": 1.0},
        ]
        if depth
        else {"0": {}}
    )


DOCUMENT_SHAPES = [
    {},
    {
        "": {"": 1},
        ".": [{"": [{"": 2}]}],
        "a[]": 3,
        "a": [4],
        "~": {"/": {"~*": 5}},
        "x/~*": [{"y": 1}],
    },
    {
        "it's": 1,
        'q"uote?': {"b`t": 2},
        "${spark.master}": 3,
        "back\\slash": 4,
        "ß": 5,
        "SS": 6,
        "😀": 7,
        "\uffff": 8,
    },
    {
        "A": 1,
        "a": 2,
        "A_2": 3,
        "a_2": 4,
        "a.2": 5,
        "a_3": 6,
        "TablePrefix": 7,
        "odd.name_gid": 8,
    },
    {"v": 1},
    {
        "v": {
            "a": 2,
            "b": {"c": 3, "d": {"e": 4}},
            "list": [1, None, [2], {"z": 1}, "t"],
        }
    },
    {"v": [1, {"a": 2, "k": [{"z": 1}]}]},
    {"v": [{"a": 2, "k": [{"z": 1}]}, 1, [{"lost": 1}]]},
    {"v": [{"a": [{"b": 1}]}, None], "w": [[1], [2]], "e": []},
    {"v_a": [{"b": "shares a table name"}], "v": [{"a": [{"b": 1.5}]}]},
    {
        "y": [
            {"a": {"b": [5, [6], {"d": [7, {"keep": [8, {"x": 9}], "o": {"p": [1]}}]}]}}
        ]
    },
    {"y": [{"a": {"b": [{"o": {"cell": [], "q": {"r": {"s": {"t": {"u": 1}}}}}}]}}]},
    {
        "y": [
            {
                "a": {"c": {"too_deep": [{"x": 1}], "n": 1}},
                "g": [{"h": [{"i": [{"j": 1}]}], "o": {"k": [{"x": 1}]}}],
            }
        ]
    },
    {
        "deep": make_nested(40, "bottom"),
        "n": [2**63 - 1, 2**63, -(2**63), 3.0, 1e22, -0.0, 0],
    },
    {"odd.name": ["key name equals the parent's"]},
    *[{"ids": {f"id{i}": None}} for i in range(21)],
    *[{"at": timestamp, "times": [timestamp]} for timestamp in TIMES],
    {"at": 5},
    {"at": {"late": TIMES[0]}, "only_late": TIMES[0]},
]
LINE = {
    "sku": 1,
    "qty": 2.5,
    "price": {"amt": 4, "hist": [1, 2.0, "3", None, [4]], "fx": []},
    "taxes": [0, {"pct": 10, "refs": []}, {}],
}
COMPANIES = [
    *[
        {
            "id": i,
            "name": text,
            "code": text,
            "note": text,
            "industry": text,
            "active": 1,
        }
        for i, text in enumerate(TEXTS)
    ],
    *[
        {
            "id": f"t{i}",
            "created": timestamp,
            "invoices": [{"issued": timestamp, "total": 10, "lines": [LINE]}],
        }
        for i, timestamp in enumerate(TIMES)
    ],
    {
        "id": 3.0,
        "employees": "3",
        "balance": 10**30,
        "address": [],
        "invoices": {"0": {"no": 1}},
    },
    {
        "id": True,
        "balance": 1e-7,
        "invoices": [
            None,
            {"total": "1", "lines": {"a": {}}},
            [{}],
            {"total": 20.004, "lines": [LINE, 1, LINE]},
            2,
        ],
    },
]
PHONES = [
    None,
    "1",
    2,
    False,
    {},
    {"kind": 1, "number": "n"},
    [],
    [[]],
    [None],
    [1, {"kind": "k"}, []],
    [{"kind": "k"}, "s", None, [1]],
]
# The same record across four runs: three equivalent serializations, then a value change.
JSON_FORMAT_VARIANTS = [
    '{"id":"r","n":[100,0.0001,15000000000,-2.5,0],"s":"é 1.0E5,","o":{"a":1,"b":2}}',
    '{ "o": {"b": 2.0, "a": 1}, "s": "\\u00e9 1.0E5,", "n": [1e2, 1E-4, 1.5e+10, -25e-1, -0e0], "id": "r" }',
    '{"id":"r","n":[100.00,0.00010,15000000000.0,-2.50,-0.0],"s":"é 1.0E5,","o":{"a":1,"b":2}}',
    '{"id":"r","n":[100,0.0001,15000000000,-2.5,0],"s":"é 100000,","o":{"a":1,"b":2}}',
]
KEYED_REPLIES = [
    ("hot", "{"),
    ("hot", DOCUMENT_SHAPES[10]),
    ("HOT", {}),
    ("HOT", "[]"),
    *[(text, {"code": 1.0}) for text in TEXTS],
]
CSV_FILES = {
    "BILLS": (
        "ID,BILLS_GID,QTY,ID,PAID,AMOUNT,NOTE\r\n\r\n"
        '007,g1,3.0,9,TRUE,1e-2," a,""b""\r\n"\r\n'
        "1e3,,3.5,9,yes,NaN,\\\r\n"
        '+4,g1,1e30,9,1,-.5,""'
    ),
    "WHOLE": (
        "A,B,C,D,E\n"
        "9223372036854775807,9223372036854775808,1.0000000000000000000001,0e999,1500e-2\n"
        "-1.0,1,1,-0.00, 1\n"
    ),
    "HEADER_ONLY": "\nHEADER_ONLY_GID,BILLS_GID\n",
    "ONE": 'K\n""\n\n \nNA\n',
    "BLANK": "\n\r\n",
    "EMPTY": "",
    "NULL": None,
    "RAGGED": "A,B\n1\n",
    "CUT_OFF": 'A,CYCLE_A_GID\n1,"x',
    "STRAY_QUOTE": 'A,B\n1,x"y"\n',
    "AFTER_QUOTE": 'A,B\n1,"x"y\n',
    "CHILD": "CHILD_GID,BILLS_GID\nc1,007\nc1,7\nc2,\n,1e3\n",
    "ORPHAN": "ORPHAN_GID,RAGGED_GID\no,1\n",
    "SELF": "K,SELF_GID\nk,k\n",
    "CYCLE_A": "K,CYCLE_B_GID\n",
    "CYCLE_B": "K,CYCLE_A_GID\r\n",
    **{f"LADDER_{level}": f"K,LADDER_{level + 1}_GID\n" for level in range(6)},
}


def make_pairs(*entries):
    return [entry and {"key": entry[0], "value": entry[1]} for entry in entries]


def make_spec(endpoint_id, endpoint, paging, **settings):
    defaults = {
        "tenant": "Odd Tenant",
        "api": "..",
        "database_name": "dw",
        "schema_name": "007",
        "http_method": "GET",
    }
    defaults |= {"data_url": HOST, "auth_mode": "none", "record_limit": 2}
    return {
        **defaults,
        "endpoint_id": endpoint_id,
        "endpoint": endpoint,
        "paging": paging,
        **settings,
    }


def serialize_body(body):
    return (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )


def endpoint_specs():
    offset_settings = {
        "count_path": "m.n[0]",
        "limit_path": "m.",
        "offset_param": "from row",
    }
    dirty_pairs = make_pairs(
        ("a", "1"), None, (None, "x"), ("b", ""), ("A", "a b"), ("a", "2"), ("a", None)
    )
    return [
        make_spec(
            1,
            "odd.name",
            "none",
            params=dirty_pairs,
            payload=dirty_pairs,
            headers=dirty_pairs,
            format_limit=len(DOCUMENT_SHAPES) - 1,
        ),
        make_spec(
            2,
            "offsets",
            "offset",
            **offset_settings,
            auth_mode="basic",
            username="ü" * 60,
            password="made up",
            headers=make_pairs(("Authorization", "x")),
        ),
        make_spec(
            3,
            "fixed",
            "fixed_limit",
            offset_param="o",
            limit_param="l",
            static_limit=2,
            auth_mode=None,
            format_limit=0,
        ),
        make_spec(
            4,
            "links",
            "next_link",
            next_path="to.next",
            auth_mode="exchange",
            auth_url=f"{HOST}/token",
            username="u",
            password="p",
        ),
        make_spec(
            5,
            "same",
            "none",
            custom_name="odd/name",
            auth_mode="bearer",
            access_token="",
            record_limit=None,
        ),
        make_spec(
            6,
            "as csv",
            "none",
            destination_type="Tableau",
            tenant="",
            auth_mode="basic",
            username="u",
        ),
        make_spec(
            7,
            "keys",
            "keyed",
            payload=make_pairs(
                ("PayloadKey", "first"), ("PayloadKey", 'k"ey'), ("PayloadKey", None)
            ),
        ),
        make_spec(8, "nowhere", "Offset", data_url=""),
    ]


def make_api_traffic():
    """Return queued scans as (endpoint ID, parameter value) and responses as (endpoint ID, URL, status, body)."""
    scans = [(1, None), (5, None), (6, None), (8, "x"), (99, "x")]
    responses = [(4, "token", 200, {"access_token": "made-up"})]
    responses += [
        (1, "odd.name?a=2&b=&A=a%20b", 200, DOCUMENT_SHAPES),
        (5, "same", 200, DOCUMENT_SHAPES[4:7]),
        (6, "as%20csv", 200, DOCUMENT_SHAPES[:12]),
    ]
    for i, body in enumerate([*NON_OBJECT_BODIES, "{ }"]):
        scans.append((5, i))
        responses += [
            (5, f"same?s={i}", 429, None),
            (5, f"same?s={i}", 200, body),
            (99, f"unknown/{i}", 200, body),
        ]

    for i, (total, page_size) in enumerate(
        [(3, 2), ("4", "2"), (0, 2), (3, 0), (-1, 2), (3.0, 2), (None, 2), (5, 2)]
    ):
        scans += [(2, i)] * (2 if i == 0 else 1)
        responses.append(
            (2, f"offsets?s={i}", 202, {"m": {"n[0]": total, "": page_size}})
        )
        responses += [
            (
                2,
                f"offsets?s={i}&from%20row={offset}",
                200,
                {"items": [{"id": offset}, None]},
            )
            for offset in (0, 2)
        ]

    for i, pages in enumerate(
        [
            [[{"id": n}] for n in range(40)] + [[], [{"id": "past the end"}]],
            [[1, {}], {}],
            [[{"id": 1}]],
        ]
    ):
        scans.append((3, i))
        responses += [
            (3, f"fixed?s={i}&o={2 * page_no}&l=2", 200, page)
            for page_no, page in enumerate(pages)
        ]

    def make_page(link, **fields):
        return {
            "to": {"next": f" {HOST}/{link}\n" if isinstance(link, str) else link},
            "data": [{"id": 1}],
            **fields,
        }

    responses += [
        (4, f"links?s={i}", 200, make_page(f"links?s={i + 1 if i < 70 else 50}"))
        for i in range(71)
    ]
    terminal_pages = {
        "self": make_page("links?s=self"),
        "number": make_page(5, status_code=200.0),
        "refused": make_page(None, status_code="200"),
        "gone": make_page("gone"),
    }
    responses += [
        (4, f"links?s={name}", 200, body) for name, body in terminal_pages.items()
    ]
    return scans + [(4, start) for start in (0, 0, 7, 67, *terminal_pages)], responses


def make_snapshots():
    """Return sync runs as (endpoint ID, start day offset, status, endpoint name, document bodies)."""
    contacts = [
        {"id": i, "ID": "x", "phone": phone, "mail": "m", "score": i}
        for i, phone in enumerate(PHONES)
    ]
    transactions = [
        {"id": "t", "posted": timestamp, "amount": 1, "ref": ref, "Z": None, "é": 1}
        for timestamp, ref in zip(TIMES, [1, "01", 1.0, None])
    ]
    return [
        (1, 1, "completed", "odd.name", [*NON_OBJECT_BODIES, *DOCUMENT_SHAPES]),
        (2, 1, "completed", "companies", COMPANIES),
        (3, 1, "completed", "crm_contacts", contacts),
        (
            3,
            1,
            "completed",
            "crm_contacts",
            [{"id": "1", "email": "m", "score": "007"}, {"id": 2, "score": 1.5}],
        ),
        (3, 2, "completed", "crm_contacts", NON_OBJECT_BODIES),
        (
            4,
            1,
            "completed",
            "v1_bank.transactions",
            [
                *NON_OBJECT_BODIES,
                *transactions,
                {"pending": 0, "splits": {}, "amount": "1"},
            ],
        ),
        (
            5,
            1,
            "failed",
            "reports",
            [{"sections": make_sections(14)}, {"other": {"sections": [{}]}}],
        ),
        *[
            (98, day, "completed", "spelled", [body, {"id": 2**53 + day % 2}])
            for day, body in enumerate(JSON_FORMAT_VARIANTS)
        ],
        (
            98,
            9,
            "running",
            "spelled",
            [*JSON_FORMAT_VARIANTS, {"id": 1, "n": 2**53}, {"id": "1", "n": 2**53 + 1}],
        ),
    ]


def make_landing_files():
    older_run_dir = "t/007/a/b/01-03-2024 10:00:00"
    newer_run_dir = "t/007/a/b/02-02-2025 00:00:00"
    bills = {
        "data": [
            {"id": 1.0, "amount": 3, "entries": {}},
            5,
            {"id": 2, "paid": "true", "entries": [1e2, {"a": None}]},
        ]
    }
    return {
        **{
            f"{older_run_dir}/od_response/bad_{i}.json": body
            for i, body in enumerate(NON_OBJECT_BODIES)
        },
        f"{newer_run_dir}/od_response/_a+b%20.json": [
            *DOCUMENT_SHAPES[4:12],
            json.dumps(DOCUMENT_SHAPES[5]),
            '"{}"',
            "{} x",
            [{}],
        ],
        f"{newer_run_dir}/od_response/deeper/x.json": bills,
        f"{newer_run_dir}/OD_RESPONSE/x.json.gz": bills,
        f"{newer_run_dir}/03-03-2024 10:00:00/od_response/x.json": bills,
        "t/s/barren/01-03-2024 10:00:00/od_response/x.json": {"id": 1},
        "t/s/barren/02-03-2024 10:00:00/od_response/x.json": "",
        "t/s/e/30-02-2024 10:00:00/01-03-2024 24:00:00/1-03-2024 10:00:00/od_response/x.json": {
            "data": {"0": {}}
        },
        "t/s/01-03-2024 10:00:00/od_response/x.json": [bills],
        "t.json//x": bills,
    }


def make_log_events():
    """Return log events as (job ID, kind, table name, record count, minutes since START)."""
    kinds_by_job = [
        ["completed"],
        ["failed", "completed"],
        ["failed"],
        ["Failed"],
        ["no_data", "completed"],
        ["completed"],
        ["failed"],
        ["failed"],
    ]
    events = [
        (job_id, kind, None, None, job_id // 2)
        for job_id, kinds in enumerate(kinds_by_job)
        for kind in kinds
    ]
    loads = [
        (0, "T", 1),
        (0, "T", 11),
        (0, "U", None),
        (0, "V", 10),
        (0, None, 4),
        (5, "T", 5),
        (5, "V", 5),
        (None, "t", 3),
        (1, "T", None),
    ]
    return events + [
        (job_id, "written", table, record_count, 9)
        for job_id, table, record_count in loads
    ]


def make_edge_case_rows():
    """Return the edge-case rows to append, keyed by table name."""
    ids = count(FIRST_ID)
    scans, responses = make_api_traffic()
    runs = [(next(ids), *run) for run in make_snapshots()]
    statement = {
        "statement_no": None,
        "paid": TIMES[1],
        "earnings": [None, {}, {"kind": "k", "cents": -5, "codes": []}],
        "deductions": [None],
    }
    pay_responses = [
        None,
        {"worker_key": "hot", "body": {"statements": [None, statement, statement]}},
        {"body": {"statements": [statement]}},
        {},
    ]
    extracts = {
        f"t/a/endpoints/{name}.csv": (content, START)
        for name, content in CSV_FILES.items()
    }
    for api, age in {
        "due": timedelta(days=1),
        "fresh": timedelta(days=1, microseconds=-1),
    }.items():
        extracts |= {
            f"t/{api}/total/x": (None, datetime(2024, 4, 1, tzinfo=UTC) - age),
            f"t/{api}/endpoints/T.csv": ("A\n1", START),
        }
    extracts |= dict.fromkeys(
        [
            "t/short",
            "t/b/total",
            "t/a/total/too/deep",
            "t/a/endpoints/x.CSV",
            "../_/endpoints/a b.csv",
        ],
        ("A\n1", START),
    )
    logs = [
        {
            "log_id": next(ids),
            "endpoint_id": 99,
            "job_id": job_id,
            "kind": kind,
            "table_name": table,
            "records": record_count,
        }
        | dict.fromkeys(
            ["logged_at", "received_at"], START + timedelta(minutes=minutes)
        )
        for job_id, kind, table, record_count, minutes in make_log_events()
    ]
    return {
        "endpoint_specs": endpoint_specs(),
        "scan_requests": [
            {
                "request_id": next(ids),
                "endpoint_id": endpoint_id,
                "account_id": 1,
                "queued_at": START,
            }
            | {"params": None if value is None else make_pairs(("s", str(value)))}
            for endpoint_id, value in scans
        ],
        "api_responses": [
            {
                "response_id": next(ids),
                "endpoint_id": endpoint_id,
                "http_method": "GET",
                "url": f"{HOST}/{url}",
            }
            | {
                "status": status,
                "body": serialize_body(body),
                "fetched_at": START,
                "elapsed_ms": len(url),
            }
            for endpoint_id, url, status, body in responses
        ],
        "sync_runs": [
            {
                "run_id": run_id,
                "endpoint_id": endpoint_id,
                "started_at": START + timedelta(days=day),
                "status": status,
            }
            for run_id, endpoint_id, day, status, _, _ in runs
        ],
        "raw_documents": [
            {
                "doc_id": next(ids),
                "endpoint_id": endpoint_id,
                "endpoint_name": name,
                "run_id": run_id,
                "account_id": 1,
            }
            | {
                "page_no": (-1, 2, 3, 7, 2**31 - 1)[i % 5],
                "pos": 0,
                "landed_at": START,
                "body": serialize_body(body),
            }
            for run_id, endpoint_id, _, _, name, bodies in runs
            for i, body in enumerate(bodies)
        ],
        "warehouse_workers": [
            {
                "worker_gid": f"g{i}",
                "tenant": "Odd Tenant",
                "worker_key": key,
                "department": f"d{i}",
                "updated_at": START if i < 12 else None,
            }
            for i, key in enumerate(["hot"] * 230 + ["HOT", None, *TEXTS])
        ],
        "keyed_replies": [
            {
                "reply_id": next(ids),
                "endpoint_id": 7,
                "worker_key": key,
                "body": serialize_body(body),
            }
            for key, body in KEYED_REPLIES
        ],
        "pay_batches": [
            {
                "batch_id": next(ids),
                "endpoint_id": 1,
                "run_id": runs[0][0],
                "landed_at": START,
                "warnings": [None],
                "responses": batch_responses,
            }
            for batch_responses in (None, [], pay_responses, pay_responses)
        ],
        "landing_files": [
            {
                "file_path": path,
                "modified_at": START,
                "size_bytes": 1,
                "content": serialize_body(content),
            }
            for path, content in make_landing_files().items()
        ],
        "extract_files": [
            {
                "file_path": path,
                "modified_at": modified_at,
                "size_bytes": 1,
                "content": content,
            }
            for path, (content, modified_at) in extracts.items()
        ],
        "endpoint_logs": logs + logs[::2],
    }
