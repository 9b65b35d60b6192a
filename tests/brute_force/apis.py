"""Sequential reference implementations of the API ingestion queries."""

import base64
import hashlib
import re
from collections import Counter
from itertools import count

from tests.brute_force.files import as_boolean, as_double, as_long
from tests.brute_force.json_rules import (
    INVALID,
    iter_cells,
    normalize_name,
    get,
    group_by_key,
    get_identifier,
    number,
    parse,
    format_json_pointer,
    iter_table_rows,
    count_rows_by_table,
    infer_typed_column,
)


def merge_pairs(*pair_lists):
    pairs = [pair for entries in pair_lists for pair in entries or () if pair]
    return {pair["key"]: pair["value"] for pair in pairs if None not in pair.values()}


def with_parameters(url, parameters):
    for name, value in parameters:
        url += f"{'&' if '?' in url else '?'}{name}={value}"
    return url.replace(" ", "%20")


def scans(tables, paging=None):
    """Yield (scan, endpoint spec, start URL) for each scan whose endpoint has a data URL."""
    specs = {
        spec.endpoint_id: spec
        for spec in tables.endpoint_specs
        if spec.data_url and paging in (None, spec.paging)
    }
    for scan in tables.scan_requests:
        if spec := specs.get(scan.endpoint_id):
            yield (
                scan,
                spec,
                with_parameters(
                    f"{spec.data_url}/{spec.endpoint}",
                    merge_pairs(spec.params, scan.params).items(),
                ),
            )


def make_replay_fetcher(tables, first_tries=False):
    """Return a function that replays the recorded status and parsed body for a URL."""
    responses = sorted(
        tables.api_responses, key=lambda row: row.response_id, reverse=first_tries
    )
    by_url = {row.url: row for row in responses}
    return lambda url: (
        (by_url[url].status, parse(by_url[url].body))
        if url in by_url
        else (None, INVALID)
    )


def offset_pages(spec, start_url, fetch):
    status, probe = fetch(start_url)
    paging_values = [
        get_identifier(probe, path) if path else None
        for path in (spec.count_path, spec.limit_path)
    ]
    if (
        status in (200, 202)
        and spec.offset_param
        and all(re.fullmatch("-?[0-9]+", text or "") for text in paging_values)
    ):
        total, limit = map(int, paging_values)
        for offset in range(0, total, limit) if limit > 0 else ():
            url = with_parameters(start_url, [(spec.offset_param, offset)])
            status, page = fetch(url)
            yield url, status, (
                page if status in (200, 202) and isinstance(page, dict) else None
            )


def fixed_limit_pages(spec, start_url, fetch):
    if (spec.static_limit or 0) > 0 and spec.offset_param and spec.limit_param:
        for offset in count(0, spec.static_limit):
            url = with_parameters(
                start_url,
                [(spec.offset_param, offset), (spec.limit_param, spec.static_limit)],
            )
            status, page = fetch(url)
            page = page if status == 200 and isinstance(page, list) else None
            yield url, page
            if not page:
                return


def is_error_page(page):
    return (
        isinstance(page, dict)
        and "status_code" in page
        and number(page, "status_code") != 200
    )


def linked_pages(spec, url, fetch):
    visited, outcome = set(), "more"
    while outcome == "more":
        visited.add(url)
        status, page = fetch(url)
        next_url = (
            (get(page, spec.next_path, "string") or "").strip()
            if spec.next_path
            else ""
        )
        if status != 200 or not isinstance(page, dict) or is_error_page(page):
            outcome = "failed"
        elif not next_url or next_url in visited:
            outcome = "cycle" if next_url else "end"
        yield url, outcome, page
        url = next_url


def keyed_lookups(tables):
    """Yield (endpoint spec, lookup key, request count, latest response row or None) for keyed endpoints."""
    latest_responses = {
        (row.endpoint_id, row.worker_key): row
        for row in sorted(tables.keyed_replies, key=lambda row: row.reply_id)
    }
    for spec in tables.endpoint_specs:
        key_counts = Counter(
            row.worker_key
            for row in tables.warehouse_workers
            if row.tenant == spec.tenant and row.worker_key is not None
        )
        for key, request_count in key_counts.items() if spec.paging == "keyed" else ():
            yield spec, key, request_count, latest_responses.get(
                (spec.endpoint_id, key)
            )


def build_request_urls(tables):
    for scan, spec, url in scans(tables):
        yield scan.request_id, spec.http_method, url, merge_pairs(spec.payload) or None


def resolve_request_headers(tables):
    fetch = make_replay_fetcher(tables)
    headers_by_endpoint = {}
    for spec in tables.endpoint_specs:
        pairs = [
            pair for pair in spec.headers or () if pair and None not in pair.values()
        ]
        headers = headers_by_endpoint[spec.endpoint_id] = {
            pair["key"].lower(): pair["value"] for pair in pairs
        }
        status, auth_body = fetch(spec.auth_url)
        tokens = {
            "bearer": spec.access_token,
            "exchange": status == 200 and get(auth_body, "access_token", "string"),
        }
        if spec.auth_mode == "basic" and spec.username and spec.password:
            headers["authorization"] = (
                "Basic "
                + base64.b64encode(f"{spec.username}:{spec.password}".encode()).decode()
            )
        elif tokens.get(spec.auth_mode):
            headers.setdefault("authorization", "Bearer " + tokens[spec.auth_mode])
        if "authorization" in headers:
            headers["authorization"] = hashlib.sha256(
                headers["authorization"].encode()
            ).hexdigest()
    return [
        (scan.request_id, *header)
        for scan in tables.scan_requests
        for header in headers_by_endpoint.get(scan.endpoint_id, {}).items()
    ]


def fetch_offset_pages(tables):
    fetch = make_replay_fetcher(tables)
    for scan, spec, start_url in scans(tables, "offset"):
        for page_no, (url, status, page) in enumerate(
            offset_pages(spec, start_url, fetch)
        ):
            items = get(page, "items", "array")
            yield scan.request_id, page_no, url, status, (
                None if items is None else len(items)
            )


def fetch_until_empty(tables):
    fetch = make_replay_fetcher(tables)
    for scan, spec, start_url in scans(tables, "fixed_limit"):
        for page_no, (url, page) in enumerate(
            fixed_limit_pages(spec, start_url, fetch)
        ):
            outcome = (
                ("failed", None)
                if page is None
                else ("data" if page else "end", len(page))
            )
            yield scan.request_id, page_no, url, *outcome


def follow_next_links(tables):
    fetch = make_replay_fetcher(tables)
    for scan, spec, start_url in scans(tables, "next_link"):
        for page_no, (url, outcome, _) in enumerate(
            linked_pages(spec, start_url, fetch)
        ):
            yield scan.request_id, page_no, url, outcome


def fetch_by_keys(tables):
    for spec, key, request_count, row in keyed_lookups(tables):
        response = row and parse(row.body)
        outcome = (
            "missing"
            if row is None
            else "answered" if isinstance(response, dict) else "malformed"
        )
        declared_count = get(response, "body.paging.count", "integer")
        statements = get(response, "body.statements", "array")
        actual_count = None if statements is None else len(statements)
        is_truncated = (
            None not in (declared_count, actual_count) and declared_count > actual_count
        )
        yield spec.endpoint_id, key, request_count, outcome, get(
            response, "code", "integer"
        ), declared_count, actual_count, is_truncated


def gate_responses(tables):
    paging_by_endpoint = {
        spec.endpoint_id: spec.paging for spec in tables.endpoint_specs
    }
    for row in tables.api_responses:
        paging = paging_by_endpoint.get(row.endpoint_id)
        page = parse(row.body)
        reasons = {
            "no_answer": row.status is None,
            "bad_status": row.status != 200 and (row.status, paging) != (202, "offset"),
            "empty": not (row.body or "").strip(" \t\r\n")
            or (paging == "none" and page in (None, [], {})),
            "malformed": not isinstance(page, dict | list),
            "refused": paging == "next_link" and is_error_page(page),
        }
        yield row.response_id, row.endpoint_id, next(
            (reason for reason, applies in reasons.items() if applies), "ok"
        )


def extract_paging_fields(tables):
    paths = {
        spec.endpoint_id: (spec.count_path, spec.limit_path, spec.next_path)
        for spec in tables.endpoint_specs
    }
    for row in tables.api_responses:
        yield (
            row.response_id,
            *[
                get_identifier(parse(row.body), path) if path else None
                for path in paths.get(row.endpoint_id, [None] * 3)
            ],
        )


def pages_to_documents(tables):
    token_urls = {spec.auth_url for spec in tables.endpoint_specs}
    for row in tables.api_responses:
        page = parse(row.body)
        for pos, doc in enumerate(page if isinstance(page, list) else [page]):
            if (
                isinstance(doc, dict)
                and row.status in (200, 202)
                and row.url not in token_urls
            ):
                yield row.response_id, pos, row.endpoint_id, len(doc), get_identifier(
                    doc, "id"
                ), doc


def collect_scan_pages(spec, start_url, fetch):
    """Return a scan's pages. A None entry marks a failed page, which invalidates the scan."""
    if spec.paging == "offset":
        return [page for _, _, page in offset_pages(spec, start_url, fetch)]
    if spec.paging == "fixed_limit":
        return [page for _, page in fixed_limit_pages(spec, start_url, fetch)]
    if spec.paging == "next_link":
        return [
            None if outcome == "failed" else page
            for _, outcome, page in linked_pages(spec, start_url, fetch)
        ]
    status, page = fetch(start_url)
    return [
        (
            page
            if spec.paging == "none"
            and status == 200
            and page
            and isinstance(page, dict | list)
            else None
        )
    ]


def collect_endpoint_documents(tables, paging=None):
    """Return the spec and (account ID, document) pairs, in fetch order, for each endpoint with documents."""
    fetch = make_replay_fetcher(tables)
    docs_by_endpoint = group_by_key([])
    for scan, spec, start_url in sorted(
        scans(tables, paging), key=lambda entry: entry[0].request_id
    ):
        pages = collect_scan_pages(spec, start_url, fetch)
        items = [
            item
            for page in pages
            if None not in pages
            for item in (page if isinstance(page, list) else [page])
        ]
        docs_by_endpoint[spec.endpoint_id] += [
            (scan.account_id, item) for item in items if isinstance(item, dict)
        ]
    for spec, _, request_count, row in keyed_lookups(tables) if paging is None else ():
        response = row and parse(row.body)
        docs_by_endpoint[spec.endpoint_id].append(
            (
                0,
                {
                    "responses": (
                        [response] * request_count if isinstance(response, dict) else []
                    )
                },
            )
        )
    return [
        (spec, docs_by_endpoint[spec.endpoint_id])
        for spec in tables.endpoint_specs
        if docs_by_endpoint[spec.endpoint_id]
    ]


def published_rows(tables, paging=None):
    """Yield (endpoint spec, table name, rows), excluding the root tables of keyed endpoints."""
    for spec, docs in collect_endpoint_documents(tables, paging):
        rows = [
            row
            for _, doc in docs
            for row in iter_table_rows(doc)
            if row.level or spec.paging != "keyed"
        ]
        for table, table_rows in group_by_key(
            (normalize_name(spec.custom_name or spec.endpoint, *row.steps), row)
            for row in rows
        ).items():
            yield spec, table, table_rows


def synced_tables(tables, paging):
    return [
        (spec.endpoint_id, table, len(rows))
        for spec, table, rows in published_rows(tables, paging)
    ]


def sync_offset_endpoints(tables):
    return synced_tables(tables, "offset")


def sync_fixed_limit_endpoints(tables):
    return synced_tables(tables, "fixed_limit")


def sync_next_link_endpoints(tables):
    return synced_tables(tables, "next_link")


def sync_unpaged_endpoints(tables):
    return synced_tables(tables, "none")


def published_columns(spec, table, rows):
    """Yield each column's name, type and stored values."""
    endpoint_name = spec.custom_name or spec.endpoint
    used_names = set()
    for row in rows:
        used_names.add(
            (table if isinstance(row.value, dict) else normalize_name(*row.steps))
            + "_GID"
        )
        used_names.add(
            normalize_name(endpoint_name, *row.parent) + "_GID"
            if row.level
            else "TABLEPREFIX"
        )
    values_by_path = group_by_key(
        (path, value) for row in rows for path, value in iter_cells(row)
    )
    for path in sorted(values_by_path, key=format_json_pointer):
        base = (
            normalize_name(
                *(path[-2:] if not rows[0].level else path or rows[0].steps[-2:])
            )
            or "_"
        )
        column = next(
            candidate
            for n in count(1)
            if (candidate := base if n == 1 else f"{base}_{n}") not in used_names
        )
        used_names.add(column)
        yield column, *infer_typed_column(values_by_path[path])


def read_published_cells(tables):
    output_types = ("timestamp", "boolean", "bigint", "double", "array", "string")
    for spec, table, rows in published_rows(tables):
        for column, data_type, values in published_columns(spec, table, rows):
            for value in values:
                typed_values = (
                    value if output_type == data_type else None
                    for output_type in output_types
                )
                yield spec.endpoint_id, table, column, data_type, *typed_values


def sync_to_tenant_warehouses(tables):
    for spec, table, rows in published_rows(tables):
        values = [
            value
            for _, _, column_values in published_columns(spec, table, rows)
            for value in column_values
        ]
        bool_count = sum(isinstance(value, bool) for value in values)
        bool_string_count = values.count("true") + values.count("false")
        if spec.paging == "fixed_limit" and len(rows[0].steps) <= 4:
            bool_count, bool_string_count = 0, bool_count + bool_string_count
        if spec.destination_type != "Tableau":
            destination = (
                spec.tenant,
                spec.database_name.upper(),
                spec.schema_name.upper(),
            )
            yield spec.endpoint_id, table, *destination, len(
                rows
            ), bool_count, bool_string_count


def sync_to_extract_bundles(tables):
    parsers = {
        "boolean": as_boolean,
        "bigint": as_long,
        "double": as_double,
        "string": str,
    }
    published_tables = sorted(
        published_rows(tables), key=lambda entry: entry[0].endpoint_id
    )
    latest_extracts = {
        (entry[0].tenant, entry[0].api, entry[1]): entry
        for entry in published_tables
        if entry[0].destination_type == "Tableau"
    }
    for spec, table, rows in latest_extracts.values():
        for column, _, values in published_columns(spec, table, rows):
            if csv_values := list(filter(None, map(str, values))):
                data_type = next(
                    name
                    for name, parser in parsers.items()
                    if None not in map(parser, csv_values)
                )
                abs_sum = (
                    sum(abs(float(text)) for text in csv_values)
                    if data_type in ("bigint", "double")
                    else None
                )
                yield spec.tenant, spec.api, table, column, data_type, len(rows), len(
                    csv_values
                ), abs_sum


def resume_stopped_scans(tables):
    def run_scan(spec, start_url, fetch):
        """Return the responses by URL and pages before the first failure, plus the failed page number, if any."""
        requested_urls = []
        pages = collect_scan_pages(
            spec, start_url, lambda url: requested_urls.append(url) or fetch(url)
        )
        if spec.paging == "offset":
            status, probe = fetch(start_url)
            total, limit = (
                get_identifier(probe, path) or ""
                for path in (spec.count_path, spec.limit_path)
            )
            if status not in (200, 202) or not re.fullmatch(
                "([0-9]+|-0+) 0*[1-9][0-9]*", f"{total} {limit}"
            ):
                return {}, [], -1
        valid_pages = pages[: [*pages, None].index(None)]
        successful_urls = requested_urls[: len(valid_pages) + (spec.paging == "offset")]
        return (
            {url: fetch(url) for url in successful_urls},
            valid_pages,
            len(valid_pages) if None in pages else None,
        )

    fetch_first = make_replay_fetcher(tables, first_tries=True)
    fetch_latest = make_replay_fetcher(tables)
    for scan, spec, start_url in scans(tables):
        required_settings = {
            "offset": [spec.count_path, spec.limit_path, spec.offset_param],
            "fixed_limit": [
                spec.offset_param,
                spec.limit_param,
                (spec.static_limit or 0) > 0,
            ],
        }
        if all(
            required_settings.get(spec.paging, [spec.paging in ("none", "next_link")])
        ):
            cached_responses, initial_pages, resume_page = run_scan(
                spec, start_url, fetch_first
            )
            _, pages, failed_page = run_scan(
                spec,
                start_url,
                lambda url: cached_responses.get(url) or fetch_latest(url),
            )
            outcome = (
                "completed"
                if resume_page is None
                else "resumed" if failed_page is None else "failed"
            )
            items = [
                item
                for page in pages
                for item in (page if isinstance(page, list) else [page])
            ]
            doc_count = sum(isinstance(item, dict) for item in items) * (
                outcome != "failed"
            )
            page_counts = len(initial_pages), len(pages) - len(initial_pages)
            yield scan.request_id, spec.endpoint_id, outcome, resume_page, *page_counts, doc_count


def sync_keyed_endpoints(tables):
    row_counts = Counter()
    for spec, _, request_count, row in keyed_lookups(tables):
        endpoint_name = spec.custom_name or spec.endpoint
        response = row and parse(row.body)
        for table, row_count in count_rows_by_table(
            endpoint_name,
            [{"responses": [response]}] if isinstance(response, dict) else [],
        ).items():
            if table != normalize_name(endpoint_name):
                row_counts[spec.endpoint_id, table] += row_count * request_count
    return [(*key, row_count) for key, row_count in row_counts.items()]


def sync_all_endpoints(tables):
    sync_by_paging = {
        "offset": sync_offset_endpoints,
        "next_link": sync_next_link_endpoints,
        "fixed_limit": sync_fixed_limit_endpoints,
        "none": sync_unpaged_endpoints,
        "keyed": sync_keyed_endpoints,
    }
    counts_by_endpoint = group_by_key(
        (endpoint_id, row_count)
        for sync in sync_by_paging.values()
        for endpoint_id, _, row_count in sync(tables)
    )
    for spec in tables.endpoint_specs:
        row_counts = counts_by_endpoint[spec.endpoint_id]
        outcome = (
            "unsupported"
            if spec.paging not in sync_by_paging
            else "loaded" if row_counts else "no_data"
        )
        yield (
            spec.endpoint_id,
            outcome,
            "csv" if spec.destination_type == "Tableau" else "warehouse",
            len(row_counts),
            sum(row_counts),
        )
