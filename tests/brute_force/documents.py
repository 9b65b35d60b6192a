"""Reference implementations of the raw document queries. Each maps tables (lists of rows) to the expected rows."""

from collections import Counter
from itertools import count, pairwise

from tests.brute_force.json_rules import (
    NUMBERS,
    SCALARS,
    iter_cells,
    select_root_elements,
    normalize_name,
    get,
    group_by_key,
    get_identifier,
    parse_timestamp,
    kind,
    walk_json,
    number,
    get_array_objects,
    parse,
    format_json_path,
    format_json_pointer,
    canonicalize_json,
    split_by_type,
    iter_table_rows,
    count_rows_by_table,
)


def documents(tables, name=None):
    parsed = [
        (row, parse(row.body))
        for row in tables.raw_documents
        if name in (None, row.endpoint_name)
    ]
    return [(row, doc) for row, doc in parsed if isinstance(doc, dict)]


def completed_runs(tables):
    sorted_runs = sorted(tables.sync_runs, key=lambda run: (run.started_at, run.run_id))
    return group_by_key(
        (run.endpoint_id, run) for run in sorted_runs if run.status == "completed"
    )


def group_documents_by_run(tables, name=None):
    return group_by_key(
        ((row.endpoint_id, row.run_id), (row, doc))
        for row, doc in documents(tables, name)
    )


def current_documents(tables, name=None):
    run_docs = group_documents_by_run(tables, name)
    return [
        pair
        for endpoint, runs in completed_runs(tables).items()
        for pair in run_docs[endpoint, runs[-1].run_id]
    ]


def group_values_by_path(docs, key_fn):
    return group_by_key(
        ((*key_fn(row), format_json_path(steps)), value)
        for row, doc in docs
        for steps, value in walk_json(doc)
        if steps
    )


def endpoint_name_key(row):
    return (row.endpoint_name,)


def get_latest_records(docs):
    """Return the row with the greatest doc_id for each account and record id."""
    sorted_docs = sorted(docs, key=lambda pair: pair[0].doc_id)
    return {
        (row.account_id, get_identifier(doc, "id")): row
        for row, doc in sorted_docs
        if get_identifier(doc, "id") is not None
    }


def get_strings(value, *paths):
    return [get(value, path, "string") for path in paths]


def integers(value, path):
    array = get(value, path, "array")
    return (
        None
        if array is None
        else [item if kind(item) == "integer" else None for item in array]
    )


def line_amount(line):
    quantity = number(line, "qty")
    price = number(line, "price.amt")
    return None if None in (quantity, price) else quantity * price


def flatten_company_roots(tables):
    for row, doc in documents(tables, "companies"):
        yield (
            row.doc_id,
            "companies",
            get(doc, "id", "integer"),
            *get_strings(doc, "name", "code", "industry"),
            get(doc, "active", "boolean"),
            get(doc, "employees", "integer"),
            number(doc, "balance"),
            get(doc, "founded", "string"),
            *map(parse_timestamp, get_strings(doc, "created", "updated", "closed")),
            *get_strings(doc, "note", "rating", "address.city", "address.country"),
            number(doc, "address.geo.lat"),
            number(doc, "address.geo.lon"),
        )


def flatten_root_cells(tables):
    for row, doc in documents(tables):
        for steps, value in iter_cells(next(iter_table_rows(doc))):
            yield row.doc_id, format_json_pointer(steps), normalize_name(
                *steps[-2:]
            ), *split_by_type(value)


def assign_row_keys(tables):
    for row, doc in documents(tables):
        for table_row in iter_table_rows(doc):
            yield row.doc_id, format_json_pointer(table_row.steps), (
                None
                if table_row.parent is None
                else format_json_pointer(table_row.parent)
            )


def unnest_invoices(tables):
    for row, doc in documents(tables, "companies"):
        for pos, invoice in select_root_elements(get(doc, "invoices", "array") or []):
            status, issued, currency = get_strings(
                invoice, "status", "issued", "currency"
            )
            numeric_fields = number(invoice, "total"), get(
                invoice, "terms.days", "integer"
            )
            yield row.doc_id, pos, get(
                invoice, "no", "integer"
            ), status, parse_timestamp(issued), currency, *numeric_fields


def invoice_lines(tables):
    for row, doc in documents(tables, "companies"):
        for invoice_pos, invoice in get_array_objects(doc, "invoices"):
            for line_pos, line in get_array_objects(invoice, "lines"):
                yield (row.doc_id, invoice_pos, line_pos), line


def unnest_invoice_lines(tables):
    for line_key, line in invoice_lines(tables):
        price = (
            number(line, "price.amt"),
            get(line, "price.fx.ccy", "string"),
            number(line, "price.fx.rate"),
        )
        yield *line_key, get(line, "sku", "string"), get(
            line, "qty", "integer"
        ), *price, integers(line, "price.hist")


def unnest_line_taxes(tables):
    for line_key, line in invoice_lines(tables):
        for pos, tax in get_array_objects(line, "taxes"):
            yield *line_key, pos, number(tax, "pct"), get(
                tax, "rule.code", "string"
            ), integers(tax, "refs")


def unnest_root_scalar_arrays(tables):
    for row, doc in documents(tables):
        for table_row in iter_table_rows(doc):
            if not isinstance(table_row.value, dict):
                yield row.doc_id, *table_row.steps, *split_by_type(table_row.value)


def unnest_object_scalar_arrays(tables):
    for row, doc in documents(tables):
        for steps, value in walk_json(doc):
            if list(map(type, steps)) == [str, str, int] and kind(value) in (
                "null",
                *SCALARS,
            ):
                yield row.doc_id, *steps, *split_by_type(value)


def split_mixed_field(tables):
    for row, doc in documents(tables, "crm_contacts"):
        phone = doc.get("phone")
        if isinstance(phone, list):
            routed = [
                (pos, "object_row" if isinstance(item, dict) else "scalar_row", item)
                for pos, item in select_root_elements(phone)
            ]
        else:
            routed = (
                []
                if phone is None
                else [(-1, "prefixed" if isinstance(phone, dict) else "column", phone)]
            )
        for pos, target, value in routed:
            yield row.doc_id, pos, target, *split_by_type(value), *get_strings(
                value, "kind", "number"
            )


def union_drifted_runs(tables):
    for row, doc in documents(tables, "v1_bank.transactions"):
        drifted_fields = (
            number(doc, "amount"),
            get_identifier(doc, "ref"),
            get(doc, "teller", "integer"),
        )
        yield row.doc_id, row.run_id, get(doc, "id", "string"), *drifted_fields, get(
            doc, "channel", "string"
        )


def roll_up_report_sections(tables):
    def iter_descendants(parent, path):
        for pos, section in get_array_objects(parent, "sections"):
            yield (*path, str(pos)), section
            yield from iter_descendants(section, (*path, str(pos)))

    for row, doc in documents(tables, "reports"):
        for path, section in iter_descendants(doc, ()):
            subtree = [section, *[node for _, node in iter_descendants(section, ())]]
            fields = get(section, "name", "string"), get(section, "cents", "integer")
            cents = sum(get(node, "cents", "integer") or 0 for node in subtree)
            yield row.doc_id, ".".join(path), ".".join(path[:-1]) or None, len(
                path
            ), *fields, len(subtree), cents


def normalize_documents(tables):
    counts = Counter(
        (
            normalize_name(row.endpoint_name, *table_row.steps),
            ".".join(steps) if steps else table_row.steps[0],
        )
        for row, doc in documents(tables)
        for table_row in iter_table_rows(doc)
        for steps, _ in iter_cells(table_row)
    )
    return [(*key, total) for key, total in counts.items()]


def normalize_lossless(tables):
    def split_path(steps):
        split_index = max(
            (i + 1 for i, step in enumerate(steps) if isinstance(step, int)), default=0
        )
        return format_json_path(steps[:split_index]), format_json_path(
            steps[split_index:]
        )

    scalars = (
        (row, steps, value)
        for row, doc in documents(tables)
        for steps, value in walk_json(doc)
        if kind(value) in SCALARS
    )
    for key, values in group_by_key(
        ((row.endpoint_name, *split_path(steps)), value)
        for row, steps, value in scalars
    ).items():
        length = sum(len(value) for value in values if isinstance(value, str))
        yield *key, len(values), length, float(
            sum(abs(value) for value in values if kind(value) in NUMBERS)
        )


def discover_tables(tables):
    counts = Counter()
    for row, doc in documents(tables):
        for table_row in iter_table_rows(doc):
            table = normalize_name(row.endpoint_name, *table_row.steps)
            parent = (
                ""
                if table_row.parent is None
                else normalize_name(row.endpoint_name, *table_row.parent)
            )
            key_column = (
                table
                if isinstance(table_row.value, dict)
                else normalize_name(table_row.steps[0])
            ) + "_GID"
            counts[row.endpoint_id, row.run_id, table, parent, key_column] += 1
    return [(*key, total) for key, total in counts.items()]


def find_vanished_tables(tables):
    run_docs = group_documents_by_run(tables)
    for endpoint, runs in completed_runs(tables).items():
        last_seen = {}
        for run in runs:
            row_counts = sum(
                (
                    count_rows_by_table(row.endpoint_name, [doc])
                    for row, doc in run_docs[endpoint, run.run_id]
                ),
                Counter(),
            )
            last_seen |= {
                table: (run.run_id, row_count)
                for table, row_count in row_counts.items()
            }
        yield from (
            (endpoint, table, *last_load)
            for table, last_load in last_seen.items()
            if last_load[0] != runs[-1].run_id
        )


def report_dropped_paths(tables):
    dropped_paths = []
    for row, doc in documents(tables):
        retained_paths = {
            steps
            for table_row in iter_table_rows(doc)
            for cell_steps, cell in iter_cells(table_row)
            for steps, _ in walk_json(cell, table_row.steps + cell_steps)
        }
        scalar_paths = [
            steps for steps, value in walk_json(doc) if kind(value) in SCALARS
        ]
        dropped_paths += [
            ((row.endpoint_name, format_json_path(steps)), row.doc_id)
            for steps in scalar_paths
            if steps not in retained_paths
        ]
    return [
        (*key, len(ids), len(set(ids)))
        for key, ids in group_by_key(dropped_paths).items()
    ]


def resolve_column_names(tables):
    fields = group_by_key(
        (row.endpoint_name, steps)
        for row, doc in documents(tables)
        for steps, _ in iter_cells(next(iter_table_rows(doc)))
    )
    for name, paths in fields.items():
        used_names = {"TABLEPREFIX", normalize_name(name) + "_GID"}
        for steps in sorted(set(paths), key=format_json_pointer):
            base = normalize_name(*steps[-2:])
            column = next(
                candidate
                for n in count(1)
                if (candidate := base if n == 1 else f"{base}_{n}") not in used_names
            )
            used_names.add(column)
            yield name, format_json_pointer(steps), normalize_name(name), base, column


def infer_document_schema(tables):
    for key, values in group_values_by_path(
        documents(tables), endpoint_name_key
    ).items():
        counts = Counter(map(kind, values))
        json_types = set(counts) - {"null"} or {"null"}
        data_type = (
            min(json_types)
            if len(json_types) == 1 or json_types == set(NUMBERS)
            else "mixed"
        )
        yield *key, data_type, *[
            counts[name] for name in ("null", *SCALARS, "object", "array")
        ]


def detect_timestamp_columns(tables):
    for key, values in group_values_by_path(
        documents(tables), lambda row: (row.endpoint_id, row.run_id)
    ).items():
        strings = [value for value in values if isinstance(value, str)]
        matches = sum(parse_timestamp(text) is not None for text in strings)
        if strings:
            yield *key, len(strings), matches, matches > 0


def promote_timestamps(tables):
    limits = {spec.endpoint_id: spec.format_limit for spec in tables.endpoint_specs}
    for (endpoint, _), docs in group_documents_by_run(tables).items():
        limit = limits.get(endpoint)
        sample = sorted(docs, key=lambda pair: pair[0].doc_id)[
            : None if limit is None else max(limit, 0)
        ]
        timestamp_fields = {
            name
            for _, doc in sample
            for name, value in doc.items()
            if parse_timestamp(value)
        }
        for row, doc in docs:
            yield from (
                (
                    row.doc_id,
                    name,
                    parse_timestamp(doc[name]),
                    not parse_timestamp(doc[name]),
                )
                for name in timestamp_fields
                if doc.get(name) is not None
            )


def detect_map_like_objects(tables):
    path_values = (
        ((row.endpoint_name, format_json_path(steps)), value)
        for row, doc in documents(tables)
        for steps, value in walk_json(doc)
    )
    for key, values in group_by_key(
        pair for pair in path_values if isinstance(pair[1], dict)
    ).items():
        distinct_keys = len(set().union(*values))
        max_keys = max(map(len, values))
        yield *key, len(
            values
        ), distinct_keys, max_keys, distinct_keys >= 20 and distinct_keys > 4 * max_keys


def detect_schema_drift(tables):
    run_docs = group_documents_by_run(tables)

    def infer_run_schema(run):
        values_by_path = group_values_by_path(
            run_docs[run.endpoint_id, run.run_id], lambda row: ()
        )
        types_by_path = {
            path: {"number" if kind(v) in NUMBERS else kind(v) for v in values}
            - {"null"}
            for (path,), values in values_by_path.items()
        }
        return {
            path: ",".join(sorted(json_types))
            for path, json_types in types_by_path.items()
            if json_types
        }

    for endpoint, runs in completed_runs(tables).items():
        for (_, old), (run, new) in pairwise(
            (run, infer_run_schema(run)) for run in runs
        ):
            for path in {*old, *new}:
                if old.get(path) != new.get(path):
                    change = (
                        "added"
                        if path not in old
                        else "removed" if path not in new else "retyped"
                    )
                    yield endpoint, run.run_id, path, change, old.get(path), new.get(
                        path
                    )


def profile_document_fields(tables):
    for key, values in group_values_by_path(
        current_documents(tables), lambda row: (row.endpoint_id,)
    ).items():
        scalars = [split_by_type(value) for value in values if kind(value) in SCALARS]
        numbers = [num for _, num, _ in scalars if num is not None]
        max_length = max(
            (len(text) for text, _, _ in scalars if text is not None), default=None
        )
        if scalars:
            null_count = sum(value is None for value in values)
            yield (
                *key,
                len(scalars),
                null_count,
                len(set(scalars)),
                min(numbers, default=None),
                max(numbers, default=None),
                max_length,
            )


def validate_declared_schema(tables):
    optional = {
        "currency": "string",
        "memo": "string",
        "pending": "boolean",
        "ref": "integer",
    }
    optional |= {"counterparty": "object", "splits": "array", "attachments": "array"}
    for row in tables.raw_documents:
        if row.endpoint_name != "v1_bank.transactions":
            continue
        doc = parse(row.body)
        if not isinstance(doc, dict):
            yield row.doc_id, "malformed", None, None
            continue
        required = {
            "id": get(doc, "id", "string"),
            "posted": parse_timestamp(doc.get("posted")),
            "amount": number(doc, "amount"),
        }
        invalid_fields = [name for name, value in required.items() if value is None]
        invalid_fields += [
            name
            for name, expected in optional.items()
            if kind(doc.get(name)) not in ("null", expected)
        ]
        yield (
            row.doc_id,
            "invalid" if invalid_fields else "ok",
            ",".join(sorted(invalid_fields)),
            ",".join(sorted(set(doc) - {*required, *optional})),
        )


def land_raw_documents(tables):
    owners = {
        spec.endpoint_id: (spec.tenant, spec.schema_name)
        for spec in tables.endpoint_specs
    }
    partitions = group_by_key(
        (
            (
                *owners.get(row.endpoint_id, ("unknown",) * 2),
                row.endpoint_name,
                row.run_id,
            ),
            row,
        )
        for row in tables.raw_documents
    )
    for key, rows in partitions.items():
        size_bytes = sum(len((row.body or "").encode()) for row in rows)
        yield *key, len(rows), sum(row.body is None for row in rows), size_bytes, max(
            row.landed_at for row in rows
        )


def replace_warehouse_table(tables):
    run_docs = group_documents_by_run(tables, "crm_contacts")
    for endpoint, runs in completed_runs(tables).items():
        loads = [
            run_docs[endpoint, run.run_id]
            for run in runs
            if run_docs[endpoint, run.run_id]
        ]
        for row, doc in loads[-1] if loads else ():
            fields = (
                get(doc, "id", "integer"),
                *get_strings(doc, "name", "mail", "email"),
                get(doc, "opt_in", "boolean"),
            )
            yield row.doc_id, endpoint, row.run_id, *fields, get_identifier(
                doc, "score"
            )


def flag_text(doc, name):
    return {True: "true", False: "false"}.get(get(doc, name, "boolean"))


def append_root_batches(tables):
    for row, doc in current_documents(tables, "v1_bank.transactions"):
        fields = (
            get(doc, "id", "string"),
            number(doc, "amount"),
            *get_strings(doc, "currency", "channel"),
            flag_text(doc, "pending"),
        )
        yield row.doc_id, row.endpoint_id, *fields, *get_strings(
            doc, "counterparty.name", "counterparty.bank.code"
        )


def export_csv_round_trip(tables):
    for row, doc in current_documents(tables, "companies"):
        leading_fields = (
            get(doc, "id", "integer"),
            *get_strings(doc, "name", "code", "industry"),
            flag_text(doc, "active"),
        )
        yield (
            row.doc_id,
            row.endpoint_id,
            *leading_fields,
            get(doc, "employees", "integer"),
            number(doc, "balance"),
            *get_strings(doc, "founded", "note"),
        )


def preview_loaded_tables(tables):
    root_rows = group_by_key(
        (row.endpoint_id, (row.doc_id, get_identifier(doc, "id")))
        for row, doc in current_documents(tables)
    )
    for endpoint, rows in root_rows.items():
        yield from (
            (endpoint, row_no, *row, len(rows))
            for row_no, row in enumerate(sorted(rows)[:10], 1)
        )


def publish_current_snapshots(tables):
    current_docs = group_by_key(
        (row.endpoint_id, doc) for row, doc in current_documents(tables)
    )
    for spec in tables.endpoint_specs:
        for table, row_count in count_rows_by_table(
            spec.custom_name or spec.endpoint, current_docs[spec.endpoint_id]
        ).items():
            message = f"{row_count} record(s) written to {spec.database_name}_{spec.schema_name}_{table}"
            yield spec.endpoint_id, table, (
                "csv" if spec.destination_type == "Tableau" else "warehouse"
            ), row_count, message


def stream_snapshot_refresh(tables):
    run_docs = group_documents_by_run(tables)
    for endpoint, runs in completed_runs(tables).items():
        for run in [run for run in runs if run_docs[endpoint, run.run_id]][-1:]:
            row_counts = sum(
                (
                    count_rows_by_table(row.endpoint_name, [doc])
                    for row, doc in run_docs[endpoint, run.run_id]
                ),
                Counter(),
            )
            yield from (
                (endpoint, table, run.run_id, row_count)
                for table, row_count in row_counts.items()
            )


def snapshots(tables):
    """Yield each endpoint, its completed runs in start order, and the deduplicated records of each run."""
    run_docs = group_documents_by_run(tables)
    for endpoint, runs in completed_runs(tables).items():
        yield endpoint, runs, [
            get_latest_records(run_docs[endpoint, run.run_id]) for run in runs
        ]


def upsert_latest_records(tables):
    for endpoint, _, run_snapshots in snapshots(tables):
        for record_key, rows in group_by_key(
            item for snapshot in run_snapshots for item in snapshot.items()
        ).items():
            yield (
                endpoint,
                *record_key,
                rows[-1].doc_id,
                rows[-1].run_id,
                rows[0].run_id,
                record_key not in run_snapshots[-1],
                rows[-1].body,
            )


def merge_snapshot_changes(tables):
    def count_table_rows(rows):
        return sum(
            (count_rows_by_table(row.endpoint_name, [parse(row.body)]) for row in rows),
            Counter(),
        )

    run_docs = group_documents_by_run(tables)
    for endpoint, runs in completed_runs(tables).items():
        stored = {}
        for run in (run for run in runs if run_docs[endpoint, run.run_id]):
            docs = run_docs[endpoint, run.run_id]
            incoming = get_latest_records(docs) | {
                row.doc_id: row
                for row, doc in docs
                if get_identifier(doc, "id") is None
            }
            matched_keys = incoming.keys() & stored
            unchanged_keys = {
                key
                for key in matched_keys
                if canonicalize_json(incoming[key].body)
                == canonicalize_json(stored[key].body)
            }
            inserted, deleted = (
                count_table_rows(rows[key] for key in rows.keys() - unchanged_keys)
                for rows in (incoming, stored)
            )
            stored = incoming | {key: stored[key] for key in unchanged_keys}
            row_counts = count_table_rows(stored.values())
            for name in row_counts + deleted:
                yield endpoint, run.run_id, name, inserted[name], deleted[
                    name
                ], row_counts[name]


def publish_table_versions(tables):
    run_docs = group_documents_by_run(tables)
    for endpoint, runs in completed_runs(tables).items():
        on_time_docs = {
            run.run_id: [
                (row, doc)
                for row, doc in run_docs[endpoint, run.run_id]
                if not run.finished_at or row.landed_at <= run.finished_at
            ]
            for run in runs
        }
        versions = []
        for run in sorted(
            runs,
            key=lambda run: (run.finished_at is None, run.finished_at or 0, run.run_id),
        ):
            if on_time_docs[run.run_id] and (
                not versions or runs.index(run) > runs.index(versions[-1][0])
            ):
                versions.append((run, on_time_docs[run.run_id]))
        for run in [run for run in runs if run_docs[endpoint, run.run_id]][-1:]:
            if len(run_docs[endpoint, run.run_id]) > len(on_time_docs[run.run_id]):
                versions.append((run, run_docs[endpoint, run.run_id]))
        for version_no, (run, docs) in enumerate(versions, 1):
            for name, row_count in sum(
                (count_rows_by_table(row.endpoint_name, [doc]) for row, doc in docs),
                Counter(),
            ).items():
                yield endpoint, version_no, name, run.run_id, row_count, version_no == len(
                    versions
                )


def build_record_history(tables):
    for endpoint, runs, run_snapshots in snapshots(tables):
        start_times = [run.started_at for run in runs] + [None]
        for key in set().union(*run_snapshots):
            bodies = [
                canonicalize_json(snapshot[key].body) if key in snapshot else None
                for snapshot in run_snapshots
            ]
            change_indices = [
                i for i, body in enumerate(bodies) if i == 0 or body != bodies[i - 1]
            ] + [len(bodies)]
            intervals = [
                (start, stop)
                for start, stop in pairwise(change_indices)
                if bodies[start] is not None
            ]
            for version, (start, stop) in enumerate(intervals, 1):
                yield (
                    endpoint,
                    *key,
                    version,
                    run_snapshots[start][key].doc_id,
                    start_times[start],
                    start_times[stop],
                    stop - start,
                )


def diff_snapshots(tables):
    for endpoint, _, run_snapshots in snapshots(tables):
        old, new = [{}, *run_snapshots][-2:]
        for key in {*old, *new}:
            if key not in old:
                yield endpoint, *key, "added", None, new[key].doc_id
            elif key not in new:
                yield endpoint, *key, "removed", old[key].doc_id, None
            elif canonicalize_json(old[key].body) != canonicalize_json(new[key].body):
                yield endpoint, *key, "changed", old[key].doc_id, new[key].doc_id


def find_repeated_records(tables):
    rows_by_key = group_by_key(
        ((row.endpoint_id, row.run_id, row.account_id, get_identifier(doc, "id")), row)
        for row, doc in documents(tables)
    )
    for key, rows in rows_by_key.items():
        if key[-1] is not None and len(rows) > 1:
            ids = [row.doc_id for row in rows]
            yield (
                *key,
                len(rows),
                len({row.page_no for row in rows}),
                len({canonicalize_json(row.body) for row in rows}),
                min(ids),
                max(ids),
            )


def stream_upsert_documents(tables):
    start_times = {
        (run.endpoint_id, run.run_id): run.started_at for run in tables.sync_runs
    }
    matched_rows = [
        (row, get_identifier(doc, "id"))
        for row, doc in documents(tables)
        if (row.endpoint_id, row.run_id) in start_times
    ]
    for key, rows in group_by_key(
        ((row.endpoint_id, row.account_id, record_id), row)
        for row, record_id in matched_rows
        if record_id is not None
    ).items():
        latest = max(
            rows,
            key=lambda row: (
                start_times[row.endpoint_id, row.run_id],
                row.run_id,
                row.doc_id,
            ),
        )
        yield *key, latest.doc_id, latest.run_id, latest.landed_at, len(rows)


def stream_new_paths(tables):
    occurrences_by_path = group_by_key(
        ((row.endpoint_id, path), (row.landed_at, row.doc_id))
        for row, doc in documents(tables)
        for path in {
            format_json_path(steps)
            for steps, value in walk_json(doc)
            if kind(value) in SCALARS
        }
    )
    return [
        (*key, min(entries)[0], max(entries)[0], min(entries)[1], len(entries))
        for key, entries in occurrences_by_path.items()
    ]


def revenue_by_industry(tables):
    companies = current_documents(tables, "companies")
    for key, docs in group_by_key(
        ((row.endpoint_id, get(doc, "industry", "string")), doc)
        for row, doc in companies
    ).items():
        invoices = [
            invoice for doc in docs for _, invoice in get_array_objects(doc, "invoices")
        ]
        lines = [
            line
            for invoice in invoices
            for _, line in get_array_objects(invoice, "lines")
        ]
        yield *key, len(docs), len(invoices), len(lines), float(
            sum(line_amount(line) or 0 for line in lines)
        )


def tax_by_rule_and_month(tables):
    taxes = []
    for row, doc in current_documents(tables, "companies"):
        for _, invoice in get_array_objects(doc, "invoices"):
            issued = parse_timestamp(invoice.get("issued"))
            for _, line in get_array_objects(invoice, "lines") if issued else ():
                for _, tax in get_array_objects(line, "taxes"):
                    key = (
                        row.endpoint_id,
                        f"{issued:%Y-%m}",
                        get(invoice, "currency", "string"),
                        get(tax, "rule.code", "string"),
                    )
                    taxes.append(
                        (
                            key,
                            (line_amount(line) or 0) * (number(tax, "pct") or 0) / 100,
                        )
                    )
    return [
        (*key, len(amounts), sum(amounts))
        for key, amounts in group_by_key(taxes).items()
    ]


def reconcile_invoice_totals(tables):
    for row, doc in current_documents(tables, "companies"):
        for pos, invoice in get_array_objects(doc, "invoices"):
            invoice_total = number(invoice, "total")
            amounts = [
                line_amount(line) or 0
                for _, line in get_array_objects(invoice, "lines")
            ]
            if invoice_total is None or abs(invoice_total - sum(amounts)) > 0.005:
                yield row.doc_id, pos, row.account_id, invoice_total, len(
                    amounts
                ), float(sum(amounts))


def unnest_pay_statements(tables):
    for batch in tables.pay_batches:
        for response_pos, response in get_array_objects(vars(batch), "responses"):
            for pos, statement in get_array_objects(response, "body.statements"):
                fields = (
                    statement["statement_no"],
                    parse_timestamp(statement["paid"]),
                    statement["method"],
                )
                net_fields = [
                    get(statement, f"net.{name}")
                    for name in ("cents", "currency", "bank.code", "shares")
                ]
                yield batch.batch_id, response_pos, pos, response[
                    "worker_key"
                ], *fields, *net_fields
