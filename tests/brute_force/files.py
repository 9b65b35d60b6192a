"""Reference implementations of the queries over landed JSON files and CSV extracts."""

import re
from datetime import UTC, datetime
from decimal import Decimal

from tests.brute_force.json_rules import (
    get,
    group_by_key,
    get_identifier,
    number,
    get_array_objects,
    parse,
    count_rows_by_table,
)


def parse_run_timestamp(text):
    try:
        parsed = datetime.strptime(text, "%d-%m-%Y %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None
    return parsed if f"{parsed:%d-%m-%Y %H:%M:%S}" == text else None


def response_files(tables):
    """Yield each response file's run key, path, and list of (position, is_double_encoded, document) tuples."""
    for file in tables.landing_files:
        parts = file.file_path.split("/")
        if (
            len(parts) >= 6
            and parts[-1].endswith(".json")
            and parts[-2] == "od_response"
            and parse_run_timestamp(parts[-3])
        ):
            content = parse(file.content)
            items = (
                content
                if isinstance(content, list)
                else [content] if isinstance(content, dict) else []
            )
            decoded = [
                (
                    pos,
                    isinstance(item, str),
                    parse(item) if isinstance(item, str) else item,
                )
                for pos, item in enumerate(items)
            ]
            run_key = (
                parts[0],
                parts[1],
                "/".join(parts[2:-3]),
                parse_run_timestamp(parts[-3]),
            )
            yield run_key, file.file_path, [
                entry for entry in decoded if isinstance(entry[2], dict)
            ]


def parse_landing_paths(tables):
    for file in tables.landing_files:
        parts = file.file_path.split("/")
        ts_index = next(
            (i for i in range(3, len(parts) - 2) if parse_run_timestamp(parts[i])), None
        )
        path_fields = (
            [None] * 5
            if ts_index is None
            else [
                *parts[:2],
                "/".join(parts[2:ts_index]),
                parse_run_timestamp(parts[ts_index]),
                "/".join(parts[ts_index + 1 : -1]),
            ]
        )
        yield file.file_path, *path_fields, parts[-1]


def list_landed_documents(tables):
    for _, path, docs in response_files(tables):
        yield from (
            (path, pos, is_encoded, len(doc), get_identifier(doc, "id"), doc)
            for pos, is_encoded, doc in docs
        )


def load_landing_area(tables):
    run_docs = group_by_key(
        (run_key, docs) for run_key, _, docs in response_files(tables)
    )
    for endpoint, run_key in {
        run_key[:3]: run_key for run_key in sorted(run_docs)
    }.items():
        row_counts = count_rows_by_table(
            endpoint[2], [doc for docs in run_docs[run_key] for _, _, doc in docs]
        )
        yield from (
            (*endpoint, table, row_count) for table, row_count in row_counts.items()
        )


def stream_landing_files(tables):
    for run_key, doc_counts in group_by_key(
        (run_key, len(docs)) for run_key, _, docs in response_files(tables)
    ).items():
        yield *run_key, len(doc_counts), sum(doc_counts), doc_counts.count(0)


def read_stored_bills(tables):
    for file in tables.landing_files:
        for pos, bill in (
            get_array_objects(parse(file.content), "data")
            if ".json" in file.file_path
            else ()
        ):
            payee, currency, due, approved = (
                get(bill, name, "string")
                for name in ("payee", "currency", "due", "approved")
            )
            leading_fields = (
                get(bill, "id", "integer"),
                payee,
                number(bill, "amount"),
                currency,
                due,
            )
            yield file.file_path, pos, *leading_fields, get(
                bill, "paid", "boolean"
            ), approved, get(bill, "entries", "array")


def read_csv(text):
    """Parse RFC 4180 CSV character by character. Return None for empty input, bad quoting or unequal field counts."""
    records = []
    fields = []
    field = ""
    state = "start"
    is_blank = True
    for char in re.findall(r"\r\n|.", (text or "") + "\r\n", re.DOTALL):
        if state == "quoted":
            state, field = (
                ("closed", field) if char == '"' else ("quoted", field + char)
            )
        elif char == '"' and state != "plain":
            state, field, is_blank = (
                "quoted",
                field + ('"' if state == "closed" else ""),
                False,
            )
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
            is_blank = False
        elif char in ("\n", "\r\n"):
            records += [] if is_blank else [[*fields, field]]
            fields = []
            field = ""
            state = "start"
            is_blank = True
        elif state == "closed" or char in '"\r':
            return None
        else:
            state = "plain"
            field = field + char
            is_blank = False
    return records if state != "quoted" and len(set(map(len, records))) == 1 else None


def csv_tables(tables):
    for file in tables.extract_files:
        parts = file.file_path.split("/")
        if len(parts) == 4 and parts[2] == "endpoints" and parts[3].endswith(".csv"):
            yield (parts[0], parts[1], parts[3].removesuffix(".csv")), file


def as_boolean(text):
    return {"true": True, "false": False}.get(text.lower())


def as_double(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def as_long(text):
    value = None if as_double(text) is None else Decimal(text)
    return (
        int(value)
        if value is not None and -(2**63) <= value < 2**63 and value == int(value)
        else None
    )


def get_parent_table(header):
    return (
        header[1].removesuffix("_GID")
        if header[1:] and header[1].endswith("_GID")
        else None
    )


def infer_csv_columns(tables):
    parsers = {"boolean": as_boolean, "bigint": as_long, "double": as_double}
    for table, file in csv_tables(tables):
        for pos, (name, *fields) in enumerate(
            zip(*read_csv(file.content) or [], strict=True)
        ):
            values = list(filter(None, fields))
            matching_types = [
                data_type
                for data_type, parser in parsers.items()
                if values and None not in map(parser, values)
            ]
            yield file.file_path, pos, table[2], name, [*matching_types, "string"][
                0
            ], len(values), len(fields) - len(values)


def read_bill_tables(tables):
    parsers = {"ID": as_long, "AMOUNT": as_double, "QTY": as_long, "PAID": as_boolean}
    columns = [
        "BILLS_GID",
        "ID",
        "PAYEE",
        "CODE",
        "AMOUNT",
        "QTY",
        "PAID",
        "DUE",
        "NOTE",
    ]
    for table, file in csv_tables(tables):
        header, *records = read_csv(file.content) or [[]]
        for record in records if table[2] == "BILLS" else ():
            fields = [
                record[header.index(name)] if name in header else "" for name in columns
            ]
            yield (
                *table[:2],
                *[
                    parsers.get(name, str)(field) if field else None
                    for name, field in zip(columns, fields, strict=True)
                ],
            )


def rebuild_stale_bundles(tables):
    paths = [
        (file.file_path.split("/"), file.modified_at) for file in tables.extract_files
    ]
    fresh_bundles = {
        tuple(parts[:2])
        for parts, modified_at in paths
        if len(parts) == 4
        and parts[2] == "total"
        and modified_at > datetime(2024, 3, 31, tzinfo=UTC)
    }
    for table, file in csv_tables(tables):
        if table[:2] in fresh_bundles:
            continue
        if parsed := read_csv(file.content):
            header, *records = parsed
            yield (
                *table,
                "bundled",
                len(records),
                len(header),
                sum(field != "" for record in records for field in record),
            )
        else:
            yield *table, "rejected", None, None, None


def check_extract_links(tables):
    parsed_tables = {
        table: parsed
        for table, file in csv_tables(tables)
        if (parsed := read_csv(file.content))
    }
    keys = {
        table: [record[0] for record in parsed[1:] if record[0]]
        for table, parsed in parsed_tables.items()
    }
    for table, (header, *records) in parsed_tables.items():
        parent = get_parent_table(header)
        parent_keys = set(keys.get((*table[:2], parent), ()))
        orphan_count = (
            None
            if parent is None
            else sum(record[1] not in parent_keys for record in records)
        )
        yield *table, parent, len(records), len(keys[table]) - len(
            set(keys[table])
        ), orphan_count


def recover_table_tree(tables):
    headers = {
        table: file.content.split("\n")[0].removesuffix("\r")
        for table, file in csv_tables(tables)
        if file.content
    }
    parents = {
        table: get_parent_table(header.split(",")) for table, header in headers.items()
    }
    for table in parents:
        lineage = [table]
        while (
            ancestor := (*table[:2], parents[lineage[-1]])
        ) in parents and ancestor not in lineage:
            lineage.append(ancestor)
        status = (
            "rooted"
            if ancestor[2] is None
            else "cyclic" if ancestor in lineage else "broken"
        )
        yield *table, parents[table], lineage[-1][2], len(lineage) - 1, status
