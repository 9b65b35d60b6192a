"""Pure-Python reference rules for parsing JSON and timestamps, and flattening documents into rows and cells."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from typing import Any, NamedTuple

INVALID = object()
SCALARS = ("boolean", "integer", "float", "string")
NUMBERS = ("integer", "float")


def parse(text, parse_float=float):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) != len(pairs):
            raise ValueError("repeated member")
        return dict(pairs)

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=reject_constant,
            parse_float=parse_float,
        )
    except (ValueError, TypeError):
        return INVALID


def kind(value):
    if type(value) is int:
        return "integer" if -(2**63) <= value < 2**63 else "float"
    type_names = {
        type(None): "null",
        bool: "boolean",
        float: "float",
        str: "string",
        dict: "object",
        list: "array",
    }
    return type_names.get(type(value))


def get(value, path, *json_types):
    """Return the value at a dotted path, or None if it is missing or matches none of ``json_types`` (when given)."""
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value if not json_types or kind(value) in json_types else None


def number(value, path):
    field_value = get(value, path, *NUMBERS)
    return None if field_value is None else float(field_value)


def get_identifier(value, path):
    field_value = get(value, path, "string", "integer")
    return None if field_value is None else str(field_value)


def get_array_objects(value, path):
    return [
        (pos, item)
        for pos, item in enumerate(get(value, path, "array") or [])
        if isinstance(item, dict)
    ]


def split_by_type(value):
    """Return a value as a (string, number, boolean) tuple with at most one non-null element."""
    wrapper = {"v": value}
    return (
        get(wrapper, "v", "string"),
        number(wrapper, "v"),
        get(wrapper, "v", "boolean"),
    )


def parse_timestamp(text):
    pattern = r"([1-9]\d{3})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|([+-])([01]\d):([0-5]\d))"
    match = re.fullmatch(pattern, text, re.ASCII) if isinstance(text, str) else None
    if not match:
        return None
    *fields, fraction, sign, hours, minutes = match.groups()
    try:
        local_time = datetime(
            *map(int, fields), int((fraction or "").ljust(6, "0")[:6]), tzinfo=UTC
        )
    except ValueError:
        return None
    return (
        local_time - int(f"{sign}1") * timedelta(hours=int(hours), minutes=int(minutes))
        if sign
        else local_time
    )


def canonicalize_json(text):
    """Return a hashable canonical form that is equal for two texts if and only if their JSON values are equal."""

    def to_hashable(value):
        if isinstance(value, dict):
            return frozenset((name, to_hashable(item)) for name, item in value.items())
        if isinstance(value, list):
            return ("array", *map(to_hashable, value))
        return (isinstance(value, bool), value)

    return to_hashable(parse(text, Decimal))


def walk_json(value, steps=()):
    """Yield (path steps, value) for every node, depth first. Steps are object keys and array indices."""
    yield steps, value
    children = (
        value.items()
        if isinstance(value, dict)
        else enumerate(value) if isinstance(value, list) else ()
    )
    for step, child in children:
        yield from walk_json(child, (*steps, step))


def format_json_path(steps):
    text = "".join("[]" if isinstance(step, int) else "." + step for step in steps)
    return text.removeprefix(".")


def format_json_pointer(steps):
    return "".join(
        "/" + str(step).replace("~", "~0").replace("/", "~1") for step in steps
    )


def normalize_name(*names):
    return (
        "_".join(name for name in names if isinstance(name, str))
        .upper()
        .replace(".", "_")
        .replace("/", "_")
    )


def select_root_elements(array):
    """Return the positions and elements of a root array that become rows."""
    candidates = [
        (pos, item) for pos, item in enumerate(array) if not isinstance(item, list)
    ]
    return [
        (pos, item)
        for pos, item in candidates
        if isinstance(item, dict) == isinstance(candidates[-1][1], dict)
    ]


class TableRow(NamedTuple):
    level: int
    steps: tuple
    parent: tuple | None
    value: Any


def iter_table_rows(document):
    """Yield a document's root and child table rows under the default normalization rules."""

    def iter_child_objects(parent, steps):
        for name, array in parent.items():
            for pos, item in enumerate(array if isinstance(array, list) else ()):
                if isinstance(item, dict):
                    yield (*steps, name, pos), item

    yield TableRow(0, (), None, document)
    for name, array in document.items():
        for pos, element in (
            select_root_elements(array) if isinstance(array, list) else ()
        ):
            yield TableRow(1, (name, pos), (), element)
            if not isinstance(element, dict):
                continue
            children = list(iter_child_objects(element, (name, pos)))
            for field_name, field in element.items():
                children += (
                    iter_child_objects(field, (name, pos, field_name))
                    if isinstance(field, dict)
                    else ()
                )
            for child_steps, child in children:
                yield TableRow(2, child_steps, (name, pos), child)
                for grandchild_steps, grandchild in iter_child_objects(
                    child, child_steps
                ):
                    yield TableRow(3, grandchild_steps, child_steps, grandchild)


def iter_cells(row):
    """Yield the field path and value of each cell in a row under the default normalization rules."""
    for steps, value in walk_json(row.value):
        if any(isinstance(step, int) for step in steps):
            continue
        if kind(value) in SCALARS and len(steps) <= {0: 3, 1: 2}.get(
            row.level, len(steps)
        ):
            yield steps, value
        if kind(value) == "array" and (
            row.level == 3 or (row.level == 2 and len(steps) > 1)
        ):
            yield steps, value


def infer_typed_column(values):
    """Return a column's inferred data type and its non-null values after casting."""
    json_types = set(map(kind, values))
    if timestamps := list(filter(None, map(parse_timestamp, values))):
        return "timestamp", timestamps
    for json_type, data_type in (
        ("boolean", "boolean"),
        ("integer", "bigint"),
        ("array", "array"),
    ):
        if json_types == {json_type}:
            return data_type, values
    if json_types <= set(NUMBERS) and all(
        kind(value) == "float" or float(value) == value for value in values
    ):
        return "double", list(map(float, values))
    return "string", [
        value if isinstance(value, str) else compact(value) for value in values
    ]


def compact(value):
    """Serialize a value to JSON like Spark, which formats 1e+22 as 1.0E22 and normalizes negative zero."""
    if isinstance(value, float):
        mantissa, _, exponent = repr(value + 0.0).partition("e")
        return f"{float(mantissa)}E{int(exponent)}" if exponent else mantissa
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def count_rows_by_table(name, documents):
    return Counter(
        normalize_name(name, *row.steps)
        for document in documents
        for row in iter_table_rows(document)
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
