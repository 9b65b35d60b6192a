"""Naming conventions for tables, columns and keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key columns in published tables end in KEY_SUFFIX; root tables record their source in LINEAGE_COLUMN.
KEY_SUFFIX = "_GID"
LINEAGE_COLUMN = "TABLEPREFIX"


def clean_name(name: Column) -> Column:
    """Normalize a name for the warehouse: uppercase it and replace ``.`` and ``/`` with ``_``."""
    return F.upper(_replace(name, {".": "_", "/": "_"}))


def key_name(table: Column) -> Column:
    return F.concat(table, F.lit(KEY_SUFFIX))


def escape_pointer(name: Column) -> Column:
    """Escape a member name for use as a JSON Pointer segment."""
    return _replace(name, {"~": "~0", "/": "~1"})


def unescape_pointer(text: Column) -> Column:
    """Decode JSON Pointer escape sequences."""
    return _replace(text, {"~1": "/", "~0": "~"})


def full_column_name(pointer: Column) -> Column:
    """Derive a column name from the full path: ``/price/fx/rate`` becomes ``PRICE_FX_RATE``."""
    return clean_name(unescape_pointer(F.substr(pointer, F.lit(2))))


def root_column_name(pointer: Column) -> Column:
    """Derive a root column name from the last two path segments: ``/home/geo/lat`` becomes ``GEO_LAT``."""
    return clean_name(
        unescape_pointer(F.substring_index(F.substr(pointer, F.lit(2)), "/", -2))
    )


def clean_text(name: str) -> str:
    """Apply the :func:`clean_name` normalization to a Python string."""
    return name.replace(".", "_").replace("/", "_").upper()


def to_pointer(names: Iterable[str]) -> str:
    return "".join("/" + name.replace("~", "~0").replace("/", "~1") for name in names)


def from_pointer(pointer: str) -> tuple[str, ...]:
    return tuple(
        name.replace("~1", "/").replace("~0", "~") for name in pointer.split("/")[1:]
    )


def unique_names(base_names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Resolve name collisions in input order, using the first available of ``NAME``, ``NAME_2``, ``NAME_3``..."""
    used_names = set(reserved)
    names = []
    for base_name in base_names:
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        names.append(name)
    return names


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Quote text as a SQL literal; ``$`` is escaped so that Spark does not expand ``${...}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def sql_list(values: Iterable[str]) -> str:
    return "(" + ", ".join(map(sql_string, values)) + ")"


def _replace(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
