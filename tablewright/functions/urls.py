"""Column expressions for merging key-value settings and building URLs from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_set(setting: str | Column) -> Column:
    """Check whether a string setting is neither null nor empty."""
    return F.coalesce(F.length(setting) > 0, F.lit(False))


def merge_pairs_to_map(*arrays: Column) -> Column:
    """Merge arrays of ``key``/``value`` structs into a single map.

    Null arrays, keys and values are skipped. A duplicate key keeps its first position and its last value.
    """
    pairs = F.filter(
        F.flatten(F.array_compact(F.array(*arrays))),
        lambda pair: pair.key.isNotNull() & pair.value.isNotNull(),
    )
    keys = F.array_distinct(pairs.getField("key"))
    values = F.transform(
        keys,
        lambda key: F.element_at(
            F.filter(pairs, lambda pair: pair.key == key), -1
        ).value,
    )
    return F.map_from_arrays(keys, values)


def build_url(base_url: Column, path: Column, parameters: Column) -> Column:
    """Build a URL from a base, path and query parameter map. Only spaces are encoded; the rest is sent verbatim."""
    query = F.array_join(
        F.zip_with(F.map_keys(parameters), F.map_values(parameters), _format_parameter),
        "&",
    )
    return _escape_spaces(
        F.concat(
            base_url, F.lit("/"), F.concat_ws("?", path, F.nullif(query, F.lit("")))
        )
    )


def add_parameter(url: Column, name: Column, value: Column) -> Column:
    separator = F.when(url.contains("?"), "&").otherwise("?")
    return F.concat(
        url, separator, _escape_spaces(_format_parameter(name, value.cast("string")))
    )


def _format_parameter(name: Column, value: Column) -> Column:
    return F.concat(name, F.lit("="), value)


def _escape_spaces(text: Column) -> Column:
    return F.replace(text, F.lit(" "), F.lit("%20"))
