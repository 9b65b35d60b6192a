"""Validate JSON syntax with no limit on token length or nesting depth.

Spark's parser returns null both for malformed JSON and for valid JSON that exceeds its limits. This check
distinguishes the two. It is much slower than the parser, so it is intended only for the few inputs the parser rejects.

The text is split at brackets and the segments are sorted by depth. This flattens every object and array, replacing
each nested container with a 0. Flat containers form a regular language, so one regex can validate the whole grammar.
"""

from __future__ import annotations

# The RFC 8259 grammar, without nesting. All quantifiers are possessive, so matching needs no backtracking stack.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_SCALAR = (
    rf"(?:{_STRING}|-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null)"
)
_VALUE = f"{_SPACE}{_SCALAR}{_SPACE}"
_MEMBER = f"{_SPACE}({_STRING}){_SPACE}:{_VALUE}"
_CONTAINER = rf"\[(?:{_VALUE}(?:,{_VALUE})*+|{_SPACE})\]|\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}"

_TOKEN_SEQUENCE = rf"\A(?:[ \t\r\n,:\[\]{{}}]++|{_SCALAR})*+\z"
_SEGMENT = rf'[\[\]{{}}](?:[^"\[\]{{}}]++|{_STRING})*+'
# The input is wrapped in an array, which must have exactly one element. NUL marks the start of each container.
_SINGLE_FLATTENED_VALUE = rf"\A 0 \x00\[{_VALUE}\](?:\x00(?:{_CONTAINER}))*+\z"
_STARTS_CONTAINER_SQL = "left({}, 1) IN ('[', '{{')"


def is_valid_json_sql(text: str) -> str:
    """Return SQL that checks whether ``text`` is exactly one JSON value with no duplicate keys in any object."""
    return f"""({text} RLIKE r'{_TOKEN_SEQUENCE}' AND exists(
        transform(array(regexp_extract_all(concat('[', {text}, ']'), r'{_SEGMENT}', 0)), parts -> {_flatten_segments_sql("parts")}),
        flat -> flat RLIKE r'{_SINGLE_FLATTENED_VALUE}' AND {_has_distinct_names_sql("flat")}))"""


def _flatten_segments_sql(segments: str) -> str:
    """Return SQL that concatenates segments in order of nesting depth. Each segment starts with a bracket."""
    segment = f"{segments}[place]"
    next_segment = f"get({segments}, place + 1)"
    fragment = f"""concat(if({_STARTS_CONTAINER_SQL.format(segment)}, concat(chr(0), {segment}), concat(' 0 ', substr({segment}, 2))),
        if(NOT {_STARTS_CONTAINER_SQL.format(next_segment)}, left({next_segment}, 1), ''))"""
    sort_entry = f"struct(depth AS depth, place AS place, {fragment} AS text)"
    sort_entries = (
        f"transform({_segment_depths_sql(segments)}, (depth, place) -> {sort_entry})"
    )
    return f"array_join(sort_array({sort_entries}).text, '')"


def _segment_depths_sql(segments: str) -> str:
    """Return SQL for segment depths as a recursive-doubling prefix sum. Appending in a fold would be quadratic."""
    return f"""aggregate(sequence(0, int(log2(size({segments})))),
        transform({segments}, segment -> if({_STARTS_CONTAINER_SQL.format("segment")}, 1, -1)),
        (sums, turn) -> transform(sums, (own, place) -> own + coalesce(get(sums, place - shiftleft(1, turn)), 0)))"""


def _has_distinct_names_sql(flattened: str) -> str:
    """Return SQL that checks each object's keys are unique. Keys are decoded so escapes cannot hide duplicates."""
    keys_per_object = rf"transform(split({flattened}, r'\x00'), one -> regexp_extract_all(one, r'\G[{{,]{_MEMBER}', 1))"
    decoded_key = "coalesce(CAST(try_parse_json(name) AS string), name)"
    return f"forall({keys_per_object}, names -> size(array_distinct(transform(names, name -> {decoded_key}))) = size(names))"
