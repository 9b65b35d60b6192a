"""Parse JSON text into documents: the objects that each become one row of a root table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.frames import with_column_evaluated_once, explode_children
from tablewright.functions.json_syntax import is_valid_json_sql
from tablewright.functions.keys import document_key
from tablewright.functions.names import sql_name
from tablewright.functions.variants import (
    as_identifier,
    is_object,
    get_member,
    member_names,
)

Reader = Callable[[Column], Column]
Fields = Mapping[str, Reader | tuple[str, Reader]]

OVERFLOW = "overflow"
VALID = "valid"
INVALID = "invalid"
TOO_LARGE = "too_large"
# Spark supports at most 1,000 nesting levels, 1,000 digits in a number, 50,000 characters in a name, 20 million in a
# string, and 128 MiB in a variant. Text shorter than this cannot exceed any of those limits.
_MIN_OVERFLOW_LENGTH = 1000
_OVERFLOW_MESSAGE = "a JSON value is too large or too deeply nested for Spark"

_OPENS_ARRAY = r"\A[ \t\r\n]*+\["
_OPENS_OBJECT = r"\A[ \t\r\n]*+\{"
_CONTAINER_START_PATTERN = r"\A[ \t\r\n]*+[\[{]"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-0\.0(?!\d)|\d[\d.E-]*+|[^"]'
_DOUBLE_SUFFIX_PATTERN = r"(?:\.0|E-?\d+)[,\]}]"


def with_overflow_flag(frame: DataFrame) -> DataFrame:
    """Add an ``overflow`` flag that this module's parsers set, instead of raising, when JSON exceeds Spark's limits.

    Flagged text is parsed as a single empty object. This lets a job fail only the affected endpoint.
    """
    return frame.withColumn(OVERFLOW, F.lit(False))


def json_parse_status(is_parsed: Column) -> Column:
    """Classify text parsed after :func:`with_overflow_flag` as ``valid``, ``invalid``, or valid but ``too_large``."""
    return F.when(F.col(OVERFLOW), TOO_LARGE).when(is_parsed, VALID).otherwise(INVALID)


def with_json(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Parse column ``text`` into the variant column ``name``, which is null for invalid JSON.

    Spark's parser rejects NaN and duplicate keys, but ignores trailing content after the first
    value. The text is therefore parsed as ``[text, sentinel]``, with its hash as the sentinel, which is
    the second element only if the text was exactly one value. JSON beyond the parser's limits is an error.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    sentinel_matches = F.try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    exploded = explode_children(
        frame.withColumn("_sealed", wrapped),
        F.when(sentinel_matches, F.col("_sealed")),
        outer=True,
    )
    parsed = exploded.filter("_pos IS NULL OR _pos = 0").drop(
        "_sealed", "_pos", "_name"
    )
    return _check_overflow(
        parsed.withColumnRenamed("_child", name), text, name, "parse_json('{}')"
    )


def with_json_items(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Parse a JSON array into an array of variants, and a JSON object into a single-element array.

    Any other input yields null. The variant size limit applies to each element, not to the whole array.
    """
    array_text = F.when(F.col(text).rlike(_OPENS_ARRAY), F.col(text)).when(
        F.col(text).rlike(_OPENS_OBJECT), F.concat(F.lit("["), text, F.lit("]"))
    )
    parsed = with_column_evaluated_once(
        frame, "_items", _parse_strictly(array_text, "array<variant>", '["%d"]')
    )
    is_single_value = F.col(text).rlike(_OPENS_ARRAY) | (F.array_size("_items") == 1)
    parsed = parsed.withColumn(name, F.when(is_single_value, F.col("_items"))).drop(
        "_items"
    )
    return _check_overflow(parsed, text, name, "array(parse_json('{}'))")


def with_member_texts(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Parse a JSON object of any size into a map of its members, keeping strings as is and other values as JSON.

    The map is null unless the text is a well-formed object. Nested values are not checked for duplicate keys.
    """
    parsed = with_column_evaluated_once(
        frame,
        name,
        _parse_strictly(F.col(text), "map<string, string>", '{"seal":"%d"}'),
    )
    parsed = _check_overflow(parsed, text, name, "map()", _OPENS_OBJECT)
    keys = F.map_keys(name)
    return parsed.withColumn(
        name, F.when(F.size(keys) == F.size(F.array_distinct(keys)), F.col(name))
    )


def parse_documents(frame: DataFrame, text: str = "body") -> DataFrame:
    """Keep the rows whose text is a valid JSON object, and add it as the variant ``doc``."""
    return with_json(frame, text, "doc").filter(is_object(F.col("doc")))


def parse_keyed_documents(raw_documents: DataFrame) -> DataFrame:
    """Parse rows of ``raw_documents`` and add the ``source_name`` and ``root_gid`` columns required for splitting."""
    return (
        parse_documents(raw_documents)
        .withColumns(
            {"source_name": F.col("endpoint_name"), "root_gid": document_key("doc_id")}
        )
        .drop("body")
    )


def explode_page_items(pages: DataFrame, text: str | None = None) -> DataFrame:
    """Explode each page's ``items`` into ``pos`` and ``item``. An empty page yields one row with both null.

    If ``text`` names the page's JSON column, each item's JSON is added as ``document``. This costs a second
    parse, but serializing the variant would turn the float 3.0 into 3.
    """
    arrays = {"item": F.col("items")}
    if text:
        item_texts = F.when(
            F.col(text).rlike(_OPENS_ARRAY), F.from_json(text, "array<string>")
        )
        arrays["document"] = item_texts.otherwise(F.array(text))
    zipped = F.arrays_zip(*[column.alias(name) for name, column in arrays.items()])
    passthrough_cols = [name for name in pages.columns if name not in ("items", text)]
    return pages.select(
        *passthrough_cols, F.posexplode_outer(zipped).alias("pos", "_item")
    ).select(*passthrough_cols, "pos", "_item.*")


def split_pages(pages: DataFrame, *, keep_text: bool = False) -> DataFrame:
    """Explode each response's ``body`` into one row per document, with ``pos`` and ``doc``.

    An object is one document, even when it is an envelope of many records. An array yields one per object element.
    """
    items = explode_page_items(
        with_json_items(pages, "body", "items"), "body" if keep_text else None
    ).drop("body")
    return items.filter(is_object(F.col("item"))).withColumnRenamed("item", "doc")


def select_fields(
    frame: DataFrame,
    passthrough_cols: Sequence[str | Column],
    variant_col: str,
    fields: Fields,
) -> DataFrame:
    """Select ``passthrough_cols``, followed by the given fields of a variant column.

    ``fields`` maps each output name to its reader, or to a dotted path and its reader. A reader references
    its value several times, so the values are extracted in a separate projection.
    """
    field_specs = {
        name: field if isinstance(field, tuple) else (name, field)
        for name, field in fields.items()
    }
    extracted = frame.select(
        *passthrough_cols,
        *[
            get_member(variant_col, *path.split(".")).alias(name)
            for name, (path, _) in field_specs.items()
        ],
    )
    return extracted.withColumns(
        {name: reader(F.col(name)) for name, (_, reader) in field_specs.items()}
    )


def record_id(id_member: str = "id") -> Column:
    """Return the source system's ID for the record in ``doc``."""
    return as_identifier(get_member("doc", id_member))


def document_summary() -> list[Column]:
    """Return the ``member_count`` and ``record_id`` columns for ``doc``."""
    return [
        F.size(member_names("doc")).alias("member_count"),
        record_id().alias("record_id"),
    ]


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add ``fingerprint``, a hash of the canonical JSON that identifies documents with equal JSON values.

    Serializing a variant sorts its keys and normalizes whitespace, escapes and trailing zeros. Only numbers
    written in scientific notation keep a different format, so they are normalized here.
    """
    text = F.col("_text")
    normalized = F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(_JSON_TOKEN), 0), _to_plain_decimal
        ),
        "",
    )
    canonical = F.when(text.rlike(_DOUBLE_SUFFIX_PATTERN), normalized).otherwise(text)
    return (
        documents.withColumn("_text", F.to_json("doc"))
        .withColumn("fingerprint", F.md5(canonical))
        .drop("_text")
    )


def _parse_strictly(text: Column, data_type: str, sentinel_format: str) -> Column:
    """Parse exactly one JSON value as ``data_type``, using a sentinel as :func:`with_json` does."""
    sentinel = F.format_string(sentinel_format, F.xxhash64(text))
    wrapped = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            (F.array_size(pair) == 2) & (F.to_json(F.get(pair, 1)) == sentinel),
            F.get(pair, 0),
        )

    return F.transform(F.array(wrapped), unwrap_if_valid)[0]


def _check_overflow(
    parsed: DataFrame,
    text: str,
    name: str,
    fallback_sql: str,
    start_pattern: str = _CONTAINER_START_PATTERN,
) -> DataFrame:
    """Raise, or set ``overflow``, where ``name`` is null although the text is valid JSON matching ``start_pattern``.

    The parsers return null for both oversized and invalid JSON, so these rows would otherwise be silently dropped.
    """
    text, value = sql_name(text), sql_name(name)
    overflow_sql = f"""{value} IS NULL AND octet_length({text}) >= {_MIN_OVERFLOW_LENGTH} AND {text} RLIKE r'{start_pattern}'
        AND {is_valid_json_sql(text)}"""
    if OVERFLOW in parsed.columns:
        fields_sql = f"if(lost, {fallback_sql}, {value}) AS {value}, {OVERFLOW} OR lost AS {OVERFLOW}"
    else:
        fields_sql = f"if(lost, raise_error('{_OVERFLOW_MESSAGE}'), {value}) AS {value}"
    passthrough_cols = [
        sql_name(column) for column in parsed.columns if column not in (name, OVERFLOW)
    ]
    return parsed.selectExpr(
        *passthrough_cols,
        f"inline(transform(array(({overflow_sql}) IS TRUE), lost -> struct({fields_sql})))",
    )


def _to_plain_decimal(token: Column) -> Column:
    """Format ``1.5E10``, ``1.0E-4`` or ``100.0`` as a plain decimal, leaving other tokens unchanged."""
    digits = F.regexp_replace(F.substring_index(token, "E", 1), r"\.|0+$", "")
    decimal_pos = F.substring_index(token, "E", -1).try_cast("int") + 1
    return (
        F.when(token == "-0.0", "0")
        .when(~token.rlike(r"^\d"), token)
        .when(~token.contains("E"), F.regexp_replace(token, r"\.0$", ""))
        .when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, "0"))
        .otherwise(
            F.concat(
                F.left(digits, decimal_pos),
                F.lit("."),
                F.substr(digits, decimal_pos + 1),
            )
        )
    )
