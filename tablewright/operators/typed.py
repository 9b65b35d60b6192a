"""Split and tidy tables whose nesting is already typed, by walking their schema.

No job runs here: each table is a lazy scan, explode and projection of the input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from tablewright.functions.keys import document_key
from tablewright.functions.names import (
    KEY_SUFFIX,
    LINEAGE_COLUMN,
    clean_text,
    sql_name,
    to_pointer,
    unique_names,
)
from tablewright.operators.split import (
    FIRST_LEVEL,
    FIRST_LEVEL_DEPTH,
    ROOT_DEPTH,
    SECOND_LEVEL,
    THIRD_LEVEL,
    Policy,
)
from tablewright.operators.union import union_batches
from tablewright.operators.unnest import with_root_row_columns, unnest

MemberPath = tuple[str, ...]


def to_root_rows(frame: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Make each row of a typed table a keyed root row, ready for ``unnest``."""
    whole_row = F.struct(*map(sql_name, frame.columns))
    keyed = frame.select(
        *identity, document_key(*identity).alias("root_gid"), whole_row.alias("element")
    )
    return with_root_row_columns(keyed, F.col("element"))


def normalize_typed(
    frame: DataFrame,
    name: str,
    identity: Sequence[str],
    policy: Policy = Policy.DEFAULT,
) -> dict[str, DataFrame]:
    """Split a table with struct and array columns into keyed flat tables that keep their types.

    The rules and names are those of ``normalize``. The input may be a stream.
    """
    parts = defaultdict(list)
    table = clean_text(name)
    keys = {
        table + KEY_SUFFIX: F.col("gid"),
        LINEAGE_COLUMN: F.lit(name.replace("/", "_")),
    }
    for table_name, rows in _iter_tables(
        to_root_rows(frame, identity), table, keys, "", "", policy
    ):
        parts[table_name].append(rows)
    return {table_name: union_batches(batches) for table_name, batches in parts.items()}


def fields_by_table(
    schema: StructType, name: str, policy: Policy = Policy.DEFAULT
) -> dict[str, list[str]]:
    """Return the dotted fields of ``schema`` that each table of ``normalize_typed`` needs, to read no others."""
    fields = defaultdict(list)

    def visit(element: DataType, table: str, shape: str, path: MemberPath) -> None:
        leaves = list(_iter_leaf_fields(element))
        cells = [
            members
            for members, data_type in leaves
            if _is_cell(shape, members, data_type, policy)
        ]
        fields[table] += [".".join((*path, *members)) for members in cells or [()]]
        for members, data_type in leaves:
            child_shape = shape + "m" * len(members) + "e"
            if isinstance(data_type, ArrayType) and _makes_table(
                child_shape, data_type.elementType, policy
            ):
                visit(
                    data_type.elementType,
                    _child_table_name(table, members),
                    child_shape,
                    (*path, *members),
                )

    visit(schema, clean_text(name), "", ())
    return dict(fields)


def flatten_structs(frame: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Replace struct columns by one column per field, named by its path; arrays stay in their cells.

    Structs more than ``max_depth`` members deep stay whole.
    """
    paths = [members for members, _ in _iter_leaf_fields(frame.schema, max_depth)]
    names = dict(
        zip(
            sorted(paths, key=to_pointer),
            _column_names(sorted(paths, key=to_pointer)),
            strict=True,
        )
    )
    return frame.select(
        *[F.col(".".join(map(sql_name, path))).alias(names[path]) for path in paths]
    )


def booleans_to_text(frame: DataFrame) -> DataFrame:
    """Write every boolean column as ``true`` or ``false``; the numbers 0 and 1 are left alone."""
    flags = [
        field.name for field in frame.schema if isinstance(field.dataType, BooleanType)
    ]
    return frame.withColumns(
        {name: F.col(sql_name(name)).cast("string") for name in flags}
    )


def _iter_tables(
    rows: DataFrame,
    table: str,
    keys: dict[str, Column],
    shape: str,
    array_name: str,
    policy: Policy,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the table that ``rows`` make, and then the tables of the arrays inside them."""
    leaves = sorted(
        _iter_leaf_fields(rows.schema["element"].dataType),
        key=lambda leaf: to_pointer(leaf[0]),
    )
    cells = [
        members
        for members, data_type in leaves
        if _is_cell(shape, members, data_type, policy)
    ]
    short_names = shape == "" and policy is not Policy.LOSSLESS
    names = _column_names(
        [
            (members[-2:] if short_names else members) or (array_name,)
            for members in cells
        ],
        keys,
    )
    values = {
        name: reduce(Column.getField, members, F.col("element"))
        for name, members in zip(names, cells, strict=True)
    }
    yield table, rows.select(
        *[
            column.alias(name)
            for name, column in [*keys.items(), *sorted(values.items())]
        ]
    )

    for members, data_type in leaves:
        child_shape = shape + "m" * len(members) + "e"
        if not isinstance(data_type, ArrayType) or not _makes_table(
            child_shape, data_type.elementType, policy
        ):
            continue
        of_objects = isinstance(data_type.elementType, StructType)
        child = _child_table_name(table, members)
        child_array = members[-1] if members else array_name
        keyed_as = (
            child
            if of_objects or policy is Policy.LOSSLESS
            else clean_text(child_array)
        )
        [own_key] = unique_names([keyed_as + KEY_SUFFIX], reserved=[table + KEY_SUFFIX])
        child_keys = {own_key: F.col("gid"), table + KEY_SUFFIX: F.col("parent_gid")}
        children = unnest(
            rows, *members, keep_all=not of_objects or policy is Policy.LOSSLESS
        )
        yield from _iter_tables(
            children, child, child_keys, child_shape, child_array, policy
        )


def _child_table_name(table: str, members: MemberPath) -> str:
    return clean_text("_".join([table, *(members or ["item"])]))


def _iter_leaf_fields(
    data_type: DataType, max_depth: int | None = None, members: MemberPath = ()
) -> Iterator[tuple[MemberPath, DataType]]:
    if isinstance(data_type, StructType) and len(members) != max_depth:
        for field in data_type:
            yield from _iter_leaf_fields(
                field.dataType, max_depth, (*members, field.name)
            )
    else:
        yield members, data_type


def _column_names(
    paths: Sequence[MemberPath], reserved: Sequence[str] = ()
) -> list[str]:
    return unique_names([clean_text("_".join(path)) for path in paths], reserved)


def _is_cell(
    shape: str, members: MemberPath, data_type: DataType, policy: Policy
) -> bool:
    if isinstance(data_type, ArrayType):
        return policy is Policy.DEFAULT and (
            shape in THIRD_LEVEL or (shape in SECOND_LEVEL and len(members) > 1)
        )
    limit = {"": ROOT_DEPTH, FIRST_LEVEL: FIRST_LEVEL_DEPTH}.get(shape)
    return policy is Policy.LOSSLESS or limit is None or len(members) <= limit


def _makes_table(shape: str, element_type: DataType, policy: Policy) -> bool:
    if policy is not Policy.DEFAULT:
        return policy is Policy.LOSSLESS
    if shape == FIRST_LEVEL:
        return not isinstance(element_type, ArrayType)
    return shape in (*SECOND_LEVEL, *THIRD_LEVEL) and isinstance(
        element_type, StructType
    )
