"""Split rules that map document values to tables, rows and cells.

All operations are lazy and require no schema or shuffle. The input has one row per document, with
``source_name``, ``root_gid`` and the variant column ``doc``; other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.frames import with_column_evaluated_once
from tablewright.functions.keys import row_key
from tablewright.functions.names import clean_name, key_name, sql_list, unescape_pointer
from tablewright.functions.variants import (
    SCALAR_KINDS,
    ends_in_object,
    is_array_sql,
    is_object_sql,
)
from tablewright.operators.fragments import FRAGMENT, merge_fragment_nodes
from tablewright.operators.walk import (
    COMPILED_LEVELS,
    ELEMENT_STEP,
    descend,
    with_node_attributes,
    start_walk,
    skip_levels,
    walk_on,
)


class Policy(Enum):
    """Controls how deeply documents are normalized."""

    DEFAULT = "default"
    """Create tables for the five common array shapes, shorten column names and convert timestamps."""
    LOSSLESS = "lossless"
    """Create a table for every array and a column for every scalar, leaving strings unchanged."""
    ROOT_ONLY = "root_only"
    """Create only the root table of ``DEFAULT``."""


# Shapes use the notation from ``walk``: "m" is an object member and "e" is an array element.
# Arrays that become tables by default: y[], y[].a[], y[].a.b[], y[].a[].c[] and y[].a.b[].d[].
FIRST_LEVEL = "me"
SECOND_LEVEL = ("meme", "memme")
THIRD_LEVEL = ("mememe", "memmeme")
# Default maximum depth for flattening a row's nested objects; deeper tables have no limit.
ROOT_DEPTH = 3
FIRST_LEVEL_DEPTH = 2

# Number of additional levels compiled for the few values nested below the shallow traversal.
_DEEP_LEVELS = 4

_ROW_SHAPES = ("", FIRST_LEVEL, *SECOND_LEVEL, *THIRD_LEVEL)
_ROW_SHAPE_PREFIXES = sorted(
    {shape[:length] for shape in THIRD_LEVEL for length in range(len(shape) + 1)}
)
# Matches scalars retained as cells: those within the depth limits of root and first-level rows, and all
# those within a second-level row except the non-object elements of its own arrays.
_KEPT_SCALAR_SHAPE = (
    rf"^(m{{1,{ROOT_DEPTH}}}|me|mem{{1,{FIRST_LEVEL_DEPTH}}}(em(m.*|em.*)?)?)$"
)


def split_rows(documents: DataFrame) -> DataFrame:
    """Return the rows produced by the default policy, with the ``pointer`` and ``gid`` of each row and its parent."""
    return _row_nodes(documents).select(
        *[name for name in documents.columns if name != "doc"],
        "pointer",
        _parent_location(F.col("pointer"), F.col("shape")).alias("parent_pointer"),
        *row_key_columns(),
    )


def extract_child_rows(documents: DataFrame, policy: Policy) -> DataFrame:
    """Return all child table rows with their ``route``, ``pointer``, keys and the variant column ``element``."""
    # Re-extracting the value drops the rest of the document's member names from the variant metadata.
    element_template = "variant_get({value}, '$')"
    if policy is Policy.LOSSLESS:
        nodes = start_walk(documents)
        for _ in range(COMPILED_LEVELS):
            nodes = descend(nodes, keep_parents=True, scalar_members=False).filter(
                "open OR endswith(shape, 'e')"
            )
        nodes = walk_on(nodes, facts={"element": element_template}, levels=1)
    else:
        nodes = _row_nodes(documents).withColumn(
            "element", F.expr(element_template.format(value="value"))
        )
    passthrough_columns = [
        name for name in documents.columns if name not in ("doc", FRAGMENT)
    ]
    rows = merge_fragment_nodes(nodes.filter(F.col("shape").endswith("e")))
    return rows.select(
        *passthrough_columns, "route", "pointer", *row_key_columns(), "element"
    )


def row_key_columns() -> list[Column]:
    """Return ``gid`` and ``parent_gid`` for the row that a node represents or belongs to."""
    root_gid = F.col("root_gid")
    pointer = F.col("pointer")
    row_shape = F.rtrim("shape", F.lit("m"))
    return [
        row_key(root_gid, _truncate_location(pointer, row_shape)).alias("gid"),
        row_key(root_gid, _parent_location(pointer, row_shape)).alias("parent_gid"),
    ]


def catalog_tables(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows produced by the default policy, grouped by ``keys``, table, parent table and key column."""
    route_counts = (
        _row_nodes(documents)
        .groupBy(*keys, "source_name", "route", "shape", "is_object")
        .count()
    )
    table_columns = _table_columns(F.col("route"), F.col("shape"), ~F.col("is_object"))
    return route_counts.groupBy(*keys, *table_columns).agg(
        F.sum("count").alias("row_count")
    )


def extract_root_cells(documents: DataFrame) -> DataFrame:
    """Return the non-null scalar nodes that the default policy retains in root rows."""
    return with_node_attributes(_root_nodes(documents, keep_parents=False)).filter(
        F.col("kind").isin(*SCALAR_KINDS)
    )


def find_dropped_scalars(documents: DataFrame) -> DataFrame:
    """Return the non-null scalar nodes that the default policy excludes from every table."""
    scalars = walk_on(
        _root_members(documents, keep_parents=False),
        kinds=SCALAR_KINDS,
        levels=COMPILED_LEVELS - 1,
    )
    return scalars.filter(
        _is_excluded_kind() | ~F.col("shape").rlike(_KEPT_SCALAR_SHAPE)
    )


def walk_with_policy(
    documents: DataFrame, policy: Policy, facts: Mapping[str, str]
) -> DataFrame:
    """Traverse the documents as deeply as the policy requires and return nodes for :func:`classify`."""
    if policy is Policy.ROOT_ONLY:
        return walk_shallow(documents, policy, facts)
    return merge_fragment_nodes(
        walk_on(
            _first_level(documents, policy), facts=facts, levels=COMPILED_LEVELS - 1
        )
    )


def walk_shallow(
    documents: DataFrame, policy: Policy, facts: Mapping[str, str]
) -> DataFrame:
    """Return the :func:`walk_with_policy` nodes down to ``COMPILED_LEVELS``. Uses no fold, so it is fully compiled."""
    if policy is Policy.ROOT_ONLY:
        nodes = _with_null_objects_win(_root_nodes(documents, keep_parents=True))
    else:
        nodes = _first_level(documents, policy)
        for _ in range(COMPILED_LEVELS - 1):
            nodes = descend(nodes, keep_parents=True)
    return merge_fragment_nodes(with_node_attributes(nodes, facts))


def walk_deep(
    documents: DataFrame, policy: Policy, facts: Mapping[str, str]
) -> DataFrame:
    """Return the :func:`walk_with_policy` nodes below :func:`walk_shallow`, for a policy that traverses arrays."""
    deep_nodes = skip_levels(_first_level(documents, policy), COMPILED_LEVELS)
    return merge_fragment_nodes(walk_on(deep_nodes, facts=facts, levels=_DEEP_LEVELS))


def classify(nodes: DataFrame, policy: Policy) -> DataFrame:
    """Classify nodes under the policy using only their ``route``, ``kind`` and ``objects_win``.

    ``row_route`` and the table name columns identify a node's row, and ``pointer`` locates it within that
    row. A node is the row itself (``is_row``), one of its cells (``is_cell``), or neither: a null, a container,
    or an element of an excluded kind (``outvoted``). Nodes outside the policy's shape and depth limits are dropped.
    """
    kind = F.col("kind")
    row_shape = F.col("row_shape")
    depth = F.length("shape") - F.length("row_shape")
    step_codes = F.transform(
        F.split("route", "/"),
        lambda step: F.when(step == ELEMENT_STEP[1:], "e").otherwise("m"),
    )
    annotated_nodes = (
        nodes.withColumn("shape", F.substr(F.array_join(step_codes, ""), F.lit(2)))
        .withColumn("row_shape", F.rtrim("shape", F.lit("m")))
        .withColumn("row_route", _truncate_location(F.col("route"), row_shape))
    )
    if policy is Policy.LOSSLESS:
        in_scope = F.lit(True)
        is_excluded = F.lit(False)
        keep_array = F.lit(False)
        is_scalar_row = F.lit(False)
    else:
        is_scalar_row = (F.col("shape") == FIRST_LEVEL) & ~kind.isin("object", "array")
        depth_limit = (
            F.when(row_shape == "", ROOT_DEPTH)
            .when(row_shape == FIRST_LEVEL, FIRST_LEVEL_DEPTH)
            .otherwise(depth)
        )
        in_scope = (
            row_shape.isin(*_ROW_SHAPES)
            & (depth <= depth_limit)
            & ((depth > 0) | (kind == "object") | is_scalar_row)
        )
        is_excluded = _is_excluded_kind()
        keep_array = row_shape.isin(*THIRD_LEVEL) | (
            row_shape.isin(*SECOND_LEVEL) & (depth > 1)
        )
    return annotated_nodes.filter(in_scope).select(
        *nodes.columns,
        "row_route",
        *_table_columns(F.col("row_route"), row_shape, is_scalar_row),
        is_scalar_row.alias("is_scalar_row"),
        F.substr("route", F.length("row_route") + 1).alias("pointer"),
        is_excluded.alias("outvoted"),
        (~is_excluded & (depth == 0)).alias("is_row"),
        (
            ~is_excluded & (kind.isin(*SCALAR_KINDS) | ((kind == "array") & keep_array))
        ).alias("is_cell"),
    )


def array_name(row_route: Column) -> Column:
    """Return the name of the member that holds a row's source array."""
    return unescape_pointer(
        F.substring_index(F.replace(row_route, F.lit(ELEMENT_STEP)), "/", -1)
    )


def _root_nodes(documents: DataFrame, *, keep_parents: bool) -> DataFrame:
    nodes = start_walk(documents)
    for _ in range(ROOT_DEPTH):
        nodes = descend(nodes, enter_arrays=False, keep_parents=keep_parents)
    return nodes


def _first_level(documents: DataFrame, policy: Policy) -> DataFrame:
    if policy is Policy.DEFAULT:
        return _root_members(documents, keep_parents=True)
    return _with_null_objects_win(descend(start_walk(documents), keep_parents=True))


def _with_null_objects_win(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("objects_win", F.lit(None).cast("boolean"))


def _root_members(
    documents: DataFrame, *, keep_parents: bool, scalar_members: bool = True
) -> DataFrame:
    """Expand the root's members and flag whether each array retains its object or its scalar elements."""
    members = descend(
        start_walk(documents), keep_parents=keep_parents, scalar_members=scalar_members
    )
    keep_objects = ends_in_object(F.col("value"))
    keep_objects = (
        F.coalesce(f"{FRAGMENT}.objects_win", keep_objects)
        if FRAGMENT in documents.columns
        else keep_objects
    )
    return with_column_evaluated_once(members, "objects_win", keep_objects)


def _is_excluded_kind() -> Column:
    """Check whether a value comes from a root array element whose kind (object or not) differs from the last one's."""
    from_object = (F.col("shape") != FIRST_LEVEL) | (F.col("kind") == "object")
    return F.col("shape").startswith(FIRST_LEVEL) & (
        from_object != F.col("objects_win")
    )


def _row_nodes(documents: DataFrame) -> DataFrame:
    """Return the default policy's row nodes with an ``is_object`` flag, pruning other nodes during traversal."""
    is_object = is_object_sql("value")
    is_array = is_array_sql("value")
    nodes = _root_members(documents, keep_parents=True, scalar_members=False)
    nodes = descend(nodes.filter(f"NOT open OR objects_win OR {is_array}")).filter(
        f"shape = '' OR (open AND if(objects_win, {is_object}, NOT ({is_object} OR {is_array})))"
    )
    for _ in range(max(map(len, THIRD_LEVEL)) - len(FIRST_LEVEL)):
        shape_filter = f"if(open, shape IN {sql_list(_ROW_SHAPE_PREFIXES)}, shape IN {sql_list(_ROW_SHAPES)})"
        nodes = descend(nodes, keep_parents=True, scalar_members=False).filter(
            shape_filter
        )
    nodes = nodes.selectExpr(
        "*", f"coalesce(kind = 'object', {is_object}) AS is_object"
    )
    return nodes.filter(f"is_object OR shape = '{FIRST_LEVEL}'")


def _truncate_location(location: Column, shape: Column) -> Column:
    """Truncate a pointer or route to the number of steps in ``shape``."""
    return F.call_function("substring_index", location, F.lit("/"), F.length(shape) + 1)


def _parent_location(location: Column, shape: Column) -> Column:
    """Return the parent row's pointer or route, or null for the root."""
    return F.when(
        shape != "",
        _truncate_location(
            location, F.rtrim(F.left(shape, F.length(shape) - 1), F.lit("m"))
        ),
    )


def _table_columns(route: Column, shape: Column, is_scalar_row: Column) -> list[Column]:
    def get_table_name(route: Column) -> Column:
        named_steps = F.regexp_replace(
            route, rf"(?<=\Q{ELEMENT_STEP}\E)\Q{ELEMENT_STEP}\E", "/item"
        )
        return clean_name(
            F.concat(
                "source_name",
                unescape_pointer(F.replace(named_steps, F.lit(ELEMENT_STEP))),
            )
        )

    table_name = get_table_name(route)
    primary_key = key_name(
        F.when(is_scalar_row, clean_name(array_name(route))).otherwise(table_name)
    )
    return [
        table_name.alias("table_name"),
        get_table_name(_parent_location(route, shape)).alias("parent_table"),
        primary_key.alias("own_key"),
    ]
