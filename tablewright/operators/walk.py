"""Flatten JSON documents of unknown schema into one row per value, in one pass and without a shuffle.

A DataFrame of *nodes* has the caller's own columns, the variant ``value``, and four representations
of that value's location. Spark prunes the location columns that a job does not use.

===========  ======================  ===========================================================
``path``     ``lines[].price.amt``   human-readable; the same for all elements of an array
``pointer``  ``/lines/2/price/amt``  a JSON Pointer, unique within the document
``route``    ``/lines/~*/price/amt`` the pointer without indices; unlike ``path``, unambiguous
``shape``    ``memm``                one letter per step: ``m`` for a member, ``e`` an element
===========  ======================  ===========================================================

:func:`descend` expands every node that is still ``open`` by one level. A chain of such steps
compiles into nested loops within a single stage. The few values nested deeper than the chain fall
back to a slower ``aggregate``, so there is no depth limit. Both share their expressions as SQL strings.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.frames import explode_children
from tablewright.functions.names import sql_list, sql_name, unescape_pointer
from tablewright.functions.variants import (
    CONTAINER_KINDS,
    KINDS,
    is_array_sql,
    is_object_sql,
    kind_sql,
    nesting_sql,
)

ELEMENT_STEP = "/~*"
COMPILED_LEVELS = 8

# The suffix appended to each location column when descending into an object member or an array element.
_ESCAPED_MEMBER_SQL = "concat('/', replace(replace({name}, '~', '~0'), '/', '~1'))"
_LOCATION_STEP_SQL = {
    "path": ("concat(if(at_top, '', '.'), {name})", "'[]'"),
    "pointer": (_ESCAPED_MEMBER_SQL, "concat('/', {pos})"),
    "route": (_ESCAPED_MEMBER_SQL, f"'{ELEMENT_STEP}'"),
    "shape": ("'m'", "'e'"),
}
_NODE_ATTRIBUTES = {
    "text_value": "CASE WHEN {kind} = 'string' THEN try_cast({value} AS string) END",
    "number_value": "CASE WHEN {kind} IN ('integer', 'float') THEN try_cast({value} AS double) END",
    "bool_value": "CASE WHEN {kind} = 'boolean' THEN try_cast({value} AS boolean) END",
    "size": """CASE {kind} WHEN 'object' THEN size(try_cast({value} AS map<string, struct<>>))
                           WHEN 'array' THEN size(try_cast({value} AS array<struct<>>)) END""",
}
_IS_CONTAINER_SQL = f"{is_object_sql('_child')} OR {is_array_sql('_child')}"
_STATE_COLUMNS = (*_LOCATION_STEP_SQL, "value", "kind", "open", "at_top")


def walk(
    df: DataFrame,
    column: str = "doc",
    *,
    kinds: Collection[str] = KINDS,
    include_root: bool = True,
    facts: Mapping[str, str] | None = None,
    levels: int = COMPILED_LEVELS,
) -> DataFrame:
    """Return a node for each value of the given kinds in ``column``, at any depth.

    Besides its location, a node has its ``kind``, the ``size`` of a container, and ``text_value``,
    ``number_value`` or ``bool_value`` for a scalar. ``facts`` adds more attributes, as SQL templates
    over ``{kind}`` and ``{value}``; the variant itself is dropped because it is expensive to pass
    downstream. ``levels`` is the length of the compiled chain and only affects performance.
    """
    nodes = start_walk(df, column)
    if not include_root:
        nodes = descend(nodes).filter("open")
        levels = levels - 1
    return walk_on(nodes, kinds=kinds, facts=facts, levels=levels)


def start_walk(df: DataFrame, column: str = "doc") -> DataFrame:
    """Start a traversal with the value in ``column`` as an open root node."""
    return df.selectExpr(
        *_columns_except(df, [column]),
        *[f"'' AS {location}" for location in _LOCATION_STEP_SQL],
        f"{sql_name(column)} AS value",
        "CAST(NULL AS string) AS kind",
        "true AS open",
        "true AS at_top",
    )


def descend(
    nodes: DataFrame,
    *,
    enter_arrays: bool = True,
    keep_parents: bool = False,
    scalar_members: bool = True,
) -> DataFrame:
    """Explode each open object and array into its children.

    The children are open. Other nodes are kept and marked closed, as are the parents if ``keep_parents`` is set.
    If ``scalar_members`` is false, non-container members are dropped before their locations are computed.
    """
    if not enter_arrays:
        nodes = nodes.withColumn(
            "kind", F.expr(f"if(open AND {is_array_sql('value')}, 'array', kind)")
        )
    exploded_df = explode_children(
        nodes, F.expr("CASE WHEN open AND kind IS NULL THEN value END"), outer=True
    )
    is_child, kind_expr = "_pos IS NOT NULL", "kind"
    if keep_parents:
        child_flags = "CASE WHEN _pos IS NULL THEN array(false) WHEN _pos = 0 THEN array(false, true) ELSE array(true) END"
        exploded_df = exploded_df.selectExpr("*", f"explode({child_flags}) AS _stepped")
        is_child, kind_expr = (
            "_stepped",
            "if(_pos = 0 AND NOT _stepped, if(_name IS NULL, 'array', 'object'), kind)",
        )
    if not scalar_members:
        exploded_df = exploded_df.filter(
            f"NOT ({is_child}) OR _name IS NULL OR {_IS_CONTAINER_SQL}"
        )
    location_exprs = [
        f"""CASE WHEN NOT ({is_child}) THEN {location}
                 WHEN _name IS NULL THEN concat({location}, {element.format(pos="_pos")})
                 ELSE concat({location}, {member.format(name="_name")}) END AS {location}"""
        for location, (member, element) in _LOCATION_STEP_SQL.items()
    ]
    return exploded_df.selectExpr(
        *_columns_except(nodes, _STATE_COLUMNS),
        *location_exprs,
        f"if({is_child}, _child, value) AS value",
        f"{kind_expr} AS kind",
        f"{is_child} AS open",
        "false AS at_top",
    )


def skip_levels(nodes: DataFrame, levels: int) -> DataFrame:
    """Return only the open nodes after ``levels`` steps of :func:`descend`, without computing intermediate locations."""
    descendants = descend(nodes).filter("open")
    segments = {location: [location] for location in _LOCATION_STEP_SQL}
    for level in range(1, levels):
        pos, name = f"_pos{level}", f"_name{level}"
        descendants = explode_children(descendants, F.col("value")).selectExpr(
            "* EXCEPT (value, _pos, _name, _child)",
            f"_pos AS {pos}",
            f"_name AS {name}",
            "_child AS value",
        )
        for location, (member, element) in _LOCATION_STEP_SQL.items():
            segments[location].append(
                f"if({name} IS NULL, {element.format(pos=pos)}, {member.format(name=name)})"
            )
    location_exprs = [
        f"concat({', '.join(parts)}) AS {location}"
        for location, parts in segments.items()
    ]
    return descendants.selectExpr(
        *_columns_except(nodes, _LOCATION_STEP_SQL), *location_exprs
    )


def with_node_attributes(
    nodes: DataFrame, facts: Mapping[str, str] | None = None
) -> DataFrame:
    """Populate each node's ``kind`` and add the attribute columns derived from its value."""
    kind_expr = f"explode(array(coalesce(kind, {kind_sql('value', may_have_children='open')}))) AS kind"
    attribute_exprs = [
        f"{sql} AS {name}" for name, sql in _node_attributes_sql(facts, "").items()
    ]
    return nodes.selectExpr(*_columns_except(nodes, ["kind"]), kind_expr).selectExpr(
        "*", *attribute_exprs
    )


def walk_on(
    nodes: DataFrame,
    *,
    kinds: Collection[str] = KINDS,
    facts: Mapping[str, str] | None = None,
    levels: int = COMPILED_LEVELS,
) -> DataFrame:
    """Finish a traversal started with :func:`start_walk` and :func:`descend`."""
    for _ in range(max(levels, 1)):
        nodes = descend(
            nodes, keep_parents=any(kind in kinds for kind in CONTAINER_KINDS)
        )
    subtree_exprs = (
        {name: f"concat({name}, _deep.{name})" for name in _LOCATION_STEP_SQL}
        | {"kind": "_deep.kind"}
        | _node_attributes_sql(facts, "_deep.")
    )
    is_open_container = f"open AND kind IN {sql_list(CONTAINER_KINDS)}"
    kind_filter = f"kind IN {sql_list(kinds)}"
    if kinds is KINDS:
        kind_filter = "true"
    return (
        with_node_attributes(nodes, facts)
        .filter(f"{kind_filter} OR ({is_open_container})")
        .selectExpr("*", f"CASE WHEN {is_open_container} THEN value END AS _rest")
        .selectExpr("*", f"explode_outer({_subtree_sql('_rest')}) AS _deep")
        .selectExpr(
            *_columns_except(nodes, _STATE_COLUMNS),
            *[
                f"if(_deep IS NULL, {name}, {sql}) AS {name}"
                for name, sql in subtree_exprs.items()
            ],
        )
        .filter(kind_filter)
    )


def route_to_path(route: Column) -> Column:
    """Convert a ``route``, or a pointer with no array indices, to a ``path``."""
    dotted_path = F.replace(
        F.replace(route, F.lit(ELEMENT_STEP), F.lit("[]")), F.lit("/"), F.lit(".")
    )
    return unescape_pointer(F.substr(dotted_path, F.lit(2)))


def _node_attributes_sql(
    facts: Mapping[str, str] | None, prefix: str
) -> dict[str, str]:
    return {
        name: sql.format(kind=f"{prefix}kind", value=f"{prefix}value")
        for name, sql in {**_NODE_ATTRIBUTES, **(facts or {})}.items()
    }


def _columns_except(df: DataFrame, excluded: Collection[str]) -> list[str]:
    return [sql_name(name) for name in df.columns if name not in excluded]


def _subtree_sql(value_sql: str) -> str:
    """Return SQL for the array of all nodes in ``value_sql``, with locations relative to it.

    The accumulator is a list of levels, deepest first, and each iteration prepends one level.
    """

    def node_struct_sql(child_sql: str, locations: dict[str, str]) -> str:
        fields = {**locations, "value": child_sql, "kind": kind_sql(child_sql)}
        return (
            "named_struct("
            + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
            + ")"
        )

    member_locations = {
        name: f"concat(n.{name}, {step.format(name='m.key')})"
        for name, (step, _) in _LOCATION_STEP_SQL.items()
    }
    element_locations = {
        name: f"concat(n.{name}, {step.format(pos='i')})"
        for name, (_, step) in _LOCATION_STEP_SQL.items()
    }
    parents = f"filter(found[0], n -> n.kind IN {sql_list(CONTAINER_KINDS)})"
    next_level = f"""flatten(transform({parents}, n -> if(n.kind = 'object',
        transform(map_entries(try_cast(n.value AS map<string, variant>)), m -> {node_struct_sql("m.value", member_locations)}),
        transform(try_cast(n.value AS array<variant>), (e, i) -> {node_struct_sql("e", element_locations)}))))"""
    return f"""CASE WHEN {value_sql} IS NOT NULL THEN aggregate(
        sequence(1, {nesting_sql(f"to_json({value_sql})")}.deepest),
        array(array({node_struct_sql(value_sql, dict.fromkeys(_LOCATION_STEP_SQL, "''"))})),
        (found, turn) -> concat(array({next_level}), found),
        found -> flatten(found)) END"""
