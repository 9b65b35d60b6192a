"""Split a large document, such as an envelope of a million items, so that many tasks can process it.

The document becomes a *skeleton*, in which its root arrays are empty, and *fragments*. A fragment is an object
with one of those arrays, holding a chunk of its elements. All share the document's ``root_gid``. The ``fragment``
column is null for skeletons and whole documents. Otherwise it holds metadata that cannot be derived from the chunk:
``first_pos``, its offset in the array, and ``objects_win``, true if the array ends in an object, so that objects take
precedence over scalars. With these, splitting the parts yields the same rows and keys as splitting the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.frames import explode_children
from tablewright.functions.variants import (
    array_length,
    elements,
    ends_in_object,
    is_array,
    members,
)

FRAGMENT = "fragment"
ITEMS_PER_FRAGMENT = 2000


def fragment_metadata(first_pos: Column, prefer_objects: Column) -> Column:
    return F.struct(
        first_pos.cast("bigint").alias("first_pos"), prefer_objects.alias("objects_win")
    )


def get_fragment_column(documents: DataFrame) -> Column:
    """Return the ``fragment`` column, or a typed null if it is absent, as it may be for whole documents."""
    null_metadata = F.lit(None).cast("struct<first_pos bigint, objects_win boolean>")
    return (
        F.col(FRAGMENT)
        if FRAGMENT in documents.columns
        else null_metadata.alias(FRAGMENT)
    )


def build_fragment(member_name: Column, items: Column) -> Column:
    return F.to_variant_object(F.create_map(member_name, items))


def build_skeleton(document: Column) -> Column:
    empty_array = F.parse_json(F.lit("[]"))
    skeleton = F.transform_values(
        members(document),
        lambda name, value: F.when(is_array(value), empty_array).otherwise(value),
    )
    return F.to_variant_object(skeleton)


def item_count(document: Column) -> Column:
    """Count the elements of all of an object's arrays, without copying them."""
    return F.size(
        F.flatten(
            F.array_compact(
                F.map_values(document.try_cast("map<string, array<struct<>>>"))
            )
        )
    )


def split_into_fragments(
    documents: DataFrame, items_per_fragment: int = ITEMS_PER_FRAGMENT
) -> DataFrame:
    """Replace each whole ``doc`` with its skeleton and its fragments."""
    passthrough_cols = [
        name for name in documents.columns if name not in ("doc", FRAGMENT)
    ]
    array = F.col("_child")

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items), F.lit(items_per_fragment))
        return F.transform(
            starts, lambda start: F.slice(items, start, items_per_fragment)
        )

    arrays = explode_children(documents, F.col("doc")).filter(array_length(array) > 0)
    arrays = arrays.select(
        *passthrough_cols,
        "_name",
        "_child",
        ends_in_object(array).alias("_objects_win"),
    )
    chunks = arrays.select(
        "*",
        F.posexplode(F.transform(F.array(elements(array)), split_into_chunks)[0]).alias(
            "_run", "_items"
        ),
    )
    metadata = fragment_metadata(
        F.col("_run") * items_per_fragment, F.col("_objects_win")
    )
    fragments = chunks.select(
        *passthrough_cols,
        build_fragment(F.col("_name"), F.col("_items")).alias("doc"),
        metadata.alias(FRAGMENT),
    )
    skeletons = documents.select(
        *passthrough_cols, build_skeleton(F.col("doc")).alias("doc")
    )
    return fragments.unionByName(skeletons, allowMissingColumns=True)


def merge_fragment_nodes(nodes: DataFrame) -> DataFrame:
    """Drop fragment nodes that duplicate the skeleton's, and offset pointers to their positions in the full array."""
    if FRAGMENT not in nodes.columns:
        return nodes
    position_sql = f"{FRAGMENT}.first_pos + bigint(substring_index(substring_index(pointer, '/', 3), '/', -1))"
    suffix_sql = "substr(pointer, length(substring_index(pointer, '/', 3)) + 1)"
    adjusted_pointer_sql = (
        f"concat(substring_index(pointer, '/', 2), '/', {position_sql}, {suffix_sql})"
    )
    pointer_sql = f"if({FRAGMENT} IS NULL, pointer, {adjusted_pointer_sql})"
    return nodes.filter(f"{FRAGMENT} IS NULL OR length(shape) > 1").withColumn(
        "pointer", F.expr(pointer_sql)
    )
