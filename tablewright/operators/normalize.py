"""Normalize documents with an unknown schema into keyed, flat, typed tables.

The documents are parsed once and staged, partitioned by source. One pass infers all tables and
columns, and a second writes the array elements partitioned by source and route. Each table then
reads only its own rows, so the work does not grow with the number of tables. Any number of sources share
these three jobs. Documents are not shuffled, except for those with very many items, which are first split into
fragments and repartitioned so that no single task has to process them.
"""

from __future__ import annotations

import hashlib
import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from tablewright.frames import run_concurrently, repartition_small_scan
from tablewright.functions.keys import document_key
from tablewright.functions.names import sql_string
from tablewright.functions.variants import is_object
from tablewright.operators.documents import parse_documents
from tablewright.operators.fragments import (
    FRAGMENT,
    split_into_fragments,
    get_fragment_column,
    item_count,
)
from tablewright.operators.layout import Lineage, plan_layouts, profile_documents
from tablewright.operators.projection import RowSource, TableLayout, project_table
from tablewright.operators.split import Policy, extract_child_rows
from tablewright.workspace import (
    child_path,
    get_folder_size,
    new_folder_path,
    materialize_parquet,
)

# Approximate minimum input size per task, to avoid writing small tables as many small files.
MIN_BYTES_PER_TASK = 4 * 1024 * 1024
# A document with more items than this in its root arrays is split across tasks, at about this many items each.
MAX_ITEMS_PER_TASK = 20_000
# Identifies each row's source when several tables are read together. Field names have no dots, so it cannot collide.
SOURCE_COLUMN = "load.source"

_ELEMENT_SCHEMA = """source_name string, root_gid string, pointer string, gid string, parent_gid string, box array<variant>,
    source_id bigint, place string"""


@dataclass(frozen=True)
class StagedTables:
    """The tables of one or more sources, ready to be read or published."""

    layouts: list[TableLayout]
    profile: DataFrame
    folder: str
    root_schema: StructType

    def read(self, layout: TableLayout) -> DataFrame:
        return project_table(partial(self._rows_of, [layout.source_id]), layout)

    def read_alike(self, layout: TableLayout, source_ids: Sequence[int]) -> DataFrame:
        """Read tables that share ``layout`` across several sources into one DataFrame, adding ``SOURCE_COLUMN``."""
        return project_table(
            partial(self._rows_of, source_ids),
            layout.with_fixed(SOURCE_COLUMN, "source_id"),
        )

    def _rows_of(self, source_ids: Sequence[int], origin: RowSource) -> DataFrame:
        spark = self.profile.sparkSession
        base_path = child_path(self.folder, "elements" if origin.route else "roots")
        route_partition = (
            f"/place={hashlib.md5(origin.route.encode()).hexdigest()}"
            if origin.route
            else ""
        )
        paths = [
            f"{base_path}/source_id={source_id}{route_partition}"
            for source_id in source_ids
        ]
        reader = spark.read.schema(
            _ELEMENT_SCHEMA if origin.route else self.root_schema
        ).option("basePath", base_path)
        predicate = f"source_name = {sql_string(origin.source_name)}"
        predicate += "" if origin.route else f" AND {FRAGMENT}.first_pos IS NULL"
        rows = (
            reader.parquet(*paths)
            .filter(predicate)
            .selectExpr("*", "box[0] AS element")
        )
        return rows.coalesce(
            math.ceil(
                sum(get_folder_size(spark, path) for path in paths) / MIN_BYTES_PER_TASK
            )
        )


def normalize(
    documents: DataFrame,
    name: str,
    key_cols: Sequence[str],
    *,
    column: str = "body",
    policy: Policy = Policy.DEFAULT,
) -> dict[str, DataFrame]:
    """Split the JSON objects in ``column`` (string or variant) into tables, keyed by table name.

    ``name`` is the root table's name. ``key_cols`` lists the columns that uniquely identify a document;
    surrogate keys are derived from them. Rows that do not contain a JSON object are dropped.
    """
    if isinstance(documents.schema[column].dataType, VariantType):
        parsed = documents.withColumn("doc", F.col(column)).filter(
            is_object(F.col("doc"))
        )
    else:
        parsed = parse_documents(
            documents.select(*key_cols, F.col(column).alias("_text")), "_text"
        )
    keyed = parsed.select(
        F.lit(0).cast("bigint").alias("source_id"),
        F.lit(name.replace("/", "_")).alias("source_name"),
        document_key(*key_cols).alias("root_gid"),
        "doc",
    )
    staged = stage_tables(
        keyed, new_folder_path(documents.sparkSession, "normalize"), policy
    )
    return {layout.name: staged.read(layout) for layout in staged.layouts}


def stage_tables(
    documents: DataFrame,
    folder: str,
    policy: Policy = Policy.DEFAULT,
    lineage: Lineage = Lineage(),
) -> StagedTables:
    """Stage documents in ``folder`` and infer their table layouts.

    The documents have ``source_id``, ``source_name``, ``root_gid`` and ``doc``, and may come in fragments. Each source
    gets its own tables and types. Variants are wrapped in an array to prevent Spark from inferring a Parquet
    shredding schema for each file.
    """
    key_cols = ["source_id", "source_name", "root_gid"]
    observation = Observation()
    num_items = item_count(F.col("doc")).alias("_items")
    wrapped_doc = F.array("doc").alias("box")
    rows = documents.select(
        *key_cols,
        *lineage.of_documents,
        get_fragment_column(documents),
        num_items,
        wrapped_doc,
    )
    is_large = F.col(FRAGMENT).isNull() & (F.col("_items") > MAX_ITEMS_PER_TASK)
    metrics = F.sum(F.when(is_large, F.col("_items"))).alias("large_items"), F.count(
        FRAGMENT
    ).alias("fragments")
    roots = materialize_parquet(
        rows.observe(observation, *metrics), folder, "roots", ["source_id"]
    )

    large_doc_item_count, fragment_count = (
        observation.get.get(name) for name in ("large_items", "fragments")
    )
    partition_cols = (
        ["root_gid", FRAGMENT]
        if large_doc_item_count or fragment_count
        else ["root_gid"]
    )
    input_cols = [
        "source_id",
        "source_name",
        *partition_cols,
        F.get("box", 0).alias("doc"),
    ]
    # Each input split holds one source, and cost per byte varies widely by source, so too few splits would cause skew.
    staged = repartition_small_scan(
        roots.filter(~is_large).select(input_cols),
        F.struct(*partition_cols),
        min_splits_per_core=3,
    )
    if large_doc_item_count:
        num_partitions = max(
            documents.sparkSession.sparkContext.defaultParallelism,
            large_doc_item_count // MAX_ITEMS_PER_TASK,
        )
        staged = staged.unionByName(
            split_into_fragments(roots.filter(is_large).select(input_cols)).repartition(
                num_partitions, *partition_cols
            )
        )

    def infer_layouts() -> StagedTables:
        profile = profile_documents(staged, policy)
        return StagedTables(
            plan_layouts(profile, policy, lineage), profile, folder, roots.schema
        )

    def write_elements() -> None:
        elements = extract_child_rows(staged, policy).withColumns(
            {"place": F.md5("route"), "box": F.array("element")}
        )
        writer = elements.drop("route", "element").write.partitionBy(
            "source_id", "place"
        )
        writer.parquet(child_path(folder, "elements"))

    actions = (
        [infer_layouts]
        if policy is Policy.ROOT_ONLY
        else [infer_layouts, write_elements]
    )
    return run_concurrently(documents.sparkSession, operator.call, actions)[0]
