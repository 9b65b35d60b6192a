"""Exact Jaccard similarity self-join on the word n-grams of documents, using prefix trees.

``ngram_sets`` builds ordered sets, identical sets are deduplicated, and ``cells`` assigns them to partitions
(*cells*) so that similar sets always share one. Each cell is split into *blocks* of bounded size, and a *tile*
indexes one block in a trie and probes it with another. A pair is only matched in the cell of its first common
n-gram, so it is found exactly once. A tile returns at most one row per set rather than the matching pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import offsets_to_segment_ids, unpack_binary
from tablewright.llm.cells import assign_cells
from tablewright.llm.components import connected_components
from tablewright.llm.ngram_sets import build_ordered_sets
from tablewright.llm.relational import (
    broadcast_if_small,
    salted_left_join,
    with_group_totals,
)
from tablewright.llm.set_trie import ProbeSets, build_trie, find_similar_sets
from tablewright.llm.tasks import Columns, map_groups
from tablewright.workspace import new_folder_path, materialize_parquet

# Minimum weight of a set, in n-grams, when sizing blocks. This also bounds the number of sets per block.
MIN_SET_WEIGHT = 512
MEMBER_COLUMNS = ("cell", "row", "doc_id", "copies", "host", "openings")


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents are linked when their ``width``-word shingle sets have a Jaccard similarity >= ``threshold``.

    ``block_grams`` is the average number of n-grams per block. It bounds memory use and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    block_grams: int = 1 << 19

    def __post_init__(self) -> None:
        if self.width < 1 or self.block_grams < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "width and block_grams must be positive, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_join(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``documents``.

    Words are split on ASCII whitespace and only A to Z are case-folded. A text shorter than the shingle width yields
    one shingle; a null or blank text has no shingles and no links. The similarity threshold is inclusive.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts the other rows linked.

    Duplicate rows each produce an output row and are linked to each other; rows with the same id share a component.
    A row with a null id has no links and no component. Empty input produces empty output. Texts are shingled in
    full regardless of length, and only ``doc_id`` and ``text`` are read.

    Counting links compares every pair of blocks in a cell. Use ``find_near_duplicate_groups`` if only
    the components are needed.
    """
    join = _JaccardJoin(documents, similarity)
    matches = join.search(
        _assign_block_pair_tiles(
            join.members, F.sequence(F.lit(0), F.col("blocks") - 1)
        ),
        "found",
    )
    link_counts = matches.groupBy(F.col("row").alias("leader_row")).agg(
        F.sum("links").alias("links")
    )
    links = salted_left_join(
        join.classes,
        materialize_parquet(link_counts, join.folder, "links"),
        "leader_row",
        "row",
    ).select(
        "row", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return (
        join.label(join.components(matches))
        .join(links, "row", "left")
        .fillna({"n_links": 0})
        .drop("row")
    )


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the ``jaccard_join`` result without ``n_links``, skipping comparisons that cannot change a component.

    Each block is first compared with itself and up to three others, which connects most of a large near-duplicate
    group in linear time. Only the sets still outside their cell's largest component probe it in a second pass.
    """
    join = _JaccardJoin(documents, similarity)
    block = F.col("block")
    tree_neighbours = F.array_distinct(
        F.array(block, F.floor((block - 1) / 2), 2 * block + 1, 2 * block + 2)
    )
    valid_neighbours = F.filter(
        tree_neighbours, lambda other: other.between(0, F.col("blocks") - 1)
    )
    roots = join.components(
        join.search(_assign_block_pair_tiles(join.members, valid_neighbours), "found")
    )
    pending_members = join.members.filter(F.col("blocks") > 2)
    if not pending_members.isEmpty():
        matches = join.search(
            _assign_minor_component_tiles(pending_members, roots, join.folder),
            "found-by-strays",
        )
        roots = connected_components(matches.select("doc_id", "linked_id").union(roots))
    return join.label(roots).drop("row")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(documents, similarity).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min("component_id").alias("component_id")
    )
    is_kept = F.col("doc_id") == F.col("component_id")
    folder = new_folder_path(documents.sparkSession, "duplicates")
    duplicate_ids = materialize_parquet(
        id_stats.filter(~is_kept | (F.col("rows") > 1)), folder, "affected"
    )

    def filter_by_ids(ids_df: DataFrame, how: str) -> DataFrame:
        ids_df = broadcast_if_small(ids_df.select("doc_id"))
        return documents.join(ids_df, documents["doc_id"] == ids_df["doc_id"], how)

    first_row = F.min_by(F.struct("*"), F.struct("text")).alias("first")
    deduplicated_df = (
        filter_by_ids(duplicate_ids.filter(is_kept), "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("first.*")
    )
    return filter_by_ids(duplicate_ids, "left_anti").union(deduplicated_df)


class _JaccardJoin:
    """Materialized tables for one join: n-gram ``sets``, ``classes`` of identical sets, and cell ``members``."""

    def __init__(self, documents: DataFrame, similarity: SimilaritySettings) -> None:
        self.similarity = similarity
        self.folder = new_folder_path(documents.sparkSession, "jaccard")
        self.sets = materialize_parquet(
            build_ordered_sets(documents, similarity.width, similarity.fraction),
            self.folder,
            "sets",
        )
        self.candidates = self.sets.dropna(subset=["doc_id", "digest"])
        self.classes = materialize_parquet(self._classes(), self.folder, "classes")
        self.members = materialize_parquet(self._members(), self.folder, "members")

    def search(self, tiles: DataFrame, name: str) -> DataFrame:
        sets = self.candidates.select("row", "n_shingles", "grams")
        search_fn = partial(_search_tile, threshold=self.similarity.fraction)
        schema = "row bigint, doc_id bigint, linked_id bigint, links bigint"
        matches = map_groups(
            tiles.join(sets, "row"),
            ["cell", "stored_block", "probe_block"],
            search_fn,
            schema,
        )
        return materialize_parquet(matches, self.folder, name)

    def components(self, matches: DataFrame) -> DataFrame:
        edges = matches.select("doc_id", "linked_id").union(
            self.classes.select("doc_id", "leader_id")
        )
        return connected_components(edges.filter(F.col("doc_id") != F.col("linked_id")))

    def label(self, roots: DataFrame) -> DataFrame:
        labelled_df = self.sets.join(roots, F.col("doc_id") == F.col("node"), "left")
        return labelled_df.select(
            "row",
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
        )

    def _classes(self) -> DataFrame:
        rows = self.candidates.select("row", "doc_id", "digest")
        leader_agg = (F.min, F.struct("doc_id", "row"))
        copies_agg = (F.sum, F.lit(1))
        return with_group_totals(
            rows, "digest", "row", leader=leader_agg, copies=copies_agg
        ).selectExpr(
            "row",
            "doc_id",
            "leader.row AS leader_row",
            "leader.doc_id AS leader_id",
            "copies",
        )

    def _members(self) -> DataFrame:
        representatives = self.classes.filter(
            F.col("row") == F.col("leader_row")
        ).select("row", "copies")
        representatives = self.sets.join(representatives, "row")
        block_fraction = (
            F.greatest("n_shingles", F.lit(MIN_SET_WEIGHT))
            / self.similarity.block_grams
        )
        members = assign_cells(representatives, self.similarity.fraction)
        members = members.join(
            representatives.select(
                "row", "doc_id", "copies", block_fraction.alias("share")
            ),
            "row",
        )
        members = materialize_parquet(members, self.folder, "cells")
        members = with_group_totals(
            members, "cell", "row", sets=(F.sum, F.lit(1)), load=(F.sum, F.col("share"))
        )
        num_blocks = F.least(F.ceil("load"), "sets")
        return members.select(
            *MEMBER_COLUMNS,
            "share",
            num_blocks.alias("blocks"),
            _hash_to_block(num_blocks).alias("block"),
        )


def _hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("cell", "row"), num_blocks)


def _assign_tiles(
    members: DataFrame,
    stored_block: Column,
    probe_block: Column,
    stored: Column,
    probes: Column,
) -> DataFrame:
    tile_cols = {
        "stored_block": stored_block,
        "probe_block": probe_block,
        "stored": stored,
        "probes": probes,
    }
    return members.select(
        *MEMBER_COLUMNS, *(column.alias(name) for name, column in tile_cols.items())
    )


def _assign_block_pair_tiles(members: DataFrame, other_blocks: Column) -> DataFrame:
    """Assign each member to the tiles pairing its block with ``other_blocks``. The lower-numbered block is indexed."""
    block, other = F.col("block"), F.col("other")
    paired_df = members.withColumn("other", F.explode(other_blocks))
    return _assign_tiles(
        paired_df,
        F.least(block, other),
        F.greatest(block, other),
        block <= other,
        block >= other,
    )


def _assign_minor_component_tiles(
    members: DataFrame, roots: DataFrame, folder: str
) -> DataFrame:
    """Assign tiles for members outside their cell's largest component: hosts probe all members, guests only hosts."""
    members = members.join(roots, F.col("doc_id") == F.col("node"), "left")
    members = materialize_parquet(
        members.withColumn("root", F.coalesce("root", "doc_id")), folder, "unfinished"
    )
    is_host = F.col("host")
    host_load = F.col("hosts")
    load = F.col("load")
    component_loads = members.groupBy("cell", "root").agg(
        F.sum("share").alias("load"),
        F.sum(F.when(is_host, F.col("share")).otherwise(0)).alias("hosts"),
    )
    largest = F.max(F.struct(load, host_load, "root"))
    minor_host_load = F.sum(host_load) - largest["hosts"]
    side_loads = {
        "everyone": F.sum(load),
        "all_hosts": F.sum(host_load),
        "stray_hosts": minor_host_load,
    }
    side_loads["stray_guests"] = F.sum(load) - largest["load"] - minor_host_load
    cells = component_loads.groupBy("cell").agg(
        largest["root"].alias("largest"),
        *(F.ceil(side_load).alias(name) for name, side_load in side_loads.items()),
    )
    cells = materialize_parquet(
        cells.filter("stray_hosts > 0 OR stray_guests > 0"), folder, "cells-with-strays"
    )
    members = members.join(broadcast_if_small(cells), "cell")
    in_minor_component = F.col("root") != F.col("largest")
    return _cross_join_blocks(
        members, F.lit(True), "everyone", in_minor_component & is_host, "stray_hosts"
    ).union(
        _cross_join_blocks(
            members, is_host, "all_hosts", in_minor_component & ~is_host, "stray_guests"
        )
    )


def _cross_join_blocks(
    members: DataFrame,
    stored: Column,
    stored_blocks_col: str,
    probes: Column,
    probe_blocks_col: str,
) -> DataFrame:
    """Hash the stored and probe members into the given numbers of blocks, and assign a tile to each block pair."""
    members = members.filter(
        (F.col(stored_blocks_col) > 0) & (F.col(probe_blocks_col) > 0)
    )
    members = members.withColumn("cell", F.xxhash64("cell", F.lit(probe_blocks_col)))
    other = F.col("other")
    true_lit = F.lit(True)
    false_lit = F.lit(False)

    def replicate_per_block(condition: Column, num_blocks_col: str) -> DataFrame:
        return members.filter(condition).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col(num_blocks_col) - 1))
        )

    return _assign_tiles(
        replicate_per_block(stored, probe_blocks_col),
        _hash_to_block(F.col(stored_blocks_col)),
        other,
        true_lit,
        false_lit,
    ).union(
        _assign_tiles(
            replicate_per_block(probes, stored_blocks_col),
            other,
            _hash_to_block(F.col(probe_blocks_col)),
            false_lit,
            true_lit,
        )
    )


def _search_tile(tile: pa.Table, threshold: Fraction) -> Columns:
    """Return each set that has links in this tile, with its link count and a representative id of its component."""
    column_names = ("row", "doc_id", "copies", "n_shingles", "host", "stored", "probes")
    rows, doc_ids, copies, sizes, is_host, is_stored, is_probe = (
        tile[name].to_numpy() for name in column_names
    )
    sets, is_cell_gram = _reindex_shared_grams(tile)
    is_candidate = (
        np.array([len(elements) for elements in sets]) * threshold.denominator
        >= sizes * threshold.numerator
    )
    stored_indices = np.flatnonzero(is_stored & is_candidate)
    probe_indices = np.flatnonzero(is_probe & is_candidate)
    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    if len(stored_indices) and len(probe_indices):
        trie = build_trie(
            [sets[member] for member in stored_indices], sizes[stored_indices]
        )
        probes = ProbeSets(
            [sets[member] for member in probe_indices],
            sizes[probe_indices],
            len(is_cell_gram),
        )
        for position, matches in find_similar_sets(
            trie, sizes[stored_indices], probes, threshold, is_cell_gram
        ):
            member, neighbours = stored_indices[position], probe_indices[matches]
            neighbours = neighbours[
                (~is_stored[neighbours] | (neighbours < member))
                & (is_host[neighbours] | is_host[member])
            ]
            link_counts[member] += copies[neighbours].sum()
            link_counts[neighbours] += copies[member]
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[labels[neighbours]] = True
            labels[merge_mask[labels]] = labels[member]
    return [
        column[link_counts > 0]
        for column in (rows, doc_ids, doc_ids[labels], link_counts)
    ]


def _reindex_shared_grams(tile: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Reindex the n-grams shared by at least two sets, preserving order, and flag those of the tile's cell."""
    grams, offsets = unpack_binary(tile["grams"], np.uint64)
    _, gram_ids, frequencies = np.unique(grams, return_inverse=True, return_counts=True)
    openings = tile["openings"].combine_chunks()
    positions = (
        np.repeat(offsets[:-1], openings.value_lengths().to_numpy())
        + openings.flatten().to_numpy()
    )
    is_cell_gram = np.zeros(len(frequencies), bool)
    is_cell_gram[gram_ids[positions]] = True
    is_shared = frequencies > 1
    keep_mask = is_shared[gram_ids]
    lengths = np.bincount(
        offsets_to_segment_ids(offsets)[keep_mask], minlength=len(tile)
    )
    return (
        np.split(
            (np.cumsum(is_shared) - 1)[gram_ids[keep_mask]], np.cumsum(lengths)[:-1]
        ),
        is_cell_gram[is_shared],
    )
