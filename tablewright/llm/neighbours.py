"""Approximate nearest neighbour search by Euclidean distance, using one LSH forest distributed across the cluster.

The trees' sorted hash strings are range-partitioned into *shards* of roughly equal size. A *directory*, built from a
sample, holds the shard boundaries and the top levels of the trees. Each query picks its prefix length from the
directory and is routed only to the shards that its prefixes overlap. Within a shard, queries with the same prefix
are ranked against that prefix's vectors in one batch.

Prefix lengths are calibrated on a sample of queries whose true neighbours come from a brute-force scan. Prefixes
stay long for clustered vectors and get short for uniformly distributed ones, where no index can prune much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.arrays import to_list_array, mark_run_starts
from tablewright.llm.distances import (
    as_matrix,
    iter_matrices_by_dimension,
    find_nearest_pairs,
)
from tablewright.llm.forest import (
    HASH_BITS,
    LshForest,
    Hyperplanes,
    prefix_bounds,
    common_prefix_lengths,
    find_index_ranges,
)
from tablewright.llm.relational import salted_left_join, with_group_totals
from tablewright.llm.tasks import Columns, map_partitions, with_computed_columns
from tablewright.workspace import new_folder_path, materialize_parquet

CENTRE_SAMPLE_SIZE = 1024
RUN_KEYS = ("dimensions", "shard", "is_query")
PAIR_SCHEMA = "query bigint, vec_id bigint, score double"
# Per tree: the inclusive bounds of the hash range, and the first and last shards that may overlap it.
RANGE_COLUMNS = ("low", "high", "first", "last")


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest settings. Each of the ``trees`` stores every vector once, in shards of about ``shard_rows`` rows.

    More trees mean a larger shuffle but fewer candidates to rank. The directory samples one in ``directory_step``
    vectors, capped at about ``directory_rows``. Prefixes are shortened until a sample of ``recall_sample`` queries
    reaches ``target_recall``.
    """

    trees: int = 8
    shard_rows: int = 16_384
    directory_step: int = 16
    directory_rows: int = 1 << 19
    target_recall: float = 0.97
    recall_sample: int = 128
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. ``score`` is the exact distance in double precision, with ties
    broken by the smaller id. ``measured_recall`` is the recall of the query sample against brute force.

    Candidates are all vectors of the query's dimension except those with its own id. If there are fewer than ``k``,
    all are returned. Rows are dropped if the id is null, or the vector is null, empty, all zero, or has a null or
    non-finite component. A duplicate id counts once: as a neighbour at its minimum distance, and as a query with its
    smallest vector. If either input is empty, so is the result. Other columns are ignored, whatever their names.

    Identical queries are deduplicated and searched for ``k + 1`` neighbours, since each then excludes its own id.
    """
    folder = new_folder_path(vectors.sparkSession, "forest")
    vectors = materialize_parquet(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), k + 1),
        folder,
        "vectors",
    )
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries = with_group_totals(
        queries, "embedding", "vec_id", query=(F.min, F.col("vec_id"))
    )
    queries = materialize_parquet(queries, folder, "queries")
    distinct_queries = queries.filter("vec_id = query").drop("query")

    directory = _ShardDirectory(vectors, k + 1, settings)
    points_per_tree, recall = _calibrate(
        directory, vectors, distinct_queries, k, settings
    )
    sharded = directory.place(vectors).unionByName(
        directory.route(distinct_queries, points_per_tree)
    )
    sharded = sharded.repartitionById(directory.shards, "shard").sortWithinPartitions(
        *RUN_KEYS, "low", "high"
    )
    top_pairs = _keep_top_k(
        map_partitions(
            sharded, partial(_search_sorted_shards, count=k + 1), PAIR_SCHEMA
        ),
        k + 1,
    )
    nearest = top_pairs.groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("nearest")
    )

    joined = salted_left_join(
        queries.selectExpr("vec_id AS query_id", "query"), nearest, "query", "query_id"
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["vec_id"] != F.col("query_id")),
        1,
        k,
    )
    ranked = joined.select(
        "query_id", F.posexplode(neighbours), F.lit(recall).alias("measured_recall")
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "col.score", "measured_recall"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.select(F.col("vec_id").cast("bigint"), "embedding").filter(is_valid)


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` smallest ids per distinct vector, since only those can be in any query's top ``count``.

    Spark applies both the distinct and the limit map-side, so no single task receives every duplicate of a vector.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.distinct()
        .withColumn("copy", row_number)
        .filter(F.col("copy") <= count)
        .drop("copy")
    )


def _collect_sample(df: DataFrame, rows: int) -> pa.Table:
    return df.orderBy(F.xxhash64("embedding"), "vec_id").limit(rows).toArrow()


class _ShardDirectory:
    """Routing index holding the hyperplane centre, a sampled forest and the shard boundaries per vector dimension.

    A dimension too rare to appear in the sample gets a single shard, which its queries scan in full.
    """

    def __init__(
        self, vectors: DataFrame, at_least: int, settings: ForestSettings
    ) -> None:
        self._at_least = at_least
        self._settings = settings
        self._forests = {}
        self._cuts = {}
        centre_sample = _collect_sample(vectors, CENTRE_SAMPLE_SIZE)[
            "embedding"
        ].combine_chunks()
        self._centres = {
            points.shape[1]: np.median(points, axis=0)
            for _, points in iter_matrices_by_dimension(centre_sample)
        }

        step = max(
            settings.directory_step, vectors.count() // settings.directory_rows + 1
        )
        sample = self._located(
            vectors.filter(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(step)) == 0)
        )
        sample = sample.select("vec_id", "dimensions", "low").toArrow()
        hashes = (
            sample["low"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, settings.trees)
        )
        order = np.argsort(hashes[:, 0])
        hashes, ids, dims = hashes[order], *(
            sample[name].to_numpy()[order] for name in ("vec_id", "dimensions")
        )
        for dim in np.unique(dims).tolist():
            dim_hashes = hashes[dims == dim]
            self._forests[dim] = LshForest(
                dim_hashes[np.unique(ids[dims == dim], return_index=True)[1]]
            )
            boundary_indices = (
                np.arange(
                    settings.shard_rows, dim_hashes.size * step, settings.shard_rows
                )
                // step
            )
            self._cuts[dim] = np.sort(dim_hashes, axis=None)[boundary_indices]
        self.shards = 1 + max(map(len, self._cuts.values()), default=0)

    def strings(self, points: np.ndarray) -> np.ndarray:
        centre = self._centres.get(points.shape[1], np.zeros(points.shape[1]))
        return Hyperplanes(centre, self._settings.trees, self._settings.seed).strings(
            points
        )

    def levels(self, queries: np.ndarray, points_per_tree: float) -> np.ndarray:
        forest = self._forests.get(queries.shape[1], LshForest(np.empty(0, np.int64)))
        return forest.levels(self.strings(queries), points_per_tree, self._at_least)

    def place(self, vectors: DataFrame) -> DataFrame:
        """Assign each vector to one shard per tree, salting hash strings that span multiple shards."""
        rows = self._per_tree(self._located(vectors), is_query=False)
        salt = F.pmod(F.hash("vec_id", "embedding"), F.col("last") - F.col("first") + 1)
        return rows.withColumn("shard", (F.col("first") + salt).cast("int")).drop(
            "first", "last"
        )

    def route(self, queries: DataFrame, points_per_tree: float) -> DataFrame:
        """Route each query to the shards its prefixes overlap. All roots hold the same vectors, so search only one."""
        rows = self._per_tree(self._located(queries, points_per_tree), is_query=True)
        rows = rows.filter(
            (F.col("low") == 0) | (F.col("high") - F.col("low") + 1 < 1 << HASH_BITS)
        )
        return rows.withColumn(
            "shard", F.explode(F.sequence("first", "last").cast("array<int>"))
        ).drop("first", "last")

    def _located(
        self, df: DataFrame, points_per_tree: float | None = None
    ) -> DataFrame:
        """Add ``RANGE_COLUMNS`` for each vector's full hashes, or for its prefixes if ``points_per_tree`` is set."""

        def compute_ranges(vectors: pa.ListArray) -> Columns:
            ranges = np.empty(
                (len(RANGE_COLUMNS), len(vectors), self._settings.trees), np.int64
            )
            for row_indices, points in iter_matrices_by_dimension(vectors):
                levels = (
                    HASH_BITS
                    if points_per_tree is None
                    else self.levels(points, points_per_tree)[:, None]
                )
                bounds = prefix_bounds(self.strings(points), levels)
                ranges[:, row_indices] = *bounds, *find_index_ranges(
                    self._cuts.get(points.shape[1], []), *bounds
                )
            return [
                to_list_array(
                    column.ravel(), np.arange(len(vectors) + 1) * self._settings.trees
                )
                for column in ranges
            ]

        schema = ", ".join(f"{name} array<bigint>" for name in RANGE_COLUMNS)
        return with_computed_columns(
            df.withColumn("dimensions", F.size("embedding")),
            F.col("embedding"),
            compute_ranges,
            schema,
        )

    @staticmethod
    def _per_tree(ranges_df: DataFrame, is_query: bool) -> DataFrame:
        tree_ranges = F.inline(F.arrays_zip(*RANGE_COLUMNS))
        return ranges_df.select(
            "vec_id",
            "embedding",
            "dimensions",
            F.lit(is_query).alias("is_query"),
            tree_ranges,
        )


def _calibrate(
    directory: _ShardDirectory,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings,
) -> tuple[float, float]:
    """Return the directory points per tree needed to reach the target recall, and the recall on a query sample.

    A neighbour is found if and only if, in some tree, its common prefix length with the query reaches the query's level.
    """
    sample = _collect_sample(queries, settings.recall_sample)
    query_ids = sample["vec_id"].to_numpy()
    blocks = list(iter_matrices_by_dimension(sample["embedding"].combine_chunks()))

    def scan_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_indices, points in iter_matrices_by_dimension(batch["embedding"]):
                point_ids = batch["vec_id"].to_numpy()[row_indices]
                for sample_idx, query_matrix in (
                    block for block in blocks if block[1].shape[1] == points.shape[1]
                ):
                    for query_idx, point_idx, distances in find_nearest_pairs(
                        query_matrix, points, point_ids, k + 1
                    ):
                        depths = common_prefix_lengths(
                            directory.strings(query_matrix)[query_idx],
                            directory.strings(points[point_idx]),
                        )
                        pairs = (
                            sample_idx[query_idx],
                            point_ids[point_idx],
                            distances,
                            depths.max(axis=1),
                        )
                        yield [
                            column[
                                point_ids[point_idx] != query_ids[sample_idx[query_idx]]
                            ]
                            for column in pairs
                        ]

    ground_truth = _keep_top_k(
        map_partitions(vectors, scan_exact, f"{PAIR_SCHEMA}, depth bigint"), k, "depth"
    ).toArrow()
    points_per_tree = 1.0
    levels = np.zeros(len(sample), np.int64)
    while True:
        for sample_idx, query_matrix in blocks:
            levels[sample_idx] = directory.levels(query_matrix, points_per_tree)
        hits = (
            ground_truth["depth"].to_numpy() >= levels[ground_truth["query"].to_numpy()]
        )
        recall = float(hits.mean()) if len(hits) else 1.0
        if recall >= min(1.0, settings.target_recall):
            return points_per_tree, recall
        points_per_tree *= 1.1


def _keep_top_k(pairs: DataFrame, count: int, *extra_columns: str) -> DataFrame:
    """Deduplicate the pairs and keep the ``count`` nearest ids per query."""
    aggregates = [
        F.min("score").alias("score"),
        *(F.min_by(name, "score").alias(name) for name in extra_columns),
    ]
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    return (
        pairs.groupBy("query", "vec_id")
        .agg(*aggregates)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= count)
    )


class _Shard:
    """A contiguous range of the forest's sorted hash strings, with their vectors."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self._strings = rows["low"].to_numpy()
        self._ids = rows["vec_id"].to_numpy()
        self._points = as_matrix(rows["embedding"])

    def answer(self, queries: pa.RecordBatch, count: int) -> Iterator[Columns]:
        """Rank each run of queries that share a prefix against the vectors with that prefix."""
        starts, stops = find_index_ranges(
            self._strings, queries["low"].to_numpy(), queries["high"].to_numpy()
        )
        query_ids = queries["vec_id"].to_numpy()
        query_matrix = as_matrix(queries["embedding"])
        results = []
        for run_start, run_stop in pairwise(
            [
                *np.flatnonzero(mark_run_starts(starts) | mark_run_starts(stops)),
                len(queries),
            ]
        ):
            candidates = slice(starts[run_start], stops[run_start])
            if len(ids := self._ids[candidates]):
                pairs = find_nearest_pairs(
                    query_matrix[run_start:run_stop],
                    self._points[candidates],
                    ids,
                    count,
                )
                results += [
                    (query_ids[run_start + query_idx], ids[point_idx], distances)
                    for query_idx, point_idx, distances in pairs
                ]
        if results:
            yield list(map(np.concatenate, zip(*results)))


def _search_sorted_shards(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[Columns]:
    """Search rows sorted by shard, with vectors before queries, holding only one shard in memory at a time."""
    shard, shard_key = None, None
    for (*key, is_query), runs in groupby(
        _split_batches_by_key(batches),
        lambda run: [run[name][0].as_py() for name in RUN_KEYS],
    ):
        if not is_query:
            shard = _Shard(pa.concat_batches(list(runs)))
            shard_key = key
        elif key == shard_key:
            for run in runs:
                yield from shard.answer(run, count)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_changes = np.any(
            [
                mark_run_starts(batch[name].to_numpy(zero_copy_only=False))
                for name in RUN_KEYS
            ],
            axis=0,
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise([*np.flatnonzero(key_changes), len(batch)])
        )
