import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.frames import create_local_frame
from tablewright.llm import neighbours
from tablewright.llm.distances import find_nearest_pairs
from tablewright.llm.forest import LshForest, Hyperplanes, common_prefix_lengths
from tablewright.llm.neighbours import ForestSettings, find_nearest_neighbours
from tablewright.llm.queries import nearest_embeddings
from tests.helpers import assert_same_rows, records, collect_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(result_df, vectors):
    """Validate ranks and scores, and return recall@10 against an exact search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    rows = sorted(records(result_df), key=lambda row: row["rank"])
    hits = []
    assert {row["query_id"] for row in rows} == set(ids[ids % 100 == 0].tolist())
    for query_id in ids[ids % 100 == 0]:
        distances = dict(zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1)))
        del distances[query_id]
        matches = [row for row in rows if row["query_id"] == query_id]
        assert [row["rank"] for row in matches] == list(range(1, 11))
        assert matches == sorted(matches, key=lambda row: (row["score"], row["vec_id"]))
        assert [row["score"] for row in matches] == pytest.approx(
            [distances[row["vec_id"]] for row in matches], rel=1e-12
        )
        nearest_ids = sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[
            :10
        ]
        hits += [row["vec_id"] in nearest_ids for row in matches]
    return np.mean(hits)


def test_nearest_embeddings_meets_recall_target_and_skips_invalid_vectors(
    spark, corpus_dir, corpus
):
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], np.float64)
        for row in corpus["embeddings"]
    }
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector.any() and np.isfinite(vector).all()
    }
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, corpus_dir), valid_vectors
        )
        >= 0.9
    )


@pytest.mark.parametrize("spread", [0.0, 8.0])
def test_recall_across_shards_with_heavily_duplicated_vector(spark, spread):
    rng = np.random.default_rng(3)
    matrix = (
        50
        + rng.normal(size=(9000, 32))
        + spread * rng.normal(size=(30, 32))[rng.integers(30, size=9000)]
    )
    matrix[::3] = matrix[0]
    df = create_local_frame(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id % 100 = 0"), settings=ForestSettings(shard_rows=3000)
    )
    assert validate_and_compute_recall(result_df, dict(enumerate(matrix))) >= 0.95


def test_lsh_forest_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5000, 16)) + 10 * rng.normal(size=(100, 16)).repeat(
        50, axis=0
    )
    signatures = Hyperplanes(np.median(points, axis=0), 16, seed=0).strings(points)
    for query_index, level in enumerate(
        LshForest(signatures).levels(signatures[:50], 20, at_least=20)
    ):
        candidates = np.flatnonzero(
            common_prefix_lengths(signatures, signatures[query_index]).max(axis=1)
            >= level
        )
        assert query_index in candidates and 20 <= len(candidates) < 500


def test_queries_are_routed_by_prefix_and_shards_are_balanced(spark, monkeypatch):
    shard_counts = []
    map_partitions = neighbours.map_partitions

    def spy_map_partitions(input_df, *args):
        if "shard" in input_df.columns:
            shard_counts.append(records(input_df.groupBy("shard", "is_query").count()))
        return map_partitions(input_df, *args)

    monkeypatch.setattr(neighbours, "map_partitions", spy_map_partitions)
    rng = np.random.default_rng(1)
    for num_clusters in (100, 400):
        matrix = rng.normal(size=(40 * num_clusters, 16)) + 10 * rng.normal(
            size=(num_clusters, 16)
        ).repeat(40, axis=0)
        df = create_local_frame(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
        result_df = find_nearest_neighbours(
            df, df.filter("vec_id % 100 = 0"), settings=ForestSettings(shard_rows=2000)
        )
        assert validate_and_compute_recall(result_df, dict(enumerate(matrix))) >= 0.95
    small_run_queries, large_run_queries = (
        sum(row["count"] for row in shards if row["is_query"])
        for shards in shard_counts
    )
    assert large_run_queries < 5 * small_run_queries
    assert max(row["count"] for row in shard_counts[1]) < 3000


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.integers(-2, 2), st.integers(-2, 2)),
        min_size=1,
        max_size=20,
    ),
    st.sampled_from([0.0, 1e9]),
    st.integers(1, 5),
)
def test_blockwise_ranking_is_exact_with_ties_duplicate_ids_and_outlier(
    rows, outlier_offset, k
):
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1:] for row in rows]) / 4
    points[0, 0] += outlier_offset
    [(query_indices, match_indices, distances)] = find_nearest_pairs(
        points, points, ids, k
    )
    for i, query in enumerate(points):
        exact_distances = np.linalg.norm(points - query, axis=1)
        expected = sorted(
            (exact_distances[ids == vec_id].min(), vec_id) for vec_id in set(ids)
        )[:k]
        assert (
            list(
                zip(
                    distances[query_indices == i],
                    ids[match_indices[query_indices == i]],
                )
            )
            == expected
        )


def test_handles_ties_duplicates_and_fewer_than_k_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -5.0]),
        (None, [1.0, 0.0]),
    ]
    df = create_local_frame(
        spark, [(*row, 7) for row in [*rows, (4, [1.0])]], f"{VECTOR_SCHEMA}, shard int"
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id IN (1, 4)")).drop(
        "measured_recall"
    )
    assert_same_rows(collect_tuples(result_df), [(1, 1, 2, 1.0), (1, 2, 3, 1.0)])
    assert (
        find_nearest_neighbours(df.limit(0), df).count()
        == find_nearest_neighbours(df, df.limit(0)).count()
        == 0
    )
