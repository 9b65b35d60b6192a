import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.frames import create_local_frame
from tablewright.llm import components, jaccard
from tablewright.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from tablewright.llm.queries import jaccard_components
from tablewright.llm.set_trie import ProbeSets, build_trie, find_similar_sets
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_similarity_join(texts, width, threshold):
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    degrees = Counter()
    threshold_pct = round(100 * threshold)
    for (left, a), (right, b) in combinations(shingle_sets.items(), 2):
        passes_size_filter = 100 * min(len(a), len(b)) >= threshold_pct * max(
            len(a), len(b), 1
        )
        if passes_size_filter and 100 * (overlap := len(a & b)) >= threshold_pct * (
            len(a) + len(b) - overlap
        ):
            degrees.update([left, right])
            if groups[left] is not groups[right]:
                groups.update(
                    dict.fromkeys(merged := groups[left] | groups[right], merged)
                )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]), degrees[doc_id])
        for doc_id in shingle_sets
    ]


def generate_near_duplicates():
    """Generate near duplicates above and below each threshold, with chains, exact duplicates and a shared suffix."""
    rng, texts = random.Random(1), []
    for cluster_id, cluster_size in enumerate([220, 30, 8, 2, 2]):
        base_words = generate_text(cluster_id, 70).split()
        for _ in range(cluster_size):
            words = list(base_words)
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                words[rng.randrange(len(words))] = rng.choice(["x", "y", ""])
            base_words = words if cluster_id == 1 else base_words
            texts.append(" ".join(words) + " all texts end in this same passage")
    texts += [generate_text(seed, 6, "ab") for seed in range(40)] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


def test_query_matches_brute_force(spark, corpus_dir, corpus):
    texts = {row["doc_id"]: row["text"] for row in corpus["documents"]}
    assert_same_rows(
        collect_tuples(jaccard_components(spark, corpus_dir)),
        [row[:3] for row in brute_force_similarity_join(texts, 3, 0.9)],
    )


@pytest.mark.parametrize(
    ("join", "width", "threshold"),
    [(jaccard_join, 5, 0.8), (find_near_duplicate_groups, 3, 0.9)],
)
def test_splitting_cells_into_blocks_preserves_all_matches(
    spark, join, width, threshold
):
    texts = generate_near_duplicates()
    result_df = join(
        create_documents_df(spark, texts),
        SimilaritySettings(width, threshold, block_grams=6000),
    )
    expected = brute_force_similarity_join(dict(enumerate(texts)), width, threshold)
    assert_same_rows(
        collect_tuples(result_df), [row[: len(result_df.columns)] for row in expected]
    )


@pytest.mark.parametrize(
    ("join", "threshold"),
    [(jaccard_join, 0.2), (jaccard_join, 0.7), (find_near_duplicate_groups, 0.8)],
)
def test_pairs_match_exactly_once_across_size_bands(spark, join, threshold):
    rng = random.Random(2)
    lengths = [rng.randint(1, 45) for _ in range(250)]
    texts = [
        " ".join(f"w{word}" for word in rng.sample(range(length * 5 // 4 + 1), length))
        for length in lengths
    ]
    result_df = join(
        create_documents_df(spark, texts),
        SimilaritySettings(1, threshold, block_grams=6000),
    )
    expected = brute_force_similarity_join(dict(enumerate(texts)), 1, threshold)
    assert_same_rows(
        collect_tuples(result_df), [row[: len(result_df.columns)] for row in expected]
    )


@pytest.fixture
def tiled_grams(monkeypatch):
    """Record the number of n-grams shuffled to tiles by each ``map_groups`` call."""
    ngram_counts = []
    original_map_groups = jaccard.map_groups

    def spy_map_groups(tiles_df, *args):
        ngram_counts.append(tiles_df.groupBy().sum("n_shingles").first()[0] or 0)
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard, "map_groups", spy_map_groups)
    return ngram_counts


def test_concatenated_documents_are_not_grouped_with_or_replicated_per_part(
    spark, tiled_grams
):
    parts = [generate_text(seed, 40) for seed in range(600)]
    texts = [" ".join(parts), *parts, parts[7] + " more", " ".join(parts[1:])]
    actual = collect_tuples(
        find_near_duplicate_groups(
            create_documents_df(spark, texts), SimilaritySettings(block_grams=8000)
        )
    )
    assert {doc_id: root for doc_id, _, root in actual if doc_id != root} == {
        601: 8,
        602: 0,
    }
    assert sum(tiled_grams) <= 3 * sum(size for _, size, _ in actual)


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_prunes_pairs_with_template_overlap_below_threshold(
    spark, tiled_grams, with_bare_template
):
    template = generate_text(0, 89)
    texts = [
        f"{template} {generate_text(seed, 15, 'bcdfg')}" for seed in range(1, 900)
    ] + [template] * with_bare_template
    actual = collect_tuples(
        find_near_duplicate_groups(
            create_documents_df(spark, texts), SimilaritySettings(block_grams=8000)
        )
    )
    assert len({root for *_, root in actual}) == (
        1 if with_bare_template else len(texts)
    )
    assert sum(tiled_grams) <= 7 * with_bare_template * sum(
        size for _, size, _ in actual
    )


def test_matches_at_exact_threshold_and_handles_duplicate_or_null_ids(spark):
    nine_words = "a b c d e f g h i"
    ten_words = "a b c d e f g h i j"
    rows = [
        (5, nine_words),
        (3, ten_words),
        (3, ten_words),
        (None, ten_words),
        (9, "a b c d e f g h"),
        (-1, None),
        (2, None),
    ]
    result_df = jaccard_join(
        create_local_frame(spark, rows, "doc_id bigint, text string"),
        SimilaritySettings(1, 0.9),
    )
    matched_rows = [(5, 9, 3, 2), (3, 10, 3, 2), (3, 10, 3, 2)]
    assert_same_rows(
        collect_tuples(result_df),
        [
            *matched_rows,
            (None, 10, None, 0),
            (9, 8, 9, 0),
            (-1, 0, -1, 0),
            (2, 0, 2, 0),
        ],
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (4, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, "other"),
        (None, text),
        (8, None),
        (9, None),
    ]
    schema = "doc_id bigint, text string, component_id string, first int, rows int"
    documents_df = create_local_frame(
        spark, [(*row, "own", 1, 2) for row in rows], schema
    )
    assert_same_rows(
        collect_tuples(drop_near_duplicates(documents_df)),
        [(*row, "own", 1, 2) for row in rows[2:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).count() == 0


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.integers(1, 10),
)
def test_trie_search_matches_brute_force(sets, threshold_tenths):
    arrays = [np.array(sorted(items)) * 21 for items in sets]
    sizes = np.array([len(items) for items in sets])
    threshold = Fraction(threshold_tenths, 10)
    probes = ProbeSets(arrays, sizes, 200)
    actual = find_similar_sets(
        build_trie(arrays, sizes), sizes, probes, threshold, np.ones(200, bool)
    )
    assert {
        (indexed_id, probe_id) for indexed_id, matches in actual for probe_id in matches
    } == {
        (left, right)
        for left, a in enumerate(sets)
        for right, b in enumerate(sets)
        if Fraction(len(a & b), len(a | b)) >= threshold
    }


def test_connected_components_of_path_and_star_graphs_spanning_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 1)
    path = random.Random(0).sample(range(30_000), 30_000)
    edges = [
        *zip(path, path[1:]),
        *((50_000, leaf) for leaf in range(40_000, 45_000)),
        (60_000, 60_000),
    ]
    roots = dict(
        collect_tuples(
            components.connected_components(
                create_local_frame(spark, edges, "a bigint, b bigint")
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 30_000), 0) | dict.fromkeys(
        [*range(40_001, 45_000), 50_000], 40_000
    )
