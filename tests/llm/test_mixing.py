import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tablewright.frames import create_local_frame
from tablewright.llm.mixing import MixSettings, plan_mix
from tablewright.llm.queries import source_mix, source_weight
from tests.helpers import assert_same_rows, get_physical_plan, records, collect_tuples
from tests.llm.corpus import by_id, generate_text

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, targets = {name: rank % 3 + 1 for rank, name in enumerate(sources)}, {}
    while True:
        rate = Fraction(
            sum(source_sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            name for name in weights if rate * weights[name] > 3 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | {name: rate * weight for name, weight in weights.items()}
        targets |= {name: 3 * source_sizes[name] for name in capped_sources}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_sources
        }


def assert_meets_targets(rows):
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        source_sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = compute_expected_targets(source_sizes)
    for row in rows:
        assert (
            row["source_size"] == source_sizes[row["source"]]
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        assert abs(sampled_words[row["source"]] - row["target"]) <= 0.5


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed corpus with one dominant source, sources too small for their quota, nulls and duplicates."""
    rows = [
        (doc_id, "big", generate_text(doc_id, 10 + doc_id % 50))
        for doc_id in range(300)
    ]
    rows += [(doc_id, "mid", generate_text(doc_id, 40)) for doc_id in range(300, 360)]
    rows += [
        (400, "Z", "a b"),
        (400, "Z", "a b"),
        (None, "é", "a"),
        (401, None, generate_text(1, 900)),
        (402, "void", None),
    ]
    return create_local_frame(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"content": F.lit(1), "size": F.lit("own")}
    )


def test_source_mix_meets_targets_without_python_udfs(spark, corpus_dir, corpus):
    result_df = source_mix(spark, corpus_dir)
    rows_by_id = by_id(result_df)
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    assert {doc_id: row["size"] for doc_id, row in rows_by_id.items()} == {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in corpus["documents"]
    }
    assert_meets_targets(list(rows_by_id.values()))


def test_mix_caps_small_sources_at_three_epochs_and_is_deterministic(lopsided):
    report_df, rerun_df = (
        plan_mix(df, source_weight()).report()
        for df in (lopsided, lopsided.repartition(3))
    )
    assert_meets_targets(records(report_df))
    assert_same_rows(collect_tuples(report_df), collect_tuples(rerun_df))
    assert report_df.count() == lopsided.count()


def test_every_schedule_prefix_approximates_target_weights(lopsided):
    mix = plan_mix(lopsided, source_weight(), MixSettings(block_words=16))
    slots = sorted(
        collect_tuples(
            mix.pieces.join(mix.sizes, "row").groupBy("slot", "source").sum("length")
        )
    )
    totals = Counter(source for _, source, _ in slots)
    prefix_counts = Counter()
    assert len({slot for slot, _, _ in slots}) == len(slots)
    assert sum(word_count != 16 for _, _, word_count in slots) <= len(totals)
    for prefix_length, (_, source, _) in enumerate(slots, 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - prefix_length * totals[name] / len(slots)) < 4
            for name in totals
        )

    block_sources = [
        source
        for source in sorted(totals, key=lambda name: (name is None, name))
        for _ in range(totals[source])
    ]
    num_bits = (len(block_sources) - 1).bit_length()
    permutation = [
        (slot, int(f"{slot:0{num_bits}b}"[::-1], 2)) for slot in range(1 << num_bits)
    ]
    assert [row[:2] for row in slots] == [
        (slot, block_sources[index])
        for slot, index in permutation
        if index < len(block_sources)
    ]

    expected_counts = Counter()
    for row in records(mix.report().filter("size > 0")):
        expected_counts[row["doc_id"]] += (2 * row["taken"] + row["size"]) // (
            2 * row["size"]
        )
    document_rows = collect_tuples(mix.whole_documents())
    assert Counter(row[0] for row in document_rows) == +expected_counts and set(
        document_rows
    ) <= set(collect_tuples(lopsided))


def test_mix_position_restores_schedule_and_mix_epoch_numbers_repeats(spark):
    rows = [
        (doc_id, "rare" if doc_id < 3 else "common", "a b c d") for doc_id in range(24)
    ]
    documents_df = create_local_frame(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "mix_epoch", F.lit("replaced")
    )
    mix = plan_mix(documents_df, source_weight(), MixSettings(block_words=8))
    ordered_df = (
        mix.scheduled_documents()
        .repartition(3)
        .orderBy("mix_position")
        .select("doc_id", "mix_epoch")
    )
    schedule = collect_tuples(
        mix.pieces.orderBy("slot", "place").select("doc_id", "epoch")
    )
    assert collect_tuples(ordered_df) == schedule and [
        epoch for doc_id, epoch in schedule if doc_id == 0
    ] == [0, 1, 2]


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, None, " ")]])
def test_empty_or_blank_corpus_produces_empty_mix(spark, rows):
    mix = plan_mix(create_local_frame(spark, rows, DOCUMENT_SCHEMA), source_weight())
    assert_same_rows(
        collect_tuples(mix.report()),
        [(doc_id, 0, 0, 0.0, 0, source, None) for doc_id, source, _ in rows],
    )
    assert mix.whole_documents().count() == 0


def test_word_positions_match_reference_schedule(spark):
    rows = [
        (doc_id, "abbccc"[doc_id % 6], "word " * (doc_id % 11)) for doc_id in range(40)
    ]
    documents_df = create_local_frame(
        spark, rows, "doc_id bigint, source string, text string"
    )
    mix = plan_mix(documents_df, 3 - F.col("source_rank"), MixSettings(block_words=7))
    epochs_df = mix.sizes.selectExpr("*", "explode(sequence(0L, 2L)) AS epoch")
    epochs_df = epochs_df.selectExpr(
        "source", "epoch", "xxhash64(0, epoch, content) AS draw", "doc_id", "size"
    )
    streams = {source: [] for source in "abc"}
    for source, epoch, _, doc_id, size in sorted(collect_tuples(epochs_df)):
        streams[source] += [(doc_id, epoch, word_index) for word_index in range(size)]

    # Source "a" cannot fill its 50% quota in three epochs, so the other sources split the remainder 2:1.
    remaining_words = sum(len(text.split()) for *_, text in rows) - len(streams["a"])
    blocks = {}
    for source, quota in zip(
        "abc",
        (len(streams["a"]), round(remaining_words * 2 / 3), round(remaining_words / 3)),
    ):
        sampled_words = streams[source][:quota]
        blocks[source] = [
            sampled_words[start : start + 7]
            for start in range(0, len(sampled_words), 7)
        ]
    block_sources = [source for source in "abc" for _ in blocks[source]]
    num_bits = (len(block_sources) - 1).bit_length()
    expected = []
    for slot in range(1 << num_bits):
        if (index := int(f"{slot:0{num_bits}b}"[::-1], 2)) < len(block_sources):
            expected += [
                (slot, position, *word)
                for position, word in enumerate(blocks[block_sources[index]].pop(0))
            ]

    segments = collect_tuples(
        mix.pieces.select("slot", "place", "doc_id", "epoch", "start", "length")
    )
    assert expected == sorted(
        (slot, position + offset, doc_id, epoch, start + offset)
        for slot, position, doc_id, epoch, start, length in segments
        for offset in range(length)
    )
