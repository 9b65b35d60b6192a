from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.frames import create_local_frame
from tablewright.llm.queries import read_corpus_table, tokenizer_path
from tablewright.workspace import materialize_parquet
from tests.helpers import records
from tests.llm.corpus import generate_text
from tests.llm.test_jaccard import brute_force_similarity_join


def test_each_stage_processes_previous_stage_output(
    spark, corpus_dir, corpus, tmp_path
):
    documents_df = read_corpus_table(spark, corpus_dir, "documents")
    stage_outputs = []
    input_columns = documents_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == input_columns + ["mix_position", "mix_epoch"] * (
            name == "bpe"
        )
        documents_df = materialize_parquet(
            stage(spark, documents_df, corpus_dir), str(tmp_path), name
        )
        stage_outputs.append(records(documents_df))
    non_toxic, readable, deduplicated, mixed, encoded = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )
    texts = {row["doc_id"]: row["text"] for row in corpus["documents"]}

    confusion_matrix = Counter(
        (row["toxic"], row["doc_id"] in non_toxic)
        for row in corpus["labels"]
        if row["doc_id"] in texts
    )
    assert (
        confusion_matrix[1, True] < 0.15 * confusion_matrix[1, False]
        and confusion_matrix[0, False] < 0.02 * confusion_matrix[0, True]
    )
    assert len(readable) > 0.98 * len(non_toxic) and all(
        any(map(str.isalpha, texts[doc_id])) for doc_id in readable
    )
    component_rows = brute_force_similarity_join(
        {doc_id: texts[doc_id] for doc_id in readable}, 5, 0.8
    )
    assert (
        deduplicated
        == Counter({component_id for _, _, component_id, _ in component_rows})
        != readable
    )
    assert (
        set(mixed) < set(deduplicated)
        and max(mixed.values()) in (2, 3)
        and encoded == mixed
    )
    doc_epochs = {
        (doc_id, epoch) for doc_id, count in mixed.items() for epoch in range(count)
    }
    assert {
        (row["doc_id"], row["mix_epoch"]) for row in stage_outputs[-1]
    } == doc_epochs
    assert len({row["mix_position"] for row in stage_outputs[-1]}) == len(doc_epochs)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    assert all(
        row["token_ids"] == reference_tokenizer.encode(texts[row["doc_id"]]).ids
        for row in stage_outputs[-1]
    )


def test_empty_corpus_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_handle_duplicates_nulls_and_column_name_collisions(
    spark, corpus_dir, tmp_path
):
    rows = [(1, generate_text(1, 90), "en", "a")] * 2 + [
        (2, generate_text(2, 90), None, None),
        (None, generate_text(3, 90), "en", "a"),
    ]
    passthrough_columns = dict.fromkeys(
        [
            "score",
            "predicted",
            "rejected",
            "document",
            "component_id",
            "row",
            "size",
            "first",
        ],
        "own",
    )
    schema = "doc_id bigint, text string, lang string, source string"
    documents_df = create_local_frame(spark, [*rows, (3, None, None, "a")], schema)
    documents_df, row_counts = (
        documents_df.withColumns(
            {name: F.lit(value) for name, value in passthrough_columns.items()}
        ),
        [],
    )
    output_columns = ["mix_position", "mix_epoch", "token_ids", "decoded", "n_tokens"]
    documents_df = documents_df.withColumns(
        {name: F.lit("replaced") for name in output_columns}
    )
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize_parquet(
            stage(spark, documents_df, corpus_dir), str(tmp_path), name
        )
        assert all(
            row.items() >= passthrough_columns.items() for row in records(documents_df)
        )
        row_counts.append(documents_df.count())
    assert row_counts == [5, 4, 3, 3, 3]
    assert all(
        row[name] != "replaced"
        for row in records(documents_df)
        for name in output_columns
    )
