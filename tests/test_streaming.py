"""Check that each streaming job matches its single-batch result regardless of input order, batching or restarts."""

import json
import random
import time
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablewright.frames import create_local_frame
from tablewright.queries.inputs import create_temp_publisher, build_snapshot_target
from tablewright.sinks import incremental
from tablewright.sources.files import FileFeed
from tablewright.sources.tables import read_table, stream_table
from tablewright.streaming.documents import LatestDocuments, PathRegistry
from tablewright.streaming.landing import LandedDocuments
from tablewright.streaming.monitoring import LoadVolume, ResponseHealth
from tablewright.streaming.pay import PayTables
from tablewright.streaming.refresh import SnapshotRefresh
from tests.awkward_rows import START
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    capture_stage_task_counts,
    create_table_df,
    collect_tuples,
)

INPUT_TABLES = {
    LandedDocuments: "landing_files",
    PayTables: "pay_batches",
    LatestDocuments: "raw_documents",
    PathRegistry: "raw_documents",
    ResponseHealth: "api_responses",
    LoadVolume: "endpoint_logs",
}


def write_input_batch(folder, name, rows):
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.mark.parametrize("job_type", INPUT_TABLES)
def test_result_is_independent_of_order_batching_and_restarts(
    spark, data_dir, tmp_path, monkeypatch, job_type
):
    name = INPUT_TABLES[job_type]
    extra_args = {
        LatestDocuments: [partial(read_table, data_dir=data_dir, name="sync_runs")],
        LoadVolume: [read_table(spark, data_dir, "endpoint_specs")],
    }

    def run_job(job_folder, source_dir):
        return collect_tuples(
            job_type(
                spark, str(tmp_path / job_folder), *extra_args.get(job_type, [])
            ).catch_up(stream_table(spark, str(source_dir), name))
        )

    def interrupt_commit(*args, after):
        if after:
            original_commit(*args)
        raise InterruptedError

    rows = pq.read_table(f"{data_dir}/{name}.parquet")
    original_commit = incremental.commit_attempt
    shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
    for batch_index, after_commit in enumerate([False, True]):
        write_input_batch(tmp_path, name, rows.take(shuffled_indices[batch_index::2]))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                incremental,
                "commit_attempt",
                partial(interrupt_commit, after=after_commit),
            )
            run_job("stopped", tmp_path)
    assert_same_rows(run_job("stopped", tmp_path), run_job("at_once", data_dir))


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    folder = tmp_path / "landing/t/s/e/01-02-2024 10:00:00/od_response"
    folder.mkdir(parents=True)
    job = LandedDocuments(spark, str(tmp_path / "job"))
    feed = FileFeed(spark, str(tmp_path / "landing"), str(tmp_path / "ledger"))

    def ingest_files(files):
        for name, content in files.items():
            (folder / name).write_text(content)
        return collect_tuples(
            job.catch_up(feed.poll().stream()).select(
                "file_count", "doc_count", "barren_files"
            )
        )

    assert ingest_files({}) == []
    assert ingest_files({"a.json": '[{"n":1},5,"{}"]', "cut.json": "["}) == [(2, 2, 1)]
    assert_same_rows(
        collect_tuples(job.tables.read("documents").select("pos", "document")),
        [(0, '{"n":1}'), (2, "{}")],
    )

    (folder / "late.json.tmp").write_text("{}")
    feed.poll()
    (folder / "late.json.tmp").rename(folder / "late.json")
    assert ingest_files({"_b.json": "{}", ".c.json": "{}", "empty.json": ""}) == [
        (6, 5, 2)
    ]
    ledger_files = set((tmp_path / "ledger").iterdir())
    assert ingest_files({}) == [(6, 5, 2)] and ledger_files == set(
        (tmp_path / "ledger").iterdir()
    )


def test_file_feed_polls_in_background(spark, tmp_path):
    (tmp_path / "tree").mkdir()
    (tmp_path / "tree/_a").touch()
    query = FileFeed(
        spark, str(tmp_path / "tree"), str(tmp_path / "ledger")
    ).keep_polling("1 hour")
    deadline = time.monotonic() + 120
    while (
        not query.awaitTermination(1)
        and query.lastProgress is None
        and time.monotonic() < deadline
    ):
        pass
    query.stop()
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "ledger")).select("file_path", "size_bytes")
    ) == [("_a", 0)]


def test_snapshot_is_not_replaced_by_older_or_empty_run(spark, tmp_path):
    bodies = {
        1: json.dumps({"late": [1]}),
        2: json.dumps({"kids": [1, 2]}),
        3: "{}",
        4: "{cut off",
        5: json.dumps({"failed": [1]}),
    }
    rows = [
        {
            "doc_id": run_id,
            "endpoint_id": 1,
            "endpoint_name": "e",
            "run_id": run_id,
            "body": body,
        }
        for run_id, body in bodies.items()
    ]
    raw_df = create_table_df(spark, "raw_documents", rows)
    publisher = create_temp_publisher(spark, str(tmp_path))

    def process_runs(*run_ids):
        markers = [
            {
                "run_id": run_id,
                "endpoint_id": 1,
                "started_at": START + timedelta(run_id),
                "status": "failed" if run_id == 5 else "completed",
            }
            for run_id in run_ids
        ]
        write_input_batch(
            tmp_path, "sync_runs", create_arrow_table("sync_runs", markers)
        )
        job = SnapshotRefresh(
            spark,
            str(tmp_path / "job"),
            lambda session: raw_df,
            publisher,
            build_snapshot_target,
        )
        return sorted(
            collect_tuples(
                job.catch_up(stream_table(spark, str(tmp_path), "sync_runs"))
            )
        )

    assert process_runs(2, 5) == [(1, "E", 2, 1), (1, "E_KIDS", 2, 2)]
    assert process_runs(3, 4) == [(1, "E", 3, 1)]
    assert process_runs(1, 3) == [(1, "E", 3, 1)]
    assert publisher.audit.read().filter("kind = 'written'").count() == 3


def test_retries_failed_endpoint_without_blocking_others_and_publishes_late_pages(
    spark, tmp_path
):
    deeply_nested_body = '{"a":' * 1100 + "1" + "}" * 1100
    documents, publisher = {
        1: (1, "{}"),
        2: (2, deeply_nested_body),
    }, create_temp_publisher(spark, str(tmp_path))
    markers = [
        {
            "run_id": run_id,
            "endpoint_id": run_id,
            "started_at": START,
            "status": "completed",
        }
        for run_id in (1, 2, 3)
    ]
    write_input_batch(tmp_path, "sync_runs", create_arrow_table("sync_runs", markers))

    def run_refresh():
        rows = [
            {
                "doc_id": doc_id,
                "endpoint_id": run_id,
                "endpoint_name": "e",
                "run_id": run_id,
                "body": body,
            }
            for doc_id, (run_id, body) in documents.items()
        ]
        read_raw = partial(create_table_df, name="raw_documents", rows=rows)
        job = SnapshotRefresh(
            spark, str(tmp_path / "job"), read_raw, publisher, build_snapshot_target
        )
        published_df = job.catch_up(
            stream_table(spark, str(tmp_path), "sync_runs")
        ).select("endpoint_id", "row_count")
        return sorted(collect_tuples(published_df)), sorted(
            collect_tuples(job.backlog().drop("run_id"))
        )

    assert run_refresh() == ([(1, 1)], [(2, "failed", 1), (3, "pending", 0)])
    assert collect_tuples(
        publisher.audit.read().filter("kind = 'failed'").select("endpoint_id")
    ) == [(2,)]
    documents |= {4: (1, "{}"), 5: (3, "{}")}
    assert run_refresh() == ([(1, 2), (3, 1)], [(2, "failed", 2)])
    documents[2] = (2, "{}")
    assert run_refresh() == ([(1, 2), (2, 1), (3, 1)], [])
    assert publisher.audit.read().filter("kind = 'written'").count() == 4


def test_periodic_checks_publish_documents_arriving_after_run_marker(spark, tmp_path):
    rows = []
    read_raw = partial(create_table_df, name="raw_documents", rows=rows)
    publisher = create_temp_publisher(spark, str(tmp_path))
    job = SnapshotRefresh(
        spark, str(tmp_path / "job"), read_raw, publisher, build_snapshot_target
    )
    job.check([(1, 0, 1)])
    assert collect_tuples(job.backlog()) == [(1, 1, "pending", 0)]

    rows.append(
        {"doc_id": 1, "endpoint_id": 1, "endpoint_name": "e", "run_id": 1, "body": "{}"}
    )
    query = job.keep_checking("1 hour")
    deadline = time.monotonic() + 300
    while not query.lastProgress and time.monotonic() < deadline:
        query.awaitTermination(0.2)
    query.stop()
    assert collect_tuples(job.backlog()) == []
    assert collect_tuples(job.result().select("endpoint_id", "row_count")) == [(1, 1)]


def test_upserts_are_idempotent_across_table_rewrites(spark, tmp_path):
    schema = "key bigint, total bigint"
    table = incremental.UpsertTable(
        spark,
        str(tmp_path),
        schema,
        lambda rows: rows.groupBy("key").agg(F.sum("total").alias("total")),
        2,
    )
    for count, batch_id in enumerate([0, 1, 4, 5, 9], 1):
        for _ in range(2):
            table.upsert(
                create_local_frame(spark, [(0, 1), (batch_id + 1, 1)], schema), batch_id
            )
        assert collect_tuples(table.read().agg(F.count("*"), F.max("total"))) == [
            (count + 1, count)
        ]


def test_compacts_appended_batches_without_losing_rows(spark, tmp_path):
    tables = incremental.AppendTables(
        spark, str(tmp_path), {"numbers": "id bigint"}, fan=2
    )
    for batch_id in range(9):
        tables.append(
            {"numbers": spark.range(batch_id, batch_id + 1, numPartitions=1)}, batch_id
        )
        stored_df = tables.read("numbers")
        assert sorted(collect_tuples(stored_df)) == [
            (number,) for number in range(batch_id + 1)
        ]
        assert (
            len({file.rpartition("/")[0] for file in stored_df.inputFiles()})
            == (batch_id + 1).bit_count()
        )


def test_document_is_excluded_until_run_marker_arrives(spark, tmp_path):
    markers = []
    job = LatestDocuments(
        spark,
        str(tmp_path / "job"),
        lambda session: create_table_df(session, "sync_runs", markers),
    )
    document = {
        "doc_id": 7,
        "endpoint_id": 1,
        "run_id": 1,
        "account_id": 1,
        "landed_at": START,
        "body": '{"id":1}',
    }
    write_input_batch(
        tmp_path, "raw_documents", create_arrow_table("raw_documents", [document])
    )
    assert (
        job.catch_up(stream_table(spark, str(tmp_path), "raw_documents")).count() == 0
    )
    markers.append({"run_id": 1, "endpoint_id": 1, "started_at": START})
    assert collect_tuples(job.result().select("doc_id", "times_seen")) == [(7, 1)]


def test_path_registry_task_count_scales_with_batch_size(spark, tmp_path):
    body = json.dumps({"tags": [1, 2]})
    min_tasks = 3 * spark.sparkContext.defaultParallelism
    rows = [
        {"doc_id": doc_id, "endpoint_id": 1, "landed_at": START, "body": body}
        for doc_id in range(2 * min_tasks)
    ]
    batch_df = create_table_df(spark, "raw_documents", rows)
    registry = PathRegistry(spark, str(tmp_path), bytes_per_task=2 * len(body))
    with capture_stage_task_counts(spark) as task_counts:
        registry.take_batch(batch_df, 0)
    assert max(task_counts) >= min_tasks
    assert collect_tuples(
        registry.result().select("path", "first_doc_id", "doc_count")
    ) == [("tags[]", 0, len(rows))]
