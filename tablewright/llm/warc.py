"""Read and write deduplicated web archives, which store each payload once and reference it from revisit records.

A *capture* is a row of ``page_id``, ``url``, ``captured_at`` (an ISO timestamp string), ``http_head`` and ``payload``.
The capture that stores a payload is chosen from headers alone, shuffled by payload digest. To deduplicate archives
across any number of crawls, use ``write_archives(resolve_revisits(read_archives(...)), ...)``.
"""

from __future__ import annotations

import base64
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.relational import salted_left_join, with_group_totals
from tablewright.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_partitions,
    slice_by_size,
    sanitise_text,
)
from tablewright.llm.warc_format import (
    BLANK_LINE,
    REVISIT_PROFILE,
    build_compressed_record,
    read_records,
    sha1_base32,
)
from tablewright.sources.files import repartition_by_size, list_files
from tablewright.storage import Folder
from tablewright.workspace import staging_folder, materialize_parquet

UNKNOWN_URL = "about:blank"
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
HEADER_COLUMNS = ("page_id", "url", "captured_at", "http_head")
RECORD_SCHEMA = """record_type string, record_id string, page_id bigint, url string, captured_at string,
    other_digest string, original_id string, payload_digest string, payload_bytes bigint, http_head binary,
    payload binary"""


def pages_to_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert ``page_id``, ``url`` and ``html`` to captures of HTTP 200 responses. Null HTML gives an empty payload."""
    payload = sanitise_text("html").cast("binary")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        "page_id",
        "url",
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("captured_at"),
        F.format_string(header_template, F.octet_length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame, location: str, min_payload_bytes: int = 0
) -> None:
    """Write one record per capture, with new ids, digests and lengths, to ``.warc.gz`` files in an empty folder.

    Among captures with identical payloads of at least ``min_payload_bytes``, the one with the largest ``page_id``
    becomes a response and the rest become revisits. Smaller payloads are always responses. Null ids sort lowest,
    and tied ids or duplicate rows produce exactly one response. A null URL is written as ``about:blank``, and
    spaces and control characters in URLs are percent-encoded. A null timestamp is written as the Unix epoch, and
    a null HTTP head or payload as empty. An unresolved revisit raises an error because its payload is unknown.
    Payloads are never truncated, other columns are ignored, and empty input writes no files.
    """
    spark = captures.sparkSession
    folder = Folder.new(spark, location)
    is_revisit = (
        F.col("record_type").cast("string") == "revisit"
        if "record_type" in captures.columns
        else F.lit(False)
    )
    fallback_payload = F.when(
        is_revisit, F.raise_error("a revisit's original was not found")
    ).otherwise(F.lit(b""))
    captures = captures.select(
        *HEADER_COLUMNS, F.coalesce("payload", fallback_payload).alias("payload")
    )
    captures = captures.fillna({"captured_at": UNKNOWN_TIME}).withColumn(
        "digest", F.unhex(F.sha1("payload"))
    )
    captures = captures.withColumn(
        "capture", F.md5(F.to_json(F.struct(*HEADER_COLUMNS, "digest")))
    )
    with staging_folder(spark) as staging:
        headers = captures.groupBy(
            "capture",
            "digest",
            *HEADER_COLUMNS,
            F.octet_length("payload").alias("size"),
        )
        headers = materialize_parquet(
            headers.agg(F.count("*").alias("copies")), staging, "headers"
        )
        original_agg = (F.max, F.struct("page_id", "url", "captured_at", "capture"))
        records = with_group_totals(headers, "digest", "capture", original=original_agg)
        records = records.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        is_original = (F.col("capture") == F.col("original.capture")) & (
            F.col("copy") == 0
        )
        records = records.withColumn(
            "is_response", is_original | (F.col("size") < min_payload_bytes)
        )
        records = materialize_parquet(records, staging, "records")

        # Partial aggregation emits one copy of a payload per task, so heavily duplicated pages add little shuffle.
        payloads = captures.groupBy("digest").agg(
            F.any_value("payload").alias("payload")
        )
        is_deduplicated = F.col("size") >= min_payload_bytes
        responses = records.filter("is_response")
        output_records = (
            responses.filter(is_deduplicated)
            .join(payloads, "digest")
            .unionByName(records.filter("NOT is_response"), allowMissingColumns=True)
        )
        if min_payload_bytes > 0:
            small_responses = salted_left_join(
                responses.filter(~is_deduplicated), payloads, "digest", "capture"
            )
            output_records = output_records.unionByName(small_responses)
        map_partitions(
            output_records, partial(_write_archive, folder=folder), "name string"
        ).count()


def read_archives(
    spark: SparkSession, location: str, with_payloads: bool = True
) -> DataFrame:
    """Return the response and revisit records of all ``.warc`` and ``.warc.gz`` files under ``location``.

    Files are streamed, so they can be any size. Each record has the capture columns plus ``record_type``,
    ``record_id``, ``payload_bytes`` and ``payload_digest`` (unprefixed base32 SHA-1). A response's digest is computed
    from its payload, and a mismatch with its header raises an error. A revisit has a null payload and size.
    ``other_digest`` holds a declared non-SHA-1 digest, and ``original_id`` the id of the record a revisit refers to.
    """
    archives = repartition_by_size(
        list_files(spark, location).filter(F.col("file_path").rlike(r"\.warc(\.gz)?\z"))
    )
    read_partition = partial(
        _read_files, folder=Folder.at(spark, location), with_payloads=with_payloads
    )
    return map_partitions(
        archives.select(F.col("file_path").alias("name")), read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` and ``payload_bytes`` from its original, whose page id becomes ``refers_to``.

    The original is the response with the same SHA-1 and the largest ``page_id``. A revisit without a SHA-1 takes it
    from a response matching its ``other_digest`` or ``original_id``. If there is no original, all three columns are
    null; filter out such rows before archiving again. Responses are returned unchanged. ``records`` is scanned several
    times, so materialize it first.
    """
    responses, revisits = (
        records.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    if not (missing_sha1 := revisits.filter("payload_digest IS NULL")).isEmpty():
        for join_key, response_column in (
            ("other_digest", "other_digest"),
            ("original_id", "record_id"),
        ):
            digest_lookup = responses.groupBy(
                F.col(response_column).alias(join_key)
            ).agg(F.max("payload_digest").alias("found"))
            missing_sha1 = salted_left_join(
                missing_sha1, digest_lookup, join_key, "record_id"
            )
            missing_sha1 = missing_sha1.withColumn(
                "payload_digest", F.coalesce("payload_digest", "found")
            ).drop("found")
        revisits = revisits.filter("payload_digest IS NOT NULL").unionByName(
            missing_sha1
        )
    content = F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload")
    originals = responses.groupBy("payload_digest").agg(
        F.max_by(content, F.struct("page_id")).alias("original")
    )
    originals = originals.select("payload_digest", "original.*")
    resolved = salted_left_join(
        revisits.drop("payload_bytes", "payload"),
        originals,
        "payload_digest",
        "record_id",
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: Folder
) -> Iterator[Columns]:
    """Write a partition as one file. Task retries are idempotent: they write the same records to the same file."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["payload"].fill_null(b""))
    )
    records = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    if (first := next(records, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(folder, name),
        "WARC-Date": first["captured_at"],
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with folder.create(name) as stream:
        stream.write(
            build_compressed_record(
                warcinfo_fields,
                b"software: tablewright\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for record in chain([first], records):
            block = (record["http_head"] or b"") + (record["payload"] or b"")
            stream.write(build_compressed_record(_fields(folder, record), block))
    yield [[name]]


def _fields(folder: Folder, record: dict) -> dict[str, object]:
    fields = {
        "WARC-Type": "response" if record["is_response"] else "revisit",
        "WARC-Record-ID": _make_record_id(folder, record["capture"], record["copy"]),
        "WARC-Date": record["captured_at"],
        "WARC-Target-URI": _to_target_uri(record["url"]),
        "WARC-Page-ID": record["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(record['digest']).decode()}",
        "Content-Type": (
            "application/http; msgtype=response"
            if record["http_head"]
            else "application/octet-stream"
        ),
    }
    if record["is_response"]:
        return fields
    original = record["original"]
    return fields | {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(folder, original["capture"]),
        "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
        "WARC-Refers-To-Date": original["captured_at"],
    }


def _make_record_id(folder: Folder, name: str, copy_index: int = 0) -> str:
    """Return a deterministic id, unique to the folder, that any task can compute for any record."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder.path}/{name}#{copy_index}').urn}>"
    )


def _to_target_uri(url: str | None) -> str:
    return UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url or UNKNOWN_URL)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: Folder, with_payloads: bool
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
        with pa.input_stream(
            folder.open(name), "gzip" if name.endswith(".gz") else None
        ) as stream:
            for fields, block in read_records(io.BufferedReader(stream, 1 << 20), name):
                if fields.get("warc-type") in ("response", "revisit"):
                    *headers, payload = _parse_record(fields, block, name)
                    rows.append((*headers, payload if with_payloads else None))
                    buffered_bytes += len(block) + 256
                if buffered_bytes >= SLICE_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _parse_record(fields: dict[str, str], block: bytes, name: str) -> tuple:
    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, separator, payload = block.partition(BLANK_LINE)
        http_head += separator
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm == "SHA1" and len(declared_digest) == 40:
        declared_digest = base64.b32encode(bytes.fromhex(declared_digest)).decode()
    if fields["warc-type"] == "revisit":
        digest = declared_digest if algorithm == "SHA1" else None
        size = None
        payload = None
    else:
        digest, size = sha1_base32(payload), len(payload)
        if algorithm == "SHA1" and declared_digest != digest:
            raise ValueError(
                f"{name}: the payload of {fields.get('warc-record-id')} does not match its digest"
            )
    page_id = int(fields["warc-page-id"]) if "warc-page-id" in fields else None
    url_and_date = fields.get("warc-target-uri"), fields.get("warc-date")
    fallback_keys = (
        f"{algorithm}:{declared_digest}" if algorithm not in ("", "SHA1") else None
    ), fields.get("warc-refers-to")
    return (
        fields["warc-type"],
        fields.get("warc-record-id"),
        page_id,
        *url_and_date,
        *fallback_keys,
        digest,
        size,
        http_head,
        payload,
    )
