"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tablewright.frames import create_local_frame
from tablewright.llm.queries import warc_round_trip
from tablewright.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tablewright.llm.warc_format import build_compressed_record
from tests.helpers import assert_same_rows, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string, payload int"
HTML_WITH_WARC_HEADER = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n</p>"


def round_trip_warc(spark, folder, rows, **options):
    pages_df = create_local_frame(spark, [(*row, 0) for row in rows], PAGE_SCHEMA)
    write_archives(
        pages_to_captures(pages_df, datetime(2024, 1, 1, tzinfo=UTC)),
        str(folder),
        **options,
    )
    return resolve_revisits(read_archives(spark, str(folder)))


def test_revisits_refer_to_highest_page_id_per_payload(spark, corpus_dir, corpus):
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in corpus["pages"]}
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert_same_rows(collect_tuples(warc_round_trip(spark, corpus_dir)), expected)


def test_payloads_are_deduplicated_on_write_and_restored_on_read(spark, tmp_path):
    rows = [
        (page_id, f"http://a.example/{page_id}", HTML_WITH_WARC_HEADER)
        for page_id in range(300)
    ]
    rows += [
        rows[-1],
        (None, None, HTML_WITH_WARC_HEADER),
        (400, "http://a.example/x y\r\nWARC-Type: z", None),
    ]
    result_df = round_trip_warc(spark, tmp_path, rows)
    assert_same_rows(
        collect_tuples(result_df.select("page_id", "url", "payload", "refers_to")),
        [
            (page_id, url, HTML_WITH_WARC_HEADER.encode(), 299)
            for page_id, url, _ in rows[:300]
        ]
        + [
            (299, "http://a.example/299", HTML_WITH_WARC_HEADER.encode(), None),
            (None, "about:blank", HTML_WITH_WARC_HEADER.encode(), 299),
        ]
        + [(400, "http://a.example/x%20y%0D%0AWARC-Type:%20z", b"", None)],
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    record_ids = re.findall(rb"WARC-Record-ID: (\S+)", content)
    [original_id] = set(re.findall(rb"WARC-Refers-To: (\S+)", content))
    assert content.count(HTML_WITH_WARC_HEADER.encode()) == 1 and len(
        set(record_ids)
    ) == len(record_ids)
    assert b"WARC-Type: response\r\nWARC-Record-ID: " + original_id in content


def test_deduplicates_across_crawls_except_small_payloads(spark, tmp_path):
    round_trip_warc(
        spark,
        tmp_path / "crawls" / "1",
        [(1, "u", "long page"), (2, "u", "long page"), (3, "u", "ok")],
    )
    round_trip_warc(
        spark, tmp_path / "crawls" / "2", [(4, "u", "long page"), (5, "u", "ok")]
    )
    captures_df = resolve_revisits(read_archives(spark, str(tmp_path / "crawls")))
    write_archives(captures_df, str(tmp_path / "merged"), min_payload_bytes=3)
    merged_df = resolve_revisits(read_archives(spark, str(tmp_path / "merged")))
    assert_same_rows(
        collect_tuples(merged_df.select("page_id", "refers_to")),
        [(1, 4), (2, 4), (3, None), (4, None), (5, None)],
    )


def test_rewrites_third_party_archives_with_hidden_file_names_and_other_digest_algorithms(
    spark, tmp_path
):
    def build_record(page_id, record_type, digest=None, refers_to=None):
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:x:{page_id}>",
            "WARC-Page-ID": page_id,
        }
        headers |= {"WARC-Payload-Digest": digest, "WARC-Refers-To": refers_to}
        return build_compressed_record(headers, b"page" * (record_type == "response"))

    digest = "sha256:" + hashlib.sha256(b"page").hexdigest()
    (tmp_path / "in").mkdir()
    (tmp_path / "in/_a.warc.gz").write_bytes(
        build_record(1, "response", digest) + build_record(2, "revisit", digest)
    )
    (tmp_path / "in/b.warc.gz").write_bytes(
        build_record(3, "revisit", "md5:00", "<urn:x:1>") + build_record(4, "revisit")
    )
    captures_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "in")).checkpoint()
    ).checkpoint()
    with pytest.raises(Exception, match="original was not found"):
        write_archives(captures_df, str(tmp_path / "refused"))
    write_archives(captures_df.filter("payload IS NOT NULL"), str(tmp_path / "out"))
    rewritten_df = resolve_revisits(read_archives(spark, str(tmp_path / "out"))).select(
        "page_id", "payload", "refers_to"
    )
    assert_same_rows(
        collect_tuples(rewritten_df),
        [(1, b"page", 3), (2, b"page", 3), (3, b"page", None)],
    )


def test_handles_empty_input_and_rejects_corrupt_archives(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path / "none", []).count() == 0
    round_trip_warc(spark, tmp_path / "one", [(1, "u", "some page")])
    [archive_path] = (tmp_path / "one").glob("*.warc.gz")
    content = gzip.decompress(archive_path.read_bytes())
    # Deliberately corrupt the archive by altering its payload or truncating it.
    for corrupted, expected_error in (
        (content.replace(b"some", b"same"), "digest"),
        (content[:-9], "cut off"),
    ):
        archive_path.write_bytes(gzip.compress(corrupted))
        with pytest.raises(PythonException, match=expected_error):
            read_archives(spark, str(tmp_path / "one")).count()
