"""Build each document's set of word n-grams, sorted in a global order with the rarest first.

Counting every n-gram is the largest shuffle of a similarity join, so it shuffles packed arrays of about
eight bytes per n-gram instead of text:

1. Each task splits its documents into *chunks*. A chunk sends one count *request* per distinct n-gram to
   that n-gram's hash *bucket*, so even an n-gram found in every document is requested only once per chunk.
2. Each bucket sums the counts and sends *replies* only for n-grams that occur in at least two documents.
3. The replies are grouped with their chunk's *manifest*, which lists its documents, to build the ordered sets.

N-grams are identified by 56-bit hashes. The chance of a collision between two 1,000-word texts is about 1 in 10^11.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import (
    to_list_array,
    mark_run_starts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    concat_ranges,
    sorted_distinct,
    unpack_binary,
)
from tablewright.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    slice_batches,
    sanitise_text,
)
from tablewright.llm.words import EncodedWords, hash_strings

GRAM_BITS = 56
PLACE_BITS = 16
CHUNKS_PER_TASK = 1 << 20
TEXT_BYTES_PER_BUCKET = 6 << 20
# A request packs an n-gram hash and its first document's index into 64 bits. The bucket id implies the overflow bits.
IMPLIED_BITS = GRAM_BITS + PLACE_BITS - 64

POSTING = np.dtype([("gram", "<u8"), ("place", "<u2")])
# Only manifests have doc_ids. Their counts hold the set sizes, and their entries the postings not sent as requests.
MESSAGE_SCHEMA = (
    "bucket bigint, chunk bigint, doc_ids array<bigint>, entries binary, counts binary"
)
SET_SCHEMA = "row bigint, doc_id bigint, n_shingles bigint, digest binary, grams binary, prefix array<bigint>"


def build_ordered_sets(
    documents: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one n-gram set per input row, with a unique ``row`` number. Materialize the result before reusing it.

    ``n_shingles`` is the size of the set. The other columns are null or empty unless the set has enough
    shared n-grams to possibly reach ``threshold`` with another set:

    - ``grams``: the n-grams that also occur in other documents, as ascending 64-bit ranks.
    - ``digest``: a fingerprint that matches if and only if the sets are equal.
    - ``prefix``: enough leading ``grams`` to include the first n-gram shared with any similar set, for prefix
      filtering. They are converted to signed integers, preserving order.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    )
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = max(IMPLIED_BITS, (text_bytes // TEXT_BYTES_PER_BUCKET).bit_length())
    # Sort so that a retried task produces identical chunks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    requests = map_partitions(
        sorted_texts,
        partial(_ask, width=width, bucket_bits=bucket_bits),
        MESSAGE_SCHEMA,
    )
    replies = map_groups(
        requests,
        ["bucket"],
        partial(_build_bucket_replies, bucket_bits=bucket_bits),
        MESSAGE_SCHEMA,
    )
    return map_groups(
        replies, ["chunk"], partial(_assemble_sets, threshold=threshold), SET_SCHEMA
    )


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and text index, ignoring ASCII case. A text under ``width`` words is one n-gram."""
    words = EncodedWords.split(pc.ascii_lower(texts))
    is_complete = words.remaining >= np.minimum(words.counts, width)[words.owners]
    hashes = words.window_hashes(hash_strings(words.distinct), width)
    return hashes[is_complete] >> (64 - GRAM_BITS), words.owners[is_complete]


def _ask(
    batches: Iterator[pa.RecordBatch], width: int, bucket_bits: int
) -> Iterator[Columns]:
    for chunk_id, batch in enumerate(
        slice_batches(batches), TaskContext.get().partitionId() * CHUNKS_PER_TASK
    ):
        hashes, doc_indices = hash_shingles(batch["text"], width)
        grams, gram_indices = np.unique(hashes, return_inverse=True)
        gram_indices, doc_indices = np.divmod(
            sorted_distinct(gram_indices << PLACE_BITS | doc_indices), 1 << PLACE_BITS
        )
        is_first = mark_run_starts(gram_indices)

        extra_postings = np.rec.fromarrays(
            [grams[gram_indices[~is_first]], doc_indices[~is_first]], POSTING
        )
        sizes = np.bincount(doc_indices, minlength=len(batch))
        doc_ids = to_list_array(batch["doc_id"], [0, len(batch)])
        manifest_bucket = xxhash.xxh3_64_intdigest(chunk_id.to_bytes(8)) >> (
            64 - bucket_bits
        )
        yield [manifest_bucket], [chunk_id], doc_ids, [extra_postings.tobytes()], [
            sizes.tobytes()
        ]

        buckets = grams >> (GRAM_BITS - bucket_bits)
        starts = np.flatnonzero(mark_run_starts(buckets))
        offsets = np.append(starts, len(grams))
        requests = pack_binary(
            grams << PLACE_BITS | doc_indices[is_first].astype(np.uint64), offsets
        )
        counts = pack_binary(
            np.minimum(np.bincount(gram_indices), 255).astype(np.uint8), offsets
        )
        yield buckets[starts], np.full(len(starts), chunk_id), pa.nulls(
            len(starts)
        ), requests, counts


def _build_bucket_replies(messages: pa.Table, bucket_bits: int) -> Columns:
    is_manifest = messages["doc_ids"].is_valid()
    manifests = messages.filter(is_manifest)
    requests = messages.filter(pc.invert(is_manifest))
    entries, offsets = unpack_binary(requests["entries"], np.uint64)
    doc_indices = entries.astype(np.uint16)
    grams, gram_indices = np.unique(entries >> PLACE_BITS, return_inverse=True)
    grams |= (
        messages["bucket"][0].as_py()
        >> (bucket_bits - IMPLIED_BITS)
        << (GRAM_BITS - IMPLIED_BITS)
    )

    frequency = np.bincount(
        gram_indices, unpack_binary(requests["counts"], np.uint8)[0]
    )
    shared_indices = np.flatnonzero(frequency[gram_indices] > 1)
    gram_indices = gram_indices[shared_indices]
    doc_indices = doc_indices[shared_indices]
    log_frequency = np.minimum(8 * np.log2(frequency[gram_indices]), 255).astype(
        np.uint64
    )
    postings = np.rec.fromarrays(
        [log_frequency << GRAM_BITS | grams[gram_indices], doc_indices], POSTING
    )
    replies = [
        *requests.columns[:3],
        pack_binary(postings, np.searchsorted(shared_indices, offsets)),
        pa.nulls(len(requests)),
    ]
    return pa.concat_tables(
        [manifests, pa.table(replies, schema=messages.schema)]
    ).columns


def _assemble_sets(messages: pa.Table, threshold: Fraction) -> Columns:
    is_manifest = messages["doc_ids"].is_valid()
    manifest = messages.filter(is_manifest)
    sizes = unpack_binary(manifest["counts"], np.int64)[0]
    extra_postings = unpack_binary(manifest["entries"], POSTING)[0]
    replies = unpack_binary(
        messages.filter(pc.invert(is_manifest)).sort_by("bucket")["entries"], POSTING
    )[0]
    ranked_extras = replies[
        np.searchsorted(
            replies["gram"] & ((1 << GRAM_BITS) - 1), extra_postings["gram"]
        )
    ]
    ranked_extras["place"] = extra_postings["place"]
    postings = np.concatenate([replies, ranked_extras])

    shared_counts = np.bincount(postings["place"], minlength=len(sizes))
    min_overlap = np.maximum(
        1, -(-sizes * threshold.numerator // threshold.denominator)
    )
    prefix_lengths = np.maximum(0, shared_counts - min_overlap + 1)
    postings = postings[prefix_lengths[postings["place"]] > 0]
    postings = postings[np.lexsort([postings["gram"], postings["place"]])]
    offsets = lengths_to_offsets(shared_counts * (prefix_lengths > 0))

    row_ids = manifest["chunk"][0].as_py() << PLACE_BITS | np.arange(len(sizes))
    grams = pack_binary(postings["gram"], offsets)
    prefix_grams = (
        postings["gram"][concat_ranges(offsets[:-1], prefix_lengths)]
        ^ np.uint64(1 << 63)
    ).view(np.int64)
    # A set with an unshared n-gram cannot equal any other set, so give its digest a unique seed.
    seeds = np.where(shared_counts == sizes, 0, row_ids + 1).tolist()
    digests = [
        xxhash.xxh3_128_digest(packed, seed) if packed else None
        for packed, seed in zip(grams.to_pylist(), seeds)
    ]
    return (
        row_ids,
        manifest["doc_ids"][0].values,
        sizes,
        digests,
        grams,
        to_list_array(prefix_grams, lengths_to_offsets(prefix_lengths)),
    )
