"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a folder containing:

- ``shard-N.bin``: raw little-endian token ids, sorted by ascending ``doc_id`` across shards,
  ready to be memory-mapped by a trainer.
- ``index-N.npz``: a minimal perfect hash function and one slot per key, for the keys that hash to N. A slot
  holds the document's location and a 64-bit key fingerprint used to reject unknown keys.
- ``keys``: a Parquet table of the keys, since the index does not store them.
- ``manifest.json``: the token id dtype and the shard sizes. It is written last.

A key consists of a ``doc_id`` and an ``occurrence``, which is 0 unless the id is duplicated.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata
from tablewright.llm.arrays import bounded_slices, lengths_to_offsets, pack_binary
from tablewright.llm.perfect_hash import PerfectHash
from tablewright.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    slice_batches,
    sanitise_text,
)
from tablewright.llm.tokenizer import TextEncoder, TokenizerFile
from tablewright.operators.ordering import with_position
from tablewright.storage import Folder
from tablewright.workspace import child_path, staging_folder, materialize_parquet

TEXT_BYTES_PER_SHARD = 192 << 20
KEYS_PER_INDEX = 100_000
IDS_PER_READ = 1 << 22
OPENING = 16

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i4")]
)
KEY = "doc_id bigint, occurrence bigint"
LOCATION_SCHEMA = "shard int, offset bigint, n_tokens bigint"
KEYED_LOCATION_SCHEMA = f"{KEY}, {LOCATION_SCHEMA}"
# Three independent hashes of a key determine its index file, its slot and its fingerprint.
KEY_HASH_COLUMNS = ("part", "slot_key", "fingerprint")
SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class Manifest:
    id_type: str
    end_id: int
    shard_sizes: list[int]
    index_sizes: list[int]


def write_token_store(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
    keys_per_index: int = KEYS_PER_INDEX,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id``, and write a store to the empty folder ``location``.

    Token ids use two bytes if they fit, and four otherwise. A null or empty text is stored as just ``end_id``.
    Rows with a duplicate ``doc_id`` are all stored and may span shards. Their occurrence numbers are ordered by
    the first ``OPENING`` characters of the text, then by its hash. A null ``doc_id`` is a valid key and sorts
    last. Empty input produces an empty store, and other columns are ignored.
    """
    spark = documents.sparkSession
    file = TokenizerFile.read(tokenizer_path)
    id_type = (
        "<u2" if max(end_id, *file.load().get_vocab().values()) < 1 << 16 else "<u4"
    )
    folder = Folder.new(spark, location)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    )
    num_rows, text_bytes = texts.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    ).first()
    num_shards = max(
        spark.sparkContext.defaultParallelism, -(-text_bytes // text_bytes_per_shard)
    )
    num_indexes = num_rows // keys_per_index + 1

    # Compact tie-breakers let a partition boundary fall between rows with the same id, even exact duplicates.
    tie_breakers = {
        "opening": F.substring("text", 1, OPENING),
        "hash": F.xxhash64("text"),
        "split": F.spark_partition_id(),
    }
    sort_keys = [F.col("doc_id").asc_nulls_last(), *tie_breakers]
    sorted_texts = (
        texts.withColumns(tie_breakers)
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(*tie_breakers)
    )
    write_shard = partial(
        _write_shard, folder=folder, file=file, end_id=end_id, id_type=id_type
    )
    with staging_folder(spark) as staging:
        staged_locations = materialize_parquet(
            map_partitions(
                sorted_texts, write_shard, f"doc_id bigint, {LOCATION_SCHEMA}"
            ),
            staging,
            "written",
        )
        keyed_locations = staged_locations.withColumn("id", F.struct("doc_id"))
        doc_locations = materialize_parquet(
            with_position(
                keyed_locations, ["id"], ["shard", "offset"], "occurrence"
            ).drop("id"),
            location,
            "keys",
        )

    indexes = map_groups(
        _with_key_hashes(doc_locations, num_indexes),
        ["part"],
        partial(_write_index, folder=folder),
        "part int, keys int",
    )
    index_sizes = dict(collect_metadata(indexes, "index files"))
    shard_sizes = dict(
        collect_metadata(doc_locations.groupBy("shard").sum("n_tokens"), "shards")
    )
    manifest = Manifest(
        id_type,
        end_id,
        shard_sizes=[
            shard_sizes.get(shard, 0)
            for shard in range(max(shard_sizes, default=0) + 1)
        ],
        index_sizes=[index_sizes.get(index_id, 0) for index_id in range(num_indexes)],
    )
    with folder.create("manifest.json") as stream:
        stream.write(json.dumps(asdict(manifest)).encode())


def read_token_store(
    spark: SparkSession, location: str, keys: DataFrame | None = None
) -> DataFrame:
    """Look up ``keys`` (all keys by default) in the index and read their documents from the shards.

    ``keys`` has a ``doc_id`` column and an optional ``occurrence`` column. Each distinct key found in the store
    produces one row, with ``start`` (the total token count of all preceding documents), ``n_tokens``, and ``ids``
    packed as little-endian unsigned 32-bit integers.
    """
    store = TokenStore.open(Folder.at(spark, location))
    if keys is None:
        keys = spark.read.schema(KEY).parquet(child_path(location, "keys"))
    else:
        occurrence = F.col("occurrence") if "occurrence" in keys.columns else F.lit(0)
        keys = keys.select(
            F.col("doc_id").cast("bigint"),
            occurrence.cast("bigint").alias("occurrence"),
        ).distinct()
    doc_locations = map_groups(
        _with_key_hashes(keys, len(store.manifest.index_sizes)),
        ["part"],
        partial(_locate_documents, store),
        KEYED_LOCATION_SCHEMA,
    )
    # A task's cost depends on how many tokens it reads, which Spark cannot estimate from these small rows.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, len(store.manifest.shard_sizes)
    )
    doc_locations = doc_locations.repartition(
        num_partitions, "shard", F.floor(F.col("offset") / (IDS_PER_READ >> 4))
    )
    schema = f"{KEY}, start bigint, n_tokens bigint, ids binary"
    return map_partitions(
        doc_locations.sortWithinPartitions("shard", "offset"),
        partial(_fetch_documents, store),
        schema,
    )


@dataclass(frozen=True)
class TokenStore:
    """Key-based access to a store from a single process, such as a trainer's data loader."""

    folder: Folder
    manifest: Manifest
    _indexes: dict[int, _Index] = field(default_factory=dict)

    @classmethod
    def open(cls, folder: Folder) -> TokenStore:
        return cls(folder, Manifest(**json.loads(folder.read("manifest.json"))))

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None. Indexes are cached, so a lookup costs three hashes and one read."""
        index_id, slot_key, fingerprint = _hash_key(doc_id, occurrence).reshape(-1, 1)
        index_id = int(index_id[0]) % len(self.manifest.index_sizes)
        if index_id not in self._indexes:
            self._indexes[index_id] = _Index.load(self, index_id)
        _, slots = self._indexes[index_id].find(slot_key, fingerprint)
        return (
            self.read(*slots[["shard", "offset", "n_tokens"]][0].item())
            if len(slots)
            else None
        )

    def read(self, shard: int, offset: int, count: int) -> np.ndarray:
        id_type = np.dtype(self.manifest.id_type)
        with self.folder.open(_shard_file_name(shard)) as file:
            return np.frombuffer(
                file.read_at(count * id_type.itemsize, offset * id_type.itemsize),
                id_type,
                count,
            )


@dataclass(frozen=True)
class _Index:
    function: PerfectHash
    slots: np.ndarray

    @classmethod
    def load(cls, tokens: TokenStore, index_id: int) -> _Index:
        if not tokens.manifest.index_sizes[index_id]:
            return cls(
                PerfectHash.build(np.zeros(0, np.uint64)), np.zeros(0, SLOT_DTYPE)
            )
        arrays = np.load(io.BytesIO(tokens.folder.read(_index_file_name(index_id))))
        return cls(PerfectHash(arrays["bits"], arrays["bounds"]), arrays["slots"])

    def find(
        self, slot_keys: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and slots of the keys present in the index."""
        slot_indices = self.function(slot_keys.view(np.uint64))
        matches = np.flatnonzero(slot_indices >= 0)
        matches = matches[
            self.slots["fingerprint"][slot_indices[matches]] == fingerprints[matches]
        ]
        return matches, self.slots[slot_indices[matches]]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: Folder,
    file: TokenizerFile,
    end_id: int,
    id_type: str,
) -> Iterator[Columns]:
    """Write one range partition as a shard. Idempotent: a retried task writes the same bytes to the same file."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    encode = TextEncoder.of_library(file)
    tokens_written = 0
    with folder.create(_shard_file_name(shard)) as stream:
        for batch in slice_batches(chain([first_batch], batches)):
            token_ids = encode(batch["text"])
            lengths = token_ids.value_lengths().to_numpy()
            stream.write(
                np.insert(
                    token_ids.flatten().to_numpy().astype(id_type),
                    np.cumsum(lengths),
                    end_id,
                )
            )
            offsets = tokens_written + lengths_to_offsets(lengths + 1)
            tokens_written = offsets[-1]
            yield batch["doc_id"], np.full(len(batch), shard), offsets[:-1], lengths + 1


def _write_index(places: pa.Table, folder: Folder) -> Columns:
    index_id = places["part"][0].as_py()
    slot_keys = places["slot_key"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.build(slot_keys)
    slots = np.zeros(len(slot_keys), SLOT_DTYPE)
    slots[perfect_hash(slot_keys)] = np.rec.fromarrays(
        [places[name].to_numpy() for name in SLOT_DTYPE.names], SLOT_DTYPE
    )
    buffer = io.BytesIO()
    np.savez(buffer, bits=perfect_hash.bits, bounds=perfect_hash.bounds, slots=slots)
    with folder.create(_index_file_name(index_id)) as stream:
        stream.write(buffer.getbuffer())
    return [index_id], [len(slot_keys)]


def _locate_documents(tokens: TokenStore, keys: pa.Table) -> Columns:
    index = _Index.load(tokens, keys["part"][0].as_py())
    matches, slots = index.find(
        keys["slot_key"].to_numpy(), keys["fingerprint"].to_numpy()
    )
    location_columns = (slots[name].copy() for name in ("shard", "offset", "n_tokens"))
    return (
        keys["doc_id"].take(matches),
        keys["occurrence"].take(matches),
        *location_columns,
    )


def _fetch_documents(
    tokens: TokenStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Read documents, coalescing adjacent ones into a single request. Expects input sorted by shard and offset."""
    shard_starts = lengths_to_offsets(tokens.manifest.shard_sizes)
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in bounded_slices(input_batch["n_tokens"], IDS_PER_READ)
    ):
        shards, offsets, lengths = (
            batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
        )
        run_starts = np.flatnonzero(
            np.append(True, (np.diff(shards) != 0) | (np.diff(offsets) != lengths[:-1]))
        )
        requests = zip(
            shards[run_starts].tolist(),
            offsets[run_starts].tolist(),
            np.add.reduceat(lengths, run_starts).tolist(),
        )
        token_ids = np.concatenate(
            [tokens.read(*request) for request in requests], dtype="<u4"
        )
        doc_starts = shard_starts[shards] + offsets
        yield batch["doc_id"], batch["occurrence"], doc_starts, lengths, pack_binary(
            token_ids, lengths_to_offsets(lengths)
        )


def _with_key_hashes(keys: DataFrame, num_indexes: int) -> DataFrame:
    hashes = {
        name: F.expr(f"xxhash64({seed}L, occurrence, doc_id)")
        for seed, name in enumerate(KEY_HASH_COLUMNS)
    }
    return keys.withColumns(hashes).withColumn(
        "part", F.pmod("part", F.lit(num_indexes))
    )


def _hash_key(doc_id: int | None, occurrence: int) -> np.ndarray:
    """Hash one key as ``_with_key_hashes`` does. Spark seeds each hash with the previous one and skips nulls."""
    hashes = []
    for seed in range(len(KEY_HASH_COLUMNS)):
        state = SPARK_HASH_SEED
        for value in (
            (seed, occurrence) if doc_id is None else (seed, occurrence, doc_id)
        ):
            state = xxhash.xxh64_intdigest(
                int(value).to_bytes(8, "little", signed=True), state
            )
        hashes.append(state)
    return np.array(hashes, np.uint64).view(np.int64)


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"


def _index_file_name(index_id: int) -> str:
    return f"index-{index_id:07d}.npz"
