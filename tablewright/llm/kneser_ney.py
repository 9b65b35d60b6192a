"""Interpolated Kneser-Ney character n-gram models, estimated with Spark and stored as sorted hash arrays.

Models are not pruned. Each string has three statistics: its ``count`` as an n-gram and, as a context, the ``total``
count and distinct count (``kinds``) of its continuations. Strings are keyed by 64-bit hashes and range-partitioned
into as many *shards* as the model needs. Each shard is a file in the shared folder, written by a single task.
Readers process one shard at a time and, on a mounted folder, read only the pages they need.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata
from tablewright.llm.arrays import splitmix64
from tablewright.llm.tasks import Columns, map_groups, map_partitions
from tablewright.storage import Folder
from tablewright.workspace import new_folder_path, staging_folder, materialize_parquet

# Approximate number of letters in Unicode, which sets the uniform base probability for unseen letters.
ALPHABET_SIZE = 1 << 17
GRAMS_PER_SHARD = 1 << 18
# Per-task cache budget, shared by all models that cannot be memory-mapped from a local disk.
CACHE_BYTES = 256 << 20
STATISTICS = ("count", "total", "kinds")


@dataclass(frozen=True)
class GramKeys:
    """Model-independent lookup keys for a batch of n-grams: sorted ``hashes`` and indices into them.

    ``places[level, 0]`` holds the index of each n-gram's last ``level + 1`` characters, and ``places[level, 1]``
    the index of their context.
    """

    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray) -> GramKeys:
        """Build keys from ``grams``, which has one row of code points per n-gram. Its width is the model order."""
        order = grams.shape[1]
        suffixes = (
            (np.roll(grams, length, axis=1), length) for length in range(1, order + 1)
        )
        keys = np.concatenate(
            [
                _hash_prefixes(suffix, length - trim)
                for suffix, length in suffixes
                for trim in (0, 1)
            ]
        )
        hashes, indices = np.unique(keys, return_inverse=True)
        return cls(hashes, indices.reshape(order, 2, len(grams)))


@dataclass(frozen=True)
class CharacterNgramModel:
    """A stored, sharded model. Only the shards in ``filled`` have a file. ``discounts`` start at the unigram level."""

    folder: Folder
    name: str
    shards: int
    filled: tuple[int, ...]
    discounts: tuple[float, ...]
    cache_bytes: int = CACHE_BYTES
    _cache: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def order(self) -> int:
        return len(self.discounts)

    def probabilities(self, keys: GramKeys) -> np.ndarray:
        """Return the probability of each n-gram's last character given the preceding characters."""
        counts, totals, distinct_counts = self._statistics(keys.hashes)
        result = np.full(keys.places.shape[2], 1 / ALPHABET_SIZE)
        for (gram, context), discount in zip(keys.places, self.discounts, strict=True):
            mass = (
                np.maximum(counts[gram] - discount, 0)
                + discount * distinct_counts[context] * result
            )
            np.divide(mass, totals[context], out=result, where=totals[context] > 0)
        return result

    def _statistics(self, hashes: np.ndarray) -> np.ndarray:
        statistics = np.zeros((len(STATISTICS), len(hashes)))
        bounds = np.searchsorted(
            _hash_to_shard(hashes, self.shards), np.arange(self.shards + 1)
        )
        for shard in self.filled:
            shard_slice = slice(bounds[shard], bounds[shard + 1])
            if shard_slice.start < shard_slice.stop:
                shard_data = self._read(shard)
                positions = np.minimum(
                    np.searchsorted(shard_data[0], hashes[shard_slice]),
                    shard_data.shape[1] - 1,
                )
                statistics[:, shard_slice] = shard_data[1:, positions] * (
                    shard_data[0, positions] == hashes[shard_slice]
                )
        return statistics

    def _read(self, shard: int) -> np.ndarray:
        """Load a shard. Access is cyclic, so caching the first shards that fit gives more hits than evicting any."""
        file_name = _shard_file_name(self.name, shard)
        if isinstance(self.folder.file_system, LocalFileSystem):
            shard_data = np.memmap(f"{self.folder.path}/{file_name}", "<u8", "r")
        elif (shard_data := self._cache.get(shard)) is None:
            shard_data = np.frombuffer(self.folder.read(file_name), "<u8")
            if (
                sum(array.nbytes for array in (shard_data, *self._cache.values()))
                <= self.cache_bytes
            ):
                self._cache[shard] = shard_data
        return shard_data.reshape(1 + len(STATISTICS), -1)


def estimate_models(
    counts: DataFrame, grams_per_shard: int = GRAMS_PER_SHARD
) -> dict[str, CharacterNgramModel]:
    """Estimate each ``model`` from the positive ``count`` of its distinct, equal-length ``gram`` values.

    ``counts`` is scanned twice. Only one row per level and per shard is collected to the driver. ``grams_per_shard``
    bounds task memory and does not affect probabilities. Empty input produces no models.
    """
    spark = counts.sparkSession
    length = F.length("gram")
    count = F.col("count")
    singletons = F.count_if(count == 1)
    doubletons = F.count_if(count == 2)
    discount = F.least(
        F.greatest(
            singletons / F.greatest(singletons + 2 * doubletons, F.lit(1)), F.lit(0.3)
        ),
        F.lit(0.9),
    )
    with staging_folder(spark) as staging:
        grams = materialize_parquet(_with_lower_orders(counts), staging, "grams")
        level_stats = grams.groupBy("model", length).agg(F.count("*"), discount)
        sizes, discounts = Counter(), defaultdict(list)
        for name, _, size, level_discount in sorted(
            collect_metadata(level_stats, "levels of models")
        ):
            sizes[name] += size
            discounts[name].append(level_discount)
        shards = {name: -(-size // grams_per_shard) for name, size in sizes.items()}
        if not shards:
            return {}

        folder = Folder.new(spark, new_folder_path(spark, "character-models"))
        non_empty_shards = defaultdict(list)
        emit_entries = partial(
            _emit_shard_entries, order=max(map(len, discounts.values())), shards=shards
        )
        schema = "model string, shard int, key bigint, count bigint, total bigint, kinds bigint"
        entries = map_partitions(grams, emit_entries, schema)
        write_shard = partial(_write_shard, folder=folder)
        written_shards = map_groups(
            entries, ["model", "shard"], write_shard, "model string, shard int"
        )
        for name, shard in sorted(collect_metadata(written_shards, "shards of models")):
            non_empty_shards[name].append(shard)
    return {
        name: CharacterNgramModel(
            folder,
            name,
            num_shards,
            tuple(non_empty_shards[name]),
            tuple(discounts[name]),
            CACHE_BYTES // len(shards),
        )
        for name, num_shards in shards.items()
    }


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of code points, packing three 21-bit code points into each 64-bit word."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in range(rows.shape[1]):
        if column and column % 3 == 0:
            hashes = splitmix64(hashes)
        hashes ^= rows[:, column].astype(np.uint64) << (21 * (column % 3))
    return hashes


def _with_lower_orders(counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts, the number of distinct preceding characters."""
    lengths = counts.select(
        "model",
        "gram",
        F.explode(F.sequence(F.lit(1), F.length("gram"))).alias("length"),
    )
    suffixes = (
        lengths.filter("length > 1")
        .select("model", F.right("gram", "length").alias("ending"))
        .distinct()
    )
    continuation_counts = suffixes.groupBy(
        "model", F.substr("ending", F.lit(2)).alias("gram")
    ).count()
    return counts.select("model", "gram", "count").union(continuation_counts)


def _emit_shard_entries(
    batches: Iterator[pa.RecordBatch], order: int, shards: Mapping[str, int]
) -> Iterator[Columns]:
    """Emit two rows per n-gram: one keyed by its own hash and one by the hash of its context."""
    for batch in batches:
        grams = (
            batch["gram"]
            .to_numpy(zero_copy_only=False)
            .astype(f"<U{order}")
            .view("<u4")
            .reshape(-1, order)
        )
        lengths = pc.utf8_length(batch["gram"]).to_numpy()[:, None]
        models, counts = batch["model"].dictionary_encode(), batch["count"].to_numpy()
        num_shards = np.array([shards[name] for name in models.dictionary.to_pylist()])[
            models.indices.to_numpy()
        ]
        zeros = np.zeros_like(counts)
        for trim, statistics in enumerate(
            [(counts, zeros, zeros), (zeros, counts, zeros + 1)]
        ):
            keys = _hash_prefixes(grams, lengths - trim)
            yield batch["model"], _hash_to_shard(keys, num_shards), keys.view(
                np.int64
            ), *statistics


def _write_shard(entries: pa.Table, folder: Folder) -> Columns:
    """Sum the entries by key and write the shard. A context has at most one entry per letter, which limits skew."""
    name = entries["model"][0].as_py()
    shard = entries["shard"][0].as_py()
    keys, key_indices = np.unique(
        entries["key"].to_numpy().view(np.uint64), return_inverse=True
    )
    with folder.create(_shard_file_name(name, shard)) as stream:
        for values in (
            keys,
            *(
                np.bincount(key_indices, entries[statistic].to_numpy())
                for statistic in STATISTICS
            ),
        ):
            stream.write(values.astype("<u8"))
    return [name], [shard]


def _hash_prefixes(rows: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hash the first ``lengths`` code points of each row uniformly over the 64-bit range."""
    return splitmix64(hash_rows((rows + 1) * (np.arange(rows.shape[1]) < lengths)))


def _hash_to_shard(hashes: np.ndarray, shards: np.ndarray | int) -> np.ndarray:
    return (hashes >> 32).astype(np.int64) * shards >> 32


def _shard_file_name(model: str, shard: int) -> str:
    return f"{hashlib.md5(model.encode()).hexdigest()}-{shard:05d}.bin"
