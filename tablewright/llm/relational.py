"""Skew-resistant DataFrame helpers. None of them uses Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so the name may contain special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    Using a generator prevents Spark from re-evaluating ``struct`` for a downstream filter.
    """
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted_col(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_by: str,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window but without moving a key's rows to one partition.

    Each aggregate is a pair of a function that can merge its own partial results (sum, min or max) and its
    input column. A key's rows are salted by ``salt_by`` across all partitions, and only one partial result per
    salt is merged. Keys must not be null, and ``df`` is read twice.
    """
    salted = _with_salt(df, salt_by)
    partials = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    totals = partials.withColumns(
        {
            name: agg_fn(F.col(name)).over(Window.partitionBy(key))
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(totals, [key, "_salt"]).drop("_salt")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Run a salted many-to-one left join, replicating each ``lookup`` row only to the salts its key uses."""
    salted = _with_salt(df, salt_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is small, to avoid a shuffle join. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def with_membership(
    df: DataFrame,
    members: DataFrame,
    key: str,
    name: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether a row's ``key`` is in ``members``. Null keys never match.

    A small key set is broadcast. For a larger one, a bitmap of at most ``max_broadcast_rows`` longs is broadcast as
    a Bloom filter, and only the rows that pass it are shuffled for an exact join; ``df`` is then read twice.
    """
    keys = members.select(key).distinct().withColumn(name, F.lit(True))
    if keys.count() <= max_broadcast_rows:
        joined = df.join(F.broadcast(keys), key, "left")
    else:
        [key_field] = df.select(key).union(keys.select(key)).schema
        position = F.pmod(
            F.xxhash64(F.col(key).cast(key_field.dataType)),
            F.lit(64 * max_broadcast_rows),
        )
        word = F.shiftright(position, 6)
        bit = F.call_function("shiftleft", F.expr("1L"), (position % 64).cast("int"))
        bitmap = F.broadcast(
            keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
        )
        is_set = (word == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0)
        hits, misses = (df.join(bitmap, is_set, how) for how in ("semi", "anti"))
        joined = hits.join(keys, key, "left").unionByName(
            misses, allowMissingColumns=True
        )
    return joined.withColumn(name, F.col(name).isNotNull())


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
