"""Deterministic surrogate keys.

Spark may recompute a row for different tables or after an executor is lost, so random keys would
break referential integrity. Keys are hashes of a row's *location*, never its content: identical
documents get distinct keys, and reruns produce the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key(*key_cols: str) -> Column:
    """Build a document's key from the columns that uniquely identify it, such as its page and position."""
    return F.md5(F.to_json(F.array(*[F.col(name).cast("string") for name in key_cols])))


def row_key(root_key: Column, pointer: Column) -> Column:
    """Build the key for the row at a JSON Pointer in a document; the empty pointer is the document root."""
    return F.when(pointer == "", root_key).otherwise(F.md5(F.concat(root_key, pointer)))
