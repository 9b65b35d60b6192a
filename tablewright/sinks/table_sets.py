"""Versioned snapshots of an endpoint's tables, each committed through a single manifest.

Tables are first staged where readers cannot see them, then committed by a single rename of a manifest that lists
them all. A reader of one :class:`Version` therefore never sees new parent tables with old child tables, even if
a writer is interrupted. Manifests and tables are immutable, so old versions stay readable. Only one job should
publish a given endpoint at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tablewright.workspace import list_folder, move, read_text, write_text

_MANIFEST_NAME = re.compile(r"(\d{10})-([0-9a-f]{32})\.json")


@dataclass(frozen=True)
class StoredTable:
    """A fully written table. ``place`` is its folder, or a staging table in a database."""

    place: str
    schema: StructType
    row_count: int = 0


@dataclass(frozen=True)
class Version:
    number: int
    run_id: int
    tables: Mapping[str, StoredTable]


@dataclass(frozen=True)
class ManifestStore:
    """Stores the versions of one endpoint's tables, numbered from 1, as manifest files in ``folder``."""

    spark: SparkSession
    folder: str

    def commit(
        self, run_id: int, revision: str, tables: Mapping[str, StoredTable]
    ) -> None:
        """Commit the tables as the next version. No-op if an interrupted job already committed the same load."""
        summaries = sorted(
            (name, table.schema.simpleString(), table.row_count)
            for name, table in tables.items()
        )
        load_key = [run_id, revision, summaries]
        load_id = hashlib.md5(json.dumps(load_key).encode()).hexdigest()
        filenames = self._names()
        if any(name.endswith(f"-{load_id}.json") for name in filenames.values()):
            return
        entries = {
            name: {
                "place": table.place,
                "schema": table.schema.jsonValue(),
                "row_count": table.row_count,
            }
            for name, table in tables.items()
        }
        temp_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        write_text(
            self.spark,
            temp_path,
            json.dumps({"run_id": run_id, "revision": revision, "tables": entries}),
        )
        move(
            self.spark,
            temp_path,
            f"{self.folder}/{max(filenames, default=0) + 1:010d}-{load_id}.json",
        )

    def current(self) -> Version | None:
        filenames = self._names()
        return self._read(max(filenames), filenames) if filenames else None

    def version(self, number: int) -> Version:
        if number not in (filenames := self._names()):
            raise LookupError(f"{self.folder} has no version {number}")
        return self._read(number, filenames)

    def history(self) -> list[Version]:
        filenames = self._names()
        return [self._read(number, filenames) for number in sorted(filenames)]

    def _names(self) -> dict[int, str]:
        matches = filter(
            None, map(_MANIFEST_NAME.fullmatch, list_folder(self.spark, self.folder))
        )
        return {int(match[1]): match[0] for match in matches}

    def _read(self, number: int, filenames: Mapping[int, str]) -> Version:
        manifest = json.loads(
            read_text(self.spark, f"{self.folder}/{filenames[number]}")
        )
        tables = {
            name: StoredTable(
                table["place"], StructType.fromJson(table["schema"]), table["row_count"]
            )
            for name, table in manifest["tables"].items()
        }
        return Version(number, manifest["run_id"], tables)
