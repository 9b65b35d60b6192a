"""Read the extract area: CSV tables at ``tenant/api/endpoints/NAME.csv`` and bundles at ``tenant/api/total/NAME``."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.csv_text import (
    is_well_quoted,
    split_fields,
    split_records,
    text_as_boolean,
    text_as_double,
    text_as_long,
)
from tablewright.sources.files import (
    decode_utf8,
    repartition_by_size,
    read_byte_range,
    list_files,
)
from tablewright.storage import Folder
from tablewright.workspace import cut_lineage, materialize_parquet

# Folders for an API's tables and bundles, and the marker file that indicates a bundle is complete.
TABLES_FOLDER = "endpoints"
BUNDLES_FOLDER = "total"
SEAL_FILE = "bundle.json"
# Folder for staged and previous table versions, and the file with a table's full names, which paths may abbreviate.
VERSIONS_FOLDER = "_versions"
NAMES_FILE = "_names.json"
MANIFESTS_FOLDER = "_manifests"
OWNER_COLUMNS = ("tenant", "api")
TABLE_COLUMNS = (*OWNER_COLUMNS, "table_name")

BLOCK_BYTES = 16 * 1024 * 1024
RECORDS_PER_RUN = 2000

_TABLE_PATH = rf"\A[^/]*/[^/]*/{TABLES_FOLDER}/([^/]*)\.csv\z"
_BUNDLE_PATH = rf"\A[^/]*/[^/]*/{BUNDLES_FOLDER}/[^/]*\z"
_FILE_IN_FOLDER = rf"\A([^/]+/[^/]+/[^/]+/[^/]+)/(?:part-[^/]*\.csv|\Q{SEAL_FILE}\E|\Q{NAMES_FILE}\E)\z"
# Match inactive versions, their manifests, and any other files nested in a table or bundle folder.
_INTERNAL_FOLDER_PATTERN = (
    rf"{VERSIONS_FOLDER}/[0-9a-f]{{32}}|{MANIFESTS_FOLDER}/[^/]*/-?\d+"
)
_INTERNAL_PATH_PATTERN = rf"\A(?:{_INTERNAL_FOLDER_PATTERN}|[^/]*/[^/]*/(?:{TABLES_FOLDER}|{BUNDLES_FOLDER})/[^/]*)/"
# Match through the first unquoted line break: one pattern for text starting outside quotes, one for inside.
_FIRST_RECORD = r'(?:[^"\n]++|"[^"]*+")*+\n'
_NEXT_RECORD_PATTERNS = (rf"\A{_FIRST_RECORD}", rf'\A[^"]*+"{_FIRST_RECORD}')


@dataclass(frozen=True)
class CsvTables:
    """Parsed CSV tables, keyed by ``file_path``.

    ``verdicts`` holds each table's validation result: ``TABLE_COLUMNS``, ``header`` and ``problem``, which is
    ``bad_quoting``, ``empty``, ``mixed_headers`` or ``ragged`` if the whole table is rejected. ``records`` holds the
    ``fields`` of every record in every table, with its source ``part`` and its ``record_no`` within that part.
    """

    verdicts: DataFrame
    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.verdicts.filter(F.col("problem").isNull())


@dataclass(frozen=True)
class ExtractArea:
    """An extract area. ``files`` lists its files with ``tenant``, ``api``, ``is_bundle`` and any ``table_name``."""

    files: DataFrame
    read_blocks: Callable[[DataFrame], DataFrame]
    """Reads a subset of ``files`` into record-aligned blocks with ``content``, ``stored_path`` and ``start``."""

    @classmethod
    def of_table(cls, files: DataFrame) -> ExtractArea:
        """Create an extract area from a DataFrame that holds each file's ``content``."""
        block_columns = {"stored_path": F.col("file_path"), "start": F.lit(0)}
        return cls(
            _classify_files(files), lambda tables: tables.withColumns(block_columns)
        )

    @classmethod
    def on_storage(
        cls, spark: SparkSession, root: str, block_bytes: int = BLOCK_BYTES
    ) -> ExtractArea:
        """List the extract area at ``root``. Files can be any size and are read one block per task.

        Spark writes a table as a folder of part files, and a bundle is a folder with a completion marker. These
        files are listed under their folder's path, so one ``file_path`` may have several rows.
        """
        folder = Folder.at(spark, root)
        stored_path = F.col("stored_path")
        path = F.regexp_replace("file_path", _FILE_IN_FOLDER, "$1")
        escaped_path = F.regexp_replace(
            F.replace(path, F.lit("+"), F.lit("%2B")), "%2F", "%252F"
        )
        decoded_path = F.coalesce(F.try_url_decode(escaped_path), path)
        listing = list_files(spark, root).filter(~path.rlike(_INTERNAL_PATH_PATTERN))
        listing = _classify_files(
            listing.withColumns(
                {"stored_path": F.col("file_path"), "file_path": decoded_path}
            )
        )

        is_names_file = stored_path.endswith(f"/{NAMES_FILE}")
        content = decode_utf8(
            read_byte_range(folder, stored_path, F.lit(0), F.col("size_bytes"))
        )
        declared_names = listing.filter(
            is_names_file | stored_path.endswith(f"/{SEAL_FILE}")
        ).select(
            "file_path",
            F.from_json(content, "tenant string, api string, table_name string").alias(
                "stated"
            ),
        )
        files = listing.filter(~is_names_file).join(declared_names, "file_path", "left")
        files = files.withColumns(
            {name: F.coalesce(f"stated.{name}", name) for name in TABLE_COLUMNS}
        ).drop("stated")
        return cls(
            cut_lineage(files),
            lambda tables: _split_into_blocks(tables, folder, block_bytes),
        )

    @property
    def tables(self) -> DataFrame:
        return self.files.filter(F.col("table_name").isNotNull())

    def parse(self, tables: DataFrame, folder: str) -> CsvTables:
        """Parse a subset of ``self.tables`` once into ``folder``, repartitioning records before splitting fields."""
        record = F.col("record")
        record_no = F.col("record_no")
        fields = F.col("fields")
        blocks = self.read_blocks(tables).withColumn(
            "part", F.hex(F.xxhash64("stored_path", "start"))
        )
        # Keep one null record for a file that has no header or is not valid text, so that validation rejects it.
        records = split_records(F.col("content"))
        null_placeholder = F.array(F.lit(None).cast("string"))
        key_columns = ["file_path", *TABLE_COLUMNS]
        # Splitting fields is expensive relative to the data size, so Spark must not coalesce these partitions.
        num_partitions = int(
            tables.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        lines = (
            blocks.select(
                *key_columns,
                "part",
                "start",
                F.posexplode_outer(F.coalesce(records, null_placeholder)),
            )
            .withColumnsRenamed({"pos": "record_no", "col": "record"})
            .filter(record_no.isNotNull() | (F.col("start") == 0))
            .repartition(num_partitions, "part", F.floor(record_no / RECORDS_PER_RUN))
            .withColumns(
                {"fields": split_fields(record), "well_quoted": is_well_quoted(record)}
            )
            .withColumn("is_header", (F.col("start") == 0) & (record_no == 0))
        )
        lines = materialize_parquet(lines.drop("record", "start"), folder, "lines")

        header = F.when(F.col("is_header"), fields).alias("header")
        field_count = F.array_size(fields).alias("width")
        reject_reason = (
            F.when(~F.bool_and("well_quoted"), "bad_quoting")
            .when(F.bool_or(F.col("width").isNull()), "empty")
            .when(F.min("header") != F.max("header"), "mixed_headers")
            .when(F.min("width") != F.max("width"), "ragged")
        )
        shapes = lines.select(
            *key_columns, header, field_count, "well_quoted"
        ).distinct()
        validation = shapes.groupBy(*key_columns).agg(
            F.min("header").alias("header"), reject_reason.alias("problem")
        )
        records = lines.filter(~F.col("is_header")).select(
            "file_path", "part", "record_no", "fields"
        )
        return CsvTables(materialize_parquet(validation, folder, "verdicts"), records)


def infer_column_types(tables: CsvTables) -> DataFrame:
    """Return the ``data_type``, ``value_count`` and ``null_count`` of every column in the accepted tables.

    The inferred type is the first of ``boolean``, ``bigint``, ``double`` and ``string`` that fits all values.
    """
    field = F.col("field")
    value_count = F.coalesce("value_count", F.lit(0))
    parsers = {
        "boolean": text_as_boolean,
        "bigint": text_as_long,
        "double": text_as_double,
    }
    counts = (
        tables.records.select(
            "file_path", F.posexplode("fields").alias("column_pos", "field")
        )
        .groupBy("file_path", "column_pos")
        .agg(
            F.count_if(field != "").alias("value_count"),
            F.count_if(field == "").alias("null_count"),
            *[F.count(parse(field)).alias(name) for name, parse in parsers.items()],
        )
    )
    header = F.posexplode("header").alias("column_pos", "column_name")
    columns = tables.accepted.select("file_path", *TABLE_COLUMNS, header)
    data_type = F.coalesce(
        *[
            F.when((value_count > 0) & (F.col(name) == value_count), name)
            for name in parsers
        ],
        F.lit("string"),
    )
    return columns.join(counts, ["file_path", "column_pos"], "left").select(
        *columns.columns,
        data_type.alias("data_type"),
        value_count.alias("value_count"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
    )


def read_by_header(
    tables: CsvTables, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Read the accepted tables as one DataFrame, matching each column to the first header with its upper-case name."""
    positions = [
        (F.array_position("header", name.upper()) - 1).cast("int").alias(name)
        for name in parsers
    ]
    records = tables.records.join(
        tables.accepted.select("file_path", *OWNER_COLUMNS, *positions), "file_path"
    )
    return records.select(
        *OWNER_COLUMNS,
        *[parse(F.get("fields", name)).alias(name) for name, parse in parsers.items()],
    )


def _classify_files(files: DataFrame) -> DataFrame:
    """Classify files by path, dropping paths with fewer than three segments."""
    path = F.col("file_path")
    segments = F.split(path, "/")
    return files.filter(F.size(segments) >= 3).withColumns(
        {
            "tenant": F.get(segments, 0),
            "api": F.get(segments, 1),
            "table_name": F.when(
                path.rlike(_TABLE_PATH), F.regexp_extract(path, _TABLE_PATH, 1)
            ),
            "is_bundle": path.rlike(_BUNDLE_PATH),
        }
    )


def _split_into_blocks(
    tables: DataFrame, folder: Folder, block_bytes: int
) -> DataFrame:
    """Split files into record-aligned blocks, allowing for line breaks in quoted fields.

    An offset is inside quotes if an odd number of quotes precedes it. Each byte range of a large file counts its
    quotes and finds its first record boundary for both cases. A running total of quotes then selects the right one.
    """
    path = F.col("stored_path")
    offset = F.col("offset")
    size = F.col("file_bytes")
    files = tables.select(
        "file_path", *TABLE_COLUMNS, path, F.col("size_bytes").alias("file_bytes")
    )
    offsets = F.sequence(F.lit(0), size - 1, F.lit(block_bytes))
    ranges = files.filter(size > block_bytes).withColumn("offset", F.explode(offsets))
    ranges = repartition_by_size(
        ranges.withColumn("size_bytes", F.least(size - offset, F.lit(block_bytes)))
    )
    # Latin-1 maps each byte to one character, even if a range starts in the middle of a multi-byte character.
    text = F.decode(
        read_byte_range(folder, path, offset, offset + F.col("size_bytes")),
        "ISO-8859-1",
    )
    skip_bytes = F.array(
        *[
            F.nullif(F.length(F.regexp_extract("text", pattern, 0)), F.lit(0))
            for pattern in _NEXT_RECORD_PATTERNS
        ]
    )
    quote_count = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    range_stats = (
        ranges.withColumn("text", text)
        .withColumns({"skips": skip_bytes, "quotes": quote_count})
        .drop("text")
    )
    quote_parity = (
        F.sum("quotes").over(Window.partitionBy(path).orderBy(offset)) - F.col("quotes")
    ) % 2
    boundaries = range_stats.withColumn(
        "start", offset + F.get("skips", quote_parity.cast("int"))
    ).filter(offset > 0)

    start = F.col("start")
    block_starts = files.withColumn("start", F.lit(0)).union(
        boundaries.select(*files.columns, start).filter(start < size)
    )
    stop = F.coalesce(F.lead(start).over(Window.partitionBy(path).orderBy(start)), size)
    blocks = repartition_by_size(
        cut_lineage(block_starts.withColumn("size_bytes", stop - start))
    )
    return blocks.withColumn(
        "content",
        decode_utf8(read_byte_range(folder, path, start, start + F.col("size_bytes"))),
    )
