"""Reports and jobs over the files stored in the landing area and the extract area.

Functions that take ``files`` accept any DataFrame of files, such as the output of ``read_file_tree``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.csv_text import (
    text_as_boolean,
    text_as_double,
    text_as_long,
    text_as_string,
)
from tablewright.functions.variants import (
    as_boolean,
    as_double,
    as_long,
    as_string,
    is_array,
    get_member,
)
from tablewright.operators.documents import document_summary, select_fields
from tablewright.operators.extracts import check_links, inventory, table_tree
from tablewright.plans.bundle import rebuild_bundles
from tablewright.plans.load import landed_endpoints, load_newest_files
from tablewright.queries.inputs import REPORT_TIME, create_temp_publisher
from tablewright.sinks.bundles import BundleWriter
from tablewright.sources.extracts import (
    TABLE_COLUMNS,
    CsvTables,
    ExtractArea,
    infer_column_types,
    read_by_header,
)
from tablewright.sources.landing import (
    ENDPOINT_COLUMNS,
    LargeFiles,
    parse_paths,
    read_document_texts,
    read_envelopes,
    response_files,
)
from tablewright.sources.tables import read_table
from tablewright.workspace import child_path, new_folder_path, materialize_parquet

BILL_MEMBERS = {
    "id": as_long,
    "payee": as_string,
    "amount": as_double,
    "currency": as_string,
    "due": as_string,
    "paid": as_boolean,
    "approved": as_string,
}
BILL_COLUMNS = {
    "bills_gid": text_as_string,
    "id": text_as_long,
    "payee": text_as_string,
    "code": text_as_string,
    "amount": text_as_double,
    "qty": text_as_long,
    "paid": text_as_boolean,
    "due": text_as_string,
    "note": text_as_string,
}


def parse_landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the owner, endpoint, run time and stage of each landed file from its path."""
    return parse_paths(read_table(spark, data_dir, "landing_files"))


def list_landed_documents(
    files: DataFrame, large_files: LargeFiles | None = None
) -> DataFrame:
    """List the documents in the response files of all runs, quarantining unreadable files."""
    documents, unreadable_files = read_document_texts(
        response_files(files), large_files
    )
    materialize_parquet(
        unreadable_files, new_folder_path(files.sparkSession, "quarantine"), "files"
    )
    return documents.select(
        "file_path", "pos", "was_encoded", *document_summary(), "document"
    )


def load_landing_area(
    files: DataFrame, large_files: LargeFiles | None = None
) -> DataFrame:
    """Load the files of each endpoint's latest run into the warehouse and return each stored table's row count."""
    folder = new_folder_path(files.sparkSession, "load")
    publisher = create_temp_publisher(files.sparkSession, folder)
    publication = load_newest_files(
        files, publisher, child_path(folder, "quarantine"), large_files=large_files
    )
    publication.raise_for_failures()
    row_counts = publisher.count_stored_rows(publication.tables).join(
        landed_endpoints(files), "endpoint_id"
    )
    return row_counts.select(*ENDPOINT_COLUMNS, "table_name", "row_count")


def read_stored_bills(
    files: DataFrame, large_files: LargeFiles | None = None
) -> DataFrame:
    """Read the bills from all stored envelopes into one table, quarantining JSON files that are not envelopes."""
    bills, rejected_files = read_envelopes(files, large_files=large_files)
    materialize_parquet(
        rejected_files.drop("content"),
        new_folder_path(files.sparkSession, "set-aside"),
        "files",
    )
    entries = F.when(
        is_array(get_member("doc", "entries")),
        F.get_json_object("document", "$.entries"),
    )
    typed_bills = select_fields(
        bills, ["file_path", "pos", entries.alias("entries")], "doc", BILL_MEMBERS
    )
    return typed_bills.select("file_path", "pos", *BILL_MEMBERS, "entries")


def infer_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for every column of every readable CSV table."""
    columns = infer_column_types(_parse_csv_tables(spark, data_dir))
    return columns.select(
        "file_path",
        "column_pos",
        "table_name",
        "column_name",
        "data_type",
        "value_count",
        "null_count",
    )


def read_bill_tables(extract_area: ExtractArea) -> DataFrame:
    """Read the ``BILLS`` tables of all tenants as one typed table, recording and skipping malformed files."""
    folder = new_folder_path(extract_area.files.sparkSession, "bills")
    bills = extract_area.parse(
        extract_area.tables.filter(F.col("table_name") == "BILLS"), folder
    )
    materialize_parquet(
        bills.verdicts.filter(F.col("problem").isNotNull()).select(
            "file_path", "problem"
        ),
        folder,
        "set-aside",
    )
    return read_by_header(bills, BILL_COLUMNS)


def bundle_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tenant and API, list the tables, the bundle's age and whether it is due for a rebuild."""
    return inventory(_load_extract_area(spark, data_dir), REPORT_TIME)


def rebuild_stale_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bundles that are missing or at least a day old, and return the manifest counts."""
    writer = BundleWriter.at(spark, new_folder_path(spark, "bundles"), REPORT_TIME)
    manifest = rebuild_bundles(_load_extract_area(spark, data_dir), writer, REPORT_TIME)
    return manifest.select(
        *TABLE_COLUMNS,
        "status",
        "row_count",
        F.array_size("columns").alias("column_count"),
        "value_count",
    )


def check_extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate keys and orphan rows in every readable CSV table."""
    return check_links(_parse_csv_tables(spark, data_dir))


def recover_table_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each extract's table hierarchy from its key column names, to define relationships in a BI tool."""
    return table_tree(_load_extract_area(spark, data_dir))


def _load_extract_area(spark: SparkSession, data_dir: str) -> ExtractArea:
    return ExtractArea.of_table(read_table(spark, data_dir, "extract_files"))


def _parse_csv_tables(spark: SparkSession, data_dir: str) -> CsvTables:
    extract_area = _load_extract_area(spark, data_dir)
    return extract_area.parse(extract_area.tables, new_folder_path(spark, "csv"))
