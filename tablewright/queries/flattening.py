"""Queries that flatten documents and pay batches into single tables: roots and arrays of every supported shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import root_column_name
from tablewright.functions.times import zoned_time
from tablewright.functions.variants import (
    as_boolean,
    as_double,
    as_identifier,
    as_long,
    as_long_array,
    as_string,
    as_timestamp,
    scalar_columns,
)
from tablewright.operators.documents import select_fields
from tablewright.operators.hierarchy import flatten_hierarchy, with_subtree_totals
from tablewright.operators.split import extract_root_cells, split_rows
from tablewright.operators.timestamps import (
    convert_timestamp_columns,
    detect_timestamp_columns,
)
from tablewright.operators.typed import flatten_structs, to_root_rows
from tablewright.operators.unnest import (
    explode_object_scalar_arrays,
    with_root_row_columns,
    explode_root_scalar_arrays,
    split_by_kind,
    unnest,
    unnest_root_array,
)
from tablewright.queries.inputs import (
    COMPANIES,
    CONTACTS,
    REPORTS,
    TRANSACTIONS,
    read_all_documents,
)
from tablewright.sources.tables import read_table

COMPANY_FIELDS = {
    "id": as_long,
    "name": as_string,
    "code": as_string,
    "industry": as_string,
    "active": as_boolean,
    "employees": as_long,
    "balance": as_double,
    "founded": as_string,
    "created": as_timestamp,
    "updated": as_timestamp,
    "closed": as_timestamp,
    "note": as_string,
    "rating": as_string,
    "address_city": ("address.city", as_string),
    "address_country": ("address.country", as_string),
    "geo_lat": ("address.geo.lat", as_double),
    "geo_lon": ("address.geo.lon", as_double),
}
INVOICE_FIELDS = {
    "invoice_no": ("no", as_long),
    "status": as_string,
    "issued": as_timestamp,
    "currency": as_string,
    "total": as_double,
    "terms_days": ("terms.days", as_long),
}
LINE_FIELDS = {
    "sku": as_string,
    "qty": as_long,
    "price_amt": ("price.amt", as_double),
    "price_fx_ccy": ("price.fx.ccy", as_string),
    "price_fx_rate": ("price.fx.rate", as_double),
    "price_hist": ("price.hist", as_long_array),
}
TAX_FIELDS = {
    "pct": as_double,
    "rule_code": ("rule.code", as_string),
    "refs": as_long_array,
}

_STATEMENT_COLUMNS = ("statement_no", "paid", "method", "net")
_KEYS = ("gid", "parent_gid")


def flatten_company_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed root table for companies, with its key, lineage tag and timestamps."""
    base_columns = [
        "doc_id",
        F.col("root_gid").alias("companies_gid"),
        F.col("source_name").alias("tableprefix"),
    ]
    return select_fields(
        read_all_documents(spark, data_dir, COMPANIES),
        base_columns,
        "doc",
        COMPANY_FIELDS,
    )


def flatten_root_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every root cell of every document with its derived column name."""
    cells = extract_root_cells(
        read_all_documents(spark, data_dir).select("doc_id", "doc")
    )
    column_name = root_column_name(F.col("pointer")).alias("column_name")
    return cells.select(
        "doc_id", "pointer", column_name, "text_value", "number_value", "bool_value"
    )


def assign_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key and a parent key to every row derived from the documents."""
    return split_rows(
        read_all_documents(spark, data_dir).select("doc_id", "root_gid", "doc")
    ).drop("root_gid")


def unnest_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest each company's root-level ``invoices`` array. An array that ends in scalars yields empty rows."""
    invoices = unnest_root_array(
        _read_root_rows(spark, data_dir, COMPANIES), "invoices", position="invoice_pos"
    )
    return select_fields(
        invoices, ["doc_id", "invoice_pos", *_KEYS], "element", INVOICE_FIELDS
    )


def unnest_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest each invoice's ``lines``, a second-level nested array."""
    lines = unnest(_read_invoices(spark, data_dir), "lines", position="line_pos")
    return select_fields(
        lines, ["doc_id", "invoice_pos", "line_pos", *_KEYS], "element", LINE_FIELDS
    )


def unnest_line_taxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest each invoice line's ``taxes``, a third-level nested array."""
    taxes = unnest(
        unnest(_read_invoices(spark, data_dir), "lines", position="line_pos"),
        "taxes",
        position="tax_pos",
    )
    return select_fields(
        taxes,
        ["doc_id", "invoice_pos", "line_pos", "tax_pos", *_KEYS],
        "element",
        TAX_FIELDS,
    )


def unnest_root_scalar_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every root-level scalar array into keyed rows, preserving nulls and duplicates."""
    elements = explode_root_scalar_arrays(_read_root_rows(spark, data_dir))
    return elements.select(
        "doc_id", "array_name", "pos", *_KEYS, *scalar_columns(F.col("element"))
    )


def unnest_object_scalar_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the scalar arrays inside root-level objects into keyed rows. The default policy drops these arrays."""
    elements = explode_object_scalar_arrays(_read_root_rows(spark, data_dir))
    return elements.select(
        "doc_id",
        "object_name",
        "array_name",
        "pos",
        *_KEYS,
        *scalar_columns(F.col("element")),
    )


def split_mixed_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each contact's ``phone`` to a target based on its JSON type: scalar, object or array."""
    fields = {"phone_kind": ("kind", as_string), "phone_number": ("number", as_string)}
    phones = split_by_kind(_read_root_rows(spark, data_dir, CONTACTS), "phone")
    return select_fields(
        phones,
        ["doc_id", "pos", "target", *scalar_columns(F.col("element"))],
        "element",
        fields,
    )


def unnest_pay_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the pay statements, an array nested in a struct within each element of ``responses``."""
    return _read_pay_statements(spark, data_dir, *_STATEMENT_COLUMNS).select(
        "batch_id",
        "response_pos",
        "statement_pos",
        *_KEYS,
        "worker_key",
        "element.statement_no",
        zoned_time(F.col("element.paid")).alias("paid"),
        F.col("element.method").alias("pay_method"),
        F.col("element.net.cents").alias("net_cents"),
        F.col("element.net.currency").alias("net_currency"),
        F.col("element.net.bank.code").alias("net_bank_code"),
        F.col("element.net.shares").alias("net_shares"),
    )


def unnest_pay_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest each pay statement's ``earnings`` array."""
    return unnest(
        _read_pay_statements(spark, data_dir, "earnings"),
        "earnings",
        position="earning_pos",
    ).select(
        "batch_id",
        "response_pos",
        "statement_pos",
        "earning_pos",
        *_KEYS,
        "element.kind",
        "element.cents",
        "element.hours",
        F.col("element.rate.cents").alias("rate_cents"),
        F.col("element.rate.unit").alias("rate_unit"),
        "element.codes",
    )


def flatten_pay_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the pay statements using only their schema, and convert string columns detected as timestamps."""
    flattened = flatten_structs(
        _read_pay_statements(spark, data_dir, *_STATEMENT_COLUMNS).select(
            *_KEYS, "element.*"
        )
    )
    return convert_timestamp_columns(flattened, detect_timestamp_columns(flattened))


def union_drifted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bank transactions of all runs into one table, widening types to handle schema drift.

    Reading every run directly into the widened columns takes a single scan, whereas building a table
    per run and unioning them would take one scan per run.
    """
    widened_fields = {
        "id": as_string,
        "amount": as_double,
        "ref": as_identifier,
        "teller": as_long,
        "channel": as_string,
    }
    return select_fields(
        read_all_documents(spark, data_dir, TRANSACTIONS),
        ["doc_id", "run_id"],
        "doc",
        widened_fields,
    )


def roll_up_report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the recursively nested report sections, with each subtree's size and total cents."""
    nodes = flatten_hierarchy(
        read_all_documents(spark, data_dir, REPORTS).select("doc_id", "doc"), "sections"
    )
    hierarchy_columns = ["doc_id", "node_path", "parent_path", "depth"]
    sections = select_fields(
        nodes, hierarchy_columns, "element", {"name": as_string, "cents": as_long}
    )
    totals = with_subtree_totals(sections, ["doc_id"], "cents")
    return totals.withColumnsRenamed(
        {"node_path": "section_path", "subtree_total": "subtree_cents"}
    )


def _read_root_rows(
    spark: SparkSession, data_dir: str, endpoint_name: str | None = None
) -> DataFrame:
    return with_root_row_columns(
        read_all_documents(spark, data_dir, endpoint_name).select(
            "doc_id", "root_gid", "doc"
        ),
        F.col("doc"),
    )


def _read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return unnest(
        _read_root_rows(spark, data_dir, COMPANIES), "invoices", position="invoice_pos"
    )


def _read_pay_statements(
    spark: SparkSession, data_dir: str, *statement_fields: str
) -> DataFrame:
    """Return the pay statements, reading only the given fields."""
    fields = [
        "batch_id",
        "responses.worker_key",
        *(f"responses.body.statements.{name}" for name in statement_fields),
    ]
    batches = to_root_rows(
        read_table(spark, data_dir, "pay_batches", fields), ["batch_id"]
    )
    responses = unnest(batches, "responses", position="response_pos").withColumn(
        "worker_key", F.col("element.worker_key")
    )
    return unnest(responses, "body", "statements", position="statement_pos")
