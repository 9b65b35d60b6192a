"""Business queries over the normalized tables. The results depend on correct parent-child join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import with_column_evaluated_once, get_latest_by_key
from tablewright.functions.times import utc_date
from tablewright.functions.variants import (
    as_double,
    as_string,
    as_timestamp,
    elements,
    is_object,
    get_member,
)
from tablewright.operators.snapshots import get_latest_runs, filter_by_runs
from tablewright.operators.typed import to_root_rows
from tablewright.operators.unnest import with_root_row_columns, unnest
from tablewright.queries.inputs import COMPANIES, read_current_documents
from tablewright.sources.tables import read_table
from tablewright.workspace import cut_lineage

# Maximum allowed difference between a stated total and the sum of its lines (half a cent).
TOLERANCE = 0.005


def revenue_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies, invoices and lines, and sum revenue, per endpoint and industry.

    The three tables are joined only on their surrogate keys. Each child is aggregated by parent before the
    join, so a company with very many invoices contributes just one row to it.
    """
    companies, invoices, lines = _build_company_tables(spark, data_dir)
    per_invoice = _aggregate_by_parent(
        lines, line_count=F.count("*"), revenue=F.sum(_line_amount(F.col("element")))
    )
    sums = {name: F.sum(name) for name in ("line_count", "revenue")}
    per_company = _aggregate_by_parent(
        invoices.join(per_invoice, "gid", "left"), invoice_count=F.count("*"), **sums
    )
    measures = ["invoice_count", "line_count", "revenue"]
    return (
        companies.select(
            "gid",
            "endpoint_id",
            as_string(get_member("element", "industry")).alias("industry"),
        )
        .join(per_company, "gid", "left")
        .groupBy("endpoint_id", "industry")
        .agg(
            F.count("*").alias("company_count"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures],
        )
    )


def tax_by_rule_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tax per rule, currency and UTC month of the invoice, joining three levels by their keys."""
    _, invoices, lines = _build_company_tables(spark, data_dir)
    month = F.date_format(
        utc_date(as_timestamp(get_member("element", "issued"))), "yyyy-MM"
    )
    invoice_months = invoices.select(
        F.col("gid").alias("invoice_gid"),
        "endpoint_id",
        month.alias("issued_month"),
        as_string(get_member("element", "currency")).alias("currency"),
    )
    amounts = lines.select(
        F.col("gid").alias("line_gid"),
        F.col("parent_gid").alias("invoice_gid"),
        _line_amount(F.col("element")).alias("amount"),
    )
    taxes = unnest(lines, "taxes").select(
        F.col("parent_gid").alias("line_gid"),
        as_string(get_member("element", "rule", "code")).alias("rule_code"),
        as_double(get_member("element", "pct")).alias("pct"),
    )
    tax = F.col("amount") * F.col("pct") / 100
    return (
        taxes.join(amounts, "line_gid")
        .join(invoice_months.filter(F.col("issued_month").isNotNull()), "invoice_gid")
        .groupBy("endpoint_id", "issued_month", "currency", "rule_code")
        .agg(
            F.count("*").alias("tax_rows"),
            F.coalesce(F.sum(tax), F.lit(0.0)).alias("tax_amount"),
        )
    )


def reconcile_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the invoices whose stated total is missing or is not the sum of their lines. Requires no shuffle."""
    companies = with_root_row_columns(
        read_current_documents(spark, data_dir, COMPANIES), F.col("doc")
    )
    invoices = unnest(companies, "invoices", position="invoice_pos")
    lines = F.filter(elements(get_member("element", "lines")), is_object)
    invoice_totals = with_column_evaluated_once(
        invoices, "amounts", F.coalesce(F.transform(lines, _line_amount), F.array())
    ).select(
        "doc_id",
        "invoice_pos",
        "account_id",
        as_double(get_member("element", "total")).alias("stated_total"),
        F.size("amounts").cast("bigint").alias("line_count"),
        F.aggregate(
            F.array_compact("amounts"), F.lit(0.0), lambda total, amount: total + amount
        ).alias("line_total"),
    )
    return invoice_totals.filter(
        F.col("stated_total").isNull()
        | (F.abs(F.col("stated_total") - F.col("line_total")) > TOLERANCE)
    )


def payroll_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the current earnings per department and kind, joining each response to its worker's latest record."""
    earnings_fields = [
        f"responses.body.statements.earnings.{name}" for name in ("kind", "cents")
    ]
    fields = [
        "endpoint_id",
        "run_id",
        "batch_id",
        "responses.worker_key",
        *earnings_fields,
    ]
    batches = filter_by_runs(
        read_table(spark, data_dir, "pay_batches", fields),
        get_latest_runs(read_table(spark, data_dir, "sync_runs")),
    )
    responses = unnest(to_root_rows(batches, ["endpoint_id", "batch_id"]), "responses")
    statements = unnest(
        responses.withColumn("worker_key", F.col("element.worker_key")),
        "body",
        "statements",
    )
    per_worker = (
        unnest(statements, "earnings")
        .groupBy("endpoint_id", "worker_key", F.col("element.kind").alias("kind"))
        .agg(F.count("*").alias("earnings"), F.sum("element.cents").alias("cents"))
    )
    workers = read_table(spark, data_dir, "warehouse_workers").select(
        "worker_key", "updated_at", "worker_gid", "department"
    )
    return (
        per_worker.join(
            get_latest_by_key(workers, ["worker_key"], ["updated_at", "worker_gid"]),
            "worker_key",
            "left",
        )
        .groupBy("endpoint_id", "department", "kind")
        .agg(
            F.sum("earnings").alias("earning_count"),
            F.count("worker_key").alias("worker_count"),
            F.coalesce(F.sum("cents"), F.lit(0)).alias("total_cents"),
        )
    )


def _build_company_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Normalize the current company documents into keyed companies, invoices and lines, parsing them only once."""
    documents = cut_lineage(
        read_current_documents(spark, data_dir, COMPANIES).select(
            "endpoint_id", "root_gid", "doc"
        )
    )
    companies = with_root_row_columns(documents, F.col("doc"))
    invoices = unnest(companies, "invoices")
    return companies, invoices, unnest(invoices, "lines")


def _aggregate_by_parent(children: DataFrame, **measures: Column) -> DataFrame:
    return children.groupBy(F.col("parent_gid").alias("gid")).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def _line_amount(line: Column) -> Column:
    quantity, price = (
        as_double(F.try_variant_get(line, path, "variant"))
        for path in ("$.qty", "$.price.amt")
    )
    return quantity * price
