"""Turn nested JSON from paginated REST APIs into linked, flat, typed tables with Apache Spark."""

from tablewright.operators.normalize import normalize
from tablewright.operators.split import Policy
from tablewright.operators.typed import normalize_typed
from tablewright.plans.changes import MergedTables
from tablewright.plans.sync import LoadOptions, Sources, sync_endpoints
from tablewright.session import build_session
from tablewright.sinks.audit import AuditLog
from tablewright.sinks.destinations import (
    CatalogWarehouse,
    CsvExtracts,
    JdbcWarehouse,
    VersionedWarehouse,
)
from tablewright.sinks.publish import Publisher
from tablewright.sources.live import LiveApi
from tablewright.sources.recorded import RecordedApi

__all__ = [
    "AuditLog",
    "CatalogWarehouse",
    "CsvExtracts",
    "JdbcWarehouse",
    "LiveApi",
    "LoadOptions",
    "MergedTables",
    "Policy",
    "Publisher",
    "RecordedApi",
    "Sources",
    "VersionedWarehouse",
    "build_session",
    "normalize",
    "normalize_typed",
    "sync_endpoints",
]
