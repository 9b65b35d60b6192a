"""A Spark data source for offset-paginated endpoints, using filter pushdown to skip unneeded requests.

    pages = spark.read.format(register_offset_source(requests, client)).load()
    pages.where("endpoint_id = 7 AND page_no BETWEEN 100 AND 199")

calls only endpoint 7, and only for its probes and those pages. Comparisons of ``endpoint_id``, ``request_id`` and
``page_no`` with literals are pushed down when ``spark.sql.python.filterPushdown.enabled`` is true.

Each host gets ``per_host`` partitions. If an endpoint has many scans, they are distributed across these partitions and
each task probes its own. If it has few, they are probed at planning time so that their pages can be distributed instead.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import batched, islice
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import datasource as api
from pyspark.sql import functions as F

from tablewright.frames import collect_metadata
from tablewright.session import FILTER_PUSHDOWN_SETTING, register_pickle_by_value
from tablewright.sources.client import MAX_ENDPOINTS, ApiClient, RequestConfigs
from tablewright.sources.live import LiveApi, parse_page_count_and_size, with_parameter
from tablewright.sources.paging import PROBE_PAGE, can_start_scan
from tablewright.storage import Folder
from tablewright.workspace import cut_lineage, new_folder_path, materialize_parquet

_SCHEMA = "endpoint_id bigint, request_id bigint, page_no bigint, url string, status int, body string"
_INTEGER_COLUMNS = ("endpoint_id", "request_id", "page_no")
_ARROW_TYPES = dict.fromkeys(_INTEGER_COLUMNS, pa.int64()) | {
    "url": pa.string(),
    "status": pa.int32(),
    "body": pa.string(),
}
_PAGES_PER_BATCH = 16


def register_offset_source(requests: DataFrame, client: ApiClient) -> str:
    """Register a data source for the offset scans from ``build_initial_requests``, and return its format name.

    The client must use a :class:`LiveApi` transport. Credentials are serialized with the source rather than passed as
    options, so they never appear in query plans. A probe has page number -1, and a scan whose probe fails returns only
    that row. Every action resends its requests, and Spark retains pushed filters on a loaded DataFrame, so load the
    source once per query.
    """
    spark = requests.sparkSession
    format_name = f"offset_pages_{uuid.uuid4().hex}"
    if not isinstance(client.transport, LiveApi):
        raise TypeError("an offset source needs a LiveApi")
    folder = new_folder_path(spark, "offset-scans")
    scans = materialize_parquet(
        requests.filter((F.col("paging") == "offset") & can_start_scan()),
        folder,
        "scans",
        ["endpoint_id"],
    )
    scan_counts = dict(
        collect_metadata(
            scans.groupBy("endpoint_id").count(), "endpoints", MAX_ENDPOINTS
        )
    )
    reader_cls = (
        _FilterPushdownReader
        if spark.conf.get(FILTER_PUSHDOWN_SETTING) == "true"
        else _OffsetReader
    )
    reader = reader_cls(
        client.transport, client.calls, Folder.at(spark, folder), scan_counts
    )

    class OffsetPages(api.DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return _SCHEMA

        def reader(self, schema: object) -> api.DataSourceReader:
            return replace(reader)

    register_pickle_by_value()
    spark.dataSource.register(OffsetPages)
    return format_name


def read_offset_pages(
    requests: DataFrame, client: ApiClient, predicate: Column
) -> DataFrame:
    """Fetch the pages matching ``predicate`` (such as a run's missing pages) once, and store them in the shared folder."""
    return cut_lineage(
        requests.sparkSession.read.format(register_offset_source(requests, client))
        .load()
        .filter(predicate)
    )


@dataclass(frozen=True)
class _IntegerFilter:
    """An inclusive integer range from ``low`` to ``high``, optionally restricted to the values in ``among``."""

    low: int = -(2**63)
    high: int = 2**63 - 1
    among: frozenset[int] | None = None

    def __contains__(self, number: int) -> bool:
        return self.low <= number <= self.high and (
            self.among is None or number in self.among
        )

    def below(self, stop: int) -> Iterable[int]:
        numbers = range(max(self.low, 0), min(self.high + 1, stop))
        return (
            numbers
            if self.among is None
            else sorted(filter(numbers.__contains__, self.among))
        )

    def narrowed(self, condition: api.Filter) -> _IntegerFilter:
        if isinstance(condition, api.EqualTo | api.In):
            values = frozenset(
                condition.value if isinstance(condition, api.In) else [condition.value]
            ) - {None}
            return replace(
                self, among=values if self.among is None else values & self.among
            )
        if isinstance(condition, api.GreaterThan | api.GreaterThanOrEqual):
            return replace(
                self,
                low=max(
                    self.low, condition.value + isinstance(condition, api.GreaterThan)
                ),
            )
        if isinstance(condition, api.LessThan | api.LessThanOrEqual):
            return replace(
                self,
                high=min(
                    self.high, condition.value - isinstance(condition, api.LessThan)
                ),
            )
        return self


@dataclass
class _HostPartition(api.InputPartition):
    """One of a host's partitions. It reads a slice of the scans of ``endpoints`` and of the pages of ``probed`` scans."""

    number: int
    endpoints: list[int] = field(default_factory=list)
    probed: list[tuple[dict, tuple]] = field(default_factory=list, repr=False)


@dataclass
class _OffsetReader(api.DataSourceReader):
    transport: LiveApi
    calls: RequestConfigs
    folder: Folder
    scan_counts: Mapping[int, int]
    wanted: Mapping[str, _IntegerFilter] = field(
        default_factory=lambda: dict.fromkeys(_INTEGER_COLUMNS, _IntegerFilter())
    )

    def partitions(self) -> list[_HostPartition]:
        by_host = defaultdict(lambda: _HostPartition(0))
        partition_indices = range(self.transport.per_host)
        for endpoint_id, scan_count in self.scan_counts.items():
            if endpoint_id in self.wanted["endpoint_id"]:
                partition = by_host[urlsplit(self.calls[endpoint_id].home_url).hostname]
                if scan_count >= len(partition_indices):
                    partition.endpoints.append(endpoint_id)
                else:
                    with self.transport.open_session() as session:
                        scans = self._scans(endpoint_id)
                        partition.probed += [
                            (scan, self._ask(session, scan, scan["url"]))
                            for scan in scans
                        ]
        return [
            replace(partition, number=i)
            for partition in by_host.values()
            for i in partition_indices
        ] or [_HostPartition(0)]

    def read(self, partition: _HostPartition) -> Iterator[pa.RecordBatch]:
        for rows in batched(self._rows(partition), _PAGES_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*rows))), schema=pa.schema(_ARROW_TYPES)
            )

    def _rows(self, partition: _HostPartition) -> Iterator[tuple]:
        slice_args = partition.number, None, self.transport.per_host
        for scan, probe in partition.probed:
            with self.transport.open_session() as session:
                yield from self._answers(
                    session, scan, probe, islice(self._pages(scan, probe), *slice_args)
                )
        for endpoint_id in partition.endpoints:
            with self.transport.open_session() as session:
                for scan in islice(self._scans(endpoint_id), *slice_args):
                    probe = self._ask(session, scan, scan["url"])
                    yield from self._answers(
                        session, scan, probe, self._pages(scan, probe)
                    )

    def _scans(self, endpoint_id: int) -> Iterator[dict]:
        """Yield an endpoint's scans that match the ``request_id`` filter, in the same order in every task."""
        paths = sorted(
            path
            for path, _ in self.folder.entries(
                f"scans/endpoint_id={endpoint_id}", recursive=False
            )
        )
        for path in (path for path in paths if path.endswith(".parquet")):
            with self.folder.open(path) as file:
                for batch in pq.ParquetFile(file).iter_batches():
                    scans = (
                        {**scan, "endpoint_id": endpoint_id}
                        for scan in batch.to_pylist()
                    )
                    yield from (
                        scan
                        for scan in scans
                        if scan["request_id"] in self.wanted["request_id"]
                    )

    def _pages(self, scan: dict, probe: tuple) -> Iterator[tuple[int, str]]:
        if PROBE_PAGE in self.wanted["page_no"]:
            yield PROBE_PAGE, scan["url"]
        page_count, page_size = parse_page_count_and_size(
            *probe, scan["count_path"], scan["limit_path"]
        )
        if page_count > (self.transport.max_pages or page_count):
            raise OverflowError(
                f"scan {scan['request_id']} announces {page_count:,} pages"
            )
        for page_no in self.wanted["page_no"].below(page_count):
            yield page_no, with_parameter(
                scan["url"], scan["offset_param"], page_no * page_size
            )

    def _answers(
        self,
        session: object,
        scan: dict,
        probe: tuple,
        pages: Iterable[tuple[int, str]],
    ) -> Iterator[tuple]:
        for page_no, url in pages:
            response = probe if page_no == PROBE_PAGE else self._ask(session, scan, url)
            yield scan["endpoint_id"], scan["request_id"], page_no, url, *response

    def _ask(self, session: object, scan: dict, url: str) -> tuple:
        return self.transport.fetch(
            session, self.calls[scan["endpoint_id"]], scan["payload_json"], url
        )


class _FilterPushdownReader(_OffsetReader):
    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Push down the supported filters, and return all filters so that Spark still applies the unsupported ones."""
        for condition in filters:
            if (column := getattr(condition, "attribute", [None])[0]) in self.wanted:
                self.wanted = {
                    **self.wanted,
                    column: self.wanted[column].narrowed(condition),
                }
        return filters
