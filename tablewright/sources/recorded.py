"""Serve requests from recorded traffic, to replay a sync or test settings without making network calls."""

from __future__ import annotations

import re
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.frames import (
    collect_metadata,
    get_latest_by_key,
    create_local_frame,
    repartition_small_scan,
)
from tablewright.functions.variants import member_names
from tablewright.operators.chains import follow_chains, with_is_last
from tablewright.operators.documents import parse_documents
from tablewright.sources.client import MAX_ENDPOINTS, RequestConfigs
from tablewright.sources.gate import OK, next_link
from tablewright.sources.keyed import unpack_keys
from tablewright.sources.paging import validate_pages
from tablewright.workspace import cut_lineage, new_folder_path, materialize_parquet


class RecordedApi:
    """A transport that joins requests to recorded responses, using the latest recording for each URL or key.

    ``responses`` has ``response_id``, ``url``, ``status`` and ``body``. ``replies``, for keyed endpoints,
    has ``reply_id``, ``endpoint_id``, ``key`` and ``body``. The recording for each URL is selected
    without reading the bodies, and only requested bodies are ever copied. Responses for the
    ``auth_url`` values in ``specs`` are only served to token exchange requests.

    With ``first_tries``, each URL's earliest recording is used instead, which replays failures that were later retried.
    """

    wave_growth = 16
    max_pages = links_per_round = None
    pages_keyed_answers = calls_out = False

    def __init__(
        self,
        specs: DataFrame,
        responses: DataFrame,
        replies: DataFrame | None = None,
        *,
        first_tries: bool = False,
    ) -> None:
        self._chosen_try = F.min if first_tries else F.max
        self.token_urls = specs.select(F.col("auth_url").alias("url"))
        self.responses = responses.select("url", "response_id", "status", "body")
        self.replies = replies
        self._latest: DataFrame | None = None
        self._lock = Lock()

    def send(self, requests: DataFrame, request_configs: RequestConfigs) -> DataFrame:
        """Join each request to its recorded response.

        Both sides of the join are materialized, so Spark can broadcast a small side and split skewed URL partitions.
        """
        resolved_requests = self._stored(
            requests.join(self._answer_ids(), "url", "left")
        )
        matched = resolved_requests.join(self.responses.drop("url"), "response_id")
        unmatched = resolved_requests.filter(F.col("response_id").isNull())
        return matched.unionByName(unmatched, allowMissingColumns=True).drop(
            "response_id"
        )

    def send_keys(
        self, requests: DataFrame, request_configs: RequestConfigs
    ) -> DataFrame:
        """Return a ``{"responses": [...]}`` body for each batch, omitting keys without a parseable reply."""
        if self.replies is None:
            return self.send(requests, request_configs)
        valid_replies = cut_lineage(
            parse_documents(get_latest_replies(self.replies)).select(
                "endpoint_id", "key", "body"
            )
        )
        sorted_bodies = F.sort_array(F.collect_list(F.struct("slot", "body"))).getField(
            "body"
        )
        body = F.concat(
            F.lit('{"responses":['), F.array_join(sorted_bodies, ","), F.lit("]}")
        )
        return (
            unpack_keys(requests)
            .join(valid_replies, ["endpoint_id", "key"], "left")
            .groupBy(*requests.drop("payload_json").columns)
            .agg(F.lit(OK).alias("status"), body.alias("body"))
        )

    def ask_for_tokens(
        self, requests: DataFrame, request_configs: RequestConfigs
    ) -> DataFrame:
        return requests.join(
            _get_latest_responses(self.responses.join(requests, "url", "semi")),
            "url",
            "left",
        )

    def follow(
        self,
        requests: DataFrame,
        request_configs: RequestConfigs,
        most_pages: int | None,
    ) -> DataFrame:
        """Follow next links to the last page. ``most_pages`` is ignored because all links are known in advance."""
        scans = requests.withColumnRenamed("url", "start").fillna({"next_path": ""})
        paths = scans.groupBy("next_path").agg(
            F.bool_or(F.size("visited") > 0).alias("is_resumed")
        )
        paths = collect_metadata(paths, "link paths", MAX_ENDPOINTS)
        links = self._links([row.next_path for row in paths])
        if is_resumed := any(row.is_resumed for row in paths):
            links = self._stored(links)
        visits = follow_chains(
            scans.select("next_path", "start").distinct(), links, ["next_path"]
        )
        pages = scans.drop("visited").join(
            with_is_last(visits, ["next_path"]), ["next_path", "start"]
        )
        if is_resumed:
            visited = scans.select(
                "request_id",
                F.explode("visited").alias("digest"),
                F.lit(True).alias("leads_back"),
            )
            digests = links.select("next_path", "node", F.md5("next").alias("digest"))
            pages = pages.join(digests, ["next_path", "node"], "left")
            pages = pages.join(visited, ["request_id", "digest"], "left")
            pages = pages.withColumn(
                "is_last", F.coalesce("leads_back", "is_last")
            ).drop("digest", "leads_back")
        pages = pages.withColumn("page_no", F.col("page_no") + F.col("step")).drop(
            "start", "step"
        )
        return self.send(pages.withColumnRenamed("node", "url"), request_configs)

    def _answer_ids(self) -> DataFrame:
        with self._lock:
            if self._latest is None:
                non_auth_responses = self.responses.join(self.token_urls, "url", "anti")
                selected_id = self._chosen_try("response_id").alias("response_id")
                self._latest = self._stored(
                    non_auth_responses.groupBy("url").agg(selected_id)
                )
            return self._latest

    def _links(self, paths: list[str]) -> DataFrame:
        """Return each recorded URL's next link for every link path that starts with a top-level field of its page.

        Only the selected recording for each URL is parsed, and only if its body contains a path's last field name.
        """
        path_roots = [(path, path.partition(".")[0]) for path in paths if path]
        path_roots = create_local_frame(
            self.responses.sparkSession, path_roots, "next_path string, member string"
        )
        leaf_pattern = "|".join(
            sorted({_spellings(path.rpartition(".")[2]) for path in paths if path})
        )
        body = F.col("body")
        objects = self.responses.filter(
            (F.col("status") == OK)
            & body.rlike(r"\A\s*+\{")
            & body.rlike(f'"(?:{leaf_pattern})"')
        )
        objects = repartition_small_scan(objects.drop("url"), "response_id").join(
            self._answer_ids(), "response_id"
        )
        pages = validate_pages(objects, "next_link", "object").filter(
            F.col("verdict") == "ok"
        )
        page_fields = pages.select(
            "url", "page", F.explode(member_names("page")).alias("member")
        )
        links = page_fields.join(F.broadcast(path_roots), "member").withColumn(
            "next", next_link(F.col("next_path"))
        )
        return links.select(F.col("url").alias("node"), "next_path", "next")

    @staticmethod
    def _stored(df: DataFrame) -> DataFrame:
        return materialize_parquet(
            df, new_folder_path(df.sparkSession, "replay"), "rows"
        )


def get_latest_replies(replies: DataFrame) -> DataFrame:
    return get_latest_by_key(replies, ["endpoint_id", "key"], ["reply_id"])


def _spellings(name: str) -> str:
    """Return a regex that matches every JSON encoding of a field name. It may also match other names."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        return r'[^"]*+'
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)


def _get_latest_responses(responses: DataFrame) -> DataFrame:
    return get_latest_by_key(responses, ["url"], ["response_id"]).drop("response_id")
