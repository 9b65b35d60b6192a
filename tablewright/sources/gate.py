"""Validate HTTP responses and extract pagination fields from the valid ones.

The expressions here expect the columns ``status``, ``body`` and ``page`` (the parsed body).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.variants import (
    CONTAINER_KINDS,
    as_double,
    as_identifier,
    as_string,
    is_array,
    is_object,
    get_member,
    get_member_by_path,
)
from tablewright.operators.documents import with_json

# Offset-paginated APIs may return a full page with 202 Accepted; all others must return 200 OK.
OK, ACCEPTED = 200, 202
# Rate limiting and server errors may be transient, so they are retryable.
TOO_MANY_REQUESTS, FIRST_SERVER_ERROR = 429, 500


class RejectedResponseError(RuntimeError):
    """A response was rejected in strict mode."""


def response_verdict(
    paging: Column, allowed_kinds: tuple[str, ...] = CONTAINER_KINDS
) -> Column:
    """Return the first reason to reject a response, or ``ok``. ``allowed_kinds`` lists the accepted JSON body types."""
    status, page = F.col("status"), F.col("page")
    body_status = get_member("page", "status_code")
    is_blank = F.col("body").isNull() | F.col("body").rlike(r"\A[ \t\r\n]*+\z")
    is_empty_json = page.isNotNull() & F.col("body").rlike(
        r"\A\s*+(?:null|\[\s*+\]|\{\s*+\})"
    )
    is_well_formed = (is_object(page) & ("object" in allowed_kinds)) | (
        is_array(page) & ("array" in allowed_kinds)
    )
    return (
        F.when(status.isNull(), "no_answer")
        .when(
            (status != OK)
            & ~((status == ACCEPTED) & F.coalesce(paging.isin("offset"), F.lit(False))),
            "bad_status",
        )
        .when(is_blank | (is_empty_json & paging.isin("none")), "empty")
        .when(~is_well_formed, "malformed")
        .when(
            paging.isin("next_link")
            & body_status.isNotNull()
            & ~as_double(body_status).eqNullSafe(OK),
            "refused",
        )
        .otherwise("ok")
    )


def with_verdicts(specs: DataFrame, responses: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each response, using the validation rules for its endpoint's pagination mode."""
    with_paging = responses.join(
        specs.select("endpoint_id", "paging"), "endpoint_id", "left"
    )
    verdict = response_verdict(F.col("paging")).alias("verdict")
    return with_json(with_paging, "body", "page").select(*responses.columns, verdict)


def validate_responses(
    specs: DataFrame,
    responses: DataFrame,
    quarantine_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Add ``verdict`` to the responses, and write the rejected ones to a new table at ``quarantine_path``.

    In strict mode, any rejection fails the job after the quarantine table has been written.
    """
    validated = with_verdicts(specs, responses)
    validated.filter(F.col("verdict") != "ok").write.parquet(quarantine_path)
    if strict:
        rejected = responses.sparkSession.read.schema(
            "endpoint_id bigint, verdict string"
        ).parquet(quarantine_path)
        if first := rejected.first():
            raise RejectedResponseError(
                f"a response of endpoint {first.endpoint_id} is {first.verdict}; see {quarantine_path}"
            )
    return validated


def extract_paging_text(path_col: str) -> Column:
    """Extract the string or integer at the dotted path stored in the column ``path_col``."""
    return as_identifier(get_member_by_path(F.col("page"), F.col(path_col)))


def extract_paging_number(path_col: str) -> Column:
    """Extract an integer pagination field, whether quoted or not."""
    return F.regexp_extract(extract_paging_text(path_col), r"\A-?\d+\z", 0).try_cast(
        "bigint"
    )


def next_link(path: Column) -> Column:
    """Extract a page's next link with whitespace trimmed, or null if it is missing or blank."""
    link = as_string(get_member_by_path(F.col("page"), path))
    return F.regexp_substr(link, F.lit(r"(?sU)\S(?:.*\S)?"))
