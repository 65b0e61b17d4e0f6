"""Resolve a crawl's "not modified" revisit records to their original responses.

Each revisit is as-of joined to the latest earlier full response for the same canonical URL. The
join is a running maximum over range partitions of the key columns only, which spreads a hot URL
across many tasks. Payloads are shuffled once, after the match is known.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    trim,
    when,
)

from tallyard.functions.names import ColumnOrName, column
from tallyard.llm.corpus import hint_shuffle_join
from tallyard.operators.joins import lookup_join
from tallyard.operators.windows import with_running_aggregates
from tallyard.runtime.staging import stage

# Headers that a 304 response sends to update a stored response (RFC 9110, 15.4.5).
UPDATABLE_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_IS_FULL_RESPONSE = """lower(warc_type) = 'response' AND status IN (200, 203)
    AND truncated IS NULL AND error IS NULL"""
_IS_REVISIT = """lower(warc_type) = 'revisit' AND endswith(profile, '/server-not-modified')
    OR lower(warc_type) = 'response' AND status = 304"""
_URL_PARTS = r"(?i)^\s*<?([a-z][a-z0-9+.-]*+://)(?:[^/?#@]*+@)?([^/?#>\s]++)([^?#>]*+)\??([^#>]*+)"
_TRACKING_PARAMETER = r"^(utm_[a-z]+|fbclid|gclid)(=|$)|^$"


def canonical_url(url: ColumnOrName) -> Column:
    """Return the canonical form of a URL, or null if the input is not an absolute URL.

    Lowercases the scheme and host and sorts the query parameters. Removes user info, default ports,
    the fragment and tracking parameters. An empty path becomes ``/``.
    """
    scheme, host, path, query = (
        regexp_extract(column(url), _URL_PARTS, n) for n in (1, 2, 3, 4)
    )
    origin = regexp_replace(
        lower(concat(scheme, host)), r"^(?:(http:.*):80|(https:.*):443)$", "$1$2"
    )
    parameters = F.filter(
        split(trim(query), "&"), lambda param: ~param.rlike(_TRACKING_PARAMETER)
    )
    base_url = concat(origin, coalesce(nullif(trim(path), lit("")), lit("/")))
    sorted_query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(scheme != "", concat_ws("?", base_url, sorted_query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per "not modified" revisit or 304 response in the ``warc`` records.

    Each row has the revisit's ``record_id``, ``target_uri``, canonical ``url`` and ``fetched_at``,
    the ``original_id`` and ``original_at`` of the matched response, and an ``outcome``:

        validated    the ETags match or, if either is missing, the Last-Modified dates match
        unverified   there is no common validator, so the match is based only on URL and time
        mismatch     the validators differ: the page changed, and that version was not archived
        orphan       there is no strictly earlier full response, or the URL or timestamp is null

    The first two have the original's ``status``, ``payload`` (of any size) and ``headers``, with
    those in ``UPDATABLE_HEADERS`` updated from the revisit. These columns are otherwise null.

    Timestamp ties between responses go to the greatest id. Duplicate revisits each produce a row,
    while duplicate responses add none. Other columns are ignored. Input without revisits returns
    no rows.
    """
    filtered = records.where(f"({_IS_FULL_RESPONSE}) OR ({_IS_REVISIT})").select(
        monotonically_increasing_id().alias("row_no"),
        F.expr(f"coalesce({_IS_FULL_RESPONSE}, false) AS is_full"),
        canonical_url("target_uri").alias("url"),
        *("record_id", "target_uri", "fetched_at", "status", "payload"),
        F.expr("coalesce(headers, array()) AS headers"),
    )
    captures = stage(filtered)
    revisits = captures.where("NOT is_full").drop("status", "payload")
    originals = captures.where("is_full").selectExpr(
        "row_no AS original_no",
        "record_id AS original_id",
        "fetched_at AS original_at",
        "headers AS stored",
        "status",
        "payload",
    )
    matches = stage(_match_prior_responses(captures))
    joined = lookup_join(
        revisits.join(hint_shuffle_join(matches), "row_no"),
        originals,
        "original_no",
        hot_keys_in=matches,
    )

    is_match = f"""coalesce(
        {_entity_tag("headers")} = {_entity_tag("stored")},
        {_header("headers", "last-modified")} = {_header("stored", "last-modified")})"""
    classified = joined.selectExpr(
        "*",
        f"""CASE WHEN original_no IS NULL THEN 'orphan' WHEN {is_match} IS NULL THEN 'unverified'
            WHEN {is_match} THEN 'validated' ELSE 'mismatch' END AS outcome""",
        f"filter(headers, field -> field.name IN {UPDATABLE_HEADERS}) AS updates",
    )
    headers = "filter(stored, field -> NOT array_contains(updates.name, field.name)) || updates"
    response_exprs = {"status": "status", "headers": headers, "payload": "payload"}
    return classified.selectExpr(
        *(
            "record_id",
            "target_uri",
            "url",
            "fetched_at",
            "original_id",
            "original_at",
            "outcome",
        ),
        *(
            f"if(outcome IN ('validated', 'unverified'), {expr}, NULL) AS {name}"
            for name, expr in response_exprs.items()
        ),
    )


def _match_prior_responses(captures: DataFrame) -> DataFrame:
    """Return each revisit's ``row_no`` and its matched response's ``original_no``, or null."""
    timeline = captures.select("url", "fetched_at", "is_full", "record_id", "row_no")
    has_keys = "url IS NOT NULL AND fetched_at IS NOT NULL"
    response = F.expr(
        f"if(is_full AND {has_keys}, struct(fetched_at, record_id, row_no), NULL)"
    )
    # Revisits sort first on equal timestamps, so they only match strictly earlier responses.
    sort_cols = ["fetched_at", "is_full", "row_no"]
    with_latest = with_running_aggregates(
        timeline, sort_cols, ["url"], maxima={"latest": response}
    )
    return with_latest.where("NOT is_full").selectExpr(
        "row_no", "latest.row_no AS original_no"
    )


def _header(headers_col: str, name: str) -> str:
    return f"get(filter({headers_col}, field -> field.name = '{name}'), 0).value"


def _entity_tag(headers_col: str) -> str:
    """Return SQL for the ETag without its ``W/`` prefix, as revalidation uses weak comparison."""
    return f"regexp_replace({_header(headers_col, 'etag')}, '^W/', '')"
