"""Resolve "not modified" revisit records in a web archive to their original content.

When a server answers a conditional request with 304, the crawler stores only the headers. The payload is taken from
the latest earlier full response for the same URL, provided the validators match. That response's headers are updated
following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

The source response is found with an as-of join on URL and timestamp only. Payloads are joined in afterwards.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    lower,
    spark_partition_id,
    split,
    transform,
    when,
)

from furrow.llm.warc import canonicalize_url, get_header
from furrow.operators.prefilters import prefilter
from furrow.operators.skew import lookup_join_with_counts, skew_join
from furrow.sources.workspace import stage, staged_result

# Headers that a 304 never updates: those describing the stored bytes, and hop-by-hop headers.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_IS_FULL_RESPONSE = "warc_type = 'response' AND status = 200 AND is_truncated IS NOT TRUE AND payload IS NOT NULL"
_IS_REVISIT = """warc_type IN ('revisit', 'response') AND status = 304
    OR warc_type = 'revisit' AND endswith(profile, '/server-not-modified')"""


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which must have the output schema of `parse_records`.

    Each row has the revisit's `record_id`, `url`, `canonical_url` and `captured_at`, the `source_record_id` and
    `source_captured_at` of the latest strictly earlier full response, and an `outcome`:
    - 'resolved': the ETags match; or, if either side lacks one, the payload digests or else the Last-Modified dates
      match; or neither side has a validator. The merged `headers` and the `payload` are set only for this outcome.
    - 'mismatch': the validators differ, so the archive lacks the version that the server confirmed.
    - 'unvalidated': the two records have no validator type in common.
    - 'no_response': there is no earlier full response, or the revisit's URL or timestamp is null.

    A full response has status 200, has a payload of any length (including empty), and is not truncated. Timestamp ties
    resolve to the greatest record id. Duplicate responses count once, while duplicate revisits produce duplicate rows.
    Null headers are treated as empty. Extra columns are ignored, and empty input produces empty output.
    """
    captures = stage(_select_captures(records), compression="zstd")
    revisits = _join_source_responses(captures.drop("payload")).withColumn(
        "capture", col("source.capture")
    )
    matched = revisits.filter("source IS NOT NULL")
    responses = captures.selectExpr(
        "source.capture", "struct(payload_digest, headers, payload) AS stored"
    )
    with_responses = skew_join(
        matched, prefilter(responses, matched, ["capture"]), ["capture"]
    )
    all_revisits = with_responses.unionByName(
        revisits.filter("source IS NULL"), allowMissingColumns=True
    )
    is_resolved = col("outcome") == "resolved"
    return all_revisits.withColumn("outcome", _resolution_outcome()).select(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        col("source.record_id").alias("source_record_id"),
        col("source.captured_at").alias("source_captured_at"),
        "outcome",
        when(is_resolved, merge_headers(col("stored.headers"), col("headers"))).alias(
            "headers"
        ),
        when(is_resolved, col("stored.payload")).alias("payload"),
    )


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert `revisit_headers` into `stored_headers`, skipping those that a 304 must not update."""
    connection_values = F.filter(
        revisit_headers, lambda field: lower(field["name"]) == "connection"
    )["value"]
    protected_names = concat(
        lit(list(PROTECTED_HEADERS)),
        split(lower(array_join(connection_values, ",")), r"[\s,]+"),
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return _evaluate_once(
            names,
            lambda excluded: F.filter(
                headers, lambda field: ~array_contains(excluded, lower(field["name"]))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        return concat(
            drop_headers(
                stored_headers, transform(updates["name"], lambda name: lower(name))
            ),
            updates,
        )

    return _evaluate_once(drop_headers(revisit_headers, protected_names), apply_updates)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` once per row rather than for each element that `fn` iterates over."""
    return transform(array(value), fn)[0]


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and revisits, adding a `source` struct that sorts by time and has a unique capture id."""
    content_hash = "xxhash64(headers, payload_digest, payload) AS content"
    return (
        records.filter(f"{_IS_FULL_RESPONSE} OR {_IS_REVISIT}")
        .selectExpr(
            "record_id",
            "url",
            "captured_at",
            "payload_digest",
            "filter(nvl(headers, array()), field -> field.name IS NOT NULL) AS headers",
            "payload",
            f"({_IS_FULL_RESPONSE}) IS TRUE AS is_full",
            f"struct(captured_at, record_id, {content_hash}, monotonically_increasing_id() AS capture) AS source",
        )
        .withColumn("canonical_url", canonicalize_url(col("url")))
    )


@staged_result
def _join_source_responses(captures: DataFrame) -> DataFrame:
    """Return each revisit with the `source` of the latest earlier full response, or null if there is none."""
    timeline = captures.filter("canonical_url IS NOT NULL AND captured_at IS NOT NULL")
    timeline = timeline.groupBy("canonical_url", "captured_at").agg(
        expr("max(source) FILTER (WHERE is_full) AS source"),
        expr("count_if(NOT is_full) AS n_rows"),
    )
    revisits = captures.filter("NOT is_full").drop("source", "is_full")
    return lookup_join_with_counts(
        revisits,
        _latest_source_as_of(timeline),
        ["canonical_url", "captured_at"],
        "left",
    ).drop("n_rows")


def _latest_source_as_of(timeline: DataFrame) -> DataFrame:
    """Return the latest earlier `source` for each URL and timestamp that has revisits.

    The timeline is range-partitioned by URL and timestamp, and only a URL's last source in each partition is carried
    forward. This avoids loading the entire history of a frequently crawled URL into a single task.
    """

    def latest_preceding_source(order_col: str, *partition_cols: str) -> Column:
        preceding_rows = (
            Window.partitionBy("canonical_url", *partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("source").over(preceding_rows)

    partitioned = timeline.repartitionByRange("canonical_url", "captured_at")
    with_partition_ids = stage(partitioned.withColumn("stretch", spark_partition_id()))
    latest_per_partition = with_partition_ids.groupBy("canonical_url", "stretch").agg(
        F.max("source").alias("source")
    )
    carried_forward = latest_per_partition.select(
        "canonical_url", "stretch", latest_preceding_source("stretch").alias("carried")
    )
    return (
        with_partition_ids.withColumn(
            "nearby", latest_preceding_source("captured_at", "stretch")
        )
        .filter("n_rows > 0")
        .join(carried_forward, ["canonical_url", "stretch"])
        .selectExpr(
            "canonical_url", "captured_at", "n_rows", "nvl(nearby, carried) AS source"
        )
    )


def _resolution_outcome() -> Column:
    revisit_etag, stored_etag = (
        get_header(col(headers_col), "etag")
        for headers_col in ("headers", "stored.headers")
    )
    revisit_date, stored_date = (
        get_header(col(headers_col), "last-modified")
        for headers_col in ("headers", "stored.headers")
    )
    # A strong revisit ETag matches only the same strong ETag; a weak one matches either form.
    etags_match = (revisit_etag == stored_etag) | (
        revisit_etag == concat(lit("W/"), stored_etag)
    )
    digests_match = lower("payload_digest") == lower("stored.payload_digest")
    validators_match = coalesce(etags_match, digests_match, revisit_date == stored_date)
    has_no_validator = coalesce(
        revisit_etag, stored_etag, revisit_date, stored_date
    ).isNull()
    return (
        when(isnull("source"), "no_response")
        .when(~validators_match, "mismatch")
        .when(validators_match | has_no_validator, "resolved")
        .otherwise("unvalidated")
    )
