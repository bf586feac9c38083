"""Parse WARC records into WARC headers, HTTP headers and payloads."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    try_to_timestamp,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from furrow.llm.batches import iter_chunk_slices

_RECORD_TYPE = pa.struct(
    {
        **dict.fromkeys(
            [
                "record_id",
                "warc_type",
                "url",
                "captured_at",
                "profile",
                "payload_digest",
            ],
            pa.string(),
        ),
        "is_truncated": pa.bool_(),
        "status": pa.int32(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
    }
)
# WARC header fields that map, in order, to the leading columns of `_RECORD_TYPE`.
_WARC_FIELDS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-profile",
    "warc-payload-digest",
)

_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_HEADER_FIELD_PATTERN = re.compile(r"\n([^:\s]+)[ \t]*:[ \t]*([^\r\n]*)")
_STATUS_LINE_PATTERN = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_URL_PARTS_PATTERN = (
    r"(?s)\A\s*<?(?:([^:/?#]+)://(?:[^/?#]*@)?([^/?#>]*))?([^?#>]*)\??([^#>]*)"
)
_DEFAULT_PORT_PATTERN = r"\A(http:.*):80\z|\A(https:.*):443\z"
# Query parameters used only for visitor tracking.
_TRACKING_PARAMETER_PATTERN = r"(?i)\A(?:utm_[^=]*|fbclid|gclid)(?:=|\z)"


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary column `record`, which holds one uncompressed WARC record per row.

    The result has `record_id`, `warc_type`, `url`, `captured_at`, `profile`, `payload_digest` and `is_truncated`, plus
    `status`, `headers` (`name`, `value`) and `payload` for HTTP responses. Missing or malformed fields are null.
    A record shorter than its declared Content-Length is marked as truncated.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["record"]):
                parsed = [
                    _parse_record(record or b"")
                    for record in batch["record"][chunk_slice].to_pylist()
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(parsed, _RECORD_TYPE))

    records = raw_df.select("record").mapInArrow(
        parse_batches, from_arrow_schema(pa.schema(_RECORD_TYPE))
    )
    return records.withColumns(
        {
            "warc_type": lower("warc_type"),
            "captured_at": try_to_timestamp("captured_at"),
        }
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name` case-insensitively, or null. `name` must be lowercase."""
    return get(F.filter(headers, lambda header: lower(header["name"]) == name), 0)[
        "value"
    ]


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal.

    Lowercase the scheme and host, drop the user info, default port, fragment and tracking parameters, sort the
    remaining query parameters, and replace an empty path with a slash.
    """
    scheme, host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    query_params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    return concat(
        origin,
        when(path == "", "/").otherwise(path),
        regexp_replace(array_join(sort_array(query_params), "&"), r"(?s)\A(?=.)", "?"),
    )


def _parse_record(record: bytes) -> tuple:
    warc_header_bytes, block = _split_at_blank_line(record)
    warc_headers = {
        name.lower(): value
        for name, value in _fields(warc_header_bytes.decode(errors="replace"))
    }
    block = block or b""
    declared_length = warc_headers.get("content-length", "")
    length = (
        int(declared_length)
        if _CONTENT_LENGTH_PATTERN.fullmatch(declared_length)
        else 0
    )
    http_header_bytes, payload = _split_at_blank_line(block[:length])
    http_header_text = http_header_bytes.decode("latin-1")
    status_match = _STATUS_LINE_PATTERN.match(http_header_text)
    response = (
        (int(status_match[1]), _fields(http_header_text), payload)
        if status_match
        else (None, None, None)
    )
    return (
        *map(warc_headers.get, _WARC_FIELDS),
        "warc-truncated" in warc_headers or len(block) < length,
        *response,
    )


def _split_at_blank_line(message: bytes) -> tuple[bytes, bytes | None]:
    separator = _BLANK_LINE_PATTERN.search(message)
    return (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, None)
    )


def _fields(header_text: str) -> list[tuple[str, str]]:
    """Parse the header fields after the start line into (name, value) pairs, unfolding continuation lines."""
    if "\n " in header_text or "\n\t" in header_text:
        header_text = _HEADER_FOLD_PATTERN.sub(" ", header_text)
    return [
        (name, value.rstrip(" \t"))
        for name, value in _HEADER_FIELD_PATTERN.findall(header_text)
    ]
