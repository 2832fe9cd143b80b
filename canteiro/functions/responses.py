"""Parsing and classification of responses from the company lookup service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_like,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from canteiro.schemas import FAILED, NOT_FOUND, OK, RETRY

# HTTP statuses that indicate throttling or a transient server error, where a retry may succeed.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
THROTTLED_STATUS = 429


def parse_json_object(body: Column | str) -> Column:
    """Parse ``body`` as a variant if it is exactly one JSON object, otherwise return null.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the body in an array, followed
    by its own hash as a sentinel, forces the parser to validate every character.
    """
    sentinel = xxhash64(body)
    wrapped = try_parse_json(
        concat(lit("["), body, lit(","), sentinel.cast("string"), lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "long") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        )

    return when(
        regexp_like(body, lit(r"\A\s*\{")), transform(array(wrapped), unwrap)[0]
    )


def extract_payload(http_status: Column, body: Column | str) -> Column:
    """Return the company data from a successful response, or null for any other response."""
    return when(http_status == 200, parse_json_object(body))


def classify_response(http_status: Column, payload: Column) -> Column:
    """Classify a response's outcome. A null status (transport failure) or a 200 without a payload is retryable."""
    return (
        when(payload.isNotNull(), OK)
        .when(http_status == 404, NOT_FOUND)
        .when(http_status.isNull() | http_status.isin(200, *RETRYABLE_STATUSES), RETRY)
        .otherwise(FAILED)
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type name of a variant."""
    spark_type = schema_of_variant(value)
    return (
        when(spark_type == "STRING", "string")
        .when(spark_type == "VOID", "null")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
