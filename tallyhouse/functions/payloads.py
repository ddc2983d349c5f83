"""JSON payload helpers built on Spark's variant type.

``try_parse_json`` validates a body and decodes both raw UTF-8 and
``\\uXXXX``-escaped text; fields are then taken by key with
``try_variant_get``, so key order does not matter and a missing key reads
as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names of JSON numbers that are whole (no fraction part).
INTEGRAL_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def parse_strict(body: Column) -> Column:
    """The parsed body, or NULL unless the whole text is one JSON value.

    The parser ignores what follows a complete value. Only a single value stays valid
    both as the one element of an array and as the one field of an object.
    """
    element = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.when(element.isNotNull(), F.try_variant_get(field, "$.body", "variant"))


def array_records(body: Column, parsed: Column) -> Column:
    """The elements of a body that is one whole JSON array, else NULL.

    A variant value has a size limit. A body above it has no parsed form, so its elements are
    parsed one by one, and only a single element has to stay under the limit.
    """
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<array<variant>>")
    field = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "struct<body: array<variant>>")
    return F.when(parsed.isNotNull(), F.try_variant_get(parsed, "$", "array<variant>")).when(
        element.isNotNull(), field["body"])


def payload_kind(body: Column, parsed: Column) -> Column:
    """'invalid', 'array', 'object' or 'other' for a response body.

    Validity comes from the parse; for a valid body the first non-blank
    character tells arrays from objects without walking the document.
    """
    first = F.regexp_extract(body, r"^\s*(\S)", 1)
    return (
        F.when(parsed.isNull(), F.lit("invalid"))
        .when(first == "[", F.lit("array"))
        .when(first == "{", F.lit("object"))
        .otherwise(F.lit("other"))
    )


def variant_field(element: Column, name: str, type_name: str) -> Column:
    """Field ``name`` of a JSON object element, cast to ``type_name``; NULL if absent."""
    return F.try_variant_get(element, f"$.{name}", type_name)


def variant_integral(element: Column, name: str) -> Column:
    """Field ``name`` as bigint when it is a JSON integer, else NULL."""
    value = F.try_variant_get(element, f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(value).rlike(INTEGRAL_VARIANT),
        F.try_variant_get(element, f"$.{name}", "bigint"),
    )
