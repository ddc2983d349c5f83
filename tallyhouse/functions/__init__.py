"""Column expressions used across the warehouse jobs.

All of them are built from ``pyspark.sql.functions``, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from tallyhouse.functions.keys import fact_key, key_encoding
from tallyhouse.functions.times import month_start, parse_feed_time
from tallyhouse.functions.payloads import (
    INTEGRAL_VARIANT,
    payload_kind,
    variant_field,
    variant_integral,
)

__all__ = [
    "INTEGRAL_VARIANT",
    "fact_key",
    "key_encoding",
    "month_start",
    "parse_feed_time",
    "payload_kind",
    "variant_field",
    "variant_integral",
]
