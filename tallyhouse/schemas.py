"""Declared schemas of the raw extracts, the staging layer and the warehouse.

Raw extracts are read with these schemas rather than inferred ones, so a
changed source column type fails the read instead of silently flowing on.
Column order matters: version ranking breaks ties by "the other columns in
schema order", so the lists below are the ranking order too.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---- raw extracts, as they land (one row per extract that read a source row)

WB_ORDER_RAW = _schema(
    ("id", T.LongType()),
    ("orderNumber", T.StringType()),
    ("fromD", TS),
    ("toD", TS),
    ("totalPrice", T.FloatType()),
    ("wbStatus", T.StringType()),
    ("wbOrderCustomerStatus", T.StringType()),
    ("customerId", T.LongType()),
    ("postingNumber", T.StringType()),
    ("extracted_at", TS),
)

OZON_ORDER_RAW = _schema(
    ("id", T.LongType()),
    ("orderNumber", T.StringType()),
    ("fromD", TS),
    ("toD", TS),
    ("totalPrice", T.FloatType()),
    ("ozonStatus", T.StringType()),
    ("customerId", T.LongType()),
    ("postingNumber", T.StringType()),
    ("extracted_at", TS),
)

ORDER_POSITION_RAW = _schema(
    ("id", T.LongType()),
    ("goodId", T.LongType()),
    ("totalPrice", T.FloatType()),
    ("salePrice", T.FloatType()),
    ("marketPrice", T.FloatType()),
    ("orderId", T.LongType()),
    ("currencyCode", T.StringType()),
    ("count", T.IntegerType()),
    ("extracted_at", TS),
)

# The source lists orderId before count; staging stores count first.  Columns
# are always bound by name, never by position.
ORDER_RETURN_RAW = _schema(
    ("id", T.LongType()),
    ("goodId", T.LongType()),
    ("marketPrice", T.FloatType()),
    ("orderId", T.LongType()),
    ("count", T.IntegerType()),
    ("returnId", T.StringType()),
    ("extracted_at", TS),
)

FEED_RAW = _schema(
    ("response_id", T.LongType()),
    ("requested_date", TS),
    ("fetched_at", TS),
    ("http_status", T.IntegerType()),
    ("body", T.StringType()),
)

ORDER_TYPES = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("status", T.StringType()),
    ("src", T.StringType()),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "wb_order": WB_ORDER_RAW,
    "wb_order_position": ORDER_POSITION_RAW,
    "ozon_order": OZON_ORDER_RAW,
    "ozon_order_position": ORDER_POSITION_RAW,
    "ozon_order_return": ORDER_RETURN_RAW,
    "marking_feed": FEED_RAW,
    "position_feed": FEED_RAW,
    "order_types": ORDER_TYPES,
}

# ---- staging layer (one current row per source id)

STG_WB_ORDER = [
    "id", "orderNumber", "fromD", "toD", "totalPrice", "wbStatus",
    "wbOrderCustomerStatus", "customerId", "postingNumber", "updateDate",
]
STG_OZON_ORDER = [
    "id", "orderNumber", "fromD", "toD", "totalPrice", "ozonStatus",
    "customerId", "postingNumber", "updateDate",
]
STG_ORDER_POSITION = [
    "id", "goodId", "totalPrice", "salePrice", "marketPrice", "orderId",
    "currencyCode", "count", "updateDate",
]
STG_ORDER_RETURN = ["id", "goodId", "marketPrice", "count", "orderId", "returnId", "updateDate"]
# Return versions rank in the source's column order (orderId before count).
RETURN_RANK_ORDER = ["updateDate", "goodId", "marketPrice", "orderId", "count", "returnId"]
STG_MARKING = [
    "id", "weight", "typeName", "typeCode", "country", "season", "color",
    "createDate", "lastDate", "updateDate",
]
STG_POSITION = ["id", "goodId", "count", "totalPrice", "lastDate", "updateDate"]

# Columns a posting version must carry; a version missing one is quarantined.
ORDER_REQUIRED = ["orderNumber", "fromD", "totalPrice", "postingNumber"]

# ---- warehouse

FACT_COLUMNS = [
    "id", "orderNumber", "postingNumber", "orderDate", "endDate", "typeId",
    "customerId", "positionId", "price", "salePrice", "marketPrice", "count",
    "updateDate",
]
# Tie rule of the fact table: among rows sharing an id, the greatest in these
# columns, compared left to right with NULL lowest, is kept.
FACT_TIE_ORDER = FACT_COLUMNS[1:12]

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.DecimalType(20, 0), True),
    T.StructField("orderNumber", T.StringType(), True),
    T.StructField("postingNumber", T.StringType(), True),
    T.StructField("orderDate", TS, True),
    T.StructField("endDate", TS, True),
    T.StructField("typeId", T.LongType(), True),
    T.StructField("customerId", T.LongType(), True),
    T.StructField("positionId", T.LongType(), True),
    T.StructField("price", T.FloatType(), True),
    T.StructField("salePrice", T.FloatType(), True),
    T.StructField("marketPrice", T.FloatType(), True),
    T.StructField("count", T.IntegerType(), True),
    T.StructField("updateDate", TS, True),
])

# Facts with their status and product dimensions.
_FACT_TYPES = {f.name: f.dataType for f in FACT_SCHEMA.fields}
MART_SCHEMA = T.StructType([T.StructField(name, _FACT_TYPES.get(name, kind), True) for name, kind in [
    ("id", None), ("month", T.DateType()), ("orderDate", None), ("endDate", None), ("orderNumber", None), ("postingNumber", None),
    ("customerId", None), ("positionId", None), ("typeId", None), ("is_return", T.BooleanType()), ("status_name", T.StringType()),
    ("status_detail", T.StringType()), ("typeName", T.StringType()), ("typeCode", T.StringType()), ("country", T.StringType()),
    ("season", T.StringType()), ("color", T.StringType()), ("price", None), ("salePrice", None), ("marketPrice", None), ("count", None),
]])

# ---- stored table schemas

_TYPES: dict[str, T.DataType] = {
    "id": T.LongType(), "orderNumber": T.StringType(), "fromD": TS, "toD": TS,
    "totalPrice": T.FloatType(), "wbStatus": T.StringType(), "wbOrderCustomerStatus": T.StringType(),
    "ozonStatus": T.StringType(), "customerId": T.LongType(), "postingNumber": T.StringType(),
    "updateDate": TS, "goodId": T.LongType(), "salePrice": T.FloatType(), "marketPrice": T.FloatType(),
    "orderId": T.LongType(), "currencyCode": T.StringType(), "count": T.IntegerType(),
    "returnId": T.StringType(), "weight": T.FloatType(), "typeName": T.StringType(),
    "typeCode": T.StringType(), "country": T.StringType(), "season": T.StringType(),
    "color": T.StringType(), "createDate": TS, "lastDate": TS,
}


def table_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[c], True) for c in columns])


# Columns that the stored tables never hold a NULL in, and what fills a column that a write leaves out.
_ORDER_KEYS = ["id", "orderNumber", "fromD", "totalPrice", "postingNumber", "updateDate"]
_MARKING_KEYS = ["id", "typeName", "typeCode", "lastDate", "updateDate"]
_POSITION_KEYS = ["id", "count", "lastDate", "updateDate"]
REQUIRED: dict[str, list[str]] = {
    "stg.wb_order": _ORDER_KEYS,
    "stg.wb_order_position": ["id", "updateDate"],
    "stg.ozon_order": _ORDER_KEYS,
    "stg.ozon_order_position": ["id", "updateDate"],
    "stg.ozon_order_return": ["id", "updateDate"],
    "stg.marking": _MARKING_KEYS,
    "stg.position": _POSITION_KEYS,
    "dwh.type_order": ["id", "name"],
    "dwh.order": ["id", "orderNumber", "postingNumber", "orderDate", "price", "salePrice", "marketPrice", "count", "updateDate"],
    "dwh.marking": _MARKING_KEYS,
    "dwh.position": _POSITION_KEYS,
}
DEFAULTS: dict[str, dict[str, object]] = {
    "stg.marking": {"country": "-1", "season": "-1", "color": "-1"},
    "dwh.marking": {"country": "-1", "season": "-1", "color": "-1"},
    "dwh.order": {"typeId": -1, "customerId": -1, "positionId": -1},
}

ORDER_QUARANTINE = _schema(
    ("marketplace", T.StringType()), ("id", T.LongType()), ("extracted_at", TS), ("null_columns", T.StringType()),
)
FEED_BODY_QUARANTINE = _schema(
    ("feed", T.StringType()), ("response_id", T.LongType()), ("fetched_at", TS),
    ("http_status", T.IntegerType()), ("body", T.StringType()),
)
FEED_RECORD_QUARANTINE = _schema(
    ("feed", T.StringType()), ("response_id", T.LongType()), ("element", T.IntegerType()),
    ("record_id", T.LongType()), ("reason", T.StringType()),
)
