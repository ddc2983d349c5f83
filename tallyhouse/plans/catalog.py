"""Catalogue feeds: landed responses of the marking and position endpoints.

A response body is text.  A body that is not valid JSON is quarantined
whole; a valid body that is not a JSON array (error objects, wrapped arrays,
scalars) carries no records.  Every array element is a record candidate:
fields are taken by key (any order, a missing key is NULL), and an element
that is not an object, lacks a required field or has a date that is not a
real time is quarantined with a reason.  The HTTP status is ignored: the
payload decides.

Parsing uses Spark's variant type, so each body is decoded once, inside the
JVM, by the task that reads it; scale comes from many responses being parsed
in parallel.  Per-response counts use array higher-order functions and need
no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.payloads import array_records, parse_strict, payload_kind, variant_field, variant_integral
from tallyhouse.functions.times import instant, parse_feed_time
from tallyhouse.operators.latest import latest_per_key

NOT_OBJECT = "not_object"
MISSING_REQUIRED = "missing_required"
BAD_DATE = "bad_date"


def _is_object(el: Column) -> Column:
    return F.coalesce(F.schema_of_variant(el).startswith("OBJECT"), F.lit(False))


@dataclass(frozen=True)
class FeedSpec:
    """How one endpoint's records are read and checked."""

    name: str
    columns: tuple[str, ...]

    def fields(self, el: Column) -> dict[str, Column]:
        raise NotImplementedError

    def missing_required(self, f: dict[str, Column]) -> Column:
        raise NotImplementedError

    def bad_date(self, f: dict[str, Column]) -> Column:
        raise NotImplementedError

    def reason(self, el: Column) -> Column:
        """Quarantine reason of an array element, the first that applies, else NULL."""
        f = self.fields(el)
        return (
            F.when(~_is_object(el), F.lit(NOT_OBJECT))
            .when(self.missing_required(f), F.lit(MISSING_REQUIRED))
            .when(self.bad_date(f), F.lit(BAD_DATE))
        )


class _Markings(FeedSpec):
    def fields(self, el: Column) -> dict[str, Column]:
        return {
            "id": variant_field(el, "id", "bigint"),
            "weight": variant_field(el, "weight", "float"),
            "typeName": variant_field(el, "typeName", "string"),
            "typeCode": variant_field(el, "typeCode", "string"),
            "country": F.coalesce(variant_field(el, "country", "string"), F.lit("-1")),
            "season": F.coalesce(variant_field(el, "season", "string"), F.lit("-1")),
            "color": F.coalesce(variant_field(el, "color", "string"), F.lit("-1")),
            "createDate": parse_feed_time(variant_field(el, "createdDate", "string")),
            "lastDate": parse_feed_time(variant_field(el, "updatedDate", "string")),
        }

    def missing_required(self, f: dict[str, Column]) -> Column:
        return f["typeName"].isNull() | f["typeCode"].isNull()

    def bad_date(self, f: dict[str, Column]) -> Column:
        return f["createDate"].isNull() | f["lastDate"].isNull()


class _Positions(FeedSpec):
    def fields(self, el: Column) -> dict[str, Column]:
        return {
            "id": variant_field(el, "id", "bigint"),
            "goodId": variant_field(el, "goodId", "bigint"),
            "count": variant_field(el, "count", "int"),
            "totalPrice": variant_field(el, "totalPrice", "float"),
            "lastDate": parse_feed_time(variant_field(el, "lastDate", "string")),
        }

    def missing_required(self, f: dict[str, Column]) -> Column:
        return f["id"].isNull() | f["count"].isNull()

    def bad_date(self, f: dict[str, Column]) -> Column:
        return f["lastDate"].isNull()


MARKINGS = _Markings("marking", tuple(S.STG_MARKING))
POSITIONS = _Positions("position", tuple(S.STG_POSITION))


# ---- responses and elements


def parsed_responses(feed: DataFrame) -> DataFrame:
    """Each response with the elements of an array body and its payload kind.

    JSON allows an object to repeat a key; the last value counts. Spark's parser has a session setting for that.
    """
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body, v = F.col("body"), F.col("_v")
    parsed = feed.select("response_id", "fetched_at", "http_status", "body", parse_strict(body).alias("_v"))
    return parsed.withColumn("_elements", array_records(body, v)).withColumn(
        "payload", F.when(F.col("_elements").isNotNull(), F.lit("array")).otherwise(payload_kind(body, v)))


def response_audit(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per response: payload kind, number of records and of rejected records."""
    r = parsed_responses(feed)
    arr = F.col("_elements")
    return r.select(
        F.lit(spec.name).alias("feed"),
        "response_id",
        "fetched_at",
        "http_status",
        "payload",
        F.coalesce(F.size(arr), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.size(F.filter(arr, lambda el: spec.reason(el).isNotNull())), F.lit(0))
        .cast("bigint")
        .alias("bad_records"),
    )


def array_elements(feed: DataFrame) -> DataFrame:
    """One row per element of a valid array body, with its 1-based position."""
    r = parsed_responses(feed).where(F.col("payload") == "array")
    return r.select(
        "response_id",
        "fetched_at",
        F.posexplode("_elements").alias("pos", "el"),
    ).withColumn("element", (F.col("pos") + 1).cast("int")).drop("pos")


def rejected_records(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Elements the staging rejects: feed, response_id, element, record_id, reason."""
    e = array_elements(feed).withColumn("reason", spec.reason(F.col("el")))
    return e.where(F.col("reason").isNotNull()).select(
        F.lit(spec.name).alias("feed"),
        "response_id",
        "element",
        variant_integral(F.col("el"), "id").alias("record_id"),
        "reason",
    )


def invalid_bodies(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Responses whose body is not valid JSON, quarantined whole."""
    return (
        parsed_responses(feed)
        .where(F.col("payload") == "invalid")
        .select(F.lit(spec.name).alias("feed"), "response_id", "fetched_at", "http_status", "body")
    )


def accepted_records(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every accepted record, cleaned, with its response's fetched_at as updateDate."""
    e = array_elements(feed)
    el = F.col("el")
    f = spec.fields(el)
    cols = [f[c].alias(c) if c != "updateDate" else F.col("fetched_at").alias("updateDate") for c in spec.columns]
    return e.where(spec.reason(el).isNull()).select(*cols)


def stage_records(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Staging rows: per id the record with the greatest fetched_at, then other columns."""
    return latest_per_key(accepted_records(feed, spec), ["id"], ["updateDate"]).select(*spec.columns)


def publish_dimension(staged: DataFrame, since: datetime, load_ts: datetime) -> DataFrame:
    """Staged records changed at or after ``since``, restamped with the load time."""
    return staged.where(F.col("lastDate") >= instant(since)).withColumn(
        "updateDate", instant(load_ts)
    )
