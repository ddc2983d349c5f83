"""A keyed, versioned table on plain Parquet files.

The warehouse's tables keep one current row per key, and a load never
deletes.  Plain Parquet has no ``MERGE``, and a table cannot be overwritten
while it is read, so each table is stored as immutable *segments*:

    <path>/segments/segment=<name>~<id>/[<partition>=<v>/]part-*.parquet
    <path>/compacted/<uuid>/[<partition>=<v>/]part-*.parquet
    <path>/_current/part-*.txt        pointer to the compacted base, if any

``upsert`` writes one segment and replaces none, also under a name used before,
so two loads with the same parameters both count.  ``read``
reduces all segments to the latest row per key, unless a single write or compaction that holds each key once has them all.  Because the reduction is an
idempotent maximum, reading extra or repeated segments gives the same rows;
compaction therefore only saves work and never changes results.

Every row read has a ``_version`` struct: the ranking tuple used by
the reduction.  Staging tables rank on raw source values (before NULL
filling), so the tuple is computed by the loader from the raw row; other
tables rank on their own columns.  A table without a ranking order keeps, per
key, the row that was written last.  Files hold the tuple only where it says more than
the row's own columns, so most rows are shuffled and written once, not twice.

A table holds its rows to its declaration on every write: a column that a
batch leaves out takes its default, and a row with a NULL in a required column is
not stored but listed among the table's rejected rows.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.conform import conform

VERSION = "_version"
ROW = "_row"  # hash of the whole source row that a stored row stands for
WRITE = "write"  # number of a write, in tables that keep the row written last
MISSING = "null_columns"
SEGMENT = "segment"
COMMIT = "~"  # between a segment's name and the id of one write
ONCE = "once-"  # begins the id of a write that holds each key once
CODEC = "zstd"  # about a quarter smaller than Parquet's default for these tables


def row_hash(df: DataFrame) -> Column:
    """Hash of all columns. The hash function passes over NULLs, so these are marked."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def _commit(segment: str, once: bool = False) -> str:
    """A new name for one write, so that a later load or rerun with the same name replaces nothing."""
    return f"{segment}{COMMIT}{ONCE if once else ''}{uuid.uuid4().hex[:12]}"


def _written_to(segments: DataFrame | None) -> list[str]:
    """The full names of the writes that left files in a table's segments."""
    files = segments.inputFiles() if segments else []
    return sorted({unquote(found[1]) for f in files if (found := re.search(f"/{SEGMENT}=([^/]+)/", f))})


def _each_key_once(names: Sequence[str]) -> bool:
    return len(names) == 1 and names[0].split(COMMIT)[-1].startswith(ONCE)


class KeyedTable:
    """One current row per ``key``, greatest ``_version`` wins.

    ``columns`` is the table's schema without the ranking column.  ``order``
    names the columns that rank versions when a batch brings no
    ``_version`` of its own.  ``partitions`` maps a directory column name to
    an expression over the table's columns (for example the month of a
    date); files are laid out by it so readers can prune them, and it is
    not part of the rows returned.  ``required`` columns never hold a NULL,
    and ``defaults`` fill columns that a batch leaves out.  Without ``order`` the
    row written last wins, whatever it holds; such a table takes one write at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: T.StructType,
        key: Sequence[str],
        order: Sequence[str],
        partitions: dict[str, Column] | None = None,
        required: Sequence[str] = (),
        defaults: Mapping[str, object] | None = None,
    ) -> None:
        self.spark = spark
        self.required = list(required)
        self.defaults = dict(defaults or {})
        self._written: list[str] = []
        self.path = path.rstrip("/")
        self.columns = columns
        self.key = list(key)
        self.order = list(order)
        self.partitions = dict(partitions or {})
        self.partition_by = list(self.partitions)
        self.rejected = AppendTable(spark, f"{self.path}/rejected", T.StructType(
            [f for f in columns.fields if f.name in key] + [T.StructField(MISSING, T.StringType())]))

    # ---- layout

    @property
    def _segments(self) -> str:
        return f"{self.path}/segments"

    @property
    def _pointer(self) -> str:
        return f"{self.path}/_current"

    def _rank(self, write: Column) -> Column:
        """The ranking tuple that a row's own columns give; ``write`` is the number of the write that brought it."""
        rest = [c for c in self.columns.fieldNames() if c not in self.key and c not in self.order]
        return F.struct(*(self.order or [write.cast("bigint").alias(WRITE)]), *rest)

    def _own_rank(self) -> Column:
        """``_rank`` of rows that already have a ranking column."""
        return self._rank(F.lit(0) if self.order else F.col(VERSION)[WRITE])

    def _slim(self, rows: DataFrame) -> DataFrame:
        """Rows as they are stored: without what the ranking column only repeats of their own columns."""
        if not self.order:
            return rows.withColumn(VERSION, F.struct(F.col(VERSION)[WRITE].alias(WRITE)))
        return rows.withColumn(VERSION, F.when(~F.col(VERSION).eqNullSafe(self._own_rank()), F.col(VERSION)))

    def _ranked(self, rows: DataFrame) -> DataFrame:
        """Stored rows with their whole ranking column."""
        return rows.withColumn(VERSION, F.coalesce(VERSION, self._own_rank()) if self.order else self._own_rank())

    def _next_write(self) -> int:
        if self.order:
            return 0
        last = self.versions().agg(F.max(F.col(VERSION)[WRITE])).first()[0]
        return (last or 0) + 1

    def version_type(self) -> T.StructType:
        """The declared type of the ranking column."""
        empty = self.spark.createDataFrame([], self.columns)
        return empty.select(self._rank(F.lit(0)).alias(VERSION)).schema[VERSION].dataType

    def _with_version(self, df: DataFrame, write: int = 0) -> DataFrame:
        # Held to the table's declared types, so segments written by
        # different loads read back under one schema.
        given = VERSION in df.columns
        rows = conform(df, self.columns, self.defaults, keep=[VERSION] if given else [])
        if not given:
            rows = rows.withColumn(VERSION, self._rank(F.lit(write)))
        else:
            brought, declared = df.schema[VERSION].dataType, self.version_type()
            same = [(f.name, f.dataType) for f in brought.fields] == [(f.name, f.dataType) for f in declared.fields]
            if not same:
                raise ValueError(f"{self.path}: ranking column {brought.simpleString()} "
                                 f"does not match the table's {declared.simpleString()}")
        for name, expr in self.partitions.items():
            rows = rows.withColumn(name, expr)
        return rows

    # ---- writes

    def upsert(self, batch: DataFrame, segment: str, *, cluster: bool = True, once: bool = False) -> bool:
        """Apply a batch and tell whether it brought any row.

        The batch is written in one pass, which also counts its rows. A batch without rows leaves an empty
        segment, which changes nothing. Only where a row lacks a required column is the batch read
        again, to list such rows in ``rejected``. ``cluster`` range-partitions
        a partitioned table's batch before writing, which moves every row once more; a batch that covers few
        partition values, or comes in large parts from a reduction, can skip it. ``once`` says that the batch holds each key once, as after a reduction
        by key; a table of one such write is read back as it is.
        """
        rows = self._with_version(batch, self._next_write())
        missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in self.required])
        whole, seen = missing == "", Observation()
        counted = rows.observe(seen, F.count_if(whole).alias("stored"), F.count_if(~whole).alias("rejected"))
        self._write(counted.where(whole), segment, cluster, once)
        if seen.get.get("rejected"):
            self.rejected.append(rows.where(~whole).select(*self.key, missing.alias(MISSING), row_hash(rows.drop(VERSION)).alias(ROW)), segment)
        return bool(seen.get.get("stored"))

    def _write(self, rows: DataFrame, segment: str, cluster: bool = True, once: bool = False) -> None:
        rows = self._slim(rows)
        if self.partition_by and cluster:
            # Contiguous (partition, key) ranges per task: few files per
            # partition value, keys clustered within them, and a large
            # partition value still spread over several tasks.
            n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            rows = rows.repartitionByRange(n, *self.partition_by, *self.key)
        writer = rows.write.mode("errorifexists").option("compression", CODEC)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        name = _commit(segment, once)
        writer.parquet(f"{self._segments}/{SEGMENT}={name}")
        self._written.append(f"{self._segments}/{SEGMENT}={name}")

    def compact(self, partitions: int | None = None, change: Callable[[DataFrame], DataFrame] | None = None,
                rest: Callable[[DataFrame], DataFrame | None] | None = None) -> str:
        """Rewrite the current rows to a new location, then switch readers.

        Files are range-partitioned by key and sorted by key within each
        file, so Parquet min/max statistics let key lookups and range scans
        skip files.  All versions of a key meet in that one shuffle, which also reduces them.  Superseded versions
        are dropped; old segments stay on disk for readers that started before the switch.

        ``change`` takes the current rows and returns those to store instead, one per key. They are written in the parts in
        which it returns them, not clustered by key. Where the table has an order, the ranking column it gets is NULL
        for rows whose own columns give it. ``rest`` takes the rows so stored and returns further ones with other keys,
        or None; readers see both at once. Readers then no longer see what was written before a change, not even by a segment's name.
        """
        segments = self.segment_names()
        target = f"{self.path}/compacted/{uuid.uuid4().hex}"
        if change:
            write, current = self._next_write(), self._reduced(with_version=True)
            self._write_base(self._with_version(change(self._slim(current) if self.order else current), write), target)
            more = rest(self._read_dir(target, []).select(*self.columns.fieldNames())) if rest else None
            if more is not None:
                self._write_base(self._with_version(more, write), target)
        else:
            by = [*([partitions] if partitions else []), *self.key]
            self._write_base(self._reduced(with_version=True, gather=lambda rows: rows.repartitionByRange(*by)), target)
        pointer = json.dumps({"base": target.removeprefix(f"{self.path}/"), "covered": segments,
                              "changed": self._changed() + (segments if change else [])})
        (
            self.spark.createDataFrame([(pointer,)], "value string")
            .coalesce(1)
            .write.mode("overwrite")
            .text(self._pointer)
        )
        return target

    def _write_base(self, rows: DataFrame, target: str) -> None:
        rows = self._slim(rows)
        for name, expr in self.partitions.items():
            rows = rows.withColumn(name, expr)
        writer = rows.sortWithinPartitions(*self.partition_by, *self.key).write.mode("append").option("compression", CODEC)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(target)

    def delete_replaced(self) -> None:
        """Delete what this object wrote and a changing compaction replaced; writes of others are left alone."""
        replaced = {f"{self._segments}/{SEGMENT}={name}" for name in self._changed()}
        for folder in [w for w in self._written if w in replaced]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.remove(folder)

    def _changed(self) -> list[str]:
        """Segments that a compaction replaced by other rows."""
        return (self._pointer_state() or {}).get("changed", [])

    # ---- reads

    @cached_property
    def _stored_schema(self) -> T.StructType:
        return self._slim(self._with_version(self.spark.createDataFrame([], self.columns))).schema

    def _read_dir(self, path: str, extra: Sequence[str]) -> DataFrame | None:
        fields = list(self._stored_schema.fields)
        if SEGMENT in extra:
            fields.append(T.StructField(SEGMENT, T.StringType(), True))
        try:
            return self._ranked(self.spark.read.schema(T.StructType(fields)).parquet(path))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def _pointer_state(self) -> dict | None:
        try:
            lines = self.spark.read.text(self._pointer).collect()
        except AnalysisException:
            return None
        return json.loads(lines[0].value) if lines else None

    def segment_names(self) -> list[str]:
        """One full name for each write so far."""
        seg = self._read_dir(self._segments, [SEGMENT])
        if seg is None:
            return []
        return sorted(r[0] for r in seg.select(SEGMENT).distinct().collect())

    def versions(self, within: Column | None = None) -> DataFrame:
        """All stored versions that the current rows are chosen from.

        ``within`` is a condition on the partition columns; other folders are not read.
        """
        parts = []
        within = F.lit(True) if within is None else within
        state = self._pointer_state()
        covered: list[str] = []
        if state:
            base = self._read_dir(f"{self.path}/{state['base']}", [])
            if base is not None:
                parts.append(base.where(within).drop(*self.partition_by))
                covered = state["covered"]
        seg = self._read_dir(self._segments, [SEGMENT])
        if seg is not None:
            if covered:
                seg = seg.where(~F.col(SEGMENT).isin(covered))
            parts.append(seg.where(within).drop(SEGMENT, *self.partition_by))
        if not parts:
            return self._ranked(self.spark.createDataFrame([], self._stored_schema)).drop(*self.partition_by)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _reduced(self, with_version: bool, gather: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The current rows; ``gather`` brings the versions of each key together before they are reduced."""
        state, seg = self._pointer_state(), self._read_dir(self._segments, [SEGMENT])
        covered = set(state["covered"]) if state else set()
        fresh = [n for n in _written_to(seg) if n not in covered]
        versions = self._ranked(gather(self._slim(self.versions()))) if gather else self.versions()
        return self._latest(versions, with_version, not fresh if state else _each_key_once(fresh))

    def _latest(self, rows: DataFrame, with_version: bool, once: bool = False) -> DataFrame:
        names = self.columns.fieldNames()
        if once:
            return rows.select(*names, *([VERSION] if with_version else []))
        # The ranking tuple has all other columns too, so a row's own are compared and moved only where they differ from it.
        own = F.when(~F.col(VERSION).eqNullSafe(self._own_rank()), self._own_rank())
        best = rows.groupBy(*self.key).agg(F.max(F.struct(VERSION, own.alias("own"))).alias("best")).select(
            *self.key, F.col(f"best.{VERSION}"), F.coalesce("best.own", f"best.{VERSION}").alias("row"))
        return best.select(*[c if c in self.key else F.col(f"row.{c}") for c in names], *([VERSION] if with_version else []))

    def read(self) -> DataFrame:
        """The current rows: one per key, the greatest version."""
        return self._reduced(with_version=False)

    def read_keys(self, keys: DataFrame, within: Column | None = None) -> DataFrame:
        """The current rows of the keys in ``keys``; the versions of all others are left out before the reduction.

        ``within`` names the partitions that hold these keys, as for ``versions``.
        """
        return self._latest(self.versions(within).join(keys, self.key, "left_semi"), with_version=False)

    def read_segment(self, segment: str) -> DataFrame:
        """The current rows of all batches written under one name."""
        return self._chosen(lambda name: name.split(COMMIT)[0] == segment)

    def read_until(self, segment: str) -> DataFrame:
        """The current rows as they stood after the writes whose names sort up to ``segment``.

        Loads name their writes by load time, so this gives the table as a load left it, also after later loads
        or a compaction.
        """
        return self._chosen(lambda name: name.split(COMMIT)[0] <= segment)

    def read_segments(self, names: Sequence[str]) -> DataFrame:
        """The current rows of single writes, by the full names that ``segment_names`` lists."""
        return self._chosen(set(names).__contains__)

    def _chosen(self, wanted: Callable[[str], bool]) -> DataFrame:
        seg = self._read_dir(self._segments, [SEGMENT])
        if seg is None:
            return self.spark.createDataFrame([], self.columns)
        changed = set(self._changed())
        names = [n for n in _written_to(seg) if wanted(n) and n not in changed]
        return self._latest(seg.where(F.col(SEGMENT).isin(names)), with_version=False, once=_each_key_once(names))

    def read_with_version(self) -> DataFrame:
        return self._reduced(with_version=True)


class AppendTable:
    """An append-only table of segments, used for quarantines and run logs.

    A segment can be written several times; rows that it already holds are
    read once, so a rerun of a load does not add its rows twice.  A batch with a
    ``_row`` column keeps rows apart that stand for different source rows, also
    where all stored columns are equal.  With ``once``, a row that several segments
    hold is read only under the first of them, as where a stream brings it again.
    """

    def __init__(self, spark: SparkSession, path: str, columns: T.StructType, once: bool = False) -> None:
        self.spark = spark
        self.once = once
        self.path = path.rstrip("/")
        self.columns = columns

    def append(self, batch: DataFrame, segment: str) -> None:
        row = F.col(ROW) if ROW in batch.columns else F.lit(None)
        batch.select(*self.columns.fieldNames(), row.cast("bigint").alias(ROW)).write.parquet(f"{self.path}/{SEGMENT}={_commit(segment)}")

    def read(self) -> DataFrame:
        fields = [*self.columns.fields, T.StructField(SEGMENT, T.StringType(), True)]
        try:
            rows = self.spark.read.schema(T.StructType([*fields, T.StructField(ROW, T.LongType(), True)])).parquet(self.path)
            rows = rows.withColumn(SEGMENT, F.substring_index(SEGMENT, COMMIT, 1))
            names = [*self.columns.fieldNames(), ROW]
            rows = rows.groupBy(*names).agg(F.min(SEGMENT).alias(SEGMENT)) if self.once else rows.distinct()
            return rows.select(*[f.name for f in fields])
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.spark.createDataFrame([], T.StructType(fields))
            raise
