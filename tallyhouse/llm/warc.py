"""Write web pages to WARC archives and read archives in parallel byte ranges.

Every record is a gzip member of its own. A reading task takes a byte range, looks for the magic bytes of a gzip member,
and accepts a candidate only if it unpacks to a WARC header. From there it follows the members one by one. It owns
the records that start inside its range and reads the last of them past the end.

Pages with a null body have an empty payload; a null url leaves out the target header; null page ids stay null. Of
pages with equal payloads the smallest page id is stored; rows that repeat it are stored too. An empty table writes no
file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tallyhouse.llm.files import new_file, open_file

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES, CHUNK = 64 << 20, 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id``, ``sha`` and ``refers_to`` of the pages whose payload a page with a smaller id has."""
    html = F.coalesce("html", F.lit(""))
    keys = pages.where(F.octet_length(html) >= least_bytes).select(F.col("page_id").cast("long"), F.sha1(html).alias("sha"))
    firsts = keys.groupBy("sha").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(firsts, "sha").where("page_id is null or page_id > refers_to").where("refers_to is not null").distinct()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    def name(i: int | None) -> str:
        return f"<urn:page:{"" if i is None else i}>"

    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
            "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{digest}"}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": PROFILE}
    head["Content-Length"] = str(len(body))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as .warc.gz files; returns their ``path`` and ``length``."""
    spark = pages.sparkSession
    revisits(pages, least_bytes).write.parquet(f"{folder}/revisits")  # written, so that Spark knows whether it is small
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, size = None, None, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (x.as_py() for x in row)
                if file is None:
                    path, file = new_file(f"{folder}/archives", f"pages-{TaskContext.get().partitionId():06d}", ".warc.gz")
                packer = zlib.compressobj(4, wbits=31)
                data = packer.compress(_record(page_id, url, html.encode(), refers_to, date)) + packer.flush()
                file.write(data)
                size += len(data)
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "length": [size]})

    found = spark.read.parquet(f"{folder}/revisits").alias("r")
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).alias("p")
    same = F.col("p.page_id").eqNullSafe(F.col("r.page_id")) & (F.sha1("p.html") == F.col("r.sha"))
    rows = rows.join(found, same, "left").select("p.page_id", "url", "html", "refers_to")
    rows.mapInArrow(run, "path string, length long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


class _Range:
    """The gzip members of a file that start in a byte range."""

    def __init__(self, file, begin: int, end: int):
        self.file, self.end = file, end
        self.at, self.held = begin, b""  # held: bytes read from ``at`` on

    def _fill(self, size: int) -> bool:
        while len(self.held) < size:
            self.file.seek(self.at + len(self.held))
            more = self.file.read(CHUNK)
            if not more:
                return False
            self.held += more
        return True

    def _skip(self, size: int) -> None:
        self.at, self.held = self.at + size, self.held[size:]

    def _starts_record(self) -> bool:
        """Whether the bytes here unpack to the start of a WARC header."""
        self._fill(CHUNK)
        try:
            return zlib.decompressobj(31).decompress(self.held[:CHUNK], 5) == b"WARC/"
        except zlib.error:
            return False

    def _member(self) -> bytes:
        unpacker, parts = zlib.decompressobj(31), []
        while True:
            if not self.held and not self._fill(1):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(self.held))
            self._skip(len(self.held) - len(unpacker.unused_data))
            if unpacker.eof:
                return b"".join(parts)

    def records(self) -> Iterator[bytes]:
        while self.at < self.end and self._fill(len(MAGIC)):
            if self.held.startswith(MAGIC) and self._starts_record():
                yield self._member()
                continue
            found = self.held.find(MAGIC, 1)
            self._skip(found if found > 0 else max(1, len(self.held) - len(MAGIC) + 1))


def _parse(record: bytes) -> dict:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
    stored = fields["WARC-Type"] == "response"
    url = fields.get("WARC-Target-URI")
    return {"record_id": fields["WARC-Record-ID"].strip("<>"), "record_type": fields["WARC-Type"],
            "url": url and re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), url), "payload": payload if stored else None,
            "payload_bytes": len(payload) if stored or not size else int(size[1]),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if stored
            else fields.get("WARC-Payload-Digest", "").rpartition(":")[2],
            "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None}


RECORDS = ("record_id string, record_type string, url string, payload binary, payload_bytes long, payload_digest string, "
           "refers_to string")
RECORD_SCHEMA = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string())
                           for n in (c.split()[0] for c in RECORDS.split(", "))])


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The response and revisit records of ``files`` (path, length); a revisit has no payload of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open_file(part["path"]) as file:
                    rows, size = [], 0
                    for record in _Range(file, part["begin"], part["begin"] + range_bytes).records():
                        row = _parse(record)
                        if row["record_type"] not in ("response", "revisit"):
                            continue
                        rows.append(row)
                        size += len(record)
                        if size >= 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)

    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes)))
    ranges = files.select("path", starts.alias("begin"))
    # A fixed number of tasks: by their size, the rows that name the ranges would all go to one.
    return ranges.repartition(ranges.count() or 1, "path", "begin").mapInArrow(run, RECORDS)
