"""Conversion of legacy ARC web archives to WARC, with repeated payloads stored once.

An ARC file names its version in its first record. The version decides which fields
a record's header line has; the last one is the length of what follows. Each record
becomes a WARC record with an identifier that follows from its place and content,
its time in ISO form, a type, and a SHA-256 digest of its payload.

Of records with equal payloads, the one with the smallest crawl number is a response,
and the others are revisits that refer to it and hold HTTP headers only. Short
payloads are always stored. The crawl number is an HTTP header that the crawler set;
records without one come last.

Archives are written by Spark's text writer, one record per row, so that they can go
to any file system and a lost task is written again. No file has more than a set number
of records, and a task reads a file at a time. Broken records end an archive's
reading with an error that names the place.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line, by version of the archive.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}

#: Payloads of fewer bytes are stored again each time.
LEAST_REVISIT_BYTES = 100

FILE_RECORDS = 1_000
CRAWL_NUMBER = "X-Crawl-Number"

ARC_RECORD = "archive string, position long, url string, ip string, date string, content_type string, http string, number long, payload binary"
WARC_RECORD = "record_id string, type string, date string, url string, refers_to string, number long, payload_bytes long, payload_digest string"


def split_http(block: bytes) -> tuple[str | None, bytes]:
    """HTTP status line and headers, if there are any, and the payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("latin-1"), payload


def header(http: str | None, name: str) -> str | None:
    for line in (http or "").split("\r\n")[1:]:
        key, _, value = line.partition(":")
        if key.strip().lower() == name.lower():
            return value.strip()
    return None


def number_of(http: str | None) -> int | None:
    value = header(http, CRAWL_NUMBER)
    return int(value) if value else None


def parse_arc(name: str, content: bytes) -> Iterator[dict]:
    """The records of an ARC file, its description first."""
    fields, at = ARC_FIELDS["1"], 0  # the description has the fields of version 1 in all versions
    while at < len(content):
        if content[at : at + 1] == b"\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        values = content[at:end].decode("utf-8", "replace").rsplit(" ", len(fields) - 1) if end > 0 else []
        if len(values) != len(fields) or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(content):
            raise ValueError(f"{name}: no record at byte {at}")
        found = dict(zip(fields, values))
        block = content[end + 1 : end + 1 + int(found["length"])]
        http, payload = split_http(block)
        yield {"archive": name, "position": at, "http": http, "number": number_of(http), "payload": payload} | {k: found[k] for k in ("url", "ip", "date", "content_type")}
        if found["url"].startswith("filedesc:"):
            fields = ARC_FIELDS[block.split(b" ", 1)[0].decode()]
        at = end + 1 + int(found["length"])


def arc_records(archives: DataFrame) -> DataFrame:
    """The records of ARC files, given as rows of ``name, content``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in ARC_RECORD.split(", ")]
        types = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
        for batch in batches:
            for name, content in zip(batch.column("name"), batch.column("content")):
                rows = list(parse_arc(name.as_py(), content.as_py()))
                yield pa.record_batch([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names=names)

    return archives.select("name", "content").mapInArrow(run, ARC_RECORD)


def _lines(**fields: Column) -> Column:
    """WARC header lines; a field without a value is left out."""
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(k.replace("_", "-") + ": "), v) for k, v in fields.items()), F.lit("\r\n"))


def to_warc(records: DataFrame) -> DataFrame:
    """WARC records, each in a column ``value``, of the records of ARC files."""
    digest = F.sha2("payload", 256)
    place = F.sha2(F.concat_ws(" ", "archive", "position", "url", "date", digest), 256)
    identifier = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(place, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$", "$1-$2-5$3-8$4-$5"), F.lit(">"))
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    order = F.struct(F.col("number").isNull(), "number", "record_id", "date", "url")
    found = records.select("*", digest.alias("digest"), F.octet_length("payload").alias("n_bytes"), identifier.alias("record_id")).withColumn("date", date)
    once = (F.col("n_bytes") >= LEAST_REVISIT_BYTES) & F.col("http").isNotNull()
    first = found.filter(once).groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n")).filter("n > 1").select(F.col("digest").alias("repeated"), "first")
    joined = found.join(first, once & (F.col("digest") == F.col("repeated")), "left")
    revisits = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    about = F.col("url").startswith("filedesc:")
    kind = F.when(about, "warcinfo").when(revisits, "revisit").when(F.col("http").isNotNull(), "response").otherwise("resource")
    head = F.coalesce(F.concat("http", F.lit("\r\n\r\n")), F.lit("")).cast("binary")
    block = F.when(revisits, head).otherwise(F.concat(head, F.col("payload")))
    lines = _lines(
        WARC_Type=kind,
        WARC_Record_ID=F.col("record_id"),
        WARC_Date=F.col("date"),
        WARC_Target_URI=F.when(~about, F.col("url")),
        WARC_IP_Address=F.when(~about, F.col("ip")),
        WARC_Payload_Digest=F.when(~about, F.concat(F.lit("sha256:"), "digest")),
        WARC_Profile=F.when(revisits, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        WARC_Refers_To=F.when(revisits, F.col("first.record_id")),
        WARC_Refers_To_Date=F.when(revisits, F.col("first.date")),
        WARC_Refers_To_Target_URI=F.when(revisits, F.col("first.url")),
        Content_Type=F.when(F.col("http").isNotNull(), F.lit("application/http; msgtype=response")).otherwise(F.col("content_type")),
        Content_Length=F.octet_length(block).cast("string"),
    )
    # the text writer passes on the bytes of a string as they are
    return joined.select(F.concat(lines.cast("binary"), block).cast("string").alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the archives of a folder, compressed, in place of those that it has."""
    records.write.mode("overwrite").option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def parse_warc(name: str, content: bytes) -> Iterator[tuple]:
    """What the records of a WARC file say, with the payload's size and digest taken anew where it is stored."""
    at = 0
    while at < len(content):
        end = content.find(b"\r\n\r\n", at)
        if end < 0 or not content.startswith(b"WARC/1.", at):
            raise ValueError(f"{name}: no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in content[at:end].decode("utf-8", "replace").split("\r\n")[1:])
        stop = end + 4 + int(fields["Content-Length"])
        http, payload = split_http(content[end + 4 : stop])
        if fields["WARC-Type"] == "revisit":
            size, digest = int(header(http, "Content-Length") or 0), fields["WARC-Payload-Digest"].removeprefix("sha256:")
        else:
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        yield fields["WARC-Record-ID"], fields["WARC-Type"], fields["WARC-Date"], fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To"), number_of(http), size, digest
        at = stop + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of a folder of compressed WARC files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in WARC_RECORD.split(", "))])
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows = list(parse_warc(name.as_py(), gzip.decompress(content.as_py())))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, WARC_RECORD)


def convert_archives(archives: DataFrame, path: str) -> DataFrame:
    """Write ARC files, given as ``name, content``, as WARC to ``path``, and list the page records found there."""
    write_warc(to_warc(arc_records(archives)), path)
    found = read_warc(archives.sparkSession, path).filter("type in ('response', 'revisit')")
    first = found.filter("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("number").alias("first_number"))
    return found.join(first, "refers_to", "left").select("number", "url", "date", "type", "payload_bytes", "payload_digest", "first_number")
