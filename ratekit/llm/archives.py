"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of its header
lines; each record is a header line, as many bytes as it declares, and a line
feed. The converter splits HTTP headers from payloads, gives every record an
identifier, timestamp, type and digest, and stores payloads that repeat once:
one record of each group is the response, the others revisit it.

Archives are read file by file, so a task holds one file (and what fits beside
it in a split). ``write_warc`` starts a new file every RECORDS_PER_FILE records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 2000
# Header fields of both ARC versions, in order.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
ARC_SCHEMA = (
    "record_id string, arc_version string, url string, ip string, date string, "
    "http_header string, payload binary, payload_bytes long, payload_digest string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, url string, date string, refers_to string, "
    "http_header string, payload binary, payload_bytes long, payload_digest string"
)
_ROWS = 500


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# A revisit has no payload to measure, so every record tells the size of its own.
PAYLOAD_BYTES = "X-Payload-Length"


def _split_http(block: bytes) -> tuple[str, bytes]:
    """HTTP header without its blank line, and payload. A block without one is all payload."""
    header, blank, payload = block.partition(b"\r\n\r\n")
    if blank and header.startswith(b"HTTP/"):
        return header.decode("utf-8", "replace"), payload
    return "", block


def arc_records(content: bytes, file: str) -> Iterator[tuple]:
    """Records of one ARC file, in order; its version block is not one of them."""
    at, version = 0, "1"
    while at < len(content):
        end = content.index(b"\n", at)
        line = content[at:end].decode("utf-8", "replace")
        if not line.strip():  # line feed between records
            at = end + 1
            continue
        # A URL may hold spaces; the other fields may not.
        fields = line.rsplit(" ", len(ARC_FIELDS["1" if line.startswith("filedesc:") else version]) - 1)
        block = content[end + 1 : end + 1 + int(fields[-1])]
        if line.startswith("filedesc:"):
            version = block.split(b" ", 1)[0].decode()
        else:
            header, payload = _split_http(block)
            named = dict(zip(ARC_FIELDS[version], fields))
            key = f"{file}#{at}#{named['url']}#{named['date']}"
            yield (
                uuid.uuid5(uuid.NAMESPACE_URL, key).urn,
                version,
                *(named[k] for k in ("url", "ip", "date")),
                header,
                payload,
                len(payload),
                digest(payload),
            )
        at = end + 1 + int(fields[-1])


def warc_records(content: bytes, file: str) -> Iterator[tuple]:
    """Records of one WARC file. A revisit has the size and digest of the payload it repeats, null if not given."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = (l.partition(":") for l in content[at:end].decode("utf-8", "replace").split("\r\n")[1:])
        fields = {name.lower(): value.strip() for name, _, value in lines}
        length = int(fields["content-length"])
        header, payload = _split_http(content[end + 4 : end + 4 + length])
        size, sha1 = len(payload), digest(payload)
        if fields["warc-type"] == "revisit":
            size, sha1 = fields.get(PAYLOAD_BYTES.lower()), fields.get("warc-payload-digest")
            size, sha1 = size and int(size), sha1 and sha1.removeprefix("sha1:")
        yield (
            fields["warc-record-id"].strip("<>"),
            fields["warc-type"],
            fields.get("warc-target-uri"),
            fields["warc-date"],
            fields.get("warc-refers-to", "").strip("<>") or None,
            header,
            payload,
            size,
            sha1,
        )
        at = end + 4 + length + 4


def _read(spark: SparkSession, path: str, parse: Callable, schema: str, payloads: bool) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                content = bytes(content)
                if content[:2] == b"\x1f\x8b":
                    content = gzip.decompress(content)
                rows = []
                for row in parse(content, file.rpartition("/")[2]):
                    rows.append(row if payloads else (*row[:-3], None, *row[-2:]))
                    if len(rows) == _ROWS:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(records, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the ARC files in a folder, gzipped or not; see ARC_SCHEMA."""
    return _read(spark, path, arc_records, ARC_SCHEMA, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files in a folder, gzipped or not; see WARC_SCHEMA."""
    return _read(spark, path, warc_records, WARC_SCHEMA, payloads)


def originals(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """Of each payload of ``least_bytes`` or more that repeats, the record last in ``order``.

    Ties go to the greater record_id; a null order comes first.
    """
    last = F.max(F.struct(order.alias("rank"), "record_id", "url", "date"))
    return (
        records.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(last.alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select("payload_digest", "original.record_id", "original.url", "original.date")
        .toDF("payload_digest", "original_id", "original_url", "original_date")
    )


def write_warc(records: DataFrame, repeated: DataFrame, path: str) -> None:
    """Write ARC ``records`` as gzipped WARC files; those in ``repeated`` but not its originals revisit."""
    joined = records.join(repeated, "payload_digest", "left")
    revisit = F.coalesce(F.col("original_id") != F.col("record_id"), F.lit(False))
    iso = lambda c: F.regexp_replace(c, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    header = F.when(F.col("http_header") != "", F.concat("http_header", F.lit("\r\n\r\n"))).otherwise("")
    block = F.concat(header.cast("binary"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    field = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    is_http = F.col("http_header") != ""
    lines = F.concat(
        F.lit("WARC/1.0"),
        field("WARC-Type", F.when(revisit, "revisit").when(is_http, "response").otherwise("resource")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        field("WARC-Date", iso("date")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field(PAYLOAD_BYTES, F.col("payload_bytes").cast("string")),
        F.when(
            revisit,
            F.concat(
                field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
                field("WARC-Refers-To", F.concat(F.lit("<"), "original_id", F.lit(">"))),
                field("WARC-Refers-To-Target-URI", F.col("original_url")),
                field("WARC-Refers-To-Date", iso("original_date")),
            ),
        ).otherwise(""),
        field("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise("application/octet-stream")),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n\r\n"),
    )
    # The text writer puts bytes as they are; its separator is the two line ends that close a record.
    (
        joined.withColumn("block", block)
        .select(F.concat(lines.cast("binary"), "block").cast("string").alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None, least_bytes: int = 0) -> None:
    """Convert a folder of ARC files to WARC files in ``warc_path``.

    Of equal payloads the last capture is kept, or the record last in ``order``, an
    expression over the columns of ARC_SCHEMA without the payload. An empty
    payload is a payload like any other.
    """
    light = read_arc(spark, arc_path, payloads=False)
    repeated = originals(light, order if order is not None else F.col("date"), least_bytes)
    write_warc(read_arc(spark, arc_path), repeated, warc_path)
