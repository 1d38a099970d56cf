"""Writing web pages to WARC archives without repeated payloads, and reading them back.

Pages with the same payload are stored once. The others become revisit records, which have the
headers only and refer to the record with the payload. Which page is which is decided on small
header rows, grouped by payload digest; the payloads themselves are moved once.

Archives are written by Spark's text writer: a record is one string, and the record separator of
the format is the writer's line separator. So files appear whole or not at all, also when an
executor is lost.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.session import fresh_path
from tessera.sources.tables import read_table

MIN_REVISIT_BYTES = 1000
RECORDS_PER_FILE = 2000
FILE_BYTES = 64 << 20  # of payloads; a task holds a whole archive, in several copies, so larger pages go to archives of fewer records
RECORD_END = "\r\n\r\n"
LINE_END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
READ_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def payload_headers(pages: DataFrame, id_col: str, url_col: str, payload_col: str) -> DataFrame:
    """Header row of every page: ``page_id``, ``url``, ``payload_bytes`` and ``payload_digest`` (SHA-1)."""
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"))


def find_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages that repeat the payload of another: ``page_id``, ``refers_to``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest id is the
    original.
    """
    large = headers.where(F.col("payload_bytes") >= min_bytes)
    originals = stored(large.groupBy("payload_digest", "payload_bytes").agg(
        F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "originals")
    return large.join(originals, ["payload_digest", "payload_bytes"]).where("page_id != refers_to").select("page_id", "refers_to")


def record_text(written: str) -> Column:
    """The WARC record of a page as text, without the separator after it."""
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit(RECORD_END))
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <"), F.coalesce(F.concat(F.lit(RECORD_ID), "page_id"), F.concat(F.lit("urn:uuid:"), F.uuid())), F.lit(">")),
        F.lit(f"WARC-Date: {written}"),
        F.when(url != "", F.concat(F.lit("WARC-Target-URI: "), url)),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("refers_to"), F.lit(">")),
        F.when(revisit, f"WARC-Profile: {PROFILE}"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(body)),
    ]
    return F.concat(F.concat_ws(LINE_END, *lines), F.lit(RECORD_END), body)


def write_archives(pages: DataFrame, target: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = MIN_REVISIT_BYTES, written: datetime | None = None) -> None:
    """Write a record for every row of ``pages`` to archives in the new folder ``target``.

    Payloads are written in UTF-8; null counts as empty. Pages below ``min_bytes`` always keep
    their payload. An archive has at most ``FILE_BYTES`` of payloads or a single record. Ids are
    expected to be unique; a repeated row writes its record again. A page without an id keeps its payload, gets a
    record id of its own, and is read back without an id. ``written`` is the date in the
    records (default: now).
    """
    date = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    headers = stored(payload_headers(pages, id_col, url_col, payload_col), "page-headers")
    revisits = stored(find_revisits(headers, min_bytes), "revisits").withColumnRenamed("page_id", "revisit_id").distinct()
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    full = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1(F.col("payload").cast("binary")).alias("payload_digest"))
    largest = headers.agg(F.max("payload_bytes")).first()[0] or 0
    per_file, above, mode = RECORDS_PER_FILE, -1, "errorifexists"
    while above < largest:
        most = FILE_BYTES // per_file if per_file > 1 else max(largest, FILE_BYTES)
        sized = full.where((F.col("payload_bytes") > above) & (F.col("payload_bytes") <= most))
        records = sized.join(revisits, F.col("page_id") == F.col("revisit_id"), "left").select(record_text(date).alias("value"))
        records.write.mode(mode).option("lineSep", RECORD_END).option("maxRecordsPerFile", per_file).text(target)
        per_file, above, mode = max(1, per_file // 8), most, "append"


def parse_fields(lines: list[bytes]) -> dict[str, str]:
    fields = (line.decode("utf-8").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def read_head(archive: io.BytesIO) -> list[bytes]:
    """Lines up to the next empty one."""
    lines = []
    while line := archive.readline().rstrip(b"\r\n"):
        lines.append(line)
    return lines


def parse_archive(archive: io.BytesIO) -> Iterator[dict]:
    """Records of one archive, found by their stated lengths; the payload of a revisit is None."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record where one should start: {version[:40]!r}")
        fields = parse_fields(read_head(archive))
        block = io.BytesIO(archive.read(int(fields["content-length"])))
        archive.read(len(RECORD_END))
        read_head(block)
        page = re.compile(f"<{RECORD_ID}(-?[0-9]+)>")
        page_id, refers_to = (page.fullmatch(fields.get(name, "")) for name in ("warc-record-id", "warc-refers-to"))
        yield {
            "page_id": int(page_id[1]) if page_id else None, "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"], "refers_to": int(refers_to[1]) if refers_to else None,
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
            "payload": None if fields["warc-type"] == "revisit" else block.read(),
        }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload`` (null for revisits)."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                records, size = [], 0
                for record in parse_archive(io.BytesIO(content.as_buffer())):
                    records.append(record)
                    size += len(record["payload"] or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, size = [], 0
                yield pa.RecordBatch.from_pylist(records, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder)
    return files.select("content").mapInArrow(parse, READ_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Header rows of ``records`` with ``payload_bytes``; a revisit has the size and digest of the
    payload that it refers to. Digests of responses are computed from the payloads read."""
    heads = stored(records.select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest")), "read-headers")
    wanted = heads.where("record_type = 'revisit'").select(F.col("refers_to").alias("original_id")).distinct()
    originals = stored(heads.where("record_type = 'response'").join(wanted, F.col("page_id") == F.col("original_id"))
                       .groupBy("original_id").agg(F.max("own_bytes").alias("original_bytes")), "resolved")
    return heads.join(originals, F.col("refers_to") == F.col("original_id"), "left").select(
        "page_id", F.coalesce("own_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def page_archives(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Archive all pages in ``target`` (default: a new folder in the work folder) and list the
    records read back from there."""
    target = target or fresh_path(spark, "archives")
    write_archives(read_table(spark, root, "pages"), target)
    return resolve_revisits(read_archives(spark, target))
