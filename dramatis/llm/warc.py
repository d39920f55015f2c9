"""Web archives in which each payload is stored once.

A page whose payload equals that of an earlier page is written as a *revisit* record: headers
that name the original response, and no payload. Only headers (id, payload digest and size) are
shuffled to find originals; payloads move once, to their archive.

Archives are gzipped WARC 1.1 files; each file is one gzip stream, so tools that seek to single
records need them unpacked. Spark's text writer produces them: a record is one line whose
separator is the two line breaks that end a WARC record, so a failed task leaves no partial file
behind. Readers go by ``Content-Length``, so payloads may hold anything.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dramatis.functions.joins import spread_join

# Payloads below this size are stored each time: a revisit record would save nothing.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
# Rough size of what the reader hands on at a time.
BATCH_BYTES = 16_000_000
BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(headers: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to`` to ``(page_id, payload_digest, payload_bytes)`` headers.

    Of the pages with one digest the smallest id is the original; ``refers_to`` is that id for
    all others and NULL for originals and small payloads. Headers are counted per digest first;
    then those of repeated digests are joined to their original, a hot digest over many tasks.
    """
    originals = (headers.filter(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                 .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
                 .filter("n > 1").select("payload_digest", "original"))
    found = spread_join(headers, originals, ["payload_digest"], ["page_id"], "left")
    return (found.withColumn("refers_to", F.when(F.col("original") != F.col("page_id"),
                                                 F.col("original")))
            .drop("original"))


def _record_id(run: str, page_id) -> F.Column:
    # The digest tells different pages with one id apart; a revisit shares it with its original.
    digits = F.md5(F.concat_ws(":", F.lit(run), F.col("payload_digest"), page_id.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        digits, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-8$3-8$4-$5"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = MIN_REVISIT_BYTES,
                   records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write one record per page to new archives in the folder ``path``.

    Every record gets fresh headers (its own id, date, digest and lengths). A NULL payload is an
    empty one; a NULL address becomes ``about:blank``, and line breaks in an address are dropped.
    Repeated rows each get a record; one that repeats the original in id too is a response like
    it. No pages give no records.
    """
    run = uuid.uuid4().hex
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    records = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                           payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    headers = records.select("page_id", "payload_digest",
                             F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    revisits = (resolve_revisits(headers, min_bytes).filter(F.col("refers_to").isNotNull())
                .select("page_id", "payload_digest", "refers_to").distinct())
    is_revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(name + ": "), value)
    http = F.concat_ws(BREAK, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                       line("Content-Length", F.octet_length("payload").cast("string")), F.lit(BREAK))
    block = F.concat(http, F.when(is_revisit, F.lit("")).otherwise(F.col("payload")))
    # concat_ws leaves out NULL lines, so only revisits carry the lines about their original.
    record = F.concat_ws(
        BREAK, F.lit("WARC/1.1"),
        line("WARC-Type", F.when(is_revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", _record_id(run, F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                        "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit("about:blank"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(is_revisit, F.lit("WARC-Profile: " + PROFILE)),
        F.when(is_revisit, line("WARC-Refers-To", _record_id(run, F.col("refers_to")))),
        line("X-Page-ID", F.col("page_id").cast("string")),
        line("X-Refers-To-Page-ID", F.col("refers_to").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit(""), F.col("block"))
    (records.join(revisits, ["page_id", "payload_digest"], "left").withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", records_per_file)
     .text(path, compression="gzip"))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of one archive, gzipped or not: WARC header fields and the block.

    The archive is unpacked as it is read, so one record at a time is held unpacked.
    """
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"no record where {first[:40]!r} stands")
        lines = iter(lambda: stream.readline().decode("utf-8").removesuffix(BREAK), "")
        fields = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]))
        if len(block) < int(fields["Content-Length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
        yield fields, block


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row per record in the archives under ``path``.

    Columns: ``page_id, url, record_type, payload_digest, payload_bytes, refers_to`` and, on
    request, ``payload`` (NULL for revisits; :func:`restore_payloads` fills it in). The digest of
    every stored payload is taken anew and must agree with its header.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: int(text) if text else None
        table = lambda rows: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for fields, block in parse_records(archive.as_buffer().to_pybytes()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    http = dict(line.split(": ", 1) for line in head.decode().split(BREAK)[1:])
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].split(":")[1]
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
                    stored = payload.decode() if with_payload and kind == "response" else None
                    rows.append((number(fields.get("X-Page-ID")), fields["WARC-Target-URI"], kind, digest,
                                 int(http["Content-Length"]), number(fields.get("X-Refers-To-Page-ID")), stored))
                    held += len(stored or "") + 500
                    if held > BATCH_BYTES:
                        yield table(rows)
                        rows, held = [], 0
                if rows:
                    yield table(rows)

    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    records = (spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "page_id bigint, url string, record_type string, payload_digest string, "
             "payload_bytes bigint, refers_to bigint, payload string"))
    return records if with_payload else records.drop("payload")


def restore_payloads(records: DataFrame) -> DataFrame:
    """Give every revisit the payload of the response it refers to."""
    originals = (records.join(records.select(F.col("refers_to").alias("page_id")).distinct(), "page_id")
                 .select(F.col("page_id").alias("refers_to"), F.col("payload").alias("stored")))
    return (spread_join(records, originals, ["refers_to"], ["page_id"], "left")
            .withColumn("payload", F.coalesce("payload", "stored")).select(*records.columns))
