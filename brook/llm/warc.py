"""Web archives in the WARC format: writing captures, and putting the records
of each capture together again.

A capture has a request, a response and a metadata record.  The other two name
the response as the record they are concurrent to.  A payload that an earlier
record holds already is not stored twice: a revisit record refers to that one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brook.llm.rows import SLICE_BYTES
from brook.session import materialize, work_dir

#: Shorter payloads are stored each time.
LEAST_REVISIT = 1000
END = "\r\n"
#: Bytes of the captures in a file, about; a file is read by one task.
FILE_BYTES = 64 << 20


def _record(kind: Column, name: Column, url: Column, block: Column,
            *headers: tuple[str, Column]) -> Column:
    """One record; a header without a value is left out."""
    lines = [("WARC-Type", kind), ("WARC-Record-ID", name), ("WARC-Target-URI", url),
             ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             *headers, ("Content-Length", F.octet_length(block).cast("string"))]
    return F.concat(F.lit(f"WARC/1.0{END}"), *[F.coalesce(
        F.concat(F.lit(f"{key}: "), value, F.lit(END)), F.lit("")) for key, value in lines],
        F.lit(END), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   payload: str = "html") -> None:
    """Write the records of every page to compressed archives below `path`.

    Of equal payloads of at least 1000 bytes, the one with the largest key is
    stored.  A null payload is an empty one, a null URL is left out, and line
    breaks in a URL are dropped.  Every row is a capture of its own, also where rows
    share a key or have none.  Other columns are left out.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("page"),
                        F.col(key).alias("key"), F.sha1(body.cast("binary")).alias("digest"),
                        F.regexp_replace(F.col(url), r"[\r\n]", "").alias("url"), body.alias("body"))
    known = rows.select("page", "key", "digest", F.octet_length("body").alias("n"))
    size = known.agg(F.avg("n")).first()[0] or 0
    known = known.where(F.col("n") >= LEAST_REVISIT)
    stored = materialize(known.groupBy("digest").agg(
        F.max_by("page", "key").alias("original"), F.count("*").alias("n")).where("n > 1"))
    revisits = materialize(known.join(stored, "digest").select(
        "page", "digest", F.coalesce("original", F.lit("")).alias("original")).distinct())
    # Rows that share key and payload are numbered; the first of them is the one
    # that other records refer to.
    copy = F.row_number().over(Window.partitionBy("page", "digest").orderBy("url"))
    rows = rows.join(revisits, ["page", "digest"], "left").withColumn("copy", copy)
    name = lambda page, copy, kind: F.concat(
        F.lit("<urn:page:"), page, F.lit(":"), F.col("digest"), F.lit(":"), copy.cast("string"),
        F.lit(f":{kind}>"))
    page, copy = F.col("page"), F.col("copy")
    again = F.col("original").isNotNull() & ((page != F.col("original")) | (copy > 1))
    answer, address = name(page, copy, "response"), F.col("url")
    digest = F.concat(F.lit("sha1:"), F.sha1(F.col("body").cast("binary")))
    heads = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"
                           "Content-Length: "), F.octet_length("body").cast("string"),
                     F.lit(END + END))
    records = F.array(
        _record(F.lit("request"), name(page, copy, "request"), address, F.concat(
            F.lit("GET "), F.coalesce(address, F.lit("")), F.lit(f" HTTP/1.1{END}{END}")),
            ("WARC-Concurrent-To", answer)),
        _record(F.when(again, "revisit").otherwise("response"), answer, address,
                F.concat(heads, F.when(again, "").otherwise(F.col("body"))),
                ("WARC-Refers-To", F.when(again, name(F.col("original"), F.lit(1), "response"))),
                ("WARC-Payload-Digest", digest)),
        _record(F.lit("metadata"), name(page, copy, "metadata"), address,
                F.concat(F.lit("page: "), page, F.lit(END)),
                ("WARC-Concurrent-To", answer)))
    # The blank lines that end a record are the line separator of the text.
    (rows.select(F.explode(records)).write.option("lineSep", END + END)
     .option("maxRecordsPerFile", 3 * (1 + int(FILE_BYTES / (size + 1000)))).text(path, compression="gzip"))


def parse(file: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, each read by its stated length."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = file.read(int(headers["content-length"]))
        kind, length, payload = headers["warc-type"], len(block), block
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if kind in ("response", "revisit"):
            heads, _, payload = block.partition(b"\r\n\r\n")
            length = len(payload)
        if kind == "revisit":  # the payload itself lies elsewhere
            length = next(int(x.partition(b":")[2]) for x in heads.split(b"\r\n")
                          if x.lower().startswith(b"content-length:"))
            if len(digest) == 32:
                digest = base64.b32decode(digest.upper()).hex()
        else:
            digest = hashlib.sha1(payload).hexdigest()
        yield {"record_id": headers["warc-record-id"], "record_type": kind,
               "concurrent_to": headers.get("warc-concurrent-to"),
               "refers_to": headers.get("warc-refers-to"),
               "url": headers.get("warc-target-uri"), "payload_bytes": length,
               "payload_digest": digest, "payload": payload}


SCHEMA = pa.schema([(name, pa.int64() if name == "payload_bytes" else pa.binary()
                     if name == "payload" else pa.string()) for name in (
    "record_id", "record_type", "concurrent_to", "refers_to", "url", "payload_bytes",
    "payload_digest", "payload")])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives below `path`.  An archive is
    unpacked piece by piece; a record must fit into memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                ready, size = [], 0
                for record in parse(gzip.open(io.BytesIO(content.as_buffer()))):
                    ready.append(record)
                    size += len(record["payload"]) + 500
                    if size > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(ready, SCHEMA)
                        ready, size = [], 0
                yield pa.RecordBatch.from_pylist(ready, SCHEMA)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
            .select("content").mapInArrow(run, (
                "record_id string, record_type string, concurrent_to string, refers_to string, "
                "url string, payload_bytes long, payload_digest string, payload binary")))


def captures(records: DataFrame) -> DataFrame:
    """One row for each capture: its id, the `response`, `request` and
    `metadata` records as structs without their payload, and the `payload`.
    A record that is missing is null; of repeated ones any is taken."""
    about = F.struct("record_id", "record_type", "refers_to", "url", "payload_bytes",
                     "payload_digest")
    one = lambda value, *kinds: F.any_value(
        F.when(F.col("record_type").isin(*kinds), value), F.lit(True))
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        one(about, "response", "revisit").alias("response"),
        one(about, "request").alias("request"), one(about, "metadata").alias("metadata"),
        one(F.col("payload"), "response").alias("payload"))


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Every page written to archives and found again in them."""
    path = f"{work_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+):", 1).try_cast("long")
    response = F.col("response")
    return captures(read_records(spark, path)).select(
        page("capture").alias("page_id"), response["payload_bytes"].alias("payload_bytes"),
        response["payload_digest"].alias("payload_digest"),
        response["record_type"].alias("record_type"),
        page(response["refers_to"]).alias("refers_to"))
