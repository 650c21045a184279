"""Web archives (WARC 1.1) written from a table of pages and read back, in segments of bounded size.

A payload longer than a segment becomes several rows of record identifier and segment number, written as the format's
own ``continuation`` records, so no step after the scan holds a long payload whole.  Equal payloads are stored once:
the page with the smallest id is the ``response``, the others are ``revisit`` records that refer to it.

The archives are written and read by Spark's text source with the record border as line separator, so they may lie in
any store that Spark reaches.  The border holds the random id of the writing run; no payload can hold it by chance.
"""

from __future__ import annotations

import base64
import hashlib
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir, table_path

SEGMENT_BYTES = 64 << 10

_END = "\r\n\r\n"
_HEX_BASE32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _first_lines(run: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{run}>\r\n"


def base32_sha1(payload: str | Column) -> Column:
    """The SHA-1 of a text or binary column in base32, upper case: 40 bits become 8 characters, four times."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _HEX_BASE32, _BASE32)


def _record_id(run: str, page_id: Column, digest: Column) -> Column:
    own = F.coalesce(page_id.cast("string"), F.concat(F.lit("none-"), digest))
    return F.concat(F.lit(f"<urn:x-page:{run}:"), own, F.lit(">"))


def write(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> str:
    """Write a record for every row of ``page_id``, ``url`` and ``html`` under ``path``; returns the run's id.

    A null ``html`` is an empty payload.  Rows that repeat a page with its payload are all responses, and a page
    without an id is one only if no page with an id has the payload.
    """
    run, date = str(uuid.uuid4()), time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    rows = rows.join(firsts, "digest").withColumn("revisit", ~F.col("page_id").eqNullSafe(F.col("first_id")))

    size = F.octet_length("html")
    last = F.when(F.col("revisit"), 0).otherwise(F.floor((F.greatest(size, F.lit(1)) - 1) / segment_bytes)).cast("int")
    chunk = F.when(F.col("revisit"), F.lit(b"")).otherwise(F.substring(F.col("html").cast("binary"), F.col("segment") * segment_bytes + 1, F.lit(segment_bytes)))
    segments = rows.select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("segment")).withColumn("chunk", chunk)

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    def only(condition: Column, *lines: Column) -> Column:
        return F.when(condition, F.concat(*lines)).otherwise("")

    begins, several = F.col("segment") == 0, F.col("last") > 0
    record = _record_id(run, F.col("page_id"), F.col("digest"))
    head = F.concat(
        F.lit(_first_lines(run)),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").when(begins, "response").otherwise("continuation")),
        line("WARC-Record-ID", F.when(begins, record).otherwise(F.concat(F.rtrim(record, F.lit(">")), F.lit(":"), "segment", F.lit(">")))),
        line("WARC-Date", date),
        only(F.col("url").isNotNull(), line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"))),
        line("Content-Type", "text/html; charset=utf-8"),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("X-Payload-Length", size.cast("string")),
        only(F.col("revisit"), line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), line("WARC-Refers-To", _record_id(run, F.col("first_id"), F.col("digest")))),
        only(several, line("WARC-Segment-Number", (F.col("segment") + 1).cast("string"))),
        only(several & ~begins, line("WARC-Segment-Origin-ID", record)),
        only(several & (F.col("segment") == F.col("last")), line("WARC-Segment-Total-Length", size.cast("string"))),
        line("Content-Length", F.octet_length("chunk").cast("string")),
        F.lit("\r\n"),
    )
    value = F.concat(head.cast("binary"), "chunk").cast("string")
    segments.select(value.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)
    return run


def read_segments(spark: SparkSession, path: str, run: str) -> DataFrame:
    """The archived records of a run: ``record_id``, ``type``, ``segment`` (null if whole), ``fields`` and ``chunk``.

    The separator is the first lines of a record alone.  With the blank lines before them it would begin like many
    payloads end, and the line reader misses a separator whose beginning repeats across the border of its buffer.
    """
    lines = spark.read.option("lineSep", _first_lines(run)).text(path).where("value <> ''")  # nothing precedes a file's first record
    heads = lines.select(F.col("value").cast("binary").alias("record"), F.substring_index("value", _END, 1).alias("head"))
    fields = heads.withColumn("fields", F.str_to_map("head", F.lit("\r\n"), F.lit(": ")))
    return fields.select(
        F.coalesce(F.col("fields")["WARC-Segment-Origin-ID"], F.col("fields")["WARC-Record-ID"]).alias("record_id"),
        F.col("fields")["WARC-Type"].alias("type"),
        F.col("fields")["WARC-Segment-Number"].cast("int").alias("segment"),
        "fields",
        F.substring("record", F.octet_length("head") + len(_END) + 1, F.col("fields")["Content-Length"].cast("int")).alias("chunk"),
    )


def _digest_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of records whose segments arrive in order; one segment is held at a time.

    A record that was written twice has every segment twice: each counts once, and the record is returned twice.
    """
    record, seen, copies, size, sha = None, 0, 0, 0, hashlib.sha1()
    for batch in batches:
        out = []
        for own, segment, chunk in zip(*(batch.column(name) for name in ("record_id", "segment", "chunk"))):
            own, segment = own.as_py(), segment.as_py()
            if own != record:
                if record is not None:
                    out += [(record, size, base64.b32encode(sha.digest()).decode())] * copies
                record, seen, copies, size, sha = own, 0, 0, 0, hashlib.sha1()
            copies += segment == 1
            if segment > seen:
                part = chunk.as_buffer()
                seen, size = segment, size + part.size
                sha.update(part)
        yield _digests(out)
    if record is not None:
        yield _digests([(record, size, base64.b32encode(sha.digest()).decode())] * copies)


def _digests(rows: list[tuple[str, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["record_id", "payload_bytes", "payload_digest"])


def _page_id(record_id: str | Column) -> Column:
    return F.regexp_extract(record_id, r":([0-9-]+)>$", 1).try_cast("long")


def read(spark: SparkSession, path: str, run: str) -> DataFrame:
    """One row per archived page: ``page_id``, length and digest of its payload, ``record_type`` and ``refers_to``.

    Lengths and digests of responses are measured on the archived bytes; a revisit names those it was written with.
    """
    records = read_segments(spark, path, run)
    field = lambda name: F.col("fields")[name]
    revisits = records.where("type = 'revisit'").select(
        "record_id", field("X-Payload-Length").cast("long").alias("payload_bytes"), F.substring(field("WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
        F.lit("revisit").alias("record_type"), _page_id(field("WARC-Refers-To")).alias("refers_to"),
    )
    whole = records.where("type = 'response' and segment is null").select("record_id", F.octet_length("chunk").cast("long").alias("payload_bytes"), base32_sha1("chunk").alias("payload_digest"))
    parts = records.where("segment is not null").select("record_id", "segment", "chunk").repartition("record_id").sortWithinPartitions("record_id", "segment")
    measured = whole.unionByName(parts.mapInArrow(_digest_segments, "record_id string, payload_bytes long, payload_digest string"))
    responses = measured.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"))
    return responses.unionByName(revisits).select(_page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in a new folder and list what the archives hold."""
    path = run_dir(spark, "page_archive")
    return read(spark, path, write(spark.read.parquet(table_path(tables_dir, "pages")), path))
