"""Write web pages as WARC archives with an index, and read selected records back.

Each task writes one archive of separately compressed records and returns an
index row per record: file, offset, length, URL and digest.  Only archives that
the stored index names count, so repeated or lost tasks leave no double
records.  Readers sort the wanted index rows by position and fetch neighbouring
records with one byte-range read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwatch.session import scratch_dir

INDEX = "page_id long, url string, digest string, payload_bytes long, record_type string, refers_to long, path string, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
BLOCK = 8 << 20
"""Most bytes that one coalesced read fetches, unless a single record is larger."""
REACH = 64 << 10
"""Bytes of unwanted records that a read may cross rather than start anew."""


def plan_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Digest of every payload, and which records only refer to an equal one.

    Of equal payloads of at least ``least_bytes``, the record with the largest
    page id is the response and the others revisit it.  Rows that repeat that
    page id are responses too.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1(F.encode("payload", "UTF-8")), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    large = sized.where(F.col("payload_bytes") >= least_bytes)
    shared = large.groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("response")).where("n > 1").drop("n")
    revisit = (F.col("response") != F.col("page_id")) | (F.col("page_id").isNull() & F.col("response").isNotNull())
    # Small payloads refer to nothing; a key of their own keeps equal ones, such as empty pages, apart.
    own = F.when(F.col("payload_bytes") >= least_bytes, F.col("digest")).otherwise(F.coalesce(F.col("page_id").cast("string"), F.col("url")))
    return (
        sized.withColumn("key", own).join(shared.withColumnRenamed("digest", "key"), "key", "left")
        .withColumn("refers_to", F.when(F.coalesce(revisit, F.lit(False)), F.col("response")))
        .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
        .select("page_id", "url", "digest", "payload_bytes", "record_type", "refers_to", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    )


def _record(row: dict, date: str) -> bytes:
    """One compressed record; a revisit has no payload of its own."""
    header = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Date: {date}",
        f"WARC-Record-ID: <urn:page:{row['page_id']}>",
        f"WARC-Target-URI: {' '.join((row['url'] or '').split())}",
        f"WARC-Payload-Digest: sha1:{row['digest']}",
        f"X-Payload-Length: {row['payload_bytes']}",
    ]
    if row["refers_to"] is not None:
        header += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = (row["payload"] or "").encode()
    packer = zlib.compressobj(3, wbits=31)
    head = "\r\n".join([*header, f"Content-Length: {len(body)}", "", ""]).encode()
    return packer.compress(head) + packer.compress(body) + packer.compress(b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder`` and return the stored index.

    ``folder`` is a path or URI that all executors share and pyarrow can open.
    A null ``html`` is an empty payload, a null ``url`` an empty address; both
    may be as long as a task's memory holds a few times.  Repeated and null
    page ids keep their records; other columns are not read.  ``date`` is when
    the pages were captured, by default now.
    """
    spark = pages.sparkSession
    captured = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            at = 0
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    data = _record(row, captured)
                    out.write(data)
                    row.pop("payload")
                    index.append(row | {"path": name, "offset": at, "length": len(data)})
                    at += len(data)
                yield pa.RecordBatch.from_pylist(index, schema=INDEX_ARROW)

    path = f"{folder}-index"
    plan_records(pages, least_bytes).mapInArrow(run, INDEX).write.parquet(path)
    return spark.read.parquet(path)


INDEX_ARROW = pa.schema(
    [(name, {"long": pa.int64(), "string": pa.string()}[kind]) for name, kind in (field.split() for field in INDEX.split(", "))]
)


def coalesced(rows: list[dict]) -> Iterator[list[dict]]:
    """Runs of index rows, sorted by offset, that one read of a file serves."""
    run: list[dict] = []
    for row in rows:
        if run and (row["path"] != run[0]["path"] or row["offset"] > run[-1]["offset"] + run[-1]["length"] + REACH or row["offset"] + row["length"] > run[0]["offset"] + BLOCK):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def parse_record(data: bytes) -> dict:
    """Fields and payload of one compressed record, checked against its digest."""
    raw = zlib.decompress(data, wbits=31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    number = lambda name: None if fields[name] == "<urn:page:None>" else int(fields[name][10:-1])
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and hashlib.sha1(body).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "payload_digest": digest,
        "payload_bytes": int(fields["X-Payload-Length"]) if revisit else len(body), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To") if revisit else None, "payload": None if revisit else body,
    }


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` (all of a stored index, or a selection) names.

    Records of one stretch of an archive go to one task in file order, and
    stretches are small, so large archives are read by many tasks.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for wanted in coalesced(batch.to_pylist()):
                first, last = wanted[0], wanted[-1]
                with store.open_input_file(f"{root}/{first['path']}") as source:
                    data = source.read_at(last["offset"] + last["length"] - first["offset"], first["offset"])
                starts = [row["offset"] - first["offset"] for row in wanted]
                records = [parse_record(data[at : at + row["length"]]) for at, row in zip(starts, wanted, strict=True)]
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    stretch = F.floor(F.col("offset") / BLOCK)
    placed = index.select("path", "offset", "length").repartition("path", stretch).sortWithinPartitions("path", "offset")
    return placed.mapInArrow(run, RECORD)


def archive_round_trip(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Write all pages to archives in the shared store and read every record back."""
    folder = scratch_dir(pages.sparkSession, "warc")
    return read_records(write_archives(pages, folder, least_bytes), folder)
