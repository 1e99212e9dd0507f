"""WARC archives with a record index, and indexed reads.

Each task writes one archive of gzip members, one per record, and returns an
index row per record: archive, offset, length, URL and payload digest.  Reads
start from selected index rows: these are sorted by archive and offset, near
ranges are coalesced into one read, and the records are parsed from it.

Archives are opened through ``pyarrow.fs`` by URI, so any file system it knows
can hold them.  An archive's name is unique to the task attempt, and only the
attempt that Spark commits appears in the index; files of failed attempts are
never read.

Of records with equal payloads the one with the largest ``page_id`` is stored
as ``response`` and the others as ``revisit`` records that refer to it.  Null
payloads are stored as empty ones; a null URL is stored as an empty URL.  Rows
that repeat the largest ``page_id`` of a payload are all responses.  A null
``page_id`` is smaller than any other; if a payload has no other, its records
are responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeprep.llm.shared import new_folder, stored

INDEX = "page_id long, archive string, offset long, length long, url string, payload_digest string"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"

#: Ranges closer than this are read together, up to READ_BYTES at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Index rows of one such stretch of an archive are read by one task.
STRETCH_BYTES = 64 << 20
#: Tasks that the pages of one payload are dealt to.
DEALS = 16


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or not uri.startswith("file:") else "file://" + uri[5:])


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    body = b"" if revisit else payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": str(len(payload)),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
    }
    if revisit:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def _writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_file_system(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if out is None:
                    files.create_dir(path, recursive=True)
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                revisit = r["response_id"] is not None and r["page_id"] != r["response_id"]
                url, payload, digest = r["url"] or "", r["payload"] or b"", base64.b32encode(bytes.fromhex(r["sha1"])).decode()
                record = gzip.compress(_record(r["page_id"], url, payload, digest, r["response_id"], revisit), 5, mtime=0)
                out.write(record)
                rows.append((r["page_id"], f"{folder}/{name}", offset, len(record), url, digest))
                offset += len(record)
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            names = ["page_id", "archive", "offset", "length", "url", "payload_digest"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        if out is not None:
            out.close()

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``payload`` binary) as archives
    under the URI ``folder``; returns the stored index."""
    payload = F.coalesce("payload", F.lit(b""))
    records = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    repeated = records.groupBy("sha1").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A payload that very many pages share is dealt to several tasks and archives.
    spread = repeated.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(DEALS - 1))))
    dealt = records.withColumn("deal", F.pmod(F.xxhash64("page_id", "url"), F.lit(DEALS)).cast("int"))
    return stored(dealt.join(spread, ["sha1", "deal"], "left").drop("deal").mapInArrow(_writer(folder), INDEX), "warc-index")


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda value: int(value[10:-1]) if value[10:-1] else None
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else rest[: int(fields["Content-Length"])]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload": payload,
        "payload_bytes": int(fields["Payload-Length"]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields["WARC-Refers-To"]) if revisit else None,
    }


def _ranges(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Group rows sorted by archive and offset into stretches read at once."""
    group: list[dict] = []
    for r in rows:
        if group:
            last = group[-1]
            near = r["archive"] == last["archive"] and r["offset"] - last["offset"] - last["length"] <= GAP_BYTES
            if not near or r["offset"] + r["length"] - group[0]["offset"] > READ_BYTES:
                yield group
                group = []
        group.append(r)
    if group:
        yield group


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )
    name, archive = None, None
    for group in _ranges(r for b in batches for r in b.to_pylist()):
        if group[0]["archive"] != name:
            name = group[0]["archive"]
            files, path = open_file_system(name)
            archive = files.open_input_file(path)
        first = group[0]["offset"]
        data = archive.read_at(group[-1]["offset"] + group[-1]["length"] - first, first)
        parts = (data[r["offset"] - first : r["offset"] - first + r["length"]] for r in group)
        yield pa.RecordBatch.from_pylist([_parse(zlib.decompress(p, 31)) for p in parts], schema)


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows; ``payload`` is null for revisits.

    Index rows are tiny beside the records they stand for, so the number of reading
    tasks follows from the stretches of archives to read, not from the index."""
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    tasks = index.select("archive", stretch).distinct().count()
    near = index.select("archive", "offset", "length").repartition(max(1, tasks), "archive", stretch)
    return near.sortWithinPartitions("archive", "offset").mapInArrow(_read, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and read all records back through the index."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    index = write_archives(pages, new_folder(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
