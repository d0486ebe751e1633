"""WARC archives of web pages with an index that is written first and read by.

Writing gives each record's file, offset and length together with its URL and payload digest.
Reading starts from (a selection of) that index, sorted by place, and fetches neighbouring records
with one request. Every record is a gzip member of its own, as is usual for ``.warc.gz`` files.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import file_system, read_ranges, written

#: payloads of at least so many bytes are stored once
LEAST_SHARED = 100
INDEX = ("page_id {id}, url string, digest string, file string, offset long, length long")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP header of its payload, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)
    name = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{name}>", "WARC-Date: 1970-01-01T00:00:00Z",
             # a line break inside a URL would end the header
             f"WARC-Target-URI: {re.sub(r'[\r\n]+', ' ', url or '')}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if refers_to is not None:
        first = uuid.uuid5(uuid.NAMESPACE_URL, f"page:{refers_to}")
        lines += [f"WARC-Refers-To: <urn:uuid:{first}>", f"WARC-Profile: {PROFILE}", f"X-Refers-To-Page: {refers_to}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def write_warc(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
               html: str = "html") -> DataFrame:
    """Write a record for each row and return the index.

    The payload is the html in UTF-8 (null: empty). Of equal payloads of ``LEAST_SHARED`` bytes or
    more, the rows with the smallest page_id are responses and all others revisit them; a group
    without any page_id has only responses. Null URLs are written as empty.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # only digests and ids travel here, and one row per digest and task at most
    firsts = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy(F.col("digest").alias("same")).agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(written(firsts, "first-payloads"), F.col("digest") == F.col("same"), "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    store, at = file_system(folder)
    store.create_dir(at, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a retried task writes a new file; the index names only files of tasks that ended well
        file, out, offset = f"{folder}/{pyspark.TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None and len(batch):
                fs, path = file_system(file)
                out = fs.open_output_stream(path, compression=None)
            lengths = []
            for columns in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                record = _record(*(x.as_py() for x in columns))
                out.write(record)
                lengths.append(len(record))
            lengths = np.array(lengths, np.int64)
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "digest": batch["digest"],
                                   "file": pa.array([file] * len(batch), pa.string()),
                                   "offset": offset + np.cumsum(lengths) - lengths, "length": lengths})
            offset += int(lengths.sum())
        if out is not None:
            out.close()

    index = rows.withColumn("refers_to", refers).select("page_id", "url", "payload", "digest", "refers_to") \
        .mapInArrow(write, INDEX.format(id=dict(rows.dtypes)["page_id"]))
    return written(index, "warc-index")


def parse_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and body of one record."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), body


def read_warc(index: DataFrame) -> DataFrame:
    """Fetch the records of (some rows of) an index; a row for each, in any order.

    Columns: page_id, url, record_type, payload_bytes and payload_digest of the full payload,
    refers_to (a revisit's response), payload (null for revisits). Payloads that do not match
    their digest raise an error.
    """
    kind = dict(index.dtypes)["page_id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                out = []
                for member in read_ranges(zip(*(part[c].to_pylist() for c in ("file", "offset", "length")))):
                    fields, http, body = parse_record(member)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    response = fields["WARC-Type"] == "response"
                    if response and hashlib.sha256(body).hexdigest() != digest:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    out.append((fields["WARC-Type"], len(body) if response else int(http["Content-Length"]),
                                digest, fields.get("X-Refers-To-Page"), body if response else None))
                names = ("record_type", "payload_bytes", "payload_digest", "refers_to", "payload")
                kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary())
                yield pa.record_batch([part["page_id"], part["url"], *(
                    pa.array(list(c), k) for c, k in zip(zip(*out), kinds))], ["page_id", "url", *names])

    # each index file lists the records of one archive in order; sorting keeps that for selections
    return index.sortWithinPartitions("file", "offset").mapInArrow(
        read, f"page_id {kind}, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to string, payload binary").withColumn("refers_to", F.col("refers_to").cast(kind))
