"""Web archives: write pages as WARC records with an index, and read chosen records back by byte ranges."""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.arrays import locate
from graphloom.session import materialize, new_run_dir

LEAST_SHARED_BYTES = 100
BYTES_PER_ARCHIVE = 128 << 20
_GAP, _MOST_PER_READ = 64 << 10, 8 << 20
_INDEX = "archive string, offset long, length long, url string, payload_digest string"
_PAGES = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, "
          "refers_to long")
_LINE_BREAKS = {ord(c): f"%{ord(c):02X}" for c in "\r\n"}


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                  is_revisit: bool) -> bytes:
    """One record: a response with its payload, or a revisit that names the response with the same payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode()
    block = http if is_revisit else http + payload
    fields = [("WARC-Type", "revisit" if is_revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha256:{digest}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        fields.insert(2, ("WARC-Target-URI", url.translate(_LINE_BREAKS)))
    if is_revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The page of a record, as in the columns of ``read_records``; the payload's size and digest are checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    number = lambda name: None if (n := fields[name][len("<urn:page:"):-1]) == "None" else int(n)
    if fields["WARC-Type"] == "revisit":
        return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), None, size, digest, "revisit",
                number("WARC-Refers-To"))
    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), payload, size, digest, "response", None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` into compressed archives under ``folder``, and return their index.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Of rows with equal payloads of at least 100 bytes, the one with
    the smallest ``page_id`` becomes a response and the others revisit it; shorter payloads are all responses.  Null
    html is an empty payload.  Rows that repeat the smallest id are responses too.

    The index has a row for each record: ``archive``, ``offset``, ``length``, ``url`` and ``payload_digest``.  Every
    attempt of a task writes archives of its own, and the index names only those of tasks that succeeded.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", F.sha2("html", 256))
    shared = materialize(
        pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"),
        "shared-pages")
    rows = pages.join(shared, "digest", "left").select(
        "page_id", "url", "html", "digest", "first", F.expr("first is not null and not page_id <=> first").alias("again"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = locate(folder)
        store.create_dir(path, recursive=True)
        out, index = None, []
        for batch in batches:
            for page_id, url, html, digest, first, again in zip(
                    *(batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns), strict=True):
                if out is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                record = gzip.compress(format_record(
                    None if page_id is None else int(page_id), url, html.encode("utf-8", "replace"), digest,
                    None if first is None else int(first), bool(again)), 1, mtime=0)
                out.write(record)
                index.append((f"{folder}/{name}", offset, len(record), url, digest))
                offset += len(record)
                if offset >= BYTES_PER_ARCHIVE:
                    out.close()
                    yield pd.DataFrame(index, columns=["archive", "offset", "length", "url", "payload_digest"])
                    out, index = None, []
        if out is not None:
            out.close()
            yield pd.DataFrame(index, columns=["archive", "offset", "length", "url", "payload_digest"])

    return materialize(rows.mapInPandas(write, _INDEX), "archive-index")


def coalesce_ranges(ranges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join byte ranges (offset, length) in order of offset into reads: start, length, and the ranges inside.

    Ranges less than 64 kB apart are read at once, up to about 8 MB.
    """
    start, end, inside = 0, 0, []
    for offset, length in sorted(ranges):
        if inside and (offset - end > _GAP or offset + length - start > _MOST_PER_READ):
            yield start, end - start, inside
            inside = []
        if not inside:
            start, end = offset, offset
        inside.append((offset, length))
        end = max(end, offset + length)
    if inside:
        yield start, end - start, inside


def _read_ranges(archive: BinaryIO, ranges: Iterable[tuple[int, int]]) -> Iterator[tuple]:
    for start, size, inside in coalesce_ranges(ranges):
        archive.seek(start)
        data = archive.read(size)
        for offset, length in inside:
            yield parse_record(zlib.decompress(data[offset - start:offset - start + length], 31))


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records that the given rows of an index name, and nothing else of their archives.

    Returns ``page_id``, ``url``, ``payload`` (null for revisits, and without ``with_payload``), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.  The reads of one archive are sorted and joined.  A damaged
    payload is an error.
    """
    columns = [c.split()[0] for c in _PAGES.split(", ")]

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        store, path = locate(rows["archive"].iloc[0])
        with store.open_input_file(path) as archive:
            found = [r if with_payload else (*r[:2], None, *r[3:])
                     for r in _read_ranges(archive, zip(rows["offset"], rows["length"], strict=True))]
        return pd.DataFrame(found, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    # A fixed number of partitions: the index is small, but each of its rows stands for a read.
    archives = index.select("archive").distinct().count()
    return (index.select("archive", "offset", "length").repartition(max(archives, 1), "archive")
            .groupBy("archive").applyInPandas(read, _PAGES))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``pages`` table as web archives and read every record back."""
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), new_run_dir(spark, "archives"))
    return read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
