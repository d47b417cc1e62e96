"""Web archives in WARC format, compressed with a dictionary made from their own records.

Each archive starts with its Zstandard dictionary in a skippable frame, and every
record is a frame of its own, so a reader can decompress any record alone. Pages
whose content another page has too are stored as short revisit records.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stonefly.llm.batches import slices
from stonefly.session import cut_lineage, read_table, work_dir

#: Record bytes before compression that fill an archive.
ARCHIVE_BYTES = 48 << 20
#: Bytes of the dictionary, and of the records spread over an archive that it is made from.
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 4 << 20
#: Frame types: one that plain readers skip, and one that holds data.
SKIPPED, FRAME = 0x184D2A5D, 0xFD2FB528
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _record(key: str | None, url: str | None, payload: bytes, digest: str, response: str | None, date: str) -> bytes:
    """One record; ``response`` is the key of the page that holds the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = f"urn:key:{quote(key, safe='')}" if key is not None else f"urn:uuid:{uuid.uuid4()}"
    head = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if response is not None:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:key:{quote(response, safe='')}>"}
    block = http + (payload if response is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def compress_archive(records: list[bytes]) -> bytes:
    """An archive of these records. Too few or too small records for a dictionary are compressed without one."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=512, d=8)
    except zstandard.ZstdError:
        dictionary = None
    pack = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=True).compress
    if dictionary is None:
        return b"".join(map(pack, records))
    frame = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    return struct.pack("<II", SKIPPED, len(frame)) + frame + b"".join(map(pack, records))


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of every record of an archive."""
    dictionary = None
    if data[:4] == struct.pack("<I", SKIPPED):
        size = struct.unpack_from("<I", data, 4)[0]
        stored, data = data[8 : 8 + size], data[8 + size :]
        if stored[:4] == struct.pack("<I", FRAME):
            stored = zstandard.ZstdDecompressor().decompress(stored)
        dictionary = zstandard.ZstdCompressionDict(stored)
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(data, read_across_frames=True) as stream:
        text = stream.read()
    at = 0
    while at < len(text):
        end = text.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in text[at:end].decode().split("\r\n")[1:])
        start = end + 4
        at = start + int(fields["Content-Length"])
        yield fields, text[start:at]
        at += 4


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least: int = 1000) -> DataFrame:
    """Write one record per row to archives in ``folder`` and return their ``path`` and number of ``records``.

    Of the pages that share a payload of at least ``least`` bytes, the one with
    the largest key is stored; the others revisit it. A NULL text is an empty
    payload. Rows with a NULL key are always stored in full; repeated rows of the
    stored page are stored each time. Other columns are left out.

    ``folder`` must be one that all executors share. Archives get new names on
    every attempt, and only those of finished tasks are listed, so a repeated or
    lost task leaves no record twice.
    """
    payload = F.coalesce(F.encode(F.col(html), "utf-8"), F.lit(b""))
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("order"), F.col(url).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = rows.where(F.length("payload") >= least).groupBy("digest").agg(
        F.max("order").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1 AND response IS NOT NULL")
    shared = cut_lineage(shared.select("digest", "response"), "shared-payloads")
    other = F.when(F.col("order") != F.col("response"), F.col("response").cast("string"))
    rows = rows.join(shared, "digest", "left").select("key", "url", "payload", "digest", other.alias("response"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in chain(slices(batches, "payload"), [None]):
            for row in zip(*(batch.column(k).to_pylist() for k in range(5))) if batch is not None else ():
                records.append(_record(*row, date))
                size += len(records[-1])
            if records and (batch is None or size >= ARCHIVE_BYTES):
                store, root = fs.FileSystem.from_uri(folder)
                store.create_dir(root)
                name = f"pages-{uuid.uuid4().hex}.warc.zst"
                with store.open_output_stream(f"{root}/{name}") as file:
                    file.write(compress_archive(records))
                yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(records)]})
                records, size = [], 0

    return cut_lineage(rows.mapInArrow(written, "path string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in column ``path``, an archive per task.

    Returns ``key`` (text, NULL for a record without one), ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (SHA-1 in lower-case
    hexadecimal) of the full payload, and the ``payload``, NULL for revisits and
    unless ``payloads`` are asked for. A stored payload that doesn't match its
    length raises an error.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def key(value: str | None) -> str | None:
            return unquote(value[9:-1]) if value and value.startswith("<urn:key:") else None

        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, root = fs.FileSystem.from_uri(path)
                with store.open_input_stream(root) as file:
                    data = file.read()
                rows = []
                for fields, block in read_archive(data):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    kind = fields["WARC-Type"]
                    if kind == "response" and size != len(payload):
                        raise ValueError(f"{path}: {fields['WARC-Record-ID']} holds {len(payload)} of {size} bytes")
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((key(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind,
                                 key(fields.get("WARC-Refers-To")), size, digest,
                                 payload if payloads and kind == "response" else None))
                kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                                                 ["key", *(c.split()[0] for c in RECORDS.split(", "))])

    paths, parts = archives.select("path"), archives.count()
    return (paths.repartition(parts) if parts > 1 else paths).mapInArrow(records, f"key string, {RECORDS}")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and list the records that are read back."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    records = read_archives(write_archives(pages, work_dir(spark, "warc")), payloads=False)
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"), "url")
