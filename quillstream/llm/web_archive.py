"""Web archives (WARC) with a two-level capture index.

``write_archives`` writes one gzip member per record.  Where several pages have
the same payload, the one with the smallest id holds it and the others revisit
it.  ``build_index`` sorts the captures by a key that begins with the reversed
host name, so that a site's pages lie together, and packs them into compressed
blocks.  One line per block makes a sparse directory, small enough for every
task to hold.

``look_up`` finds URLs by binary search in the directory and reads only the
blocks that may hold them; ``read_records`` then reads just the bytes of the
records found, neighbouring ones at once.

Files are written by the tasks themselves through Arrow's file systems (local,
HDFS, S3, GCS), each attempt under a name of its own.  Only the files of
attempts that succeeded are ever referred to, so lost executors do no harm.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import math
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from contextlib import closing
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .materialize import written

#: Captures in an index block, and blocks up to which they have that size; larger indexes have larger blocks.
BLOCK_LINES, MOST_BLOCKS = 3000, 100_000
#: Longest key: what a directory of MOST_BLOCKS takes is bounded.
KEY_LENGTH = 512
#: Bytes of records that one task reads; bytes read at once, and bytes between two records that are read over.
TASK_BYTES, READ_BYTES, GAP_BYTES = 64 << 20, 8 << 20, 64 << 10

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "url_key string, captured_at string, url string, archive string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
RECORD_ID = re.compile(r"<urn:page:(-?[0-9]+|none)>")


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def clean_url(url: str | None) -> str:
    """The URL with white space and control characters written as ``%XX``; empty for null."""
    return re.sub("[\0-\x20\x7f]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url or "")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host names from right to left, then path and query.

    The scheme, a user, the usual ports and the fragment don't count.  The end
    of a very long key is replaced by its digest.
    """
    rest = clean_url(url).partition("#")[0]
    rest = rest.partition("://")[2] or rest
    host = re.split("[/?]", rest, maxsplit=1)[0]
    name, _, port = host.rpartition("@")[2].lower().partition(":")
    key = ",".join(reversed(name.split("."))) + (f":{port}" if port not in ("", "80", "443") else "") + ")" + (rest[len(host):] or "/")
    return key if len(key) <= KEY_LENGTH else key[:KEY_LENGTH - 40] + hashlib.sha1(key.encode()).hexdigest()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def record(page_id: int | None, url: str, payload: bytes, captured_at: str, first: tuple[int, str] | None) -> bytes:
    """A response record, or a revisit of the page ``first`` (id and URL) that holds the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "revisit" if first else "response", "WARC-Record-ID": page_urn(page_id), "WARC-Date": captured_at,
            "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
    if first:
        head |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": page_urn(first[0]), "WARC-Refers-To-Target-URI": first[1]}
    else:
        http += payload
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORD`` from one record as :func:`record` writes it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: ([0-9]+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page, first = (RECORD_ID.fullmatch(fields.get(name, page_urn(None)))[1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (None if page == "none" else int(page), fields["WARC-Target-URI"], fields["WARC-Type"],
            None if first == "none" else int(first), digest, size, None if revisit else payload)


def repeated_payloads(pages: DataFrame, revisit_from: int) -> DataFrame:
    """``page_id, digest, first_id, first_url`` of the pages whose payload a page with a smaller id holds too."""
    seen = pages.filter((F.octet_length("payload") >= revisit_from) & F.col("page_id").isNotNull()).select(
        "page_id", "url", F.sha1("payload").alias("digest"))
    firsts = written(seen.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("pages"))
                         .filter("pages > 1").drop("pages"), "repeated_payloads")
    return seen.join(firsts, "digest").filter(F.col("page_id") != F.col("first.page_id")).select(
        "page_id", "digest", F.col("first.page_id").alias("first_id"), F.col("first.url").alias("first_url")).distinct()


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   revisit_from: int = 0, captured_at: dt.datetime | None = None) -> DataFrame:
    """Write a record for every page into archives under ``folder`` and return where each one lies.

    Payloads are texts, written as UTF-8, or bytes; null counts as empty.
    Payloads of fewer than ``revisit_from`` bytes are never revisited.  A null
    URL counts as empty.  A page without an id is a response of its own.
    """
    stamp = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    repeated = written(repeated_payloads(pages, revisit_from), "revisits")
    rows = pages.withColumn("digest", F.sha1("payload")).join(repeated, ["page_id", "digest"], "left").select(
        "page_id", "url", "payload", "first_id", "first_url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = _located(folder)
        store.create_dir(place, recursive=True)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            captures = []
            out = out or store.open_output_stream(f"{place}/{name}", compression=None, buffer_size=1 << 20)
            for page_id, url, payload, first_id, first_url in zip(*(column.to_pylist() for column in batch.columns)):
                url = clean_url(url)
                first = None if first_id is None else (first_id, clean_url(first_url))
                member = gzip.compress(record(page_id, url, payload, stamp, first), 6, mtime=0)
                out.write(member)
                captures.append((url_key(url), stamp, url, f"{folder}/{name}", offset, len(member)))
                offset += len(member)
            yield _batch(captures, CAPTURE)
        if out:
            out.close()

    return written(rows.mapInArrow(write, CAPTURE), "captures")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [part.split(" ") for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values, types[kind]) for values, (_, kind) in zip(
        zip(*rows) if rows else [()] * len(fields), fields)], [name for name, _ in fields])


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures as sorted, compressed blocks under ``folder`` and return the directory of blocks.

    Captures of one URL may fill several blocks, even of several tasks.
    """
    lines = max(BLOCK_LINES, math.ceil(captures.count() / MOST_BLOCKS))
    order = ["url_key", "captured_at", "archive", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = _located(folder)
        store.create_dir(place, recursive=True)
        name, held, offset = f"{uuid.uuid4().hex}.cdxj.gz", [], 0
        with closing(store.open_output_stream(f"{place}/{name}", compression=None)) as out:
            for batch in chain(batches, [None]):
                held += batch.to_pylist() if batch else []
                while len(held) >= (lines if batch else 1):
                    block, held = held[:lines], held[lines:]
                    member = gzip.compress("".join(f"{row['url_key']} {row['captured_at']} {json.dumps(row)}\n" for row in block).encode(), 6)
                    out.write(member)
                    yield _batch([(block[0]["url_key"], block[-1]["url_key"], f"{folder}/{name}", offset, len(member))], DIRECTORY)
                    offset += len(member)

    return written(captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, DIRECTORY), "directory")


DIRECTORY = "first_key string, last_key string, file string, offset long, length long"


def look_up(directory: DataFrame, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """All captures of the given URLs, each once; URLs that were never captured have none."""
    blocks = sorted(map(tuple, directory.collect()))        # MOST_BLOCKS, and one more per task that wrote them
    firsts, lasts = [b[0] for b in blocks], [b[1] for b in blocks]

    def find(batches):
        for batch in batches:
            keys = {url_key(url) for url in batch.column(0).to_pylist()}
            yield _batch([(block, key) for key in keys for block in range(bisect_left(lasts, key), bisect_right(firsts, key))],
                         "block long, url_key string")

    def read(batches):
        block, lines = None, []
        for batch in batches:
            wanted: dict[int, set[str]] = {}
            for number, key in zip(*(column.to_pylist() for column in batch.columns)):
                wanted.setdefault(number, set()).add(key)
            for number, keys in wanted.items():
                if number != block:
                    _, _, file, offset, length = blocks[number]
                    store, place = _located(file)
                    with store.open_input_file(place) as source:
                        block, lines = number, gzip.decompress(source.read_at(length, offset)).decode().split("\n")[:-1]
                found = [json.loads(line.split(" ", 2)[2]) for line in lines if line.partition(" ")[0] in keys]
                yield _batch([tuple(row.values()) for row in found], CAPTURE)

    places = urls.select(url_col).distinct().mapInArrow(find, "block long, url_key string").distinct()
    return places.hint("rebalance", "block").sortWithinPartitions("block").mapInArrow(read, CAPTURE)


def read_records(captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the given captures: ``page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload``.

    A revisit has the digest and size of the payload that it refers to, but
    not the payload itself.  A damaged record raises an error.
    """
    captures = written(captures.select("archive", "offset", "length"), "captures_to_read")
    spark = captures.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil((captures.agg(F.sum("length")).first()[0] or 0) / TASK_BYTES))

    def read(batches):
        opened, source = None, None
        for batch in batches:
            places = list(zip(*(column.to_pylist() for column in batch.columns)))
            while places:
                archive, start, length = places[0]
                end, count = start + length, 1
                while (count < len(places) and places[count][0] == archive and 0 <= places[count][1] - end <= GAP_BYTES
                       and end - start < READ_BYTES):
                    end, count = places[count][1] + places[count][2], count + 1
                if archive != opened:
                    store, place = _located(archive)
                    opened, source = archive, store.open_input_file(place)
                data = source.read_at(end - start, start)
                found = [parse_record(gzip.decompress(data[at - start:at - start + size])) for _, at, size in places[:count]]
                yield _batch(found if with_payload else [(*row[:-1], None) for row in found], RECORD)
                places = places[count:]

    return (captures.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
                    .mapInArrow(read, RECORD))
