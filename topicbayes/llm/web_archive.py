"""Web archives (WARC 1.1) of page tables, with one sorted index of all captures.

Each task writes one archive, a compressed member for each record, and its
captures in order of URL key and time: a sorted run. To merge the runs, captures
are dealt out by ranges of that order, and each range merges its share of every
run with a loser tree; so the index is in order throughout, and no task sees more
than its range.

Payloads that many pages share are stored once. The page with the greatest key
keeps the payload, the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicbayes.llm.packing import slices
from topicbayes.llm.storage import stored
from topicbayes.plans.storage import run_folder
from topicbayes.sources.tables import spread

CAPTURES = "url_key string, captured string, key long, archive string, offset long, size long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Record ids are UUIDs: these 64 bits, then the page's key.
_PAGES = 0x7061_6765_0000_8000

# Bytes of an archive that one task reads back.
READ_BYTES = 16 * 1024 * 1024


def url_key(url: str | None) -> str:
    """The host's labels from the top down, then path and query: captures of a
    site sort together."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return (url or "").lower()
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record_id(key: int | None) -> str:
    number = uuid.uuid4() if key is None else uuid.UUID(int=_PAGES << 64 | key % 2**64)
    return f"<urn:uuid:{number}>"


def key_of(record: str) -> int | None:
    number = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    key = number % 2**64
    return (key - 2**64 if key >= 2**63 else key) if number >> 64 == _PAGES else None


def record(key: int | None, url: str | None, captured: str, payload: bytes, response: int | None) -> bytes:
    """A response record, or a revisit of the page whose key is ``response``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if response is None else http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = "".join(url.split()) if url and url.strip() else "about:blank"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if response is None else 'revisit'}", f"WARC-Record-ID: {record_id(key)}",
             f"WARC-Date: {captured}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}"]
    if response is not None:
        lines += [f"WARC-Refers-To: {record_id(response)}", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of a record, with its payload's size and digest. A revisit
    states them; those of a response are taken from the payload itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if revisit := fields["WARC-Type"] == "revisit":
        size = int(http.decode().partition("Content-Length: ")[2].split("\r\n")[0])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"key": key_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": key_of(fields["WARC-Refers-To"]) if revisit else None, "payload": None if revisit else payload}


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """All rows of sorted ``runs`` in order, by a tree of losers: an inner node
    keeps the run that lost there, so each row costs one path of comparisons."""
    count = len(runs)
    places = [0] * count

    def beats(a: int, b: int) -> bool:
        """Whether run ``a`` has the smaller next row (-1 stands for none yet)."""
        if a < 0 or b < 0:
            return a < 0
        if places[a] == len(runs[a]) or places[b] == len(runs[b]):
            return places[b] == len(runs[b]) and places[a] < len(runs[a])
        return runs[a][places[a]] <= runs[b][places[b]]

    losers = [-1] * count

    def replay(winner: int) -> int:
        node = (winner + count) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
        return winner

    best = -1
    for run in range(count):
        best = replay(run)
    while count and places[best] < len(runs[best]):
        yield runs[best][places[best]]
        places[best] += 1
        best = replay(best)


def write_archives(pages: DataFrame, date: str, least_bytes: int = 0, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write a record for every page and return the index of all captures
    (``CAPTURES``), in order of URL key, time and key over all its files.

    ``date`` is the time of capture. Of equal payloads of at least ``least_bytes``,
    one becomes a response and the others revisit it. A null page has an empty
    payload. A null key sorts first, and is a revisit if any page with a key has
    the same payload, else a response; rows that repeat the greatest key of a
    payload are all responses.
    """
    rows = spread(pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"),
                               F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8").alias("payload")), "key")
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("key").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(stored(shared, "payloads"), "digest", "left")
    folder = run_folder(pages.sparkSession, "archives")
    runs = stored(rows.select("key", "url", "payload", "response").mapInArrow(_writer(folder, date), CAPTURES), "runs")
    order = ["url_key", "captured", "key"]
    dealt = runs.repartitionByRange(*order, "archive", "offset").sortWithinPartitions("archive", *order, "offset")
    return stored(dealt.mapInArrow(_merge, CAPTURES), "captures")


def _writer(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        archive, offset, captures = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
        out = None
        for batch in batches:
            for few in slices(batch):
                out = out or files.open_output_stream(f"{root}/{archive.rpartition('/')[2]}", compression=None)
                for key, url, payload, response in zip(*(few.column(c).to_pylist()
                                                         for c in ("key", "url", "payload", "response"))):
                    data = record(key, url, date, payload, None if response == key else response)
                    data = zlib.compress(data, 6, wbits=31)
                    out.write(data)
                    captures.append((url_key(url), date, key, archive, offset, len(data)))
                    offset += len(data)
        if out:
            out.close()
            captures.sort(key=_order)
            yield _batch(captures)

    return write


def _order(capture: tuple) -> tuple:
    url, captured, key, *place = capture
    return url, captured, key is not None, key or 0, *place


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*captures), types)],
                                      names=["url_key", "captured", "key", "archive", "offset", "size"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
    runs = [[(_order(r), r) for r in run] for _, run in groupby(rows, key=lambda r: r[3])]
    if runs:
        yield _batch([capture for _, capture in merged(runs)])


def read_archives(captures: DataFrame) -> DataFrame:
    """The record of every capture, read from its archive: ``key``, ``url``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            for few in slices(batch):
                found = []
                for archive, offset, size in zip(*(few.column(c).to_pylist() for c in ("archive", "offset", "size"))):
                    if archive != opened:
                        files, path = fs.FileSystem.from_uri(archive)
                        opened, source = archive, files.open_input_file(path)
                    found.append(parse(zlib.decompress(source.read_at(size, offset), wbits=31)))
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([("key", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    near = captures.repartition("archive", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("archive", "offset")
    return near.mapInArrow(read, "key long, url string, payload_bytes long, payload_digest string, "
                                 "record_type string, refers_to long")
