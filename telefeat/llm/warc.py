"""WARC archives of web pages: a deduplicating writer and a reader that splits files.

Each record is a gzip member of its own. A reading task owns the records that start inside its
byte range: it looks for the gzip magic number there, and takes a place for a record's start only
when the bytes decode to a WARC header. One large archive is thus read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telefeat.llm.common import file_system, read_table
from telefeat.session import work_dir

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("path string, offset long, record_type string, record_id string, refers_to_id string, "
                 "target_uri string, payload_bytes long, payload_digest string, payload binary")


def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """`page_id`, `url`, `html`, `digest`, `refers_to` of each page.

    Of pages with equal payloads of at least `min_bytes`, the one with the largest page_id is kept
    whole and the others refer to it. Only digests and ids are grouped.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"),
                         (F.octet_length(payload) >= min_bytes).alias("large"))
    originals = (pages.where("large").groupBy(F.col("digest").alias("copied"))
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    # Small pages never match: a key of their own spreads them over all tasks.
    key = F.when(F.col("large"), F.col("digest")).otherwise(F.concat_ws("-", F.lit("small"), "page_id"))
    return (pages.withColumn("key", key).join(originals, F.col("key") == F.col("copied"), "left")
            .select("page_id", "url", "html", "digest",
                    F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("refers_to")))


def record(page_id: int | None, url: str | None, payload: bytes, sha1_hex: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record as one gzip member that ends in a zero byte."""
    name = lambda i: f"<urn:x-page:{'' if i is None else i}>"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else name(page_id)[1:-1]}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    data = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    member = zlib.compress(data, 5, 31)
    # The last byte of a member is the top byte of its length; an empty member makes it zero again.
    return member if member[-1] == 0 else member + zlib.compress(b"", 5, 31)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write marked pages as WARC files, one for each partition.

    Spark's own text writer stores the bytes, so tasks that are run again leave no half-written or
    double files, on any store that Spark can write. It ends each value with a separator: that is
    the zero byte which ends each member. A null html is an empty payload.
    """

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 256).columns))
                data = [record(i, url, html or b"", digest, to, date)[:-1] for i, url, html, digest, to in rows]
                yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary())], ["member"])

    (pages.select("page_id", "url", F.col("html").cast("binary").alias("html"), "digest", "refers_to")
     .mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").text(path))


class _Source:
    """A file that is read forwards in blocks from any offset."""

    def __init__(self, path: str):
        where, inner = file_system(path)
        self.file, self.start, self.data = where.open_input_file(inner), 0, b""

    def read(self, at: int) -> bytes:
        """At least one byte from offset `at` on, or nothing at the end of the file."""
        if not self.start <= at < self.start + len(self.data):
            self.file.seek(at)
            self.start, self.data = at, self.file.read(READ_BYTES)
        return self.data[at - self.start:]


def member_at(source: _Source, at: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at offset `at` and the member's end; None if there is none."""
    stream, parts, size, end = zlib.decompressobj(31), [], 0, at
    while not stream.eof:
        data = source.read(end)
        if not data:
            return None
        try:
            parts.append(stream.decompress(data))
        except zlib.error:
            return None
        end += len(data) - len(stream.unused_data)
        size += len(parts[-1])
        if size >= 5 and not (parts[0] if len(parts[0]) >= 5 else b"".join(parts)).startswith(b"WARC/"):
            return None
    return (b"".join(parts), end) if size >= 5 else None


def next_magic(source: _Source, at: int, stop: int) -> int:
    """The first place from `at` on, before `stop`, that holds the gzip magic number; -1 if none."""
    while at < stop:
        data = source.read(at)
        if len(data) < len(MAGIC):  # the number may lie across two blocks
            source.data = b""
            data = source.read(at)
            if len(data) < len(MAGIC):
                return -1
        found = data.find(MAGIC)
        if found >= 0:
            return at + found if at + found < stop else -1
        at += len(data) - len(MAGIC) + 1
    return -1


def parse(data: bytes) -> tuple:
    """Type, id, referred id, URI, full payload's length and digest, and the stored payload."""
    fields = lambda text: {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in text.decode("utf-8", "replace").split("\r\n")[1:])}
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    block = rest[: int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = warc.get("warc-type")
    if kind == "revisit":
        digest = base64.b32decode(warc["warc-payload-digest"].partition(":")[2]).hex()
        payload, length = None, int(fields(http)["content-length"])
    else:
        digest, length = hashlib.sha1(payload).hexdigest(), len(payload)
    return kind, warc.get("warc-record-id"), warc.get("warc-refers-to"), warc.get("warc-target-uri"), length, digest, payload


def read_archives(spark: SparkSession, path: str, split_bytes: int = 8 << 20, payloads: bool = True) -> DataFrame:
    """Every record of the WARC files under `path`, which pyarrow's file systems must reach.

    `payload_digest` is computed from a response's stored payload, and taken from the header of a
    revisit, whose payload is null. With `payloads` false, payloads are checked but not returned.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    tasks = max(1, min(ranges.count(), 100_000))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for row in batch.to_pylist():
                source, stop, out, held = _Source(row["path"]), min(row["start"] + split_bytes, row["length"]), [], 0
                at = next_magic(source, row["start"], stop)
                while at >= 0:
                    if found := member_at(source, at):
                        *rest, payload = parse(found[0])
                        out.append((row["path"], at, *rest, payload if payloads else None))
                        held += len(payload or b"") if payloads else 0
                        if len(out) >= 4096 or held > READ_BYTES * 4:
                            yield batch_of(out)
                            out, held = [], 0
                    at = next_magic(source, found[1] if found else at + 1, stop)
                if out:
                    yield batch_of(out)

    return ranges.repartition(tasks).mapInArrow(records, RECORD_SCHEMA)


def archive_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and report each page's record."""
    path = f"{work_dir(spark, 'warc')}/archives"
    write_archives(mark_revisits(read_table(spark, base_dir, "pages")), path)
    page = lambda c: F.regexp_extract(c, r"<urn:x-page:(-?\d*)>", 1)
    number = lambda c: F.when(page(c) != "", page(c).cast("long"))
    return read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to_id").alias("refers_to"))
