"""Web archives: pages written as WARC records, and a reader that salvages damaged files.

Each record is a gzip member of its own.  A page whose payload another page also has becomes a revisit record
that points at the page with the largest id, so the payload is stored once.

The reader checks every member and record.  Where a check fails it looks for the next gzip member or, in
uncompressed files, the next version line, goes on from the first one that holds a valid record, and reports
the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_BYTES = 32 << 20
SALTS = 16
NO_PAGE = -(1 << 63)
DIGESTS = ("md5", "sha1", "sha256", "sha384", "sha512")
VERSION = b"WARC/1.1"
_MEMBER = b"\x1f\x8b\x08"
_READ = 1 << 16
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("archive string, start long, end long, error string, record_type string, record_id string, target_uri string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def matches_digest(stated: str, payload: bytes) -> bool:
    """Does a payload have the stated digest, in base32 or in hexadecimal?  Unknown kinds can't be judged and pass."""
    kind, _, value = stated.rpartition(":")
    kind = kind.lower().replace("-", "") or "sha1"
    if kind not in DIGESTS:
        return True
    found = hashlib.new(kind, payload).digest()
    return value.lower().rstrip("=") in (found.hex(), base64.b32encode(found).decode().lower().rstrip("="))


def page_record(page_id: int | None, url: str | None, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """An uncompressed record; a revisit keeps the HTTP header of the response but not its body."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:x-page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", re.sub(r"\s", "%20", url or "about:blank")), ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:x-page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields).encode()
    return VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Writes pages (page_id, url, html) as archives below `path`, with the list of its files in `path`/files.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, the one with the largest page_id is a
    response and the others revisit it; smaller payloads are always responses.  A null html is an empty payload
    and a null url is about:blank.  A page without an id counts as smaller than any other.  Rows that share the
    largest page_id are all responses.  An empty table gives no archives.

    `path` must be storage that pyarrow can write from every executor.  A task that is lost leaves a file that
    the list does not name, and readers skip it.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page = F.coalesce(F.col("page_id").cast("long"), F.lit(NO_PAGE))
    rows = pages.select(page.alias("page"), F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    same = rows.groupBy("digest").agg(F.max("page").alias("last"), F.count("*").alias("pages"), F.max(F.octet_length("payload")).alias("size"))
    same = same.where((F.col("pages") > 1) & (F.col("size") >= min_revisit_bytes))
    # One payload may belong to a large share of all pages, so each digest is matched in SALTS parts.
    parts = same.select("digest", "last", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = rows.withColumn("salt", F.pmod("page", F.lit(SALTS)).cast("int")).join(parts, ["digest", "salt"], "left")
    rows = rows.select("page", "url", "payload", F.when(F.col("last") > F.col("page"), F.col("last")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        storage, folder = FileSystem.from_uri(path)
        folder = f"{folder}/archives"
        storage.create_dir(folder, recursive=True)
        name, out, size = None, None, 0
        done = []
        for batch in batches:
            for at in range(0, len(batch), 256):
                for row in batch.slice(at, 256).to_pylist():
                    if out is None:
                        name, size = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
                        out = storage.open_output_stream(f"{folder}/{name}", compression=None)
                    page_id = None if row["page"] == NO_PAGE else row["page"]
                    member = zlib.compressobj(5, zlib.DEFLATED, 31)
                    data = member.compress(page_record(page_id, row["url"], date, row["payload"], row["refers_to"])) + member.flush()
                    out.write(data)
                    size += len(data)
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        done.append(name)
                        out = None
        if out is not None:
            out.close()
            done.append(name)
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], ["name"])

    rows.mapInArrow(write, "name string").write.parquet(f"{path}/files")


def _inflate(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at `start`, and where it ends; raises where it is damaged or cut off."""
    stream, at, parts = zlib.decompressobj(31), start, []
    while not stream.eof:
        if at >= len(data):
            raise ValueError("the member is cut off")
        parts.append(stream.decompress(data[at:at + _READ]))
        at += _READ
    return b"".join(parts), min(at, len(data)) - len(stream.unused_data)


def _parse(data: bytes, start: int) -> tuple[dict, int]:
    """The record at `start` of uncompressed data and where it ends; raises where a check fails."""
    line = _VERSION_LINE.match(data, start)
    head_end = data.find(b"\r\n\r\n", start)
    if not line or head_end < 0:
        raise ValueError("no record header")
    if _VERSION_LINE.search(data, line.end(), head_end):
        raise ValueError("the header is cut off by another record")
    head = bytes(data[line.end():head_end]).decode("utf-8", "replace")
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in head.split("\r\n"))}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    begin = head_end + 4
    end = begin + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("the record does not end where it should")
    block = bytes(data[begin:end])
    kind, payload, size = fields.get("warc-type"), block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(stated[1]) if stated else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        payload = None
    elif digest and not matches_digest(digest, payload):
        raise ValueError("the payload does not match its digest")
    named = {name: fields[key].strip("<>") if key in fields else None for name, key in (("record_id", "warc-record-id"), ("target_uri", "warc-target-uri"), ("refers_to", "warc-refers-to"))}
    return {"error": None, "record_type": kind, **named, "payload_bytes": size, "payload_digest": digest, "payload": payload}, end + 4


def salvaged(data: bytes) -> Iterator[dict]:
    """The records of one archive with their byte ranges, and a row with an error for each gap between them."""
    view, at, gap, reason = memoryview(data), 0, None, ""
    zipped = data[:2] == _MEMBER[:2] or (_VERSION_LINE.match(data) is None and data.find(_MEMBER) >= 0)
    while at < len(data):
        try:
            if zipped:
                content, end = _inflate(view, at)
                # A member may hold several records, even the whole archive; each has the byte range of the member.
                found = [{**row, "start": at, "end": end} for row in salvaged(content)]
                if all(row["error"] for row in found):
                    raise ValueError(found[0]["error"] if found else "the member is empty")
            else:
                record, end = _parse(data, at)
                found = [{"start": at, "end": end, **record}]
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, reason = at, str(error)
            if zipped:
                at = data.find(_MEMBER, at + 1)
            else:
                line = _VERSION_LINE.search(data, at + 1)
                at = line.start() if line else -1
            if at < 0:
                break
            continue
        if gap is not None:
            yield {"start": gap, "end": at, "error": reason}
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield {"start": gap, "end": len(data), "error": reason}


def read_warc(spark: SparkSession, archives: str | list[str] | DataFrame) -> DataFrame:
    """Every record and every gap of the archives, compressed or not.

    `archives` are paths, or a table with the columns path and content as Spark's binaryFile source gives it.
    Gaps have their reason in `error` and null in the columns of records; records have a null error.  start and
    end are byte positions in the archive.  Revisits have no payload, but the size and digest of the full one.
    An archive is read as a whole by one task, so it should stay well below 2 GB.
    """
    files = archives if isinstance(archives, DataFrame) else spark.read.format("binaryFile").load(archives)
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = {"start": pa.int64(), "end": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                rows, size = [], 0
                for row in salvaged(batch.column("content")[i].as_py() or b""):
                    rows.append({"archive": path, **row})
                    size += len(row.get("payload") or b"")
                    if size > 4 << 20 or len(rows) >= 4096:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path", "content").mapInArrow(read, RECORDS)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the archives that write_warc() completed below `path`."""
    listed = spark.read.parquet(f"{path}/files")
    if listed.isEmpty():
        return spark.createDataFrame([], RECORDS)
    files = spark.read.format("binaryFile").load(f"{path}/archives")
    names = listed.select("name").distinct()
    found = files.withColumn("name", F.element_at(F.split("path", "/"), -1)).join(names, "name", "left_semi")
    return read_warc(spark, found)
