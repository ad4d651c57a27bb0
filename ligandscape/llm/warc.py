"""Write pages to WARC archives and read them back, reassembling segmented records."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandscape.session import ship_package, work_dir

_END = b"\r\n\r\n"
_PAGE = "urn:page:"
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "segment_number int, origin_id string, total_length long, block binary"
)


def chunked(body: bytes, size: int = 8192) -> bytes:
    """``body`` in chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(piece), piece) for at in range(0, len(body), size) if (piece := body[at : at + size])]
    return b"".join(parts) + b"0\r\n\r\n"


def payload_of(block: bytes) -> bytes | None:
    """The body of an HTTP response block, out of its chunks if it is chunked; None if the framing is broken."""
    head, found, body = block.partition(_END)
    if not found:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _records_of_page(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The response record of a page with its continuations, or its revisit record, without the closing blank lines."""

    def record(kind: str, block: bytes, **fields) -> bytes:
        lines = {"WARC-Type": kind, "WARC-Target-URI": page["url"], **fields, "Content-Length": len(block)}
        text = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in lines.items() if v is not None)
        return b"WARC/1.1\r\n" + text.replace("_", "-").encode() + b"\r\n" + block

    name = f"<{page['record_id']}>"
    shared = {"WARC-Payload-Digest": f"sha256:{page['digest']}"}
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["refers_to"] is not None:
        yield record("revisit", http + b"\r\n", **{"WARC-Record-ID": name, "WARC-Refers-To": f"<{page['refers_to']}>"}, **shared)
        return
    block = http + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(page["payload"] or b"")
    pieces = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    first = {"WARC-Segment-Number": 1} if len(pieces) > 1 else {}
    yield record("response", pieces[0], **{"WARC-Record-ID": name}, **shared, **first)
    for number, piece in enumerate(pieces[1:], 2):
        last = {"WARC-Segment-Total-Length": len(block)} if number == len(pieces) else {}
        yield record("continuation", piece, **{
            "WARC-Record-ID": f"<{page['record_id']}:{number}>", "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number}, **last)


def write_archive(pages: DataFrame, path: str, segment_bytes: int = 65_536) -> None:
    """Write gzip-compressed WARC files of ``pages`` under ``path``, at most 20,000 pages a file.

    ``pages`` has ``record_id``, ``url``, ``payload`` (binary), ``digest`` (hex
    SHA-256) and ``refers_to`` (record id of the response that a revisit
    repeats, else null). Blocks over ``segment_bytes`` go on in continuation records.
    """
    ship_package(pages.sparkSession)

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64).to_pylist()
                made = [r for row in rows for r in _records_of_page(row, segment_bytes)]
                yield pa.record_batch([pa.array(made, pa.binary())], ["record"])

    columns = pages.select("record_id", "url", "payload", "digest", "refers_to")
    records = columns.mapInArrow(frame, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", _END.decode()).option("compression", "gzip").option("maxRecordsPerFile", 20_000).text(path)


def _parse(data: bytes) -> Iterator[dict]:
    """The records of one archive file, gzip-compressed as a whole, by record or not at all."""
    if data[:2] == b"\x1f\x8b":
        parts = []
        while data:
            inflate = zlib.decompressobj(31)
            parts.append(inflate.decompress(data))
            data = inflate.unused_data
        data = b"".join(parts)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(_END, at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(fields.get("content-length", 0))
        bare = lambda key: fields[key].strip("<>") if key in fields else None
        number = lambda key: int(fields[key]) if key in fields else None
        yield {
            "record_id": bare("warc-record-id"), "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
            "refers_to": bare("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest"),
            "segment_number": number("warc-segment-number"), "origin_id": bare("warc-segment-origin-id"),
            "total_length": number("warc-segment-total-length"), "block": data[end + 4 : end + 4 + length],
        }
        at = end + 4 + length


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in a folder, as written: segments are rows of their own."""
    ship_package(spark)
    fields = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
        ("payload_digest", pa.string()), ("segment_number", pa.int32()), ("origin_id", pa.string()),
        ("total_length", pa.int64()), ("block", pa.binary()),
    ])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows: list[dict] = []
                for row in _parse(content.as_py()):
                    rows.append(row)
                    if len(rows) == 64:
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, fields)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORDS)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records: record_id, record_type, target_uri, refers_to, payload_digest, payload, intact.

    Continuations join the record they name as origin, in order of segment
    number. The payload is the HTTP body, decoded from its chunks. ``intact`` is
    false and the payload null where a segment is missing or repeated, the total
    length differs, or the chunks are broken. Only segmented records are shuffled.
    """
    ship_package(records.sparkSession)
    head = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    alone = records.where("segment_number is null").select(*head, "block")
    first = F.struct(*head)
    segments = F.sort_array(F.collect_list(F.struct("segment_number", "block")))
    joined = (
        records.where("segment_number is not null")
        .groupBy(F.coalesce("origin_id", "record_id").alias("origin"))
        .agg(F.max(F.when(F.col("segment_number") == 1, first)).alias("head"), segments.alias("s"), F.max("total_length").alias("total"))
        .withColumn("whole", F.array_join(F.transform("s", lambda x: F.hex(x["block"])), ""))
        .withColumn("in_order", F.transform("s", lambda x: x["segment_number"]) == F.sequence(F.lit(1), F.size("s")))
        .select(
            F.coalesce("head.record_id", "origin").alias("record_id"), *[F.col(f"head.{c}") for c in head[1:]],
            F.when(F.col("in_order") & (F.length("whole") == 2 * F.col("total")), F.unhex("whole")).alias("block"),
        )
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = [None if block is None else payload_of(block) for block in batch.column("block").to_pylist()]
            kept = [batch.column(c) for c in head]
            yield pa.record_batch([*kept, pa.array(bodies, pa.binary())], [*head, "payload"])

    schema = ", ".join(f"{c} string" for c in head) + ", payload binary"
    return alone.unionByName(joined).mapInArrow(decode, schema).withColumn("intact", F.col("payload").isNotNull())


def archived_pages(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) without repeating payloads, and report what the archive gives back.

    Of equal payloads of at least ``least_bytes`` the smallest page_id is stored
    and the others revisit it; shorter payloads are always stored. Null html is
    an empty payload. A null page_id comes after all others; rows that repeat the
    smallest page_id are all stored, and a revisit takes its size from the one with its payload. The archive stays in the session's work folder.
    """
    spark = pages.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (
        pages.select("page_id", payload.alias("payload")).where(F.octet_length("payload") >= least_bytes)
        .groupBy(F.sha2("payload", 256).alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null").select("digest", "first")
    )
    name = lambda column: F.concat(F.lit(_PAGE), F.coalesce(F.col(column).cast("string"), F.lit("")))
    repeats = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    write_archive(
        rows.join(first, "digest", "left").select(
            F.concat(name("page_id"), F.lit(":"), F.expr("uuid()")).alias("record_id"), "url",
            F.when(~repeats, F.col("payload")).alias("payload"), "digest", F.when(repeats, name("first")).alias("refers_to"),
        ), path,
    )
    number = lambda column: F.get(F.split(column, ":"), F.lit(2)).try_cast("long")
    back = reassemble(read_records(spark, path)).select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha2("payload", 256))
        .otherwise(F.replace("payload_digest", F.lit("sha256:"), F.lit(""))).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"),
    ).checkpoint()
    stored = back.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest").agg(F.max("payload_bytes").alias("bytes"))
    revisits = back.where("record_type = 'revisit'").join(stored, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.col("bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
    return back.where("record_type = 'response'").unionByName(revisits)
