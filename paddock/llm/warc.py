"""WARC archives compressed with Zstandard: one frame per record, with the
dictionary in a leading skippable frame.

Archives are written by Spark's text writer, so a lost executor or a repeated
task leaves no half-written file and any storage that Spark writes to will do.
Its line separator is an empty skippable frame, which readers of the format pass
over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from paddock.llm.texts import slices

DICTIONARY_FRAME = 0x184D2A5D          # skippable frame that holds the dictionary
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = 0xFD2FB528
SEPARATOR = struct.pack("<II", SKIPPABLE[0], 0).decode()  # an empty skippable frame
DICTIONARY_BYTES = 32_768
ARCHIVE_BYTES = 256_000_000  # compressed; archives are read whole
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")

ARCHIVED = T.StructType([
    T.StructField("record_type", T.StringType()), T.StructField("record_id", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload", T.BinaryType()), T.StructField("problem", T.StringType())])


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """An HTTP response record, or a revisit that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if uri:
        fields["WARC-Target-URI"] = "".join(uri.split())
    if refers_to:
        fields["WARC-Refers-To"] = f"<{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple:
    """The columns of ``ARCHIVED`` for one record; ``problem`` says what is wrong with it."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, colon, value in
              (line.partition(":") for line in lines[1:]) if colon}
    get = lambda name: fields.get(name.lower())
    size = get("Content-Length") or ""
    missing = [name for name in REQUIRED if not get(name)]
    problem, block = None, rest[:-4]
    if not lines[0].startswith("WARC/1.") or not found:
        problem = "no WARC header"
    elif missing:
        problem = f"missing {', '.join(missing)}"
    elif not size.isdecimal() or int(size) != len(rest) - 4 or rest[-4:] != b"\r\n\r\n":
        problem = f"length {size} does not match {len(rest) - 4} bytes"
    kind, payload, length = get("WARC-Type"), block, len(block)
    if (get("Content-Type") or "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = next((int(value) for name, _, value in (h.partition(b":") for h in http.split(b"\r\n"))
                       if name.strip().lower() == b"content-length" and value.strip().isdigit()), len(payload))
    digest = get("WARC-Payload-Digest")
    digest = digest.removeprefix("sha1:") if digest else None
    if kind == "revisit":
        payload = None
    elif not problem and length != len(payload):
        problem = f"payload of {len(payload)} bytes instead of {length}"
    elif not problem and digest and digest != _digest(payload):
        problem = "payload does not match its digest"
    bare = lambda value: value and value.strip("<>")
    return (kind, bare(get("WARC-Record-ID")), get("WARC-Target-URI"), bare(get("WARC-Refers-To")),
            digest, length, payload, problem)


def _frame_end(data: memoryview, start: int) -> int:
    """Where the Zstandard frame at ``start`` ends, from its block headers."""
    at = start + zstandard.frame_header_size(data[start:start + 18])
    last = False
    while not last:
        header = int.from_bytes(data[at:at + 3], "little")
        if at + 3 > len(data):
            raise ValueError("archive ends inside a frame")
        last, kind, size = header & 1, header >> 1 & 3, header >> 3
        at += 3 + (1 if kind == 1 else size)  # a run-length block stores one byte
    return at + 4 * zstandard.get_frame_parameters(data[start:start + 18]).has_checksum


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The content of every frame of an archive, one at a time."""
    data, at = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack("<II", data[at:at + 8].tobytes().ljust(8, b"\0"))
        if magic in SKIPPABLE:
            if at == 0 and magic == DICTIONARY_FRAME:
                raw = data[8:8 + size].tobytes()
                if raw[:4] == struct.pack("<I", ZSTD_MAGIC):  # it may be compressed itself
                    raw = decompressor.decompressobj().decompress(raw)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            at += 8 + size
        elif magic == ZSTD_MAGIC:
            end = _frame_end(data, at)
            yield decompressor.decompressobj().decompress(data[at:end])
            at = end
        else:
            raise ValueError(f"no frame at byte {at}")


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:  # too few records to learn from
        return None


def write_archives(records: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``record_id``, ``uri``, ``payload`` (text) and ``refers_to`` rows as archives
    of about ``archive_bytes`` each.  An archive's dictionary is trained on its first
    megabyte.  NULL payloads are empty; a row with ``refers_to`` becomes a revisit of that
    record."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, archive, place, size = None, 0, 0, 0
        for part in (part for batch in batches for part in slices(batch, "payload")):
            built = [build_record(i, uri, payload.encode(), refers, date) for i, uri, payload, refers in
                     zip(*(part.column(n).to_pylist() for n in ("record_id", "uri", "payload", "refers_to")))]
            frames = []
            if compressor is None:
                dictionary = _dictionary(built)
                compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
                if dictionary:
                    raw = dictionary.as_bytes()
                    frames.append(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
            frames += map(compressor.compress, built)
            yield pa.record_batch([pa.array(frames, pa.binary()), pa.array([archive] * len(frames), pa.int32()),
                                   pa.array(range(place, place + len(frames)), pa.int64())], ["frame", "archive", "place"])
            place += len(frames)
            size += sum(map(len, frames))
            if size >= archive_bytes:
                compressor, archive, size = None, archive + 1, 0

    rows = records.select("record_id", "uri", F.coalesce("payload", F.lit("")).alias("payload"), "refers_to")
    frames = rows.mapInArrow(run, "frame binary, archive int, place long").sortWithinPartitions("archive", "place")
    # The cast keeps the bytes as they are.
    frames.select(F.col("frame").cast("string"), "archive").write.partitionBy("archive").option(
        "lineSep", SEPARATOR).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record (see ``ARCHIVED``).  Faulty records are kept and say so in
    ``problem``; revisits have no payload but its length and digest.  A task holds
    one archive at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(ARCHIVED)

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        for archive in (value.as_py() for files in batches for value in files.column(0)):
            rows, size = [], 0
            for record in map(read_record, read_frames(archive)):
                rows.append(record)
                size += len(record[6] or b"")
                if size > 1_000_000 or len(rows) == 5_000:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(run, ARCHIVED)


def revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``key`` and ``refers_to`` of the rows whose payload, of ``least_bytes`` or more,
    also belongs to a row with a larger key; they refer to the largest."""
    rows = pages.select(key, F.sha1(F.coalesce(payload, F.lit(""))).alias("digest"),
                        F.octet_length(F.coalesce(payload, F.lit(""))).alias("size")).where(F.col("size") >= least_bytes)
    latest = rows.groupBy("digest").agg(F.max(key).alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return rows.join(latest.drop("n"), "digest").where(F.col(key) < F.col("refers_to")).select(
        F.col(key).alias("earlier"), "digest", "refers_to").distinct()


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to archives in ``folder`` and return what reading them back
    gives, without the payloads: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``problem``.

    NULL html is an empty payload.  Of rows that repeat a page_id and payload all are
    responses, as are rows without a page_id.
    """
    later = revisits(pages, "page_id", "html")
    html = F.coalesce("html", F.lit(""))
    joined = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest")).join(
        later.withColumnRenamed("earlier", "page_id"), ["page_id", "digest"], "left")
    name = lambda c: F.concat(F.lit("urn:page:"), c)
    write_archives(joined.select(F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"),
                                 F.col("url").alias("uri"), "payload", name("refers_to").alias("refers_to")), folder)
    number = lambda c: F.expr(f"try_cast(substring({c}, 10) AS BIGINT)")
    return read_archives(pages.sparkSession, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "problem")
