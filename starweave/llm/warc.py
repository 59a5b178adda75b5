"""WARC archives whose records are Zstandard frames that share an embedded dictionary.

Each ``.warc.zst`` file starts with a skippable frame that holds a dictionary built from the file's
own records, followed by one frame per record. A reader needs nothing but the file and can start at
any record. Every task writes its files under names of their own and lists them in its result, so a
file left by a lost task is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import new_run_folder, store
from .columns import utf8

_DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that .warc.zst files keep their dictionary in
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECE_BYTES = 16 << 10  # of a record, to learn from
_RECORD_IDS = uuid.UUID("6b4a8c52-1f0e-4d55-9a5e-0d6f6f1f3a77")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(_RECORD_IDS, str(page_id))}>"


def format_record(page_id: object, url: str | None, payload: bytes, digest: str,
                  refers_to: object, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit that names the original."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id), "WARC-Date": date,
        "WARC-Target-URI": url and "".join(f"%{ord(c):02X}" if c < "!" else c for c in url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": refers_to is not None and _SAME_PAYLOAD,
        "WARC-Refers-To": refers_to is not None and _record_id(refers_to),
        "X-Page-ID": None if page_id is None else str(page_id),
        "X-Refers-To-Page-ID": refers_to is not None and str(refers_to),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def compress_records(records: list[bytes], dictionary_bytes: int = 64 << 10,
                     sample_bytes: int = 2 << 20) -> bytes:
    """A whole archive file. The dictionary is built from pieces of records spread evenly over the
    file, about ``sample_bytes`` of them, so that large records have one too; files too small for
    one have an ordinary frame per record."""
    step = max(1, sum(map(len, records)) // sample_bytes)
    pieces = [(r, at) for r in records for at in range(0, len(r), _PIECE_BYTES)][::step]
    samples = [r[at:at + _PIECE_BYTES] for r, at in pieces]
    trained = None
    try:
        trained = zstandard.train_dictionary(dictionary_bytes, samples, k=256, d=8)
    except zstandard.ZstdError:
        pass  # too little or too uniform text to learn from
    head = b""
    if trained:
        packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
        head = struct.pack("<II", _DICTIONARY_FRAME, len(packed)) + packed
    press = zstandard.ZstdCompressor(level=3, dict_data=trained, write_content_size=True)
    return head + b"".join(map(press.compress, records))


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """``(WARC fields, HTTP fields, payload)`` of every record of an archive file."""
    trained, at = None, 0
    if archive[:4] == struct.pack("<I", _DICTIONARY_FRAME):
        size = struct.unpack_from("<I", archive, 4)[0]
        at = 8 + size
        trained = zstandard.ZstdCompressionDict(zstandard.decompress(archive[8:at]))
    expand = zstandard.ZstdDecompressor(dict_data=trained)
    rest = memoryview(archive)
    while at < len(archive):
        frame = expand.decompressobj()
        record = frame.decompress(rest[at:])
        at = len(archive) - len(frame.unused_data)
        rest_of = record.partition(b"\r\n\r\n")
        warc = _fields(rest_of[0])
        block = rest_of[2][:int(warc["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield warc, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", file_bytes: int = 32 << 20, min_revisit_bytes: int = 0,
                   date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row under ``folder`` and return ``(file, records)`` per file.

    Of records with equal payloads of at least ``min_revisit_bytes``, that with the largest id is
    a response and the others revisit it. NULL html is an empty payload. Rows that repeat the
    largest id are responses too, and rows without an id revisit one that has it. ``folder`` must be
    on storage that every executor reaches; ``file_bytes`` bounds the payload held for one file.
    """
    html = utf8(html_col)
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"),
                        html.alias("html"), F.sha1(html).alias("sha1"))
    shared = store(rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1").agg(
        F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where(
        "n > 1 AND original IS NOT NULL").select("sha1", "original"), "shared-payloads")
    marked = rows.join(shared, "sha1", "left").select("id", "url", "html", F.when(
        ~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(folder) if ":/" in folder else (
            fs.LocalFileSystem(), folder)
        system.create_dir(path)
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(compress_records(held))
            return pa.RecordBatch.from_pydict({"file": [name], "records": [len(held)]})

        for batch in batches:
            for page, url, html, refers_to in zip(*batch.columns):
                payload = html.as_py()
                held.append(format_record(page.as_py(), url.as_py(), payload, _digest(payload),
                                          refers_to.as_py(), date))
                size += len(held[-1])
                if size >= file_bytes:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return store(marked.mapInArrow(write, "file string, records bigint"), "archive-files")


def read_archives(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Every record of the listed ``files`` of ``folder``: its page, target, digest and payload.

    ``payload_bytes`` and ``payload_digest`` describe the full payload also where a revisit omits
    it. A response whose payload does not match its digest is an error.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    named = archives.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    schema = StructType([
        StructField("page_id", LongType()), StructField("url", StringType()),
        StructField("payload_bytes", LongType()), StructField("payload_digest", StringType()),
        StructField("record_type", StringType()), StructField("refers_to", LongType()),
        StructField("payload", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: None if text is None else int(text)
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for warc, http, payload in read_records(archive.as_py()):
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if warc["WARC-Type"] == "response" and _digest(payload) != digest:
                        raise ValueError(f"damaged payload in record {warc['WARC-Record-ID']}")
                    rows.append((number(warc.get("X-Page-ID")), warc.get("WARC-Target-URI"),
                                 int(http["Content-Length"]), digest, warc["WARC-Type"],
                                 number(warc.get("X-Refers-To-Page-ID")), payload.decode()))
                    if len(rows) == 1000:
                        yield _batch(rows, schema)
                        rows = []
                if rows:
                    yield _batch(rows, schema)

    return named.join(files.select("file"), "file", "left_semi").select("content").mapInArrow(
        read, schema)


def _batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    kinds = [pa.int64() if isinstance(f.dataType, LongType) else pa.string() for f in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=schema.names)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a fresh folder of the work root and read all records back."""
    spark = pages.sparkSession
    folder = new_run_folder(spark, "warc")
    return read_archives(spark, folder, write_archives(pages, folder))
