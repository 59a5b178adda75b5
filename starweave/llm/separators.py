"""Document boundaries and token counts of flat token files that have no index.

A token file is one long array of ids in which an end-of-document id closes each document. Blocks of
the files are searched in parallel, each alone; a prefix scan over one small row per block then says
where the document that reaches into a block began, and how many documents came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyarrow import fs

from ..session import store


def open_path(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that all executors reach, and the path on it."""
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def find_separators(files: DataFrame, end_id: int, id_bytes: int = 2,
                    block_tokens: int = 1 << 22) -> DataFrame:
    """``(file, block, first, n_tokens, ends)``: where ``end_id`` stands in each block of ``files``.

    ``files`` has a ``file`` path and its ``length`` in bytes. Ids are little-endian unsigned integers
    of ``id_bytes``; bytes after the last whole id are not tokens. ``ends`` counts tokens from
    ``first``, the block's own place in its file.
    """
    total = F.col("length").cast("bigint") / id_bytes
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(F.ceil(total / block_tokens) - 1, F.lit(0)))
    blocks = files.select("file", F.floor(total).alias("total"), F.explode(starts).alias("block"))
    dealt = blocks.where("total > 0").repartition("file", "block")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, total, block in zip(*(c.to_pylist() for c in batch.columns)):
                first = block * block_tokens
                size = min(block_tokens, total - first)
                system, path = open_path(file)
                with system.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(size * id_bytes, first * id_bytes),
                                        f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block]), pa.array([first]), pa.array([size]),
                     pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "block", "first", "n_tokens", "ends"])

    return dealt.mapInArrow(scan, "file string, block bigint, first bigint, n_tokens bigint, "
                                  "ends array<bigint>")


def document_lengths(blocks: DataFrame) -> DataFrame:
    """``(file, document, start, n_tokens, closed)`` per document, in the order of its file.

    ``n_tokens`` leaves the separator out. Tokens after the last separator of a file are a document
    that is not ``closed``; nothing after it means no such document. An empty document has no tokens.
    """
    found = store(blocks, "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("file", "block", F.size("ends").cast("bigint").alias("n"),
                           (F.col("first") + F.try_element_at("ends", F.lit(-1)) + 1).alias("open"),
                           (F.col("first") + F.col("n_tokens")).alias("end"))
    carried = store(summary.select(
        "file", "block", "n", "open", "end",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max("open").over(before), F.lit(0)).alias("start")), "block-carries")
    ends = found.join(carried.select("file", "block", "documents", "start"), ["file", "block"]).select(
        "file", "documents", "start", "first", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("start")).otherwise(
        F.col("first") + F.get("ends", F.col("i") - 1) + 1)
    closed = ends.select("file", (F.col("documents") + F.col("i")).alias("document"),
                         start.alias("start"), (F.col("first") + F.col("end") - start)
                         .alias("n_tokens"), F.lit(True).alias("closed"))
    last = carried.groupBy("file").agg(
        F.sum("n").alias("document"), F.coalesce(F.max("open"), F.lit(0)).alias("start"),
        F.max("end").alias("end")).where("end > start")
    return closed.union(last.select("file", "document", "start", F.col("end") - F.col("start"),
                                    F.lit(False)))


def token_files(spark: SparkSession, folder: str, pattern: str = "*.bin") -> DataFrame:
    """``(file, length)`` of the token files in ``folder``; their contents are not read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select(
        F.col("path").alias("file"), "length")
