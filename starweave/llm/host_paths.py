"""Main text of web pages, taken from where the pages of a host agree that it is.

Each page scores its containers and votes for the path of the best one: tags and classes from the
outside in, with digits removed. The path with most votes on a host then says where to take the
text of all its pages, so a page whose sidebar or comments outweigh its article does not go wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..session import store
from .columns import without
from .page_blocks import Page


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = []
        for html in batch.column("html"):
            page = Page(html.as_py())
            paths.append(page.elements[page.best()].path if page.blocks else None)
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())],
                                         names=["host", "path"])


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(host, path)``: the container path that most pages of each host vote for."""
    votes = pages.select(_host(url_col), F.col(f"`{html_col}`").alias("html")).where(
        F.col("html").isNotNull()).mapInArrow(_votes, "host string, path string")
    counted = votes.where(F.col("path").isNotNull()).groupBy("host", "path").count()
    return counted.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))


def _host(url_col: str):
    host = F.try_parse_url(F.col(f"`{url_col}`"), F.lit("HOST"))
    return F.coalesce(F.lower(host), F.lit("")).alias("host")


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                 out_col: str = "text") -> DataFrame:
    """``pages`` without ``html_col``, with the main text of each page as ``out_col``.

    Text comes from the containers at the winning path of the page's host that hold the article, or
    from the page's own best container where it has none there. Character references are decoded, white space in a
    block becomes one space, and blocks are joined by two line ends. NULL and textless pages give
    an empty string; pages without a valid URL form one host; repeated pages count as pages.
    """
    winners = store(host_paths(pages, url_col, html_col), "host-paths")
    rows = pages.select(_host(url_col), F.struct(F.lit(0).alias("_"), *without(
        pages, html_col, out_col)).alias("row"),
        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"))
    joined = rows.join(winners, "host", "left").select("row", "html", "path")
    schema = StructType([joined.schema["row"], StructField("text", StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch.column("html"), batch.column("path")):
                page = Page(html.as_py())
                text = page.text_at(path.as_py()) if path.is_valid else ""
                texts.append(text or page.text(page.best()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())],
                                             names=["row", "text"])

    kept = [F.col(f"row.{c}") for c in without(pages, html_col, out_col)]
    return joined.mapInArrow(extract, schema).select(*kept, F.col("text").alias(out_col))
