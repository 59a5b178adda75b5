"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8(name: str) -> Column:
    """A text column as its UTF-8 bytes; NULL is empty text."""
    return F.coalesce(F.col(f"`{name}`").cast("binary"), F.lit(b""))


def row_key(id_col: str, text_col: str) -> Column:
    """A key for one row that also tells rows with a missing or repeated id apart by their text."""
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))


def without(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df``, quoted, except ``names`` (ignoring case)."""
    drop = {n.lower() for n in names}
    return [f"`{c}`" for c in df.columns if c.lower() not in drop]
