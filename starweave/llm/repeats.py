"""Removal of word windows that occur more than once in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash, and Spark counts the hashes of
all documents. Words are then cut wherever a repeated window covers them, so overlapping repeats
merge into the longest possible removals.

Documents are dealt into segments of bounded size. A segment sends each range of hash values one
sorted array instead of a row per window, with a window it holds often sent once and marked; what
a range finds repeated goes back to the segments that hold it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from .columns import row_key, utf8, without

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[:1] = 1
    return np.cumprod(steps)


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """The Rabin-Karp hash (modulo 2**64) of the window starting at each word, in linear time.

    A window's hash is the sum of its word hashes times falling powers of an odd base. Prefix sums
    give all of them at once; a final mix spreads them evenly over the range of values.
    """
    n = len(words) - window + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * _powers(_INVERSE, len(h)))])
    found = (total[window:] - total[:-window]) * _powers(_BASE, n)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ found >> np.uint64(32)


def _segment_hashes(texts: pa.ChunkedArray, window: int):
    """Word counts, and the hashes and first words of the windows that lie in one document."""
    split = [t.as_py().split() for t in texts]
    count = np.fromiter(map(len, split), np.int64, len(split))
    found = window_hashes([w for words in split for w in words], window)
    ends = np.repeat(np.cumsum(count), count)
    start = np.flatnonzero(np.arange(len(found)) + window <= ends[:len(found)])
    return split, count, found[start], start


def _emit(segment: pa.Table, window: int, ranges: int) -> pa.Table:
    """One row per range of hash values that the segment has windows in."""
    _, _, found, _ = _segment_hashes(segment["text"], window)
    found, times = np.unique(found, return_counts=True)
    target = (found >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    start = np.flatnonzero(np.r_[True, target[1:] != target[:-1]]) if len(found) else []
    end = [*start[1:], len(found)]
    return pa.table({
        "range": pa.array([int(target[a]) for a in start], pa.int64()),
        "segment": pa.array([segment["segment"][0].as_py()] * len(start), pa.int64()),
        "hashes": pa.array([found[a:b].tobytes() for a, b in zip(start, end)], pa.binary()),
        "often": pa.array([np.packbits(times[a:b] > 1).tobytes() for a, b in zip(start, end)],
                          pa.binary())})


def _repeated(group: pa.Table) -> pa.Table:
    """For each segment in one range, those of its hashes that the corpus holds twice or more."""
    own = [np.frombuffer(h.as_py(), np.uint64) for h in group["hashes"]]
    often = [np.unpackbits(np.frombuffer(o.as_py(), np.uint8), count=len(h)).astype(bool)
             for o, h in zip(group["often"], own)]
    everything = np.sort(np.concatenate([*own, *(h[o] for h, o in zip(own, often))]))
    twice = np.unique(everything[1:][everything[1:] == everything[:-1]])
    answers = [h[np.isin(h, twice, assume_unique=True)] for h in own]
    keep = [i for i, a in enumerate(answers) if len(a)]
    return pa.table({"segment": pa.array([group["segment"][i].as_py() for i in keep], pa.int64()),
                     "hashes": pa.array([answers[i].tobytes() for i in keep], pa.binary())})


def _cut_text(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words marked in ``gone``; kept words keep the white space before
    them, except at the start."""
    spans = [m.span() for m in _WORD.finditer(text)]
    kept, last = [], 0
    for (start, end), out in zip(spans, gone.tolist()):
        if not out:
            kept.append(text[last if kept else start:end])
        last = end
    return b"".join(kept)


def _cut(segment: pa.Table, repeats: pa.Table, window: int) -> pa.Table:
    """The segment's rows with repeated words cut, and their word counts."""
    split, count, found, start = _segment_hashes(segment["text"], window)
    gone = np.zeros(int(count.sum()) + 1, np.int64)
    if repeats.num_rows:
        twice = np.unique(np.concatenate([np.frombuffer(h.as_py(), np.uint64)
                                          for h in repeats["hashes"]]))
        hit = start[np.isin(found, twice)]
        gone[hit] += 1
        np.subtract.at(gone, hit + window, 1)
    gone = np.cumsum(gone)[:-1] > 0
    first = np.cumsum(count) - count
    removed = np.add.reduceat(np.r_[gone, False].astype(np.int64), first) * (count > 0) \
        if len(count) else count
    texts = [t.as_py() if not r else _cut_text(t.as_py(), gone[a:a + n])
             for t, r, a, n in zip(segment["text"], removed, first, count)]
    return pa.table({"row": segment["row"], "text": pa.array(texts, pa.binary()),
                     "n_words": pa.array(count), "n_removed": pa.array(removed)})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 35) -> DataFrame:
    """``docs`` with every word cut that a repeated window of ``window`` words covers.

    A window is repeated if its exact word sequence also starts at any other place of any
    document, its own included; all windows are judged on the input. Words are split at ASCII
    white space and compared as they are. Kept words keep the white space before them. The result
    has the columns of ``docs`` plus ``n_words`` (before) and ``n_removed``, which replace columns
    of these names. A NULL text stays NULL and has no words; repeated rows count as repeats.

    Windows are compared by 64-bit hashes: a wrong match is expected once in about 2**64 pairs of
    different windows.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`")))).first()[0] or 0
    parts = max(1, min(size >> 23, 1000), size >> 26)  # segments of 8 MB, beyond 8 GB up to 64 MB
    others = without(docs, text_col, "n_words", "n_removed")
    dealt = docs.select(F.pmod(row_key(id_col, text_col), F.lit(parts)).alias("segment"),
                        F.struct(F.col(f"`{text_col}`").isNull().alias("_no_text"),
                                 *others).alias("row"), utf8(text_col).alias("text"))
    hashes = dealt.groupBy("segment").applyInArrow(
        lambda segment: _emit(segment, window, parts),
        "range bigint, segment bigint, hashes binary, often binary")
    repeats = hashes.groupBy("range").applyInArrow(
        lambda group: _repeated(group), "segment bigint, hashes binary")
    schema = StructType([dealt.schema["row"], StructField("text", BinaryType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])
    cut = dealt.groupBy("segment").cogroup(repeats.groupBy("segment")).applyInArrow(
        lambda segment, found: _cut(segment, found, window), schema)
    text = F.when(~F.col("row._no_text"), F.col("text").cast("string")).alias(text_col)
    kept = [text if c.lower() == text_col.lower() else F.col(f"row.`{c}`") for c in docs.columns
            if c.lower() not in ("n_words", "n_removed")]
    return cut.select(*kept, "n_words", "n_removed")
