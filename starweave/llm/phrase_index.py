"""A positional inverted index over training texts, with exact phrase and proximity search.

The index is dealt by documents: each row is a segment that lists, for every term of its
documents, the positions at which it stands. A search sends a bounded block of test
texts to all segments. There it starts from the rarest term of each phrase, and intersects that
short list with the lists of the phrase's other terms, each shifted by its place in the phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count as counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType)

from ..session import store
from .columns import utf8

# Words are runs of ASCII digits, lower-cased ASCII letters and all characters beyond ASCII.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
              for b in range(256))
_CHUNK = 1 << 21  # candidate positions held at once
_SPLIT_BYTES = 1 << 20  # text whose words exist as objects at once


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _number_words(text: bytes, number: defaultdict[bytes, int]) -> np.ndarray:
    """The ``number`` of each word of ``text``, which gives new words the next one.

    A word takes about ten times as much memory as an object as in the text, so long texts are
    split piece by piece, between words.
    """
    text, found, start = text.translate(_FOLD), [np.empty(0, np.int32)], 0
    while start < len(text):
        end = text.find(b" ", start + _SPLIT_BYTES)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        found.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
        start = end
    return np.concatenate(found)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                segment_bytes: int = 8 << 20) -> DataFrame:
    """Store the index of all of ``docs`` and return it, one row per segment.

    ``ids`` and ``n_words`` describe the segment's documents in order. Their words are numbered
    through, with one number left out after each document so that no phrase spans two. ``terms``
    holds the segment's different words, joined by spaces. The positions of word i are entries
    ``starts[i]`` to ``starts[i + 1]`` of ``positions`` (both little-endian 32-bit integers, the
    positions of a word ascending). NULL texts have no words; repeated rows are indexed each. A
    segment takes about ``segment_bytes`` of text, which bounds the memory of a task.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), utf8(text_col).alias("text"))
    schema = StructType([
        StructField("segment", StringType()), StructField("ids", ArrayType(rows.schema[0].dataType)),
        StructField("n_words", ArrayType(IntegerType())), StructField("terms", BinaryType()),
        StructField("starts", BinaryType()), StructField("positions", BinaryType())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        for batch in (part for whole in batches for part in _segments(whole, segment_bytes)):
            number = defaultdict(counter().__next__)
            split = [_number_words(t.as_py(), number) for t in batch.column("text")]
            count = np.fromiter(map(len, split), np.int32, len(split))
            term = np.concatenate(split)
            place = np.arange(len(term), dtype="<i4")
            place += np.repeat(np.arange(len(count), dtype="<i4"), count)
            starts = np.r_[0, np.cumsum(np.bincount(term, minlength=len(number)))]
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]), pa.array([batch.column("id").to_pylist()],
                                                       pa.list_(batch.column("id").type)),
                pa.array([count], pa.list_(pa.int32())), pa.array([b" ".join(number)], pa.binary()),
                pa.array([starts.astype("<i4").tobytes()]),
                pa.array([place[np.argsort(term, kind="stable")].tobytes()])], names=schema.names)

    # Readers load a row group at a time, so each segment gets its own.
    return store(rows.mapInArrow(index, schema), "phrase-index", {"parquet.block.row.count.limit": 1})


class _Segment:
    """One row of the index, ready to be searched for numbered test terms."""

    def __init__(self, row: dict[str, pa.Scalar], terms: pa.Array):
        self.name, self.ids = row["segment"].as_py(), row["ids"].values
        own = pa.array(row["terms"].as_py().split(), pa.binary())
        found = pc.index_in(terms, value_set=own)
        self.term = found.fill_null(-1).to_numpy(zero_copy_only=False)  # of each test term
        self.start = np.frombuffer(row["starts"].as_buffer(), "<i4").astype(np.int64)
        self.position = np.frombuffer(row["positions"].as_buffer(), "<i4")
        n_words = row["n_words"].values.to_numpy().astype(np.int64)
        self.first = np.cumsum(n_words + 1) - n_words - 1
        self.keys = None

    def count(self, term: np.ndarray) -> np.ndarray:
        """How often each of the segment's ``term`` numbers occurs; -1 never does."""
        return np.where(term < 0, 0, self.start[term + 1] - self.start[term])

    def holds(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Whether ``term[i]`` stands at ``position[i]``."""
        if self.keys is None:  # the posting lists one after another, ascending as a whole
            self.keys = np.repeat(np.arange(len(self.start) - 1) << 32, np.diff(self.start))
            self.keys += self.position
        wanted = (term.astype(np.int64) << 32) + position
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return (self.keys[at] == wanted) & (position >= 0)

    def postings(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(i, position)`` for every position of every ``term[i]``."""
        n = self.count(term)
        entry = np.repeat(self.start[term] - (np.cumsum(n) - n), n)
        entry += np.arange(len(entry))
        return np.repeat(np.arange(len(term)), n), self.position[entry].astype(np.int64)


def _segments(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    size = pc.binary_length(batch.column("text")).to_numpy().astype(np.int64) + 1
    for rows in _pieces(size, most) if len(size) else []:
        yield batch.slice(rows[0], len(rows))


def _pieces(weight: np.ndarray, most: int = _CHUNK) -> list[np.ndarray]:
    """Index ranges whose ``weight`` sums to about ``most`` at most."""
    cut = np.flatnonzero(np.diff((np.cumsum(weight) - 1) // most)) + 1
    return np.split(np.arange(len(weight)), cut)


def _phrases(segment: _Segment, words: np.ndarray, begin: np.ndarray,
             length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(phrase, position)`` of every exact occurrence; phrase i is the ``length`` entries of
    ``words`` from ``begin[i]``."""
    term = segment.term[words]
    absent = np.r_[0, np.cumsum(term < 0)]
    alive = np.flatnonzero(absent[begin + length] == absent[begin])
    frequency = segment.count(term)
    fewest = np.full(len(alive), np.iinfo(np.int64).max)
    for k in range(length):
        np.minimum(fewest, frequency[begin[alive] + k], out=fewest)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for part in _pieces(fewest + length) if len(alive) else []:
        rows = alive[part]
        place = begin[rows, None] + np.arange(length)
        order = np.argsort(frequency[place], axis=1, kind="stable")  # rarest first
        place = term[place]
        i, at = segment.postings(place[np.arange(len(rows)), order[:, 0]])
        at -= order[i, 0]
        for k in range(1, length):
            hit = segment.holds(place[i, order[i, k]], at + order[i, k])
            i, at = i[hit], at[hit]
        found.append((rows[i], at))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _near(segment: _Segment, words: np.ndarray, span: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the stretches of at most ``span`` words that hold all ``words``."""
    term = np.unique(segment.term[words])
    if not len(term) or term[0] < 0:
        return []
    term = term[np.argsort(segment.count(term), kind="stable")]
    _, anchor = segment.postings(term[:1])
    which, at = segment.postings(term)
    next_anchor = np.searchsorted(anchor, at)
    gap = np.minimum(np.abs(at - anchor[np.maximum(next_anchor - 1, 0)]),
                     np.abs(at - anchor[np.minimum(next_anchor, len(anchor) - 1)]))
    order = np.argsort(at, kind="stable")
    order = order[gap[order] < span]
    last, found = {}, []
    for w, p in zip(which[order].tolist(), at[order].tolist()):
        last[w] = p
        begin = min(last.values())
        if len(last) == len(term) and p - begin < span and (
                np.searchsorted(segment.first, begin, "right")
                == np.searchsorted(segment.first, p, "right")):
            found.append((begin, p + 1))
    return found


def _merge(item: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Overlapping and touching stretches of the same item in one document, joined."""
    order = np.lexsort((start, item))
    item, start, end = item[order], start[order], end[order]
    if not len(item):
        return item, start, end
    reach = np.maximum.accumulate(end + item * (1 << 33)) - item * (1 << 33)
    new = np.r_[True, (item[1:] != item[:-1]) | (start[1:] > reach[:-1])]
    last = np.r_[np.flatnonzero(new)[1:] - 1, len(item) - 1]
    return item[new], start[new], reach[last]


def search(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
           window: int = 10, near: int | None = None, block_bytes: int = 16 << 20) -> DataFrame:
    """``(segment, doc, id, item, start, end)``: where texts of ``items`` occur in documents.

    By default every run of ``window`` consecutive item words is a phrase, and an item of fewer
    words is one phrase; stretches found for one item are joined where they overlap or touch.
    With ``near``, a document matches where all words of an item stand within that many words, in
    any order. ``start`` and ``end`` count the document's words, ``doc`` its place in the segment.

    Items are searched in blocks of about ``block_bytes`` of text, so what each task receives is
    bounded however many there are. Items without words match nothing.
    """
    spark = index.sparkSession
    asked = items.select(F.col(f"`{id_col}`").alias("id"), utf8(text_col).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    schema = StructType([
        StructField("segment", StringType()), StructField("doc", LongType()),
        StructField("id", index.schema["ids"].dataType.elementType),
        StructField("item", asked.schema["id"].dataType), StructField("start", LongType()),
        StructField("end", LongType())])

    def one_block(number: int) -> DataFrame:
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == number).collect()
        known = defaultdict(counter().__next__)
        texts = [_number_words(r["text"], known) for r in rows]
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        first = np.cumsum(size) - size
        phrases = []  # per length: the texts they belong to, and where they begin in all words
        for length in np.unique(np.minimum(size, window)) if not near else []:
            owner = np.flatnonzero(np.minimum(size, window) == length)
            n = size[owner] - length + 1
            begin = np.repeat(first[owner] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            if length:
                phrases.append((int(length), np.repeat(owner, n), begin))
        sent = spark.sparkContext.broadcast(
            ([r["id"] for r in rows], list(known), np.concatenate([np.empty(0, np.int32), *texts]),
             phrases, texts if near else []))

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, terms, words, phrases, whole = sent.value
            terms = pa.array(terms, pa.binary())
            for batch in batches:
                for row in range(batch.num_rows):
                    segment = _Segment({c: batch.column(c)[row] for c in batch.schema.names}, terms)
                    item, start, end = [], [], []
                    for length, owner, begin in phrases:
                        phrase, at = _phrases(segment, words, begin, length)
                        item.append(owner[phrase])
                        start.append(at)
                        end.append(at + length)
                    for i, text in enumerate(whole):
                        spans = _near(segment, text, near)
                        item.append(np.full(len(spans), i))
                        start.append(np.array([s for s, _ in spans], np.int64))
                        end.append(np.array([e for _, e in spans], np.int64))
                    if not item:
                        continue
                    item, start, end = _merge(*map(np.concatenate, (item, start, end)))
                    doc = np.searchsorted(segment.first, start, "right") - 1
                    yield pa.RecordBatch.from_arrays([
                        pa.array([segment.name] * len(item), pa.string()),
                        pa.array(doc, pa.int64()), segment.ids.take(pa.array(doc, pa.int64())),
                        pa.array([names[i] for i in item], batch_type(schema, "item")),
                        pa.array(start - segment.first[doc], pa.int64()),
                        pa.array(end - segment.first[doc], pa.int64())], names=schema.names)

        return index.mapInArrow(match, schema)

    found = one_block(0)
    for number in range(1, blocks):
        found = found.union(one_block(number))
    return found


def batch_type(schema: StructType, name: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(schema[name].dataType)


def coverage(index: DataFrame, matches: DataFrame) -> DataFrame:
    """``(id, n_words, n_hit, items)`` for every indexed document.

    ``n_hit`` counts the words inside any match, each once, and ``items`` lists the ids of the
    matching texts (NULL ids left out).
    """
    docs = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words"))).select(
        "segment", F.col("pos").cast("bigint").alias("doc"), "col.ids", "col.n_words")
    one = Window.partitionBy("segment", "doc").orderBy("start", "end")
    before = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    hits = matches.withColumn("fresh", fresh).groupBy("segment", "doc").agg(
        F.sum("fresh").alias("n_hit"), F.collect_set("item").alias("items"))
    none = F.array().cast(hits.schema["items"].dataType)
    return docs.join(hits, ["segment", "doc"], "left").select(
        F.col("ids").alias("id"), F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))
