"""Training sequences filled with whole documents by best-two-fit.

How documents share sequences depends on their token counts alone, so the fill is planned on the
number of documents of each length: at most ``capacity`` numbers, however large the corpus. The
plan repeats each kind of sequence as often as the counts allow, and every document then finds its
place from its rank among all documents ordered by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ..operators.generate import assign_serial_ids
from ..session import store
from .columns import utf8, without
from .tokens import word_encoder


def token_pieces(docs: DataFrame, tokenizer: Broadcast, id_col: str = "doc_id",
                 text_col: str = "text", capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``(id, piece, start, length, ids)``: the tokens of every document in pieces that fit.

    A document is its whole text's ids followed by ``end_id``. Only documents longer than
    ``capacity`` are cut; ``start`` counts the document's ids before the piece, ``ids`` holds them
    as little-endian unsigned 32-bit integers. NULL and empty texts are ``end_id`` alone.
    """
    rows = docs.select(F.col(f"`{id_col}`"), utf8(text_col).alias("_text"))
    schema = StructType([rows.schema[0], *[StructField(n, LongType())
                                           for n in ("piece", "start", "length")],
                         StructField("ids", BinaryType())])
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer.value).encode
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                source, start, ids = [], [], []
                for i, tokens in enumerate(encode(part.column(1).to_pylist())):
                    tokens += end
                    for at in range(0, len(tokens), 4 * capacity):
                        source.append(i)
                        start.append(at // 4)
                        ids.append(tokens[at:at + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(source, pa.int64())),
                     pa.array([s // capacity for s in start], pa.int64()),
                     pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names)

    return rows.mapInArrow(cut, schema)


def _best_two(free: np.ndarray, room: int) -> tuple[int, int]:
    """The two unpacked lengths with the largest sum that fits ``room``; (0, 0) if none do."""
    lengths = np.arange(len(free))
    below = np.maximum.accumulate(np.where(free > 0, lengths, 0))  # largest length up to each
    first = np.flatnonzero(free[:room] > 0)
    second = below[room - first]
    only = (second == first) & (free[first] < 2)
    second[only] = below[first[only] - 1]
    first, second = first[second > 0], second[second > 0]
    if not len(first):
        return 0, 0
    best = int(np.argmax(first + second))
    return int(first[best]), int(second[best])


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """``(documents of each length in a sequence, number of such sequences)``, for all documents.

    ``counts[n]`` is the number of documents of ``n`` tokens. A sequence is filled with the
    longest document that fits, again and again. Then its smallest document gives way to the two
    unpacked ones that fill the opened gap best, if they fill it better.
    """
    counts = counts.copy()
    plan = []
    while counts.any():
        free, gap, fill = counts.copy(), capacity, {}
        while gap and len(fits := np.flatnonzero(free[:gap + 1])):
            longest = int(fits[-1])
            n = int(min(free[longest], gap // longest))
            fill[longest] = n
            free[longest] -= n
            gap -= n * longest
        if gap:
            smallest = min(fill)
            two = _best_two(free, gap + smallest)
            if sum(two) > smallest:
                fill[smallest] -= 1
                for length in two:
                    fill[length] = fill.get(length, 0) + 1
        fill = {length: n for length, n in fill.items() if n}
        times = int(min(counts[length] // n for length, n in fill.items()))
        for length, n in fill.items():
            counts[length] -= n * times
        plan.append((fill, times))
    return plan


def pack(pieces: DataFrame, order_by: list[str], capacity: int = 2048,
         length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no two overlap, and no gap lies between.

    Every length must be between 1 and ``capacity``. ``order_by`` names columns that tell pieces
    apart; rows that repeat in all of them are still placed one by one. Two columns of the result
    replace columns of the same names.
    """
    rows = store(pieces.select(*without(pieces, "sequence_id", "offset")), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in rows.groupBy(length_col).count().collect():  # at most ``capacity`` rows
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {capacity}")
        counts[length] = n
    rank = np.cumsum(counts) - counts  # of the next unplaced piece of each length
    places, sequences = [], 0
    for fill, times in plan_sequences(counts, capacity):
        offset = 0
        for length, n in fill.items():
            places.append((rank[length], length, n, sequences, offset))
            rank[length] += n * times
            offset += n * length
        sequences += times
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    ranked = assign_serial_ids(rows, [F.col(length_col), *[F.col(f"`{c}`") for c in order_by]],
                               0, "_rank")
    columns = rows.columns
    schema = StructType([*rows.schema, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, length, n, sequence, offset = table.T
        for batch in batches:
            at = batch.column("_rank").to_numpy()
            i = np.searchsorted(first, at, "right") - 1
            nth = at - first[i]
            own = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(sequence[i] + nth // n[i]),
                 pa.array(offset[i] + nth % n[i] * length[i])], names=schema.names)

    return ranked.mapInArrow(place, schema)
