"""Find stretches of text that repeat themselves, such as loops of a generated text.

A run is a stretch of consecutive words that is repeated with a period: words ``period`` apart are
equal, over at least two periods and ``MIN_WORDS`` words, and no neighbouring word extends it. Every
run of a text is found, whatever its period, in nearly linear time:

* At each scale L = 2, 4, 8, ... the words are cut into blocks of L. A run whose period is at least
  2L - 1 and below 4L - 1 holds a whole block in its first period, and the same block one period later.
* So each block is compared with the words that follow it at all these distances at once: the sum of
  squared differences is a convolution, computed by a number-theoretic transform in whole numbers. Where
  it is zero, the block occurs again.
* Such a distance is the seed of a run: it is extended word by word to both sides as far as words that
  far apart are equal.

Blocks with a word that doesn't recur within the distances of their scale cannot occur again and are not
transformed. In ordinary prose few blocks of any scale remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from .columns import utf8, without
from .repeats import _cut_text

MIN_WORDS = 12
TASK_WORDS = 1 << 19  # words of several texts searched together; a longer text is searched alone
TRANSFORM_VALUES = 1 << 20  # values transformed together
# A prime with a root of unity for every power of two up to 2**27; products of residues fit 64 bits.
PRIME, ROOT = np.uint64(15 * 2 ** 27 + 1), 31


@lru_cache(64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size // 2`` powers of a root of unity of order ``size``."""
    p = int(PRIME)
    root = pow(ROOT, (p - 1) // size, p)
    root = pow(root, -1, p) if inverse else root
    powers = np.ones(max(1, size // 2), np.uint64)
    known = 1
    while known < len(powers):  # doubling: the next stretch is the known one times root**known
        powers[known:2 * known] = powers[:known] * np.uint64(pow(root, known, p)) % PRIME
        known *= 2
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    n, half = rows.shape[1], rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), n // (2 * half), 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(left + right) % PRIME,
                         (left + PRIME - right) * _roots(2 * half, False) % PRIME], 2).reshape(len(rows), n)
        half //= 2
    return rows


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """Undo :func:`transform`."""
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), n // (2 * half), 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % PRIME
        rows = np.stack([(left + right) % PRIME, (left + PRIME - right) % PRIME], 2).reshape(len(rows), n)
        half *= 2
    return rows * np.uint64(pow(n, -1, int(PRIME))) % PRIME


def matching_distances(values: np.ndarray, starts: np.ndarray, size: int, near: int, far: int
                       ) -> tuple[np.ndarray, np.ndarray]:
    """Block starts and distances in ``[near, far)`` at which the block of ``size`` values occurs again.

    ``values`` reaches ``far + size`` beyond every start. The sums are taken modulo a prime of 31 bits, so
    a distance may be reported that is none; a true one never lacks.
    """
    lags = far - near
    n = 1 << int(lags + size - 2).bit_length()
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * values % PRIME)])
    found = [np.zeros((2, 0), np.int64)]
    for i in range(0, len(starts), max(1, TRANSFORM_VALUES // n)):
        s = starts[i:i + max(1, TRANSFORM_VALUES // n)]
        block = np.zeros((len(s), n), np.uint64)
        block[:, -np.arange(size) % n] = values[s[:, None] + np.arange(size)]  # reversed: a correlation
        ahead = np.zeros((len(s), n), np.uint64)
        ahead[:, :lags + size - 1] = values[s[:, None] + near + np.arange(lags + size - 1)]
        products = inverse_transform(transform(block) * transform(ahead) % PRIME)[:, :lags]
        at = s[:, None] + near + np.arange(lags)
        sums = squares[at + size] - squares[at] + (squares[s + size] - squares[s])[:, None]
        block_no, lag = np.nonzero(sums % PRIME == 2 * products % PRIME)
        found.append(np.stack([s[block_no], near + lag]))
    return tuple(np.concatenate(found, axis=1))


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values agree, looking at ever longer pieces."""
    done, step, n = 0, 32, min(len(a), len(b))
    while done < n:
        differ = a[done:done + step][:n - done] != b[done:done + step][:n - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 4 * step
    return n


def find_runs(words: np.ndarray, values: np.ndarray, longest: int, min_words: int = MIN_WORDS
              ) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in several texts laid end to end.

    ``words`` has a number for each different word of each text, so that no run reaches over the end of
    one; ``values`` are small numbers that differ within a text. ``longest`` is the longest text's length.
    Shorter runs than five words may not hold a block of two twice, so ``min_words`` can't be less.
    """
    if min_words < 5:
        raise ValueError("runs are searched from five words on")
    n = len(words)
    order = np.argsort(words, kind="stable")
    recurs = np.full(n, n, np.int64)  # distance to the same word's next place
    same = words[order[1:]] == words[order[:-1]]
    recurs[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs: dict[tuple[int, int], int] = {}
    period_at, end_at = np.zeros(n, np.int64), np.zeros(n, np.int64)  # of a run that covers the place
    size = 2
    while (near := 2 * size - 1 if size > 2 else 1) <= longest // 2:
        far = 4 * size - 1
        blocks = n // size
        starts = size * np.flatnonzero((recurs[:blocks * size] < far).reshape(blocks, size).all(axis=1))
        if len(starts):
            padded = np.concatenate([values, np.zeros(far + size, values.dtype)]).astype(np.uint64)
            start, distance = matching_distances(padded, starts, size, near, far)
            # Within a known run, a multiple of its period leads to that run again.
            known = period_at[start]
            news = ((known == 0) | (distance % np.maximum(known, 1) != 0)
                    | (start + size + distance > end_at[start]))
            start, distance = start[news], distance[news]
            done = (0, 0)  # the last seed's distance, and how far words that far apart are equal
            for i in np.lexsort((start, distance)):
                s, d = int(start[i]), int(distance[i])
                if done[0] == d and s < done[1]:
                    continue
                ahead = _equal_ahead(words[s:n - d], words[s + d:])
                back = _equal_ahead(words[:s][::-1], words[d:s + d][::-1])
                done = d, s + ahead
                first, length = s - back, back + ahead + d
                if ahead and length >= max(min_words, 2 * d) and (first, length) not in runs:
                    runs[first, length] = d  # shorter periods come first, so this is the least
                    period_at[first:first + length] = d
                    end_at[first:first + length] = first + length
        size *= 2
    return sorted((first, length, d) for (first, length), d in runs.items())


def _search(texts: list[bytes], min_words: int) -> list[tuple[list[dict], bytes]]:
    """The runs of each text, and the text with every run cut to its first period."""
    split = [t.split() for t in texts]
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    first = np.cumsum(lengths) - lengths
    values = np.zeros(int(lengths.sum()), np.int64)
    words = np.zeros_like(values)
    used = 0
    for at, own in zip(first.tolist(), split):
        numbers = dict(zip(dict.fromkeys(own), count()))
        values[at:at + len(own)] = np.fromiter(map(numbers.__getitem__, own), np.int64, len(own))
        words[at:at + len(own)] = values[at:at + len(own)] + used
        used += len(numbers)
    found: list[list] = [[] for _ in texts]
    for start, length, period in find_runs(words, values, int(lengths.max(initial=0)), min_words):
        text = int(np.searchsorted(first, start, "right")) - 1
        found[text].append({"start": start - int(first[text]), "length": length, "period": period})
    out = []
    for text, own, runs in zip(texts, split, found):
        if runs:
            gone = np.zeros(len(own) + 1, np.int64)
            for r in runs:
                gone[r["start"] + r["period"]] += 1
                gone[r["start"] + r["length"]] -= 1
            text = _cut_text(text, np.cumsum(gone)[:-1] > 0)
        out.append((runs, text))
    return out


RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
_ARROW_RUNS = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


def collapse_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every run of its texts cut to the run's first period.

    Words are split at ASCII white space and compared as they are. A word goes if any run holds it after
    that run's first ``period`` words; kept words keep the white space before them. The added column
    ``runs`` lists all runs by start, then period, and replaces a column of that name. A NULL text stays
    NULL and has no runs; every row is treated by itself, so repeated rows give repeated results.
    """
    others = without(docs, text_col, "runs")
    rows = docs.select(F.struct(F.col(f"`{text_col}`").isNull().alias("_no_text"), *others).alias("row"),
                       utf8(text_col).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(np.frombuffer(batch.column("text").buffers()[1], np.int32,
                                          batch.num_rows + 1, 4 * batch.column("text").offset)) // 2
            group = np.cumsum(sizes) // TASK_WORDS  # a text of n bytes has n / 2 words at most
            for at in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(group)) + 1):
                if len(at):
                    part = batch.slice(int(at[0]), len(at))
                    runs, texts = zip(*_search(part.column("text").to_pylist(), min_words))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("row"), pa.array(texts, pa.binary()), pa.array(runs, _ARROW_RUNS)],
                        ["row", "text", "runs"])

    schema = StructType([rows.schema["row"], StructField("text", BinaryType()),
                         StructField("runs", ArrayType(RUN))])
    text = F.when(~F.col("row._no_text"), F.col("text").cast("string")).alias(text_col)
    kept = [text if c.lower() == text_col.lower() else F.col(f"row.`{c}`")
            for c in docs.columns if c.lower() != "runs"]
    return rows.mapInArrow(search, schema).select(*kept, "runs")
