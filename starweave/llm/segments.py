"""Toxic passages as maximum-scoring segments of token log-odds.

A word's score is its log-odds between toxic and clean labelled texts under a Dirichlet prior that
follows its frequency in the whole corpus; words without clear evidence count slightly against a
passage. A linear scan finds all maximal segments of positive total score. How high a segment must
score to mean anything depends on the text's length: extreme-value theory expects
``K * n * exp(-lambda * score)`` such segments in ``n`` clean words, which turns scores into
evidence that texts of any length share.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StructField, StructType)

from ..session import store
from .columns import utf8
from .phrase_index import split_words

log = logging.getLogger(__name__)

FOLDS = 5
SETTINGS = tuple((prior, least_z) for prior in (10.0, 100.0, 1000.0) for least_z in (2.5, 3.5, 4.5))
DRIFT = 0.1  # what each word without a score of its own takes from a passage


def maximal_segments(scored: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a text, in linear time.

    ``scored`` lists the positions and scores of the text's scored words in order; all other words
    score ``-DRIFT``. Each candidate keeps the running total before and after it and a pointer to
    the last earlier candidate that began lower, with which it may merge.
    """
    found: list[tuple[float, float, int, int, int]] = []  # before, after, start, end, lower
    total, last = 0.0, -1
    for at, score in scored:
        total -= DRIFT * (at - last - 1)
        last = at
        before, total = total, total + score
        if score <= 0:
            continue
        start = at
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][0] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= total:
                found.append((before, total, start, at + 1, lower))
                break
            before, start = found[lower][0], found[lower][2]
            del found[lower:]
    return [(start, end, after - before) for before, after, start, end, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the extreme-value parameters, and the calibration to a probability."""

    words: dict[bytes, float]
    decay: float
    rate: float
    intercept: float
    slope: float

    def segments(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        words = split_words(text)
        scored = [(i, self.words[w]) for i, w in enumerate(words) if w in self.words]
        return len(words), maximal_segments(scored)

    def expected(self, n: int, score: float) -> float:
        """How many segments of at least ``score`` a clean text of ``n`` words should hold."""
        return self.rate * n * float(np.exp(-self.decay * score))

    def evidence(self, n: int, segments: list[tuple[int, int, float]]) -> float:
        """Surprise at a text's segments: the sum of ``-ln`` of what was expected, where below 1."""
        return sum(max(0.0, -np.log(max(self.expected(n, s), 1e-300))) for _, _, s in segments)

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(evidence),
                                              -700, 700))))


def word_counts(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(word, texts, toxic, clean)``: in how many of all ``texts`` each word stands, and in how many
    of the ``labelled`` ones of either class, the latter as arrays with a number for each fold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[int, Counter] = {}
            keys = batch.column("key").to_pylist()
            for text, key in zip(batch.column("text"), keys):
                held.setdefault(key, Counter()).update(set(split_words(text.as_py())))
            for key, words in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(words), pa.int32()), pa.array(list(words), pa.binary()),
                     pa.array(list(words.values()), pa.int64())], names=["key", "word", "n"])

    # Keys: -1 for all texts; 2 * fold, or one more if toxic, for labelled ones.
    key = (2 * F.col("fold") + F.col("toxic")).cast("int")
    rows = texts.select("text", F.lit(-1).alias("key")).unionByName(labelled.select("text", key.alias("key")))
    parts = rows.mapInArrow(count, "key int, word binary, n bigint").groupBy("word")
    held = lambda k: F.coalesce(F.sum(F.when(F.col("key") == k, F.col("n"))), F.lit(0))
    return parts.agg(held(-1).alias("texts"), F.array(*[held(2 * f + 1) for f in range(FOLDS)]).alias("toxic"),
                     F.array(*[held(2 * f) for f in range(FOLDS)]).alias("clean"))


def log_odds(counts: DataFrame, texts: int, toxic: list[int], clean: list[int], settings) -> list[dict]:
    """Word scores for every setting: a list with the scores learnt without each fold, then with all.

    A word is scored if its log-odds lie ``least_z`` standard errors from zero or more; ``toxic`` and
    ``clean`` are the numbers of labelled texts in each fold.
    """
    folds = [[f for f in range(FOLDS) if f != without] for without in (*range(FOLDS), None)]
    ways = [(prior, least_z, used) for prior, least_z in settings for used in folds]
    sizes = np.array([toxic, clean])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.stack([batch.column(c).flatten().to_numpy().reshape(-1, FOLDS) for c in ("toxic", "clean")])
            share = batch.column("texts").to_numpy() / max(texts, 1)
            out = np.full((batch.num_rows, len(ways)), np.nan)
            for k, (prior, least_z, used) in enumerate(ways):
                y, n = held[:, :, used].sum(axis=2), sizes[:, used].sum(axis=1)[:, None]
                a = prior * share
                odds = np.log((y + a) / np.maximum(n + prior - y - a, 0.5))
                delta = odds[0] - odds[1]
                clear = np.abs(delta) >= least_z * np.sqrt((1 / (y + a)).sum(axis=0))
                out[:, k] = np.where(clear & (y.sum(axis=0) > 0), delta, np.nan)
            some = np.flatnonzero(~np.isnan(out).all(axis=1))
            values = pa.array(out[some].ravel(), from_pandas=True)  # not a number: no score
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(pa.array(some)), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(some) + 1) * len(ways), pa.int32()), values)], names=["word", "scores"])

    rows = counts.mapInArrow(score, "word binary, scores array<double>").collect()
    scores = [{bytes(r["word"]): r["scores"][i] for r in rows if r["scores"][i] is not None}
              for i in range(len(ways))]
    return [scores[i:i + FOLDS + 1] for i in range(0, len(scores), FOLDS + 1)]


def _unseen_scores(labelled: DataFrame, scores: list[list[dict]]) -> DataFrame:
    """``(setting, toxic, n, scores)``: the number of words and the segment scores of every labelled
    text under every setting, by word scores that were learnt without the text's fold."""
    sent = labelled.sparkSession.sparkContext.broadcast([s[:FOLDS] for s in scores])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, toxic, fold in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "fold"))):
                for k, folds in enumerate(sent.value):
                    n, found = ToxicityModel(folds[fold], 1.0, 1.0, 0.0, 0.0).segments(text)
                    out.append((k, toxic, n, [s for _, _, s in found]))
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["setting", "toxic", "n", "scores"])

    return labelled.select("text", F.col("toxic").cast("int").alias("toxic"), "fold").mapInArrow(
        scan, "setting int, toxic int, n bigint, scores array<double>")


def _logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Intercept, slope and mean loss of a lightly penalised logistic fit, by Newton steps."""
    x = np.stack([np.ones(len(evidence)), np.log1p(evidence)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        beta += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * beta)
    intercept, slope = float(beta[0]), float(max(beta[1], 0))
    z = intercept + slope * x[:, 1]
    return intercept, slope, float(np.sum(np.logaddexp(0, z) - toxic * z)) / max(len(z), 1)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", most_labels: int = 10_000, settings=SETTINGS) -> ToxicityModel:
    """Learn from ``labels`` (1: toxic, 0: not; NULL is no label) and the texts of all ``docs``.

    The prior counts every document. The classes are learnt from at most ``most_labels`` labelled
    documents, chosen by a hash of their ids. These are split into folds: each fold is scored by what the
    others teach, under each of ``settings`` (weight of the prior, least standard errors of a word). The
    setting with the least loss is taken, and its scores of texts unseen calibrate the model; its words
    are learnt from all folds. Texts stay on the executors. Without labels of both classes every text
    scores alike.
    """
    sample = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic")).orderBy(
        F.xxhash64("id"), "id").limit(most_labels).withColumn(
        "fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)).cast("int"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), utf8(text_col).alias("text"))
    labelled = store(texts.join(store(sample, "labels"), "id"), "labelled-texts")
    sizes = {(r.fold, r.toxic): r.n for r in labelled.groupBy("fold", "toxic").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = ([sizes.get((f, k), 0) for f in range(FOLDS)] for k in (1, 0))
    if not sum(toxic) or not sum(clean):
        one_class = np.full(sum(toxic) + sum(clean), float(sum(toxic) > 0))
        return ToxicityModel({}, 1.0, 1.0, *_logistic(0 * one_class, one_class)[:2])

    counts = store(word_counts(texts, labelled), "word-counts")
    words = log_odds(counts, docs.count(), toxic, clean, settings)
    unseen = store(_unseen_scores(labelled, words), "unseen-scores")
    # Segment scores of clean texts fall off exponentially; both estimates allow for few of them.
    tails = {r.setting: ((r.k + 1) / (r.total + 1), (r.k + 1) / (r.n + 1)) for r in unseen.where("toxic = 0")
             .groupBy("setting").agg(F.sum("n").alias("n"), F.sum(F.size("scores")).alias("k"), F.sum(
                 F.aggregate("scores", F.lit(0.0), lambda a, s: a + s)).alias("total")).collect()}
    decay, rate = (F.array([F.lit(float(tails[k][i])) for k in range(len(settings))])[F.col("setting")]
                   for i in (0, 1))
    surprise = F.aggregate("scores", F.lit(0.0), lambda a, s: a + F.greatest(
        F.lit(0.0), F.least(decay * s - F.log(rate * F.col("n")), F.lit(690.0))))
    rows = np.array([tuple(r) for r in unseen.select("setting", "toxic", surprise).collect()], float)
    fits = [_logistic(own[:, 2], own[:, 1]) for k in range(len(settings)) for own in [rows[rows[:, 0] == k]]]
    best = min(range(len(settings)), key=lambda k: fits[k][2])
    log.info("toxicity: prior %s and %s standard errors, loss %.4f", *settings[best], fits[best][2])
    return ToxicityModel(words[best][-1], *map(float, tails[best]), *fits[best][:2])


def find_toxic(docs: DataFrame, model: ToxicityModel, key: Column, text_col: str = "text",
               most_expected: float = 0.05) -> DataFrame:
    """``(key, score, passages)`` per row: the probability that the whole text is toxic, and every
    passage of which a clean text of its length would hold at most ``most_expected``.

    Passages count words from 0. NULL and wordless texts have none, and the score of no evidence.
    """
    rows = docs.select(key.alias("key"), utf8(text_col).alias("text"))
    passage = StructType([StructField("start", LongType()), StructField("end", LongType()),
                          StructField("score", DoubleType()), StructField("expected", DoubleType())])
    schema = StructType([rows.schema["key"], StructField("score", DoubleType()),
                         StructField("passages", ArrayType(passage))])
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()),
                               ("expected", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            scores, passages = [], []
            for text in batch.column("text"):
                n, segments = model.segments(text.as_py())
                scores.append(model.probability(model.evidence(n, segments)))
                passages.append([{"start": a, "end": b, "score": s, "expected": e}
                                 for a, b, s in segments
                                 if (e := model.expected(n, s)) <= most_expected])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                names=["key", "score", "passages"])

    return rows.mapInArrow(scan, schema)
