"""Quality rules evaluated until the first one rejects, cheapest rejections first.

A bounded sample tells how long each rule takes and how many rows it rejects. The rules are then
ordered by rejections per second and written as one ``CASE``, which Spark stops at the first match,
so an expensive rule sees only what the cheap ones let through. The order changes the cost and the
reported rule, never which rows are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Measure = Callable[[str], Column]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas of ``use`` refer to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(words: Column, window: int = 8) -> Column:
    """Words inside windows of ``window`` words that the text holds twice or more."""
    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(sorted_pairs: Column) -> Column:
        same = lambda a, b: F.get(sorted_pairs, a)["h"] == F.get(sorted_pairs, b)["h"]
        twice = F.filter(sorted_pairs, lambda _, j: F.coalesce(same(j, j - 1), F.lit(False))
                         | F.coalesce(same(j, j + 1), F.lit(False)))
        begin = F.struct(F.lit(-window).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda p: p["i"])), begin,
            lambda a, i: F.struct(i.alias("last"), (a["total"] + F.least(
                F.lit(window), i - a["last"])).alias("total")),
            lambda a: a["total"])

    count = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        _let(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
             covered)))
    return F.when(F.size(words) <= window, 0).otherwise(count)


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules judge: counts over a whole text and its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.aggregate(words, F.lit(0).cast("bigint"), lambda a, w: a + F.length(w)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeat_words(words),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a text, given a way to get at its measures."""

    name: str
    rejects: Callable[[Measure], Column]


# Thresholds on shares of a text's words: junk lies far beyond them, prose far below.
BASE_RULES = (
    Rule("few_words", lambda m: m("n_words") < 20),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 30 * m("n_words")),
)
MORE_RULES = (
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words"))
         | (m("word_chars") > 20 * m("n_words"))),
    Rule("duplicate_lines", lambda m: 10 * m("n_dup_lines") > m("n_words")),
)
RULES = BASE_RULES + MORE_RULES


def split_words(text: Column) -> Column:
    """The words of a text, split at ASCII white space."""
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def first_rejection(rules: tuple[Rule, ...], measure: Measure) -> Column:
    """The name of the first of ``rules`` that rejects, else NULL; later rules are not run."""
    verdict = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        verdict = verdict.when(rule.rejects(measure), F.lit(rule.name))
    return verdict


def verdict(text_col: str, rules: tuple[Rule, ...]) -> Column:
    """:func:`first_rejection` for a text column, measuring only what the rules come to ask."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return _let(split_words(text),
                lambda words: first_rejection(rules, measures(text, words).__getitem__))


def order_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                sample_rows: int = 2000, sample_bytes: int = 64 << 20) -> tuple[Rule, ...]:
    """``rules`` by falling rejections per cost on a sample; equal ones keep their order.

    The sample has at most ``sample_rows`` rows, taken from as few partitions as hold enough, without
    texts of more than an equal share of ``sample_bytes``. A rule's cost is the time it adds to a job
    that only splits the texts into words. What is too short to tell from chance counts as equal.
    """
    text = F.col(f"`{text_col}`")
    texts = docs.select(F.when(F.octet_length(text) <= sample_bytes // sample_rows, text).alias("text"))
    rows = texts.sample(0.1, seed=1).take(sample_rows) or texts.take(sample_rows)
    sample = docs.sparkSession.createDataFrame([r for r in rows if r["text"] is not None], texts.schema)

    def run(rule: Rule) -> tuple[float, int]:
        job = sample.agg(F.count(verdict("text", (rule,))))
        job.first()  # compiles it
        seconds = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = job.first()[0]
            seconds.append(time.perf_counter() - began)
        return min(seconds), rejected

    least, _ = run(Rule("none", lambda m: m("n_words") < 0))
    rank = {}
    for rule in rules:
        seconds, rejected = run(rule)
        cost = max(1, round(2 * (seconds - least) / least))
        rank[rule.name] = -rejected / cost, cost
    return tuple(sorted(rules, key=lambda r: rank[r.name]))


def keep_good(docs: DataFrame, text_col: str = "text",
              rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged. NULL is an empty text."""
    return docs.where(verdict(text_col, order_rules(docs, text_col, rules)).isNull())


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All measures of every text as columns, with ``base_failed`` and ``kept`` beside ``row``.

    ``base_failed`` is the verdict of the base rules; only texts that pass them go through the
    other rules in sampled order. ``rejected_by`` names the first of ``RULES`` that rejects, whatever
    order they ran in.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    split = docs.select(F.struct("*").alias("row"), text.alias("text"),
                        split_words(text).alias("words"))
    measured = split.select(
        "row", *[c.alias(n) for n, c in measures(F.col("text"), F.col("words")).items()])
    base = first_rejection(BASE_RULES, F.col)
    more = first_rejection(order_rules(docs, text_col, MORE_RULES), F.col)
    return measured.withColumn("base_failed", base.isNotNull()).withColumn(
        "kept", F.coalesce(base, more).isNull()).withColumn(
        "rejected_by", F.when(~F.col("kept"), first_rejection(RULES, F.col)))
