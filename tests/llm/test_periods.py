"""Runs against brute force, on texts that these tests make up."""

import random

import numpy as np
import pytest

from starweave.llm import periods


def _brute(words: list, least: int) -> list[tuple]:
    """Every maximal stretch for every period, shortest period first."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 2 * q) and j > i:
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((i, n, q) for (i, n), q in found.items())


def _texts() -> list[list[str]]:
    draw = random.Random(4)
    prose = lambda n, letters: [draw.choice(letters) for _ in range(n)]
    texts = [prose(draw.randint(0, 90), "ab") for _ in range(60)]
    texts += [prose(draw.randint(0, 200), "abc") for _ in range(30)]
    many = [f"w{i}" for i in range(500)]
    for period in (1, 2, 5, 6, 7, 14, 15, 31, 60, 100, 257):
        loop = prose(period, many)
        texts.append(prose(40, many) + (loop * 9)[:draw.randint(2 * period, 9 * period)] + prose(30, many))
    half = prose(20, "ab")
    texts += [(half * 3 + ["c"]) * 4, ["x"] * 700, ["x"] * 11, ["x"] * 12, [], ["one"],
              (["a"] * 30 + ["b"]) * 5 + ["a"] * 7]
    return texts


@pytest.mark.parametrize("least", [5, 12])
def test_all_runs_are_found(least):
    texts = _texts()
    found = periods._search([" ".join(t).encode() for t in texts], least)
    for words, (runs, text) in zip(texts, found):
        expected = _brute(words, least)
        assert [tuple(r.values()) for r in runs] == expected
        gone = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert text.decode().split() == [w for i, w in enumerate(words) if i not in gone]


def test_transform_multiplies_polynomials():
    draw = np.random.default_rng(2)
    a, b = draw.integers(0, int(periods.PRIME), (2, 3, 16), dtype=np.uint64)
    got = periods.inverse_transform(periods.transform(a) * periods.transform(b) % periods.PRIME)
    for x, y, z in zip(a.tolist(), b.tolist(), got.tolist()):
        assert z == [sum(x[i] * y[(k - i) % 16] for i in range(16)) % int(periods.PRIME) for k in range(16)]


def test_texts_are_collapsed(spark):
    rows = [(1, "a b " * 10 + "\n end", "x"), (1, "a b " * 10 + "\n end", "x"), (2, None, "x"), (3, "", None),
            (None, " plain  text\n", "x"), (4, "é\u00a0ß " * 13, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((tuple(r) for r in periods.collapse_runs(docs).collect()), key=repr)
    whole = lambda n, q: [(0, n, q)]
    assert got == sorted([(1, "a b \n end", whole(20, 2)), (1, "a b \n end", whole(20, 2)), (2, None, []),
                          (3, "", []), (None, " plain  text\n", []), (4, "é\u00a0ß", whole(13, 1))], key=repr)
    assert periods.collapse_runs(docs.limit(0)).collect() == []
