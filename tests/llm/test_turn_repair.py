"""Conversation repair against a plain search over all edits, on turns that these tests make up."""

import functools
import hashlib
import random
import re

import pytest

from starweave.llm import turn_repair

SCHEMA = "conv_id long, turn int, role string, text string, n string"  # n clashes with a column of its own


def _conversations() -> list[tuple]:
    draw = random.Random(11)
    rows = []
    for conv in range(60):
        for turn in range(draw.choice([1, 2, 3, 5, 8, 11])):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["yes.", "no", "why?\n", " \t", "", None, f"{turn}!", "a.b", "é."])
            number = None if draw.random() < 0.1 else turn + 3 * (turn > 4)
            rows += [(conv, number, role, text, "x")] * draw.choice([1, 1, 1, 1, 2])
    rows += [(None, 1, "user", "no id.", "x"), (None, 0, "system", "no id.", "x")]
    rows += [(99, t, ("user", "assistant")[t % 2], f"turn {t}.", "x") for t in range(40) if t % 7]
    return rows


def _plain(rows: list[tuple]) -> tuple:
    """The report of one conversation by trying every edit, shortest texts first."""
    space = lambda v: " " if v is None else v
    rows = sorted(((t, space(r), space(x)) for _, t, r, x, _ in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t")
        seen.add((role, text))

    @functools.cache
    def best(i, last, inserted):
        """Least (cost, audit, lines) from turn i on; never two insertions of more than a pair in a row."""
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        legal = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        if inserted < 3:
            for r, name in (("u", "user"), ("a", "assistant")):
                if r in legal and (rest := best(i, r, inserted + 1)):
                    ways.append((rest[0] + 2, "I" + rest[1], (f"{name}:", *rest[2])))
        if i < len(rows):
            _, role, text = rows[i]
            if rest := best(i + 1, last, 0):
                ways.append((rest[0] + 3, "D" + rest[1], rest[2]))
            if faults[i] not in "bd":
                for name, edit, cost in ((role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)):
                    if name[:1] and name[0] in legal and (rest := best(i + 1, name[0], 0)):
                        ways.append((rest[0] + cost + (faults[i] == "t"), edit + rest[1],
                                     (f"{name}:{text}", *rest[2])))
        return min(ways) if ways else None

    cost, audit, lines = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [r[:1] or " " for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *[faults.count(f) for f in "bdt"],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block", [3, 512])
def test_repairs_are_cheapest_and_least(spark, block):
    rows = _conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    asked = spark.createDataFrame([(r[0],) for r in rows] + [(1000,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in turn_repair.repair_report(turns, asked, block).collect()}
    assert got.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv in {r[0] for r in rows}:
        assert got.pop(conv) == _plain([r for r in rows if r[0] == conv]), conv
    assert not got


def test_repaired_turns_are_well_formed(spark):
    marked = turn_repair.mark_faults(spark.createDataFrame(_conversations(), SCHEMA))
    repaired = turn_repair.apply_repairs(marked, turn_repair.find_repairs(marked))
    roles = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.n, r.place)):
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert len(roles) > 40 and all(re.fullmatch("s?(ua)+", r) for r in roles.values())


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(empty, empty).collect() == []
