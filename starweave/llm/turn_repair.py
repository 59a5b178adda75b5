"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is ``(system? (user assistant)+)?``. Turns may be missing, blank, repeated,
cut off or given the wrong role. Four edits mend them, each noted by its initial: (K)eep a turn,
(D)elete it, (R)erole it to user or assistant, or (I)nsert an empty user or assistant turn. Of all
cheapest edits, those with the least audit (their initials in order) are taken.

Edits are a path through a lattice of (turns read, last role). It is searched from both ends at once
with two heaps. Once the heaps have met, the search goes on until no crossing of equal cost can be
left, and the least concatenated audit of all crossings wins.

Only a role initial and a fault mark per turn are searched, never texts. A conversation is searched in
blocks of ``BLOCK`` turns by separate tasks, each for every pair of roles that its ends may have, and
the blocks are joined afterwards; so one endless conversation is spread out like many short ones.

Missing values: a missing role or text is one space, so such a turn is blank or has no role to keep.
Turns without a number come first. Equal turn numbers are ordered by role and text. Rows without
``conv_id`` form one conversation. No turns give no rows.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.generate import assign_serial_ids
from ..session import store

BLOCK = 512
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # what edits cost, and keeping a turn that is cut off
NAMES = {"u": "user", "a": "assistant"}
# Where a role leads, by the last role: none yet, system, user, assistant.
STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES, COMPLETE = ("", "s", "u", "a"), ("", "a")

BLANK_PATTERN = r"^[\x20\x09-\x0D]*\z"
ENDED_PATTERN = r"[.!?][\x20\x09-\x0D]*\z"


def mark_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of all conversations in order (``n``) and mark the first fault of each.

    ``fault`` is b (blank), d (role and text seen earlier in the conversation), t (cut off: the text
    doesn't end with ``.``, ``!`` or ``?``) or ``-``. The result is a written table.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    rows = assign_serial_ids(rows, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"),
                                    F.col("text")], 0, "n")
    rows = rows.withColumn("_words", F.sha2(F.col("text").cast("binary"), 256))
    # The first of equal turns is found by grouping, which Spark does in part before it shuffles, and
    # joined by its own number; so a turn repeated without end is no burden for one task.
    first = rows.groupBy("conv_id", "role", "_words").agg(F.min("n").alias("n")).select(
        "n", F.lit(True).alias("_first"))
    return store(rows.join(first, "n", "left").select(
        "conv_id", "n", "turn", "role", "text",
        F.when(F.col("text").rlike(BLANK_PATTERN), "b").when(F.col("_first").isNull(), "d")
        .when(F.col("text").rlike(ENDED_PATTERN), "-").otherwise("t").alias("fault")), "marked-turns")


def _edits(role: str, fault: str, state: str) -> Iterator[tuple[str, int, str]]:
    """``(initial, cost, next state)`` of every edit that a turn allows after ``state``."""
    yield "D", DELETE, state
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        if (state, role) in STEPS:
            yield "K", extra, STEPS[state, role]
        for new in "ua":
            if new != role and (state, new) in STEPS:
                yield "R", REROLE + extra, new


@functools.cache
def _edges(role: str, fault: str) -> tuple[dict, dict]:
    """The edits of a turn by the state before and by the state after it."""
    ahead = {q: list(_edits(role, fault, q)) for q in STATES}
    back = {q: [(e, cost, p) for p in STATES for e, cost, r in ahead[p] if r == q] for q in STATES}
    return ahead, back


INSERTS = {q: [(new, INSERT) for new in "ua" if (q, new) in STEPS] for q in STATES}
INSERTED = {q: [(p, INSERT) for p in STATES if q in "ua" and q and (p, q) in STEPS] for q in STATES}


@functools.lru_cache(100_000)
def cheapest(roles: str, faults: str, start: str, ends: tuple[str, ...]) -> tuple[int, str, str] | None:
    """Cost, audit and last role of the cheapest edits from ``start`` to one of ``ends``.

    Both searches settle nodes by cost, and at equal cost in reading order seen from their own end:
    edits that cost nothing always read a turn, so a node's audit is final when it is settled.
    """
    n = len(roles)
    found = ({(0, start): (0, "")}, {(n, q): (0, "") for q in ends})
    heaps = ([(0, 0, start)], sorted((0, 0, q) for q in ends))
    settled: tuple[dict, dict] = ({}, {})
    best: tuple[int, str] | None = None
    last: dict[tuple[int, str], str] = {(n, q): q for q in ends}
    end = ""
    for _ in ends:  # every end is settled before the searches can meet
        _settle(1, n, roles, faults, found, heaps, settled, last)
    while heaps[0] or heaps[1]:
        tops = [h[0][0] if h else float("inf") for h in heaps]
        if best is not None and sum(tops) > best[0]:
            break
        side = 0 if tops[0] <= tops[1] else 1
        for cost, audit, node in _settle(side, n, roles, faults, found, heaps, settled, last):
            if best is None or (cost, audit) < best:
                best, end = (cost, audit), last[node]
    return None if best is None else (*best, end)


def _settle(side, n, roles, faults, found, heaps, settled, last) -> list[tuple[int, str, tuple]]:
    """Settle the next node of one search; returns the crossings to what the other has settled, each
    with its node on the reverse side."""
    cost, _, state = heap_node = heapq.heappop(heaps[side])
    at = heap_node[1] if side == 0 else n - heap_node[1]
    node = at, state
    if node in settled[side]:
        return []
    audit = found[side][node][1]
    settled[side][node] = cost, audit
    if side == 0:
        steps = [("I", c, (at, q)) for q, c in INSERTS[state]]
        if at < n:
            steps += [(e, c, (at + 1, q)) for e, c, q in _edges(roles[at], faults[at])[0][state]]
    else:
        steps = [("I", c, (at, q)) for q, c in INSERTED[state]]
        if at > 0:
            steps += [(e, c, (at - 1, q)) for e, c, q in _edges(roles[at - 1], faults[at - 1])[1][state]]
    crossings = []
    for edit, c, other in steps:
        way = cost + c, audit + edit if side == 0 else edit + audit
        if other in settled[1 - side]:
            there, rest = settled[1 - side][other]
            crossings.append((way[0] + there, way[1] + rest if side == 0 else rest + way[1],
                              other if side == 0 else node))
        if other not in settled[side] and (other not in found[side] or way < found[side][other]):
            if other not in found[side] or way[0] < found[side][other][0]:
                heapq.heappush(heaps[side], (way[0], other[0] if side == 0 else n - other[0], other[1]))
            found[side][other] = way
            if side == 1:
                last[other] = last[node]
    return crossings


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to every block its cheapest edits for each role before it and each role at its end."""
    for batch in batches:
        ways = []
        for b in batch.select(["roles", "faults", "is_first", "is_last"]).to_pylist():
            ends = [COMPLETE] if b["is_last"] else [(q,) for q in STATES]
            found = [(start, cheapest(b["roles"], b["faults"], start, end))
                     for start in (STATES[:1] if b["is_first"] else STATES) for end in ends]
            ways.append([{"start": start, "cost": way[0], "audit": way[1], "end": way[2]}
                         for start, way in found if way])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ways, WAYS_TYPE)],
                                         [*batch.schema.names, "ways"])


WAYS_TYPE = pa.list_(pa.struct([("start", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                                ("end", pa.string())]))
WAYS = "array<struct<start: string, cost: bigint, audit: string, end: string>>"


def _join_blocks(blocks: list[dict]) -> tuple[int, list[str]]:
    """Cost and audit, block by block, of the cheapest edits through all blocks in order.

    Whole ways are compared. Their common beginning is set aside once all of them share it.
    """
    done: list[str] = []
    so_far = {"": (0, ())}
    for block in blocks:
        ahead: dict[str, tuple[int, tuple[str, ...]]] = {}
        for way in block["ways"]:
            if way["start"] in so_far:
                cost, audits = so_far[way["start"]]
                new = cost + way["cost"], (*audits, way["audit"])
                old = ahead.get(way["end"])
                if old is None or (new[0], "".join(new[1])) < (old[0], "".join(old[1])):
                    ahead[way["end"]] = new
        so_far = ahead
        ways = [audits for _, audits in so_far.values()]
        while ways[0] and all(w[0] == ways[0][0] for w in ways):
            done.append(ways[0][0])
            ways = [w[1:] for w in ways]
        so_far = {q: (cost, w) for (q, (cost, _)), w in zip(so_far.items(), ways)}
    cost, audits = min(so_far.values(), key=lambda way: (way[0], "".join(way[1])))
    return cost, [*done, *audits]


def _changes(blocks: list[dict], audits: list[str]) -> list[dict]:
    """What the edits change: a new role for turn ``n`` (None: deleted), or, with a ``place`` other than
    0, a turn inserted before (below 0) or after it."""
    changes, state = [], ""
    for block, audit in zip(blocks, audits):
        at, inserted = 0, []
        for edit in audit:
            if edit == "I":
                state = "a" if state == "u" else "u"
                inserted.append(NAMES[state])
                continue
            n = block["n"] + at
            changes += [{"n": n, "place": k - len(inserted), "role": r} for k, r in enumerate(inserted)]
            inserted = []
            if edit == "K":
                state = STEPS[state, block["roles"][at]]
            elif edit == "R":
                state = "a" if state == "u" else "u"
                changes.append({"n": n, "place": 0, "role": NAMES[state]})
            else:
                changes.append({"n": n, "place": 0, "role": None})
            at += 1
        changes += [{"n": block["n"] + at - 1, "place": k, "role": r} for k, r in enumerate(inserted, 1)]
    return changes


REPORT = ("conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
          "cost bigint, audit string, changes array<struct<n: bigint, place: int, role: string>>")
CHANGES_TYPE = pa.list_(pa.struct([("n", pa.int64()), ("place", pa.int32()), ("role", pa.string())]))


def _report_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its searched blocks."""
    for batch in batches:
        out: dict[str, list] = {c: [] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost",
                                                "audit", "changes")}
        for blocks in batch.column("blocks").to_pylist():
            cost, audits = _join_blocks(blocks)
            roles, faults = ("".join(b[c] for b in blocks) for c in ("roles", "faults"))
            numbered = [b for b in blocks if b["low"] is not None]
            turns = sum(b["turns"] for b in numbered) - sum(
                a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
            out["gaps"].append(numbered[-1]["high"] - numbered[0]["low"] + 1 - turns if numbered else 0)
            for name in ("blank", "duplicate", "truncated"):
                out[name].append(faults.count(name[0]))
            out["illegal"].append(sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])))
            out["cost"].append(cost)
            out["audit"].append("".join(audits))
            out["changes"].append(_changes(blocks, audits))
        types = {"audit": pa.string(), "changes": CHANGES_TYPE}
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *[pa.array(v, types.get(c, pa.int64())) for c, v in out.items()]],
            ["conv_id", *out])


def find_repairs(marked: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per conversation of :func:`mark_faults`, what is wrong with it and its cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbouring roles
    that cannot follow each other; ``changes`` is what :func:`apply_repairs` does. The result is a
    written table.
    """
    initial = F.rpad(F.left("role", F.lit(1)), 1, " ")
    cells = F.array_sort(F.collect_list(F.struct("n", initial.alias("role"), "fault")))
    blocks = (marked.groupBy("conv_id", F.floor(F.col("n") / block).alias("block")).agg(
        F.min("n").alias("n"), F.min("turn").cast("bigint").alias("low"),
        F.max("turn").cast("bigint").alias("high"),
        F.size(F.collect_set("turn")).cast("bigint").alias("turns"), cells.alias("c"))
        .select("conv_id", "block", "n", "low", "high", "turns",
                F.array_join("c.role", "").alias("roles"), F.array_join("c.fault", "").alias("faults")))
    order = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.withColumns({"is_first": F.lag("n").over(order).isNull(),
                                 "is_last": F.lead("n").over(order).isNull()})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
    searched = blocks.mapInArrow(_search_blocks, f"{schema}, ways {WAYS}")
    whole = searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "n", "low", "high", "turns", "roles", "faults", "ways"))).alias("blocks"))
    kind = marked.schema["conv_id"].dataType.simpleString()
    return store(whole.mapInArrow(_report_batch, REPORT.format(id=kind)), "repairs")


def apply_repairs(marked: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id, n, place, role, text``, in order of ``n`` and
    ``place`` (0 for turns that were there, others for inserted ones, which have an empty text)."""
    changes = repairs.select("conv_id", F.explode("changes").alias("c")).select("conv_id", "c.*")
    own = changes.where("place = 0").select("n", F.col("role").alias("_role"), F.lit(True).alias("_changed"))
    kept = (marked.join(own, "n", "left").where("_changed IS NULL OR _role IS NOT NULL")
            .select("conv_id", "n", F.lit(0).alias("place"), F.coalesce("_role", "role").alias("role"), "text"))
    return kept.unionByName(changes.where("place != 0").withColumn("text", F.lit("")))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    ids: list = []
    sums: list[str] = []
    schema = None
    for batch in batches:
        schema = batch.schema.field("conv_id").type
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or key != conv:
                if digest is not None:
                    ids.append(conv)
                    sums.append(digest.hexdigest())
                conv, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(ids, schema), pa.array(sums)], ["conv_id", "sha256"])
            ids, sums = [], []
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv], schema), pa.array([digest.hexdigest()])],
                                         ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation as ``role:text`` lines.

    A digest takes its input in order, so a conversation is read by one task, but as a stream: what the
    task holds does not grow with the conversation.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "n", "place")
            .select("conv_id", "role", "text")
            .mapInArrow(_digest_batches, f"conv_id {kind}, sha256 string"))


def repair_report(turns: DataFrame, conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: its faults, its cheapest repair and a digest of the
    repaired text. One without turns needs no repair."""
    marked = mark_faults(turns)
    repairs = find_repairs(marked, block)
    digests = conversation_digests(apply_repairs(marked, repairs)).select(
        F.col("conv_id").alias("_digest_id"), "sha256")
    found = repairs.drop("changes").withColumnRenamed("conv_id", "_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select("conv_id").distinct()
            .join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .join(digests, F.col("conv_id").eqNullSafe(F.col("_digest_id")), "left")
            .select("conv_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256")))
