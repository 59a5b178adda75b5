"""Document operators against brute force on small texts that these tests make up."""

import collections
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm import cascade, packing, phrase_index, repeats, segments, simhash
from starweave.llm.tokens import WordEncoder, share_tokenizer

SCHEMA = "doc_id bigint, text string, n_words string"  # a column that results also have


def _texts() -> list:
    """Invented prose with copies, near copies, shared passages, junk, odd and missing texts."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 5)))
    prose = lambda n: " ".join(draw.choice([word(), "the", "of"]) for _ in range(n))
    shared, long = prose(60), prose(5000)
    texts = [prose(draw.randint(1, 200)) for _ in range(60)]
    texts += [f"{prose(30)}\n{shared}\n{prose(25)}" for _ in range(5)]
    texts += [long, long, long + " end", "The X of", "the x  OF", "", None, None, " \n\t", "word"]
    texts += ["T\u0308o H\u0331 J\u030cI\u0307", "same line here\n" * 40, "### $$$ | " * 30, "a b c d e f g h i j " * 12,
              "one<|endoftext|>Two <|startoftext|> <|ENDOFTEXT|>"]
    return [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "no id " * 9, None), (3, texts[3], "kept")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(5)


def test_repeated_windows_are_cut(spark, docs):
    window = 10
    split = [(i, (t or "").encode().split()) for i, t, _ in _texts()]
    seen = collections.Counter(tuple(w[k:k + window]) for _, w in split
                               for k in range(len(w) - window + 1))
    expected = collections.Counter()
    for i, w in split:
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1
                for j in range(k, k + window)}
        expected[i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    rows = repeats.remove_repeats(docs, window=window).collect()
    assert expected == collections.Counter(
        (r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split())) for r in rows)
    assert sum(r.text is None for r in rows) == 2


def _simhash(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_simhash_fingerprints_and_representatives(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert collections.Counter((r.id, r.fp % 2**64) for r in rows) == collections.Counter(
        (i, _simhash(t)) for i, t, _ in _texts())
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.group_fp for r in rows})


def _groups(values: list[int], radius: int) -> set:
    head = list(range(len(values)))

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius:
                head[find(i)] = find(j)
    return {frozenset(v for i, v in enumerate(values) if find(i) == g) for g in set(map(find, head))}


@pytest.mark.parametrize("shard_rows", [50_000, 40])
def test_vantage_shards_find_every_link(spark, shard_rows):
    draw = random.Random(1)
    values = {draw.getrandbits(64) for _ in range(300)}
    centre = draw.getrandbits(48) << 16  # a crowd that shares its lowest 16 bits
    values |= {centre ^ (draw.getrandbits(48) << 16) for _ in range(300)}
    for v in [centre, *list(values)[:60]]:
        for _ in range(8):
            v ^= 1 << draw.randrange(64)
            v ^= 1 << draw.randrange(64)
            values.add(v)
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fp bigint"), 3, shard_rows)
    neighbours = collections.defaultdict(set)
    for a, b in links.collect():
        assert (a % 2**64 ^ b % 2**64) != 0
        neighbours[a % 2**64].add(b % 2**64)
        neighbours[b % 2**64].add(a % 2**64)
    found, left = set(), set(values)
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            group.add(v := todo.pop())
            todo += neighbours[v] - group
        left -= group
        found.add(frozenset(group))
    assert found == _groups(list(values), 3)


def _words(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_phrases_and_their_coverage(spark, docs, block_bytes):
    texts = _texts()
    items = [(1, " ".join(texts[62][1].split()[40:60])), (2, "The x of"), (3, ""), (4, None),
             (5, "of"), (6, " ".join(texts[0][1].split()[:12]))]
    phrases = {(i, tuple(w[k:k + 5])) for i, t in items if (w := _words(t))
               for k in range(max(1, len(w) - 4))}
    expected = collections.Counter()
    for i, t, _ in texts:
        words, hit, found = _words(t), set(), set()
        for item, phrase in phrases:
            for k in range(len(words) - len(phrase) + 1):
                if tuple(words[k:k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    found.add(item)
        expected[i, len(words), len(hit), tuple(sorted(found))] += 1
    index = phrase_index.build_index(docs, segment_bytes=block_bytes)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    matches = phrase_index.search(index, asked, window=5, block_bytes=block_bytes)
    rows = phrase_index.coverage(index, matches).collect()
    assert expected == collections.Counter(
        (r.id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in rows)


def test_indexing_takes_little_more_memory_than_the_text(docs, monkeypatch):
    task = []
    monkeypatch.setattr(phrase_index, "store", lambda df, *_: df)
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, f, schema: task.append(f) or df)
    phrase_index.build_index(docs)
    text = " ".join(f"w{i * i % 5003}" for i in range(600_000)).encode()
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": [text, b"w1"]})
    tracemalloc.start()
    segment, = task[0](iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert segment.column("n_words").to_pylist() == [[600_000, 1]]
    positions = np.frombuffer(segment.column("positions")[0].as_py(), "<i4")
    assert sorted(positions) == [*range(600_000), 600_001]
    assert peak < 8 * len(text)


def test_words_near_each_other(spark):
    docs = spark.createDataFrame([(1, "a b x x c"), (2, "a x x x x x b c"), (3, "c"), (4, "a b")],
                                 "doc_id bigint, text string")
    asked = spark.createDataFrame([(7, "c b a")], "item_id bigint, text string")
    found = phrase_index.search(phrase_index.build_index(docs), asked, near=5).collect()
    assert [(r.id, r.item, r.start, r.end) for r in found] == [(1, 7, 0, 5)]


def test_quality_measures_and_filter(docs):
    def measure(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        twice = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1
                 for j in range(i, i + 8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(twice))

    rows = cascade.judge(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols",
                                      "n_dup_lines", "n_repeat_words", "kept").collect()
    assert collections.Counter(r[:6] for r in rows) == collections.Counter(
        (i, *measure(t)) for i, t, _ in _texts())
    assert collections.Counter(r.doc_id for r in cascade.keep_good(docs).collect()) == \
        collections.Counter(r.doc_id for r in rows if r.kept)


def test_rules_stop_at_the_first_rejection(spark):
    df = spark.range(1).select(cascade.first_rejection(
        (cascade.Rule("first", lambda m: m("x") > 0),
         cascade.Rule("never", lambda m: F.raise_error(F.lit("reached")).isNull())),
        lambda name: F.col("id") + 1).alias("v"))
    assert df.first().v == "first"


def test_rules_run_by_rejections_per_cost(spark):
    texts = [(i, "word " * (i % 10 + 1)) for i in range(20_000)] + [(-1, "long " * 20_000), (-2, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    steps = lambda m: F.aggregate(F.sequence(m("n_words"), F.lit(20_000)), F.lit(0), lambda a, _: a + 1)
    rules = (cascade.Rule("slow", lambda m: steps(m) > 0), cascade.Rule("idle", lambda m: m("n_words") > 99),
             cascade.Rule("some", lambda m: m("n_words") < 3), cascade.Rule("most", lambda m: m("n_words") < 10))
    for _ in range(2):
        names = [r.name for r in cascade.order_rules(docs, rules=rules)]
        assert names[0] == "most" and names.index("slow") > 0 and names[-1] == "idle"


def test_packing_places_every_token_once(spark, docs, tokenizer_path):
    pieces = packing.token_pieces(docs, share_tokenizer(spark, tokenizer_path), capacity=256)
    rows = packing.pack(pieces, ["doc_id", "piece"], 256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = collections.Counter()
    for i, t, _ in _texts():
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 256):
            expected[i, k // 256, k, zlib.crc32(np.array(ids[k:k + 256], "<u4").tobytes())] += 1
    assert expected == collections.Counter((r.doc_id, r.piece, r.start, zlib.crc32(r.ids))
                                           for r in rows)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_words_are_learnt_without_their_punctuation(tokenizer_path):
    encoder = WordEncoder(open(tokenizer_path, encoding="utf-8").read())
    texts = ["End. end,\n\tEND!", "", " end; it's\x0bE\u0301nd.", " "]
    whole = Tokenizer.from_file(tokenizer_path)
    assert encoder.encode([t.encode() for t in texts]) == [
        np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert b"end" in encoder.known
    assert not {b"end.", b"end,", b"end!", b"end;"} & encoder.known.keys()


def test_names_of_special_tokens(tokenizer_path):
    tokenizer = open(tokenizer_path, encoding="utf-8").read()
    texts = [b"one", b"one<|endoftext|>", b"", b"<|endoftext|>"]
    one, end = (Tokenizer.from_str(tokenizer).token_to_id(t).to_bytes(4, "little")
                for t in ("one</w>", "<|endoftext|>"))
    assert WordEncoder(tokenizer).encode(texts) == [one, one + end, b"", end]
    assert not any(end in ids for ids in WordEncoder(tokenizer, names_are_text=True).encode(texts))


def test_two_documents_replace_the_smallest():
    counts = np.zeros(11, int)
    counts[[6, 3, 2]] = 1, 1, 2
    assert packing.plan_sequences(counts, 10)[0] == ({6: 1, 2: 2}, 1)


def test_maximal_segments_match_their_definition(monkeypatch):
    monkeypatch.setattr(segments, "DRIFT", 0.125)  # sums are then exact
    draw = random.Random(3)
    for _ in range(200):
        n = draw.randint(1, 14)
        scored = [(i, draw.choice([-1.0, 0.5, 1.0, 2.0])) for i in range(n) if draw.random() < 0.7]
        value = [dict(scored).get(i, -segments.DRIFT) for i in range(n)]

        def split(a, b):  # the best segment, then the same to its left and right
            best = max(((sum(value[i:j]), i - j, -i) for i in range(a, b)
                        for j in range(i + 1, b + 1)), default=(0, 0, 0))
            if round(best[0], 9) <= 0:
                return []
            i, j = -best[2], -best[2] - best[1]
            return [*split(a, i), round(best[0], 9), *split(j, b)]

        assert [round(s, 9) for *_, s in segments.maximal_segments(scored)] == split(0, n)


def test_toxic_passages_are_learnt(spark):
    draw = random.Random(2)  # invented texts; "grr" and "bah" stand for insults
    rows = []
    for i in range(400):
        words = [f"w{draw.randint(0, 300)}" for _ in range(80)]
        if i % 4 == 0:
            words[20:26] = ["grr", "bah", "you", "grr", "bah", "grr"]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    data = spark.createDataFrame(rows + [(None, None, None), (999, "", None)],
                                 "doc_id bigint, text string, toxic int")
    model = segments.fit(data, data.where("doc_id < 300").select("doc_id", "toxic"))
    found = segments.find_toxic(data, model, F.col("doc_id")).collect()
    assert len(found) == 402
    held_out = [r for r in found if r.key is not None and 300 <= r.key < 400]
    assert all((r.score >= 0.5) == (r.key % 4 == 0) for r in held_out)
    assert all(r.passages[0].start == 20 for r in held_out if r.key % 4 == 0)


def test_empty_tables(spark, tokenizer_path):
    none = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(none).count() == 0
    assert simhash.keep_one_per_group(none).count() == 0
    assert cascade.keep_good(none).count() == 0
    index = phrase_index.build_index(none)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert phrase_index.coverage(index, phrase_index.search(index, items)).count() == 0
    pieces = packing.token_pieces(none, share_tokenizer(spark, tokenizer_path))
    assert packing.pack(pieces, ["doc_id", "piece"]).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert segments.find_toxic(none, segments.fit(none, labels), F.col("doc_id")).count() == 0
