"""Jobs over a folder of tables against brute force, and the whole pipeline over odd rows. The texts are made
up by these tests."""

import hashlib
import random
import re
import zlib

import pytest
import xxhash

import corpus_pipeline
from starweave.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents() -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(8)
    prose = lambda n: " ".join(draw.choice(["the", "of", "tree", "é", "sky", "Walk", "down", "far", "river"])
                               + draw.choice(["", "s", ".", "ing"]) for _ in range(n))
    shared, item = prose(50), prose(14)
    texts = [prose(draw.randint(25, 150)) for _ in range(40)]
    texts += [f"{prose(30)}\n{shared} {prose(20)}" for _ in range(4)] + [texts[0], texts[0] + " end"]
    texts += [f"{prose(25)} {re.sub('[a-z]', lambda m: m[0].upper(), item)} {prose(9)}", "", None, " \n", "word"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    return rows, [(7, item), (12, "no such words in any of the texts at all here"), (3, None), (40, item)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs, items = _documents()
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(0, 40, 3)], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


def test_repeated_passages(spark, folder):
    split = {i: _words(t) for i, t, *_ in _documents()[0]}
    windows = [(tuple(w[k:k + 35]), i, k) for i, w in split.items() for k in range(len(w) - 34)]
    places = {}
    for window, i, k in windows:
        places.setdefault(window, []).append((i, k))
    gone = {(i, k + j) for at in places.values() if len(at) > 1 for i, k in at for j in range(35)}
    expected = {i: (len(w), sum((i, k) in gone for k in range(len(w))),
                    _sha(" ".join(x for k, x in enumerate(w) if (i, k) not in gone))) for i, w in split.items()}
    assert {r[0]: tuple(r[1:]) for r in jobs.repeated_passages(spark, folder).collect()} == expected
    assert any(removed for _, removed, _ in expected.values())


def test_benchmark_overlap(spark, folder):
    lower = lambda t: _words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    docs, items = _documents()
    expected = {}
    for i, text, *_ in docs:
        words, hit, found = lower(text), set(), set()
        for item, wanted in items:
            wanted = lower(wanted)
            for window in {tuple(wanted[k:k + 10]) for k in range(max(1, len(wanted) - 9))} if wanted else ():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        found.add(str(item))
        expected[i] = (len(words), len(hit), len(found), _sha(",".join(sorted(found))), bool(hit))
    assert {r[0]: tuple(r[1:]) for r in jobs.benchmark_overlap(spark, folder).collect()} == expected
    assert any(e[4] for e in expected.values())


def test_near_duplicate_groups(spark, folder):
    prints = {}
    for i, text, *_ in _documents()[0]:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    group = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads along links
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {r[0]: tuple(r[1:]) for r in jobs.near_duplicate_groups(spark, folder).collect()} == {
        i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_toxicity_columns(spark, folder):
    rows = jobs.toxicity_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        i: zlib.crc32(str(i).encode()) % 5 == 0 for i, *_ in _documents()[0]}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_pipeline_takes_odd_rows(spark, folder, tokenizer_path, tmp_path):
    docs, _ = _documents()
    odd = [(None, docs[3][1], None, None, None), (None,) * 5, docs[5], docs[5]]
    for name, rows in (("odd", [(*r, "x") for r in docs + odd]), ("empty", [])):
        base = f"{tmp_path}/{name}"
        table = spark.createDataFrame(rows, f"{DOCS}, n_words string")  # clashes with a column of the stages
        table.write.parquet(f"{base}/documents.parquet")
        spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{base}/benchmark.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, base).columns == table.columns
        pieces = corpus_pipeline.run(spark, base).collect()
        assert bool(pieces) == bool(rows)
        assert {p.doc_id for p in pieces} <= {r[0] for r in rows} - {46}  # 46 holds a benchmark item
