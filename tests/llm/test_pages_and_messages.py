"""Web pages, archives, quoted messages and token files, all made up by these tests."""

import hashlib
import base64

import numpy as np

from starweave.llm import host_paths, quotes, separators, warc
from starweave.llm.page_blocks import Page

ARTICLE = "A sentence that is long enough to count as prose, with a clause and an end. " * 2


def _text(html):
    page = Page(html)
    return page.text(page.best())


def test_article_without_its_surroundings():
    html = f"""<html><head><title>T</title><style>p{{}}</style><body><header><h1>Site</h1></header>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>A &amp; B</h1><p>{ARTICLE}<br>more&nbsp;text <script>if (a<b) x("</p>")</script>
      <p>Unclosed<ul><li>one<li>two</ul><form>Name</form></article>
      <section class="comments"><p>{ARTICLE * 5}</p></section><footer>(c)</footer>"""
    assert _text(html) == f"A & B\n\n{ARTICLE}more text\n\nUnclosed\n\none\n\ntwo"


def test_short_lines_stay_with_their_article():
    cells = "".join(f"<tr><td>city {i}<td>{i}" for i in range(25))
    expected = "\n\n".join([ARTICLE.strip(), *[t for i in range(25) for t in (f"city {i}", str(i))]])
    links = cells.replace("city", "<a href=/c>town</a> city")
    for tag in ("article", "div"):
        page = f"<div><a href=/>Home</a></div><{tag}><div><p>{ARTICLE}</div><table>{cells}</table></{tag}>"
        assert _text(page) == expected
        assert _text(page.replace("<table>", "<div><table>").replace("</table>", "</table></div>")) == expected
    assert _text(f"<article><div>{ARTICLE}</div><table>{links}</table></article>") == expected.replace(
        "city", "town city")


def test_broken_pages_have_a_result():
    assert _text("") == "" and _text("plain") == "plain" and _text("<p") == ""
    assert _text("<div>" * 3000 + "deep") == "deep"
    assert _text('<p class="a>x</p>') == "x" and _text("a < b") == "a < b"


def test_host_outvotes_an_odd_page(spark):
    usual = f'<div class="story-1"><p>{ARTICLE}</p></div><div class="extra"><p>short</p></div>'
    odd = f'<div class="story-2"><p>News.</p></div><div class="extra"><p>{ARTICLE * 3}</p></div>'
    rows = [(i, "http://a.example/x", usual, "k") for i in range(3)]
    rows += [(3, "http://A.example/y", odd, "k"), (4, None, None, None), (4, "bad url", "", "k")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    found = host_paths.extract_text(pages)
    assert found.columns == ["page_id", "url", "path", "text"]
    assert sorted((r.page_id, r.text) for r in found.collect()) == [
        *[(i, ARTICLE.strip()) for i in range(3)], (3, "News."), (4, ""), (4, "")]


def test_article_in_several_containers():
    part, links = f'<div class="part"><p>{ARTICLE}</p></div>', "<div><a href=/>Buy this now</a></div>"
    usual = Page(f'<div class="item">{part}</div>{links}')
    path, one = usual.elements[usual.best()].path, ARTICLE.strip()
    assert path == ">div.item>div.part" and usual.text_at(path) == one
    last = '<div class="part">The end.</div>'
    split = f'<div class="item">{part}{links}<h2>Next</h2>{part}<ul><li>a</ul>{last}</div>{links}'
    assert Page(split).text_at(path) == f"{one}\n\nNext\n\n{one}\n\na\n\nThe end."
    loose = f'<div class="item">{part}<p>{ARTICLE}</div><div><p>{ARTICLE}</div>'
    assert Page(loose).text_at(path) == f"{one}\n\n{one}"
    assert Page(f'<div class="item">{part}<div class="part"><a href=/>Older</a></div></div>').text_at(path) == one
    columns = f'<div id="top">Monday</div><div><p>{ARTICLE}</div><div id="low">Since 1990</div>'
    assert Page(columns).text_at(">div") == one and Page(columns).text_at(">main") == ""


def test_one_word_in_a_class_drops_no_article():
    story = f'<h2 id="cookies">A</h2><p>{ARTICLE}</p><h2 id="related-work">B</h2><p>{ARTICLE}</p>'
    expected = f"A\n\n{ARTICLE.strip()}\n\nB\n\n{ARTICLE.strip()}"
    beside = f"""<div class="sidebar"><p>{ARTICLE}</p></div><div class="cookie-notice">{ARTICLE}</div>
      <section id="comments"><article><p>{ARTICLE * 9}</p></article></section>
      <div class="related"><article>{ARTICLE}</article></div>"""
    for topic in ("news", "social", "advertising", "search"):
        page = f'<body><article class="post category-{topic} tag-{topic}">{story}</article>{beside}'
        assert _text(page) == expected
    for wrapper in ('<div class="content-sidebar-wrap">', '<section id="search">', '<div class="discussion">',
                    '<div class="widget social">'):
        end = f"</{wrapper[1:].split()[0]}>"
        assert _text(f"<body>{wrapper}<div>{story}</div><div class=sidebar>{ARTICLE}</div>{end}") == expected
    part = f'<section id="notices"><h2>C</h2><p>{ARTICLE}</section>'
    assert _text(f"<article>{story}{part}</article>") == f"{expected}\n\nC\n\n{ARTICLE.strip()}"


def test_deep_containers_keep_paths_of_their_own():
    page = Page('<div class="a-long-name-of-a-class">' * 200 + "<div>x</div><section>y</section>")
    paths = {b.text: page.elements[b.owner].path for b in page.blocks}
    assert paths["x"] != paths["y"] and max(map(len, paths.values())) < 1100
    assert len({e.path for e in page.elements}) == len(page.elements)


def test_form_around_the_page():
    search = "<form><label>Find</label><input name=q>in all pages<button>Go</button></form>"
    story = f"<h1>A</h1><p>{ARTICLE}</p>"
    controls = "<label>Mail</label><select><option>x</select><textarea>y</textarea>"
    for inner in (f"<div>{story}</div>", f"<article>{story}</article>", f"<main>{story}</main>"):
        assert _text(f"<body><form id=aspnetForm>{search}{inner}{controls}</form>") == f"A\n\n{ARTICLE.strip()}"
    assert _text(f"<body>{search}<div>{story}{search}</div>") == f"A\n\n{ARTICLE.strip()}"
    beside = f"<section class=comments>{ARTICLE * 3}</section><div><p>{ARTICLE * 3}</div>"
    assert "A\n\n" in _text(f"<body><form><article>{story}</article></form>{beside}")


def test_archives_round_trip(spark):
    html = ["<p>é</p>" * 50, "", None, "<p>same</p>", "<p>same</p>", "<p>same</p>"]
    html += [f"<html><body><p>page {i} of the archive</p></body></html>" * 9 for i in range(300)]
    rows = [(i, f"http://x.example/{i} \n", h) for i, h in enumerate(html)] + [(None, None, "<p>same</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    assert len(found) == len(rows)
    for i, _, h in rows:
        payload, r = (h or "").encode(), found[i]
        original = {"": 2, None: 2, "<p>same</p>": 5}.get(h, i)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to, r.payload) == (
            ("response", None, h or "") if i == original else ("revisit", original, ""))


def test_archive_starts_with_its_dictionary():
    records = [warc.format_record(i, None, f"<p>record {i}</p>".encode() * 20, "D", None, "now")
               for i in range(500)]
    archive = warc.compress_records(records)
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    assert [w["X-Page-ID"] for w, _, _ in warc.read_records(archive)] == [str(i) for i in range(500)]
    assert len(archive) < len(b"".join(records)) / 3


def test_archive_of_large_pages_has_a_dictionary():
    draw = np.random.default_rng(1)
    words = np.array([draw.bytes(4).hex() for _ in range(5000)])
    records = [warc.format_record(i, None, " ".join(draw.choice(words, 70_000)).encode(), "D", None, "now")
               for i in range(56)]
    archive = warc.compress_records(records)
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    assert [p for _, _, p in warc.read_records(archive)] == [
        r.split(b"\r\n\r\n", 2)[2][:-4] for r in records]


def test_replies_follow_what_they_quote(spark):
    mails = [  # invented mails
        (1, 10, "Shall we meet?\n\nAt noon."), (2, 20, "Yes.\n\n> shall we  MEET?\n> "),
        (3, 30, "Good.\n> Yes.\n>> Shall we meet?"), (4, 5, "Yes."), (5, 40, "> never written\nHm"),
        (6, 50, ">> Shall we meet?\nlate"), (7, 60, None), (None, 1, "x"), (3, 31, "repeat")]
    found = quotes.conversations(spark.createDataFrame(mails, "message_id long, sent long, text string"))
    assert sorted((r.id, r.conversation_id, r.depth, r.reply_to, r.text) for r in found.collect()) == [
        (1, 1, 0, None, "Shall we meet?\n\nAt noon."), (2, 1, 1, 1, "Yes."), (3, 1, 2, 2, "Good."),
        (4, 4, 0, None, "Yes."), (5, 5, 0, None, "Hm"), (6, 1, 1, 1, "late"), (7, 7, 0, None, "")]


def test_parts_of_paragraphs_find_their_source(spark):
    first = "The first line of a paragraph.\nIts second line says more.\nIts third line ends it."
    mails = [  # invented mails
        (1, 10, first), (2, 20, "On Monday, A <a@b.example> wrote:\n> Its second line says more.\n\nIndeed."),
        (3, 30, "Both.\r\n\r\nOn Tuesday, at noon, B\r\nwrote:\r\n\r\n > Indeed.\r\n > On Monday, A wrote:\r\n"
                " > > its SECOND line\r\n > > says more.\r\n"),
        (4, 40, "> Its second line says more.\n> Its third line ends it.\nShe wrote:\nnothing > this\n\n\n> x"),
        (5, 50, "> Not from here.\n> Both.\nNo source")]
    found = quotes.conversations(spark.createDataFrame(mails, "message_id long, sent long, text string"))
    assert sorted((r.id, r.conversation_id, r.depth, r.reply_to, r.text) for r in found.collect()) == [
        (1, 1, 0, None, first), (2, 1, 1, 1, "Indeed."), (3, 1, 2, 2, "Both."),
        (4, 1, 1, 1, "She wrote:\nnothing > this"), (5, 5, 0, None, "No source")]


def _links_by_hand(parts):
    """Every quote with the last earlier writer of the same, by comparing all pairs."""
    return sorted((i, sent, rank, h, max(((s, j) for j, s, r, g in parts if (r, g) == (0, h) and s < sent),
                                         default=None)) for i, sent, rank, h in parts if rank)


def test_common_passages_are_cut_into_spans(spark):
    rng = np.random.default_rng(3)
    parts = [(i, int(rng.integers(-40, 400)), int(rng.integers(0, 4)), int(rng.integers(0, 9)) // 4)
             for i in range(700)]
    parts += [(-1, -(1 << 63), 0, 0), (-2, (1 << 63) - 1, 2, 0), (-3, 5, 2, 77), (-4, 5, 0, 78)]
    rows = spark.createDataFrame(parts, "id long, sent long, rank int, hash long")
    for common in (7, 100_000):
        got = [(r.id, r.sent, r.rank, r.hash, r.source and tuple(r.source))
               for r in quotes.link_quotes(rows, common).collect()]
        assert sorted(got, key=repr) == sorted(_links_by_hand(parts), key=repr)


def test_long_chains_and_long_mails(spark):
    mails = [(i, i, f"Mail number {i} of the chain." + (f"\n> Mail number {i - 1} of the chain." if i else ""))
             for i in range(300)]
    long = "\n".join(f"line {i} of a very long paragraph" for i in range(200_000))
    mails += [(1000, 1000, long), (1001, 1001, "Yes.\n> line 150000 of a very long paragraph")]
    found = {r.id: r for r in quotes.conversations(
        spark.createDataFrame(mails, "message_id long, sent long, text string")).collect()}
    assert len(found) == 302 and found[1000].text == long and found[1001].reply_to == 1000
    assert all((found[i].conversation_id, found[i].depth) == (0, i) for i in range(300))
    none = quotes.conversations(spark.createDataFrame([], "message_id long, sent long, text string, id string"))
    assert none.collect() == []


def test_boundaries_do_not_depend_on_blocks(spark, scratch):
    files = {"a": [5, 5, 0, 0, 7, 7, 7, 0, 9], "b": [], "c": [0], "d": [1] * 11 + [0]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{scratch}/{name}.bin")
    expected = {("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 3, True), ("a", 3, 8, 1, False),
                ("c", 0, 0, 0, True), ("d", 0, 0, 11, True)}
    for block in (1, 2, 3, 100):
        blocks = separators.find_separators(separators.token_files(spark, scratch), 0,
                                            block_tokens=block)
        rows = separators.document_lengths(blocks).collect()
        assert {(r.file[-5], *r[1:]) for r in rows} == expected and len(rows) == len(expected)
