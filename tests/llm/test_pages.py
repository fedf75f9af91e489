"""Main text and archives of small made-up pages."""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyarrow import fs

from linkrank.llm import main_text, warc_bundles

SCHEMA = "page_id long, url string, html string"


def article(page: str) -> list[str]:
    return main_text.choose_blocks(main_text.parse_page(page)[0], []).split("\n")


def test_article_text_without_what_surrounds_it():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
    <article><h1>Big &amp; small</h1><p>One<b>two</b><br>three<p>Four
    five<div class="share">Share</div><form>Mail</form><script>x="</p>"</script><!-- no --></article>
    <div id="comments"><article>First!</article></div><aside>More</aside><footer>&copy; A</footer>"""
    assert article(page) == ["Big & small", "Onetwo three", "Four five"]


def test_figures_keep_their_text_in_page_order():
    page = "<article><p>Before<figure><pre>x = 1</pre><img><figcaption>A listing</figcaption></figure><p>After</article>"
    assert article(page) == ["Before", "x = 1", "A listing", "After"]


def test_sections_named_like_site_parts_stay_in_an_article():
    names = ['id="related-work"', 'class="share-prices"', 'id="social-history"', 'class="menu-planning wide"']
    sections = "".join(f"<section {name}><p>Part {i}</p></section>" for i, name in enumerate(names))
    page = f'<div class="site-menu">Menu</div><article>{sections}<div class="big ad">Buy</div><div id="comments">First!</div></article>'
    assert article(page) == ["Part 0", "Part 1", "Part 2", "Part 3"]


def test_a_teaser_does_not_hide_the_story():
    page = "<body><div><p>The long main story of this page</p></div><article>Next one</article></body>"
    assert article(page) == ["The long main story of this page", "Next one"]


def test_deep_nesting_takes_linear_time():
    blocks, subtrees = main_text.parse_page("<div>word " * 100_000 + "</p></section>" * 100_000)
    assert len(blocks) == len(subtrees) == 100_000
    assert main_text.choose_blocks(blocks, [s[1:] for s in subtrees]) == ""
    assert len(main_text.choose_blocks(blocks, [])) == 499_999


def test_subtrees_that_recur_on_a_host_are_deleted(spark):
    box = "<div><p>Read our best stories</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<body>{box}<div><p>Story {i}</p></div>") for i in range(12)]
    rows += [(20, "http://b.example/", f"<body>{box}"), (21, None, None), (22, "http://a.example/", "")]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"Story {i}" for i in range(12)} | {20: "Read our best stories", 21: "", 22: ""}
    assert main_text.main_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_an_article_under_many_addresses_stays(spark):
    page = "<body><nav>Visit {0}</nav><article><div><p>The same story</p></div></article>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(15)]
    got = main_text.main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 15 and {r["text"] for r in got} == {"The same story"}


def test_site_parts_leave_short_articles_but_rare_repeats_stay(spark):
    promotion = "<div><section>Read all our stories for a small sum each month</section><section>Order today</section></div>"
    rows = [(i, f"http://a.example/{i}", f"<body><article><p>Short story {i}</p>{promotion}</article>") for i in range(12)]
    table = "<table><td>Win<td>Loss</table>"
    rows += [(i, f"http://b.example/{i}", f"<body><article><p>Match number {i}</p>{table * (i % 20 == 0)}</article>") for i in range(100, 340)]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i] == f"Short story {i}" for i in range(12))
    assert all(got[i] == f"Match number {i}" + "\nWin\nLoss" * (i % 20 == 0) for i in range(100, 340))


def test_repeated_page_ids_keep_their_own_payloads(spark):
    rows = [(1, "a", "x"), (1, "b", "y"), (2, "c", "x"), (3, "d", "y"), (1, "e", "z")]
    index = warc_bundles.write_bundles(spark.createDataFrame(rows, SCHEMA), warc_bundles.shared_folder(spark))
    got = {(r["url"], r["page_id"], r["refers_to"]) for r in warc_bundles.read_records(index).collect()}
    assert got == {("a", 1, 2), ("b", 1, 3), ("c", 2, None), ("d", 3, None), ("e", 1, None)}


def test_pages_survive_the_archive(spark):
    rows = [(i, f"http://a/{i}", "same" if i % 3 == 0 else f"<p>ä{i}" * 5000) for i in range(60)] + [(90, None, None), (91, "u", "")]
    index = warc_bundles.write_bundles(spark.createDataFrame(rows, SCHEMA), warc_bundles.shared_folder(spark))
    got = {r["page_id"]: r for r in warc_bundles.read_records(index).collect()}
    assert len(got) == 62 and got[57]["record_type"] == "response" and got[90]["refers_to"] == 91
    for i, _, html in rows:
        r = got[i]
        stored = got[r["refers_to"]] if r["record_type"] == "revisit" else r
        assert bytes(stored["payload"]).decode() == (html or "") and r["payload_digest"] == stored["payload_digest"]
        assert r["payload_bytes"] == len((html or "").encode())
    system, path = fs.FileSystem.from_uri(index.first()["bundle"])
    with system.open_input_file(path) as file:
        plain = zstandard.ZstdDecompressor().stream_reader(pa.BufferReader(file.read()), read_across_frames=True).read()
    assert plain.count(b"WARC/1.1\r\n") >= 1
