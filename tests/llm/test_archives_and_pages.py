"""Archives round trip and the main text of made-up pages."""

from __future__ import annotations

import base64
import hashlib

import pytest

from tidewater.llm import main_text, warc

PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    # Payloads made up to look like records, separators and truncated headers.
    record = warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc"
    pages = [(1, "u", "x"), (2, "u", warc.MAGIC + "x"), (3, "u", f"a\r\n\r\n{record}\r\n\r\n{record}"), (4, None, None),
             (5, "u", ""), (6, "u", f"x\r\n\r\n{warc.MAGIC}Content-Length: 99999\r\n\r\nzz"), (7, "u", "\r\n\r\n"),
             (8, "u", record + "\r\n\r\n"), (9, "a b\r\nq/WARC/1.1\r\n", "é\r\n\r\n" + warc.MAGIC), (10, "u", "x")]
    spark.createDataFrame(pages, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    last = {}
    for page_id, _, text in pages:
        last[text or ""] = page_id

    def expected(page_id, text):
        payload = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first = last[text or ""]
        return page_id, len(payload), digest, "response" if first == page_id else "revisit", None if first == page_id else first

    got = warc.archived_pages(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [expected(i, text) for i, _, text in pages]


def record(payload: str, version: str = "1.1", length: int | None = None) -> str:
    n = len(payload.encode()) if length is None else length
    return f"WARC/{version}\r\nWARC-Type: response\r\nContent-Length: {n}\r\n\r\n{payload}\r\n\r\n"


def test_archives_of_both_versions_and_broken_ones(spark, tmp_path):
    payloads = ["a", "", "b\r\n\r\nWARC/1.0\r\n", "é" * 5, "c"]
    for version in ("1.0", "1.1"):
        (tmp_path / f"v{version}").write_bytes("".join(record(p, version) for p in payloads).encode())
        got = warc.read_archives(spark, str(tmp_path / f"v{version}")).collect()
        assert sorted(r.payload_bytes for r in got) == sorted(len(p.encode()) for p in payloads)
    for k, wrong in enumerate((2, 0, 10_000)):
        (tmp_path / f"broken{k}").write_bytes((record("a") + record("b", length=wrong) + record("c") * 3).encode())
        with pytest.raises(ValueError, match="broken"):
            warc.read_archives(spark, str(tmp_path / f"broken{k}"))


def test_records_are_the_same_when_a_file_is_split_anew(spark, tmp_path, monkeypatch):
    """Each pass over the archive splits it in another way, as when executors come and go."""
    payloads = [f"{k}\r\n\r\nWARC/1.1\r\n{'x' * (k % 7)}" for k in range(300)]
    (tmp_path / "many").write_bytes("".join(map(record, payloads)).encode())
    write, size = warc.materialize, "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)

    def split_anew(df, name):
        out = write(df, name)
        spark.conf.set(size, "3000")
        return out
    monkeypatch.setattr(warc, "materialize", split_anew)
    try:
        got = warc.read_archives(spark, str(tmp_path / "many")).collect()
    finally:
        spark.conf.set(size, before)
    digest = lambda p: base64.b32encode(hashlib.sha1(p.encode()).digest()).decode()
    assert sorted(r.payload_digest for r in got) == sorted(map(digest, payloads))


def test_archives_of_odd_tables(spark, tmp_path):
    rows = [(1, "u", "é" * 3_000_000, "clash"), (2, None, None, None), (2, None, None, None), (None, "u", "x", "y")]
    table = spark.createDataFrame(rows, PAGES + ", header string")
    for name, pages, sizes in (("odd", table, [0, 0, 1, 6_000_000]), ("none", table.limit(0), [])):
        pages.write.parquet(str(tmp_path / name / "pages.parquet"))
        assert sorted(r.payload_bytes for r in warc.archived_pages(spark, str(tmp_path / name)).collect()) == sizes


def test_main_text_drops_what_repeats_on_a_site(spark):
    page = ('<html><head><title>t</title></head><body><div class="top">Our site</div><nav><a>x</a></nav>'
            '<div class="body"><h1>Title {0}</h1><p>One &amp; <b>two</b> {0}<br>\n three<p>Four {0}</div>'
            '<div id="comments"><p>Nice {0}</p></div><script>var a = "</p>{0}";</script><!-- <p>no</p> --><footer>f</footer>')
    rows = [(k, "http://a.example/x", page.format(k)) for k in range(8)]
    rows += [(10, None, None), (11, "http://b.example", "just text < more"), (12, "", "<article>A<header>B</header></article><p")]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[k] == f"Title {k}\nOne & two {k} three\nFour {k}" for k in range(8))
    assert got[10] == "" and got[11] == "just text < more" and got[12].startswith("A\nB")


def test_copies_of_a_page_are_no_boilerplate(spark):
    page = "<body><h1>Title {0}</h1><div>Story {0}</div><div class='ad'>Buy {1}</div><section>Our site</section>"
    rows = [(k, "http://twice.example/x", page.format(1, k)) for k in range(2)]
    rows += [(k, "http://often.example/x", page.format(max(k, 80), k)) for k in range(10, 110)]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[0] == got[1] == "Title 1\nStory 1\nOur site"
    assert all(got[k] == f"Title {max(k, 80)}\nStory {max(k, 80)}" for k in range(10, 110))


def test_classes_around_the_text_do_not_cut_it(spark):
    pages = ['<body class="has-sidebar"><article><p>Story {0}</p><p class="legal">All rights</p></article>',
             '<body class="menu"><div class="post comments-open"><p>Story {0}</p></div><div class="legal">All rights</div>',
             '<form><div class="sidebar layout"><main><p>Story {0}</p><p class="legal">All rights</p><p class="ad">Buy {0}</p></main></div>']
    rows = [(10 * n + k, f"http://{n}.example/{k}", page.format(k)) for n, page in enumerate(pages) for k in range(10)]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {page_id: f"Story {page_id % 10}" for page_id, *_ in rows}


def test_layout_around_a_text_does_not_cut_it(spark):
    """Made-up pages in the markup of page builders, of sites inside one form, and with adverts in a line of text."""
    body = "<h1>Title {0}</h1><p>Story {0} goes on for a while and then some more.</p>"
    pages = [f'<article><div class="elementor-widget">{body}</div><div class="share">Tell all {{0}}</div></article>',
             f'<form><input name="state"><div class="page">{body}</div></form><div class="widget">Also {{0}}</div>',
             '<article><h1>Title {0}</h1><p>Story {0} goes on <span class="ad">Buy <b>{0}</b> now</span>for a while'
             ' and then some more.<span class="ad">Never closed</p></article>',
             f'<div>{body}</div><form>Search {{0}} <input></form><div id="comments"><p>I read it {{0}} times, all of it, twice.</p></div>']
    rows = [(10 * n + k, f"http://{n}.example/{k}", page.format(k)) for n, page in enumerate(pages) for k in range(10)]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, PAGES)).collect()}
    story = "Title {0}\nStory {0} goes on for a while and then some more."
    assert got == {page_id: story.format(page_id % 10) for page_id, *_ in rows}


def test_a_branch_is_as_important_as_its_text():
    nodes = [(":body/div.story/p", 1.0, 50, 9000), (":body/div.end/p", 0.05, 50, 900), (":body/div.end/em", 0.6, 50, 60), (":body/h1", 0.9, 50, 500)]
    assert main_text.unimportant(nodes) == [":body/div.end/em", ":body/div.end/p"]


def test_pages_with_odd_rows(spark):
    long = "<article>" + "<p>word</p>" * 20_000
    rows = [(1, "u", long), (1, "u", long), (2, None, ""), (3, "u", None)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], PAGES + ", text string, host int")
    assert sorted((r.page_id, r.n_chars) for r in main_text.main_text(table).collect()) == [(1, 99_999), (1, 99_999), (2, 0), (3, 0)]
    assert main_text.main_text(table.limit(0)).count() == 0
