"""Page text and the web archive, on small made-up pages."""

import gzip
import hashlib
import time
from pathlib import Path

import pytest

from tubetally.llm import page_text, web_archive

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 text.<p>Second one is a longer paragraph with many words in it.</p><ul><li>point</li></ul>
<div id="comments"><p>Reader says no</p></div></article><form>Name</form><footer>&copy; x</footer></body></html>"""
TEXT = "A & B\n\nFirst bold text.\n\nSecond one is a longer paragraph with many words in it.\n\npoint"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (PAGE, TEXT),
        (PAGE.split("</ul>\n<div id")[0], TEXT),
        ("<p>Only a paragraph that is here.</p>", "Only a paragraph that is here."),
        ("", ""),
        ("<nav>menu</nav>", ""),
        ("plain words", "plain words"),
    ],
)
def test_main_text(html, text):
    assert page_text.main_text(html) == text


@pytest.mark.parametrize("wrap", ["<p>{}</p>", "<div>{}</div>"])
def test_short_blocks_of_a_page_without_an_article(wrap):
    blocks = ["long words " * 70 + str(i) for i in range(5)]
    points = [f"a short point of the list {i}" for i in range(8)]
    inner = "".join(map(wrap.format, blocks)) + "<ul>" + "".join(f"<li>{point}</li>" for point in points) + "</ul>"
    links = "<div>" + '<a href="/">Home</a> ' * 5 + "</div>"
    for body in (f"<div><h1>The title</h1>{inner}</div>", f"<div><h1>The title</h1></div><div>{inner}</div>"):
        html = f"<html><body>{links}{body}<div class=footer>Imprint</div></body></html>"
        assert page_text.main_text(html).split("\n\n") == ["The title", *blocks, *points]


ARTICLE = "<article><h1 id='notice-of-change'>The title</h1><p>{}</p>{}</article>".format("Long words in a row. " * 20, "{}")
WORK = "Earlier work measured the same thing. " * 10


@pytest.mark.parametrize("page", [
    "<div class='has-sidebar'>{}</div>", "<div class='comments-open'><div>{}</div></div>", "<form action='/'><label>Find</label>{}</form>",
    "<div class='sidebar'><ul><li>Other pages</li></ul></div>{}<div id='comments'><article class='comment'>" + "I don't agree. " * 90 + "</article></div>",
])
def test_names_of_elements_around_an_article_do_not_remove_it(page):
    html = page.replace("{}", ARTICLE.replace("{}", f"<div class='related-work'><p>{WORK}</p></div><div class='related links'>See also</div>"))
    assert page_text.main_text(html).split("\n\n") == ["The title", ("Long words in a row. " * 20).strip(), WORK.strip()]


def test_threshold_leaves_out_poor_lines_of_a_page_without_an_article():
    links = "".join(f"<li><a href='/{i}'>Page <b>{i}</b></a></li>" for i in range(30))
    text = "<p>" + "</p><p>".join(f"Paragraph {i} has many words and no tags. " * 5 for i in range(6)) + "</p>"
    found = page_text.main_text(f"<body><div><ul>{links}</ul></div><div>{text}</div><div><ul>{links}</ul></div></body>")
    assert len(found.split("\n\n")) == 6 and "Page" not in found


def test_deeply_nested_pages_take_linear_time():
    start = time.perf_counter()
    found = page_text.main_text("<div>word </b>" * 20_000)
    assert found.count("word") == 20_000 and time.perf_counter() - start < 5


@pytest.fixture(scope="module")
def pages(spark):
    long, other = "<p>" + "é" * 600, "<p>" + "b" * 1200
    rows = [(1, "u1", long), (2, "u2\r\nX: y", long), (3, None, long), (4, "u", "s"), (5, "u", "s"), (6, "u", None), (7, "u", other)]
    return spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, key string")


def test_archive_round_trip(pages):
    records, payloads = web_archive.archive(pages)
    assert payloads.count() == 4
    found = {row.page_id: row for row in web_archive.read_back(web_archive.reconstruct(records, payloads)).collect()}
    for row in pages.collect():
        payload = (row.html or "").encode()
        revisit = row.page_id in (1, 2)
        assert tuple(found[row.page_id]) == (
            row.page_id, len(payload), hashlib.sha1(payload).hexdigest(),
            "revisit" if revisit else "response", 3 if revisit else None, True,
        )


def test_exported_records_parse_by_their_length(pages, tmp_path):
    web_archive.write_warc(web_archive.reconstruct(*web_archive.archive(pages)), str(tmp_path / "warc"))
    kinds = []
    for file in Path(tmp_path / "warc").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in header.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert header.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n" and b"X" not in fields
            kinds.append(fields[b"WARC-Type"])
            data = rest[size + 4 :]
    assert sorted(kinds) == [b"response"] * 5 + [b"revisit"] * 2


def test_empty_table(pages):
    assert page_text.extract(pages.limit(0)).count() == 0
    assert web_archive.read_back(web_archive.reconstruct(*web_archive.archive(pages.limit(0)))).count() == 0
