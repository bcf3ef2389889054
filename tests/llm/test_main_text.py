"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re
import time

import pytest

from tallymill.llm import reports
from tallymill.llm.main_text import LineBlockExtractor
from tests.helpers import in_order, get_physical_plan, read_records, rows, table
from tests.llm.corpora import prose, with_extra_columns

extract = LineBlockExtractor().extract

BLOCKS = [
    "A title",
    *(
        " ".join(prose(seed, n_words).split())
        for seed, n_words in enumerate((70, 2, 90, 40, 1))
    ),
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section number {i}</a></li>' for i in range(8))
    + "</ul>"
)
ASIDE, LONG_ASIDE = prose(50, 20), prose(51, 400)

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p{{}}</style></head><header>{ASIDE}</header><nav>{LINKS}</nav>
        <main><article>{BODY}<footer>{ASIDE}</footer></article></main><aside>{LONG_ASIDE}</aside>""",
    "named boxes": f"""<body class="sidebar"><div id="cookieBanner">{ASIDE}</div><div class="page has-sidebar">
        <div class="post">{BODY}</div><div id="comments"><p>{LONG_ASIDE}</p></div></div><div class=footer>{ASIDE}""",
    "nameless boxes": f"""<div>{LINKS}</div><div>{ASIDE}</div><div><div>{BODY}</div></div>
        <div><div><b>Reader</b><p>{ASIDE}</p></div><div><b>Reader</b><p>{ASIDE}</p></div></div><div>{ASIDE}</div>""",
    "meaningless names": f"""<div class=a><a href=1>One</a> | <a href=2>Two</a> | <a href=3>Three and more</a></div>
        <div class=b>{BODY.replace("</h1>", "</h1><div class=c>")}</div></div>
        <div class=d><p>{LONG_ASIDE}</p><p>{LONG_ASIDE}</p></div>""",
    "a box set in": "<div class=b><h1>{}</h1><p>{}<div class=c><p>{}<p>{}</div><p>{}<p>{}</div><p>End".format(
        *BLOCKS
    ),
    "one name for all": f"""<div class=row><p>{ASIDE}<p>Open daily</div><div class=row>{BODY}</div>
        <div class=row><div class=row><b>Reader</b><p>{LONG_ASIDE}</div></div><div class=row><p>Us<p>{ASIDE}</div>""",
    "teasers": f"<main><article>{BODY}</article><p>{ASIDE}<article><h2>Next</h2>{LONG_ASIDE}</article></main>",
    "only teasers declared": f"<div>{BODY}</div><div><article><h2>Next</h2>{ASIDE}</article></div>",
    "long teasers declared": f"<div>{BODY}</div><div><article><h2>Next</h2>{LONG_ASIDE}</article></div>",
    "titled teasers declared": f"<article><h1>Next</h1>{ASIDE}</article><div>{BODY}</div>",
    "only comments declared": f"<div>{BODY}</div>"
    + f"<article><p>Reader<p>{LONG_ASIDE}</article>" * 3,
    "no title, teasers declared": f"<div><p>{'<p>'.join(BLOCKS)}</div>"
    + f"<article><p>{ASIDE}</article>" * 12,
    "main without the article": f"<main><p>{ASIDE}</main><div>{BODY}</div>",
    "a dive inside an article": f"<article>{BODY}<div><p>Reader<p>{ASIDE}</div></article>",
    "an article in boxes": "<article><div><h1>{}</h1><p>{}</div><div><p>{}<p>{}<p>{}</div><p>{}".format(
        *BLOCKS
    ),
    "a masthead": f"<title>Us</title><div><h1>Us</h1><p>Daily</div><article>{BODY.replace('h1', 'h2')}</article>",
    "table": f"<table><tr><td>{LINKS}<td>{'<br><br>'.join(BLOCKS)}<td>{ASIDE}</table>",
    "adverts inside": "<div>"
    + f'<div class="ad-slot">{ASIDE}</div>'.join(f"<p>{b}</p>" for b in BLOCKS)
    + "</div>",
    "comments as articles": f'<article>{BODY}</article><section class="comments"><article>{LONG_ASIDE}</article>',
    "comments by their heading": f"""<main>{BODY}<section><h2>12 Comments</h2><div><h2>Reader</h2><p>{LONG_ASIDE}</div>
        </section><div><h3>Related articles:</h3><p>{ASIDE}</div></main>""",
    "comments without a box": f"<article>{BODY}<h3>Kommentare (2)</h3>{ASIDE}<h4>Reader</h4><p>{LONG_ASIDE}</article>",
    "teasers before the title": f"<h3>Read more</h3><p>{ASIDE}</p><div>{BODY}</div>",
    "wrapped in a form": f"<form><p>{ASIDE}</p><main>{BODY}<form><label>Name</label></form></main></form>",
    "hidden and scripted": f"""<script>document.write("<p>{ASIDE}</p>")</script><!-- <p>{ASIDE} -->
        <DIV title="a > b">{BODY}<p hidden>{ASIDE}<p style="display: none">{ASIDE}</DIV><noscript>{ASIDE}</noscript>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract(LAYOUTS[layout]) == " ".join(BLOCKS)


def test_detects_text_spans_from_line_lengths():
    lengths = [30, 0, 0, 0, 8, 0, 500, 0, 0, 300, 2, 0, 0, 0, 50, 0, 0, 0, 700]
    assert list(LineBlockExtractor().stretches(lengths)) == [
        slice(4, 11),
        slice(18, 19),
    ]
    assert list(LineBlockExtractor().stretches([5, 0, 0, 0, 5])) == [
        slice(0, 1),
        slice(4, 5),
    ]
    assert list(LineBlockExtractor().stretches([0, 0])) == []


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>in<b>line</b> <a href=x>link</a>,\n\t a&nbsp;b<br>c",
            "inline link, a b c",
        ),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#x1F642; 1 < 2 & 3", "<p> &amp; é🙂 1 < 2 & 3"),
        (
            "<article><header><h1><a href=x>Hi</a></h1></header></article><div>longer than the article</div>",
            "Hi",
        ),
        (
            f"<title>Hi | Site</title><div id=a><h2>Hi</h2><p>Short</div><div id=b><p>{LONG_ASIDE}<p>Me too",
            "Hi Short",
        ),
        (
            "<h1>Comments</h1><p>a<h2>Comments on art</h2><p>b",
            "Comments a Comments on art b",
        ),
        ("<h1>Hi</h1><p>a<div><h3>Read more</h3><p>teaser</div><p>b", "Hi a b"),
        ("<h1>Hi</h1><p>a<h3>Read more</h3><p>b", "Hi a Read more b"),
        ("<h2><h1>Comments</h1></h2><p>a", "Comments a"),
        ("<h1>Hi</h1><h6>3 comments</h6><p>a", "Hi a"),
        ("no markup", "no markup"),
        ("<p>cut off</p></div></b><a href='x", "cut off"),
        (f"<nav>{LINKS}</nav><footer>{ASIDE}", ""),
        (LINKS, ""),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert extract(page) == text


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<div>", "</p>", "<script>", "&#", "<a b=c d='"],
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    extract(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_main_text_column_handles_edge_cases_without_shuffle(spark):
    pages = [
        None,
        "",
        "<p>twice",
        "<p>twice",
        f"<p>&#{'9' * 5_000};",
        "<article>" + "<p>on and on</p>" * 80_000,
    ]
    df = with_extra_columns(
        table(spark, "page_id long, html string", enumerate(pages)), "text"
    )
    extracted = df.select("page_id", LineBlockExtractor().main_text())
    assert rows(extracted) == list(
        enumerate(["", "", "twice", "twice", "�", " ".join(["on and on"] * 80_000)])
    )
    assert (
        "Exchange" not in get_physical_plan(extracted)
        and extracted.limit(0).collect() == []
    )


def test_main_text_report_matches_article_element_text(spark, odd_data_dir):
    def extract_article_text(page: str | None) -> str:
        inner_html = "".join(
            re.findall(r"<article>(.*)</article>", page or "", re.DOTALL)
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = [
        (r["page_id"], r["url"], extract_article_text(r["html"]))
        for r in read_records(odd_data_dir, "pages")
    ]
    report = reports.page_main_text(spark, odd_data_dir)
    assert get_physical_plan(report).count("ArrowEvalPython") == 1
    assert rows(report) == in_order((*page, len(page[2])) for page in pages)
