import pytest

from tablesieve.llm.html_blocks import split_blocks
from tablesieve.llm.html_extraction import extract_main_text, extract_page_text
from tests.llm.corpus import sort_rows, table

# All pages are synthetic.
PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = "The council met on Monday, and after a long debate, it agreed to mend the bridge. Work starts in May."
SECOND_PARAGRAPH = "Residents, who had waited for years, welcomed the news. Some, however, doubt that the money will do."
ARTICLE_HTML = f"<h1>Bridge to be mended</h1><p>{FIRST_PARAGRAPH}<p>Yes.<ul><li>Steel<li>Stone</ul><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"Bridge to be mended\n{FIRST_PARAGRAPH}\nYes.\nSteel\nStone\n{SECOND_PARAGRAPH}"
)


def test_ratio_heuristics_extract_article_without_semantic_markup():
    links = "".join(
        f"<li><a href='/{i}'>Another story, number {i}, that you may like.</a>"
        for i in range(30)
    )
    page = (
        f"<div class=a><div>Daily News</div><ul>{links}</ul></div><div class=b><div class=c>{ARTICLE_HTML}</div>"
        "<div class=d><p>Buy our mugs!</p><p>Weather: sunny</p></div></div>"
        "<div class=e>Copyright 2020, Daily News.</div>"
    )
    assert extract_page_text(page) == ARTICLE_TEXT


def test_removes_marked_boilerplate_regardless_of_length():
    boilerplate = f"<p>{SECOND_PARAGRAPH * 9}</p>"
    page = (
        f"<title>{FIRST_PARAGRAPH}</title><body class='sidebar'><header>{boilerplate}</header>"
        f"<div id=cookieBar class=cookie-bar>{boilerplate}</div>"
        f"<div class='has-sidebar'><article><header><h1>Bridge to be mended</h1></header>{ARTICLE_HTML.partition('</h1>')[2]}"
        f"<div class='ad-slot'>{boilerplate}</div><p hidden>x</p><form>{boilerplate}</form><section id=comments>{boilerplate}</section>"
        f"</article><aside>{boilerplate}</aside></div><footer>{boilerplate}</footer>"
    )
    assert extract_page_text(page) == ARTICLE_TEXT


def test_extracts_very_short_article():
    assert (
        extract_page_text(
            f"<div class=ad>{FIRST_PARAGRAPH}</div><article><h1>Hi</h1><p>there</article>"
        )
        == "Hi\nthere"
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;&copy; </p>", ["a bc &lt; é ©"]),
        (
            "<script>var t='</p><p>x';</script><STYLE>p{}</STYLE><!-- <p>x --><P>a</P>",
            ["a"],
        ),
        ("<p title='a>b'>1 < 2 > 0</div></span></p>", ["1 < 2 > 0"]),
        ("<p><b>a<br><p>b<br>c", ["a", "b", "c"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        ("<p>a<svg/> b<button>Share</button></p><p>c<!-- open", ["a b", "c"]),
        (
            "<div class=site-header>a</div><div class='entry-header'>b</div><div class=7>c</div>",
            ["b", "c"],
        ),
        ('a<p class="never closed', ["a"]),
    ],
)
def test_split_blocks_handles_malformed_html(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(f"<p>{FIRST_PARAGRAPH}" * 20_000).count("\n") == 19_999
    assert (
        extract_page_text("<div>" * 20_000 + FIRST_PARAGRAPH + "</b>" * 20_000)
        == FIRST_PARAGRAPH
    )
    assert extract_page_text(f"a&#{'9' * 5000};b") == "a\ufffdb"


def test_returns_text_for_every_edge_case_row(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", ARTICLE_HTML),
        (3, "u", ARTICLE_HTML),
        (3, "u", ARTICLE_HTML),
        (4, "u", "<nav>x"),
    ]
    actual = extract_main_text(
        table(spark, rows, f"{PAGE_SCHEMA}, text string")
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (*row[:2], ARTICLE_TEXT if row[2] == ARTICLE_HTML else "") for row in rows
    )
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []
