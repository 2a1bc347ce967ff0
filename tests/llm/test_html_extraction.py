"""Tests for HTML article extraction. All sites and pages are synthetic."""

import html
import random
import re

import pytest

from pricetide.llm import html_extraction, queries
from pricetide.llm.html_extraction import article_text, extract_articles, learn_wrappers
from pricetide.llm.markup import parse_page
from pricetide.llm.wrappers import Slot, from_json, generalise, build_page_pattern
from tests.llm.corpora import sort_rows, generate_prose, read_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def expression(*pages: str) -> str:
    return generalise(
        [build_page_pattern(parse_page(page)[0]) for page in pages]
    ).expression()


def test_mismatches_generalise_to_optional_and_repeated_patterns():
    assert (
        expression("<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e<p>f")
        == "page(h1(#text) h2(#text)? p(#text)+)"
    )
    one_entry = "<dt>a<dd>b</dd><p>c"
    two_entries = "<dt>a<dd>b<dt>c<dd>d<dd>e</dd><p>f"
    assert (
        expression(one_entry, two_entries)
        == expression(two_entries, one_entry)
        == "page((dt(#text) dd(#text)+)+ p(#text))"
    )
    assert expression(two_entries, "<p>g") == "page((dt(#text) dd(#text)+)* p(#text))"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>caf&eacute; &amp;lt; &#x1F600;\n\t<b>bo</b>ld<br>next<p>two",
            "café &lt; 😀 bold next\ntwo",
        ),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>no --><P title='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1></header><p>Body<footer>Tags</footer>",
            "Title\nBody",
        ),
        (
            "<article><p>One<div class='ad-slot'>Buy</div><form>Name</form><p>Two <span class=ad>Buy</span>",
            "One\nTwo",
        ),
        (
            "<main><p>Short</main><div id=comments><article>A comment that is far longer</article></div>",
            "Short",
        ),
        (
            "<form><div class=with-sidebar><h1>Title</h1><p>All in a form<aside>Side",
            "Title\nAll in a form",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><p hidden>f",
            "a\nb\nc\nd\ne",
        ),
        ("</div>plain text<script>never closed", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>x<h2>y</h2>" * 20_000, "\n".join("xy" * 20_000)),
        ("<nav><a href=/>Home</a></nav>", ""),
        (
            "<p>See<p><a href=/x>the source</a><ul><li><a href=/>Home</a></ul>",
            "See\nthe source",
        ),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        (
            "<article class='post has-comments tag-social'><p>Body</article><div class=comments>Long remark",
            "Body",
        ),
        (
            "<div class='layout withSidebar'><p>Body<aside>Side</aside></div><footer>A far longer footer",
            "Body",
        ),
        (
            "<article><p>Body<div class=commentList>No</div><div class=adSlot>No</div><div id=ad1>No",
            "Body",
        ),
        ("<article><p id=x-ad12-f>One<p class=xAdQz>Two", "One\nTwo"),
        (
            "<article><h1>Title</h1><p>Body<section><article><p>A reader's remark</article></section>",
            "Title\nBody",
        ),
        ("<article><h1>Title</h1><article><p>Body</article></article>", "Title\nBody"),
        ("<p>One <video>No player</video><b hidden>no</b><img class=ad>two", "One two"),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
    ],
    ids=range(21),
)
def test_extracts_article_text_from_single_page(page, text):
    assert article_text(page) == text


def make_non_semantic_site(n_pages: int) -> list[tuple[str, str]]:
    """Generate (HTML, expected article text) pairs for a site with no semantic markup."""
    rng, pages = random.Random(1), []
    for _ in range(n_pages):
        title, teaser, comment = (" ".join(generate_prose(rng, 6)) for _ in range(3))
        paragraphs = [
            " ".join(generate_prose(rng, rng.randrange(1, 80)))
            for _ in range(rng.randrange(1, 6))
        ]
        page = (
            "<div><ul><li><a href=/>Home</a><li><a href=/news>News</a></ul></div>"
            f"<div><h1>{title}</h1><h4>Printed on recycled electrons</h4><p>{'<p>'.join(paragraphs)}"
            f"<h5>Tell your friends about us</h5></div><div><h3>Also read</h3><p>{teaser}</div>"
            f"{f'<div><blockquote>{comment}</blockquote></div>' * rng.randrange(3)}<div>Made-up Media Ltd</div>"
        )
        pages.append((page, "\n".join([title, *paragraphs])))
    return pages


@pytest.mark.parametrize("broadcast_bytes", [2**24, 0])
def test_wrappers_extract_articles_without_semantic_markup(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cases = [
        (n, f"https://me@Site.example:80/{n}", *page)
        for n, page in enumerate(make_non_semantic_site(30))
    ]
    cases += [(50, "http://copies.example/", "<h1>Only</h1><p>page", "Only\npage")] * 15
    cases += [
        (51, None, "<p>No address", "No address"),
        (None, "junk", "", ""),
        (52, "http://site.example", None, ""),
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA)
    pages = pages.selectExpr("*", "1 AS host", "2 AS wrapper", "3 AS text")
    wrappers = learn_wrappers(pages)
    assert sorted(wrappers.collect()) == sorted(
        learn_wrappers(pages.coalesce(1)).collect()
    )
    extracted = map(tuple, extract_articles(pages, wrappers).collect())
    assert sort_rows(extracted) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


# Maps each host to (HTML template, expected article template). Placeholders get different words on each page.
SITES = {
    "copies": (
        "<div class=ad>{body}</div><article><h1>Same</h1><p>Short</article>",
        "Same\nShort",
    ),
    "recipes": (
        "<article><h1>{title}</h1><h2>Needs</h2><p>{lead}<div>Sign up</div><h2>Steps</h2><p>{body}<h3>Like us</h3>",
        "{title}\nNeeds\n{lead}\nSteps\n{body}",
    ),
    "tables": (
        "<article><p>{body}<table><tr><th>Name<th>Open<tr><td>{title}<td>yes</table></article>",
        "{body}\nName\nOpen\n{title}\nyes",
    ),
    "remarks": (
        "<article><h1>{title}</h1><p>{lead}<section><h3>Readers say</h3><article><p>{body}</article></section>",
        "{title}\n{lead}",
    ),
    "headed": (
        "<main><header><h1>{title}</h1></header><div><p>{body}</div></main>",
        "{title}\n{body}",
    ),
    "boxed": (
        "<div><h1>Boxed News</h1></div><div class=post><div class=top><h1>{title}</h1></div>"
        "<div class=lead>{lead}</div><div class=text><p>{body}</div></div>",
        "{title}\n{lead}\n{body}",
    ),
    "branded": (
        "<div id=all><div><h1>Brand</h1></div><div><p>{body}</div><div><h3>{title}</h3></div></div>",
        "{body}",
    ),
}


def test_wrappers_extract_complete_articles_across_layouts(spark):
    rng, cases = random.Random(2), []
    for host, templates in SITES.items():
        for _ in range(12):
            fields = {
                name: " ".join(generate_prose(rng, size))
                for name, size in (("title", 4), ("lead", 8), ("body", 60))
            }
            cases.append(
                (
                    len(cases),
                    f"https://{host}.example/",
                    *(template.format(**fields) for template in templates),
                )
            )
    pages = spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA)
    extracted = extract_articles(pages, learn_wrappers(pages)).collect()
    assert len(extracted) == len(cases)
    assert {
        url for page_id, url, text in extracted if text != cases[page_id][3]
    } == set()


@pytest.mark.parametrize("broadcast_bytes", [2**24, 0])
def test_removes_boilerplate_when_host_needs_multiple_wrappers(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    site = make_non_semantic_site(60)

    def make_menu(n_classes: int) -> str:
        class_names = " ".join(
            "".join(rng.choices("bcdfghklm", k=9)) for _ in range(n_classes)
        )
        return f"<nav class='{class_names}'></nav>"

    menus = {
        "one-long": [make_menu(450)] * 12,
        "each-long": [make_menu(1200) for _ in range(12)],
        "many-short": [make_menu(40) for _ in range(60)],
        "common-and-rare": [make_menu(300)] * 20 + [make_menu(2000)],
        "plain": [""] * 12,
    }
    cases = [
        (n, f"https://{host}.example/", nav + page, text)
        for host, navs in menus.items()
        for n, (nav, (page, text)) in enumerate(zip(navs, site))
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], PAGE_SCHEMA)
    wrappers = learn_wrappers(pages)
    assert sorted(extract_articles(pages, wrappers).collect()) == sorted(
        (n, url, text) for n, url, _, text in cases
    )

    def count_chars(pattern) -> int:
        return (
            pattern.slot.chars
            if pattern.slot
            else sum(map(count_chars, pattern.children))
        )

    wrapper_rows = sorted(wrappers.collect())
    assert len(wrapper_rows) > len(menus)
    input_chars = sum(
        count_chars(build_page_pattern(parse_page(page)[0])) for _, _, page, _ in cases
    )
    assert (
        sum(count_chars(from_json(row.wrapper)) for row in wrapper_rows) == input_chars
    )
    if broadcast_bytes:
        assert wrapper_rows == sorted(learn_wrappers(pages.coalesce(1)).collect())


def test_slot_can_be_boilerplate_in_one_wrapper_and_content_in_another():
    boilerplate = Slot([1], [1], 9, 0, ())
    content = Slot([2], [2], 9, 0, ())
    pages = list(range(16))
    assert boilerplate.informed([1, 1, 2], pages).is_fixed
    assert not content.informed([1, 1, 2], pages).is_fixed
    assert boilerplate._replace(pages=pages).informed(list(range(16)), pages).is_fixed


def test_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([], PAGE_SCHEMA)
    assert extract_articles(pages, learn_wrappers(pages)).collect() == []


def test_query_returns_text_blocks_of_each_article_element(spark, tables):
    def extract_block_text(page: str) -> str:
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        return "\n".join(filter(None, blocks))

    expected = {
        row["page_id"]: (row["url"], extract_block_text(row["html"]))
        for row in read_rows(tables / "sf0.1", "pages")
    }
    result = queries.page_articles(spark, str(tables / "sf0.1")).collect()
    assert sorted(result) == [
        (page_id, url, text, len(text))
        for page_id, (url, text) in sorted(expected.items())
    ]
