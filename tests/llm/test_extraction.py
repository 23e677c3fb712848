"""Test main text extraction on synthetic pages, both per page and by host-level consensus."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.extraction import extract_main_text, find_consensus_paths
from skyledger.llm.markup import Page
from skyledger.llm.queries import page_main_texts, read_corpus_table
from tests.helpers import row_multiset, create_df
from tests.llm.corpora import generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
STORY = generate_text(1, 60)
CHATTER = generate_text(2, 150)
LINKS = "".join(f'<li><a href="/{n}">section {n}</a>' for n in range(5))


def main_text(markup: str) -> str:
    page = Page(markup)
    return page.text_of(page.best()) if page.best() else ""


@pytest.mark.parametrize(
    "layout",
    [
        "<header><h1>Site</h1></header><nav>menu</nav><article>{}</article><footer>end</footer>",
        f"<div><ul>{LINKS}</ul></div><div class=post>{{}}</div><div>A short unmarked notice.</div>",
        f"<main>{{}}<section id=comments><article><p>{CHATTER}</article></section></main>",
        f"<div class='page has-sidebar'><div>{{}}</div><div id=left_sidebar>{CHATTER}</div></div>",
        f"<div><div>{{}}</div><div>{f'<div><p>{STORY[:150]}</div>' * 4}</div></div>",
        "<title>Title - Us</title><div><h1>Us</h1></div><div><div>{}</div></div><div>Imprint</div>",
        "<form><div class='sidebar-layout'><div id=story>{}</div></div><input></form>",
        "<article>{}<div class='ad-slot'>buy</div><form><p>sign up</form><p hidden>x</article>",
        "<script>var end = '</p><p>';</script><!-- <p>old --><style>p {{}}</style><article>{}",
        f"<table><tr><td><ul>{LINKS}</ul><td>{{}}<tr><td class=cookieNotice>cookies</table>",
    ],
)
def test_removes_boilerplate(layout):
    assert main_text(layout.format(f"<h1>Title</h1><p>{STORY}</p>")) == f"Title {STORY}"


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#x4e18;&copy;</p>", "a &lt; b 丘©"),
        ("<P> un<B>broken\n\tword<br>next<p>unclosed", "unbroken word next unclosed"),
        ("<p title='a > b'>1 < 2 <a href=x>link</a>.</p>tail", "1 < 2 link. tail"),
        (
            "<header><h1>Own</h1></header><div><p>a</p></div><ul><li>b<li>c</ul>",
            "Own a b c",
        ),
        ("<p>a <span class=ad>buy <span>it</span> now</span>b", "a b"),
    ],
)
def test_blocks_are_decoded_and_joined(inside, text):
    assert main_text(f"<article>{inside}</article>") == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>&=\"' /a", "<p>", "</p>", "<li>", "<b>", "<!--", "<script"]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_large_and_deeply_nested_pages_are_fully_parsed():
    assert main_text("<div>" * 50_000 + "deep" + "</b>" * 50_000) == "deep"
    assert main_text("<article>" + "<p><b>word" * 50_000) == " ".join(["word"] * 50_000)
    assert main_text("<p>&#" + "9" * 5000 + ";") == "\N{REPLACEMENT CHARACTER}"


def test_host_consensus_selects_article_over_longer_comment_thread(spark):
    def build_page(page_id: int, article: str, comments: str) -> str:
        return f"<div class='box n{page_id}'><p>{article}</div><div class=talk><p>{comments}</div>"

    rows = [
        (n, f"https://Example.org:80/{n}", build_page(n, STORY, "Nice."))
        for n in range(9)
    ]
    rows += [(9, "http://example.org/9", build_page(9, "Brief.", CHATTER))]
    rows += [(10, "http://example.org/10", build_page(10, "", CHATTER))]
    rows += [(11, "http://example.org/about", "<main>Another template.</main>")]
    rows += [
        (12, None, build_page(9, "Brief.", CHATTER)),
        (13, "example.org", None),
        (14, "?", ""),
    ]
    pages_df = create_df(spark, rows, PAGE_SCHEMA)
    assert row_multiset(find_consensus_paths(pages_df)) == {
        ("example.org", True, "body>div.box.n*", 9): 1
    }
    result_df = extract_main_text(pages_df).where("page_id >= 8").orderBy("page_id")
    assert result_df.select("text", "by_consensus").collect() == [
        (STORY, True),
        ("Brief.", True),
        ("", True),
        ("Another template.", False),
        (CHATTER, False),
        ("", False),
        ("", False),
    ]


def test_stable_numbered_classes_distinguish_containers(spark):
    layout = "<div class=c1><p>{}</div><div class=c2><p>{}</div>"
    contents = [(STORY, "Nice.")] * 5 + [("Brief.", CHATTER)]
    rows = [
        (n, "example.org", layout.format(*content))
        for n, content in enumerate(contents)
    ]
    texts_df = extract_main_text(create_df(spark, rows, PAGE_SCHEMA)).select("text")
    assert row_multiset(texts_df) == {(STORY,): 5, ("Brief.",): 1}


def test_keeps_headline_when_body_is_deeply_nested():
    body = f"<div><div><div><p>{STORY}</div></div></div>"
    assert (
        main_text(f"<title>News</title><div><h2>News</h2>{body}</div>")
        == f"News {STORY}"
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(markup: str) -> tuple[str, int]:
        inner_html = re.search(r"(?s)<article>(.*)</article>", markup)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    pages = read_corpus_table(spark, sample_dir, "pages").collect()
    actual = (
        page_main_texts(spark, sample_dir)
        .select("page_id", "text", "n_chars")
        .collect()
    )
    assert sorted(actual) == sorted(
        (page.page_id, *extract_article(page.html)) for page in pages
    )
