"""Tests for article text extraction and boilerplate removal, using synthetic HTML pages."""

import html
import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from metricloom.llm.extraction import extract_main_text
from metricloom.llm.kernels import articles, markup
from metricloom.llm.queries import page_texts, read_table
from tests.llm.corpus import to_row_counts, get_physical_plan, generate_text


def extract_page_text(page: str) -> str:
    return " ".join(articles.ScoredPage(markup.parse(page)).main_blocks())


def make_sentences(seed: int, num_clauses: int) -> str:
    return (
        ", ".join(
            generate_text(100 * seed + clause, 9) for clause in range(num_clauses)
        )
        + "."
    )


def make_link_list(seed: int, words: int = 2) -> str:
    items = (
        f'<li><a href="/{n}">{generate_text(seed + n, words)}</a>' for n in range(6)
    )
    return f"<ul>{''.join(items)}</ul>"


LAYOUTS = {
    "tags": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article>
        <header><h1>{title}</h1><p>by someone</header>{first}<aside><p>{noise}</aside>{second}
        <footer>{noise}</footer></article>
        <section id=comments><article><p>{long}</article><article><p>{long}</article></section>
        </main><form><label>Mail</label><p>{noise}</p></form><footer>{noise}</footer>""",
    "names": """<div class=cookieNotice><p>{noise}</div><div id=top-menu>{menu}</div>
        <div class="page has-sidebar"><div class=post><h1>{title}</h1>{first}
        <div class=ad_slot>{noise}</div>{second}<div class=share>Share it</div></div>
        <div class=sidebar-content><p>{long}</div><div class=comment-body><p>{long}</div></div>""",
    "nameless": """<div><div>{menu}</div><div>{noise}</div>
        <div><h1>{title}</h1>{first}<div>{teasers}</div>{second}</div>
        <div><h3>Readers</h3><div><p>{noise}</div><div><p>{noise}</div></div>
        <div>{teasers}</div><div><p>&copy; {noise}</div></div>""",
    "table": """<TABLE><TR><TD>{menu}<TD><H1>{title}</H1>{first}{second}<TD>{teasers}
        <TR><TD COLSPAN=3>{noise}</TABLE>""",
    "split": """<div>{menu}</div><div><h1>{title}</h1><div class=k1>{first}</div>
        <div class=k2><a href=/buy>{noise}</a></div><div class=k1>{second}</div></div>""",
    "in a form": """<form action="/?a>b"><div class=content-sidebar-wrap>{menu}
        <div><h1>{title}</h1>{first}{second}</div><div class=sidebar>{noise}</div></div></form>""",
    "titled": """<title>{title} | Site</title><form><div><div><h1>Site</h1></div><div>{noise}</div>
        <div class=c3ad5f><h2>{title}</h2>{first}<div class=css-1ad>{second}</div></div>
        <div><div><p>{noise}{noise}{noise}</div></div></div></form>""",
    "sections": "<div>{menu}</div><h1>{title}</h1><section>{first}</section><section>{second}",
    "unclosed": "<nav>{menu}<article><h2>{title}</h2>{first}<section>{second}",
    "outweighed": """<div class=content-sidebar-wrap><article class="post comments-open">
        <h1>{title}</h1>{first}{second}</article></div>
        <div id=comments><p>{long}<p>{long}</div>""",
    "captioned": """<div>{menu}</div><div><h1>{title}</h1>{first}
        <div><small>Advertisement</small><p>{noise}</div>{second}
        <section><h3>12 Comments</h3><div><p>{long}</div><div><p>{long}</div></section></div>
        <div><div><h3>Leserkommentare (2)</h3></div><p>{long}<p>{long}</div>""",
    "translated": """<div class=kopfzeile>{noise}</div><div><h1>{title}</h1>{first}
        <div class=publicidad>{noise}</div>{second}<div id=commentaires><p>{long}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    for seed in range(40):
        rng = random.Random(seed)
        blocks = [
            make_sentences(seed * 50 + n, rng.randint(2, 7))
            for n in range(rng.randint(2, 12))
        ]
        split_at = rng.randrange(1, len(blocks))
        first, second = (
            "".join(f"<p>{b}</p>" for b in section)
            for section in (blocks[:split_at], blocks[split_at:])
        )
        page = LAYOUTS[layout].format(
            title="The title",
            first=first,
            second=second,
            menu=make_link_list(seed),
            teasers=make_link_list(seed, words=40),
            noise=make_sentences(-seed - 1, 1),
            long=make_sentences(-seed - 1, 60),
        )
        assert extract_page_text(page) == " ".join(["The title", *blocks])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600; &amp;amp; &nope;",
            "a&b <p> é😀 &amp; &nope;",
        ),
        ("<p> a \n\t b&nbsp;c<br>d</p><p> </p><p>e", "a b c d e"),
        (
            "<p>un<b>bro</b><!-- <p>x -->ken <a href=x>link</a> stays",
            "unbroken link stays",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p><p>x'</SCRIPT ><p>1 < 2 > 0",
            "1 < 2 > 0",
        ),
        (
            "<p>a<span class=ad><span>x</span>y</span>b <button>no</button><i hidden>z</i>",
            "ab",
        ),
        (
            "<div>bare<p>inner</p>tail<ul><li>one<li>two</ul></div>",
            "bare inner tail one two",
        ),
        ("<b><p>a</b>b</p></div></span>c</p>d<p class='cut off", "ab c d"),
        (
            "<article><h2 id=social-life>h</h2><table><tr><td>1<td>2</table></article>",
            "h 1 2",
        ),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", "A�"),
        (f"<div><div>a</div><div>{'b, ' * 40}</div></div>", "a" + " b," * 40),
        ("<pre>x = 1 <span class='token comment'># one</span></pre>", "x = 1 # one"),
        (
            "<p><code><i class=hljs-comment>// a</i></code> b<i class=comment>c</i>",
            "// a b",
        ),
        ("<pre><button>Copy</button><i hidden>1</i>code</pre>", "code"),
        ("<table><tr class=header><th>year<tr><td>1999</table>", "year 1999"),
        (
            "<div><h2 class=section-header><span id=Social_life>h</span></h2><p>a</div>",
            "h a",
        ),
        (
            "<div><p>a</p><div><h2>Comments on law</h2><p>b</div></div>",
            "a Comments on law b",
        ),
        (
            "<div><h1>h</h1><p>a<h2>Comments</h2><h3>Ann</h3><p>b<h2>Leave a reply</h2></div>",
            "h a",
        ),
        (
            "<div><p>a<h2>Comments</h2><p>b<h2>Strings</h2><p>c</div>",
            "a Comments b Strings c",
        ),
        ("<article><h1>Advertisement</h1><p>a</article>", "Advertisement a"),
        ("<div><p>Advertisement</p><h2>h</h2><p>a<p>b<p>c</div>", "h a b c"),
        (
            "<div><div><a href=#c>3 comments</a></div><p>a longer text</div>",
            "a longer text",
        ),
        (
            "<div><ul><li>Sponsored<li>b</ul><table><th>Comments</div>",
            "Sponsored b Comments",
        ),
        ("plain text", "plain text"),
        (
            "<nav>menu</nav><footer><p>a long, long footer</footer><form><p>log in</form>",
            "",
        ),
        (make_link_list(1), ""),
        ("<p>seen<!-- never closed <p>hidden", "seen"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_expected_text_from_html_snippets(page, text):
    assert extract_page_text(page) == text


def test_ranks_unlabeled_containers_by_commas_length_and_link_density():
    def select_best_candidate(*texts):
        containers = (f"<div><div><div><p>{text}</div></div></div>" for text in texts)
        return extract_page_text("".join(containers))

    assert select_best_candidate("a b c d e f", "a,b,c,d,e,f") == "a,b,c,d,e,f"
    assert select_best_candidate("a" * 50, "b" * 500) == "b" * 500
    assert (
        select_best_candidate("a" * 300, f"{'b' * 250}<a href=x>{'b' * 200}</a>")
        == "a" * 300
    )
    assert select_best_candidate("first", "tying") == "first"


@pytest.mark.parametrize(
    "piece",
    [
        *(
            "<div>",
            "<p><b>x ",
            "</i>",
            "<a href='",
            "<!--",
            "<",
            "<i class=ad>",
            "&#",
            "<td>",
        ),
        *("<h2>Comments</h2>", "<div>Sponsored", "1"),
    ],
)
def test_pathological_html_is_processed_in_linear_time(piece):
    start_time = time.perf_counter()
    extract_page_text(piece * 100_000 + "<p>end")
    assert time.perf_counter() - start_time < 20


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <nav> <a\thref> </a> <svg> < & x".split()
        )
    )
)
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_article_element_text_from_sample_pages(spark, sample):
    def get_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table(spark, sample, "pages").collect()
    expected = {row.page_id: get_article_text(row.html) for row in pages}
    assert (
        dict(page_texts(spark, sample).select("page_id", "text").collect()) == expected
    )


def test_handles_edge_case_rows(spark, corpus, frame):
    paragraphs = [generate_text(n, 50) for n in range(5_000)]
    pages = [
        (1, None, None),
        (2, "", "u"),
        *[(None, "<p>é😀", "u")] * 2,
        (3, "<p>".join(paragraphs), "u"),
    ]
    assert to_row_counts(page_texts(spark, corpus(pages=pages))) == {
        (1, None, "", 0): 1,
        (2, "u", "", 0): 1,
        (None, "u", "é😀", 2): 2,
        (3, "u", " ".join(paragraphs), len(" ".join(paragraphs))): 1,
    }
    assert page_texts(spark, corpus()).count() == 0

    input_df = frame([(1, "<p>a<p>b")], "pages").selectExpr("*", "0 AS text")
    extracted_df = extract_main_text(input_df)
    assert to_row_counts(extracted_df, "text", "score") == {("a\nb", "extra"): 1}
    assert (
        extracted_df.columns == input_df.columns
        and "Exchange" not in get_physical_plan(extracted_df)
    )
