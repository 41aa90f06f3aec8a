"""Tests for main-text extraction on the sample pages and on synthetic layouts."""

import random
import re
from codecs import encode
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farmgate.llm import queries
from farmgate.llm.main_text import extract_main_text, main_text
from tests.build import frame
from tests.compare import assert_rows, get_physical_plan
from tests.llm.samples import prose

A = prose(1, 60)
B = prose(2, 40)
C = prose(3, 70)
SENTENCE = prose(30, 10)
BODY = (
    f"<h1>Title</h1><p>{A}<h2>Part two</h2><p>{B}</p><ul><li>one<li>two</ul><p>{C}</p>"
)
ARTICLE = "\n".join(["Title", A, "Part two", B, "one", "two", C])
LINK_LIST = (
    "<ul>"
    + "".join(f"<li><a href=/{n}>{prose(n, 8)}</a>" for n in range(10, 30))
    + "</ul>"
)
NOISE = f"<p>{prose(4, 30)}</p>"
LONG_NOISE = f"<p>{prose(5, 400)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOISE}</header><nav>{LINK_LIST}</nav>
        <main><article>{BODY}<footer>{NOISE}</footer></article><aside>{LONG_NOISE}</aside></main>
        <form>{NOISE}<button>Send</button></form><footer>{NOISE}</footer>""",
    "named": f"""<body class=has-sidebar><div id=siteHeader>{NOISE}</div>
        <div class="content-sidebar-wrap"><div class="post tag-ads">{BODY}
        <div class=ad-slot>{NOISE}</div><h3>2 replies</h3>
        <div class=comment>{LONG_NOISE}</div><div class=comment>{LONG_NOISE}</div></div></div>
        <cookie-notice>{NOISE}</cookie-notice>""",
    "meaningless names": f"""<div class=q>{LINK_LIST}</div><div class=w>{NOISE}</div>
        <div class=e><div class=r>{BODY}<div class=i>{prose(6, 12)}</div></div>
        <div class=t>{NOISE}{NOISE}</div></div>
        <div class=y>{f"<div class=u><b>name</b><p>{prose(7, 50)}</p></div>" * 12}</div>""",
    "table": f"""<table><tr><td class=l>{LINK_LIST}{NOISE}<td class=m>{BODY}
        <tr><td colspan=2>{prose(8, 10)}</table>""",
    "page in a form": f"<form><div>{LINK_LIST}</div><div class=x>{BODY}</div></form>",
    "headline apart": f"<div><h1>Title</h1><div>{BODY.partition('</h1>')[2]}</div></div>",
    "sections": f"""<article><header><h1>Title</h1></header><div class=lead>{A}</div>
        <section><h2 id=related-work>Part two</h2><p>{B}<ol><li>one<li>two</ol></section>
        <section><blockquote>{C}</blockquote></section></article>""",
}
HEAD = f"<h1>Title</h1><p>{A}</p>"
TAIL = f"<p>{C}</p>"
MIDDLE = f"<h2>Part two</h2><p>{B}</p>"
LIST = "<ul><li>one<li>two</ul>"
ADVERT = "Buy now and save"
COMMENTS_HTML = f"<div class=item><h4>Name</h4><p>{prose(9, 45)}</p></div>" * 3
LAYOUTS |= {
    "topics for ids": f"""<article><h1>Title</h1><section id=discussion><p>{A}</section>
        <div id=side-effects>{MIDDLE}</div><section id=social-impact>{LIST}</section>
        <section id=related-work>{TAIL}</section></article>""",
    "state in a class": f"""<article class="post comments-open">{BODY.replace("h1", "h2")}
        </article><div class=z>{ADVERT}</div>""",
    "links in the article": f"""<div class=q>{LINK_LIST}</div><article>{HEAD}{MIDDLE}
        <ul><li><a href=1>one</a><li><a href=2>two</a></ul>{TAIL}
        <div class=z>{LINK_LIST}</div></article>""",
    "wrapped table": f"""<main>{HEAD}{MIDDLE}<div class=scroll><table><tr><td>one<td>two</table>
        </div><div class=z>{ADVERT}</div>{TAIL}</main>""",
    "wrapped code": f"""<div class=post>{HEAD}{MIDDLE}
        <div class=lit><div class=code><pre>one</pre><pre>two</pre></div></div>{TAIL}</div>""",
    "lines without prose": f"""<div><div class=q>{"<p>Some label</p>" * 30}</div>{BODY}
        <div class=z>{"<p>Price 10</p>" * 9}</div></div>""",
    "page builder": f"""<h1>Title</h1>
        <div class=builder-widget-container><p>{A}</p>{MIDDLE}{LIST}{TAIL}</div>""",
    "boxes in the article": f"""<article>{HEAD}<div class=adsbox>{ADVERT}</div>{MIDDLE}{LIST}
        <div class=werbung><p>{ADVERT}!</div><div class=ending>{TAIL}</div>
        <div class=comentarios>{COMMENTS_HTML}</div></article>""",
}
# This layout has two comments that are each longer than the article, so ratios alone cannot work.
NAME_DEPENDENT_LAYOUT = "named"
TAGS = re.findall(r"<[^>]*>", " ".join(LAYOUTS.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(f"<!doctype html><title>No</title>{LAYOUTS[layout]}") == ARTICLE


def obfuscate_names(html):
    pattern = r'(?:(?<=class=)|(?<=id=))("[^"]*"|[\w-]+)'
    return re.sub(pattern, lambda match: encode(match[0], "rot13"), html)


@pytest.mark.parametrize("layout", sorted(LAYOUTS.keys() - {NAME_DEPENDENT_LAYOUT}))
def test_extracts_article_with_obfuscated_names(layout):
    assert main_text(obfuscate_names(LAYOUTS[layout])) == ARTICLE


@pytest.mark.parametrize("layout", ["lines without prose", "boxes in the article"])
def test_extraction_depends_on_fused_ratios(monkeypatch, layout):
    monkeypatch.setattr("farmgate.llm.main_text._fused_ratios", lambda blocks: 1.0)
    assert main_text(obfuscate_names(LAYOUTS[layout])) != ARTICLE


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#233;<br>d <a href=x>e</a>, f, g.",
            "a bc &lt; é\nd e, f, g.",
        ),
        (
            "<p>a<!-- <p>b --><script>'</p>c'</script><span hidden>d</span>e<svg/>f",
            "aef",
        ),
        ("<p style='display: none'>a<p>1 < 2", "1 < 2"),
        ("plain text", "plain text"),
        ("<p>a<span hidden><span>b</span>c</span>d", "ad"),
        (f"<div class=ad>{NOISE}</div><article></article>", ""),
        (f"<div class=ad>{LONG_NOISE}</div><article><h1>Only</h1></article>", "Only"),
        (
            f"<article><div class=lead>{SENTENCE}</div><p>{A}</article>",
            f"{SENTENCE}\n{A}",
        ),
        (f"<div class=a><div><h1>Far</h1></div></div><div><div><p>{A}", f"Far\n{A}"),
        (f"<div class=sponsored><h2>Title</h2><p>{A}</div>", f"Title\n{A}"),
        (f"<nav>{LINK_LIST}</nav><article></article><footer>{NOISE}</footer>", ""),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, "deep"),
    ],
    ids=range(12),
)
def test_handles_markup_edge_cases(html, text):
    assert main_text(html) == text


def random_page(seed: int, style: str) -> tuple[str, str]:
    """Return (html, article text) for a page with a cookie notice, menus, sidebar, ad and comments."""
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return prose(rng.getrandbits(32), rng.randint(min_words, max_words))

    def div(kind, inner_html):
        class_attrs = {
            "named": f" class={kind}",
            "numbered": f" class=c{sum(kind.encode())}",
        }
        return f"<div{class_attrs.get(style, '')}>{inner_html}</div>"

    title = random_text(3, 8)
    paragraphs = [random_text(8, 110) for _ in range(rng.randint(2, 10))]
    paragraph_fmt = rng.choice(
        ["<p>{}</p>", "<div>{}</div>", "{}<br><br>", div("para", "<p>{}</p>")]
    )
    body = "".join(map(paragraph_fmt.format, paragraphs))
    heading = rng.choice(["h1", "h1", "h2"])
    headline = f"<{heading}>{title}</{heading}>"
    article = rng.choice(
        [div("article", headline + body), headline + div("article", body)]
    )
    comment_fmt = rng.choice(
        ["<p>{}</p>", "<li>Name<p>{}</li>", div("comment", "Name<p>{}</p>")]
    )
    comments = "".join(
        comment_fmt.format(random_text(8, 50)) for _ in range(rng.randint(1, 8))
    )
    column = div("col", article + div("comments", f"<h3>Comments</h3>{comments}"))
    sections = {
        "cookie": f"<p>{random_text(15, 40)}</p><button>OK</button>",
        "nav": LINK_LIST,
        "wrap": column
        + div("aside", f"<h3>About</h3><p>{random_text(15, 50)}</p>{LINK_LIST}"),
        "ad": random_text(8, 25),
        "footer": f"<p>{random_text(8, 30)}</p>",
    }
    return "".join(map(div, sections, sections.values())), "\n".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize(
    "style, least_share", [("named", 1), ("numbered", 0.9), ("bare", 0.9)]
)
def test_exact_match_rate_on_random_layouts(style, least_share):
    pages = [random_page(seed, style) for seed in range(200)]
    assert sum(
        main_text(html) == article for html, article in pages
    ) >= least_share * len(pages)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TAGS + ["x. ", "<"] * 99)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_preserves_duplicate_rows_and_null_ids(spark):
    rows = [(1, "u", "<p>One."), (1, "u", "<p>One."), (None, None, "<p>Two.")]
    result = extract_main_text(
        frame(spark, "page_id bigint, url string, html string", rows)
    )
    assert_rows(result, [(page_id, url, html[3:]) for page_id, url, html in rows])


def test_extracts_sample_pages_without_shuffle(spark, corpus_dir, table):
    def parse_article(html):
        match = re.search("<article>(.*)</article>", html or "", re.DOTALL)
        blocks = (
            re.split("</?(?:p|h1|br)>", match[1].replace("<b>", "")) if match else []
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    result = queries.page_articles(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result)
    pages = table("pages", "page_id", "url", "html")
    assert_rows(
        result,
        [
            (n, url, parse_article(html), len(parse_article(html)))
            for n, url, html in pages
        ],
    )
