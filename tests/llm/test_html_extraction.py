"""Test wrapper induction and main text extraction. All sites defined here are synthetic."""

import random
import re
from functools import reduce
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from callsheet.llm import queries
from callsheet.llm.html_extraction import extract_main_text, infer_wrappers
from callsheet.llm.markup import TEXT_TAG, parse_page
from callsheet.llm.wrappers import (
    as_pattern,
    from_bytes,
    generalise,
    size,
    to_bytes,
    build_wrapper,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import prose

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

MARKUP = [
    "<div>",
    "</div>",
    "<div class=a>",
    "<p>",
    "</p>",
    "<h2>",
    "<ul><li>",
    "</ul>",
    "x",
    "y",
]
TAG_SOUP = st.lists(st.sampled_from(MARKUP), max_size=12).map("".join)

# (html, expected text) pairs for standalone pages.
ARTICLES = [
    (None, ""),
    ("", ""),
    ("just  text", "just text"),
    ("<nav>menu</nav><footer>rights</footer>", ""),
    ("<P>a &amp;lt; b &#233;&nbsp;&copy c<p>1 < 2", "a &lt; b é © c\n\n1 < 2"),
    ("<p><B>c</B>d<br>e\n f", "cd e f"),
    (
        '<title>t</title><script>x="</p>"</script><p title="a>b">one<!-- <p>no --><style>',
        "one",
    ),
    (
        "<p>a <span class=ad>buy <span>now</span>!</span>b<button>go</button><p hidden>no",
        "a b",
    ),
    (
        """<header><h1>Site</h1></header><div class="cookie-notice">Accept?</div><main><article>
        <header><h1>Title</h1>by someone</header><p>One</p><aside>more</aside><ul><li>Two<li>Three
        </ul><form>Sign up</form><div id=comments><p>A much longer comment than all the rest</div>
        </article></main><div class="sidebar">Other things to read</div>""",
        "Title\n\nOne\n\nTwo\n\nThree",
    ),
    (
        "<form><div class='page has-sidebar'><h1>T</h1><p>a<p>b<p>c</div></form>",
        "T\n\na\n\nb\n\nc",
    ),
    ("<div>" * 5_000 + "<p>deep", "deep"),
    ("<article>" + "<p>long" * 20_000, "\n\n".join(["long"] * 20_000)),
    (
        "<p>cut &#" + "9" * 5_000 + "; off <a href='",
        "cut \N{REPLACEMENT CHARACTER} off",
    ),
]

# Articles prone to truncation. `+` marks text that belongs to the article. `#` is a placeholder
# for the page number, so text without it is identical on all pages of a host.
BODIES = [
    "<div>" * 120 + "<article><h1>+T#</h1><p>+one#<p>+two#</article>",
    "<article><h1>+T#</h1>" + "<div><p>+one level deeper#</p>" * 1_500 + "</article>",
    "<article class='post comments-open'><h1>+T#</h1><p>+one#<p>+two#</article>",
    "<div class='post comments-open'><p>+one#</div>",
    "<main><section><p>+one#</section><section><p>+two, at length#<p>+three#</section></main>",
    "<main><div class=a><h1>+T#</h1><p>+one, at great length#</div><div><p>+two#</div></main>",
    "<div><div class=lead><p>+one#</div><div class=rest>"
    + "<p>+more#" * 50
    + "</div></div>",
    "<section><h1>+T#</h1><p>+one, at great length#</section><section><p>+two#</section>",
    "<main><h1>+T#</h1><p>+lead#</p><article><p>+the body, at great length#</article></main>",
    "<article><h1>+T#</h1><h2>+Ingredients</h2><ul><li>+salt</ul><p>+one#</article>",
    "<div><h1>+T#</h1><p>+one#<h2>+Notes</h2><table><tr><th>+Size<tr><td>+large</table></div>",
    """<article><section id=social-policy><p>+one#</section><div id=related-work><p>+two#</div>
    <section id=cookies><header><h2 id=menu class=section-header>+Cookies</h2></header></section>
    <section id=comments><p>A comment#</section><div class=share-buttons>Share#</div></article>""",
    """<article><pre>+x <span class=hljs-comment>+a#</span> <span class=comment>+b</span></pre>
    <p>+see <code><span class="token comment">+c</span></code></article>""",
    "<article><h2><a href=/m>+Methods</a></h2><p>+one#<p><a href=/s>+Source#</a></article>",
    "<div><h1><a href=/>+T#</a></h1><h2><a href=/m>+Methods</a></h2><p>+one#</div>",
    "<div class=story>+loose text#<br><br>+and more#<div><p>+one#</div></div>",
    "<table><tr><td><a href=/>Home</a><td><h1>+T#</h1>+loose text#</table>",
    "<div class=sidebar-wrap><main><p>+one#</main></div>",
    """<article><header><h1>+T#</h1></header><p>+one#</article>
    <div class=related-posts><article><h1>Another#</h1><p>A teaser, at length#</article></div>""",
]
BOILERPLATE_PAGE_TEMPLATE = """<header><h1>Site</h1><p>Tagline</header><ul><li><a href=/>Home#</a></ul>
    <div class="cookie-bar"><p>Accept?</div><div class=ad-slot-#>Buy#</div>{}
    <div class=comment-list><article><p>A reader's long, long, long comment#</article></div>
    <div role=complementary><p>Read on#</div><form><p>Subscribe#</form>
    <footer><p>Rights#</footer>"""


class ArticleReader(HTMLParser):
    """Standard-library reference parser for the headings and paragraphs of an `article` element."""

    def __init__(self, html):
        super().__init__()
        self.blocks, self.is_inside = [], False
        self.feed(html or "")
        self.text = "\n\n".join(
            filter(None, (" ".join(block.split()) for block in self.blocks))
        )

    def handle_starttag(self, tag, attributes):
        self.is_inside |= tag == "article"
        if tag in ("article", "h1", "p"):
            self.blocks.append("")
        self.handle_data(" " * (tag == "br"))

    def handle_endtag(self, tag):
        self.is_inside &= tag != "article"

    def handle_data(self, data):
        if self.is_inside:
            self.blocks[-1] += data


def induce_wrapper_from_pages(*pages):
    return reduce(generalise, (build_wrapper(parse_page(page)) for page in pages))


def token_stream(node):
    child_tokens = "".join(map(token_stream, node.children))
    return "_" if node.tag == TEXT_TAG else f"<{node.label}>{child_tokens}</>"


def make_non_semantic_site(num_pages, seed=0):
    """Yield (html, article text) pairs whose markup gives no semantic hints about the article."""
    rng = random.Random(seed)
    for i in range(num_pages):
        blocks = [prose(rng, 4), *(prose(rng, 20) for _ in range(1 + i % 4))]
        links = "".join(f"<li><a href=/>{prose(rng, 30)}</a>" for _ in range(3 + i % 3))
        promo = f"<section>{prose(rng, 5)}</section>" * (i % 2)
        promo += f"<div>{prose(rng, 3)}</div>" * (i % 5 == 4)
        html = f"""<div><ul>{links}</ul></div>{promo}
            <div><h1>{blocks[0]}</h1><div>{"".join(f"<p>{block}" for block in blocks[1:])}
            <div>Tell your friends about us.</div></div></div>
            <div><div>{"All that is here is ours. " * 40}</div><div>Visitor {i}</div></div>"""
        yield html, "\n\n".join(blocks)


def make_class_name(number):
    """Encode a number as an alphabetic class name, since node labels ignore digits."""
    return "x" + str(number).translate(str.maketrans("0123456789", "abcdefghij"))


def make_static_notes(count):
    notes = (
        f"<div class={make_class_name(i)}>Fixed note {i}.</div>" for i in range(count)
    )
    return f"<section>{''.join(notes)}</section>"


def make_single_host_df(spark, html_pages):
    return make_df(
        spark,
        PAGE_SCHEMA,
        [(i, f"//site.test/{i}", html) for i, html in enumerate(html_pages)],
    )


def collect_main_texts(pages_df, wrappers_df=None):
    return [
        text
        for _, _, text in collect_sorted_rows(extract_main_text(pages_df, wrappers_df))
    ]


@pytest.mark.parametrize(
    ("pages", "pattern"),
    [
        (["<h1>same</h1><p>a", "<h1>same</h1><p>b"], '<h1>"</><p>_</>'),
        (["<h1>a</h1><p>a", "<p>a"], '(<h1>"</>)?<p>"</>'),
        (["<div>a</div><div>b</div>"] * 2, '<div>"</><div>"</>'),
        (["<div>a</div>", "<div>a</div><div>b</div>"], "(<div>_</>)+"),
        (
            ["<div><p>a</div>", "<div>b</div><div><p>a</div>"],
            '(<div>"</>)?<div><p>"</></>',
        ),
        (["<h1>t<h2>a<p>b<h2>c<p>d", "<h1>t<p>e"], '<h1>"</>((<h2>_</>)?(<p>_</>)?)+'),
        (["<div id=post-1>a", "<div id=post-22>a"], '<div.post>"</>'),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repeats(pages, pattern):
    assert as_pattern(induce_wrapper_from_pages(*pages)) == f"<body>{pattern}</>"


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(TAG_SOUP, min_size=1, max_size=3),
    st.lists(TAG_SOUP, min_size=1, max_size=3),
)
def test_wrapper_regex_matches_all_source_pages(left_pages, right_pages):
    wrapper = generalise(
        from_bytes(to_bytes(induce_wrapper_from_pages(*left_pages))),
        induce_wrapper_from_pages(*right_pages),
    )
    pattern = as_pattern(wrapper).replace('"', "_")
    assert all(
        re.fullmatch(pattern, token_stream(parse_page(page)))
        for page in left_pages + right_pages
    )


def test_extracts_standalone_pages_with_edge_case_markup_and_urls(spark):
    urls = [None, "", "no url", "https://{}.test/a"]
    rows = [
        (i, urls[i % 4] and urls[i % 4].format(i).replace("no", f"no{i}"), html)
        for i, (html, _) in enumerate(ARTICLES)
    ]
    rows += [(None, None, "twice")] * 2
    colliding_cols = {name: lit(0) for name in ("host", "wrapper", "text")}
    pages_df = make_df(spark, PAGE_SCHEMA, rows).withColumns(colliding_cols)
    expected_texts = [text for _, text in ARTICLES] + ["twice"] * 2
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    ]


def test_extracts_full_article_without_boilerplate_for_any_host_size(spark):
    rows, expected = [], []
    for site, body in enumerate(BODIES):
        for num_pages in (1, 2, 3, 7):
            for page_number in range(num_pages):
                html = re.sub(
                    r"(?<!&)#", str(page_number), BOILERPLATE_PAGE_TEMPLATE.format(body)
                )
                rows.append((len(rows), f"//site{site}-{num_pages}.test", html))
                expected.append((site, " ".join(re.findall(r"\+[^<]*", html)).split()))
    texts = collect_main_texts(make_df(spark, PAGE_SCHEMA, rows))
    assert [
        (site, text.split()) for (site, _), text in zip(expected, texts)
    ] == expected


def test_sample_page_texts_match_reference_parser(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages = collect_sorted_rows(
        queries.read_input(spark, data_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, ArticleReader(html).text) for page_id, url, html in pages
    ]
    assert collect_sorted_rows(queries.extract_page_texts(spark, data_dir)) == [
        (*row, len(row[2])) for row in expected
    ]


def test_learns_non_semantic_template_from_host_pages(spark, as_at_scale):
    html_pages, articles = zip(*make_non_semantic_site(40))
    urls = ["https://Big.test/a", "http://user@big.test:8080?b", "big.test/c#d"]
    rows = [(i, urls[i % 3], html) for i, html in enumerate(html_pages)]
    rows += [
        (50 + i, "//mirror.test", "<h1>Only</h1><p>this article") for i in range(5)
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, rows).repartition(6)
    assert [
        text for _, _, text in collect_sorted_rows(extract_main_text(pages_df))
    ] == [
        *articles,
        *["Only\n\nthis article"] * 5,
    ]

    html, article = next(make_non_semantic_site(1, seed=9))
    unseen_df = make_df(spark, PAGE_SCHEMA, [(0, urls[0], html)])
    assert collect_sorted_rows(extract_main_text(unseen_df), "text") != [(article,)]
    assert collect_sorted_rows(
        extract_main_text(unseen_df, infer_wrappers(pages_df)), "text"
    ) == [(article,)]


def test_wrapper_size_is_capped_without_losing_text_when_markup_is_unique(spark):
    def make_page(i):
        return f"<article><h1>title {i}</h1><div class={'x' * i}y><p>text {i}</div></article>"

    pages_df = make_df(
        spark, PAGE_SCHEMA, [(i, "//wild.test", make_page(i)) for i in range(60)]
    )
    wrappers_df = infer_wrappers(pages_df, max_terms=20)
    assert size(from_bytes(wrappers_df.first().wrapper)) <= 20
    assert collect_sorted_rows(
        extract_main_text(pages_df, wrappers_df), "page_id", "text"
    ) == [(i, f"title {i}\n\ntext {i}") for i in range(60)]


def test_learns_template_with_over_1000_terms(spark):
    html_pages = [
        f"{make_static_notes(600)}<div><h1>title {i}</h1><p>text {i}</div>"
        for i in range(5)
    ]
    assert collect_main_texts(make_single_host_df(spark, html_pages)) == [
        f"title {i}\n\ntext {i}" for i in range(5)
    ]


def test_learns_all_host_layouts_regardless_of_partitioning(spark, as_at_scale):
    def make_page(i):
        article = f"<div><h1>title {i}</h1><p>text {i}</div>"
        return f"<div class={make_class_name(i % 40)}>{make_static_notes(20)}{article}</div>"

    pages_df = make_single_host_df(spark, map(make_page, range(120)))
    single_partition_df, multi_partition_df = (
        infer_wrappers(pages_df.repartition(count)) for count in (1, 7)
    )
    assert collect_main_texts(pages_df, multi_partition_df) == [
        f"title {i}\n\ntext {i}" for i in range(120)
    ]
    assert single_partition_df.collect() == multi_partition_df.collect()


def test_selects_article_with_unique_markup_over_sibling_elements(spark):
    def make_page(i):
        article = (
            f"<div><div class={make_class_name(i)}><p>{'long text ' * 9}{i}</div></div>"
        )
        return f"{make_static_notes(3)}{article}<center>Visitor {i}</center>"

    pages_df = make_single_host_df(spark, map(make_page, range(30)))
    texts = collect_main_texts(pages_df, infer_wrappers(pages_df, max_terms=20))
    assert texts == [f"{'long text ' * 9}{i}" for i in range(30)]


@pytest.mark.parametrize(
    ("counter", "others"), [("<nav>{}</nav>", 2), ("<div>Visit {}</div>", 9)]
)
def test_article_duplicated_across_urls_keeps_unique_blockquote(spark, counter, others):
    def make_page(article_id, visit, quote=""):
        article = f"<h1>title {article_id}</h1><p>text {article_id}{quote}<div>Tell your friends.</div>"
        return f"<article>{article}</article>{counter.format(visit)}"

    duplicates = [
        make_page(0, visit, "<blockquote>quoted</blockquote>") for visit in range(3)
    ]
    other_ids = range(1, others + 1)
    assert collect_main_texts(
        make_single_host_df(spark, duplicates + [make_page(i, i) for i in other_ids])
    ) == [
        *["title 0\n\ntext 0\n\nquoted"] * 3,
        *(f"title {i}\n\ntext {i}" for i in other_ids),
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).count() == 0
