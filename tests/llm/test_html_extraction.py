"""Tests for wrapper induction and main text extraction on synthetic sites."""

import html
import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmpulse.llm import queries
from firmpulse.llm.html_extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from firmpulse.llm.wrappers import (
    from_json,
    generalise,
    page_expression,
    prune_wrapper,
    to_json,
)
from tests.llm.corpora import sort_rows, generate_random_text, with_clashing_columns

HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> <h2> </h2> <li> <nav> <article> <section> <ad-slot> < a b".split()
# In every layout, the expected article text is the title, lead and body.
LAYOUTS = {
    "layout named after its sidebar": (
        '<div class="layout sidebar-left"><div class=story><h1>{title}</h1><p>{lead}<p>{body}</div>'
        "<div class=sidebar><p>{other}</div></div>"
    ),
    "category as a class": '<article class="post category-social"><h1>{title}</h1><p>{lead}<p>{body}</article>',
    "anchor of a heading": '<article><h1>{title}</h1><h2 id="related-work">{lead}</h2><p>{body}</article>',
    "headline called header": '<div class=post><h1 class="post-header">{title}</h1><p>{lead}<p>{body}</div>',
    "second-level headline": "<div class=post><h2>{title}</h2><div class=body><p>{lead}<p>{body}</div></div>",
    "inline adverts": (
        '<article><h1>{title}</h1><p>{lead}<span class="ad"><span>{other}</span>{other}</span></p>'
        '<ins class="advert">{other}</ins><p><span hidden>{other}</span>{body}<a href=x class=promo>{other}</article>'
    ),
    "custom elements and players": (
        "<article><h1>{title}</h1><p><my-text>{lead}</my-text></p><cookie-banner><p>{other}</cookie-banner>"
        "<video src=x><p>{other}</video><p>{body}</article>"
    ),
    "other ways to name furniture": (
        "<article><h1>{title}</h1><p>{lead}<div class=adSlot>{other}</div><div aria-label=Advertisement>{other}</div>"
        "<p>{body}<div class=userComments><p>{other}</div></article>"
    ),
    "lead outside the body": "<div><h1>{title}</h1><div class=lead>{lead}</div><div class=text><p>{body}</div></div>",
    "long table": "<article><h1>{title}</h1><p>{lead}</p><table><tr><td>{body}</td></tr></table></article>",
    "deeply nested body": "<article><h1>{title}</h1><p>{lead}<div class=x><div class=y><div><p>{body}</article>",
    "sections": "<div><section><h1>{title}</h1><p>{lead}</section><section><p>{body}</section></div>",
    "unnamed columns": "<div><p>{other}</div><div><h1>{title}</h1><p>{lead}<p>{body}</div><div><p>{other}</div>",
    "numbered columns": "<div class=c1><p>{other}</div><div class=c2><h1>{title}</h1><p>{lead}<p>{body}</div>",
    "table as layout": "<table><tr><td><p>{other}<td><h1>{title}</h1><p>{lead}<p>{body}</table>",
    "grid": "<div class=col-8><h2>{title}</h2><p>{lead}<p>{body}</div><div class=col-4><h4>More</h4><p>{other}</div>",
    "site name as headline": (
        "<div><h1>Site</h1><div class=ticker>{other}</div><div class=post><h1>{title}</h1><p>{lead}<p>{body}</div>"
        "<p>{other}</div>"
    ),
    "long comments with a headline": (
        "<div class=post><h1>{title}</h1><p>{lead}<p>{body}</div>"
        "<div id=comments><h1>Comments</h1><p>{other}<p>{body} {body} {body}</div>"
    ),
}


def induce_wrapper(pages):
    return reduce(generalise, map(page_expression, pages))


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_non_semantic_page(seed):
    """Return a page without semantic markup and its article text, which may be shorter than the boilerplate."""
    rng = random.Random(seed)
    title = generate_random_text(rng, 5)
    paragraphs = [
        generate_random_text(rng, 8 if seed == 0 else 70) for _ in range(1 + seed % 5)
    ]
    links = "".join(
        f'<li><a href="/{i}">{generate_random_text(rng, 9)}</a>' for i in range(12)
    )
    comments = "".join(
        f"<div class=r><h4>user{i}</h4><p>{generate_random_text(rng, 30)}</div>"
        for i in range(seed % 9)
    )
    page = f"""<div class=a><h1>Site name</h1></div><div class=b><p>{generate_random_text(random.Random("terms"), 400)}</div>
        <div class=c><h1>{title}</h1><div class=d><p>{"<p>".join(paragraphs)}<p>Follow us for more.<ul>{links}</ul>
        </div></div><div class=e>{comments}</div><div class=f>{generate_random_text(rng, 25)}</div>"""
    return page, " ".join([title, *paragraphs])


def test_mismatches_become_optional_and_repeated_groups():
    pages = [
        "<h1>a</h1><dl><dt>b<dd>c</dl><p>d",
        "<h1>e</h1><h2>f</h2><dl><dt>g<dd>h<dt>i<dd>j</dl><p>k<p>l",
    ]
    expected = "<html><h1>#text</h1>(<h2>#text</h2>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>(<p>#text</p>)+</html>"
    assert (
        str(induce_wrapper(pages))
        == str(from_json(to_json(induce_wrapper(pages[::-1]))))
        == expected
    )


def test_non_semantic_markup_requires_wrapper(spark, as_if_large):
    site_pages = [make_non_semantic_page(seed) for seed in range(30)]
    assert extract_page_text(site_pages[0][0]) != site_pages[0][1]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, "http://Site.test/", page)
            for page_id, (page, _) in enumerate(site_pages)
        ],
    )
    assert [row.text for row in sorted(extract_main_text(pages_df).collect())] == [
        text for _, text in site_pages
    ]
    [(host, wrapper)] = infer_wrappers(pages_df.repartition(5)).collect()
    assert (host, from_json(wrapper).n_pages) == ("site.test", 30)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a&amp;b &lt;i&gt;\n c&nbsp;<b>d</b>e<br>f<P title='x>y'>1 < 2",
            "a&b <i> c de f 1 < 2",
        ),
        (
            '<title>t</title><script>x="<p>no</p>"</script><!-- <p>no --><p>yes<style>p{}</style><script>cut',
            "yes",
        ),
        (
            """<form><div class="page sidebar-left"><nav>menu</nav><article><header><h1>Title</h1><p>by X</header>
            <p>one<div class="ad-slot">buy</div><ul><li>two<li>three</ul><p hidden>no</p><form>mail</form>
            <article><p>a reader writes</article></article><aside>more</aside>
            <div id=comments><p>so</div></div></form>""",
            "Title one two three",
        ),
        (
            "<div class=t><p>first part</div><div class=ad>buy</div><div class=t><p>end</div>",
            "first part end",
        ),
        (
            "<header><h1>Site</h1></header><h1>Hi</h1><div><p>the story itself</div>",
            "Hi the story itself",
        ),
        ("<nav>menu</nav><article></article><footer>imprint</footer>", ""),
        (f"{'<div>' * 5000}deep{'</div>' * 9000}", "deep"),
        (f"just text &#{'9' * 5000};", "just text �"),
        (
            '<pre>x = 1 <span class="comment"># one</span></pre><p><b hidden>no<p>yes',
            "x = 1 # one yes",
        ),
        ("<div class=header><h1>Site</h1></div><div class=post></div>", ""),
    ],
    ids=[
        "inline",
        "scripts",
        "furniture",
        "split",
        "headline",
        "empty",
        "deep",
        "plain",
        "code",
        "only a header",
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert (
        extract_page_text(page)
        == extract_page_text(page, to_json(induce_wrapper([page] * 6)))
        == text
    )


@pytest.mark.parametrize("outer, inner", [(48, 0), (60, 0), (5000, 0), (200, 200)])
def test_removes_boilerplate_and_links_at_any_depth(outer, inner):
    nesting = "<div>" * inner
    links = '<li><a href="/">another story</a>' * 30
    page = f"""{"<div>" * outer}<nav>{nesting}menu</nav><div class=sidebar-left><main><article><h1>Title</h1>{nesting}
        <p>the story<div class=ad>{nesting}buy{"</div>" * inner}</div><ul>{links}</ul><p>its end</article></main></div>
        <section id=comments>{nesting}so what</section><footer>{nesting}imprint</footer>"""
    assert (
        extract_page_text(page)
        == extract_page_text(page, to_json(induce_wrapper([page] * 6)))
        == "Title the story its end"
    )


def test_preserves_text_in_nested_repeated_groups():
    page = "<p>a</p><div>b</div><p>c</p><div>" * 300
    assert extract_page_text(
        f"<article>{page}", to_json(induce_wrapper([f"<article>{page}"] * 2))
    ) == " ".join("abc" * 300)


@pytest.mark.parametrize("n_pages", [1, 12])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_from_common_layouts(layout, n_pages):
    rng = random.Random(12)
    word_counts = {"title": 5, "lead": 30, "body": 150, "other": 20}
    contents = [
        {
            name: generate_random_text(rng, n_words)
            for name, n_words in word_counts.items()
        }
        for _ in range(n_pages)
    ]
    pages = [LAYOUTS[layout].format(**content) for content in contents]
    wrapper = to_json(induce_wrapper(pages))
    assert [extract_page_text(page, wrapper) for page in pages] == list(
        map("{title} {lead} {body}".format_map, contents)
    )


@pytest.mark.parametrize(
    "opening, is_article",
    [("<b>Reader {n}</b>", False), ("<h2>Chapter {n}</h2>", True)],
)
def test_treats_unlabelled_trailing_records_as_comments_unless_they_have_headings(
    opening, is_article
):
    rng, pages, expected = random.Random(13), [], []
    for page_index in range(12):
        title = generate_random_text(rng, 5)
        body = generate_random_text(rng, 150)
        records = [
            (opening.format(n=rng.random()), generate_random_text(rng, 40))
            for _ in range(page_index % 4)
        ]
        records_html = "".join(
            f"<div class=r>{prefix}<p>{text}</div>" for prefix, text in records
        )
        pages.append(
            f"<article><h1>{title}</h1><p>{body}<div class=e>{records_html}</div></article>"
        )
        expected.append(
            " ".join(
                [
                    title,
                    body,
                    *re.sub("<[^>]*>", " ", records_html * is_article).split(),
                ]
            )
        )
    wrapper = to_json(induce_wrapper(pages))
    assert [extract_page_text(page, wrapper) for page in pages] == expected


def test_removes_template_text_for_host_with_many_layouts(spark):
    site_pages = [make_non_semantic_page(seed) for seed in range(6)]
    rows = [
        (
            6 * layout + page_index,
            "http://site.test/",
            f"<div class=layout{layout}>{page}</div>",
        )
        for layout in range(80)
        for page_index, (page, _) in enumerate(site_pages)
    ]
    result = sorted(extract_main_text(make_pages_df(spark, rows)).collect())
    assert sum(
        row.text == text for row, (_, text) in zip(result, site_pages * 80, strict=True)
    ) == len(rows)


def test_extracts_content_not_covered_by_pruned_wrapper():
    pages = [
        f"<article><p class={'x' * n}>only here {n}<p>common {n}</article>"
        for n in range(1, 20)
    ]
    assert (
        extract_page_text(pages[-1], to_json(prune_wrapper(induce_wrapper(pages), 5)))
        == "only here 19 common 19"
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1))
def test_aligns_arbitrary_markup(token_lists):
    pages = [" ".join(tokens) for tokens in token_lists]
    wrapper = to_json(induce_wrapper(pages))
    assert all(
        set(extract_page_text(page, wrapper).split()) <= {"a", "b", "<"}
        for page in pages
    )


def test_handles_null_duplicate_empty_and_large_inputs(spark):
    long_text = generate_random_text(random.Random(11), 60_000)
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (None, "x://h", None),
        (2, "x://h", ""),
    ]
    result = extract_main_text(
        make_pages_df(
            spark, [*rows, (3, "x://h", "<p>" + long_text.replace(" ", "<p>"))]
        )
    )
    expected = [
        (1, None, "a"),
        (1, None, "a"),
        (None, "x://h", ""),
        (2, "x://h", ""),
        (3, "x://h", long_text),
    ]
    assert sort_rows(result.collect()) == sort_rows(expected)
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_extracts_article_element_from_sample_pages(spark, data_dir):
    result = (
        queries.page_texts(spark, data_dir)
        .join(queries.read_table(spark, data_dir, "pages"), "page_id")
        .collect()
    )
    assert result
    for row in result:
        article = re.search("(?s)<article>(.*)</article>", row.html)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected, len(expected))
