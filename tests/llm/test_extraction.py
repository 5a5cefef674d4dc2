"""Tests that main-text extraction exactly recovers articles embedded in synthetic page templates."""

import html
import json
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.extraction import (
    MAX_ELEMENTS,
    extract_main_text,
    infer_wrappers,
    load_wrapper,
    main_text,
)
from lapsewatch.llm.markup import parse_page
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tests.rows import frame

PAGES_SCHEMA = "page_id long, url string, html string"

# Templates whose tags and attributes distinguish content from boilerplate.
TEMPLATES_WITH_HINTS = {
    "semantic": """<header><h1>The Gazette</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>
        </header>{body}<div class="ad-slot">{advert}</div><section id="comments">{comments}</section></article>
        <aside><p>{advert}</p></aside></main><footer>{advert}</footer>""",
    "classes": """<div id="header"><h1>The Gazette</h1></div><div class="mainMenu">{menu}</div>
        <div class="cookie-notice"><p>{advert}</p></div><div class="wrap has-sidebar"><div class="post post-{seed}">
        <h1>{title}</h1><div class="entry">{body}</div><div class="share">{menu}</div></div>
        <div class="sidebar"><p>{advert}</p></div></div><div class="comment-list">{comments}</div>""",
    "inside_a_form": """<form><nav>{menu}</nav><div id="story"><h1>{title}</h1>{body}<button>Print</button></div>
        <div hidden>{advert}</div></form>""",
}
# Templates whose boilerplate can only be identified by comparing pages.
TEMPLATES_WITHOUT_HINTS = {
    "plain_divs": """<div>{menu}</div><div><p>{terms}</p></div><div>{advert}</div>
        <div><h1>{title}</h1>{body}<div>Thank you for reading</div></div><div>{comments}</div>""",
    "table": """<table><tr><td colspan=2>{terms}<tr><td>{menu}<td><h2>{title}</h2>{body}<td>{advert}</table>""",
    "opaque_classes": """<div class="xa">{menu}</div><div class="xb"><div class="xc"><h1>{title}</h1></div>
        <div class="xd">{body}</div><div class="xe"><h3>Readers say</h3>{comments}</div></div>
        <div class="xf">{terms}</div>""",
    "comments_in_the_article": """<div>{menu}</div><article><h1>{title}</h1>{body}<h3>Readers say</h3>
        <div>{comments}</div></article>""",
}


def make_article_page(template: str, seed: int) -> tuple[str, str]:
    title = prose(seed, 5)
    paragraphs = [prose(seed * 100 + i, 25) for i in range(1 + seed % 5)]
    comment_seeds = range(seed * 50, seed * 50 + seed % 7)
    comments = (
        f"<div><div>{prose(s, 2)}</div><p>{prose(s + 9, 30)}</p></div>"
        for s in comment_seeds
    )
    source = template.format(
        seed=seed,
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{i}'>{prose(seed + i, 2)}</a>" for i in range(3 + seed % 3)
        )
        + "</ul>",
        advert=prose(seed + 1000, 12),
        comments="".join(comments),
        terms=prose(12345, 300),
    )
    return source, "\n\n".join([title, *paragraphs])


def induce_wrapper(*sources):
    pages = [parse_page(source, keep_text=False) for source in sources]
    return reduce(lambda wrapper, page: wrapper.absorb(page) or wrapper, pages)


def test_mismatches_become_slots_optionals_and_repetitions():
    wrapper = induce_wrapper(
        "<div class=a>Books</div><div class=b>x</div><div class=c>1</div>",
        "<div class=a>Books</div><h2>Sale</h2><div class=b>y</div><div class=c>2</div><div class=b>z</div>",
    )
    assert (
        str(wrapper)
        == "<page><div.a>Books</>(<h2>Sale</>)?((<div.b>#TEXT</>)?(<div.c>#TEXT</>)?)+</>"
    )


@pytest.mark.parametrize("name", TEMPLATES_WITH_HINTS)
def test_extracts_single_page_using_markup_hints(name):
    for seed in range(1, 15):
        source, article = make_article_page(TEMPLATES_WITH_HINTS[name], seed)
        assert (
            main_text(parse_page(source), induce_wrapper(source, source, source))
            == article
        )


@pytest.mark.parametrize("name", TEMPLATES_WITH_HINTS | TEMPLATES_WITHOUT_HINTS)
def test_induced_wrapper_extracts_articles_from_same_host(name):
    pages = [
        make_article_page((TEMPLATES_WITH_HINTS | TEMPLATES_WITHOUT_HINTS)[name], seed)
        for seed in range(1, 15)
    ]
    wrapper = induce_wrapper(*(source for source, _ in pages))
    assert [main_text(parse_page(source), wrapper) for source, _ in pages] == [
        article for _, article in pages
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain \n words", "plain words"),
        (
            "<P>a &amp;lt; b&nbsp;&#233;&#x1F600; &bogus; 1 < 2</P>",
            "a &lt; b é😀 &bogus; 1 < 2",
        ),
        (
            "<p>un<b>bro</b>ken<br>line<br> <br>next<p>last",
            "unbroken line\n\nnext\n\nlast",
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><p title='a>b'>kept<style>p{}",
            "kept",
        ),
        (
            "<p>a <span class='ad'>buy <span>now</span>!</span>b<ul><li>one<li>two</ul></div>",
            "a b\n\none\n\ntwo",
        ),
        ("<div>" * 5000 + "deep&#" + "0" * 9000 + "33;", "deep!"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:12],
)
def test_handles_malformed_and_edge_case_markup(source, text):
    assert main_text(parse_page(source), None) == text


@pytest.mark.parametrize("depth", [126, 200, 2000])
@pytest.mark.parametrize("name", TEMPLATES_WITH_HINTS | TEMPLATES_WITHOUT_HINTS)
def test_deeply_nested_unclosed_tags_do_not_affect_extraction(name, depth):
    pages = [
        make_article_page(
            "<div>" * depth + (TEMPLATES_WITH_HINTS | TEMPLATES_WITHOUT_HINTS)[name],
            seed,
        )
        for seed in range(1, 15)
    ]
    wrapper = load_wrapper(
        json.dumps(induce_wrapper(*(source for source, _ in pages)).as_lists())
    )
    assert [main_text(parse_page(source), wrapper) for source, _ in pages] == [
        article for _, article in pages
    ]
    assert str(wrapper).count("<div") >= depth


TAG_SOUP = st.lists(
    st.sampled_from(
        "<p> </p> <div> </div> <h1> <li> <article> <nav> <td> <a> <br> x y & <".split()
    )
)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(TAG_SOUP.map("".join), min_size=1), st.integers(1, 20))
def test_trimmed_wrapper_respects_limit_for_arbitrary_pages(sources, limit):
    wrapper = induce_wrapper(*sources)
    assert wrapper.trim(limit) <= limit and wrapper.count == len(sources)
    for source in sources:
        assert main_text(parse_page(source), wrapper).count("x") <= source.count("x")


TAG_SOUP_WITH_IDS = st.lists(
    st.sampled_from(
        "<p id=a>,<p id=b>,<div id=a>,<div id=b>,<div id=c>,<div>,</div>,x".split(",")
    )
)


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(TAG_SOUP_WITH_IDS.map("".join), min_size=1), st.integers(0, 3))
def test_trim_preserves_element_and_character_counts(sources, limit):
    def sum_stats(wrapper):
        return [
            sum(getattr(element, stat) for element in wrapper.subtree())
            for stat in ("count", "chars")
        ]

    wrapper = induce_wrapper(*sources)
    assert wrapper.trim(limit) <= limit and sum_stats(wrapper) == sum_stats(
        induce_wrapper(*sources)
    )


def make_slug(number: int) -> str:
    return "q" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_page_with_unique_ids(
    layout: str, id_target: str, seed: int
) -> tuple[str, str]:
    source, article = make_article_page(
        TEMPLATES_WITHOUT_HINTS[layout].replace("{body}", "{body}<!--end-->"), seed
    )
    if id_target == "heading":
        heading = prose(seed + 7, 4)
        return (
            source.replace("<!--end-->", f"<h2 id={make_slug(seed)}>{heading}</h2>"),
            f"{article}\n\n{heading}",
        )
    return source.replace("><h1>", f" id={make_slug(seed)}><h1>"), article


@pytest.mark.parametrize("named", ["heading", "container"])
def test_high_cardinality_element_ids_do_not_affect_extraction(spark, named):
    rows = [
        (
            seed,
            f"https://{layout}-{num_pages}.test/",
            *make_page_with_unique_ids(layout, named, seed),
        )
        for layout in ("plain_divs", "comments_in_the_article")
        for num_pages in (20, 2 * MAX_ELEMENTS + 400)
        for seed in range(num_pages)
    ]
    pages_df = frame(spark, PAGES_SCHEMA, *(row[:3] for row in rows)).repartition(2)
    wrappers_df = infer_wrappers(pages_df).localCheckpoint()
    assert_same_rows(
        extract_main_text(pages_df, wrappers_df), [(*row[:2], row[3]) for row in rows]
    )
    assert all(
        len(load_wrapper(row.wrapper).subtree()) < 50 for row in wrappers_df.collect()
    )


def test_trim_preserves_large_and_rare_templates():
    notices = "".join(
        f"<div id={make_slug(i)}>Notice</div>" for i in range(MAX_ELEMENTS + 1)
    )
    pages = [
        make_article_page("<article><h1>{title}</h1>{body}" + notices, seed)
        for seed in range(1, 8)
    ]
    pages += [
        make_article_page("<div id=rare><h1>{title}</h1>{body}<div>Notice", seed)
        for seed in (8, 9)
    ]
    wrapper = induce_wrapper(*(source for source, _ in pages))
    wrapper.trim(0)
    assert [main_text(parse_page(source), wrapper) for source, _ in pages] == [
        article for _, article in pages
    ]


def test_merged_article_containers_are_not_treated_as_records():
    page_texts = [[prose(3 * seed + i, 20) for i in range(3)] for seed in range(9)]
    page_divs = [
        [
            f"<div id={text.replace(' ', '')}><h4>{text}</h4><p>{text}</div>"
            for text in texts
        ]
        for texts in page_texts
    ]
    sources = ["<article>" + "".join(divs) for divs in page_divs]
    wrapper = induce_wrapper(*sources)
    wrapper.trim(0)
    assert main_text(parse_page(sources[0]), wrapper) == "\n\n".join(
        text for text in page_texts[0] for _ in range(2)
    )


def test_handles_single_and_multi_template_hosts_and_edge_case_rows(spark, either_join):
    rows, expected = [], []
    for name, template in (TEMPLATES_WITH_HINTS | TEMPLATES_WITHOUT_HINTS).items():
        for seed in range(1, 25):
            source, article = make_article_page(template, seed)
            for host in (name, "hot") if name in TEMPLATES_WITH_HINTS else (name,):
                rows.append((seed, f"https://{host}.test/{name}", source))
                expected.append((*rows[-1][:2], article))
    paragraphs = [prose(seed, 40) for seed in range(5000)]
    edge_cases = [
        (1, None, "<p>no host", "no host"),
        (None, "x.test", None, ""),
        (2, "x.test", "", ""),
    ] * 2
    edge_cases.append(
        (
            3,
            "long.test",
            "<article><p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        )
    )
    pages_df = with_conflicting_columns(
        frame(spark, PAGES_SCHEMA, *rows, *(row[:3] for row in edge_cases))
    ).repartition(4)
    assert_same_rows(
        extract_main_text(pages_df),
        expected + [(*row[:2], row[3]) for row in edge_cases],
    )
    assert load_wrapper(
        infer_wrappers(pages_df).where("host = 'hot.test'").first().wrapper
    ).count == 24 * len(TEMPLATES_WITH_HINTS)
    assert collect_rows(extract_main_text(frame(spark, PAGES_SCHEMA))) == []


def test_query_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, source in collect_rows(
        queries.read_table(spark, data_dir, "pages")
    ):
        fragments = re.split(
            "<[^>]*>", source.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_main_texts(spark, data_dir), expected)
