"""Tests that induced wrappers match their source pages and extract the article text."""

import html
import json
import re
from functools import reduce

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from latchwork.llm import html_extraction
from latchwork.llm.html_extraction import extract_main_text, infer_wrappers
from latchwork.llm.html_tree import TEXT, Node, parse
from latchwork.llm.main_text import select_main_text
from latchwork.llm.queries import page_texts
from latchwork.llm.wrappers import (
    GROUP_LABELS,
    Term,
    flatten_terms,
    build_page_wrapper,
    generalize,
)
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_text
from tests.llm.sites import LAYOUTS, make_page
from tests.support.compare import assert_same_rows, table_rows
from tests.support.tables import make_df

_TAGS = "<div> <div> </div> </div> <p> </p> <li> <td> <nav> <article> <h1> <br> <!-- < a b &#"
_TOKENS = st.sampled_from([*_TAGS.split(), "<div class=a>", "<div id=b>"])
TAG_SOUP = st.lists(_TOKENS, max_size=40).map("".join)


def induce_wrapper(*pages: str) -> Term:
    return reduce(generalize, (build_page_wrapper(parse(page)) for page in pages))


def extract(page: str, *other_pages: str) -> str:
    return select_main_text(
        generalize(
            induce_wrapper(page, *other_pages),
            build_page_wrapper(parse(page), keep_blocks=True),
        )
    )


def find_match_ends(term: Term, nodes: list[Node], starts: set[int]) -> set[int]:
    """Return the positions in ``nodes`` where a match of the regular expression ``term`` can end."""

    def match_sequence(
        terms: list[Term], siblings: list[Node], positions: set[int]
    ) -> set[int]:
        return reduce(
            lambda acc, subterm: find_match_ends(subterm, siblings, acc),
            terms,
            positions,
        )

    def match_once(positions: set[int]) -> set[int]:
        if term.label in GROUP_LABELS:
            return match_sequence(term.children, nodes, positions)
        return {
            i + 1
            for i, node in enumerate(nodes)
            if i in positions
            and node.label == term.label
            and len(node.children) in match_sequence(term.children, node.children, {0})
        }

    ends = match_once(starts)
    while term.repeated and not (next_ends := match_once(ends)) <= ends:
        ends |= next_ends
    return ends | starts if term.optional else ends


def make_pages_df(spark, rows):
    df = make_df(spark, "page_id long, url string, html string", rows).repartition(3)
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "text"]}
    )


def make_class_name(number: int) -> str:
    """Encode a number as a unique class name, using letters because digits would be stripped."""
    return "".join(chr(ord("k") + int(digit)) for digit in str(number))


def make_multi_template_site() -> list[tuple[str, str]]:
    """Generate (HTML, article) pairs from four large templates followed by a small one."""
    samples = []
    for i in range(20):
        class_names = (make_class_name(i // 5 * 100 + j) for j in range(100))
        divs = "".join(f"<div class={name}>{name}</div>" for name in class_names)
        text = generate_text(i + 1, 200)
        samples.append((f"<nav>{divs}</nav><article><p>{text}</article>", text))
    for i in range(20, 32):
        text = generate_text(i + 1, 30)
        page = f"<div class=zt><p>{generate_text(0, 90)}</div><div class=px><p>{text}<h4>Thanks</h4></div>"
        samples.append((page, text))
    return samples


def test_mismatches_generalize_to_slots_optionals_and_repetitions():
    wrapper = induce_wrapper(
        "<nav>Home</nav><section>one</section><footer>x</footer>",
        "<nav>Home</nav><aside>sale</aside><section>two</section><section>three</section><footer>y",
    )
    nav, aside, section, footer = wrapper.children
    assert [(term.optional, term.repeated) for term in (nav, aside, section)] == [
        (False, False),
        (True, False),
        (False, True),
    ]
    assert "#fixed" in str(nav)
    assert "#slot" in str(footer)


def test_repeated_sequence_collapses_into_one_group():
    record = "<div class=name>n</div><div class=price>p</div>"
    (group,) = induce_wrapper(record * 2, record * 9, record).children
    assert group.repeated
    members = [(term.label, term.matches) for term in group.children]
    assert members == [("div name", 12), ("div price", 12)]


@pytest.mark.parametrize("period", [4, 7, 60])
def test_collapses_repeated_records_of_any_length(period):
    record = "".join(f"<div class={make_class_name(i)}>x</div>" for i in range(period))
    (group,) = induce_wrapper(record * 5, record * 2).children
    assert group.repeated
    assert [term.matches for term in group.children] == [7] * period


@pytest.mark.parametrize("width", [5, 150, 1_000])
def test_aligns_most_similar_elements_for_any_sibling_count(width):
    divs = "".join(f"<div class={make_class_name(i)}>x</div>" for i in range(width))
    links = "<div><ul><li><a href=/>Home</a></ul></div>"
    texts = [generate_text(seed, 60) for seed in range(6)]
    pages = [
        f"{divs}{links * (i % 2)}<div><p>{text}</div>" for i, text in enumerate(texts)
    ]
    article = induce_wrapper(*pages).children[-1]
    assert (article.matches, article.linked) == (6, 0)
    assert [extract(page, *pages) for page in pages] == texts


@given(st.lists(TAG_SOUP, min_size=2, max_size=5))
@settings(deadline=None, max_examples=300)
def test_wrapper_matches_all_source_pages_and_aligns_every_text_block(pages):
    wrapper = generalize(induce_wrapper(*pages[::2]), induce_wrapper(*pages[1::2]))
    assert all(find_match_ends(wrapper, [parse(page)], {0}) == {1} for page in pages)
    page_wrapper = build_page_wrapper(parse(pages[0]), keep_blocks=True)
    num_blocks = sum(
        term.matches for term in flatten_terms(page_wrapper) if term.label == TEXT
    )
    positions = [
        block.place
        for term in flatten_terms(generalize(wrapper, page_wrapper))
        for block in term.blocks
    ]
    assert sorted(positions) == list(range(num_blocks))
    assert isinstance(select_main_text(wrapper), str)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    pages, articles = zip(*(make_page(layout, seed) for seed in range(30)), strict=True)
    for i, page in enumerate(pages):
        assert extract(page, *pages[:i], *pages[i + 1 :]) == articles[i]


@pytest.mark.parametrize("layout", ["semantic", "opaque", "boxed", "headless"])
def test_extracts_paragraphs_marked_up_as_divs(layout):
    pages, articles = zip(*(make_page(layout, seed) for seed in range(30)), strict=True)
    pages = [
        re.sub("<p>([^<]*)</p>", r"<div class=pp>\1</div>", page) for page in pages
    ]
    assert [extract(page, *pages) for page in pages[:10]] == list(articles[:10])


def test_keeps_all_sections_under_static_headings():
    layout = """<article><h1>{}</h1><section class=aim><h2>Aim</h2><p>{}</p></section>
        <section class=method><h2>Method</h2><p>{}</p></section></article>"""
    texts = [[generate_text(3 * i + part, 30) for part in range(3)] for i in range(8)]
    extracted_lines = extract(*(layout.format(*parts) for parts in texts)).split("\n")
    assert [line for line in extracted_lines if line in texts[0]] == texts[0]


@pytest.mark.parametrize("layout", ["semantic", "named"])
@pytest.mark.parametrize("copies", [0, 6])
def test_extracts_article_from_single_article_site(layout, copies):
    for seed in range(20):
        page, article = make_page(layout, seed)
        assert extract(page, *[page] * copies) == article


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp; simple&#33; 1 < 2 &lt;p&gt;", "plain & simple! 1 < 2 <p>"),
        ("<P title='a>b'>un<i>broken</i>\n\t word<BR>next</P>", "unbroken word\nnext"),
        (
            "<p>kept<!-- <p>no --><style>p{}</style><p hidden>no<script>never closed",
            "kept",
        ),
        ("<nav>menu</nav><footer>small print</footer>", ""),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<" * 50_000, "<" * 50_000),
        ("&#" + "9" * 5_000 + ";", "�"),
        (
            "<p>a <i hidden>no <i>no</i> no</i>b<img hidden> <a class=related>c</a>",
            "a b c",
        ),
        ("<div><button>never closed</div><p>kept</br>too", "kept\ntoo"),
        (
            '<div><i class="icon-menu"/><p>in <local-time>May</local-time> only',
            "in May only",
        ),
        ("<select>" * 50_000 + "<p>end", "end"),
    ],
    ids=range(12),
)
def test_handles_malformed_and_unusual_markup(page, text):
    assert extract(page) == text


@pytest.mark.parametrize("depth", [70, 3_000])
@pytest.mark.parametrize("layout", ["semantic", "named", "headless"])
def test_removes_boilerplate_at_any_nesting_depth(layout, depth):
    pages, articles = zip(*(make_page(layout, seed) for seed in range(10)), strict=True)
    pages = ["<div>" * depth + page for page in pages]
    serialized = json.dumps(induce_wrapper(*pages).to_plain())
    for page, article in zip(pages, articles, strict=True):
        wrapper = Term.from_plain(json.loads(serialized))
        assert (
            select_main_text(
                generalize(wrapper, build_page_wrapper(parse(page), keep_blocks=True))
            )
            == article
        )


def test_incomplete_wrapper_loses_no_text():
    page, article = make_page("semantic", 1)
    wrapper = induce_wrapper(*(make_page("semantic", n)[0] for n in range(9)))
    for term in wrapper.children:
        term.children = []
    assert len(flatten_terms(wrapper)) <= 6
    assert (
        select_main_text(
            generalize(wrapper, build_page_wrapper(parse(page), keep_blocks=True))
        )
        == article
    )


@pytest.mark.parametrize("tasks", [1, 3])
def test_infers_every_template_of_multi_template_host(spark, tasks):
    pages, articles = zip(*make_multi_template_site(), strict=True)
    rows = [(i, f"https://crowded.example/{i}", page) for i, page in enumerate(pages)]
    df = make_pages_df(spark, rows).repartition(tasks).sortWithinPartitions("page_id")
    wrappers = infer_wrappers(df)
    texts = [row.text for row in sorted(extract_main_text(df, wrappers).collect())]
    assert sum(map(str.__eq__, texts, articles)) == len(pages)
    page_wrappers = (
        build_page_wrapper(parse(page), keep_blocks=True) for page in pages
    )
    assert texts == [
        select_main_text(generalize(induce_wrapper(*pages), page_wrapper))
        for page_wrapper in page_wrappers
    ]
    inferred = Term.from_plain(json.loads(wrappers.first().wrapper))
    assert (
        len(flatten_terms(inferred))
        >= len(flatten_terms(induce_wrapper(*pages)))
        > 1_200
    )


def test_flushing_partial_wrappers_at_memory_limit_preserves_counts(monkeypatch):
    def get_term_counts(wrapper: Term) -> list[tuple[str, int, int]]:
        return sorted(
            (term.label, term.matches, term.characters)
            for term in flatten_terms(wrapper)
        )

    monkeypatch.setattr(html_extraction, "_TERMS_IN_MEMORY", 1_000)
    pages = [page for page, _ in make_multi_template_site()]
    batch = pa.record_batch({"host": ["crowded.example"] * len(pages), "html": pages})
    partial_batches = list(html_extraction._infer_partial_wrappers([batch]))
    (merged,) = html_extraction._merge_partial_wrappers(partial_batches)
    (wrapper_json,) = merged["wrapper"].to_pylist()
    assert len(partial_batches) > 1
    assert get_term_counts(
        Term.from_plain(json.loads(wrapper_json))
    ) == get_term_counts(induce_wrapper(*pages))


@pytest.mark.usefixtures("as_if_large")
def test_infers_one_wrapper_per_host_and_extracts_text_for_every_row(spark):
    def make_url(layout: str, page_id: int) -> str:
        return (
            f"https://{layout.upper() if page_id % 2 else layout}.example:80/{page_id}"
        )

    generated_rows = [
        (page_id, make_url(layout, page_id), *make_page(layout, page_id))
        for layout in LAYOUTS
        for page_id in range(100 if layout == "opaque" else 30)
    ]
    long_page_row = (
        2,
        None,
        "<article>" + "<p>line</p>" * 30_000,
        "\n".join(["line"] * 30_000),
    )
    edge_case_rows = [(None, None, None, ""), (1, "no host", "", ""), long_page_row]
    rows = [*generated_rows, generated_rows[0], *edge_case_rows]
    df = make_pages_df(spark, [row[:3] for row in rows])
    wrappers = infer_wrappers(df)
    assert sorted(row.host for row in wrappers.collect()) == sorted(
        f"{n}.example" for n in LAYOUTS
    )
    assert_same_rows(
        extract_main_text(df, wrappers),
        [
            {"page_id": page_id, "url": url, "text": text}
            for page_id, url, _, text in rows
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_sample_pages_match_reference(spark, sample):
    def make_expected_row(page: dict) -> dict:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    assert_same_rows(
        page_texts(spark, sample), map(make_expected_row, table_rows(sample, "pages"))
    )
