"""Tests for HTML main text extraction. All pages and hosts are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.html_lines import extract_text_lines
from shoptrail.llm.page_diff import (
    longest_common_subsequence,
    extract_main_text,
    remove_boilerplate,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.tables import frame

PAGES_SCHEMA = "page_id bigint, url string, html string"


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 5), max_size=25)
)
def test_common_subsequence_is_valid_and_has_maximum_length(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    alignment = longest_common_subsequence(left, right)
    assert len(alignment) == lcs_length(0, 0)
    assert all(left[i] == right[j] for i, j in alignment)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(alignment, alignment[1:]))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a <b>bold</b>ly\n  set<br>line<p>next", "a boldly set line\nnext"),
        ("<p>&lt;b&gt; &amp;amp; &#x1F600; &copy 1 < 2", "<b> &amp; 😀 © 1 < 2"),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\ufffd"),
        (
            "<title>t</title><script>a='</p><p>'</script><!-- <p>no --><STYLE>b</Style>yes",
            "yes",
        ),
        (
            '<p title="a>b">kept<button>Buy</button><span hidden>no</span> too',
            "kept too",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
            "one\ntwo\na\nb\nc",
        ),
        (
            "<header><h1>Site</h1></header><nav>Home</nav><p>body</p><footer>(c)</footer>",
            "body",
        ),
        (
            "<div>Hi</div><article><header><h1>T</h1><p>by me</header><p>b</article>",
            "T\nb",
        ),
        (
            "<main><h1>T</h1><article>b<div class='ad top'>Buy</div></article><p>x</main>",
            "T\nb",
        ),
        ("<article>b</article><div id=comments><article>First!</article></div>", "b"),
        (
            "<div class='has-sidebar'><p>b</p><aside>x</aside><form>Mail</form></div>",
            "b",
        ),
        ("<form><main><p>whole page in a form</main></form>", "whole page in a form"),
        ("<div><a>Home</a> | <a>News</a></div><p>see <a>this</a>", "see this"),
        ("</p></div>stray<p>cut <a href='", "stray\ncut"),
        ("<div>" * 50_000 + "deep" + "<!--" * 50_000, "deep"),
    ],
    ids=range(15),
)
def test_extracts_text_from_markup(page, text):
    assert remove_boilerplate(extract_text_lines(page), shared=[]) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> </div> <div> <b> </b> <nav> a <".split()
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line.text == line.text.strip() != ""
        for line in extract_text_lines("".join(fragments))
    )


def make_unmarked_page(section: str, story_id: int) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    story = (
        f"<div>Story {story_id} of {section}</div><div>More of story {story_id}</div>"
    )
    return f"<div>Welcome</div><div>All about {section}</div>{story}<div>Imprint</div>"


def test_removes_lines_shared_with_nearest_url_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stories = [
        (section, story_id)
        for section in ("cats", "dogs", "fish")
        for story_id in range(9)
    ]
    rows = [
        (
            page_id,
            f"https://Pets.example/{section}/{story_id}#top",
            make_unmarked_page(section, story_id),
        )
        for page_id, (section, story_id) in enumerate(stories)
    ]
    result_df = extract_main_text(frame(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text", "n_shared_lines"
    )
    assert collect_sorted_rows(result_df) == [
        (page_id, f"Story {story_id} of {section}\nMore of story {story_id}", 3)
        for page_id, (section, story_id) in enumerate(stories)
    ]


def test_each_page_version_is_compared_with_nearest_distinct_page(spark):
    stories = [("cats", 1, 5), ("cats", 2, 1), ("dogs", 3, 4), ("dogs", 4, 3)]
    rows = [
        (
            None,
            f"https://pets.example/{section}/{story_id}?from={version}",
            f"{make_unmarked_page(section, story_id)}<div class=ad>Offer {story_id}-{version}</div>",
            f"Story {story_id} of {section}\nMore of story {story_id}",
        )
        for section, story_id, num_versions in stories
        for version in range(num_versions)
    ]
    single_page_template = "<div>Welcome</div><div class=ad>{}</div>"
    rows += [
        (None, f"https://quiet.example/?{i}", single_page_template.format(i), "Welcome")
        for i in range(3)
    ]
    actual = collect_records(
        extract_main_text(frame(spark, rows, f"{PAGES_SCHEMA}, expected string"))
    )
    assert len(actual) == len(rows)
    assert [row["text"] for row in actual] == [row["expected"] for row in actual]


def test_handles_duplicates_shared_quotes_single_page_hosts_and_invalid_rows(spark):
    make_page_with_quote = (
        "<article><p>{}</p><p>A famous quote</p><div>Share this</div></article>".format
    )
    long_page = "".join(f"<p>line {i}" for i in range(20_000))
    pages = [
        ("http://a.example/1", make_page_with_quote("first"), "first\nA famous quote"),
        ("http://a.example/1", make_page_with_quote("first"), "first\nA famous quote"),
        (
            "http://a.example/2",
            make_page_with_quote("second"),
            "second\nA famous quote",
        ),
        (
            "http://b.example/1",
            "<p>the only story<div class=ad>1</div>",
            "the only story",
        ),
        (
            "http://b.example/1?print",
            "<p>the only story<div class=ad>2</div>",
            "the only story",
        ),
        ("http://c.example/1", "<p>the only story<p>alone", "the only story\nalone"),
        (
            "http://d.example/1",
            f"{long_page}<p>{'own ' * 9_000}",
            ("own " * 9_000).strip(),
        ),
        ("http://d.example/2", f"<p>intro{long_page}", "intro"),
        ("http://d.example/3", None, ""),
        ("no url", "", ""),
        (None, "<p>homeless", "homeless"),
    ]
    pages_df = frame(
        spark, [(None, *page) for page in pages], f"{PAGES_SCHEMA}, expected string"
    )
    actual = collect_records(
        extract_main_text(with_conflicting_columns(pages_df, "text"))
    )
    assert [row["text"] for row in actual] == [row["expected"] for row in actual]
    assert len(actual) == len(pages)
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(extract_main_text(frame(spark, [], PAGES_SCHEMA))) == []


def test_page_texts_query_matches_article_text(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        words_per_block = (
            html.unescape(re.sub("<br?>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in words_per_block if words)

    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in read_sample_table(sample_dir, "pages")
    ]
    assert [
        row[:4] for row in collect_sorted_rows(queries.page_texts(spark, sample_dir))
    ] == sorted(expected)
