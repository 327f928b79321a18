"""Test main-text extraction on the sample pages and on synthetic sites."""

import html
import random
import re

import pytest

from pitchlake.llm import queries
from pitchlake.llm.alignment import longest_common_subsequence
from pitchlake.llm.html_lines import FURNITURE, visible_lines
from pitchlake.llm.main_text import extract_main_text
from tests.llm.corpus import (
    collect_and_check_passthrough,
    generate_text,
    sample_rows,
    table,
)
from tests.support import assert_same_rows, sample_folder


def test_query_extracts_sample_articles(spark):
    expected = []
    for page_id, url, page in sample_rows("sf0.01", "pages", "page_id", "url", "html"):
        article = re.sub(
            "<br?>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result_df = queries.page_texts(spark, sample_folder("sf0.01"))
    assert_same_rows(result_df.drop("n_shared_lines"), expected)


def test_page_diffing_removes_boilerplate_without_semantic_markup(spark):
    def build_page(section, *lines):
        content = "".join(f"<div>{line}</div>" for line in lines)
        return (
            f"<div>Home</div><div>All about {section}</div>{content}<div>Imprint</div>"
        )

    cases = []
    for section in ("news", "shop"):
        for i in range(12):
            # A boilerplate line counts as content when it appears outside its template position.
            lines = [generate_text(8, (section, i)), *["Home"] * (i % 5 == 0)]
            url = f"https://a.example/{section}/{i:02}"
            cases.append((url, build_page(section, *lines), "\n".join(lines)))
    cases += [cases[3], (f"{cases[3][0]}?page=2", *cases[3][1:])]
    for i in range(10):
        lines = [generate_text(8, i), *["A quotation."] * (i < 4)]
        page = f"<article><p>{'<p>'.join(lines)}<p>Support us!</article>"
        cases.append((f"https://b.example/{i}", page, "\n".join(lines)))
    full_text = "Home\nAll about news\nalone\nImprint"
    cases += [
        (url, build_page("news", "alone"), full_text)
        for url in ("https://c.example/", None, "x")
    ]
    large_page_lines = [generate_text(5, i) for i in range(20_000)]
    cases.append(
        (
            "https://a.example/news/05b",
            build_page("news", *large_page_lines),
            "\n".join(large_page_lines),
        )
    )
    cases += [("https://a.example/news/07b", None, ""), ("https://d.example/", "", "")]

    pages_df = table(spark, cases, "url string, html string, expected string")
    extracted = collect_and_check_passthrough(
        extract_main_text(pages_df, block_pages=3)
    )

    assert len(extracted) == len(cases)
    for row in extracted:
        assert row.text == row.expected, row.url


def test_preserves_content_shared_by_versions_of_a_page(spark):
    cases = []

    def add_case(url, lines, template="<div>Home</div>{}<div>Imprint</div>"):
        cases.append(
            (url, template.format("".join(f"<p>{line}</p>" for line in lines)), lines)
        )

    for i in range(3):
        add_case(f"https://a.example/other/{i}", [generate_text(40, i)])
        add_case(
            f"https://a.example/live#{i}",
            [generate_text(10, "lead"), generate_text(40, ("update", i))],
        )
        add_case(
            f"https://a.example/story?from={i}",
            [generate_text(40, "story"), f"{i} views"],
        )
    for i in range(20):
        lines = [generate_text(40, "article"), f"{i} views"]
        add_case(f"https://b.example/{i}", lines, "<article>{}</article>")

    pages_df = table(spark, cases, "url string, html string, lines array<string>")
    assert_same_rows(
        extract_main_text(pages_df).select("url", "text"),
        [(url, "\n".join(lines)) for url, _, lines in cases],
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        ("a &amp;lt; b&nbsp;\n<b>c</b>d<br>e < f &#x1F600;", ["a &lt; b cd e < f 😀"]),
        (
            '<script>"</p><p>x"</script><P title="a>b">one<p>two<!-- <p>no -->',
            ["one", "two"],
        ),
        (
            "<header>h</header><main><header>title</header>x<form>f</form></main>y",
            ["title", "x"],
        ),
        (
            "<div>x</div><article>a<div class='post-comments'><p>c</div>b</article>",
            ["a", "b"],
        ),
        ("<div class=has-sidebar>a<span class=ad>b</span>c<p hidden>d</div>", ["ac"]),
        ("<ul id=menu><li>a<li>b</ul><ul><li class=share>c<li>d</ul>", ["d"]),
        ("<aside><article>teaser</article></aside><p>text</i></div>", ["text"]),
        ("<a class=ad><div>buy</div></a>text<style>p {", ["text"]),
        ("<div>" * 5000 + "&#" + "9" * 5000 + ";<a href='", ["\ufffd"]),
    ],
    ids=range(9),
)
def test_extracts_content_lines_from_markup(page, expected):
    assert [
        line.text for line in visible_lines(page) if line.kind != FURNITURE
    ] == expected


def test_alignments_are_longest_common_subsequences():
    rng = random.Random(0)
    for _ in range(500):
        left, right = (rng.choices(range(5), k=rng.randrange(15)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_value in left:
            prev_row = row.copy()
            for j, right_value in enumerate(right):
                row[j + 1] = max(
                    row[j], prev_row[j + 1], prev_row[j] + (left_value == right_value)
                )
        positions, remaining = longest_common_subsequence(left, right), iter(right)
        assert positions == sorted(set(positions)) and len(positions) == row[-1]
        assert all(left[i] in remaining for i in positions)
