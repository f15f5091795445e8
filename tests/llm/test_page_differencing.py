import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from entreposto.llm import jobs
from entreposto.llm.alignment import common_subsequence
from entreposto.llm.page_differencing import extract_main_text
from entreposto.llm.page_lines import extract_page_lines
from tests.llm.corpus import (
    PAGES_SCHEMA,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import configured, create_df, sort_rows, rows

SHORT_LISTS = st.lists(st.integers(0, 5), max_size=30)


def make_non_semantic_page(site, *paragraphs):
    """Build a synthetic page whose markup does not distinguish boilerplate from article text."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return (
        f"<div>Welcome to {site}</div><div>Sign in</div>{body}<div>&copy; {site}</div>"
    )


@given(SHORT_LISTS, SHORT_LISTS)
def test_alignment_is_a_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for line in left:
        prev_lengths, lengths = lengths, [0]
        for i, candidate in enumerate(right):
            lengths.append(
                prev_lengths[i] + 1
                if line == candidate
                else max(prev_lengths[i + 1], lengths[i])
            )
    lcs_indices = sorted(common_subsequence(left, right))
    right_iter = iter(right)
    assert len(lcs_indices) == lengths[-1]
    assert all(left[i] in right_iter for i in lcs_indices)


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a &amp;\n\t b&#233;<b>c</b><br>d<p>e", ["a & béc", "d", "e"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- no -->yes<![if odd]>',
            ["yes"],
        ),
        (
            "<header>site</header><article><header><h1>t</h1></header>x</article>out",
            ["t", "x"],
        ),
        (
            '<article><p>x<div class="ad-slot">buy</div><form>mail</form>y</article>',
            ["x", "y"],
        ),
        (
            '<div class="has-sidebar">x</div><ol id="comments"><li><article>me</article></ol>',
            ["x"],
        ),
        ('<p class="notice">cookies<p>x<aside>more</aside><p hidden>y', ["x"]),
        (
            "<div><a>Home</a> <a>About us</a></div><p>see <a>this</a> too</b></i>",
            ["see this too"],
        ),
        ("<p>" + "<b>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
        (
            "<form>Search<nav>menu</nav><article>x<form>mail</form></article>Send</form>",
            ["x"],
        ),
        (
            "<P title='a > b' CLASS=ad>x<P>1 < 2 <svg/>or<!--> <a href=/x/>so</a>",
            ["1 < 2 or so"],
        ),
        ("<textarea><!--</textarea>x<SCRIPT>a<b</scripts></SCRIPT >y<style>z", ["xy"]),
        # Synthetic, deliberately malformed markup.
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000}; &#x{'f' * 5000};", ["A \ufffd \ufffd"]),
        *(
            (f"<p>x</p>{unclosed * 300_000}", ["x"])
            for unclosed in ("<a ", "<a b='", "<!--", "<?")
        ),
    ],
    ids=range(16),
)
def test_extract_page_lines(markup, lines):
    assert extract_page_lines(markup).lines == lines


@pytest.mark.parametrize("partitions", ["1", "23"])
def test_differencing_removes_boilerplate_without_semantic_markup(spark, partitions):
    rng, pages, expected = random.Random(0), [], []
    for page_id in range(120):
        site = rng.choice(
            ["big.example/news", "big.example/shop", "small.example/blog"]
        )
        paragraphs = [generate_random_text(rng, 8) for _ in range(rng.randrange(4))] + [
            f"end {page_id}"
        ]
        pages.append(
            (
                page_id,
                f"https://{site}/{rng.random()}",
                make_non_semantic_page(site, *paragraphs),
            )
        )
        expected.append((page_id, " ".join(paragraphs), 3))
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        result_df = extract_main_text(create_df(spark, PAGES_SCHEMA, pages))
        assert rows(result_df, "page_id", "text", "deleted_lines") == expected


@pytest.mark.parametrize("partitions", ["1", "23"])
def test_consecutive_duplicates_are_compared_with_pages_outside_their_run(
    spark, partitions
):
    article = generate_random_text(random.Random(0), 60)
    pages = [
        (i, f"http://a.example/{i}", make_non_semantic_page("a", f"own {i}"))
        for i in (1, 9)
    ]
    expected = [(1, "own 1"), (9, "own 9")]
    for i in range(100, 140):
        pages.append(
            (i, f"http://a.example/2?visit={i}", make_non_semantic_page("a", "again"))
        )
        near_duplicate = "<title>t</title>" + make_non_semantic_page(
            "a", article, f"visit {i}"
        )
        pages.append((i + 100, f"http://a.example/3?visit={i}", near_duplicate))
        expected += [(i, "again"), (i + 100, f"{article} visit {i}")]
    with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
        actual = rows(extract_main_text(create_df(spark, PAGES_SCHEMA, pages)))
    assert [(row[0], row[2]) for row in actual] == sort_rows(expected)
    assert {tuple(row[3]) for row in actual if row[0] >= 100} == {(1, 200), (139, 9)}


def test_excerpt_comparison_skips_all_pages_that_contain_it(spark):
    rng, title = random.Random(0), "<title>t</title>"
    full_pages = [
        title + make_non_semantic_page("a", "excerpt", generate_random_text(rng, 40))
        for _ in range(20)
    ]
    markups = [
        make_non_semantic_page("a", "other"),
        *full_pages,
        title + make_non_semantic_page("a", "excerpt"),
    ]
    pages = [
        (page_id, "http://a.example/x", markup)
        for page_id, markup in enumerate(markups)
    ]
    result_df = extract_main_text(create_df(spark, PAGES_SCHEMA, pages)).filter(
        "page_id = 21"
    )
    assert rows(result_df, "text", "compared_with") == [("excerpt", [0])]


def test_shared_article_paragraph_is_retained_unless_trust_articles_is_disabled(spark):
    template = "<article><p>story {}</p><p>cited</p><div>Print this</div></article>"
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(i, f"http://a.example/{i}", template.format(i)) for i in (1, 2)],
    )
    assert rows(extract_main_text(pages), "text") == [
        ("story 1 cited",),
        ("story 2 cited",),
    ]
    strict_df = extract_main_text(pages, trust_articles=False)
    assert rows(strict_df, "text", "compared_with") == [
        ("story 1", [2]),
        ("story 2", [1]),
    ]


def test_job_extracts_full_article_text(spark, data_dir):
    dataset_dir, expected = data_dir / "sf0.01", []
    for page in pq.read_table(dataset_dir / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = jobs.main_texts(spark, str(dataset_dir))
    assert rows(result_df, "page_id", "url", "text", "n_chars") == sort_rows(expected)


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic page with deliberately invalid UTF-8.
    pages = spark.sql(
        "SELECT 1 AS page_id, string(x'ff') AS url, string(x'61ff62') AS html"
    )
    assert rows(extract_main_text(pages), "url", "text") == [("\ufffd", "a\ufffdb")]


def test_handles_edge_case_rows(spark):
    long_page_lines = [f"line {i}" for i in range(30_000)]
    cases = [
        (1, None, "<p>no host</p><p>one</p>", "no host one"),
        (2, "nonsense", "<p>no host</p><p>two</p>", "no host two"),
        (3, "http://empty.example/a", None, ""),
        (4, "http://empty.example/b", "", ""),
        (5, "http://a.example/x", make_non_semantic_page("a", "twice"), "twice"),
        (5, "http://a.example/x", make_non_semantic_page("a", "twice"), "twice"),
        (None, "http://A.example/w", make_non_semantic_page("a", "no id"), "no id"),
        (
            6,
            "http://a.example/y",
            make_non_semantic_page("a", *long_page_lines),
            " ".join(long_page_lines),
        ),
        (
            7,
            "http://b.example/1",
            "<title>t</title><p>a long story, told twice</p>",
            None,
        ),
        (
            8,
            "http://b.example/2",
            "<title>t</title><p>a long story, told twice</p>!",
            None,
        ),
    ]
    near_duplicates = {7: "a long story, told twice", 8: "a long story, told twice !"}
    pages = create_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    pages = with_conflicting_columns(pages, "host", "path", "text", "range", "lines")

    assert rows(extract_main_text(pages), "page_id", "text") == sort_rows(
        (page_id, near_duplicates.get(page_id, text)) for page_id, _, _, text in cases
    )
    assert extract_main_text(pages.limit(0)).count() == 0
