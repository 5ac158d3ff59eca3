import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.html_blocks import vectorize_blocks, split_blocks
from docketry.llm.html_extraction import extract_main_text, fit_block_labeller
from docketry.llm.html_layouts import SyntheticPage
from docketry.llm.lstm import BiLstm
from tests.llm.support import prose, read_stored_rows, table, with_conflicting_columns

SCHEMA = "page_id bigint, html string"

# The article, comments and sites below are synthetic test data.
TITLE = "River bridge reopens after repairs"
FIRST_PARAGRAPH = (
    "The old bridge over the river opened again on Monday, after eleven months of work on its "
    "piers and deck. Buses will return to their usual route next week."
)
SECOND_PARAGRAPH = "It was overdue."
THIRD_PARAGRAPH = (
    "Engineers replaced forty bearings and most of the railings, and say that the structure "
    "should now last for another sixty years without major repairs."
)
ARTICLE = (
    f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}</p>"
)
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
USER_COMMENT = "I drove across it this morning and must say that the new surface is a great improvement."
ADVERT = (
    "Get the best deals on garden furniture this spring at the big shed by the station."
)
SITES = {
    "semantic": f"""<header><h1>Daily Example</h1><nav>{MENU}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<aside><p>{ADVERT}</aside><p>{SECOND_PARAGRAPH}<p>{THIRD_PARAGRAPH}
        <footer>Filed under roads</footer></article><section id=comments><h2>2 comments</h2>
        <article><p>{USER_COMMENT}</article></section></main><footer><p>© 2024 Daily Example</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookie-banner">We use cookies to make this
        site work, and to learn how it is used.</div><div id="mainNav">{MENU}</div>
        <div class="post tag-social">{ARTICLE}<div class="ad-slot">{ADVERT}</div></div>
        <div class="comment"><div class="comment-content"><p>{USER_COMMENT}</div></div>
        <div class="sidebar"><h3>About</h3><p>{ADVERT}</div>""",
    "unmarked article": f"""<nav>{MENU}</nav><div class="x7">{ARTICLE}</div>
        <form><p>Get our stories by email every day.<input><button>Go</button></form>
        <footer>{ADVERT}</footer>""",
    "no hints": f"""<div>{MENU}</div><div>{ARTICLE}</div><div><h3>Related articles</h3>
        <p><a href=/1>Council approves the budget for next year</a><p><a href=/2>New ferry times</a>
        </div><div>© 2024 Daily Example. All rights reserved.</div>""",
    "inside a form": f"<form><nav>{MENU}</nav><article>{ARTICLE}</article><p>Contact us</form>",
    "nothing else": ARTICLE,
}


@pytest.fixture(scope="module")
def labeller(spark):
    """Return a block labeller fitted on an empty table, so that every test page is unseen."""
    return fit_block_labeller(table(spark, [], SCHEMA))


def run_extraction(spark, labeller, pages) -> list[str]:
    extracted_df = extract_main_text(table(spark, enumerate(pages), SCHEMA), labeller)
    return [row.text for row in extracted_df.orderBy("page_id").collect()]


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e<p>f", ["a bc d e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; &copy AT&T&nbsp;x",
            ["<p> &amp; é😀 © AT&T x"],
        ),
        (
            "<title>t</title><script>x='</p><p>y'</script><style>p{}</style><!-- c -->z",
            ["z"],
        ),
        (
            "<div>a<div hidden>b<p>c</div><i style='display: none'>d</i>e</div>",
            ["a", "e"],
        ),
        ("<p hidden>a<p>b<ul><li hidden>c<li>d</ul>", ["b", "d"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>1 < 2<![if x]>",
            ["a", "b", "c", "1 < 2"],
        ),
        ("</div></p>a</span><svg><title>b</title></svg><hr>c", ["a", "c"]),
    ],
)
def test_split_blocks_matches_browser_rendering(markup, texts):
    assert [block.text for block in split_blocks(markup)] == texts


FUZZ_FRAGMENTS = [" ", *"< > </ <! <![ <!-- & &# ; = ' p a li svg script é".split()]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_malformed_html_produces_finite_features(fragments):
    assert np.isfinite(vectorize_blocks(split_blocks("".join(fragments)))).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(
        *(rng.normal(0, 0.5, param.shape) for param in BiLstm.untrained(5, 4, 3))
    )
    lengths = np.array([2, 0, 4, 1])
    vectors = rng.standard_normal((7, 5))
    labels = np.array([1, 0, 0, np.nan, 1, 1, 0])

    def compute_loss() -> float:
        logits = model.logits(vectors, lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for weights, gradients in zip(
        model, model.gradient(vectors, lengths, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            baseline_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_logits_use_bidirectional_context_from_the_same_page_only():
    model = BiLstm.untrained(5, 8, 3)
    lengths = np.array([2, 3, 2])
    vectors = np.random.default_rng(0).standard_normal((7, 5))
    baseline_logits = model.logits(vectors, lengths)
    vectors[3] += 1
    assert list(np.flatnonzero(baseline_logits != model.logits(vectors, lengths))) == [
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("site", SITES)
def test_extracts_article_from_unseen_sites(spark, labeller, site):
    assert run_extraction(spark, labeller, [SITES[site]]) == [
        "\n\n".join([TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH])
    ]


def test_block_error_rate_is_low_on_held_out_layouts(spark, labeller):
    layouts = [
        SyntheticPage(prose(1, 5000).split(), seed) for seed in range(10_000, 10_200)
    ]
    texts = run_extraction(spark, labeller, [layout.html for layout in layouts])
    blocks = (set(text.split("\n\n")) - {""} for text in texts)
    pairs = list(zip(blocks, (layout.main_texts for layout in layouts), strict=True))
    assert sum(len(actual ^ expected) for actual, expected in pairs) < 0.05 * sum(
        len(expected) for _, expected in pairs
    )


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [prose(seed, 1 + seed % 30).replace("\n", " ") for seed in range(5000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav>": "",
        "<article><p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
        "<article>" + "<div>" * 50_000 + FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    }
    pages = table(spark, [(None, markup) for markup in cases] * 2, SCHEMA)
    rows = extract_main_text(
        with_conflicting_columns(pages, "text other"), labeller
    ).collect()
    assert len(rows) == 2 * len(cases)
    assert all(row.text == cases[row.html] and row.other == "extra" for row in rows)
    assert run_extraction(spark, labeller, []) == []


def test_job_extracts_every_sample_article_exactly(spark, large_dir):
    expected = {}
    for page_id, url, markup in read_stored_rows(
        large_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page_id] = (url, text, len(text))
    actual = {
        row[0]: tuple(row[1:]) for row in queries.page_texts(spark, large_dir).collect()
    }
    assert [
        page_id for page_id in expected if actual[page_id] != expected[page_id]
    ] == []
