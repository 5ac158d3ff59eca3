"""Extract the main text of web pages with a recurrent block labeller.

Each page is a sequence of leaf blocks, vectorized by tag path and hashed words. A bidirectional
LSTM labels every block as article or boilerplate using the whole page as context (Leonhardt, Anand
and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model", 2020). Extraction is a
single pass over the pages, with no shuffle.
"""

import math
from collections.abc import Iterable
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from docketry.llm.html_blocks import VECTOR_SIZE, Block, vectorize_blocks, split_blocks
from docketry.llm.html_layouts import SyntheticPage
from docketry.llm.lstm import BiLstm, Example, train
from docketry.llm.workers import decoded, apply_text_udf


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 200_000,
    num_layouts: int = 1500,
    steps: int = 500,
) -> BiLstm:
    """Train a block labeller on the ``html`` column of ``pages``, without manual labels.

    Training uses up to ``max_pages`` distinct pages of at most ``max_page_bytes`` each, weakly
    labelled from their markup, plus ``num_layouts`` synthetic pages generated from their words.
    The result is deterministic, and an empty input still produces a usable model.
    """
    sample = [
        split_blocks(html) for html in _sample_pages(pages, max_pages, max_page_bytes)
    ]
    words = [
        word
        for blocks in sample
        for block in blocks[:50]
        for word in block.text.split()[:50]
    ]
    examples = [
        _build_example(blocks, labels)
        for blocks in sample
        if 1 in (labels := [*map(_weak_label, blocks)])
    ]
    for seed in range(num_layouts):
        page = SyntheticPage(words, seed)
        if blocks := split_blocks(page.html):
            examples.append(
                _build_example(
                    blocks, (block.text in page.main_texts for block in blocks)
                )
            )
    return train(BiLstm.untrained(VECTOR_SIZE, embedded=32, hidden=16), examples, steps)


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each row's full ``html``.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    joined in document order with a blank line. Malformed HTML is parsed as in a browser. A null or
    empty page, or one without an article, produces an empty string. All rows and all other columns
    are preserved.
    """
    main_text = apply_text_udf(
        pages, partial(_extract_batch, labeller), "string", column="html"
    )
    return pages.withColumn("text", main_text)


def _extract_batch(labeller: BiLstm, htmls: list[bytes]) -> list[str]:
    pages = [split_blocks(decoded(html)) for html in htmls]
    lengths = np.array([len(blocks) for blocks in pages])
    vectors = vectorize_blocks([block for blocks in pages for block in blocks])
    predictions = np.split(
        labeller.logits(vectors, lengths) > 0, np.cumsum(lengths)[:-1]
    )
    return [
        "\n\n".join(block.text for block in compress(blocks, is_main))
        for blocks, is_main in zip(pages, predictions, strict=True)
    ]


def _sample_pages(pages: DataFrame, max_pages: int, max_bytes: int) -> list[str]:
    """Sample distinct pages deterministically by content hash."""
    content_hash = xxhash64("html")
    is_sampled = pmod(content_hash, lit(max(1, pages.count()))) < 2 * max_pages
    candidates = (
        pages.filter(is_sampled & (octet_length("html") <= max_bytes))
        .select("html")
        .distinct()
    )
    sample = candidates.orderBy(content_hash).limit(max_pages)
    return [
        decoded(html) for (html,) in sample.select(col("html").cast("binary")).collect()
    ]


def _weak_label(block: Block) -> float:
    """Label a block from its markup: 1 for article, 0 for boilerplate, or NaN if ambiguous."""
    roles = block.path.roles
    if roles == {"content"} and block.link_share < 0.5:
        return 1
    is_title = "content" in roles and block.path.nearest_role == "header"
    return math.nan if is_title or block.path.nearest_role in (None, "content") else 0


def _build_example(blocks: list[Block], labels: Iterable[float]) -> Example:
    return Example(vectorize_blocks(blocks), np.fromiter(labels, np.float32))
