"""Detect licences in documents by joining normalized text digests to a catalog of known licences.

A licence must match in full, either as the whole document or as a range of complete lines. Any
changed word, such as an added "not", changes the digest. Texts are read once and never shuffled.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    col,
    collect_set,
    inline,
    struct,
    when,
)

from docketry.distributed.skew import skew_join
from docketry.functions.columns import create_literal_df
from docketry.llm.license_catalog import (
    PREFIX_LENGTH,
    LicenseText,
    normalize_lines,
    digest,
    standard_catalog,
)
from docketry.llm.workers import decoded, apply_text_udf

_PASSAGES_SCHEMA = "array<struct<digest string, first_line int, last_line int, size int, whole boolean>>"


def find_licenses(
    docs: DataFrame, catalog: Sequence[LicenseText] | None = None
) -> DataFrame:
    """Return one row per licence match.

    The columns are ``doc_id``, ``license``, ``first_line`` and ``last_line`` (1-based), and
    ``whole``, which is true if the match spans the entire document.

    Matching ignores case, punctuation, whitespace, copyright lines and spelling variants. Null or
    empty texts match nothing. The input is not deduplicated, so duplicate rows give duplicate
    matches.
    """
    matches = _match_passages(docs, catalog).filter(col("license").isNotNull())
    return matches.select("doc_id", "license", "first_line", "last_line", "whole")


def license_report(
    docs: DataFrame, catalog: Sequence[LicenseText] | None = None
) -> DataFrame:
    """Aggregate the ``find_licenses`` matches to one row per ``doc_id``, including the null id.

    ``license`` is the licence of the longest match, or null. ``licenses`` is a sorted array of the
    distinct licences matched. ``is_license_text`` is true if the entire document is a licence. Rows
    that share an id are aggregated together. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    is_match = col("license").isNotNull()
    return (
        _match_passages(docs, catalog)
        .groupBy("doc_id")
        .agg(
            F.max(when(is_match, struct("size", "license")))["license"].alias(
                "license"
            ),
            array_sort(collect_set("license")).alias("licenses"),
            bool_or(is_match & col("whole")).alias("is_license_text"),
        )
    )


def _match_passages(
    docs: DataFrame, catalog: Sequence[LicenseText] | None
) -> DataFrame:
    """Left join candidate passages to the catalog. ``license`` is null for unmatched passages."""
    catalog = standard_catalog() if catalog is None else catalog
    lengths: dict[str, set[int]] = {}
    for entry in catalog:
        lengths.setdefault(entry.opening, set()).add(entry.length)
    catalog_df = create_literal_df(
        docs.sparkSession,
        ({"digest": entry.digest, "license": entry.license} for entry in set(catalog)),
        "digest string, license string",
    )
    passages = apply_text_udf(
        docs, partial(_find_passages_batch, lengths), _PASSAGES_SCHEMA
    )
    return skew_join(
        docs.select("doc_id", inline(passages)),
        catalog_df,
        ["digest"],
        "left",
        "doc_id",
    )


def _find_passages_batch(
    lengths: Mapping[str, set[int]], texts: list[bytes]
) -> list[list[tuple]]:
    return [_find_passages(lengths, decoded(text)) for text in texts]


def _find_passages(lengths: Mapping[str, set[int]], text: str) -> list[tuple]:
    """Return the full text and each line range with a catalog entry's prefix and length."""
    lines = normalize_lines(text)
    normalized = "".join(lines)
    line_ends = list(accumulate(map(len, lines)))
    passages = [(digest(normalized), 1, len(lines), len(normalized), True)]
    for first, line in enumerate(lines):
        start = line_ends[first] - len(line)
        for size in (
            lengths.get(normalized[start : start + PREFIX_LENGTH], ()) if line else ()
        ):
            last = bisect_left(line_ends, start + size)
            if (
                size < len(normalized)
                and last < len(line_ends)
                and line_ends[last] == start + size
            ):
                passage = normalized[start : line_ends[last]]
                passages.append((digest(passage), first + 1, last + 1, size, False))
    return passages
