"""Match any number of search queries against all cases without a cross join.

Each query is represented by one anchor: a byte n-gram that every match must contain, chosen to be
as rare as possible. Cases are joined to queries on their n-grams of that length, and only the
resulting candidate pairs are checked against the full pattern.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    contains,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    lower,
    min_by,
    octet_length,
    rlike,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from docketry.distributed.skew import HotKeys, fits_broadcast, total_bytes
from docketry.functions.columns import nested_literal, or_default, make_struct
from docketry.functions.text import (
    is_substring_pattern,
    pattern_literals,
    pattern_to_regex,
    search_pattern,
)
from docketry.session import materialize

# Each length in use costs one pass over every name. The empty anchor handles all-wildcard queries.
_ANCHOR_LENGTHS = (8, 4, 2, 1, 0)

# Fraction of cases sampled to estimate n-gram frequencies. Affects performance, never results.
_FREQUENCY_SAMPLE_FRACTION = 0.01


def find_search_hits(cases: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``q`` and the case columns for each non-empty ``queries.q`` and case it matches."""
    return SearchIndex(queries, cases).hits(cases)


class SearchIndex:
    """A reusable index of the non-empty ``queries.q`` for searching ``cases`` or any subset."""

    def __init__(self, queries: DataFrame, cases: DataFrame):
        case_sample = _with_search_columns(cases).sample(
            _FREQUENCY_SAMPLE_FRACTION, seed=0
        )
        self._searches = materialize(_with_anchors(queries, case_sample))
        distinct_lengths = collect_set(octet_length("_anchor"))
        lengths, size_bytes = self._searches.agg(
            distinct_lengths, total_bytes(self._searches)
        ).first()
        self._lengths = _explode_lengths(lengths)
        self._common = None
        if not fits_broadcast(size_bytes):
            self._common = HotKeys.find(_pieces(case_sample, self._lengths), "_hash")

    def hits(self, cases: DataFrame) -> DataFrame:
        searchable = _with_search_columns(cases)
        case_ngrams = _pieces(searchable, self._lengths)
        if self._common is None:
            candidates = case_ngrams.join(broadcast(self._searches), "_hash")
        else:
            ngram_keys = case_ngrams.select("id", "_at", "_hash")
            pairs = self._common.join(
                ngram_keys, self._searches.hint("merge"), "inner", "id"
            )
            candidates = pairs.hint("merge").join(searchable, "id")

        # A case may contain an anchor more than once, so keep only the first occurrence.
        is_first = octet_length(expr("substring_index(_text, _anchor, 1)")) + 1 == col(
            "_at"
        )
        hits = candidates.filter(
            is_first & (_matches_query("_name") | _matches_query("_number"))
        )
        return hits.select("q", *cases.columns)


def _with_search_columns(cases: DataFrame) -> DataFrame:
    lowercased = {"_name": lower("citizen_name"), "_number": lower("case_number")}
    return cases.withColumns(lowercased).withColumn(
        "_text", concat_ws(" ", "_name", "_number")
    )


def _with_anchors(queries: DataFrame, case_sample: DataFrame) -> DataFrame:
    """Return each query with its anchor, longest literal and, unless a substring, a ``_regex``."""
    pattern = search_pattern("q")
    literals = (
        queries.filter(col("q") != "")
        .select("q")
        .distinct()
        .withColumn("_text", explode_outer(pattern_literals(pattern)))
        .fillna({"_text": ""})
    )
    anchor_length = coalesce(
        *(when(octet_length("_text") >= n, n) for n in _ANCHOR_LENGTHS)
    )
    ngram_counts = (
        _pieces(case_sample, _explode_lengths(_ANCHOR_LENGTHS)).groupBy("_hash").count()
    )

    anchor = struct("_hash", col("_piece").cast("string").alias("_anchor"))
    rarest_then_longest = struct(or_default("count", 0), -col("_length"), "_hash")
    sized_literals = transform(
        pattern_literals(pattern), lambda x: make_struct(size=F.length(x), text=x)
    )
    return (
        _pieces(literals, anchor_length)
        .join(ngram_counts.hint("merge"), "_hash", "left")
        .groupBy("q")
        .agg(min_by(anchor, rarest_then_longest).alias("best"))
        .select(
            "q",
            "best.*",
            or_default(array_max(sized_literals)["text"], "").alias("_needle"),
            when(~is_substring_pattern(pattern), pattern_to_regex(pattern)).alias(
                "_regex"
            ),
        )
    )


def _explode_lengths(lengths: Sequence[int]) -> Column:
    return explode(nested_literal(lengths, "array<int>"))


def _pieces(df: DataFrame, length: Column) -> DataFrame:
    """Explode ``_text`` into n-grams (``_piece``). Bytes, unlike characters, slice in O(1)."""
    ngram_length = col("_length")
    last_start = when(ngram_length == 0, 1).otherwise(
        F.length("_bytes") - ngram_length + 1
    )
    return (
        df.withColumn("_bytes", col("_text").cast("binary"))
        .withColumn("_length", length)
        .filter(last_start >= 1)
        .withColumn("_at", explode(sequence(lit(1), last_start)))
        .withColumn("_piece", substr("_bytes", "_at", ngram_length))
        .withColumn("_hash", xxhash64("_piece"))
    )


def _matches_query(column: str) -> Column:
    """Test ``column`` against the query, substring first to avoid compiling a regex per row."""
    return contains(column, "_needle") & (isnull("_regex") | rlike(column, "_regex"))
