"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of cutoffs, from lenient to strict, and a *level* is an index into all of the
grids. For each stratum and level, an exact binomial test on held-out good documents checks whether
the combined rules exceed the allowed false rejection rate. This is "Learn then Test" (Angelopoulos
et al., 2021). The significance level is divided among the strata (Bonferroni correction). Within
a stratum a stricter level can only reject more, so the levels form a fixed testing sequence that
needs no further correction.

Only built-in Spark functions are used. Texts are read once and never shuffled.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    col,
    concat_ws,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    percentile_approx,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from docketry.distributed.skew import skew_join
from docketry.functions.columns import is_true, or_default, make_struct
from docketry.llm.labels import get_consistent_labels
from docketry.session import materialize_as_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
NUM_LEVELS = 24

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_REPEAT_WINDOW_SIZE = 8


class Rule(NamedTuple):
    """Rejects a document if ``measure`` (SQL over ``compute_text_metrics``) exceeds the cutoff."""

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff at ``level``. Cutoffs are evenly spaced on a logarithmic scale."""
        return self.lenient * F.pow(
            self.strict / self.lenient, (level - 1) / (NUM_LEVELS - 1)
        )

    def rejects(self, level: Column) -> Column:
        return is_true(expr(self.measure) > self.cutoff(level))


RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", lenient=0.3, strict=0.005),
    Rule("capitals", "try_divide(n_capitals, word_chars)", lenient=0.8, strict=0.12),
    Rule("long_words", "try_divide(word_chars, n_words)", lenient=40, strict=12),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", lenient=0.9, strict=0.5),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Evaluate the rules on each row of ``docs``. ``labels`` has ``doc_id`` and ``quality``.

    Returns the metrics from ``compute_text_metrics``, the stratum's ``level``, ``failed_rules`` and
    ``kept``. With the given confidence, simultaneously across all strata, the rules reject at most
    ``max_false_rejection`` of the good documents (``quality`` = 1) that pass the base checks,
    provided that the labelled ones are a random sample. A stratum with too few labels to establish
    this gets a null level, and only the base checks apply to it. Null is a separate stratum.

    Duplicate rows and rows with a null id are each evaluated. Other columns are ignored.
    """
    metrics = materialize_as_table(compute_text_metrics(docs, stratum))
    levels = calibrate(metrics, labels, max_false_rejection, confidence, rules)
    join_key = struct("stratum").alias("boxed")
    joined = skew_join(
        metrics.select("*", join_key),
        levels.select(join_key, "level"),
        ["boxed"],
        "left",
        "doc_id",
    )
    failed_rules = array_compact(
        array(*(when(rule.rejects(col("level")), rule.name) for rule in rules))
    )
    return joined.select(
        *metrics.drop("text_hash").columns,
        "level",
        failed_rules.alias("failed_rules"),
        (~col("base_failed") & (size(failed_rules) == 0)).alias("kept"),
    )


def compute_text_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the metrics used by the rules over each full ``text``. Null is treated as empty.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line. ``n_repeat_words`` counts the words covered by repeated eight-word windows.
    ``base_failed`` flags texts with fewer than 20 words, or more than 30% in such windows.
    """
    text = or_default("text", "")
    words = regexp_extract_all(text, lit(f"{_WORD_CHARACTER}+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    counts = docs.select(
        "doc_id",
        col(stratum).alias("stratum"),
        xxhash64(text).alias("text_hash"),
        _let(words, _word_counts).alias("words"),
        regexp_count(text, lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        _let(lines, _line_counts).alias("lines"),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        counts.select("*", "words.*", "lines.*")
        .drop("words", "lines")
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Choose a ``level`` for each stratum in which at least one level passes the binomial test.

    The guarantee holds for all passing levels simultaneously, so any of them is valid. This picks
    the median of those that misclassify the fewest labelled documents. Returns the level's
    ``cutoffs``, its ``p_value``, and how many of the ``good`` and ``bad`` documents it rejects.
    Duplicate texts count once.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    rejection_counts = materialize_as_table(
        _count_rejections_by_level(metrics, labels, rules)
    )
    n_strata = max(1, rejection_counts.count() // NUM_LEVELS)

    errors = col("good_rejected") + col("bad") - col("bad_rejected")
    stratum_window = Window.partitionBy("stratum")
    p_value = binomial_cdf(col("good_rejected"), col("good"), max_false_rejection)
    return (
        rejection_counts.withColumn("p_value", p_value)
        .filter(col("p_value") <= (1 - confidence) / n_strata)
        .withColumn("is_best", errors == F.min(errors).over(stratum_window))
        .filter("is_best")
        .withColumn("middle", percentile_approx("level", 0.5).over(stratum_window))
        .filter(col("level") == col("middle"))
        .withColumn(
            "cutoffs",
            make_struct(**{rule.name: rule.cutoff(col("level")) for rule in rules}),
        )
        .drop("is_best", "middle")
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space."""
    log_odds = math.log(probability / (1 - probability))

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + log((trials - k + 1) / k) + log_odds
        total = greatest(acc["total"], term) + log1p(exp(-F.abs(acc["total"] - term)))
        return make_struct(term=term, total=total)

    log_p0 = trials * math.log1p(-probability)
    k_values = array_remove(sequence(lit(0), successes), 0)
    return exp(
        aggregate(k_values, make_struct(term=log_p0, total=log_p0), add_term)["total"]
    )


def _count_rejections_by_level(
    metrics: DataFrame, labels: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Count the good and bad documents, total and rejected, for each stratum and level."""
    levels = sequence(lit(1), lit(NUM_LEVELS))
    rejecting_levels = F.filter(
        levels, lambda level: array_max(array(*(rule.rejects(level) for rule in rules)))
    )
    histogram = (
        metrics.filter(~col("base_failed"))
        .join(get_consistent_labels(labels, "quality"), "doc_id")
        .select(
            "stratum",
            "label",
            "text_hash",
            array_min(rejecting_levels).alias("rejected_from"),
        )
        .distinct()
        .groupBy("stratum", "label", "rejected_from")
        .count()
    )
    is_good = col("label") == 1
    is_rejected = col("level") >= col("rejected_from")
    conditions = {"good": is_good, "good_rejected": is_good & is_rejected}
    conditions |= {"bad": ~is_good, "bad_rejected": ~is_good & is_rejected}
    counts = (
        F.sum(when(cond, col("count")).otherwise(0)) for cond in conditions.values()
    )
    grouped = histogram.withColumn("level", explode(levels)).groupBy("stratum", "level")
    return grouped.agg(*counts).toDF("stratum", "level", *conditions)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _line_counts(lines: Column) -> Column:
    count = size(lines).cast("bigint")
    return make_struct(n_lines=count, n_dup_lines=count - size(array_distinct(lines)))


def _word_counts(words: Column) -> Column:
    return make_struct(
        n_words=size(words).cast("bigint"),
        word_chars=length(array_join(words, "")).cast("bigint"),
        n_repeat_words=when(
            size(words) > _REPEAT_WINDOW_SIZE, _count_repeated_words(words)
        )
        .otherwise(0)
        .cast("bigint"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Most texts have none and skip the sort."""
    windows = transform(
        sequence(lit(1), size(words) - _REPEAT_WINDOW_SIZE + 1),
        lambda start: concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW_SIZE)),
    )

    def count_covered(windows: Column) -> Column:
        indexed = transform(
            windows, lambda window, start: make_struct(window=window, start=start)
        )
        covered = _let(
            _let(sort_array(indexed), _repeated_window_starts), _count_covered_words
        )
        return when(size(array_distinct(windows)) < size(windows), covered).otherwise(0)

    return _let(windows, count_covered)


def _repeated_window_starts(ordered: Column) -> Column:
    """Return the start positions, ascending, of windows that equal a neighbour in sorted order."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        return entry["window"].isin(
            *(get(ordered, index + step)["window"] for step in (-1, 1))
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(
            start - get(starts, index - 1), lit(_REPEAT_WINDOW_SIZE)
        ),
    )
    return aggregate(increments, lit(0), lambda acc, words: acc + words)
