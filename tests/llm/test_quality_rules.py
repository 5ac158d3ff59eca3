import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from docketry.llm import queries
from docketry.llm.quality_rules import (
    RULES,
    apply_quality_rules,
    binomial_cdf,
    calibrate,
    compute_text_metrics,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    collect_multiset,
    physical_plan,
    prose,
    read_stored_rows,
    table,
    with_conflicting_columns,
)

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def exact_binomial_tail(successes: int, trials: int, probability: float) -> float:
    counts = range(successes + 1)
    return sum(
        math.comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in counts
    )


def make_text_with_symbols(seed: int, symbol_ratio: float) -> str:
    words = prose(seed, 80).split()
    return " ".join(
        [*words, "#" * round(symbol_ratio / (1 - symbol_ratio) * sum(map(len, words)))]
    )


def test_text_metrics_match_reference_counts(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b ",
        "A\t",
        "\n",
        "\r\n",
        "😀",
        "\xa0",
        "<#",
        "\x0b",
        "\x85",
    ]
    rows = [
        (n, "".join(rng.choices(fragments[: rng.randint(4, 13)], k=n % 90)))
        for n in range(500)
    ]
    repeated_passage = prose(1, 15)
    rows += [
        (-n, f"{repeated_passage} {prose(2, n)} {repeated_passage}") for n in (69, 70)
    ] + EDGE_CASE_ROWS
    docs = table(spark, ((*row, "en") for row in rows), DOCS)
    assert collect_multiset(
        compute_text_metrics(docs).select(COUNT_COLUMNS)
    ) == Counter(reference_counts(*row) for row in rows)


def test_binomial_cdf_is_accurate_even_when_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (3, 100), (20, 300), (7, 7)]
    df = table(spark, [*cases, (50_000, 1_000_000)], "hits long, draws long")
    *tails, cdf_at_mean = df.select(
        binomial_cdf(col("hits"), col("draws"), 0.05)
    ).collect()
    assert [tail[0] for tail in tails] == pytest.approx(
        [exact_binomial_tail(*c, 0.05) for c in cases]
    )
    assert cdf_at_mean[0] == pytest.approx(0.5, abs=0.005)


def test_per_stratum_cutoffs_bound_the_false_rejection_rate(spark):
    rng, rows, true_labels = random.Random(0), [], {}
    # Good documents in the null stratum can have more symbols than bad ones in the "prose" stratum.
    symbol_ratios = {
        "prose": (0.02, 0.015, 0.05),
        None: (0.12, 0.1, 0.3),
        "rare": (0.02, 0.2, 0.3),
    }
    for lang, (max_good_ratio, *bad_range) in symbol_ratios.items():
        for _ in range(40 if lang == "rare" else 2400):
            true_labels[len(rows)] = int(rng.random() < 0.5)
            symbol_ratio = (
                rng.uniform(0, max_good_ratio)
                if true_labels[len(rows)]
                else rng.uniform(*bad_range)
            )
            rows.append(
                (len(rows), make_text_with_symbols(len(rows), symbol_ratio), lang)
            )
    docs = table(spark, rows, DOCS)
    labels = table(spark, list(true_labels.items())[::2], LABELS)

    cutoffs = calibrate(compute_text_metrics(docs), labels, rules=RULES[:1]).collect()
    assert {row.stratum for row in cutoffs} == {"prose", None}
    for row in cutoffs:
        assert row.p_value == pytest.approx(
            exact_binomial_tail(row.good_rejected, row.good, 0.05)
        )
        assert row.p_value <= 0.05 / 3

    held_out = apply_quality_rules(docs, labels).filter("doc_id % 2 = 1").collect()
    confusion = Counter(
        (row.stratum, true_labels[row.doc_id], row.kept) for row in held_out
    )
    for lang in ("prose", None):
        assert confusion[lang, 1, False] <= 0.05 * confusion[lang, 1, True]
        assert confusion[lang, 0, False] >= 2 * confusion[lang, 0, True]
    assert confusion["rare", 0, False] == confusion["rare", 1, False] == 0


def test_edge_case_rows_and_empty_input_fall_back_to_base_checks(spark):
    docs = table(spark, ((*row, None) for row in EDGE_CASE_ROWS), DOCS)
    docs = with_conflicting_columns(docs, "words lines level kept label stratum")
    labels = table(
        spark, [(None, 1), (9004, None), (9005, 0), (9005, 1), (7, 1)], LABELS
    )
    expected = Counter((doc_id, doc_id == 9004) for doc_id, _ in EDGE_CASE_ROWS)
    assert (
        collect_multiset(apply_quality_rules(docs, labels).select("doc_id", "kept"))
        == expected
    )
    assert (
        apply_quality_rules(table(spark, [], DOCS), table(spark, [], LABELS)).collect()
        == []
    )


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = physical_plan(
        compute_text_metrics(queries.read_corpus_table(spark, sample_dir, "documents"))
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count(WORD_PATTERN.pattern) == 1


def test_job_keeps_good_sample_documents_and_rejects_low_quality(spark, large_dir):
    result_df = queries.quality_rule_verdicts(spark, large_dir)
    expected = (
        reference_counts(*row)
        for row in read_stored_rows(large_dir, "documents", "doc_id", "text")
    )
    assert collect_multiset(result_df.select(COUNT_COLUMNS)) == Counter(expected)
    true_labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "quality"))
    confusion = Counter(
        (true_labels.get(row.doc_id), row.base_failed, row.kept)
        for row in result_df.collect()
    )
    assert not any(base_failed and kept for _, base_failed, kept in confusion)
    assert confusion[1, False, False] <= 0.01 * confusion[1, False, True]
    assert confusion[0, False, True] <= 0.05 * confusion[0, False, False]
