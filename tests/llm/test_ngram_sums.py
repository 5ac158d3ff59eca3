"""Test the toxicity model's log-count ratios against a plain Python reference implementation."""

import math
from collections import Counter

import pytest

from docketry.llm.toxicity import _damp_counts, _log_count_ratios, hashed_ngrams

# Synthetic test data: "grobnik" is a placeholder for an insult.
EXAMPLES = [
    *((f"you grobnik number {n}" + " grobnik" * (n % 3), 1) for n in range(30)),
    *((f"you friend number {n}", 0) for n in range(60)),
    ("the word grobnik is rude", 0),
    ("", 0),
    ("", 1),
]


@pytest.mark.parametrize("partitions", [1, 5])
def test_log_count_ratios_match_reference_regardless_of_partitioning(spark, partitions):
    class_sizes = Counter()
    ngram_sums = {0: Counter(), 1: Counter()}
    toxic_doc_freq = Counter()
    for text, label in EXAMPLES:
        buckets = hashed_ngrams(text.encode())
        class_sizes[label] += 1
        for ngram, count in zip(*_damp_counts(buckets, len(buckets)), strict=True):
            ngram_sums[label][ngram] += count
            toxic_doc_freq[ngram] += label
    expected = {}
    for ngram in (ngram for ngram in toxic_doc_freq if toxic_doc_freq[ngram] > 1):
        clean_count, toxic_count = (
            ngram_sums[c][ngram] + 2 * class_sizes[c] / len(EXAMPLES) for c in (0, 1)
        )
        ratio = math.log(toxic_count / class_sizes[1]) - math.log(
            clean_count / class_sizes[0]
        )
        if ratio - 2 * math.sqrt(1 / toxic_doc_freq[ngram] + 1 / clean_count) > 0.5:
            expected[ngram] = ratio

    examples = spark.createDataFrame(EXAMPLES, "text string, label int").repartition(
        partitions
    )
    ngrams, ratios = _log_count_ratios(
        examples, class_sizes[1], class_sizes[0], max_features=1000
    )
    assert expected
    assert dict(zip(ngrams, ratios, strict=True)) == pytest.approx(expected)
