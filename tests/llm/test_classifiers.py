import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from docketry.llm import queries
from docketry.llm.labels import get_consistent_labels, get_labelled_texts
from docketry.llm.quality_classifier import (
    FourierFeatures,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from docketry.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    hashed_ngrams,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    count_held_out_predictions,
    prose,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
CLASSIFIERS = {
    "quality": (fit_quality_model, score_quality, drop_low_quality),
    "toxic": (fit_toxicity_model, score_toxicity, drop_toxic),
}


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels: every fifth is low quality, every seventh has fake insults."""
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(500):
        text, is_low_quality, is_toxic = (
            prose(doc_id, 30 + doc_id % 200),
            doc_id % 5 == 0,
            doc_id % 7 == 0,
        )
        text += "".join(f" grumph{rng.choice('aeiou')}x" for _ in range(3 * is_toxic))
        texts.append(
            (doc_id, text.upper().replace(" ", "!! ") if is_low_quality else text)
        )
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return documents(spark, texts), table(spark, labels, LABEL_SCHEMA)


@pytest.mark.parametrize("column", CLASSIFIERS)
def test_scores_unseen_and_edge_case_rows(spark, labelled, column):
    (fit, score, drop), (docs, labels) = CLASSIFIERS[column], labelled
    edge_case_docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "label score features fold"
    )
    label_rows = [(9001, 1, 0), (9002, None, None), (None, 0, 1), (9006, 1, 0)]
    edge_case_labels = table(spark, label_rows, LABEL_SCHEMA)
    model = fit(
        docs.unionByName(edge_case_docs, True),
        labels.filter("doc_id < 400").union(edge_case_labels),
    )

    held_out = (
        score(docs.filter("doc_id >= 400"), model).join(labels, "doc_id").collect()
    )
    assert [row.score > 0.5 for row in held_out] == [
        row[column] == 1 for row in held_out
    ]

    scored = score(edge_case_docs, model).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(EDGE_CASE_ROWS) and scores[None] == scores[""]
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in scored)
    assert collect_multiset(
        drop(edge_case_docs, model, 0.5).filter("doc_id = 9004").select("score")
    ) == {("extra",): 1}
    assert score(documents(spark, []), model).collect() == []


def test_detects_unseen_insult_spelling_at_end_of_long_text(spark, labelled):
    model = fit_toxicity_model(*labelled)
    text = prose(777, 3000)
    clean_score, toxic_score = model.score(
        [text.encode(), f"{text} {'GRUMPHYX! ' * 12}".encode()]
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize(("column", "harmless"), [("quality", 1), ("toxic", 0)])
def test_empty_or_single_class_labels_give_constant_score(
    spark, labelled, column, harmless
):
    (fit, score, _), (docs, labels) = CLASSIFIERS[column], labelled

    def get_distinct_scores(training_docs, training_labels):
        return {
            row.score
            for row in score(docs, fit(training_docs, training_labels)).collect()
        }

    assert get_distinct_scores(
        documents(spark, []), table(spark, [], LABEL_SCHEMA)
    ) == {harmless}
    assert get_distinct_scores(docs, labels.filter(col(column) != harmless)) == {
        1 - harmless
    }


def test_ngrams_do_not_cross_word_boundaries():
    assert len(hashed_ngrams(b"abc")) == len(
        [" ab", "abc", "bc ", " abc", "abc ", " abc "]
    )
    per_word_ngrams = np.concatenate(
        [hashed_ngrams("ÉTÉ".encode()), hashed_ngrams(b"abc")]
    )
    assert sorted(hashed_ngrams("été,\n  ABC!".encode())) == sorted(per_word_ngrams)


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    phases = rng.uniform(0, 2 * np.pi, 8000)
    feature_map = FourierFeatures(np.zeros(3), rng.standard_normal((3, 8000)), phases)
    points = rng.standard_normal((20, 3))
    features = feature_map(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.06


def test_drops_invalid_or_conflicting_labels_and_downsamples_examples(spark, labelled):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, None, 0),
        (4, 7, 0),
        (None, 1, 0),
    ]
    assert collect_multiset(
        get_consistent_labels(table(spark, rows, LABEL_SCHEMA), "quality")
    ) == {(1, 1): 1}
    assert 70 <= get_labelled_texts(*labelled, "toxic", max_examples=100).count() <= 130


def test_predicts_quality_for_held_out_sample_documents(spark, large_dir):
    confusion = count_held_out_predictions(
        queries.quality_scores(spark, large_dir), large_dir, "quality"
    )
    assert (
        confusion[0, 1] <= 0.03 * confusion[0, 0]
        and confusion[1, 0] <= 0.01 * confusion[1, 1]
    )


def test_predicts_toxicity_for_held_out_sample_documents(spark, large_dir):
    confusion = count_held_out_predictions(
        queries.toxicity_scores(spark, large_dir), large_dir, "toxic"
    )
    assert (
        confusion[1, 0] <= 0.15 * confusion[1, 1]
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )


@pytest.mark.parametrize(
    ("job", "fold", "folds"),
    [(queries.quality_scores, 2, 4), (queries.toxicity_scores, 0, 5)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, labelled, tmp_path, job, fold, folds
):
    docs, labels = labelled
    held_out_ids = [
        doc_id for doc_id in range(500) if zlib.crc32(b"%d" % doc_id) % folds == fold
    ]
    flip_mask = col("doc_id").isin(held_out_ids).cast("int")
    flipped_labels = labels.withColumns(
        {name: F.abs(col(name) - flip_mask) for name in CLASSIFIERS}
    )
    results = []
    for name, labels_df in {"true": labels, "flipped": flipped_labels}.items():
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        results.append(job(spark, f"{tmp_path}/{name}").orderBy("doc_id").collect())
    assert [row.doc_id for row in results[0] if row.held_out] == held_out_ids
    assert [r.score for r in results[0]] == pytest.approx(
        [r.score for r in results[1]], abs=1e-3
    )
