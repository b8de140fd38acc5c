"""Test the quality rules against brute force and known accuracies, and the classifier on held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlens.llm import queries
from grantlens.llm.corpus import read_table
from grantlens.llm.quality_classifier import (
    FEATURES,
    QuadraticDiscriminant,
    score_quality,
)
from grantlens.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    assess_quality,
    filter_good_documents,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    assert_same_rows,
    colliding_rows,
    frame,
    edge_case_rows,
    preserves_clashing_columns,
    generate_prose,
)

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def junk(seed):
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = generate_prose(seed, 120).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(word for word in words if len(word) > 4),
    ][seed % 3]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_statistics_on_edge_case_and_colliding_rows(spark):
    rows = edge_case_rows() + colliding_rows(1, ["a ", "b\n", "#|\t", "\n", "é "])
    verdicts = assess_quality(
        frame(spark, rows, [*CLASHING_COLUMNS, "votes", "kept"])
    ).verdicts.collect()
    expected = [(doc_id, *brute_force.text_statistics(text)) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, *(row[name] for name in BASE_COLUMNS)) for row in verdicts],
        expected,
    )
    for row in verdicts:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert 0 <= row.quality <= 1 and not (row.kept and row.base_failed)


def test_label_model_estimates_accuracies_from_votes_alone():
    rng = random.Random(1)
    accuracies = [0.97, 0.9, 0.8, 0.7, 0.55]
    true_labels = rng.choices([GOOD, BAD], [0.7, 0.3], k=20_000)
    pattern_counts = Counter(
        tuple(
            (
                ABSTAIN
                if rng.random() < 0.2
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        )
        for label in true_labels
    )
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.posterior([GOOD, ABSTAIN, ABSTAIN, BAD, BAD]) > 0.5


def test_filter_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    clean_rows = [(doc_id, generate_prose(doc_id, 120)) for doc_id in range(80)]
    repeated_line_row = (80, generate_prose(80, 120).replace("\n", "\nAmen\n"))
    docs = frame(
        spark,
        [
            *clean_rows,
            repeated_line_row,
            *((doc_id, junk(doc_id)) for doc_id in range(100, 118)),
        ],
        CLASHING_COLUMNS,
    )
    result = filter_good_documents(docs).collect()
    assert sorted(row.doc_id for row in result) == list(
        range(81)
    ) and preserves_clashing_columns(result, CLASHING_COLUMNS)


def test_filter_drops_no_rows_from_clean_or_empty_corpus(spark):
    assert (
        filter_good_documents(
            frame(
                spark,
                [
                    (doc_id, generate_prose(doc_id, 55 + doc_id))
                    for doc_id in range(200)
                ],
            )
        ).count()
        == 200
    )
    assert filter_good_documents(frame(spark, [])).count() == 0


def test_rule_verdicts_agree_with_unseen_labels(spark, data_dir):
    verdicts_df = queries.quality_rules(spark, f"{data_dir}/sf0.01").filter(
        "NOT base_failed"
    )
    rows = (
        verdicts_df.drop("quality")
        .join(read_table(spark, f"{data_dir}/sf0.01", "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == bool(row.quality) for row in rows]) > 0.98


def test_classifier_separates_classes_that_differ_only_in_variance(spark):
    rng = np.random.default_rng(1)
    points = {
        label: rng.normal(0, stddev, (400, len(FEATURES)))
        for label, stddev in ((0, 3), (1, 1))
    }
    rows = [
        (label, point.tolist())
        for label, class_points in points.items()
        for point in class_points[:300]
    ]
    model = QuadraticDiscriminant.fit(
        spark.createDataFrame(rows, "label int, features array<double>"), 0, 1e-9
    )
    assert np.linalg.inv(model.good.whitener.T @ model.good.whitener) == pytest.approx(
        np.cov(points[1][:300].T, bias=True), abs=1e-6
    )
    assert (
        (model.probabilities(points[1][300:]) > 0.5).mean()
        > 0.95
        > 0.05
        > (model.probabilities(points[0][300:]) > 0.5).mean()
    )


def test_scoring_handles_edge_case_rows_and_invalid_labels(spark):
    rows = edge_case_rows() + [
        (100 + i, junk(i) if i % 2 else generate_prose(i, 120)) for i in range(40)
    ]
    label_rows = [(100 + i, 1 - i % 2) for i in range(30)] + [
        (None, 1),
        (10, None),
        (5, 0),
        (5, 1),
        (999, 7),
    ]
    scores = score_quality(
        frame(spark, rows, [*CLASHING_COLUMNS, "features", "label", "score"]),
        labels(spark, label_rows),
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    scores_by_id = dict(scores)
    assert scores_by_id[10] == scores_by_id[11]
    assert [scores_by_id[doc_id] > 0.5 for doc_id in range(130, 140)] == [
        True,
        False,
    ] * 5


def test_scoring_falls_back_to_prior_with_too_few_labels(spark):
    docs = frame(spark, [(1, "a b"), (2, None)])
    assert [
        row.score for row in score_quality(docs, labels(spark, [])).collect()
    ] == pytest.approx([0.5] * 2)
    assert [
        row.score for row in score_quality(docs, labels(spark, [(1, 1)])).collect()
    ] == pytest.approx([2 / 3] * 2)
    assert score_quality(frame(spark, []), labels(spark, [(1, 1)])).count() == 0


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    docs, labels_df = (
        read_table(spark, f"{data_dir}/sf0.01", name)
        for name in ("documents", "labels")
    )
    flipped_quality = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = (
        queries.quality_classifier(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 100
        and np.mean([row.predicted == row.quality for row in rows]) > 0.97
    )
