"""Test raking against target marginals and iterative proportional fitting, and sampling against its probabilities."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlens.llm import queries
from grantlens.llm.mixing import Marginal, default_marginals, mix, rake
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    frame,
    edge_case_rows,
    preserves_clashing_columns,
)

SOURCES = {"web": 5, "books": 3, None: 2}
LANGUAGES = {"en": 0.6, "de": 0.4}


def skewed_corpus(spark):
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "IF(id % 7 < IF(id % 10 < 7, 6, 2), 'en', 'de') AS lang",
        "id % 3 AS topic",
        "10 + id % 11 AS size",
    )


def shares(df, column, weight_expr):
    totals = dict(
        df.groupBy(column).agg(F.expr(f"sum(size * {weight_expr})")).collect()
    )
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_satisfies_all_marginals_simultaneously(spark, shuffled_joins):
    marginals = [
        Marginal(F.col("source"), SOURCES),
        Marginal(F.col("lang"), LANGUAGES),
        Marginal(F.col("topic"), exponent=0),
    ]
    mixed = mix(skewed_corpus(spark), marginals, 0.3, F.col("size"))
    targets = {
        "source": {"web": 0.5, "books": 0.3, None: 0.2},
        "lang": LANGUAGES,
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for column, expected_shares in targets.items():
        assert shares(mixed, column, "probability") == pytest.approx(
            expected_shares, abs=0.002
        )
    assert shares(mixed, "source", "int(sampled)") == pytest.approx(
        targets["source"], abs=0.02
    )
    assert mixed.selectExpr("sum(size * probability) / sum(size)").first()[
        0
    ] == pytest.approx(0.3, abs=0.001)


def test_weights_match_iterative_proportional_fitting(spark):
    cell_sizes = np.array([[700.0, 100], [50, 150]])
    docs = spark.createDataFrame(
        [(i, j, int(cell_sizes[i, j])) for i in range(2) for j in range(2)],
        "i int, j int, size int",
    )
    mixture = rake(
        docs, [Marginal(F.col(name), exponent=0) for name in "ij"], F.col("size"), 0.1
    )
    fitted = cell_sizes.copy()
    for _ in range(200):
        fitted *= 50 / fitted.sum(axis=1, keepdims=True)
        fitted *= 50 / fitted.sum(axis=0, keepdims=True)
    probabilities = [
        row.probability for row in mixture.cells.frame.orderBy("values").collect()
    ]
    assert (
        probabilities == pytest.approx((fitted / cell_sizes).ravel(), rel=0.01)
        and mixture.miss < 0.002
    )


def test_infeasible_target_caps_probability_at_one_and_reports_shortfall(spark):
    marginal = Marginal(F.col("source"), {"web": 1, "books": 9, "absent": 5})
    mixture = rake(skewed_corpus(spark), [marginal], F.col("size"), 0.5)
    probabilities = {
        row["values"][0]: row.probability for row in mixture.cells.frame.collect()
    }
    assert probabilities == pytest.approx(
        {"books": 1, "web": 0.05 / 0.7, None: 0}, abs=0.001
    )
    assert mixture.miss == pytest.approx(0.5, abs=0.01)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    mixed = mix(
        frame(spark, edge_case_rows(), [*CLASHING_COLUMNS, "sampled"]),
        default_marginals()[1:],
    ).collect()
    assert len(mixed) == len(edge_case_rows()) and preserves_clashing_columns(
        mixed, CLASHING_COLUMNS
    )
    assert all(
        0 <= row.probability <= 1 and row.sampled in (True, False) for row in mixed
    )
    assert (
        len({(row.probability, row.sampled) for row in mixed if row.doc_id == 14}) == 1
    )


def test_handles_empty_table_and_empty_documents(spark):
    assert mix(frame(spark, []), default_marginals()).count() == 0
    assert [
        row.sampled
        for row in mix(
            frame(spark, [(1, None), (2, "")]), default_marginals()
        ).collect()
    ] == [False] * 2


def test_query_weights_sources_by_square_root_of_size(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    word_counts = {
        row.doc_id: len(brute_force.words(row.text))
        for row in spark.read.parquet(f"{folder}/documents.parquet").collect()
    }
    source_sizes = Counter()
    expected_sizes = Counter()
    for row in queries.source_mixing(spark, folder).collect():
        source_sizes[row.source] += word_counts[row.doc_id]
        expected_sizes[row.source] += word_counts[row.doc_id] * row.probability
    scale = source_sizes.total() / 2 / sum(size**0.5 for size in source_sizes.values())
    assert expected_sizes == pytest.approx(
        {source: scale * size**0.5 for source, size in source_sizes.items()}, rel=0.02
    )
