"""Test super-k-mer substring deduplication against brute force."""

from hashlib import sha256

import pytest

from grantlens.llm import queries, substring_dedup
from grantlens.llm.substring_dedup import remove_repeated_passages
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


def to_tuples(rows):
    return [(row.doc_id, row.n_words, row.n_removed, row.text) for row in rows]


def test_edge_case_rows_and_clashing_columns(spark):
    result = remove_repeated_passages(
        frame(spark, edge_case_rows(), [*CLASHING_COLUMNS, "n_words", "spans"])
    ).collect()
    assert_same_rows(
        to_tuples(result), brute_force.without_repeated_passages(edge_case_rows())
    )
    assert preserves_clashing_columns(result, CLASHING_COLUMNS)


@pytest.mark.parametrize(
    ("window", "phrase", "skew_sample"), [(6, 2, 0.0), (6, 1, 1.0), (3, 3, 0.5)]
)
def test_colliding_texts_match_brute_force_regardless_of_partitioning(
    spark, window, phrase, skew_sample
):
    rows = colliding_rows(window + phrase, ["a ", "A\t", "ab\n"])
    result = remove_repeated_passages(
        frame(spark, rows), window, phrase, skew_sample
    ).collect()
    assert_same_rows(
        to_tuples(result), brute_force.without_repeated_passages(rows, window)
    )


def test_incremental_bucket_aggregation_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_FOLD_BYTES", 1)
    rows = [
        (
            100 - i,
            f"{generate_prose(i, 9)} {generate_prose(0, 30)} {generate_prose(i % 7, 20)}",
        )
        for i in range(40)
    ]
    result = remove_repeated_passages(frame(spark, rows).repartition(6)).collect()
    assert_same_rows(to_tuples(result), brute_force.without_repeated_passages(rows))


def test_empty_table_and_null_text(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0
    assert to_tuples(
        remove_repeated_passages(frame(spark, [(1, None)]), skew_sample=1.0).collect()
    ) == [(1, 0, 0, "")]


def test_query_on_sample_corpus(spark, sample_dir, sample_rows):
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest())
        for row in brute_force.without_repeated_passages(sample_rows)
    ]
    assert_same_rows(queries.substring_dedup(spark, sample_dir).collect(), expected)
