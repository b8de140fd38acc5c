"""Test winnowing-based line deduplication against a brute-force reference."""

import pytest

from grantlens.llm import queries
from grantlens.llm.line_dedup import delete_repeated_lines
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
    return [(row.doc_id, row.n_removed, row.text) for row in rows]


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(1, 1), (3, 2)])
def test_handles_edge_case_rows_and_clashing_columns(spark, min_lines, gram_lines):
    docs = frame(spark, edge_case_rows(), [*CLASHING_COLUMNS, "lines", "n_removed"])
    result = delete_repeated_lines(docs, min_lines, gram_lines).collect()
    assert_same_rows(
        to_tuples(result),
        brute_force.remove_repeated_lines(edge_case_rows(), min_lines),
    )
    assert preserves_clashing_columns(result, [*CLASHING_COLUMNS, "lines"])
    input_line_counts = [
        (doc_id, text.count("\n") + 1 if text else 0)
        for doc_id, text in edge_case_rows()
    ]
    assert_same_rows([(row.doc_id, row.n_lines) for row in result], input_line_counts)


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(1, 1), (5, 2), (6, 1)])
def test_winnowing_finds_all_duplicate_runs(spark, min_lines, gram_lines):
    rows = colliding_rows(min_lines, ["a\n", "b\n", "c\n", " \n"])
    result = delete_repeated_lines(frame(spark, rows), min_lines, gram_lines).collect()
    assert_same_rows(
        to_tuples(result), brute_force.remove_repeated_lines(rows, min_lines)
    )


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(3, 2), (7, 3)])
def test_winnowing_finds_all_duplicate_runs_with_mixed_line_lengths(
    spark, min_lines, gram_lines
):
    rows = colliding_rows(min_lines, ["a\n", "b\n", "a", "é", "ccc", "\n"])
    result = delete_repeated_lines(
        frame(spark, rows), min_lines, gram_lines, line_bytes=2
    ).collect()
    assert_same_rows(
        to_tuples(result),
        brute_force.remove_repeated_lines(rows, min_lines, line_bytes=2),
    )


@pytest.mark.parametrize(
    "shared", ["x", "All rights reserved.", "home\nabout", "home\n\nabout"]
)
def test_keeps_short_boilerplate_only_in_first_document(spark, shuffled_joins, shared):
    rows = [
        (doc_id, f"title {doc_id}\n{shared}\nend {doc_id}") for doc_id in range(200)
    ]
    result = {
        row.doc_id: row.text
        for row in delete_repeated_lines(frame(spark, rows)).collect()
    }
    assert result == {0: rows[0][1]} | {
        doc_id: f"title {doc_id}\nend {doc_id}" for doc_id in range(1, 200)
    }


def test_min_lines_three_removes_duplicate_paragraph_but_keeps_heading(spark):
    paragraph = generate_prose(1, 55, line_words=55)
    boundary_line = "é" * 100
    rows = [
        (
            n,
            f"Notes\nby {n}\n{paragraph}\nsee {n}\n{boundary_line}\nor {n}\n{boundary_line}!",
        )
        for n in (1, 2)
    ]
    result = {
        row.doc_id: row.text
        for row in delete_repeated_lines(frame(spark, rows), 3, 2).collect()
    }
    assert result == {1: rows[0][1], 2: f"Notes\nby 2\nsee 2\n{boundary_line}\nor 2"}


def test_keeps_frequent_run_only_in_first_document(spark, shuffled_joins):
    rows = [
        (doc_id, f"title {doc_id}\nhome\n\nabout\nlegal\nend {doc_id % 2}")
        for doc_id in range(200)
    ]
    result = {
        row.doc_id: row.text
        for row in delete_repeated_lines(frame(spark, rows)).collect()
    }
    assert result == {0: rows[0][1], 1: "title 1\nend 1"} | {
        doc_id: f"title {doc_id}" for doc_id in range(2, 200)
    }


def test_handles_empty_table(spark):
    assert delete_repeated_lines(frame(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_rows):
    assert_same_rows(
        to_tuples(queries.line_dedup(spark, sample_dir).collect()),
        brute_force.remove_repeated_lines(sample_rows),
    )
