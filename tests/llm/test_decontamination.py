"""Test benchmark decontamination and suffix array construction against brute-force references."""

from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantlens.llm import queries
from grantlens.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from grantlens.llm.suffix_array import build_suffix_array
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

EDGE_CASE_ITEMS = [
    (10, generate_prose(1, 30)),
    (9, generate_prose(1, 110)),
    (9, "ONE!"),
    (None, "ab, ab"),
    (3, None),
    (4, "?!"),
    (5, generate_prose(77, 20)),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def collect_tuples(df):
    return [
        (row.doc_id, row.n_words, [tuple(span) for span in row.spans], row["items"])
        for row in df.collect()
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=200))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 2**40]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_handles_edge_case_documents_and_items(spark):
    result = find_contamination(
        frame(spark, edge_case_rows(), [*CLASHING_COLUMNS, "spans"]),
        benchmark(spark, EDGE_CASE_ITEMS),
    )
    assert_same_rows(
        collect_tuples(result),
        brute_force.contamination(edge_case_rows(), EDGE_CASE_ITEMS),
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_finds_overlapping_matches_regardless_of_block_size(spark, block_bytes):
    rows = colliding_rows(1, ["a ", "B,", "c\n", "d-"])
    rows += rows[:2]
    items = [
        item
        for item in colliding_rows(2, ["a ", "b ", "c ", "d "], count=14, longest=12)
        if len(item[1]) > 4
    ]
    result = find_contamination(
        frame(spark, rows), benchmark(spark, items), window=4, block_bytes=block_bytes
    )
    assert_same_rows(
        collect_tuples(result), brute_force.contamination(rows, items, window=4)
    )


def test_finds_longest_and_earliest_match_per_benchmark_suffix(spark):
    rows = colliding_rows(3, ["a ", "b ", "c "], count=15)
    items = colliding_rows(4, ["a ", "b ", "c ", "z "], count=5)
    expected = []
    for item_id, text in items:
        for item_start in range(len(item_words := text.split())):
            matches = [
                (-size, doc_id, start)
                for doc_id, doc_text in rows
                for size in range(1, len(item_words) - item_start + 1)
                for start, ngram in enumerate(
                    brute_force.windows(doc_text.split(), size)
                )
                if list(ngram) == item_words[item_start : item_start + size]
            ]
            expected += [
                (str(item_id), item_start, -size, doc_id, start)
                for size, doc_id, start in sorted(matches)[:1]
            ]
    assert_same_rows(
        find_longest_matches(frame(spark, rows), benchmark(spark, items)).collect(),
        expected,
    )


def test_drops_documents_at_five_percent_contamination(spark):
    quote = " ".join(generate_prose(1, 30).split()[4:19])
    rows = [
        (1, f"{generate_prose(2, 285)} {quote}"),
        (2, f"{generate_prose(3, 286)} {quote}"),
        (3, None),
    ]
    docs = frame(spark, rows, CLASHING_COLUMNS)
    items = benchmark(spark, [(7, generate_prose(1, 30))])
    longest_matches = {
        row.doc_id: row.longest and tuple(row.longest)
        for row in find_contamination(docs, items).collect()
    }
    assert longest_matches == {1: (15, 285, "7", 4), 2: (15, 286, "7", 4), 3: None}
    clean_rows = drop_contaminated(docs, items).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        2,
        3,
    ] and preserves_clashing_columns(clean_rows, CLASHING_COLUMNS)


def test_handles_empty_tables(spark):
    assert (
        find_contamination(frame(spark, []), benchmark(spark, EDGE_CASE_ITEMS)).count()
        == 0
    )
    assert collect_tuples(
        find_contamination(frame(spark, [(1, "a b"), (2, "")]), benchmark(spark, []))
    ) == [(1, 2, [], []), (2, 0, [], [])]


def test_query_matches_brute_force_on_sample_corpus(spark, sample_dir, sample_rows):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = []
    for doc_id, n_words, spans, item_ids in brute_force.contamination(
        sample_rows, items
    ):
        n_matched = sum(end - start for start, end in spans)
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_matched,
                len(item_ids),
                digest,
                n_matched > 0 and 20 * n_matched >= n_words,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.decontamination(spark, sample_dir).drop("longest_match").collect(),
        expected,
    )
