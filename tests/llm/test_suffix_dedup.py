"""Test external-memory induced sorting, its disk-backed queue, and suffix array deduplication."""

import tracemalloc
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantlens.llm import queries, suffix_dedup
from grantlens.llm.induced_sorting import sort_suffixes
from grantlens.llm.spill import DiskQueue
from grantlens.llm.suffix_dedup import remove_repeated_strings
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    assert_same_rows,
    colliding_rows,
    frame,
    edge_case_rows,
    preserves_clashing_columns,
)


def to_tuples(rows):
    return [
        (row.doc_id, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    ]


def test_disk_queue_returns_spilled_tuples_in_order():
    ranks = np.random.default_rng(1).permutation(1000)
    popped = []
    with DiskQueue(1000, 1, np.int32, page=16) as queue:
        for batch in np.sort(ranks.reshape(100, 10)):
            queue.push(batch, 3 * batch)
        while queue:
            popped += queue.pop()[0].tolist()
    assert popped == list(range(0, 3000, 3))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=30),
    st.integers(1, 6),
    st.sampled_from([1, 5, 1000]),
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repeats, block_size):
    text = symbols * repeats + [0]
    positions, lcp = (
        np.concatenate(column).tolist()
        for column in zip(*sort_suffixes(np.array(text), block_size))
    )
    assert positions == sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    assert lcp[1:] == [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(positions, positions[1:])
    ]


def test_sort_peak_memory_is_below_suffix_array_size():
    text = np.append(np.random.default_rng(1).integers(1, 5, 300_000), 0).astype(
        np.uint8
    )
    tracemalloc.start()
    count = sum(len(positions) for positions, _ in sort_suffixes(text, block=512))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text) and peak_bytes < 4 * len(text)


def test_edge_case_rows_and_clashing_columns(spark):
    result = remove_repeated_strings(
        frame(spark, edge_case_rows(), [*CLASHING_COLUMNS, "kept", "spans"])
    ).collect()
    assert_same_rows(
        to_tuples(result), brute_force.without_repeated_strings(edge_case_rows())
    )
    assert preserves_clashing_columns(result, CLASHING_COLUMNS)


@pytest.mark.parametrize(
    ("length", "shard_bytes", "skew_sample"),
    [(26, 1 << 20, 0.0), (26, 900, 1.0), (50, 2000, 1.0)],
)
def test_colliding_texts_match_brute_force_regardless_of_sharding(
    spark, length, shard_bytes, skew_sample
):
    rows = colliding_rows(
        length, ["aaaaaaa", "abéab", "ba" * 4] * 4 + ["b", "c"], count=50, longest=25
    )
    result = remove_repeated_strings(
        frame(spark, rows), length, shard_bytes, skew_sample
    ).collect()
    expected = list(brute_force.without_repeated_strings(rows, length))
    assert any(spans and retained_bytes for _, spans, retained_bytes in expected)
    assert_same_rows(to_tuples(result), expected)


def test_chunking_long_texts_preserves_all_windows(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "PIECE_BYTES", 97)
    rows = colliding_rows(
        7, ["aaaaaaa", "abéab", "babababa", "b", "c"], count=3, longest=400
    )
    docs = frame(spark, rows).repartitionByRange(3, "doc_id")
    result = remove_repeated_strings(docs, length=30).collect()
    assert_same_rows(to_tuples(result), brute_force.without_repeated_strings(rows, 30))


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "0123"), (2, "4567"), (3, "01234567"), (4, "x234567y")]
    result = remove_repeated_strings(frame(spark, rows).coalesce(1), length=6).collect()
    assert_same_rows(
        to_tuples(result),
        [
            (1, [], b"0123"),
            (2, [], b"4567"),
            (3, [(2, 8)], b"01"),
            (4, [(1, 7)], b"xy"),
        ],
    )


def test_empty_table(spark):
    assert remove_repeated_strings(frame(spark, [])).count() == 0


def test_query_on_sample_corpus(spark, sample_dir, sample_rows):
    expected = []
    for doc_id, spans, retained_bytes in brute_force.without_repeated_strings(
        sample_rows
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, sample_dir).collect(), expected)
