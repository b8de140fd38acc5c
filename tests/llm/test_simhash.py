"""Test SimHash fingerprints, Hamming ball hashing and near-duplicate groups against brute force."""

import random

import pytest

from grantlens.llm import queries
from grantlens.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    assert_same_rows,
    frame,
    edge_case_rows,
    preserves_clashing_columns,
    generate_prose,
)


def expected_groups(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    groups = brute_force.hamming_groups(fingerprints, 2)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in groups[fingerprint]
        ]
        yield doc_id, fingerprint, min(member_ids, key=brute_force.rank)


def collect_tuples(groups):
    return [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    ]


def test_edge_case_rows_and_clashing_columns(spark):
    groups = near_duplicate_groups(
        frame(spark, edge_case_rows(), [*CLASHING_COLUMNS, "fingerprint"])
    )
    assert_same_rows(collect_tuples(groups), expected_groups(edge_case_rows()))


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_edges_are_within_distance_and_connect_all_near_duplicates(spark, distance):
    rng = random.Random(distance)
    fingerprints = {
        sum(1 << bit for bit in rng.sample([*range(12), 62, 63], rng.randint(0, 7)))
        for _ in range(70)
    }
    fingerprints_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (source % 2**64, target % 2**64)
        for source, target in find_near_duplicate_edges(
            fingerprints_df, distance
        ).collect()
    ]
    assert len(set(edges)) == len(edges) and all(
        (source ^ target).bit_count() <= distance for source, target in edges
    )
    groups = {value: frozenset([value]) for value in fingerprints}
    for source, target in edges:
        merged = groups[source] | groups[target]
        groups |= dict.fromkeys(merged, merged)
    assert groups == brute_force.hamming_groups(fingerprints, distance)


def test_keeps_one_document_per_large_group_of_exact_or_near_duplicates(
    spark, shuffled_joins
):
    rows = [(doc_id, generate_prose(1, 60)) for doc_id in range(50, 130)]
    rows += [
        (doc_id, f"{generate_prose(2, 500)} extra{doc_id}")
        for doc_id in range(200, 240)
    ]
    rows += [(doc_id, generate_prose(doc_id, 60)) for doc_id in range(300, 310)]
    result = drop_near_duplicates(frame(spark, rows, CLASHING_COLUMNS)).collect()
    component_ids = sorted(
        {component_id for _, _, component_id in expected_groups(rows)}
    )
    assert (
        sorted(row.doc_id for row in result) == component_ids
        and len(component_ids) < 20
    )
    assert preserves_clashing_columns(result, CLASHING_COLUMNS)


def test_empty_table(spark):
    assert drop_near_duplicates(frame(spark, [])).count() == 0


def test_query_on_sample_corpus(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_groups(sample_rows)
    ]
    assert_same_rows(queries.simhash_dedup(spark, sample_dir).collect(), expected)
