"""Tests that bitmap encoding and decoding of table grants is lossless across schema and table sizes."""

import random
from collections import defaultdict

import pytest

from grantlens.plans.bitmaps import (
    ANY_PRIVILEGE,
    BLOCK_KEY,
    TableBitmaps,
    privilege_list,
)
from grantlens.plans.resolution import GranteeMap
from tests.support import simulate_large_cluster, frame, sorted_rows

PRIVILEGES = [
    "SELECT",
    "MODIFY",
    "OWNER",
    "MANAGE",
    "APPLY_TAG",
    "ALL_PRIVILEGES",
    "select",
    "A",
    "",
    None,
]
MEMBERS = [
    (f"g{group}", "user", str(user), 900)
    for group in range(8)
    for user in range(group, group + 3)
]


@pytest.fixture(scope="module")
def grants():
    rng = random.Random(11)
    schema_sizes = {"one": 1, "full block": 64, "one more": 65, "huge": 3000}
    tables = [
        (schema, f"é{i}") for schema, size in schema_sizes.items() for i in range(size)
    ]
    tables += (
        rng.choices(tables, k=2000)
        + [("huge", "hot"), ("huge", "hot"), ("one", "hot")] * 1000
    )
    return [
        (f"g{rng.randrange(9)}", "c", *table, rng.choice(PRIVILEGES))
        for table in tables
    ]


@pytest.mark.parametrize("cut_hot_keys", [False, True])
def test_round_trip(spark, grants, cut_hot_keys):
    expected = defaultdict(set)
    for grantee, _, schema, table, privilege in grants:
        for group, _, user, _ in MEMBERS:
            if group == grantee:
                expected[user, schema, table] |= {privilege} - {None}
    session = simulate_large_cluster(spark) if cut_hot_keys else spark
    grants_df = frame(
        session, "grantee catalog_name schema_name table_name privilege_type", grants
    )
    grantee_map = GranteeMap(
        frame(session, "grantee_key principal_type principal_id grant_count", MEMBERS)
    )

    bitmaps = TableBitmaps(grants_df)
    encoded_df = bitmaps.held_in_full(grantee_map)
    decoded = sorted_rows(
        bitmaps.unfold(encoded_df, ANY_PRIVILEGE),
        "principal_id",
        "schema_name",
        "table_name",
        privilege_list(),
    )

    assert sorted(decoded) == sorted(
        (*key, sorted(privileges)) for key, privileges in expected.items()
    )
    blocks = sorted_rows(encoded_df, *BLOCK_KEY)
    assert len(blocks) < len(decoded) / 10
    assert any(block < 0 for *_, block in blocks) == cut_hot_keys
