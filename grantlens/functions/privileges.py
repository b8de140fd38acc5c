"""Privilege constants and helpers for encoding privilege sets as integer bitmasks.

Aggregating privileges per principal and object with ``bit_or`` uses a fixed-width hash aggregate,
whereas ``collect_set`` would fall back to sort-based aggregation.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ownership cannot be granted, but the audit models it as a privilege.
OWNER = "OWNER"

# Privileges that allow using a catalog, using a schema, reading a table and modifying a table.
USE_PRIVILEGES = {
    "catalog": ("USE_CATALOG", "ALL_PRIVILEGES", OWNER),
    "schema": ("USE_SCHEMA", "ALL_PRIVILEGES", OWNER),
}
TABLE_READ_PRIVILEGES = ("SELECT", "ALL_PRIVILEGES", OWNER)
TABLE_MODIFY_PRIVILEGES = ("MODIFY", "ALL_PRIVILEGES", OWNER)
READ_OR_MODIFY_PRIVILEGES = (*TABLE_READ_PRIVILEGES, "MODIFY")

# Privileges encoded in each level's bitmask, least significant bit first.
BITMASK_PRIVILEGES = {
    **USE_PRIVILEGES,
    "table": (*READ_OR_MODIFY_PRIVILEGES, "APPLY_TAG", "MANAGE"),
}


def encode_privilege(privilege_col: str, level: str) -> Column:
    """Encode ``privilege_col`` as a bit flag, or 0 if it is null or not in the level's ``BITMASK_PRIVILEGES``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {1 << bit_index}"
        for bit_index, name in enumerate(BITMASK_PRIVILEGES[level])
    )
    return F.expr(f"CASE {privilege_col} {when_clauses} ELSE 0 END")


def decode_privileges(bitmask_expr: str, level: str) -> Column:
    """Decode the SQL expression ``bitmask_expr`` into a sorted privilege array using a constant lookup table."""
    names = BITMASK_PRIVILEGES[level]
    privileges_by_mask = [
        sorted(name for bit_index, name in enumerate(names) if mask >> bit_index & 1)
        for mask in range(1 << len(names))
    ]
    return F.expr(
        f"from_json('{json.dumps(privileges_by_mask)}', 'array<array<string>>')[{bitmask_expr}]"
    )


def has_any_privilege(array_col: str, privileges: Iterable[str]) -> Column:
    """Check whether ``array_col`` contains any of ``privileges``. An empty set never matches."""
    return F.arrays_overlap(
        array_col, F.lit(sorted(set(privileges))).cast("array<string>")
    )
