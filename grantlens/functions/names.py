"""Helpers for parsing, quoting and normalising grantee names and group member references."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from grantlens.model import GROUP, SERVICE_PRINCIPAL, USER

# Built-in groups created with every workspace.
DEFAULT_GROUPS = ("admins", "users")

# Maps the prefix of a member reference to its principal type.
MEMBER_PREFIXES = {
    "Users/": USER,
    "ServicePrincipals/": SERVICE_PRINCIPAL,
    "Groups/": GROUP,
}


def default_group(grantee: Column | str, workspace_id: int) -> Column:
    """Extract ``admins`` or ``users`` from a grantee matching ``_workspace_<group>_<name>_<id>``, else null.

    The workspace name may contain Unicode letters, digits and underscores. A single trailing newline
    is allowed.
    """
    if workspace_id is None:
        raise ValueError("a workspace id is required to recognise default groups")
    group_pattern = "|".join(DEFAULT_GROUPS)
    pattern = (
        rf"\A_workspace_({group_pattern})_[\p{{L}}\p{{N}}_]+_{int(workspace_id)}\n?\z"
    )
    return F.nullif(F.regexp_extract(grantee, pattern, 1), F.lit(""))


def member_type(member_ref_col: str) -> Column:
    """Return the principal type of the reference in ``member_ref_col``, or null for an unknown prefix."""
    when_clauses = " ".join(
        f"WHEN startswith({member_ref_col}, '{prefix}') THEN '{principal_type}'"
        for prefix, principal_type in MEMBER_PREFIXES.items()
    )
    return F.expr(f"CASE {when_clauses} END")


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quote_identifier(identifier: str) -> str:
    """Escape a SQL identifier and quote it with backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def is_in(column: str, values: Sequence[str]) -> Column:
    """Build the equivalent of ``isin`` as a single SQL expression, avoiding one JVM call per value."""
    return F.expr(
        f"{column} IN ({', '.join(map(sql_text, values))})" if values else "false"
    )


def fold(name: Column | str) -> Column:
    """Normalise a name by trimming spaces, converting to Unicode NFC and lowercasing.

    Spark has no built-in Unicode normalisation, so this runs as a pandas UDF on Arrow batches.
    """

    @F.pandas_udf("string")
    def fold_names(names: pd.Series) -> pd.Series:
        return names.str.strip(" ").str.normalize("NFC").str.lower()

    return fold_names(name)
