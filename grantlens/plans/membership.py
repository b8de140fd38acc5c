"""Normalize directory records to a common schema and resolve group membership."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.names import member_type
from grantlens.model import (
    ACCOUNT,
    GROUP,
    GROUP_KEY,
    PRINCIPAL_KEY,
    SERVICE_PRINCIPAL,
    USER,
)
from grantlens.operators.graph import Reachability, shortest_paths
from grantlens.operators.joins import skew_aware_join
from grantlens.operators.ranking import top_n_per_group
from grantlens.operators.staging import Staged, checkpoint, computed_once, stage
from grantlens.sources import Sources

_IS_GROUP = f"principal_type = '{GROUP}'"
_NODE = "group_scope || '/' || group_id"
_ID_OF_NODE = "substr(node, instr(node, '/') + 1)"

# Task memory used by one group-to-group edge, excluding the id strings.
_BYTES_PER_LINK = 256


def get_users_and_service_principals(sources: Sources) -> DataFrame:
    """Return all users and service principals with their ``active`` flag; ``principal`` is the nullable name."""
    users = _to_principal_records(sources["dir_users"], USER, "user_name", "active")
    service_principals = _to_principal_records(
        sources["dir_service_principals"], SERVICE_PRINCIPAL, "application_id", "active"
    )
    return users.unionByName(service_principals)


def get_account_groups(sources: Sources) -> DataFrame:
    """Return the account-level groups, which can be named in grants and nested in other groups."""
    return sources["dir_groups"].filter(f"group_scope = '{ACCOUNT}'")


def records(sources: Sources) -> DataFrame:
    """Return everything a membership entry can reference: users, service principals and account groups."""
    groups = _to_principal_records(
        get_account_groups(sources), GROUP, "display_name", "boolean(NULL)"
    )
    return get_users_and_service_principals(sources).unionByName(groups)


def get_named_principals(sources: Sources) -> DataFrame:
    """Return the ``records`` with a non-null name, which are those a grant can reference."""
    return records(sources).filter("principal IS NOT NULL").drop("active")


def entries(sources: Sources, member_limit: int | None = None) -> DataFrame:
    """Return the first ``member_limit`` membership entries of each existing group, with the member's type and id.

    Dangling references still count towards ``member_limit``.
    """
    entries_df = sources["dir_group_members"].select(
        *GROUP_KEY,
        "ordinal",
        member_type("member_ref").alias("principal_type"),
        F.col("member_value").alias("principal_id"),
    )
    if member_limit is not None:
        entries_df = top_n_per_group(
            entries_df, GROUP_KEY, ["ordinal"], member_limit, "_place"
        ).drop("_place")
    return entries_df.join(
        sources["dir_groups"].selectExpr("group_scope", "id AS group_id"),
        GROUP_KEY,
        "semi",
    )


class Membership:
    """Transitive group membership for a given member limit.

    Only group-to-group edges, a small part of the directory, are traversed, and only from the requested
    groups. Users and service principals are joined once, at the end.
    """

    def __init__(self, sources: Sources, member_limit: int | None = None) -> None:
        self._sources = sources
        self._member_limit = member_limit

    @computed_once
    def _entries(self) -> DataFrame:
        return entries(self._sources, self._member_limit)

    @computed_once
    def _links(self) -> Staged:
        """Deduplicated entries that reference an account group, or a named user or service principal."""
        targets = (
            records(self._sources)
            .filter(f"principal IS NOT NULL OR {_IS_GROUP}")
            .drop("active")
        )
        return stage(
            self._entries.drop("ordinal").distinct().join(targets, PRINCIPAL_KEY),
            nesting_size=F.expr(
                f"sum(IF({_IS_GROUP}, {_BYTES_PER_LINK} + len(group_id || principal_id), 0))"
            ),
        )

    @computed_once
    def reachability(self) -> Reachability:
        """The group nesting graph, prepared for reachability queries."""
        target_expr = f"'{ACCOUNT}/' || principal_id AS target"
        edges = self._links.narrowed(f"{_NODE} AS source", target_expr, where=_IS_GROUP)
        return Reachability(
            replace(edges, size=self._links.metrics["nesting_size"] or 0)
        )

    def nesting(self) -> DataFrame:
        """Return each group with its directly nested account groups as ``nested_group_id``."""
        return (
            self._entries.filter(f"principal_type = '{GROUP}'")
            .selectExpr(*GROUP_KEY, "principal_id AS nested_group_id")
            .join(
                get_account_groups(self._sources).selectExpr("id AS nested_group_id"),
                "nested_group_id",
                "semi",
            )
            .distinct()
        )

    @property
    def direct_members(self) -> Staged:
        """Each group with the named users and service principals that are its direct members."""
        return self._links.narrowed("*", where=f"NOT {_IS_GROUP}")

    @computed_once
    def closure(self) -> Staged:
        """The transitive closure of group nesting, with the shortest ``depth`` to each nested account group."""
        edges = self.nesting().selectExpr(
            "struct(group_id AS id, group_scope AS scope) AS source",
            f"struct(nested_group_id AS id, '{ACCOUNT}' AS scope) AS target",
        )
        return shortest_paths(edges).narrowed(
            "source.scope AS group_scope",
            "source.id AS group_id",
            "target.id AS nested_group_id",
            "depth",
        )

    def groups_below(self, groups: DataFrame, with_path: bool = False) -> DataFrame:
        """Pair each row of ``groups``, as the struct ``top``, with its own group (``depth`` 0) and all descendants.

        ``with_path`` adds ``group_path``, the ids on the shortest path from the root, with ties broken by sort order.
        """
        roots = groups.selectExpr("struct(*) AS top", f"{_NODE} AS node")
        return self.reachability.of(roots, with_path).selectExpr(
            "top",
            "substring_index(node, '/', 1) AS group_scope",
            f"{_ID_OF_NODE} AS group_id",
            "depth",
            *[
                f"array_prepend(transform(path, node -> {_ID_OF_NODE}), top.group_id) AS group_path"
            ]
            * with_path,
        )

    def members_of(self, groups: DataFrame, with_path: bool = False) -> DataFrame:
        """Join each row of ``groups`` to its transitive members, with ``depth`` starting at 1.

        A principal appears once per reachable group that it directly belongs to, so callers aggregate
        as needed. ``with_path`` adds the ``group_path`` to that group.
        """
        descendants = self.groups_below(groups, with_path)
        members = self.direct_members
        path_cols = ["depth + 1 AS depth", *["group_path"] * with_path]
        return skew_aware_join(
            descendants if members.is_small else checkpoint(descendants),
            members,
            GROUP_KEY,
        ).selectExpr(
            "top.*", *PRINCIPAL_KEY, "principal", "principal_display_name", *path_cols
        )


def _to_principal_records(
    df: DataFrame, principal_type: str, name_col: str, active_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"'{principal_type}' AS principal_type",
        "id AS principal_id",
        f"{name_col} AS principal",
        "coalesce(display_name, '') AS principal_display_name",
        f"{active_expr} AS active",
    )
