"""Resolve grantee names to the principals they refer to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.names import DEFAULT_GROUPS, default_group
from grantlens.model import (
    ACCOUNT,
    GRANTEE_COLUMNS,
    GROUP,
    PRINCIPAL_KEY,
    PRINCIPAL_NAME_COLUMNS,
    SERVICE_PRINCIPAL,
    USER,
    WORKSPACE,
)
from grantlens.operators.joins import skew_aware_join, find_hot_keys, salted_join
from grantlens.operators.sieve import bloom_filtered_join, prefilter_by_keys
from grantlens.operators.staging import Staged, checkpoint, computed_once, stage
from grantlens.options import AuditOptions
from grantlens.plans.membership import Membership, get_named_principals
from grantlens.sources import Sources

# Name resolution order, lowest first. Workspace default groups rank third, ahead of account groups.
PRECEDENCE = f"CASE principal_type WHEN '{USER}' THEN 1 WHEN '{SERVICE_PRINCIPAL}' THEN 2 ELSE 4 END"
_DEFAULT_GROUP_PRECEDENCE = 3


class GranteeMap:
    """Lookup table of resolved grantees, materialized once and reused across joins to grants.

    Args:
        resolved_df: Rows keyed by ``grantee_key``, one or many per key.
        flat_map: The map these rows were derived from. Omit it if they have their own ``grant_count``.
            When the map is too large to broadcast, the counts determine which grantees need salting.
    """

    def __init__(
        self, resolved_df: DataFrame, flat_map: GranteeMap | None = None
    ) -> None:
        self._staged = stage(resolved_df.withColumnRenamed("grantee_key", "grantee"))
        self._counts = (flat_map or self)._staged.frame

    @property
    def frame(self) -> DataFrame:
        """The resolved grantees."""
        return self._staged.frame.withColumnRenamed("grantee", "grantee_key")

    @property
    def is_small(self) -> bool:
        """Whether the map is small enough for ``attach`` to use a broadcast join."""
        return self._staged.is_small

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the resolved grantees on ``grantee``. Only flat maps support outer joins."""
        if self._staged.is_small:
            return df.join(self._staged.hinted, "grantee", how)
        if how in ("left", "anti"):
            # These join types keep unresolved grantees, for which the map has no counts to detect skew.
            return skew_aware_join(df, self._staged, ["grantee"], how)
        return salted_join(df, self._staged.frame, ["grantee"], self._hot_grantees, how)

    def grantees_of(self, df: DataFrame) -> DataFrame:
        """Join each row of a checkpointed ``df`` to every ``grantee`` that resolves to its principal."""
        return skew_aware_join(df, self._staged, PRINCIPAL_KEY)

    @computed_once
    def _hot_grantees(self) -> Staged:
        return find_hot_keys(
            self._counts, ["grantee"], self._staged.frame, copies="grant_count"
        )


def count_grants_by_grantee(grants: DataFrame) -> DataFrame:
    """Return each non-null ``grantee``, as ``grantee_key``, with its ``grant_count``."""
    grantees = grants.selectExpr("grantee AS grantee_key").filter(
        "grantee_key IS NOT NULL"
    )
    return grantees.groupBy("grantee_key").agg(F.expr("count(*) AS grant_count"))


@dataclass(frozen=True)
class NameIndex:
    """Index from each name in the directory to the record it resolves to.

    Principal types are ranked by ``PRECEDENCE``, with ties broken by the smallest id.
    """

    by_name: DataFrame
    default_groups: DataFrame | None
    workspace_id: int

    @classmethod
    def of(cls, sources: Sources, options: AuditOptions) -> NameIndex:
        """Build a lazy index of the directory, recomputed by each job that uses it."""
        default_groups = (
            _default_groups(sources) if options.lookup_workspace_groups else None
        )
        return cls(
            _best_candidate_by_name(sources), default_groups, options.workspace_id
        )

    def staged(self) -> NameIndex:
        """Return a materialized copy of the index, for jobs that resolve names in many batches."""
        default_groups = (
            None if self.default_groups is None else checkpoint(self.default_groups)
        )
        return NameIndex(stage(self.by_name).hinted, default_groups, self.workspace_id)

    def resolve(self, grantees: DataFrame) -> DataFrame:
        """Resolve each row of ``count_grants_by_grantee`` to one user, service principal or group.

        Unmatched names are dropped. The result has ``GRANTEE_COLUMNS``, ``grant_count`` and
        ``group_scope``, the scope where the record was found.
        """
        grantees = grantees.withColumn(
            "default_group", default_group("grantee_key", self.workspace_id)
        )
        grantees = grantees.join(self.by_name, "grantee_key", "left")
        if self.default_groups is None:
            best_match_expr = (
                f"IF(default_group IS NULL OR by_name.kind != '{GROUP}', by_name, NULL)"
            )
        else:
            # Safe to broadcast: at most one row per name in DEFAULT_GROUPS.
            grantees = grantees.join(
                F.broadcast(self.default_groups), "default_group", "left"
            )
            best_match_expr = "least(by_name, by_default)"
        return (
            grantees.selectExpr(
                "grantee_key", "grant_count", f"{best_match_expr} AS winner"
            )
            .filter("winner IS NOT NULL")
            .selectExpr(
                "winner.kind AS principal_type",
                "winner.id AS principal_id",
                "grantee_key AS principal",
                f"IF(winner.kind = '{GROUP}', grantee_key, winner.display_name) AS principal_display_name",
                "grantee_key",
                "grant_count",
                f"IF(winner.precedence = {_DEFAULT_GROUP_PRECEDENCE}, '{WORKSPACE}', '{ACCOUNT}') AS group_scope",
            )
        )


def resolve_names(
    grants: DataFrame, sources: Sources, options: AuditOptions
) -> DataFrame:
    """Resolve the grantees of ``grants`` with ``NameIndex.resolve``."""
    return NameIndex.of(sources, options).resolve(count_grants_by_grantee(grants))


@dataclass(frozen=True)
class SuppliedMaps:
    """Caller-supplied grantee-to-principal mappings, used instead of the directory.

    Both maps have ``GRANTEE_COLUMNS``. A grantee resolves to exactly the rows with its ``grantee_key``,
    and is unresolved if there are none. ``flat`` is used for direct grants and ``expanded`` for effective access.
    """

    flat: DataFrame
    expanded: DataFrame

    def __post_init__(self) -> None:
        for df in (self.flat, self.expanded):
            if missing := [
                name for name in GRANTEE_COLUMNS if (name, "string") not in df.dtypes
            ]:
                raise ValueError(f"a grantee map lacks the string columns {missing}")

    def resolve(self, grantees: DataFrame) -> DataFrame:
        """Return the ``flat`` rows for ``grantees``, with the same columns as ``NameIndex.resolve``."""
        return self.flat.select(
            *GRANTEE_COLUMNS, F.lit(ACCOUNT).alias("group_scope")
        ).join(grantees, "grantee_key")

    def expand(self, grantees: DataFrame) -> DataFrame:
        """Return the ``expanded`` rows for ``grantees``, normalizing each principal to its first name in sort order.

        Only the rows of principals with conflicting names are shuffled again to be normalized.
        """
        columns = [*GRANTEE_COLUMNS, "grant_count"]
        name_struct = F.struct(*PRINCIPAL_NAME_COLUMNS)
        matched = (
            self.expanded.select(*GRANTEE_COLUMNS)
            .dropna(subset=PRINCIPAL_KEY)
            .join(grantees, "grantee_key")
        )
        mappings = checkpoint(matched.select(*columns).distinct())
        name_bounds = mappings.groupBy(*PRINCIPAL_KEY).agg(
            F.min(name_struct).alias("names"), F.max(name_struct).alias("last")
        )
        conflicts = stage(name_bounds.filter("names != last").drop("last"))
        if not conflicts.rows:
            return mappings
        normalized = skew_aware_join(
            prefilter_by_keys(mappings, conflicts, PRINCIPAL_KEY),
            conflicts,
            PRINCIPAL_KEY,
        )
        normalized = normalized.select(
            *PRINCIPAL_KEY, "names.*", "grantee_key", "grant_count"
        ).distinct()
        return normalized.unionByName(
            bloom_filtered_join(
                mappings, conflicts.narrowed(*PRINCIPAL_KEY), PRINCIPAL_KEY, "anti"
            )
        )


def filter_granted_groups(resolved_df: DataFrame) -> DataFrame:
    """Filter the output of ``resolve_names`` to groups, with their ``group_scope`` and ``group_id``."""
    return resolved_df.filter(f"principal_type = '{GROUP}'").selectExpr(
        "grantee_key", "group_scope", "principal_id AS group_id"
    )


def expand_groups(resolved_df: DataFrame, membership: Membership) -> DataFrame:
    """Replace every group in the output of ``resolve_names`` with its members."""
    members = (
        membership.members_of(filter_granted_groups(resolved_df))
        .select(*GRANTEE_COLUMNS)
        .distinct()
    )
    return (
        resolved_df.filter(f"principal_type != '{GROUP}'")
        .select(*GRANTEE_COLUMNS)
        .unionByName(members)
    )


def _best_candidate_by_name(sources: Sources) -> DataFrame:
    candidate = _candidate_struct_expr(
        PRECEDENCE, "principal_id", "principal_type", "principal_display_name"
    )
    by_name = get_named_principals(sources).groupBy(
        F.col("principal").alias("grantee_key")
    )
    return by_name.agg(F.expr(f"min({candidate}) AS by_name"))


def _default_groups(sources: Sources) -> DataFrame:
    candidate = _candidate_struct_expr(
        str(_DEFAULT_GROUP_PRECEDENCE), "id", f"'{GROUP}'", "display_name"
    )
    return (
        sources["dir_groups"]
        .filter(
            (F.col("group_scope") == WORKSPACE)
            & F.col("display_name").isin(*DEFAULT_GROUPS)
        )
        .groupBy(F.col("display_name").alias("default_group"))
        .agg(F.expr(f"min({candidate}) AS by_default"))
    )


def _candidate_struct_expr(
    precedence: str, record_id: str, principal_type: str, display_name: str
) -> str:
    return f"struct({precedence} AS precedence, {record_id} AS id, {principal_type} AS kind, {display_name} AS display_name)"
