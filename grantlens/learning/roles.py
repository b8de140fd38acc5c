"""Role mining: propose new groups that could replace direct table grants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.privileges import OWNER
from grantlens.model import (
    GROUP,
    PRINCIPAL_OBJECT_KEY,
    PRINCIPAL_KEY,
    SCHEMA_KEY,
    TABLE_KEY,
)
from grantlens.operators.joins import skew_aware_join, union_all
from grantlens.operators.ranking import top_n_per_group
from grantlens.operators.sets import fingerprint
from grantlens.operators.sieve import bloom_filtered_join
from grantlens.operators.staging import Staged, checkpoint, stage
from grantlens.plans.audit import Audit

_PERMISSION_KEY = [*TABLE_KEY, "privilege_type"]


def propose_roles(
    audit: Audit, tolerance: float = 0.1, min_saving: int = 10
) -> DataFrame:
    """Return proposed roles as one row per ``member`` or ``grant``, each with the role's metrics.

    Runs a greedy set cover across all schemas in parallel. A candidate role (the ``crew`` column) is a set
    of principals with direct grants in common. Each iteration selects every candidate that would save more
    grants than all candidates it overlaps, until none of them saves ``min_saving`` grants. A role gets every
    permission in the schema that at least two members hold directly and that at most a fraction ``tolerance``
    of members lack, counting both direct and group grants. Candidates with identical members are merged
    into one role across schemas and iterations.

    ``replaced_grants`` counts the direct grants that could be revoked, and ``added_privileges`` counts the
    privileges that members would gain. A role is proposed only if the grants it replaces outnumber its own
    members and grants by at least ``min_saving``.
    """
    if not 0 <= tolerance < 1:
        raise ValueError(f"the tolerance must lie in [0, 1), got {tolerance}")
    permissions = _get_shared_permissions(audit)
    members, grants = [], []
    while True:
        selected_members = _select_best_candidates(
            _get_candidate_members(permissions.filter("is_open"))
        )
        assigned_permissions = checkpoint(
            bloom_filtered_join(
                permissions, selected_members, PRINCIPAL_OBJECT_KEY["schema"], "left"
            )
        )
        role_grants = stage(
            assigned_permissions.filter("crew IS NOT NULL")
            .groupBy("crew", *_PERMISSION_KEY)
            .agg(
                F.expr("count_if(is_open) AS replaced"),
                F.expr("crew.size - count(*) AS added"),
            )
            .filter(f"replaced >= 2 AND added <= crew.size * {tolerance}D")
        )
        members.append(selected_members.frame.select("crew", *PRINCIPAL_KEY))
        grants.append(role_grants.frame)
        qualifying_roles = (
            role_grants.frame.groupBy("crew")
            .agg(F.expr("sum(replaced - 1) AS saved"))
            .filter(f"saved >= {min_saving}")
        )
        active_schemas = stage(
            role_grants.frame.join(qualifying_roles, "crew", "semi")
            .select(*SCHEMA_KEY)
            .distinct()
        )
        if not active_schemas.rows:
            break
        permissions = stage(
            bloom_filtered_join(
                assigned_permissions, role_grants, ["crew", *_PERMISSION_KEY], "left"
            )
            .join(active_schemas.hinted, SCHEMA_KEY, "semi")
            .selectExpr(
                *PRINCIPAL_KEY,
                *_PERMISSION_KEY,
                "is_open AND replaced IS NULL AS is_open",
            )
        )
        permissions = permissions.remeasured().frame
    principal_names = audit.flat.frame.select(*PRINCIPAL_KEY, "principal")
    return _build_proposals(
        union_all(members).distinct().join(principal_names, PRINCIPAL_KEY),
        union_all(grants),
        min_saving,
    )


def _get_shared_permissions(audit: Audit) -> DataFrame:
    """Return all holders of each permission that is granted directly to multiple principals.

    ``is_open`` is true if the principal holds the permission directly rather than only through a group.
    """
    members = audit.expanded
    revocable = audit.grants.explicit("table").filter(f"privilege_type != '{OWNER}'")
    holder_exprs = [
        f"principal_type != '{GROUP}' AS is_personal",
        f"xxhash64(grantee, {', '.join(PRINCIPAL_KEY)}) AS holder",
    ]
    grants = checkpoint(
        audit.flat.attach(revocable).selectExpr(
            "grantee", *_PERMISSION_KEY, *holder_exprs
        )
    )
    # Unlike a count, min != max is unaffected by duplicate grants, which avoids a shuffle to deduplicate them.
    holders = (
        grants.filter("is_personal")
        .groupBy(*_PERMISSION_KEY)
        .agg(F.expr("min(holder) != max(holder) AS are_several"))
    )
    shared_permissions = stage(holders.filter("are_several"))
    return checkpoint(
        members.attach(
            bloom_filtered_join(
                grants.drop("holder"), shared_permissions, _PERMISSION_KEY, "semi"
            )
        )
        .groupBy(*PRINCIPAL_KEY, *_PERMISSION_KEY)
        .agg(F.expr("bool_or(is_personal) AS is_open"))
    )


def _get_candidate_members(uncovered_permissions: DataFrame) -> DataFrame:
    """Return each candidate role's members per schema, by looking up the holders of one of its permissions."""
    schema_candidates = checkpoint(
        uncovered_permissions.groupBy(*_PERMISSION_KEY)
        .agg(fingerprint(PRINCIPAL_KEY).alias("crew"))
        .filter("crew.size > 1")
        .groupBy(*SCHEMA_KEY, "crew")
        .agg(
            F.expr("count(*) AS permissions"),
            F.expr("min(struct(table_name, privilege_type)) AS sample"),
        )
    )
    savings = schema_candidates.groupBy("crew").agg(
        F.expr("sum(permissions) * (crew.size - 1) AS saving")
    )
    sample_permissions = schema_candidates.join(savings, "crew").select(
        *SCHEMA_KEY, "sample.*", "crew", "saving"
    )
    return uncovered_permissions.join(sample_permissions, _PERMISSION_KEY).select(
        *PRINCIPAL_OBJECT_KEY["schema"], "crew", "saving"
    )


def _select_best_candidates(candidate_members: DataFrame) -> Staged:
    """Return the members of the candidate roles that rank first for all of their members within a schema."""
    top_choices = checkpoint(
        top_n_per_group(
            candidate_members,
            PRINCIPAL_OBJECT_KEY["schema"],
            [F.desc("saving"), "crew"],
            1,
            "place",
        )
    )
    selected_roles = stage(
        top_choices.groupBy(*SCHEMA_KEY, "crew").count().filter("count = crew.size")
    )
    return stage(
        skew_aware_join(top_choices, selected_roles, [*SCHEMA_KEY, "crew"]).select(
            *PRINCIPAL_OBJECT_KEY["schema"], "crew"
        )
    )


def _build_proposals(
    members: DataFrame, grants: DataFrame, min_saving: int
) -> DataFrame:
    metric_columns = [
        "member_count",
        "grant_count",
        "replaced_grants",
        "added_privileges",
    ]
    roles = stage(
        grants.groupBy("crew")
        .agg(
            F.expr("crew.size AS member_count"),
            F.expr("count(*) AS grant_count"),
            F.expr("sum(replaced) AS replaced_grants"),
            F.expr("sum(added) AS added_privileges"),
            F.expr(
                "format_string('%s-role-%016x', min(schema_name), crew.hash_0) AS role_name"
            ),
        )
        .filter(f"replaced_grants - member_count - grant_count >= {min_saving}")
    )
    entries = members.selectExpr("*", "'member' AS entry_type").unionByName(
        grants.selectExpr("crew", *_PERMISSION_KEY, "'grant' AS entry_type"),
        allowMissingColumns=True,
    )
    return skew_aware_join(entries, roles, ["crew"]).select(
        "role_name",
        "entry_type",
        *PRINCIPAL_KEY,
        "principal",
        *_PERMISSION_KEY,
        *metric_columns,
    )
