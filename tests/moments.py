"""Pure-Python reference implementation of a point-in-time audit over an ``Account``'s rows."""

import re
from collections import defaultdict

from tests.support import WORKSPACE_ID

KINDS = {
    "Users/": "user",
    "ServicePrincipals/": "service_principal",
    "Groups/": "group",
}
DEPTHS = {"catalog": 1, "schema": 2, "table": 3}
FULL_ACCESS_PRIVILEGES = {"ALL_PRIVILEGES", "OWNER"}


def principal_names(rows):
    """Map each user and service principal to its name, skipping null names."""
    names = {("user", row["id"]): row["user_name"] for row in rows["dir_users"]}
    names |= {
        ("service_principal", row["id"]): row["application_id"]
        for row in rows["dir_service_principals"]
    }
    return {principal: name for principal, name in names.items() if name is not None}


def is_audited(rows, table):
    audited_catalogs = {row["catalog_name"] for row in rows["info_catalogs"]} - {
        "system",
        "samples",
    }
    return table[0] in audited_catalogs and table[1] not in (None, "information_schema")


def access_at(rows, as_of, member_limit):
    """Return the effective access level (``read`` or ``write``) per principal and table at ``as_of``."""
    privileges = defaultdict(set)
    members = _MemberResolver(rows, as_of, member_limit)
    for grantee, path, privilege in _grants_at(rows, as_of):
        for principal in members[grantee]:
            privileges[principal, path].add(privilege)

    def has_privilege(principal, path, privilege):
        return privileges.get((principal, path), set()) & {
            privilege,
            *FULL_ACCESS_PRIVILEGES,
        }

    return {
        (principal, path): (
            "write" if has_privilege(principal, path, "MODIFY") else "read"
        )
        for principal, path in privileges
        if len(path) == 3 and is_audited(rows, path)
        if all(
            has_privilege(principal, path[:depth], required)
            for depth, required in enumerate(["USE_CATALOG", "USE_SCHEMA", "SELECT"], 1)
        )
    }


def _changes_until(changes, as_of):
    return sorted(
        (row for row in changes if row["changed_at"] <= as_of),
        key=lambda row: (row["changed_at"], row["change_id"]),
    )


def _grants_at(rows, as_of):
    grants, owners = {}, {}
    for (level, depth), info_table in zip(
        DEPTHS.items(), ["info_catalogs", "info_schemata", "info_tables"]
    ):
        for grantee, *fields in map(dict.values, rows[f"{level}_privileges"]):
            grants[grantee, tuple(fields[:depth]), fields[depth]] = True
        owners |= {
            values[:depth]: values[depth]
            for values in (tuple(row.values()) for row in rows[info_table])
        }
    for row in _changes_until(rows["privilege_changes"], as_of):
        if row["change_type"] in ("GRANT", "REVOKE"):
            path = row["table_catalog"], row["table_schema"], row["table_name"]
            grants[row["grantee"], path, row["privilege_type"]] = (
                row["change_type"] == "GRANT"
            )
    for row in _changes_until(rows["object_changes"], as_of):
        path = (row["catalog_name"], row["schema_name"], row["table_name"])[
            : DEPTHS.get(row["object_level"], 0)
        ]
        if row["change_type"] in ("GRANT", "REVOKE") and len(path) in (1, 2):
            grants[row["grantee"], path, row["privilege_type"]] = (
                row["change_type"] == "GRANT"
            )
        elif row["change_type"] == "SET_OWNER" and path in owners:
            owners[path] = row["grantee"]
    return [grant for grant, is_active in grants.items() if is_active] + [
        (owner, path, "OWNER") for path, owner in owners.items()
    ]


class _MemberResolver(dict):
    """Lazily resolve each grantee to its principals, expanding nested groups and caching the result."""

    def __init__(self, rows, as_of, member_limit):
        self.names = principal_names(rows)
        self.groups = {
            (row["group_scope"], row["id"]): row["display_name"]
            for row in rows["dir_groups"]
        }
        members_by_group = defaultdict(dict)
        for row in rows["dir_group_members"] + _changes_until(
            rows["dir_member_changes"], as_of
        ):
            members = members_by_group[row["group_scope"], row["group_id"]]
            if row.get("change_type", "ADD") == "ADD":
                kinds = [
                    kind
                    for prefix, kind in KINDS.items()
                    if (row["member_ref"] or "").startswith(prefix)
                ]
                members[row["ordinal"]] = *(kinds or [None]), row["member_value"]
            elif row["change_type"] == "REMOVE":
                members.pop(row["ordinal"], None)
        self.lists = {
            group: [
                members_by_group[group][ordinal]
                for ordinal in sorted(members_by_group[group])[:member_limit]
            ]
            for group in self.groups
        }

    def __missing__(self, grantee):
        default_group_match = re.fullmatch(
            rf"_workspace_(admins|users)_\w+_{WORKSPACE_ID}\n?", grantee or ""
        )
        candidates = [
            ("user", grantee),
            ("service_principal", grantee),
            ("workspace", default_group_match and default_group_match[1]),
            ("account", grantee),
        ]
        records = sorted((self.names | self.groups).items(), key=lambda item: item[0])
        reachable = [
            key
            for kind, name in candidates
            for key, record_name in records
            if name is not None and (key[0], record_name) == (kind, name)
        ][:1]
        for record in reachable:
            members = (
                ("account" if kind == "group" else kind, value)
                for kind, value in self.lists.get(record, [])
            )
            reachable += [member for member in members if member not in reachable]
        self[grantee] = {record for record in reachable if record in self.names}
        return self[grantee]
