"""Generate a small random account with frequent key collisions. All data is synthetic.

Names and ids are drawn from small pools, so ids collide across record types, names are duplicated,
group memberships form cycles, change timestamps tie, and every nullable column contains nulls.
"""

import json
import random
from datetime import timedelta

from tests.support import START, WORKSPACE_ID, Account

IDS = ["", "007", *map(str, range(1, 45))]
PRINCIPAL_NAMES = [
    "",
    " b",
    "b",
    "B",
    "zoë",
    "zoe\u0308",
    'a,"b"\r\nc\\',
    "x@partner.example",
    *(f"p{n}" for n in range(50)),
]
DEFAULT_GROUPS = [
    f"_workspace_{group}_{name}_{WORKSPACE_ID}{suffix}"
    for group in ("admins", "users")
    for name, suffix in (("hø_1", ""), ("a", "\n"), ("a-b", ""))
]
GROUP_NAMES = [
    "admins",
    "users",
    "b",
    "finance-x",
    *DEFAULT_GROUPS[::2],
    *(f"g{n}" for n in range(25)),
]
GRANTEES = [
    *PRINCIPAL_NAMES,
    *GROUP_NAMES,
    *GROUP_NAMES,
    *DEFAULT_GROUPS,
    "nobody",
    "P1 ",
    "ZOË",
]
CATALOGS = ["main", "main", "sandbox", "system", "retired_mart", "é/%=", ""]
SCHEMAS = ["s", "s", "S", "", "information_schema"]
TABLES = ["t", "t ", "", "long", 'line\n"break",']
COMMON_PRIVILEGES = ["ALL_PRIVILEGES", "select", "", "BROWSE"]
TABLE_PRIVILEGES = [
    *COMMON_PRIVILEGES,
    *["SELECT"] * 6,
    *["MODIFY"] * 5,
    "MODIFY ",
    "APPLY_TAG",
    "MANAGE",
]
MEMBER_REF_PREFIXES = [
    *["Users/"] * 12,
    *["ServicePrincipals/"] * 3,
    *["Groups/"] * 3,
    "users/",
    "Devices/",
]
ENDPOINTS = [
    "account/Users",
    "account/ServicePrincipals",
    "account/Groups",
    "workspace/Groups",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    "<html>",
    '{"Resources":[{"id":"1"}',
    '{"Resources":[{"id":"1"}]} and more',
]


class _NullableRandom(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.07 else self.choice(values)


def generate_random_account(seed):
    account, rng = Account(), _NullableRandom(seed)
    for populate in (
        _populate_directory,
        _populate_catalog,
        _populate_changes,
        _populate_pages,
    ):
        populate(account, rng)
    for table in (
        "catalog_privileges",
        "schema_privileges",
        "table_privileges",
        "privilege_changes",
        "dir_pages",
    ):
        account.rows[table] += rng.sample(
            account.rows[table], len(account.rows[table]) // 5
        )
    for rows in account.rows.values():
        rng.shuffle(rows)
    _populate_additional_logs(account, rng)
    return account


def _populate_directory(account, dice):
    for add_principal, count in ((account.user, 40), (account.service, 15)):
        for record_id in dice.sample(IDS, count):
            add_principal(
                record_id,
                dice.maybe(PRINCIPAL_NAMES + DEFAULT_GROUPS[:1]),
                dice.maybe(PRINCIPAL_NAMES[:9]),
                dice.maybe([True, False]),
            )
    for scope, count, names in (
        ("account", 36, GROUP_NAMES),
        ("workspace", 5, GROUP_NAMES[:3]),
    ):
        for index, group_id in enumerate(dice.sample(IDS, count + 2)):
            if index < count:
                account.add("dir_groups", group_id, scope, dice.maybe(names))
            for ordinal in dice.sample(
                range(-5, 90), dice.choice([0, 1, 2, 3, 3, 5, 8, 20, 21, 30])
            ):
                account.add(
                    "dir_group_members",
                    group_id,
                    scope,
                    ordinal,
                    dice.maybe(MEMBER_REF_PREFIXES),
                    dice.maybe(IDS),
                )


def _populate_catalog(account, dice):
    def sample_distinct_paths(num_draws, *pools):
        return dict.fromkeys(
            tuple(dice.choice(pool) for pool in pools) for _ in range(num_draws)
        )

    for catalog in dict.fromkeys(CATALOGS):
        if catalog != "retired_mart":
            account.add("info_catalogs", catalog, dice.maybe(GRANTEES), None, START)
    for schema in sample_distinct_paths(18, CATALOGS, SCHEMAS):
        account.add("info_schemata", *schema, dice.maybe(GRANTEES), None, START)
    for table in sample_distinct_paths(70, CATALOGS, SCHEMAS, TABLES):
        account.add("info_tables", *table, dice.maybe(GRANTEES), "MANAGED", None, START)

    def add_random_grant(table, path, privileges):
        grantee = dice.maybe(GRANTEES)
        catalog = dice.choice(CATALOGS)
        account.add(
            table,
            grantee,
            catalog,
            *path,
            dice.maybe(privileges),
            dice.maybe(PRINCIPAL_NAMES),
        )

    for _ in range(90):
        add_random_grant(
            "catalog_privileges", [], COMMON_PRIVILEGES + ["USE_CATALOG"] * 9
        )
    for _ in range(300):
        add_random_grant(
            "schema_privileges",
            [dice.maybe(SCHEMAS)],
            COMMON_PRIVILEGES + ["SELECT"] + ["USE_SCHEMA"] * 9,
        )
    for _ in range(900):
        add_random_grant(
            "table_privileges",
            [dice.maybe(SCHEMAS), dice.choice(TABLES)],
            TABLE_PRIVILEGES,
        )


def _populate_changes(account, dice):
    targets = [
        list(row.values())[:5]
        for row in dice.sample(account.rows["table_privileges"], 50)
    ]
    targets += [[dice.choice(GRANTEES), *target[1:]] for target in targets]
    targets += [["g1", "main", "s", "t", "SELECT"]] * 40
    for change_id in dice.sample(range(-50, 1000), 500):
        changed_at = START + timedelta(
            days=14, hours=16, minutes=10 * dice.randrange(90)
        )
        logged_at = changed_at + timedelta(days=dice.choice([0, 0, 0, 3]))
        actor = dice.maybe(PRINCIPAL_NAMES + ["p1"] * 25)
        change_type = dice.maybe(["GRANT", "REVOKE"] * 8 + ["grant"])
        account.add(
            "privilege_changes",
            change_id,
            changed_at,
            logged_at,
            actor,
            change_type,
            *dice.choice(targets),
        )


def _populate_additional_logs(account, dice):
    def populate_log(table, count, make_fields):
        for event_id in dice.sample(range(1000), count):
            event_time = START + timedelta(
                days=14, hours=16, minutes=30 * dice.randrange(30)
            )
            account.add(table, event_id, event_time, *make_fields(event_time))
        account.rows[table] += dice.sample(account.rows[table], count // 5)

    def make_object_change(event_time):
        level = dice.choice(["catalog", "schema", "schema", "table", "volume"])
        existing_grant = dice.choice(
            account.rows[
                "catalog_privileges" if level == "catalog" else "schema_privileges"
            ]
        )
        path = [
            existing_grant["catalog_name"],
            existing_grant.get("schema_name", dice.maybe(SCHEMAS)),
            dice.maybe(TABLES),
        ]
        grantee = dice.maybe([existing_grant["grantee"], dice.choice(GRANTEES)])
        change_type = dice.maybe(["GRANT", "REVOKE", "REVOKE", "SET_OWNER", "revoke"])
        return (
            event_time,
            None,
            change_type,
            level,
            grantee,
            *path,
            dice.maybe([existing_grant["privilege_type"], "ALL_PRIVILEGES"]),
        )

    def make_member_change(event_time):
        membership = list(dice.choice(account.rows["dir_group_members"][:90]).values())
        ordinal = dice.choice([membership[2], dice.randrange(-5, 9)])
        change_type = dice.maybe(["ADD", "REMOVE"] * 4 + ["add"])
        return (
            event_time,
            None,
            change_type,
            *membership[:2],
            ordinal,
            dice.maybe(MEMBER_REF_PREFIXES),
            dice.maybe(IDS),
        )

    def make_access_event(_):
        table = dice.choice(CATALOGS), dice.maybe(SCHEMAS), dice.choice(TABLES)
        return (
            dice.maybe(PRINCIPAL_NAMES),
            dice.maybe(["READ", "WRITE"] * 4 + ["read"]),
            *table,
            dice.maybe(["OK"] * 9 + ["DENIED"]),
        )

    populate_log("object_changes", 250, make_object_change)
    populate_log("dir_member_changes", 200, make_member_change)
    populate_log("table_access_log", 900, make_access_event)
    # Move two thirds of the access events to the boundaries of the review window.
    for row in account.rows["table_access_log"]:
        if row["event_id"] % 3:
            row["used_at"] = START - timedelta(days=(0, 1, 90, 91)[row["event_id"] % 4])


def _populate_pages(account, dice):
    page_ids = iter(range(1000))
    for listing_id, endpoint in enumerate(ENDPOINTS * 3):
        start_index = 1
        for page_size in (7, 9, 8, 0):
            records = [_random_record(endpoint, dice) for _ in range(page_size)]
            body = json.dumps(
                {"Resources": records} if page_size or dice.random() < 0.5 else {},
                indent=dice.maybe([1]),
            )
            for text in dice.choice(
                [[body]] * 6
                + [
                    [dice.choice(MALFORMED_BODIES), body],
                    [dice.choice(MALFORMED_BODIES)],
                    [],
                ]
            ):
                account.page(
                    next(page_ids), endpoint, text, listing_id // 2, start_index
                )
            start_index += page_size


def _random_record(endpoint, dice):
    record = {"id": dice.maybe(IDS), "unknown": [{"id": 1}]}
    if endpoint.endswith("Groups"):
        members = [
            {"value": dice.maybe(IDS), "$ref": dice.maybe(MEMBER_REF_PREFIXES)}
            for _ in range(dice.choice([0, 2, 4, 23]))
        ]
        record |= {
            "displayName": dice.maybe(GROUP_NAMES),
            "members": dice.maybe([members, [None, {}, *members]]),
        }
    else:
        record |= {
            "userName" if endpoint.endswith("Users") else "applicationId": dice.maybe(
                PRINCIPAL_NAMES
            ),
            "displayName": dice.maybe(PRINCIPAL_NAMES[:9]),
            "active": dice.maybe([True, False]),
            "name": dice.maybe(
                [{"givenName": dice.maybe(PRINCIPAL_NAMES)}, {"familyName": "😀"}]
            ),
            "emails": dice.maybe(
                [[], [{"value": "a"}, {"type": "home"}, None, {"value": ""}]]
            ),
        }
    return dice.maybe(
        [
            {
                name: value
                for name, value in record.items()
                if value is not None or dice.random() < 0.5
            }
        ]
    )
