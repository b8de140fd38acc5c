"""Constants shared by all jobs: entity types, table names and key columns."""

USER = "user"
SERVICE_PRINCIPAL = "service_principal"
GROUP = "group"

ACCOUNT = "account"
WORKSPACE = "workspace"

READ = "read"
WRITE = "write"

# The five audit tables.
DIRECT_TABLE_NAMES = {
    "catalog": "catalog_direct_grants",
    "schema": "schema_direct_grants",
    "table": "table_direct_grants",
}
READ_TABLE_NAME = "table_grants_read"
WRITE_TABLE_NAME = "table_grants_write"

PRINCIPAL_KEY = ["principal_type", "principal_id"]
PRINCIPAL_NAME_COLUMNS = ["principal", "principal_display_name"]
PRINCIPAL_COLUMNS = [
    "principal",
    "principal_id",
    "principal_type",
    "principal_display_name",
]
GRANTEE_COLUMNS = [
    "principal_type",
    "principal_id",
    "principal",
    "principal_display_name",
    "grantee_key",
]
GROUP_KEY = ["group_scope", "group_id"]

CATALOG_KEY = ["catalog_name"]
SCHEMA_KEY = [*CATALOG_KEY, "schema_name"]
TABLE_KEY = [*SCHEMA_KEY, "table_name"]
OBJECT_KEY = {"catalog": CATALOG_KEY, "schema": SCHEMA_KEY, "table": TABLE_KEY}
LEVELS = tuple(OBJECT_KEY)

# Join keys for a principal and an object. The id comes first because sorts compare the first column fastest.
PRINCIPAL_OBJECT_KEY = {
    level: ["principal_id", "principal_type", *key] for level, key in OBJECT_KEY.items()
}

ACCESS_KEY = [*PRINCIPAL_KEY, *TABLE_KEY]
ACCESS_COLUMNS = [
    *PRINCIPAL_COLUMNS,
    *TABLE_KEY,
    "catalog_privilege",
    "schema_privilege",
    "table_privilege",
    "table_access_label",
]

# Key columns of a table and a table grant, as named in the catalog's system views and change log.
SOURCE_TABLE_KEY = ["table_catalog", "table_schema", "table_name"]
GRANT_KEY = ["grantee", *SOURCE_TABLE_KEY, "privilege_type"]
