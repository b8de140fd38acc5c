"""Declared schemas of the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_NUMBER = LongType()
_FLAG = BooleanType()
_INSTANT = TimestampType()

# Leading columns shared by all change logs.
_CHANGE = {
    "change_id": _NUMBER,
    "changed_at": _INSTANT,
    "logged_at": _INSTANT,
    "actor": _TEXT,
    "change_type": _TEXT,
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "info_catalogs": _schema(
        catalog_name=_TEXT, catalog_owner=_TEXT, description=_TEXT, created_at=_INSTANT
    ),
    "info_schemata": _schema(
        catalog_name=_TEXT,
        schema_name=_TEXT,
        schema_owner=_TEXT,
        description=_TEXT,
        created_at=_INSTANT,
    ),
    "info_tables": _schema(
        table_catalog=_TEXT,
        table_schema=_TEXT,
        table_name=_TEXT,
        table_owner=_TEXT,
        table_type=_TEXT,
        description=_TEXT,
        created_at=_INSTANT,
    ),
    "catalog_privileges": _schema(
        grantee=_TEXT, catalog_name=_TEXT, privilege_type=_TEXT, grantor=_TEXT
    ),
    "schema_privileges": _schema(
        grantee=_TEXT,
        catalog_name=_TEXT,
        schema_name=_TEXT,
        privilege_type=_TEXT,
        grantor=_TEXT,
    ),
    "table_privileges": _schema(
        grantee=_TEXT,
        table_catalog=_TEXT,
        table_schema=_TEXT,
        table_name=_TEXT,
        privilege_type=_TEXT,
        grantor=_TEXT,
    ),
    "privilege_changes": _schema(
        **_CHANGE,
        grantee=_TEXT,
        table_catalog=_TEXT,
        table_schema=_TEXT,
        table_name=_TEXT,
        privilege_type=_TEXT,
    ),
    "dir_users": _schema(id=_TEXT, user_name=_TEXT, display_name=_TEXT, active=_FLAG),
    "dir_service_principals": _schema(
        id=_TEXT, application_id=_TEXT, display_name=_TEXT, active=_FLAG
    ),
    "dir_groups": _schema(id=_TEXT, group_scope=_TEXT, display_name=_TEXT),
    "dir_group_members": _schema(
        group_id=_TEXT,
        group_scope=_TEXT,
        ordinal=_NUMBER,
        member_ref=_TEXT,
        member_value=_TEXT,
    ),
    "dir_pages": _schema(
        page_id=_NUMBER,
        listing_id=_NUMBER,
        endpoint=_TEXT,
        start_index=_NUMBER,
        fetched_at=_INSTANT,
        body=_TEXT,
    ),
    "object_changes": _schema(
        **_CHANGE,
        object_level=_TEXT,
        grantee=_TEXT,
        catalog_name=_TEXT,
        schema_name=_TEXT,
        table_name=_TEXT,
        privilege_type=_TEXT,
    ),
    "dir_member_changes": _schema(
        **_CHANGE,
        group_id=_TEXT,
        group_scope=_TEXT,
        ordinal=_NUMBER,
        member_ref=_TEXT,
        member_value=_TEXT,
    ),
    "table_access_log": _schema(
        event_id=_NUMBER,
        used_at=_INSTANT,
        principal_name=_TEXT,
        action=_TEXT,
        table_catalog=_TEXT,
        table_schema=_TEXT,
        table_name=_TEXT,
        outcome=_TEXT,
    ),
}

OBJECT_TABLES = {
    "catalog": "info_catalogs",
    "schema": "info_schemata",
    "table": "info_tables",
}
PRIVILEGE_TABLES = {
    "catalog": "catalog_privileges",
    "schema": "schema_privileges",
    "table": "table_privileges",
}
CATALOG_TABLES = (*OBJECT_TABLES.values(), *PRIVILEGE_TABLES.values())
DIRECTORY_TABLES = (
    "dir_users",
    "dir_service_principals",
    "dir_groups",
    "dir_group_members",
)

# Columns that do not affect access. They are read as null when missing from a source.
OPTIONAL_COLUMNS = frozenset({"description", "created_at", "table_type", "grantor"})


class SourceSchemaError(ValueError):
    """A source table is missing a required column or has a column of the wrong type."""


def check_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise ``SourceSchemaError`` unless ``actual_schema`` is compatible with the table's declared schema."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table_name]:
        actual_type = actual_types.get(field.name)
        if actual_type is None and field.name not in OPTIONAL_COLUMNS:
            errors.append(f"{field.name} is missing")
        elif actual_type is not None and actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SourceSchemaError(f"{table_name}: {'; '.join(errors)}")
