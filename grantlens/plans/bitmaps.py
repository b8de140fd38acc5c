"""Bitmap encoding of table grants, which avoids shuffling one row per principal and table.

The tables in a schema are split into blocks of 64. A grantee's privileges on a block are stored in one
row, with a 64-bit bitmap per privilege. Group expansion, privilege aggregation and the catalog and schema
access checks all run on these rows; only the last step explodes them into one row per table.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions import privileges
from grantlens.model import (
    PRINCIPAL_OBJECT_KEY,
    PRINCIPAL_COLUMNS,
    PRINCIPAL_KEY,
    PRINCIPAL_NAME_COLUMNS,
    SCHEMA_KEY,
    TABLE_KEY,
)
from grantlens.operators.joins import find_hot_keys, salted_join
from grantlens.operators.staging import Staged, checkpoint, stage
from grantlens.plans.resolution import GranteeMap

_BLOCK_SIZE = 64
BLOCK_KEY = ["schema_name", "catalog_name", "block"]
_BITMAP_COLUMNS = {
    name: f"with_{name.lower()}" for name in privileges.BITMASK_PRIVILEGES["table"]
}


def privilege_bitmap_expr(privilege_names: Iterable[str]) -> str:
    """Return a SQL expression for the bitmap of tables on which any of the given privileges is held."""
    return f"({' | '.join(_BITMAP_COLUMNS[name] for name in privilege_names)})"


ANY_PRIVILEGE = "with_any"
READABLE = privilege_bitmap_expr(privileges.TABLE_READ_PRIVILEGES)
MODIFIABLE = privilege_bitmap_expr(privileges.TABLE_MODIFY_PRIVILEGES)
WRITABLE = f"({READABLE} & {MODIFIABLE})"

# Aggregates for ``merge_bitmaps``. ``others`` collects rare privileges with no bitmap column; see ``privilege_list``.
ALL_BITMAP_AGGREGATES = {
    **{
        column: f"bit_or({column})"
        for column in [ANY_PRIVILEGE, *_BITMAP_COLUMNS.values()]
    },
    "others": f"collect_list(IF(other_privilege IS NULL, NULL, struct(other_privilege AS name, {ANY_PRIVILEGE} AS word)))",
}


class TableBitmaps:
    """Table-level grants with a non-null schema, encoded once as bitmaps and reused across joins to principals.

    ``kept_apart`` lists extra grouping columns; grants that differ in them get separate bitmaps. If the
    grants have already been counted, pass their ``hot_schemas`` to save a scan.
    """

    def __init__(
        self,
        table_grants: DataFrame,
        kept_apart: Iterable[str | Column] = (),
        hot_schemas: Staged | None = None,
    ) -> None:
        grants = table_grants.filter("grantee IS NOT NULL AND schema_name IS NOT NULL")
        # Duplicate each table's first row so that one aggregation yields both grantee bitmaps and table names.
        positioned_df = _place(
            grants, hot_schemas or find_hot_keys(grants, SCHEMA_KEY)
        ).selectExpr(
            "*", "explode(IF(is_first, array(false, true), array(false))) AS for_name"
        )
        has_bitmap_column = (
            f"privilege_type IN ({', '.join(map(repr, _BITMAP_COLUMNS))})"
        )
        bitmaps_df = checkpoint(
            positioned_df.groupBy(
                *BLOCK_KEY,
                "part",
                *kept_apart,
                F.expr("IF(for_name, table_name, NULL) AS table_name"),
                F.expr("IF(for_name, NULL, grantee) AS grantee"),
                F.expr(
                    f"IF(for_name OR {has_bitmap_column}, NULL, privilege_type) AS other_privilege"
                ),
            ).agg(
                F.expr(f"bit_or(bit) AS {ANY_PRIVILEGE}"),
                *(
                    F.expr(f"bit_or(IF(privilege_type = '{name}', bit, 0)) AS {column}")
                    for name, column in _BITMAP_COLUMNS.items()
                ),
            )
        )
        self.words = bitmaps_df.filter("grantee IS NOT NULL").drop("part", "table_name")
        self._names = stage(
            bitmaps_df.filter("grantee IS NULL")
            .groupBy(*BLOCK_KEY)
            .agg(F.expr("sort_array(collect_set(table_name)) AS table_names"))
        )

    @property
    def blocks(self) -> DataFrame:
        """One row per block, with its ``table_names`` ordered by bit position."""
        return self._names.frame

    def supplied(self, members: GranteeMap) -> DataFrame:
        """Join each grantee's per-block bitmaps to every principal that the grantee maps to."""
        return members.attach(self.words)

    def held(
        self, members: GranteeMap, named: bool = False, **bitmap_exprs: str
    ) -> DataFrame:
        """Aggregate bitmaps per principal and block, across all grantees that map to the principal.

        Defaults to one bitmap per privilege; ``bitmap_exprs`` overrides this with SQL over the rows of ``supplied``.
        """
        bitmap_exprs = bitmap_exprs or {
            column: column for column in [ANY_PRIVILEGE, *_BITMAP_COLUMNS.values()]
        }
        by_block = self.supplied(members).groupBy(
            *(PRINCIPAL_COLUMNS if named else PRINCIPAL_KEY), *BLOCK_KEY
        )
        return by_block.agg(
            *(
                F.expr(f"bit_or({expr}) AS {name}")
                for name, expr in bitmap_exprs.items()
            )
        )

    def held_in_full(self, members: GranteeMap, named: bool = False) -> DataFrame:
        """Return ``held`` plus ``others``, the rare privileges with no bitmap column, for ``privilege_list``."""
        return merge_bitmaps(
            self.supplied(members),
            ALL_BITMAP_AGGREGATES,
            PRINCIPAL_NAME_COLUMNS if named else (),
        )

    def traced(self, members: GranteeMap) -> DataFrame:
        """Aggregate bitmaps per principal and block, keeping each grantee's contribution for ``source_grantees``.

        The bitmaps are ``readable``, ``modifiable`` and ``writable_as_such`` (writable through a single grantee).
        """
        contributions = self.supplied(members).selectExpr(
            "*", f"{READABLE} AS readable", f"{MODIFIABLE} AS modifiable"
        )
        return contributions.groupBy(*PRINCIPAL_OBJECT_KEY["schema"], "block").agg(
            F.expr(
                "sort_array(collect_list(struct(grantee, readable, modifiable))) AS shares"
            ),
            F.expr("bit_or(readable & modifiable) AS writable_as_such"),
            F.expr("bit_or(readable) AS readable"),
            F.expr("bit_or(modifiable) AS modifiable"),
        )

    def unfold(
        self, bitmaps_df: DataFrame, bitmap_expr: str, blocks: DataFrame | None = None
    ) -> DataFrame:
        """Explode ``bitmaps_df`` into one row per table set in ``bitmap_expr``, adding its name and ``slot``.

        Extra columns in ``blocks`` are carried through. Unless the table names are broadcast, each
        block is weighted by its output row count and the skewed blocks are salted.
        """
        table_names = self._names if blocks is None else stage(blocks)
        nonzero_df = bitmaps_df.selectExpr("*", f"{bitmap_expr} AS _wanted").filter(
            "_wanted != 0"
        )
        if table_names.is_small:
            joined_df = nonzero_df.join(table_names.hinted, BLOCK_KEY)
        else:
            nonzero_df = checkpoint(nonzero_df)
            hot_blocks = find_hot_keys(
                nonzero_df, BLOCK_KEY, copies="bit_count(_wanted)"
            )
            joined_df = salted_join(
                nonzero_df, table_names.frame, BLOCK_KEY, hot_blocks
            )
        exploded_df = joined_df.selectExpr(
            "*", "posexplode_outer(table_names) AS (slot, table_name)"
        )
        return exploded_df.filter("getbit(_wanted, slot) = 1")


class LosslessBitmaps(TableBitmaps):
    """Bitmaps that can be decoded to the original grants: duplicates and null privileges get separate bitmaps."""

    def __init__(
        self, table_grants: DataFrame, hot_schemas: Staged | None = None
    ) -> None:
        has_schema_and_table = F.expr(
            "schema_name IS NOT NULL AND table_name IS NOT NULL"
        )
        extra_group_cols = ["repeat_no", F.isnull("privilege_type").alias("is_blank")]
        super().__init__(
            table_grants.filter(has_schema_and_table), extra_group_cols, hot_schemas
        )
        self._unplaced = table_grants.filter(~has_schema_and_table)
        self._items = self.words
        self.words = self._items.filter("repeat_no = 0").drop("repeat_no", "is_blank")

    def restored(self, grantee_map: GranteeMap) -> DataFrame:
        """Return the same rows as ``grantee_map.attach`` on the grants, joining before the bitmaps are exploded."""
        other_privileges = F.when(
            F.expr("is_blank OR other_privilege IS NOT NULL"),
            F.array("other_privilege"),
        )
        exploded_df = self.unfold(grantee_map.attach(self._items), ANY_PRIVILEGE)
        unencoded = stage(self._unplaced)
        unencoded_df = grantee_map.attach(unencoded.frame)
        decoded_df = exploded_df.withColumn(
            "privilege_type",
            F.explode(other_privileges.otherwise(_unpack_privileges())),
        ).select(*unencoded_df.columns)
        return decoded_df.unionByName(unencoded_df) if unencoded.rows else decoded_df


def merge_bitmaps(
    bitmaps_df: DataFrame,
    aggregates: Mapping[str, str],
    passthrough_cols: Iterable[str] = (),
) -> DataFrame:
    """Return one row per principal and block, with ``aggregates`` and the principal's ``passthrough_cols``.

    Each aggregate must be a single SQL function call. Unlike ``groupBy``, the window leaves the rows
    sorted, so the catalog and schema access check needs no additional sort.
    """
    partition_cols = [*PRINCIPAL_OBJECT_KEY["schema"], "block"]
    block_window = Window.partitionBy(*partition_cols).orderBy("block")
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = (
        F.expr(sql).over(unbounded_window).alias(name)
        for name, sql in aggregates.items()
    )
    numbered_df = bitmaps_df.select(
        *partition_cols,
        *passthrough_cols,
        *agg_cols,
        F.row_number().over(block_window).alias("_nth"),
    )
    return numbered_df.filter("_nth = 1").drop("_nth")


def is_table_in_bitmap(bitmap_expr: str) -> Column:
    """Return whether the bit for an exploded row's table is set in ``bitmap_expr``."""
    return F.expr(f"getbit({bitmap_expr}, slot) = 1")


def source_grantees(*bitmap_names: str) -> Column:
    """Return the sorted grantees that set the table's bit in any of ``bitmap_names``, for an exploded ``traced`` row."""
    combined_bitmap = " | ".join(f"share.{name}" for name in bitmap_names)
    return F.expr(
        f"filter(shares, share -> getbit({combined_bitmap}, slot) = 1).grantee"
    )


def privilege_list() -> Column:
    """Return the sorted array of all privileges in an exploded ``held_in_full`` row."""
    bitmap_privileges = _unpack_privileges()
    other_privileges = F.expr(
        "filter(others, other -> getbit(other.word, slot) = 1).name"
    )
    return F.when(F.size("others") == 0, bitmap_privileges).otherwise(
        F.sort_array(F.array_union(bitmap_privileges, other_privileges))
    )


def _unpack_privileges() -> Column:
    bitmask_expr = " | ".join(
        f"shiftleft(getbit({column}, slot), {position})"
        for position, column in enumerate(_BITMAP_COLUMNS.values())
    )
    return privileges.decode_privileges(bitmask_expr, "table")


def _place(grants: DataFrame, hot_schemas: Staged) -> DataFrame:
    """Assign each table a ``block`` and ``bit``, and flag at least one of its rows as ``is_first``.

    Numbering a schema's tables shuffles all its grants to one partition, so hot schemas are first
    salted by table name. A hot table skips numbering and gets a dedicated block. Duplicate grants
    get a zero-based ``repeat_no``, which is only computed if it is read.
    """
    if not hot_schemas.rows:
        return _assign_table_numbers(grants.selectExpr("*", "0L AS part"))
    hot_tables = find_hot_keys(
        grants.join(hot_schemas.hinted, SCHEMA_KEY, "semi"), TABLE_KEY
    )
    dedicated_blocks = stage(
        hot_tables.frame.selectExpr(
            *TABLE_KEY, "-1 - monotonically_increasing_id() AS block"
        )
    )
    hot_table_grants = grants.join(dedicated_blocks.hinted, TABLE_KEY).selectExpr(
        "*", "0L AS part", "1L AS bit", "true AS is_first"
    )
    duplicate_window = Window.partitionBy(
        *TABLE_KEY, "grantee", "privilege_type"
    ).orderBy("grantee")
    hot_table_grants = hot_table_grants.withColumn(
        "repeat_no", F.row_number().over(duplicate_window) - 1
    )
    salted_grants = (
        grants.join(dedicated_blocks.hinted, TABLE_KEY, "anti")
        .join(hot_schemas.hinted, SCHEMA_KEY, "left")
        .selectExpr(
            *grants.columns, "pmod(xxhash64(table_name), coalesce(_slices, 1)) AS part"
        )
    )
    return _assign_table_numbers(salted_grants).unionByName(hot_table_grants)


def _assign_table_numbers(grants: DataFrame) -> DataFrame:
    table_window = Window.partitionBy("schema_name", "catalog_name", "part").orderBy(
        "table_name"
    )
    grant_window = table_window.orderBy("table_name", "grantee", "privilege_type")
    numbered_df = grants.withColumn(
        "repeat_no", F.row_number().over(grant_window) - F.rank().over(grant_window)
    )
    return numbered_df.select(
        "*",
        (F.dense_rank().over(table_window) - 1).alias("table_no"),
        (F.row_number().over(table_window) == F.rank().over(table_window)).alias(
            "is_first"
        ),
    ).selectExpr(
        "* EXCEPT (table_no)",
        f"shiftleft(part, 32) + table_no DIV {_BLOCK_SIZE} AS block",
        f"shiftleft(1L, table_no % {_BLOCK_SIZE}) AS bit",
    )
