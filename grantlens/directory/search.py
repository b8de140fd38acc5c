"""Search and pagination over directory records.

Filters are regular Column expressions: ``==``, ``!=``, ``contains`` and ``startswith``, combined with
``&`` and ``|``. These compare literally, never match nulls, and are pushed down to the scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.directory.store import RECORD_TABLES
from grantlens.model import ACCOUNT
from grantlens.operators.joins import union_all
from grantlens.operators.ranking import add_global_row_number
from grantlens.sources import Sources

DEFAULT_PAGE_SIZE = 10_000


@dataclass(frozen=True, eq=False)
class SearchFilter:
    """A filter condition on the users, service principals or groups in one scope."""

    record_type: str
    condition: Column
    scope: str = ACCOUNT


def find(sources: Sources, search_filter: SearchFilter) -> DataFrame:
    """Return the records that match ``search_filter``, with all columns."""
    record_table = RECORD_TABLES[search_filter.record_type]
    return sources[record_table.table].filter(
        (F.expr(record_table.scope) == search_filter.scope) & search_filter.condition
    )


def get(
    sources: Sources, record_type: str, record_id: str, scope: str = ACCOUNT
) -> DataFrame:
    """Return the record with the given id, or an empty DataFrame if there is none."""
    return find(sources, SearchFilter(record_type, F.col("id") == record_id, scope))


def search_directory(sources: Sources, filters: Sequence[SearchFilter]) -> DataFrame:
    """Return the id and name of every match, with ``filter_no``, the 1-based index of the matching filter."""
    if not filters:
        raise ValueError("give at least one search")
    return union_all(
        find(sources, search_filter).selectExpr(
            f"{filter_no} AS filter_no",
            "id",
            f"{RECORD_TABLES[search_filter.record_type].name} AS record_name",
        )
        for filter_no, search_filter in enumerate(filters, start=1)
    )


def paginate(
    records_df: DataFrame,
    sort_by: str = "id",
    descending: bool = False,
    page_size: int = DEFAULT_PAGE_SIZE,
    attributes: Sequence[str] | None = None,
    excluded_attributes: Sequence[str] = (),
) -> DataFrame:
    """Return all records with their global row number (``list_position``) and their page's ``start_index``.

    Nulls sort last and ties are broken by ascending id. The id column is always included.
    """
    if page_size < 1:
        raise ValueError(f"the page size must be positive, got {page_size}")
    requested_cols = records_df.columns if attributes is None else attributes
    output_cols = [
        "id",
        *(
            name
            for name in requested_cols
            if name != "id" and name not in excluded_attributes
        ),
    ]
    sort_order = [
        F.desc_nulls_last(sort_by) if descending else F.asc_nulls_last(sort_by),
        "id",
    ]
    numbered_df = add_global_row_number(
        records_df.select(*dict.fromkeys([*output_cols, sort_by])),
        sort_order,
        "list_position",
    )
    return numbered_df.selectExpr(
        *output_cols,
        "list_position",
        f"list_position - (list_position - 1) % {page_size} AS start_index",
    )
