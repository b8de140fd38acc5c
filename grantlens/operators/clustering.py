"""Hash-clustered Parquet: files are sorted by a hash of the key columns, so key lookups can skip most pages."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

CLUSTER_COLUMN = "_cluster"

_NUM_CLUSTERS = 1024
_ROWS_PER_PAGE = 1024


def compute_cluster_id(columns: Sequence[str]) -> Column:
    """Return the cluster id of a row. It depends on the values of ``columns``, not on their names."""
    return F.expr(f"int(pmod(xxhash64({', '.join(columns)}), {_NUM_CLUSTERS}))")


def collect_cluster_ids(columns: Sequence[str]) -> Column:
    """Return an aggregate that collects the distinct cluster ids, of which there are at most 1,024."""
    return F.collect_set(compute_cluster_id(columns))


def clustered_writer(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """Return a writer for ``df`` that adds ``CLUSTER_COLUMN`` and sorts each file by it, without a shuffle."""
    sorted_df = df.withColumn(
        CLUSTER_COLUMN, compute_cluster_id(columns)
    ).sortWithinPartitions(CLUSTER_COLUMN)
    return sorted_df.write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)


def cluster_pruning_filter(cluster_ids: Collection[int] | None) -> Column:
    """Return a filter for ``cluster_ids``. It keeps all rows if given None or if pruning would skip too little."""
    if cluster_ids is None or len(cluster_ids) > _NUM_CLUSTERS // 4:
        return F.lit(True)
    return F.expr(_build_or_predicate(sorted(cluster_ids)))


def _build_or_predicate(cluster_ids: Sequence[int]) -> str:
    # Parquet prunes pages for each equality predicate, but prunes a long IN list only by its min/max range.
    if len(cluster_ids) < 2:
        return f"{CLUSTER_COLUMN} = {cluster_ids[0]}" if cluster_ids else "false"
    middle = len(cluster_ids) // 2
    return f"({_build_or_predicate(cluster_ids[:middle])} OR {_build_or_predicate(cluster_ids[middle:])})"
