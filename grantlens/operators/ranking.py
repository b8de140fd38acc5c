"""Distributed row numbering that avoids moving an entire table or group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.operators.joins import skew_aware_join
from grantlens.operators.staging import checkpoint, stage

Order = Sequence[Column | str]


def add_global_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a 1-based row number over all rows, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned and numbered within each partition. Only one summary row per
    partition is collected to the driver to compute the partition offsets.
    """
    indexed = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = sorted(
        indexed.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    row_number = F.expr(
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return indexed.select(*df.columns, row_number.alias(output_col))


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    size_col: str,
) -> DataFrame:
    """Add a 1-based row number within each non-null group as ``output_col``, and the group size as ``size_col``."""
    numbered = add_global_row_number(df, [*group_cols, *order_by], output_col)
    group_stats = stage(
        numbered.groupBy(*group_cols).agg(
            F.min(output_col).alias("_start"), F.count("*").alias(size_col)
        )
    )
    return skew_aware_join(numbered, group_stats, group_cols).selectExpr(
        *df.columns, f"{output_col} - _start + 1 AS {output_col}", size_col
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number as ``output_col``.

    For small ``n``, Spark applies a window group limit before the shuffle, so even a huge group shuffles
    only a few rows per partition. Above that optimizer threshold, rows are numbered by range partitioning.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= threshold:
        numbered = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        numbered = add_group_row_number(
            df, group_cols, order_by, output_col, "_size"
        ).drop("_size")
    return numbered.filter(f"{output_col} <= {n}").withColumn(
        output_col, F.col(output_col).cast("int")
    )
