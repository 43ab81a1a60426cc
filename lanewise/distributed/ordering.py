"""Running totals, ranks and medians within groups of any size.

A window function sorts an entire group in one task. Here each group is range-partitioned by its sort order.
Partitions are sorted independently, and only their subtotals are combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.distributed.joins import skew_join
from lanewise.distributed.materialize import checkpoint
from lanewise.functions import ColumnOrName, as_column


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    weight_col: ColumnOrName,
) -> DataFrame:
    """Add ``running_total``, the sum of ``weight_col`` up to and including each row, and ``group_total``.

    ``order_cols`` must uniquely order the rows of each group. Group keys and weights must not be null.
    """
    if not group_cols:
        return running_total(
            df.withColumn("_all", F.lit(0)), ["_all"], order_cols, weight_col
        ).drop("_all")
    # Range boundaries come from sampling, so checkpoint to give both branches of the plan the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    partition_keys = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(weight_col).alias("_subtotal"))
        .select(
            *partition_keys,
            (
                F.sum("_subtotal").over(group_window.orderBy("_slice"))
                - F.col("_subtotal")
            ).alias("_offset"),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.join(offsets, partition_keys)
        .withColumn(
            "running_total", F.col("_offset") + F.sum(weight_col).over(running_window)
        )
        .drop("_slice", "_offset")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. See :func:`running_total` for the argument requirements."""
    numbered_df = running_total(df, group_cols, order_cols, F.lit(1))
    return numbered_df.withColumnRenamed("running_total", output_col).drop(
        "group_total"
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: ColumnOrName,
    output_col: str,
    *,
    descending: bool = False
) -> DataFrame:
    """Add each row's 1-based rank within its group, with gaps after ties. Null is treated as the lowest value.

    Ties are aggregated before sorting, so a very frequent value does not cause skew.
    """
    # Wrap the value in a struct so that joining the ranks back is null-safe.
    keyed_df = checkpoint(df.withColumn("_value", F.struct(value_col)))
    value_counts = keyed_df.groupBy(*group_cols, "_value").agg(
        F.count("*").alias("_ties")
    )
    sort_order = F.desc("_value") if descending else F.asc("_value")
    ranks = running_total(value_counts, group_cols, [sort_order], "_ties").select(
        *group_cols, "_value", F.expr("running_total - _ties + 1").alias(output_col)
    )
    return skew_join(keyed_df, ranks, [*group_cols, "_value"]).drop("_value")


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Return each group's exact median of a non-null column as a double, with its row count as ``n_values``.

    Rows are pre-aggregated by value, so each group reaches its task as a histogram. Use this for values on a fixed
    scale, such as quality scores or fragment lengths, whose cardinality does not grow with the row count.
    """
    histogram = df.groupBy(*group_cols, as_column(value_col).alias("_value")).agg(
        F.count("*").alias("_count")
    )
    group_window = Window.partitionBy(*group_cols)
    middle_values = histogram.withColumns(
        {
            "_upto": F.sum("_count").over(group_window.orderBy("_value")),
            "n_values": F.sum("_count").over(group_window),
        }
    ).where("2 * _upto >= n_values and 2 * (_upto - _count) <= n_values")
    return middle_values.groupBy(*group_cols, "n_values").agg(
        F.avg(F.col("_value").cast("double")).alias(output_col)
    )
