"""Row numbers and running totals over groups of any size.

A window function moves a whole group into one task. Instead, rows are split into sorted range partitions of
roughly equal size. Each is processed independently, then adjusted by an offset from the preceding partitions.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lapsewatch.operators.joins import GroupValues
from lapsewatch.session import checkpoint


def with_position(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group, ascending by ``order_by``, which must have no ties. Uses one shuffle."""
    # The generated ids are consecutive within a partition.
    partitioned_df = checkpoint(
        range_partition_and_sort(df, [*group_by, *order_by]).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    counts = partitioned_df.groupBy(*group_by, "_slice").agg(
        F.count("*").alias("rows"), F.min("_serial").alias("first")
    )
    offset = _sum_preceding_slices("rows", group_by) - F.col("first") + 1
    offsets = GroupValues.of(
        counts.select(*group_by, "_slice", offset.alias("_offset")),
        [*group_by, "_slice"],
    )
    return offsets.attach(partitioned_df).select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(name)
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals within each group, up to and including the current row.

    ``totals`` maps new column names to the columns to sum, which must hold non-null longs. ``order_by`` is
    ascending and must have no ties. Uses one shuffle; a window would shuffle the sorted partitions again.
    """

    def add_cumulative_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(totals, 0)
        for batch in filter(len, batches):
            for name, source in totals.items():
                batch = batch.append_column(
                    name, pc.cumulative_sum_checked(batch[source], running_totals[name])
                )
                running_totals[name] = batch[name][-1]
            yield batch

    offset_key = [*group_by, "_slice"]
    sorted_df = range_partition_and_sort(df, [*group_by, *order_by])
    schema = StructType(
        [*sorted_df.schema, *(StructField(name, LongType()) for name in totals)]
    )
    partitioned_df = checkpoint(sorted_df.mapInArrow(add_cumulative_sums, schema))
    # The cumulative sums span a whole partition, so subtract what its earlier groups contributed.
    sums = partitioned_df.groupBy(offset_key).agg(
        *(F.sum(source).alias(name) for name, source in totals.items()),
        *(
            F.min_by(F.col(n) - F.col(source), F.struct(*order_by)).alias(f"_other_{n}")
            for n, source in totals.items()
        ),
    )
    offset_columns = (
        (_sum_preceding_slices(n, group_by) - F.col(f"_other_{n}")).alias(
            f"_before_{n}"
        )
        for n in totals
    )
    offsets = GroupValues.of(sums.select(*offset_key, *offset_columns), offset_key)
    return offsets.attach(partitioned_df).selectExpr(
        *df.columns, *(f"_before_{n} + {n} AS {n}" for n in totals)
    )


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition, sort and add the partition id as ``_slice``. Bounds are sampled, so checkpoint before reuse."""
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", F.spark_partition_id())
    )


def row_index_in_partition() -> Column:
    """Return the 0-based index of the row within its partition."""
    return F.monotonically_increasing_id() % 2**33


def _sum_preceding_slices(column: str, group_by: Sequence[str]) -> Column:
    """Sum ``column`` over a group's preceding partitions. The window has at most one row per shuffle partition."""
    window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))
