"""Exact global row numbers without moving every row into one task.

``Window.orderBy(...)`` with no partition puts all rows into a single task.
For result sets that grow with the data (distinct openings, clusters) the rows
are instead range-partitioned by the sort order, numbered within each
partition, and shifted by the number of rows in all earlier partitions (one
small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duelframe.functions.storage import stored


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order`` (which must be a total order).

    The range-sorted rows are stored first, so the numbering and the partition
    sizes are read from the same rows.
    """
    parts = stored(df.orderBy(*order).withColumn("_part", F.spark_partition_id()), "ordered")
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    # One row per partition: bounded by the partition count.
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    return local.join(offsets, "_part").withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")
