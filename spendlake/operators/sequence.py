"""Dense 1-based numbering of rows in a global order, without one-task sorts.

``row_number()`` over an unpartitioned window moves every row into one
task. Here rows are range-partitioned on the order column, each range is
numbered locally, and a tiny table of per-range counts (one row per
partition) gives each range its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.session import checkpoint_dir


def number_rows(df: DataFrame, order: str | list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 1-based rank by the column or columns of ``order``, which must be unique.

    The ranges are checkpointed, so numbering and counting see the same rows in each.
    """
    order = [order] if isinstance(order, str) else order
    checkpoint_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        "*", (F.col("_offset") + F.col("_local")).alias(name)
    ).drop("_part", "_local", "_offset")
