"""Bringing rows of one key together in tasks of bounded size.

Some comparisons need every two rows of a key to meet. A key of any size can
be split for that: its rows are dealt into parts, and each two parts meet in
a cell of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_in_pairs(rows: DataFrame, key: str, by: Column, weight: Column, limit: int) -> DataFrame:
    """Replace the long column ``key`` by ``cell``, such that any two rows of a key share a cell.

    A key whose ``weight`` adds up to at most ``limit`` is one cell. Others are
    dealt by the hash of ``by`` into parts of about half the limit, and each
    row goes to one cell for every part of its key.
    """
    full = (
        rows.groupBy(key).agg(F.sum(weight).alias("_total")).where(F.col("_total") > limit)
        .select(key, F.ceil(F.col("_total") * 2 / limit).cast("int").alias("_parts"))
    )
    # Only keys over the limit have a row, so there are few of them and they may be broadcast.
    dealt = rows.join(F.broadcast(full), key, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    part = F.pmod(F.xxhash64(by), F.col("_parts")).cast("int")
    met = dealt.withColumn("_part", part).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    pair = F.xxhash64(key, F.least("_part", "_other"), F.greatest("_part", "_other"))
    cell = F.when(F.col("_parts") == 1, F.col(key)).otherwise(pair)
    return met.withColumn("cell", cell).drop(key, "_parts", "_part", "_other")
