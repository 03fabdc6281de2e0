"""Order-aware deduplication.

Members keep the *first* record per key and expenses the *last*, in arrival
order, so ``dropDuplicates`` (which keeps an arbitrary row) will not do.
``row_number() == 1`` over a window is planned with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most
one row per key: a key holding a third of all rows costs no more than any
other. Null key parts compare equal, as ``partitionBy`` groups nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_one_per_key(df: DataFrame, key: list[str], order: str, last: bool) -> DataFrame:
    """One row per ``key``: the smallest ``order`` (first) or the greatest (last)."""
    direction = F.col(order).desc() if last else F.col(order).asc()
    w = Window.partitionBy(*key).orderBy(direction)
    return df.withColumn("_keep", F.row_number().over(w)).where(F.col("_keep") == 1).drop("_keep")


def keep_first(df: DataFrame, key: list[str], order: str = "arrival") -> DataFrame:
    """The earliest-arriving row per key."""
    return keep_one_per_key(df, key, order, last=False)


def keep_last(df: DataFrame, key: list[str], order: str = "arrival") -> DataFrame:
    """The latest-arriving row per key; identical repeats give one row."""
    return keep_one_per_key(df, key, order, last=True)
