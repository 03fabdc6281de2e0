"""Silver storage: partitioned Parquet written per reference period.

``write_silver_expenses`` replaces exactly the requested periods and leaves
every other period untouched (dynamic partition overwrite). A requested
period without rows is stored as an empty partition, so an empty newest
snapshot really empties its period instead of leaving stale rows behind.
Spark commits each write through a staging directory, so a stopped write
leaves no partial partition visible to readers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spendlake.schemas import PERIOD
from spendlake.sources.snapshots import Period, as_period


def clustered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    A ``rebalance`` hint: adaptive execution clusters rows by the columns so
    each partition directory gets few files, and splits a partition that
    holds far more rows than the others (a busy period) into several tasks
    of the advisory size instead of sending it to one task.
    """
    return df.hint("rebalance", *columns)


# Directory value Spark writes for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_path(root: str, year, month, names: tuple[str, str] = ("ano_referencia", "mes_referencia")) -> str:
    """Directory of one period partition; a null part uses Spark's null partition value."""
    y = NULL_PARTITION if year is None else int(year)
    m = NULL_PARTITION if month is None else int(month)
    return f"{root.rstrip('/')}/{names[0]}={y}/{names[1]}={m}"


def write_silver_members(members: DataFrame, path: str) -> None:
    """Replace the Silver member table."""
    members.write.mode("overwrite").parquet(path)


def write_silver_expenses(expenses: DataFrame, root: str, empty_periods: Iterable[Period] = ()) -> None:
    """Replace the periods present in ``expenses`` and empty ``empty_periods``.

    Rows are clustered by period (see ``clustered``); other periods already stored stay as they were. Each period in
    ``empty_periods`` (a small list, such as those whose newest snapshot
    holds no rows) is overwritten with an empty partition.
    """
    (
        clustered(expenses, PERIOD)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PERIOD)
        .parquet(root)
    )
    empty = expenses.drop(*PERIOD).limit(0)
    for y, m in empty_periods:
        empty.write.mode("overwrite").parquet(partition_path(root, y, m))


def periods_without_rows(expenses: DataFrame, periods: Iterable[Period]) -> list[Period]:
    """The requested periods that have no row in ``expenses`` (a distinct over the period columns)."""
    present = {as_period(r[0], r[1]) for r in expenses.select(*PERIOD).distinct().collect()}
    return [p for p in (as_period(*q) for q in periods) if p not in present]


def read_silver_expenses(spark: SparkSession, root: str, periods: Iterable[Period] | None = None) -> DataFrame:
    """Scan Silver expenses; a period list prunes partitions at the scan."""
    df = spark.read.parquet(root)
    if periods is None:
        return df
    from spendlake.sources.snapshots import period_filter

    return df.where(period_filter(periods, "ano_referencia", "mes_referencia"))
