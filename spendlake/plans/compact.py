"""Packing a stored fact that refreshes have scattered over many small files.

The fact lies under ``<root>/version=N``, partitioned by reference period,
and a log beside it names the versions that are complete. Packing writes a
new version, logs it, and only then clears the one before. Readers follow the
log, so they see all rows at any time, and a stop at any point loses none.

In the new files a member's rows lie together, sorted by member, so that a
report on few members reads few row groups. Only a member with more rows than
a file should hold is spread over several.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.schemas import PERIOD
from spendlake.session import is_missing_path
from spendlake.sources.snapshots import join_null_safe

ROWS_PER_FILE = 5_000_000


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest complete version of the fact, or None before the first."""
    try:
        log = spark.read.schema("version int").parquet(f"{root.rstrip('/')}/log")
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return None
    return log.agg(F.max("version")).first()[0]


def write_version(fact: DataFrame, root: str) -> None:
    """Store ``fact``, as its tasks hold it, as the next version and make it the current one."""
    spark = fact.sparkSession
    before = current_version(spark, root)
    version = 1 if before is None else before + 1
    fact.write.mode("overwrite").partitionBy(*PERIOD).parquet(_version_path(root, version))
    spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/log")
    if before is not None:
        # The replaced files go; an empty table stays in their place.
        fact.limit(0).write.mode("overwrite").parquet(_version_path(root, before))


def read_version(spark: SparkSession, root: str, schema) -> DataFrame:
    """The rows of the current version; ``schema`` gives the columns and their types."""
    return spark.read.schema(schema).parquet(_version_path(root, current_version(spark, root)))


def file_layout(fact: DataFrame) -> DataFrame:
    """Per period of a stored fact: rows, net total, files, and members whose rows lie in more than one file."""
    in_file = fact.groupBy(*PERIOD, "id_deputado", F.col("_metadata.file_path").alias("_file")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("valor_liquido").alias("_net")
    )
    of_member = in_file.groupBy(*PERIOD, "id_deputado").agg(
        F.sum("_rows").alias("_rows"), F.sum("_net").alias("_net"), F.count(F.lit(1)).alias("_files")
    )
    members = of_member.groupBy(*PERIOD).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_net").cast("decimal(28,2)").alias("total_valor_liquido"),
        F.count_if(F.col("_files") > 1).alias("split_members"),
    )
    files = in_file.select(*PERIOD, "_file").distinct().groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("files"))
    return join_null_safe(members, files, PERIOD)


def _packed(fact: DataFrame, layout: DataFrame, rows_per_file: int) -> DataFrame:
    """The fact with each future file in a task of its own, sorted by member."""
    # A period never gets more files than it had.
    room = F.greatest(F.lit(rows_per_file), F.ceil(F.col("rows") / F.col("files")))
    periods = layout.select(*PERIOD, room.alias("_room"), F.ceil(F.col("rows") / room).alias("_files"))
    # Files are numbered through all periods; hashed to tasks, several large ones would meet in one.
    earlier = Window.orderBy(*PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("_files").over(earlier), F.lit(0)).alias("_first")
    files = periods.agg(F.sum("_files")).first()[0]
    sizes = fact.groupBy(*PERIOD, "id_deputado").agg(F.count(F.lit(1)).alias("_size"))
    by_member = Window.partitionBy(*PERIOD).orderBy("id_deputado").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(by_member), F.lit(0)))
    sizes = join_null_safe(sizes, periods.select(*PERIOD, "_room", first), PERIOD)
    placed = join_null_safe(fact, sizes, [*PERIOD, "id_deputado"])
    share = F.when(F.col("_size") > F.col("_room"), F.pmod(F.xxhash64(*fact.columns), F.col("_size"))).otherwise(0)
    file = F.col("_first") + F.floor((F.col("_start") + share) / F.col("_room"))
    dealt = placed.repartitionById(files, file.cast("int"))
    return dealt.sortWithinPartitions(*PERIOD, "id_deputado").select(fact.columns)


def compact_fact(spark: SparkSession, root: str, schema, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Pack every period of the fact under ``root`` into files of about ``rows_per_file`` rows.

    Returns one row per period with its rows, net total, files before and
    after, and the members still spread over several files. A fact that is
    packed already stays as it is.
    """
    before = file_layout(read_version(spark, root, schema))
    before.write.mode("overwrite").parquet(f"{root.rstrip('/')}/layout_before")
    before = spark.read.parquet(f"{root.rstrip('/')}/layout_before")
    wanted = F.ceil(F.col("rows") / F.lit(rows_per_file))
    scattered = before.where((F.col("files") > wanted) | (F.col("split_members") >= F.col("files")))
    if not scattered.isEmpty():
        write_version(_packed(read_version(spark, root, schema), before, rows_per_file), root)
    after = file_layout(read_version(spark, root, schema)).withColumnRenamed("files", "files_after")
    joined = join_null_safe(after, before.select(*PERIOD, F.col("files").alias("files_before")), PERIOD)
    return joined.select(*PERIOD, "rows", "total_valor_liquido", "files_before", "files_after", "split_members")


# Reference SQL (DuckDB dialect), over the tables of ``plans.silver``: what packing must leave unchanged.
PERIOD_TOTALS_SQL = """SELECT ano_referencia, mes_referencia, count(*) AS "rows",
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido
FROM fact_expenses GROUP BY ano_referencia, mes_referencia"""
