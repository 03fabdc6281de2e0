"""Keeping Silver expenses (and the monthly trend) current from streams of snapshots.

Expense records and manifest rows arrive as two streams. Each micro-batch
(``foreachBatch``) does four idempotent steps:

1. append the batch's records to a Bronze log partitioned by
   (ano_ref, mes_ref, dt_carga, batch) and its snapshot entries to a
   snapshot log, overwriting only this batch's partitions, so a replayed
   batch rewrites the same files;
2. find the periods the batch touches and each one's newest snapshot
   listed so far; a period is rebuilt only when the batch lists that
   snapshot or carries rows of it, so late rows of an older snapshot change
   nothing, and rows of a snapshot not listed yet wait in the log until its
   manifest row arrives;
3. rebuild those periods' Silver rows from the newest snapshot's logged
   records (typed, last record per key) and replace their partitions; a
   newest snapshot without rows empties its period;
4. replace those periods' partial aggregates (per period, record month and
   member) from which the monthly trend is read.

Progress lives in the stream checkpoint plus the logs, so a stopped query
resumes without losing or repeating rows. Every step touches only the
affected periods' partitions, so the cost of a batch follows its size, not
the size of the lake.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.operators.reports import TOTAL
from spendlake.plans.silver import dedup_expenses
from spendlake.schemas import EXPENSE_RAW_FIELDS, PERIOD
from spendlake.session import is_missing_path
from spendlake.operators.cleanse import typed_expenses
from spendlake.sources.lake import clustered, partition_path
from spendlake.sources.snapshots import EXPENSES_ENTITY, as_period, period_filter, sort_periods
from spendlake.sources.tables import table_path

SNAPSHOT = ["ano_ref", "mes_ref", "dt_carga"]


class ExpenseUpsert:
    """State and batch logic of the streaming Silver upsert, rooted at one folder."""

    def __init__(self, root: str, load_ts: datetime):
        self.root = root.rstrip("/")
        self.load_ts = load_ts

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def silver_path(self) -> str:
        return self.path("silver", "despesas")

    @property
    def partials_path(self) -> str:
        return self.path("trend_partials")

    # -- batch ----------------------------------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("_kind") == "row").drop("_kind", "entity")
        snaps = batch.where((F.col("_kind") == "snapshot") & (F.col("entity") == EXPENSES_ENTITY)).select(*SNAPSHOT)
        seen = (
            rows.select(*SNAPSHOT, F.lit(False).alias("listed"))
            .unionByName(snaps.select(*SNAPSHOT, F.lit(True).alias("listed")))
            .distinct()
        )
        seen_rows = seen.collect()
        touched = {(*as_period(r[0], r[1]), r[2]) for r in seen_rows}
        if not touched:
            return
        (
            clustered(rows.withColumn("batch", F.lit(batch_id)), SNAPSHOT)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*SNAPSHOT, "batch")
            .parquet(self.path("log", "rows"))
        )
        (
            seen.where("listed").drop("listed").withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(self.path("log", "snapshots"))
        )
        periods = sort_periods({(y, m) for y, m, _ in touched})
        known = (
            self._listed(spark)
            .where(period_filter(periods))
            .groupBy("ano_ref", "mes_ref")
            .agg(F.max("dt_carga").alias("dt_carga"))
            .collect()
        )
        newest = {as_period(r[0], r[1]): r[2] for r in known}
        # A period needs rebuilding only when this batch carries its newest snapshot.
        stale = [p for p in periods if p in newest and (p[0], p[1], newest[p]) in touched]
        if not stale:
            return
        wanted = spark.createDataFrame(
            [(y, m, newest[(y, m)]) for y, m in stale], "ano_ref int, mes_ref int, dt_carga date"
        )
        logged = spark.read.parquet(self.path("log", "rows")).where(period_filter(stale))
        current = logged.join(F.broadcast(wanted), SNAPSHOT, "left_semi")
        silver = dedup_expenses(typed_expenses(current, self.load_ts)).persist()
        try:
            self._replace(silver, stale, self.silver_path)
            partials = silver.groupBy(*PERIOD, "ano", "mes", "id_deputado").agg(
                F.sum("valor_liquido").alias("net"), F.count(F.lit(1)).alias("rows")
            )
            self._replace(partials, stale, self.partials_path)
        finally:
            silver.unpersist()

    def _listed(self, spark: SparkSession) -> DataFrame:
        """Snapshots listed by the manifest stream so far (empty before the first one)."""
        schema = "ano_ref int, mes_ref int, dt_carga date, batch int"
        try:
            return spark.read.schema(schema).parquet(self.path("log", "snapshots"))
        except Exception as err:
            if not is_missing_path(err):
                raise
            return spark.createDataFrame([], schema)

    @staticmethod
    def _replace(df: DataFrame, periods: list, root: str) -> None:
        (
            clustered(df, PERIOD)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PERIOD)
            .parquet(root)
        )
        present = {(r[0], r[1]) for r in df.select(*PERIOD).distinct().collect()}
        empty = df.drop(*PERIOD).limit(0)
        for y, m in periods:
            if (y, m) not in present:
                empty.write.mode("overwrite").parquet(partition_path(root, y, m))

    # -- reads ----------------------------------------------------------------------------------

    def silver(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.silver_path)

    def monthly_trend(self, spark: SparkSession) -> DataFrame:
        """The monthly trend over the current Silver rows, from the partial aggregates."""
        from spendlake.functions.casts import first_of_month

        p = spark.read.parquet(self.partials_path)
        out = p.groupBy("ano", "mes").agg(
            F.sum("net").cast(TOTAL).alias("total_valor_liquido"),
            F.sum("rows").alias("quantidade_despesas"),
            F.count_distinct("id_deputado").alias("quantidade_deputados"),
        )
        return out.select(
            "ano",
            "mes",
            first_of_month(F.col("ano"), F.col("mes")).alias("data_referencia"),
            "total_valor_liquido",
            "quantidade_despesas",
            "quantidade_deputados",
        )


def combined_stream(expense_stream: DataFrame, manifest_stream: DataFrame) -> DataFrame:
    """One stream of tagged expense records and manifest entries."""
    rows = expense_stream.select(
        F.lit("row").alias("_kind"), *SNAPSHOT, "shard", "arrival", *EXPENSE_RAW_FIELDS
    )
    snaps = manifest_stream.select(F.lit("snapshot").alias("_kind"), "entity", *SNAPSHOT)
    return rows.unionByName(snaps, allowMissingColumns=True)


def run_upsert(
    expense_stream: DataFrame,
    manifest_stream: DataFrame,
    state: ExpenseUpsert,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the upsert query; with ``available_now`` it drains the input and stops."""
    writer = (
        combined_stream(expense_stream, manifest_stream)
        .writeStream.foreachBatch(state.process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the table ``name.parquet`` of a landing folder, a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may be a single file too.
    return reader.parquet(table_path(folder, f"{{{name}}}"))
