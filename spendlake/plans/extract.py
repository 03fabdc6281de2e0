"""Extraction runs: captured API attempts into Bronze snapshots plus manifest rows.

``extract_expenses_to_bronze`` turns the expense requests of an attempt log
into one Bronze snapshot per reference period stamped with the load day:
JSON Lines records with their request, page, position, arrival and the full
raw record text (unknown fields included). Failed requests contribute no
rows; their members are listed in the period's manifest row, so failures
are data and can be fetched again. ``extract_roster_to_bronze`` writes the
roster snapshot of the load day and fails the whole run if a roster page
failed. Writes replace only the snapshots they produce, so a same-day rerun
replaces that day's snapshot and leaves every other one alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.operators.sequence import number_rows
from spendlake.schemas import EXPENSE_RAW_FIELDS, MEMBER_RAW_FIELDS
from spendlake.sources import responses as resp
from spendlake.sources.bronze import write_records
from spendlake.sources.snapshots import EXPENSES_ENTITY, ROSTER_ENTITY

EXPENSE_BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.LongType()),
        T.StructField("arrival", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("pagina", T.IntegerType()),
        T.StructField("position", T.IntegerType()),
        *[T.StructField(f, T.StringType()) for f in EXPENSE_RAW_FIELDS],
        T.StructField("record", T.StringType()),
        T.StructField("ano_ref", T.IntegerType()),
        T.StructField("mes_ref", T.IntegerType()),
        T.StructField("dt_carga", T.DateType()),
    ]
)
ROSTER_BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("arrival", T.LongType()),
        *[T.StructField(f, T.StringType()) for f in MEMBER_RAW_FIELDS],
        T.StructField("record", T.StringType()),
        T.StructField("dt_carga", T.DateType()),
    ]
)
MANIFEST_SCHEMA = (
    "shard bigint, entity string, ano_ref int, mes_ref int, dt_carga date, started_at timestamp, "
    "finished_at timestamp, rows_written bigint, failed_members array<bigint>"
)
MANIFEST_COLUMNS = [
    "shard",
    "entity",
    "ano_ref",
    "mes_ref",
    "dt_carga",
    "started_at",
    "finished_at",
    "rows_written",
    "failed_members",
]


def expense_bronze_rows(responses: DataFrame, load_day: dt.date, max_pages: int | None = None) -> DataFrame:
    """Bronze rows of the expense requests that did not fail, stamped with ``load_day``."""
    # Arrival order inside a snapshot: request, then page, then position.
    records = number_rows(resp.expense_records(responses, max_pages), ["request_id", "pagina", "position"], "arrival")
    return records.select(
        F.lit(-1).cast("bigint").alias("shard"),
        F.col("arrival").cast("bigint").alias("arrival"),
        "request_id",
        "pagina",
        "position",
        *EXPENSE_RAW_FIELDS,
        "record",
        "ano_ref",
        "mes_ref",
        F.lit(load_day).alias("dt_carga"),
    )


def expense_manifest_rows(responses: DataFrame, load_day: dt.date, started, finished, max_pages: int | None = None) -> DataFrame:
    """One manifest row per requested period of the log, listing the members whose fetch failed."""
    attempts = resp.expense_attempts(responses)
    periods = attempts.select(F.col("ano").cast("int").alias("ano_ref"), F.col("mes").cast("int").alias("mes_ref")).distinct()
    failed = resp.failed_requests(responses, max_pages, read_only=True).groupBy("ano_ref", "mes_ref").agg(
        F.array_sort(F.collect_set("member_id")).alias("failed_members")
    )
    rows = resp.expense_records(responses, max_pages).groupBy("ano_ref", "mes_ref").agg(
        F.count(F.lit(1)).alias("rows_written")
    )
    out = periods.join(failed, ["ano_ref", "mes_ref"], "left").join(rows, ["ano_ref", "mes_ref"], "left")
    return out.select(
        F.lit(-1).cast("bigint").alias("shard"),
        F.lit(EXPENSES_ENTITY).alias("entity"),
        "ano_ref",
        "mes_ref",
        F.lit(load_day).alias("dt_carga"),
        F.lit(started).cast("timestamp").alias("started_at"),
        F.lit(finished).cast("timestamp").alias("finished_at"),
        F.coalesce(F.col("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.col("failed_members"), F.array().cast("array<bigint>")).alias("failed_members"),
    )


def write_manifest(rows: DataFrame, root: str) -> None:
    """Add or replace manifest rows, one partition per entity, load day and period."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("entity", "dt_carga", "ano_ref", "mes_ref")
        .parquet(root)
    )


def extract_expenses_to_bronze(
    responses: DataFrame,
    bronze_root: str,
    manifest_root: str,
    load_day: dt.date,
    started=None,
    finished=None,
    max_pages: int | None = None,
) -> None:
    """Write the expense snapshots of ``load_day`` and their manifest rows."""
    started = started or dt.datetime.combine(load_day, dt.time(), dt.timezone.utc)
    finished = finished or started
    rows = expense_bronze_rows(responses, load_day, max_pages)
    write_records(rows.select(*EXPENSE_BRONZE_SCHEMA.fieldNames()), bronze_root, ["ano_ref", "mes_ref", "dt_carga"])
    write_manifest(expense_manifest_rows(responses, load_day, started, finished, max_pages), manifest_root)


def roster_bronze_rows(responses: DataFrame, load_day: dt.date) -> DataFrame:
    """Roster Bronze rows of ``load_day``; raises if a roster page failed every attempt."""
    resp.extract_roster_responses(responses)
    return resp.roster_records(responses).select(
        "arrival", *MEMBER_RAW_FIELDS, "record", F.lit(load_day).alias("dt_carga")
    )


def extract_roster_to_bronze(responses: DataFrame, bronze_root: str, manifest_root: str, load_day: dt.date) -> None:
    """Write (or replace) the roster snapshot of ``load_day`` and its manifest row."""
    rows = roster_bronze_rows(responses, load_day)
    write_records(rows, bronze_root, ["dt_carga"])
    spark = responses.sparkSession
    at = dt.datetime.combine(load_day, dt.time(), dt.timezone.utc)
    manifest = spark.createDataFrame(
        [(-1, ROSTER_ENTITY, None, None, load_day, at, at, None, [])], MANIFEST_SCHEMA
    )
    count = rows.agg(F.count(F.lit(1))).scalar()
    write_manifest(manifest.withColumn("rows_written", count), manifest_root)


def read_expense_bronze(spark, root: str) -> DataFrame:
    from spendlake.sources.bronze import read_records

    return read_records(spark, root, EXPENSE_BRONZE_SCHEMA)


def read_roster_bronze(spark, root: str) -> DataFrame:
    from spendlake.sources.bronze import read_records

    return read_records(spark, root, ROSTER_BRONZE_SCHEMA)
