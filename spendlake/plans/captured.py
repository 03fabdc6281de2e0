"""Refreshing the lake from whole captured extraction runs, one consistent snapshot per run.

A run lists the roster and fetches one period's expenses of every member on
it. Runs apply in the order in which they started, each as a whole or not at
all. A run is left out where its roster did not arrive (``roster_failed``),
where members are still to be fetched (``incomplete``), or where the cleaned
roster or expenses break an error rule (``rejected``). Otherwise it is
``loaded``: its roster becomes Silver members, its expenses replace its period.

Runs are extracted, cleaned and checked together in a few jobs over all of
them. As each loaded run replaces all that an earlier one left of its period,
only the last loaded run of a period is written, and the roster of the last
loaded run of all: the stored tables are those that applying the runs one by
one would leave. Bronze keeps every run that got a roster.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.operators import quality
from spendlake.operators.cleanse import typed_expenses, typed_members
from spendlake.operators.dedup import keep_first, keep_last
from spendlake.plans import runs
from spendlake.schemas import EXPENSE_KEY, EXPENSE_RAW_FIELDS, MEMBER_KEY, MEMBER_RAW_FIELDS, PERIOD
from spendlake.schemas import SILVER_EXPENSE_COLUMNS, SILVER_MEMBER_COLUMNS
from spendlake.session import is_missing_path
from spendlake.sources import catalog, lake
from spendlake.sources import responses as resp
from spendlake.sources.bronze import write_records
from spendlake.sources.snapshots import as_period

ROSTER_FAILED, INCOMPLETE, REJECTED, LOADED = "roster_failed", "incomplete", "rejected", "loaded"


def write_bronze(attempts: DataFrame, ended: DataFrame, root: str) -> None:
    """Store each run's roster and the records of its fetched members under ``root``, one folder per run.

    ``ended`` holds the requests that count (see ``runs.last_ended``).
    ``arrival`` orders the rows of a roster or a member: page, then position.
    Writing the same runs again replaces their folders.
    """
    on_roster = runs.roster_members(attempts, ended).select("run_id", "member_id")
    fetched = ended.where(F.col("state") == "fetched")
    rosters = fetched.where(F.col("member_id") == runs.ROSTER_MEMBER)
    fetched = rosters.union(fetched.join(on_roster, ["run_id", "member_id"], "left_semi").select(rosters.columns))
    pages = runs.good_attempts(attempts).join(fetched.select(*runs.REQUEST, "last_page"), runs.REQUEST)
    pages = pages.where(F.col("pagina") < F.col("last_page")).withColumnsRenamed({"ano_ref": "ano", "mes_ref": "mes"})
    owner = fetched.select("run_id", "request_id")
    arrival = (F.col("pagina").cast("bigint") * 2**31 + F.col("position")).alias("arrival")
    roster = resp.roster_records(pages).drop("arrival").join(owner, "request_id")
    write_records(roster.select(arrival, *MEMBER_RAW_FIELDS, "record", "run_id"), f"{root}/deputados", ["run_id"])
    expenses = resp.expense_records(pages).join(owner, "request_id")
    expenses = expenses.select(arrival, "request_id", *EXPENSE_RAW_FIELDS, "record", "ano_ref", "mes_ref", "run_id")
    write_records(expenses, f"{root}/despesas", ["run_id"])


def _read_bronze(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    text = lambda fields: ", ".join(f"`{f}` string" for f in fields)
    members = f"arrival bigint, {text(MEMBER_RAW_FIELDS)}, record string, run_id bigint"
    expenses = (
        f"arrival bigint, request_id bigint, {text(EXPENSE_RAW_FIELDS)}, record string, "
        "ano_ref int, mes_ref int, run_id bigint"
    )
    read = spark.read.option("mode", "FAILFAST")
    return read.schema(members).json(f"{root}/deputados"), read.schema(expenses).json(f"{root}/despesas")


def clean_runs(spark: SparkSession, bronze_root: str, silver_root: str, load_ts: datetime) -> tuple[DataFrame, DataFrame]:
    """Clean the rosters and expenses of all runs in Bronze; both are stored under ``silver_root`` by run."""
    roster, expenses = _read_bronze(spark, bronze_root)
    members = keep_first(typed_members(roster, load_ts, ["arrival", "run_id"]), ["run_id", *MEMBER_KEY])
    kept = keep_last(typed_expenses(expenses, load_ts, ["arrival", "run_id"]), ["run_id", *PERIOD, *EXPENSE_KEY])
    stored = []
    for name, rows, columns in (("deputados", members, SILVER_MEMBER_COLUMNS), ("despesas", kept, SILVER_EXPENSE_COLUMNS)):
        rows = rows.select(*columns, "run_id")
        lake.clustered(rows, ["run_id"]).write.mode("overwrite").partitionBy("run_id").parquet(f"{silver_root}/{name}")
        stored.append(spark.read.schema(rows.schema).parquet(f"{silver_root}/{name}"))
    return stored[0], stored[1]


def broken_runs(members: DataFrame, expenses: DataFrame, listed: DataFrame) -> DataFrame:
    """Distinct run_id of the ``listed`` runs (run_id, ano_ref, mes_ref) that break an error rule of either suite."""
    periods = [F.col(given).cast("bigint").alias(name) for given, name in zip(("ano_ref", "mes_ref"), PERIOD)]
    reports = [
        quality.member_report(members, listed.select("run_id")),
        quality.expense_report(expenses, listed.select("run_id", *periods, F.lit(True).alias("listed")), ["run_id"]),
    ]
    member_failures, expense_failures = [quality.failed_error_rules(report).select("run_id") for report in reports]
    return member_failures.union(expense_failures).distinct()


def run_outcomes(attempts: DataFrame, ended: DataFrame, members: DataFrame, expenses: DataFrame) -> DataFrame:
    """One row per run: what became of it, its members and records, and whether it is the one its period holds."""
    started = attempts.groupBy("run_id", "ano_ref", "mes_ref").agg(F.min("requested_at").alias("_started"))
    rosters = ended.where((F.col("member_id") == runs.ROSTER_MEMBER) & (F.col("state") == "fetched")).select("run_id", F.lit(True).alias("_roster"))
    counts = runs.run_member_states(attempts, ended).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_members"),
        F.count_if(F.col("state") == "pending").alias("_pending"),
        F.count_if(F.col("state") == "failed").alias("_failed"),
        F.sum("records").alias("_records"),
    )
    sizes = expenses.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"), F.sum("valor_liquido").cast("decimal(28,2)").alias("_net"))
    broken = broken_runs(members, expenses, started).withColumn("_broken", F.lit(True))
    known = started
    for part in (rosters, counts, sizes, broken):
        known = known.join(part, "run_id", "left")
    outcome = (
        F.when(F.col("_roster").isNull(), ROSTER_FAILED).when(F.col("_pending") > 0, INCOMPLETE)
        .when(F.col("_broken"), REJECTED).otherwise(LOADED)
    )
    known = known.withColumn("outcome", outcome)
    # One row per run: later loaded runs of the same period decide which one is current.
    later = Window.partitionBy("ano_ref", "mes_ref", F.col("outcome") == LOADED).orderBy(F.desc("_started"), F.desc("run_id"))
    whole = F.col("outcome").isin(REJECTED, LOADED)
    count = lambda name: F.when(whole, F.coalesce(name, F.lit(0))).cast("bigint")
    return known.select(
        "run_id",
        "ano_ref",
        "mes_ref",
        "outcome",
        count("_members").alias("members"),
        count("_failed").alias("failed_members"),
        count("_records").alias("bronze_records"),
        count("_rows").alias("silver_rows"),
        F.when(whole, F.col("_net")).alias("total_valor_liquido"),
        ((F.col("outcome") == LOADED) & (F.row_number().over(later) == 1)).alias("is_current"),
        "_started",
    )


def refresh_from_runs(attempts: DataFrame, lake_root: str, database: str, staging_database: str, load_ts: datetime) -> DataFrame:
    """Apply all captured runs of ``attempts`` to the lake under ``lake_root`` and report each run.

    Writes Bronze, Silver, staging and Gold and publishes the views. Periods
    without a loaded run keep what they had. A stopped refresh is run again
    as a whole: each write replaces what the stopped one left. ``runs`` under
    the lake lists the last refresh that came to its end; before there is one,
    staging and Gold are built anew.
    """
    spark = attempts.sparkSession
    runs.last_ended(runs.request_ends(attempts)).write.mode("overwrite").parquet(f"{lake_root}/requests")
    ended = spark.read.parquet(f"{lake_root}/requests")
    write_bronze(attempts, ended, f"{lake_root}/bronze")
    members, expenses = clean_runs(spark, f"{lake_root}/bronze", f"{lake_root}/candidate", load_ts)
    run_outcomes(attempts, ended, members, expenses).write.mode("overwrite").parquet(f"{lake_root}/outcomes")
    report = spark.read.parquet(f"{lake_root}/outcomes")
    # One row per period.
    current = report.where("is_current").orderBy("_started", "run_id").select("run_id", "ano_ref", "mes_ref").collect()
    if current:
        newest = members.where(F.col("run_id") == current[-1]["run_id"]).drop("run_id")
        lake.write_silver_members(newest, f"{lake_root}/silver/deputados")
        kept = expenses.where(F.col("run_id").isin([r["run_id"] for r in current])).drop("run_id")
        lake.write_silver_expenses(kept, f"{lake_root}/silver/despesas")
        periods = [as_period(r["ano_ref"], r["mes_ref"]) for r in current] if _refreshed_before(spark, lake_root) else None
        silver = [
            spark.read.schema(df.schema).parquet(f"{lake_root}/silver/{name}") for name, df in (("deputados", newest), ("despesas", kept))
        ]
        catalog.load_staging(*silver, staging_database, periods=periods)
        catalog.build_gold(*silver, database, periods=periods)
        catalog.publish_views(spark, database)
    report.drop("_started").write.mode("overwrite").parquet(f"{lake_root}/runs")
    return spark.read.parquet(f"{lake_root}/runs")


def _refreshed_before(spark: SparkSession, lake_root: str) -> bool:
    try:
        spark.read.parquet(f"{lake_root}/runs")
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return False
    return True
