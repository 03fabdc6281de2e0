"""End-to-end period refresh: Bronze, Silver behind a quality gate, staging, Gold, views.

One Spark application refreshes a list of reference periods. Each stage
reads the stored output of the previous one, so any stage can be skipped
or re-run on its own, and a stopped run resumes where it left off: a stage
records a completion marker only after its writes have committed, and a
resumed run skips the stages whose markers match the run's parameters.
Snapshots that were still being extracted when the first attempt copied them
are taken from the source once more, and only periods whose records have
changed since go through the finished stages again.

Stages:

``bronze``
    The newest roster snapshot and each requested period's newest expense
    snapshot (rows and manifest entries) are stored as JSON Lines under
    ``<lake>/bronze``. With ``responses`` given, the captured API responses
    are first extracted into a new snapshot stamped with the load day.
``silver``
    Members are typed and deduplicated; the member suite must pass or
    nothing loads. Expenses are typed and deduplicated into a candidate
    table; the expense suite runs per period on the candidate *before*
    Silver is touched, and only periods passing every error rule replace
    their Silver partition. A failed period leaves Silver as it was.
    Rows that break a row rule are stored under ``<lake>/quarantine``.
``staging``
    The periods of Silver that changed since the last load replace their
    part of the staging tables.
``gold``
    The dimensions are rebuilt from Silver; in the fact, only changed
    periods are replaced.
``views``
    The seven views are published over Gold.

The returned report has one row per requested period: its newest snapshot,
its candidate Silver rows, the failed error rules and whether it loaded.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import takewhile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import quality
from spendlake.plans import silver
from spendlake.schemas import EXPENSE_RAW_FIELDS, MEMBER_RAW_FIELDS, PERIOD
from spendlake.session import is_missing_path
from spendlake.sources import catalog, lake
from spendlake.sources.bronze import write_records
from spendlake.sources.snapshots import (
    EXPENSES_ENTITY,
    ROSTER_ENTITY,
    Period,
    as_period,
    join_null_safe,
    newest_expense_rows,
    newest_expense_snapshots,
    period_filter,
    sort_periods,
)

STAGES = ("bronze", "silver", "staging", "gold", "views")

REPORT_SCHEMA = (
    "ano_referencia bigint, mes_referencia bigint, dt_carga date, silver_rows bigint, "
    "failed_rules array<string>, loaded boolean"
)

VERSION_SCHEMA = "layer string, ano_referencia bigint, mes_referencia bigint, version bigint"


@dataclass
class Refresh:
    """Parameters of one refresh; equal parameters resume the same run."""

    lake_root: str
    database: str
    load_ts: datetime
    periods: Sequence[Period] | None = None
    staging_database: str | None = None
    max_pages: int | None = None
    markers: dict = field(default_factory=dict)
    catches_up: bool = False  # a run for the periods that a stopped run had copied unfinished

    @property
    def run_id(self) -> str:
        spec = {
            "database": self.database,
            "load_ts": self.load_ts.isoformat(),
            "periods": None if self.periods is None else [list(p) for p in sort_periods(as_period(*p) for p in self.periods)],
        }
        if self.catches_up:
            spec["catches_up"] = True
        return hashlib.sha256(json.dumps(spec, sort_keys=True).encode()).hexdigest()[:16]

    def path(self, *parts: str) -> str:
        return "/".join([self.lake_root.rstrip("/"), *parts])


class MemberGateError(quality.QualityGateError):
    """Silver members failed an error rule: nothing is loaded."""


# --- stage markers -------------------------------------------------------------------

def _marker_path(cfg: Refresh, stage: str) -> str:
    return cfg.path("_state", "markers", f"run={cfg.run_id}", f"stage={stage}")


def stage_done(spark: SparkSession, cfg: Refresh, stage: str) -> bool:
    try:
        return bool(spark.read.parquet(_marker_path(cfg, stage)).limit(1).collect())
    except Exception as err:
        if is_missing_path(err):
            return False
        raise


def _mark(spark: SparkSession, cfg: Refresh, stage: str) -> None:
    spark.createDataFrame([(stage, cfg.run_id)], "stage string, run_id string").write.mode("overwrite").parquet(
        _marker_path(cfg, stage)
    )


# --- versions of stored periods --------------------------------------------------------
# Every write of a Silver period gets a version. Staging and Gold log the version they
# took over, so that each load replaces exactly the periods that are behind.

def _log_versions(spark: SparkSession, cfg: Refresh, layer: str, versions: dict[Period, int]) -> None:
    rows = [(layer, *period, version) for period, version in versions.items()]
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(cfg.path("_state", "versions"))


def _versions(spark: SparkSession, cfg: Refresh, layer: str) -> dict[Period, int]:
    """Version of each period that a layer holds; empty before its first write."""
    try:
        log = spark.read.schema(VERSION_SCHEMA).parquet(cfg.path("_state", "versions"))
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return {}
    newest = log.where(F.col("layer") == layer).groupBy(*PERIOD).agg(F.max("version"))
    return {as_period(r[0], r[1]): r[2] for r in newest.collect()}


def _load_changed(spark: SparkSession, cfg: Refresh, load, database: str, table: str) -> None:
    """Call ``load`` for the periods of ``table`` that are behind Silver; for all where it is new."""
    layer = f"{database}.{table}"
    current, held = _versions(spark, cfg, "silver"), _versions(spark, cfg, layer)
    periods = None
    if held and spark.catalog.tableExists(catalog.qualified(database, table)):
        periods = [p for p, version in current.items() if version > held.get(p, 0)]
    members, expenses = stored_silver(spark, cfg)
    load(members, expenses, database, periods=periods, by_period=True)
    _log_versions(spark, cfg, layer, current)


# --- bronze ----------------------------------------------------------------------------

def _requested_periods(spark: SparkSession, manifest: DataFrame, periods) -> list[Period]:
    if periods is not None:
        return [as_period(y, m) for y, m in periods]
    rows = (
        manifest.where(F.col("entity") == EXPENSES_ENTITY).select("ano_ref", "mes_ref").distinct().collect()
    )
    return sort_periods(as_period(r[0], r[1]) for r in rows)


def run_bronze(
    spark: SparkSession,
    cfg: Refresh,
    roster_raw: DataFrame,
    expense_raw: DataFrame,
    manifest: DataFrame,
    responses: DataFrame | None = None,
) -> None:
    """Store the snapshots the refresh reads: newest roster, newest expense snapshots, manifest.

    With ``responses``, the captured attempts are extracted first: the
    roster and the requested periods get a new snapshot stamped with the
    load day, which then is the newest one.
    """
    from spendlake.plans import extract

    periods = _requested_periods(spark, manifest, cfg.periods)
    manifest_root = cfg.path("bronze", "manifest")
    if responses is not None:
        day = cfg.load_ts.date()
        requested = responses.where(
            (F.col("endpoint") == "/deputados") | period_filter(periods, "ano", "mes")
        )
        extract.extract_roster_to_bronze(requested, cfg.path("bronze", "deputados"), manifest_root, day)
        extract.extract_expenses_to_bronze(
            requested, cfg.path("bronze", "despesas"), manifest_root, day, cfg.load_ts, cfg.load_ts, cfg.max_pages
        )
    roster = roster_raw.where(F.col("dt_carga") == roster_raw.agg(F.max("dt_carga")).scalar())
    # Rows copied from raw tables carry their fields already; ``record`` holds the
    # API's full JSON only for extracted rows.
    roster = roster.select("arrival", *MEMBER_RAW_FIELDS, F.lit(None).cast("string").alias("record"), "dt_carga")
    write_records(roster, cfg.path("bronze", "deputados"), ["dt_carga"])
    extract.write_manifest(
        manifest.where(F.col("entity") == ROSTER_ENTITY).select(*extract.MANIFEST_COLUMNS), manifest_root
    )
    _copy_expenses(cfg, expense_raw, manifest, periods)


def _copy_expenses(cfg: Refresh, expense_raw: DataFrame, manifest: DataFrame, periods: Sequence[Period]) -> None:
    """Store each period's newest expense snapshot, and its manifest rows once the records are in place."""
    from spendlake.plans import extract

    rows = newest_expense_rows(expense_raw, manifest, periods).select(
        "shard",
        "arrival",
        F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("int").alias("pagina"),
        F.lit(None).cast("int").alias("position"),
        *EXPENSE_RAW_FIELDS,
        F.lit(None).cast("string").alias("record"),
        "ano_ref",
        "mes_ref",
        "dt_carga",
    )
    write_records(rows, cfg.path("bronze", "despesas"), ["ano_ref", "mes_ref", "dt_carga"], shuffled=False)
    listed = manifest.where((F.col("entity") == EXPENSES_ENTITY) & period_filter(periods))
    extract.write_manifest(listed.select(*extract.MANIFEST_COLUMNS), cfg.path("bronze", "manifest"))


def bronze_tables(spark: SparkSession, cfg: Refresh) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(roster rows, expense rows, manifest) stored by the bronze stage."""
    from spendlake.plans import extract

    roster = extract.read_roster_bronze(spark, cfg.path("bronze", "deputados"))
    roster = roster.where(F.col("dt_carga") == roster.agg(F.max("dt_carga")).scalar())
    expenses = extract.read_expense_bronze(spark, cfg.path("bronze", "despesas"))
    manifest = spark.read.parquet(cfg.path("bronze", "manifest"))
    return roster, expenses, manifest


# --- snapshots copied before their extraction had finished -------------------------------

AGAIN_SCHEMA = "ano_ref int, mes_ref int, stages int"


def _copied_again(spark: SparkSession, cfg: Refresh) -> dict[Period, int] | None:
    """Periods to copy once more, with the number of stages to repeat; None before they are listed."""
    try:
        rows = spark.read.schema(AGAIN_SCHEMA).parquet(cfg.path("_state", f"run={cfg.run_id}", "again")).collect()
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return None
    return {as_period(r["ano_ref"], r["mes_ref"]): r["stages"] for r in rows}


def _catch_up_run(cfg: Refresh, again: dict[Period, int] | None) -> Refresh:
    """The run for the periods whose records had changed when they were copied again."""
    return replace(cfg, periods=sort_periods(p for p, stages in (again or {}).items() if stages), catches_up=True)


def _contents(expenses: DataFrame, manifest: DataFrame, periods: Sequence[Period]) -> dict[Period, tuple]:
    """Per period: day, size and checksum of its newest snapshot."""
    fields = ["arrival", *EXPENSE_RAW_FIELDS]
    record = F.xxhash64(*fields, *[F.col(f).isNull() for f in fields])  # a null alone leaves a hash as it is
    sums = newest_expense_rows(expenses, manifest, periods).groupBy("ano_ref", "mes_ref").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(record.cast("decimal(38,0)")).alias("_sum")
    )
    found = newest_expense_snapshots(manifest, periods).join(sums, ["ano_ref", "mes_ref"], "left")
    return {as_period(r["ano_ref"], r["mes_ref"]): (r["dt_carga"], r["_rows"], r["_sum"]) for r in found.collect()}


def unfinished_periods(manifest: DataFrame) -> DataFrame:
    """Periods (ano_ref, mes_ref) whose newest expense snapshot has a task that never finished."""
    tasks = manifest.where((F.col("entity") == EXPENSES_ENTITY) & F.col("ano_ref").isNotNull() & F.col("mes_ref").isNotNull())
    open_tasks = F.count_if(F.col("finished_at").isNull())
    snapshots = tasks.groupBy("ano_ref", "mes_ref", "dt_carga").agg(open_tasks.alias("_open"))
    newest = snapshots.groupBy("ano_ref", "mes_ref").agg(F.max_by("_open", "dt_carga").alias("_open"))
    return newest.where(F.col("_open") > 0).drop("_open")


def _extract_again(spark: SparkSession, cfg: Refresh, expense_raw: DataFrame, manifest: DataFrame) -> None:
    """Copy the periods again that a stopped run had copied unfinished.

    The finished stages are repeated for those whose records have changed since.
    """
    from spendlake.plans import extract

    again = _copied_again(spark, cfg)
    if again is None:
        copied = spark.read.parquet(cfg.path("bronze", "manifest"))
        if cfg.periods is not None:
            copied = copied.where(period_filter([as_period(*p) for p in cfg.periods]))
        finished = sum(1 for _ in takewhile(lambda stage: stage_done(spark, cfg, stage), STAGES))
        again = dict.fromkeys((as_period(*r) for r in unfinished_periods(copied).collect()), 0)
        if again:
            held = _contents(extract.read_expense_bronze(spark, cfg.path("bronze", "despesas")), copied, list(again))
            now = _contents(expense_raw, manifest, list(again))
            again = {p: finished if held.get(p) != now.get(p) else 0 for p in again}
        rows = spark.createDataFrame([(*p, stages) for p, stages in again.items()], AGAIN_SCHEMA)
        rows.coalesce(1).write.mode("overwrite").parquet(cfg.path("_state", f"run={cfg.run_id}", "again"))
    if not again:
        return
    catch_up = _catch_up_run(cfg, again)
    if not stage_done(spark, catch_up, "bronze"):
        _copy_expenses(catch_up, expense_raw, manifest, list(again))
        _mark(spark, catch_up, "bronze")
    if catch_up.periods:
        refresh_periods(spark, catch_up, stages=STAGES[1 : max(again.values())])


def _by_period(spark: SparkSession, cfg: Refresh, *parts: str) -> DataFrame:
    """A table that the run stored per period; periods that had changed count as they were the second time."""
    place = lambda run: run.path(*(part.format(run=f"run={run.run_id}") for part in parts))
    stored = spark.read.parquet(place(cfg))
    run = _catch_up_run(cfg, _copied_again(spark, cfg))
    if not run.periods or not stage_done(spark, run, "silver"):
        return stored
    renewed = F.coalesce(period_filter(run.periods, *PERIOD), F.lit(False))
    return stored.where(~renewed).unionByName(spark.read.parquet(place(run)).where(renewed))


# --- silver ----------------------------------------------------------------------------

def run_silver(spark: SparkSession, cfg: Refresh) -> None:
    """Gate and write Silver: members must pass; each expense period passes or is left alone."""
    roster, expenses, manifest = bronze_tables(spark, cfg)
    periods = _requested_periods(spark, manifest, cfg.periods)
    members = silver.silver_members(roster, cfg.load_ts)
    member_report = quality.member_report(members).withColumn("table", F.lit("deputados"))
    candidate = silver.silver_expenses(expenses, manifest, cfg.load_ts, periods)
    lake.clustered(candidate, PERIOD).write.mode("overwrite").partitionBy(*PERIOD).parquet(
        cfg.path("_work", "candidate")
    )
    # The schema is given, as a period without rows leaves no file to take it from.
    candidate = spark.read.schema(candidate.schema).parquet(cfg.path("_work", "candidate"))
    listed = manifest.where(F.col("entity") == EXPENSES_ENTITY).select("ano_ref", "mes_ref").distinct()
    report = quality.expense_report(candidate, quality.requested_periods(listed, periods, spark))
    quality.write_quarantine(candidate, cfg.path("quarantine", "despesas", f"run={cfg.run_id}"))
    report.write.mode("overwrite").parquet(cfg.path("_state", f"run={cfg.run_id}", "gate", "despesas"))
    member_report.write.mode("overwrite").parquet(cfg.path("_state", f"run={cfg.run_id}", "gate", "deputados"))
    newest = (
        manifest.where(F.col("entity") == EXPENSES_ENTITY)
        .groupBy(F.col("ano_ref").cast("bigint").alias("ano_referencia"), F.col("mes_ref").cast("bigint").alias("mes_referencia"))
        .agg(F.max("dt_carga").alias("dt_carga"))
    )
    sizes = candidate.groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("silver_rows"))
    newest.join(sizes, PERIOD, "left").write.mode("overwrite").parquet(cfg.path("_state", f"run={cfg.run_id}", "periods"))

    member_failures = quality.failed_error_rules(spark.read.parquet(cfg.path("_state", f"run={cfg.run_id}", "gate", "deputados"))).collect()
    if member_failures:
        return
    lake.write_silver_members(members, cfg.path("silver", "deputados"))
    passing = _passing_periods(spark, cfg)
    if passing:
        keep = candidate.where(period_filter(passing, *PERIOD))
        # Logged first: after a stop in between, staging and Gold take over these periods once more than needed, never once too few.
        _log_versions(spark, cfg, "silver", dict.fromkeys(passing, time.time_ns()))
        lake.write_silver_expenses(keep, cfg.path("silver", "despesas"))


def _passing_periods(spark: SparkSession, cfg: Refresh) -> list[Period]:
    gate = spark.read.parquet(cfg.path("_state", f"run={cfg.run_id}", "gate", "despesas"))
    failed = quality.failed_error_rules(gate).select(*PERIOD).distinct()
    ok = gate.select(*PERIOD).distinct().join(failed, PERIOD, "left_anti").collect()
    return sort_periods(as_period(r[0], r[1]) for r in ok)


def stored_silver(spark: SparkSession, cfg: Refresh) -> tuple[DataFrame, DataFrame]:
    """Silver members and expenses; a table that no period has reached yet is empty."""
    roster, expenses, manifest = bronze_tables(spark, cfg)
    schemas = {
        "deputados": silver.silver_members(roster, cfg.load_ts).schema,
        "despesas": silver.silver_expenses(expenses, manifest, cfg.load_ts).schema,
    }

    def stored(name: str) -> DataFrame:
        try:
            return spark.read.schema(schemas[name]).parquet(cfg.path("silver", name))
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
            return spark.createDataFrame([], schemas[name])

    return stored("deputados"), stored("despesas")


def adopt_silver(spark: SparkSession, cfg: Refresh, members: DataFrame, expenses: DataFrame) -> None:
    """Start a lake from cleaned tables that are trusted as they are: Silver, staging, Gold and views, without a gate."""
    lake.write_silver_members(members, cfg.path("silver", "deputados"))
    lake.write_silver_expenses(expenses, cfg.path("silver", "despesas"))
    stored = [
        spark.read.schema(df.schema).parquet(cfg.path("silver", name)) for name, df in (("deputados", members), ("despesas", expenses))
    ]
    staging = cfg.staging_database or cfg.database
    catalog.load_staging(*stored, staging, by_period=True)
    catalog.build_gold(*stored, cfg.database, by_period=True)
    catalog.publish_views(spark, cfg.database)
    periods = [as_period(r[0], r[1]) for r in stored[1].select(*PERIOD).distinct().collect()]
    version = time.time_ns()
    for layer in ("silver", f"{staging}.{catalog.STAGING_EXPENSES}", f"{cfg.database}.fato_despesas"):
        _log_versions(spark, cfg, layer, dict.fromkeys(periods, version))


def enforce_member_gate(spark: SparkSession, cfg: Refresh) -> None:
    """Raise for the first member rule that failed in this run, which then loaded nothing."""
    try:
        quality.enforce(spark.read.parquet(cfg.path("_state", f"run={cfg.run_id}", "gate", "deputados")), "deputados")
    except quality.QualityGateError as err:
        raise MemberGateError(str(err)) from err


# --- report --------------------------------------------------------------------------------

def refresh_report(spark: SparkSession, cfg: Refresh) -> DataFrame:
    """Per requested period: newest snapshot, candidate rows, failed error rules, loaded."""
    gate = _by_period(spark, cfg, "_state", "{run}", "gate", "despesas")
    members = spark.read.parquet(cfg.path("_state", f"run={cfg.run_id}", "gate", "deputados"))
    member_failed = quality.failed_error_rules(members).agg(F.collect_set("rule").alias("_member_rules"))
    failed = (
        quality.failed_error_rules(gate)
        .groupBy(*PERIOD)
        .agg(F.collect_set("rule").alias("_rules"))
    )
    periods = _by_period(spark, cfg, "_state", "{run}", "periods")
    base = gate.select(*PERIOD).distinct()
    out = join_null_safe(join_null_safe(base, periods, PERIOD, "left"), failed, PERIOD, "left").join(
        F.broadcast(member_failed), how="left_outer", on=F.lit(True)
    )
    rules = F.array_sort(
        F.array_distinct(
            F.concat(
                F.coalesce(F.col("_rules"), F.array().cast("array<string>")),
                F.coalesce(F.col("_member_rules"), F.array().cast("array<string>")),
            )
        )
    )
    return out.select(
        *PERIOD,
        "dt_carga",
        F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint").alias("silver_rows"),
        rules.alias("failed_rules"),
        (F.size(rules) == 0).alias("loaded"),
    )


def _fact_totals(spark: SparkSession, cfg: Refresh) -> DataFrame:
    fact = spark.table(catalog.qualified(cfg.database, "fato_despesas"))
    return fact.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("valor_liquido").cast("decimal(28,2)").alias("total_valor_liquido")
    )


def bring_up_to_date(spark: SparkSession, cfg: Refresh, roster_raw: DataFrame, expense_raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Refresh an existing lake from each period's newest snapshot and report what that changed.

    One row per period: the first error rule that failed (the member suite
    comes first; null if none did, and the period was replaced), the rows set
    aside, and the rows and net total that the fact held before and holds now.
    """
    run = f"run={cfg.run_id}"
    if not stage_done(spark, cfg, STAGES[0]):
        _fact_totals(spark, cfg).write.mode("overwrite").parquet(cfg.path("_state", run, "before"))
    refresh_periods(spark, cfg, roster_raw, expense_raw, manifest)
    before = spark.read.parquet(cfg.path("_state", run, "before")).select(*PERIOD, F.col("rows").alias("rows_before"))
    after = _fact_totals(spark, cfg).withColumnRenamed("rows", "rows_after")

    gate = _by_period(spark, cfg, "_state", "{run}", "gate", "despesas")
    place = lambda rules: F.array_position(F.lit(["exists", *dict.fromkeys(rules)]), F.col("rule"))
    error = (F.col("severity") == quality.ERROR) & ~F.col("passed")
    first = gate.groupBy(*PERIOD).agg(F.min_by("rule", F.when(error, place(quality.EXPENSE_RULES))).alias("_rule"))
    members = spark.read.parquet(cfg.path("_state", run, "gate", "deputados"))
    member_rule = members.agg(F.min_by("rule", F.when(error, place(quality.MEMBER_RULES)))).first()[0]
    aside = _by_period(spark, cfg, "quarantine", "despesas", "{run}").groupBy(*PERIOD).agg(F.count(F.lit(1)).alias("quarantined_rows"))
    for part in (aside, before, after):
        first = join_null_safe(first, part, PERIOD, "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return first.select(
        *PERIOD,
        F.coalesce(F.lit(member_rule).cast("string"), "_rule").alias("failed_rule"),
        count("quarantined_rows"),
        count("rows_before"),
        count("rows_after"),
        "total_valor_liquido",
    )


# --- driver --------------------------------------------------------------------------------

def refresh_periods(
    spark: SparkSession,
    cfg: Refresh,
    roster_raw: DataFrame | None = None,
    expense_raw: DataFrame | None = None,
    manifest: DataFrame | None = None,
    responses: DataFrame | None = None,
    stages: Iterable[str] = STAGES,
) -> DataFrame:
    """Run (or resume) the requested stages in order and return the period report.

    A stage already completed for the same parameters is skipped; a stage
    not listed in ``stages`` is skipped and later stages read what it last
    stored. Where a stopped run is resumed with its source tables, snapshots
    that it copied before their extraction had finished are copied again first.
    """
    wanted = [s for s in STAGES if s in set(stages)]
    finished = [s for s in wanted if stage_done(spark, cfg, s)]
    if "bronze" in finished and len(finished) < len(wanted) and expense_raw is not None:
        _extract_again(spark, cfg, expense_raw, manifest)
    for stage in wanted:
        if stage in finished:
            continue
        if stage == "bronze":
            run_bronze(spark, cfg, roster_raw, expense_raw, manifest, responses)
        elif stage == "silver":
            run_silver(spark, cfg)
        elif stage in ("staging", "gold", "views"):
            if quality.failed_error_rules(spark.read.parquet(cfg.path("_state", f"run={cfg.run_id}", "gate", "deputados"))).collect():
                _mark(spark, cfg, stage)
                continue
            if stage == "staging":
                _load_changed(spark, cfg, catalog.load_staging, cfg.staging_database or cfg.database, catalog.STAGING_EXPENSES)
            elif stage == "gold":
                _load_changed(spark, cfg, catalog.build_gold, cfg.database, "fato_despesas")
            else:
                catalog.publish_views(spark, cfg.database).collect()
        _mark(spark, cfg, stage)
    if not stage_done(spark, cfg, "silver"):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return refresh_report(spark, cfg)


# --- Reference SQL (DuckDB dialect), over the tables of ``plans.silver`` -------------
# The refresh report of every manifest period; failed member rules fail every period.

def _report_sql() -> str:
    return f"""WITH gate AS (
{quality.QUALITY_REPORT_EXPENSES_SQL}
), member_gate AS (
{quality.QUALITY_REPORT_MEMBERS_SQL}
), member_failed AS (
  SELECT coalesce(list(rule) FILTER (WHERE NOT passed), CAST([] AS VARCHAR[])) AS rules FROM member_gate
), newest AS (
  SELECT CAST(ano_ref AS BIGINT) AS ano_referencia, CAST(mes_ref AS BIGINT) AS mes_referencia,
    max(dt_carga) AS dt_carga
  FROM snapshot_manifest WHERE entity = 'despesas' GROUP BY ano_ref, mes_ref
), sizes AS (
  SELECT ano_referencia, mes_referencia, count(*) AS n FROM silver_expenses GROUP BY ALL
), failed AS (
  SELECT ano_referencia, mes_referencia,
    list_sort(list_distinct(list_concat(
      coalesce(list(rule) FILTER (WHERE severity = 'error' AND NOT passed), CAST([] AS VARCHAR[])),
      (SELECT rules FROM member_failed)))) AS rules
  FROM gate GROUP BY ALL
)
SELECT n.ano_referencia, n.mes_referencia, n.dt_carga, coalesce(s.n, 0) AS silver_rows,
  f.rules AS failed_rules, len(f.rules) = 0 AS loaded
FROM newest n
JOIN failed f ON f.ano_referencia IS NOT DISTINCT FROM n.ano_referencia
  AND f.mes_referencia IS NOT DISTINCT FROM n.mes_referencia
LEFT JOIN sizes s ON s.ano_referencia IS NOT DISTINCT FROM n.ano_referencia
  AND s.mes_referencia IS NOT DISTINCT FROM n.mes_referencia"""


PERIOD_REFRESH_REPORT_SQL = _report_sql()
