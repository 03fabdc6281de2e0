"""Named jobs over a folder of raw tables.

Each job takes a ``SparkSession`` and the folder holding the raw tables
(``roster_raw``, ``expense_raw``, ``snapshot_manifest``, ``api_responses``)
and returns a lazy DataFrame. They are the entry points a scheduler or a
notebook calls; the operators they compose live in ``spendlake.operators``,
``spendlake.sources``, ``spendlake.plans`` and ``spendlake.streaming``.

Jobs use every period listed in the manifest and a fixed load time
(``DEFAULT_LOAD_TS``) so that reruns give identical rows; the underlying
functions take both as parameters.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import audit, changes, dashboard, quality, reports, star
from spendlake.plans import silver
from spendlake.sources import fields, responses
from spendlake.sources.snapshots import expense_snapshot_list, newest_expense_rows
from spendlake.sources.tables import RawTables

# Load time stamped on Silver rows by the named jobs (``data_carga``).
DEFAULT_LOAD_TS = datetime(2027, 1, 1, tzinfo=timezone.utc)


class Lake:
    """Lazy Silver and Gold DataFrames derived from one folder of raw tables."""

    def __init__(self, spark: SparkSession, root: str, load_ts: datetime = DEFAULT_LOAD_TS, periods=None):
        self.spark = spark
        self.raw = RawTables(spark, root)
        self.load_ts = load_ts
        self.periods = periods

    def typed_members(self) -> DataFrame:
        return silver.typed_member_records(self.raw.roster, self.load_ts)

    def members(self) -> DataFrame:
        return silver.silver_members(self.raw.roster, self.load_ts)

    def typed_expenses(self) -> DataFrame:
        return silver.typed_expense_records(self.raw.expenses, self.raw.manifest, self.load_ts, self.periods)

    def expenses(self) -> DataFrame:
        return silver.silver_expenses(self.raw.expenses, self.raw.manifest, self.load_ts, self.periods)

    def fact(self) -> DataFrame:
        return star.fact_expenses(self.expenses())

    def dim_member(self) -> DataFrame:
        return star.dim_member(self.members())


# --- Silver -----------------------------------------------------------------

def typed_member_records(spark: SparkSession, root: str) -> DataFrame:
    """Newest roster snapshot renamed and cast to the member schema, repeats kept."""
    return Lake(spark, root).typed_members()


def silver_members(spark: SparkSession, root: str) -> DataFrame:
    """Silver members: first record per member id of the newest roster snapshot."""
    return Lake(spark, root).members()


def typed_expense_records(spark: SparkSession, root: str) -> DataFrame:
    """Each period's newest expense snapshot renamed and cast, before deduplication."""
    return Lake(spark, root).typed_expenses()


def silver_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Silver expenses: last record per expense key of each period's newest snapshot."""
    return Lake(spark, root).expenses()


# --- Gold star schema ----------------------------------------------------------

def dim_member(spark: SparkSession, root: str) -> DataFrame:
    """Member dimension in Gold column order."""
    return Lake(spark, root).dim_member()


def dim_party(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null parties of the cleaned roster."""
    return star.dim_party(Lake(spark, root).members())


def dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (tax id, name) supplier pairs with both parts present."""
    return star.dim_supplier(Lake(spark, root).expenses())


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null expense categories."""
    return star.dim_category(Lake(spark, root).expenses())


def fact_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Expense fact: every Silver row of all periods in Gold column order."""
    return Lake(spark, root).fact()


def fact_with_member(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with their member's name, party, state and legislature."""
    lake = Lake(spark, root)
    return star.fact_with_member(lake.fact(), lake.dim_member())


# --- Reports ---------------------------------------------------------------------

def _fact_report(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(Lake(spark, root).fact())

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def _member_report(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        lake = Lake(spark, root)
        return fn(lake.fact(), lake.dim_member())

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


kpis_overall = _fact_report(reports.kpis_overall)
kpis_approx = _fact_report(reports.kpis_approx)
grand_total = _fact_report(reports.grand_total)
spend_by_supplier = _fact_report(reports.spend_by_supplier)
supplier_ranking = _fact_report(reports.supplier_ranking)
spend_by_category = _fact_report(reports.spend_by_category)
category_ranking = _fact_report(reports.category_ranking)
monthly_trend = _fact_report(reports.monthly_trend)
monthly_totals = _fact_report(reports.monthly_totals)
spend_by_member_month = _fact_report(reports.spend_by_member_month)
refunds_by_member = _fact_report(reports.refunds_by_member)
disallowed_share_by_category = _fact_report(reports.disallowed_share_by_category)
net_quantiles_by_category = _fact_report(reports.net_quantiles_by_category)
supplier_name_variants = _fact_report(reports.supplier_name_variants)
top_suppliers_per_member = _fact_report(reports.top_suppliers_per_member)

spend_by_member = _member_report(reports.spend_by_member)
member_ranking = _member_report(reports.member_ranking)
spend_by_party = _member_report(reports.spend_by_party)
spend_by_state = _member_report(reports.spend_by_state)
spend_by_party_month = _member_report(reports.spend_by_party_month)
spend_by_state_category = _member_report(reports.spend_by_state_category)


# --- Audits ---------------------------------------------------------------------------

def latest_roster_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest roster snapshot summary: records, distinct ids, repeats, unusable ids."""
    return audit.latest_roster_snapshot(RawTables(spark, root).roster)


def latest_expense_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per period, the newest listed expense snapshot and its size and completeness."""
    raw = RawTables(spark, root)
    return audit.latest_expense_snapshots(raw.manifest, raw.expenses)


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Declared against present rows for every expense extraction task."""
    raw = RawTables(spark, root)
    return audit.snapshot_reconciliation(raw.manifest, raw.expenses)


def restart_pending_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose extraction must be redone because a task never finished."""
    raw = RawTables(spark, root)
    return audit.restart_pending_snapshots(raw.manifest, raw.expenses)


def raw_duplicate_surplus(spark: SparkSession, root: str) -> DataFrame:
    """Repeated records per period's newest snapshot."""
    return audit.raw_duplicate_surplus(Lake(spark, root).typed_expenses())


def cast_failure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per period and raw field, values present and values the casts reject."""
    raw = RawTables(spark, root)
    return audit.cast_failure_profile(newest_expense_rows(raw.expenses, raw.manifest))


def expense_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Key groups with a null part that collapse several distinct records."""
    return audit.expense_key_collisions(Lake(spark, root).typed_expenses())


def late_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per period, documents issued before the month they are claimed in."""
    return audit.late_documents(Lake(spark, root).expenses())


def members_without_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Roster members without any expense row."""
    lake = Lake(spark, root)
    return audit.members_without_expenses(lake.members(), lake.fact())


def unknown_member_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Expense totals of member ids missing from the roster."""
    lake = Lake(spark, root)
    return audit.unknown_member_expenses(lake.fact(), lake.members())


def period_member_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per period: roster members with expenses, unknown members, failed fetches."""
    lake = Lake(spark, root)
    return audit.period_member_coverage(lake.members(), lake.expenses(), lake.raw.manifest)


def roster_changes(spark: SparkSession, root: str) -> DataFrame:
    """Joins, departures and party or state changes between roster snapshots."""
    return changes.roster_changes(RawTables(spark, root).roster, DEFAULT_LOAD_TS)


def expense_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, removed or changed between successive snapshots of a period."""
    raw = RawTables(spark, root)
    return changes.expense_snapshot_changes(raw.expenses, raw.manifest, DEFAULT_LOAD_TS)


# --- Quality ------------------------------------------------------------------------------

def quality_report_members(spark: SparkSession, root: str) -> DataFrame:
    """The member rule suite over Silver members."""
    return quality.member_report(Lake(spark, root).members())


def quality_report_expenses(spark: SparkSession, root: str) -> DataFrame:
    """The expense rule suite per period over Silver expenses."""
    lake = Lake(spark, root)
    listed = expense_snapshot_list(lake.raw.manifest).select("ano_ref", "mes_ref").distinct()
    return quality.expense_report(lake.expenses(), quality.requested_periods(listed, None, spark))


def quarantine_expense_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store the Silver expense rows breaking a row-level error rule, with their reasons, apart from Silver."""
    from spendlake.session import run_folder

    return quality.write_quarantine(Lake(spark, root).expenses(), run_folder(spark, "quarantine"))


# --- Extraction from captured API responses ---------------------------------------------

def extract_expense_responses(spark: SparkSession, root: str) -> DataFrame:
    """Expense records of every request that did not fail, stamped with the member id."""
    return responses.extract_expense_responses(RawTables(spark, root).responses)


def extract_roster_responses(spark: SparkSession, root: str) -> DataFrame:
    """Roster records in source order; fails if a roster page failed every attempt."""
    return responses.extract_roster_responses(RawTables(spark, root).responses)


def failed_member_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Expense requests that failed after all retries, to fetch again."""
    return responses.failed_requests(RawTables(spark, root).responses, unanswered_only=True)


def page_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per requested page: attempts, statuses, success, retries and wait."""
    return responses.page_retry_outcomes(RawTables(spark, root).responses)


def request_pagination_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per request: pages read, records kept, short pages and outcome."""
    return responses.request_pagination_audit(RawTables(spark, root).responses)


def response_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields that the API sends against those expected: presence, nulls and JSON types."""
    return fields.response_field_profile(RawTables(spark, root).responses)


def resume_extraction_runs(spark: SparkSession, root: str) -> DataFrame:
    """Store what each extraction run fetched, and report how every roster member of it ended."""
    from spendlake.plans import runs
    from spendlake.session import run_folder

    attempts = RawTables(spark, root).runs
    runs.store_fetched_members(attempts, run_folder(spark, "runs"))
    return runs.run_member_states(attempts)


# --- Bronze --------------------------------------------------------------------------------

def bronze_json_array_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write every expense snapshot as a Bronze JSON array and read the files back."""
    from spendlake.schemas import EXPENSE_RAW_FIELDS
    from spendlake.session import run_folder
    from spendlake.sources import bronze

    target = run_folder(spark, "bronze-arrays")
    bronze.write_json_array_snapshots(RawTables(spark, root).expenses, target, EXPENSE_RAW_FIELDS, compression="gzip")
    return bronze.read_json_array_snapshots(spark, target, EXPENSE_RAW_FIELDS)


# --- Catalog --------------------------------------------------------------------------------

GOLD_DATABASE = "spendlake_gold"
STAGING_DATABASE = "spendlake_staging"


def stored_silver(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Build Silver once into a run folder and read it back (members, expenses).

    Catalog loads read the stored Parquet, so the raw snapshots are typed and
    deduplicated once, not once per table written.
    """
    from spendlake.session import run_folder
    from spendlake.sources import lake as store

    folder = run_folder(spark, "silver")
    lake = Lake(spark, root)
    store.write_silver_members(lake.members(), f"{folder}/deputados")
    store.write_silver_expenses(lake.expenses(), f"{folder}/despesas")
    members = spark.read.parquet(f"{folder}/deputados")
    expenses = spark.read.parquet(f"{folder}/despesas")
    from spendlake.schemas import SILVER_EXPENSE_COLUMNS

    return members, expenses.select(*SILVER_EXPENSE_COLUMNS)


def staging_load(spark: SparkSession, root: str) -> DataFrame:
    """Load Silver members and expenses into the staging tables, replacing their rows."""
    from spendlake.sources import catalog

    members, expenses = stored_silver(spark, root)
    return catalog.load_staging(members, expenses, STAGING_DATABASE, by_period=True)


def gold_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Materialise the five Gold tables from Silver, replacing their contents."""
    from spendlake.sources import catalog

    members, expenses = stored_silver(spark, root)
    return catalog.build_gold(members, expenses, GOLD_DATABASE, by_period=True)


def gold_views_publish(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild Gold from the raw tables and publish the seven views over it."""
    from spendlake.sources import catalog

    gold_star_build(spark, root)
    return catalog.publish_views(spark, GOLD_DATABASE)


# --- Members and suppliers -------------------------------------------------------------

def first_members(roster_raw: DataFrame, load_ts: datetime, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned roster members in roster order (0 means all)."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from spendlake.operators.dedup import keep_first
    from spendlake.operators.sequence import number_rows

    typed = silver.typed_member_records(roster_raw, load_ts)
    kept = keep_first(typed, ["id_deputado"]).where(F.col("id_deputado").isNotNull())
    kept = kept.select("arrival", "id_deputado", "nome_deputado")
    if n and n > 0:
        top = kept.orderBy("arrival").limit(n)
        numbered = top.withColumn("position", F.row_number().over(Window.orderBy("arrival")))
    else:
        numbered = number_rows(kept, "arrival")
    return numbered.select(F.col("position").cast("int").alias("position"), "id_deputado", "nome_deputado")


def first_n_members(spark: SparkSession, root: str) -> DataFrame:
    """The first five cleaned roster members: the list an extraction run fans out over."""
    return first_members(RawTables(spark, root).roster, DEFAULT_LOAD_TS, 5)


def supplier_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Tax ids linked through shared supplier names, grouped into connected components."""
    from spendlake.operators.graph import supplier_identity_groups as groups

    return groups(Lake(spark, root).fact())


# Reference SQL (DuckDB dialect) for ``first_n_members``, over the tables of ``plans.silver``.
FIRST_N_MEMBERS_SQL = """SELECT CAST(row_number() OVER (ORDER BY arrival) AS INTEGER) AS position,
  id_deputado, nome_deputado
FROM (SELECT * FROM typed_member_records
      QUALIFY row_number() OVER (PARTITION BY id_deputado ORDER BY arrival) = 1)
WHERE id_deputado IS NOT NULL
ORDER BY arrival LIMIT 5"""


# --- End-to-end refresh ------------------------------------------------------------------

REFRESH_DATABASE = "spendlake_refresh"


def refresh_config(spark: SparkSession, lake_root: str | None = None) -> "Refresh":
    from spendlake.plans.refresh import Refresh
    from spendlake.session import run_folder

    return Refresh(
        lake_root=lake_root or run_folder(spark, "refresh"),
        database=REFRESH_DATABASE,
        staging_database=f"{REFRESH_DATABASE}_staging",
        load_ts=DEFAULT_LOAD_TS,
    )


def period_refresh_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every manifest period end to end in a fresh lake and report each period."""
    from spendlake.plans.refresh import refresh_periods

    raw = RawTables(spark, root)
    return refresh_periods(spark, refresh_config(spark), raw.roster, raw.expenses, raw.manifest)


def refresh_captured_runs(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a fresh lake from every captured extraction run and report what became of each."""
    from spendlake.plans.captured import refresh_from_runs
    from spendlake.session import run_folder

    attempts = RawTables(spark, root).runs
    return refresh_from_runs(attempts, run_folder(spark, "captured"), "spendlake_runs", "spendlake_runs_staging", DEFAULT_LOAD_TS)


# --- Streams ------------------------------------------------------------------------------

def _drain_upsert(spark: SparkSession, root: str):
    from spendlake.session import run_folder
    from spendlake.streaming.upsert import ExpenseUpsert, run_upsert, stream_table

    raw = RawTables(spark, root)
    folder = run_folder(spark, "stream-upsert")
    state = ExpenseUpsert(f"{folder}/state", DEFAULT_LOAD_TS)
    expenses = stream_table(spark, root, "expense_raw", raw.expenses.schema)
    manifest = stream_table(spark, root, "snapshot_manifest", raw.manifest.schema)
    run_upsert(expenses, manifest, state, f"{folder}/checkpoint").awaitTermination()
    return state


def stream_expense_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Silver expenses kept current from streams of expense records and manifest rows."""
    from spendlake.schemas import SILVER_EXPENSE_COLUMNS

    return _drain_upsert(spark, root).silver(spark).select(*SILVER_EXPENSE_COLUMNS)


def stream_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """The monthly trend kept current while expense snapshots stream in."""
    return _drain_upsert(spark, root).monthly_trend(spark)


def stream_response_extract(spark: SparkSession, root: str) -> DataFrame:
    """Expense records emitted per request once it ends, from a stream of API attempts."""
    from spendlake.session import run_folder
    from spendlake.sources.responses import EXPENSE_RECORD_COLUMNS
    from spendlake.streaming.responses import ResponseExtraction, run_extraction
    from spendlake.streaming.upsert import stream_table

    folder = run_folder(spark, "stream-responses")
    state = ResponseExtraction(f"{folder}/state")
    attempts = stream_table(spark, root, "api_responses", RawTables(spark, root).responses.schema)
    run_extraction(attempts, state, f"{folder}/checkpoint").awaitTermination()
    return state.records(spark).select(*EXPENSE_RECORD_COLUMNS)


def publish_layers(spark: SparkSession, root: str) -> DataFrame:
    """Build Bronze and Silver from the raw tables and copy both layers to an object-store folder."""
    from spendlake.schemas import EXPENSE_RAW_FIELDS
    from spendlake.session import run_folder
    from spendlake.sources import bronze, lake
    from spendlake.sources.publish import publish_layers as publish

    raw = RawTables(spark, root)
    folder = run_folder(spark, "publish")
    bronze.write_json_array_snapshots(raw.expenses, f"{folder}/bronze/despesas", EXPENSE_RAW_FIELDS, compression="gzip")
    bronze.write_records(raw.roster, f"{folder}/bronze/deputados", ["dt_carga"])
    lake_ = Lake(spark, root)
    lake.write_silver_members(lake_.members(), f"{folder}/silver/deputados")
    lake.write_silver_expenses(lake_.expenses(), f"{folder}/silver/despesas")
    layers = {"bronze": f"{folder}/bronze", "silver": f"{folder}/silver"}
    return publish(spark, layers, f"{folder}/object-store")


# --- Further reports -----------------------------------------------------------------------

supplier_concentration = _fact_report(reports.supplier_concentration)
spend_by_member_category = _member_report(reports.spend_by_member_category)
dashboard_cube = _member_report(dashboard.dashboard_cube)
member_spend_outliers = _member_report(dashboard.member_spend_outliers)


def duplicate_document_claims(spark: SparkSession, root: str) -> DataFrame:
    """Supplier documents claimed by several members or in several periods."""
    return audit.duplicate_document_claims(Lake(spark, root).fact())


def document_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Claim delays per category: rows and net by months between document and claimed month."""
    return audit.document_delay_profile(Lake(spark, root).fact())


def spend_by_party_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Spend per party that each member held in the month of the expense."""
    from spendlake.operators import party_history

    lake = Lake(spark, root)
    return party_history.spend_by_party_at_time(lake.fact(), lake.raw.roster, DEFAULT_LOAD_TS)


def supplier_near_names(spark: SparkSession, root: str) -> DataFrame:
    """Supplier names at most two edits apart, also across tax ids."""
    from spendlake.operators.near_names import supplier_near_names as near

    return near(Lake(spark, root).fact())


def snapshot_amount_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Amounts of each category compared between successive snapshots of a period."""
    from spendlake.operators.amount_shifts import snapshot_amount_shifts as shifts

    raw = RawTables(spark, root)
    return shifts(raw.expenses, raw.manifest, DEFAULT_LOAD_TS)


def member_spending_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a member's level of spending changed lastingly."""
    from spendlake.operators.spending_breaks import member_spending_breaks as breaks

    return breaks(Lake(spark, root).fact())
