"""Plan properties: pruning and pushdown reach the scans, no Python runs after ingestion,
deduplication is stable under repartitioning and idempotent."""

import pytest

from spendlake import jobs
from spendlake.plans import silver
from spendlake.sources import lake

from .compare import assert_same_rows

REPORTS = [
    jobs.spend_by_member, jobs.kpis_overall, jobs.monthly_trend, jobs.top_suppliers_per_member,
    jobs.quality_report_expenses, jobs.expense_snapshot_changes, jobs.extract_expense_responses,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_and_no_cartesian_in_plans(spark, raw_root, job):
    plan = _plan(job(spark, raw_root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, raw_root):
    plan = _plan(jobs.kpis_overall(spark, raw_root))
    # Reporting never reads free-text columns it does not use.
    assert "urlDocumento" not in plan and "numRessarcimento" not in plan


def test_period_filter_prunes_silver_partitions(spark, raw_root, scratch):
    root = f"{scratch}/silver"
    lake.write_silver_expenses(jobs.Lake(spark, raw_root).expenses(), root)
    df = lake.read_silver_expenses(spark, root, [(2024, 3)])
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "ano_referencia" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert {(r[0], r[1]) for r in df.select("ano_referencia", "mes_referencia").distinct().collect()} == {(2024, 3)}


def test_dedup_is_stable_under_repartitioning_and_idempotent(spark, raw_root):
    raw = jobs.RawTables(spark, raw_root)
    base = silver.silver_expenses(raw.expenses, raw.manifest, jobs.DEFAULT_LOAD_TS).collect()
    shuffled = silver.silver_expenses(raw.expenses.repartition(13), raw.manifest, jobs.DEFAULT_LOAD_TS).collect()
    assert_same_rows(shuffled, base)
    typed = silver.typed_expense_records(raw.expenses, raw.manifest, jobs.DEFAULT_LOAD_TS)
    once = silver.dedup_expenses(typed)
    twice = silver.dedup_expenses(once.withColumn("arrival", once["cod_lote"] * 0))
    assert_same_rows(twice.collect(), once.collect())
