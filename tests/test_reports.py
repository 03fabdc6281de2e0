"""Silver, Gold and report jobs agree with their reference SQL on the sample tables."""

import pytest

from spendlake import jobs
from spendlake.operators import dashboard, reports, star
from spendlake.plans import silver
from spendlake.plans.silver import with_silver_sql

from .compare import assert_matches_sql

CASES = [
    (jobs.typed_member_records, silver.TYPED_MEMBER_RECORDS_SQL, False),
    (jobs.silver_members, silver.SILVER_MEMBERS_SQL, False),
    (jobs.typed_expense_records, silver.TYPED_EXPENSE_RECORDS_SQL, False),
    (jobs.silver_expenses, silver.SILVER_EXPENSES_SQL, False),
    (jobs.dim_member, with_silver_sql(star.DIM_MEMBER_SQL), False),
    (jobs.dim_party, with_silver_sql(star.DIM_PARTY_SQL), False),
    (jobs.dim_supplier, with_silver_sql(star.DIM_SUPPLIER_SQL), False),
    (jobs.dim_category, with_silver_sql(star.DIM_CATEGORY_SQL), False),
    (jobs.fact_expenses, with_silver_sql(star.FACT_EXPENSES_SQL), False),
    (jobs.fact_with_member, with_silver_sql(star.FACT_WITH_MEMBER_SQL), False),
    (jobs.kpis_overall, with_silver_sql(reports.KPIS_OVERALL_SQL), False),
    (jobs.grand_total, with_silver_sql(reports.GRAND_TOTAL_SQL), False),
    (jobs.spend_by_member, with_silver_sql(reports.SPEND_BY_MEMBER_SQL), False),
    (jobs.member_ranking, with_silver_sql(reports.MEMBER_RANKING_SQL), True),
    (jobs.spend_by_party, with_silver_sql(reports.SPEND_BY_PARTY_SQL), False),
    (jobs.spend_by_state, with_silver_sql(reports.SPEND_BY_STATE_SQL), False),
    (jobs.spend_by_party_month, with_silver_sql(reports.SPEND_BY_PARTY_MONTH_SQL), False),
    (jobs.spend_by_state_category, with_silver_sql(reports.SPEND_BY_STATE_CATEGORY_SQL), False),
    (jobs.spend_by_supplier, with_silver_sql(reports.SPEND_BY_SUPPLIER_SQL), False),
    (jobs.supplier_ranking, with_silver_sql(reports.SUPPLIER_RANKING_SQL), True),
    (jobs.spend_by_category, with_silver_sql(reports.SPEND_BY_CATEGORY_SQL), False),
    (jobs.category_ranking, with_silver_sql(reports.CATEGORY_RANKING_SQL), True),
    (jobs.monthly_trend, with_silver_sql(reports.MONTHLY_TREND_SQL), False),
    (jobs.monthly_totals, with_silver_sql(reports.MONTHLY_TOTALS_SQL), True),
    (jobs.spend_by_member_month, with_silver_sql(reports.SPEND_BY_MEMBER_MONTH_SQL), False),
    (jobs.refunds_by_member, with_silver_sql(reports.REFUNDS_BY_MEMBER_SQL), False),
    (jobs.disallowed_share_by_category, with_silver_sql(reports.DISALLOWED_SHARE_BY_CATEGORY_SQL), False),
    (jobs.supplier_name_variants, with_silver_sql(reports.SUPPLIER_NAME_VARIANTS_SQL), False),
    (jobs.top_suppliers_per_member, with_silver_sql(reports.TOP_SUPPLIERS_PER_MEMBER_SQL), False),
    (jobs.supplier_concentration, with_silver_sql(reports.SUPPLIER_CONCENTRATION_SQL), False),
    (jobs.spend_by_member_category, with_silver_sql(reports.SPEND_BY_MEMBER_CATEGORY_SQL), False),
    (jobs.dashboard_cube, with_silver_sql(dashboard.DASHBOARD_CUBE_SQL), False),
    (jobs.member_spend_outliers, with_silver_sql(dashboard.MEMBER_SPEND_OUTLIERS_SQL), False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, raw_root, job, sql, ordered):
    assert_matches_sql(job(spark, raw_root), duck, sql, ordered)


def test_report_totals_add_up(spark, raw_root):
    kpis = jobs.kpis_overall(spark, raw_root).first()
    for job in (jobs.spend_by_member, jobs.spend_by_party, jobs.spend_by_state, jobs.monthly_trend):
        rows = job(spark, raw_root).collect()
        assert sum(r["quantidade_despesas"] for r in rows) == kpis["quantidade_despesas"]
        assert sum(r["total_valor_liquido"] or 0 for r in rows) == kpis["total_valor_liquido"]
