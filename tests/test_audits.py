"""Audit, change and quality jobs agree with their reference SQL on the sample tables."""

import pytest

from spendlake import jobs
from spendlake.operators import audit, changes, quality
from spendlake.plans.silver import with_silver_sql

from .compare import assert_matches_sql

CASES = [
    (jobs.latest_roster_snapshot, audit.LATEST_ROSTER_SNAPSHOT_SQL),
    (jobs.latest_expense_snapshots, audit.LATEST_EXPENSE_SNAPSHOTS_SQL),
    (jobs.snapshot_reconciliation, audit.SNAPSHOT_RECONCILIATION_SQL),
    (jobs.restart_pending_snapshots, audit.RESTART_PENDING_SNAPSHOTS_SQL),
    (jobs.raw_duplicate_surplus, with_silver_sql(audit.RAW_DUPLICATE_SURPLUS_SQL)),
    (jobs.cast_failure_profile, with_silver_sql(audit.CAST_FAILURE_PROFILE_SQL)),
    (jobs.expense_key_collisions, with_silver_sql(audit.EXPENSE_KEY_COLLISIONS_SQL)),
    (jobs.late_documents, with_silver_sql(audit.LATE_DOCUMENTS_SQL)),
    (jobs.members_without_expenses, with_silver_sql(audit.MEMBERS_WITHOUT_EXPENSES_SQL)),
    (jobs.unknown_member_expenses, with_silver_sql(audit.UNKNOWN_MEMBER_EXPENSES_SQL)),
    (jobs.period_member_coverage, with_silver_sql(audit.PERIOD_MEMBER_COVERAGE_SQL)),
    (jobs.roster_changes, changes.ROSTER_CHANGES_SQL),
    (jobs.expense_snapshot_changes, changes.EXPENSE_SNAPSHOT_CHANGES_SQL),
    (jobs.quality_report_members, with_silver_sql(quality.QUALITY_REPORT_MEMBERS_SQL)),
    (jobs.quality_report_expenses, with_silver_sql(quality.QUALITY_REPORT_EXPENSES_SQL)),
    (jobs.quarantine_expense_rows, with_silver_sql(quality.QUARANTINE_EXPENSE_ROWS_SQL)),
    (jobs.duplicate_document_claims, with_silver_sql(audit.DUPLICATE_DOCUMENT_CLAIMS_SQL)),
    (jobs.document_delay_profile, with_silver_sql(audit.DOCUMENT_DELAY_PROFILE_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, raw_root, job, sql):
    assert_matches_sql(job(spark, raw_root), duck, sql)
