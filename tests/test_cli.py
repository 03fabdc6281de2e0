"""The command line runs named jobs and refreshes."""

from spendlake.__main__ import main

from .conftest import data_dir


def test_job_writes_rows(spark, scratch):
    assert main(["job", "kpis_overall", "--raw", data_dir("sf0.001"), "--output", f"{scratch}/kpis"]) == 0
    assert spark.read.parquet(f"{scratch}/kpis").count() == 1


def test_unknown_job(spark):
    assert main(["job", "no_such_job", "--raw", data_dir("sf0.001")]) == 2


def test_refresh_reports_and_signals_failed_periods(spark, scratch):
    code = main([
        "refresh", "--raw", data_dir("sf0.001"), "--lake", f"{scratch}/lake", "--database", "cli_gold",
        "--period", "2023-01", "--period", "2099-01", "--load-ts", "2027-01-01T00:00:00",
    ])
    assert code == 1  # 2099-01 has no snapshot
    assert spark.table("cli_gold.vw_kpis_gerais").count() == 1
