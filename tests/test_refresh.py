"""End-to-end refresh: gate before Silver, failed periods untouched, reruns and resumes."""

from collections import defaultdict

import pytest

from spendlake import jobs
from spendlake.plans import refresh
from spendlake.plans.silver import with_silver_sql
from spendlake.schemas import FACT_COLUMNS, PERIOD
from spendlake.sources.snapshots import period_filter

from .compare import assert_matches_sql, assert_same_rows


def _cfg(spark, scratch, db, periods=None):
    return refresh.Refresh(
        lake_root=f"{scratch}/lake", database=db, staging_database=f"{db}_staging",
        load_ts=jobs.DEFAULT_LOAD_TS, periods=periods,
    )


def test_refresh_report_and_tables(spark, duck, raw_root, scratch):
    raw = jobs.RawTables(spark, raw_root)
    cfg = _cfg(spark, scratch, "t_refresh")
    report = refresh.refresh_periods(spark, cfg, raw.roster, raw.expenses, raw.manifest)
    assert_matches_sql(report, duck, with_silver_sql(refresh.PERIOD_REFRESH_REPORT_SQL))
    loaded = {(r[0], r[1]) for r in report.where("loaded").select(*PERIOD).collect()}
    stored = {(r[0], r[1]) for r in spark.table("t_refresh.fato_despesas").select(*PERIOD).distinct().collect()}
    assert stored == loaded
    expected = jobs.Lake(spark, raw_root).fact().where(period_filter(loaded, *PERIOD))
    stored_fact = spark.table("t_refresh.fato_despesas").select(*FACT_COLUMNS)
    assert_same_rows(stored_fact.collect(), expected.collect())
    assert spark.table("t_refresh_staging.despesas").count() == len(expected.collect())
    assert spark.table("t_refresh.vw_kpis_gerais").first()["quantidade_despesas"] == len(expected.collect())


def test_stored_periods_are_loaded_as_they_lie(spark, raw_root, scratch, monkeypatch):
    raw = jobs.RawTables(spark, raw_root)
    cfg = _cfg(spark, scratch, "t_refresh_lie", [(2023, 9), (2023, 10)])
    again = lambda *_: pytest.fail("stored rows were shuffled by period once more")
    monkeypatch.setattr(refresh.catalog, "clustered", again)
    refresh.refresh_periods(spark, cfg, raw.roster, raw.expenses, raw.manifest)
    silver = spark.read.parquet(cfg.path("silver", "despesas"))
    assert silver.count() == spark.table("t_refresh_lie.fato_despesas").count() == spark.table("t_refresh_lie_staging.despesas").count() > 0
    bronze = spark.read.json(cfg.path("bronze", "despesas"))
    assert all(f.endswith(".json.gz") for f in bronze.inputFiles())


def test_adopted_periods_are_loaded_as_they_lie(spark, raw_root, scratch, monkeypatch):
    lake = jobs.Lake(spark, raw_root)
    cfg = _cfg(spark, scratch, "t_refresh_adopt")
    monkeypatch.setattr(refresh.catalog, "clustered", lambda *_: pytest.fail("stored rows were shuffled by period once more"))
    refresh.adopt_silver(spark, cfg, lake.members(), lake.expenses())
    assert_same_rows(spark.table("t_refresh_adopt.fato_despesas").select(*FACT_COLUMNS).collect(), lake.fact().collect())


def test_failed_period_leaves_silver_alone_and_rerun_is_idempotent(spark, raw_root, scratch):
    raw = jobs.RawTables(spark, raw_root)
    bad = (2023, 8)  # its newest snapshot carries a null category
    good = (2023, 9)
    cfg = _cfg(spark, scratch, "t_refresh_bad", [bad, good])
    first = {(r[0], r[1]): r for r in refresh.refresh_periods(spark, cfg, raw.roster, raw.expenses, raw.manifest).collect()}
    assert first[bad]["loaded"] is False and first[good]["loaded"] is True
    silver = spark.read.parquet(cfg.path("silver", "despesas"))
    assert {(r[0], r[1]) for r in silver.select(*PERIOD).distinct().collect()} == {good}
    before = silver.collect()
    again = refresh.Refresh(**{**cfg.__dict__, "periods": [good]})
    refresh.refresh_periods(spark, again, raw.roster, raw.expenses, raw.manifest)
    assert_same_rows(spark.read.parquet(cfg.path("silver", "despesas")).collect(), before)


@pytest.mark.parametrize("stop_after", ["bronze", "silver", "staging", "gold"])
def test_resume_after_a_stop_matches_uninterrupted_run(spark, raw_root, scratch, stop_after):
    raw = jobs.RawTables(spark, raw_root)
    periods = [(2023, 8), (2024, 2), (2025, 1), (2026, 11)]
    straight = _cfg(spark, f"{scratch}/a", f"t_straight_{stop_after}", periods)
    expected = refresh.refresh_periods(spark, straight, raw.roster, raw.expenses, raw.manifest).collect()
    resumed = _cfg(spark, f"{scratch}/b", f"t_resumed_{stop_after}", periods)
    done = refresh.STAGES[: refresh.STAGES.index(stop_after) + 1]
    refresh.refresh_periods(spark, resumed, raw.roster, raw.expenses, raw.manifest, stages=done)
    got = refresh.refresh_periods(spark, resumed, raw.roster, raw.expenses, raw.manifest).collect()
    assert_same_rows(got, expected)
    assert_same_rows(
        spark.table(f"t_resumed_{stop_after}.fato_despesas").collect(),
        spark.table(f"t_straight_{stop_after}.fato_despesas").collect(),
    )


def _files_by_period(spark, table):
    from pyspark.sql import functions as F

    files = defaultdict(set)
    for year, month, file in spark.table(table).select(*PERIOD, F.input_file_name()).distinct().collect():
        files[year, month].add(file)
    return files


def test_refreshing_one_period_rewrites_only_its_files(spark, raw_root, scratch):
    raw = jobs.RawTables(spark, raw_root)
    cfg = _cfg(spark, scratch, "t_one_period", [(2023, 9), (2023, 10), (2023, 11)])
    tables = ["t_one_period.fato_despesas", "t_one_period_staging.despesas"]
    refresh.refresh_periods(spark, cfg, raw.roster, raw.expenses, raw.manifest)
    before = {t: _files_by_period(spark, t) for t in tables}
    rows = {t: spark.table(t).collect() for t in tables}
    again = refresh.Refresh(**{**cfg.__dict__, "periods": [(2023, 9)]})
    refresh.refresh_periods(spark, again, raw.roster, raw.expenses, raw.manifest)
    for t in tables:
        after = _files_by_period(spark, t)
        assert after.keys() == before[t].keys()
        assert len(after) > 1
        assert {p for p in after if after[p] != before[t][p]} == {(2023, 9)}
        assert_same_rows(spark.table(t).collect(), rows[t])


def test_failed_member_rule_stops_the_load_and_is_named(spark, raw_root, scratch):
    from pyspark.sql import functions as F

    raw = jobs.RawTables(spark, raw_root)
    cfg = _cfg(spark, scratch, "t_member_gate", [(2023, 9)])
    nameless = raw.roster.withColumn("nome", F.lit(None).cast("string"))
    report = refresh.refresh_periods(spark, cfg, nameless, raw.expenses, raw.manifest).first()
    assert report["loaded"] is False and report["failed_rules"] == ["not_null"]
    assert not spark.catalog.tableExists("t_member_gate.fato_despesas")
    with pytest.raises(refresh.MemberGateError, match="not_null column nome_deputado"):
        refresh.enforce_member_gate(spark, cfg)


def test_broken_rows_are_stored_apart_from_silver(spark, raw_root, scratch):
    raw = jobs.RawTables(spark, raw_root)
    cfg = _cfg(spark, scratch, "t_quarantine", [(2023, 8)])  # its newest snapshot carries a null category
    refresh.refresh_periods(spark, cfg, raw.roster, raw.expenses, raw.manifest, stages=["bronze", "silver"])
    stored = spark.read.parquet(cfg.path("quarantine", "despesas"))
    assert stored.where("array_contains(reasons, 'null_tipo_despesa')").count() > 0
