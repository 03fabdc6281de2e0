"""Refreshes stopped while a snapshot was still being extracted, or inside a write."""

import pytest
from pyspark.sql import functions as F

from spendlake import jobs
from spendlake.plans import refresh
from spendlake.schemas import PERIOD

from .compare import assert_same_rows

PERIODS = [(2023, 9), (2023, 10)]
LATE = (2023, 9)


def _cfg(scratch, database):
    return refresh.Refresh(
        lake_root=f"{scratch}/{database}", database=database, staging_database=f"{database}_staging",
        load_ts=jobs.DEFAULT_LOAD_TS, periods=PERIODS,
    )


def _tables(spark, cfg):
    silver = spark.read.parquet(cfg.path("silver", "despesas"))
    return [silver, spark.table(f"{cfg.database}.fato_despesas"), spark.table(f"{cfg.database}_staging.despesas")]


def _bronze_files(spark, cfg, period):
    rows = spark.read.json(cfg.path("bronze", "despesas")).where(refresh.period_filter([period]))
    return {r[0] for r in rows.select(F.input_file_name()).distinct().collect()}


@pytest.fixture(scope="module")
def finished(spark, raw_root):
    """Roster, expense rows and a manifest on which every task has finished."""
    raw = jobs.RawTables(spark, raw_root)
    return raw.roster, raw.expenses, raw.manifest.withColumn("finished_at", F.coalesce("finished_at", "started_at"))


@pytest.fixture(scope="module")
def straight(spark, finished, tmp_path_factory):
    cfg = _cfg(tmp_path_factory.mktemp("straight"), "t_restart_straight")
    report = refresh.refresh_periods(spark, cfg, *finished).collect()
    return report, [t.collect() for t in _tables(spark, cfg)]


@pytest.mark.parametrize("stop_after", ["bronze", "silver", "gold"])
def test_unfinished_snapshot_is_extracted_again(spark, finished, straight, scratch, stop_after):
    roster, expenses, manifest = finished
    # Made up for the test: at the stop, one period's tasks are open and half of its rows are missing.
    late = refresh.period_filter([LATE])
    half = expenses.where(~late | (F.col("arrival") % 2 == 0))
    still_open = manifest.withColumn("finished_at", F.when(~F.coalesce(late, F.lit(False)), F.col("finished_at")))
    cfg = _cfg(scratch, f"t_restart_{stop_after}")
    done = refresh.STAGES[: refresh.STAGES.index(stop_after) + 1]
    refresh.refresh_periods(spark, cfg, roster, half, still_open, stages=done)
    other = _bronze_files(spark, cfg, PERIODS[1])
    report = refresh.refresh_periods(spark, cfg, *finished).collect()
    assert_same_rows(report, straight[0])
    for table, expected in zip(_tables(spark, cfg), straight[1]):
        assert_same_rows(table.collect(), expected)
    assert _bronze_files(spark, cfg, PERIODS[1]) == other
    assert_same_rows(refresh.refresh_periods(spark, cfg, *finished).collect(), report)


def test_finished_stages_stay_where_a_snapshot_copied_again_is_the_same(spark, finished, straight, scratch, monkeypatch):
    roster, expenses, manifest = finished
    cfg = _cfg(scratch, "t_restart_same")
    still_open = manifest.withColumn("finished_at", F.lit(None).cast("timestamp"))
    refresh.refresh_periods(spark, cfg, roster, expenses, still_open, stages=refresh.STAGES[:2])
    before = [_bronze_files(spark, cfg, p) for p in PERIODS]
    monkeypatch.setattr(refresh, "run_silver", lambda *_: pytest.fail("a finished stage was done again"))
    assert_same_rows(refresh.refresh_periods(spark, cfg, *finished).collect(), straight[0])
    assert all(not old & _bronze_files(spark, cfg, p) for old, p in zip(before, PERIODS))
    for table, expected in zip(_tables(spark, cfg), straight[1]):
        assert_same_rows(table.collect(), expected)


def test_stop_inside_the_silver_write(spark, finished, straight, scratch, monkeypatch):
    cfg = _cfg(scratch, "t_restart_write")
    write = refresh.lake.write_silver_expenses

    def write_one_period_and_stop(rows, path):
        write(rows.where(refresh.period_filter(PERIODS[:1], *PERIOD)), path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(refresh.lake, "write_silver_expenses", write_one_period_and_stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_periods(spark, cfg, *finished)
    assert_same_rows(refresh.refresh_periods(spark, cfg, *finished).collect(), straight[0])
    for table, expected in zip(_tables(spark, cfg), straight[1]):
        assert_same_rows(table.collect(), expected)


def test_only_open_tasks_of_the_newest_snapshot_count(spark):
    rows = [
        ("despesas", 2024, 1, "2024-02-01", None), ("despesas", 2024, 1, "2024-03-01", "2024-03-01"),
        ("despesas", 2024, 2, "2024-03-01", "2024-03-01"), ("despesas", 2024, 2, "2024-03-01", None),
        ("despesas", None, 2, "2024-03-01", None), ("deputados", None, None, "2024-03-01", None),
    ]
    manifest = spark.createDataFrame(rows, "entity string, ano_ref int, mes_ref int, dt_carga string, finished_at string")
    assert [tuple(r) for r in refresh.unfinished_periods(manifest).collect()] == [(2024, 2)]
