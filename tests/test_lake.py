"""Silver period overwrite: only the written periods change; an empty period is emptied."""

from spendlake import jobs
from spendlake.sources import lake
from spendlake.sources.snapshots import period_filter


def test_period_overwrite_leaves_other_periods(spark, raw_root, scratch):
    silver = jobs.Lake(spark, raw_root).expenses()
    march, april = (2024, 3), (2024, 4)
    root = f"{scratch}/silver"
    lake.write_silver_expenses(silver.where(period_filter([march, april], "ano_referencia", "mes_referencia")), root)
    april_files = sorted(spark.read.parquet(lake.partition_path(root, *april)).inputFiles())
    april_rows = spark.read.parquet(root).where("ano_referencia = 2024 AND mes_referencia = 4").count()
    # March is rewritten from a newest snapshot that holds no rows.
    empty = silver.where("false")
    assert lake.periods_without_rows(empty, [march]) == [march]
    lake.write_silver_expenses(empty, root, empty_periods=[march])
    stored = spark.read.parquet(root)
    assert stored.where("ano_referencia = 2024 AND mes_referencia = 3").count() == 0
    assert stored.where("ano_referencia = 2024 AND mes_referencia = 4").count() == april_rows > 0
    assert sorted(spark.read.parquet(lake.partition_path(root, *april)).inputFiles()) == april_files
    # Rewriting March with rows brings them back without touching April.
    lake.write_silver_expenses(silver.where(period_filter([march], "ano_referencia", "mes_referencia")), root)
    assert spark.read.parquet(root).where("ano_referencia = 2024 AND mes_referencia = 3").count() > 0
    assert sorted(spark.read.parquet(lake.partition_path(root, *april)).inputFiles()) == april_files


def test_silver_members_replace(spark, raw_root, scratch):
    members = jobs.Lake(spark, raw_root).members()
    path = f"{scratch}/members"
    lake.write_silver_members(members.limit(3), path)
    lake.write_silver_members(members, path)
    assert spark.read.parquet(path).count() == members.count()
