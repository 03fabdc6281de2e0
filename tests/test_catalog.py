"""Staging, Gold tables and views in the catalog: modes, replacement and contents."""

import pytest

from spendlake import jobs
from spendlake.operators import reports
from spendlake.plans.silver import with_silver_sql
from spendlake.sources import catalog

from .compare import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def lake(spark, raw_root):
    return jobs.Lake(spark, raw_root)


def test_staging_modes(spark, duck, lake):
    db = "test_staging_modes"
    first = catalog.load_staging(lake.members(), lake.expenses(), db)
    assert_matches_sql(first, duck, with_silver_sql(catalog.STAGING_LOAD_SQL))
    again = {r["table_name"]: r["rows"] for r in catalog.load_staging(lake.members(), lake.expenses(), db).collect()}
    appended = {
        r["table_name"]: r["rows"]
        for r in catalog.load_staging(lake.members(), lake.expenses(), db, mode=catalog.APPEND).collect()
    }
    assert appended == {k: 2 * v for k, v in again.items()}
    with pytest.raises(catalog.TargetNotEmptyError):
        catalog.load_staging(lake.members(), lake.expenses(), db, mode=catalog.EMPTY_ONLY)


def test_gold_rebuild_replaces_and_views_follow(spark, duck, lake):
    db = "test_gold"
    for _ in range(2):
        counts = catalog.build_gold(lake.members(), lake.expenses(), db)
    assert_matches_sql(counts, duck, with_silver_sql(catalog.GOLD_STAR_BUILD_SQL))
    views = catalog.publish_views(spark, db)
    assert_matches_sql(views, duck, with_silver_sql(catalog.GOLD_VIEWS_PUBLISH_SQL))
    assert_matches_sql(
        spark.table(f"{db}.vw_ranking_deputados"), duck, with_silver_sql(reports.SPEND_BY_MEMBER_SQL)
    )
    assert_matches_sql(spark.table(f"{db}.vw_kpis_gerais"), duck, with_silver_sql(reports.KPIS_OVERALL_SQL))
    assert_matches_sql(spark.table(f"{db}.vw_evolucao_mensal"), duck, with_silver_sql(reports.MONTHLY_TREND_SQL))
    # Views are not materialised: rebuilding Gold from fewer periods changes what they return.
    catalog.build_gold(lake.members(), lake.expenses().where("ano_referencia = 2023"), db)
    kpis = spark.table(f"{db}.vw_kpis_gerais").first()
    assert kpis["quantidade_despesas"] == lake.expenses().where("ano_referencia = 2023").count()
    fact_parts = spark.sql(f"SHOW PARTITIONS {db}.fato_despesas").count()
    assert fact_parts == 12
    assert_same_rows(
        spark.table(f"{db}.dim_partido").collect(),
        [tuple(r) for r in lake.members().select("sigla_partido").where("sigla_partido is not null").distinct().collect()],
    )


def test_gold_builds_over_files_left_by_an_earlier_session(spark, lake):
    import os

    db = "test_leftovers"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").replace("file:", "")
    stale = os.path.join(warehouse, f"{db}.db", "dim_deputado")
    os.makedirs(stale, exist_ok=True)
    with open(os.path.join(stale, "part-0.parquet"), "w") as f:
        f.write("left by an earlier session")
    counts = {r["table_name"]: r["rows"] for r in catalog.build_gold(lake.members(), lake.expenses(), db).collect()}
    assert counts["dim_deputado"] == lake.members().count()
    assert os.path.exists(os.path.join(stale, "part-0.parquet"))


def test_repeated_builds_keep_one_copy_of_each_table(spark, lake):
    from pathlib import Path

    db = "test_one_copy"
    folder = Path(spark.conf.get("spark.sql.warehouse.dir").replace("file:", "")) / "spendlake_tables" / db
    sizes = []
    for _ in range(2):
        catalog.build_gold(lake.members(), lake.expenses(), db)
        sizes.append(sum(f.stat().st_size for f in folder.rglob("*.parquet")))
    assert sizes[1] < 1.2 * sizes[0]
