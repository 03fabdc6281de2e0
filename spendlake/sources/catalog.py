"""Catalog tables: staging copies of Silver, the Gold star schema and its views.

Everything lives in one database named by the caller. A table's first write
takes a fresh folder; later writes replace its contents in place, all of them
or only given reference periods of a table partitioned by them. Views are permanent ``CREATE OR REPLACE VIEW`` definitions, so they
stay unmaterialised and read the tables each time they are queried. The
row-count results are lazy DataFrames over the stored tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators import star
from spendlake.sources.lake import clustered
from spendlake.schemas import GOLD_TABLES, GOLD_VIEWS, PERIOD
from spendlake.sources.snapshots import Period, period_filter

STAGING_MEMBERS = "deputados"
STAGING_EXPENSES = "despesas"

TRUNCATE = "truncate"
APPEND = "append"
EMPTY_ONLY = "empty_only"

PARTITION_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


class TargetNotEmptyError(RuntimeError):
    """An ``empty_only`` load found rows already in its target table."""


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def _table_has_rows(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and bool(spark.table(name).limit(1).collect())


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """A fresh folder for a new table, under the session's warehouse.

    A table is thus never created over files left by an earlier session,
    which Spark refuses for managed tables.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/spendlake_tables/{database}/{table}/{uuid.uuid4().hex}"


def _same_columns(spark: SparkSession, name: str, df: DataFrame) -> bool:
    return spark.catalog.tableExists(name) and dict(spark.table(name).dtypes) == dict(df.dtypes)


def _save(
    df: DataFrame,
    database: str,
    table: str,
    mode: str,
    partition_by: list[str] | None = None,
    only_present: bool = False,
    by_period: bool = False,
) -> None:
    """Write a catalog table: append to it, or replace its contents.

    With ``only_present``, the partitions that ``df`` has rows for are
    replaced and the files of all others stay. ``by_period`` is for rows read
    from files of one partition each, which need no shuffle to stay so.
    """
    spark = df.sparkSession
    name = qualified(database, table)
    if partition_by and not by_period:
        df = clustered(df, partition_by)
    if mode == "overwrite" and _same_columns(spark, name, df):
        before = spark.conf.get(PARTITION_OVERWRITE)
        spark.conf.set(PARTITION_OVERWRITE, "dynamic" if only_present else "static")
        try:
            df.select(spark.table(name).columns).write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set(PARTITION_OVERWRITE, before)
        return
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if not (mode == "append" and spark.catalog.tableExists(name)):
        writer = writer.option("path", table_location(spark, database, table))
    writer.mode(mode).saveAsTable(name)


def load_staging(
    members: DataFrame,
    expenses: DataFrame,
    database: str,
    mode: str = TRUNCATE,
    periods: Iterable[Period] | None = None,
    by_period: bool = False,
) -> DataFrame:
    """Load Silver members and expenses into the staging tables ``deputados`` and ``despesas``.

    ``truncate`` replaces the contents, ``append`` adds rows, ``empty_only``
    refuses to load into a table that already holds rows. With ``periods``,
    ``truncate`` replaces only those periods of ``despesas``. ``by_period``
    says that ``expenses`` is stored in files of one period each. Returns
    (table_name, rows, columns) read back from the tables.
    """
    spark = members.sparkSession
    ensure_database(spark, database)
    expenses = expenses.where(period_filter(periods, *PERIOD))
    targets = [(STAGING_MEMBERS, members, None), (STAGING_EXPENSES, expenses, PERIOD)]
    if mode == EMPTY_ONLY:
        for name, _, _ in targets:
            if _table_has_rows(spark, qualified(database, name)):
                raise TargetNotEmptyError(f"{database}.{name} already holds rows")
    write_mode = {TRUNCATE: "overwrite", APPEND: "append", EMPTY_ONLY: "overwrite"}[mode]
    for name, df, parts in targets:
        _save(df, database, name, write_mode, parts, parts is not None and periods is not None, by_period)
    return table_counts(spark, database, [STAGING_MEMBERS, STAGING_EXPENSES], with_columns=True)


def table_counts(spark: SparkSession, database: str, names: list[str], label: str = "table_name", with_columns: bool = False) -> DataFrame:
    """(label, rows[, columns]) for each named table or view, counted when evaluated."""
    parts = []
    for n in names:
        t = spark.table(qualified(database, n))
        aggs = [F.count(F.lit(1)).alias("rows")]
        out = t.agg(*aggs).select(F.lit(n).alias(label), "rows")
        if with_columns:
            out = out.withColumn("columns", F.lit(len(t.columns)).cast("int"))
        parts.append(out)
    return reduce(DataFrame.unionByName, parts)


def build_gold(
    members: DataFrame, expenses: DataFrame, database: str, periods: Iterable[Period] | None = None, by_period: bool = False
) -> DataFrame:
    """Materialise the five Gold tables in ``database``, replacing their contents.

    ``fato_despesas`` is partitioned by reference period; with ``periods``,
    only those are replaced in it, while the dimensions always follow all of
    ``expenses``. ``by_period`` says that ``expenses`` is stored in files of
    one period each. Returns (table_name, rows) of the written tables.
    """
    spark = members.sparkSession
    ensure_database(spark, database)
    tables = {
        "dim_deputado": (star.dim_member(members), None),
        "dim_partido": (star.dim_party(members), None),
        "dim_fornecedor": (star.dim_supplier(expenses), None),
        "dim_tipo_despesa": (star.dim_category(expenses), None),
        "fato_despesas": (star.fact_expenses(expenses.where(period_filter(periods, *PERIOD))), PERIOD),
    }
    for name in GOLD_TABLES:
        df, parts = tables[name]
        _save(df, database, name, "overwrite", parts, parts is not None and periods is not None, by_period)
    return table_counts(spark, database, GOLD_TABLES)


# Spark SQL of the seven views over the Gold tables of one database (``{db}``).
# Reports by member attributes aggregate the fact per member id before the join.
_PER_MEMBER = """(SELECT id_deputado AS fid, sum(valor_liquido) AS net, count(*) AS n, count(valor_liquido) AS nn
   FROM {db}.fato_despesas GROUP BY id_deputado) f
  LEFT JOIN {db}.dim_deputado d ON f.fid = d.id_deputado"""

VIEW_SQL = {
    "vw_kpis_gerais": """SELECT count(*) AS quantidade_despesas,
  count(DISTINCT id_deputado) AS quantidade_deputados,
  count(DISTINCT cnpj_cpf_fornecedor) AS quantidade_fornecedores,
  count(DISTINCT tipo_despesa) AS quantidade_tipos_despesa,
  CAST(sum(valor_documento) AS DECIMAL(28,2)) AS total_valor_documento,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  CAST(sum(valor_glosa) AS DECIMAL(28,2)) AS total_valor_glosa,
  CAST(sum(valor_liquido) AS DOUBLE) / count(valor_liquido) AS media_valor_liquido
FROM {db}.fato_despesas""",
    "vw_ranking_deputados": """SELECT d.id_deputado, d.nome_deputado, d.sigla_partido, d.sigla_uf,
  CAST(sum(f.net) AS DECIMAL(28,2)) AS total_valor_liquido, sum(f.n) AS quantidade_despesas,
  CAST(sum(f.net) AS DOUBLE) / sum(f.nn) AS media_valor_liquido
FROM """ + _PER_MEMBER + """
GROUP BY d.id_deputado, d.nome_deputado, d.sigla_partido, d.sigla_uf""",
    "vw_ranking_partidos": """SELECT d.sigla_partido, CAST(sum(f.net) AS DECIMAL(28,2)) AS total_valor_liquido,
  sum(f.n) AS quantidade_despesas, count(f.fid) AS quantidade_deputados
FROM """ + _PER_MEMBER + """
GROUP BY d.sigla_partido""",
    "vw_ranking_ufs": """SELECT d.sigla_uf, CAST(sum(f.net) AS DECIMAL(28,2)) AS total_valor_liquido,
  sum(f.n) AS quantidade_despesas, count(f.fid) AS quantidade_deputados
FROM """ + _PER_MEMBER + """
GROUP BY d.sigla_uf""",
    "vw_ranking_fornecedores": """SELECT nome_fornecedor, cnpj_cpf_fornecedor,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido, count(*) AS quantidade_despesas,
  count(DISTINCT id_deputado) AS quantidade_deputados
FROM {db}.fato_despesas GROUP BY nome_fornecedor, cnpj_cpf_fornecedor""",
    "vw_ranking_tipos_despesa": """SELECT tipo_despesa, CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas, CAST(sum(valor_liquido) AS DOUBLE) / count(valor_liquido) AS media_valor_liquido
FROM {db}.fato_despesas GROUP BY tipo_despesa""",
    "vw_evolucao_mensal": """SELECT ano, mes,
  CASE WHEN ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12
       THEN make_date(CAST(ano AS INT), CAST(mes AS INT), 1) END AS data_referencia,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido, count(*) AS quantidade_despesas,
  count(DISTINCT id_deputado) AS quantidade_deputados
FROM {db}.fato_despesas GROUP BY ano, mes""",
}


def publish_views(spark: SparkSession, database: str) -> DataFrame:
    """Create or replace the seven analytical views over the Gold tables of ``database``.

    Returns (view_name, rows), counted when the result is evaluated.
    """
    db = f"`{database}`"
    for name in GOLD_VIEWS:
        spark.sql(f"CREATE OR REPLACE VIEW {db}.`{name}` AS {VIEW_SQL[name].format(db=db)}")
    return table_counts(spark, database, GOLD_VIEWS, label="view_name")


# --- Reference SQL (DuckDB dialect), over the tables of ``plans.silver`` -------------

STAGING_LOAD_SQL = """SELECT 'deputados' AS table_name, count(*) AS "rows", CAST(10 AS INTEGER) AS "columns"
FROM silver_members
UNION ALL SELECT 'despesas', count(*), CAST(21 AS INTEGER) FROM silver_expenses"""

GOLD_STAR_BUILD_SQL = """SELECT 'dim_deputado' AS table_name, count(*) AS "rows" FROM dim_member
UNION ALL SELECT 'dim_partido', count(DISTINCT sigla_partido) FROM silver_members
UNION ALL SELECT 'dim_fornecedor', count(*) FROM (SELECT DISTINCT cnpj_cpf_fornecedor, nome_fornecedor
  FROM silver_expenses WHERE cnpj_cpf_fornecedor IS NOT NULL AND nome_fornecedor IS NOT NULL)
UNION ALL SELECT 'dim_tipo_despesa', count(DISTINCT tipo_despesa) FROM silver_expenses
UNION ALL SELECT 'fato_despesas', count(*) FROM fact_expenses"""

GOLD_VIEWS_PUBLISH_SQL = """SELECT 'vw_kpis_gerais' AS view_name, CAST(1 AS BIGINT) AS "rows"
UNION ALL SELECT 'vw_ranking_deputados', count(*) FROM (SELECT DISTINCT d.id_deputado, d.nome_deputado,
  d.sigla_partido, d.sigla_uf FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado)
UNION ALL SELECT 'vw_ranking_partidos', count(*) FROM (SELECT DISTINCT d.sigla_partido
  FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado)
UNION ALL SELECT 'vw_ranking_ufs', count(*) FROM (SELECT DISTINCT d.sigla_uf
  FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado)
UNION ALL SELECT 'vw_ranking_fornecedores', count(*) FROM (SELECT DISTINCT nome_fornecedor, cnpj_cpf_fornecedor
  FROM fact_expenses)
UNION ALL SELECT 'vw_ranking_tipos_despesa', count(*) FROM (SELECT DISTINCT tipo_despesa FROM fact_expenses)
UNION ALL SELECT 'vw_evolucao_mensal', count(*) FROM (SELECT DISTINCT ano, mes FROM fact_expenses)"""
