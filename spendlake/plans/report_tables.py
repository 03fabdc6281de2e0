"""The seven reports kept as stored tables, brought up to date from changed periods.

Beside the reports lies what each period adds to them: sums and row counts per
member, per supplier and member, per category, and per record month and
member. A changed period replaces its own part; the reports are then added up
from these parts, which are far fewer than the fact's rows. Distinct counts
stay exact when rows go, because every value is listed with each period that
still has it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.casts import first_of_month
from spendlake.operators import reports
from spendlake.schemas import PERIOD
from spendlake.sources.lake import periods_without_rows, write_silver_expenses
from spendlake.sources.snapshots import Period, period_filter

GRAINS = {
    "member": ["id_deputado"],
    "supplier": ["nome_fornecedor", "cnpj_cpf_fornecedor", "id_deputado"],
    "category": ["tipo_despesa"],
    "month": ["ano", "mes", "id_deputado"],
}
SUMS = {"gross": "valor_documento", "net": "valor_liquido", "disallowed": "valor_glosa"}
MONEY = "decimal(28,2)"

PARTS_SCHEMA = (
    "grain string, id_deputado bigint, nome_fornecedor string, cnpj_cpf_fornecedor string, tipo_despesa string, ano bigint, "
    f"mes bigint, n bigint, known bigint, gross {MONEY}, net {MONEY}, disallowed {MONEY}, ano_referencia bigint, mes_referencia bigint"
)
REPORT_SCHEMA = (
    "relatorio string, id_deputado bigint, nome_deputado string, sigla_partido string, sigla_uf string, nome_fornecedor string, "
    "cnpj_cpf_fornecedor string, tipo_despesa string, ano bigint, mes bigint, data_referencia date, "
    f"total_valor_documento {MONEY}, total_valor_liquido {MONEY}, total_valor_glosa {MONEY}, media_valor_liquido double, "
    "quantidade_despesas bigint, quantidade_deputados bigint, quantidade_fornecedores bigint, quantidade_tipos_despesa bigint"
)


def _conformed(df: DataFrame, schema: str) -> DataFrame:
    """The columns of ``schema`` in order; those that ``df`` lacks are null."""
    fields = [f.strip().split(" ", 1) for f in schema.replace("(28,2)", "(28;2)").split(",")]
    cast = lambda name, kind: (F.col(name) if name in df.columns else F.lit(None)).cast(kind.replace(";", ",")).alias(name)
    return df.select(*[cast(name, kind) for name, kind in fields])


def period_parts(expenses: DataFrame) -> DataFrame:
    """What the rows of each period add to the reports, at every grain."""
    measures = [
        F.count(F.lit(1)).alias("n"),
        F.count("valor_liquido").alias("known"),
        *[F.sum(column).alias(name) for name, column in SUMS.items()],
    ]
    parts = [
        _conformed(expenses.groupBy(*PERIOD, *keys).agg(*measures).withColumn("grain", F.lit(grain)), PARTS_SCHEMA)
        for grain, keys in GRAINS.items()
    ]
    return reduce(DataFrame.union, parts)


def _added(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(
        F.sum("n").alias("quantidade_despesas"), F.sum("net").alias("total_valor_liquido"), F.sum("known").alias("_known"),
        F.count_distinct("id_deputado").alias("quantidade_deputados"),
    ).withColumn("media_valor_liquido", F.try_divide(F.col("total_valor_liquido").cast("double"), F.col("_known")))


def report_rows(parts: DataFrame, members: DataFrame) -> DataFrame:
    """All rows of the seven reports, ``relatorio`` naming the report."""
    at = {grain: parts.where(F.col("grain") == grain) for grain in GRAINS}
    attributes = members.select(F.col("id_deputado").alias("_id"), "nome_deputado", "sigla_partido", "sigla_uf")
    per_member = at["member"].groupBy("id_deputado").agg(*[F.sum(c).alias(c) for c in ("n", "net", "known")])
    of_member = per_member.join(attributes, F.col("id_deputado") == F.col("_id"), "left")
    ranking = _added(of_member, "_id", "nome_deputado", "sigla_partido", "sigla_uf").drop("quantidade_deputados")
    month = _added(at["month"], "ano", "mes").withColumn("data_referencia", first_of_month(F.col("ano"), F.col("mes")))
    totals = at["member"].agg(
        F.count_distinct("id_deputado").alias("quantidade_deputados"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("quantidade_despesas"),
        *[F.sum(name).alias(f"total_{column}") for name, column in SUMS.items()],
        F.sum("known").alias("_known"),
    ).withColumn("media_valor_liquido", F.try_divide(F.col("total_valor_liquido").cast("double"), F.col("_known")))
    suppliers = at["supplier"].agg(F.count_distinct("cnpj_cpf_fornecedor").alias("quantidade_fornecedores"))
    categories = at["category"].agg(F.count_distinct("tipo_despesa").alias("quantidade_tipos_despesa"))
    tables = {
        "vw_kpis_gerais": totals.join(suppliers, how="cross").join(categories, how="cross"),  # one row each
        "vw_ranking_deputados": ranking.withColumnRenamed("_id", "id_deputado"),
        "vw_ranking_partidos": _added(of_member, "sigla_partido").drop("media_valor_liquido"),
        "vw_ranking_ufs": _added(of_member, "sigla_uf").drop("media_valor_liquido"),
        "vw_ranking_fornecedores": _added(at["supplier"], "nome_fornecedor", "cnpj_cpf_fornecedor").drop("media_valor_liquido"),
        "vw_ranking_tipos_despesa": _added(at["category"], "tipo_despesa").drop("quantidade_deputados"),
        "vw_evolucao_mensal": month.drop("media_valor_liquido"),
    }
    return reduce(DataFrame.union, [_conformed(t.withColumn("relatorio", F.lit(name)), REPORT_SCHEMA) for name, t in tables.items()])


def update_report_tables(spark: SparkSession, root: str, members: DataFrame, expenses: DataFrame, changed: Iterable[Period]) -> DataFrame:
    """Replace the ``changed`` periods in the reports under ``root`` and use the roster ``members``.

    Only these periods of ``expenses`` (Silver rows) are read. One without
    rows leaves the reports. Each report is a folder
    ``<root>/reports/relatorio=<view>``; returns the rows of all.
    """
    changed = list(changed)
    parts = period_parts(expenses.where(period_filter(changed, *PERIOD)))
    write_silver_expenses(parts, f"{root}/parts", periods_without_rows(parts, changed))
    stored = spark.read.schema(PARTS_SCHEMA).parquet(f"{root}/parts")
    report_rows(stored, members).write.mode("overwrite").partitionBy("relatorio").parquet(f"{root}/reports")
    return _conformed(spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/reports"), REPORT_SCHEMA)


# --- Reference SQL (DuckDB dialect), over the tables of ``plans.silver`` -------------

def _report_tables_sql() -> str:
    queries = {
        "vw_kpis_gerais": reports.KPIS_OVERALL_SQL,
        "vw_ranking_deputados": reports.SPEND_BY_MEMBER_SQL,
        "vw_ranking_partidos": reports.SPEND_BY_PARTY_SQL,
        "vw_ranking_ufs": reports.SPEND_BY_STATE_SQL,
        "vw_ranking_fornecedores": reports.SPEND_BY_SUPPLIER_SQL,
        "vw_ranking_tipos_despesa": reports.SPEND_BY_CATEGORY_SQL,
        "vw_evolucao_mensal": reports.MONTHLY_TREND_SQL,
    }
    names = [field.strip().split(" ")[0] for field in REPORT_SCHEMA.replace("(28,2)", "").split(",")]
    union = "\nUNION ALL BY NAME ".join(f"SELECT '{view}' AS relatorio, * FROM ({sql})" for view, sql in queries.items())
    return f"SELECT {', '.join(names)} FROM ({union})"


REPORT_TABLES_SQL = _report_tables_sql()
