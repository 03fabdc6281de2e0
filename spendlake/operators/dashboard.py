"""Reports for a spending dashboard: one cube for all filters, and unusual member-months."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.reports import DISALLOWED, GROSS, NET, TOTAL
from spendlake.session import run_folder

# Filters of the dashboard, with the columns that each one fixes.
CUBE_DIMENSIONS = {
    "mes": ["ano", "mes"],
    "sigla_partido": ["sigla_partido"],
    "sigla_uf": ["sigla_uf"],
    "tipo_despesa": ["tipo_despesa"],
}
CUBE_COLUMNS = [column for columns in CUBE_DIMENSIONS.values() for column in columns]
ROWS_PER_TASK = 100_000


def dashboard_cube(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Totals and distinct counts for every combination of month, party, state and category filters.

    ``nivel`` names the filters in use, joined by commas; columns of the
    others are null. A null value is a value like any other, and unknown
    members have a null party and state. The grand total (empty ``nivel``)
    is there even for an empty fact.

    The fact is read once, into its totals by month, category, member and
    supplier. These are dealt by member and by supplier, so that the same task
    sees all combinations of one of them and can count it once in each. Tasks
    get a bounded number of rows, however large the fact.
    """
    spark = fact.sparkSession
    amounts = [GROSS, NET, DISALLOWED]
    fine = fact.groupBy("ano", "mes", "tipo_despesa", F.col("id_deputado").alias("_member"), "cnpj_cpf_fornecedor").agg(
        *[F.sum(a).alias(a) for a in amounts], F.count(F.lit(1)).alias("_rows")
    )
    attributes = members.select(F.col("id_deputado").alias("_id"), "sigla_partido", "sigla_uf")
    fine = fine.join(attributes, F.col("_member") == F.col("_id"), "left").drop("_id")
    path = run_folder(spark, "cube")
    fine.write.parquet(path)
    fine = spark.read.schema(fine.schema).parquet(path)

    subsets = [chosen for size in range(5) for chosen in combinations(CUBE_DIMENSIONS, size)]
    fixed = {",".join(chosen): [c for name in chosen for c in CUBE_DIMENSIONS[name]] for chosen in subsets}
    level = F.concat_ws(",", *[F.when(F.grouping(name) == 0, F.lit(name)) for name in CUBE_DIMENSIONS])
    measures = [*amounts, "_rows"]
    cells = fine.groupBy(*CUBE_COLUMNS).agg(*[F.sum(m).alias(m) for m in measures])
    totals = cells.groupingSets([[F.col(c) for c in columns] for columns in fixed.values()], *CUBE_COLUMNS).agg(
        level.alias("nivel"), *[F.sum(m).alias(m) for m in measures]
    )

    who = {"_members": F.col("_member").cast("string"), "_suppliers": F.col("cnpj_cpf_fornecedor")}
    kinds = F.array(*[F.struct(F.lit(kind).alias("_kind"), name.alias("_who")) for kind, name in who.items()])
    tasks = max(-(-fine.count() // ROWS_PER_TASK), 1)
    dealt = fine.select(*CUBE_COLUMNS, F.inline(kinds)).where(F.col("_who").isNotNull()).repartition(tasks, "_kind", "_who")
    types = dict(fine.dtypes)
    levels = F.array(
        *[
            F.struct(F.lit(nivel).alias("nivel"), *[(F.col(c) if c in columns else F.lit(None).cast(types[c])).alias(c) for c in CUBE_COLUMNS])
            for nivel, columns in fixed.items()
        ]
    )
    seen = dealt.select("_kind", "_who", F.inline(levels)).distinct()
    counts = seen.groupBy("nivel", *CUBE_COLUMNS).agg(*[F.count_if(F.col("_kind") == kind).alias(kind) for kind in who])

    grand_total = spark.range(1).select(F.lit("").alias("nivel"))
    return (
        totals.unionByName(counts, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("nivel", *CUBE_COLUMNS)
        .agg(
            F.sum(GROSS).cast(TOTAL).alias("total_valor_documento"),
            F.sum(NET).cast(TOTAL).alias("total_valor_liquido"),
            F.sum(DISALLOWED).cast(TOTAL).alias("total_valor_glosa"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("quantidade_despesas"),
            F.coalesce(F.sum("_members"), F.lit(0)).alias("quantidade_deputados"),
            F.coalesce(F.sum("_suppliers"), F.lit(0)).alias("quantidade_fornecedores"),
        )
    )


def member_spend_outliers(fact: DataFrame, members: DataFrame, factor: int | str | Decimal = 5) -> DataFrame:
    """Member-months whose net exceeds ``factor`` times the median of their party in that month.

    The median is exact: with an even number of members it is the mean of
    the two middle nets. Only members with a party and some net amount in
    the month count, and only medians above 0 are compared.
    """
    dated = fact.where(F.col("ano").isNotNull() & F.col("mes").isNotNull())
    nets = dated.groupBy("id_deputado", "ano", "mes").agg(F.sum(NET).cast(TOTAL).alias("total_valor_liquido"))
    nets = nets.where(F.col("total_valor_liquido").isNotNull()).join(
        members.where(F.col("sigla_partido").isNotNull()).select("id_deputado", "nome_deputado", "sigla_partido"), "id_deputado"
    )
    peers = Window.partitionBy("sigla_partido", "ano", "mes")
    placed = nets.withColumn("_place", F.row_number().over(peers.orderBy("total_valor_liquido"))).withColumn(
        "_members", F.count(F.lit(1)).over(peers)
    )
    # The middle place counts twice where there is only one.
    twice = 2 * F.col("_place")
    middle = F.when(twice == F.col("_members") + 1, F.col("total_valor_liquido") * 2).when(
        (twice == F.col("_members")) | (twice == F.col("_members") + 2), F.col("total_valor_liquido")
    )
    median = (F.sum(middle).over(peers).cast("decimal(29,2)") * F.lit(Decimal("0.5"))).cast("decimal(29,3)")
    found = placed.withColumn("mediana_partido", median).where(
        (F.col("mediana_partido") > 0)
        & (F.col("total_valor_liquido") > F.col("mediana_partido") * F.lit(Decimal(str(factor))))
    )
    times = F.col("total_valor_liquido").cast("double") / F.col("mediana_partido").cast("double")
    return found.select(
        "id_deputado",
        "nome_deputado",
        "sigla_partido",
        "ano",
        "mes",
        "total_valor_liquido",
        "mediana_partido",
        times.alias("vezes_mediana"),
    )


# --- Reference SQL (DuckDB dialect), over the tables of ``plans.silver`` ---------

DASHBOARD_CUBE_SQL = """SELECT concat_ws(',', CASE WHEN grouping(f.mes) = 0 THEN 'mes' END,
    CASE WHEN grouping(d.sigla_partido) = 0 THEN 'sigla_partido' END,
    CASE WHEN grouping(d.sigla_uf) = 0 THEN 'sigla_uf' END,
    CASE WHEN grouping(f.tipo_despesa) = 0 THEN 'tipo_despesa' END) AS nivel,
  f.ano, f.mes, d.sigla_partido, d.sigla_uf, f.tipo_despesa,
  CAST(sum(f.valor_documento) AS DECIMAL(28,2)) AS total_valor_documento,
  CAST(sum(f.valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  CAST(sum(f.valor_glosa) AS DECIMAL(28,2)) AS total_valor_glosa,
  count(*) AS quantidade_despesas, count(DISTINCT f.id_deputado) AS quantidade_deputados,
  count(DISTINCT f.cnpj_cpf_fornecedor) AS quantidade_fornecedores
FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado
GROUP BY CUBE ((f.ano, f.mes), d.sigla_partido, d.sigla_uf, f.tipo_despesa)"""

MEMBER_SPEND_OUTLIERS_SQL = """WITH nets AS (
  SELECT f.id_deputado, d.nome_deputado, d.sigla_partido, f.ano, f.mes,
    CAST(sum(f.valor_liquido) AS DECIMAL(28,2)) AS net
  FROM fact_expenses f JOIN dim_member d ON f.id_deputado = d.id_deputado
  WHERE f.ano IS NOT NULL AND f.mes IS NOT NULL AND d.sigla_partido IS NOT NULL
  GROUP BY ALL HAVING count(f.valor_liquido) > 0
), sorted AS (
  SELECT sigla_partido, ano, mes, list(net ORDER BY net) AS l, count(*) AS n FROM nets GROUP BY ALL
), medians AS (
  SELECT sigla_partido, ano, mes, CAST((l[(n + 1) // 2] + l[n // 2 + 1]) * 0.5 AS DECIMAL(29,3)) AS median FROM sorted
)
SELECT id_deputado, nome_deputado, sigla_partido, ano, mes, net AS total_valor_liquido,
  median AS mediana_partido, CAST(net AS DOUBLE) / CAST(median AS DOUBLE) AS vezes_mediana
FROM nets JOIN medians USING (sigla_partido, ano, mes) WHERE median > 0 AND net > 5 * median"""
