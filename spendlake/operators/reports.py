"""Reporting aggregations over the expense fact.

Measures keep the warehouse names: ``total_valor_liquido`` (sum of net
amounts), ``quantidade_despesas`` (rows), ``media_valor_liquido`` (mean net)
and ``quantidade_deputados`` (distinct members of the fact). Money sums are
exact decimals; means divide the exact sum by the count as a double.

Reports grouped by member attributes first aggregate the fact per member
id (a partial, map-side-combined hash aggregation), then join that small
result to the member dimension and roll it up. The fact itself is never
shuffled for the join, and a member holding a large share of all rows
costs one partial aggregate per task, not one oversized join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NET = "valor_liquido"
GROSS = "valor_documento"
DISALLOWED = "valor_glosa"
TOTAL = "decimal(28,2)"


def money_sum(col: str | Column) -> Column:
    """Exact sum of a money column, null when no value is present."""
    return F.sum(col).cast(TOTAL)


def mean_of(total: Column, count: Column) -> Column:
    """Exact sum divided by the number of values, as a double; null if none."""
    return F.when(count > 0, total.cast("double") / count)


def _sorted(df: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    """Measure descending with nulls last, ties by the keys ascending, nulls first."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys])


# --- fact pre-aggregation -------------------------------------------------

def _partials(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per-group partial sums, rows and non-null net counts."""
    return fact.groupBy(*keys).agg(
        F.sum(NET).alias("_net"),
        F.count(F.lit(1)).alias("_rows"),
        F.count(NET).alias("_nets"),
    )


def _rollup(partials: DataFrame, keys: list[str], members: bool = False, mean: bool = False) -> DataFrame:
    """Finish partials into report measures grouped by ``keys``.

    ``members`` counts the distinct non-null fact ids of a group; it relies
    on each partial row holding one fact id per group (``_fid``).
    """
    aggs = [
        F.sum("_net").cast(TOTAL).alias("total_valor_liquido"),
        F.sum("_rows").alias("quantidade_despesas"),
    ]
    if mean:
        aggs.append(mean_of(F.sum("_net"), F.sum("_nets")).alias("media_valor_liquido"))
    if members:
        aggs.append(F.count("_fid").alias("quantidade_deputados"))
    return partials.groupBy(*keys).agg(*aggs)


def _member_partials(fact: DataFrame, members: DataFrame, fact_keys: list[str], attributes: list[str]) -> DataFrame:
    """Fact partials per (member id, ``fact_keys``) with member ``attributes`` attached.

    A left outer equi-join of the aggregated rows to the member dimension
    (at most one row per id): unknown or null ids get null attributes, and
    ``id_deputado`` (when asked for) is the dimension's id, so all unknown
    members share one group.
    """
    partials = _partials(fact, ["id_deputado", *fact_keys]).withColumnRenamed("id_deputado", "_fid")
    m = members.select(F.col("id_deputado").alias("_mid"), *[c for c in attributes if c != "id_deputado"])
    joined = partials.join(m, partials["_fid"] == m["_mid"], "left")
    if "id_deputado" in attributes:
        joined = joined.withColumn("id_deputado", F.col("_mid"))
    return joined


# --- overall --------------------------------------------------------------

def kpis_overall(fact: DataFrame) -> DataFrame:
    """One row of overall KPIs, also for an empty fact."""
    return fact.agg(
        F.count(F.lit(1)).alias("quantidade_despesas"),
        F.count_distinct("id_deputado").alias("quantidade_deputados"),
        F.count_distinct("cnpj_cpf_fornecedor").alias("quantidade_fornecedores"),
        F.count_distinct("tipo_despesa").alias("quantidade_tipos_despesa"),
        money_sum(GROSS).alias("total_valor_documento"),
        money_sum(NET).alias("total_valor_liquido"),
        money_sum(DISALLOWED).alias("total_valor_glosa"),
        mean_of(F.sum(NET), F.count(NET)).alias("media_valor_liquido"),
    )


def kpis_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Overall KPIs with HyperLogLog++ distinct counts (relative error ``rsd``).

    Exact row count and net total; the three distinct counts are sketches
    that merge map-side, so no shuffle carries distinct values.
    """
    return fact.agg(
        F.count(F.lit(1)).alias("quantidade_despesas"),
        F.approx_count_distinct("id_deputado", rsd).alias("quantidade_deputados"),
        F.approx_count_distinct("cnpj_cpf_fornecedor", rsd).alias("quantidade_fornecedores"),
        F.approx_count_distinct("tipo_despesa", rsd).alias("quantidade_tipos_despesa"),
        money_sum(NET).alias("total_valor_liquido"),
    )


def grand_total(fact: DataFrame) -> DataFrame:
    """Sum of net amounts over the whole fact; refunds reduce it."""
    return fact.agg(money_sum(NET).alias("total_valor_liquido"))


# --- by member attributes ------------------------------------------------

def spend_by_member(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Net, rows and mean per member, grouped on the dimension's columns.

    Every fact row whose id is null or missing from the dimension lands in
    one all-null group.
    """
    keys = ["id_deputado", "nome_deputado", "sigla_partido", "sigla_uf"]
    joined = _member_partials(fact, members, [], keys)
    return _rollup(joined, keys, mean=True)


def member_ranking(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Net and rows per (name, party, state), without the id, ranked by net."""
    keys = ["nome_deputado", "sigla_partido", "sigla_uf"]
    joined = _member_partials(fact, members, [], keys)
    return _sorted(_rollup(joined, keys), "total_valor_liquido", keys)


def spend_by_party(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Net, rows and members per party of the current roster; unknown members share the null party."""
    joined = _member_partials(fact, members, [], ["sigla_partido"])
    return _rollup(joined, ["sigla_partido"], members=True)


def spend_by_state(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Net, rows and members per state of the current roster."""
    joined = _member_partials(fact, members, [], ["sigla_uf"])
    return _rollup(joined, ["sigla_uf"], members=True)


def spend_by_party_month(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Net, rows and members per party and record month."""
    joined = _member_partials(fact, members, ["ano", "mes"], ["sigla_partido"])
    return _rollup(joined, ["sigla_partido", "ano", "mes"], members=True)


def spend_by_state_category(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Net, rows and mean per member state and expense category."""
    joined = _member_partials(fact, members, ["tipo_despesa"], ["sigla_uf"])
    return _rollup(joined, ["sigla_uf", "tipo_despesa"], mean=True)


# --- fact-only groupings -------------------------------------------------

def _with_member_partials(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Partials per (keys, member id) so a second step counts distinct members without Expand."""
    return _partials(fact, [*keys, "id_deputado"]).withColumnRenamed("id_deputado", "_fid")


def spend_by_supplier(fact: DataFrame) -> DataFrame:
    """Net, rows and members per (supplier name, tax id) pair, exact text."""
    keys = ["nome_fornecedor", "cnpj_cpf_fornecedor"]
    return _rollup(_with_member_partials(fact, keys), keys, members=True)


def supplier_ranking(fact: DataFrame) -> DataFrame:
    """Net and rows per (name, tax id), ranked by net; ties by name then tax id."""
    keys = ["nome_fornecedor", "cnpj_cpf_fornecedor"]
    out = fact.groupBy(*keys).agg(
        money_sum(NET).alias("total_valor_liquido"), F.count(F.lit(1)).alias("quantidade_despesas")
    )
    return _sorted(out, "total_valor_liquido", keys)


def spend_by_category(fact: DataFrame) -> DataFrame:
    """Net, rows and mean per expense category (exact text, null a group)."""
    return fact.groupBy("tipo_despesa").agg(
        money_sum(NET).alias("total_valor_liquido"),
        F.count(F.lit(1)).alias("quantidade_despesas"),
        mean_of(F.sum(NET), F.count(NET)).alias("media_valor_liquido"),
    )


def category_ranking(fact: DataFrame) -> DataFrame:
    """Net and rows per category, ranked by net."""
    out = fact.groupBy("tipo_despesa").agg(
        money_sum(NET).alias("total_valor_liquido"), F.count(F.lit(1)).alias("quantidade_despesas")
    )
    return _sorted(out, "total_valor_liquido", ["tipo_despesa"])


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Net, rows and members per record year and month; empty months are absent."""
    from spendlake.functions.casts import first_of_month

    out = _rollup(_with_member_partials(fact, ["ano", "mes"]), ["ano", "mes"], members=True)
    return out.select(
        "ano",
        "mes",
        first_of_month(F.col("ano"), F.col("mes")).alias("data_referencia"),
        "total_valor_liquido",
        "quantidade_despesas",
        "quantidade_deputados",
    )


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Net and rows per record year and month, in time order (nulls first)."""
    out = fact.groupBy("ano", "mes").agg(
        money_sum(NET).alias("total_valor_liquido"), F.count(F.lit(1)).alias("quantidade_despesas")
    )
    return out.orderBy(F.col("ano").asc_nulls_first(), F.col("mes").asc_nulls_first())


def spend_by_member_month(fact: DataFrame) -> DataFrame:
    """Gross, net, disallowed and rows per fact member id and record month."""
    return fact.groupBy("id_deputado", "ano", "mes").agg(
        money_sum(GROSS).alias("total_valor_documento"),
        money_sum(NET).alias("total_valor_liquido"),
        money_sum(DISALLOWED).alias("total_valor_glosa"),
        F.count(F.lit(1)).alias("quantidade_despesas"),
    )


def refunds_by_member(fact: DataFrame) -> DataFrame:
    """Rows with a negative net amount (refunds), counted and summed per fact member id."""
    return (
        fact.where(F.col(NET) < 0)
        .groupBy("id_deputado")
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            money_sum(NET).alias("refund_net"),
            money_sum(GROSS).alias("refund_gross"),
        )
    )


def disallowed_share_by_category(fact: DataFrame) -> DataFrame:
    """Gross and disallowed totals per category and the disallowed share of gross."""
    out = fact.groupBy("tipo_despesa").agg(
        money_sum(GROSS).alias("total_valor_documento"),
        money_sum(DISALLOWED).alias("total_valor_glosa"),
        F.count_if(F.col(DISALLOWED) > 0).alias("rows_with_glosa"),
    )
    gross = F.col("total_valor_documento").cast("double")
    share = F.when(gross != 0, F.col("total_valor_glosa").cast("double") / gross)
    return out.withColumn("glosa_share", share)


def net_quantiles_by_category(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net value per category.

    ``percentile_approx`` keeps a mergeable summary per group, so the
    result's rank error is at most ``1/accuracy`` of the group size and no
    group is ever sorted in one task.
    """
    q = F.percentile_approx(F.col(NET).cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = (
        fact.where(F.col(NET).isNotNull())
        .groupBy("tipo_despesa")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return out.select(
        "tipo_despesa", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def supplier_name_variants(fact: DataFrame) -> DataFrame:
    """Tax ids seen under more than one distinct name, with the names and their spend."""
    pairs = _partials(fact.where(F.col("cnpj_cpf_fornecedor").isNotNull()), ["cnpj_cpf_fornecedor", "nome_fornecedor"])
    out = pairs.groupBy("cnpj_cpf_fornecedor").agg(
        F.count("nome_fornecedor").alias("name_count"),
        F.sort_array(F.collect_list("nome_fornecedor")).alias("names"),
        F.sum("_net").cast(TOTAL).alias("total_valor_liquido"),
        F.sum("_rows").alias("quantidade_despesas"),
    )
    return out.where(F.col("name_count") > 1)


def top_suppliers_per_member(fact: DataFrame, k: int = 3) -> DataFrame:
    """For each member, the ``k`` (tax id, name) pairs with the most net spend.

    Pairs are aggregated first; the member total comes from a second small
    aggregation, and ``row_number() <= k`` keeps a partial top-k per task
    before the shuffle, so a member with many suppliers stays cheap.
    """
    from pyspark.sql import Window

    keys = ["cnpj_cpf_fornecedor", "nome_fornecedor"]
    pairs = (
        fact.where(F.col("id_deputado").isNotNull())
        .groupBy("id_deputado", *keys)
        .agg(money_sum(NET).alias("total_valor_liquido"), F.count(F.lit(1)).alias("quantidade_despesas"))
    )
    totals = pairs.groupBy("id_deputado").agg(F.sum("total_valor_liquido").alias("_member_total"))
    w = Window.partitionBy("id_deputado").orderBy(
        F.col("total_valor_liquido").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in keys]
    )
    top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    member_total = F.col("_member_total").cast("double")
    share = F.when(member_total != 0, F.col("total_valor_liquido").cast("double") / member_total)
    return top.join(totals, "id_deputado").select(
        "id_deputado",
        F.col("rank").cast("int").alias("rank"),
        *keys,
        "total_valor_liquido",
        "quantidade_despesas",
        share.alias("share"),
    )


# --- Reference SQL (DuckDB dialect), over the tables of ``plans.silver`` ---------
# Sums are cast to DECIMAL(28,2) and means are the exact sum over the count.

_MEAN_SQL = "CAST(sum(valor_liquido) AS DOUBLE) / count(valor_liquido)"

KPIS_OVERALL_SQL = f"""SELECT count(*) AS quantidade_despesas,
  count(DISTINCT id_deputado) AS quantidade_deputados,
  count(DISTINCT cnpj_cpf_fornecedor) AS quantidade_fornecedores,
  count(DISTINCT tipo_despesa) AS quantidade_tipos_despesa,
  CAST(sum(valor_documento) AS DECIMAL(28,2)) AS total_valor_documento,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  CAST(sum(valor_glosa) AS DECIMAL(28,2)) AS total_valor_glosa,
  {_MEAN_SQL} AS media_valor_liquido
FROM fact_expenses"""

GRAND_TOTAL_SQL = "SELECT CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido FROM fact_expenses"

SPEND_BY_MEMBER_SQL = f"""SELECT d.id_deputado, d.nome_deputado, d.sigla_partido, d.sigla_uf,
  CAST(sum(f.valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas,
  {_MEAN_SQL} AS media_valor_liquido
FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado
GROUP BY d.id_deputado, d.nome_deputado, d.sigla_partido, d.sigla_uf"""

MEMBER_RANKING_SQL = """SELECT d.nome_deputado, d.sigla_partido, d.sigla_uf,
  CAST(sum(f.valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas
FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado
GROUP BY d.nome_deputado, d.sigla_partido, d.sigla_uf
ORDER BY total_valor_liquido DESC NULLS LAST, nome_deputado ASC NULLS FIRST,
  sigla_partido ASC NULLS FIRST, sigla_uf ASC NULLS FIRST"""

SPEND_BY_PARTY_SQL = """SELECT d.sigla_partido,
  CAST(sum(f.valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas, count(DISTINCT f.id_deputado) AS quantidade_deputados
FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado
GROUP BY d.sigla_partido"""

SPEND_BY_STATE_SQL = """SELECT d.sigla_uf,
  CAST(sum(f.valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas, count(DISTINCT f.id_deputado) AS quantidade_deputados
FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado
GROUP BY d.sigla_uf"""

SPEND_BY_PARTY_MONTH_SQL = """SELECT d.sigla_partido, f.ano, f.mes,
  CAST(sum(f.valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas, count(DISTINCT f.id_deputado) AS quantidade_deputados
FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado
GROUP BY d.sigla_partido, f.ano, f.mes"""

SPEND_BY_STATE_CATEGORY_SQL = f"""SELECT d.sigla_uf, f.tipo_despesa,
  CAST(sum(f.valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas, {_MEAN_SQL} AS media_valor_liquido
FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado
GROUP BY d.sigla_uf, f.tipo_despesa"""

SPEND_BY_SUPPLIER_SQL = """SELECT nome_fornecedor, cnpj_cpf_fornecedor,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas, count(DISTINCT id_deputado) AS quantidade_deputados
FROM fact_expenses GROUP BY nome_fornecedor, cnpj_cpf_fornecedor"""

SUPPLIER_RANKING_SQL = """SELECT nome_fornecedor, cnpj_cpf_fornecedor,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido, count(*) AS quantidade_despesas
FROM fact_expenses GROUP BY nome_fornecedor, cnpj_cpf_fornecedor
ORDER BY total_valor_liquido DESC NULLS LAST, nome_fornecedor ASC NULLS FIRST,
  cnpj_cpf_fornecedor ASC NULLS FIRST"""

SPEND_BY_CATEGORY_SQL = f"""SELECT tipo_despesa,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas, {_MEAN_SQL} AS media_valor_liquido
FROM fact_expenses GROUP BY tipo_despesa"""

CATEGORY_RANKING_SQL = """SELECT tipo_despesa,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido, count(*) AS quantidade_despesas
FROM fact_expenses GROUP BY tipo_despesa
ORDER BY total_valor_liquido DESC NULLS LAST, tipo_despesa ASC NULLS FIRST"""

MONTHLY_TREND_SQL = """SELECT ano, mes,
  CASE WHEN ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12
       THEN make_date(CAST(ano AS INTEGER), CAST(mes AS INTEGER), 1) END AS data_referencia,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas, count(DISTINCT id_deputado) AS quantidade_deputados
FROM fact_expenses GROUP BY ano, mes"""

MONTHLY_TOTALS_SQL = """SELECT ano, mes,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido, count(*) AS quantidade_despesas
FROM fact_expenses GROUP BY ano, mes ORDER BY ano ASC NULLS FIRST, mes ASC NULLS FIRST"""

SPEND_BY_MEMBER_MONTH_SQL = """SELECT id_deputado, ano, mes,
  CAST(sum(valor_documento) AS DECIMAL(28,2)) AS total_valor_documento,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  CAST(sum(valor_glosa) AS DECIMAL(28,2)) AS total_valor_glosa,
  count(*) AS quantidade_despesas
FROM fact_expenses GROUP BY id_deputado, ano, mes"""

REFUNDS_BY_MEMBER_SQL = """SELECT id_deputado, count(*) AS refunds,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS refund_net,
  CAST(sum(valor_documento) AS DECIMAL(28,2)) AS refund_gross
FROM fact_expenses WHERE valor_liquido < 0 GROUP BY id_deputado"""

DISALLOWED_SHARE_BY_CATEGORY_SQL = """SELECT tipo_despesa,
  CAST(sum(valor_documento) AS DECIMAL(28,2)) AS total_valor_documento,
  CAST(sum(valor_glosa) AS DECIMAL(28,2)) AS total_valor_glosa,
  count(*) FILTER (WHERE valor_glosa > 0) AS rows_with_glosa,
  CASE WHEN sum(valor_documento) <> 0
       THEN CAST(sum(valor_glosa) AS DOUBLE) / CAST(sum(valor_documento) AS DOUBLE) END AS glosa_share
FROM fact_expenses GROUP BY tipo_despesa"""

SUPPLIER_NAME_VARIANTS_SQL = """SELECT cnpj_cpf_fornecedor,
  count(DISTINCT nome_fornecedor) AS name_count,
  list_sort(list_distinct(list(nome_fornecedor) FILTER (WHERE nome_fornecedor IS NOT NULL))) AS names,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas
FROM fact_expenses WHERE cnpj_cpf_fornecedor IS NOT NULL
GROUP BY cnpj_cpf_fornecedor HAVING count(DISTINCT nome_fornecedor) > 1"""

TOP_SUPPLIERS_PER_MEMBER_SQL = """WITH pairs AS (
  SELECT id_deputado, cnpj_cpf_fornecedor, nome_fornecedor,
    CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido, count(*) AS quantidade_despesas
  FROM fact_expenses WHERE id_deputado IS NOT NULL
  GROUP BY id_deputado, cnpj_cpf_fornecedor, nome_fornecedor
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY id_deputado ORDER BY total_valor_liquido DESC NULLS LAST,
      cnpj_cpf_fornecedor ASC NULLS FIRST, nome_fornecedor ASC NULLS FIRST) AS INTEGER) AS rank,
    sum(total_valor_liquido) OVER (PARTITION BY id_deputado) AS member_total
  FROM pairs
)
SELECT id_deputado, rank, cnpj_cpf_fornecedor, nome_fornecedor, total_valor_liquido, quantidade_despesas,
  CASE WHEN member_total <> 0 THEN CAST(total_valor_liquido AS DOUBLE) / CAST(member_total AS DOUBLE) END AS share
FROM ranked WHERE rank <= 3"""


def supplier_concentration(fact: DataFrame) -> DataFrame:
    """Per member: how concentrated its net spend is across supplier tax ids.

    For each non-null member id: suppliers (distinct non-null tax ids),
    total_valor_liquido, top_supplier_share (largest tax id's share of the
    member's net) and hhi (sum of squared shares, 1.0 when a single supplier
    takes everything). Shares use net amounts per tax id and are null when
    the member's total is null or 0. Rows with a null tax id count in the
    total but form no supplier. Two map-side-combined aggregations; no
    window over a member's rows.
    """
    per_supplier = (
        fact.where(F.col("id_deputado").isNotNull())
        .groupBy("id_deputado", "cnpj_cpf_fornecedor")
        .agg(F.sum(NET).alias("_net"))
    )
    totals = per_supplier.groupBy("id_deputado").agg(
        F.sum("_net").alias("_total"),
        F.count("cnpj_cpf_fornecedor").alias("suppliers"),
    )
    joined = per_supplier.where(F.col("cnpj_cpf_fornecedor").isNotNull()).join(totals, "id_deputado", "right")
    total = F.col("_total").cast("double")
    share = F.when(total != 0, F.col("_net").cast("double") / total)
    out = joined.groupBy("id_deputado").agg(
        F.first("suppliers").alias("suppliers"),
        F.first("_total").cast(TOTAL).alias("total_valor_liquido"),
        F.max(share).alias("top_supplier_share"),
        F.sum(share * share).alias("hhi"),
    )
    return out.select("id_deputado", "suppliers", "total_valor_liquido", "top_supplier_share", "hhi")


def spend_by_member_category(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Net, rows and mean per member (dimension columns) and expense category."""
    keys = ["id_deputado", "nome_deputado", "sigla_partido", "sigla_uf"]
    joined = _member_partials(fact, members, ["tipo_despesa"], keys)
    return _rollup(joined, [*keys, "tipo_despesa"], mean=True)


SUPPLIER_CONCENTRATION_SQL = """WITH s AS (
  SELECT id_deputado, cnpj_cpf_fornecedor, sum(valor_liquido) AS net
  FROM fact_expenses WHERE id_deputado IS NOT NULL GROUP BY ALL
), t AS (
  SELECT id_deputado, sum(net) AS total, count(cnpj_cpf_fornecedor) AS suppliers FROM s GROUP BY ALL
)
SELECT t.id_deputado, t.suppliers, CAST(t.total AS DECIMAL(28,2)) AS total_valor_liquido,
  max(CASE WHEN t.total <> 0 THEN CAST(s.net AS DOUBLE) / CAST(t.total AS DOUBLE) END) AS top_supplier_share,
  sum(CASE WHEN t.total <> 0 THEN power(CAST(s.net AS DOUBLE) / CAST(t.total AS DOUBLE), 2) END) AS hhi
FROM t LEFT JOIN s ON s.id_deputado = t.id_deputado AND s.cnpj_cpf_fornecedor IS NOT NULL
GROUP BY t.id_deputado, t.suppliers, t.total"""

SPEND_BY_MEMBER_CATEGORY_SQL = f"""SELECT d.id_deputado, d.nome_deputado, d.sigla_partido, d.sigla_uf, f.tipo_despesa,
  CAST(sum(f.valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(*) AS quantidade_despesas, {_MEAN_SQL} AS media_valor_liquido
FROM fact_expenses f LEFT JOIN dim_member d ON f.id_deputado = d.id_deputado
GROUP BY d.id_deputado, d.nome_deputado, d.sigla_partido, d.sigla_uf, f.tipo_despesa"""
