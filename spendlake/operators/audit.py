"""Audits of raw snapshots, extraction tasks and Silver contents.

These jobs explain the data rather than report spend: which snapshot counts,
whether extraction tasks wrote what they claimed, which raw values the
casts reject, which keys collide, which members are missing. All are
aggregations that combine map-side before any shuffle; the manifest and the
roster are small next to the expense records and are joined after the
expense side has been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.casts import cast_kind, whole_number
from spendlake.operators.reports import TOTAL, money_sum
from spendlake.schemas import EXPENSE_KEY, EXPENSE_RENAMES, EXPENSE_TYPES, PERIOD
from spendlake.sources.snapshots import EXPENSES_ENTITY, join_null_safe, newest_roster_rows

SNAPSHOT = ["ano_ref", "mes_ref", "dt_carga"]


def latest_roster_snapshot(roster_raw: DataFrame) -> DataFrame:
    """Summary of the newest roster snapshot: records, ids, repeats and unusable ids."""
    rows = newest_roster_rows(roster_raw).select("dt_carga", whole_number(F.col("id")).alias("_id"))
    out = rows.groupBy("dt_carga").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("_id").alias("distinct_ids"),
        F.count("_id").alias("_usable"),
    )
    return out.select(
        "dt_carga",
        "records",
        "distinct_ids",
        (F.col("_usable") - F.col("distinct_ids")).alias("repeated_ids"),
        (F.col("records") - F.col("_usable")).alias("null_ids"),
    )


def _snapshot_rows(expense_raw: DataFrame) -> DataFrame:
    return expense_raw.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("rows"))


def latest_expense_snapshots(manifest: DataFrame, expense_raw: DataFrame) -> DataFrame:
    """Per period, the newest listed snapshot (even if empty): size, completeness, failed members."""
    tasks = manifest.where(F.col("entity") == EXPENSES_ENTITY)
    per_snapshot = tasks.groupBy(*SNAPSHOT).agg(
        F.bool_and(F.col("finished_at").isNotNull()).alias("complete"),
        F.sum(F.size("failed_members")).alias("failed_members"),
    )
    w = Window.partitionBy("ano_ref", "mes_ref")
    ranked = per_snapshot.select(
        "*",
        F.max("dt_carga").over(w).alias("_newest"),
        F.count(F.lit(1)).over(w).alias("snapshots"),
    ).where(F.col("dt_carga") == F.col("_newest"))
    joined = ranked.join(_snapshot_rows(expense_raw), SNAPSHOT, "left")
    return joined.select(
        "ano_ref",
        "mes_ref",
        "dt_carga",
        "snapshots",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        "complete",
        F.coalesce(F.col("failed_members"), F.lit(0)).cast("bigint").alias("failed_members"),
    )


def snapshot_reconciliation(manifest: DataFrame, expense_raw: DataFrame) -> DataFrame:
    """Each expense extraction task's declared rows against the rows actually present."""
    present = expense_raw.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows_present"),
        F.count_distinct("arrival").alias("distinct_present"),
    )
    tasks = manifest.where(F.col("entity") == EXPENSES_ENTITY)
    joined = tasks.join(present, "shard", "left")
    rows_present = F.coalesce(F.col("rows_present"), F.lit(0))
    distinct_present = F.coalesce(F.col("distinct_present"), F.lit(0))
    status = (
        F.when(F.col("finished_at").isNull(), "stopped")
        .when(distinct_present < F.col("rows_written"), "missing_rows")
        .when(rows_present > distinct_present, "repeated_rows")
        .otherwise("ok")
    )
    return joined.select(
        "shard",
        "ano_ref",
        "mes_ref",
        "dt_carga",
        "rows_written",
        rows_present.alias("rows_present"),
        distinct_present.alias("distinct_present"),
        status.alias("status"),
    )


def restart_pending_snapshots(manifest: DataFrame, expense_raw: DataFrame) -> DataFrame:
    """Snapshots with a task that never finished: the ones a restart must extract again."""
    scope = ["entity", "ano_ref", "mes_ref"]
    w = Window.partitionBy(*scope)
    tasks = manifest.select("*", F.max("dt_carga").over(w).alias("_newest"))
    stopped = tasks.where(F.col("finished_at").isNull())
    present = expense_raw.groupBy("shard").agg(F.count(F.lit(1)).alias("_rows"))
    joined = stopped.join(present, "shard", "left")
    return joined.groupBy(*scope, "dt_carga").agg(
        F.count(F.lit(1)).alias("stopped_tasks"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_present"),
        F.max(F.col("dt_carga") == F.col("_newest")).alias("is_newest"),
    )


def raw_duplicate_surplus(typed: DataFrame) -> DataFrame:
    """Per period: rows, distinct arrivals, distinct expense keys and the surplus of each."""
    out = typed.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("arrival").alias("distinct_arrivals"),
        F.count_distinct(F.struct(*EXPENSE_KEY)).alias("distinct_keys"),
    )
    return out.select(
        *PERIOD,
        "rows",
        "distinct_arrivals",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("surplus"),
        (F.col("rows") - F.col("distinct_arrivals")).alias("repeated_writes"),
    )


# Raw expense fields the Silver casts can turn into null.
CAST_FIELDS = [
    "idDeputado",
    "ano",
    "mes",
    "codDocumento",
    "codTipoDocumento",
    "dataDocumento",
    "valorDocumento",
    "valorLiquido",
    "valorGlosa",
    "codLote",
    "parcela",
]


def cast_failure_profile(raw_rows: DataFrame) -> DataFrame:
    """Per period and cast field: raw values present, and those the cast turns into null.

    One aggregation computes every field's two counts, then a stack turns
    them into one row per field.
    """
    aggs = []
    for field in CAST_FIELDS:
        target = EXPENSE_RENAMES[field]
        dtype, kind = EXPENSE_TYPES[target]
        raw = F.col(field)
        cast = cast_kind(raw, kind)
        aggs.append(F.count(raw).alias(f"p_{field}"))
        aggs.append(F.count_if(raw.isNotNull() & cast.isNull()).alias(f"f_{field}"))
    per_period = raw_rows.groupBy(
        F.col("ano_ref").cast("bigint").alias("ano_referencia"),
        F.col("mes_ref").cast("bigint").alias("mes_referencia"),
    ).agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"p_{f}").alias("present"), F.col(f"f_{f}").alias("failed"))
            for f in CAST_FIELDS
        ]
    )
    return per_period.select(*PERIOD, F.inline(cells))


def expense_key_collisions(typed: DataFrame) -> DataFrame:
    """Expense-key groups with a null key part that join several distinct records.

    Rows without a null key part are filtered out before the shuffle.
    """
    any_null = F.lit(False)
    for c in EXPENSE_KEY:
        any_null = any_null | F.col(c).isNull()
    out = (
        typed.where(any_null)
        .groupBy(*PERIOD, *EXPENSE_KEY)
        .agg(
            F.count_distinct("arrival").alias("records"),
            F.count_distinct("num_documento").alias("documents"),
            F.count_distinct("valor_liquido").alias("net_values"),
        )
    )
    return out.where(F.col("records") >= 2)


def late_documents(expenses: DataFrame) -> DataFrame:
    """Per period, documents issued before the month they are claimed in."""
    months_late = (F.col("ano") * 12 + F.col("mes")) - (
        F.year("data_documento").cast("bigint") * 12 + F.month("data_documento")
    )
    return (
        expenses.where(F.col("mes").between(1, 12) & (months_late > 0))
        .groupBy(*PERIOD)
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            money_sum("valor_liquido").alias("late_net"),
            F.max(months_late).cast("bigint").alias("max_months_late"),
        )
    )


def members_without_expenses(members: DataFrame, fact: DataFrame) -> DataFrame:
    """Roster members with a non-null id and no fact row (left anti join).

    The fact's member ids are made distinct first (combined map-side), so
    the anti join meets one row per member however many rows a member has.
    """
    fact_ids = fact.select("id_deputado").where(F.col("id_deputado").isNotNull()).distinct()
    return (
        members.where(F.col("id_deputado").isNotNull())
        .join(fact_ids, "id_deputado", "left_anti")
        .select("id_deputado", "nome_deputado", "sigla_partido", "sigla_uf")
    )


def unknown_member_expenses(fact: DataFrame, members: DataFrame) -> DataFrame:
    """Totals of fact member ids missing from the roster.

    The fact is reduced to one row per (member id, period) before the anti
    join, so only that small result meets the roster.
    """
    partial = (
        fact.where(F.col("id_deputado").isNotNull())
        .groupBy("id_deputado", *PERIOD)
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("valor_liquido").alias("_net"))
    )
    roster_ids = members.select("id_deputado").where(F.col("id_deputado").isNotNull())
    unknown = partial.join(roster_ids, "id_deputado", "left_anti")
    return unknown.groupBy("id_deputado").agg(
        F.sum("_rows").alias("quantidade_despesas"),
        F.sum("_net").cast(TOTAL).alias("total_valor_liquido"),
        F.count(F.lit(1)).alias("periods"),
    )


def period_member_coverage(members: DataFrame, expenses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest period: roster members with expenses, unknown members and failed fetches."""
    tasks = manifest.where(F.col("entity") == EXPENSES_ENTITY)
    w = Window.partitionBy("ano_ref", "mes_ref")
    newest_tasks = tasks.select("*", F.max("dt_carga").over(w).alias("_newest")).where(
        F.col("dt_carga") == F.col("_newest")
    )
    failed = (
        newest_tasks.select("ano_ref", "mes_ref", F.explode("failed_members").alias("_m"))
        .groupBy("ano_ref", "mes_ref")
        .agg(F.count_distinct("_m").alias("failed_fetches"))
    )
    periods = tasks.select("ano_ref", "mes_ref").distinct()
    roster_ids = members.select(F.col("id_deputado").alias("_rid")).where(F.col("_rid").isNotNull())
    roster_size = roster_ids.agg(F.count(F.lit(1))).scalar()
    period_ids = (
        expenses.where(F.col("id_deputado").isNotNull()).select(*PERIOD, "id_deputado").distinct()
    )
    flagged = period_ids.join(roster_ids, period_ids["id_deputado"] == roster_ids["_rid"], "left")
    per_period = flagged.groupBy(*PERIOD).agg(
        F.count("_rid").alias("members_with_expenses"),
        F.count_if(F.col("_rid").isNull()).alias("unknown_members"),
    )
    base = periods.select(
        F.col("ano_ref").cast("bigint").alias("ano_referencia"),
        F.col("mes_ref").cast("bigint").alias("mes_referencia"),
        "ano_ref",
        "mes_ref",
    )
    out = join_null_safe(
        base.withColumn("roster_members", roster_size).join(per_period, PERIOD, "left"),
        failed,
        ["ano_ref", "mes_ref"],
        "left",
    )
    with_exp = F.coalesce(F.col("members_with_expenses"), F.lit(0))
    return out.select(
        *PERIOD,
        "roster_members",
        with_exp.alias("members_with_expenses"),
        F.coalesce(F.col("unknown_members"), F.lit(0)).alias("unknown_members"),
        F.coalesce(F.col("failed_fetches"), F.lit(0)).alias("failed_fetches"),
        (F.col("roster_members") - with_exp).alias("members_without_expenses"),
    )


# --- Reference SQL (DuckDB dialect) ---------------------------------------------------
# Over the raw tables, and over the tables of ``plans.silver`` where a job reads Silver.

def _whole_id_sql() -> str:
    from spendlake.plans.silver import _whole_sql

    return _whole_sql("id")


_WHOLE_ID_SQL = _whole_id_sql()

LATEST_ROSTER_SNAPSHOT_SQL = f"""WITH r AS (
  SELECT dt_carga, {_WHOLE_ID_SQL} AS id FROM roster_raw
  WHERE dt_carga = (SELECT max(dt_carga) FROM roster_raw)
)
SELECT dt_carga, count(*) AS records, count(DISTINCT id) AS distinct_ids,
  count(id) - count(DISTINCT id) AS repeated_ids, count(*) - count(id) AS null_ids
FROM r GROUP BY dt_carga"""

LATEST_EXPENSE_SNAPSHOTS_SQL = """WITH m AS (SELECT * FROM snapshot_manifest WHERE entity = 'despesas'),
newest AS (SELECT ano_ref, mes_ref, max(dt_carga) AS dt_carga, count(DISTINCT dt_carga) AS snapshots
           FROM m GROUP BY ano_ref, mes_ref)
SELECT n.ano_ref, n.mes_ref, n.dt_carga, n.snapshots,
  (SELECT count(*) FROM expense_raw e WHERE e.ano_ref IS NOT DISTINCT FROM n.ano_ref
     AND e.mes_ref IS NOT DISTINCT FROM n.mes_ref AND e.dt_carga = n.dt_carga) AS rows,
  (SELECT bool_and(finished_at IS NOT NULL) FROM m WHERE m.ano_ref IS NOT DISTINCT FROM n.ano_ref
     AND m.mes_ref IS NOT DISTINCT FROM n.mes_ref AND m.dt_carga = n.dt_carga) AS complete,
  (SELECT CAST(coalesce(sum(len(failed_members)), 0) AS BIGINT) FROM m
   WHERE m.ano_ref IS NOT DISTINCT FROM n.ano_ref AND m.mes_ref IS NOT DISTINCT FROM n.mes_ref
     AND m.dt_carga = n.dt_carga) AS failed_members
FROM newest n"""

SNAPSHOT_RECONCILIATION_SQL = """WITH p AS (
  SELECT shard, count(*) AS rows_present, count(DISTINCT arrival) AS distinct_present
  FROM expense_raw GROUP BY shard
)
SELECT m.shard, m.ano_ref, m.mes_ref, m.dt_carga, m.rows_written,
  coalesce(p.rows_present, 0) AS rows_present, coalesce(p.distinct_present, 0) AS distinct_present,
  CASE WHEN m.finished_at IS NULL THEN 'stopped'
       WHEN coalesce(p.distinct_present, 0) < m.rows_written THEN 'missing_rows'
       WHEN coalesce(p.rows_present, 0) > coalesce(p.distinct_present, 0) THEN 'repeated_rows'
       ELSE 'ok' END AS status
FROM snapshot_manifest m LEFT JOIN p USING (shard) WHERE m.entity = 'despesas'"""

RESTART_PENDING_SNAPSHOTS_SQL = """WITH newest AS (
  SELECT entity, ano_ref, mes_ref, max(dt_carga) AS newest FROM snapshot_manifest
  GROUP BY entity, ano_ref, mes_ref
), p AS (SELECT shard, count(*) AS n FROM expense_raw GROUP BY shard)
SELECT m.entity, m.ano_ref, m.mes_ref, m.dt_carga, count(*) AS stopped_tasks,
  CAST(coalesce(sum(p.n), 0) AS BIGINT) AS rows_present,
  bool_or(m.dt_carga = nw.newest) AS is_newest
FROM snapshot_manifest m
JOIN newest nw ON m.entity = nw.entity AND m.ano_ref IS NOT DISTINCT FROM nw.ano_ref
  AND m.mes_ref IS NOT DISTINCT FROM nw.mes_ref
LEFT JOIN p ON p.shard = m.shard
WHERE m.finished_at IS NULL
GROUP BY m.entity, m.ano_ref, m.mes_ref, m.dt_carga"""

RAW_DUPLICATE_SURPLUS_SQL = """SELECT ano_referencia, mes_referencia, count(*) AS rows,
  count(DISTINCT arrival) AS distinct_arrivals,
  count(DISTINCT (id_deputado, ano, mes, cod_documento, cod_lote, parcela)) AS distinct_keys,
  count(*) - count(DISTINCT (id_deputado, ano, mes, cod_documento, cod_lote, parcela)) AS surplus,
  count(*) - count(DISTINCT arrival) AS repeated_writes
FROM typed_expense_records GROUP BY ano_referencia, mes_referencia"""

EXPENSE_KEY_COLLISIONS_SQL = """SELECT ano_referencia, mes_referencia, id_deputado, ano, mes, cod_documento,
  cod_lote, parcela, count(DISTINCT arrival) AS records, count(DISTINCT num_documento) AS documents,
  count(DISTINCT valor_liquido) AS net_values
FROM typed_expense_records
WHERE id_deputado IS NULL OR ano IS NULL OR mes IS NULL OR cod_documento IS NULL
  OR cod_lote IS NULL OR parcela IS NULL
GROUP BY ano_referencia, mes_referencia, id_deputado, ano, mes, cod_documento, cod_lote, parcela
HAVING count(DISTINCT arrival) >= 2"""

LATE_DOCUMENTS_SQL = """WITH l AS (
  SELECT * FROM silver_expenses
  WHERE data_documento IS NOT NULL AND ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12
    AND data_documento < make_date(CAST(ano AS INTEGER), CAST(mes AS INTEGER), 1)
)
SELECT ano_referencia, mes_referencia, count(*) AS late_rows,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS late_net,
  max((12 * ano + mes) - (12 * year(data_documento) + month(data_documento))) AS max_months_late
FROM l GROUP BY ano_referencia, mes_referencia"""

MEMBERS_WITHOUT_EXPENSES_SQL = """SELECT id_deputado, nome_deputado, sigla_partido, sigla_uf FROM silver_members s
WHERE id_deputado IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fact_expenses f WHERE f.id_deputado = s.id_deputado)"""

UNKNOWN_MEMBER_EXPENSES_SQL = """SELECT id_deputado, count(*) AS quantidade_despesas,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido,
  count(DISTINCT (ano_referencia, mes_referencia)) AS periods
FROM fact_expenses f
WHERE id_deputado IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_members s WHERE s.id_deputado = f.id_deputado)
GROUP BY id_deputado"""

PERIOD_MEMBER_COVERAGE_SQL = """WITH m AS (SELECT * FROM snapshot_manifest WHERE entity = 'despesas'),
periods AS (SELECT DISTINCT ano_ref, mes_ref FROM m),
newest AS (SELECT ano_ref, mes_ref, max(dt_carga) AS dt FROM m GROUP BY ano_ref, mes_ref),
failed AS (
  SELECT m.ano_ref, m.mes_ref, count(DISTINCT f.x) AS failed_fetches
  FROM m JOIN newest n ON m.ano_ref IS NOT DISTINCT FROM n.ano_ref
    AND m.mes_ref IS NOT DISTINCT FROM n.mes_ref AND m.dt_carga = n.dt,
  unnest(m.failed_members) AS f(x) GROUP BY m.ano_ref, m.mes_ref
),
roster AS (SELECT count(*) AS n FROM silver_members WHERE id_deputado IS NOT NULL),
ids AS (SELECT DISTINCT ano_referencia, mes_referencia, id_deputado FROM silver_expenses
        WHERE id_deputado IS NOT NULL),
cov AS (
  SELECT ano_referencia, mes_referencia,
    count(*) FILTER (WHERE id_deputado IN (SELECT id_deputado FROM silver_members)) AS with_exp,
    count(*) FILTER (WHERE id_deputado NOT IN (SELECT id_deputado FROM silver_members
                                               WHERE id_deputado IS NOT NULL)) AS unknown
  FROM ids GROUP BY ano_referencia, mes_referencia
)
SELECT CAST(p.ano_ref AS BIGINT) AS ano_referencia, CAST(p.mes_ref AS BIGINT) AS mes_referencia,
  (SELECT n FROM roster) AS roster_members,
  coalesce(c.with_exp, 0) AS members_with_expenses,
  coalesce(c.unknown, 0) AS unknown_members,
  coalesce(f.failed_fetches, 0) AS failed_fetches,
  (SELECT n FROM roster) - coalesce(c.with_exp, 0) AS members_without_expenses
FROM periods p
LEFT JOIN cov c ON c.ano_referencia = p.ano_ref AND c.mes_referencia = p.mes_ref
LEFT JOIN failed f ON f.ano_ref IS NOT DISTINCT FROM p.ano_ref AND f.mes_ref IS NOT DISTINCT FROM p.mes_ref"""


def _cast_failure_sql() -> str:
    from spendlake.plans.silver import _cast_sql

    parts = []
    for field in CAST_FIELDS:
        kind = EXPENSE_TYPES[EXPENSE_RENAMES[field]][1]
        parts.append(
            f"SELECT ano_referencia, mes_referencia, '{field}' AS field, count({field}) AS present, "
            f"count(*) FILTER (WHERE {field} IS NOT NULL AND ({_cast_sql(field, kind)}) IS NULL) AS failed "
            "FROM r GROUP BY ano_referencia, mes_referencia"
        )
    union = "\nUNION ALL\n".join(parts)
    return f"""WITH r AS (
  SELECT e.*, CAST(e.ano_ref AS BIGINT) AS ano_referencia, CAST(e.mes_ref AS BIGINT) AS mes_referencia
  FROM expense_raw e JOIN newest_expense_snapshots n USING (ano_ref, mes_ref, dt_carga)
)
{union}"""


CAST_FAILURE_PROFILE_SQL = _cast_failure_sql()


def duplicate_document_claims(fact: DataFrame) -> DataFrame:
    """Supplier documents claimed more than once: by several members or in several periods.

    A document is a (supplier tax id, document number) pair with both parts
    present. One row per document claimed in more than one (member,
    reference period): claims (rows), members (distinct member ids),
    periods (distinct reference periods) and total_valor_liquido. Rows
    with a missing part are filtered out before the shuffle; the two-level
    aggregation combines map-side, so a very common document number costs
    no more than any other.
    """
    doc = ["cnpj_cpf_fornecedor", "num_documento"]
    claims = (
        fact.where(F.col("cnpj_cpf_fornecedor").isNotNull() & F.col("num_documento").isNotNull())
        .groupBy(*doc, "id_deputado", *PERIOD)
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("valor_liquido").alias("_net"))
    )
    out = claims.groupBy(*doc).agg(
        F.sum("_rows").alias("claims"),
        F.count_distinct("id_deputado").alias("members"),
        F.count_distinct(F.struct(*PERIOD)).alias("periods"),
        F.count(F.lit(1)).alias("_groups"),
        F.sum("_net").cast(TOTAL).alias("total_valor_liquido"),
    )
    return out.where(F.col("_groups") > 1).drop("_groups")


DUPLICATE_DOCUMENT_CLAIMS_SQL = """SELECT cnpj_cpf_fornecedor, num_documento, count(*) AS claims,
  count(DISTINCT id_deputado) AS members,
  count(DISTINCT (ano_referencia, mes_referencia)) AS periods,
  CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido
FROM fact_expenses
WHERE cnpj_cpf_fornecedor IS NOT NULL AND num_documento IS NOT NULL
GROUP BY cnpj_cpf_fornecedor, num_documento
HAVING count(DISTINCT (id_deputado, ano_referencia, mes_referencia)) > 1"""


def document_delay_profile(fact: DataFrame) -> DataFrame:
    """Distribution of claim delays per category: months from document to claimed month.

    months_delay is (12·ano + mes) − (12·year + month of data_documento):
    0 for a document of the claimed month, positive for older documents,
    negative for documents dated after it, null when the date is missing or
    the year is not 1-9999 or the month not 1-12. One row per (tipo_despesa, months_delay) with
    rows and total_valor_liquido; one map-side-combined aggregation.
    """
    known = F.col("data_documento").isNotNull() & F.col("ano").between(1, 9999) & F.col("mes").between(1, 12)
    delay = F.when(
        known,
        (F.col("ano") * 12 + F.col("mes"))
        - (F.year("data_documento").cast("bigint") * 12 + F.month("data_documento")),
    )
    return fact.groupBy("tipo_despesa", delay.alias("months_delay")).agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("valor_liquido").alias("total_valor_liquido"),
    )


DOCUMENT_DELAY_PROFILE_SQL = """SELECT tipo_despesa,
  CASE WHEN data_documento IS NOT NULL AND ano BETWEEN 1 AND 9999 AND mes BETWEEN 1 AND 12
       THEN (12 * ano + mes) - (12 * year(data_documento) + month(data_documento)) END AS months_delay,
  count(*) AS rows, CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS total_valor_liquido
FROM fact_expenses GROUP BY ALL"""
