"""Data-quality rule suites and the gate that stops a load.

A suite evaluates every rule of a table in one aggregation and returns a
report DataFrame, one row per rule and column, with ``violations`` and
``passed``. The report is small (a few rows per period), so the gate is the
only place a result reaches the driver: it raises on the first failed error
rule, in rule order. Warnings (negative amounts, which are refunds) never
fail the gate, and no row is ever removed by a check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.schemas import EXPENSE_KEY, EXPENSE_REQUIRED, MEMBER_REQUIRED, MONEY_COLUMNS, PERIOD
from spendlake.sources.snapshots import Period, as_period

ERROR = "error"
WARNING = "warning"

REPORT_FIELDS = ["rule", "column", "severity", "violations", "passed"]


class QualityGateError(RuntimeError):
    """Raised when an error rule of a suite fails."""


def _is_null(c: str, df: DataFrame) -> Column:
    """Null test that also treats NaN as missing for floating columns."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def _rule(rule: str, column: str | None, severity: str, violations: Column) -> Column:
    v = violations.cast("bigint")
    return F.struct(
        F.lit(rule).alias("rule"),
        F.lit(column).cast("string").alias("column"),
        F.lit(severity).alias("severity"),
        v.alias("violations"),
        (v == 0).alias("passed"),
    )


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    return [c for c in required if c not in df.columns]


# --- members ---------------------------------------------------------------

MEMBER_RULES = ["not_empty", "required_columns", "not_null", "not_null", "key_unique"]


def member_report(members: DataFrame, rosters: DataFrame | None = None) -> DataFrame:
    """The member suite: not_empty, required_columns, not_null (id, name), key_unique (id).

    Five rows, in rule order. Absent columns count as violations of
    required_columns and are skipped by the other rules. With ``rosters``, a
    table of keys that ``members`` has too, each key gets its own five rows.
    """
    by = [] if rosters is None else rosters.columns
    missing = missing_columns(members, MEMBER_REQUIRED)

    def present(c: str) -> bool:
        return c in members.columns

    stats = members.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_is_null(c, members)).alias(f"null_{c}") for c in ("id_deputado", "nome_deputado") if present(c)],
        *([F.count_distinct(F.struct("id_deputado")).alias("keys")] if present("id_deputado") else []),
    )
    if rosters is not None:
        stats = rosters.join(stats, by, "left").fillna(0)
    zero = F.lit(0)
    rules = [
        _rule("not_empty", None, ERROR, F.when(F.col("rows") == 0, 1).otherwise(0)),
        _rule("required_columns", None, ERROR, F.lit(len(missing))),
        _rule("not_null", "id_deputado", ERROR, F.col("null_id_deputado") if present("id_deputado") else zero),
        _rule("not_null", "nome_deputado", ERROR, F.col("null_nome_deputado") if present("nome_deputado") else zero),
        _rule("key_unique", "id_deputado", ERROR, F.col("rows") - F.col("keys") if present("id_deputado") else zero),
    ]
    return stats.select(*by, F.inline(F.array(*rules)))


# --- expenses ----------------------------------------------------------------

EXPENSE_RULES = (
    ["not_empty", "required_columns"]
    + ["not_null"] * 4
    + ["year_matches", "month_matches"]
    + ["money_not_null"] * 3
    + ["money_negative"] * 3
    + ["key_unique"]
)


def expense_report(expenses: DataFrame, periods: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The expense suite per reference period: fifteen rules in order.

    ``periods`` lists the requested periods (``ano_referencia``,
    ``mes_referencia``, and ``listed``: whether the period has a snapshot).
    A listed period without rows fails only not_empty; a period without a
    snapshot gets a single ``exists`` row instead. Further key columns of both
    tables can be named in ``by``, where a period was extracted several times.

    Rule counts are first summed per (period, expense key), which also
    yields the distinct-key count for key_unique, then per period: two
    map-side-combined aggregations, no distinct expansion.
    """
    missing = missing_columns(expenses, EXPENSE_REQUIRED)
    has = set(expenses.columns)
    nulls = [c for c in ("id_deputado", "ano", "mes", "tipo_despesa")]
    counts: dict[str, Column] = {}
    for c in nulls:
        counts[f"null_{c}"] = F.count_if(_is_null(c, expenses)) if c in has else F.lit(0)
    if "ano" in has:
        counts["year"] = F.count_if(F.col("ano").isNotNull() & (F.col("ano") != F.col("ano_referencia")))
    if "mes" in has:
        counts["month"] = F.count_if(F.col("mes").isNotNull() & (F.col("mes") != F.col("mes_referencia")))
    for m in MONEY_COLUMNS:
        if m in has:
            counts[f"nullm_{m}"] = F.count_if(_is_null(m, expenses))
            counts[f"neg_{m}"] = F.count_if(F.col(m) < 0)
    key = [k for k in EXPENSE_KEY if k in has]
    scope = [*by, *PERIOD]
    per_key = expenses.groupBy(*scope, *key).agg(
        F.count(F.lit(1)).alias("_rows"), *[v.alias(k) for k, v in counts.items()]
    )
    per_period = per_key.groupBy(*scope).agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        *[F.sum(k).alias(k) for k in counts],
    )
    joined = periods.join(per_period, scope, "left")

    def n(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)) if name in counts or name in ("rows", "keys") else F.lit(0)

    rules = [
        _rule("not_empty", None, ERROR, F.when(n("rows") == 0, 1).otherwise(0)),
        _rule("required_columns", None, ERROR, F.lit(len(missing))),
        *[_rule("not_null", c, ERROR, n(f"null_{c}")) for c in nulls],
        _rule("year_matches", "ano", ERROR, n("year")),
        _rule("month_matches", "mes", ERROR, n("month")),
        *[_rule("money_not_null", m, ERROR, n(f"nullm_{m}")) for m in MONEY_COLUMNS],
        *[_rule("money_negative", m, WARNING, n(f"neg_{m}")) for m in MONEY_COLUMNS],
        _rule("key_unique", None, ERROR, n("rows") - n("keys")),
    ]
    absent = F.array(_rule("exists", None, ERROR, F.lit(1)))
    report = joined.select(*scope, F.inline(F.when(F.col("listed"), F.array(*rules)).otherwise(absent)))
    return report


def requested_periods(manifest_periods: DataFrame, periods: Iterable[Period] | None, spark) -> DataFrame:
    """(ano_referencia, mes_referencia, listed) for the requested periods.

    ``manifest_periods`` holds the distinct (ano_ref, mes_ref) with a
    snapshot. With ``periods`` of ``None`` every listed period is requested.
    """
    listed = manifest_periods.select(
        F.col("ano_ref").cast("bigint").alias("ano_referencia"),
        F.col("mes_ref").cast("bigint").alias("mes_referencia"),
        F.lit(True).alias("listed"),
    )
    if periods is None:
        return listed
    wanted = spark.createDataFrame(
        [as_period(y, m) for y, m in periods], "ano_referencia bigint, mes_referencia bigint"
    )
    on = [wanted[c].eqNullSafe(listed[c]) for c in PERIOD]
    return wanted.join(listed, on, "left").select(*[wanted[c] for c in PERIOD], F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))


# --- gate ------------------------------------------------------------------------

def failed_error_rules(report: DataFrame) -> DataFrame:
    """Rows of failed error rules (small: at most one per rule, column and period)."""
    return report.where((F.col("severity") == ERROR) & ~F.col("passed"))


def enforce(report: DataFrame, table: str) -> None:
    """Raise on the first failed error rule, in report order; warnings are only reported."""
    rows = report.collect()
    for r in rows:
        if r["severity"] == ERROR and not r["passed"]:
            where = f" column {r['column']}" if r["column"] else ""
            raise QualityGateError(f"{table}: rule {r['rule']}{where} failed with {r['violations']} violations")


# --- quarantine --------------------------------------------------------------------

def row_rules() -> list[tuple[str, Column]]:
    """Row-level error rules: (name, condition that breaks it)."""
    return [
        ("null_id_deputado", F.col("id_deputado").isNull()),
        ("null_ano", F.col("ano").isNull()),
        ("null_mes", F.col("mes").isNull()),
        ("null_tipo_despesa", F.col("tipo_despesa").isNull()),
        ("year_mismatch", F.col("ano").isNotNull() & (F.col("ano") != F.col("ano_referencia"))),
        ("month_mismatch", F.col("mes").isNotNull() & (F.col("mes") != F.col("mes_referencia"))),
        ("null_valor_documento", F.col("valor_documento").isNull()),
        ("null_valor_liquido", F.col("valor_liquido").isNull()),
        ("null_valor_glosa", F.col("valor_glosa").isNull()),
    ]


def quarantine_expense_rows(expenses: DataFrame) -> DataFrame:
    """Silver rows breaking a row-level error rule, with every rule they break.

    A per-row projection and filter: no shuffle. Negative amounts are not
    reasons.
    """
    reasons = F.array_sort(
        F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules()]), lambda x: x.isNotNull())
    )
    return (
        expenses.select(*PERIOD, *EXPENSE_KEY, reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def write_quarantine(expenses: DataFrame, path: str) -> DataFrame:
    """Store the rows that ``quarantine_expense_rows`` sets aside under ``path`` and return them read back."""
    broken = quarantine_expense_rows(expenses)
    broken.write.mode("overwrite").parquet(path)
    return expenses.sparkSession.read.schema(broken.schema).parquet(path)


# --- Reference SQL (DuckDB dialect), over the tables of ``plans.silver`` -------------

QUALITY_REPORT_MEMBERS_SQL = """WITH s AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE id_deputado IS NULL) AS null_id,
    count(*) FILTER (WHERE nome_deputado IS NULL) AS null_nome,
    count(DISTINCT coalesce(CAST(id_deputado AS VARCHAR), '<null>')) AS keys
  FROM silver_members
), r AS (
  SELECT 1 AS o, 'not_empty' AS rule, CAST(NULL AS VARCHAR) AS "column", CASE WHEN n = 0 THEN 1 ELSE 0 END AS v FROM s
  UNION ALL SELECT 2, 'required_columns', NULL, 0 FROM s
  UNION ALL SELECT 3, 'not_null', 'id_deputado', null_id FROM s
  UNION ALL SELECT 4, 'not_null', 'nome_deputado', null_nome FROM s
  UNION ALL SELECT 5, 'key_unique', 'id_deputado', n - keys FROM s
)
SELECT rule, "column", 'error' AS severity, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM r"""


def _expense_report_sql() -> str:
    rules = [
        ("not_empty", None, "error", "CASE WHEN coalesce(a.n, 0) = 0 THEN 1 ELSE 0 END"),
        ("required_columns", None, "error", "0"),
    ]
    rules += [("not_null", c, "error", f"coalesce(a.null_{c}, 0)") for c in ("id_deputado", "ano", "mes", "tipo_despesa")]
    rules += [("year_matches", "ano", "error", "coalesce(a.year_bad, 0)"), ("month_matches", "mes", "error", "coalesce(a.month_bad, 0)")]
    rules += [("money_not_null", m, "error", f"coalesce(a.null_{m}, 0)") for m in MONEY_COLUMNS]
    rules += [("money_negative", m, "warning", f"coalesce(a.neg_{m}, 0)") for m in MONEY_COLUMNS]
    rules += [("key_unique", None, "error", "coalesce(a.n, 0) - coalesce(a.keys, 0)")]
    selects = []
    for rule, col, sev, expr in rules:
        c = f"'{col}'" if col else "CAST(NULL AS VARCHAR)"
        selects.append(
            f"SELECT p.ano_referencia, p.mes_referencia, '{rule}' AS rule, {c} AS \"column\", '{sev}' AS severity, "
            f"CAST({expr} AS BIGINT) AS violations FROM p LEFT JOIN a USING (ano_referencia, mes_referencia)"
        )
    aggs = ", ".join(
        [f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in ("id_deputado", "ano", "mes", "tipo_despesa")]
        + [f"count(*) FILTER (WHERE {m} IS NULL) AS null_{m}" for m in MONEY_COLUMNS]
        + [f"count(*) FILTER (WHERE {m} < 0) AS neg_{m}" for m in MONEY_COLUMNS]
    )
    body = "\nUNION ALL\n".join(selects)
    return f"""WITH p AS (
  SELECT DISTINCT CAST(ano_ref AS BIGINT) AS ano_referencia, CAST(mes_ref AS BIGINT) AS mes_referencia
  FROM snapshot_manifest WHERE entity = 'despesas'
), a AS (
  SELECT ano_referencia, mes_referencia, count(*) AS n,
    count(DISTINCT (id_deputado, ano, mes, cod_documento, cod_lote, parcela)) AS keys,
    count(*) FILTER (WHERE ano IS NOT NULL AND ano <> ano_referencia) AS year_bad,
    count(*) FILTER (WHERE mes IS NOT NULL AND mes <> mes_referencia) AS month_bad,
    {aggs}
  FROM silver_expenses GROUP BY ano_referencia, mes_referencia
), r AS (
{body}
)
SELECT *, violations = 0 AS passed FROM r"""


QUALITY_REPORT_EXPENSES_SQL = _expense_report_sql()

QUARANTINE_EXPENSE_ROWS_SQL = """WITH r AS (
  SELECT ano_referencia, mes_referencia, id_deputado, ano, mes, cod_documento, cod_lote, parcela,
    list_sort(list_filter([
      CASE WHEN id_deputado IS NULL THEN 'null_id_deputado' END,
      CASE WHEN ano IS NULL THEN 'null_ano' END,
      CASE WHEN mes IS NULL THEN 'null_mes' END,
      CASE WHEN tipo_despesa IS NULL THEN 'null_tipo_despesa' END,
      CASE WHEN ano IS NOT NULL AND ano <> ano_referencia THEN 'year_mismatch' END,
      CASE WHEN mes IS NOT NULL AND mes <> mes_referencia THEN 'month_mismatch' END,
      CASE WHEN valor_documento IS NULL THEN 'null_valor_documento' END,
      CASE WHEN valor_liquido IS NULL THEN 'null_valor_liquido' END,
      CASE WHEN valor_glosa IS NULL THEN 'null_valor_glosa' END], lambda x: x IS NOT NULL)) AS reasons
  FROM silver_expenses
)
SELECT * FROM r WHERE len(reasons) > 0"""
