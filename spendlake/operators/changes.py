"""Differences between consecutive snapshots of the roster and of expense periods.

Each snapshot is cleaned on its own exactly as Silver would clean it, then
every snapshot but the oldest is compared with its predecessor by load day
through one full outer join on the natural key. The list of snapshot pairs
is tiny (one row per snapshot) and is joined to the rows, never collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.cleanse import typed_expenses
from spendlake.operators.dedup import keep_first, keep_last
from spendlake.schemas import EXPENSE_KEY, MONEY_COLUMNS
from spendlake.sources.snapshots import expense_snapshot_list


def snapshot_pairs(snapshots: DataFrame, scope: list[str]) -> DataFrame:
    """(scope, dt_carga, previous_dt_carga) for every snapshot but the oldest of its scope."""
    w = Window.partitionBy(*scope).orderBy("dt_carga")
    return (
        snapshots.select(*scope, "dt_carga", F.lag("dt_carga").over(w).alias("previous_dt_carga"))
        .where(F.col("previous_dt_carga").isNotNull())
    )


def _changed(a: Column, b: Column) -> Column:
    """Exact-text inequality where a null differs from any value."""
    return ~a.eqNullSafe(b)


def roster_changes(roster_raw: DataFrame, load_ts: datetime) -> DataFrame:
    """Members who joined, left, or changed party or state between consecutive roster snapshots."""
    typed = typed_roster_by_snapshot(roster_raw, load_ts)
    cleaned = keep_first(typed, ["dt_carga", "id_deputado"]).where(F.col("id_deputado").isNotNull())
    members = cleaned.select("dt_carga", "id_deputado", "nome_deputado", "sigla_partido", "sigla_uf")
    pairs = snapshot_pairs(roster_raw.select("dt_carga").distinct(), [])
    later = members.join(pairs, "dt_carga").select(
        "dt_carga", "previous_dt_carga", "id_deputado",
        *[F.col(c).alias(f"new_{c}") for c in ("nome_deputado", "sigla_partido", "sigla_uf")],
        F.lit(True).alias("_new"),
    )
    earlier = members.withColumnRenamed("dt_carga", "previous_dt_carga").join(pairs, "previous_dt_carga").select(
        "dt_carga", "previous_dt_carga", "id_deputado",
        *[F.col(c).alias(f"old_{c}") for c in ("nome_deputado", "sigla_partido", "sigla_uf")],
        F.lit(True).alias("_old"),
    )
    both = later.join(earlier, ["dt_carga", "previous_dt_carga", "id_deputado"], "full")
    in_new = F.col("_new").isNotNull()
    in_old = F.col("_old").isNotNull()
    events = F.array(
        F.when(in_new & ~in_old, F.struct(F.lit("joined").alias("change"), F.lit(None).cast("string").alias("old_value"), F.col("new_nome_deputado").alias("new_value"))),
        F.when(in_old & ~in_new, F.struct(F.lit("left").alias("change"), F.col("old_nome_deputado").alias("old_value"), F.lit(None).cast("string").alias("new_value"))),
        F.when(in_new & in_old & _changed(F.col("old_sigla_partido"), F.col("new_sigla_partido")), F.struct(F.lit("party").alias("change"), F.col("old_sigla_partido").alias("old_value"), F.col("new_sigla_partido").alias("new_value"))),
        F.when(in_new & in_old & _changed(F.col("old_sigla_uf"), F.col("new_sigla_uf")), F.struct(F.lit("state").alias("change"), F.col("old_sigla_uf").alias("old_value"), F.col("new_sigla_uf").alias("new_value"))),
    )
    exploded = both.select("dt_carga", "previous_dt_carga", "id_deputado", F.explode(events).alias("e"))
    return exploded.where(F.col("e").isNotNull()).select(
        "dt_carga", "previous_dt_carga", "id_deputado", "e.change", "e.old_value", "e.new_value"
    )


def typed_roster_by_snapshot(roster_raw: DataFrame, load_ts: datetime) -> DataFrame:
    """Typed member records of every roster snapshot, keeping ``dt_carga``."""
    from spendlake.operators.cleanse import conform
    from spendlake.schemas import MEMBER_RENAMES, MEMBER_TYPES

    return roster_raw.select(*conform(roster_raw, MEMBER_RENAMES, MEMBER_TYPES, ["dt_carga", "arrival"]))


def expense_snapshot_changes(expense_raw: DataFrame, manifest: DataFrame, load_ts: datetime) -> DataFrame:
    """Per expense snapshot but a period's oldest: keys added, removed, changed and unchanged.

    Every listed snapshot is typed and deduplicated on its own (last record
    per key), then matched to the period's previous snapshot on the expense
    key with nulls equal. An empty snapshot has no rows, so all keys of its
    predecessor count as removed.
    """
    scope = ["ano_ref", "mes_ref"]
    snapshots = expense_snapshot_list(manifest)
    pairs = snapshot_pairs(snapshots, scope)
    rows = expense_raw.join(snapshots, [*scope, "dt_carga"], "left_semi")
    typed = typed_expenses(rows, load_ts, keep=["ano_ref", "mes_ref", "dt_carga", "arrival"])
    deduped = keep_last(typed, [*scope, "dt_carga", *EXPENSE_KEY]).select(
        *scope, "dt_carga", *EXPENSE_KEY, *MONEY_COLUMNS
    )
    later = deduped.join(pairs, [*scope, "dt_carga"]).select(
        *scope, "dt_carga", "previous_dt_carga",
        *[F.col(k).alias(f"n_{k}") for k in EXPENSE_KEY],
        *[F.col(m).alias(f"n_{m}") for m in MONEY_COLUMNS],
        F.lit(True).alias("_new"),
    )
    earlier = (
        deduped.withColumnRenamed("dt_carga", "previous_dt_carga")
        .join(pairs, [*scope, "previous_dt_carga"])
        .select(
            *[F.col(c).alias(f"o_{c}") for c in (*scope, "dt_carga", "previous_dt_carga")],
            *[F.col(k).alias(f"o_{k}") for k in EXPENSE_KEY],
            *[F.col(m).alias(f"o_{m}") for m in MONEY_COLUMNS],
            F.lit(True).alias("_old"),
        )
    )
    cond = [later[c] == earlier[f"o_{c}"] for c in (*scope, "dt_carga", "previous_dt_carga")]
    cond += [later[f"n_{k}"].eqNullSafe(earlier[f"o_{k}"]) for k in EXPENSE_KEY]
    both = later.join(earlier, cond, "full")
    snap = [F.coalesce(F.col(c), F.col(f"o_{c}")).alias(c) for c in (*scope, "dt_carga", "previous_dt_carga")]
    in_new = F.col("_new").isNotNull()
    in_old = F.col("_old").isNotNull()
    differs = F.lit(False)
    for m in MONEY_COLUMNS:
        differs = differs | _changed(F.col(f"n_{m}"), F.col(f"o_{m}"))
    counts = both.groupBy(*snap).agg(
        F.count_if(in_new & ~in_old).alias("added"),
        F.count_if(in_old & ~in_new).alias("removed"),
        F.count_if(in_new & in_old & differs).alias("changed"),
        F.count_if(in_new & in_old & ~differs).alias("unchanged"),
    )
    out = pairs.join(counts, [*scope, "dt_carga", "previous_dt_carga"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        *scope,
        "dt_carga",
        "previous_dt_carga",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("added", "removed", "changed", "unchanged")],
    )


# --- Reference SQL (DuckDB dialect), over the raw tables ----------------------------

def _changes_sql() -> tuple[str, str]:
    from spendlake.plans.silver import _typed_select_sql
    from spendlake.schemas import EXPENSE_RENAMES, EXPENSE_TYPES, MEMBER_RENAMES, MEMBER_TYPES

    roster = f"""WITH typed AS (
  SELECT dt_carga, arrival, {_typed_select_sql(MEMBER_RENAMES, MEMBER_TYPES)} FROM roster_raw
), clean AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY dt_carga, id_deputado ORDER BY arrival) = 1
), snaps AS (
  SELECT dt_carga, lag(dt_carga) OVER (ORDER BY dt_carga) AS prev FROM (SELECT DISTINCT dt_carga FROM roster_raw)
), pairs AS (SELECT * FROM snaps WHERE prev IS NOT NULL),
cur AS (SELECT c.*, p.prev FROM clean c JOIN pairs p USING (dt_carga) WHERE c.id_deputado IS NOT NULL),
old AS (SELECT c.*, p.dt_carga AS nxt FROM clean c JOIN pairs p ON c.dt_carga = p.prev
        WHERE c.id_deputado IS NOT NULL),
j AS (
  SELECT coalesce(cur.dt_carga, old.nxt) AS dt_carga, coalesce(cur.prev, old.dt_carga) AS previous_dt_carga,
    coalesce(cur.id_deputado, old.id_deputado) AS id_deputado,
    cur.id_deputado IS NOT NULL AS in_new, old.id_deputado IS NOT NULL AS in_old,
    cur.nome_deputado AS new_nome, old.nome_deputado AS old_nome,
    cur.sigla_partido AS new_party, old.sigla_partido AS old_party,
    cur.sigla_uf AS new_uf, old.sigla_uf AS old_uf
  FROM cur FULL OUTER JOIN old ON cur.dt_carga = old.nxt AND cur.id_deputado = old.id_deputado
)
SELECT dt_carga, previous_dt_carga, id_deputado, 'joined' AS change, CAST(NULL AS VARCHAR) AS old_value,
  new_nome AS new_value FROM j WHERE in_new AND NOT in_old
UNION ALL SELECT dt_carga, previous_dt_carga, id_deputado, 'left', old_nome, NULL FROM j WHERE in_old AND NOT in_new
UNION ALL SELECT dt_carga, previous_dt_carga, id_deputado, 'party', old_party, new_party FROM j
  WHERE in_new AND in_old AND old_party IS DISTINCT FROM new_party
UNION ALL SELECT dt_carga, previous_dt_carga, id_deputado, 'state', old_uf, new_uf FROM j
  WHERE in_new AND in_old AND old_uf IS DISTINCT FROM new_uf"""

    key = ["id_deputado", "ano", "mes", "cod_documento", "cod_lote", "parcela"]
    on = " AND ".join(f"l.{k} IS NOT DISTINCT FROM o.{k}" for k in key)
    differs = " OR ".join(f"l.{m} IS DISTINCT FROM o.{m}" for m in MONEY_COLUMNS)
    expenses = f"""WITH snaps AS (
  SELECT ano_ref, mes_ref, dt_carga,
    lag(dt_carga) OVER (PARTITION BY ano_ref, mes_ref ORDER BY dt_carga) AS prev
  FROM (SELECT DISTINCT ano_ref, mes_ref, dt_carga FROM snapshot_manifest WHERE entity = 'despesas')
), pairs AS (SELECT * FROM snaps WHERE prev IS NOT NULL),
typed AS (
  SELECT ano_ref, mes_ref, dt_carga, arrival, {_typed_select_sql(EXPENSE_RENAMES, EXPENSE_TYPES)}
  FROM expense_raw
), clean AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY ano_ref, mes_ref, dt_carga, {", ".join(key)} ORDER BY arrival DESC) = 1
), later AS (SELECT c.*, p.prev FROM clean c JOIN pairs p USING (ano_ref, mes_ref, dt_carga)),
earlier AS (SELECT c.*, p.dt_carga AS nxt FROM clean c JOIN pairs p
            ON c.ano_ref = p.ano_ref AND c.mes_ref = p.mes_ref AND c.dt_carga = p.prev),
j AS (
  SELECT coalesce(l.ano_ref, o.ano_ref) AS ano_ref, coalesce(l.mes_ref, o.mes_ref) AS mes_ref,
    coalesce(l.dt_carga, o.nxt) AS dt_carga,
    l.arrival IS NOT NULL AS in_new, o.arrival IS NOT NULL AS in_old, ({differs}) AS differs
  FROM later l FULL OUTER JOIN earlier o
    ON l.ano_ref = o.ano_ref AND l.mes_ref = o.mes_ref AND l.dt_carga = o.nxt AND {on}
), c AS (
  SELECT ano_ref, mes_ref, dt_carga,
    count(*) FILTER (WHERE in_new AND NOT in_old) AS added,
    count(*) FILTER (WHERE in_old AND NOT in_new) AS removed,
    count(*) FILTER (WHERE in_new AND in_old AND differs) AS changed,
    count(*) FILTER (WHERE in_new AND in_old AND NOT differs) AS unchanged
  FROM j GROUP BY ano_ref, mes_ref, dt_carga
)
SELECT p.ano_ref, p.mes_ref, p.dt_carga, p.prev AS previous_dt_carga,
  coalesce(c.added, 0) AS added, coalesce(c.removed, 0) AS removed,
  coalesce(c.changed, 0) AS changed, coalesce(c.unchanged, 0) AS unchanged
FROM pairs p LEFT JOIN c USING (ano_ref, mes_ref, dt_carga)"""
    return roster, expenses


ROSTER_CHANGES_SQL, EXPENSE_SNAPSHOT_CHANGES_SQL = _changes_sql()
