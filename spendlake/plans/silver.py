"""Silver: typed, deduplicated members and expenses built from raw snapshots.

``silver_members`` keeps the first record per member id of the newest roster
snapshot. ``silver_expenses`` keeps, per reference period, the last record
per expense key of that period's newest snapshot. Both are lazy; writers
live in ``spendlake.sources.lake``.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from spendlake.operators.cleanse import typed_expenses, typed_members
from spendlake.operators.dedup import keep_first, keep_last
from spendlake.schemas import EXPENSE_KEY, MEMBER_KEY, PERIOD, SILVER_EXPENSE_COLUMNS, SILVER_MEMBER_COLUMNS
from spendlake.sources.snapshots import Period, newest_expense_rows, newest_roster_rows


def typed_member_records(roster_raw: DataFrame, load_ts: datetime) -> DataFrame:
    """Every record of the newest roster snapshot, typed, repeats kept."""
    return typed_members(newest_roster_rows(roster_raw), load_ts)


def silver_members(roster_raw: DataFrame, load_ts: datetime) -> DataFrame:
    """Silver members: newest snapshot, first record per ``id_deputado``."""
    typed = typed_member_records(roster_raw, load_ts)
    return keep_first(typed, MEMBER_KEY).select(*SILVER_MEMBER_COLUMNS)


def typed_expense_records(
    expense_raw: DataFrame,
    manifest: DataFrame,
    load_ts: datetime,
    periods: Iterable[Period] | None = None,
) -> DataFrame:
    """Every record of each period's newest expense snapshot, typed, with ``arrival``."""
    return typed_expenses(newest_expense_rows(expense_raw, manifest, periods), load_ts)


def dedup_expenses(typed: DataFrame) -> DataFrame:
    """Last record per (reference period, expense key), in Silver column order."""
    return keep_last(typed, PERIOD + EXPENSE_KEY).select(*SILVER_EXPENSE_COLUMNS)


def silver_expenses(
    expense_raw: DataFrame,
    manifest: DataFrame,
    load_ts: datetime,
    periods: Iterable[Period] | None = None,
) -> DataFrame:
    """Silver expenses for the given periods (all manifest periods by default)."""
    return dedup_expenses(typed_expense_records(expense_raw, manifest, load_ts, periods))


# --- Reference SQL (DuckDB dialect) ------------------------------------------
# The same Silver and Gold tables stated as plain SQL over the raw tables, used
# by the tests to check the DataFrame plans. ``LOAD_TS_SQL`` is the load time
# the named jobs stamp.

LOAD_TS_SQL = "TIMESTAMP '2027-01-01 00:00:00'"


def _whole_sql(c: str) -> str:
    wide = f"TRY_CAST({c} AS DECIMAL(38,10))"
    fractional = r"regexp_matches(" + c + r", '^\s*[+-]?[0-9]*\.[0-9]*[1-9][0-9]*\s*$')"
    return f"CASE WHEN {wide} = floor({wide}) AND NOT {fractional} THEN TRY_CAST({wide} AS BIGINT) END"


def _cast_sql(raw: str, kind: str) -> str:
    if kind == "int":
        return _whole_sql(raw)
    if kind == "money":
        return f"TRY_CAST({raw} AS DECIMAL(18,2))"
    if kind == "date":
        prefix = f"regexp_extract({raw}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)"
        return f"TRY_CAST(NULLIF({prefix}, '') AS DATE)"
    return raw


def _typed_select_sql(renames: dict, types: dict) -> str:
    source_of = {t: r for r, t in renames.items()}
    return ",\n    ".join(f"{_cast_sql(source_of[t], kind)} AS {t}" for t, (_, kind) in types.items())


def _silver_ctes_sql() -> str:
    from spendlake.schemas import (
        DIM_MEMBER_COLUMNS,
        EXPENSE_RENAMES,
        EXPENSE_TYPES,
        FACT_COLUMNS,
        MEMBER_RENAMES,
        MEMBER_TYPES,
    )

    exp_key = ", ".join(PERIOD + EXPENSE_KEY)
    return f"""
newest_expense_snapshots AS (
  SELECT ano_ref, mes_ref, max(dt_carga) AS dt_carga
  FROM snapshot_manifest WHERE entity = 'despesas' GROUP BY ano_ref, mes_ref
),
typed_expense_records AS (
  SELECT arrival,
    {_typed_select_sql(EXPENSE_RENAMES, EXPENSE_TYPES)},
    CAST(r.ano_ref AS BIGINT) AS ano_referencia,
    CAST(r.mes_ref AS BIGINT) AS mes_referencia,
    {LOAD_TS_SQL} AS data_carga
  FROM expense_raw r
  JOIN newest_expense_snapshots n USING (ano_ref, mes_ref, dt_carga)
),
silver_expenses AS (
  SELECT {", ".join(SILVER_EXPENSE_COLUMNS)}
  FROM typed_expense_records
  QUALIFY row_number() OVER (PARTITION BY {exp_key} ORDER BY arrival DESC) = 1
),
fact_expenses AS (SELECT {", ".join(FACT_COLUMNS)} FROM silver_expenses),
typed_member_records AS (
  SELECT arrival,
    {_typed_select_sql(MEMBER_RENAMES, MEMBER_TYPES)},
    {LOAD_TS_SQL} AS data_carga
  FROM roster_raw WHERE dt_carga = (SELECT max(dt_carga) FROM roster_raw)
),
silver_members AS (
  SELECT {", ".join(SILVER_MEMBER_COLUMNS)}
  FROM typed_member_records
  QUALIFY row_number() OVER (PARTITION BY id_deputado ORDER BY arrival) = 1
),
dim_member AS (SELECT DISTINCT {", ".join(DIM_MEMBER_COLUMNS)} FROM silver_members)
"""


SILVER_CTES_SQL = _silver_ctes_sql()


def with_silver_sql(body: str) -> str:
    """A query over the Silver/Gold tables, prefixed with their definitions."""
    text = body.lstrip()
    if text[:5].upper() == "WITH ":
        return f"WITH {SILVER_CTES_SQL},\n{text[5:]}"
    return f"WITH {SILVER_CTES_SQL}\n{text}"


TYPED_MEMBER_RECORDS_SQL = with_silver_sql("SELECT * FROM typed_member_records")
SILVER_MEMBERS_SQL = with_silver_sql("SELECT * FROM silver_members")
TYPED_EXPENSE_RECORDS_SQL = with_silver_sql("SELECT * FROM typed_expense_records")
SILVER_EXPENSES_SQL = with_silver_sql("SELECT * FROM silver_expenses")
