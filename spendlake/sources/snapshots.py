"""Choosing snapshots.

Every extraction writes a snapshot of an entity (per reference period for
expenses) stamped with its load day ``dt_carga``. Only the newest snapshot
counts; snapshots are never merged. The newest is chosen from the
*manifest*, the list of snapshots written, never from the rows: a newer
snapshot with no rows must still win over an older one with rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPENSES_ENTITY = "despesas"
ROSTER_ENTITY = "deputados"

Period = tuple[int, int]


def as_period(year, month) -> tuple:
    """A (year, month) pair as plain ints; a missing part stays ``None``."""
    return (None if year is None else int(year), None if month is None else int(month))


def sort_periods(periods) -> list:
    """Periods in time order, missing parts first."""
    return sorted(periods, key=lambda p: tuple((v is not None, v or 0) for v in p))


def period_filter(periods: Iterable[Period] | None, year: str = "ano_ref", month: str = "mes_ref") -> Column:
    """Predicate selecting the given (year, month) periods; all when ``None``.

    Written as a disjunction of null-safe equalities so that Parquet scans
    and partition pruning can use it; a period with a missing part matches
    rows whose part is null.
    """
    if periods is None:
        return F.lit(True)
    preds = [
        F.col(year).eqNullSafe(F.lit(y)) & F.col(month).eqNullSafe(F.lit(m))
        for y, m in (as_period(*p) for p in periods)
    ]
    if not preds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, preds)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key equals a null key, keeping one copy of each key.

    Manifest periods may have a missing year or month; such a period is
    still one group and must meet its own rows.
    """
    a, b = left.alias("_nsl"), right.alias("_nsr")
    cond = [F.col(f"_nsl.{k}").eqNullSafe(F.col(f"_nsr.{k}")) for k in keys]
    joined = a.join(b, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    keys_out = [F.coalesce(F.col(f"_nsl.{k}"), F.col(f"_nsr.{k}")).alias(k) for k in keys]
    rest_left = [F.col(f"_nsl.{c}") for c in left.columns if c not in keys]
    rest_right = [F.col(f"_nsr.{c}") for c in right.columns if c not in keys]
    return joined.select(*keys_out, *rest_left, *rest_right)


def expense_snapshot_list(manifest: DataFrame, periods: Iterable[Period] | None = None) -> DataFrame:
    """Distinct expense snapshots listed in the manifest: (ano_ref, mes_ref, dt_carga)."""
    return (
        manifest.where((F.col("entity") == EXPENSES_ENTITY) & period_filter(periods))
        .select("ano_ref", "mes_ref", "dt_carga")
        .distinct()
    )


def newest_expense_snapshots(manifest: DataFrame, periods: Iterable[Period] | None = None) -> DataFrame:
    """One row per listed period: its newest load day, whatever the snapshot holds."""
    return (
        manifest.where((F.col("entity") == EXPENSES_ENTITY) & period_filter(periods))
        .groupBy("ano_ref", "mes_ref")
        .agg(F.max("dt_carga").alias("dt_carga"))
    )


def newest_expense_rows(
    expense_raw: DataFrame, manifest: DataFrame, periods: Iterable[Period] | None = None
) -> DataFrame:
    """Raw expense rows of each period's newest snapshot.

    A left-semi join against the per-period newest load day (one row per
    period, so Spark broadcasts it when its size allows). An empty newest
    snapshot contributes no rows: an older one never stands in for it.
    """
    newest = newest_expense_snapshots(manifest, periods)
    rows = expense_raw.where(period_filter(periods))
    return rows.join(newest, ["ano_ref", "mes_ref", "dt_carga"], "left_semi")


def newest_roster_rows(roster_raw: DataFrame) -> DataFrame:
    """Records of the newest roster snapshot (greatest ``dt_carga``)."""
    newest_day = roster_raw.agg(F.max("dt_carga")).scalar()
    return roster_raw.where(F.col("dt_carga") == newest_day)
