"""Typing raw records: rename, conform to a column list, and cast.

One ``select`` does all of it, so Catalyst prunes every raw column that is
not needed and the casts run in generated code.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.functions.casts import cast_kind
from spendlake.schemas import EXPENSE_RENAMES, EXPENSE_TYPES, MEMBER_RENAMES, MEMBER_TYPES


def _raw_or_null(df: DataFrame, name: str) -> Column:
    """The raw text column, or a typed null when the input lacks it."""
    if name in df.columns:
        return F.col(name).cast("string")
    return F.lit(None).cast(T.StringType())


def conform(df: DataFrame, renames: dict[str, str], types: dict, keep: list[str] | None = None) -> list[Column]:
    """Columns that rename, cast and order raw fields to a typed schema.

    ``renames`` maps raw field to target column; ``types`` maps target column
    to ``(type, cast kind)`` and fixes the order. Missing fields become typed
    nulls and fields not listed are dropped.
    """
    source_of = {target: raw for raw, target in renames.items()}
    cols = [F.col(c) for c in (keep or [])]
    for target, (dtype, kind) in types.items():
        raw = _raw_or_null(df, source_of[target])
        cols.append(cast_kind(raw, kind).cast(dtype).alias(target))
    return cols


def load_stamp(load_ts: datetime) -> Column:
    """The load time of a table as a timestamp literal (one value for every row)."""
    return F.lit(load_ts).cast(T.TimestampType()).alias("data_carga")


def typed_members(roster_rows: DataFrame, load_ts: datetime, keep: list[str] | None = None) -> DataFrame:
    """Roster records renamed and cast to the Silver member schema, with ``arrival``.

    Ids are bigint when their text is a whole number (``12`` and ``12.0`` are
    the same member); text is passed through unchanged.
    """
    return roster_rows.select(*conform(roster_rows, MEMBER_RENAMES, MEMBER_TYPES, keep or ["arrival"]), load_stamp(load_ts))


def typed_expenses(expense_rows: DataFrame, load_ts: datetime, keep: list[str] | None = None) -> DataFrame:
    """Expense records renamed and cast to the Silver expense schema.

    Keeps ``arrival`` for deduplication and stamps the reference period the
    snapshot was extracted for (``ano_ref``/``mes_ref``) as
    ``ano_referencia``/``mes_referencia``; the record's own ``ano``/``mes``
    keep their values.
    """
    cols = conform(expense_rows, EXPENSE_RENAMES, EXPENSE_TYPES, keep or ["arrival"])
    cols += [
        F.col("ano_ref").cast("bigint").alias("ano_referencia"),
        F.col("mes_ref").cast("bigint").alias("mes_referencia"),
        load_stamp(load_ts),
    ]
    return expense_rows.select(*cols)
