"""Amounts of a category that shift between two snapshots of a period.

The amounts of each snapshot, category and field are reduced to a quantile
sketch of ``STEPS`` values. Sketches merge, so no amount is shuffled for them.
Two sketches are compared by the greatest difference between their cumulative
shares (the Kolmogorov-Smirnov distance), whose error is at most 0.01.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.operators.changes import snapshot_pairs
from spendlake.operators.cleanse import typed_expenses
from spendlake.operators.dedup import keep_last
from spendlake.schemas import EXPENSE_KEY, MONEY_COLUMNS
from spendlake.sources.snapshots import expense_snapshot_list

STEPS = 200
SNAPSHOT = ["ano_ref", "mes_ref", "dt_carga"]


def greatest_difference(before: Column, after: Column) -> Column:
    """The greatest difference between the cumulative shares of two arrays of ``STEPS`` quantiles."""
    marked = lambda values, step: F.transform(values, lambda x: F.struct(x.cast("double").alias("x"), F.lit(step).alias("step")))
    start = F.struct(F.lit(None).cast("double").alias("x"), F.lit(0).alias("lead"), F.lit(0).alias("most"))

    def pass_by(seen: Column, mark: Column) -> Column:
        # Equal amounts count together, so the lead is only looked at once a greater amount comes.
        most = F.when(seen["x"] < mark["x"], F.greatest(seen["most"], F.abs(seen["lead"]))).otherwise(seen["most"])
        return F.struct(mark["x"].alias("x"), (seen["lead"] + mark["step"]).alias("lead"), most.alias("most"))

    return F.aggregate(F.array_sort(F.concat(marked(before, 1), marked(after, -1))), start, pass_by, lambda seen: seen["most"] / STEPS)


def snapshot_amount_shifts(expense_raw: DataFrame, manifest: DataFrame, load_ts: datetime) -> DataFrame:
    """Per snapshot, category and money field: counts, medians and distance to the period's previous snapshot.

    ``deslocado`` marks distances beyond 0.1 plus what chance explains at a level of one percent.
    """
    snapshots = expense_snapshot_list(manifest)
    rows = expense_raw.join(snapshots, SNAPSHOT, "left_semi")
    cleaned = keep_last(typed_expenses(rows, load_ts, keep=[*SNAPSHOT, "arrival"]), [*SNAPSHOT, *EXPENSE_KEY])
    grid = F.array(*[F.lit(step / STEPS) for step in range(1, STEPS + 1)])
    sketch = lambda c: F.struct(F.lit(c).alias("campo"), F.count(c).alias("n"), F.percentile_approx(c, grid, F.lit(10_000)).alias("q"))
    sketches = cleaned.groupBy(*SNAPSHOT, "tipo_despesa").agg(F.array(*[sketch(c) for c in MONEY_COLUMNS]).alias("fields"))
    sketches = sketches.select(*SNAPSHOT, "tipo_despesa", F.inline("fields")).where("n > 0")

    later = sketches.join(snapshot_pairs(snapshots, SNAPSHOT[:2]), SNAPSHOT)
    earlier = sketches.select(
        F.col("ano_ref").alias("_ano"), F.col("mes_ref").alias("_mes"), F.col("dt_carga").alias("_dt"), F.col("tipo_despesa").alias("_tipo"),
        F.col("campo").alias("_campo"), F.col("n").alias("n_antes"), F.col("q").alias("_q"),
    )
    same = (
        (F.col("ano_ref") == F.col("_ano")) & (F.col("mes_ref") == F.col("_mes")) & (F.col("previous_dt_carga") == F.col("_dt"))
        & F.col("tipo_despesa").eqNullSafe(F.col("_tipo")) & (F.col("campo") == F.col("_campo"))
    )
    middle = lambda q: F.col(q)[STEPS // 2 - 1].cast("double")
    compared = later.join(earlier, same).select(
        *SNAPSHOT, "previous_dt_carga", "tipo_despesa", "campo", "n_antes", F.col("n").alias("n_depois"),
        middle("_q").alias("mediana_antes"), middle("q").alias("mediana_depois"),
        greatest_difference(F.col("_q"), F.col("q")).alias("distancia"),
    )
    chance = 1.63 * F.sqrt(1 / F.col("n_antes") + 1 / F.col("n_depois"))
    return compared.withColumn("deslocado", F.col("distancia") > 0.1 + chance)
