"""Months in which a member's level of spending changed for good.

A member's monthly net is cut into runs so that the squared deviations from
each run's mean, plus a price for every run, add up to the least. The price
follows the usual month-to-month variation, so noise alone gives no break.
Spark adds up the months; a member's series has one value a month and is cut
in one go.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.schemas import PERIOD

SHORTEST_RUN = 3
RUNS = "array<struct<place:int,periodos:bigint,media_antes:double,media_depois:double>>"


def run_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the runs of the cheapest cut begin, 0 first; of equal cost the fewest runs, then the earliest cuts."""
    count = len(values)
    if count < 2 * SHORTEST_RUN:
        return [0]
    level = values - values[0]  # a constant series gives exact zeros
    price = penalty * math.log(count) * float(np.mean(np.diff(level) ** 2)) / 2
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))).tolist() for x in (level, level**2))
    slack = 1e-12 * squares[-1]
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * count
    for end in range(SHORTEST_RUN, count + 1):
        for start in range(end - SHORTEST_RUN + 1):
            if best[start] is None:
                continue
            deviation = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, starts = best[start][0] + deviation + price, [*best[start][1], start]
            held = best[end]
            if held is None or cost < held[0] - slack or (
                cost <= held[0] + slack and (len(starts), starts) < (len(held[1]), held[1])
            ):
                best[end] = cost, starts
    return best[count][1]


def breaks(places: list[int], nets: list[float], penalty: float) -> list[tuple[int, int, float, float]]:
    """(place, values, mean before, mean from then on) of each run but the first; months without a value are zero."""
    values = np.zeros(places[-1] - places[0] + 1)
    values[np.array(places) - places[0]] = nets
    edges = [*run_starts(values, penalty), len(values)]
    means = [float(values[a:b].mean()) for a, b in zip(edges, edges[1:])]
    return [(places[0] + edges[i], edges[i + 1] - edges[i], means[i - 1], means[i]) for i in range(1, len(means))]


def member_spending_breaks(fact: DataFrame, penalty: float = 3) -> DataFrame:
    """One row per lasting change: member, month it began, months it lasted, mean before and after."""
    monthly = fact.groupBy("id_deputado", *PERIOD).agg(F.coalesce(F.sum("valor_liquido"), F.lit(0)).cast("double").alias("net"))
    # One row per month of the fact, so one task numbers them.
    months = monthly.select(*PERIOD).distinct().withColumn("place", F.row_number().over(Window.orderBy(*PERIOD)))
    series = monthly.where(F.col("id_deputado").isNotNull()).join(months, PERIOD).groupBy("id_deputado").agg(
        F.sort_array(F.collect_list(F.struct("place", "net"))).alias("values")
    )

    def cut(places: pd.Series, nets: pd.Series) -> pd.Series:
        names = ("place", "periodos", "media_antes", "media_depois")
        return pd.Series([[dict(zip(names, b)) for b in breaks(list(p), list(n), penalty)] for p, n in zip(places, nets)])

    found = series.select("id_deputado", F.inline(F.pandas_udf(cut, RUNS)(F.col("values.place"), F.col("values.net"))))
    return found.join(months, "place").select("id_deputado", *PERIOD, "periodos", "media_antes", "media_depois")
