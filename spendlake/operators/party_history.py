"""Spend by the party that a member held when the expense was claimed.

Roster snapshots say who was in which party when they were taken. Each one
holds for a member from its own month up to the next snapshot that lists the
member; the first one also holds for all months before. The fact is added up
by member and month before it meets these intervals.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.operators.changes import typed_roster_by_snapshot
from spendlake.operators.dedup import keep_first
from spendlake.schemas import PERIOD


def party_intervals(roster_raw: DataFrame, load_ts: datetime) -> DataFrame:
    """(id_deputado, sigla_partido, since, until): months counted from year 0, ``until`` excluded, null where open."""
    members = keep_first(typed_roster_by_snapshot(roster_raw, load_ts), ["dt_carga", "id_deputado"])
    month = (F.year("dt_carga") * 12 + F.month("dt_carga")).cast("bigint").alias("month")
    # The last snapshot of a month stands for the month.
    monthly = members.where(F.col("id_deputado").isNotNull()).groupBy("id_deputado", month).agg(
        F.max_by(F.struct("sigla_partido"), "dt_carga").alias("held")
    )
    by_month = Window.partitionBy("id_deputado").orderBy("month")
    return monthly.select(
        "id_deputado",
        "held.sigla_partido",
        F.when(F.row_number().over(by_month) > 1, F.col("month")).alias("since"),
        F.lead("month").over(by_month).alias("until"),
    )


def spend_by_party_at_time(fact: DataFrame, roster_raw: DataFrame, load_ts: datetime) -> DataFrame:
    """Net total, rows and members per party held in the row's reference month; unknown members have none."""
    month = (F.col(PERIOD[0]) * 12 + F.col(PERIOD[1])).alias("month")
    monthly = fact.groupBy("id_deputado", month).agg(F.sum("valor_liquido").alias("net"), F.count(F.lit(1)).alias("n"))
    held = party_intervals(roster_raw, load_ts).withColumnRenamed("id_deputado", "_id")
    inside = (F.col("since").isNull() | (F.col("month") >= F.col("since"))) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    per_member = monthly.join(held, (F.col("id_deputado") == F.col("_id")) & inside, "left").groupBy("sigla_partido", "id_deputado").agg(
        F.sum("net").alias("net"), F.sum("n").alias("n")
    )
    return per_member.groupBy("sigla_partido").agg(
        F.sum("net").cast("decimal(28,2)").alias("total_valor_liquido"),
        F.sum("n").alias("quantidade_despesas"),
        F.count("id_deputado").alias("quantidade_deputados"),
    )


# Reference SQL (DuckDB dialect), over the tables of ``plans.silver``.
SPEND_BY_PARTY_AT_TIME_SQL = """WITH listed AS (
  SELECT dt_carga, TRY_CAST(TRY_CAST(id AS DECIMAL(38,10)) AS BIGINT) AS id_deputado, siglaPartido AS sigla_partido,
    year(dt_carga) * 12 + month(dt_carga) AS loaded
  FROM roster_raw
  QUALIFY row_number() OVER (PARTITION BY dt_carga, TRY_CAST(TRY_CAST(id AS DECIMAL(38,10)) AS BIGINT) ORDER BY arrival) = 1
), f AS (
  SELECT id_deputado, ano_referencia * 12 + mes_referencia AS claimed, sum(valor_liquido) AS net, count(*) AS n
  FROM fact_expenses GROUP BY ALL
), held AS (
  SELECT f.id_deputado, f.net, f.n, l.sigla_partido
  FROM f LEFT JOIN listed l ON f.id_deputado = l.id_deputado
  QUALIFY row_number() OVER (PARTITION BY f.id_deputado, f.claimed ORDER BY CASE WHEN l.loaded <= f.claimed THEN 0 ELSE 1 END,
    CASE WHEN l.loaded <= f.claimed THEN -epoch(l.dt_carga) ELSE epoch(l.dt_carga) END) = 1
)
SELECT sigla_partido, CAST(sum(net) AS DECIMAL(28,2)) AS total_valor_liquido, CAST(sum(n) AS BIGINT) AS quantidade_despesas,
  count(DISTINCT id_deputado) AS quantidade_deputados
FROM held GROUP BY sigla_partido"""
