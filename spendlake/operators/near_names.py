"""Supplier names that differ only by spelling.

Two names at most ``d`` edits apart share a stretch: cut the shorter one in
``d + 1`` pieces, and one of them stands unchanged in the other, at most ``d``
places away. Names therefore meet by equal stretches instead of all by all,
and only those that meet are compared in full. No pair can be missed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain_form(name: str) -> str:
    """Lower case without accents, every run of white space as one space and none at the ends."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


def _plain_forms(names: pd.Series) -> pd.Series:
    return names.map(plain_form)


def _piece(size: str, number: str, pieces: int) -> tuple[str, str]:
    """SQL of the start, from 0, and the length of a piece of a text of ``size`` characters."""
    start = f"({size} * {number} div {pieces})"
    return start, f"({size} * ({number} + 1) div {pieces} - {start})"


def near_texts(texts: DataFrame, max_distance: int) -> DataFrame:
    """(a, b, distance) for all pairs of different rows of ``texts`` (column plain, distinct) within ``max_distance`` edits."""
    pieces = max_distance + 1
    start, length = _piece("length(plain)", "i", pieces)
    stored = texts.select(
        F.col("plain").alias("a"),
        F.expr(f"explode(transform(sequence(0, {max_distance}), i -> struct(length(plain) as size, i as number, "
               f"substring(plain, cast({start} + 1 as int), cast({length} as int)) as piece)))").alias("key"),
    )
    start, length = _piece("size", "i", pieces)
    # Every place in the longer text where a piece of a text of ``size`` characters can stand.
    places = f"sequence(greatest({start} - {max_distance}, 0), least({start} + {max_distance}, length(plain) - {length}))"
    asked = texts.select(
        F.col("plain").alias("b"),
        F.expr(f"explode(array_distinct(flatten(flatten(transform(sequence(greatest(length(plain) - {max_distance}, 0), length(plain)), "
               f"size -> transform(sequence(0, {max_distance}), i -> transform({places}, at -> struct(size, i as number, "
               f"substring(plain, cast(at + 1 as int), cast({length} as int)) as piece))))))))").alias("key"),
    )
    met = stored.join(asked, "key").where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return met.withColumn("distance", F.levenshtein("a", "b", max_distance)).where("distance >= 0")


def supplier_near_names(fact: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of supplier names at most ``max_distance`` edits apart, with their spend and whether they share a tax id."""
    names = fact.where(F.col("nome_fornecedor").isNotNull()).groupBy("nome_fornecedor", "cnpj_cpf_fornecedor").agg(F.sum("valor_liquido").alias("net"))
    totals = names.groupBy("nome_fornecedor").agg(F.sum("net").cast("decimal(28,2)").alias("net"))
    totals = totals.withColumn("plain", F.pandas_udf(_plain_forms, "string")("nome_fornecedor"))
    near = near_texts(totals.select("plain").distinct(), max_distance)
    same = totals.select(F.col("plain").alias("a"), F.col("plain").alias("b"), F.lit(0).alias("distance")).distinct()
    side = lambda end: totals.select(F.col("plain").alias(end), F.col("nome_fornecedor").alias(f"_{end}"), F.col("net").alias(f"net_{end}"))
    pairs = near.union(near.select("b", "a", "distance")).union(same).join(side("a"), "a").join(side("b"), "b").where("_a < _b")
    taxed = names.where("cnpj_cpf_fornecedor <> ''")
    shared = (
        pairs.select("_a", "_b")
        .join(taxed.select(F.col("nome_fornecedor").alias("_a"), "cnpj_cpf_fornecedor"), "_a")
        .join(taxed.select(F.col("nome_fornecedor").alias("_b"), "cnpj_cpf_fornecedor"), ["_b", "cnpj_cpf_fornecedor"])
        .select("_a", "_b", F.lit(True).alias("_shared")).distinct()
    )
    return pairs.join(shared, ["_a", "_b"], "left").select(
        F.col("_a").alias("nome_a"), F.col("_b").alias("nome_b"), F.col("distance").cast("int").alias("distancia"),
        F.coalesce("_shared", F.lit(False)).alias("mesmo_cnpj"), F.col("net_a").alias("liquido_a"), F.col("net_b").alias("liquido_b"),
    )


# Reference SQL (DuckDB dialect), over the tables of ``plans.silver``: every name against every other.
SUPPLIER_NEAR_NAMES_SQL = """WITH t AS (
  SELECT nome_fornecedor AS nome, CAST(sum(valor_liquido) AS DECIMAL(28,2)) AS net,
    trim(regexp_replace(lower(strip_accents(nome_fornecedor)), '\\s+', ' ', 'g')) AS plain,
    list(DISTINCT cnpj_cpf_fornecedor) FILTER (WHERE cnpj_cpf_fornecedor <> '') AS ids
  FROM fact_expenses WHERE nome_fornecedor IS NOT NULL GROUP BY nome_fornecedor
)
SELECT a.nome AS nome_a, b.nome AS nome_b, CAST(levenshtein(a.plain, b.plain) AS INTEGER) AS distancia,
  coalesce(list_has_any(a.ids, b.ids), false) AS mesmo_cnpj, a.net AS liquido_a, b.net AS liquido_b
FROM t a JOIN t b ON a.nome < b.nome AND abs(length(a.plain) - length(b.plain)) <= 2
WHERE levenshtein(a.plain, b.plain) <= 2"""
