"""Approximate KPIs and quantiles stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from spendlake import jobs


def test_approx_distinct_counts_within_five_percent(spark, raw_root):
    exact = jobs.kpis_overall(spark, raw_root).first()
    approx = jobs.kpis_approx(spark, raw_root).first()
    assert approx["quantidade_despesas"] == exact["quantidade_despesas"]
    assert approx["total_valor_liquido"] == exact["total_valor_liquido"]
    for c in ("quantidade_deputados", "quantidade_fornecedores", "quantidade_tipos_despesa"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c], c


def test_quantiles_within_one_percent_rank(spark, raw_root):
    fact = jobs.Lake(spark, raw_root).fact()
    values = {}
    for r in fact.where(F.col("valor_liquido").isNotNull()).select("tipo_despesa", "valor_liquido").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    got = {r["tipo_despesa"]: r for r in jobs.net_quantiles_by_category(spark, raw_root).collect()}
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert got[cat][col] in vals[lo - 1 : hi], (cat, q)
