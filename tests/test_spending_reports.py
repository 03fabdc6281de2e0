"""Party history, near names, amount shifts, spending breaks and report tables: known rows, brute force and SQL."""

import bisect
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from spendlake import jobs
from spendlake.operators import amount_shifts, dashboard, near_names, party_history, spending_breaks
from spendlake.plans import report_tables
from spendlake.plans.silver import with_silver_sql

from .compare import assert_matches_sql, assert_same_rows


def test_party_at_time_matches_sql(spark, raw_root, duck):
    assert_matches_sql(jobs.spend_by_party_at_time(spark, raw_root), duck, with_silver_sql(party_history.SPEND_BY_PARTY_AT_TIME_SQL))


def test_party_follows_the_month_of_the_expense(spark):
    roster = spark.createDataFrame(
        [("2025-02-10", 1, "1", "A"), ("2025-02-20", 1, "1.0", "B"), ("2025-04-01", 1, "1", None), ("2025-04-01", 2, "2", "C")],
        "dt_carga string, arrival long, id string, siglaPartido string",
    ).selectExpr("cast(dt_carga as date) dt_carga", "arrival", "id", "siglaPartido")
    rows = [(1, 2024, 12, 1), (1, 2025, 3, 2), (1, 2025, 4, 4), (2, 2025, 1, 8), (9, 2025, 1, 16), (None, 2025, 1, 32)]
    fact = spark.createDataFrame(rows, "id_deputado long, ano_referencia long, mes_referencia long, valor_liquido decimal(18,0)".replace(
        "decimal(18,0)", "long")).selectExpr("*", "cast(valor_liquido as decimal(18,2)) v").drop("valor_liquido").withColumnRenamed("v", "valor_liquido")
    found = {r[0]: (int(r[1]), r[2], r[3]) for r in party_history.spend_by_party_at_time(fact, roster, jobs.DEFAULT_LOAD_TS).collect()}
    assert found == {"B": (3, 2, 1), None: (52, 3, 2), "C": (8, 1, 1)}


def test_dashboard_cube_is_the_same_from_many_small_tasks(spark, raw_root, duck, monkeypatch):
    monkeypatch.setattr(dashboard, "ROWS_PER_TASK", 500)
    assert_matches_sql(jobs.dashboard_cube(spark, raw_root), duck, with_silver_sql(dashboard.DASHBOARD_CUBE_SQL))


def test_near_names_match_sql(spark, raw_root, duck):
    assert_matches_sql(jobs.supplier_near_names(spark, raw_root), duck, with_silver_sql(near_names.SUPPLIER_NEAR_NAMES_SQL))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_every_near_pair_is_found(spark, most):
    pick = random.Random(most)
    texts = {"", "a", "ab", "é"} | {"".join(pick.choices("ab ", k=pick.randrange(9))) for _ in range(150)}
    expected = {(a, b, distance(a, b)) for a, b in itertools.combinations(sorted(texts), 2) if distance(a, b) <= most}
    found = near_names.near_texts(spark.createDataFrame([(t,) for t in texts], "plain string"), most).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected)


def test_plain_forms():
    assert near_names.plain_form("  AÇÃO\t Ltda ") == near_names.plain_form("ação  ltda") == "acao ltda"


def test_amount_shifts_are_close_to_the_exact_distance(spark):
    pick = np.random.default_rng(1)
    pairs = [
        (pick.lognormal(3, 1, 3000), pick.lognormal(3, 1, 2000)), (pick.lognormal(3, 1, 3000), pick.lognormal(3, 1, 900) * 10),
        ([1.0] * 50, [1.0] * 7), ([1.0], [2.0]), ([5.0] * 30 + [9.0] * 70, [5.0] * 60 + [9.0] * 40),
    ]
    rows = [(n, side, round(float(v), 2)) for n, pair in enumerate(pairs) for side, values in enumerate(pair) for v in values]
    from pyspark.sql import functions as F

    grid = F.array(*[F.lit(i / amount_shifts.STEPS) for i in range(1, amount_shifts.STEPS + 1)])
    values = spark.createDataFrame(rows, "pair int, side int, v double").groupBy("pair").pivot("side", [0, 1]).agg(F.percentile_approx("v", grid, F.lit(10_000)))
    found = {r[0]: r[1] for r in values.select("pair", amount_shifts.greatest_difference(F.col("0"), F.col("1"))).collect()}
    for n, pair in enumerate(pairs):
        a, b = (sorted(round(float(v), 2) for v in values) for values in pair)
        exact = max(abs(bisect.bisect_right(a, x) / len(a) - bisect.bisect_right(b, x) / len(b)) for x in a + b)
        assert abs(found[n] - exact) <= 0.01 + 1e-9, (n, found[n], exact)


def test_amount_shifts_of_all_snapshots(spark, raw_root):
    rows = jobs.snapshot_amount_shifts(spark, raw_root).collect()
    assert rows and len({tuple(r)[:3] + (r["tipo_despesa"], r["campo"]) for r in rows}) == len(rows)
    for r in rows:
        limit = 0.1 + 1.63 * math.sqrt(1 / r["n_antes"] + 1 / r["n_depois"])
        assert r["previous_dt_carga"] < r["dt_carga"] and r["deslocado"] == (r["distancia"] > limit)


def every_cut(values, penalty):
    """The cheapest cut by trying all."""
    price = penalty * math.log(len(values)) * np.mean(np.diff(values) ** 2) / 2
    cuts = []
    for size in range(len(values) // 3):
        for inner in itertools.combinations(range(3, len(values) - 2), size):
            edges = [0, *inner, len(values)]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:]))
                cuts.append((round(cost, 6), size, edges[:-1]))
    return min(cuts)[2]


def test_runs_equal_trying_every_cut():
    pick = np.random.default_rng(4)
    for size in (6, 7, 9, 12, 14):
        for _ in range(6):
            values = pick.integers(0, 40, size) + np.repeat(pick.integers(0, 200, 2), (size // 2, size - size // 2))
            assert spending_breaks.run_starts(values.astype(float), 3) == every_cut(values.astype(float), 3)
    assert spending_breaks.run_starts(np.full(30, 0.1), 3) == [0]


def test_breaks_of_known_members(spark):
    level = lambda member, nets: [(member, 2024 + n // 12, n % 12 + 1, v) for n, v in enumerate(nets) if v is not None]
    rows = level(1, [100, 101] * 6 + [500, 501] * 6) + level(2, [7] * 24) + level(3, [None] * 20 + [1, 900]) + level(None, [1, 2] * 12)
    rows += level(4, [50, 51, 50, 51, 50, None, None, None, None, None, None, 1])
    fact = spark.createDataFrame(rows, "id_deputado long, ano_referencia long, mes_referencia long, valor_liquido long")
    found = [tuple(r) for r in spending_breaks.member_spending_breaks(fact).collect()]
    assert_same_rows(found, [(1, 2025, 1, 12, 100.5, 500.5), (4, 2024, 6, 7, 50.4, 1 / 7)])


def test_report_tables_follow_changes_and_removals(spark, scratch):
    members = spark.createDataFrame([(1, "Ana", "A", "SP"), (2, "Bo", "B", "RJ")], "id_deputado long, nome_deputado string, sigla_partido string, sigla_uf string")
    columns = "id_deputado long, ano long, mes long, tipo_despesa string, nome_fornecedor string, cnpj_cpf_fornecedor string, net long, ano_referencia long, mes_referencia long"

    def expenses(*rows):
        money = [f"cast(net as decimal(18,2)) {c}" for c in ("valor_documento", "valor_liquido", "valor_glosa")]
        return spark.createDataFrame([(*r, 2025, r[2]) for r in rows], columns).selectExpr("*", *money).drop("net")

    first = [(1, 2025, 1, "Fuel", "S", "11", 10), (2, 2025, 1, "Food", "T", None, 5), (1, 2025, 2, "Fuel", "S", "11", 20), (7, 2025, 2, None, "S", "22", 1)]
    update = lambda rows, changed: report_tables.update_report_tables(spark, scratch, members, expenses(*rows), changed).collect()
    kpis = lambda rows: next((int(r["total_valor_liquido"] or 0), r["quantidade_despesas"], r["quantidade_deputados"], r["quantidade_fornecedores"], r["quantidade_tipos_despesa"])
                             for r in rows if r["relatorio"] == "vw_kpis_gerais")
    assert kpis(update(first, [(2025, 1), (2025, 2)])) == (36, 4, 3, 2, 2)
    # January loses member 2 and its category; February, not named as changed, stays.
    rows = update([(1, 2025, 1, "Fuel", "S", "11", 12)], [(2025, 1)])
    assert kpis(rows) == (33, 3, 2, 2, 1)
    by_report = defaultdict(list)
    for r in rows:
        by_report[r["relatorio"]].append(r)
    assert {(r["sigla_partido"], int(r["total_valor_liquido"])) for r in by_report["vw_ranking_partidos"]} == {("A", 32), (None, 1)}
    assert [r["quantidade_deputados"] for r in by_report["vw_evolucao_mensal"] if r["mes"] == 2] == [2]
    # Both periods end up empty: only the totals keep their row.
    empty = expenses((1, 2025, 3, "Fuel", "S", "11", 1)).limit(0)
    rows = report_tables.update_report_tables(spark, scratch, members, empty, [(2025, 1), (2025, 2)]).collect()
    assert [r["relatorio"] for r in rows] == ["vw_kpis_gerais"] and kpis(rows) == (0, 0, 0, 0, 0)
