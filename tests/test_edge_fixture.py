"""A small hand-built lake with the tricky cases: ordering, null keys, casts, unknown members.

All members, suppliers and amounts below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from spendlake.operators import reports, star
from spendlake.plans import silver
from spendlake.schemas import EXPENSE_RAW_FIELDS, MEMBER_RAW_FIELDS

from .compare import assert_same_rows

LOAD = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
DAY = dt.date(2026, 4, 1)

# Roster records in arrival order: (id, nome, siglaPartido, siglaUf).
MEMBERS = [
    ("1", "Ana", "PA", "SP"),
    ("2.0", "João", "PB", "RJ"),  # id as decimal text; non-ASCII name
    ("1", "Ana B", "PB", "SP"),  # repeat of member 1: the first record wins
    ("3", "Ana", "PA", "SP"),  # namesake of member 1
    ("4", "Davi", None, "MG"),  # no party
    ("5", "Eva", "PC", "BA"),  # no expenses
]

# Expense records in arrival order:
# (idDeputado, tipo, codDocumento, codLote, parcela, data, fornecedor, cnpj, bruto, liquido, glosa)
EXPENSES = [
    ("1", "FUEL", "100", "10", "0", "2026-03-02T00:00:00", "Alfa", "001", "100", "100", "0"),
    ("1", "FUEL", "100.0", "10", "0", "2026-03-02T00:00:00", "Alfa", "001", "120", "110", "10"),
    ("1", "AIR", None, "0", "0", "2026-03-03T00:00:00", "Beta", "", "500", "500", "0"),
    ("1", "AIR", "abc", "0", "0", "2026-03-04T00:00:00", "Beta", "", "700", "700", "0"),
    ("2", "AIR", "200", "20", "0", "not-a-date", "Beta", "", "-50", "-50", "0"),
    ("2", "FUEL", "201", "20", "1", "2026-02-27T00:00:00", "ALFA SA", "001", "80.50", "80.50", "0"),
    ("3", "FUEL", "300", "30", "0", "2026-03-05T00:00:00", "Alfa", "001", "40", "40", "0"),
    ("4", "MAIL", "400", "40", "0", "2026-03-06T00:00:00", "Gama", None, "30", "30", "0"),
    ("98", "MAIL", "500", "50", "0", "2026-03-07T00:00:00", None, "002", "20", "20", "0"),
    ("99", "MAIL", "600", "60", "0", "2026-03-08T00:00:00", "Delta", "002", "10", "10", "0"),
]


@pytest.fixture(scope="module")
def tables(spark):
    roster_rows = []
    for i, (mid, nome, party, uf) in enumerate(MEMBERS):
        rec = {f: None for f in MEMBER_RAW_FIELDS}
        rec.update(id=mid, nome=nome, siglaPartido=party, siglaUf=uf, idLegislatura="57")
        roster_rows.append((DAY, i, *[rec[f] for f in MEMBER_RAW_FIELDS]))
    roster = spark.createDataFrame(
        roster_rows, "dt_carga date, arrival bigint, " + ", ".join(f"{f} string" for f in MEMBER_RAW_FIELDS)
    )
    expense_rows = []
    for i, e in enumerate(EXPENSES):
        rec = dict(zip(
            ["idDeputado", "tipoDespesa", "codDocumento", "codLote", "parcela", "dataDocumento",
             "nomeFornecedor", "cnpjCpfFornecedor", "valorDocumento", "valorLiquido", "valorGlosa"], e))
        rec.update(ano="2026", mes="3")
        expense_rows.append((2026, 3, DAY, 0, i, *[rec.get(f) for f in EXPENSE_RAW_FIELDS]))
    expenses = spark.createDataFrame(
        expense_rows,
        "ano_ref int, mes_ref int, dt_carga date, shard bigint, arrival bigint, "
        + ", ".join(f"{f} string" for f in EXPENSE_RAW_FIELDS),
    )
    manifest = spark.createDataFrame(
        [(0, "despesas", 2026, 3, DAY, LOAD, LOAD, 10, [])],
        "shard bigint, entity string, ano_ref int, mes_ref int, dt_carga date, started_at timestamp, "
        "finished_at timestamp, rows_written bigint, failed_members array<bigint>",
    )
    members = silver.silver_members(roster, LOAD)
    exp = silver.silver_expenses(expenses, manifest, LOAD)
    return members, star.dim_member(members), star.fact_expenses(exp), exp


def D(x):
    return Decimal(str(x))


def test_silver_rows(tables):
    members, _, _, exp = tables
    assert sorted(r["nome_deputado"] for r in members.collect()) == ["Ana", "Ana", "Davi", "Eva", "João"]
    rows = {(r["id_deputado"], r["cod_documento"]): r for r in exp.collect()}
    assert len(rows) == 8
    assert rows[(1, 100)]["valor_liquido"] == D("110.00")  # the later copy wins
    assert rows[(1, None)]["valor_documento"] == D("700.00")  # null codes collapse; the last wins
    assert rows[(2, 200)]["data_documento"] is None


def test_dimensions(tables):
    members, _, _, exp = tables
    assert_same_rows(star.dim_party(members).collect(), [("PA",), ("PB",), ("PC",)])
    assert_same_rows(
        star.dim_supplier(exp).collect(), [("001", "Alfa"), ("001", "ALFA SA"), ("", "Beta"), ("002", "Delta")]
    )
    assert_same_rows(star.dim_category(exp).collect(), [("FUEL",), ("AIR",), ("MAIL",)])


def test_views(tables):
    _, dim, fact, _ = tables
    assert_same_rows(reports.kpis_overall(fact).collect(),
                     [(8, 6, 3, 3, D("950.50"), D("940.50"), D("10.00"), 117.5625)])
    assert_same_rows(reports.spend_by_member(fact, dim).collect(), [
        (1, "Ana", "PA", "SP", D(810), 2, 405.0), (2, "João", "PB", "RJ", D("30.5"), 2, 15.25),
        (3, "Ana", "PA", "SP", D(40), 1, 40.0), (4, "Davi", None, "MG", D(30), 1, 30.0),
        (None, None, None, None, D(30), 2, 15.0)])
    assert_same_rows(reports.spend_by_party(fact, dim).collect(),
                     [("PA", D(850), 3, 2), ("PB", D("30.5"), 2, 1), (None, D(60), 3, 3)])
    assert_same_rows(reports.spend_by_state(fact, dim).collect(),
                     [("SP", D(850), 3, 2), ("RJ", D("30.5"), 2, 1), ("MG", D(30), 1, 1), (None, D(30), 2, 2)])
    assert_same_rows(reports.spend_by_supplier(fact).collect(), [
        ("Alfa", "001", D(150), 2, 2), ("ALFA SA", "001", D("80.5"), 1, 1), ("Beta", "", D(650), 2, 2),
        ("Gama", None, D(30), 1, 1), (None, "002", D(20), 1, 1), ("Delta", "002", D(10), 1, 1)])
    assert_same_rows(reports.spend_by_category(fact).collect(), [
        ("AIR", D(650), 2, 325.0), ("FUEL", D("230.5"), 3, 76.83333333333333), ("MAIL", D(60), 3, 20.0)])
    assert_same_rows(reports.monthly_trend(fact).collect(), [(2026, 3, dt.date(2026, 3, 1), D("940.5"), 8, 6)])


def test_ranked_queries(tables):
    _, dim, fact, _ = tables
    assert_same_rows(reports.grand_total(fact).collect(), [(D("940.5"),)])
    assert_same_rows(reports.member_ranking(fact, dim).collect(), [
        ("Ana", "PA", "SP", D(850), 3), ("João", "PB", "RJ", D("30.5"), 2),
        (None, None, None, D(30), 2), ("Davi", None, "MG", D(30), 1)], ordered=True)
    assert_same_rows(reports.category_ranking(fact).collect(),
                     [("AIR", D(650), 2), ("FUEL", D("230.5"), 3), ("MAIL", D(60), 3)], ordered=True)
    assert_same_rows(reports.supplier_ranking(fact).collect(), [
        ("Beta", "", D(650), 2), ("Alfa", "001", D(150), 2), ("ALFA SA", "001", D("80.5"), 1),
        ("Gama", None, D(30), 1), (None, "002", D(20), 1), ("Delta", "002", D(10), 1)], ordered=True)
    assert_same_rows(reports.monthly_totals(fact).collect(), [(2026, 3, D("940.5"), 8)], ordered=True)


def test_quality_passes_with_refund_warnings(spark, tables):
    from spendlake.operators import quality

    members, _, _, exp = tables
    mrep = quality.member_report(members).collect()
    assert all(r["passed"] for r in mrep) and len(mrep) == 5
    periods = spark.createDataFrame([(2026, 3)], "ano_ref int, mes_ref int")
    rep = quality.expense_report(exp, quality.requested_periods(periods, None, spark)).collect()
    assert len(rep) == 15
    failed = [r for r in rep if not r["passed"]]
    assert {(r["rule"], r["column"], r["severity"], r["violations"]) for r in failed} == {
        ("money_negative", "valor_documento", "warning", 1), ("money_negative", "valor_liquido", "warning", 1)}
    quality.enforce(quality.expense_report(exp, quality.requested_periods(periods, None, spark)), "despesas")
