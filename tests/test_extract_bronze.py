"""Extraction into Bronze: unknown fields kept, failures as data, same-day reruns replace."""

import datetime as dt
import json

import pytest

from spendlake.plans import extract

T0 = dt.datetime(2026, 4, 2, 2, 0, tzinfo=dt.timezone.utc)
SCHEMA = (
    "response_id bigint, request_id bigint, endpoint string, member_id bigint, ano int, mes int, "
    "pagina int, itens int, attempt int, requested_at timestamp, status int, body string"
)


def _page(records):
    return json.dumps({"dados": records, "links": []})


@pytest.fixture()
def attempts(spark):
    # Made-up attempts: member 10 succeeds (one record carries a field the schema does not know),
    # member 20 fails on page 2 after three attempts, and the roster has one page.
    rec = {"ano": 2026, "mes": 3, "tipoDespesa": "FUEL", "codDocumento": 1, "valorLiquido": 12.5, "campoNovo": "x"}
    rows = [
        (1, 1, "/deputados/10/despesas", 10, 2026, 3, 1, 100, 1, T0, 200, _page([rec, {**rec, "codDocumento": 2}])),
        (2, 1, "/deputados/10/despesas", 10, 2026, 3, 2, 100, 1, T0, 200, _page([])),
        (3, 2, "/deputados/20/despesas", 20, 2026, 3, 1, 100, 1, T0, 200, _page([{**rec, "codDocumento": 3}])),
        (4, 2, "/deputados/20/despesas", 20, 2026, 3, 2, 100, 1, T0, 503, "busy"),
        (5, 2, "/deputados/20/despesas", 20, 2026, 3, 2, 100, 2, T0, None, None),
        (6, 2, "/deputados/20/despesas", 20, 2026, 3, 2, 100, 3, T0, 404, "gone"),
        (7, 3, "/deputados", None, None, None, 1, 100, 1, T0, 200, _page([{"id": 10, "nome": "Ana"}])),
        (8, 3, "/deputados", None, None, None, 2, 100, 1, T0, 200, _page([])),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_expenses_to_bronze(spark, scratch, attempts):
    day = dt.date(2026, 4, 2)
    bronze, manifest = f"{scratch}/bronze", f"{scratch}/manifest"
    extract.extract_expenses_to_bronze(attempts, bronze, manifest, day)
    rows = extract.read_expense_bronze(spark, bronze).collect()
    assert sorted(r["codDocumento"] for r in rows) == ["1", "2"]
    assert all(json.loads(r["record"])["campoNovo"] == "x" for r in rows)
    assert {r["idDeputado"] for r in rows} == {"10"}
    m = spark.read.parquet(manifest).where("entity = 'despesas'").collect()
    assert [(r["ano_ref"], r["mes_ref"], r["failed_members"], r["rows_written"]) for r in m] == [(2026, 3, [20], 2)]
    # A same-day rerun replaces the snapshot instead of adding to it.
    extract.extract_expenses_to_bronze(attempts, bronze, manifest, day)
    assert len(extract.read_expense_bronze(spark, bronze).collect()) == 2
    assert spark.read.parquet(manifest).where("entity = 'despesas'").count() == 1
