"""Reading existing dated JSON-array Bronze trees: newest snapshot by listing, record fields kept."""

import datetime as dt
import json
import os

import pytest

from spendlake.plans import silver
from spendlake.schemas import EXPENSE_RAW_FIELDS, MEMBER_RAW_FIELDS
from spendlake.sources import bronze


def _write(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False, indent=2)


def _rec(doc, mes="3", liquido="10.00"):
    # Made-up expense records for the test.
    return {"idDeputado": "7", "ano": "2026", "mes": mes, "codDocumento": doc, "codLote": "1", "parcela": "0",
            "tipoDespesa": "FUEL", "valorLiquido": liquido, "valorDocumento": liquido, "valorGlosa": "0"}


@pytest.fixture()
def tree(scratch):
    root = f"{scratch}/raw/bronze"
    exp = f"{root}/despesas"
    _write(f"{exp}/ano=2026/mes=03/dt_carga=2026-04-01/despesas.json", [_rec("1"), _rec("2"), _rec("3")])
    _write(f"{exp}/ano=2026/mes=03/dt_carga=2026-04-05/despesas.json",
           [_rec("1", liquido="11.00"), _rec("1", liquido="12.00"), _rec("4", mes="2")])
    _write(f"{exp}/ano=2026/mes=04/dt_carga=2026-05-01/despesas.json", [_rec("9")])
    _write(f"{exp}/ano=2026/mes=04/dt_carga=2026-05-09/despesas.json", [])
    dep = f"{root}/deputados"
    _write(f"{dep}/dt_carga=2026-04-01/deputados.json", [{"id": 7, "nome": "Old"}])
    _write(f"{dep}/dt_carga=2026-05-01/deputados.json", [{"id": 7, "nome": "Ana"}, {"id": "8.0", "nome": "Bia"}])
    return exp, dep


def test_newest_snapshot_per_period_and_record_fields_kept(spark, tree):
    exp, _ = tree
    rows = bronze.read_dated_expense_arrays(spark, exp, EXPENSE_RAW_FIELDS).collect()
    assert {(r["ano_ref"], r["mes_ref"], r["dt_carga"]) for r in rows} == {(2026, 3, dt.date(2026, 4, 5))}
    assert sorted((r["arrival"], r["codDocumento"], r["mes"]) for r in rows) == [(0, "1", "3"), (1, "1", "3"), (2, "4", "2")]
    listing = bronze.list_dated_snapshots(spark, exp)
    manifest = bronze.dated_snapshot_manifest(listing)
    raw = bronze.read_dated_expense_arrays(spark, exp, EXPENSE_RAW_FIELDS, newest_only=False)
    load = dt.datetime(2026, 5, 10, tzinfo=dt.timezone.utc)
    out = silver.silver_expenses(raw, manifest, load).collect()
    # March: the newest snapshot, last copy per key; April: its newest snapshot is empty.
    assert sorted((r["mes_referencia"], r["cod_documento"], str(r["valor_liquido"])) for r in out) == [
        (3, 1, "12.00"), (3, 4, "10.00")]


def test_newest_roster_file(spark, tree):
    _, dep = tree
    rows = bronze.read_dated_roster_arrays(spark, dep, MEMBER_RAW_FIELDS).collect()
    assert [(r["dt_carga"], r["arrival"], r["id"], r["nome"]) for r in sorted(rows, key=lambda r: r["arrival"])] == [
        (dt.date(2026, 5, 1), 0, "7", "Ana"), (dt.date(2026, 5, 1), 1, "8.0", "Bia")]


def test_malformed_file_fails(spark, tree):
    exp, _ = tree
    # Deliberately corrupted for the test: a truncated array.
    with open(f"{exp}/ano=2026/mes=03/dt_carga=2026-04-05/despesas.json", "w") as f:
        f.write('[{"idDeputado": "7", "ano"')
    with pytest.raises(Exception):
        bronze.read_dated_expense_arrays(spark, exp, EXPENSE_RAW_FIELDS).collect()
