"""Applying whole extraction runs, on attempts made up for these tests."""

import datetime as dt
import json

from spendlake import jobs
from spendlake.plans import captured

SCHEMA = (
    "response_id long, run_id long, ano_ref int, mes_ref int, request_id long, endpoint string, member_id long, "
    "pagina int, itens int, attempt int, requested_at timestamp, status int, body string"
)


def roster(*members):
    return json.dumps({"dados": [{"id": m, "nome": f"Member {m}", "siglaPartido": "AAA"} for m in members]})


def expense(code, net, category="Fuel", month=3):
    return {"ano": 2026, "mes": month, "tipoDespesa": category, "codDocumento": code, "codLote": 1, "parcela": 0,
            "valorDocumento": net, "valorLiquido": net, "valorGlosa": 0}


def run(run_id, hour, month, pages):
    """Attempts of one run; ``pages`` gives per member the bodies of its pages, None for a page that fails three times."""
    for member, bodies in pages.items():
        for page, body in enumerate(bodies, 1):
            for attempt in (1,) if body is not None else (1, 2, 3):
                endpoint = f"/deputados/{member}/despesas" if member else "/deputados"
                at = dt.datetime(2026, 5, 1, hour, page, attempt, tzinfo=dt.timezone.utc)
                yield (run_id, 2026, month, run_id * 10 + member, endpoint, member, page, 100, attempt, at, 200 if body else 503, body)


def dados(*records):
    return json.dumps({"dados": list(records)})


END = dados()


def test_runs_apply_whole_or_not_at_all(spark, scratch):
    made = [
        # Runs 5 and 1 load the same period; run 5 started later although its number is not the last.
        *run(1, 1, 3, {0: [roster(1, 2), END], 1: [dados(expense(1, 10), expense(1, 11.5)), dados(expense(2, 5)), END], 2: [None]}),
        *run(5, 2, 3, {0: [roster(1, 2), END], 1: [dados(expense(1, 20)), END], 2: [dados(expense(1, 7)), END]}),
        *run(2, 3, 3, {0: [roster(1, 2), END], 1: [dados(expense(1, 99)), END], 2: [dados(expense(1, 99))]}),
        *run(3, 4, 4, {0: [roster(1), None]}),
        *run(4, 5, 4, {0: [roster(1), END], 1: [dados(expense(1, 3, None, 4)), END]}),
        *run(6, 6, 5, {0: [roster(1, 3), END], 1: [dados(expense(1, 4, month=5)), END], 3: [END]}),
    ]
    log = spark.createDataFrame([(n, *row) for n, row in enumerate(made)], SCHEMA)
    args = (f"{scratch}/lake", "t_captured", "t_captured_staging", jobs.DEFAULT_LOAD_TS)
    report = {r["run_id"]: tuple(r)[3:] for r in captured.refresh_from_runs(log, *args).collect()}
    none = (None,) * 5
    number = lambda row: tuple(float(v) if i == 5 and v is not None else v for i, v in enumerate(row))
    assert {k: number(v) for k, v in report.items()} == {
        1: ("loaded", 2, 1, 3, 2, 16.5, False),
        5: ("loaded", 2, 0, 2, 2, 27.0, True),
        2: ("incomplete", *none, False),
        3: ("roster_failed", *none, False),
        4: ("rejected", 1, 0, 1, 1, 3.0, False),
        6: ("loaded", 2, 0, 1, 1, 4.0, True),
    }
    rows = lambda: sorted((r["mes_referencia"], r["id_deputado"], float(r["valor_liquido"])) for r in spark.table("t_captured.fato_despesas").collect())
    assert rows() == [(3, 1, 20.0), (3, 2, 7.0), (5, 1, 4.0)]
    assert sorted(r["id_deputado"] for r in spark.table("t_captured.dim_deputado").collect()) == [1, 3]
    assert spark.table("t_captured.vw_kpis_gerais").first()["quantidade_despesas"] == 3

    # A later refresh in which nothing loads changes no table.
    late = [(n, *row) for n, row in enumerate(run(9, 7, 3, {0: [roster(1), END], 1: [dados(expense(1, None)), END]}))]
    report = captured.refresh_from_runs(spark.createDataFrame(late, SCHEMA), *args).collect()
    assert [r["outcome"] for r in report] == ["rejected"]
    assert rows() == [(3, 1, 20.0), (3, 2, 7.0), (5, 1, 4.0)]
