"""Extraction runs that stop, fail and go on, on attempts made up for these tests."""

from spendlake.plans import runs

SCHEMA = (
    "response_id long, run_id long, ano_ref int, mes_ref int, request_id long, endpoint string, member_id long, "
    "pagina int, itens int, attempt int, requested_at timestamp, status int, body string"
)
EMPTY = '{"dados": []}'
TWO = '{"dados": [{"ano": 2026}, {"ano": 2026}]}'


def attempts(spark, *rows):
    made = [
        (n, run, 2026, 3, request, f"/deputados/{member}/despesas" if member else "/deputados", member, page, 100, attempt, None, status, body)
        for n, (run, request, member, page, attempt, status, body) in enumerate(rows)
    ]
    return spark.createDataFrame(made, SCHEMA)


ROSTER = '{"dados": [{"id": 1}, {"id": "2.0"}, {"id": 2}, {"id": 3}, {"id": 4}, {"id": "x"}]}'
FIRST = [
    (1, 10, 0, 1, 1, 200, ROSTER),
    (1, 10, 0, 2, 1, 200, EMPTY),
    (1, 11, 1, 1, 1, 200, "not json"),
    (1, 11, 1, 1, 2, 200, TWO),
    (1, 11, 1, 2, 1, 200, "{}"),
    *[(1, 12, 2, 1, n, 503, None) for n in (1, 2, 3)],
    (1, 13, 3, 1, 1, 200, TWO),
    (2, 20, 0, 1, 1, 200, ROSTER),
]
LATER = [(1, 14, 3, 1, 1, 200, TWO), (1, 14, 3, 2, 1, 200, TWO), (1, 14, 3, 3, 1, 200, EMPTY)]


def states(df):
    return {(r.run_id, r.member_id): (r.state, r.requests, r.records) for r in runs.run_member_states(df).collect()}


def test_member_states_before_and_after_a_resume(spark):
    before = {(1, 1): ("fetched", 1, 2), (1, 2): ("failed", 1, 0), (1, 3): ("pending", 1, 0), (1, 4): ("pending", 0, 0)}
    assert states(attempts(spark, *FIRST)) == before
    assert states(attempts(spark, *FIRST, *LATER)) == before | {(1, 3): ("fetched", 2, 4)}


def test_resume_stores_each_fetched_member_once(spark, scratch):
    root = f"{scratch}/runs"
    for rows in (FIRST, FIRST + LATER, FIRST + LATER):
        runs.store_fetched_members(attempts(spark, *rows), root)
    stored = spark.read.parquet(root).groupBy("run_id", "member_id").count().collect()
    assert {tuple(r) for r in stored} == {(1, 1, 2), (1, 3, 4)}
