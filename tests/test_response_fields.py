"""Fields and numbers of API responses, on attempts made up for these tests."""
from spendlake.sources.fields import response_field_profile

SCHEMA = (
    "request_id long, pagina int, endpoint string, member_id long, ano int, mes int, itens int, attempt int, "
    "requested_at timestamp, status int, body string"
)


def attempts(spark, *answers, endpoint="/deputados/7/despesas"):
    rows = [(1, page, endpoint, 7, 2026, 1, 100, 1, None, status, body) for page, status, body in answers]
    return spark.createDataFrame(rows, SCHEMA)


def test_field_profile_counts_types_and_nulls(spark):
    body = '{"dados": [{"ano": 1, "novo": {"a": 1}}, {"ano": "1", "novo": [1]}, {"ano": null, "novo": true}, {}, 5]}'
    rows = response_field_profile(attempts(spark, (1, 200, body), (2, 200, "[1]"), (3, 200, "{broken"), (4, 503, body))).collect()
    found = {(r.source, r.field): r[2:] for r in rows}
    assert found["despesas", "ano"] == (True, 4, 3, 1, ["number", "string"])
    assert found["despesas", "novo"] == (False, 4, 3, 0, ["array", "boolean", "object"])
    assert found["despesas", "mes"] == (True, 4, 0, 0, [])
    assert found["deputados", "id"] == (True, 0, 0, 0, [])
