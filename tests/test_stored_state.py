"""Stored state of extraction and refresh, on attempts and periods made up for these tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from spendlake.functions.casts import whole_number
from spendlake.operators.sequence import number_rows
from spendlake.plans import extract

ATTEMPTS = (
    "response_id long, request_id long, endpoint string, member_id long, ano int, mes int, pagina int, itens int, "
    "attempt int, requested_at timestamp, status int, body string"
)


def attempts(spark, pages):
    """One row per (request, month, page, status, number of records)."""
    at = dt.datetime(2026, 3, 1)
    body = lambda n: json.dumps({"dados": [{"codDocumento": i} for i in range(n)]})
    rows = [
        (i, request, f"/deputados/{request}/despesas", request, 2026, month, page, 3, 1, at, status, body(n) if status == 200 else None)
        for i, (request, month, page, status, n) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, ATTEMPTS)


def test_periods_extracted_on_one_day_share_the_manifest(spark, scratch):
    day = dt.date(2026, 5, 1)
    for month in (3, 4):
        log = attempts(spark, [(month, month, 1, 200, 2), (month, month, 2, 200, 0)])
        extract.extract_expenses_to_bronze(log, f"{scratch}/bronze", f"{scratch}/manifest", day)
    stored = spark.read.parquet(f"{scratch}/manifest").select("mes_ref", "rows_written").collect()
    assert sorted(tuple(r) for r in stored) == [(3, 2), (4, 2)]


def test_arrival_follows_request_page_and_position_for_any_size(spark):
    big = 9_300_000_000
    log = attempts(spark, [(big, 3, 1, 200, 3), (big, 3, 2, 200, 0), (5, 3, 1, 200, 2), (5, 3, 2, 200, 0)])
    rows = extract.expense_bronze_rows(log, dt.date(2026, 5, 1)).orderBy("arrival").collect()
    assert [(r["request_id"], r["position"]) for r in rows] == [(5, 0), (5, 1), (big, 0), (big, 1), (big, 2)]


def test_numbers_are_dense_on_many_rows_with_other_columns(spark):
    rows = spark.range(600_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("other"))
    found = number_rows(rows, "key").agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(found) == (1, 600_000, 600_000)


def test_tiny_exponents_are_not_whole_numbers(spark):
    rows = spark.createDataFrame([("1e-11",), ("1.00000000001e0",), ("1e3",), ("9007199254740993",)], "t string")
    assert [r[0] for r in rows.select(whole_number(F.col("t"))).collect()] == [None, None, 1000, 9007199254740993]
