"""Lenient casts on hand-picked texts, including ones a careless cast gets wrong."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from spendlake.functions.casts import first_of_month, iso_date, money, whole_number
from spendlake.plans.silver import _cast_sql

WHOLE = [
    ("12", 12), ("12.0", 12), ("7123456.0", 7123456), (" 7 ", 7), ("-3", -3), ("1e3", 1000), ("1.5e1", 15),
    ("1.5", None), ("12.00000000001", None), ("NaN", None), ("n/a", None), ("", None), ("1,0", None),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), (None, None),
]
MONEY = [
    ("10", Decimal("10.00")), ("12.345", Decimal("12.35")), ("-0.005", Decimal("-0.01")), ("80.50", Decimal("80.50")),
    ("1,5", None), ("NaN", None), ("Infinity", None), ("", None), (None, None),
]
DATES = [
    ("2026-03-05", dt.date(2026, 3, 5)), ("2026-03-05T23:30:00-03:00", dt.date(2026, 3, 5)),
    ("1899-12-30T00:00:00", dt.date(1899, 12, 30)), ("05/03/2026", None), ("not-a-date", None),
    ("2026-02-30", None), ("", None), (None, None),
]


@pytest.mark.parametrize("cast,kind,cases", [
    (whole_number, "int", WHOLE), (money, "money", MONEY), (iso_date, "date", DATES),
], ids=["whole_number", "money", "iso_date"])
def test_casts_match_expected_and_reference_sql(spark, cast, kind, cases):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", cast(F.col("t")).alias("v")).collect()}
    assert [got[i] for i in range(len(cases))] == [e for _, e in cases]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, t VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, t) for i, (t, _) in enumerate(cases)])
    sql = dict(con.sql(f"SELECT i, {_cast_sql('t', kind)} FROM t").fetchall())
    assert [sql[i] for i in range(len(cases))] == [e for _, e in cases]


def test_first_of_month(spark):
    df = spark.createDataFrame([(2026, 3), (2026, 13), (None, 3), (2026, None), (0, 1)], "y bigint, m bigint")
    got = [r[0] for r in df.select(first_of_month(F.col("y"), F.col("m"))).collect()]
    assert got == [dt.date(2026, 3, 1), None, None, None, None]
