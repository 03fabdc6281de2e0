"""Packing a scattered fact: what moves, what stays, and what a stop leaves behind."""

import pytest
from pyspark.sql import functions as F

from spendlake.plans import compact

SCHEMA = "id_deputado long, valor_liquido decimal(18,2), note string, ano_referencia long, mes_referencia long"


def small_fact(spark):
    # Member 1 has more rows than a file should hold; one period has no month, one row no member; some rows repeat.
    rows = [(1 if n % 2 else n % 7, n, "x" if n % 5 else None, 2026, n % 2 + 1) for n in range(400)]
    rows += [(None, None, None, 2026, None), (3, 1, "same", 2026, None), (3, 1, "same", 2026, None)]
    return spark.createDataFrame([(m, None if v is None else f"{v}.00", *rest) for m, v, *rest in rows],
                                 SCHEMA.replace("decimal(18,2)", "string")).selectExpr(
        "id_deputado", "cast(valor_liquido as decimal(18,2)) valor_liquido", "note", "ano_referencia", "mes_referencia")


def contents(spark, root, schema):
    return sorted(map(str, compact.read_version(spark, root, schema).select(schema.fieldNames()).collect()))


def test_packing_keeps_every_row_and_a_second_run_writes_nothing(spark, scratch):
    fact = small_fact(spark)
    compact.write_version(fact.repartition(6), scratch)
    before = contents(spark, scratch, fact.schema)
    report = compact.compact_fact(spark, scratch, fact.schema, rows_per_file=60).collect()
    assert sum(r["rows"] for r in report) == 403
    assert all(r["split_members"] < r["files_after"] <= r["files_before"] for r in report)
    assert contents(spark, scratch, fact.schema) == before
    version = compact.current_version(spark, scratch)
    again = compact.compact_fact(spark, scratch, fact.schema, rows_per_file=60).collect()
    assert compact.current_version(spark, scratch) == version
    assert {(r[1], r["files_after"]) for r in again} == {(r[1], r["files_after"]) for r in report}


def test_each_packed_file_has_a_task_of_its_own(spark, scratch):
    # 24 periods of 100 rows, ten members each; files of 50 rows hold five members.
    fact = spark.range(2400).selectExpr(
        "id % 10 id_deputado", "cast(id as decimal(18,2)) valor_liquido", "string(id) note",
        "2024 + id div 1200 ano_referencia", "id div 100 % 12 + 1 mes_referencia")
    compact.write_version(fact.repartition(3), scratch)
    stored = compact.read_version(spark, scratch, fact.schema)
    packed = compact._packed(stored, compact.file_layout(stored), 50)
    assert [r["count"] for r in packed.groupBy(F.spark_partition_id()).count().collect()] == [50] * 48
    report = compact.compact_fact(spark, scratch, fact.schema, rows_per_file=50).collect()
    assert [(r["rows"], r["files_after"], r["split_members"]) for r in report] == [(100, 2, 0)] * 24


def test_a_stop_before_the_switch_loses_no_row(spark, scratch, monkeypatch):
    fact = small_fact(spark)
    compact.write_version(fact.repartition(6), scratch)
    before = contents(spark, scratch, fact.schema)

    def stop(*_):
        raise KeyboardInterrupt

    # Stopped once the new files are written and before the log names them.
    monkeypatch.setattr(type(spark), "createDataFrame", stop)
    with pytest.raises(KeyboardInterrupt):
        compact.compact_fact(spark, scratch, fact.schema)
    monkeypatch.undo()
    assert contents(spark, scratch, fact.schema) == before
    assert {r["files_after"] for r in compact.compact_fact(spark, scratch, fact.schema).collect()} == {1}
    assert contents(spark, scratch, fact.schema) == before
