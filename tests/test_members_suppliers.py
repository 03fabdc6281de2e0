"""Roster sequencing and supplier identity components, checked by brute force."""

from collections import defaultdict

import pytest

from spendlake import jobs
from spendlake.operators.graph import supplier_identity_groups
from spendlake.operators.sequence import number_rows

from .compare import assert_same_rows


@pytest.mark.parametrize("n", [0, 1, 5, 10_000])
def test_first_members_in_roster_order(spark, raw_root, n):
    members = jobs.first_members(jobs.RawTables(spark, raw_root).roster, jobs.DEFAULT_LOAD_TS, n).collect()
    typed = jobs.silver.typed_member_records(jobs.RawTables(spark, raw_root).roster, jobs.DEFAULT_LOAD_TS).collect()
    first = {}
    for r in sorted(typed, key=lambda r: r["arrival"]):
        if r["id_deputado"] is not None and r["id_deputado"] not in first:
            first[r["id_deputado"]] = r
    ordered = sorted(first.values(), key=lambda r: r["arrival"])
    if n:
        ordered = ordered[:n]
    expected = [(i + 1, r["id_deputado"], r["nome_deputado"]) for i, r in enumerate(ordered)]
    assert_same_rows(members, expected, ordered=False)


def test_number_rows_is_dense_across_partitions(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 1000, 1, 7).select((F.lit(5000) - F.col("id") * 3).alias("k"))
    got = sorted((r["k"], r["position"]) for r in number_rows(df, "k", partitions=5).collect())
    assert [p for _, p in got] == list(range(1, 1001))


def _components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, n in pairs:
        if t is not None and n is not None:
            parent[find(("t", t))] = find(("n", n))
        elif t is not None:
            find(("t", t))
    comps = defaultdict(list)
    for node in list(parent):
        comps[find(node)].append(node)
    out = []
    for members in comps.values():
        taxes = [v for k, v in members if k == "t"]
        names = [v for k, v in members if k == "n"]
        for t in taxes:
            out.append((t, min(taxes), len(taxes), len(names)))
    return out


def test_supplier_groups_match_union_find(spark, raw_root):
    fact = jobs.Lake(spark, raw_root).fact()
    pairs = [(r[0], r[1]) for r in fact.select("cnpj_cpf_fornecedor", "nome_fornecedor").collect()]
    assert_same_rows(supplier_identity_groups(fact).collect(), _components(pairs))


def test_supplier_groups_on_a_chain(spark):
    # Made-up suppliers: a chain a-x-b-y-c links three tax ids through two names.
    rows = [("c", "Y"), ("b", "Y"), ("b", "X"), ("a", "X"), ("d", None), (None, "Z"), ("", "E")]
    fact = spark.createDataFrame(rows, "cnpj_cpf_fornecedor string, nome_fornecedor string")
    assert_same_rows(supplier_identity_groups(fact).collect(), _components(rows))


def test_supplier_groups_on_a_long_chain(spark):
    # Made-up suppliers: 60 tax ids chained through shared names, in shuffled order.
    import random

    rows = []
    for i in range(60):
        rows.append((f"t{i:03d}", f"n{i:03d}"))
        rows.append((f"t{i + 1:03d}", f"n{i:03d}"))
    random.Random(7).shuffle(rows)
    fact = spark.createDataFrame(rows, "cnpj_cpf_fornecedor string, nome_fornecedor string")
    assert_same_rows(supplier_identity_groups(fact).collect(), _components(rows))
