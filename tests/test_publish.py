"""Publishing layers: relative paths kept, nothing deleted at the target, missing layers fail."""

import os

import pytest

from spendlake import jobs
from spendlake.sources.publish import MissingLayerError, publish_layers


def _tree(root):
    out = {}
    for d, _, files in os.walk(root):
        for f in files:
            p = os.path.join(d, f)
            out[os.path.relpath(p, root)] = open(p, "rb").read()
    return out


def test_copy_keeps_paths_and_never_deletes(spark, scratch):
    bronze = f"{scratch}/bronze"
    silver = f"{scratch}/silver"
    spark.range(100).selectExpr("id", "id % 3 AS part").write.partitionBy("part").parquet(f"{silver}/t")
    os.makedirs(f"{bronze}/despesas/ano_ref=2026/mes_ref=3")
    with open(f"{bronze}/despesas/ano_ref=2026/mes_ref=3/records.json", "w") as f:
        f.write('[{"a": "1"}]')
    target = f"{scratch}/store"
    os.makedirs(f"{target}/bronze/old")
    with open(f"{target}/bronze/old/keep.txt", "w") as f:
        f.write("kept")
    rows = publish_layers(spark, {"bronze": bronze, "silver": silver}, target).collect()
    copied = _tree(target)
    assert copied["bronze/old/keep.txt"] == b"kept"
    for layer, root in (("bronze", bronze), ("silver", silver)):
        for rel, data in _tree(root).items():
            if os.path.basename(rel).startswith((".", "_")):
                continue
            assert copied[f"{layer}/{rel}"] == data
    assert {r["relative_path"] for r in rows} >= {"despesas/ano_ref=2026/mes_ref=3/records.json"}


def test_missing_layer_is_an_error(spark, scratch):
    with pytest.raises(MissingLayerError):
        publish_layers(spark, {"bronze": f"{scratch}/absent"}, f"{scratch}/store").collect()


def test_published_arrays_are_compressed(spark, raw_root):
    paths = [r["relative_path"] for r in jobs.publish_layers(spark, raw_root).where("layer = 'bronze'").collect()]
    arrays = [p for p in paths if p.startswith("despesas/") and not p.endswith(("_SUCCESS", ".crc"))]
    snapshots = jobs.RawTables(spark, raw_root).expenses.select("ano_ref", "mes_ref", "dt_carga").distinct().count()
    assert len(arrays) == snapshots and all(p.endswith(".gz") for p in arrays)
