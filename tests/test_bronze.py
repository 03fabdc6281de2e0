"""Bronze JSON arrays: order kept, same-day rewrite replaces, broken files fail the read."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from spendlake import jobs
from spendlake.schemas import EXPENSE_RAW_FIELDS
from spendlake.sources import bronze


@pytest.fixture()
def one_period(spark, raw_root):
    return jobs.RawTables(spark, raw_root).expenses.where("ano_ref = 2024 AND mes_ref = 3")


def test_array_files_keep_arrival_order_and_rewrite_replaces(spark, scratch, one_period):
    root = f"{scratch}/arrays"
    bronze.write_json_array_snapshots(one_period, root, EXPENSE_RAW_FIELDS)
    files = glob.glob(f"{root}/ano_ref=2024/mes_ref=3/dt_carga=*/*")
    snapshots = one_period.select("dt_carga").distinct().count()
    assert len([f for f in files if not f.endswith(".crc")]) == snapshots
    for f in files:
        if f.endswith(".crc"):
            continue
        records = json.load(open(f))
        assert isinstance(records, list) and records
    back = bronze.read_json_array_snapshots(spark, root, EXPENSE_RAW_FIELDS)
    first = one_period.orderBy("dt_carga", "arrival").select("dt_carga", "codDocumento").first()
    row0 = back.where((F.col("dt_carga") == first["dt_carga"]) & (F.col("position") == 0)).first()
    assert row0["codDocumento"] == first["codDocumento"]
    # A same-day rewrite with fewer records replaces the file.
    newest = one_period.agg(F.max("dt_carga")).first()[0]
    others = back.where(F.col("dt_carga") != newest).count()
    fewer = one_period.where(F.col("dt_carga") == newest).orderBy("arrival").limit(5)
    bronze.write_json_array_snapshots(fewer, root, EXPENSE_RAW_FIELDS)
    again = bronze.read_json_array_snapshots(spark, root, EXPENSE_RAW_FIELDS)
    assert again.where(F.col("dt_carga") == newest).count() == 5
    assert again.where(F.col("dt_carga") != newest).count() == others


def test_compressed_arrays_read_back_without_moving_records(spark, scratch, one_period):
    root = f"{scratch}/arrays"
    bronze.write_json_array_snapshots(one_period, root, EXPENSE_RAW_FIELDS, compression="gzip")
    files = glob.glob(f"{root}/ano_ref=2024/mes_ref=3/dt_carga=*/*")
    assert len(files) == one_period.select("dt_carga").distinct().count() and all(f.endswith(".gz") for f in files)
    back = bronze.read_json_array_snapshots(spark, root, EXPENSE_RAW_FIELDS)
    assert "SortMergeJoin" not in back._jdf.queryExecution().sparkPlan().toString()
    expected = one_period.orderBy("dt_carga", "arrival").select("dt_carga", *EXPENSE_RAW_FIELDS).collect()
    assert back.orderBy("dt_carga", "position").select("dt_carga", *EXPENSE_RAW_FIELDS).collect() == expected


def test_truncated_file_fails_the_read(spark, scratch, one_period):
    root = f"{scratch}/arrays"
    bronze.write_json_array_snapshots(one_period, root, EXPENSE_RAW_FIELDS)
    target = [f for f in glob.glob(f"{root}/ano_ref=2024/mes_ref=3/dt_carga=*/*") if not f.endswith(".crc")][0]
    text = open(target).read()
    # Deliberately corrupted for the test: the array is cut in the middle of a record.
    with open(target, "w") as f:
        f.write(text[: len(text) // 2])
    with pytest.raises(Exception):
        bronze.read_json_array_snapshots(spark, root, EXPENSE_RAW_FIELDS).collect()


def test_empty_snapshot_is_written_as_an_empty_array(spark, scratch, one_period):
    root = f"{scratch}/arrays"
    import datetime as dt

    listed = spark.createDataFrame([(2024, 3, dt.date(2030, 1, 1))], "ano_ref int, mes_ref int, dt_carga date")
    bronze.write_json_array_snapshots(one_period, root, EXPENSE_RAW_FIELDS, empty_snapshots=listed)
    files = [f for f in glob.glob(f"{root}/ano_ref=2024/mes_ref=3/dt_carga=2030-01-01/*") if not f.endswith(".crc")]
    assert len(files) == 1 and json.load(open(files[0])) == []
