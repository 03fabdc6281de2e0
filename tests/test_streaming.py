"""Streaming upsert, trend and response extraction over several micro-batches and a restart."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlake import jobs
from spendlake.streaming.responses import ResponseExtraction, run_extraction
from spendlake.streaming.upsert import ExpenseUpsert, run_upsert, stream_table

from .compare import assert_same_rows


def _land(df, folder, name, key, parts):
    """Write ``df`` as ``parts`` files named name-<i>.parquet, split by ranges of ``key``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}-{i}")


def _files(spark, src, dst_folder, name, parts):
    """Landing folder holding one Parquet file per part, oldest snapshots first."""
    os.makedirs(dst_folder, exist_ok=True)
    import glob
    import shutil

    import time

    for i in range(1, parts + 1):
        for f in glob.glob(f"{src}/{name}-{i}/*.parquet"):
            target = os.path.join(dst_folder, f"{name}-{i:03d}.parquet")
            shutil.copy(f, target)
            # Streams pick files up in modification-time order: keep the parts in order.
            stamp = time.time() + i
            os.utime(target, (stamp, stamp))


def test_upsert_over_many_batches_with_restart(spark, raw_root, scratch):
    raw = jobs.RawTables(spark, raw_root)
    staging = f"{scratch}/parts"
    landing = f"{scratch}/landing"

    for name in ("expense_raw", "snapshot_manifest"):
        os.makedirs(f"{landing}/{name}.parquet")
    # Late rows: each period's oldest snapshot arrives again after everything else.
    _land(raw.expenses, staging, "expense_raw", "dt_carga", 5)
    _land(raw.manifest, staging, "snapshot_manifest", "dt_carga", 5)
    state = ExpenseUpsert(f"{scratch}/state", jobs.DEFAULT_LOAD_TS)
    ckpt = f"{scratch}/ckpt"
    schema_e, schema_m = raw.expenses.schema, raw.manifest.schema

    def run():
        e = stream_table(spark, landing, "expense_raw", schema_e, files_per_batch=1)
        m = stream_table(spark, landing, "snapshot_manifest", schema_m, files_per_batch=1)
        run_upsert(e, m, state, ckpt).awaitTermination()

    _files(spark, staging, f"{landing}/expense_raw.parquet", "expense_raw", 5)
    run()  # the manifest has not arrived yet: stop here, then resume with it
    _files(spark, staging, f"{landing}/snapshot_manifest.parquet", "snapshot_manifest", 5)
    oldest = raw.expenses.join(
        raw.manifest.groupBy("ano_ref", "mes_ref").agg(F.min("dt_carga").alias("dt_carga")),
        ["ano_ref", "mes_ref", "dt_carga"],
        "left_semi",
    )
    oldest.coalesce(1).write.parquet(f"{staging}/late")
    import glob
    import shutil

    import time

    for f in glob.glob(f"{staging}/late/*.parquet"):
        shutil.copy(f, f"{landing}/expense_raw-999.parquet")
        os.utime(f"{landing}/expense_raw-999.parquet", (time.time() + 100, time.time() + 100))
    run()
    assert_same_rows(state.silver(spark).select(*jobs.silver.SILVER_EXPENSE_COLUMNS).collect(),
                     jobs.silver_expenses(spark, raw_root).collect())
    assert_same_rows(state.monthly_trend(spark).collect(), jobs.monthly_trend(spark, raw_root).collect())


def test_response_stream_emits_each_request_once(spark, raw_root, scratch):
    raw = jobs.RawTables(spark, raw_root)

    staging = f"{scratch}/parts"
    landing = f"{scratch}/landing"
    for name in ("expense_raw", "snapshot_manifest"):
        os.makedirs(f"{landing}/{name}.parquet")
    _land(raw.responses, staging, "api_responses", "response_id", 6)
    _files(spark, staging, f"{landing}/api_responses.parquet", "api_responses", 6)
    state = ResponseExtraction(f"{scratch}/state")
    stream = stream_table(spark, landing, "api_responses", raw.responses.schema, files_per_batch=1)
    run_extraction(stream, state, f"{scratch}/ckpt").awaitTermination()
    got = state.records(spark).select(*jobs.responses.EXPENSE_RECORD_COLUMNS)
    assert_same_rows(got.collect(), jobs.extract_expense_responses(spark, raw_root).collect())
