"""Streaming extraction: emit a request's records only once the request has ended.

API attempts arrive as a stream. Requests still open are kept as state: a
versioned table of their attempts, one version per micro-batch. Each batch
adds its attempts to the previous version, finds the requests that ended
(a status-200 page with empty or absent ``dados``, or a page with three
attempts and no status 200, reached through pages 1, 2, ... without a gap,
so an attempt arriving early never closes a request too soon), emits the records of the successful ones with
the batch extraction logic, and writes the still-open requests as the next
version. State therefore holds only open requests; each batch writes its
output and its state version with overwrite, so a replayed batch produces
the same files and no record is emitted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.sources import responses as resp

MAX_ATTEMPTS = 3


class ResponseExtraction:
    def __init__(self, root: str, max_attempts: int = MAX_ATTEMPTS):
        self.root = root.rstrip("/")
        self.max_attempts = max_attempts

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _state(self, batch_id: int) -> str:
        return self.path("state", f"version={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        attempts = resp.expense_attempts(batch)
        if batch_id > 0:
            # Every executed batch writes its version, so the previous one exists.
            previous = spark.read.schema(batch.schema).parquet(self._state(batch_id - 1))
            attempts = previous.unionByName(attempts)
        pages = resp.read_pages(attempts).where(F.col("read"))
        ended_ok = pages.where(F.col("ok") & (F.col("n") == 0))
        ended_failed = pages.where(~F.col("ok") & (F.col("attempts") >= self.max_attempts))
        ended = ended_ok.select("request_id").unionByName(ended_failed.select("request_id")).distinct()
        done = attempts.join(ended, "request_id", "left_semi")
        records = resp.extract_expense_responses(done)
        records.write.mode("overwrite").parquet(self.path("out", f"batch={batch_id}"))
        still_open = attempts.join(ended, "request_id", "left_anti")
        still_open.write.mode("overwrite").parquet(self._state(batch_id))

    def records(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path("out")).drop("batch")


def run_extraction(attempt_stream: DataFrame, state: ResponseExtraction, checkpoint: str, available_now: bool = True):
    writer = attempt_stream.writeStream.foreachBatch(state.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
