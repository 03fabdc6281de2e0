"""Corpus tables and intermediate tables shared by every executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.session import run_folder
from spendlake.sources.tables import read_table

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and the
    expensive steps before them run once. The shuffle files of the write are
    of no more use and go at its end.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
