"""Reading the raw tables of the lake.

Raw inputs are Parquet tables named after their entity (``roster_raw``,
``expense_raw``, ``snapshot_manifest``, ``api_responses``). A table lives at
``<root>/<name>.parquet``, which may be a file or a directory of files, on
any Hadoop-compatible file system.
"""

from pyspark.sql import DataFrame, SparkSession

ROSTER_RAW = "roster_raw"
EXPENSE_RAW = "expense_raw"
SNAPSHOT_MANIFEST = "snapshot_manifest"
API_RESPONSES = "api_responses"
RUN_RESPONSES = "run_responses"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one raw table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """The raw tables under one root, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def roster(self) -> DataFrame:
        return read_table(self.spark, self.root, ROSTER_RAW)

    @property
    def expenses(self) -> DataFrame:
        return read_table(self.spark, self.root, EXPENSE_RAW)

    @property
    def manifest(self) -> DataFrame:
        return read_table(self.spark, self.root, SNAPSHOT_MANIFEST)

    @property
    def responses(self) -> DataFrame:
        return read_table(self.spark, self.root, API_RESPONSES)

    @property
    def runs(self) -> DataFrame:
        return read_table(self.spark, self.root, RUN_RESPONSES)
