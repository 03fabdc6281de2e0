"""Bronze storage: raw records exactly as extracted, kept for audit and reprocessing.

Two layouts are supported:

* **JSON arrays** (``write_json_array_snapshots`` / ``read_json_array_snapshots``):
  one JSON array file per snapshot directory
  (``ano_ref=YYYY/mes_ref=M/dt_carga=YYYY-MM-DD``), records in arrival order,
  every field as text. Reading keeps array order as ``position`` and fails
  on a truncated or malformed file instead of returning fewer rows.
* **JSON Lines** (``write_records``): one record per line with its request,
  page, position and full raw JSON, partitioned by reference period and
  load day. Gzip files of bounded size, so large snapshots read in parallel.

Partition directories use the reference-period names ``ano_ref``/``mes_ref``,
so they never shadow the records' own ``ano``/``mes`` fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_COLUMNS = ["ano_ref", "mes_ref", "dt_carga"]
SNAPSHOT_TYPES = [T.IntegerType(), T.IntegerType(), T.DateType()]


# Open files of a task that writes several snapshots at once; with more, it sorts its rows first.
OPEN_FILES = 100
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def _dynamic_overwrite(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_json_array_snapshots(
    records: DataFrame,
    root: str,
    fields: list[str],
    order: str = "arrival",
    snapshot_columns: list[str] = SNAPSHOT_COLUMNS,
    empty_snapshots: DataFrame | None = None,
    compression: str = "none",
) -> None:
    """Write each snapshot as one JSON array file, records ordered by ``order``.

    Each snapshot's rows are numbered by a window over the snapshot (a
    running frame, sorted with spilling), prefixed with ``[`` or ``,`` and
    closed with ``]`` on the last row, then written as text lines
    partitioned by the snapshot columns. Rows of one snapshot share one
    task, so each snapshot directory gets exactly one file. Only the
    snapshots present are replaced (dynamic overwrite): a same-day rewrite
    replaces that file and leaves other snapshots alone. Snapshots listed in
    ``empty_snapshots`` without rows are written as ``[]``. With the
    ``compression`` "gzip" a file takes about a tenth of the space; it is read
    by one task either way.
    """
    w = Window.partitionBy(*snapshot_columns).orderBy(order)
    numbered = records.select(
        *snapshot_columns,
        (F.row_number().over(w) - 1).alias("_pos"),
        F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in fields]), {"ignoreNullFields": "false"}).alias("_json"),
    )
    sizes = records.groupBy(*snapshot_columns).agg(F.count(F.lit(1)).alias("_n"))
    lines = numbered.join(sizes, snapshot_columns).select(
        *snapshot_columns,
        "_pos",
        F.concat(
            F.when(F.col("_pos") == 0, F.lit("[")).otherwise(F.lit(",")),
            F.col("_json"),
            F.when(F.col("_pos") == F.col("_n") - 1, F.lit("]")).otherwise(F.lit("")),
        ).alias("value"),
    )
    if empty_snapshots is not None:
        empty = empty_snapshots.select(*snapshot_columns).join(sizes, snapshot_columns, "left_anti")
        lines = lines.unionByName(empty.select(*snapshot_columns, F.lit(0).alias("_pos"), F.lit("[]").alias("value")))
    out = lines.repartition(*snapshot_columns).sortWithinPartitions(*snapshot_columns, "_pos").drop("_pos")
    _dynamic_overwrite(out.write.partitionBy(*snapshot_columns).option("compression", compression)).text(root)


def read_json_array_snapshots(
    spark: SparkSession,
    root: str,
    fields: list[str],
    snapshot_columns: list[str] = SNAPSHOT_COLUMNS,
    snapshot_types: list[T.DataType] = SNAPSHOT_TYPES,
) -> DataFrame:
    """Read JSON array snapshots back: one row per element, with its 0-based ``position``.

    Fields are nullable strings; the snapshot columns come from the
    directory names with the given types. ``FAILFAST`` makes a malformed or
    truncated file fail the read. A multi-line JSON file is read by one task
    in order, so ``position`` is the row's offset from the first id the file
    produced.
    """
    schema = T.StructType(
        [T.StructField(f, T.StringType(), True) for f in fields]
        + [T.StructField(c, t, True) for c, t in zip(snapshot_columns, snapshot_types)]
    )
    rows = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .json(root)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id"))
    )
    starts = rows.groupBy("_file").agg(F.min("_id").alias("_start"))
    # One row per file, so the records stay where they are read.
    return rows.join(F.broadcast(starts), "_file").select(
        *snapshot_columns, (F.col("_id") - F.col("_start")).alias("position"), *fields
    )


def write_records(records: DataFrame, root: str, partition_columns: list[str], shuffled: bool = True) -> None:
    """Append-or-replace raw records as JSON Lines, replacing only the partitions present.

    Without ``shuffled``, every task writes its own rows, a file for each
    partition it has rows of: more files, and no copy of the raw texts on the way.
    """
    from spendlake.sources.lake import clustered

    spark = records.sparkSession
    before = spark.conf.get(OPEN_FILES_SETTING)
    if shuffled:
        records = clustered(records, partition_columns)
    else:
        spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        out = records.write.partitionBy(*partition_columns).option("ignoreNullFields", "false").option("compression", "gzip")
        _dynamic_overwrite(out).json(root)
    finally:
        spark.conf.set(OPEN_FILES_SETTING, before)


def read_records(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines records written by ``write_records``; malformed lines fail the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(root)


# Reference SQL (DuckDB dialect) for writing ``expense_raw`` as JSON arrays and reading
# them back: the raw rows without the shard, numbered from 0 per snapshot by arrival.
EXPENSE_ARRAY_ROUNDTRIP_SQL = """SELECT ano_ref, mes_ref, dt_carga,
  row_number() OVER (PARTITION BY ano_ref, mes_ref, dt_carga ORDER BY arrival) - 1 AS position,
  * EXCLUDE (ano_ref, mes_ref, dt_carga, shard, arrival)
FROM expense_raw"""


# --- Dated JSON-array layout -----------------------------------------------------------
# Existing Bronze trees written one JSON array per entity, period and load day:
#   <root>/ano=YYYY/mes=MM/dt_carga=YYYY-MM-DD/<name>.json   (expenses)
#   <root>/dt_carga=YYYY-MM-DD/<name>.json                   (roster)
# Directory names are parsed from each file's path instead of Spark's partition
# discovery, so the records' own ``ano`` and ``mes`` fields keep their values.

_DATED_EXPENSE_PATH = r"/ano=([0-9]+)/mes=([0-9]+)/dt_carga=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"
_DATED_ROSTER_PATH = r"/dt_carga=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$"


def list_dated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files of a dated expense tree: (ano_ref, mes_ref, dt_carga, path, bytes).

    The listing comes from the file system, not from the rows, so a snapshot
    that is an empty array still appears and can win as the newest one.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(root)
        .select("path", F.col("length").alias("bytes"))
    )
    return files.select(
        F.regexp_extract("path", _DATED_EXPENSE_PATH, 1).cast("int").alias("ano_ref"),
        F.regexp_extract("path", _DATED_EXPENSE_PATH, 2).cast("int").alias("mes_ref"),
        F.regexp_extract("path", _DATED_EXPENSE_PATH, 3).cast("date").alias("dt_carga"),
        "path",
        "bytes",
    ).where(F.col("dt_carga").isNotNull())


def newest_dated_snapshot_files(listing: DataFrame) -> list[str]:
    """Paths of each period's newest snapshot file (a small list: one per period)."""
    w = Window.partitionBy("ano_ref", "mes_ref")
    newest = listing.withColumn("_newest", F.max("dt_carga").over(w)).where(F.col("dt_carga") == F.col("_newest"))
    return [r[0] for r in newest.select("path").collect()]


def _read_arrays(spark: SparkSession, paths: list[str], fields: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    rows = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .json(paths)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id"))
    )
    starts = rows.groupBy("_file").agg(F.min("_id").alias("_start"))
    return rows.join(F.broadcast(starts), "_file").withColumn("position", F.col("_id") - F.col("_start"))


def read_dated_expense_arrays(spark: SparkSession, root: str, fields: list[str], newest_only: bool = True) -> DataFrame:
    """Records of a dated expense tree as (ano_ref, mes_ref, dt_carga, arrival, fields...).

    ``arrival`` is the record's 0-based position in its array. With
    ``newest_only`` only each period's newest snapshot is read; an empty
    newest snapshot yields no rows for its period. A malformed file fails.
    """
    listing = list_dated_snapshots(spark, root)
    paths = newest_dated_snapshot_files(listing) if newest_only else [r[0] for r in listing.select("path").collect()]
    if not paths:
        empty = [T.StructField(c, t) for c, t in zip(SNAPSHOT_COLUMNS, SNAPSHOT_TYPES)]
        schema = T.StructType(empty + [T.StructField("arrival", T.LongType())] + [T.StructField(f, T.StringType()) for f in fields])
        return spark.createDataFrame([], schema)
    rows = _read_arrays(spark, paths, fields)
    return rows.select(
        F.regexp_extract("_file", _DATED_EXPENSE_PATH, 1).cast("int").alias("ano_ref"),
        F.regexp_extract("_file", _DATED_EXPENSE_PATH, 2).cast("int").alias("mes_ref"),
        F.regexp_extract("_file", _DATED_EXPENSE_PATH, 3).cast("date").alias("dt_carga"),
        F.col("position").alias("arrival"),
        *fields,
    )


def dated_snapshot_manifest(listing: DataFrame) -> DataFrame:
    """Manifest rows for a dated expense tree, one per snapshot file, for the Silver builders."""
    return listing.select(
        F.lit(None).cast("bigint").alias("shard"),
        F.lit("despesas").alias("entity"),
        "ano_ref",
        "mes_ref",
        "dt_carga",
        F.lit(None).cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"),
        F.lit(None).cast("bigint").alias("rows_written"),
        F.array().cast("array<bigint>").alias("failed_members"),
    ).distinct()


def read_dated_roster_arrays(spark: SparkSession, root: str, fields: list[str]) -> DataFrame:
    """Records of the newest roster file of a dated tree: (dt_carga, arrival, fields...)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(root)
        .select("path", F.regexp_extract("path", _DATED_ROSTER_PATH, 1).cast("date").alias("dt_carga"))
        .where(F.col("dt_carga").isNotNull())
    )
    newest = files.orderBy(F.col("dt_carga").desc()).limit(1).collect()
    if not newest:
        raise FileNotFoundError(f"no roster snapshot under {root}")
    rows = _read_arrays(spark, [newest[0]["path"]], fields)
    return rows.select(F.lit(newest[0]["dt_carga"]).alias("dt_carga"), F.col("position").alias("arrival"), *fields)
