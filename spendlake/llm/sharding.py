"""Training shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's
fractional rank, its place within its source between 0 and 1, then orders
all rows: any stretch of that order holds every source in its overall
proportion. Cutting it into equal stretches gives shards whose row counts
differ by one at most and whose mixture matches the whole.

Ranks come from range-partitioned rows and a small table of counts, so a
source of any size is spread over many tasks. Texts never move: only ids,
sizes and checksums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.storage import stored

ROW_BYTES = 16


def _ranked(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's place, from 0, in the order of all rows; equal rows are interchangeable."""
    ranges = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    # One row per range, so it may be broadcast.
    return (
        ranges.withColumn("_within", within).join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_before") + F.col("_within")).drop("_range", "_within", "_before")
    )


def mixed_shards(docs: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Deal the documents into ``shards`` shards: doc_id, source, size, text_crc32, shard, slot.

    size is the text's bytes plus a fixed part per row; text_crc32 its
    checksum. A null text counts as empty; a null source is a source of its
    own. slot numbers a shard's rows from 0 in the order to train in. Rows
    that repeat a doc_id are all dealt. Shards stay empty where there are
    fewer rows than shards.
    """
    text = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    slim = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_order"),
    )
    placed = _ranked(slim, ["source", "_order", "doc_id", "text_crc32"], "_place")
    sources = placed.groupBy("source").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    sources = sources.withColumnRenamed("source", "_source")
    fraction = (F.col("_place") - F.col("_first") + 0.5) / F.col("_size")
    mixed = placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "text_crc32", "_order", fraction.alias("_fraction")
    )
    dealt = _ranked(mixed, ["_fraction", "_order", "doc_id", "text_crc32"], "_place")
    total = max(dealt.count(), 1)
    # Whole-number division keeps the cuts exact: shard s begins at the place ceil(s * total / shards).
    return (
        dealt.withColumn("shard", F.expr(f"cast(_place * {shards} div {total} as int)"))
        .withColumn("slot", F.expr(f"_place - (shard * {total}L + {shards - 1}) div {shards}"))
        .select("doc_id", "source", "size", "text_crc32", "shard", "slot")
    )
