"""Publishing lake layers to an object store, as a distributed copy.

Files of each layer are listed by Spark (``binaryFile`` without reading
contents) and copied by executor tasks through PyArrow file systems, so no
file passes through the driver and the copy scales with the cluster. Paths
relative to the layer root are kept under ``<target>/<layer>/``. Nothing is
ever deleted at the target; a missing layer is an error and an empty one
simply copies nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.session import is_missing_path

RESULT_SCHEMA = "layer string, relative_path string, bytes bigint, target string"


class MissingLayerError(FileNotFoundError):
    """A layer to publish does not exist."""


def _uri(path: str) -> str:
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if "://" not in path:
        return "file://" + path
    return path


def list_layer(spark: SparkSession, layer: str, root: str) -> DataFrame:
    """(layer, path, relative_path, bytes) of every file under ``root``."""
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "length")
        )
        files.schema
    except Exception as err:
        if is_missing_path(err):
            raise MissingLayerError(root) from err
        raise
    base = _uri(root).rstrip("/") + "/"
    normalized = F.regexp_replace(F.col("path"), "^file:/+", "file:///")
    return files.select(
        F.lit(layer).alias("layer"),
        normalized.alias("path"),
        F.substring(normalized, len(base) + 1, 1 << 30).alias("_rel_uri"),
        F.col("length").alias("bytes"),
    )


def _copier(target: str):
    """The per-partition copy task; self-contained so workers need no package import."""
    target_uri = _uri(target)

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas
        from pyarrow import fs

        dst_fs, dst_root = fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            out = []
            for layer, path, rel, size in zip(batch["layer"], batch["path"], batch["relative_path"], batch["bytes"]):
                src_fs, src_path = fs.FileSystem.from_uri(path)
                dst_path = f"{dst_root.rstrip('/')}/{layer}/{rel}"
                dst_fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                fs.copy_files(src_path, dst_path, source_filesystem=src_fs, destination_filesystem=dst_fs)
                out.append((layer, rel, int(size), f"{target.rstrip('/')}/{layer}/{rel}"))
            yield pandas.DataFrame(out, columns=["layer", "relative_path", "bytes", "target"])

    return copy


def publish_layers(spark: SparkSession, layers: dict[str, str], target: str) -> DataFrame:
    """Copy each layer's files under ``target/<layer>/`` and return one row per file copied."""
    listings = []
    for layer, root in layers.items():
        listing = list_layer(spark, layer, root)
        listings.append(listing.select("layer", "path", F.col("_rel_uri").alias("relative_path"), "bytes"))
    files = listings[0]
    for more in listings[1:]:
        files = files.unionByName(more)
    return files.mapInPandas(_copier(target), RESULT_SCHEMA)
