"""Keyed tables in layers: a load stores only the rows that it changes.

A row takes the place of the rows with its key in earlier layers, which stay as
they are. The table is made of the layers in a small log, so readers see a load
as a whole or not at all, and a load that is repeated starts from the state
before it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.sources.buckets import PartLog
from innkeep.sources.tables import write_table


@dataclass
class Layer:
    """Stored rows that no reader sees before ``LayeredTable.publish``."""
    seq: int
    path: str
    rows: DataFrame


class LayeredTable:
    """A table below ``root/name``. No layer may hold a ``key`` twice or a NULL one."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: str):
        self.spark, self.key = spark, key
        self.folder, self.log = f"{root}/{name}", PartLog(spark, root, name)

    def stored_before(self, seq: int) -> DataFrame | None:
        """The rows of all layers with a smaller number, replaced ones included, or ``None``."""
        paths = self.log.paths(seq)
        return self.spark.read.parquet(*paths.values()) if paths else None

    def version_before(self, seq: int) -> DataFrame | None:
        """The table as layers with a smaller number left it, or ``None``."""
        rows, first = self.stored_before(seq), min(self.log.paths(seq), default=None)
        if rows is None:
            return None
        # Only keys of later layers are compared; most rows of the first were never replaced.
        newest = rows.filter(F.col("_layer") > first).groupBy(self.key).agg(F.max("_layer").alias("_newest"))
        return (rows.join(newest, self.key, "left")
                .filter(F.col("_layer") == F.coalesce("_newest", F.lit(first)))
                .select(*[c for c in rows.columns if c != "_layer"]))

    def latest(self) -> DataFrame | None:
        return self.version_before(2 ** 62)

    def write(self, changed: DataFrame, seq: int) -> Layer:
        """Store new and changed rows as layer ``seq``."""
        path = f"{self.folder}/{seq}-{uuid.uuid4().hex[:12]}"
        rows = write_table(changed.withColumn("_layer", F.lit(seq).cast("bigint")), path)
        return Layer(seq, path, rows.drop("_layer"))

    def publish(self, layer: Layer) -> None:
        """Make a stored layer visible, in place of an earlier one with its number."""
        self.log.append(layer.seq, {layer.seq: layer.path})
