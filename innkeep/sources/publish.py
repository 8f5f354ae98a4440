"""Versioned tables with an append-only publication log.

Every candidate is written to its own folder. Publishing appends one row to a
small log table; readers take the newest logged version. A candidate that is
never logged is invisible, so a failed audit leaves the published version in
place, and a crash between writing and logging publishes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version string, path string, published_at timestamp_ntz, seq bigint"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at ``path``, in whatever file system it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def _log_path(root: str, name: str) -> str:
    return f"{root}/_published/{name}"


def candidate_path(root: str, name: str, version: str | None = None) -> str:
    return f"{root}/{name}/v={version or uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, root: str, name: str, path: str, version: str,
            seq: int | None = None) -> None:
    """Make ``path`` the published version of ``name``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    seq = seq if seq is not None else int(now.timestamp() * 1_000_000)
    row = spark.createDataFrame([(version, path, now, seq)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(_log_path(root, name))


def published_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest published version of ``name``, or ``None``."""
    if not path_exists(spark, _log_path(root, name)):
        return None
    log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(root, name))
    newest = log.orderBy(F.col("seq").desc()).select("path").limit(1).collect()
    return newest[0]["path"] if newest else None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = published_path(spark, root, name)
    return spark.read.parquet(path) if path else None
