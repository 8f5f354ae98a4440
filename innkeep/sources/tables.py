"""Strict readers and table sinks.

Readers compare the file's own schema with the declared one before any row is
read (a footer read, no scan), so a renamed, missing or retyped column fails
the load instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innkeep.sources.schemas import raw_schema


class SchemaMismatch(ValueError):
    """A source file does not have the declared columns and types."""


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    if _describe(found) != _describe(declared):
        raise SchemaMismatch(
            f"{what}: expected {_describe(declared)}, found {_describe(found)}")


def read_source(spark: SparkSession, path: str, schema: StructType,
                fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``, failing if the file declares other columns."""
    found = spark.read.format(fmt).load(path).schema
    check_schema(found, schema, path)
    return spark.read.format(fmt).schema(schema).load(path)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the seven raw rental tables, checked against its declared schema."""
    return read_source(spark, table_path(source_dir, name), raw_schema(name))


def strict_cast(column: str, data_type: str) -> Column:
    """Cast that fails the job on a value that does not fit, whatever the ANSI setting."""
    src = F.col(column)
    cast = src.try_cast(data_type)
    # A decimal cast rounds; a value with more places than declared does not fit.
    whole = (cast == src.try_cast("decimal(38,18)") if data_type.startswith("decimal")
             else F.lit(True))
    return (F.when(src.isNotNull() & (cast.isNull() | ~whole),
                   F.raise_error(F.concat(F.lit(f"malformed {column}: "),
                                          src.cast("string"))))
            .otherwise(cast).alias(column))


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A small typed lookup (a seed): CSV with a header row, or Parquet.

    CSV is parsed in FAILFAST mode. Parquet columns are cast to the declared
    types with ``strict_cast``; either way a malformed row fails the load.
    """
    if path.endswith(".csv"):
        return (spark.read.schema(schema).option("header", True)
                .option("mode", "FAILFAST").option("enforceSchema", False).csv(path))
    raw = spark.read.parquet(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise SchemaMismatch(f"{path}: missing columns {missing}")
    return raw.select([strict_cast(f.name, f.dataType.simpleString()) for f in schema.fields])


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple = (),
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written files.

    Reading back cuts the lineage: later steps start from the stored table,
    not from a recomputation of everything before it. Hashed keys are most of
    a fact; Zstandard halves them, Snappy leaves them as they are.
    """
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
