"""The warehouse as named views and tables for analysts' SQL."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from innkeep.jobs.context import Warehouse
from innkeep.plans import staging as st
from innkeep.session import new_run_dir
from innkeep.sources.publish import candidate_path, publish, published_path

VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "stg_rentals__bookings": lambda wh: wh.stg_bookings,
    "stg_rentals__properties": lambda wh: st.stg_properties(wh.raw("raw_properties")),
    "stg_rentals__guests": lambda wh: st.stg_guests(wh.raw("raw_guests")),
    "stg_rentals__channels": lambda wh: st.stg_channels(wh.raw("raw_channels")),
    "int_bookings_enriched": lambda wh: wh.enriched,
    "int_occupancy_spined": lambda wh: wh.occupied_nights,
}
# Table names with the warehouse's models, in the order in which they build on each other.
TABLES = {
    "channel_fee_rates": "fees", "property_snapshot": "property_history",
    "dim_property": "dim_property", "dim_channel": "dim_channel", "dim_guest": "dim_guest",
    "dim_date": "dim_date", "fct_bookings": "fct_bookings",
    "fct_occupancy_daily": "fct_occupancy_daily",
}


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Let the table ``name`` of the current database read the Parquet files in ``path``.

    An existing table changes its place in one step; the files it had stay where
    they are. It must have the same columns.
    """
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{place}'")
        return
    found, wanted = spark.table(name).dtypes, spark.read.parquet(path).dtypes
    if found != wanted:
        raise ValueError(f"table {name} exists with other columns: {found} instead of {wanted}")
    spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{place}'")
    spark.catalog.refreshTable(name)


def attach_named_tables(spark: SparkSession, source_dir: str, root: str) -> None:
    """Make all names of the warehouse last built below ``root`` available in this session.

    Views read the raw tables in ``source_dir`` anew each time they are queried.
    """
    folder = published_path(spark, root, "named-tables")
    if folder is None:
        raise ValueError(f"no named tables below {root}")
    for name in TABLES:
        point_table(spark, name, f"{folder}/{TABLES[name]}")
    wh = Warehouse(spark, source_dir)
    for name, view in VIEWS.items():
        view(wh).createOrReplaceTempView(name)


def warehouse_named_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse below ``root`` and make it available by name; returns the row counts.

    Six views (staging and intermediate models) and eight stored tables. Another
    run replaces them all, after everything has been built. Later sessions get
    the names back with ``attach_named_tables``.
    """
    wh = Warehouse(spark, source_dir)
    root = root or new_run_dir(spark, "named-tables")
    version = uuid.uuid4().hex[:12]
    folder = candidate_path(root, "named-tables", version)
    # Facts and row counts start from these, so the raw bookings are reduced to their latest states once.
    wh.store_bookings(folder)
    wh.store(folder, "occupied_nights", *TABLES.values())
    publish(spark, root, "named-tables", folder, version)
    attach_named_tables(spark, source_dir, root)
    stored = {"int_bookings_enriched": wh.enriched, "int_occupancy_spined": wh.occupied_nights}
    rows = [(name, kind, (stored[name] if name in stored else spark.table(name)).count())
            for kind, names in (("view", VIEWS), ("table", TABLES)) for name in names]
    return spark.createDataFrame(rows, "relation_name string, kind string, row_count bigint")
